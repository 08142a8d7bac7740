import random
from collections import Counter
from statistics import mean, pstdev

import pytest
from pyspark.sql import functions as F

from samplegate.llm.fingerprints import (
    fingerprint_documents,
    fingerprint_texts,
    estimate_similarity,
)
from tests.llm.corpora import documents, make_edge_case_documents

# Term frequencies for pairs of texts, aligned by term index.
WEIGHTS = [
    ([1] * 30, [1] * 15),
    ([1], [2]),
    ([1], [7]),
    ([3], [4]),
    ([2, 2, 2], [10, 10, 10]),
    ([200, 1, 1], [150, 0, 9, 30]),
    ([5, 0], [0, 5]),
]


def test_collision_rate_matches_weighted_jaccard_similarity(spark):
    def make_text(trial, weights):
        words = list(
            Counter(
                {f"t{trial}x{term}": weight for term, weight in enumerate(weights)}
            ).elements()
        )
        return " ".join(random.Random(trial).sample(words, len(words)))

    rows = [
        (case, trial, side, make_text(trial, weights))
        for case, pair in enumerate(WEIGHTS)
        for side, weights in enumerate(pair)
        for trial in range(300)
    ]
    keys = ["case", "trial", "side"]
    fingerprints = fingerprint_texts(spark.createDataFrame(rows, [*keys, "text"]), keys)
    pairs = fingerprints.groupBy("case", "trial").agg(
        F.min("fingerprint").alias("one"), F.max("fingerprint").alias("other")
    )
    estimates = pairs.select(
        "case", estimate_similarity(F.col("one"), F.col("other"))
    ).collect()
    for case, pair in enumerate(WEIGHTS):
        left, right = (Counter(dict(enumerate(weights))) for weights in pair)
        similarity = (left & right).total() / (left | right).total()
        case_estimates = [
            estimate for case_id, estimate in estimates if case_id == case
        ]
        assert mean(case_estimates) == pytest.approx(similarity, abs=0.012)
        # The standard deviation should match that of a mean of 64 independent samples.
        assert pstdev(case_estimates) == pytest.approx(
            (similarity * (1 - similarity) / 64) ** 0.5, abs=0.008
        )


def test_fingerprints_edge_cases_and_equal_bags_of_words_without_python_udfs(spark):
    rows = [*make_edge_case_documents(), (20, "b A a"), (21, " a\tB\na "), (22, "a b")]
    result = fingerprint_documents(documents(spark, rows))
    fingerprints = result.select("doc_id", "fingerprint").collect()
    assert len(fingerprints) == len(rows) and {
        len(fingerprint) for _, fingerprint in fingerprints
    } == {256}
    by_id = dict(fingerprints)
    assert by_id[1] == by_id[2] == by_id[3] != by_id[4]
    assert by_id[20] == by_id[21] != by_id[22]
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert not any(keyword in plan for keyword in ("EvalPython", "Arrow", "Pandas"))

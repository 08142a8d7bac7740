"""Learn a toxicity lexicon from labelled documents in any language with space-delimited words.

Spark computes each word's document frequency in toxic and non-toxic examples, and sums those counts for every
word prefix. Terms strongly associated with the toxic label become candidates. Their weights are then fitted
jointly, so that the score is the probability of the label and terms that merely co-occur with toxic terms get
low weights.
"""

from collections import Counter
from collections.abc import Collection, Iterator
from dataclasses import replace
from itertools import chain

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from samplegate.llm.corpus import text_string
from samplegate.llm.tasks import stored_step, with_computed_columns
from samplegate.llm.toxicity import (
    SUFFIX_WILDCARD,
    HARMLESS_PHRASES,
    TextNormalizer,
    Lexicon,
    LexiconMatcher,
)
from samplegate.operators.frames import drop_nulls
from samplegate.runtime.scratch import dropping_intermediates, materialize
from samplegate.runtime.tasks import map_records

_MIN_STEM_LENGTH = 4
_MAX_WORD_LENGTH = 40
_WORDS_PER_BATCH = 1 << 18

# Minimum count and minimum fraction of a candidate term's occurrences that must be in toxic examples.
_MIN_TOXIC_OCCURRENCES = 2
_MIN_TOXIC_SHARE = 0.6

# Early stopping and an L1 penalty both keep rare terms from taking weight for what common terms already explain.
_N_EM_ITERATIONS = 10
_WEIGHT_PENALTY = 0.05
_MIN_WEIGHT = 0.01

# Probability that an example with no matching terms is labelled toxic.
_BACKGROUND_RATE = 0.01


@dropping_intermediates()
def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    exceptions: Collection[str] = HARMLESS_PHRASES,
    max_examples: int = 200_000,
    max_terms: int = 5_000,
) -> Lexicon:
    """Fit a lexicon of at most ``max_terms`` terms to ``labels``, which has ``doc_id`` and ``toxic`` (0 or 1).

    At most ``max_examples`` labelled ids are sampled by hashing the id, which bounds the broadcast size and the
    memory used for fitting. Null ids and null labels are skipped. An id with conflicting labels counts as toxic,
    and an id with several texts uses the lexicographically greatest. Duplicate texts count once. The lexicon is
    empty if there are no toxic examples.
    """
    examples = _examples(docs, labels, max_examples)
    terms = [row.term for row in _candidate_terms(examples, max_terms).collect()]
    candidates = Lexicon(
        dict.fromkeys(sorted(terms), 1.0), exceptions, keeps_accents=True
    )
    weights = zip(candidates.weights, _fit_weights(examples, candidates).tolist())
    return replace(
        candidates,
        weights={term: weight for term, weight in weights if weight >= _MIN_WEIGHT},
    )


@stored_step
def _examples(docs: DataFrame, labels: DataFrame, max_examples: int) -> DataFrame:
    doc_labels = (
        drop_nulls(labels, "doc_id", "toxic")
        .groupBy("doc_id")
        .agg(F.expr("max(int(toxic)) > 0 AS is_toxic"))
    )
    # Downsample first, so that the final top-N task does not receive max_examples rows from every partition.
    hash_bucket = F.pmod(F.xxhash64("doc_id"), F.lit(doc_labels.count() or 1))
    sampled_labels = (
        doc_labels.where(hash_bucket < 2 * max_examples)
        .orderBy(hash_bucket, "doc_id")
        .limit(max_examples)
    )
    labelled_docs = docs.select("doc_id", "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )
    return labelled_docs.groupBy("doc_id", "is_toxic").agg(
        F.max(text_string()).alias("text")
    )


@stored_step
def _candidate_terms(examples: DataFrame, max_terms: int) -> DataFrame:
    normalizer = TextNormalizer(keeps_accents=True)

    def count_words(records: Iterator[tuple]) -> Iterator[tuple]:
        for first_record in records:
            total_counts, toxic_counts = Counter(), Counter()
            for text, is_toxic in chain([first_record], records):
                total_counts.update(words := set(normalizer.words(text)))
                toxic_counts.update(words if is_toxic else ())
                if len(total_counts) >= _WORDS_PER_BATCH:
                    break
            yield from (
                (word, toxic_counts[word], n)
                for word, n in total_counts.items()
                if len(word) <= _MAX_WORD_LENGTH
            )

    def sum_by_term(counts: DataFrame) -> DataFrame:
        return counts.groupBy("term").agg(
            F.sum("n_toxic").alias("n_toxic"), F.sum("n").alias("n")
        )

    distinct_examples = examples.select("text", "is_toxic").distinct()
    word_counts = sum_by_term(
        map_records(
            distinct_examples, count_words, "term string, n_toxic bigint, n bigint"
        )
    )
    stems = (
        word_counts.withColumn(
            "length", F.explode(F.sequence(F.lit(1), F.length("term")))
        )
        .where(F.col("length") >= _MIN_STEM_LENGTH)
        .withColumn("term", F.concat(F.left("term", "length"), F.lit(SUFFIX_WILDCARD)))
    )
    is_candidate = (
        f"n_toxic >= {_MIN_TOXIC_OCCURRENCES} AND n_toxic >= {_MIN_TOXIC_SHARE} * n"
    )
    candidates = materialize(word_counts.union(sum_by_term(stems)).where(is_candidate))

    # Prune stems with the same counts as a more specific term, since they would only add matches on unseen words.
    parent_prefix = F.regexp_replace("term", rf".[{SUFFIX_WILDCARD}]\z", "")
    redundant_stems = candidates.withColumn(
        "term", F.concat(parent_prefix, F.lit(SUFFIX_WILDCARD))
    )
    pruned = candidates.join(redundant_stems, candidates.columns, "left_anti")
    return pruned.orderBy(F.expr("n_toxic * n_toxic / n").desc(), "term").limit(
        max_terms
    )


def _fit_weights(examples: DataFrame, candidates: Lexicon) -> np.ndarray:
    """Fit term weights to the labels by expectation maximisation, which keeps the weights non-negative.

    Each iteration distributes responsibility for every toxic example across its terms, then divides each term's
    responsibility by its total density. Non-toxic examples contribute only through those totals, so only the toxic
    ones are collected to the driver.
    """
    matcher = LexiconMatcher(candidates)
    term_to_index = {term: index for index, term in enumerate(candidates.weights)}

    def match_terms(text: str) -> tuple[list[tuple]]:
        return (
            [
                (term_to_index[term], density)
                for term, density in matcher.densities(text).items()
            ],
        )

    matched = with_computed_columns(
        examples,
        match_terms,
        [F.col("text")],
        "hits array<struct<term int, density double>>",
    )
    hits = materialize(
        matched.select(
            F.xxhash64("text").alias("example"), "is_toxic", F.inline("hits")
        ).distinct()
    )
    penalized_totals = np.full(len(term_to_index), _WEIGHT_PENALTY)
    for term, total in hits.groupBy("term").sum("density").collect():
        penalized_totals[term] += total

    toxic_hits = (
        hits.where("is_toxic")
        .toArrow()
        .sort_by([("example", "ascending"), ("term", "ascending")])
    )
    term_indices = toxic_hits["term"].to_numpy()
    densities = toxic_hits["density"].to_numpy()
    _, example_indices = np.unique(
        toxic_hits["example"].to_numpy(), return_inverse=True
    )
    weights = np.ones(len(term_to_index))
    for _ in range(_N_EM_ITERATIONS):
        scores = -np.expm1(
            -_BACKGROUND_RATE
            - np.bincount(example_indices, weights[term_indices] * densities)
        )
        weights *= (
            np.bincount(term_indices, densities / scores[example_indices], len(weights))
            / penalized_totals
        )
    return weights.round(6)

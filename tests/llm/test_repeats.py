import random

import duckdb
import numpy as np
import pytest

from samplegate.llm import queries, suffix_arrays, suffix_trees
from tests.builders import get_sample_folder
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    documents,
    make_edge_case_documents,
    make_random_text,
    rank_of,
    split_into_words,
)

parametrize_methods = pytest.mark.parametrize(
    "method", [suffix_trees, suffix_arrays], ids=["trees", "arrays"]
)


def brute_force_span_dedup(rows, min_words):
    """Yield (doc_id, remaining words, word count, removed positions) per row by indexing every sliding window."""

    def get_windows(words):
        return [
            tuple(words[i : i + min_words]) for i in range(len(words) - min_words + 1)
        ]

    first_rank = {}
    for doc_id, text in sorted(rows, key=lambda row: rank_of(row[0])):
        for window in get_windows(split_into_words(text)):
            first_rank.setdefault(window, rank_of(doc_id))
    for doc_id, text in rows:
        words = split_into_words(text)
        starts = (
            i
            for i, window in enumerate(get_windows(words))
            if first_rank[window] < rank_of(doc_id)
        )
        removed = {
            position for start in starts for position in range(start, start + min_words)
        }
        yield doc_id, [word for i, word in enumerate(words) if i not in removed], len(
            words
        ), sorted(removed)


def outcome(result):
    for row in result.collect():
        removed = [position for span in row.removed_spans for position in range(*span)]
        assert len(removed) == row.n_removed
        yield row.doc_id, split_into_words(row.text), row.n_words, removed


@pytest.mark.parametrize("query", [queries.substring_dedup, queries.suffix_array_dedup])
def test_queries_match_reference_sql(spark, query):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{get_sample_folder()}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(
            queries.load_sql("words_outside_repeated_windows")
        ).fetchall()
    assert any(0 < n_removed < n_words for _, n_words, n_removed, _ in expected)
    assert_same_rows(query(spark, get_sample_folder()), expected)


@parametrize_methods
def test_handles_edge_cases_and_passages_near_min_length(spark, method):
    passage = make_random_text("passage", 51).split()
    rows = make_edge_case_documents() + [
        (100, " ".join(passage)),
        (101, "  before\n" + "\t".join(passage[:50]) + "\r\nafter  it "),
        (102, f"short {' '.join(passage[:49])} of one"),
        (103, " ".join(passage).upper()),
        (104, f"{make_random_text('own', 60)} {make_random_text('own', 60)}"),
    ]
    result = method.remove_repeats(documents(spark, rows))
    assert_same_rows(outcome(result), brute_force_span_dedup(rows, 50))
    texts = dict(
        result.where("doc_id IN (1, 3, 101, 102, 104)")
        .select("doc_id", "text")
        .collect()
    )
    assert texts.pop(101) == "  before\nafter  it "
    assert texts.items() <= set(rows)


@parametrize_methods
@pytest.mark.parametrize(("min_words", "task_size"), [(1, 1000), (7, 40), (12, 3)])
def test_matches_brute_force_with_small_tasks_and_hot_windows(
    spark, many_partitions, method, min_words, task_size
):
    rng = random.Random(min_words)
    hot_passage = make_random_text("hot", 20, 3)
    texts = [
        f"{make_random_text(n, rng.randrange(40), 2)} {hot_passage * (n % 3 == 0)} {make_random_text(-n, 9, 50)}"
        for n in range(150)
    ]
    rows = [(rng.randrange(120), text) for text in texts]
    result = method.remove_repeats(documents(spark, rows), min_words, task_size)
    assert_same_rows(outcome(result), brute_force_span_dedup(rows, min_words))


def test_prefix_is_extended_only_until_within_max_suffixes(spark):
    texts = (
        [f"a {n} x x" for n in range(3)]
        + [f"b {n % 2} x {n}" for n in range(6)]
        + ["c c c c"] * 4
    )
    passages = spark.createDataFrame(
        [(0, 4, text.encode()) for text in texts], ["passage_key", "n_words", "passage"]
    )
    hot_prefixes = suffix_trees.estimate_hot_prefixes(
        passages, min_words=4, max_suffixes=3
    )
    labels = np.hstack(
        [suffix_trees.compute_edge_labels(text.encode(), 4) for text in texts]
    )
    prefixes, is_hot = suffix_trees.find_shortest_prefixes(labels, hot_prefixes)
    groups = sorted(
        np.flatnonzero(prefixes == prefix).tolist() for prefix in set(prefixes)
    )
    assert groups == [[0, 1, 2], [3, 5, 7], [4, 6, 8], [9, 10, 11, 12]]
    assert np.flatnonzero(is_hot).tolist() == groups[-1]


def test_deepest_nodes_group_suffixes_with_equal_paths():
    paths = np.array([[1, 5, 7], [2, 5, 7], [1, 5, 7], [1, 5, 8], [2, 6, 7], [2, 6, 7]])
    suffixes, nodes = suffix_trees.find_deepest_nodes(paths.T)
    assert sorted(sorted(suffixes[nodes == node]) for node in set(nodes)) == [
        [0, 2],
        [4, 5],
    ]

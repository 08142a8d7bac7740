import random
import re
from itertools import combinations

import numpy as np
import pytest

from samplegate.llm import queries
from samplegate.llm.minhash import MinHash, drop_near_duplicates, group_near_duplicates
from samplegate.llm.tables import read_table
from tests.builders import get_sample_folder
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    component_ids,
    documents,
    make_edge_case_documents,
    make_random_text,
    split_into_words,
    write_tables,
)


def get_shingles(text):
    words = split_into_words(
        re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} - {()}


def brute_force_dedup(rows, threshold_percent):
    shingle_sets = [get_shingles(text) for _, text in rows]

    def is_near_duplicate(i, j):
        n_shared = len(shingle_sets[i] & shingle_sets[j])
        return n_shared and 100 * n_shared >= threshold_percent * (
            len(shingle_sets[i]) + len(shingle_sets[j]) - n_shared
        )

    ids = [doc_id for doc_id, _ in rows]
    components = component_ids(
        ids,
        (
            pair
            for pair in combinations(range(len(rows)), 2)
            if is_near_duplicate(*pair)
        ),
    )
    return [
        (doc_id, len(shingles), component_id, doc_id == component_id)
        for doc_id, shingles, component_id in zip(ids, shingle_sets, components)
    ]


def test_sample_and_edge_case_documents_match_brute_force(spark, tmp_path):
    samples = (
        read_table(spark, get_sample_folder("sf0.001"), "documents")
        .selectExpr("doc_id + 1000", "text")
        .collect()
    )
    words = [f"b{n}" for n in range(104)]
    boundary_rows = [
        (20, " ".join(words)),
        (21, " ".join(words[:89]).upper()),
        (22, " ".join(words[16:])),
    ]
    rows = [
        *map(tuple, samples),
        *make_edge_case_documents(),
        *boundary_rows,
        (23, "ONE"),
        (24, "É"),
        (25, "é"),
    ]
    result = queries.minhash_near_dedup(
        spark, write_tables(spark, tmp_path, documents=rows)
    )
    assert (
        result.schema.simpleString()
        == "struct<doc_id:bigint,n_shingles:bigint,component_id:bigint,kept:boolean>"
    )
    expected = brute_force_dedup(rows, 85)
    assert {
        (21, 85, 20, False),
        (22, 84, 22, True),
        (23, 1, 4, False),
        (25, 1, 25, True),
    } <= set(expected)
    assert_same_rows(result, expected)


@pytest.mark.parametrize("tile_shingles", [2_000, 1 << 18])
def test_finds_all_links_when_bucket_members_differ_from_representative(
    spark, many_partitions, tile_shingles
):
    rng = random.Random(1)
    variants = [make_random_text("family", 120).split()]
    for i in range(300):
        words = rng.choice(variants[:40] if i % 2 else variants).copy()
        for _ in range(rng.randint(1, 3)):
            words[rng.randrange(120)] = f"edit{rng.randrange(3)}"
        variants.append(words)
    rows = list(zip(rng.sample(range(10_000), len(variants)), map(" ".join, variants)))
    expected = brute_force_dedup(rows, 85)
    assert 20 < sum(is_kept for *_, is_kept in expected) < 250
    assert_same_rows(
        group_near_duplicates(documents(spark, rows), MinHash(0.85), tile_shingles),
        expected,
    )


@pytest.mark.parametrize("n_words", [6, 40, 2000])
def test_densified_signature_collision_rate_matches_jaccard_similarity(n_words):
    minhash = MinHash(shingle_words=1)
    collision_rates = []
    for trial in range(100):
        words = [f"{trial}-{n}".encode() for n in range(n_words)]
        full_signature, half_signature = (
            minhash.signature(minhash.shingles(b" ".join(subset)))
            for subset in (words, words[::2])
        )
        collision_rates.append(np.mean(full_signature == half_signature))
    assert (
        np.mean(collision_rates) == pytest.approx(0.5, abs=0.015)
        and np.std(collision_rates) < 0.06
    )


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    text = make_random_text(1, 200)
    other_text = make_random_text(2, 200)
    rows = [
        (3, text),
        (3, text),
        (3, f"{text} x"),
        (9, text),
        (None, other_text),
        (None, f"{other_text} x"),
        (1, ""),
        (2, None),
    ]
    deduped = drop_near_duplicates(documents(spark, rows))
    assert_same_rows(deduped.select("doc_id"), [(1,), (2,), (3,), (None,)])

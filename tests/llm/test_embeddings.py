import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from samplegate.llm import queries
from samplegate.llm.embeddings import group_near_duplicates
from samplegate.llm.tables import read_table
from tests.builders import get_sample_folder
from tests.compare import assert_same_rows
from tests.costs import measure_shuffle
from tests.llm.corpora import component_ids

SCHEMA = "vec_id bigint, embedding array<double>"


def unit(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def make_vectors_at_cosine(rng, vectors, cosine):
    noise = rng.standard_normal(vectors.shape)
    orthogonal = unit(noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors)
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def brute_force_dedup(ids, vectors):
    is_similar = unit(vectors) @ unit(vectors).T >= 0.9
    components = component_ids(ids, zip(*np.nonzero(np.triu(is_similar, 1))))
    return [
        (vec_id, int(n) - 1, component_id, vec_id == component_id)
        for vec_id, n, component_id in zip(ids, is_similar.sum(axis=1), components)
    ]


def test_sample_vectors_match_brute_force(spark):
    ids, vectors, _ = zip(
        *read_table(spark, get_sample_folder("sf0.1"), "embeddings").collect()
    )
    result = queries.embedding_near_dedup(spark, get_sample_folder("sf0.1"))
    assert (
        result.schema.simpleString()
        == "struct<vec_id:bigint,n_links:bigint,component_id:bigint,kept:boolean>"
    )
    assert_same_rows(result, brute_force_dedup(ids, np.array(vectors)))


@pytest.mark.parametrize("block_size", [7, 1024])
def test_link_counts_are_exact_for_tight_and_loose_clusters(
    spark, many_partitions, block_size
):
    rng = np.random.default_rng(2)
    centres = unit(rng.standard_normal((3, 64)))
    cluster_specs = [
        (0, 300, 0.999),
        (0, 40, 0.96),
        (1, 120, 0.95),
        (2, 60, 0.99),
        (2, 50, 1.0),
    ]
    clusters = [
        make_vectors_at_cosine(rng, np.tile(centres[centre], (size, 1)), cosine)
        for centre, size, cosine in cluster_specs
    ]
    vectors = np.concatenate([*clusters, rng.standard_normal((300, 64))])
    ids = rng.permutation(len(vectors)).tolist()
    embeddings = spark.createDataFrame(list(zip(ids, vectors.tolist())), SCHEMA)
    assert_same_rows(
        group_near_duplicates(embeddings, recall=1, block_size=block_size),
        brute_force_dedup(ids, vectors),
    )


def test_finds_pairs_just_above_threshold_and_none_below(spark):
    rng = np.random.default_rng(3)
    # Deliberately anisotropic: most of each vector's norm is in the first half of its dimensions.
    originals = unit(rng.standard_normal((2000, 64)) * np.repeat([1, 0.3], 32))
    neighbours = make_vectors_at_cosine(
        rng, originals, np.repeat([[0.900001], [0.899999]], 1000, axis=0)
    )
    embeddings = spark.createDataFrame(
        list(enumerate(np.concatenate([originals, neighbours]).tolist())), SCHEMA
    )
    dropped = group_near_duplicates(embeddings).where("NOT kept").collect()
    assert all(
        row.component_id == row.vec_id - 2000 < 1000 and row.n_links == 1
        for row in dropped
    )
    assert len(dropped) >= 970


def test_handles_edge_case_vectors(spark):
    nan, inf = float("nan"), float("inf")
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, nan],
        [1.0, inf],
        [1.0, -inf],
    ]
    invalid_rows = list(enumerate(invalid_vectors * 2, 100))
    rows = [
        (5, [1.0, 0.0]),
        (5, [1.0, 0.0]),
        (None, [1e300, 1e299]),
        (4, [1e-300, -0.0]),
        (3, [-1.0, 0.0]),
    ]
    mixed_dimension_rows = [
        (1, [1.0, 0.0, 0.0]),
        (None, [0.0, 1.0, 0.0]),
        (7, [2.0]),
        (8, [3.0]),
        (9, [-1.0]),
    ]
    assert_same_rows(
        group_near_duplicates(
            spark.createDataFrame(invalid_rows + rows + mixed_dimension_rows, SCHEMA)
        ),
        [(vec_id, 0, vec_id, True) for vec_id in [*range(100, 114), 3, 1, None, 9]]
        + [
            (5, 3, 4, False),
            (5, 3, 4, False),
            (None, 3, 4, False),
            (4, 3, 4, True),
            (7, 1, 7, True),
            (8, 1, 7, False),
        ],
    )


def test_unrelated_vectors_are_not_shuffled_per_filter_or_candidate_pair(tmp_path):
    vectors = np.random.default_rng(5).standard_normal((4000, 64)).astype(np.float32)
    pq.write_table(
        pa.table({"vec_id": range(4000), "embedding": list(vectors)}),
        tmp_path / "embeddings.parquet",
    )
    metrics = measure_shuffle(queries.embedding_near_dedup, tmp_path, tmp_path)
    assert_same_rows(
        metrics.rows, [(vec_id, 0, vec_id, True) for vec_id in range(4000)]
    )
    assert metrics.shuffled_bytes < 8 * vectors.nbytes


def test_multi_pass_join_finds_all_links(spark, monkeypatch):
    monkeypatch.setattr("samplegate.llm.filter_join._MIN_PASS_BYTES", 0)
    monkeypatch.setattr("samplegate.llm.embeddings._MIN_VECTORS_PER_PASS", 1000)
    rng = np.random.default_rng(6)
    originals = unit(rng.standard_normal((200, 64)))
    cluster = make_vectors_at_cosine(rng, np.tile(originals[0], (80, 1)), 0.95)
    vectors = np.concatenate(
        [originals, make_vectors_at_cosine(rng, originals, 0.96), cluster]
    )
    ids = list(range(len(vectors)))
    embeddings = spark.createDataFrame(list(zip(ids, vectors.tolist())), SCHEMA)
    assert_same_rows(
        group_near_duplicates(embeddings, recall=1), brute_force_dedup(ids, vectors)
    )

"""Test that shared operators give exact results when groups span many partitions, and that skewed keys are split."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from samplegate.operators.components import connected_components
from samplegate.operators.frames import count_rows, lookup
from samplegate.operators.lifetimes import resolve_snapshot_lookups
from samplegate.operators.ordering import (
    with_row_number,
    with_lag,
    with_rank,
    with_exclusive_cumsum,
)
from samplegate.operators.submission_checks import count_required_nulls
from samplegate.operators.validation import collect_manifest_findings
from samplegate.operators.vocabulary import Vocabulary
from samplegate.queries import all_queries
from samplegate.runtime.tasks import repartition_for_parallelism
from samplegate.sources.tables import Tables
from tests.bruteforce.analysis import components
from tests.builders import rows_of, sample
from tests.compare import assert_same_rows


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which half of the rows have a null key."""
    return spark.range(3000, numPartitions=8).selectExpr(
        "id",
        "IF(id % 2 = 0, NULL, id % 50) AS key",
        "nullif(hash(id) % 40, 3) AS value",
    )


def get_query_plan(df, capsys):
    df.explain()
    return capsys.readouterr().out


@pytest.mark.parametrize("group", [["key"], []])
def test_ordering_operators_match_builtin_window_functions(
    skewed, many_partitions, group
):
    actual = with_row_number(skewed, group, ["id"], "position")
    actual = with_lag(actual, group, ["id"], "id", "previous")
    actual = with_exclusive_cumsum(actual, group, ["id"], F.col("value"), "total")
    actual = with_rank(actual, group, "value", "rank", descending=True)

    window = Window.partitionBy(*group or [F.lit(0)]).orderBy("id")
    expected = skewed.select(
        "*",
        F.row_number().over(window),
        F.lag("id").over(window),
        F.zeroifnull(
            F.sum("value").over(window.rowsBetween(Window.unboundedPreceding, -1))
        ),
        F.rank().over(window.orderBy(F.desc_nulls_last("value"))),
    )
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("max_edges_per_chunk", [1, 40, 10_000])
def test_connected_components_are_independent_of_chunk_size(
    spark, many_partitions, max_edges_per_chunk
):
    rng = random.Random(1)
    chain = rng.sample(range(300), 300)
    graphs = {
        "chain": list(zip(chain, chain[1:])),
        "hub": [(150, leaf) for leaf in range(300) if leaf != 150],
        "sparse": [tuple(rng.sample(range(400), 2)) for _ in range(220)],
        "small": [(1, 2), (2, 1), (2, 3), (3, 1), (7, 8)],
    }
    edges = [
        (scope, *edge) for scope, graph_edges in graphs.items() for edge in graph_edges
    ]
    expected = [
        (scope, node, min(members))
        for scope, graph_edges in graphs.items()
        for members in components(graph_edges)
        for node in members
    ]
    edges_df = spark.createDataFrame(
        [*edges, ("small", 9, 9)], "scope string, node int, other int"
    )
    assert_same_rows(connected_components(edges_df, max_edges_per_chunk), expected)


def test_join_to_own_aggregate_splits_skewed_key(skewed, settings, capsys):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    joined = lookup(skewed, count_rows(skewed, ["key"]), ["key"], match_nulls=True)
    assert {row.n_rows for row in joined.collect() if row.key is None} == {1500}
    assert "skew=true" in get_query_plan(joined, capsys)


def test_example_rows_are_limited_before_shuffle(make_tables, capsys):
    rows = rows_of(
        1, *(sample(participant, diagnosis=None) for participant in range(50))
    )
    null_counts = count_required_nulls(
        make_tables(submitted_samples=rows).submitted_samples
    )
    assert_same_rows(null_counts, [(1, "diagnosis", 50, 50, list(range(2, 32)))])
    assert "30, Partial" in get_query_plan(null_counts, capsys)


def test_joined_and_inlined_vocabularies_give_same_findings(messy):
    inlined, joined = (
        collect_manifest_findings(
            messy.submissions,
            messy.submitted_samples,
            Vocabulary(messy.vocabularies, inline_limit),
        )
        for inline_limit in (10_000, 5)
    )
    assert_same_rows(joined, inlined)


@pytest.mark.parametrize(
    "name",
    [
        "submission_findings",
        "conflict_verdicts",
        "history_key_clashes",
        "master_registry_gaps",
        "unmatched_ids",
    ],
)
def test_checks_use_equi_joins_avoid_python_udfs_and_prune_columns(
    spark, messy, capsys, name
):
    all_queries()[name](spark, messy.folder).explain("formatted")
    plan = capsys.readouterr().out
    forbidden_terms = [
        "Cartesian",
        "NestedLoop",
        "SinglePartition",
        "Python",
        "Arrow",
        "remarks:string",
    ]
    assert [term for term in forbidden_terms if term in plan] == []


def test_partition_count_scales_with_input_size(spark):
    n_partitions_small, n_partitions_large = (
        repartition_for_parallelism(spark.range(10), n_bytes).rdd.getNumPartitions()
        for n_bytes in (0, 64 << 30)
    )
    assert (
        n_partitions_small == max(8, spark.sparkContext.defaultParallelism)
        and n_partitions_large == 1024
    )


def test_reading_tables_leaves_session_config_unchanged(spark, messy):
    session = spark.newSession()
    Tables(session, messy.folder).studies.count()
    assert session.conf.get("spark.sql.sources.fileCompressionFactor", None) is None


def test_large_lookup_result_is_spread_across_partitions(
    spark, many_partitions, settings
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    id_exprs = (
        f"string(id) AS {name}"
        for name in ("sample_id", "global_sample_id", "clinical_id")
    )
    validity_exprs = "IF(id < 10, 5, 1) AS since", "IF(id < 30, 7, NULL) AS until"
    lifetimes = spark.range(300_000).selectExpr(
        "0 AS base_version", "'ASH' AS study", *id_exprs, *validity_exprs
    )
    snapshots = spark.range(9).selectExpr(
        "'a' AS snapshot_label", "id AS version_no", "0 AS base_version", "id AS turn"
    )
    lookups = spark.createDataFrame(
        [
            (1, "a", 5, None),
            (2, "a", 8, "ASH"),
            (3, "a", 1, None),
            (4, "a", 5, "ELM"),
            (5, "b", 5, "ASH"),
        ],
        ["lookup_id", "snapshot_label", "version_no", "study"],
    )
    lookup_results = resolve_snapshot_lookups(lookups, snapshots, lifetimes).withColumn(
        "task", F.spark_partition_id()
    )
    rows_per_partition = count_rows(
        lookup_results, ["lookup_id", "status", "task"]
    ).groupBy("lookup_id", "status")
    expected_counts = [
        (1, "ok", 299_990),
        (2, "ok", 299_970),
        (3, "empty", 1),
        (4, "empty", 1),
        (5, "unknown_snapshot", 1),
    ]
    assert_same_rows(
        rows_per_partition.agg(F.sum("n_rows"), F.max("n_rows") < 150_000),
        [(*row, True) for row in expected_counts],
    )

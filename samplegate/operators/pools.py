"""Pools combine each submission with its family's history without duplicating that history.

A pool is a table of samples with a ``study_family`` and a ``submission_id``. Submitted rows have their
submission's id. History rows appear once per family with a null id. A submission's combined rows are its
own plus its family's history, but joining the two would explode the row count for a large family with many
submissions, so these helpers aggregate the history once and merge the result into each submission's aggregate.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from samplegate.functions.spans import merge_ranges
from samplegate.operators.families import with_family
from samplegate.operators.frames import lookup, bloom_prefilter, union_all
from samplegate.runtime.scratch import materialize

OWNER_KEY = ("study_family", "submission_id")


def build_pool(
    submissions: DataFrame, rows: DataFrame, history: DataFrame
) -> DataFrame:
    """Union the ``rows`` of ``submissions`` with the ``history`` rows of their ``study_family``."""
    submission_families = submissions.select(*OWNER_KEY)
    history_rows = lookup(
        history,
        submission_families.select("study_family").distinct(),
        ["study_family"],
        "left_semi",
    )
    return union_all([rows.join(submission_families, "submission_id"), history_rows])


def build_participant_pool(
    submissions: DataFrame, rows: DataFrame, master: DataFrame, studies: DataFrame
) -> DataFrame:
    """Union all submitted rows with the master rows of the same participant and family."""
    submitted_rows = rows.join(
        with_family(submissions, studies).select(*OWNER_KEY), "submission_id"
    )
    participant_key = ["study_family", "participant_id"]
    # Materialize so that Spark knows the size and can broadcast a small set instead of shuffling the master.
    participants = materialize(submitted_rows.select(*participant_key).distinct())
    return union_all(
        [
            submitted_rows,
            with_family(master, studies).join(
                participants, participant_key, "left_semi"
            ),
        ]
    )


def filter_submitted_rows(pool: DataFrame) -> DataFrame:
    return pool.where("submission_id IS NOT NULL")


def filter_history_rows(pool: DataFrame) -> DataFrame:
    return pool.where("submission_id IS NULL")


def expand_pool(
    pool: DataFrame, targets: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Join each row of ``targets`` to the matching rows of its submission and of its family's history.

    ``targets`` must have ``study_family``, ``submission_id`` and ``keys``; other columns are passed through.
    """
    if keys:
        pool = bloom_prefilter(pool, targets, ["study_family", *keys])
    submitted_rows = filter_submitted_rows(pool).join(targets, [*OWNER_KEY, *keys])
    history_rows = (
        filter_history_rows(pool)
        .drop("submission_id")
        .join(targets, ["study_family", *keys])
    )
    return submitted_rows.unionByName(history_rows)


def aggregate_groups(
    rows: DataFrame,
    keys: Sequence[str],
    range_aggs: Mapping[str, Column],
    weight: str = "1",
) -> DataFrame:
    """Compute ``n_rows`` and the named range aggregates per group. Each row counts as ``weight`` rows."""
    aliased_aggs = (agg.alias(name) for name, agg in range_aggs.items())
    return rows.groupBy(*keys).agg(F.expr(f"sum({weight}) AS n_rows"), *aliased_aggs)


def aggregate_pooled_groups(
    pool: DataFrame,
    keys: Sequence[str],
    range_aggs: Mapping[str, Column],
    weight: str = "1",
) -> DataFrame:
    """Apply ``aggregate_groups`` to each submission's rows combined with its family's history.

    Each group in a submission is aggregated together with the matching history rows, and the history-only
    aggregates are kept as ``history_{name}``. The history's groups are appended with a null ``submission_id``
    and apply to every submission of the family.
    """
    # Struct equality is null-safe, so the history aggregate is joined without another shuffle.
    keyed_pool = pool.withColumn("_group", F.struct("study_family", *keys))
    submission_stats = aggregate_groups(
        filter_submitted_rows(keyed_pool),
        ["_group", "submission_id"],
        range_aggs,
        weight,
    )
    history_stats = aggregate_groups(
        filter_history_rows(keyed_pool), ["_group"], range_aggs, weight
    )
    prefixed_history = history_stats.withColumnsRenamed(
        {name: f"history_{name}" for name in ("n_rows", *range_aggs)}
    )
    merged_ranges = {name: merge_ranges(name, f"history_{name}") for name in range_aggs}
    combined_stats = submission_stats.join(
        prefixed_history, "_group", "left"
    ).withColumns(
        {"n_rows": F.expr("n_rows + coalesce(history_n_rows, 0)"), **merged_ranges}
    )
    return union_all(
        df.select("_group.*", "*").drop("_group")
        for df in (combined_stats, history_stats)
    )

"""Detect and report conflicts: participants whose samples disagree on a column. Null counts as a value."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from samplegate.functions.ids import (
    ReplicateOrder,
    replicate_sort_key,
    extract_study_code,
)
from samplegate.functions.spans import has_multiple_values, min_max_range
from samplegate.functions.text import string_array, to_number
from samplegate.operators.frames import lookup, bloom_prefilter, union_all, drop_nulls
from samplegate.operators.ordering import with_rank
from samplegate.operators.pools import (
    OWNER_KEY,
    expand_pool,
    aggregate_pooled_groups,
    filter_submitted_rows,
)
from samplegate.runtime.scratch import materialize
from samplegate.template import AGE_COLUMNS, MANIFEST_COLUMNS, RAW_COLUMN_BY_CODED

CONFLICT_KEY = ["submission_id", "column_name", "participant_id"]

# The long report includes the id columns for every sample, and the context columns for study design conflicts.
SAMPLE_ID_COLUMNS = (
    "global_sample_id",
    "participant_id",
    "sample_id",
    "clinical_id",
    "manifest_id",
)
DESIGN_COLUMNS = ("study_type", "phenotype")
DESIGN_CONTEXT_COLUMNS = ("study_arm", "study_type", "diagnosis", "phenotype")


def get_report_columns(compared_columns: Sequence[str]) -> list[str]:
    """Return the manifest columns needed to find and report conflicts in ``compared_columns``."""
    if (
        not compared_columns
        or not set(compared_columns) <= set(MANIFEST_COLUMNS)
        or len(set(compared_columns)) < len(compared_columns)
    ):
        raise ValueError(
            f"Expected distinct manifest columns to compare, got {list(compared_columns)}"
        )
    return list(
        dict.fromkeys(
            [
                *SAMPLE_ID_COLUMNS,
                "replicate_no",
                *DESIGN_CONTEXT_COLUMNS,
                *RAW_COLUMN_BY_CODED.values(),
                *compared_columns,
            ]
        )
    )


def find_conflicts(
    pool: DataFrame, columns: Sequence[str], counted: str = "true"
) -> DataFrame:
    """Return each ``participant_id`` and ``column_name`` with multiple values across a submission and its history.

    The result is pooled: history-only conflicts have a null ``submission_id``. ``is_new`` is true if
    the history alone has no conflict. Rows that fail the SQL predicate ``counted`` still associate their
    participant with the submission, but contribute no values. Ages are compared numerically.
    """
    normalized_ages = {
        column: F.coalesce((to_number(column) + 0.0).cast("string"), column)
        for column in columns
        if column in AGE_COLUMNS
    }
    samples = drop_nulls(pool, "participant_id").withColumns(normalized_ages)
    value_ranges = {
        f"span_{column}": min_max_range(column, counted) for column in columns
    }
    participants = aggregate_pooled_groups(samples, ["participant_id"], value_ranges)
    column_checks = (
        F.struct(
            F.lit(column).alias("column_name"),
            has_multiple_values(f"span_{column}").alias("is_conflict"),
            (~has_multiple_values(f"history_span_{column}")).alias("is_new"),
        )
        for column in columns
    )
    check_results = participants.select(
        *OWNER_KEY, "participant_id", F.inline(F.array(*column_checks))
    )
    return check_results.where("is_conflict").drop("is_conflict")


def find_duplicate_replicates(pool: DataFrame, conflicts: DataFrame) -> DataFrame:
    """Return the participants in ``conflicts`` with a duplicate ``replicate_no`` across submission and history.

    The result is pooled like ``conflicts``. Their samples cannot be ordered, so no value can be proposed.
    """
    participant_key = ["study_family", "participant_id"]
    conflicting_participants = conflicts.select(*OWNER_KEY, "participant_id").distinct()
    samples = lookup(
        bloom_prefilter(pool, conflicts, participant_key),
        conflicts.select(*participant_key).distinct(),
        participant_key,
        "left_semi",
    )
    duplicates = aggregate_pooled_groups(
        samples, ["participant_id", "replicate_no"], {}
    ).where("n_rows > 1")
    duplicate_sources = duplicates.selectExpr(
        *participant_key, "submission_id AS source"
    ).distinct()
    # A duplicate counts whether it involves the submission or occurs only in the history.
    candidate_sources = conflicting_participants.withColumn(
        "source", F.explode(F.expr("array_distinct(array(submission_id, NULL))"))
    )
    return (
        lookup(
            candidate_sources,
            duplicate_sources,
            [*participant_key, "source"],
            "left_semi",
            match_nulls=True,
        )
        .drop("source")
        .distinct()
    )


def column_verdicts(
    submissions: DataFrame, conflicts: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return ``PASS`` or ``FAIL`` per submission and compared column, with total and new conflict counts."""
    key = ["submission_id", "column_name"]
    per_column = filter_submitted_rows(conflicts).groupBy(*key)
    counts = per_column.agg(
        F.count("*").alias("n_conflicts"), F.count_if("is_new").alias("n_new")
    )
    return (
        submissions.select(
            "submission_id", F.explode(string_array(columns)).alias("column_name")
        )
        .join(counts, key, "left")
        .fillna(0, ["n_conflicts", "n_new"])
        .selectExpr(
            *key,
            "IF(n_conflicts > 0, 'FAIL', 'PASS') AS verdict",
            "n_conflicts",
            "n_new",
        )
    )


def wide_report(
    pool: DataFrame,
    conflicts: DataFrame,
    columns: Sequence[str],
    order: ReplicateOrder = "text",
) -> DataFrame:
    """Return one row per submission conflict, with each replicate's value and the last as ``replacing_value``.

    Participants with duplicate replicates get the status ``repeated_replicate`` and no values. They are
    filtered out before ``collect_list``, so each array holds one element per distinct replicate.
    """
    conflicts = filter_submitted_rows(conflicts).drop("is_new")
    duplicates = find_duplicate_replicates(pool, conflicts).withColumn(
        "status", F.lit("repeated_replicate")
    )
    conflicts_with_status = materialize(
        lookup(conflicts, duplicates, [*OWNER_KEY, "participant_id"]).fillna(
            "ok", ["status"]
        )
    )
    pivoted = pivot_values_by_replicate(
        pool,
        conflicts_with_status.where("status = 'ok'").drop("status"),
        columns,
        order,
    )
    duplicate_rows = conflicts_with_status.where("status != 'ok'").select(
        *CONFLICT_KEY, "status", extract_study_code().alias("study")
    )
    return union_all([pivoted, duplicate_rows])


def pivot_values_by_replicate(
    pool: DataFrame,
    conflicts: DataFrame,
    columns: Sequence[str],
    order: ReplicateOrder = "text",
) -> DataFrame:
    """Build ``wide_report`` rows for submission conflicts. Assumes no participant has duplicate replicates."""
    sample_struct = F.struct(
        replicate_sort_key(order),
        "replicate_no",
        _value_by_column_name({c: c for c in columns}).alias("value"),
    )
    per_conflict = expand_pool(pool, conflicts, ["participant_id"]).groupBy(
        *CONFLICT_KEY
    )
    return per_conflict.agg(
        F.sort_array(F.collect_list(sample_struct)).alias("samples")
    ).select(
        *CONFLICT_KEY,
        F.lit("ok").alias("status"),
        F.col("samples.replicate_no").alias("replicates"),
        F.col("samples.value").alias("replicate_values"),
        F.element_at("samples.value", -1).alias("replacing_value"),
        extract_study_code().alias("study"),
    )


def long_report(
    pool: DataFrame, conflicts: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return ``get_conflict_samples`` rows with a ``sort_rank`` by ``global_sample_id`` per submission and column."""
    partition_key = ["submission_id", "column_name"]
    ranked = with_rank(
        materialize(get_conflict_samples(pool, conflicts, columns)),
        partition_key,
        "global_sample_id",
        "sort_rank",
    )
    return ranked.select(
        *partition_key,
        "sort_rank",
        *SAMPLE_ID_COLUMNS,
        "raw_value",
        "checked_value",
        *DESIGN_CONTEXT_COLUMNS,
    )


def get_conflict_samples(
    pool: DataFrame, conflicts: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return one row per submission conflict and participant sample, with the context needed to resolve it."""
    is_design_column = F.col("column_name").isin(*DESIGN_COLUMNS)
    detail_columns = [
        _value_by_column_name(RAW_COLUMN_BY_CODED).alias("raw_value"),
        _value_by_column_name({column: column for column in columns}).alias(
            "checked_value"
        ),
        *(
            F.when(is_design_column, F.col(column)).alias(column)
            for column in DESIGN_CONTEXT_COLUMNS
        ),
    ]
    samples = expand_pool(pool, filter_submitted_rows(conflicts), ["participant_id"])
    return samples.select(
        "submission_id", "column_name", *SAMPLE_ID_COLUMNS, *detail_columns
    )


def _value_by_column_name(column_mapping: Mapping[str, str]) -> Column:
    """Select the source column that ``column_mapping`` gives for the row's ``column_name``, or null if unmapped."""
    when_clauses = " ".join(
        f"WHEN '{name}' THEN {source}" for name, source in column_mapping.items()
    )
    return F.expr(f"CASE column_name {when_clauses} END")

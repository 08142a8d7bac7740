"""Detection and resolution of conflicts between a participant's samples across the whole master sheet."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from samplegate.functions.ids import (
    ReplicateOrder,
    parse_replicate_number,
    replicate_sort_key,
    extract_study_code,
)
from samplegate.functions.spans import any_column_varies
from samplegate.functions.text import nulls_last_key, to_number
from samplegate.operators.frames import count_rows, lookup, drop_nulls
from samplegate.template import LIFE_EVENT_AGE_COLUMNS, TRAIT_COLUMNS

_PARTICIPANT_COLUMN_KEY = ["participant_id", "column_name"]


def find_participant_conflicts(
    samples: DataFrame,
    columns: Sequence[str] = TRAIT_COLUMNS,
    order: ReplicateOrder = "text",
) -> DataFrame:
    """Return each participant and column with conflicting values, proposing the last replicate's value."""
    inconsistent_samples = _filter_inconsistent_participants(
        samples, columns
    ).withColumn("turn", replicate_sort_key(order))
    return (
        inconsistent_samples.unpivot(
            ["participant_id", "turn"], list(columns), "column_name", "value"
        )
        .groupBy(*_PARTICIPANT_COLUMN_KEY, "value")
        .agg(F.count("*").alias("n_samples"), F.max("turn").alias("turn"))
        .groupBy(*_PARTICIPANT_COLUMN_KEY)
        .agg(
            F.count("*").alias("n_values"),
            F.sum("n_samples").alias("n_samples"),
            F.max_by("value", F.struct("turn", nulls_last_key("value"))).alias(
                "replacing_value"
            ),
        )
        .where("n_values > 1")
        .select(
            *_PARTICIPANT_COLUMN_KEY,
            extract_study_code().alias("study"),
            "n_values",
            "n_samples",
            "replacing_value",
        )
    )


def find_age_conflicts(samples: DataFrame) -> DataFrame:
    """Return each participant and life event with numerically different ages. Non-numeric text is ignored."""
    return (
        _filter_inconsistent_participants(samples, LIFE_EVENT_AGE_COLUMNS)
        .unpivot("participant_id", LIFE_EVENT_AGE_COLUMNS, "column_name", "text")
        .withColumn("years", to_number("text"))
        .where("text IS NULL OR years IS NOT NULL")
        .select(*_PARTICIPANT_COLUMN_KEY, "years")
        .distinct()
        .groupBy(*_PARTICIPANT_COLUMN_KEY)
        .agg(
            F.count("*").alias("n_values"),
            F.min("years").alias("min_age"),
            F.max("years").alias("max_age"),
            F.bool_or(F.isnull("years")).alias("has_null"),
        )
        .where("n_values > 1")
    )


def replicate_numbering(samples: DataFrame) -> DataFrame:
    """Return participants with invalid, duplicate or skipped replicate numbers.

    Also includes participants whose last replicate differs between text and numeric sort order.
    """
    numbered = drop_nulls(samples, "participant_id").withColumn(
        "number", parse_replicate_number()
    )
    replicate_counts = count_rows(numbered, ["participant_id", "number"])
    return (
        replicate_counts.groupBy("participant_id")
        .agg(
            F.expr("sum(IF(number IS NULL, n_rows, 0)) AS n_invalid"),
            F.expr("sum(IF(number IS NULL, 0, n_rows - 1)) AS n_repeated"),
            F.expr("coalesce(max(number), 0) - count(number) AS n_skipped"),
            F.expr("max('s' || number) AS last_by_text"),
            F.expr("'s' || max(number) AS last_by_number"),
        )
        .where(
            "n_invalid + n_repeated + n_skipped > 0 OR last_by_text != last_by_number"
        )
    )


def build_participant_records(
    samples: DataFrame, order: ReplicateOrder = "text"
) -> DataFrame:
    """Return one row per participant, taking the clinical id and each trait from their last replicate."""
    resolved_columns = ("clinical_id", *TRAIT_COLUMNS)
    return (
        drop_nulls(samples, "participant_id")
        .withColumn("turn", replicate_sort_key(order))
        .groupBy("participant_id")
        .agg(
            *(
                F.max_by(column, F.struct("turn", nulls_last_key(column))).alias(column)
                for column in resolved_columns
            ),
            F.count("*").alias("n_samples"),
            sum(
                any_column_varies(column).cast("bigint") for column in TRAIT_COLUMNS
            ).alias("n_conflicting_traits"),
        )
        .select(
            "participant_id",
            extract_study_code().alias("study"),
            *resolved_columns,
            "n_samples",
            "n_conflicting_traits",
        )
    )


def _filter_inconsistent_participants(
    samples: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Keep the samples of the few participants whose ``columns`` vary, before unpivoting multiplies the rows."""
    participants = samples.groupBy("participant_id").agg(
        any_column_varies(*columns).alias("differs")
    )
    return lookup(
        samples, participants.where("differs"), ["participant_id"], "left_semi"
    )

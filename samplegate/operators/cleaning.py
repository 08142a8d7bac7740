"""Apply the two manually maintained lists of known data issues: sample exclusions and clinical id corrections.

The lists grow with the collection, so they are joined without a broadcast hint.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from samplegate.functions.labels import first_matching_label
from samplegate.functions.text import strip_white_space
from samplegate.operators.frames import (
    count_rows,
    lookup,
    bloom_prefilter,
    union_all,
    drop_nulls,
)

_SAMPLE_KEY = ["global_sample_id"]


def get_excluded_ids(exclusion_lines: DataFrame) -> DataFrame:
    """Return each ``global_sample_id`` on the exclusion list with its occurrence count."""
    ids = exclusion_lines.select(
        strip_white_space("line_text").alias("global_sample_id")
    )
    return count_rows(ids.where("global_sample_id != ''"), _SAMPLE_KEY, "n_listed")


def get_corrected_ids(corrections: DataFrame) -> DataFrame:
    """Return each ``global_sample_id`` on the correction list with its occurrence count and ``listed_id``."""
    grouped = drop_nulls(corrections, *_SAMPLE_KEY).groupBy(*_SAMPLE_KEY)
    return grouped.agg(
        F.count("*").alias("n_listed"), F.min("clinical_id").alias("listed_id")
    )


def flag_excluded(samples: DataFrame, exclusion_lines: DataFrame) -> DataFrame:
    """Add a non-null ``is_excluded`` column."""
    joined = lookup(samples, get_excluded_ids(exclusion_lines), _SAMPLE_KEY)
    return joined.withColumn("is_excluded", F.isnotnull("n_listed")).drop("n_listed")


def with_disposition(
    samples: DataFrame, exclusion_lines: DataFrame, full_sheet: DataFrame | None = None
) -> DataFrame:
    """Add a ``disposition`` column: ``excluded``, ``exempt`` or ``kept``.

    When a tube was assigned two ids, the registry may have kept the one that the manifest dropped. If a
    participant has an excluded sample, their other samples are therefore exempt from the registry check only.
    When ``samples`` is a subset of a sheet, pass ``full_sheet`` to identify those participants.
    """
    flagged = flag_excluded(samples, exclusion_lines)
    candidates = bloom_prefilter(
        samples if full_sheet is None else full_sheet,
        get_excluded_ids(exclusion_lines),
        _SAMPLE_KEY,
    )
    excluded = flag_excluded(candidates, exclusion_lines).where("is_excluded")
    affected_participants = excluded.selectExpr(
        "participant_id", "true AS lost_a_sample"
    ).distinct()
    disposition = first_matching_label(
        {"excluded": "is_excluded", "exempt": "lost_a_sample"}, otherwise="kept"
    )
    labelled = lookup(flagged, affected_participants, ["participant_id"]).withColumn(
        "disposition", disposition
    )
    return labelled.drop("is_excluded", "lost_a_sample")


def with_corrections(samples: DataFrame, corrections: DataFrame) -> DataFrame:
    """Correct ``clinical_id`` and add ``old_clinical_id`` and ``outcome``. The join never duplicates rows.

    An id listed more than once is left uncorrected and gets the error outcome ``repeated_correction``.
    """
    outcome = first_matching_label(
        {
            "repeated_correction": "n_listed > 1",
            "corrected": "listed_id IS NOT NULL AND listed_id IS DISTINCT FROM clinical_id",
        },
        otherwise="unchanged",
    )
    return (
        lookup(samples, get_corrected_ids(corrections), _SAMPLE_KEY)
        .withColumns({"old_clinical_id": F.col("clinical_id"), "outcome": outcome})
        .withColumn(
            "clinical_id", F.expr("IF(outcome = 'corrected', listed_id, clinical_id)")
        )
        .drop("n_listed", "listed_id")
    )


def audit_lists(
    exclusion_lines: DataFrame, corrections: DataFrame, master: DataFrame
) -> DataFrame:
    """Return each listed id's ``status``: ``unknown``, ``repeated``, ``empty``, ``no_effect`` or ``active``."""
    list_entries = union_all(
        [
            get_excluded_ids(exclusion_lines).withColumn(
                "list_name", F.lit("exclusions")
            ),
            get_corrected_ids(corrections).withColumn(
                "list_name", F.lit("corrections")
            ),
        ]
    )
    key = ["list_name", *_SAMPLE_KEY]
    match_stats = (
        lookup(master, list_entries, _SAMPLE_KEY, "inner")
        .groupBy(*key)
        .agg(
            F.expr("count(*) AS n_master_rows"),
            F.expr("bool_and(clinical_id <=> listed_id) AS is_in_place"),
        )
    )
    status = first_matching_label(
        {
            "unknown": "n_master_rows = 0",
            "repeated": "n_listed > 1",
            "empty": "list_name = 'corrections' AND listed_id IS NULL",
            "no_effect": "list_name = 'corrections' AND is_in_place",
        },
        otherwise="active",
    )
    joined = list_entries.join(match_stats, key, "left").fillna(0, ["n_master_rows"])
    return joined.select(*key, "n_listed", "n_master_rows", status.alias("status"))

"""Registry history as validity intervals (SCD Type 2), with one row per entry that has ever existed.

``since`` and ``until`` are the sequence numbers (``turn``) of the requests that added and removed an entry.
``since`` is null for an entry in the base version, and ``until`` is null for a current entry. A
point-in-time read is a filter on this table, so past states do not need to be stored or replayed.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from samplegate.functions.labels import first_matching_label
from samplegate.operators.frames import count_rows, union_all
from samplegate.runtime.scratch import materialize
from samplegate.template import ENTRY_COLUMNS

ENTRIES_PER_SLICE = 20_000

_STUDY_KEY = ["base_version", "study"]
_VALID_AT_TURN = "(since >= turn OR until < turn) IS NOT TRUE"


def build_validity_intervals(entries: DataFrame, changes: DataFrame) -> DataFrame:
    """Build validity intervals from the initial ``entries`` and later ``changes``, per ``base_version``."""
    entry_window = Window.partitionBy("base_version", "study", "sample_id").orderBy(
        "since"
    )
    events = union_all(
        [
            entries.withColumn("is_addition", F.lit(True)),
            changes.withColumnRenamed("turn", "since"),
        ]
    )
    intervals = events.withColumn("until", F.lead("since").over(entry_window)).where(
        "is_addition"
    )
    return intervals.select("base_version", *ENTRY_COLUMNS, "since", "until")


def resolve_snapshot_lookups(
    lookups: DataFrame, snapshots: DataFrame, intervals: DataFrame
) -> DataFrame:
    """Return each lookup's entries as of the requested snapshot, for its ``study`` or for all studies if null.

    ``snapshots`` maps each ``snapshot_label`` and ``version_no`` to a ``base_version`` and ``turn``. A ``lookup_id``
    without entries gets one row, with the ``status`` ``unknown_snapshot`` or ``empty`` instead of ``ok``.

    Large studies are salted into slices and the matches are not reshuffled, so no task holds a whole large result.
    """
    resolved_lookups = materialize(
        lookups.join(snapshots, ["snapshot_label", "version_no"], "left")
    )
    interval_counts = materialize(
        count_rows(intervals, [*_STUDY_KEY, "since", "until"])
    )
    slice_counts = interval_counts.groupBy(*_STUDY_KEY).agg(
        F.ceil(F.sum("n_rows") / ENTRIES_PER_SLICE).alias("n_slices")
    )
    large_studies = materialize(slice_counts.where("n_slices > 1"))

    def with_slice(rows: DataFrame, slice_sql: str) -> DataFrame:
        # Safe to broadcast: each large study has more than ENTRIES_PER_SLICE entries, so there are few.
        joined = rows.join(F.broadcast(large_studies), _STUDY_KEY, "left").fillna(
            1, ["n_slices"]
        )
        return joined.withColumn("slice_no", F.expr(slice_sql)).drop("n_slices")

    # Expand registry-wide lookups to one row per study, so they use the same equi-join as the others.
    expanded_lookups = (
        resolved_lookups.where("study IS NULL")
        .drop("study")
        .join(slice_counts.select(*_STUDY_KEY), "base_version")
    )
    study_lookups = union_all([resolved_lookups, expanded_lookups])
    matched_entries = (
        with_slice(study_lookups, "explode(sequence(0L, n_slices - 1))")
        .join(
            with_slice(intervals, "pmod(xxhash64(sample_id), n_slices)"),
            [*_STUDY_KEY, "slice_no"],
        )
        .where(_VALID_AT_TURN)
        .selectExpr("lookup_id", "'ok' AS status", *ENTRY_COLUMNS)
    )
    matched_ids = (
        study_lookups.join(interval_counts, _STUDY_KEY)
        .where(_VALID_AT_TURN)
        .select("lookup_id")
        .distinct()
    )
    status = first_matching_label(
        {"unknown_snapshot": "turn IS NULL"}, otherwise="empty"
    ).alias("status")
    return union_all(
        [
            matched_entries,
            resolved_lookups.join(matched_ids, "lookup_id", "left_anti").select(
                "lookup_id", status
            ),
        ]
    )

"""Diffs between two versions of the same manifest."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from samplegate.functions.labels import first_matching_label
from samplegate.functions.names import build_published_name
from samplegate.operators.families import with_family
from samplegate.operators.frames import count_rows, lookup, drop_nulls
from samplegate.operators.history import BATCH_KEY
from samplegate.operators.ordering import with_lag
from samplegate.operators.uploads import STAMPED_COLUMNS
from samplegate.runtime.scratch import materialize
from samplegate.sources.workbooks import Workbooks
from samplegate.template import MANIFEST_COLUMNS, REQUIRED_COLUMNS


def diff_against_workbooks(
    submissions: DataFrame, rows: DataFrame, workbooks: Workbooks
) -> DataFrame:
    """Compare the rows of each tagged submission with those of its stamped workbook, if that is readable."""
    sources = (
        submissions.select(
            "submission_id",
            F.col("object_path").alias("path"),
            "mid",
            build_published_name().alias("name"),
        )
        .where("name IS NOT NULL")
        .join(workbooks.files.where("problem IS NULL"), "path", "left_semi")
    )
    # Stamped columns are constant across the original rows, so a working row with other values matches none.
    row_hash = _row_hash(
        [column for column in MANIFEST_COLUMNS if column not in STAMPED_COLUMNS]
    )
    working_rows = (
        rows.withColumn("fingerprint", row_hash)
        .join(sources, "submission_id")
        .withColumn(
            "fingerprint",
            F.expr("IF(manifest_id = mid AND filename = name, fingerprint, NULL)"),
        )
    )
    original_rows = workbooks.rows.withColumn("fingerprint", row_hash)
    return _compare_row_hashes(
        sources, working_rows, "submission_id", original_rows, ["path"]
    ).selectExpr(
        "submission_id",
        "n_source AS n_original",
        "n_copy AS n_working",
        "n_source - n_paired AS n_only_original",
        "n_copy - n_paired AS n_only_working",
        "n_paired < greatest(n_source, n_copy) AS is_modified",
    )


def detect_file_drift(
    files: DataFrame, file_rows: DataFrame, master: DataFrame, studies: DataFrame
) -> DataFrame:
    """Compare each catalogued file with the master rows of the same batch on the required columns."""
    files = files.select("path", *BATCH_KEY)
    row_hash = _row_hash(REQUIRED_COLUMNS)
    file_hashes = file_rows.select("path", row_hash.alias("fingerprint"))
    master_hashes = with_family(master, studies).withColumns(
        {"mid": F.col("manifest_id"), "fingerprint": row_hash}
    )
    master_hashes = lookup(
        master_hashes, files.select(*BATCH_KEY).distinct(), BATCH_KEY, "left_semi"
    )
    return _compare_row_hashes(
        files, file_hashes.join(files, "path"), "path", master_hashes, BATCH_KEY
    ).selectExpr(
        "path",
        "n_copy AS n_file_rows",
        "n_source AS n_master_rows",
        "n_copy - n_paired AS n_only_file",
        "n_source - n_paired AS n_only_master",
    )


def diff_resubmissions(submissions: DataFrame, rows: DataFrame) -> DataFrame:
    """Return the samples added, dropped or changed since the previous submission of the same study and batch."""
    batch_key = ["study", "mid"]
    order_by = ["submitted_at", "submission_id"]
    pairs = with_lag(
        submissions.select(*batch_key, *order_by),
        batch_key,
        order_by,
        "submission_id",
        "earlier",
    )
    pairs = materialize(
        drop_nulls(pairs, "earlier").selectExpr("submission_id AS later", "earlier")
    )
    diff_columns = sorted(set(MANIFEST_COLUMNS) - {"filename", "global_sample_id"})

    def get_samples(side: str) -> DataFrame:
        return (
            drop_nulls(rows, "global_sample_id")
            .join(pairs, F.col("submission_id") == F.col(side))
            .groupBy("later", "earlier", "global_sample_id")
            .agg(F.min_by(F.struct(*diff_columns), "row_no").alias(f"{side}_row"))
        )

    changed_sql = ", ".join(
        f"IF(earlier_row.{name} <=> later_row.{name}, NULL, '{name}')"
        for name in diff_columns
    )
    change_kind = first_matching_label(
        {"added": "earlier_row IS NULL", "dropped": "later_row IS NULL"},
        otherwise="changed",
    )
    return (
        get_samples("later")
        .join(get_samples("earlier"), ["later", "earlier", "global_sample_id"], "full")
        .where("later_row IS DISTINCT FROM earlier_row")
        .withColumn("change_kind", change_kind)
        .selectExpr(
            "later AS submission_id",
            "earlier AS previous_submission_id",
            "global_sample_id",
            "change_kind",
            f"IF(change_kind = 'changed', array_compact(array({changed_sql})), array()) AS changed_columns",
        )
    )


def _row_hash(columns: Sequence[str]) -> Column:
    """Return a 32-byte SHA-256 hash of ``columns``, so that long free-text values are not shuffled."""
    return F.unhex(F.sha2(F.to_json(F.array(*columns)), 256))


def _compare_row_hashes(
    copies: DataFrame,
    copy_rows: DataFrame,
    copy_key: str,
    source_rows: DataFrame,
    source_key: Sequence[str],
) -> DataFrame:
    """Compare each copy with its source as multisets of ``fingerprint``: ``n_copy``, ``n_source``, ``n_paired``.

    Each source is aggregated once, regardless of how many copies it has.
    """
    join_keys = [*source_key, "fingerprint"]
    copy_counts = count_rows(copy_rows, [copy_key, *join_keys], "n_copy")
    match_counts = (
        lookup(copy_counts, count_rows(source_rows, join_keys, "n_source"), join_keys)
        .groupBy(copy_key)
        .agg(
            F.expr("sum(n_copy) AS n_copy"),
            F.expr("sum(least(n_copy, coalesce(n_source, 0))) AS n_paired"),
        )
    )
    source_counts = lookup(
        copies, count_rows(source_rows, source_key, "n_source"), source_key
    )
    return source_counts.join(match_counts, copy_key, "left").fillna(
        0, ["n_copy", "n_source", "n_paired"]
    )

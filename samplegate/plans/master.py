"""Maintain the master sheet as a table: import it from CSV and merge in published batches."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from samplegate.functions.labels import first_matching_label
from samplegate.functions.text import is_numeric, to_number
from samplegate.operators.families import with_family
from samplegate.operators.frames import lookup, union_all
from samplegate.operators.history import build_file_catalog, filter_manifest_files
from samplegate.operators.submission_checks import find_non_numeric_ages
from samplegate.runtime.scratch import dropping_intermediates, materialize
from samplegate.sinks.store import VersionedStore, Version
from samplegate.sources.csv_manifests import read_csv_rows
from samplegate.sources.delimited import read_master_sheet
from samplegate.sources.folders import list_tree
from samplegate.template import AGE_COLUMNS, MANIFEST_COLUMNS


def import_master(
    spark: SparkSession, sheet_path: str, out: str, shelf_digits: int = 1
) -> Version:
    """Load the CSV master sheet into the typed ``samples`` table and write a ``bad_ages`` report.

    Ages are cast to numbers, other columns remain strings, and legacy columns are dropped. The layout lets
    ``read_study`` prune partitions. One partition per study would create many small files, so studies are
    hashed into ``16 ** shelf_digits`` partitions (the ``shelf`` column) and sorted within each file. A skewed
    partition is written by several tasks.
    """
    parsed_ages = {age: to_number(age) for age in AGE_COLUMNS}
    invalid_ages = {age: F.when(~is_numeric(age), F.col(age)) for age in AGE_COLUMNS}
    derived_columns = {
        "n_bad_ages": sum(
            raw_value.isNotNull().cast("bigint") for raw_value in invalid_ages.values()
        ),
        "unreadable_ages": F.struct(
            *(raw_value.alias(age) for age, raw_value in invalid_ages.items())
        ),
        "shelf": F.left(_study_hash(F.col("study")), F.lit(shelf_digits)),
    }
    sheet = (
        read_master_sheet(spark, sheet_path)
        .select(*MANIFEST_COLUMNS)
        .withColumns(parsed_ages | derived_columns)
    )
    partitioned = sheet.hint("rebalance", "shelf").sortWithinPartitions(
        "shelf", "study"
    )
    with VersionedStore(spark, out).new_version() as version:
        id_columns = ["study", "global_sample_id", "sample_id"]
        invalid_rows = version.save("samples", partitioned, ["shelf"]).where(
            "n_bad_ages > 0"
        )
        version.save(
            "bad_ages",
            find_non_numeric_ages(
                invalid_rows.select(*id_columns, "unreadable_ages.*"), id_columns
            ),
        )
    return version


def read_study(master_version: Version, study: str) -> DataFrame:
    """Return one study's rows from an imported master, scanning only the partition that contains it."""
    partition_filter = F.startswith(_study_hash(F.lit(study)), "shelf")
    return (
        master_version["samples"]
        .where(partition_filter & (F.col("study") == study))
        .drop("shelf")
    )


@dropping_intermediates()
def refresh_master(
    master: DataFrame, studies: DataFrame, published_root: str, out: str
) -> Version:
    """Append the published batches missing from ``master`` and write the result as ``samples``.

    Appended rows record their source ``file_path``. If a family has duplicate files for a batch, its pending
    files are quarantined in ``held_files``. Rows whose family or batch differs from their file's are quarantined
    in ``held_rows``. Both tables include a ``reason``. Existing batches are never updated, so the refresh is
    idempotent.
    """
    spark = master.sparkSession
    catalog = materialize(
        build_file_catalog(list_tree(spark, published_root), master, studies)
    )
    duplicate_flags = catalog.groupBy("study_family").agg(
        F.bool_or("is_duplicate").alias("is_doubtful")
    )
    pending_files = lookup(
        catalog.where("is_pending"), duplicate_flags, ["study_family"]
    )
    rows = filter_manifest_files(
        read_csv_rows(pending_files.where("NOT is_doubtful"), published_root)
    )
    quarantine_reason = first_matching_label(
        {
            "other_study": "own_family IS DISTINCT FROM study_family",
            "other_mid": "manifest_id IS DISTINCT FROM mid",
        }
    )
    rows_with_reason = with_family(rows, studies, "own_family").withColumn(
        "reason", quarantine_reason
    )
    staged_rows = materialize(
        rows_with_reason.selectExpr(
            "path AS file_path", "line_no", *MANIFEST_COLUMNS, "reason"
        )
    )
    with VersionedStore(spark, out).new_version() as version:
        version.save_all(
            samples=union_all(
                [master, staged_rows.where("reason IS NULL").drop("line_no", "reason")]
            ),
            held_rows=staged_rows.where("reason IS NOT NULL"),
            held_files=pending_files.where("is_doubtful").selectExpr(
                "path AS file_path", "'duplicate_mid' AS reason"
            ),
        )
    return version


def _study_hash(study: Column) -> Column:
    return F.md5(F.coalesce(study, F.lit("")))

"""Queries on published manifests and each study family's history."""

from pyspark.sql import DataFrame, SparkSession

from samplegate.operators import differences, history
from samplegate.operators.families import get_distinct_families
from samplegate.operators.headers import describe_header_layouts
from samplegate.operators.identities import find_key_collisions
from samplegate.plans import history as jobs
from samplegate.runtime.scratch import materialize, new_scratch_path
from samplegate.sources.csv_manifests import read_csv_headers, read_csv_rows
from samplegate.sources.folders import list_tree
from samplegate.sources.tables import Tables
from samplegate.sources.unpack import unpack_published


def finalized_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """List each published manifest's batch, flagging batches shared by several files or missing from the master."""
    tables = Tables(spark, folder)
    catalog = history.build_file_catalog(
        _get_published_files(tables), tables.master_samples, tables.studies
    )
    return catalog.withColumnRenamed("path", "file_path")


def finalized_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Read all published manifests into one DataFrame, parsing each file with its own header."""
    root = unpack_published(Tables(spark, folder))
    rows = read_csv_rows(history.filter_manifest_files(list_tree(spark, root)), root)
    return rows.withColumnRenamed("path", "file_path").drop("line_no")


def finalized_header_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each published manifest's header with the template to show which layouts are in use."""
    headers = read_csv_headers(
        history.filter_manifest_files(_get_published_files(Tables(spark, folder)))
    )
    return describe_header_layouts(headers).withColumnRenamed("path", "file_path")


def next_manifest_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Return each family's next batch ID, along with any sequence gaps and unparseable IDs."""
    tables = Tables(spark, folder)
    return history.get_next_manifest_ids(
        _get_published_files(tables), tables.master_samples, tables.studies
    )


def load_history(spark: SparkSession, folder: str) -> DataFrame:
    """Build and store each family's history, and return its status and sample counts by origin and batch."""
    tables = Tables(spark, folder)
    families = get_distinct_families(
        tables.studies.select("study").union(tables.submissions.select("study")),
        tables.studies,
    )
    out = new_scratch_path(spark, "history")
    return jobs.load_history(
        families, tables.master_samples, tables.studies, unpack_published(tables), out
    )["batches"]


def combine_with_history(spark: SparkSession, folder: str) -> DataFrame:
    """Check that each submission matches its history's study and is the next batch, and report the combined size."""
    tables = Tables(spark, folder)
    inputs = (
        tables.submissions,
        tables.submitted_samples,
        tables.master_samples,
        tables.studies,
    )
    combined = jobs.combine(
        *inputs, unpack_published(tables), new_scratch_path(spark, "combine")
    )
    return combined["verdicts"].drop("study", "study_family")


def history_key_clashes(spark: SparkSession, folder: str) -> DataFrame:
    """Find submitted rows whose IDs collide with earlier samples in the same study family."""
    tables = Tables(spark, folder)
    return find_key_collisions(
        tables.submissions,
        tables.submitted_samples,
        tables.master_samples,
        tables.studies,
    )


def master_file_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Measure drift between each published file and its batch in the master, which the history does not show."""
    tables = Tables(spark, folder)
    files = _get_published_files(tables)
    master = tables.master_samples
    studies = tables.studies
    merged_files = materialize(
        history.build_file_catalog(files, master, studies).where("NOT is_pending")
    )
    rows = read_csv_rows(files.join(merged_files, "path", "left_semi"))
    return differences.detect_file_drift(
        merged_files, rows, master, studies
    ).withColumnRenamed("path", "file_path")


def resubmission_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the sample-level changes between successive submissions of the same batch."""
    tables = Tables(spark, folder)
    return differences.diff_resubmissions(tables.submissions, tables.submitted_samples)


def _get_published_files(tables: Tables) -> DataFrame:
    return tables.finalized_files.selectExpr("file_path AS path", "csv_text AS content")

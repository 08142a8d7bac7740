"""Queries on the upload bucket."""

from pyspark.sql import DataFrame, SparkSession

from samplegate.operators import differences
from samplegate.operators.uploads import build_study_catalog, parse_filename_tags
from samplegate.plans.ingest import decode_bucket, ingest
from samplegate.runtime.scratch import new_scratch_path
from samplegate.sources.tables import Tables
from samplegate.sources.unpack import unpack_uploads
from samplegate.sources.workbooks import read_workbooks


def upload_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Return a numbered list of each study's uploaded objects for its curator to choose from."""
    tables = Tables(spark, folder)
    objects_df = tables.uploads.selectExpr(
        "object_path", "CAST(length(workbook) AS bigint) AS n_bytes"
    )
    return build_study_catalog(objects_df, tables.studies)


def upload_name_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each upload's self-check tag and version, and derive the name and path it would be published under."""
    tables = Tables(spark, folder)
    return parse_filename_tags(tables.uploads, tables.studies)


def workbook_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Combine the rows of all readable workbooks in the bucket into one table, regardless of column order."""
    bucket = unpack_uploads(Tables(spark, folder))
    return decode_bucket(spark, bucket, new_scratch_path(spark, "workbooks"))["rows"]


def ingest_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Stamp and validate each selected workbook, returning its verdict, published name and row count."""
    tables = Tables(spark, folder)
    ingested = ingest(
        tables.uploads,
        unpack_uploads(tables),
        tables.vocabularies,
        new_scratch_path(spark, "ingest"),
    )
    return ingested["verdicts"].select("object_path", "verdict", "filename", "n_rows")


def edited_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each working copy differs from its stamped source workbook, and by how many rows."""
    tables = Tables(spark, folder)
    source_uploads = tables.uploads.join(
        tables.submissions.select("object_path").distinct(), "object_path", "left_semi"
    )
    workbooks = read_workbooks(
        source_uploads.selectExpr("object_path AS path", "workbook AS content")
    )
    return differences.diff_against_workbooks(
        tables.submissions, tables.submitted_samples, workbooks
    )

"""Readers for the master sheet and the manually maintained correction and exclusion lists."""

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from samplegate.runtime.files import Folder, require_input_exists
from samplegate.sources.csv_manifests import read_csv_rows
from samplegate.sources.layout import nullify_missing_tokens
from samplegate.template import MASTER_COLUMNS

# Quotes are escaped by doubling; backslashes and whitespace are treated literally.
CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Used as nullValue: with Spark's default (the empty string), a quoted empty string would also be read as null.
_NONCHARACTER = chr(0xFFFF)


def read_master_sheet(spark: SparkSession, path: str) -> DataFrame:
    """Read the master sheet's manifest and legacy columns as strings, matched by name. Missing columns are null.

    ``path`` is either a single CSV file, which is read in blocks, or a folder of part files with the same header.
    """
    root, name = posixpath.split(str(path))
    if (n_bytes := Folder(spark, path).file_size()) is not None:
        file_df = spark.createDataFrame(
            [(name, n_bytes)], "path string, n_bytes bigint"
        )
        return read_csv_rows(file_df, root or ".", MASTER_COLUMNS).select(
            *MASTER_COLUMNS
        )
    sheet_df = read_csv_as_strings(spark, path)
    existing_columns = set(sheet_df.columns)
    select_exprs = (
        name if name in existing_columns else f"CAST(NULL AS string) AS {name}"
        for name in MASTER_COLUMNS
    )
    return nullify_missing_tokens(sheet_df.selectExpr(*select_exprs))


def read_corrections(spark: SparkSession, path: str) -> DataFrame:
    """Read each ``global_sample_id`` and its corrected ``clinical_id`` as strings. Other columns are ignored."""
    return read_csv_as_strings(spark, path).select("global_sample_id", "clinical_id")


def read_exclusion_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each line of the exclusion list into ``line_text``, without trimming."""
    require_input_exists(spark, path)
    return spark.read.text(str(path), lineSep="\n").select(
        F.col("value").alias("line_text")
    )


def read_csv_as_strings(spark: SparkSession, path: str) -> DataFrame:
    """Read all columns as strings, so that IDs keep their leading zeros. Mismatched headers raise an error."""
    require_input_exists(spark, path)
    reader = spark.read.options(
        **CSV_DIALECT, multiLine=True, enforceSchema=False, nullValue=_NONCHARACTER
    )
    header = reader.csv(str(path)).columns
    return reader.schema(
        StructType([StructField(name, StringType()) for name in header])
    ).csv(str(path))

"""Schemas and readers for a collection: a folder with one Parquet table per input type."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from samplegate.template import ENTRY_COLUMNS, MANIFEST_COLUMNS, MASTER_COLUMNS

_BYTES_PER_CORE = 128 << 20


def string_schema_ddl(columns: Iterable[str]) -> str:
    """Return a DDL schema that declares every column as a string."""
    return ", ".join(f"{column} string" for column in columns)


SCHEMAS = {
    "vocabularies": "column_name string, allowed_value string",
    "studies": "study string, study_family string",
    "master_samples": string_schema_ddl(MASTER_COLUMNS),
    "finalized_files": "file_path string, saved_at timestamp, csv_text string",
    "uploads": "object_path string, uploaded_at timestamp, study string, mid string, workbook binary",
    "submissions": (
        "submission_id bigint, study string, mid string, object_path string, submitted_at timestamp, "
        "first_confirmed boolean, may_overwrite boolean, header_names array<string>"
    ),
    "submitted_samples": f"submission_id bigint, row_no bigint, {string_schema_ddl(MANIFEST_COLUMNS)}",
    "id_registry": string_schema_ddl(ENTRY_COLUMNS),
    "registry_archives": "archive_id bigint, archived_at timestamp, json_text string",
    "id_requests": (
        "request_id bigint, request_kind string, requested_at timestamp, "
        f"entries array<struct<{string_schema_ddl(ENTRY_COLUMNS)}>>, study string, sample_ids array<string>"
    ),
    "exclusion_lines": "line_text string",
    "id_corrections": "global_sample_id string, clinical_id string, note string",
    "snapshot_lookups": "lookup_id bigint, snapshot_label string, version_no bigint, study string",
}


class Tables:
    """Exposes a collection's tables as attributes, each read from ``{folder}/{name}.parquet``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(f"A collection has no table {name!r}")
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def all_samples(self) -> DataFrame:
        """Return the union of the master and submitted samples, with only the manifest columns."""
        return self.master_samples.select(*MANIFEST_COLUMNS).union(
            self.submitted_samples.select(*MANIFEST_COLUMNS)
        )

    def stream(self, name: str) -> DataFrame:
        """Stream the table's existing and new files, in micro-batches sized to about one task per core."""
        batch_bytes = self.spark.sparkContext.defaultParallelism * _BYTES_PER_CORE
        reader = self.spark.readStream.schema(SCHEMAS[name]).option(
            "maxBytesPerTrigger", batch_bytes
        )
        # Use a glob because the file stream source rejects the plain path of a single-file table.
        return reader.parquet(f"{self.folder}/{{{name}.parquet}}")

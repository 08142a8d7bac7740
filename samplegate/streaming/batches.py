"""Streaming jobs that track the current upload, submission and published file of each manifest batch."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from samplegate.operators.families import with_family
from samplegate.operators.frames import lookup
from samplegate.operators.history import (
    BATCH_KEY,
    filter_manifest_files,
    get_master_batches,
)
from samplegate.operators.uploads import filter_assigned_uploads
from samplegate.operators.vocabulary import Vocabulary
from samplegate.plans.ingest import ingest_workbooks
from samplegate.runtime.scratch import materialize
from samplegate.sinks.store import Version
from samplegate.sources.csv_manifests import read_csv_rows
from samplegate.sources.workbooks import read_workbooks
from samplegate.streaming.job import UpsertTable, CompactingTable, VersionedStreamJob


class UploadIngestJob(VersionedStreamJob):
    """Ingests incoming uploads and keeps the latest one with an ``ok`` verdict per study and batch.

    Uploads that fail validation are appended to ``rejected`` with their verdict.
    """

    def __init__(self, vocabularies: DataFrame, out: str):
        super().__init__(vocabularies.sparkSession, out)
        self.vocabulary = Vocabulary(vocabularies)
        self.batches = UpsertTable(self.store, "batches", ["study", "mid"])
        self.samples = CompactingTable(self.store, "rows", self._of_current_uploads)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return filter_assigned_uploads(stream)

    def store_batch(self, batch: DataFrame, version: Version) -> None:
        self.samples.prune_if_due(version)
        workbooks = read_workbooks(
            batch.selectExpr("object_path AS path", "workbook AS content")
        )
        ingest_workbooks(batch, workbooks, self.vocabulary, version)
        increments = version["verdicts"].selectExpr(
            *self.batches.keys,
            "IF(verdict = 'ok', struct(submitted_at, object_path, filename, n_rows), NULL) AS latest",
            "1L AS n_uploads",
            "IF(verdict = 'ok', 0L, 1L) AS n_rejected",
        )
        aggs = F.max("latest").alias("latest"), *(
            F.sum(name).alias(name) for name in ("n_uploads", "n_rejected")
        )
        self.batches.accumulate(version, increments, *aggs)

    def result(self) -> DataFrame:
        latest_columns = ["latest.object_path", "latest.filename", "latest.n_rows"]
        return self.batches.read().select(
            *self.batches.keys, *latest_columns, "n_uploads", "n_rejected"
        )

    def rows(self) -> DataFrame:
        """Return the ingested rows of each batch's current upload. A newer upload replaces them atomically."""
        return self.samples.read()

    def _of_current_uploads(self, df: DataFrame) -> DataFrame:
        return df.join(
            self.result().selectExpr("object_path AS submission_id"),
            "submission_id",
            "left_semi",
        )


class LatestSubmissionsJob(VersionedStreamJob):
    """Maintains the curation queue: the latest submission and the submission count per study family and batch."""

    def __init__(self, studies: DataFrame, out: str):
        super().__init__(studies.sparkSession, out)
        self.studies = studies
        self.queue = UpsertTable(self.store, "queue", BATCH_KEY)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.drop("header_names")

    def store_batch(self, batch: DataFrame, version: Version) -> None:
        # Merge into the stored queue instead of using operator state, so late submissions are never dropped.
        increments = with_family(batch, self.studies).selectExpr(
            *BATCH_KEY,
            "struct(submitted_at, submission_id, study, object_path) AS latest",
            "1L AS n_claims",
            "submitted_at AS first_submitted_at",
        )
        agg_funcs = {"latest": F.max, "n_claims": F.sum, "first_submitted_at": F.min}
        self.queue.accumulate(
            version,
            increments,
            *(func(name).alias(name) for name, func in agg_funcs.items()),
        )

    def result(self) -> DataFrame:
        latest_columns = (
            f"latest.{name}"
            for name in ("submission_id", "study", "object_path", "submitted_at")
        )
        return self.queue.read().select(
            *BATCH_KEY, *latest_columns, "n_claims", "first_submitted_at"
        )


class PublishedCatchUpJob(VersionedStreamJob):
    """Loads incoming published files missing from the master, and retracts any batch with more than one file."""

    def __init__(self, master: DataFrame, studies: DataFrame, out: str):
        super().__init__(master.sparkSession, out)
        self.in_master = materialize(get_master_batches(master, studies))
        self.batches = UpsertTable(self.store, "batches", BATCH_KEY)
        self.samples = CompactingTable(self.store, "rows", self._of_loaded_batches)

    def store_batch(self, batch: DataFrame, version: Version) -> None:
        files = filter_manifest_files(
            batch.selectExpr("file_path AS path", "saved_at", "csv_text AS content")
        )
        pending_files = lookup(files, self.in_master, BATCH_KEY, "left_anti")
        self.samples.prune_if_due(version)
        rows = version.save("rows", filter_manifest_files(read_csv_rows(pending_files)))
        counts_per_file = rows.groupBy("path").agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("participant_id").alias("n_participants"),
        )
        increments = pending_files.join(counts_per_file, "path", "left").selectExpr(
            *BATCH_KEY,
            "1L AS n_files",
            "n_rows",
            "n_participants",
            "saved_at AS last_saved_at",
        )
        sums = (
            F.sum(name).alias(name) for name in ("n_files", "n_rows", "n_participants")
        )
        last_saved_at = F.max("last_saved_at").alias("last_saved_at")
        self.batches.accumulate(version, increments.fillna(0), *sums, last_saved_at)

    def result(self) -> DataFrame:
        return self.batches.read().selectExpr(
            *BATCH_KEY,
            "IF(n_files = 1, 'loaded', 'duplicate_mid') AS status",
            "n_files",
            "IF(n_files = 1, n_rows, 0) AS n_rows",
            "IF(n_files = 1, n_participants, 0) AS n_participants",
            "last_saved_at",
        )

    def rows(self) -> DataFrame:
        """Return the rows of the loaded batches. Retracting a batch removes its rows in the same commit."""
        return self.samples.read()

    def _of_loaded_batches(self, df: DataFrame) -> DataFrame:
        return df.join(self.result().where("status = 'loaded'"), BATCH_KEY, "left_semi")

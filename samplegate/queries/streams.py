"""Queries that run a streaming job over all available data in a table and return its result."""

from pyspark.sql import DataFrame, SparkSession

from samplegate.plans.registry import Registry
from samplegate.runtime.scratch import new_scratch_path
from samplegate.sources.tables import Tables
from samplegate.streaming.batches import (
    LatestSubmissionsJob,
    PublishedCatchUpJob,
    UploadIngestJob,
)
from samplegate.streaming.requests import RegistryChanges, RequestActivityJob
from samplegate.streaming.samples import (
    ParticipantConflictsJob,
    RegistryCheckJob,
    RowValidationJob,
)


def stream_upload_intake(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest valid upload per study and batch, with counts of received and rejected uploads."""
    tables = Tables(spark, folder)
    return UploadIngestJob(
        tables.vocabularies, new_scratch_path(spark, "stream")
    ).catch_up(tables.stream("uploads"))


def stream_row_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Return whether each submitted row was accepted or quarantined, and which rules it violated."""
    tables = Tables(spark, folder)
    return RowValidationJob(
        tables.vocabularies, new_scratch_path(spark, "stream")
    ).catch_up(tables.stream("submitted_samples"))


def stream_finalized_catch_up(spark: SparkSession, folder: str) -> DataFrame:
    """Report each batch missing from the master as loaded from its published file, or withdrawn if two files conflict."""
    tables = Tables(spark, folder)
    job = PublishedCatchUpJob(
        tables.master_samples, tables.studies, new_scratch_path(spark, "stream")
    )
    return job.catch_up(tables.stream("finalized_files"))


def stream_participant_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return participants whose incoming samples conflict with each other or with the master sheet."""
    tables = Tables(spark, folder)
    job = ParticipantConflictsJob(
        tables.master_samples, new_scratch_path(spark, "stream")
    )
    return job.catch_up(tables.stream("submitted_samples"))


def stream_registry_check(spark: SparkSession, folder: str) -> DataFrame:
    """Return running totals, per study, of incoming samples that do not match the registry."""
    tables = Tables(spark, folder)
    job = RegistryCheckJob(
        tables.studies, tables.id_registry, new_scratch_path(spark, "stream")
    )
    return job.catch_up(tables.stream("submitted_samples"))


def stream_registry_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Apply additions and removals to the stored registry in time order and return one verdict per request."""
    tables = Tables(spark, folder)
    registry = Registry.create(tables.id_registry, new_scratch_path(spark, "registry"))
    job = RegistryChanges(registry, tables.studies, new_scratch_path(spark, "stream"))
    return job.backfill(tables.id_requests, n_slices=3)


def stream_latest_submissions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the curator queue: the latest submission and the submission count per family and batch."""
    tables = Tables(spark, folder)
    return LatestSubmissionsJob(
        tables.studies, new_scratch_path(spark, "stream")
    ).catch_up(tables.stream("submissions"))


def stream_request_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Count the requests, and the IDs requested for addition or removal, per study and day."""
    return RequestActivityJob(spark, new_scratch_path(spark, "stream")).catch_up(
        Tables(spark, folder).stream("id_requests")
    )

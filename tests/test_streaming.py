"""Test that streaming job output is independent of arrival order, micro-batch boundaries and restarts."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from samplegate.plans.registry import Registry
from samplegate.runtime.runs import ChangedInputError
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
from tests.builders import (
    make_add_request,
    entry_of,
    published,
    make_remove_request,
    sample,
)
from tests.compare import assert_same_rows, expected_rows

N_DELIVERIES = 4


@pytest.fixture
def feed(spark, messy, tmp_path, monkeypatch):
    """Return a function that streams a table in chunks, restarting the job for each and replaying one micro-batch."""
    monkeypatch.setattr("samplegate.streaming.job.COMPACT_EVERY", 2)
    monkeypatch.setattr("samplegate.streaming.requests.COMPACT_EVERY", 2)

    def stream_table(make_job, table_name, order_by=None):
        table = pq.read_table(f"{messy.folder}/{table_name}.parquet")
        shuffled = table.take(random.Random(1).sample(range(len(table)), len(table)))
        table = (
            table.sort_by([(column, "ascending") for column in order_by])
            if order_by
            else shuffled
        )
        source = Tables(spark, str(tmp_path / "inbox"))
        chunk_size = len(table) // N_DELIVERIES + 1
        Path(source.folder, f"{table_name}.parquet").mkdir(parents=True)
        for i in range(N_DELIVERIES):
            pq.write_table(
                table.slice(i * chunk_size, chunk_size),
                f"{source.folder}/{table_name}.parquet/{i}.parquet",
            )
            if i == 1:
                with pytest.raises(StreamingQueryException, match="stopped"):
                    crash_after_processing(make_job()).catch_up(
                        source.stream(table_name)
                    )
            make_job().catch_up(source.stream(table_name))
        return make_job()

    return stream_table


def crash_after_processing(job):
    original_handle_batch = job.handle_batch

    def handle_batch_then_fail(batch_df, batch_id):
        original_handle_batch(batch_df, batch_id)
        raise RuntimeError("stopped")

    job.handle_batch = handle_batch_then_fail
    return job


def test_row_validation(messy, feed, out):
    job = feed(lambda: RowValidationJob(messy.vocabularies, out), "submitted_samples")
    assert_same_rows(job.result(), expected_rows("stream_row_checks", messy.folder))
    routed_df = job.appended("accepted").union(
        job.appended("quarantined").drop("broken_rules")
    )
    assert_same_rows(routed_df, messy.submitted_samples)


def test_registry_check(messy, feed, out):
    job = feed(
        lambda: RegistryCheckJob(messy.studies, messy.id_registry, out),
        "submitted_samples",
    )
    expected_totals = expected_rows("stream_registry_check", messy.folder)
    assert_same_rows(job.result(), expected_totals)
    assert job.appended("unmatched").count() == sum(
        n_unmatched for _, _, n_unmatched, _ in expected_totals
    )


def test_participant_conflicts(messy, feed, out):
    job = feed(
        lambda: ParticipantConflictsJob(messy.master_samples, out), "submitted_samples"
    )
    assert_same_rows(
        job.result(), expected_rows("stream_participant_conflicts", messy.folder)
    )


def test_upload_ingest(messy, feed, out):
    job = feed(lambda: UploadIngestJob(messy.vocabularies, out), "uploads")
    expected_batches = expected_rows("stream_upload_intake", messy.folder)
    assert_same_rows(job.result(), expected_batches)
    row_counts = job.result().where("n_rows > 0").select("object_path", "n_rows")
    assert_same_rows(job.rows().groupBy("submission_id").count(), row_counts)
    assert job.appended("rejected").count() == sum(
        n_rejected for *_, n_rejected in expected_batches
    )


def test_latest_submissions(messy, feed, out):
    job = feed(lambda: LatestSubmissionsJob(messy.studies, out), "submissions")
    assert_same_rows(
        job.result(), expected_rows("stream_latest_submissions", messy.folder)
    )
    assert [version.number for version in job.store.since_last("queue")] == [2, 3]


def test_published_catch_up(messy, feed, out):
    job = feed(
        lambda: PublishedCatchUpJob(messy.master_samples, messy.studies, out),
        "finalized_files",
    )
    assert_same_rows(
        job.result(), expected_rows("stream_finalized_catch_up", messy.folder)
    )
    row_counts = (
        job.result().where("n_rows > 0").select("study_family", "mid", "n_rows")
    )
    assert_same_rows(job.rows().groupBy("study_family", "mid").count(), row_counts)


def test_request_activity(spark, messy, feed, out):
    job = feed(lambda: RequestActivityJob(spark, out), "id_requests")
    assert_same_rows(
        job.result(), expected_rows("stream_request_activity", messy.folder)
    )


def test_registry_changes(messy, feed, out):
    registry = Registry.create(messy.id_registry, f"{out}/registry")
    job = feed(
        lambda: RegistryChanges(registry, messy.studies, out),
        "id_requests",
        ["requested_at", "request_id"],
    )
    assert_same_rows(
        job.result(), expected_rows("stream_registry_changes", messy.folder)
    )
    assert_same_rows(
        registry.entries(), expected_rows("replay_registry_requests", messy.folder)
    )


def test_backfill_recovers_from_failures_within_and_between_slices(
    make_tables, out, fail_in
):
    entry = entry_of(sample())
    tables = make_tables(
        id_requests=[
            (
                make_add_request(i, entry)
                if i % 3
                else make_remove_request(i, "ASH", "T1-1")
            )
            for i in range(9)
        ]
    )
    registry = Registry.create(tables.id_registry, f"{out}/registry")

    def run_backfill(patch_job=lambda job: job, request_log=tables.id_requests):
        return patch_job(RegistryChanges(registry, tables.studies, out)).backfill(
            request_log, n_slices=3
        )

    def fail_once_per_batch(job):
        def handle_batch(batch_df, batch_id):
            RegistryChanges.handle_batch(job, batch_df, batch_id)
            if batch_id not in failed_batch_ids:
                failed_batch_ids.append(batch_id)
                raise RuntimeError("stopped")

        job.handle_batch = handle_batch
        return job

    failed_batch_ids = []
    with fail_in("samplegate.sinks.store.read_together"):
        run_backfill()
    for _ in range(3):
        with pytest.raises(StreamingQueryException, match="stopped"):
            run_backfill(fail_once_per_batch)
        with fail_in("samplegate.streaming.requests.RegistryChanges.result"):
            run_backfill()
    assert failed_batch_ids == [0, 1, 2]
    assert_same_rows(
        run_backfill(), expected_rows("stream_registry_changes", tables.folder)
    )
    with pytest.raises(ChangedInputError):
        run_backfill(request_log=tables.id_requests.limit(2))


def test_new_batch_does_not_read_versions_before_last_compaction(
    make_tables, out, monkeypatch
):
    monkeypatch.setattr("samplegate.streaming.requests.COMPACT_EVERY", 2)
    request_log = [
        make_add_request(0, entry_of(sample())),
        make_remove_request(1, "ASH", "T1-1"),
        make_remove_request(2, "ASH", "T1-1"),
    ]
    tables = make_tables(id_requests=request_log)
    job = RegistryChanges(Registry.create(tables.id_registry, out), tables.studies, out)
    for batch_id in range(2):
        job.handle_batch(tables.id_requests.where(f"request_id = {batch_id}"), batch_id)
    for version in job.registry.store.versions()[:-1]:
        # Corrupt the commit marker to verify that this version is never read.
        Path(version.location, "_COMMITTED").write_text("not JSON")
    job.handle_batch(tables.id_requests, 2)
    assert_same_rows(
        job.registry.store.latest()["verdicts"].select("request_id", "verdict"),
        [(2, "unknown_ids")],
    )


def test_retracted_rows_are_deleted_from_stored_table(make_tables, out, monkeypatch):
    monkeypatch.setattr("samplegate.streaming.job.COMPACT_EVERY", 2)
    paths = ["ASH/ASH_m1.csv", "ASH/ASH_copy_m1.csv", "ASH/ASH_m2.csv"]
    tables = make_tables(finalized_files=[published(path, sample()) for path in paths])
    job = PublishedCatchUpJob(tables.master_samples, tables.studies, out)
    for batch_id, path in enumerate(paths):
        job.handle_batch(
            tables.finalized_files.where(f"file_path = '{path}'"), batch_id
        )
    assert_same_rows(job.samples.stored().select("path"), [(paths[2],)])


def changes_to_a_new_registry(tables, out):
    return RegistryChanges(
        Registry.create(tables.id_registry, f"{out}/registry"), tables.studies, out
    )


@pytest.mark.parametrize(
    ("name", "make_job"),
    [
        ("id_requests", lambda tables, out: RequestActivityJob(tables.spark, out)),
        ("id_requests", changes_to_a_new_registry),
        (
            "submitted_samples",
            lambda tables, out: RowValidationJob(tables.vocabularies, out),
        ),
        ("submissions", lambda tables, out: LatestSubmissionsJob(tables.studies, out)),
    ],
)
def test_stream_over_empty_directory_returns_no_rows(
    spark, make_tables, tmp_path, out, name, make_job
):
    (tmp_path / f"{name}.parquet").mkdir()
    assert (
        make_job(make_tables(), out)
        .catch_up(Tables(spark, str(tmp_path)).stream(name))
        .collect()
        == []
    )

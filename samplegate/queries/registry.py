"""Queries that check samples against the ID registry, and that update, archive and convert it."""

from pyspark.sql import DataFrame, SparkSession

from samplegate.operators import near_matches, reconciliation, requests
from samplegate.operators.archives import Archives, diff_consecutive_states
from samplegate.operators.cleaning import with_corrections, with_disposition
from samplegate.operators.frames import union_all
from samplegate.operators.replay import (
    ReplayResult,
    answer_requests,
    find_offending_ids,
)
from samplegate.operators.requests import Requests
from samplegate.plans.audit import reconcile
from samplegate.plans.registry import Registry, export_documents, import_documents
from samplegate.runtime.scratch import materialize, new_scratch_path
from samplegate.sinks.registry_export import read_exported_entries
from samplegate.sources.tables import Tables
from samplegate.sources.unpack import unpack_archives
from samplegate.template import ENTRY_COLUMNS


def reconcile_registry(spark: SparkSession, folder: str) -> DataFrame:
    """Check, per submission, whether every sample matches the registry on all three IDs."""
    tables = Tables(spark, folder)
    inputs = (
        tables.submissions,
        tables.submitted_samples,
        tables.studies,
        tables.id_registry,
    )
    return reconcile(*inputs, new_scratch_path(spark, "reconcile"))["verdicts"]


def unmatched_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Return submitted samples that do not match the registry, and which ID caused the mismatch."""
    tables = Tables(spark, folder)
    inputs = (
        tables.submissions,
        tables.submitted_samples,
        tables.studies,
        tables.id_registry,
    )
    rows_to_check = reconciliation.select_rows_to_check(*inputs)
    return reconciliation.find_unmatched_rows(rows_to_check, tables.id_registry).drop(
        "study"
    )


def near_registry_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Fuzzy-match each unregistered submitted sample ID to the most likely registered ID."""
    tables = Tables(spark, folder)
    inputs = (
        tables.submissions,
        tables.submitted_samples,
        tables.studies,
        tables.id_registry,
    )
    return near_matches.find_fuzzy_registry_matches(*inputs)


def registry_study_view(spark: SparkSession, folder: str) -> DataFrame:
    """Return each study's registry entries, formatted as they appear in its manifests."""
    tables = Tables(spark, folder)
    return reconciliation.build_study_registry_view(tables.studies, tables.id_registry)


def unregistered_studies(spark: SparkSession, folder: str) -> DataFrame:
    """Return studies that have samples or submissions but whose family is missing from the registry."""
    tables = Tables(spark, folder)
    inputs = (
        tables.submissions,
        tables.master_samples,
        tables.studies,
        tables.id_registry,
    )
    return reconciliation.find_unregistered_studies(*inputs)


def master_registry_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Return mismatches between the cleaned master sheet and the registry, in both directions."""
    tables = Tables(spark, folder)
    cleaned_df = _kept(tables, tables.master_samples)
    return reconciliation.find_registry_gaps(
        cleaned_df, tables.master_samples, tables.studies, tables.id_registry
    )


def registry_change_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Dry-run the full request log and return the master samples it would invalidate, with the responsible request."""
    tables = Tables(spark, folder)
    changes = _dry_run_requests(tables).changes
    cleaned_df = _kept(
        tables,
        reconciliation.prefilter_affected_samples(
            tables.master_samples, tables.studies, changes
        ),
    )
    return reconciliation.find_invalidated_samples(
        cleaned_df, tables.studies, tables.id_registry, changes
    )


def registry_integrity(spark: SparkSession, folder: str) -> DataFrame:
    """Return entries that violate the rules for new IDs or are unreachable by the ID check."""
    tables = Tables(spark, folder)
    return reconciliation.check_registry_integrity(tables.id_registry, tables.studies)


def addition_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Return all validation errors for each entry in the add requests, so requesters can fix them in one pass."""
    return requests.validate_additions(
        Requests.from_log(Tables(spark, folder).id_requests).additions
    )


def requested_ids_per_study(spark: SparkSession, folder: str) -> DataFrame:
    """Count the IDs each request would add to each study, for the requester to confirm."""
    return requests.ids_per_study(
        Requests.from_log(Tables(spark, folder).id_requests).additions
    )


def registry_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Return requested additions that collide with existing registry entries (dry run)."""
    tables = Tables(spark, folder)
    return requests.find_id_collisions(
        Requests.from_log(tables.id_requests).additions, tables.id_registry
    )


def unknown_removal_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Return IDs in removal requests that are missing from the study or a linked study (dry run)."""
    tables = Tables(spark, folder)
    return requests.find_unknown_removal_ids(
        Requests.from_log(tables.id_requests), tables.id_registry, tables.studies
    )


def register_sample_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Apply add requests in order, each atomically, and return their verdicts and added ID counts."""
    verdicts = _replay_request_log(
        Tables(spark, folder), "request_kind = 'add'"
    ).verdicts()
    return verdicts.selectExpr(
        "request_id", "verdict", "n_changed AS n_added", "n_studies"
    )


def unregister_sample_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Apply removal requests in order, each atomically, and return their verdicts and removed ID counts."""
    verdicts = _replay_request_log(
        Tables(spark, folder), "request_kind = 'remove'"
    ).verdicts()
    return verdicts.selectExpr("request_id", "verdict", "n_changed AS n_removed")


def replay_registry_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the full request log and return the resulting entries, each with the request that added it."""
    return _replay_request_log(Tables(spark, folder)).entries()


def snapshot_registry(spark: SparkSession, folder: str) -> DataFrame:
    """Return the labelled, restorable registry snapshots taken just before each accepted request."""
    return _replay_request_log(Tables(spark, folder)).snapshots()


def registry_at_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Return the entries matching each curator lookup, as of the snapshot it specifies."""
    tables = Tables(spark, folder)
    return _replay_request_log(tables).look_up(tables.snapshot_lookups)


def request_offences(spark: SparkSession, folder: str) -> DataFrame:
    """Return the IDs that cause each request to be rejected, given the registry state at that point in the log."""
    tables = Tables(spark, folder)
    replay_result = _dry_run_requests(tables)
    return find_offending_ids(
        Requests.from_log(tables.id_requests),
        materialize(replay_result.verdicts),
        replay_result.offences,
    )


def restore_registry(spark: SparkSession, folder: str) -> DataFrame:
    """Return the registry with every archived study rolled back to its latest readable archive."""
    tables = Tables(spark, folder)
    registry = Registry.create(tables.id_registry, new_scratch_path(spark, "registry"))
    return registry.restore(Archives.from_table(tables.registry_archives))[
        "entries"
    ].drop("request_id")


def registry_archive_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each study's added, removed and changed IDs across consecutive archives and the live registry."""
    tables = Tables(spark, folder)
    return diff_consecutive_states(
        Archives.from_table(tables.registry_archives), tables.id_registry
    )


def import_registry_json(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten the archived JSON documents into entries, with one ``malformed`` row per unreadable document."""
    imported = import_documents(
        spark, unpack_archives(Tables(spark, folder)), new_scratch_path(spark, "import")
    )
    archive_id_expr = "CAST(replace(path, '.json') AS bigint) AS archive_id"
    return union_all(
        [
            imported["entries"].selectExpr(
                archive_id_expr, *ENTRY_COLUMNS, "'ok' AS status"
            ),
            imported["malformed"].selectExpr(archive_id_expr, "'malformed' AS status"),
        ]
    )


def export_registry_json(spark: SparkSession, folder: str) -> DataFrame:
    """Export the registry as one nested JSON document per study, then read the entries back."""
    exported = export_documents(
        Tables(spark, folder).id_registry, new_scratch_path(spark, "export")
    )
    return read_exported_entries(spark, exported.path("documents"))


def _kept(tables: Tables, samples_df: DataFrame) -> DataFrame:
    """Filter out excluded and exempt master samples, and apply clinical ID corrections to the rest."""
    retained_df = with_disposition(
        samples_df, tables.exclusion_lines, tables.master_samples
    ).where("disposition = 'kept'")
    return with_corrections(retained_df, tables.id_corrections)


def _dry_run_requests(tables: Tables) -> ReplayResult:
    registered_studies = tables.id_registry.select("study").distinct()
    return answer_requests(
        Requests.from_log(tables.id_requests),
        tables.id_registry,
        registered_studies,
        tables.studies,
    )


def _replay_request_log(tables: Tables, condition: str = "true") -> Registry:
    registry = Registry.create(
        tables.id_registry, new_scratch_path(tables.spark, "registry")
    )
    registry.apply(
        Requests.from_log(tables.id_requests.where(condition)), tables.studies
    )
    return registry

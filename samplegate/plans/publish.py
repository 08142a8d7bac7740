"""Resumable job that publishes manifests to their study families' folders."""

from pyspark.sql import DataFrame

from samplegate.operators.publishing import (
    get_last_writer_per_path,
    compute_publishing_verdicts,
)
from samplegate.operators.reconciliation import IdCheckResult, check_ids
from samplegate.operators.rules import highest_priority_error
from samplegate.operators.validation import collect_manifest_findings
from samplegate.operators.vocabulary import Vocabulary
from samplegate.plans.standards import ReferenceData
from samplegate.runtime.runs import record_or_verify_inputs
from samplegate.runtime.scratch import dropping_intermediates
from samplegate.runtime.tasks import run_concurrently
from samplegate.sinks.manifest_files import render_manifest_lines, write_manifests
from samplegate.sinks.store import VersionedStore, Version, read_together
from samplegate.sources.folders import list_tree


@dropping_intermediates()
def publish(
    submissions: DataFrame,
    rows: DataFrame,
    standards: ReferenceData,
    published_root: str,
    out: str,
    max_files: int | None = None,
    id_check: IdCheckResult | None = None,
) -> Version:
    """Publish each submission that passes base validation and the registry check as a single named CSV file.

    Before modifying ``published_root``, the run saves its plan: the ``verdicts``, and the ``files`` to write
    with their ``lines``. Each written file is then logged in ``receipts``. Rerunning with the same ``out``
    reuses the plan and writes only the files not yet logged, so the run never mistakes its own output for
    pre-existing files. If the input has changed since, it raises ``ChangedInputError`` instead.
    ``max_files`` limits the number of files written per call, for incremental publishing. If given, ``id_check``
    replaces the check against ``standards.registry``.

    Family folders are never created, and a file is overwritten only if its submission sets ``may_overwrite``.
    If another writer creates a file at a planned path in the meantime, the run fails and leaves that file intact.
    """
    spark = rows.sparkSession
    record_or_verify_inputs(
        out, [submissions, rows, *standards.tables()], str(published_root)
    )
    id_check = id_check or check_ids(
        submissions, rows, standards.studies, standards.registry
    )
    plan_store = VersionedStore(spark, f"{out}/plan")
    receipt_store = VersionedStore(spark, f"{out}/receipts")
    plan = plan_store.latest() or _build_publish_plan(
        submissions, rows, standards, id_check, published_root, plan_store
    )

    pending_files = plan["files"]
    if receipt_versions := receipt_store.versions():
        pending_files = pending_files.join(
            read_together(receipt_versions, "receipts"), "path", "left_anti"
        )
    if max_files is not None:
        pending_files = pending_files.orderBy("path").limit(max_files)
    if not pending_files.isEmpty():
        with receipt_store.new_version() as receipt_version:
            receipt_version.save(
                "receipts",
                write_manifests(pending_files, plan["lines"], published_root),
            )
    return plan


def _build_publish_plan(
    submissions: DataFrame,
    rows: DataFrame,
    standards: ReferenceData,
    id_check: IdCheckResult,
    published_root: str,
    plan_store: VersionedStore,
) -> Version:
    spark = rows.sparkSession
    studies = standards.studies
    with plan_store.new_version() as plan:
        findings, unmatched, listing = run_concurrently(
            spark,
            [
                lambda: plan.save(
                    "findings",
                    collect_manifest_findings(
                        submissions, rows, Vocabulary(standards.vocabularies)
                    ),
                ),
                lambda: plan.save("unmatched", id_check.unmatched),
                lambda: list_tree(spark, published_root),
            ],
        )
        errors = findings.groupBy("submission_id").agg(
            highest_priority_error().alias("error")
        )
        rejections = (
            id_check._replace(unmatched=unmatched)
            .verdicts()
            .join(errors, "submission_id", "left")
            .selectExpr(
                "submission_id", "coalesce(error, nullif(verdict, 'ok')) AS rejection"
            )
        )
        verdicts = compute_publishing_verdicts(
            submissions, rows, rejections, studies, listing
        )
        _, files = plan.save_all(
            verdicts=verdicts.drop("header_names", "turn"),
            files=get_last_writer_per_path(verdicts),
        )
        plan.save("lines", render_manifest_lines(files, rows))
    return plan

"""Dry run of all checks on the curators' working copies, without publishing or modifying them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from samplegate.operators.families import with_family
from samplegate.operators.frames import lookup
from samplegate.plans.audit import audit, reconcile
from samplegate.plans.standards import SourcePaths, ReferenceData
from samplegate.plans.validate import validate_master, validate_submissions
from samplegate.runtime.tasks import run_concurrently
from samplegate.sinks.store import VersionedStore, Version
from samplegate.template import TRAIT_COLUMNS


def review(
    submissions: DataFrame,
    rows: DataFrame,
    master: DataFrame,
    reference_data: ReferenceData,
    bucket: str,
    source_paths: SourcePaths,
    out: str,
    columns: Sequence[str] = TRAIT_COLUMNS,
) -> Version:
    """Validate the master and each working copy, then reconcile each copy's IDs and audit it against its history.

    Writes ``outcomes``, with one row per submission: the verdict of each check, whether it was edited since its
    workbook in ``bucket`` was timestamped, the rules violated by its family's master rows, and whether it
    ``is_ready`` to publish. The four jobs write their findings and reports inside the new version, under
    ``validation``, ``master``, ``registry`` and ``audit``, so the latest version never contains stale output.
    """
    spark = rows.sparkSession
    studies = reference_data.studies
    join_key = "submission_id"
    with VersionedStore(spark, out).new_version() as version:
        jobs = [
            lambda: validate_submissions(
                submissions,
                rows,
                reference_data.vocabularies,
                version.path("validation"),
                bucket,
            ),
            lambda: validate_master(
                master, reference_data.vocabularies, version.path("master")
            ),
            lambda: reconcile(
                submissions,
                rows,
                studies,
                reference_data.registry,
                version.path("registry"),
            ),
            lambda: audit(
                submissions,
                rows,
                master,
                reference_data,
                source_paths,
                version.path("audit"),
                columns,
            ),
        ]
        validated, master_validated, reconciled, audited = run_concurrently(spark, jobs)
        errors_by_family = with_family(
            master_validated["rows_in_error"], studies
        ).groupBy("study_family")
        master_rules = errors_by_family.agg(
            F.sort_array(F.collect_set("rule_name")).alias("master_rules")
        )
        outcomes = (
            lookup(with_family(submissions, studies), master_rules, ["study_family"])
            .join(validated["edits"].select(join_key, "is_modified"), join_key, "left")
            .join(
                validated["verdicts"].selectExpr(join_key, "verdict AS base_verdict"),
                join_key,
            )
            .join(
                reconciled["verdicts"].selectExpr(
                    join_key, "verdict AS registry_verdict"
                ),
                join_key,
            )
            .join(
                audited["history_verdicts"].selectExpr(
                    join_key, "verdict AS history_verdict"
                ),
                join_key,
            )
            .join(
                audited["verdicts"].selectExpr(
                    join_key, "verdict AS audit_verdict", "n_conflicts"
                ),
                join_key,
                "left",
            )
            .selectExpr(
                join_key,
                "is_modified",
                *(
                    f"{check}_verdict"
                    for check in ("base", "registry", "history", "audit")
                ),
                "n_conflicts",
                "coalesce(master_rules, array()) AS master_rules",
                "base_verdict = 'ok' AND registry_verdict = 'ok' AND audit_verdict <=> 'ok' AS is_ready",
            )
        )
        version.save("outcomes", outcomes)
    return version

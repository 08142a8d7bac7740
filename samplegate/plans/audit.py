"""Audit submissions against their histories and the registry, and write reports for curators."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from samplegate.functions.ids import ReplicateOrder
from samplegate.operators.audit import (
    NOT_EXCLUDED,
    compute_audit_verdicts,
    clean_pool,
    validate_pool,
    get_replicate_findings,
    filter_unmatched_for_submissions,
    find_unmatched_in_pool,
    drop_submissions_with_errors,
)
from samplegate.operators.conflicts import (
    column_verdicts,
    get_conflict_samples,
    find_conflicts,
    pivot_values_by_replicate,
)
from samplegate.operators.families import get_distinct_families
from samplegate.operators.frames import union_all
from samplegate.operators.history import (
    assemble_history,
    filter_in_sequence,
    check_batch_sequence,
)
from samplegate.operators.pools import build_pool
from samplegate.operators.reconciliation import check_ids
from samplegate.operators.vocabulary import Vocabulary
from samplegate.plans.standards import SourcePaths, ReferenceData
from samplegate.runtime.scratch import dropping_intermediates, materialize
from samplegate.runtime.tasks import run_concurrently
from samplegate.sinks.reports import (
    build_unmatched_id_report,
    write_long_reports,
    write_wide_reports,
)
from samplegate.sinks.store import VersionedStore, Version
from samplegate.sources.delimited import read_corrections, read_exclusion_lines
from samplegate.template import TRAIT_COLUMNS


@dropping_intermediates()
def audit(
    submissions: DataFrame,
    rows: DataFrame,
    master: DataFrame,
    standards: ReferenceData,
    locations: SourcePaths,
    out: str,
    columns: Sequence[str] = TRAIT_COLUMNS,
    replicate_order: ReplicateOrder = "text",
) -> Version:
    """Audit each submission that passes the batch sequence check, together with its family's history.

    Excluded samples are dropped and clinical ids are corrected. The remaining rows must pass base validation
    and the registry check. Participants with conflicting values in any of ``columns`` are reported but do not
    cause a rejection.

    Writes ``history_verdicts`` for all submissions, as computed by ``plans.history.combine``. For the accepted
    ones, also writes ``verdicts``, ``findings``, ``conflicts``, ``column_verdicts`` (PASS or FAIL per column)
    and the CSV reports from ``sinks.reports``. Rows with a null ``submission_id`` belong to a family's history
    and therefore apply to all of its submissions.
    """
    spark = rows.sparkSession
    studies = standards.studies
    history, vocabulary, *cleanup_lists = run_concurrently(
        spark,
        [
            lambda: assemble_history(
                get_distinct_families(submissions, studies),
                master,
                studies,
                locations.published_root,
            ),
            lambda: Vocabulary(standards.vocabularies),
            lambda: read_exclusion_lines(spark, locations.exclusions),
            lambda: read_corrections(spark, locations.corrections),
        ],
    )

    with VersionedStore(spark, out).new_version() as version:
        accepted = filter_in_sequence(
            version.save(
                "history_verdicts",
                check_batch_sequence(submissions, rows, history, studies),
            )
        )
        cleaned_pool = materialize(
            clean_pool(
                build_pool(accepted, rows, history.rows),
                *cleanup_lists,
                studies,
                columns
            )
        )
        included_rows = cleaned_pool.where(NOT_EXCLUDED)
        conflicts, rule_findings, unmatched = run_concurrently(
            spark,
            [
                lambda: version.save(
                    "conflicts",
                    find_conflicts(cleaned_pool, columns, counted=NOT_EXCLUDED),
                ),
                lambda: validate_pool(cleaned_pool, vocabulary),
                lambda: materialize(
                    find_unmatched_in_pool(accepted, cleaned_pool, standards.registry)
                ),
            ],
        )
        findings = version.save(
            "findings",
            union_all([rule_findings, get_replicate_findings(cleaned_pool, conflicts)]),
        )

        def write_verdicts() -> None:
            audit_verdicts = compute_audit_verdicts(
                accepted,
                cleaned_pool,
                findings,
                conflicts,
                unmatched,
                standards.registry,
            )
            verdicts = version.save("verdicts", audit_verdicts)
            unmatched_submissions = accepted.join(
                verdicts.where("verdict = 'unmatched_ids'"),
                "submission_id",
                "left_semi",
            )
            unmatched_rows = version.save(
                "unmatched",
                filter_unmatched_for_submissions(
                    unmatched_submissions, cleaned_pool, unmatched
                ),
            )
            version.save_reports(build_unmatched_id_report(unmatched_rows))

        def write_conflict_reports() -> None:
            valid_submissions = materialize(
                drop_submissions_with_errors(accepted, findings).select("submission_id")
            )
            reportable_conflicts = conflicts.join(
                valid_submissions, "submission_id", "left_semi"
            )
            # Submissions with a duplicate replicate in any conflict have been dropped before this pivot.
            wide_report = pivot_values_by_replicate(
                included_rows, reportable_conflicts, columns, replicate_order
            )
            run_concurrently(
                spark,
                [
                    lambda: version.save(
                        "column_verdicts",
                        column_verdicts(
                            valid_submissions, reportable_conflicts, columns
                        ),
                    ),
                    lambda: store_wide_report(version, wide_report),
                    lambda: store_long_report(
                        version,
                        get_conflict_samples(
                            included_rows, reportable_conflicts, columns
                        ),
                        columns,
                    ),
                ],
            )

        run_concurrently(spark, [write_verdicts, write_conflict_reports])
    return version


def reconcile(
    submissions: DataFrame,
    rows: DataFrame,
    studies: DataFrame,
    registry: DataFrame,
    out: str,
) -> Version:
    """Check the submitted rows against the registry, without their history.

    Writes ``verdicts``, the ``unmatched`` rows and, if there are any, the CSV report ``unmatched_ids``.
    """
    id_check = check_ids(submissions, rows, studies, registry)
    with VersionedStore(rows.sparkSession, out).new_version() as version:
        saved_check = id_check._replace(
            unmatched=version.save("unmatched", id_check.unmatched)
        )
        version.save("verdicts", saved_check.verdicts())
        version.save_reports(build_unmatched_id_report(saved_check.unmatched))
    return version


def store_wide_report(version: Version, report: DataFrame) -> None:
    """Write the ``wide_conflicts`` table and a CSV report for each column with conflicts."""
    write_wide_reports(version.save("wide_conflicts", report), version.location)


def store_long_report(
    version: Version, report: DataFrame, columns: Sequence[str]
) -> None:
    """Write the ``long_conflicts`` table and a CSV report for each column with conflicts."""
    write_long_reports(
        version.save("long_conflicts", report), columns, version.location
    )

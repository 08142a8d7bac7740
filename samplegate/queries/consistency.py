"""Queries that detect inconsistencies across a participant's samples."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from samplegate.operators import identities, participants
from samplegate.operators.conflicts import (
    column_verdicts,
    get_report_columns,
    find_conflicts,
    long_report,
    wide_report,
)
from samplegate.operators.pools import (
    OWNER_KEY,
    build_participant_pool,
    filter_submitted_rows,
)
from samplegate.plans.audit import audit, store_long_report, store_wide_report
from samplegate.plans.standards import SourcePaths, ReferenceData
from samplegate.runtime.scratch import materialize, new_scratch_path
from samplegate.sinks.store import VersionedStore
from samplegate.sources.tables import Tables
from samplegate.template import TRAIT_COLUMNS


def audit_consistency(spark: SparkSession, folder: str) -> DataFrame:
    """Audit each submission with its history: apply exclusions and corrections, revalidate, check traits and IDs."""
    tables = Tables(spark, folder)
    inputs = (
        tables.submissions,
        tables.submitted_samples,
        tables.master_samples,
        ReferenceData.of(tables),
    )
    return audit(
        *inputs, SourcePaths.unpacked_from(tables), new_scratch_path(spark, "audit")
    )["verdicts"]


def conflict_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return PASS or FAIL per submission and trait against the master, distinguishing new from existing conflicts."""
    tables = Tables(spark, folder)
    return column_verdicts(
        tables.submissions,
        find_conflicts(_build_participant_pool(tables), TRAIT_COLUMNS),
        TRAIT_COLUMNS,
    )


def conflicts_wide_report(spark: SparkSession, folder: str) -> DataFrame:
    """Write the wide report: one row per conflicting participant, with each replicate's value and a proposed value."""
    with VersionedStore(
        spark, new_scratch_path(spark, "wide-report")
    ).new_version() as version:
        store_wide_report(
            version,
            wide_report(
                *_find_submitted_conflicts(Tables(spark, folder), TRAIT_COLUMNS),
                TRAIT_COLUMNS
            ),
        )
    return version["wide_conflicts"]


def conflicts_long_report(spark: SparkSession, folder: str) -> DataFrame:
    """Write the long report: every sample of each conflicting participant, with context for resolving the conflict."""
    columns = (*TRAIT_COLUMNS, "phenotype_for_qc")
    with VersionedStore(
        spark, new_scratch_path(spark, "long-report")
    ).new_version() as version:
        store_long_report(
            version,
            long_report(
                *_find_submitted_conflicts(Tables(spark, folder), columns), columns
            ),
            columns,
        )
    return version["long_conflicts"]


def conflicting_participants(spark: SparkSession, folder: str) -> DataFrame:
    """Find participants in the master with conflicting trait values, along with their last replicate's value."""
    return participants.find_participant_conflicts(Tables(spark, folder).master_samples)


def age_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find participants with conflicting ages of onset, diagnosis or death, compared numerically."""
    return participants.find_age_conflicts(Tables(spark, folder).master_samples)


def replicate_numbering(spark: SparkSession, folder: str) -> DataFrame:
    """Find participants whose replicate numbers are duplicated, skipped or invalid, or sort differently as strings."""
    return participants.replicate_numbering(Tables(spark, folder).master_samples)


def identity_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Find global and local participant IDs that do not map one-to-one within a study family."""
    tables = Tables(spark, folder)
    return identities.find_identity_violations(tables.master_samples, tables.studies)


def identity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Group ambiguously linked participant IDs into clusters that a curator must resolve together."""
    tables = Tables(spark, folder)
    return identities.find_identity_clusters(tables.all_samples(), tables.studies)


def _build_participant_pool(tables: Tables) -> DataFrame:
    return build_participant_pool(
        tables.submissions,
        tables.submitted_samples,
        tables.master_samples,
        tables.studies,
    )


def _find_submitted_conflicts(
    tables: Tables, columns: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    pool = materialize(
        _build_participant_pool(tables).select(*OWNER_KEY, *get_report_columns(columns))
    )
    return pool, materialize(filter_submitted_rows(find_conflicts(pool, columns)))

"""Queries that load, clean and summarize the master sheet."""

from pyspark.sql import DataFrame, SparkSession

from samplegate.operators import participants, profiles
from samplegate.operators.cleaning import (
    audit_lists,
    flag_excluded,
    with_corrections,
    with_disposition,
)
from samplegate.operators.identities import kindreds
from samplegate.plans.master import import_master, refresh_master
from samplegate.runtime.scratch import new_scratch_path
from samplegate.sinks.store import VersionedStore
from samplegate.sources.delimited import read_corrections, read_exclusion_lines
from samplegate.sources.tables import Tables
from samplegate.sources.unpack import (
    unpack_corrections,
    unpack_exclusions,
    unpack_master_sheet,
    unpack_published,
)


def import_master_sheet(spark: SparkSession, folder: str) -> DataFrame:
    """Load the master sheet from CSV into a typed table, with a count of unparseable ages per row."""
    imported = import_master(
        spark,
        unpack_master_sheet(Tables(spark, folder)),
        new_scratch_path(spark, "master"),
    )
    return imported["samples"].drop("unreadable_ages", "shelf")


def refresh_master_sheet(spark: SparkSession, folder: str) -> DataFrame:
    """Merge newly published batches into the master and return its IDs, with the source file of each added row."""
    tables = Tables(spark, folder)
    out = new_scratch_path(spark, "master")
    refreshed = refresh_master(
        tables.master_samples, tables.studies, unpack_published(tables), out
    )
    id_columns = ["participant_id", "global_sample_id", "sample_id", "clinical_id"]
    return refreshed["samples"].select("study", "manifest_id", *id_columns, "file_path")


def apply_exclusions(spark: SparkSession, folder: str) -> DataFrame:
    """Label each master row as ``excluded``, ``exempt`` from the registry check, or ``kept``."""
    tables = Tables(spark, folder)
    labelled = with_disposition(
        tables.master_samples, read_exclusion_lines(spark, unpack_exclusions(tables))
    )
    return labelled.select(
        "study", "participant_id", "global_sample_id", "sample_id", "disposition"
    )


def apply_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Return each master row's clinical ID before and after applying the correction list."""
    tables = Tables(spark, folder)
    corrected = with_corrections(
        tables.master_samples, read_corrections(spark, unpack_corrections(tables))
    )
    return corrected.select(
        "study", "global_sample_id", "old_clinical_id", "clinical_id", "outcome"
    )


def stale_list_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Identify exclusion and correction list entries that are duplicated, match no sample or have no effect."""
    tables = Tables(spark, folder)
    return audit_lists(
        tables.exclusion_lines, tables.id_corrections, tables.master_samples
    )


def participant_records(spark: SparkSession, folder: str) -> DataFrame:
    """Write a participant table from the cleaned master, resolving each trait to the last replicate's value."""
    tables = Tables(spark, folder)
    included_samples = flag_excluded(
        tables.master_samples, tables.exclusion_lines
    ).where("NOT is_excluded")
    records = participants.build_participant_records(
        with_corrections(included_samples, tables.id_corrections)
    )
    with VersionedStore(
        spark, new_scratch_path(spark, "participants")
    ).new_version() as version:
        return version.save("participants", records)


def kinship_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group related participants in the master into kindreds, with each group's size and affected members."""
    return kindreds(Tables(spark, folder).master_samples)


def study_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Rank studies by data quality, reporting size, completeness, conflicts, exclusions and registration."""
    tables = Tables(spark, folder)
    return profiles.build_study_scorecard(
        tables.master_samples,
        tables.exclusion_lines,
        tables.studies,
        tables.id_registry,
    )


def release_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count samples, participants and studies by study type, phenotype and sex after exclusions, with subtotals."""
    tables = Tables(spark, folder)
    return profiles.compute_release_counts(
        tables.master_samples, tables.exclusion_lines
    )


def raw_to_coded_mappings(spark: SparkSession, folder: str) -> DataFrame:
    """Profile how each study's raw codes map to the controlled vocabularies, flagging ambiguous mappings."""
    return profiles.profile_code_mappings(Tables(spark, folder).master_samples)


def master_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile each master column: nulls, missing-value placeholders, padding, cardinality and length."""
    return profiles.profile_columns(Tables(spark, folder).master_samples)

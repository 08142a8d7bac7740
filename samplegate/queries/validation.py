"""Queries that run the base validation rules, together or individually."""

from pyspark.sql import DataFrame, SparkSession

from samplegate.operators import submission_checks, uploads, vocabulary
from samplegate.operators.headers import find_header_errors
from samplegate.operators.validation import collect_manifest_findings
from samplegate.plans.validate import (
    validate_master,
    validate_published,
    validate_submissions,
)
from samplegate.runtime.scratch import new_scratch_path
from samplegate.sources.tables import Tables
from samplegate.sources.unpack import unpack_published


def validate_manifests(spark: SparkSession, folder: str) -> DataFrame:
    """Return each submission's base validation verdict (the first failed rule, or ``ok``) and warnings."""
    tables = Tables(spark, folder)
    output_path = new_scratch_path(spark, "validate")
    return validate_submissions(
        tables.submissions, tables.submitted_samples, tables.vocabularies, output_path
    )["verdicts"]


def validate_master_sheet(spark: SparkSession, folder: str) -> DataFrame:
    """Run base validation on the whole master sheet and count the failing rows per study and rule."""
    tables = Tables(spark, folder)
    return validate_master(
        tables.master_samples, tables.vocabularies, new_scratch_path(spark, "validate")
    )["rows_in_error"]


def validate_published_files(spark: SparkSession, folder: str) -> DataFrame:
    """Revalidate each published manifest against the current base rules and return its verdict."""
    tables = Tables(spark, folder)
    validated = validate_published(
        unpack_published(tables),
        tables.vocabularies,
        new_scratch_path(spark, "validate"),
    )
    return validated["verdicts"].withColumnRenamed("submission_id", "file_path")


def submission_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Return all errors and warnings for each submission, not just the first, with the offending values."""
    tables = Tables(spark, folder)
    submissions = tables.submissions
    vocab = vocabulary.Vocabulary(tables.vocabularies)
    findings = collect_manifest_findings(submissions, tables.submitted_samples, vocab)
    return findings.join(submissions, "submission_id", "left_semi")


def header_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each submission's missing template columns and unexpected columns."""
    return find_header_errors(Tables(spark, folder).submissions)


def required_null_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count nulls in each submission's required columns and list the first affected rows."""
    return submission_checks.count_required_nulls(
        Tables(spark, folder).submitted_samples
    )


def unallowed_values(spark: SparkSession, folder: str) -> DataFrame:
    """Return the values in each submission that are not in the controlled vocabularies."""
    tables = Tables(spark, folder)
    return vocabulary.find_invalid_values(tables.submitted_samples, tables.vocabularies)


def non_numeric_ages(spark: SparkSession, folder: str) -> DataFrame:
    """Return submitted age values that are not numeric."""
    return submission_checks.find_non_numeric_ages(
        Tables(spark, folder).submitted_samples, ["submission_id", "row_no"]
    )


def phenotype_rule_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Return submitted samples with an invalid combination of phenotype, study type and family history."""
    return submission_checks.find_phenotype_violations(
        Tables(spark, folder).submitted_samples
    )


def duplicate_sample_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Return local sample IDs that are duplicated within a submission and study."""
    return submission_checks.find_duplicate_sample_ids(
        Tables(spark, folder).submitted_samples
    )


def dependency_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Return arms with multiple study types and diagnoses with multiple phenotypes, with the conflicting values."""
    return submission_checks.find_dependency_violations(
        Tables(spark, folder).submitted_samples
    )


def arm_phenotype_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each submission's samples by arm, study type, diagnosis and phenotype, flagging mixed arms."""
    return submission_checks.summarize_arm_phenotypes(
        Tables(spark, folder).submitted_samples
    )


def stamp_guards(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether each working copy still contains only its assigned study, batch ID and file name."""
    tables = Tables(spark, folder)
    return uploads.check_stamped_columns(tables.submissions, tables.submitted_samples)


def suggest_vocabulary_fixes(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest the most likely allowed value for each misspelled trait value in the master sheet or a submission."""
    tables = Tables(spark, folder)
    return vocabulary.suggest_fixes(tables.all_samples(), tables.vocabularies)

"""Approximate and model-based queries that flag records for curator review."""

from pyspark.sql import DataFrame, SparkSession

from samplegate.models import batch_shifts
from samplegate.models.linkage import link_participants
from samplegate.models.onset_ages import estimate_onset_ages
from samplegate.models.phenotype_coding import suggest_phenotypes
from samplegate.operators import profiles
from samplegate.operators.vocabulary import Vocabulary
from samplegate.sources.tables import Tables


def approx_participant_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct participant counts by country and phenotype, with subtotals and a grand total."""
    return profiles.approx_participant_counts(Tables(spark, folder).all_samples())


def approx_age_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate age quantiles per phenotype as a reference range, since base validation accepts any number."""
    return profiles.approx_age_quantiles(Tables(spark, folder).master_samples)


def learn_phenotype_coding(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest a phenotype for each submitted diagnosis text, using a model trained on the master."""
    tables = Tables(spark, folder)
    return suggest_phenotypes(
        tables.master_samples, tables.submitted_samples, Vocabulary(tables.vocabularies)
    )


def learn_onset_ages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the age of onset for each submitted sample, to impute missing values and detect outliers."""
    tables = Tables(spark, folder)
    return estimate_onset_ages(tables.master_samples, tables.submitted_samples)


def link_participants_across_studies(spark: SparkSession, folder: str) -> DataFrame:
    """Find participants likely enrolled in multiple studies under different IDs, with the match evidence."""
    tables = Tables(spark, folder)
    return link_participants(tables.all_samples(), tables.studies)


def batch_feature_shifts(spark: SparkSession, folder: str) -> DataFrame:
    """Measure each submission's distribution shift from its family's history in sex, phenotype, age and DNA metrics."""
    tables = Tables(spark, folder)
    inputs = (
        tables.submissions,
        tables.submitted_samples,
        tables.master_samples,
        tables.studies,
    )
    return batch_shifts.compute_feature_shifts(*inputs)


def unusual_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each submission differs significantly from its history, and in which features."""
    return batch_shifts.flag_anomalous_batches(
        Tables(spark, folder).submissions, batch_feature_shifts(spark, folder)
    )

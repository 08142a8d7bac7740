"""Standard controlled vocabularies, for use when no custom vocabulary table is provided."""

from pyspark.sql import DataFrame, SparkSession

from samplegate.sources.tables import SCHEMAS

# Allowed values for each trait column. Spelling must match exactly.
_TRAIT_VALUES = {
    "study_type": (
        "Case(/Control)",
        "Prodromal",
        "Genetically Enriched",
        "Population Cohort",
        "Brain Bank",
        "Monogenic",
    ),
    "phenotype": (
        "PD",
        "Control",
        "Prodromal",
        "PSP",
        "CBD/CBS",
        "MSA",
        "DLB",
        "LBD",
        "AD",
        "FTD",
        "VaD",
        "VaPD",
        "Population Control",
        "Undetermined-MCI",
        "Undetermined-Dementia",
        "Mix",
        "Other",
    ),
    "biological_sex_for_qc": ("Male", "Female", "Other/Unknown/Not Reported"),
    "race_for_qc": (
        "American Indian or Alaska Native",
        "Asian",
        "White",
        "Black or African American",
        "Hispanic or Latino",
        "Multi-racial",
        "Native Hawaiian or Other Pacific Islander",
        "Other",
        "Unknown",
        "Not Reported",
    ),
    "family_history_for_qc": ("Yes", "No", "Not Reported", "Unknown"),
}


def build_standard_vocabularies(spark: SparkSession) -> DataFrame:
    """Return ``column_name`` and ``allowed_value`` rows for the standard vocabularies.

    These cover the trait values, ISO 3166 country codes, and manifest and replicate numbers from 1 to 99.
    """
    locale = spark._jvm.java.util.Locale
    allowed_values = {
        **_TRAIT_VALUES,
        "region_for_qc": sorted(
            locale.getISOCountries(locale.IsoCountryCode.PART1_ALPHA3)
        ),
        "manifest_id": [f"m{number}" for number in range(1, 100)],
        "replicate_no": [f"s{number}" for number in range(1, 100)],
    }
    rows = [
        (column, value) for column, values in allowed_values.items() for value in values
    ]
    return spark.createDataFrame(rows, SCHEMAS["vocabularies"])

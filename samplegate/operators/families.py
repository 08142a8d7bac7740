"""Study families. Linked studies share one history, folder, batch sequence and registry key."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def get_linked_studies(studies: DataFrame) -> DataFrame:
    """Return the ``study`` and ``study_family`` of each study whose family is not the study itself."""
    return studies.where("study != study_family").select("study", "study_family")


def with_family(
    rows: DataFrame, studies: DataFrame, output_column: str = "study_family"
) -> DataFrame:
    """Add the family of each row's ``study``. An unlisted study maps to itself, and null stays null."""
    links = get_linked_studies(studies).toDF("_linked_study", "_family")
    joined = rows.join(links, F.expr("study = _linked_study"), "left")
    return joined.withColumn(output_column, F.expr("coalesce(_family, study)")).drop(
        "_linked_study", "_family"
    )


def get_distinct_families(rows: DataFrame, studies: DataFrame) -> DataFrame:
    """Return the distinct ``study_family`` values of the rows with a non-null study."""
    non_null_studies = rows.where("study IS NOT NULL").select("study")
    return with_family(non_null_studies, studies).select("study_family").distinct()

"""Convert labelled conditions into verdicts and lists of findings. A null condition is treated as false."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

type Conditions = Mapping[str | int, Column | str]


def first_matching_label(
    conditions: Conditions, otherwise: str | None = None
) -> Column:
    """Return the label of the first true condition. Conditions are columns or SQL expressions."""
    return F.coalesce(*_build_label_columns(conditions), F.lit(otherwise))


def all_matching_labels(conditions: Conditions) -> Column:
    """Return the labels of all true conditions as an array, in the given order."""
    return F.array_compact(F.array(*_build_label_columns(conditions)))


def explode_labels(
    df: DataFrame, label_column: str, conditions: Conditions
) -> DataFrame:
    """Return one row per input row and true condition, with the condition's label in ``label_column``."""
    labelled_df = df.withColumn(
        label_column, F.array(*_build_label_columns(conditions))
    )
    return labelled_df.withColumn(label_column, F.explode_outer(label_column)).where(
        f"{label_column} IS NOT NULL"
    )


def _build_label_columns(conditions: Conditions) -> list[Column]:
    return [
        F.when(F.expr(condition) if isinstance(condition, str) else condition, label)
        for label, condition in conditions.items()
    ]

"""Validate coded columns against controlled vocabularies and suggest corrections for misspelt values."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from samplegate.functions.text import ascii_lower, is_one_of
from samplegate.operators.frames import count_rows, lookup, drop_nulls
from samplegate.runtime.scratch import materialize
from samplegate.template import CODED_COLUMNS, TRAIT_COLUMNS

MAX_INLINED_VALUES = 10_000
MAX_EDIT_DISTANCE = 2


class Vocabulary:
    """Row-level predicates built from a table of ``column_name`` and ``allowed_value``.

    A table of up to ``max_inlined`` values is inlined as hash-set lookups, which avoids a join. A larger
    table is checked with subqueries, which Spark plans as joins.
    """

    def __init__(self, table: DataFrame, max_inlined: int = MAX_INLINED_VALUES):
        self._table = table
        values = table.select("column_name", "allowed_value").take(max_inlined + 1)
        self._inlined = values if len(values) <= max_inlined else None

    def rejects(self, column: str) -> Column:
        """Return a predicate that is true when the column's value is not allowed. Nulls are never rejected."""
        if self._inlined is None:
            is_allowed = F.col(column).isin(
                self._table.where(F.col("column_name") == column).select(
                    "allowed_value"
                )
            )
        else:
            is_allowed = is_one_of(
                column, (value for name, value in self._inlined if name == column)
            )
        return F.isnotnull(column) & ~is_allowed


def find_invalid_values(rows: DataFrame, vocabularies: DataFrame) -> DataFrame:
    """Return each invalid value by submission and coded column, with its row count and first row number."""
    cells = rows.unpivot(
        ["submission_id", "row_no"], CODED_COLUMNS, "column_name", "bad_value"
    )
    return (
        _filter_invalid_cells(cells, vocabularies)
        .groupBy("submission_id", "column_name", "bad_value")
        .agg(F.count("*").alias("n_rows"), F.min("row_no").alias("first_row_no"))
    )


def suggest_fixes(samples: DataFrame, vocabularies: DataFrame) -> DataFrame:
    """Return each invalid trait value with its closest allowed value, if that is unique and within two edits.

    The Levenshtein distance ignores ASCII case. Values within two edits differ in length by at most two,
    so length is used as a blocking key to limit the comparisons.
    """
    keys = ["column_name", "bad_value"]
    cells = samples.unpivot([], TRAIT_COLUMNS, *keys)
    invalid_values = materialize(
        _filter_invalid_cells(count_rows(cells, keys), vocabularies)
    )
    length = F.length("allowed_value")
    candidates = vocabularies.distinct().withColumn(
        "length",
        F.explode(F.sequence(length - MAX_EDIT_DISTANCE, length + MAX_EDIT_DISTANCE)),
    )
    edit_distance = F.levenshtein(
        ascii_lower("bad_value"), ascii_lower("allowed_value")
    ).cast("bigint")
    suggestions = (
        invalid_values.withColumn("length", F.length("bad_value"))
        .join(candidates, ["column_name", "length"])
        .withColumn("n_edits", edit_distance)
        .where(F.col("n_edits") <= MAX_EDIT_DISTANCE)
        .groupBy(*keys, "n_edits")
        .agg(F.count("*").alias("n_tied"), F.min("allowed_value").alias("suggestion"))
        .groupBy(*keys)
        .agg(F.min(F.struct("n_edits", "n_tied", "suggestion")).alias("nearest"))
        .where("nearest.n_tied = 1")
        .select(*keys, "nearest.suggestion", "nearest.n_edits")
    )
    return lookup(invalid_values, suggestions, keys)


def _filter_invalid_cells(cells: DataFrame, vocabularies: DataFrame) -> DataFrame:
    allowed_values = vocabularies.withColumnRenamed("allowed_value", "bad_value")
    invalid_cells = drop_nulls(cells, "bad_value").join(
        allowed_values, ["column_name", "bad_value"], "left_anti"
    )
    return invalid_cells.select(*cells.columns)

"""Header validation against the template. Names are compared as values, so case and whitespace matter."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from samplegate.functions.text import string_array
from samplegate.template import (
    LEGACY_COLUMNS,
    MANIFEST_COLUMNS,
    MASTER_COLUMNS,
    TEMPLATE_COLUMNS,
)


def find_header_errors(submissions: DataFrame) -> DataFrame:
    """Return each ``column_name`` that is ``missing`` from or ``unexpected`` in a submission's header."""
    errors = F.create_map(
        F.lit("missing"),
        _missing_columns(),
        F.lit("unexpected"),
        _unexpected_columns(MANIFEST_COLUMNS),
    )
    return submissions.select(
        "submission_id", F.explode(errors).alias("finding", "names")
    ).select("submission_id", F.explode("names").alias("column_name"), "finding")


def describe_header_layouts(headers: DataFrame) -> DataFrame:
    """Replace ``header_names`` with columns that describe how the header differs from the template."""
    actual_order = F.array_intersect("header_names", string_array(MANIFEST_COLUMNS))
    expected_order = F.array_intersect(string_array(MANIFEST_COLUMNS), "header_names")
    layout_columns = {
        "n_columns": F.size("header_names").cast("bigint"),
        "missing_names": F.sort_array(_missing_columns()),
        "legacy_names": F.sort_array(
            F.array_intersect(string_array(LEGACY_COLUMNS), "header_names")
        ),
        "unknown_names": F.sort_array(_unexpected_columns(MASTER_COLUMNS)),
        "is_reordered": actual_order != expected_order,
    }
    return headers.withColumns(layout_columns).drop("header_names")


def _missing_columns() -> Column:
    return F.array_except(string_array(TEMPLATE_COLUMNS), "header_names")


def _unexpected_columns(allowed_columns: Sequence[str]) -> Column:
    return F.array_except(
        F.array_compact("header_names"), string_array(allowed_columns)
    )

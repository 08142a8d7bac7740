"""Helpers for mapping a sheet's column layout to the manifest columns."""

from collections.abc import Callable, Sequence
from operator import itemgetter

from pyspark.sql import DataFrame

from samplegate.functions.text import null_if_missing
from samplegate.template import MANIFEST_COLUMNS, MASTER_COLUMNS


def make_cell_selector(
    header: Sequence[str | None], columns: Sequence[str] = MANIFEST_COLUMNS
) -> Callable[[list], tuple]:
    """Return a function that selects ``columns`` from a record with the given ``header``.

    Columns are matched by exact name, using the leftmost of any duplicates. Missing columns and cells are None.
    """
    n_columns = len(header)
    get_cells = itemgetter(
        *(header.index(name) if name in header else -1 for name in columns)
    )
    return lambda cells: get_cells(cells + [None] * max(1, n_columns - len(cells)))


def nullify_missing_tokens(df: DataFrame) -> DataFrame:
    """Replace empty cells and missing-value tokens with null in the manifest and legacy columns."""
    return df.select(
        *(
            null_if_missing(name) if name in MASTER_COLUMNS else name
            for name in df.columns
        )
    )

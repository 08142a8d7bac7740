"""Reader for uploaded XLSX manifests, which are decoded in bulk on the executors."""

from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

from pyspark.sql import DataFrame

from samplegate.runtime.scratch import materialize
from samplegate.sources.folders import decode_files
from samplegate.sources.layout import make_cell_selector, nullify_missing_tokens
from samplegate.sources.tables import string_schema_ddl
from samplegate.sources.xlsx import CORRUPT_FILE_ERRORS, iter_first_sheet_rows
from samplegate.template import MANIFEST_COLUMNS

_RECORD_SCHEMA = f"header_names array<string>, problem string, row_no bigint, {string_schema_ddl(MANIFEST_COLUMNS)}"


class Workbooks(NamedTuple):
    """Decoded workbooks.

    ``files``: ``path``, ``header_names`` and ``problem`` (the error message, or null if the file is readable).
    ``rows``: ``path``, sheet ``row_no`` and the manifest columns, for readable files only.
    """

    files: DataFrame
    rows: DataFrame


def read_workbooks(files: DataFrame, root: str | None = None) -> Workbooks:
    """Decode the first sheet of every workbook once. A corrupt workbook is reported without failing the job.

    ``files`` has a ``path`` under ``root``, or ``path`` and ``content`` if ``root`` is None.
    """
    decoded_df = materialize(
        nullify_missing_tokens(
            decode_files(files, root, _parse_workbook_records, _RECORD_SCHEMA)
        )
    )
    file_status_df = decoded_df.where("row_no IS NULL").select(
        "path", "header_names", "problem"
    )
    rows_df = decoded_df.where("row_no IS NOT NULL").drop("header_names", "problem")
    return Workbooks(
        file_status_df,
        rows_df.join(file_status_df.where("problem IS NOT NULL"), "path", "left_anti"),
    )


def _parse_workbook_records(stream: BinaryIO) -> Iterator[tuple]:
    """Yield the data rows, then a status record with a null ``row_no`` that holds the header or the parse error."""
    header, error_message = [], None
    select_cells = make_cell_selector(header)
    try:
        for row_no, cells in iter_first_sheet_rows(stream):
            if row_no == 1:
                header, select_cells = cells, make_cell_selector(cells)
            else:
                yield None, None, row_no, *select_cells(cells)
    except CORRUPT_FILE_ERRORS as error:
        header, error_message = None, f"{type(error).__name__}: {error}"
    yield header, error_message, None, *select_cells([])

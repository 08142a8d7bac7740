"""Reader for CSV manifests that resolves columns against each file's own header.

Spark's CSV source maps all files in a scan to one header by position, which would silently swap the
columns of a reordered file, and it reads a file with multiline cells in a single task. This reader
uses each file's own header and splits large files into blocks. The result never depends on the block
boundaries, even when quoting is malformed.
"""

import codecs
import csv
import os
import re
from collections.abc import Iterator, Sequence
from functools import partial
from math import inf
from typing import BinaryIO

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from samplegate.runtime.scratch import materialize
from samplegate.sources.folders import decode_files
from samplegate.sources.layout import make_cell_selector, nullify_missing_tokens
from samplegate.sources.tables import string_schema_ddl
from samplegate.template import MANIFEST_COLUMNS

BLOCK_BYTES = 16 << 20

_FIELD_SIZE_LIMIT = 2**31 - 1

# Matches text with no unclosed quoted cell. As in the CSV parser, a quote only opens a cell at the start of the cell.
_CLOSED_CELLS_PATTERN = re.compile(rb'(?:[^"]++|(?<=[^,\r\n])"|"(?:[^"]++|"")*+")*+')

# Matches a file up to the end of its first non-blank record. An unclosed quote consumes the rest of the file.
_CELL_PATTERN = r'(?:"(?:[^"]++|"")*+"?+)?+[^,\r\n]*+'
_HEADER_PATTERN = rf"\A\uFEFF?+[\r\n]*+{_CELL_PATTERN}(?:,{_CELL_PATTERN})*+"


def read_csv_rows(
    files: DataFrame,
    root: str | None = None,
    columns: Sequence[str] = MANIFEST_COLUMNS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the ``path``, ending ``line_no`` and requested ``columns`` of every data record.

    ``files`` has the ``path`` and ``n_bytes`` of files under ``root``, or ``path`` and ``content`` if ``root``
    is None.
    """
    initial_state = {"start": F.lit(0), "is_quoted": F.lit(False), "n_lines": F.lit(0)}
    blocks_df = files.withColumns(initial_state)
    size_exprs = "coalesce(sum(n_bytes), 0)", "coalesce(max(n_bytes), 0)"
    total_bytes, max_file_bytes = (
        (0, 0) if root is None else files.selectExpr(*size_exprs).first()
    )
    if max_file_bytes > block_bytes:
        blocks_df = blocks_df.unionByName(
            materialize(_find_block_boundaries(files, root, block_bytes)),
            allowMissingColumns=True,
        )
    read_block = partial(
        _read_block_rows, columns, inf if root is None else block_bytes
    )
    record_schema = f"line_no bigint, {string_schema_ddl(columns)}"
    return nullify_missing_tokens(
        decode_files(
            blocks_df, root, read_block, record_schema, list(initial_state), total_bytes
        )
    )


def read_csv_headers(files: DataFrame, root: str | None = None) -> DataFrame:
    """Return the ``path`` and ``header_names`` of every file. An empty file has no header names."""
    if root is None:
        # Truncate to the header during the scan, so that data records are neither shuffled nor sent to Python.
        files = files.withColumn(
            "content",
            F.regexp_extract(F.col("content").cast("string"), _HEADER_PATTERN, 0),
        )
    return decode_files(
        files,
        root,
        lambda stream: [(_read_header(stream),)],
        "header_names array<string>",
    )


def _find_block_boundaries(files: DataFrame, root: str, block_bytes: int) -> DataFrame:
    """Return the ``start`` offset, preceding line count and initial quote state of each block after a file's first.

    Each block is scanned independently for both possible initial states: outside and inside a quoted cell.
    If both give the same final state, the block resets the state. Otherwise it preserves or inverts it.
    """

    def scan_previous_block(stream: BinaryIO, start: int) -> Iterator[tuple]:
        begin = _find_next_line_start(stream, start - block_bytes)
        end = _find_next_line_start(stream, start)
        stream.seek(begin)
        block = stream.read(end - begin)
        ends_in_quotes = (
            _CLOSED_CELLS_PATTERN.fullmatch(prefix + block) is None
            for prefix in (b"", b'"')
        )
        yield start, len(block.splitlines()), *ends_in_quotes

    large_files_df = files.where(F.col("n_bytes") > block_bytes)
    offsets_expr = (
        f"explode(sequence({block_bytes}L, n_bytes - 1, {block_bytes}L)) AS start"
    )
    offsets_df = large_files_df.selectExpr(
        "path", offsets_expr, f"{block_bytes}L AS n_bytes"
    )
    record_schema = (
        "start bigint, n_lines bigint, if_unquoted boolean, if_quoted boolean"
    )
    running_window = Window.partitionBy("path").orderBy("start")
    reset_state = F.expr("IF(if_unquoted = if_quoted, if_quoted != is_turned, NULL)")
    return (
        decode_files(offsets_df, root, scan_previous_block, record_schema, ["start"])
        .withColumn(
            "is_turned",
            F.count_if(F.expr("if_unquoted AND NOT if_quoted")).over(running_window) % 2
            == 1,
        )
        .withColumns(
            {
                "n_lines": F.sum("n_lines").over(running_window),
                "settled": F.last(reset_state, True).over(running_window),
            }
        )
        .selectExpr(
            "path",
            "start",
            "n_lines",
            "coalesce(settled, false) != is_turned AS is_quoted",
        )
    )


def _read_block_rows(
    columns: Sequence[str],
    block_bytes: float,
    stream: BinaryIO,
    start: int,
    is_quoted: bool,
    n_lines: int,
) -> Iterator[tuple]:
    """Yield the records that start in this block. A line belongs to the block containing the preceding line feed."""
    header_reader = _CsvRecordReader(stream, _find_next_line_start(stream, 0))
    select_cells = make_cell_selector(
        next(filter(None, header_reader.reader), []), columns
    )
    begin = _find_next_line_start(stream, start)
    end = _find_next_line_start(stream, start + block_bytes)
    block_reader = _CsvRecordReader(stream, begin, is_quoted)
    if is_quoted:
        next(block_reader.reader, None)
    while (
        block_reader.position < end
        and (cells := next(block_reader.reader, None)) is not None
    ):
        if (
            cells
            and (line_no := n_lines + block_reader.reader.line_num)
            > header_reader.reader.line_num
        ):
            yield line_no, *select_cells(cells)


def _read_header(stream: BinaryIO) -> list[str]:
    return next(
        filter(None, _CsvRecordReader(stream, _find_next_line_start(stream, 0)).reader),
        [],
    )


def _find_next_line_start(stream: BinaryIO, position: float) -> int:
    """Return the offset after the next line feed or, for position 0, the start of the text after any BOM."""
    stream.seek(min(position, stream.seek(0, os.SEEK_END)))
    if position == 0:
        return (
            len(codecs.BOM_UTF8)
            if stream.read(len(codecs.BOM_UTF8)) == codecs.BOM_UTF8
            else 0
        )
    stream.readline()
    return stream.tell()


class _CsvRecordReader:
    """Wraps a CSV ``reader`` that starts at a line boundary, and tracks its byte offset in ``position``."""

    def __init__(self, stream: BinaryIO, position: int, is_quoted: bool = False):
        csv.field_size_limit(_FIELD_SIZE_LIMIT)
        self.position = position
        self.reader = csv.reader(self._lines(stream, '"' if is_quoted else ""))

    def _lines(self, stream: BinaryIO, prefix: str) -> Iterator[str]:
        stream.seek(self.position)
        for raw_line in stream:
            for line in raw_line.splitlines(keepends=True):
                self.position += len(line)
                yield prefix + line.decode(errors="replace")
                prefix = ""

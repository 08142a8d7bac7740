"""Parser for the cell text in the first sheet of an XLSX file (ECMA-376), which Spark has no data source for."""

import os
import posixpath
import re
import string
import zlib
from collections.abc import Iterator
from itertools import product
from typing import BinaryIO
from xml.etree import ElementTree
from xml.etree.ElementTree import Element
from zipfile import ZIP_DEFLATED, ZIP_STORED, BadZipFile, ZipFile

# Exceptions raised by corrupt files. I/O errors are excluded so that they fail the task, which Spark retries.
CORRUPT_FILE_ERRORS = (
    BadZipFile,
    zlib.error,
    EOFError,
    ElementTree.ParseError,
    LookupError,
    ValueError,
    RuntimeError,
)

_CHUNK_BYTES = 1 << 16
_COLUMN_NAMES = (
    "".join(name)
    for n in (1, 2, 3)
    for name in product(string.ascii_uppercase, repeat=n)
)
_COLUMN_INDEX_BY_NAME = {name: index for index, name in enumerate(_COLUMN_NAMES)}
_ESCAPED_CHAR_PATTERN = re.compile(r"_x(00[0-9A-Fa-f]{2})_")


def iter_first_sheet_rows(stream: BinaryIO) -> Iterator[tuple[int, list[str | None]]]:
    """Yield the row number and cells of each non-blank row. Empty and skipped cells are None."""
    with ZipFile(stream) as package:
        _validate_zip_directory(package, stream.seek(0, os.SEEK_END))
        workbook_part = _read_relationships(package, "")["officeDocument"]
        parts = _read_relationships(package, workbook_part)
        root = ElementTree.fromstring(package.read(workbook_part))
        namespace = root.tag.removesuffix("workbook")
        first_sheet = root.findall(f"{namespace}sheets/{namespace}sheet")[0]
        (rel_id,) = (
            value for name, value in first_sheet.items() if name.endswith("}id")
        )

        shared_strings = []
        if "sharedStrings" in parts:
            items = _iter_elements(
                package, parts["sharedStrings"], "*", f"{namespace}si"
            )
            shared_strings = [_parse_rich_text(item, namespace) for item in items]

        row_no = 0
        for row in _iter_elements(
            package, parts[rel_id], f"*/{namespace}sheetData", f"{namespace}row"
        ):
            row_no = int(row.get("r", row_no + 1))
            if cells := _parse_cells(row, namespace, shared_strings):
                yield row_no, cells


def _validate_zip_directory(package: ZipFile, n_bytes: int) -> None:
    """Detect corruption that would otherwise raise an I/O error and be mistaken for a storage failure."""
    for entry in package.infolist():
        if entry.compress_type not in (ZIP_STORED, ZIP_DEFLATED):
            raise BadZipFile(
                f"Workbooks do not use compression method {entry.compress_type}"
            )
        if not 0 <= entry.header_offset <= n_bytes - entry.compress_size:
            raise BadZipFile("A part lies outside the file")


def _read_relationships(package: ZipFile, part: str) -> dict[str, str]:
    """Return the relationship targets of ``part``, keyed by both relationship ID and type."""
    folder, name = posixpath.split(part)
    targets = {}
    for rel in ElementTree.fromstring(
        package.read(posixpath.join(folder, "_rels", f"{name}.rels"))
    ):
        target = posixpath.normpath(
            posixpath.join(folder, rel.attrib["Target"])
        ).lstrip("/")
        targets[rel.attrib["Id"]] = targets[posixpath.basename(rel.attrib["Type"])] = (
            target
        )
    return targets


def _iter_elements(
    package: ZipFile, part: str, parent_path: str, tag: str
) -> Iterator[Element]:
    """Stream the ``tag`` children of the element at ``parent_path``, removing them from the tree to limit memory."""
    builder = ElementTree.TreeBuilder()
    document = builder.start("document", {})
    parser = ElementTree.XMLParser(target=builder)
    with package.open(part) as xml:
        while chunk := xml.read(_CHUNK_BYTES):
            parser.feed(chunk)
            for parent in document.findall(parent_path):
                # The last child may not be fully parsed yet.
                yield from (child for child in parent[:-1] if child.tag == tag)
                del parent[:-1]
    parser.close()
    yield from document.findall(f"{parent_path}/{tag}")


def _parse_cells(
    row: Element, namespace: str, shared_strings: list[str]
) -> list[str | None]:
    value_tag = f"{namespace}v"
    inline_tag = f"{namespace}is"
    text_by_column, column_index = {}, -1
    for cell in row.findall(f"{namespace}c"):
        cell_ref, cell_type = cell.get("r"), cell.get("t")
        column_index = (
            _COLUMN_INDEX_BY_NAME[cell_ref.rstrip(string.digits)]
            if cell_ref
            else column_index + 1
        )
        if cell_type == "inlineStr":
            item = cell.find(inline_tag)
            text = None if item is None else _parse_rich_text(item, namespace)
        elif (text := cell.findtext(value_tag)) and cell_type == "s":
            text = shared_strings[int(text)]
        if text:
            text_by_column[column_index] = text
    return list(map(text_by_column.get, range(max(text_by_column, default=-1) + 1)))


def _parse_rich_text(item: Element, namespace: str) -> str:
    text = item.findtext(f"{namespace}t", "")
    for run in item.findall(f"{namespace}r"):
        text += run.findtext(f"{namespace}t", "")
    return (
        _ESCAPED_CHAR_PATTERN.sub(lambda match: chr(int(match[1], 16)), text)
        if "_x" in text
        else text
    )

"""Reference implementations of the queries on workbooks, published CSV files and the master sheet."""

import csv
import io
import re
from collections import Counter
from functools import cache
from xml.dom import minidom
from xml.parsers.expat import ExpatError
from zipfile import BadZipFile, ZipFile

from samplegate.template import (
    AGE_COLUMNS,
    LEGACY_COLUMNS,
    MANIFEST_COLUMNS,
    MISSING_TOKENS,
    REQUIRED_COLUMNS,
    TEMPLATE_COLUMNS,
)
from tests.bruteforce.data import group, select_values, states, values


def is_number(text):
    return (
        re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]{1,2})?", text)
        is not None
    )


def build_published_filename(record):
    tag = re.search(
        r"selfQC(V[0-9]+)?_([0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{6,8})",
        record["object_path"],
    )
    return tag and f"{record['study']}_{tag[0]}_{record['mid']}.csv"


def build_manifest_row(name_value_pairs):
    cells = dict(reversed(list(name_value_pairs)))
    return {
        name: None if cells.get(name) in MISSING_TOKENS else cells.get(name)
        for name in MANIFEST_COLUMNS
    }


@cache
def read_workbook(content):
    """Return the first sheet's header and its rows keyed by row number, or None if the workbook is unreadable."""
    try:
        archive = ZipFile(io.BytesIO(content))

        def find_elements(part, tag):
            return minidom.parseString(archive.read(f"xl/{part}")).getElementsByTagName(
                tag
            )

        def get_text(node, tag):
            return "".join(
                text_node.data
                for child in node.getElementsByTagName(tag)
                for text_node in child.childNodes
            )

        relationships = find_elements("_rels/workbook.xml.rels", "Relationship")
        targets = {
            rel.getAttribute("Id"): rel.getAttribute("Target") for rel in relationships
        }
        sheet_path = targets[
            find_elements("workbook.xml", "sheet")[0].getAttribute("r:id")
        ]
        shared = (
            find_elements("sharedStrings.xml", "si")
            if "sharedStrings.xml" in targets.values()
            else []
        )
        grid = {}
        for cell in find_elements(sheet_path, "c"):
            column_letters, row_no = re.fullmatch(
                r"([A-Z]+)(\d+)", cell.getAttribute("r")
            ).groups()
            is_shared = cell.getAttribute("t") == "s"
            if value := (
                get_text(shared[int(get_text(cell, "v"))], "t")
                if is_shared
                else get_text(cell, "v") + get_text(cell, "t")
            ):
                grid.setdefault(int(row_no), {})[column_letters] = value
    except (BadZipFile, KeyError, ExpatError):
        return None
    header = grid.pop(1, {})
    rows = {
        i: build_manifest_row((name, cells.get(col)) for col, name in header.items())
        for i, cells in grid.items()
    }
    return list(header.values()), rows


@cache
def read_csv(text):
    lines = io.StringIO((text or "").removeprefix("\N{BYTE ORDER MARK}"), newline="")
    header, *records = [record for record in csv.reader(lines) if record] or [[]]
    return header, [build_manifest_row(zip(header, record)) for record in records]


@cache
def catalog(data):
    files = []
    for file in data.finalized_files:
        family, *rest = file["file_path"].split("/")
        if len(rest) == 1 and rest[0].endswith(".csv"):
            mid = rest[0].replace(".csv", "").split("_")[-1]
            is_pending = mid not in values(data.master_of[family], "manifest_id")
            header, rows = read_csv(file["csv_text"])
            files.append(
                dict(
                    file,
                    family=family,
                    mid=mid,
                    is_pending=is_pending,
                    header=header,
                    rows=rows,
                )
            )
    files_per_batch = Counter((file["family"], file["mid"]) for file in files)
    return [
        dict(file, is_duplicate=files_per_batch[file["family"], file["mid"]] > 1)
        for file in files
    ]


def count_multiset_differences(left, right, columns):
    left, right = (
        Counter(select_values(row, columns) for row in rows) for rows in (left, right)
    )
    return left.total(), right.total(), (left - right).total(), (right - left).total()


@states
def workbook_rows(data):
    for upload in data.uploads:
        if workbook := read_workbook(upload["workbook"]):
            for row_no, row in workbook[1].items():
                yield upload["object_path"], row_no, *row.values()


@states
def edited_rows(data):
    content_by_path = {
        upload["object_path"]: upload["workbook"] for upload in data.uploads
    }
    for submission in data.submissions:
        workbook = read_workbook(content_by_path.get(submission["object_path"], b""))
        if workbook and build_published_filename(submission):
            metadata = {
                "manifest_id": submission["mid"],
                "filename": build_published_filename(submission),
            }
            original = [row | metadata for row in workbook[1].values()]
            counts = count_multiset_differences(
                original, data.rows_of[submission["submission_id"]], MANIFEST_COLUMNS
            )
            yield submission["submission_id"], *counts, any(counts[2:])


@states
def finalized_rows(data):
    return [
        (file["file_path"], *row.values())
        for file in catalog(data)
        for row in file["rows"]
    ]


@states
def finalized_header_drift(data):
    for file in catalog(data):
        header_names = set(file["header"])
        known_columns = [
            name for name in dict.fromkeys(file["header"]) if name in MANIFEST_COLUMNS
        ]
        yield (
            file["file_path"],
            len(file["header"]),
            sorted(set(TEMPLATE_COLUMNS) - header_names),
            sorted(set(LEGACY_COLUMNS) & header_names),
            sorted(header_names - {*MANIFEST_COLUMNS, *LEGACY_COLUMNS}),
            known_columns != sorted(known_columns, key=MANIFEST_COLUMNS.index),
        )


@states
def master_file_drift(data):
    for file in catalog(data):
        if not file["is_pending"]:
            master_rows = [
                row
                for row in data.master_of[file["family"]]
                if row["manifest_id"] == file["mid"]
            ]
            yield file["file_path"], *count_multiset_differences(
                file["rows"], master_rows, REQUIRED_COLUMNS
            )


@states
def refresh_master_sheet(data):
    output_columns = [
        "study",
        "manifest_id",
        "participant_id",
        "global_sample_id",
        "sample_id",
        "clinical_id",
    ]
    families_with_duplicates = {
        file["family"] for file in catalog(data) if file["is_duplicate"]
    }
    yield from (
        (*select_values(row, output_columns), None) for row in data.master_samples
    )
    for file in catalog(data):
        if file["is_pending"] and file["family"] not in families_with_duplicates:
            for row in file["rows"]:
                if (
                    data.family(row["study"]) == file["family"]
                    and row["manifest_id"] == file["mid"]
                ):
                    yield *select_values(row, output_columns), file["file_path"]


@states
def import_master_sheet(data):
    for raw_row in data.master_samples:
        row = build_manifest_row(raw_row.items())
        invalid_ages = [
            age
            for age in AGE_COLUMNS
            if row[age] is not None and not is_number(row[age])
        ]
        row |= {
            age: None if row[age] is None or age in invalid_ages else float(row[age])
            for age in AGE_COLUMNS
        }
        yield *row.values(), len(invalid_ages)


@states
def stream_finalized_catch_up(data):
    pending_files = [file for file in catalog(data) if file["is_pending"]]
    for batch_key, files in group(
        pending_files, lambda file: (file["family"], file["mid"])
    ).items():
        status, rows = (
            ("loaded", files[0]["rows"]) if len(files) == 1 else ("duplicate_mid", [])
        )
        n_participants = len(values(rows, "participant_id") - {None})
        yield *batch_key, status, len(files), len(rows), n_participants, max(
            values(files, "saved_at")
        )

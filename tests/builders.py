"""Test data builders. All studies, participants and IDs are synthetic."""

import csv
import io
import os
from datetime import UTC, datetime, timedelta
from pathlib import Path
from xml.sax.saxutils import escape
from zipfile import ZIP_DEFLATED, ZipFile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from samplegate.sources.tables import SCHEMAS
from samplegate.template import ENTRY_COLUMNS, MANIFEST_COLUMNS

SELF_CHECK_TAG = "selfQCV3_20240131"

ALLOWED_VALUES = {
    "study_type": ["Case(/Control)", "Prodromal", "Brain Bank", "Monogenic"],
    "phenotype": ["PD", "AD", "Control", "Prodromal", "LBD"],
    "biological_sex_for_qc": ["Male", "Female"],
    "race_for_qc": ["Asian", "White"],
    "family_history_for_qc": ["Yes", "No"],
    "region_for_qc": ["DEU", "JPN", "USA"],
    "manifest_id": [f"m{number}" for number in range(1, 100)],
    "replicate_no": [f"s{number}" for number in range(1, 100)],
}
VOCABULARIES = [
    {"column_name": name, "allowed_value": value}
    for name in ALLOWED_VALUES
    for value in ALLOWED_VALUES[name]
]


def make_timestamp(seconds=0):
    return datetime(2024, 1, 31, 23, 58, tzinfo=UTC) + timedelta(seconds=seconds)


def sample(person=1, replicate=1, study="ASH", mid="m1", **changes):
    """Build a valid manifest row, with ``changes`` overriding the defaults."""
    participant_id = f"{study}_{person:06d}"
    return dict.fromkeys(MANIFEST_COLUMNS) | {
        "study": study,
        "participant_id": participant_id,
        "clinical_id": f"{person:04d}",
        "global_sample_id": f"{participant_id}_s{replicate}",
        "sample_id": f"T{person}-{replicate}",
        "study_type": "Case(/Control)",
        "phenotype": "PD",
        "study_arm": "clinic",
        "diagnosis": "idiopathic PD",
        "biological_sex_for_qc": "Male",
        "race_for_qc": "Asian",
        "family_history_for_qc": "No",
        "region_for_qc": "JPN",
        "manifest_id": mid,
        "replicate_no": f"s{replicate}",
        "genotyping_site": "north core",
        "filename": f"{study}_{SELF_CHECK_TAG}_{mid}.csv",
        **changes,
    }


def submission(submission_id, study="ASH", mid="m1", **changes):
    return {
        "submission_id": submission_id,
        "study": study,
        "mid": mid,
        "object_path": f"{study}/{study}_{SELF_CHECK_TAG}.xlsx",
        "submitted_at": make_timestamp(submission_id),
        "header_names": list(MANIFEST_COLUMNS),
        **changes,
    }


def make_upload(name, samples, study="ASH", mid="m1", header=MANIFEST_COLUMNS):
    path = f"{study}/{study}_{name}_{SELF_CHECK_TAG}.xlsx"
    content = workbook(make_sheet_rows(samples, header))
    return {
        "object_path": path,
        "uploaded_at": make_timestamp(),
        "study": study,
        "mid": mid,
        "workbook": content,
    }


def published(path, *samples):
    return {
        "file_path": path,
        "saved_at": make_timestamp(),
        "csv_text": csv_text(make_sheet_rows(samples)) if samples else None,
    }


def rows_of(submission_id, *samples):
    return [
        dict(row, submission_id=submission_id, row_no=row_no)
        for row_no, row in enumerate(samples, start=2)
    ]


def entry_of(row, **changes):
    return {name: row[name] for name in ENTRY_COLUMNS} | changes


def make_add_request(request_id, *entries, at=None):
    requested_at = make_timestamp(request_id if at is None else at)
    return {
        "request_id": request_id,
        "request_kind": "add",
        "requested_at": requested_at,
        "entries": list(entries),
    }


def make_remove_request(request_id, study, *sample_ids, at=None):
    base_request = make_add_request(request_id, at=at) | {
        "request_kind": "remove",
        "entries": None,
    }
    return base_request | {"study": study, "sample_ids": list(sample_ids)}


def make_sheet_rows(samples, header=MANIFEST_COLUMNS):
    return [list(header), *([row.get(name) for name in header] for row in samples)]


def csv_text(records, **dialect):
    buffer = io.StringIO()
    csv.writer(buffer, **dialect).writerows(records)
    return buffer.getvalue()


_SPREADSHEET_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_RELATIONSHIPS_NAMESPACE = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


def workbook(records, shared=True):
    """Build an XLSX file with ``records`` in its first sheet, stored as shared or inline strings."""
    shared_strings = []

    def render_cell(row_no, column_index, text):
        address = f"{chr(64 + column_index // 26) * (column_index >= 26)}{chr(65 + column_index % 26)}{row_no}"
        rich_text_runs = (
            f"<r><t>{escape(text[:2])}</t></r><r><t>{escape(text[2:])}</t></r>"
        )
        text_xml = rich_text_runs if column_index % 3 == 0 else f"<t>{escape(text)}</t>"
        if not shared:
            return f'<c r="{address}" t="inlineStr"><is>{text_xml}</is></c>'
        shared_strings.append(f"<si>{text_xml}</si>")
        return f'<c r="{address}" t="s"><v>{len(shared_strings) - 1}</v></c>'

    def render_row(row_no, record):
        cells = (
            render_cell(row_no, column_index, text)
            for column_index, text in enumerate(record)
            if text is not None
        )
        return f'<row r="{row_no}">{"".join(cells)}</row>'

    return make_xlsx_package(
        "".join(
            [
                render_row(row_no, record)
                for row_no, record in enumerate(records, start=1)
            ]
        ),
        "".join(shared_strings),
    )


def make_xlsx_package(rows_xml, strings_xml=""):
    """Build an XLSX file from raw XML. Its first sheet is deliberately not ``sheet1.xml``."""

    def render_relationships(*targets):
        template = '<Relationship Id="r{}" Type="{}/{}" Target="{}"/>'
        relationships = (
            template.format(index, _RELATIONSHIPS_NAMESPACE, *target)
            for index, target in enumerate(targets)
        )
        return f"<Relationships>{''.join(relationships)}</Relationships>"

    sheets_xml = '<sheet name="manifest" r:id="r1"/><sheet name="read me" r:id="r0"/>'
    readme_row_xml = (
        '<row r="1"><c r="A1" t="inlineStr"><is><t>study</t></is></c></row>'
    )
    parts = {
        "_rels/.rels": render_relationships(("officeDocument", "xl/workbook.xml")),
        "xl/workbook.xml": f'<workbook {_SPREADSHEET_XMLNS} xmlns:r="{_RELATIONSHIPS_NAMESPACE}"><sheets>{sheets_xml}</sheets></workbook>',
        "xl/_rels/workbook.xml.rels": render_relationships(
            ("worksheet", "worksheets/sheet1.xml"),
            ("worksheet", "worksheets/sheet2.xml"),
            ("sharedStrings", "sharedStrings.xml"),
        ),
        "xl/worksheets/sheet1.xml": f"<worksheet {_SPREADSHEET_XMLNS}><sheetData>{readme_row_xml}</sheetData></worksheet>",
        "xl/worksheets/sheet2.xml": f"<worksheet {_SPREADSHEET_XMLNS}><sheetData>{rows_xml}</sheetData></worksheet>",
        "xl/sharedStrings.xml": f"<sst {_SPREADSHEET_XMLNS}>{strings_xml}</sst>",
    }
    buffer = io.BytesIO()
    with ZipFile(buffer, "w", ZIP_DEFLATED) as archive:
        for name, xml in parts.items():
            archive.writestr(name, xml)
    return buffer.getvalue()


def get_sample_folder(name="sf0.01"):
    """Return the path of a sample collection under ``TEST_DATA_DIR``."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample collections",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))


def make_arrow_table(name, rows):
    return pa.Table.from_pylist(
        rows, to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    )


def write_collection(folder, **tables):
    """Write a collection as Parquet files. Omitted tables are empty, except for the vocabularies."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    for name, rows in (
        {name: [] for name in SCHEMAS} | {"vocabularies": VOCABULARIES} | tables
    ).items():
        pq.write_table(make_arrow_table(name, rows), f"{folder}/{name}.parquet")
    return str(folder)

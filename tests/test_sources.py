"""Test source readers on edge cases and malformed input. Corrupt files are created intentionally."""

import csv
import io
import random
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from samplegate.runtime.tasks import map_records
from samplegate.sources.csv_manifests import read_csv_headers, read_csv_rows
from samplegate.sources.delimited import read_corrections, read_master_sheet
from samplegate.sources.folders import list_tree
from samplegate.sources.registry_json import read_registry_documents
from samplegate.sources.tables import Tables
from samplegate.sources.unpack import unpack_corrections, unpack_published
from samplegate.sources.vocabularies import build_standard_vocabularies
from samplegate.sources.workbooks import read_workbooks
from samplegate.sources.xlsx import iter_first_sheet_rows
from tests.builders import (
    csv_text,
    make_sheet_rows,
    make_timestamp,
    make_xlsx_package,
    sample,
    workbook,
)
from tests.compare import assert_same_rows, read_tree

cell_texts = st.none() | st.text(
    st.sampled_from('a0 <&"\n\té👍'), min_size=1, max_size=5
)


def files(spark, **contents):
    rows = [
        (path, text.encode() if isinstance(text, str) else text)
        for path, text in contents.items()
    ]
    return spark.createDataFrame(rows, "path string, content binary")


@settings(database=None, deadline=None)
@given(st.lists(st.lists(cell_texts, max_size=30), max_size=5), st.booleans())
def test_workbook_cells_round_trip(records, use_shared_strings):
    def get_non_empty_cells(cells):
        return {index: text for index, text in enumerate(cells) if text}

    actual = {
        row_no: get_non_empty_cells(cells)
        for row_no, cells in iter_first_sheet_rows(
            io.BytesIO(workbook(records, use_shared_strings))
        )
    }
    assert actual == {
        row_no: get_non_empty_cells(cells)
        for row_no, cells in enumerate(records, start=1)
        if any(cells)
    }


@pytest.mark.parametrize("shared", [True, False])
def test_large_workbook_is_read_completely(shared):
    records = [[f"T{i}", "é" * (i % 90 + 1)] for i in range(5000)]
    assert [
        cells
        for _, cells in iter_first_sheet_rows(io.BytesIO(workbook(records, shared)))
    ] == records


def test_parses_all_workbook_cell_types():
    rows_xml = """<row>
        <c><v>6.10</v></c><c t="e"><v>#DIV/0!</v></c><c t="str"><f>A1</f><v>007</v></c>
        <c r="E1" t="s"><v>0</v></c><c t="inlineStr"/><c s="3"/>
    </row><row><c t="b"><v>1</v></c></row>"""
    shared_strings_xml = (
        "<si><t>one_x000D_two_x005F_x0041_</t><rPh><t>reading aid</t></rPh></si>"
    )
    assert list(
        iter_first_sheet_rows(
            io.BytesIO(make_xlsx_package(rows_xml, shared_strings_xml))
        )
    ) == [
        (1, ["6.10", "#DIV/0!", "007", None, "one\rtwo_x0041_"]),
        (2, ["1"]),
    ]


def test_partially_corrupt_workbook_yields_no_rows(spark):
    corrupt_workbook = make_xlsx_package(
        '<row r="2"><c><v>1</v></c></row><row r="3"><c t="s"><v>99</v></c></row>'
    )
    workbooks = read_workbooks(
        files(
            spark,
            good=workbook(make_sheet_rows([sample()])),
            broken=corrupt_workbook,
            empty=b"",
        )
    )
    assert_same_rows(
        workbooks.rows.select("path", "row_no", "clinical_id"), [("good", 2, "0001")]
    )
    assert_same_rows(
        workbooks.files.where("problem IS NOT NULL").select("path"),
        [("broken",), ("empty",)],
    )


def test_bit_flip_in_zip_directory_does_not_affect_other_workbooks(spark, tmp_path):
    content = workbook([["sample_id"], ["T1"]])
    bit_offsets = range(8 * content.index(b"PK\x01\x02"), 8 * len(content))
    for bit in bit_offsets:
        flipped = int.from_bytes(content, "little") ^ (1 << bit)
        (tmp_path / str(bit)).write_bytes(flipped.to_bytes(len(content), "little"))
    (tmp_path / "good").write_bytes(content)
    workbooks = read_workbooks(list_tree(spark, tmp_path), tmp_path)
    assert workbooks.files.count() == len(bit_offsets) + 1
    assert_same_rows(
        workbooks.rows.where("path = 'good'").select("sample_id"), [("T1",)]
    )


def test_each_csv_file_is_parsed_with_its_own_header(spark):
    long_remark = "x" * 200_000
    df = read_csv_rows(
        files(
            spark,
            plain='sample_id,remarks\r\n007,"a ""b"",\r\nc\\"\r\n\r\n"NA"\r\n',
            swapped=f"\N{BYTE ORDER MARK}\nremarks,Sample_id,sample_id,sample_id\n{long_remark},1, 2 ,3,4",
            broken='sample_id\n"never closed',
        ),
        block_bytes=8,
    )
    expected = [
        ("plain", "007", 'a "b",\r\nc\\'),
        ("plain", None, None),
        ("swapped", " 2 ", long_remark),
    ]
    assert_same_rows(
        df.where("path != 'broken'").select("path", "sample_id", "remarks"), expected
    )


@pytest.mark.parametrize("block_bytes", [1, 7, 64, 1000])
def test_csv_records_are_independent_of_block_size(spark, tmp_path, block_bytes):
    rng = random.Random(block_bytes)
    records = [
        [str(i), "".join(rng.choices(['"', ",", "\n", "\r\n", "é", "a"], k=4))]
        for i in range(60)
    ]
    for name, line_ending in {"unix": "\n", "windows": "\r\n"}.items():
        text = csv_text(
            [[], [], ["sample_id", "remarks"], *records[:9], [], *records[9:]],
            lineterminator=line_ending,
        )
        (tmp_path / name).write_bytes(text.removesuffix("\r\n").encode("utf-8-sig"))
    (tmp_path / "empty").write_bytes(b"")

    listing = list_tree(spark, tmp_path)
    df = read_csv_rows(listing, tmp_path, ["sample_id", "remarks"], block_bytes)
    assert_same_rows(df.select("sample_id", "remarks"), records * 2)
    assert_same_rows(df, read_csv_rows(listing, tmp_path, ["sample_id", "remarks"]))


@pytest.mark.parametrize("block_bytes", [1, 11, 300, 1 << 20])
def test_unescaped_quotes_match_stdlib_parser_at_every_block_size(
    spark, tmp_path, block_bytes
):
    rng = random.Random(7)
    contents = {
        "tubes": 'T0,5" tube\n'
        + "".join(f'T{i},"line one\nline two"\n' for i in range(1, 40))
    }
    contents |= {
        f"noise{i}": "".join(rng.choices('"""ab,,\n\n\r', k=150)) for i in range(12)
    }
    expected = []
    for name, text in contents.items():
        (tmp_path / name).write_bytes(
            f'"sample_id",remarks\n{text}'.encode("utf-8-sig")
        )
        reader = csv.reader(io.StringIO(text, newline=""))
        for cells in filter(None, reader):
            expected.append(
                (
                    name,
                    1 + reader.line_num,
                    *(cell or None for cell in [*cells, ""][:2]),
                )
            )
    df = read_csv_rows(
        list_tree(spark, tmp_path), tmp_path, ["sample_id", "remarks"], block_bytes
    )
    assert_same_rows(df, expected)


def test_standard_vocabularies_match_sample_dataset(spark, folder_of):
    assert_same_rows(
        build_standard_vocabularies(spark),
        Tables(spark, folder_of("sf0.001")).vocabularies,
    )


def test_registry_documents_are_parsed_strictly(spark):
    documents = read_registry_documents(
        files(
            spark,
            good='{"A": {"007": ["x"], "007": ["\\ud83d\\udc4d", null, "more"]}, "B": {}}',
            number='{"A": {"1": ["x"], "2": [7]}}',
            half_a_pair='{"A": {"1": ["\\ud83d"]}}',
            deep="[" * 100_000,
            binary=b"\xff",
        )
    )
    assert_same_rows(documents.entries, [("good", "A", "007", "👍", None)])
    assert_same_rows(documents.studies, [("good", "A"), ("good", "B")])
    assert {row.path for row in documents.malformed.collect()} == {
        "number",
        "half_a_pair",
        "deep",
        "binary",
    }


def test_arbitrary_text_round_trips_through_csv(spark, make_tables):
    rng = random.Random(1)

    def make_random_text():
        return "".join(rng.choices('"",\n\r\\ a#\té\'0\0', k=rng.randint(0, 5)))

    rows = [
        {
            "global_sample_id": make_random_text(),
            "clinical_id": rng.choice([make_random_text(), None]),
        }
        for _ in range(3000)
    ]
    path = unpack_corrections(make_tables(id_corrections=rows))
    assert_same_rows(
        read_corrections(spark, path), [tuple(row.values()) for row in rows]
    )


def test_master_sheet_columns_are_matched_by_name(spark, tmp_path):
    sheet_path = tmp_path / "master.csv"
    sheet_path.write_bytes(
        "\N{BYTE ORDER MARK}clinical_id,extra,study,age\r\n007,x,ASH,n/a\r\n".encode()
    )
    master_df = read_master_sheet(spark, sheet_path)
    assert_same_rows(
        master_df.select("study", "clinical_id", "age", "sex"),
        [("ASH", "007", None, None)],
    )


def test_master_sheet_rejects_files_with_mismatched_headers(spark, tmp_path):
    (tmp_path / "one.csv").write_text("study,sex\nASH,1\n")
    (tmp_path / "two.csv").write_text("sex,study\n2,ASH\n")
    with pytest.raises((PySparkException, Py4JJavaError)):
        read_master_sheet(spark, tmp_path).collect()


@pytest.mark.parametrize("read", [read_master_sheet, list_tree])
def test_missing_input_raises_file_not_found(spark, tmp_path, read):
    with pytest.raises(FileNotFoundError):
        read(spark, tmp_path / "nothing")


def test_unpacked_paths_are_all_listed_and_stay_under_root(spark, make_tables):
    contents = {
        "empty/": None,
        "A/_hidden": "12",
        "A/.dot": "",
        "A/é [1]:%20*.csv": "1",
        "A/../../out": "123",
    }
    rows = [
        {"file_path": path, "saved_at": make_timestamp(), "csv_text": text}
        for path, text in contents.items()
    ]
    root = unpack_published(make_tables(finalized_files=rows))
    expected_sizes = {
        path: None if text is None else len(text) for path, text in contents.items()
    }
    assert dict(list_tree(spark, root).collect()) == expected_sizes | dict.fromkeys(
        ["A/", "A/../", "A/../../"]
    )
    assert b"123" in read_tree(Path(root.removeprefix("file:"))).values()


def test_headers_are_read_without_sending_records_to_python_workers(spark, monkeypatch):
    rng, payload_sizes = random.Random(2), []

    def spy_map_records(df, *args):
        payload_sizes.extend(
            len(cell)
            for row in df.collect()
            for cell in row
            if isinstance(cell, bytes | bytearray)
        )
        return map_records(df, *args)

    def parse_header(text):
        return next(
            filter(
                None, csv.reader(io.StringIO(text.removeprefix("\ufeff"), newline=""))
            ),
            [],
        )

    monkeypatch.setattr("samplegate.sources.folders.map_records", spy_map_records)
    contents = {
        f"odd{i}": "".join(rng.choices('"",,\r\n\ufeffaé ', k=i % 15))
        for i in range(1500)
    }
    contents |= {
        "long": '\ufeff\r\n"a\n""b",c\r\n' + "1,2\n" * 300_000,
        "wide": '"a""b",' * 10_000 + "\n1",
    }
    expected = [(path, parse_header(text)) for path, text in contents.items()]
    assert_same_rows(
        read_csv_headers(files(spark, **contents, nothing=None)),
        [*expected, ("nothing", [])],
    )
    assert sum(payload_sizes) < 100_000 and max(payload_sizes) <= 1024

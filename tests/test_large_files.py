"""Tests for files too large to fit in a task's memory. The malformed documents are synthetic test data."""

import json
import random
import tracemalloc

from samplegate.sources import registry_json
from samplegate.sources.unpack import unpack_uploads
from tests.builders import make_timestamp
from tests.compare import assert_same_rows, read_tree


def test_large_registry_document_is_not_loaded_into_memory(tmp_path):
    path = tmp_path / "registry.json"
    path.write_text(
        json.dumps({"ASH": {f"T{i}": [f"ASH_{i:0200d}", None] for i in range(60_000)}})
    )
    tracemalloc.start()
    try:
        with path.open("rb") as stream:
            n_entries = sum(
                record[1] is not None for record in registry_json._parse_records(stream)
            )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert n_entries == 60_000 and peak_bytes < path.stat().st_size * 0.6


def test_streaming_parser_matches_in_memory_parser(spark, monkeypatch):
    monkeypatch.setattr("samplegate.sources.json_scanner._CHARACTERS_PER_READ", 3)
    rng = random.Random(3)
    keys = [*['"A"', '"B"', '"\\u0041"', '""', '"é\\"}"'] * 8, '"\\ud83d"']
    ids = ["[]", '["x"]', '[null, "\\ud83d\\udc4d"]', f'["{"y" * 40}", "", "z"]'] * 4
    ids += ["[7]", '["\\udc4d"]', "-1.5e+3"]

    def generate_json_object(value_factory):
        return (
            "{"
            + " ,\n".join(
                f"{rng.choice(keys)}: {value_factory()}"
                for _ in range(rng.randint(0, 4))
            )
            + "}"
        )

    def generate_document():
        text = generate_json_object(
            lambda: (
                generate_json_object(lambda: rng.choice(ids))
                if rng.random() < 0.9
                else "null"
            )
        ).encode()
        offset = rng.randrange(len(text))
        corrupted = [
            text[:offset],
            text[:offset] + text[offset + 1 :],
            text[:offset] + b"," + text[offset:],
            text + b"{}",
        ]
        return rng.choice([*[text, b" " + text + b"\r\n"] * 4, *corrupted])

    files_df = spark.createDataFrame(
        [(str(i), generate_document()) for i in range(1500)],
        "path string, content binary",
    )
    in_memory, streamed = (
        registry_json.read_registry_documents(files_df, max_bytes_at_once=limit)
        for limit in (10_000, -1)
    )
    assert in_memory.entries.count() > 500 and in_memory.malformed.count() > 500
    for actual_df, expected_df in zip(streamed, in_memory):
        assert_same_rows(actual_df.drop("problem"), expected_df.drop("problem"))


def test_files_of_any_size_are_unpacked_unchanged(make_tables):
    contents = {
        f"{size}.xlsx": random.Random(size).randbytes(size)
        for size in (0, 1, 1024, 1025, 12 << 20)
    }
    uploads = [
        {"object_path": path, "uploaded_at": make_timestamp(), "workbook": data}
        for path, data in contents.items()
    ]
    assert (
        read_tree(unpack_uploads(make_tables(uploads=uploads)).removeprefix("file:"))
        == contents
    )

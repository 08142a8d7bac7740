import json
from contextlib import suppress
from pathlib import Path

import pytest

from samplegate.plans.registry import export_documents, import_documents
from samplegate.runtime.files import Folder
from samplegate.runtime.scratch import dropping_intermediates, materialize
from samplegate.runtime.tasks import run_concurrently
from samplegate.sinks.documents import write_documents
from samplegate.sinks.store import VersionedStore
from tests.compare import assert_same_rows, read_tree


def test_readers_see_only_committed_versions(spark, out):
    store = VersionedStore(spark, out)
    with store.new_version() as version:
        version.save("numbers", spark.range(2))
        assert store.latest() is None
    with pytest.raises(ZeroDivisionError), store.new_version() as version:
        version.save("numbers", spark.range(5))
        raise ZeroDivisionError
    assert VersionedStore(spark, out).latest()["numbers"].count() == 2

    with store.new_version() as version:
        version.save("numbers", spark.range(3))
    assert [
        (version.number, version["numbers"].count()) for version in store.versions()
    ] == [(0, 2), (1, 3)]


def test_commit_fails_after_concurrent_commit(spark, out):
    store = VersionedStore(spark, out)
    with pytest.raises(
        RuntimeError, match="meanwhile"
    ), store.new_version(), store.new_version() as concurrent_version:
        concurrent_version.save("numbers", spark.range(1))
    assert [version.location for version in store.versions()] == [
        concurrent_version.location
    ]


def test_failed_write_keeps_original_and_removes_temp_file(spark, tmp_path):
    (tmp_path / "file").write_bytes(b"old")
    folder = Folder(spark, tmp_path)
    with pytest.raises(ZeroDivisionError), folder.writing(
        "file", may_replace=True
    ) as stream:
        stream.write(b"half")
        assert list(folder.list()) == [("file", 3)]
        raise ZeroDivisionError
    assert read_tree(tmp_path) == {"file": b"old"}


@pytest.mark.parametrize("fails", [False, True])
def test_job_drops_only_its_own_intermediate_tables(spark, fails):
    def exists_on_disk(df):
        return Path(df.inputFiles()[0].removeprefix("file://")).exists()

    existing_df = materialize(spark.range(1))
    with suppress(InterruptedError), dropping_intermediates():
        intermediate_dfs = [
            materialize(existing_df),
            *run_concurrently(spark, [lambda: materialize(existing_df)]),
        ]
        assert all(map(exists_on_disk, intermediate_dfs))
        if fails:
            raise InterruptedError
    assert exists_on_disk(existing_df) and not any(
        map(exists_on_disk, intermediate_dfs)
    )


def test_document_spanning_many_partitions_preserves_order(
    spark, tmp_path, many_partitions
):
    fragments = spark.range(5000).selectExpr(
        "IF(id = 7, 'small', 'large') AS path", "-id AS position", "'é' || id AS text"
    )
    documents = spark.createDataFrame(
        [(path, False, "<", ">") for path in ("large", "small", "empty")],
        "path string, may_replace boolean, opening string, closing string",
    )
    written_files = write_documents(documents, fragments, str(tmp_path), separator=",")
    large_body = ",".join(f"é{i}" for i in reversed(range(5000)) if i != 7)
    expected = {
        "large": f"<{large_body}>".encode(),
        "small": "<é7>".encode(),
        "empty": b"<>",
    }
    assert read_tree(tmp_path) == expected
    assert dict(written_files.collect()) == {
        path: len(content) for path, content in expected.items()
    }


def test_exported_documents_are_valid_json_and_round_trip(spark, messy, out):
    entries = messy.id_registry
    export_dir = export_documents(entries, f"{out}/export").path("documents")
    documents = [json.loads(path.read_bytes()) for path in Path(export_dir).iterdir()]
    assert [len(document) for document in documents] == [1] * entries.select(
        "study"
    ).distinct().count()
    assert_same_rows(
        import_documents(spark, export_dir, f"{out}/import")["entries"].drop("path"),
        entries,
    )


def test_failed_export_preserves_previous_export(spark, make_tables, out, fail_in):
    entries = make_tables(id_registry=[{"study": "ASH", "sample_id": "1"}]).id_registry
    previous_export = read_tree(export_documents(entries, out).location)
    with fail_in("samplegate.sinks.documents.materialize"):
        export_documents(entries, out)
    assert read_tree(VersionedStore(spark, out).latest().location) == previous_export

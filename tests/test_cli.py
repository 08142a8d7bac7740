import json
from pathlib import Path

import pytest

from samplegate.cli import main
from samplegate.sinks.store import VersionedStore
from tests.builders import (
    SELF_CHECK_TAG,
    make_add_request,
    csv_text,
    entry_of,
    make_sheet_rows,
    rows_of,
    sample,
    submission,
    make_upload,
)


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr("samplegate.cli.build_session", lambda master, settings: spark)


def test_list_and_run_query(spark, make_tables, out, capsys):
    main(["list"])
    assert "replicate_numbering: Participants whose" in capsys.readouterr().out
    tables = make_tables(master_samples=[sample(replicate=3)])
    main(["query", "replicate_numbering", "--tables", tables.folder, "--to", out])
    assert spark.read.parquet(out).first().n_skipped == 2


def test_intake_fails_fast_on_missing_input(make_tables, tmp_path, out, capsys):
    valid_args = [
        f"--{name}={tmp_path}" for name in ("bucket", "published", "corrections")
    ]
    assert (
        main(
            [
                "intake",
                f"--tables={make_tables().folder}",
                *valid_args,
                "--exclusions=lost.txt",
                f"--out={out}",
            ]
        )
        == 1
    )
    assert "lost.txt" in capsys.readouterr().err and not Path(out).exists()


def test_register_ids_then_ingest_manifest(spark, make_tables, tmp_path, out, capsys):
    existing_sample = sample(1)
    new_sample = sample(2, mid="m2")
    upload = make_upload("new", [new_sample], mid="m2")
    tables = make_tables(
        uploads=[upload],
        id_registry=[entry_of(existing_sample)],
        id_requests=[make_add_request(1, entry_of(new_sample))],
    )
    contents = {
        f"bucket/{upload['object_path']}": upload["workbook"],
        "published/ASH/notes.txt": b"",
        "exclusions": b"",
        "corrections": b"global_sample_id,clinical_id\n",
        "master-sheet": csv_text(make_sheet_rows([existing_sample])).encode(),
    }
    for path, content in contents.items():
        (tmp_path / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / path).write_bytes(content)
    file_args = [
        f"--{name}={tmp_path / name}"
        for name in (path.split("/")[0] for path in contents)
    ]
    common_args = [f"--tables={tables.folder}", f"--registry={out}/registry"]

    main(["apply-requests", f"--tables={tables.folder}", f"--store={out}/registry"])
    main(["intake", *common_args, *file_args, f"--out={out}/intake"])
    assert "|published|1" in capsys.readouterr().out
    assert (
        tmp_path / f"published/ASH/ASH_{SELF_CHECK_TAG}_m2.csv"
    ).read_text() == csv_text(make_sheet_rows([new_sample]), lineterminator="\n")

    main(["export-registry", *common_args, f"--out={out}/export"])
    (document_path,) = Path(
        VersionedStore(spark, f"{out}/export").latest().path("documents")
    ).iterdir()
    assert json.loads(document_path.read_bytes())["ASH"].keys() == {"T1-1", "T2-1"}


@pytest.mark.parametrize(
    ("command", "table", "n_rows"),
    [
        ("validate --tables={tables} --out", "verdicts", 1),
        ("validate-published --published={files} --out", "verdicts", 1),
        (
            "publish --tables={tables} --published={files} --max-files=1 --out",
            "files",
            1,
        ),
        ("import-master --sheet={files}/ASH/ASH_m2.csv --out", "samples", 2),
        ("refresh-master --tables={tables} --published={files} --out", "samples", 2),
        ("import-registry --documents={files} --out", "entries", 1),
        ("restore-registry --tables={tables} --store", "entries", 1),
    ],
)
def test_command_writes_output_table(
    spark, make_tables, tmp_path, out, command, table, n_rows
):
    row, input_dir = sample(), tmp_path / "files"
    tables = make_tables(
        submissions=[submission(1)],
        submitted_samples=rows_of(1, row),
        id_registry=[entry_of(row)],
    )
    (input_dir / "ASH").mkdir(parents=True)
    (input_dir / "ASH/ASH_m2.csv").write_text(
        csv_text(make_sheet_rows([sample(2, mid="m2"), sample(3, mid="m2")]))
    )
    (input_dir / "ids.json").write_text('{"ASH": {"T1": []}}')
    assert (
        main([*command.format(tables=tables.folder, files=input_dir).split(), out]) == 0
    )
    store_path = f"{out}/plan" if command.startswith("publish") else out
    assert VersionedStore(spark, store_path).latest()[table].count() == n_rows


def test_refresh_retains_batch_after_source_file_is_deleted(
    spark, make_tables, tmp_path, out
):
    tables = make_tables(master_samples=[sample()])
    folder = tmp_path / "tree/ASH"
    folder.mkdir(parents=True)
    for manifest_id in ("m2", "m3"):
        (folder / f"ASH_{manifest_id}.csv").write_text(
            csv_text(make_sheet_rows([sample(mid=manifest_id)]))
        )
        main(
            [
                "refresh-master",
                f"--tables={tables.folder}",
                f"--published={folder.parent}",
                f"--out={out}",
            ]
        )
        (folder / f"ASH_{manifest_id}.csv").unlink()
    assert sorted(
        row.manifest_id
        for row in VersionedStore(spark, out).latest()["samples"].collect()
    ) == ["m1", "m2", "m3"]


def test_end_to_end_from_json_registry_and_id_list_to_published_working_copy(
    spark, make_tables, tmp_path, capsys
):
    existing_sample = sample(1, 1)
    new_sample = sample(1, 2, mid="m2", race_for_qc="White")
    original_upload = make_upload("new", [new_sample | {"age": "60"}], mid="m2")
    tables = make_tables(
        master_samples=[existing_sample],
        submissions=[
            submission(1, mid="m2", object_path=original_upload["object_path"])
        ],
        submitted_samples=rows_of(1, new_sample),
    )
    contents = {
        "json/ids.json": b'{"ASH": {"T1-1": ["ASH_000001_s1", "0001"], "spare": ["ASH_x", null]}}',
        "add.csv": csv_text(
            make_sheet_rows([new_sample], list(entry_of(new_sample)))
        ).encode(),
        "remove.csv": b"sample_id\nspare\n",
        f"bucket/{original_upload['object_path']}": original_upload["workbook"],
        "tree/ASH/notes.txt": b"",
        "exclusions": b"",
        "corrections": b"global_sample_id,clinical_id\n",
    }
    for path, content in contents.items():
        (tmp_path / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / path).write_bytes(content)

    def run_cli(command):
        assert (
            main(
                command.replace("@", f"{tmp_path}/")
                .replace("--tables", f"--tables={tables.folder}")
                .split()
            )
            == 0
        )
        return capsys.readouterr().out

    assert "|unmatched_ids|1" in run_cli(
        "reconcile --tables --registry=@json --out=@reconciled"
    )
    run_cli("import-registry --documents=@json --out=@registry")
    assert "|added" in run_cli(
        "add-ids --tables --store=@registry --ids=@add.csv --request-id=1"
    )
    assert "|removed" in run_cli(
        "remove-ids --tables --store=@registry --study=ASH --ids=@remove.csv --request-id=2"
    )
    assert "|edited_copy|1" in run_cli(
        "validate --tables --originals=@bucket --out=@validated"
    )
    assert "|error" not in run_cli("validate-master --tables --out=@master")
    list_args = "--exclusions=@exclusions --corrections=@corrections"
    assert "|ok" in run_cli(
        f"audit --tables --published=@tree {list_args} --registry=@registry --out=@audited"
    )
    assert len(list(tmp_path.glob("audited/*/inconsistency_race_for_qc/*.csv"))) == 1
    assert "|published|1" in run_cli(
        "publish --tables --published=@tree --registry=@registry --out=@published"
    )

import csv
import json
from functools import partial
from pathlib import Path

import pytest

from samplegate.plans.intake import intake
from samplegate.plans.publish import publish
from samplegate.plans.register import RegistryPaths, register_and_publish
from samplegate.plans.standards import SourcePaths, ReferenceData
from samplegate.runtime.runs import ChangedInputError
from samplegate.sinks.store import VersionedStore
from samplegate.sources.id_lists import unpack_id_lists
from samplegate.sources.unpack import (
    unpack_corrections,
    unpack_exclusions,
    unpack_uploads,
)
from samplegate.template import TEMPLATE_COLUMNS
from tests.builders import (
    SELF_CHECK_TAG,
    make_add_request,
    entry_of,
    make_remove_request,
    rows_of,
    sample,
    submission,
    make_upload,
)
from tests.compare import assert_same_rows, read_report, read_tree

HEADER = list(reversed(TEMPLATE_COLUMNS))
SAMPLES = [sample(2, remarks='say "redo",\r\ntwice\\'), sample(1, remarks=" é ")]
EXPECTED_VERDICTS = [
    (1, "published"),
    (2, "exists"),
    (3, "exists"),
    (4, "overwritten"),
    (5, "no_folder"),
    (6, "age"),
]


def get_published_path(manifest_id):
    return f"ASH/ASH_{SELF_CHECK_TAG}_{manifest_id}.csv"


@pytest.fixture
def run(make_tables, tmp_path):
    """Return a function that publishes six submissions to a named directory that already holds manifests m2 and m3."""
    samples_by_submission = {
        1: SAMPLES,
        2: [sample()],
        3: [sample(mid="m2")],
        4: [sample(mid="m3")],
        5: [sample(study="ELM")],
        6: [sample(mid="m4", age="old")],
    }
    tables = make_tables(
        submissions=[
            submission(
                submission_id,
                rows[0]["study"],
                rows[0]["manifest_id"],
                header_names=HEADER,
                may_overwrite=submission_id == 4,
            )
            for submission_id, rows in samples_by_submission.items()
        ],
        submitted_samples=[
            row
            for submission_id, rows in samples_by_submission.items()
            for row in reversed(rows_of(submission_id, *rows))
        ],
        id_registry=[entry_of(row) for row in (*SAMPLES, sample(study="ELM"))],
    )

    def run_publish(dir_name, transform=lambda df: df, **options):
        publish_dir = tmp_path / dir_name
        if not publish_dir.exists():
            (publish_dir / "ASH").mkdir(parents=True)
            for manifest_id in ("m2", "m3"):
                (publish_dir / get_published_path(manifest_id)).write_bytes(b"older")
        inputs = (
            tables.submissions,
            transform(tables.submitted_samples),
            ReferenceData.of(tables),
        )
        return publish(*inputs, str(publish_dir), f"{publish_dir}-run", **options)[
            "verdicts"
        ].select("submission_id", "verdict")

    return run_publish


def test_publish_writes_only_accepted_manifests(run, tmp_path):
    assert_same_rows(run("tree"), EXPECTED_VERDICTS)
    contents = read_tree(tmp_path / "tree")
    assert contents.keys() == {
        "ASH",
        get_published_path("m1"),
        get_published_path("m2"),
        get_published_path("m3"),
    }
    assert (
        contents[get_published_path("m2")]
        == b"older"
        != contents[get_published_path("m3")]
    )
    with (tmp_path / "tree" / get_published_path("m1")).open(
        newline="", encoding="utf-8"
    ) as csv_file:
        assert list(csv.reader(csv_file)) == [
            HEADER,
            *([row[name] or "" for name in HEADER] for row in SAMPLES),
        ]


def test_resumed_publish_matches_uninterrupted_run(run, tmp_path, fail_in):
    run("unbroken")
    publish_dir = tmp_path / "stopped"
    run("stopped", max_files=0)
    assert get_published_path("m1") not in read_tree(publish_dir)
    run("stopped", max_files=1)
    assert (
        get_published_path("m1") in read_tree(publish_dir)
        and read_tree(publish_dir)[get_published_path("m3")] == b"older"
    )
    # Fail after a file is written but before the write is recorded.
    with fail_in("samplegate.sinks.store.Version.save"):
        run("stopped")

    assert_same_rows(run("stopped"), EXPECTED_VERDICTS)
    assert read_tree(publish_dir) == read_tree(tmp_path / "unbroken")
    mtimes = {path: path.stat().st_mtime_ns for path in publish_dir.rglob("*")}
    run("stopped")
    assert {path: path.stat().st_mtime_ns for path in publish_dir.rglob("*")} == mtimes


def test_rerun_accepts_reordered_input_but_rejects_changed_input(run):
    run("tree", max_files=0)
    assert_same_rows(
        run("tree", lambda df: df.repartition(3), max_files=0), EXPECTED_VERDICTS
    )
    swapped_columns = {"remarks": "alternative_id1", "alternative_id1": "remarks"}
    with pytest.raises(ChangedInputError):
        run(
            "tree",
            lambda df: df.toDF(
                *(swapped_columns.get(name, name) for name in df.columns)
            ),
        )


def test_file_created_after_planning_is_not_overwritten(run, tmp_path):
    run("tree", max_files=0)
    (tmp_path / "tree" / get_published_path("m1")).write_bytes(b"put there by hand")
    with pytest.raises(Exception, match="Another file has taken the name"):
        run("tree")
    assert (
        tmp_path / "tree" / get_published_path("m1")
    ).read_bytes() == b"put there by hand"


def test_restarted_intake_excludes_own_output_from_history(
    spark, make_tables, tmp_path, out, fail_in
):
    existing_sample = sample(1, 1)
    new_sample = sample(1, 2, mid="m2", race_for_qc="White")
    tables = make_tables(
        master_samples=[existing_sample],
        id_registry=[entry_of(existing_sample), entry_of(new_sample)],
        uploads=[
            make_upload("a", [new_sample], mid="m2"),
            make_upload("b", [new_sample], mid="m2"),
            make_upload("c", [new_sample], mid="m3"),
        ],
    )
    (tmp_path / "tree" / "ASH").mkdir(parents=True)
    list_paths = unpack_exclusions(tables), unpack_corrections(tables)
    common_args = (
        ReferenceData.of(tables),
        unpack_uploads(tables),
        SourcePaths(str(tmp_path / "tree"), *list_paths),
        out,
    )
    run_intake = partial(intake, tables.uploads, tables.master_samples, *common_args)
    for step in ("audit", "_record_outcomes"):
        with fail_in(f"samplegate.plans.intake.{step}"):
            run_intake()

    assert_same_rows(
        run_intake()["outcomes"].drop("object_path"),
        [
            ("publish", "published", 1, get_published_path("m2"), 1),
            ("publish", "batch_taken", 1, None, 0),
            ("combine", "out_of_sequence", None, None, 0),
        ],
    )
    assert read_tree(tmp_path / "tree").keys() == {"ASH", get_published_path("m2")}
    assert (
        len(VersionedStore(spark, f"{out}/ingest").versions())
        == len(VersionedStore(spark, f"{out}/publish/receipts").versions())
        == 1
    )
    assert Path(
        VersionedStore(spark, f"{out}/audit").latest().path("inconsistency_race_for_qc")
    ).exists()
    with pytest.raises(ChangedInputError):
        intake(tables.uploads.limit(1), tables.master_samples, *common_args)


def test_register_and_publish_resumes_and_exports_registry(
    spark, make_tables, tmp_path, out, fail_in
):
    row = sample(clinical_id="007")
    entry_without_clinical_id = entry_of(sample(9), clinical_id="")
    tables = make_tables(
        id_requests=[
            make_add_request(2, entry_of(row)),
            make_remove_request(3, "ASH", "T1-1"),
            make_add_request(4, entry_without_clinical_id),
        ],
        submissions=[submission(submission_id) for submission_id in (1, 2, 3)],
        submitted_samples=[
            submitted_row
            for submission_id in (1, 2, 3)
            for submitted_row in rows_of(submission_id, row)
        ],
    )
    (tmp_path / "tree/ASH").mkdir(parents=True)
    (tmp_path / "json").mkdir()
    (tmp_path / "json/ids.json").write_text('{"ASH": {}, "ELM": {}}')
    inputs = (
        tables.submissions,
        tables.submitted_samples,
        tables.studies,
        tables.vocabularies,
    )
    registry_paths = RegistryPaths(f"{tmp_path}/json", *unpack_id_lists(tables))
    run_pipeline = partial(
        register_and_publish, *inputs, registry_paths, f"{tmp_path}/tree", out
    )
    with fail_in("samplegate.plans.register.write_registry_documents"):
        run_pipeline()

    version = run_pipeline()
    verdicts = version["outcomes"].select("submission_id", "verdict")
    assert_same_rows(
        verdicts, [(1, "unmatched_ids"), (2, "published"), (3, "unmatched_ids")]
    )
    assert sorted(
        line[0] for line in read_report(version.path("unmatched_ids"))[1]
    ) == ["1", "3"]
    documents = [
        json.loads(path.read_bytes())
        for path in sorted(Path(version.path("documents")).iterdir())
    ]
    assert documents == [{"ASH": {"T9-1": ["ASH_000009_s1", ""]}}, {"ELM": {}}]
    assert len(VersionedStore(spark, f"{out}/registry").versions()) == 2
    (tmp_path / "json/ids.json").write_text('{"ASH": {}}')
    with pytest.raises(ChangedInputError):
        run_pipeline()

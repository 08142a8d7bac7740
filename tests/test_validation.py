from pathlib import Path

import pytest
from pyspark.sql import functions as F

from samplegate.functions.ids import has_bad_characters
from samplegate.functions.names import batch_number, mid_of_file, qc_tag, tag_status
from samplegate.functions.text import is_one_of, strip_white_space, to_number
from samplegate.plans.ingest import decode_bucket, ingest
from samplegate.plans.validate import (
    ManifestError,
    require_valid_manifest,
    validate_master,
    validate_submissions,
)
from samplegate.sinks.store import VersionedStore
from samplegate.sources.unpack import unpack_uploads
from samplegate.template import MANIFEST_COLUMNS
from tests.builders import SELF_CHECK_TAG, rows_of, sample, submission, make_upload
from tests.compare import assert_same_rows


@pytest.mark.parametrize(
    ("expression", "results"),
    [
        (
            qc_tag,
            {
                "X_selfQCV3_2024-01-31": "selfQCV3_2024-01-31",
                "selfQC_123456789": "selfQC_12345678",
                "x": None,
            },
        ),
        (
            tag_status,
            {
                "X_selfQC_240131": "bad_version",
                "X_selfQCV2_240131": "v2",
                "X_selfQCV3_24": "no_tag",
            },
        ),
        (
            mid_of_file,
            {
                "A_1/A_m3 (1).csv": "m3 (1)",
                "A/A_m4.csv.csv": "m4",
                "A_1/list.csv": "list",
            },
        ),
        (
            batch_number,
            {
                "m02": 2,
                "m10": 10,
                "M2": None,
                "m2b": None,
                "m": None,
                "m-1": None,
                "m1\n": None,
            },
        ),
        (
            to_number,
            {
                "-5": -5.0,
                "6.1e1": 61.0,
                ".5": 0.5,
                ">89": None,
                "61d": None,
                "NaN": None,
                " 61": None,
            },
        ),
        (
            has_bad_characters,
            {
                "A-1/(b).c :=_": False,
                "": False,
                "a#": True,
                "é": True,
                " a": True,
                "a\n": True,
            },
        ),
        (strip_white_space, {"\t a  b\N{NO-BREAK SPACE}\r": "a  b", " ": ""}),
        (
            lambda name: is_one_of(name, ["it's", "\\n", "${x}"]),
            {"it's": True, "\\n": True, "${x}": True, "\n": False},
        ),
    ],
)
def test_column_expressions_return_expected_values(spark, expression, results):
    input_df = spark.createDataFrame([(text,) for text in results], "text string")
    assert dict(input_df.select("text", expression("text")).collect()) == results


@pytest.fixture
def check(make_tables):
    def run_validation(*samples, transform=lambda df: df, **options):
        tables = make_tables(master_samples=list(samples))
        return require_valid_manifest(
            transform(tables.master_samples.select(*MANIFEST_COLUMNS)),
            tables.vocabularies,
            **options,
        )

    return run_validation


def test_invalid_manifest_raises_first_error_with_all_findings(check):
    with pytest.raises(ManifestError, match="identity: clinical_id='0001'") as exc_info:
        check(
            sample(1),
            sample(2, clinical_id="0001", age=">89"),
            sample(3, clinical_id="0001"),
        )
    findings_df = exc_info.value.findings.select(
        "rule_name", "bad_value", "competing_value"
    )
    identity_conflicts = [
        ("identity", "0001", f"ASH_00000{participant_number}")
        for participant_number in (1, 2, 3)
    ]
    assert_same_rows(findings_df, [*identity_conflicts, ("age", ">89", None)])


def test_required_column_check_is_case_sensitive(check):
    with pytest.raises(ManifestError, match="missing_columns: sex"):
        check(sample(), transform=lambda df: df.withColumnRenamed("sex", "Sex"))


def test_only_master_manifest_allows_multiple_studies(check):
    samples = sample(study="ASH"), sample(study="ELM", diagnosis="early PD")
    with pytest.raises(ManifestError, match="several_studies"):
        check(*samples)
    warnings_df = check(
        *samples, transform=lambda df: df.withColumn("age", F.lit(61.5)), is_master=True
    )
    expected = [
        ("arm_diagnoses", "warning", diagnosis)
        for diagnosis in ("idiopathic PD", "early PD")
    ]
    assert_same_rows(
        warnings_df.select("rule_name", "severity", "competing_value"), expected
    )


def test_validation_partitions_findings_by_severity_and_summarizes_valid_submissions(
    make_tables, out
):
    control_sample = sample(study_type="Prodromal", phenotype="Control")
    tables = make_tables(
        submissions=[submission(1), submission(2)],
        submitted_samples=rows_of(1, control_sample)
        + rows_of(2, sample(region_for_qc="usa")),
        master_samples=[control_sample, sample(2, study="ELM", region_for_qc="usa")],
    )
    submissions_version = validate_submissions(
        tables.submissions, tables.submitted_samples, tables.vocabularies, f"{out}/new"
    )
    assert_same_rows(
        submissions_version["arm_summary"].select("submission_id", "n_samples"),
        [(1, 1)],
    )
    for version in submissions_version, validate_master(
        tables.master_samples, tables.vocabularies, f"{out}/master"
    ):
        findings_df = version["findings"].select("severity", "rule_name", "bad_value")
        assert_same_rows(
            findings_df,
            [
                ("warning", "control_in_prodromal", "Control"),
                ("error", "vocabulary", "usa"),
            ],
        )
        assert len(list(Path(version.path("findings")).glob("severity=*"))) == 2


def test_ingest_is_idempotent_adds_source_metadata_and_rejects_unreadable_uploads(
    spark, make_tables, out
):
    non_metadata_columns = [
        name for name in MANIFEST_COLUMNS if name not in ("manifest_id", "filename")
    ]
    existing_uploads = [
        make_upload("good", [sample()], mid="m4", header=non_metadata_columns),
        make_upload("empty", []) | {"workbook": b""},
    ]
    bucket = unpack_uploads(make_tables(uploads=existing_uploads))
    tables = make_tables(uploads=[*existing_uploads, make_upload("gone", [sample()])])
    for _ in range(2):
        ingest(tables.uploads, bucket, tables.vocabularies, out)
    latest_version = VersionedStore(spark, out).latest()
    ingested_df = latest_version["rows"].select(
        "clinical_id", "manifest_id", "filename"
    )
    assert_same_rows(ingested_df, [("0001", "m4", f"ASH_{SELF_CHECK_TAG}_m4.csv")])
    assert [row.verdict for row in latest_version["rejected"].collect()] == [
        "unreadable"
    ] * 2
    unreadable_df = decode_bucket(spark, bucket, f"{out}-decoded")["unreadable"]
    assert [row.object_path for row in unreadable_df.collect()] == [
        existing_uploads[1]["object_path"]
    ]

"""Tests for the audit reports, using one study with historical samples and three submissions for its next batch."""

import csv
from pathlib import Path

import pytest

from samplegate.operators.conflicts import (
    get_report_columns,
    get_conflict_samples,
    find_conflicts,
    pivot_values_by_replicate,
    wide_report,
)
from samplegate.operators.history import filter_in_sequence
from samplegate.operators.participants import find_participant_conflicts
from samplegate.operators.pools import OWNER_KEY, expand_pool, build_participant_pool
from samplegate.operators.rules import MANIFEST_GROUP_RULES
from samplegate.operators.validation import evaluate_pooled_group_rules
from samplegate.plans.audit import (
    audit,
    reconcile,
    store_long_report,
    store_wide_report,
)
from samplegate.plans.history import combine
from samplegate.plans.standards import SourcePaths, ReferenceData
from samplegate.runtime.scratch import materialize
from samplegate.sinks.store import VersionedStore
from samplegate.sources.tables import Tables
from tests.builders import (
    entry_of,
    published,
    rows_of,
    sample,
    submission,
    write_collection,
)
from tests.compare import assert_same_rows, read_report
from tests.costs import measure_shuffle

SEX_COLUMN = "biological_sex_for_qc"
COMPARED_COLUMNS = [SEX_COLUMN, "phenotype", "race_for_qc", "age_of_onset"]


@pytest.fixture(scope="module")
def jobs(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("audit")
    unregistered = sample(2)
    mistyped = sample(3, clinical_id="3")
    history = [sample(1, 9, sex="1", age_of_onset="61"), unregistered, mistyped]
    control_fields = {"phenotype": "Control", "diagnosis": "healthy"}
    conflicting = sample(
        1,
        10,
        mid="m2",
        sex="2",
        age_of_onset="61.0",
        **control_fields,
        **{SEX_COLUMN: "Female"},
    )
    excluded = sample(2, 2, mid="m2")
    duplicate = sample(4, mid="m2", sample_id="T2-1")
    dataset_dir = write_collection(
        folder / "tables",
        master_samples=history,
        finalized_files=[published("ASH/")],
        submissions=[
            submission(submission_id, mid="m2") for submission_id in (1, 2, 3)
        ],
        submitted_samples=rows_of(1, conflicting)
        + rows_of(2, excluded)
        + rows_of(3, duplicate),
        id_registry=[entry_of(history[0]), entry_of(sample(3)), entry_of(conflicting)],
        exclusion_lines=[{"line_text": f" {excluded['global_sample_id']}\r"}],
        id_corrections=[
            {"global_sample_id": mistyped["global_sample_id"], "clinical_id": "0003"}
        ],
    )
    tables = Tables(spark, dataset_dir)
    inputs = tables.submissions, tables.submitted_samples, tables.master_samples
    source_paths = SourcePaths.unpacked_from(tables)
    combined = combine(
        *inputs, tables.studies, source_paths.published_root, f"{folder}/combine"
    )
    return combined, audit(
        *inputs,
        ReferenceData.of(tables),
        source_paths,
        f"{folder}/audit",
        COMPARED_COLUMNS,
    )


def test_history_is_stored_once_and_shared_by_all_submissions(jobs):
    pool_df = jobs[0]["pool"]
    verdicts_df = jobs[0]["verdicts"]
    assert pool_df.count() == 6 and "gdpr_flag" not in pool_df.columns
    counts_df = (
        expand_pool(pool_df, filter_in_sequence(verdicts_df).select(*OWNER_KEY))
        .groupBy("submission_id")
        .count()
    )
    assert_same_rows(counts_df, verdicts_df.select("submission_id", "n_combined"))


def test_exclusion_exempts_history_rows_only_for_its_own_submission(jobs):
    expected = [
        (1, "unmatched_ids", 0, 2, 1),
        (2, "ok", 1, 0, 0),
        (3, "duplicate_sample_id", 0, None, None),
    ]
    assert_same_rows(jobs[1]["verdicts"], expected)
    _, rows = read_report(jobs[1].path("unmatched_ids"))
    assert rows == [
        ["", "ASH", "T2-1", "ASH_000002_s1", "0002", "m1", "PD", "unknown_sample_id"]
    ]


def test_each_compared_column_gets_verdict_and_ages_compare_numerically(jobs):
    failing = {(1, SEX_COLUMN), (1, "phenotype")}
    expected = [
        (sub_id, name, "FAIL" if (sub_id, name) in failing else "PASS")
        for sub_id in (1, 2)
        for name in COMPARED_COLUMNS
    ]
    assert_same_rows(
        jobs[1]["column_verdicts"].select("submission_id", "column_name", "verdict"),
        expected,
    )


def test_only_columns_with_conflicts_get_reports(jobs):
    report_names = {
        path.name for path in Path(jobs[1].location).glob("*inconsistency_*")
    }
    assert report_names == {
        f"{prefix}inconsistency_{name}"
        for prefix in ("", "long_")
        for name in (SEX_COLUMN, "phenotype")
    }


def test_wide_report_has_one_column_per_replicate_in_lexicographic_order(jobs):
    assert read_report(jobs[1].path(f"inconsistency_{SEX_COLUMN}")) == (
        [
            "submission_id",
            "participant_id",
            f"{SEX_COLUMN}_s10",
            f"{SEX_COLUMN}_s9",
            "replacing_value",
            "study",
        ],
        [["1", "ASH_000001", "Female", "Male", "Male", "ASH"]],
    )


def test_long_reports_include_only_their_own_context_columns(jobs):
    header, rows = read_report(jobs[1].path(f"long_inconsistency_{SEX_COLUMN}"))
    assert header[6:] == ["sex", SEX_COLUMN]
    assert rows == [
        ["1", "ASH_000001_s10", "ASH_000001", "T1-10", "0001", "m2", "2", "Female"],
        ["1", "ASH_000001_s9", "ASH_000001", "T1-9", "0001", "m1", "1", "Male"],
    ]
    header, _ = read_report(jobs[1].path("long_inconsistency_phenotype"))
    assert header[6:] == ["study_arm", "study_type", "diagnosis", "phenotype"]


@pytest.fixture
def wide_files(spark, make_tables, out):
    """Return a function that writes each submission's wide report on ``sex`` and returns its CSV rows.

    The function takes one ``{replicate_no: sex}`` dict per submission.
    """

    def write_reports(*batches):
        samples = [
            [sample(replicate_no=name, sex=sex) for name, sex in batch.items()]
            for batch in batches
        ]
        tables = make_tables(
            submissions=[
                submission(submission_id) for submission_id in range(len(batches))
            ],
            submitted_samples=[
                row
                for submission_id, rows in enumerate(samples)
                for row in rows_of(submission_id, *rows)
            ],
        )
        pool_df = build_participant_pool(
            tables.submissions,
            tables.submitted_samples,
            tables.master_samples,
            tables.studies,
        )
        with VersionedStore(spark, out).new_version() as version:
            store_wide_report(
                version, wide_report(pool_df, find_conflicts(pool_df, ["sex"]), ["sex"])
            )
        paths = sorted(Path(version.path("inconsistency_sex")).iterdir())
        return [list(csv.reader(path.read_text().splitlines())) for path in paths]

    return write_reports


def test_wide_report_accepts_arbitrary_replicate_labels(wide_files):
    ((header, row),) = wide_files({"S1": "a", "s.`1": "b", "s1": "c", None: "d"})
    assert list(zip(header[2:-2], row[2:-2])) == [
        ("sex_S1", "a"),
        ("sex_s.`1", "b"),
        ("sex_s1", "c"),
        ("sex_", "d"),
    ]


def test_high_cardinality_replicates_add_columns_only_to_their_own_submission_report(
    wide_files,
):
    sex_by_replicate = {f"tube {i:04d}": str(i) for i in range(1002)}
    (header, row), (other_header, _) = wide_files(
        sex_by_replicate, {"s1": "1", "s2": "2"}
    )
    assert dict(zip(header[2:-2], row[2:-2])) == {
        f"sex_{name}": sex for name, sex in sex_by_replicate.items()
    }
    assert other_header == [
        "submission_id",
        "participant_id",
        "sex_s1",
        "sex_s2",
        "replacing_value",
        "study",
    ]


def test_conflict_row_counts_include_history_rows(jobs):
    errors_df = (
        jobs[1]["findings"]
        .where("severity = 'error'")
        .select("submission_id", "bad_value", "n_rows")
    )
    assert_same_rows(errors_df, [(3, "T2-1", 2)])
    warnings_df = (
        jobs[1]["findings"]
        .where("severity = 'warning'")
        .select("submission_id", "competing_value", "n_rows")
    )
    assert_same_rows(warnings_df, [(1, "healthy", 1), (1, "idiopathic PD", 3)])


@pytest.mark.parametrize(
    ("order", "proposal"), [("text", "Male"), ("numeric", "Female")]
)
def test_last_replicate_depends_on_sort_order(make_tables, order, proposal):
    master_df = make_tables(
        master_samples=[sample(1, 9), sample(1, 10, **{SEX_COLUMN: "Female"})]
    ).master_samples
    assert (
        find_participant_conflicts(master_df, order=order).first().replacing_value
        == proposal
    )


def test_unknown_columns_cannot_be_compared():
    with pytest.raises(ValueError, match="shoe_size"):
        get_report_columns(["shoe_size"])


@pytest.mark.parametrize(("registered", "reported"), [([1, 2], None), ([1], ["2"])])
def test_only_unmatched_submissions_are_reported(
    make_tables, out, registered, reported
):
    tables = make_tables(
        submissions=[submission(1), submission(2)],
        submitted_samples=rows_of(1, sample(1)) + rows_of(2, sample(2)),
        id_registry=[entry_of(sample(participant)) for participant in registered],
    )
    version = reconcile(
        tables.submissions,
        tables.submitted_samples,
        tables.studies,
        tables.id_registry,
        out,
    )
    report_path = Path(version.path("unmatched_ids"))
    assert (
        [row[0] for row in read_report(report_path)[1]]
        if report_path.exists()
        else None
    ) == reported


def test_spark_job_count_does_not_grow_with_compared_columns(
    spark, make_tables, tmp_path
):
    overrides = {"sex": "2", "race": "other", "remarks": "redo", "age": "70"}
    tables = make_tables(
        submissions=[submission(1)],
        submitted_samples=rows_of(1, sample(), sample(1, 2, **overrides)),
    )
    pool_df = build_participant_pool(
        tables.submissions,
        tables.submitted_samples,
        tables.master_samples,
        tables.studies,
    )

    def count_spark_jobs(columns):
        folder = str(tmp_path / str(len(columns)))
        conflicts_df = materialize(find_conflicts(pool_df, columns))
        spark.sparkContext.setJobGroup(folder, "reports")
        with VersionedStore(spark, folder).new_version() as version:
            store_wide_report(
                version, pivot_values_by_replicate(pool_df, conflicts_df, columns)
            )
            store_long_report(
                version, get_conflict_samples(pool_df, conflicts_df, columns), columns
            )
        assert len(
            list(Path(version.location).glob("*inconsistency_*/*.csv"))
        ) == 2 * len(columns)
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(folder))

    # Adaptive query execution may plan a stage or two differently from run to run.
    assert count_spark_jobs(list(overrides)) <= count_spark_jobs(["sex"]) + 2


def test_column_verdicts_cover_exactly_the_submissions_with_a_conflict_count(
    messy, out
):
    inputs = (
        messy.submissions,
        messy.submitted_samples,
        messy.master_samples,
        ReferenceData.of(messy),
    )
    result = audit(*inputs, SourcePaths.unpacked_from(messy), out)
    verdicts = result["verdicts"].collect()
    compared_ids = {
        row.submission_id for row in verdicts if row.n_conflicts is not None
    }
    assert 0 < len(compared_ids) < len(verdicts)
    assert {
        row.submission_id for row in result["column_verdicts"].collect()
    } == compared_ids


def faults_in_pool(spark, folder):
    pool_df = spark.read.parquet(folder)
    conflicts_df = materialize(find_conflicts(pool_df, ["race_for_qc"]))
    conflict_samples_df = get_conflict_samples(
        pool_df, conflicts_df, ["race_for_qc"]
    ).select("participant_id", "checked_value")
    return conflict_samples_df.union(
        evaluate_pooled_group_rules(pool_df, MANIFEST_GROUP_RULES).select(
            "bad_value", "competing_value"
        )
    )


def test_valid_history_rows_are_shuffled_only_for_aggregation(
    make_tables, tmp_path, out
):
    history = rows_of(None, *map(sample, range(3000)))
    tables = make_tables(
        submitted_samples=history
        + rows_of(1, sample(7, 2, race_for_qc="Other", clinical_id="x"))
    )
    tables.submitted_samples.selectExpr("*", "study AS study_family").write.parquet(out)
    metrics = measure_shuffle(faults_in_pool, out, tmp_path)
    assert_same_rows(
        metrics.rows,
        [("ASH_000007", value) for value in ("Asian", "Other", "0007", "x")],
    )
    assert metrics.shuffled_records < 4.5 * len(history)

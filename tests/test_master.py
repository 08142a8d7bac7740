from pathlib import Path

from samplegate.operators.cleaning import with_corrections
from samplegate.plans.master import import_master, read_study, refresh_master
from samplegate.sources.unpack import unpack_master_sheet, unpack_published
from samplegate.template import MASTER_COLUMNS
from tests.builders import published, sample
from tests.compare import assert_same_rows


def test_read_study_prunes_partitions_of_imported_master(spark, make_tables, out):
    rows = [sample(study=f"S{i}", age="61.0") for i in range(40)] + [
        sample(2, study="S7", age=">89")
    ]
    imported = import_master(
        spark,
        unpack_master_sheet(make_tables(master_samples=rows)),
        out,
        shelf_digits=2,
    )
    assert_same_rows(
        imported["bad_ages"], [("S7", "S7_000002_s1", "T2-1", "age", ">89")]
    )

    # Corrupt the files in all other partitions to verify that they are never opened.
    partition = imported["samples"].where("study = 'S7'").first().shelf
    for file in Path(imported.path("samples")).glob("*/*.parquet"):
        if file.parent.name != f"shelf={partition}":
            file.write_bytes(b"not a table")
    study_df = read_study(imported, "S7").select("clinical_id", "age", "n_bad_ages")
    assert_same_rows(study_df, [("0001", 61.0, 0), ("0002", None, 1)])


def test_refresh_quarantines_suspect_files_and_rows_and_is_idempotent(make_tables, out):
    tables = make_tables(
        master_samples=[sample(gdpr_flag="yes")],
        finalized_files=[
            published("ASH/ASH_m1.csv", sample(9)),
            published(
                "ASH/ASH_m2.csv",
                sample(2, mid="m2"),
                sample(3, mid="m3"),
                sample(4, study="ELM", mid="m2"),
            ),
            published("ELM/ELM_m1.csv", sample(study="ELM")),
            published("ELM/ELM_copy_m1.csv", sample(study="ELM")),
        ],
    )
    published_root = unpack_published(tables)
    first_run = refresh_master(
        tables.master_samples, tables.studies, published_root, out
    )
    assert first_run["samples"].columns == [*MASTER_COLUMNS, "file_path"]
    merged_df = first_run["samples"].select("clinical_id", "gdpr_flag", "file_path")
    assert_same_rows(
        merged_df, [("0001", "yes", None), ("0002", None, "ASH/ASH_m2.csv")]
    )
    assert_same_rows(
        first_run["held_rows"].select("line_no", "reason"),
        [(3, "other_mid"), (4, "other_study")],
    )
    assert {row.file_path for row in first_run["held_files"].collect()} == {
        "ELM/ELM_m1.csv",
        "ELM/ELM_copy_m1.csv",
    }
    assert_same_rows(
        refresh_master(first_run["samples"], tables.studies, published_root, out)[
            "samples"
        ],
        first_run["samples"],
    )


def test_corrections_are_idempotent(messy):
    corrected_df = with_corrections(messy.master_samples, messy.id_corrections)
    assert not corrected_df.where("outcome = 'corrected'").isEmpty()
    assert (
        with_corrections(corrected_df, messy.id_corrections)
        .where("outcome = 'corrected'")
        .isEmpty()
    )

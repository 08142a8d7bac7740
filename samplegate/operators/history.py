"""A study family's history: its master sheet rows, plus published files not yet merged into the master."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from samplegate.functions.labels import first_matching_label
from samplegate.functions.names import (
    batch_number,
    is_manifest_path,
    next_mid,
    mid_of_file,
    top_level_folder,
)
from samplegate.functions.spans import any_column_varies
from samplegate.operators.families import with_family
from samplegate.operators.frames import count_rows, lookup, union_all, drop_nulls
from samplegate.runtime.scratch import materialize
from samplegate.runtime.tasks import run_concurrently
from samplegate.sources.csv_manifests import read_csv_rows
from samplegate.sources.folders import list_tree
from samplegate.template import MANIFEST_COLUMNS

BATCH_KEY = ["study_family", "mid"]
MAX_BATCH_NUMBER = 99


class History(NamedTuple):
    """The assembled history of a set of study families.

    ``families`` lists each family with the ``problem`` that prevents assembling its history, or null.
    ``rows`` has the valid families' ``study_family``, ``origin`` (``master`` or ``file``) and manifest columns.
    ``batches`` has their ``n_rows`` per family, origin, ``study`` and ``manifest_id``.
    """

    families: DataFrame
    rows: DataFrame
    batches: DataFrame


def filter_manifest_files(files: DataFrame) -> DataFrame:
    """Keep the published manifests among ``files``, adding the family and mid parsed from their ``path``."""
    path_columns = {
        "study_family": top_level_folder("path"),
        "mid": mid_of_file("path"),
    }
    return files.where(is_manifest_path("path")).withColumns(path_columns)


def get_family_folders(listing: DataFrame) -> DataFrame:
    """Return each folder in a directory listing as a candidate ``study_family``."""
    folders = listing.where(F.col("path").endswith("/"))
    return folders.selectExpr(
        "left(path, length(path) - 1) AS study_family", "true AS has_folder"
    )


def get_master_batches(master: DataFrame, studies: DataFrame) -> DataFrame:
    """Return the distinct ``study_family`` and nullable ``mid`` of the master rows with a non-null study."""
    batches = (
        drop_nulls(master, "study").selectExpr("study", "manifest_id AS mid").distinct()
    )
    return with_family(batches, studies).select(*BATCH_KEY).distinct()


def build_file_catalog(
    files: DataFrame, master: DataFrame, studies: DataFrame
) -> DataFrame:
    """List each manifest file with its batch, flagging duplicate batches and those not yet in the master."""
    manifests = filter_manifest_files(files.drop("content"))
    with_file_counts = lookup(
        manifests, count_rows(manifests, BATCH_KEY, "n_files"), BATCH_KEY
    )
    catalog = lookup(
        with_file_counts,
        get_master_batches(master, studies).withColumn("in_master", F.lit(True)),
        BATCH_KEY,
    )
    return catalog.selectExpr(
        *manifests.columns,
        "n_files > 1 AS is_duplicate",
        "in_master IS NULL AS is_pending",
    )


def assemble_history(
    families: DataFrame, master: DataFrame, studies: DataFrame, published_root: str
) -> History:
    """Assemble the history of each ``study_family``, reading only the files not yet in the master.

    A family has no history if its folder is missing (``no_folder``) or two of its files map to the same batch
    (``duplicate_mid``). Legacy columns are dropped.
    """
    spark = master.sparkSession
    batch_columns = ["study", "manifest_id"]
    listing, master_counts = run_concurrently(
        spark,
        [
            lambda: list_tree(spark, published_root),
            lambda: materialize(count_rows(master, batch_columns)),
        ],
    )
    families = materialize(_with_problems(families, listing))
    valid_families = families.where("problem IS NULL")
    files = filter_manifest_files(listing).join(
        valid_families, "study_family", "left_semi"
    )
    pending_files = materialize(
        lookup(
            files, get_master_batches(master_counts, studies), BATCH_KEY, "left_anti"
        )
    )
    csv_rows = materialize(read_csv_rows(pending_files, published_root))
    file_rows = csv_rows.withColumns(
        {"study_family": top_level_folder("path"), "origin": F.lit("file")}
    )

    def union_sources(
        from_master: DataFrame, from_files: DataFrame, columns: Sequence[str]
    ) -> DataFrame:
        filtered_master = with_family(from_master, studies).join(
            valid_families, "study_family", "left_semi"
        )
        sources = filtered_master.withColumn("origin", F.lit("master")), from_files
        return union_all(
            df.select("study_family", "origin", *columns) for df in sources
        )

    file_counts = count_rows(file_rows, ["study_family", "origin", *batch_columns])
    batches = union_sources(master_counts, file_counts, [*batch_columns, "n_rows"])
    return History(
        families, union_sources(master, file_rows, MANIFEST_COLUMNS), batches
    )


def _with_problems(families: DataFrame, listing: DataFrame) -> DataFrame:
    entries = union_all(
        [get_family_folders(listing), filter_manifest_files(listing).select(*BATCH_KEY)]
    )
    folder_flags = (
        count_rows(entries, [*BATCH_KEY, "has_folder"])
        .groupBy("study_family")
        .agg(
            F.bool_or("has_folder").alias("has_folder"),
            F.expr("bool_or(n_rows > 1) AS has_duplicate"),
        )
    )
    problem = first_matching_label(
        {"no_folder": "has_folder IS NULL", "duplicate_mid": "has_duplicate"}
    )
    return families.join(folder_flags, "study_family", "left").select(
        "study_family", problem.alias("problem")
    )


def count_samples_per_batch(history: History) -> DataFrame:
    """Return each family's ``status`` and, if it is ``ok``, the sample count per origin and batch."""
    batches = history.batches.groupBy("study_family", "origin", "manifest_id").agg(
        F.sum("n_rows").alias("n_samples")
    )
    return history.families.join(batches, "study_family", "left").selectExpr(
        "study_family",
        "coalesce(problem, IF(n_samples IS NULL, 'empty', 'ok')) AS status",
        "origin",
        "manifest_id",
        "coalesce(n_samples, 0) AS n_samples",
    )


def check_batch_sequence(
    submissions: DataFrame, rows: DataFrame, history: History, studies: DataFrame
) -> DataFrame:
    """Check that each submission matches its history's study family and is the next batch in sequence.

    The passing verdicts are ``ok`` and, for a confirmed first batch, ``first``. Also returns the ``study``,
    ``study_family``, ``expected_mid`` and the combined row count of the submission and its history.
    """
    history_stats = (
        with_family(history.batches, studies, "own_family")
        .withColumn("number", batch_number("manifest_id"))
        .groupBy("study_family")
        .agg(
            F.expr("sum(n_rows) AS n_history"),
            F.expr("bool_and(own_family <=> study_family) AS history_is_own"),
            F.expr("bool_or(number IS NULL) AS has_bad_mid"),
            F.expr("max(number) AS last_no"),
        )
    )
    submission_stats = rows.groupBy("submission_id").agg(
        F.count("*").alias("n_submitted"),
        F.when(~any_column_varies("study"), F.min("study")).alias("study"),
        any_column_varies("manifest_id").alias("has_several_mids"),
        F.min("manifest_id").alias("own_mid"),
    )
    verdict = first_matching_label(
        {
            "first": "n_history IS NULL AND first_confirmed",
            "no_history": "n_history IS NULL",
            "different_studies": "NOT (own_family <=> study_family AND history_is_own)",
            "several_mids": "has_several_mids",
            "bad_history": "has_bad_mid",
            "out_of_sequence": "own_mid IS DISTINCT FROM next_mid",
        },
        otherwise="ok",
    )
    return (
        with_family(submissions, studies)
        .join(history.families, "study_family", "left")
        .transform(lookup, history_stats, ["study_family"])
        .join(
            with_family(submission_stats, studies, "own_family").drop("study"),
            "submission_id",
            "left",
        )
        .withColumn("next_mid", next_mid("last_no"))
        .withColumn("verdict", F.coalesce("problem", verdict))
        .fillna(0, ["n_history", "n_submitted"])
        .selectExpr(
            "submission_id",
            "study",
            "study_family",
            "verdict",
            "IF(verdict IN ('ok', 'out_of_sequence'), next_mid, NULL) AS expected_mid",
            "IF(verdict IN ('ok', 'first'), n_history + n_submitted, NULL) AS n_combined",
        )
    )


def filter_in_sequence(verdicts: DataFrame) -> DataFrame:
    """Return the ``submission_id``, ``study`` and ``study_family`` of rows that pass ``check_batch_sequence``."""
    return verdicts.where("verdict IN ('ok', 'first')").select(
        "submission_id", "study", "study_family"
    )


def get_next_manifest_ids(
    files: DataFrame, master: DataFrame, studies: DataFrame
) -> DataFrame:
    """Return each family's last and next batch, its count of skipped numbers, and its unparseable ids."""
    sources = [
        get_master_batches(master, studies),
        filter_manifest_files(files).select(*BATCH_KEY),
        studies.select("study_family"),
    ]
    batch_stats = (
        union_all(sources)
        .distinct()
        .withColumn("number", batch_number("mid"))
        .groupBy("study_family")
        .agg(
            F.expr("coalesce(max(number), 0) AS last_no"),
            F.expr("count(DISTINCT nullif(number, 0)) AS n_used"),
            F.expr(
                "sort_array(collect_list(IF(number IS NULL, mid, NULL))) AS bad_mids"
            ),
        )
    )
    return batch_stats.withColumn("next_mid", next_mid("last_no")).selectExpr(
        "study_family",
        "last_no",
        "next_mid",
        "last_no - n_used AS n_skipped",
        "bad_mids",
        f"last_no >= {MAX_BATCH_NUMBER} AS is_exhausted",
    )

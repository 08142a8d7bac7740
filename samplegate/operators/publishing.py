"""Determine which submissions can be published and their target paths."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from samplegate.functions.labels import first_matching_label
from samplegate.functions.names import build_published_name, build_published_path
from samplegate.operators.families import with_family
from samplegate.operators.frames import lookup
from samplegate.operators.history import get_family_folders
from samplegate.runtime.scratch import materialize

IS_WRITTEN = "verdict IN ('published', 'overwritten')"

_SUBMISSION_ORDER = "struct(submitted_at, submission_id)"


def compute_publishing_verdicts(
    submissions: DataFrame,
    rows: DataFrame,
    rejections: DataFrame,
    studies: DataFrame,
    listing: DataFrame,
) -> DataFrame:
    """Compute each submission's ``verdict``, ``target_path`` and ``n_written``, as if processed in submission order.

    ``rejections`` holds the ``rejection`` of submissions that failed an earlier check, and ``listing`` lists the
    published directory tree. Only the first eligible submission for a path can create it, so no sequential
    pass is needed.
    """
    named_submissions = with_family(submissions, studies).withColumn(
        "name", build_published_name()
    )
    row_stats = (
        rows.join(named_submissions.select("submission_id", "name"), "submission_id")
        .groupBy("submission_id")
        .agg(
            F.expr("count(*) AS n_rows"),
            F.expr("bool_and(filename <=> name) AS bears_its_name"),
        )
    )
    rejection_reason = F.coalesce(
        first_matching_label({"no_tag": "name IS NULL"}),
        "rejection",
        first_matching_label(
            {
                "wrong_filename": "bears_its_name IS NOT TRUE",
                "no_folder": "has_folder IS NULL",
            }
        ),
    )
    validated = materialize(
        named_submissions.withColumn(
            "path", build_published_path("study_family", "name")
        )
        .join(rejections, "submission_id", "left")
        .join(row_stats, "submission_id", "left")
        .join(get_family_folders(listing), "study_family", "left")
        .join(listing.selectExpr("path", "true AS is_taken"), "path", "left")
        .withColumn("refusal", rejection_reason)
        .withColumn("turn", F.expr(_SUBMISSION_ORDER))
        .select(
            "submission_id",
            "turn",
            "path",
            "header_names",
            "n_rows",
            "refusal",
            "is_taken",
            "may_overwrite",
        )
    )
    first_per_path = (
        validated.where("refusal IS NULL")
        .groupBy("path")
        .agg(F.min("turn").alias("first_turn"))
    )
    is_new_path = "is_taken IS NULL AND turn = first_turn"
    outcome = first_matching_label(
        {"published": is_new_path, "overwritten": "may_overwrite"}, otherwise="exists"
    )
    return (
        lookup(validated, first_per_path, ["path"])
        .withColumn("verdict", F.coalesce("refusal", outcome))
        .withColumn("n_written", F.expr(f"IF({IS_WRITTEN}, n_rows, 0)"))
        .selectExpr(
            "submission_id",
            "verdict",
            "path AS target_path",
            "n_written",
            "header_names",
            "turn",
        )
    )


def get_last_writer_per_path(verdicts: DataFrame) -> DataFrame:
    """Return the last submission to write each ``path``, with its ``header_names`` and ``may_replace`` flag."""
    last_writer = F.expr(
        "max_by(struct(submission_id, header_names, verdict = 'overwritten' AS may_replace), turn) AS last"
    )
    return (
        verdicts.where(IS_WRITTEN)
        .groupBy(F.col("target_path").alias("path"))
        .agg(last_writer)
        .select("path", "last.*")
    )


def get_first_submission_per_family(
    submissions: DataFrame, studies: DataFrame
) -> DataFrame:
    """Keep only each family's earliest submission, since later ones would target the same next batch."""
    first_submission_id = F.expr(
        f"min_by(submission_id, {_SUBMISSION_ORDER}) AS submission_id"
    )
    first_per_family = (
        with_family(submissions, studies)
        .groupBy("study_family")
        .agg(first_submission_id)
    )
    return submissions.join(first_per_family, "submission_id", "left_semi")

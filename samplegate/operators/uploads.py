"""Convert uploaded objects into stamped submissions.

Stamping writes the curator-assigned batch id and the published file name into every row. A stamped
upload is treated as a submission whose ``submission_id`` is its ``object_path``.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from samplegate.functions.labels import first_matching_label
from samplegate.functions.names import (
    build_published_name,
    build_published_path,
    qc_tag,
    tag_status,
    top_level_folder,
)
from samplegate.functions.spans import any_column_varies
from samplegate.functions.text import string_array
from samplegate.operators.families import with_family
from samplegate.operators.frames import lookup
from samplegate.operators.ordering import with_row_number
from samplegate.runtime.scratch import materialize
from samplegate.sources.workbooks import Workbooks
from samplegate.template import MANIFEST_COLUMNS

STAMPED_COLUMNS = ("manifest_id", "filename")


class StampResult(NamedTuple):
    """The ``uploads`` with their ``filename``, ``n_rows``, stamped ``header_names`` and rejection reason
    (``refusal``), and the stamped ``rows`` of the accepted uploads."""

    uploads: DataFrame
    rows: DataFrame


def build_study_catalog(objects: DataFrame, studies: DataFrame) -> DataFrame:
    """Return a numbered list of the objects (``object_path``, ``n_bytes``) available to each study's curator.

    A study's object paths start with ``{study}/{study}`` or, if the study name contains a hyphen, with
    ``{text before the hyphen}/{study}``. Each path is truncated to the few prefix lengths used in its
    folder, which turns the prefix search into an equi-join.
    """
    prefixes = studies.selectExpr(
        "study",
        "stack(2, false, study, true, substring_index(study, '-', 1)) AS (is_shared_folder, folder)",
    ).where("NOT is_shared_folder OR contains(study, '-')")
    prefixes = prefixes.selectExpr(
        "study", "is_shared_folder", "folder || '/' || study AS prefix"
    )
    prefix_lengths = prefixes.groupBy(top_level_folder("prefix").alias("folder")).agg(
        F.collect_set(F.length("prefix")).alias("lengths")
    )
    matched_objects = (
        lookup(
            objects.withColumn("folder", top_level_folder("object_path")),
            prefix_lengths,
            ["folder"],
            "inner",
        )
        .selectExpr("object_path", "n_bytes", "explode(lengths) AS length")
        .where("length <= length(object_path)")
        .selectExpr("object_path", "n_bytes", "left(object_path, length) AS prefix")
        .join(prefixes, "prefix")
        .drop("prefix")
    )
    numbered = with_row_number(
        matched_objects, ["study"], ["is_shared_folder", "object_path"], "choice_no"
    )
    return numbered.select(
        "study", "object_path", "is_shared_folder", "choice_no", "n_bytes"
    )


def parse_filename_tags(uploads: DataFrame, studies: DataFrame) -> DataFrame:
    """Return each upload's self-check tag and version status, and its target file name and path."""
    return with_family(uploads, studies).select(
        "object_path",
        qc_tag("object_path").alias("tag"),
        tag_status("object_path").alias("status"),
        build_published_name().alias("filename"),
        build_published_path("study_family", build_published_name()).alias(
            "target_path"
        ),
    )


def filter_assigned_uploads(uploads: DataFrame) -> DataFrame:
    """Return the uploads that a curator has assigned to a study and a batch."""
    return uploads.where("study IS NOT NULL AND mid IS NOT NULL")


def stamp_uploads(assigned_uploads: DataFrame, workbooks: Workbooks) -> StampResult:
    """Stamp the workbook of each assigned upload, or record why it was rejected.

    A version 2 workbook already contains a batch id, which must match the assigned one. For a version 3
    workbook, the batch id is added here.
    """
    submissions = assigned_uploads.selectExpr(
        "object_path AS submission_id",
        "object_path",
        "uploaded_at AS submitted_at",
        "study",
        "mid",
    )
    files = workbooks.files.withColumnRenamed("path", "submission_id")
    rows = workbooks.rows.withColumnRenamed("path", "submission_id")
    row_stats = rows.groupBy("submission_id").agg(
        F.count("*").alias("n_rows"),
        any_column_varies("manifest_id").alias("has_several_mids"),
        F.min("manifest_id").alias("own_mid"),
    )
    status = tag_status("object_path")
    rejection_reason = first_matching_label(
        {
            "unreadable": "header_names IS NULL",
            "no_tag": status == "no_tag",
            "bad_version": status == "bad_version",
            "several_mids": (status == "v2") & F.col("has_several_mids"),
            "mid_mismatch": (status == "v2") & F.expr("own_mid IS DISTINCT FROM mid"),
        }
    )
    uploads = materialize(
        submissions.join(files, "submission_id", "left")
        .join(row_stats, "submission_id", "left")
        .select(
            *submissions.columns,
            build_published_name().alias("filename"),
            F.expr("IF(header_names IS NULL, NULL, coalesce(n_rows, 0)) AS n_rows"),
            rejection_reason.alias("refusal"),
            F.concat(
                "header_names",
                F.array_except(string_array(STAMPED_COLUMNS), "header_names"),
            ).alias("header_names"),
        )
    )
    stamp_values = uploads.where("refusal IS NULL").selectExpr(
        "submission_id", "mid AS manifest_id", "filename"
    )
    stamped_rows = rows.drop(*STAMPED_COLUMNS).join(stamp_values, "submission_id")
    return StampResult(
        uploads, stamped_rows.select("submission_id", "row_no", *MANIFEST_COLUMNS)
    )


def check_stamped_columns(submissions: DataFrame, rows: DataFrame) -> DataFrame:
    """Count the distinct studies, batch ids and file names in each submission's rows, and check that they match it."""
    stamp_values = rows.select("submission_id", "study", *STAMPED_COLUMNS).distinct()
    stamp_stats = stamp_values.groupBy("submission_id").agg(
        F.count_distinct(F.struct("study")).alias("n_studies"),
        F.count_distinct(F.struct("manifest_id")).alias("n_mids"),
        F.count_distinct(F.struct("filename")).alias("n_filenames"),
        F.min(F.struct("study", *STAMPED_COLUMNS)).alias("found"),
    )
    count_columns = ["n_studies", "n_mids", "n_filenames"]
    return (
        submissions.withColumn("filename", build_published_name())
        .join(stamp_stats, "submission_id", "left")
        .fillna(0, count_columns)
        .selectExpr(
            "submission_id",
            *count_columns,
            "(n_studies = 1 AND found.study = study) IS TRUE AS is_study_ok",
            "(n_mids = 1 AND found.manifest_id = mid) IS TRUE AS is_mid_ok",
            "(n_filenames = 1 AND found.filename = filename) IS TRUE AS is_filename_ok",
        )
    )

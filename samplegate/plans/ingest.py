"""Ingest uploaded workbooks: decode, stamp and validate them, then split them into accepted and rejected."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from samplegate.operators.rules import highest_priority_error
from samplegate.operators.uploads import filter_assigned_uploads, stamp_uploads
from samplegate.operators.validation import collect_manifest_findings
from samplegate.operators.vocabulary import Vocabulary
from samplegate.runtime.scratch import dropping_intermediates
from samplegate.sinks.store import VersionedStore, Version
from samplegate.sources.folders import list_tree
from samplegate.sources.workbooks import Workbooks, read_workbooks


@dropping_intermediates()
def decode_bucket(spark: SparkSession, bucket: str, out: str) -> Version:
    """Decode every object under ``bucket``. Writes their ``rows``, and the ``unreadable`` objects with their errors."""
    workbooks = read_workbooks(
        list_tree(spark, bucket).where("n_bytes IS NOT NULL"), bucket
    )
    with VersionedStore(spark, out).new_version() as version:
        version.save_all(
            rows=workbooks.rows.withColumnRenamed("path", "object_path"),
            unreadable=workbooks.files.where("problem IS NOT NULL").selectExpr(
                "path AS object_path", "problem"
            ),
        )
    return version


@dropping_intermediates()
def ingest(
    uploads: DataFrame, bucket: str, vocabularies: DataFrame, out: str
) -> Version:
    """Ingest the workbooks under ``bucket`` that have a ``study`` and a ``mid`` assigned in ``uploads``.

    ``uploads`` must also have ``object_path`` and ``uploaded_at``. A missing object is treated as unreadable.
    See ``ingest_workbooks`` for the output tables.
    """
    spark = uploads.sparkSession
    assigned_uploads = filter_assigned_uploads(uploads)
    objects = list_tree(spark, bucket).where("n_bytes IS NOT NULL")
    workbooks = read_workbooks(
        objects.join(assigned_uploads, F.expr("path = object_path"), "left_semi"),
        bucket,
    )
    with VersionedStore(spark, out).new_version() as version:
        ingest_workbooks(assigned_uploads, workbooks, Vocabulary(vocabularies), version)
    return version


def ingest_workbooks(
    assigned_uploads: DataFrame,
    workbooks: Workbooks,
    vocabulary: Vocabulary,
    version: Version,
) -> None:
    """Stamp and validate decoded workbooks, and save the results to ``version``.

    Writes ``findings``, per-upload ``verdicts``, the stamped ``rows`` of uploads whose verdict is ``ok``, and
    the remaining uploads as ``rejected``.
    """
    uploads, rows = stamp_uploads(assigned_uploads, workbooks)
    findings = version.save(
        "findings",
        collect_manifest_findings(uploads.where("refusal IS NULL"), rows, vocabulary),
    )
    errors = findings.groupBy("submission_id").agg(
        highest_priority_error().alias("error")
    )
    verdict = F.expr("coalesce(refusal, error, 'ok')")
    uploads_with_verdict = uploads.join(errors, "submission_id", "left").withColumn(
        "verdict", verdict
    )
    verdicts = version.save("verdicts", uploads_with_verdict.drop("refusal", "error"))
    version.save_all(
        rows=rows.join(verdicts.where("verdict = 'ok'"), "submission_id", "left_semi"),
        rejected=verdicts.where("verdict != 'ok'").select(
            "object_path", "study", "mid", "verdict"
        ),
    )

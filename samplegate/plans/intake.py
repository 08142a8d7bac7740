"""Restartable end-to-end pipeline from uploaded workbooks to published manifests, for all studies."""

from collections.abc import Callable, Sequence
from dataclasses import astuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from samplegate.functions.labels import first_matching_label
from samplegate.operators.publishing import IS_WRITTEN, get_first_submission_per_family
from samplegate.plans.audit import audit
from samplegate.plans.ingest import ingest
from samplegate.plans.publish import publish
from samplegate.plans.standards import SourcePaths, ReferenceData
from samplegate.runtime.files import require_input_exists
from samplegate.runtime.runs import record_or_verify_inputs
from samplegate.runtime.scratch import dropping_intermediates, materialize
from samplegate.sinks.store import VersionedStore, Version
from samplegate.sources.delimited import read_corrections, read_exclusion_lines
from samplegate.sources.folders import list_tree
from samplegate.template import TRAIT_COLUMNS


@dropping_intermediates()
def intake(
    uploads: DataFrame,
    master: DataFrame,
    standards: ReferenceData,
    bucket: str,
    locations: SourcePaths,
    out: str,
    columns: Sequence[str] = TRAIT_COLUMNS,
) -> Version:
    """Run every assigned upload through the ingest, combine, audit and publish stages.

    The job runs unattended, so an upload without history is treated as a first batch, no file is overwritten,
    and each family accepts at most one new batch per run. Each stage writes its output under ``{out}/{stage}``.
    Rerunning with the same ``out`` resumes after the last completed stage. If an input table, a list or the
    bucket listing has changed since, it raises ``ChangedInputError`` instead; use a new ``out`` for a new run.
    Writes ``outcomes``: the last stage each upload reached and its verdict at that stage.
    """
    spark = uploads.sparkSession
    for location in (bucket, *astuple(locations)):
        require_input_exists(spark, location)
    cleanup_lists = read_exclusion_lines(spark, locations.exclusions), read_corrections(
        spark, locations.corrections
    )
    inputs = [
        uploads.drop("workbook"),
        list_tree(spark, bucket),
        master,
        *standards.tables(),
        *cleanup_lists,
    ]
    record_or_verify_inputs(out, inputs, str(locations.published_root), list(columns))

    def load_or_run_stage(
        name: str, job: Callable[..., Version], *args: object, **kwargs: object
    ) -> Version:
        return VersionedStore(spark, f"{out}/{name}").latest() or job(
            *args, out=f"{out}/{name}", **kwargs
        )

    ingested = load_or_run_stage(
        "ingest", ingest, uploads, bucket, standards.vocabularies
    )
    default_flags = {"first_confirmed": F.lit(True), "may_overwrite": F.lit(False)}
    accepted = ingested["verdicts"].where("verdict = 'ok'")
    submissions = accepted.drop("verdict", "n_rows", "filename").withColumns(
        default_flags
    )
    rows = ingested["rows"]

    audited = load_or_run_stage(
        "audit", audit, submissions, rows, master, standards, locations, columns=columns
    )

    valid_submissions = submissions.join(
        audited["verdicts"].where("verdict = 'ok'"), "submission_id", "left_semi"
    )
    submissions_to_publish = materialize(
        get_first_submission_per_family(valid_submissions, standards.studies)
    )
    rows_to_publish = rows.join(submissions_to_publish, "submission_id", "left_semi")
    published = publish(
        submissions_to_publish,
        rows_to_publish,
        standards,
        locations.published_root,
        f"{out}/publish",
    )
    return load_or_run_stage("outcomes", _record_outcomes, ingested, audited, published)


def _record_outcomes(
    ingested: Version, audited: Version, published: Version, out: str
) -> Version:
    join_key = "submission_id"
    publish_exprs = [
        "verdict AS publish",
        f"IF({IS_WRITTEN}, target_path, NULL) AS target_path",
        "n_written",
    ]
    last_stage_conditions = {
        "ingest": "combine IS NULL",
        "combine": "audit IS NULL",
        "audit": "audit != 'ok'",
    }
    outcomes = (
        ingested["verdicts"]
        .selectExpr(join_key, "object_path", "verdict AS ingest")
        .join(
            audited["history_verdicts"].selectExpr(join_key, "verdict AS combine"),
            join_key,
            "left",
        )
        .join(
            audited["verdicts"].selectExpr(join_key, "verdict AS audit", "n_conflicts"),
            join_key,
            "left",
        )
        .join(
            published["verdicts"].selectExpr(join_key, *publish_exprs), join_key, "left"
        )
        .withColumn(
            "stage", first_matching_label(last_stage_conditions, otherwise="publish")
        )
        .selectExpr(
            "object_path",
            "stage",
            "IF(stage = 'publish', coalesce(publish, 'batch_taken'), coalesce(audit, combine, ingest)) AS verdict",
            "IF(stage = 'publish', n_conflicts, NULL) AS n_conflicts",
            "target_path",
            "coalesce(n_written, 0) AS n_written",
        )
    )
    with VersionedStore(ingested.spark, out).new_version() as version:
        version.save("outcomes", outcomes)
    return version

"""Queries that publish manifests to a copy of the collection's published directory."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from samplegate.operators.history import filter_manifest_files
from samplegate.plans.intake import intake
from samplegate.plans.publish import publish
from samplegate.plans.register import RegistryPaths, register_and_publish
from samplegate.plans.registry import export_documents
from samplegate.plans.review import review
from samplegate.plans.standards import SourcePaths, ReferenceData
from samplegate.runtime.scratch import new_scratch_path
from samplegate.sources.csv_manifests import read_csv_rows
from samplegate.sources.folders import list_tree
from samplegate.sources.id_lists import unpack_id_lists
from samplegate.sources.tables import Tables
from samplegate.sources.unpack import unpack_published, unpack_uploads


def publish_manifests(spark: SparkSession, folder: str) -> DataFrame:
    """Publish submissions that pass the base and registry checks, and return verdicts, paths and row counts."""
    tables = Tables(spark, folder)
    inputs = tables.submissions, tables.submitted_samples, ReferenceData.of(tables)
    return publish(
        *inputs, unpack_published(tables), new_scratch_path(spark, "publish")
    )["verdicts"]


def resume_publishing(
    spark: SparkSession, folder: str, stop_after: int = 3
) -> DataFrame:
    """Stop publishing after ``stop_after`` files, resume, then read back and summarize every published manifest."""
    tables = Tables(spark, folder)
    root = unpack_published(tables)
    inputs = tables.submissions, tables.submitted_samples, ReferenceData.of(tables)
    run_publish = partial(publish, *inputs, root, new_scratch_path(spark, "publish"))
    run_publish(max_files=stop_after)
    written_files = run_publish()["files"]

    files = filter_manifest_files(list_tree(spark, root))
    rows_by_file = read_csv_rows(files, root).groupBy("path")
    counts = rows_by_file.agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("sample_id").alias("n_sample_ids"),
    )
    return (
        files.join(written_files, "path", "left")
        .join(counts, "path", "left")
        .fillna(0, ["n_rows", "n_sample_ids"])
        .selectExpr("path AS file_path", "submission_id", "n_rows", "n_sample_ids")
    )


def intake_to_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Run each selected upload through the intake-to-publish pipeline, and return its final stage and the reason."""
    tables = Tables(spark, folder)
    inputs = tables.uploads, tables.master_samples, ReferenceData.of(tables)
    paths = unpack_uploads(tables), SourcePaths.unpacked_from(tables)
    return intake(*inputs, *paths, new_scratch_path(spark, "intake"))["outcomes"]


def review_working_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Run all checks on each working copy without publishing, and return its verdicts and whether it is ready."""
    tables = Tables(spark, folder)
    inputs = (
        tables.submissions,
        tables.submitted_samples,
        tables.master_samples,
        ReferenceData.of(tables),
    )
    paths = unpack_uploads(tables), SourcePaths.unpacked_from(tables)
    return review(*inputs, *paths, new_scratch_path(spark, "review"))["outcomes"]


def register_to_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Update a JSON registry from ID lists, then publish valid submissions that match it as of their submission time."""
    tables = Tables(spark, folder)
    documents_path = export_documents(
        tables.id_registry, new_scratch_path(spark, "export")
    ).path("documents")
    inputs = (
        tables.submissions,
        tables.submitted_samples,
        tables.studies,
        tables.vocabularies,
    )
    paths = RegistryPaths(documents_path, *unpack_id_lists(tables)), unpack_published(
        tables
    )
    return register_and_publish(*inputs, *paths, new_scratch_path(spark, "register"))[
        "outcomes"
    ]

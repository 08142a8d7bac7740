"""Run the manifest jobs and queries from the command line."""

import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from samplegate.operators.archives import Archives
from samplegate.operators.requests import Requests
from samplegate.plans.audit import audit, reconcile
from samplegate.plans.intake import intake
from samplegate.plans.master import import_master, refresh_master
from samplegate.plans.publish import publish
from samplegate.plans.register import RegistryPaths, register_and_publish
from samplegate.plans.registry import (
    Registry,
    export_documents,
    import_documents,
    load_documents,
)
from samplegate.plans.review import review
from samplegate.plans.standards import SourcePaths, ReferenceData
from samplegate.plans.validate import (
    validate_master,
    validate_published,
    validate_submissions,
)
from samplegate.queries import all_queries
from samplegate.runtime.runs import ChangedInputError
from samplegate.runtime.scratch import dropping_intermediates
from samplegate.session import build_session
from samplegate.sinks.store import VersionedStore, Version
from samplegate.sources.delimited import read_master_sheet, read_csv_as_strings
from samplegate.sources.tables import Tables
from samplegate.sources.vocabularies import build_standard_vocabularies
from samplegate.template import ENTRY_COLUMNS, TRAIT_COLUMNS

_ARGUMENTS = {
    "name": {
        "help": "one of the names that 'list' shows",
        "choices": all_queries(),
        "metavar": "name",
    },
    "--tables": {"help": "folder of the collection's Parquet tables", "required": True},
    "--out": {"help": "where the job stores its output", "required": True},
    "--to": {
        "help": "write the result to this new Parquet folder instead of showing its first rows"
    },
    "--bucket": {"help": "folder tree of uploaded workbooks", "required": True},
    "--published": {"help": "folder tree of published manifests", "required": True},
    "--exclusions": {
        "help": "text file of global sample ids to leave out",
        "required": True,
    },
    "--corrections": {"help": "CSV file of corrected clinical ids", "required": True},
    "--sheet": {"help": "the master sheet as CSV", "required": True},
    "--documents": {"help": "folder of JSON registry documents", "required": True},
    "--store": {
        "help": "the stored registry; started from the table id_registry if new",
        "required": True,
    },
    "--master-sheet": {
        "help": "CSV master sheet to use instead of the table master_samples"
    },
    "--registry": {
        "help": "stored registry, or folder of JSON documents, to use instead of the table id_registry"
    },
    "--originals": {
        "help": "folder tree of uploaded workbooks, to warn of working copies that were edited"
    },
    "--ids": {"help": "CSV list with one record per id", "required": True},
    "--study": {
        "help": "the study to remove the listed sample_ids from",
        "required": True,
    },
    "--request-id": {
        "help": "a new number for this request; one is answered only once",
        "type": int,
        "required": True,
    },
    "--additions": {"help": "CSV list of the ids that requests add", "required": True},
    "--removals": {
        "help": "CSV list of the ids that requests remove",
        "required": True,
    },
    "--compare": {
        "help": "columns on which a participant must agree",
        "nargs": "+",
        "default": TRAIT_COLUMNS,
    },
    "--max-files": {
        "help": "stop after this many files; run again to go on",
        "type": int,
    },
}


def main(argv: Sequence[str] | None = None) -> int:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("samplegate").setLevel(logging.INFO)
    if options.command == "list":
        for name, query in sorted(all_queries().items()):
            print(f"{name}: {query.__doc__}")
        return 0
    spark = build_session(options.master, dict(options.conf))
    try:
        with dropping_intermediates():
            version = options.run(spark, options)
    except (FileNotFoundError, ChangedInputError) as error:
        print(f"samplegate: {error}", file=sys.stderr)
        return 1
    if version:
        _print_summary(version)
    return 0


def _print_summary(version: Version) -> None:
    if summary_df := next(
        (version[name] for name in ("outcomes", "verdicts") if name in version), None
    ):
        verdict_columns = [
            name for name in summary_df.columns if name.endswith("verdict")
        ]
        summary_df.groupBy(verdict_columns).count().orderBy(verdict_columns).show(
            100, truncate=False
        )
    if "findings" in version:
        rule_columns = ["severity", "rule_name"]
        version["findings"].groupBy(rule_columns).count().orderBy(rule_columns).show(
            100, truncate=False
        )
    print(f"Output: {version.location}")


def _parse_setting(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="samplegate", description=__doc__)
    parser.add_argument(
        "--master",
        help="Spark master URL, such as local[8]; not needed under spark-submit",
    )
    parser.add_argument(
        "--conf",
        help="a Spark setting as key=value",
        type=_parse_setting,
        action="append",
        default=[],
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="Show the ready-made queries.")

    def add_command(
        name: str,
        handler: Callable[[SparkSession, Namespace], Version | None],
        *arguments: str,
    ) -> None:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])

    audit_args = (
        "--tables",
        "--published",
        "--exclusions",
        "--corrections",
        "--master-sheet",
        "--registry",
        "--compare",
    )
    registry_args = "--documents", "--additions", "--removals"
    add_command("query", _query, "name", "--tables", "--to")
    add_command("intake", _intake, *audit_args, "--bucket", "--out")
    add_command("review", _review, *audit_args, "--bucket", "--out")
    add_command(
        "register-and-publish",
        _register_and_publish,
        "--tables",
        *registry_args,
        "--published",
        "--out",
    )
    add_command("validate", _validate, "--tables", "--out", "--originals")
    add_command(
        "validate-master", _validate_master, "--tables", "--out", "--master-sheet"
    )
    add_command("audit", _audit, *audit_args, "--out")
    add_command("reconcile", _reconcile, "--tables", "--out", "--registry")
    add_command("validate-published", _validate_published, "--published", "--out")
    add_command(
        "publish",
        _publish,
        "--tables",
        "--published",
        "--out",
        "--registry",
        "--max-files",
    )
    add_command("import-master", _import_master, "--sheet", "--out")
    add_command(
        "refresh-master",
        _refresh_master,
        "--tables",
        "--published",
        "--out",
        "--master-sheet",
    )
    add_command("apply-requests", _apply_requests, "--tables", "--store")
    add_command("restore-registry", _restore_registry, "--tables", "--store")
    add_command("add-ids", _add_ids, "--tables", "--store", "--ids", "--request-id")
    add_command(
        "remove-ids",
        _remove_ids,
        "--tables",
        "--store",
        "--study",
        "--ids",
        "--request-id",
    )
    add_command("import-registry", _import_registry, "--documents", "--out")
    add_command("import-archives", _import_archives, "--documents", "--out")
    add_command("export-registry", _export_registry, "--tables", "--out", "--registry")
    return parser


def _query(spark: SparkSession, options: Namespace) -> None:
    """Run a predefined query on a collection."""
    result_df = all_queries()[options.name](spark, options.tables)
    if options.to:
        result_df.write.parquet(options.to)
    else:
        result_df.show(truncate=40)


def _intake(spark: SparkSession, options: Namespace) -> Version:
    """Run the ingest, history, audit and publish steps on the selected uploads. Rerun to resume."""
    tables = Tables(spark, options.tables)
    inputs = (
        tables.uploads,
        _load_master(tables, options),
        _load_standards(tables, options),
    )
    return intake(
        *inputs, options.bucket, _build_locations(options), options.out, options.compare
    )


def _review(spark: SparkSession, options: Namespace) -> Version:
    """Run every check on the working copies and write all reports, without publishing."""
    tables = Tables(spark, options.tables)
    inputs = (
        tables.submissions,
        tables.submitted_samples,
        _load_master(tables, options),
        _load_standards(tables, options),
    )
    return review(
        *inputs, options.bucket, _build_locations(options), options.out, options.compare
    )


def _register_and_publish(spark: SparkSession, options: Namespace) -> Version:
    """Apply id lists to a JSON registry and publish the submissions it confirmed at submission time. Rerun to resume."""
    tables = Tables(spark, options.tables)
    inputs = (
        tables.submissions,
        tables.submitted_samples,
        tables.studies,
        tables.vocabularies,
    )
    registry_paths = RegistryPaths(
        options.documents, options.additions, options.removals
    )
    return register_and_publish(*inputs, registry_paths, options.published, options.out)


def _audit(spark: SparkSession, options: Namespace) -> Version:
    """Audit the working copies together with their histories, and write the conflict reports."""
    tables = Tables(spark, options.tables)
    inputs = (
        tables.submissions,
        tables.submitted_samples,
        _load_master(tables, options),
        _load_standards(tables, options),
    )
    return audit(*inputs, _build_locations(options), options.out, options.compare)


def _reconcile(spark: SparkSession, options: Namespace) -> Version:
    """Reconcile the ids in the working copies against the registry."""
    tables = Tables(spark, options.tables)
    inputs = (
        tables.submissions,
        tables.submitted_samples,
        tables.studies,
        _load_registry_entries(tables, options),
    )
    return reconcile(*inputs, options.out)


def _validate(spark: SparkSession, options: Namespace) -> Version:
    """Run the base validation on all submissions."""
    tables = Tables(spark, options.tables)
    inputs = tables.submissions, tables.submitted_samples, tables.vocabularies
    return validate_submissions(*inputs, options.out, options.originals)


def _validate_master(spark: SparkSession, options: Namespace) -> Version:
    """Run the base validation on the master sheet."""
    tables = Tables(spark, options.tables)
    return validate_master(
        _load_master(tables, options), tables.vocabularies, options.out
    )


def _validate_published(spark: SparkSession, options: Namespace) -> Version:
    """Run the base validation on all published manifests, using the standard vocabularies."""
    return validate_published(
        options.published, build_standard_vocabularies(spark), options.out
    )


def _publish(spark: SparkSession, options: Namespace) -> Version:
    """Publish the submissions that pass the checks. Rerun to resume."""
    tables = Tables(spark, options.tables)
    inputs = (
        tables.submissions,
        tables.submitted_samples,
        _load_standards(tables, options),
    )
    return publish(*inputs, options.published, options.out, options.max_files)


def _import_master(spark: SparkSession, options: Namespace) -> Version:
    """Load the CSV master sheet into a typed table."""
    return import_master(spark, options.sheet, options.out)


def _refresh_master(spark: SparkSession, options: Namespace) -> Version:
    """Merge newly published batches into the master table under --out. The input master only seeds the first run."""
    tables = Tables(spark, options.tables)
    master_df = (
        latest["samples"]
        if (latest := VersionedStore(spark, options.out).latest())
        else _load_master(tables, options)
    )
    return refresh_master(master_df, tables.studies, options.published, options.out)


def _add_ids(spark: SparkSession, options: Namespace) -> Version:
    """Atomically register a list of (study, sample_id, global_sample_id, clinical_id) records."""
    tables = Tables(spark, options.tables)
    request = Requests.to_add(
        read_csv_as_strings(spark, options.ids), options.request_id, datetime.now(UTC)
    )
    return _get_or_create_registry(tables, options).apply(request, tables.studies)


def _remove_ids(spark: SparkSession, options: Namespace) -> Version:
    """Atomically remove a list of sample_id values from a study and its linked studies."""
    tables = Tables(spark, options.tables)
    ids_df = read_csv_as_strings(spark, options.ids)
    request = Requests.to_remove(
        options.study, ids_df, options.request_id, datetime.now(UTC)
    )
    return _get_or_create_registry(tables, options).apply(request, tables.studies)


def _apply_requests(spark: SparkSession, options: Namespace) -> Version:
    """Apply the requests that the stored registry has not processed yet."""
    tables = Tables(spark, options.tables)
    return _get_or_create_registry(tables, options).apply(
        Requests.from_log(tables.id_requests), tables.studies
    )


def _restore_registry(spark: SparkSession, options: Namespace) -> Version:
    """Roll back every archived study in the stored registry to its latest archive."""
    tables = Tables(spark, options.tables)
    return _get_or_create_registry(tables, options).restore(
        Archives.from_table(tables.registry_archives)
    )


def _import_registry(spark: SparkSession, options: Namespace) -> Version:
    """Replace the contents of the stored registry under --out with JSON documents, creating it if needed."""
    documents = load_documents(spark, options.documents)
    return Registry(spark, options.out).replace(documents.entries, documents.studies)


def _import_archives(spark: SparkSession, options: Namespace) -> Version:
    """Flatten current and archived JSON documents into one table, and quarantine the malformed ones."""
    return import_documents(spark, options.documents, options.out)


def _export_registry(spark: SparkSession, options: Namespace) -> Version:
    """Write the registry as one JSON document per study."""
    return export_documents(
        _load_registry_entries(Tables(spark, options.tables), options), options.out
    )


def _load_master(tables: Tables, options: Namespace) -> DataFrame:
    return (
        read_master_sheet(tables.spark, options.master_sheet)
        if options.master_sheet
        else tables.master_samples
    )


def _load_registry_entries(tables: Tables, options: Namespace) -> DataFrame:
    if not options.registry:
        return tables.id_registry
    registry = Registry(tables.spark, options.registry)
    entries_df = (
        registry.entries()
        if registry.store.latest()
        else load_documents(tables.spark, options.registry).entries
    )
    return entries_df.select(*ENTRY_COLUMNS)


def _get_or_create_registry(tables: Tables, options: Namespace) -> Registry:
    registry = Registry(tables.spark, options.store)
    return (
        registry
        if registry.store.latest()
        else Registry.create(tables.id_registry, options.store)
    )


def _build_locations(options: Namespace) -> SourcePaths:
    return SourcePaths(options.published, options.exclusions, options.corrections)


def _load_standards(tables: Tables, options: Namespace) -> ReferenceData:
    return ReferenceData(
        tables.studies, tables.vocabularies, _load_registry_entries(tables, options)
    )

"""Restartable job that applies id lists to a JSON registry, publishes manifests and exports the updated JSON."""

from dataclasses import astuple, dataclass

from pyspark.sql import DataFrame

from samplegate.operators.reconciliation import check_ids_as_of_submission
from samplegate.operators.requests import Requests
from samplegate.plans.publish import publish
from samplegate.plans.registry import Registry, load_documents
from samplegate.plans.standards import ReferenceData
from samplegate.runtime.runs import record_or_verify_inputs
from samplegate.runtime.scratch import dropping_intermediates, materialize
from samplegate.sinks.registry_export import write_registry_documents
from samplegate.sinks.reports import build_unmatched_id_report
from samplegate.sinks.store import VersionedStore, Version
from samplegate.sources.id_lists import read_id_list


@dataclass(frozen=True)
class RegistryPaths:
    """Paths to the folder of JSON documents and the two id lists read by ``sources.id_lists``."""

    documents: str
    additions: str
    removals: str


@dropping_intermediates()
def register_and_publish(
    submissions: DataFrame,
    rows: DataFrame,
    studies: DataFrame,
    vocabularies: DataFrame,
    files: RegistryPaths,
    published_root: str,
    out: str,
) -> Version:
    """Apply the listed requests in order, and publish each valid submission whose ids were registered at submission time.

    ``{out}/registry`` holds the registry, including its initial state and each request's verdict, and
    ``{out}/publish`` holds the publishing run. Writes per-submission ``outcomes``, the CSV report ``unmatched_ids``
    and the final registry as JSON ``documents``. Rerunning with the same input and ``out`` resumes the job.
    If the input has changed, it raises ``ChangedInputError``.
    """
    spark = rows.sparkSession
    documents = load_documents(spark, files.documents)
    id_lists = [
        materialize(read_id_list(spark, *path_and_action))
        for path_and_action in [(files.additions, "add"), (files.removals, "remove")]
    ]
    inputs = [
        submissions,
        rows,
        studies,
        vocabularies,
        documents.entries,
        documents.studies,
        *id_lists,
    ]
    record_or_verify_inputs(out, inputs, astuple(files), published_root)

    registry = Registry.create(documents.entries, f"{out}/registry", documents.studies)
    if "verdicts" not in registry.store.latest():
        registry.apply(Requests.from_lists(*id_lists), studies)
    initial_studies = documents.studies.select("study")
    id_check = check_ids_as_of_submission(
        submissions, rows, studies, materialize(registry.lifetimes()), initial_studies
    )
    reference_data = ReferenceData(studies, vocabularies, registry.entries())
    plan = publish(
        submissions,
        rows,
        reference_data,
        published_root,
        f"{out}/publish",
        id_check=id_check,
    )

    unmatched_counts = (
        id_check._replace(unmatched=plan["unmatched"])
        .verdicts()
        .select("submission_id", "n_unmatched")
    )
    outcomes = plan["verdicts"].join(unmatched_counts, "submission_id")
    with VersionedStore(spark, f"{out}/outcomes").new_version() as version:
        version.save(
            "outcomes",
            outcomes.select(
                "submission_id", "verdict", "n_unmatched", "target_path", "n_written"
            ),
        )
        version.save_reports(build_unmatched_id_report(plan["unmatched"]))
        write_registry_documents(
            reference_data.registry, version.path("documents"), registry.known_studies()
        )
    return version

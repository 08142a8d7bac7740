"""Versioned ID registry: updates, rollback, point-in-time snapshots, and JSON import and export."""

from itertools import pairwise
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from samplegate.functions.names import snapshot_label
from samplegate.operators.archives import Archives, restore_latest_entries
from samplegate.operators.claims import apply_changes
from samplegate.operators.frames import count_rows, lookup, union_all
from samplegate.operators.lifetimes import (
    resolve_snapshot_lookups,
    build_validity_intervals,
)
from samplegate.operators.ordering import with_row_number, with_exclusive_cumsum
from samplegate.operators.replay import ACCEPTED_VERDICTS, answer_requests
from samplegate.operators.requests import Requests, ids_per_study
from samplegate.runtime.scratch import dropping_intermediates, materialize
from samplegate.sinks.registry_export import write_registry_documents
from samplegate.sinks.store import VersionedStore, Version, read_together
from samplegate.sources.folders import list_tree
from samplegate.sources.registry_json import RegistryDocuments, read_registry_documents
from samplegate.template import ENTRY_COLUMNS

# Sort by version first so that late-arriving requests are ordered after those already applied.
_APPLY_ORDER_COLUMNS = ["version", "requested_at", "request_id"]


class Registry:
    """ID registry backed by a versioned store at ``root``.

    Every update commits a new version. Earlier versions are immutable and serve as the history.
    A version contains its ``verdicts``, its ``changes`` and, usually, the resulting ``entries``, all
    committed atomically. A snapshot is the state just before an accepted request, and is reconstructed
    by replaying the preceding changes on top of the base version's entries.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.store = VersionedStore(spark, root)

    @classmethod
    def create(
        cls, entries: DataFrame, root: str, studies: DataFrame | None = None
    ) -> Self:
        """Initialize the registry at ``root`` with ``entries``, unless one already exists.

        ``studies`` lists study keys to register even if they have no entries.
        """
        registry = cls(entries.sparkSession, root)
        if registry.store.latest() is None:
            registry.replace(entries, studies)
        return registry

    def replace(self, entries: DataFrame, studies: DataFrame | None = None) -> Version:
        """Replace all entries and studies in a new version, retaining the record of processed requests."""
        new_entries = entries.selectExpr(
            *ENTRY_COLUMNS, "CAST(NULL AS bigint) AS request_id"
        )
        return self._replace(self.store.since_last("entries"), new_entries, studies)

    def entries(self) -> DataFrame:
        """Return the current entries, each with the ``request_id`` that added it, if any."""
        base, *deltas = self._current_versions()
        entries = base["entries"].select(*ENTRY_COLUMNS, "request_id")
        return (
            apply_changes(entries, read_together(deltas, "changes"))
            if deltas
            else entries
        )

    def known_studies(self) -> DataFrame:
        """Return every registered ``study``, including those whose entries have all been removed."""
        base, *deltas = self._current_versions()
        base_studies = base["studies"]
        return (
            base_studies.union(
                read_together(deltas, "changes").select("study")
            ).distinct()
            if deltas
            else base_studies
        )

    def verdicts(self) -> DataFrame:
        """Return the verdicts of all processed requests."""
        return read_together(self.store.versions(), "verdicts")

    @dropping_intermediates()
    def apply(
        self, requests: Requests, studies: DataFrame, *, rewrite: bool = True
    ) -> Version:
        """Evaluate unprocessed requests in order and apply the accepted ones.

        Writes ``verdicts``, ``changes``, the ``offences`` of rejected requests and the ``ids_per_study`` of
        additions. With ``rewrite=False``, no ``entries`` are written and changes are merged on read, which
        avoids copying a large registry for a small update. A version with entries also checkpoints the known
        studies and processed request IDs, so later updates do not need to read earlier versions.
        """
        versions = self._current_versions()
        base = versions[0]
        entries = self.entries()
        known_studies = self.known_studies()
        if processed := self._answered(versions):
            requests = requests.without(processed["answered_before"])
        results = answer_requests(requests, entries, known_studies, studies)

        # Optimistic concurrency: number from the version we read, so a concurrent commit fails this one.
        with self.store.new_version(versions[-1].number + 1) as version:
            version_col = F.lit(version.number).alias("version")
            changes = results.changes.withColumn(
                "turn", F.struct(version_col, "turn.requested_at", "turn.request_id")
            )
            label = F.when(
                F.col("verdict").isin(*ACCEPTED_VERDICTS),
                snapshot_label("request_kind", "study", "requested_at"),
            )
            metadata_cols = {
                "version": version_col,
                "base_version": F.lit(base.number),
                "snapshot_label": label,
            }
            all_studies = known_studies.union(changes.select("study")).distinct()
            checkpoint_tables = {
                "entries": apply_changes(entries, changes),
                "studies": all_studies,
                **processed,
            }
            version.save_all(
                verdicts=results.verdicts.withColumns(metadata_cols),
                changes=changes,
                offences=results.offences,
                ids_per_study=ids_per_study(requests.additions),
                **(checkpoint_tables if rewrite else {}),
            )
        return version

    def restore(self, archives: Archives) -> Version:
        """Roll every archived study back to its latest archive, as a new version."""
        return self._replace(
            self._current_versions(),
            restore_latest_entries(self.entries(), archives),
            self.known_studies(),
        )

    def snapshots(self) -> DataFrame:
        """List the snapshot before each accepted request, with ``snapshot_label``, ``version_no`` and ``n_entries``."""
        net_change = F.expr("IF(request_kind = 'add', n_changed, -n_changed)")
        running_totals = with_exclusive_cumsum(
            self._labelled(),
            ["base_version"],
            _APPLY_ORDER_COLUMNS,
            net_change,
            "n_gained",
        )
        base_entries = union_all(
            version["entries"].select(F.lit(version.number).alias("base_version"))
            for version in self.store.versions()[:-1]
            if "entries" in version
        )
        return lookup(
            running_totals, count_rows(base_entries, ["base_version"]), ["base_version"]
        ).selectExpr(
            "request_id",
            "snapshot_label",
            "version_no",
            "coalesce(n_rows, 0) + n_gained AS n_entries",
        )

    def snapshot(self, label: str, version_no: int = 1) -> DataFrame:
        """Return the entries of the snapshot that ``snapshots`` lists under ``label`` and ``version_no``."""
        matches = self._labelled().where(
            (F.col("snapshot_label") == label) & (F.col("version_no") == version_no)
        )
        cutoff = matches.selectExpr(
            "base_version", "version", "unix_micros(requested_at)", "request_id"
        ).first()
        if cutoff is None:
            raise KeyError(f"No snapshot {label!r} with version {version_no}")
        base_number, number, micros, request_id = cutoff
        base, *deltas = (
            version
            for version in self.store.versions()
            if base_number <= version.number <= number
        )
        prior_changes = read_together(deltas, "changes").where(
            f"turn < ({number}, timestamp_micros({micros}), {request_id}L)"
        )
        return apply_changes(
            base["entries"].select(*ENTRY_COLUMNS, "request_id"), prior_changes
        )

    def look_up(self, lookups: DataFrame) -> DataFrame:
        """Read snapshots in bulk, in full or by study; see ``operators.lifetimes.resolve_snapshot_lookups``."""
        order_key = F.struct(*_APPLY_ORDER_COLUMNS).alias("turn")
        snapshots = self._labelled().select(
            "snapshot_label", "version_no", "base_version", order_key
        )
        return resolve_snapshot_lookups(
            lookups, materialize(snapshots), materialize(self.lifetimes())
        )

    def lifetimes(self) -> DataFrame:
        """Return the validity interval of every entry that was added by a request or present when one ran."""
        versions = self.store.versions()
        bases = [
            base
            for base, next_version in pairwise(versions)
            if "entries" in base and "changes" in next_version
        ]
        entries = union_all(
            base["entries"].withColumn("base_version", F.lit(base.number))
            for base in bases
        )
        version_to_base = self.verdicts().select("version", "base_version").distinct()
        changes = read_together(versions, "changes").withColumn(
            "version", F.col("turn.version")
        )
        return build_validity_intervals(
            entries, lookup(changes, version_to_base, ["version"])
        )

    def _labelled(self) -> DataFrame:
        labelled = self.verdicts().where("snapshot_label IS NOT NULL")
        return with_row_number(
            labelled, ["snapshot_label"], _APPLY_ORDER_COLUMNS, "version_no"
        )

    def _current_versions(self) -> list[Version]:
        versions = self.store.since_last("entries")
        if not versions:
            raise FileNotFoundError(f"No registry at {self.store.root}")
        return versions

    def _replace(
        self,
        current_versions: list[Version],
        entries: DataFrame,
        studies: DataFrame | None,
    ) -> Version:
        all_studies = union_all(
            df.select("study") for df in (entries, studies) if df is not None
        )
        with self.store.new_version(
            current_versions[-1].number + 1 if current_versions else 0
        ) as version:
            version.save_all(
                entries=entries,
                studies=all_studies.distinct(),
                **self._answered(current_versions),
            )
        return version

    @staticmethod
    def _answered(versions: list[Version]) -> dict[str, DataFrame]:
        """Return the request IDs processed up to ``versions`` as ``answered_before``, or an empty dict if none."""
        table_names = [
            name
            for name in ("answered_before", "verdicts")
            if any(name in version for version in versions)
        ]
        request_ids = (
            read_together(versions, name).select("request_id") for name in table_names
        )
        return {"answered_before": union_all(request_ids)} if table_names else {}


def load_documents(spark: SparkSession, folder: str) -> RegistryDocuments:
    """Load the ``.json`` files under ``folder`` as a single registry.

    Raises ``ValueError`` if a file is malformed or two files share a study, since IDs would be lost or duplicated.
    """
    documents = _read_documents(spark, folder)
    if malformed := documents.malformed.first():
        raise ValueError(
            f"The registry document {malformed.path} is malformed: {malformed.problem}"
        )
    if (
        duplicate := count_rows(documents.studies, ["study"])
        .where("n_rows > 1")
        .first()
    ):
        raise ValueError(
            f"{duplicate.n_rows} registry documents hold the study {duplicate.study!r}"
        )
    return documents


@dropping_intermediates()
def import_documents(spark: SparkSession, folder: str, out: str) -> Version:
    """Flatten the ``.json`` files under ``folder`` into ``entries`` and list invalid files in ``malformed``."""
    documents = _read_documents(spark, folder)
    with VersionedStore(spark, out).new_version() as version:
        version.save_all(entries=documents.entries, malformed=documents.malformed)
    return version


@dropping_intermediates()
def export_documents(entries: DataFrame, out: str) -> Version:
    """Write one JSON document per study to the ``documents`` folder of a new version."""
    with VersionedStore(entries.sparkSession, out).new_version() as version:
        write_registry_documents(entries, version.path("documents"))
    return version


def _read_documents(spark: SparkSession, folder: str) -> RegistryDocuments:
    return read_registry_documents(
        list_tree(spark, folder).where("endswith(path, '.json')"), folder
    )

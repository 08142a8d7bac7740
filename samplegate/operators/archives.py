"""Historical registry snapshots. An archive holds a full snapshot of each study it lists."""

from typing import NamedTuple, Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from samplegate.functions.labels import first_matching_label
from samplegate.operators.frames import lookup, union_all, drop_nulls
from samplegate.operators.ordering import with_lag
from samplegate.runtime.scratch import materialize
from samplegate.sources.registry_json import read_registry_documents
from samplegate.template import ENTRY_COLUMNS

_ARCHIVE_ORDER = ["archived_at", "archive_id"]


class Archives(NamedTuple):
    """Parsed well-formed archives. ``studies`` has ``study``, ``archive_id`` and ``archived_at``;
    ``entries`` has the registry entries with their ``archive_id``."""

    studies: DataFrame
    entries: DataFrame

    @classmethod
    def from_table(cls, table: DataFrame) -> Self:
        """Parse a table of ``archive_id``, ``archived_at`` and ``json_text``."""
        files = table.selectExpr(
            "CAST(archive_id AS string) AS path", "json_text AS content"
        )
        documents = read_registry_documents(files)
        archive_id_expr = "CAST(path AS bigint) AS archive_id"
        return cls(
            documents.studies.selectExpr(archive_id_expr, "study").join(
                table.select(*_ARCHIVE_ORDER), "archive_id"
            ),
            documents.entries.selectExpr(*ENTRY_COLUMNS, archive_id_expr),
        )

    def latest(self) -> DataFrame:
        """Return the latest ``archive_id`` for each archived ``study``."""
        return self.studies.groupBy("study").agg(
            F.max_by("archive_id", F.struct(*_ARCHIVE_ORDER)).alias("archive_id")
        )


def restore_latest_entries(registry: DataFrame, archives: Archives) -> DataFrame:
    """Roll back each archived study to its latest archive, recording the source in ``archive_id``."""
    latest = archives.latest()
    unarchived = lookup(registry, latest, ["study"], "left_anti")
    return union_all(
        [
            unarchived,
            lookup(archives.entries, latest, ["study", "archive_id"], "left_semi"),
        ]
    )


def diff_consecutive_states(archives: Archives, registry: DataFrame) -> DataFrame:
    """Return the entries that differ between consecutive snapshots of a study, ending with the live registry."""
    archive_pairs = with_lag(
        archives.studies, ["study"], _ARCHIVE_ORDER, "archive_id", "from_archive_id"
    )
    archive_pairs = drop_nulls(archive_pairs, "from_archive_id").withColumnRenamed(
        "archive_id", "to_archive_id"
    )
    transitions = materialize(
        union_all(
            [
                archive_pairs,
                archives.latest().withColumnRenamed("archive_id", "from_archive_id"),
            ]
        )
    )
    join_key = ["study", "from_archive_id", "sample_id"]

    def select_snapshot(
        entries: DataFrame, archive_column: str, alias: str
    ) -> DataFrame:
        endpoints = transitions.withColumn("archive_id", F.col(archive_column))
        matched = lookup(
            entries, endpoints, ["study", "archive_id"], "inner", match_nulls=True
        )
        return matched.select(
            *join_key,
            F.struct("to_archive_id", "global_sample_id", "clinical_id").alias(alias)
        )

    before = select_snapshot(archives.entries, "from_archive_id", "old")
    after = select_snapshot(
        union_all([archives.entries, registry]), "to_archive_id", "new"
    )
    change_kind = first_matching_label(
        {"added": "old IS NULL", "removed": "new IS NULL"}, otherwise="changed"
    )
    return (
        before.join(after, join_key, "full")
        .where("old IS DISTINCT FROM new")
        .withColumn("change_kind", change_kind)
        .selectExpr(
            "study",
            "from_archive_id",
            "coalesce(old, new).to_archive_id AS to_archive_id",
            "sample_id",
            "change_kind",
            "old.global_sample_id AS old_global_sample_id",
            "new.global_sample_id AS new_global_sample_id",
            "old.clinical_id AS old_clinical_id",
            "new.clinical_id AS new_clinical_id",
        )
    )

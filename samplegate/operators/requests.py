"""Registry change requests and the checks that can run without applying them."""

from datetime import datetime
from typing import NamedTuple, Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from samplegate.functions.ids import has_bad_characters, has_wrong_prefix
from samplegate.functions.labels import first_matching_label, explode_labels
from samplegate.operators.families import get_linked_studies
from samplegate.operators.frames import count_rows, lookup, union_all, drop_nulls
from samplegate.sources.tables import SCHEMAS
from samplegate.template import ENTRY_COLUMNS


class Requests(NamedTuple):
    """Requests flattened to one row per id, so that a request can hold any number of ids.

    ``heads``: request headers with ``request_id``, ``request_kind``, ``requested_at`` and, for a removal, ``study``.
    ``additions``: ``request_id``, ``entry_no`` and the entry's four columns.
    ``removals``: ``request_id``, ``entry_no`` and a ``sample_id``.
    """

    heads: DataFrame
    additions: DataFrame
    removals: DataFrame

    @classmethod
    def from_log(cls, log: DataFrame) -> Self:
        """Flatten a log with one row per request. Kinds other than ``add`` and ``remove`` are ignored."""
        entries = log.where("request_kind = 'add'").selectExpr(
            "request_id", "posexplode(entries) AS (place, entry)"
        )
        ids = log.where("request_kind = 'remove'").selectExpr(
            "request_id", "posexplode(sample_ids) AS (place, id)"
        )
        supported_requests = log.where("request_kind IN ('add', 'remove')")
        return cls(
            supported_requests.select(
                "request_id", "request_kind", "requested_at", "study"
            ),
            entries.selectExpr("request_id", "place + 1L AS entry_no", "entry.*"),
            ids.selectExpr("request_id", "place + 1L AS entry_no", "id AS sample_id"),
        )

    @classmethod
    def from_lists(cls, additions: DataFrame, removals: DataFrame) -> Self:
        """Build requests from addition and removal lists with one record per id (see ``sources.id_lists``)."""
        header_columns = ["request_id", "request_kind", "requested_at"]
        return cls(
            union_all(
                [
                    additions.select(*header_columns),
                    removals.select(*header_columns, "study"),
                ]
            ).distinct(),
            drop_nulls(additions, "entry_no").select(
                "request_id", "entry_no", *ENTRY_COLUMNS
            ),
            drop_nulls(removals, "entry_no").select(
                "request_id", "entry_no", "sample_id"
            ),
        )

    @classmethod
    def to_add(
        cls, entries: DataFrame, request_id: int, requested_at: datetime
    ) -> Self:
        """Build a single request to add all ``entries``. A DataFrame is unordered, so ``entry_no`` is null."""
        header = (request_id, "add", requested_at, None, None, None)
        empty_request = cls.from_log(
            entries.sparkSession.createDataFrame([header], SCHEMAS["id_requests"])
        )
        key_exprs = [
            f"{request_id:d}L AS request_id",
            "CAST(NULL AS bigint) AS entry_no",
        ]
        string_casts = (f"string({column}) AS {column}" for column in ENTRY_COLUMNS)
        return empty_request._replace(
            additions=entries.selectExpr(*key_exprs, *string_casts)
        )

    @classmethod
    def to_remove(
        cls, study: str, ids: DataFrame, request_id: int, requested_at: datetime
    ) -> Self:
        """Build a single request to remove every ``sample_id`` in ``ids`` from a study."""
        header = (request_id, "remove", requested_at, None, study, None)
        empty_request = cls.from_log(
            ids.sparkSession.createDataFrame([header], SCHEMAS["id_requests"])
        )
        key_exprs = [
            f"{request_id:d}L AS request_id",
            "CAST(NULL AS bigint) AS entry_no",
        ]
        return empty_request._replace(
            removals=ids.selectExpr(*key_exprs, "string(sample_id) AS sample_id")
        )

    def without(self, processed: DataFrame) -> Self:
        """Exclude the requests whose ``request_id`` is in ``processed``."""
        return type(self)(
            *(df.join(processed, "request_id", "left_anti") for df in self)
        )


def validate_additions(additions: DataFrame) -> DataFrame:
    """Return a finding, with the offending id, for each missing, malformed or duplicate id within a request."""
    flagged = additions
    for count_column, id_columns in {
        "n_same_sample": ["study", "sample_id"],
        "n_same_global": ["global_sample_id"],
    }.items():
        duplicates = count_rows(
            additions, ["request_id", *id_columns], count_column
        ).where(f"{count_column} > 1")
        flagged = lookup(flagged, duplicates, ["request_id", *id_columns])
    finding_conditions = {
        "missing_id": "study IS NULL OR sample_id IS NULL OR global_sample_id IS NULL",
        "duplicate_sample_id": "n_same_sample > 1",
        "duplicate_global_id": "n_same_global > 1",
        "wrong_prefix": has_wrong_prefix(),
        "bad_sample_id": has_bad_characters("sample_id"),
        "bad_clinical_id": has_bad_characters("clinical_id"),
    }
    bad_value = """CASE
        WHEN finding IN ('duplicate_sample_id', 'bad_sample_id') THEN sample_id
        WHEN finding IN ('duplicate_global_id', 'wrong_prefix') THEN global_sample_id
        WHEN finding = 'bad_clinical_id' THEN clinical_id
    END AS bad_value"""
    return explode_labels(flagged, "finding", finding_conditions).selectExpr(
        "request_id", "entry_no", "finding", bad_value
    )


def get_rejection_reasons(findings: DataFrame) -> DataFrame:
    """Return each request's highest-priority finding from ``validate_additions`` as its ``refusal``."""
    priority_order = (
        "missing_id",
        "duplicate_sample_id",
        "duplicate_global_id",
        "wrong_prefix",
    )
    rejection_reason = first_matching_label(
        {name: f"bool_or(finding = '{name}')" for name in priority_order},
        otherwise="bad_characters",
    )
    return findings.groupBy("request_id").agg(rejection_reason.alias("refusal"))


def ids_per_study(additions: DataFrame) -> DataFrame:
    """Count the ids to add per request and study."""
    return count_rows(additions, ["request_id", "study"], "n_ids")


def find_id_collisions(additions: DataFrame, registry: DataFrame) -> DataFrame:
    """Find pairs of requested and registered entries in one study that share a ``sample_id`` or ``global_sample_id``."""
    registered = registry.selectExpr("struct(*) AS held")
    by_sample_id = additions.join(
        registered, F.expr("study = held.study AND sample_id = held.sample_id")
    )
    by_global_id = additions.join(
        registered,
        F.expr("study = held.study AND global_sample_id = held.global_sample_id"),
    )
    collision = first_matching_label(
        {
            "global_sample_id": "sample_id IS DISTINCT FROM held.sample_id",
            "sample_id": "(global_sample_id = held.global_sample_id) IS NOT TRUE",
            "both_ids": "clinical_id IS DISTINCT FROM held.clinical_id",
        },
        otherwise="identical",
    )
    return (
        by_sample_id.unionByName(
            by_global_id.where("sample_id IS DISTINCT FROM held.sample_id")
        )
        .withColumns(
            {"registered_sample_id": F.col("held.sample_id"), "collision": collision}
        )
        .select(
            "request_id",
            "entry_no",
            "study",
            "sample_id",
            "registered_sample_id",
            "collision",
        )
    )


def resolve_removal_targets(headers: DataFrame, studies: DataFrame) -> DataFrame:
    """Return the registry keys (``study``) that each removal targets: its own study and any linked siblings."""
    linked_studies = get_linked_studies(studies)
    return (
        drop_nulls(headers.where("request_kind = 'remove'"), "study")
        .join(linked_studies, "study", "left")
        .join(
            linked_studies.withColumnRenamed("study", "sibling"), "study_family", "left"
        )
        .selectExpr("request_id", "coalesce(sibling, study) AS study")
    )


def find_unknown_removal_ids(
    requests: Requests, registry: DataFrame, studies: DataFrame
) -> DataFrame:
    """Find each removal's ids that are missing from a registered target study, with their occurrence counts."""
    registered_studies = registry.select("study").distinct()
    targets = lookup(
        resolve_removal_targets(requests.heads, studies),
        registered_studies,
        ["study"],
        "left_semi",
    )
    return (
        count_rows(requests.removals, ["request_id", "sample_id"], "n_listed")
        .join(targets, "request_id")
        .join(registry, ["study", "sample_id"], "left_anti")
        .selectExpr("request_id", "study AS target_study", "sample_id", "n_listed")
    )

"""Reconcile samples against the ID registry.

The registry holds one entry per ``study`` and ``sample_id``. Linked studies are stored under their
family and use a study-specific format (``X-A_000001_s1``) of the family's global ids (``X_000001_s1``).
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from samplegate.functions.ids import (
    has_bad_characters,
    has_wrong_prefix,
    to_study_global_id,
)
from samplegate.functions.labels import first_matching_label, explode_labels
from samplegate.operators.families import get_linked_studies, with_family
from samplegate.operators.frames import (
    count_rows,
    lookup,
    bloom_prefilter,
    union_all,
    drop_nulls,
)

# For a linked study, only its own rows are checked; for any other study, all submitted rows are.
IN_SCOPE = "checked_as = study_family OR checked_as = study"

_MISMATCH_COLUMNS = (
    "study",
    "sample_id",
    "global_sample_id",
    "clinical_id",
    "manifest_id",
    "phenotype",
    "cause",
)
_GAP_TYPE_EXPR = "IF(cause = 'unknown_sample_id', 'not_registered', cause) AS gap"


class IdCheckResult(NamedTuple):
    """The result of checking submissions against a registry.

    ``owners``: each ``submission_id`` with its ``study_family`` and that family's ``is_registered`` flag.
    ``checked``: the in-scope rows of submissions from registered families.
    ``unmatched``: the checked rows that do not match the registry, as returned by ``find_unmatched_rows``.
    """

    owners: DataFrame
    checked: DataFrame
    unmatched: DataFrame

    def verdicts(self) -> DataFrame:
        """Return ``unknown_study``, ``unmatched_ids`` or ``ok`` per submission, with checked and unmatched counts."""
        join_keys = ["submission_id"]
        counts = self.owners.join(
            count_rows(self.checked, join_keys, "n_checked"), join_keys, "left"
        )
        counts = counts.join(
            count_rows(self.unmatched, join_keys, "n_unmatched"), join_keys, "left"
        )
        return _with_verdict(counts, "n_checked", "n_unmatched")


def check_ids(
    submissions: DataFrame, rows: DataFrame, studies: DataFrame, registry: DataFrame
) -> IdCheckResult:
    """Check every submission against the same ``registry`` snapshot."""
    submission_families = lookup(
        with_family(submissions, studies),
        get_registered_families(registry),
        ["study_family"],
    )
    checked = select_rows_to_check(submissions, rows, studies, registry)
    return IdCheckResult(
        submission_families, checked, find_unmatched_rows(checked, registry)
    )


def check_ids_as_of_submission(
    submissions: DataFrame,
    rows: DataFrame,
    studies: DataFrame,
    lifetimes: DataFrame,
    initial_studies: DataFrame,
) -> IdCheckResult:
    """Check every submission against the registry as of its ``submitted_at``, including requests made at that time.

    ``lifetimes`` holds the full history of entries (see ``operators.lifetimes``), and ``initial_studies``
    each ``study`` known before any request. Uses a point-in-time join, so no registry snapshot is materialized.
    """
    validity_intervals = lifetimes.selectExpr(
        "struct(study, sample_id, global_sample_id, clinical_id) AS entry",
        "since.requested_at AS since",
        "until.requested_at AS until",
    )
    start_times = union_all(
        [validity_intervals.select("entry.study", "since"), initial_studies]
    )
    first_registrations = start_times.groupBy(F.col("study").alias("study_family")).agg(
        F.expr("bool_or(since IS NULL) AS is_original"),
        F.expr("min(since) AS founded_at"),
    )
    submission_families = lookup(
        with_family(submissions, studies), first_registrations, ["study_family"]
    ).withColumn(
        "is_registered",
        F.expr("nullif(is_original OR founded_at <= submitted_at, false)"),
    )
    scope_exprs = [
        "submission_id",
        "study_family",
        "study AS checked_as",
        "submitted_at",
    ]
    checked = rows.join(
        submission_families.where("is_registered").selectExpr(*scope_exprs),
        "submission_id",
    ).where(IN_SCOPE)
    as_of_condition = """entry.study = study_family AND entry.sample_id = sample_id
        AND (since > submitted_at OR until <= submitted_at) IS NOT TRUE"""
    compared = checked.join(
        validity_intervals, F.expr(as_of_condition), "left"
    ).withColumn("cause", _mismatch_cause("checked_as"))
    return IdCheckResult(
        submission_families,
        checked,
        drop_nulls(compared, "cause").select(
            "submission_id", "row_no", *_MISMATCH_COLUMNS
        ),
    )


def build_study_registry_view(studies: DataFrame, registry: DataFrame) -> DataFrame:
    """Return each listed study's registry entries, with global ids in the format its manifests use."""
    entries = registry.withColumnRenamed("study", "study_family").join(
        studies, "study_family"
    )
    global_id = to_study_global_id("global_sample_id", "study_family", "study")
    return entries.select(
        "study", "sample_id", global_id.alias("global_sample_id"), "clinical_id"
    )


def get_registered_families(registry: DataFrame) -> DataFrame:
    return registry.selectExpr(
        "study AS study_family", "true AS is_registered"
    ).distinct()


def with_mismatch_cause(
    samples: DataFrame, registry: DataFrame, study_column: str = "study"
) -> DataFrame:
    """Add a ``cause`` column saying why a sample's three ids do not match the registry, or null if they do.

    Samples are looked up under their ``study_family``, using the global id format of the study in
    ``study_column``. Global and clinical ids are compared with null-safe equality.
    """
    entries = registry.selectExpr(
        "study AS study_family",
        "sample_id",
        "struct(global_sample_id, clinical_id) AS entry",
    )
    compared = samples.join(entries, ["study_family", "sample_id"], "left")
    return compared.withColumn("cause", _mismatch_cause(study_column)).drop("entry")


def select_rows_to_check(
    submissions: DataFrame, rows: DataFrame, studies: DataFrame, registry: DataFrame
) -> DataFrame:
    """Select the in-scope rows of submissions from registered families, adding the submitting study as ``checked_as``."""
    registered = with_family(submissions, studies).join(
        get_registered_families(registry), "study_family", "left_semi"
    )
    submission_families = registered.selectExpr(
        "submission_id", "study_family", "study AS checked_as"
    )
    return rows.join(submission_families, "submission_id").where(IN_SCOPE)


def find_unmatched_rows(
    checked: DataFrame,
    registry: DataFrame,
    keys: Sequence[str] = ("submission_id", "row_no"),
) -> DataFrame:
    """Return the ``keys``, ids and mismatch ``cause`` of checked rows that do not match the registry."""
    return drop_nulls(
        with_mismatch_cause(checked, registry, "checked_as"), "cause"
    ).select(*keys, *_MISMATCH_COLUMNS)


def compute_registry_verdicts(
    families: DataFrame, unmatched_counts: DataFrame, registry: DataFrame
) -> DataFrame:
    """Return ``unknown_study``, ``unmatched_ids`` or ``ok`` and the unmatched count per submission in ``families``."""
    submission_families = lookup(
        families, get_registered_families(registry), ["study_family"]
    )
    return _with_verdict(
        submission_families.join(unmatched_counts, "submission_id", "left"),
        "n_unmatched",
    )


def find_unregistered_studies(
    submissions: DataFrame, master: DataFrame, studies: DataFrame, registry: DataFrame
) -> DataFrame:
    """Find studies with submissions or master rows whose family has no registry entry."""
    study_references = union_all(
        [
            submissions.selectExpr("study", "true AS is_submission"),
            drop_nulls(master, "study").selectExpr("study", "false AS is_submission"),
        ]
    )
    counts = study_references.groupBy("study").agg(
        F.expr("count_if(is_submission) AS n_submissions"),
        F.expr("count_if(NOT is_submission) AS n_master_rows"),
    )
    unregistered = with_family(counts, studies).join(
        get_registered_families(registry), "study_family", "left_anti"
    )
    return unregistered.select(
        "study", "study_family", "n_submissions", "n_master_rows"
    )


def find_registry_gaps(
    cleaned_master: DataFrame,
    master: DataFrame,
    studies: DataFrame,
    registry: DataFrame,
) -> DataFrame:
    """Find ``cleaned_master`` rows that do not match the registry, and registry entries missing from ``master``."""
    join_keys = ["study_family", "sample_id"]
    checked = with_mismatch_cause(
        with_family(drop_nulls(cleaned_master, "study", "sample_id"), studies), registry
    )
    gaps = drop_nulls(checked, "cause").selectExpr(*join_keys, _GAP_TYPE_EXPR)
    master_keys = with_family(master, studies).select(*join_keys).distinct()
    unused_entries = registry.withColumnRenamed("study", "study_family").join(
        master_keys, join_keys, "left_anti"
    )
    return count_rows(gaps, [*join_keys, "gap"], "n_master_rows").unionByName(
        unused_entries.selectExpr(
            *join_keys, "'not_in_master' AS gap", "0L AS n_master_rows"
        )
    )


def prefilter_affected_samples(
    samples: DataFrame, studies: DataFrame, changes: DataFrame
) -> DataFrame:
    """Bloom-filter ``samples`` to those whose entry ``changes`` deletes, without a shuffle. May keep false positives."""
    deleted_keys = changes.where("NOT is_addition").select("study", "sample_id")
    linked_keys = deleted_keys.withColumnRenamed("study", "study_family").join(
        get_linked_studies(studies), "study_family"
    )
    return bloom_prefilter(
        samples, union_all([deleted_keys, linked_keys]), deleted_keys.columns
    )


def find_invalidated_samples(
    cleaned_master: DataFrame,
    studies: DataFrame,
    registry: DataFrame,
    changes: DataFrame,
) -> DataFrame:
    """Find master samples that match ``registry`` but would not after ``changes``, with the requests responsible.

    Only deleting an entry can invalidate a match, so only the samples of deleted entries are compared.
    """
    deleted_keys = changes.where("NOT is_addition").select("study", "sample_id")
    net_changes = (
        bloom_prefilter(changes, deleted_keys, deleted_keys.columns)
        .groupBy(F.col("study").alias("study_family"), "sample_id")
        .agg(
            F.expr(
                "min_by(request_id, turn) FILTER (WHERE NOT is_addition) AS removed_by"
            ),
            F.expr(
                "max_by(IF(is_addition, struct(request_id, global_sample_id, clinical_id), NULL), turn) AS final_entry"
            ),
        )
    )
    samples = lookup(
        with_family(cleaned_master, studies),
        net_changes,
        ["study_family", "sample_id"],
        "inner",
    )
    matched = with_mismatch_cause(
        samples, bloom_prefilter(registry, deleted_keys, deleted_keys.columns)
    ).where("cause IS NULL")
    after_changes = matched.withColumnRenamed("final_entry", "entry").withColumn(
        "cause", _mismatch_cause("study")
    )
    id_columns = [
        "study",
        "sample_id",
        "manifest_id",
        "global_sample_id",
        "clinical_id",
    ]
    affected = drop_nulls(after_changes, "cause").selectExpr(
        *id_columns, _GAP_TYPE_EXPR, "removed_by", "entry.request_id AS readded_by"
    )
    return count_rows(affected, affected.columns, "n_master_rows")


def check_registry_integrity(registry: DataFrame, studies: DataFrame) -> DataFrame:
    """Find entries that fail current validation or are stored under a linked study's code, which checks never read."""
    global_id_keys = ["study", "global_sample_id"]
    duplicate_global_ids = count_rows(registry, global_id_keys, "n_holders").where(
        "n_holders > 1"
    )
    finding_conditions = {
        "null_id": "global_sample_id IS NULL OR clinical_id IS NULL",
        "shared_global_id": "n_holders > 1",
        "wrong_prefix": has_wrong_prefix(),
        "bad_characters": has_bad_characters("sample_id")
        | has_bad_characters("clinical_id"),
        "linked_code": "study_family IS NOT NULL",
    }
    entries = lookup(registry, duplicate_global_ids, global_id_keys).join(
        get_linked_studies(studies), "study", "left"
    )
    findings = explode_labels(entries, "finding", finding_conditions)
    return findings.select(
        "study", "sample_id", "finding", "global_sample_id", "clinical_id"
    )


def _mismatch_cause(study_column: str) -> Column:
    """Classify how a sample differs from its ``entry``, using the global id format of the study in ``study_column``."""
    expected_global_id = to_study_global_id(
        "entry.global_sample_id", "study_family", study_column
    )
    global_id_differs = ~expected_global_id.eqNullSafe(F.col("global_sample_id"))
    clinical_id_differs = F.expr("entry.clinical_id IS DISTINCT FROM clinical_id")
    return first_matching_label(
        {
            "unknown_sample_id": "entry IS NULL",
            "both_differ": global_id_differs & clinical_id_differs,
            "global_id_differs": global_id_differs,
            "clinical_id_differs": clinical_id_differs,
        }
    )


def _with_verdict(counts: DataFrame, *count_columns: str) -> DataFrame:
    verdict = first_matching_label(
        {"unknown_study": "is_registered IS NULL", "unmatched_ids": "n_unmatched > 0"},
        "ok",
    )
    count_exprs = (
        F.expr(f"IF(is_registered, coalesce({name}, 0), NULL) AS {name}")
        for name in count_columns
    )
    return counts.select("submission_id", verdict.alias("verdict"), *count_exprs)

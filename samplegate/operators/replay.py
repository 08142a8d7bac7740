"""Replay registry requests in ``requested_at`` and ``request_id`` order, applying each one atomically."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from samplegate.functions.labels import first_matching_label, explode_labels
from samplegate.operators.claims import (
    CLAIM_FAILS,
    MAX_CLAIMS_PER_TASK,
    get_accepted_changes,
    resolve_claims,
    unpivot_ids,
)
from samplegate.operators.frames import lookup, union_all
from samplegate.operators.requests import (
    Requests,
    validate_additions,
    get_rejection_reasons,
    resolve_removal_targets,
)
from samplegate.runtime.scratch import materialize

# Non-error verdicts. A removal from an unknown study is accepted as a no-op.
ACCEPTED_VERDICTS = ("added", "removed", "unknown_study")


class ReplayResult(NamedTuple):
    """The result of replaying a set of requests.

    ``verdicts``: each request's header with its ``verdict`` and its ``n_changed`` entry and ``n_studies`` counts.
    ``changes``: one row per entry inserted or deleted, with its request's ordering key, ``turn``.
    ``offences``: the ``finding`` and ``bad_value`` of every violation in a rejected request.
    """

    verdicts: DataFrame
    changes: DataFrame
    offences: DataFrame


def answer_requests(
    requests: Requests,
    registry: DataFrame,
    known_studies: DataFrame,
    studies: DataFrame,
    max_claims_per_task: int = MAX_CLAIMS_PER_TASK,
) -> ReplayResult:
    """Evaluate every request as if all earlier accepted requests had been applied to ``registry``.

    ``known_studies`` lists the distinct registry keys that have ever had an entry.
    """
    findings = materialize(validate_additions(requests.additions))
    headers = requests.heads.join(get_rejection_reasons(findings), "request_id", "left")
    request_order = headers.where("refusal IS NULL").selectExpr(
        "request_id",
        "struct(requested_at, request_id) AS turn",
        "request_kind = 'add' AS is_addition",
    )
    addition_claims = unpivot_ids(requests.additions).withColumn(
        "is_known", F.lit(True)
    )
    claims = union_all(
        [addition_claims, _build_removal_claims(requests, known_studies, studies)]
    )
    resolved_claims = resolve_claims(
        claims.join(request_order, "request_id"), registry, max_claims_per_task
    )
    failed_claims = resolved_claims.where(CLAIM_FAILS).selectExpr(
        "request_id",
        "IF(is_addition, 'registered_', 'unknown_') || id_column AS finding",
        "id_value AS bad_value",
        "study",
    )
    changes = get_accepted_changes(resolved_claims)
    return ReplayResult(
        _compute_verdicts(headers, resolved_claims, changes),
        changes,
        union_all([findings, failed_claims]),
    )


def find_offending_ids(
    requests: Requests, verdicts: DataFrame, violations: DataFrame
) -> DataFrame:
    """Return the ``entry_no``, ``study`` and ``id_column`` of each id that caused a rejected request's ``verdict``.

    Every occurrence of a duplicate id is reported. Violations of lower-priority rules are omitted.
    """
    entry_keys = ["request_id", "entry_no"]
    violations_with_verdict = violations.join(
        verdicts.select("request_id", "verdict"), "request_id"
    )
    validation_errors = violations_with_verdict.where(
        "finding = verdict OR verdict = 'bad_characters'"
    ).drop("study", "bad_value")
    conditions_by_column = {
        "study": "finding = 'missing_id' AND study IS NULL",
        "sample_id": "IF(finding = 'missing_id', sample_id IS NULL, endswith(finding, '_sample_id'))",
        "global_sample_id": (
            "IF(finding = 'missing_id', global_sample_id IS NULL, finding IN ('duplicate_global_id', 'wrong_prefix'))"
        ),
        "clinical_id": "finding = 'bad_clinical_id'",
    }
    id_value = F.coalesce(
        *(
            F.when(F.col("id_column") == name, F.col(name))
            for name in conditions_by_column
        )
    )
    invalid_ids = explode_labels(
        requests.additions.join(validation_errors, entry_keys),
        "id_column",
        conditions_by_column,
    )

    conflicts = violations_with_verdict.selectExpr(
        "request_id",
        "verdict",
        "study",
        "split(finding, '_', 2)[1] AS id_column",
        "bad_value AS id_value",
    )
    already_registered_ids = unpivot_ids(requests.additions).join(
        conflicts.where("verdict = 'already_registered'"),
        ["request_id", "study", "id_column", "id_value"],
    )
    removal_ids = requests.removals.withColumnRenamed("sample_id", "id_value")
    failed_removals = conflicts.where("verdict = 'unknown_ids'")
    unknown_ids = lookup(
        removal_ids,
        failed_removals,
        ["request_id", "id_value"],
        "inner",
        match_nulls=True,
    )
    return union_all(
        [
            invalid_ids.withColumn("id_value", id_value),
            already_registered_ids,
            unknown_ids,
        ]
    ).selectExpr(
        "request_id",
        "verdict",
        "entry_no",
        "study",
        "id_column",
        "id_value AS bad_value",
    )


def _build_removal_claims(
    requests: Requests, known_studies: DataFrame, studies: DataFrame
) -> DataFrame:
    """Build one claim per target study and id, plus one sentinel claim per target that cannot fail.

    A null id never counts as registered. The sentinel shows whether a request without any ids had a known target.
    """
    flagged_studies = known_studies.withColumn("is_known", F.lit(True))
    targets = lookup(
        resolve_removal_targets(requests.heads, studies), flagged_studies, ["study"]
    )
    id_claims = (
        requests.removals.drop("entry_no")
        .distinct()
        .selectExpr(
            "request_id",
            "sample_id",
            "'sample_id' AS id_column",
            "sample_id AS id_value",
            "IF(sample_id IS NULL, false, NULL) AS is_held",
        )
    )
    return union_all(
        [id_claims, requests.heads.selectExpr("request_id", "true AS is_held")]
    ).join(targets, "request_id")


def _compute_verdicts(
    headers: DataFrame, resolved_claims: DataFrame, changes: DataFrame
) -> DataFrame:
    outcomes = resolved_claims.groupBy("request_id").agg(
        F.expr("bool_or(is_rejected) AS is_rejected"),
        F.expr("bool_or(is_known) AS has_target"),
    )
    change_counts = changes.groupBy("request_id").agg(
        F.count("*").alias("n_changed"), F.count_distinct("study").alias("n_studies")
    )
    verdict = first_matching_label(
        {
            "already_registered": "request_kind = 'add' AND is_rejected",
            "added": "request_kind = 'add'",
            "unknown_ids": "is_rejected",
            "removed": "has_target",
        },
        otherwise="unknown_study",
    )
    return (
        headers.join(outcomes, "request_id", "left")
        .join(change_counts, "request_id", "left")
        .fillna(0, ["n_changed", "n_studies"])
        .withColumn("verdict", F.coalesce("refusal", verdict))
        .drop("refusal", "is_rejected", "has_target")
    )

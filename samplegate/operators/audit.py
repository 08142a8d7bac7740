"""Audit submissions together with their histories. All steps operate on pools; see ``pools``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from samplegate.operators.cleaning import (
    get_excluded_ids,
    flag_excluded,
    with_corrections,
)
from samplegate.operators.conflicts import get_report_columns, find_duplicate_replicates
from samplegate.operators.families import with_family
from samplegate.operators.frames import (
    count_rows,
    lookup,
    bloom_prefilter,
    union_all,
    drop_nulls,
)
from samplegate.operators.pools import (
    OWNER_KEY,
    expand_pool,
    filter_history_rows,
    filter_submitted_rows,
)
from samplegate.operators.reconciliation import (
    IN_SCOPE,
    compute_registry_verdicts,
    find_unmatched_rows,
)
from samplegate.operators.rules import (
    ERROR_RULE_NAMES,
    MANIFEST_GROUP_RULES,
    RowRule,
    highest_priority_error,
    build_row_rules,
)
from samplegate.operators.validation import (
    union_findings,
    evaluate_pooled_group_rules,
    evaluate_row_rules,
)
from samplegate.operators.vocabulary import Vocabulary
from samplegate.template import AGE_COLUMNS, REQUIRED_COLUMNS

NOT_EXCLUDED = "NOT is_excluded"

_CHECK_KEY = ["study_family", "checked_as"]


def get_audited_columns(compared_columns: Sequence[str]) -> list[str]:
    """Return the manifest columns read by an audit that compares ``compared_columns``."""
    return list(
        dict.fromkeys(
            [*REQUIRED_COLUMNS, *AGE_COLUMNS, *get_report_columns(compared_columns)]
        )
    )


def clean_pool(
    pool: DataFrame,
    exclusion_lines: DataFrame,
    corrections: DataFrame,
    studies: DataFrame,
    compared_columns: Sequence[str],
) -> DataFrame:
    """Select the audited columns, apply corrections and flag excluded rows with ``is_excluded``."""
    samples = pool.select(*OWNER_KEY, *get_audited_columns(compared_columns))
    join_key = ["global_sample_id"]
    listed_ids = (
        get_excluded_ids(exclusion_lines)
        .select(*join_key)
        .union(corrections.select(*join_key))
    )
    corrected = with_corrections(
        flag_excluded(bloom_prefilter(samples, listed_ids, join_key), exclusion_lines),
        corrections,
    )
    unlisted = bloom_prefilter(samples, listed_ids, join_key, "left_anti").selectExpr(
        "*", "false AS is_excluded", "'unchanged' AS outcome"
    )
    return with_family(
        corrected.drop("old_clinical_id").unionByName(unlisted), studies, "own_family"
    )


def validate_pool(cleaned: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Run the base check on non-excluded rows and return pooled findings. Linked studies count as one study."""
    included = cleaned.where(NOT_EXCLUDED).withColumn("study", F.col("own_family"))
    repeated_correction_rule = RowRule(
        "repeated_correction",
        "global_sample_id",
        F.expr("outcome = 'repeated_correction'"),
    )
    row_findings = evaluate_row_rules(
        included, OWNER_KEY, [repeated_correction_rule, *build_row_rules(vocabulary)]
    )
    return union_findings(
        [row_findings, evaluate_pooled_group_rules(included, MANIFEST_GROUP_RULES)]
    )


def get_replicate_findings(cleaned: DataFrame, conflicts: DataFrame) -> DataFrame:
    """Return a pooled finding for each conflicting participant with duplicate replicates in non-excluded rows."""
    finding_exprs = [
        "'repeated_replicate' AS rule_name",
        "'participant_id' AS column_name",
        "participant_id AS bad_value",
    ]
    return union_findings(
        [
            find_duplicate_replicates(
                cleaned.where(NOT_EXCLUDED), conflicts
            ).selectExpr(*OWNER_KEY, *finding_exprs)
        ]
    )


def find_unmatched_in_pool(
    submissions: DataFrame, cleaned: DataFrame, registry: DataFrame
) -> DataFrame:
    """Return the pooled rows with no registry match, omitting excluded and exempt rows.

    A history row is checked once per study that submits against it. If it is exempt only through a
    submission's exclusions, it stays in the result, since it still counts against other submissions.
    """
    check_keys = _select_check_keys(submissions)
    exempt_participants = _find_participants_with_exclusions(cleaned)
    participant_key = ["study_family", "participant_id"]
    candidates = lookup(
        cleaned.where(NOT_EXCLUDED),
        filter_history_rows(exempt_participants).select(*participant_key),
        participant_key,
        "left_anti",
    )
    submitted_rows = lookup(
        filter_submitted_rows(candidates),
        exempt_participants,
        [*OWNER_KEY, "participant_id"],
        "left_anti",
    )
    candidate_studies = F.array_distinct(F.array("study_family", "study"))
    history_rows = filter_history_rows(candidates).withColumn(
        "checked_as", F.explode(candidate_studies)
    )
    rows_to_check = union_all(
        [
            submitted_rows.join(check_keys, list(OWNER_KEY)).where(IN_SCOPE),
            lookup(
                history_rows,
                check_keys.select(*_CHECK_KEY).distinct(),
                _CHECK_KEY,
                "left_semi",
            ),
        ]
    )
    return find_unmatched_rows(
        rows_to_check, registry, [*OWNER_KEY, "checked_as", "participant_id"]
    )


def drop_submissions_with_errors(
    submissions: DataFrame, findings: DataFrame
) -> DataFrame:
    """Drop submissions that have an error in the pooled ``findings``, in their own rows or in their history."""
    errors = findings.where(F.col("rule_name").isin(*ERROR_RULE_NAMES))
    without_own_errors = submissions.join(
        filter_submitted_rows(errors).select("submission_id").distinct(),
        "submission_id",
        "left_anti",
    )
    return lookup(
        without_own_errors,
        filter_history_rows(errors).select("study_family").distinct(),
        ["study_family"],
        "left_anti",
    )


def compute_audit_verdicts(
    submissions: DataFrame,
    cleaned: DataFrame,
    findings: DataFrame,
    conflicts: DataFrame,
    unmatched: DataFrame,
    registry: DataFrame,
) -> DataFrame:
    """Return each submission's highest-priority error or registry verdict, with counts for the steps it reached."""
    excluded = (
        cleaned.where("is_excluded").select(*OWNER_KEY, "global_sample_id").distinct()
    )
    sample_key = ["study_family", "global_sample_id"]
    newly_excluded = lookup(
        filter_submitted_rows(excluded),
        filter_history_rows(excluded).select(*sample_key),
        sample_key,
        "left_anti",
    )
    events = union_all(
        [
            findings.select(*OWNER_KEY, "rule_name"),
            union_all([filter_history_rows(excluded), newly_excluded]).selectExpr(
                *OWNER_KEY, "1L AS n_excluded"
            ),
            filter_submitted_rows(conflicts).selectExpr(
                *OWNER_KEY, "1L AS n_conflicts"
            ),
        ]
    )
    aggregations = [
        highest_priority_error().alias("rule_name"),
        *(F.sum(name).alias(name) for name in ("n_excluded", "n_conflicts")),
    ]
    per_owner = events.groupBy(*OWNER_KEY).agg(*aggregations)
    totals = (
        expand_pool(per_owner, submissions.select(*OWNER_KEY))
        .groupBy("submission_id")
        .agg(*aggregations)
    )
    return (
        compute_registry_verdicts(
            submissions, _count_unmatched(submissions, cleaned, unmatched), registry
        )
        .join(totals, "submission_id", "left")
        .selectExpr(
            "submission_id",
            "coalesce(rule_name, verdict) AS verdict",
            "coalesce(n_excluded, 0) AS n_excluded",
            "IF(rule_name IS NULL, coalesce(n_conflicts, 0), NULL) AS n_conflicts",
            "IF(rule_name IS NULL, n_unmatched, NULL) AS n_unmatched",
        )
    )


def filter_unmatched_for_submissions(
    submissions: DataFrame, cleaned: DataFrame, unmatched: DataFrame
) -> DataFrame:
    """Return the pooled ``unmatched`` rows that count against at least one of ``submissions``."""
    check_keys = _select_check_keys(submissions)
    exemption_counts = count_rows(
        _find_exemptions(submissions, cleaned),
        [*_CHECK_KEY, "participant_id"],
        "n_excusing",
    )
    history_rows = lookup(
        filter_history_rows(unmatched),
        count_rows(check_keys, _CHECK_KEY, "n_checking"),
        _CHECK_KEY,
    )
    non_exempt = lookup(
        history_rows, exemption_counts, [*_CHECK_KEY, "participant_id"]
    ).where("n_checking > coalesce(n_excusing, 0)")
    return union_all(
        [
            unmatched.join(check_keys, "submission_id", "left_semi"),
            non_exempt.select(*unmatched.columns),
        ]
    )


def _count_unmatched(
    submissions: DataFrame, cleaned: DataFrame, unmatched: DataFrame
) -> DataFrame:
    """Count each submission's unmatched rows, including its history's, minus those exempted by its exclusions."""
    history_rows = filter_history_rows(unmatched)
    participant_key = [*_CHECK_KEY, "participant_id"]
    exempt_counts = lookup(
        _find_exemptions(submissions, cleaned),
        count_rows(history_rows, participant_key),
        participant_key,
        "inner",
    )
    partial_counts = [
        count_rows(filter_submitted_rows(unmatched), ["submission_id"]),
        lookup(
            _select_check_keys(submissions),
            count_rows(history_rows, _CHECK_KEY),
            _CHECK_KEY,
            "inner",
        ),
        exempt_counts.withColumn("n_rows", -F.col("n_rows")),
    ]
    return (
        union_all(partial_counts)
        .groupBy("submission_id")
        .agg(F.sum("n_rows").alias("n_unmatched"))
    )


def _select_check_keys(submissions: DataFrame) -> DataFrame:
    return submissions.selectExpr(*OWNER_KEY, "study AS checked_as")


def _find_participants_with_exclusions(cleaned: DataFrame) -> DataFrame:
    return (
        drop_nulls(cleaned.where("is_excluded"), "participant_id")
        .select(*OWNER_KEY, "participant_id")
        .distinct()
    )


def _find_exemptions(submissions: DataFrame, cleaned: DataFrame) -> DataFrame:
    return _find_participants_with_exclusions(cleaned).join(
        _select_check_keys(submissions), list(OWNER_KEY)
    )

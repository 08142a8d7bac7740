"""Base validation: evaluate every rule on every manifest and collect findings instead of failing fast.

A finding has the manifest's keys, ``rule_name``, ``severity``, ``study``, ``column_name``, the offending
``bad_value`` and the number of rows that contain it (``n_rows``). If those rows conflict on another column,
there is one finding for each ``competing_value`` of that column.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from samplegate.functions.labels import explode_labels
from samplegate.functions.spans import hash_range, has_multiple_values, min_max_range
from samplegate.functions.text import string_array
from samplegate.operators.frames import count_rows, lookup, bloom_prefilter, union_all
from samplegate.operators.headers import find_header_errors
from samplegate.operators.pools import (
    OWNER_KEY,
    aggregate_pooled_groups,
    filter_submitted_rows,
    aggregate_groups,
)
from samplegate.operators.rules import (
    ERROR_RULE_NAMES,
    MANIFEST_GROUP_RULES,
    MASTER_GROUP_RULES,
    GroupRule,
    RowRule,
    violation_conditions_by_rule,
    highest_priority_error,
    build_row_error_rules,
    build_row_rules,
    severity,
)
from samplegate.operators.vocabulary import Vocabulary
from samplegate.runtime.scratch import materialize

_GROUP_KEYS = ("bad_value", "rule_no", "study")
_STUDY_DESIGN_COLUMNS = ("study", "study_arm", "study_type", "diagnosis", "phenotype")


def collect_manifest_findings(
    submissions: DataFrame,
    rows: DataFrame,
    vocabulary: Vocabulary,
    group_rules: Sequence[GroupRule] = MANIFEST_GROUP_RULES,
) -> DataFrame:
    """Validate each submission's ``header_names`` and rows, and return all findings by ``submission_id``."""
    keys = ["submission_id"]
    header_findings = find_header_errors(submissions).selectExpr(
        *keys, "finding || '_columns' AS rule_name", "column_name"
    )
    row_findings = evaluate_row_rules(rows, keys, build_row_rules(vocabulary))
    return union_findings(
        [row_findings, evaluate_group_rules(rows, keys, group_rules), header_findings]
    )


def collect_master_findings(master: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return all findings for the master sheet, validated as a single manifest that may contain many studies."""
    row_findings = evaluate_row_rules(master, [], build_row_rules(vocabulary))
    return union_findings(
        [row_findings, evaluate_group_rules(master, [], MASTER_GROUP_RULES)]
    )


def union_findings(dfs: Iterable[DataFrame]) -> DataFrame:
    return union_all(dfs).withColumn("severity", severity())


def evaluate_row_rules(
    rows: DataFrame, keys: Sequence[str], rules: Sequence[RowRule]
) -> DataFrame:
    """Evaluate all row rules in one scan. Only violations are counted and shuffled."""
    violations = explode_labels(
        rows, "rule_no", dict(enumerate(rule.is_broken for rule in rules))
    )
    bad_value_expr = (
        f"elt(rule_no + 1, {', '.join(rule.column for rule in rules)}) AS bad_value"
    )
    violation_counts = count_rows(
        violations.selectExpr(*keys, "rule_no", "study", bad_value_expr),
        [*keys, *_GROUP_KEYS],
    )
    return _with_rule_names(violation_counts, keys, rules)


def evaluate_group_rules(
    rows: DataFrame, keys: Sequence[str], rules: Sequence[GroupRule]
) -> DataFrame:
    """Evaluate all group rules in one aggregation, separately for each manifest identified by ``keys``."""
    members = _assign_rule_groups(rows, keys, rules)
    group_keys = [*_GROUP_KEYS, *keys]
    violating_groups = _find_violating_groups(
        aggregate_groups(
            members, group_keys, {"span": hash_range("determined")}, "n_rows"
        ),
        rules,
    )
    return _count_conflicting_values(
        _filter_group_members(members, violating_groups, group_keys), keys, rules
    )


def evaluate_pooled_group_rules(
    pool: DataFrame, rules: Sequence[GroupRule]
) -> DataFrame:
    """Like ``evaluate_group_rules``, but for each submission combined with its history. The result is also pooled.

    If a history has conflicting values within a group, they are reported as findings of that history. Otherwise
    its single value is reported as a ``competing_value`` for each submission that violates the rule in that group.
    """
    members = _assign_rule_groups(pool, OWNER_KEY, rules)
    group_keys = [*_GROUP_KEYS, *OWNER_KEY]
    violating_groups = _find_violating_groups(
        aggregate_pooled_groups(
            members, _GROUP_KEYS, {"span": min_max_range("determined")}, "n_rows"
        ),
        rules,
    )
    violating_members = _filter_group_members(members, violating_groups, group_keys)
    history_conflicts = filter_submitted_rows(violating_groups).where(
        F.isnotnull("history_span") & ~has_multiple_values("history_span")
    )
    history_values = history_conflicts.selectExpr(
        *group_keys, "history_span.low.value AS determined", "history_n_rows AS n_rows"
    )
    return _count_conflicting_values(
        union_all([violating_members, history_values]), OWNER_KEY, rules
    )


def compute_manifest_verdicts(
    submissions: DataFrame, rows: DataFrame, findings: DataFrame
) -> DataFrame:
    """Return each submission's highest-priority error (or ``ok``), row count and two warning flags."""
    finding_summary = findings.groupBy("submission_id").agg(
        highest_priority_error().alias("verdict"),
        F.expr("bool_or(rule_name = 'control_in_prodromal') AS warn_control"),
        F.expr("bool_or(rule_name = 'arm_diagnoses') AS warn_arm"),
    )
    return (
        submissions.select("submission_id")
        .join(finding_summary, "submission_id", "left")
        .join(count_rows(rows, ["submission_id"]), "submission_id", "left")
        .fillna(
            {"verdict": "ok", "n_rows": 0, "warn_control": False, "warn_arm": False}
        )
        .select("submission_id", "verdict", "n_rows", "warn_control", "warn_arm")
    )


def rows_in_error(
    master: DataFrame, findings: DataFrame, vocabulary: Vocabulary
) -> DataFrame:
    """Count the master rows that violate each error rule, by study. A row is counted once per rule."""
    # A monogenic case without a family history is already counted as a null in a required column.
    rules = [
        rule
        for rule in build_row_error_rules(vocabulary)
        if rule.name != "monogenic_history"
    ]
    invalid_rows = explode_labels(
        master, "rule_name", violation_conditions_by_rule(rules)
    )
    row_violations = invalid_rows.selectExpr("study", "rule_name", "1L AS n_rows")
    # A rule's groups are disjoint, so their counts can be summed. The exception is identity, which groups rows in two ways.
    disjoint_rule_names = [
        rule.name
        for rule in MASTER_GROUP_RULES
        if rule.name in ERROR_RULE_NAMES and rule.name != "identity"
    ]
    group_violations = findings.where(
        F.col("rule_name").isin(disjoint_rule_names)
    ).select("study", "rule_name", "n_rows")
    flagged_ids = master.select("study", "participant_id", "clinical_id")
    for column in ("participant_id", "clinical_id"):
        identity_findings = findings.where(
            f"rule_name = 'identity' AND column_name = '{column}'"
        )
        flags = identity_findings.selectExpr(
            "study", f"bad_value AS {column}", f"true AS bad_{column}"
        ).distinct()
        flagged_ids = lookup(flagged_ids, flags, ["study", column])
    identity_violations = flagged_ids.where(
        "bad_participant_id OR bad_clinical_id"
    ).selectExpr("study", "'identity' AS rule_name", "1L AS n_rows")
    violations = union_all([row_violations, group_violations, identity_violations])
    return violations.groupBy("study", "rule_name").agg(F.sum("n_rows").alias("n_rows"))


def _assign_rule_groups(
    rows: DataFrame, keys: Sequence[str], rules: Sequence[GroupRule]
) -> DataFrame:
    """Unpivot rows by rule into a group key, the dependent column's value (``determined``) and a count (``n_rows``)."""

    def build_stack_args(rule: GroupRule) -> str:
        study_column = "study" if rule.per_study else None
        has_group = (
            " AND ".join(
                f"{name} IS NOT NULL" for name in (study_column, rule.given) if name
            )
            or "true"
        )
        values = (
            name or "CAST(NULL AS string)"
            for name in (study_column, rule.given, rule.determines)
        )
        return f"{rules.index(rule)}, {has_group}, {', '.join(values)}"

    def unpivot_by_rule(df: DataFrame, selected_rules: list[GroupRule]) -> DataFrame:
        stack_expr = f"stack({len(selected_rules)}, {', '.join(map(build_stack_args, selected_rules))})"
        aliases = "rule_no, has_group, study, bad_value, determined"
        return df.selectExpr(*keys, "n_rows", f"{stack_expr} AS ({aliases})").where(
            "has_group"
        )

    # The study design columns have low cardinality, so their rules run on pre-aggregated rows.
    design_counts = count_rows(rows, [*keys, *_STUDY_DESIGN_COLUMNS])
    design_rules = [
        rule
        for rule in rules
        if rule.column in _STUDY_DESIGN_COLUMNS
        and rule.determines in _STUDY_DESIGN_COLUMNS
    ]
    id_rules = [rule for rule in rules if rule not in design_rules]
    return unpivot_by_rule(rows.withColumn("n_rows", F.lit(1)), id_rules).unionByName(
        unpivot_by_rule(design_counts, design_rules)
    )


def _find_violating_groups(groups: DataFrame, rules: Sequence[GroupRule]) -> DataFrame:
    must_be_unique = F.col("rule_no").isin(
        [rule_no for rule_no, rule in enumerate(rules) if rule.determines is None]
    )
    # Materialize so that Spark knows the size: a small result can be joined back to its rows without another shuffle.
    return materialize(
        groups.where(
            has_multiple_values("span") | (must_be_unique & (F.col("n_rows") > 1))
        )
    )


def _filter_group_members(
    members: DataFrame, violating_groups: DataFrame, group_keys: Sequence[str]
) -> DataFrame:
    return lookup(
        bloom_prefilter(members, violating_groups, group_keys),
        violating_groups.select(*group_keys),
        group_keys,
        "left_semi",
        match_nulls=True,
    )


def _count_conflicting_values(
    members: DataFrame, keys: Sequence[str], rules: Sequence[GroupRule]
) -> DataFrame:
    grouped = members.groupBy(
        *keys, *_GROUP_KEYS, F.col("determined").alias("competing_value")
    )
    return _with_rule_names(
        grouped.agg(F.sum("n_rows").alias("n_rows")), keys, rules, "competing_value"
    )


def _with_rule_names(
    violation_counts: DataFrame,
    keys: Sequence[str],
    rules: Sequence[RowRule | GroupRule],
    *extra_columns: str,
) -> DataFrame:
    """Replace ``rule_no``, which is used to reduce shuffle size, with the rule's name and column."""
    rule_name = F.get(string_array(rule.name for rule in rules), "rule_no").alias(
        "rule_name"
    )
    column_name = F.get(string_array(rule.column for rule in rules), "rule_no").alias(
        "column_name"
    )
    return violation_counts.select(
        *keys, rule_name, "study", column_name, "bad_value", "n_rows", *extra_columns
    )

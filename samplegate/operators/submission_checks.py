"""Detailed reports for individual base check rules, showing a curator which rows to fix.

All functions take submitted rows: ``submission_id``, ``row_no`` and the manifest columns.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from samplegate.functions.labels import explode_labels
from samplegate.functions.text import is_numeric
from samplegate.operators.frames import count_rows, lookup, union_all, drop_nulls
from samplegate.operators.rules import (
    ARM_TYPE_RULE,
    DIAGNOSIS_PHENOTYPE_RULE,
    violation_conditions_by_rule,
    build_phenotype_rules,
    severity,
)
from samplegate.template import AGE_COLUMNS, REQUIRED_COLUMNS

MAX_EXAMPLE_ROWS = 30


def count_required_nulls(rows: DataFrame) -> DataFrame:
    """Count nulls and total rows per submission and required column that has nulls.

    ``first_rows`` lists the row numbers of the first ``MAX_EXAMPLE_ROWS`` nulls.
    """
    group_keys = ["submission_id", "column_name"]
    null_flags = rows.selectExpr(
        "submission_id",
        "row_no",
        *(f"{name} IS NULL AS {name}" for name in REQUIRED_COLUMNS),
    )
    nulls = null_flags.unpivot(
        ["submission_id", "row_no"], REQUIRED_COLUMNS, "column_name", "is_null"
    ).where("is_null")
    # Spark also applies the row_number limit before the shuffle, so a large group is never shuffled in full.
    examples = (
        nulls.withColumn(
            "place",
            F.row_number().over(Window.partitionBy(*group_keys).orderBy("row_no")),
        )
        .where(F.col("place") <= MAX_EXAMPLE_ROWS)
        .groupBy(*group_keys)
        .agg(F.sort_array(F.collect_list("row_no")).alias("first_rows"))
    )
    counts = (
        null_flags.groupBy("submission_id")
        .agg(
            F.expr("count(*) AS n_rows"),
            *(F.expr(f"count_if({name}) AS {name}") for name in REQUIRED_COLUMNS),
        )
        .unpivot(["submission_id", "n_rows"], REQUIRED_COLUMNS, "column_name", "n_null")
        .where("n_null > 0")
    )
    return counts.join(examples, group_keys).select(
        *group_keys, "n_null", "n_rows", "first_rows"
    )


def find_non_numeric_ages(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Return the ``keys``, ``column_name`` and ``bad_value`` of every age that is neither null nor numeric."""
    return rows.unpivot(keys, AGE_COLUMNS, "column_name", "bad_value").where(
        ~is_numeric("bad_value")
    )


def find_phenotype_violations(rows: DataFrame) -> DataFrame:
    """Return one row per submitted row and phenotype rule that it violates."""
    violations = explode_labels(
        rows, "rule_name", violation_conditions_by_rule(build_phenotype_rules())
    )
    context_columns = ["global_sample_id", "study_type", "phenotype"]
    return violations.select(
        "submission_id",
        "row_no",
        "rule_name",
        severity().alias("severity"),
        *context_columns,
    )


def find_duplicate_sample_ids(rows: DataFrame) -> DataFrame:
    """Find each ``sample_id`` that is duplicated within a submission and study."""
    group_keys = ["submission_id", "study", "sample_id"]
    return (
        drop_nulls(rows, *group_keys)
        .groupBy(*group_keys)
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct(F.struct("global_sample_id")).alias("n_global_ids"),
            F.min("row_no").alias("first_row_no"),
            F.max("row_no").alias("last_row_no"),
        )
        .where("n_rows > 1")
    )


def find_dependency_violations(rows: DataFrame) -> DataFrame:
    """Count rows per conflicting value for arms with multiple study types and diagnoses with multiple phenotypes."""
    group_keys = ["submission_id", "study", "rule_name", "given_value"]
    assignments = union_all(
        rows.select(
            "submission_id", "study", F.lit(rule.name), rule.given, rule.determines
        ).toDF(*group_keys, "assigned_value")
        for rule in (ARM_TYPE_RULE, DIAGNOSIS_PHENOTYPE_RULE)
    )
    value_counts = count_rows(
        drop_nulls(assignments, *group_keys), [*group_keys, "assigned_value"]
    )
    conflicting_keys = count_rows(value_counts, group_keys, "n_values").where(
        "n_values > 1"
    )
    return lookup(value_counts, conflicting_keys, group_keys, "left_semi")


def summarize_arm_phenotypes(rows: DataFrame) -> DataFrame:
    """Count samples per arm, study type, diagnosis and phenotype, flagging arms with multiple diagnoses."""
    arm_keys = ["submission_id", "study_arm"]
    detail_columns = ["study_type", "diagnosis", "phenotype"]
    sample_counts = count_rows(
        drop_nulls(rows, *arm_keys), [*arm_keys, *detail_columns], "n_samples"
    )
    diagnosis_counts = sample_counts.groupBy(*arm_keys).agg(
        F.count_distinct(F.struct("diagnosis")).alias("n_arm_diagnoses")
    )
    return lookup(
        drop_nulls(sample_counts, *detail_columns), diagnosis_counts, arm_keys
    ).withColumn("warn_arm", F.col("n_arm_diagnoses") > 1)

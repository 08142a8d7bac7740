"""Declarative rule definitions for the base check, evaluated by ``validation``."""

from collections.abc import Iterable
from functools import reduce
from itertools import groupby
from operator import attrgetter, or_
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from samplegate.functions.text import is_numeric, string_array
from samplegate.operators.vocabulary import Vocabulary
from samplegate.template import AGE_COLUMNS, CODED_COLUMNS, REQUIRED_COLUMNS

# Rules that reject a manifest, in priority order. The first one violated becomes its verdict.
ERROR_RULE_NAMES = (
    "missing_columns",
    "unexpected_columns",
    "repeated_correction",
    "required_nulls",
    "several_studies",
    "duplicate_sample_id",
    "identity",
    "vocabulary",
    "age",
    "arm_type",
    "diagnosis_phenotype",
    "monogenic_history",
    "lbd",
    "prodromal",
    "repeated_replicate",
)

# Rules that flag a manifest for review without rejecting it.
WARNING_RULE_NAMES = ("control_in_prodromal", "arm_diagnoses", "edited_copy")


class RowRule(NamedTuple):
    """A row-level validation rule. ``column`` names the column whose value is reported."""

    name: str
    column: str
    is_broken: Column


class GroupRule(NamedTuple):
    """A functional dependency or uniqueness rule on rows grouped by non-null ``given`` (all rows if it is None).

    Each group must have a single value of ``determines``, counting null as a value. If ``determines`` is None,
    each group must contain only one row.
    """

    name: str
    given: str | None
    determines: str | None
    per_study: bool = True

    @property
    def column(self) -> str:
        """The column to report in a finding."""
        return self.given or self.determines


SINGLE_STUDY_RULE = GroupRule(
    "several_studies", given=None, determines="study", per_study=False
)
ARM_TYPE_RULE = GroupRule("arm_type", given="study_arm", determines="study_type")
DIAGNOSIS_PHENOTYPE_RULE = GroupRule(
    "diagnosis_phenotype", given="diagnosis", determines="phenotype"
)

# The master sheet contains many studies; a manifest must contain only one.
MASTER_GROUP_RULES = (
    GroupRule("duplicate_sample_id", given="sample_id", determines=None),
    GroupRule("identity", given="participant_id", determines="clinical_id"),
    GroupRule("identity", given="clinical_id", determines="participant_id"),
    ARM_TYPE_RULE,
    DIAGNOSIS_PHENOTYPE_RULE,
    GroupRule(
        "arm_diagnoses", given="study_arm", determines="diagnosis", per_study=False
    ),
)
MANIFEST_GROUP_RULES = (SINGLE_STUDY_RULE, *MASTER_GROUP_RULES)


def build_row_rules(vocabulary: Vocabulary) -> list[RowRule]:
    """Build all row rules, in the order of ``ERROR_RULE_NAMES`` and ``WARNING_RULE_NAMES``."""
    return [
        *(
            RowRule("required_nulls", column, F.isnull(column))
            for column in REQUIRED_COLUMNS
        ),
        *(
            RowRule("vocabulary", column, vocabulary.rejects(column))
            for column in CODED_COLUMNS
        ),
        *(RowRule("age", column, ~is_numeric(column)) for column in AGE_COLUMNS),
        *build_phenotype_rules(),
    ]


def build_phenotype_rules() -> list[RowRule]:
    """Build the rules that flag inconsistent combinations of phenotype, study type and family history."""
    conditions = {
        "monogenic_history": (
            "study_type = 'Monogenic' AND phenotype IS DISTINCT FROM 'Control' "
            "AND family_history_for_qc IS NULL"
        ),
        "lbd": "phenotype = 'LBD' AND study_type IS DISTINCT FROM 'Brain Bank'",
        "prodromal": "phenotype = 'Prodromal' AND study_type IS DISTINCT FROM 'Prodromal'",
        "control_in_prodromal": "phenotype = 'Control' AND study_type = 'Prodromal'",
    }
    return [
        RowRule(name, "phenotype", F.expr(condition))
        for name, condition in conditions.items()
    ]


def build_row_error_rules(vocabulary: Vocabulary) -> list[RowRule]:
    """Build the row rules that reject a manifest."""
    return [
        rule for rule in build_row_rules(vocabulary) if rule.name in ERROR_RULE_NAMES
    ]


def violates_any_rule(rules: Iterable[RowRule]) -> Column:
    """Return a non-null boolean column that is true if a row violates any of the rules."""
    return F.coalesce(reduce(or_, (rule.is_broken for rule in rules)), F.lit(False))


def violation_conditions_by_rule(rules: Iterable[RowRule]) -> dict[str, Column]:
    """Map each rule name to a condition that is true if a row violates that rule in any column."""
    return {
        name: violates_any_rule(group)
        for name, group in groupby(rules, attrgetter("name"))
    }


def severity(rule_name_column: str = "rule_name") -> Column:
    return F.when(
        F.col(rule_name_column).isin(*WARNING_RULE_NAMES), "warning"
    ).otherwise("error")


def highest_priority_error(rule_name_column: str = "rule_name") -> Column:
    """Aggregate a group's rule names to the one listed first in ``ERROR_RULE_NAMES``, or null if none is an error."""
    return F.min_by(
        rule_name_column,
        F.nullifzero(
            F.array_position(string_array(ERROR_RULE_NAMES), F.col(rule_name_column))
        ),
    )

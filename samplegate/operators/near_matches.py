"""Fuzzy matching of mistyped sample ids against the registry."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from samplegate.functions.text import ascii_lower
from samplegate.operators.families import with_family
from samplegate.operators.frames import lookup, drop_nulls
from samplegate.runtime.scratch import materialize

_SUBMITTED_KEY = ["study_family", "typed"]
_REGISTERED_KEY = ["study_family", "registered"]


def find_fuzzy_registry_matches(
    submissions: DataFrame, rows: DataFrame, studies: DataFrame, registry: DataFrame
) -> DataFrame:
    """For each row with an unregistered ``sample_id``, count its family's entries within one edit and suggest the best.

    ASCII case is ignored. Candidates are ranked by matching ``clinical_id``, then edit distance, then
    smallest id. The search is exact, and runs once per distinct lowercased id rather than once per row.
    """
    submission_families = with_family(submissions, studies).select(
        "submission_id", "study_family"
    )
    entries = registry.withColumnRenamed("study", "study_family").withColumn(
        "registered", ascii_lower("sample_id")
    )
    unmatched = materialize(
        drop_nulls(rows, "sample_id")
        .select(
            "submission_id",
            "row_no",
            "sample_id",
            "clinical_id",
            ascii_lower("sample_id").alias("typed"),
        )
        .join(submission_families, "submission_id")
        .join(entries, ["study_family", "sample_id"], "left_anti")
    )
    candidate_pairs = materialize(_join_within_one_edit(unmatched, entries))
    candidate_entries = lookup(
        entries,
        candidate_pairs.select(*_REGISTERED_KEY).distinct(),
        _REGISTERED_KEY,
        "left_semi",
    )

    def aggregate_candidates(
        pairs: DataFrame, extra_keys: list[str], best_column: str
    ) -> DataFrame:
        entry_stats = candidate_entries.groupBy(*_REGISTERED_KEY, *extra_keys).agg(
            F.count("*").alias("n_entries"), F.min("sample_id").alias("sample_id")
        )
        return (
            lookup(pairs, entry_stats, [*_REGISTERED_KEY, *extra_keys], "inner")
            .groupBy(*_SUBMITTED_KEY, *extra_keys)
            .agg(
                F.sum("n_entries").alias("n_candidates"),
                F.min(F.struct("n_edits", "sample_id")).alias(best_column),
            )
        )

    family_matches = aggregate_candidates(candidate_pairs, [], "best_any")
    participant_pairs = (
        unmatched.select(*_SUBMITTED_KEY, "clinical_id")
        .distinct()
        .join(candidate_pairs, _SUBMITTED_KEY)
    )
    participant_matches = aggregate_candidates(
        participant_pairs, ["clinical_id"], "best_own"
    ).drop("n_candidates")
    return (
        lookup(
            lookup(unmatched, family_matches, _SUBMITTED_KEY),
            participant_matches,
            [*_SUBMITTED_KEY, "clinical_id"],
        )
        .withColumn("best", F.coalesce("best_own", "best_any"))
        .selectExpr(
            "submission_id",
            "row_no",
            "sample_id",
            "coalesce(n_candidates, 0) AS n_candidates",
            "best.sample_id AS suggested_sample_id",
            "best.n_edits",
        )
    )


def _join_within_one_edit(unmatched: DataFrame, entries: DataFrame) -> DataFrame:
    """Return the distinct ``typed`` and ``registered`` id pairs within one edit per family, with their ``n_edits``.

    The join key is a pattern with a single-character wildcard. A registered id yields one pattern per
    character position. A typed id yields wildcard patterns for each substitution and insertion, and a
    literal pattern for each deletion. The join therefore only pairs ids within edit distance 1.
    """
    submitted_ids = unmatched.select(*_SUBMITTED_KEY).distinct()
    candidate_lengths = submitted_ids.selectExpr(
        "study_family",
        "explode(sequence(length(typed) - 1, length(typed) + 1)) AS length",
    )
    entries_with_length = entries.withColumn("length", F.length("registered"))
    candidate_entries = lookup(
        entries_with_length,
        candidate_lengths.distinct(),
        ["study_family", "length"],
        "left_semi",
    )
    # Position 0 means no wildcard. Patterns are hashed, or shuffle size would be quadratic in the id length.
    registered_patterns = (
        candidate_entries.select(*_REGISTERED_KEY)
        .distinct()
        .selectExpr("*", "explode(sequence(0, length(registered))) AS hole")
        .selectExpr(
            "*", "IF(hole = 0, registered, overlay(registered, '', hole, 1)) AS rest"
        )
        .selectExpr(*_REGISTERED_KEY, "xxhash64(hole, rest) AS pattern")
    )
    submitted_patterns = (
        submitted_ids.selectExpr("*", "explode(sequence(1, length(typed) + 1)) AS hole")
        .selectExpr("*", "overlay(typed, '', hole, 1) AS rest")
        .selectExpr(
            *_SUBMITTED_KEY,
            "stack(3, xxhash64(hole, rest), xxhash64(hole, typed), xxhash64(0, rest)) AS pattern"
        )
    )
    return (
        submitted_patterns.join(registered_patterns, ["study_family", "pattern"])
        .select(*_SUBMITTED_KEY, "registered")
        .distinct()
        .withColumn("n_edits", F.levenshtein("typed", "registered", 1).cast("bigint"))
        .where("n_edits >= 0")
    )

"""Probabilistic record linkage of participants enrolled in several studies under different ids.

Participants are linked when they agree on all fields of a *match key*. Several keys are used so that one
missing or mistyped field does not hide a link. Participants who share a key form a group, with no pairwise
comparisons. A group is accepted only if it is unlikely to be a chance match, given the frequency of its
values in the dataset, as in Fellegi and Sunter (1969). No prior rate of duplicate enrolment is assumed:
a link's probability is the fraction of matches at least as rare that chance cannot explain.
"""

from functools import partial, reduce
from operator import mul

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from samplegate.functions.text import (
    ascii_lower,
    is_one_of,
    strip_white_space,
    to_number,
)
from samplegate.operators.components import connected_components
from samplegate.operators.families import with_family
from samplegate.operators.frames import count_rows, lookup, union_all, drop_nulls
from samplegate.runtime.scratch import materialize
from samplegate.runtime.tasks import run_concurrently
from samplegate.template import LIFE_EVENT_AGE_COLUMNS, MISSING_TOKENS

MIN_PROBABILITY = 0.5

# Safety margin, in standard deviations, added to the expected number of chance matches.
_N_STD_DEVS = 3

# Attributes are assumed to be independent, so correlated columns are combined into one attribute.
_ATTRIBUTE_COLUMNS = {
    "sex": ("biological_sex_for_qc",),
    "origin": ("race_for_qc", "region_for_qc"),
    "condition": ("phenotype", "family_history_for_qc"),
    "course": ("age_of_onset", "age_at_diagnosis"),
    "survival": ("years_to_death",),
}
_MATCH_KEYS = (
    ("alternative_id", "sex", "condition"),
    ("alternative_id", "sex", "origin"),
    ("alternative_id", "sex", "course"),
    ("sex", "origin", "condition", "course"),
    ("sex", "origin", "course", "survival"),
    ("sex", "origin", "condition", "course", "survival"),
)


def link_participants(
    samples: DataFrame, studies: DataFrame, min_probability: float = MIN_PROBABILITY
) -> DataFrame:
    """Return one row per participant who is probably the same person as a participant in another study family.

    ``person_id`` is the smallest of the person's participant ids. ``evidence`` lists the attributes of the
    participant's strongest link, and ``probability`` is the probability of that link.
    """
    links = materialize(
        _find_probable_match_groups(
            _build_match_keys(samples, studies), min_probability
        )
    )
    components = connected_components(
        links.selectExpr("0 AS scope", "participant_id AS node", "hub AS other")
    )
    members = (
        links.groupBy("participant_id", "study_family")
        .agg(F.max(F.struct("probability", "evidence")).alias("link"))
        .join(
            components.selectExpr("node AS participant_id", "component AS person_id"),
            "participant_id",
        )
    )
    family_counts = members.groupBy("person_id").agg(
        F.count_distinct("study_family").alias("n_study_families")
    )
    return lookup(members, family_counts, ["person_id"]).select(
        "person_id",
        "participant_id",
        "study_family",
        "n_study_families",
        "link.evidence",
        "link.probability",
    )


def _build_match_keys(samples: DataFrame, studies: DataFrame) -> DataFrame:
    """Build each participant's complete match keys, with the expected number of chance matches in ``by_chance``."""
    identified_samples = with_family(
        drop_nulls(samples, "study", "participant_id"), studies
    )
    profiles = materialize(_build_profiles(identified_samples))
    n_participants = max(profiles.count(), 1)

    def compute_frequencies(attribute: str) -> DataFrame:
        # Materialize so that Spark knows the size and broadcasts small tables instead of shuffling the profiles.
        return materialize(
            profiles.groupBy(attribute).agg(
                (F.count("*") / n_participants).alias(f"{attribute}_share")
            )
        )

    enriched = profiles
    for attribute, frequencies in zip(
        _ATTRIBUTE_COLUMNS,
        run_concurrently(
            samples.sparkSession,
            [
                partial(compute_frequencies, attribute)
                for attribute in _ATTRIBUTE_COLUMNS
            ],
        ),
    ):
        enriched = lookup(enriched, frequencies, [attribute])
    enriched = enriched.join(
        _get_alternative_ids(identified_samples, n_participants),
        "participant_id",
        "left",
    )
    key_structs = (
        F.struct(
            F.lit(", ".join(key)).alias("evidence"),
            F.array(*key).alias("values"),
            reduce(
                mul,
                (F.col(f"{attribute}_share") for attribute in key),
                F.lit(n_participants),
            ).alias("by_chance"),
        )
        for key in _MATCH_KEYS
    )
    match_keys = enriched.select(
        "participant_id", "study_family", F.inline(F.array(*key_structs))
    )
    return drop_nulls(match_keys, "by_chance").distinct()


def _build_profiles(samples: DataFrame) -> DataFrame:
    """Build one row per participant. An attribute is null unless each of its columns has one distinct non-null value."""
    parsed = samples.withColumns(
        {column: to_number(column) for column in LIFE_EVENT_AGE_COLUMNS}
    )
    parsed = parsed.withColumn(
        "years_to_death", F.expr("round(age_at_death - age_of_onset, 1)")
    )
    unique_value_sql = "IF(min({0}) = max({0}), CAST(min({0}) AS string), NULL)"
    attributes = (
        F.expr(" || '|' || ".join(map(unique_value_sql.format, columns))).alias(
            attribute
        )
        for attribute, columns in _ATTRIBUTE_COLUMNS.items()
    )
    return parsed.groupBy("participant_id").agg(
        F.min("study_family").alias("study_family"), *attributes
    )


def _get_alternative_ids(samples: DataFrame, n_participants: int) -> DataFrame:
    """Return each participant's alternative ids, with the fraction of participants expected to have each by chance.

    Studies tend to number ids from 1, so the fraction is estimated from the density of nearby ids: the maximum
    density among the ids that differ only in the last digit, the last two digits, and so on.
    """
    raw_ids = samples.selectExpr(
        "participant_id", "stack(2, alternative_id1, alternative_id2) AS text"
    )
    ids = materialize(
        raw_ids.withColumn("text", strip_white_space("text"))
        .where(~is_one_of("text", MISSING_TOKENS))
        .select("participant_id", ascii_lower("text").alias("alternative_id"))
        .distinct()
    )
    id_counts = count_rows(ids, ["alternative_id"], "n_holders").selectExpr(
        "*",
        "regexp_count(alternative_id, '[0-9]') AS n_digits",
        "regexp_replace(alternative_id, '[1-9]', '0') AS zeros",
    )
    # The block key is the id with its last ``n_free`` digits masked with zeros.
    blocks = (
        materialize(id_counts)
        .selectExpr("*", "explode(sequence(0, n_digits)) AS n_free")
        .selectExpr("*", "substring_index(zeros, '0', -n_free - 1) AS tail")
        .selectExpr(
            "*",
            "left(alternative_id, length(alternative_id) - length(tail)) || tail AS block",
        )
    )
    # A block with a single id has zero density and can be skipped, unless it masks all of the id's digits.
    has_density = F.expr("count(*) > 1 OR bool_or(n_free = n_digits) AS matters")
    block_sizes = (
        blocks.groupBy("block", "n_free")
        .agg(F.sum("n_holders").alias("n_in_block"), has_density)
        .where("matters")
    )
    # Participants with the id itself count once, and only in the fully masked block. Otherwise every match
    # would inflate its own chance estimate.
    density_sql = "(n_in_block - n_holders + int(n_free = n_digits)) / pow(10, n_free)"
    frequency = F.expr(f"max({density_sql}) / {n_participants} AS alternative_id_share")
    frequencies = (
        lookup(blocks, block_sizes, ["block", "n_free"], "inner")
        .groupBy("alternative_id")
        .agg(frequency)
    )
    return lookup(ids, frequencies, ["alternative_id"])


def _find_probable_match_groups(
    match_keys: DataFrame, min_probability: float
) -> DataFrame:
    """Return the members of each group that meets ``min_probability``, with the smallest participant id as ``hub``.

    A key shared by two participants in the same study family does not identify a person, so its group is dropped.
    """
    group_key = ["evidence", "values"]
    stratum_key = ["evidence", "rarity"]
    rare_keys = materialize(
        match_keys.where("by_chance < 1").withColumn(
            "rarity", F.floor(-F.log10("by_chance"))
        )
    )
    spans_families = F.expr(
        "count(*) > 1 AND count(*) = count(DISTINCT study_family) AS is_link"
    )
    # Most rare keys occur only once. Counting by hash filters those out without sorting the key values.
    hashed_keys = rare_keys.withColumn("digest", F.xxhash64(*group_key))
    duplicate_hashes = materialize(
        count_rows(hashed_keys, ["digest"]).where("n_rows > 1").select("digest")
    )
    shared_keys = materialize(
        hashed_keys.join(duplicate_hashes, "digest", "left_semi").drop(
            "digest", "by_chance"
        )
    )
    groups = shared_keys.groupBy(*group_key).agg(
        F.min("participant_id").alias("hub"), spans_families
    )
    links = materialize(
        lookup(shared_keys, groups.where("is_link"), group_key, "inner")
    )

    totals = F.sum("by_chance").alias("expected"), F.count("hub").alias("observed")
    strata = union_all([rare_keys, links]).groupBy(*stratum_key).agg(*totals)
    rarity_window = Window.partitionBy("evidence").orderBy(F.desc("rarity"))
    expected = F.sum("expected").over(rarity_window)
    observed = F.sum("observed").over(rarity_window)
    # Each chance match adds two participants at once, which doubles the variance of the count.
    probability = 1 - F.try_divide(
        expected + _N_STD_DEVS * F.sqrt(2 * expected), observed
    )
    scored_strata = strata.select(*stratum_key, probability.alias("probability"))
    return lookup(
        links,
        scored_strata.where(F.col("probability") >= min_probability),
        stratum_key,
        "inner",
    )

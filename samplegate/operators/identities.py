"""Participant identity: global and local ids that do not map one-to-one, and groups of relatives."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from samplegate.operators.components import connected_components
from samplegate.operators.families import with_family
from samplegate.operators.frames import count_rows, lookup, drop_nulls

_ID_PAIR_COLUMNS = ["participant_id", "clinical_id"]


def find_identity_violations(samples: DataFrame, studies: DataFrame) -> DataFrame:
    """Return each participant or clinical id that maps to multiple ids of the other type within a family."""
    ids = with_family(drop_nulls(samples, "study"), studies).selectExpr(
        "study_family",
        "study",
        """stack(2, 'participant_id', participant_id, clinical_id, 'clinical_id', clinical_id, participant_id)
           AS (id_column, id_value, partner)""",
    )
    id_key = ["study_family", "id_column", "id_value"]
    mapping_counts = count_rows(
        drop_nulls(ids, "id_value"), [*id_key, "partner", "study"]
    )
    candidates = count_rows(mapping_counts, id_key, "n_variants").where(
        "n_variants > 1"
    )
    return (
        lookup(mapping_counts, candidates, id_key, "left_semi", match_nulls=True)
        .groupBy(*id_key)
        .agg(
            F.count_distinct(F.struct("partner")).alias("n_partners"),
            F.sum("n_rows").alias("n_rows"),
            F.count_distinct("study").alias("n_studies"),
        )
        .where("n_partners > 1")
    )


def find_key_collisions(
    submissions: DataFrame, rows: DataFrame, master: DataFrame, studies: DataFrame
) -> DataFrame:
    """Return submitted rows that reuse a sample id or contradict an id mapping in their family's master rows.

    Joins on aggregated counts rather than row to row. The number of master rows that map an id differently
    is the number with that id minus the number with the same participant and clinical id pair.
    """

    def unpivot_collision_keys(samples: DataFrame, *extra_columns: str) -> DataFrame:
        stack_sql = """stack(4,
            'sample_id_reused', sample_id,
            'global_id_reused', global_sample_id,
            'other_clinical_id', IF(clinical_id IS NULL, NULL, participant_id),
            'other_participant_id', IF(participant_id IS NULL, NULL, clinical_id)
        ) AS (clash, shared_value)"""
        return drop_nulls(
            samples.selectExpr("study_family", *extra_columns, stack_sql),
            "shared_value",
        )

    submission_families = with_family(submissions, studies).select(
        "submission_id", "study_family"
    )
    master_rows = with_family(master, studies)
    pair_key = ["study_family", *_ID_PAIR_COLUMNS]
    collision_key = ["study_family", "clash", "shared_value"]
    submitted = lookup(
        rows.join(submission_families, "submission_id"),
        count_rows(master_rows, pair_key, "n_same_pair"),
        pair_key,
    )
    candidates = unpivot_collision_keys(
        submitted, "submission_id", "row_no", "n_same_pair"
    )
    collision_count_sql = "n_rows - IF(startswith(clash, 'other_'), coalesce(n_same_pair, 0), 0) AS n_master_rows"
    return (
        lookup(
            candidates,
            count_rows(unpivot_collision_keys(master_rows), collision_key),
            collision_key,
            "inner",
        )
        .selectExpr(
            "submission_id", "row_no", "clash", "shared_value", collision_count_sql
        )
        .where("n_master_rows > 0")
    )


def find_identity_clusters(samples: DataFrame, studies: DataFrame) -> DataFrame:
    """Return each participant whose id mapping is not one-to-one within a family, with its connected component."""
    # The prefixes separate the two id namespaces and ensure that a cluster's smallest node is a participant.
    edges = with_family(
        drop_nulls(samples, "study", *_ID_PAIR_COLUMNS), studies
    ).selectExpr(
        "study_family AS scope",
        "'1' || participant_id AS participant",
        "'2' || clinical_id AS clinical",
    )
    both_directions_sql = (
        "stack(2, participant, clinical, clinical, participant) AS (node, other)"
    )
    directed_edges = edges.distinct().selectExpr("scope", both_directions_sql)
    # Most mappings are one-to-one. Every edge in a larger component has an endpoint with degree > 1.
    branch_nodes = count_rows(directed_edges, ["scope", "node"]).where("n_rows > 1")
    ambiguous_edges = lookup(
        directed_edges, branch_nodes, ["scope", "node"], "left_semi", match_nulls=True
    )
    members = connected_components(ambiguous_edges).withColumn(
        "is_participant", F.expr("startswith(node, '1')")
    )
    component_sizes = members.groupBy("scope", "component").agg(
        F.expr("count_if(is_participant) AS n_participants"),
        F.expr("count_if(NOT is_participant) AS n_clinical_ids"),
    )
    return lookup(
        members.where("is_participant"), component_sizes, ["scope", "component"]
    ).selectExpr(
        "scope AS study_family",
        "substring(node, 2) AS participant_id",
        "substring(component, 2) AS cluster_id",
        "n_participants",
        "n_clinical_ids",
    )


def kindreds(samples: DataFrame) -> DataFrame:
    """Return each person with a relative in their study, with the kindred's size and count of members with PD.

    A row's ``family_index`` references a relative by ``clinical_id``; the edges are undirected.
    """
    person_key = ["scope", "node"]
    person_rows = drop_nulls(samples, "study", "clinical_id").withColumnsRenamed(
        {"study": "scope", "clinical_id": "node"}
    )
    persons = person_rows.groupBy(*person_key).agg(
        F.expr("bool_or(phenotype <=> 'PD') AS is_affected")
    )
    references = drop_nulls(person_rows, "family_index").selectExpr(
        "scope", "family_index AS node", "node AS other"
    )
    edges = lookup(references.distinct(), persons, person_key, "left_semi")
    members = connected_components(edges).join(persons, person_key)
    component_sizes = members.groupBy("scope", "component").agg(
        F.count("*").alias("n_members"), F.count_if("is_affected").alias("n_affected")
    )
    return lookup(members, component_sizes, ["scope", "component"]).selectExpr(
        "scope AS study",
        "node AS clinical_id",
        "component AS kindred_id",
        "n_members",
        "n_affected",
    )

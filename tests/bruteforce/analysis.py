"""Reference implementations of conflict reports, diffs, clustering and fuzzy-match suggestions."""

from collections import Counter, defaultdict
from itertools import pairwise

from samplegate.template import MANIFEST_COLUMNS, RAW_COLUMN_BY_CODED, TRAIT_COLUMNS
from tests.bruteforce.data import group, nulls_last_key, select_values, states, values


def edit_distance(left, right):
    left, right = (text.encode().lower().decode() for text in (left, right))
    prev_row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, start=1):
        row = [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (left_char != right_char),
                )
            )
        prev_row = row
    return prev_row[-1]


def components(edges):
    neighbours = defaultdict(set)
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    unvisited = set(neighbours)
    while unvisited:
        component = [unvisited.pop()]
        for node in component:
            component.extend(neighbours[node] & unvisited)
            unvisited -= neighbours[node]
        yield component


def conflicts(data, columns):
    """For each submission and column, yield the submission ID, column and each conflicting participant's samples."""
    for submission in data.submissions:
        rows = data.rows_of[submission["submission_id"]]
        by_participant = group(
            rows + data.master_of[data.family(submission["study"])], "participant_id"
        )
        sample_groups = [
            by_participant[participant]
            for participant in values(rows, "participant_id") - {None}
        ]
        for column in columns:
            conflicting = [
                samples for samples in sample_groups if len(values(samples, column)) > 1
            ]
            yield submission["submission_id"], column, conflicting


@states
def conflicts_wide_report(data):
    for submission_id, column, sample_groups in conflicts(data, TRAIT_COLUMNS):
        for samples in sample_groups:
            samples = sorted(
                samples, key=lambda row: nulls_last_key(row["replicate_no"])
            )
            replicates, cells = (
                [row[name] for row in samples] for name in ("replicate_no", column)
            )
            is_repeated = len(set(replicates)) < len(replicates)
            outcome = (
                ("repeated_replicate", None, None, None)
                if is_repeated
                else ("ok", replicates, cells, cells[-1])
            )
            participant = samples[0]["participant_id"]
            yield submission_id, column, participant, *outcome, participant.split("_")[
                0
            ]


@states
def conflicts_long_report(data):
    id_columns = [
        "global_sample_id",
        "participant_id",
        "sample_id",
        "clinical_id",
        "manifest_id",
    ]
    design_columns = ["study_arm", "study_type", "diagnosis", "phenotype"]
    for submission_id, column, sample_groups in conflicts(
        data, [*TRAIT_COLUMNS, "phenotype_for_qc"]
    ):
        rows = [row for samples in sample_groups for row in samples]
        sorted_keys = sorted(nulls_last_key(row["global_sample_id"]) for row in rows)
        for row in rows:
            rank = sorted_keys.index(nulls_last_key(row["global_sample_id"])) + 1
            context = (
                select_values(row, design_columns)
                if column in design_columns
                else [None] * 4
            )
            raw_value = row.get(RAW_COLUMN_BY_CODED.get(column))
            yield submission_id, column, rank, *select_values(
                row, id_columns
            ), raw_value, row[column], *context


@states
def resubmission_changes(data):
    def index_rows(submission):
        rows = reversed(data.rows_of[submission["submission_id"]])
        return {
            row["global_sample_id"]: row
            for row in rows
            if row["global_sample_id"] is not None
        }

    ordered = sorted(
        data.submissions, key=lambda item: (item["submitted_at"], item["submission_id"])
    )
    for attempts in group(ordered, lambda item: (item["study"], item["mid"])).values():
        for prev, curr in pairwise(attempts):
            before, after, id_pair = (
                index_rows(prev),
                index_rows(curr),
                (curr["submission_id"], prev["submission_id"]),
            )
            yield from (
                (*id_pair, sample, "added", [])
                for sample in after.keys() - before.keys()
            )
            yield from (
                (*id_pair, sample, "dropped", [])
                for sample in before.keys() - after.keys()
            )
            for sample in before.keys() & after.keys():
                differing = {
                    name
                    for name in MANIFEST_COLUMNS
                    if before[sample][name] != after[sample][name]
                }
                if changed := sorted(differing - {"filename"}):
                    yield *id_pair, sample, "changed", changed


@states
def suggest_vocabulary_fixes(data):
    counts = Counter(
        (name, row[name])
        for row in data.master_samples + data.submitted_samples
        for name in TRAIT_COLUMNS
    )
    for (column, value), n_rows in counts.items():
        if value is not None and (column, value) not in data.allowed:
            distances = {
                allowed: edit_distance(value, allowed)
                for name, allowed in data.allowed
                if name == column
            }
            nearest = [
                item
                for item in distances.items()
                if item[1] == min(2, *distances.values())
            ]
            yield column, value, n_rows, *(
                nearest[0] if len(nearest) == 1 else (None, None)
            )


@states
def near_registry_matches(data):
    for submission in data.submissions:
        entries = data.entries_of[data.family(submission["study"])]
        registered_ids = values(entries, "sample_id")
        for row in data.rows_of[submission["submission_id"]]:
            if (
                submitted_id := row["sample_id"]
            ) is not None and submitted_id not in registered_ids:
                candidates = [
                    (
                        entry["clinical_id"] not in {row["clinical_id"]} - {None},
                        n_edits,
                        entry["sample_id"],
                    )
                    for entry in entries
                    if (n_edits := edit_distance(submitted_id, entry["sample_id"])) <= 1
                ]
                _, n_edits, best_match = min(candidates, default=(None, None, None))
                yield row["submission_id"], row["row_no"], submitted_id, len(
                    candidates
                ), best_match, n_edits


@states
def identity_clusters(data):
    edges = [
        (
            (family, "participant", row["participant_id"]),
            (family, "clinical", row["clinical_id"]),
        )
        for row in data.master_samples + data.submitted_samples
        if None
        not in (
            family := data.family(row["study"]),
            row["participant_id"],
            row["clinical_id"],
        )
    ]
    for nodes in components(edges):
        ids = [node_id for _, kind, node_id in nodes if kind == "participant"]
        if len(nodes) > 2:
            yield from (
                (nodes[0][0], node_id, min(ids), len(ids), len(nodes) - len(ids))
                for node_id in ids
            )


@states
def kinship_groups(data):
    keyed_rows = [
        row
        for row in data.master_samples
        if None not in (row["study"], row["clinical_id"])
    ]
    rows_by_person = dict(
        group(keyed_rows, lambda row: (row["study"], row["clinical_id"]))
    )
    edges = [
        ((row["study"], row["clinical_id"]), (row["study"], row["family_index"]))
        for row in keyed_rows
    ]
    for members in components(edge for edge in edges if edge[1] in rows_by_person):
        n_affected = sum(
            "PD" in values(rows_by_person[member], "phenotype") for member in members
        )
        if len(members) > 1:
            yield from (
                (*member, min(members)[1], len(members), n_affected)
                for member in members
            )

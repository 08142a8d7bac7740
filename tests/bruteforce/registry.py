"""Brute-force reference implementations of registry updates, archiving and lookups."""

import json
import string
from collections import Counter
from datetime import UTC
from itertools import pairwise, product

from samplegate.template import ENTRY_COLUMNS
from tests.bruteforce.data import group, select_values, states

VALID_ID_CHARACTERS = set(string.ascii_letters + string.digits + " _-/().:=")


def is_invalid_id(text):
    return text is not None and (
        text != text.strip(" ") or not set(text) <= VALID_ID_CHARACTERS
    )


def add(state, request):
    entries = request["entries"] or []
    if any(
        entry is None
        or None in select_values(entry, ["study", "sample_id", "global_sample_id"])
        for entry in entries
    ):
        return "missing_id", []
    if len({(entry["study"], entry["sample_id"]) for entry in entries}) < len(entries):
        return "duplicate_sample_id", []
    if len({entry["global_sample_id"] for entry in entries}) < len(entries):
        return "duplicate_global_id", []
    if not all(
        entry["global_sample_id"].startswith(entry["study"]) for entry in entries
    ):
        return "wrong_prefix", []
    if any(
        is_invalid_id(entry["sample_id"]) or is_invalid_id(entry["clinical_id"])
        for entry in entries
    ):
        return "bad_characters", []
    for entry in entries:
        registered_samples = state.get(entry["study"], {})
        if entry["sample_id"] in registered_samples or any(
            ids[0] == entry["global_sample_id"] for ids in registered_samples.values()
        ):
            return "already_registered", []
    for entry in entries:
        ids = entry["global_sample_id"], entry["clinical_id"], request["request_id"]
        state.setdefault(entry["study"], {})[entry["sample_id"]] = ids
    return "added", [entry["study"] for entry in entries]


def resolve_removal_targets(data, state, study):
    family = data.family(study)
    linked_studies = [
        other_study
        for other_study, other_family in data.families.items()
        if other_family == family != other_study
    ]
    return [
        target
        for target in (linked_studies if family != study else [study])
        if target in state
    ]


def remove(data, state, request):
    sample_ids = set(request["sample_ids"] or [])
    targets = resolve_removal_targets(data, state, request["study"])
    if not targets:
        return "unknown_study", []
    if any(
        sample_id not in state[target] for target in targets for sample_id in sample_ids
    ):
        return "unknown_ids", []
    return "removed", [
        target
        for target in targets
        for sample_id in sample_ids
        if state[target].pop(sample_id)
    ]


def initial_state(data):
    state = {}
    for entry in data.id_registry:
        state.setdefault(entry["study"], {})[entry["sample_id"]] = (
            entry["global_sample_id"],
            entry["clinical_id"],
            None,
        )
    return state


def get_ordered_requests(data, kinds=("add", "remove")):
    matching_requests = (
        request for request in data.id_requests if request["request_kind"] in kinds
    )
    return sorted(
        matching_requests,
        key=lambda request: (request["requested_at"], request["request_id"]),
    )


def replay_requests(data, state, kinds=("add", "remove")):
    """Apply requests to ``state`` in place, yielding each request, its verdict and the study of each changed entry."""
    for request in get_ordered_requests(data, kinds):
        yield request, *(
            add(state, request)
            if request["request_kind"] == "add"
            else remove(data, state, request)
        )


def flatten_state(state):
    return [
        (study, sample_id, *ids)
        for study, samples in state.items()
        for sample_id, ids in samples.items()
    ]


def parse_registry_document(text):
    try:
        document = json.loads(text)
        id_arrays = [ids for samples in document.values() for ids in samples.values()]
    except (ValueError, AttributeError):
        return None
    if not all(
        type(ids) is list and {type(value) for value in ids} <= {str, type(None)}
        for ids in id_arrays
    ):
        return None
    return {
        study: {sample_id: (*ids, None, None)[:2] for sample_id, ids in samples.items()}
        for study, samples in document.items()
    }


def get_archived_states(data):
    """Return each study's archived versions as (archive ID, entries) pairs, oldest first."""
    versions_by_study = {}
    for archive in sorted(
        data.registry_archives,
        key=lambda item: (item["archived_at"], item["archive_id"]),
    ):
        for study, samples in (
            parse_registry_document(archive["json_text"]) or {}
        ).items():
            versions_by_study.setdefault(study, []).append(
                (archive["archive_id"], samples)
            )
    return versions_by_study


@states
def register_sample_ids(data):
    for request, verdict, changed_studies in replay_requests(
        data, initial_state(data), ["add"]
    ):
        yield request["request_id"], verdict, len(changed_studies), len(
            set(changed_studies)
        )


@states
def unregister_sample_ids(data):
    for request, verdict, changed_studies in replay_requests(
        data, initial_state(data), ["remove"]
    ):
        yield request["request_id"], verdict, len(changed_studies)


@states
def stream_registry_changes(data):
    for request, verdict, changed_studies in replay_requests(data, initial_state(data)):
        yield request["request_id"], request["request_kind"], verdict, len(
            changed_studies
        )


@states
def replay_registry_requests(data):
    state = initial_state(data)
    list(replay_requests(data, state))
    return flatten_state(state)


@states
def snapshot_registry(data):
    state = initial_state(data)
    label_counts = Counter()
    n_entries = len(data.id_registry)
    for request, verdict, _ in replay_requests(data, state):
        if verdict in ("added", "removed", "unknown_study"):
            operation = "add" if verdict == "added" else f"rm_{request['study'] or ''}"
            label = f"before_{operation}_{request['requested_at'].astimezone(UTC):%Y%m%d_%H%M}"
            label_counts[label] += 1
            yield request["request_id"], label, label_counts[label], n_entries
        n_entries = sum(map(len, state.values()))


@states
def import_registry_json(data):
    for archive in data.registry_archives:
        if (document := parse_registry_document(archive["json_text"])) is None:
            yield archive["archive_id"], None, None, None, None, "malformed"
        else:
            yield from (
                (archive["archive_id"], *entry, "ok")
                for entry in flatten_state(document)
            )


@states
def restore_registry(data):
    state = initial_state(data)
    for study, (*_, (archive_id, samples)) in get_archived_states(data).items():
        state[study] = {
            sample_id: (*ids, archive_id) for sample_id, ids in samples.items()
        }
    return flatten_state(state)


@states
def registry_archive_changes(data):
    state = initial_state(data)
    for study, versions in get_archived_states(data).items():
        current_samples = {
            sample_id: ids[:2] for sample_id, ids in state.get(study, {}).items()
        }
        for (old_archive_id, before), (new_archive_id, after) in pairwise(
            [*versions, (None, current_samples)]
        ):
            for sample_id in before.keys() | after.keys():
                old = before.get(sample_id)
                new = after.get(sample_id)
                if old != new:
                    change_type = (
                        "added"
                        if old is None
                        else "removed" if new is None else "changed"
                    )
                    global_ids, clinical_ids = zip(
                        old or (None, None), new or (None, None)
                    )
                    yield study, old_archive_id, new_archive_id, sample_id, change_type, *global_ids, *clinical_ids


@states
def request_offences(data):
    state = initial_state(data)
    for request, verdict, _ in replay_requests(data, state):
        row_prefix = request["request_id"], verdict
        if verdict == "unknown_ids":
            for target in resolve_removal_targets(data, state, request["study"]):
                numbered_ids = enumerate(request["sample_ids"], start=1)
                yield from (
                    (*row_prefix, position, target, "sample_id", sample_id)
                    for position, sample_id in numbered_ids
                    if sample_id not in state[target]
                )
        elif request["request_kind"] == "add" and verdict != "added":
            entries = [
                entry or dict.fromkeys(ENTRY_COLUMNS) for entry in request["entries"]
            ]
            for position, entry in enumerate(entries, start=1):
                columns = find_offending_columns(
                    verdict, entry, entries, state.get(entry["study"], {})
                )
                yield from (
                    (*row_prefix, position, entry["study"], column, entry[column])
                    for column in columns
                )


def find_offending_columns(verdict, entry, entries, registered_samples):
    def is_duplicate(*columns):
        return (
            sum(
                select_values(other, columns) == select_values(entry, columns)
                for other in entries
            )
            > 1
        )

    match verdict:
        case "missing_id":
            return [name for name in ENTRY_COLUMNS[:3] if entry[name] is None]
        case "duplicate_sample_id":
            return ["sample_id"] * is_duplicate("study", "sample_id")
        case "duplicate_global_id":
            return ["global_sample_id"] * is_duplicate("global_sample_id")
        case "wrong_prefix":
            return ["global_sample_id"] * (
                not entry["global_sample_id"].startswith(entry["study"])
            )
        case "bad_characters":
            return [
                name
                for name in ("sample_id", "clinical_id")
                if is_invalid_id(entry[name])
            ]
    registered_ids = {
        "sample_id": registered_samples,
        "global_sample_id": {ids[0] for ids in registered_samples.values()},
    }
    return [name for name in registered_ids if entry[name] in registered_ids[name]]


@states
def registry_at_snapshot(data):
    request_id_by_snapshot = {
        (label, version_no): request_id
        for request_id, label, version_no, _ in snapshot_registry(data)
    }
    lookups_by_request = group(
        data.snapshot_lookups,
        lambda lookup: request_id_by_snapshot.get(
            select_values(lookup, ["snapshot_label", "version_no"])
        ),
    )
    yield from (
        (lookup["lookup_id"], "unknown_snapshot", None, None, None, None)
        for lookup in lookups_by_request[None]
    )
    state = initial_state(data)
    replay = replay_requests(data, state)
    for request in get_ordered_requests(data):
        for lookup in lookups_by_request[request["request_id"]]:
            filtered_state = {
                study: samples
                for study, samples in state.items()
                if lookup["study"] in (None, study)
            }
            results = [
                ("ok", *entry[:4]) for entry in flatten_state(filtered_state)
            ] or [("empty", None, None, None, None)]
            yield from ((lookup["lookup_id"], *result) for result in results)
        next(replay)


@states
def registry_change_impact(data):
    original_state = initial_state(data)
    final_state = initial_state(data)
    removed_by = {}
    for request, verdict, changed_studies in replay_requests(data, final_state):
        for entry_key in (
            product(set(changed_studies), request["sample_ids"] or [])
            if verdict == "removed"
            else ()
        ):
            removed_by.setdefault(entry_key, request["request_id"])

    def find_mismatch(state, study, sample_id, global_id, clinical_id):
        if (ids := state.get(data.family(study), {}).get(sample_id)) is None:
            return "not_registered", None
        expected_global_id = ids[0] and ids[0].replace(
            f"{data.family(study)}_", f"{study}_"
        )
        mismatch_types = [
            [None, "clinical_id_differs"],
            ["global_id_differs", "both_differ"],
        ]
        return (
            mismatch_types[expected_global_id != global_id][ids[1] != clinical_id],
            ids[2],
        )

    exempt_participants = {
        row["participant_id"]
        for row in data.master_samples
        if row["global_sample_id"] in data.excluded
    } - {None}
    affected_counts = Counter()
    for row in data.master_samples:
        study, sample_id, global_id, clinical_id = select_values(row, ENTRY_COLUMNS)
        corrections = [
            correction["clinical_id"] for correction in data.corrections_of[global_id]
        ]
        if len(corrections) == 1 and corrections != [None]:
            (clinical_id,) = corrections
        before, after = (
            find_mismatch(state, study, sample_id, global_id, clinical_id)
            for state in (original_state, final_state)
        )
        if (
            global_id not in data.excluded
            and row["participant_id"] not in exempt_participants
            and not before[0]
            and after[0]
        ):
            causing_request_ids = removed_by[data.family(study), sample_id], after[1]
            affected_counts[
                study,
                sample_id,
                row["manifest_id"],
                global_id,
                clinical_id,
                after[0],
                *causing_request_ids,
            ] += 1
    return [(*sample, n_rows) for sample, n_rows in affected_counts.items()]

import pytest

from samplegate.operators import claims
from samplegate.operators.archives import Archives
from samplegate.operators.replay import answer_requests
from samplegate.operators.requests import Requests
from samplegate.plans.registry import Registry
from samplegate.queries.registry import registry_change_impact
from samplegate.runtime.tasks import map_records
from samplegate.sources.tables import Tables
from tests.bruteforce import EXPECTED, Data
from tests.bruteforce.registry import (
    initial_state,
    resolve_removal_targets,
    replay_requests,
)
from tests.builders import (
    make_add_request,
    entry_of,
    make_timestamp,
    make_remove_request,
    sample,
)
from tests.compare import assert_same_rows, read_tree
from tests.costs import measure_shuffle


def entry(sample_id, global_id=None, study="ASH"):
    return {
        "study": study,
        "sample_id": sample_id,
        "global_sample_id": f"{study}_{global_id or sample_id}",
    }


def answer(tables, **options):
    known_studies = tables.id_registry.select("study").distinct()
    return answer_requests(
        Requests.from_log(tables.id_requests),
        tables.id_registry,
        known_studies,
        tables.studies,
        **options,
    )


def assert_matches_sequential_replay(result, folder):
    data, expected_violations = Data(folder), []
    state = initial_state(data)
    for request, verdict, _ in replay_requests(data, state):
        if verdict == "already_registered":
            for requested_entry in request["entries"]:
                study_entries = state.get(requested_entry["study"], {})
                registered_ids = {
                    "sample_id": study_entries,
                    "global_sample_id": {ids[0] for ids in study_entries.values()},
                }
                conflicts = [
                    (f"registered_{column}", requested_entry[column])
                    for column in registered_ids
                    if requested_entry[column] in registered_ids[column]
                ]
                expected_violations += [
                    (request["request_id"], requested_entry["study"], *conflict)
                    for conflict in conflicts
                ]
        elif verdict == "unknown_ids":
            for target_study in resolve_removal_targets(data, state, request["study"]):
                missing_ids = set(request["sample_ids"]) - state[target_study].keys()
                expected_violations += [
                    (
                        request["request_id"],
                        target_study,
                        "unknown_sample_id",
                        sample_id,
                    )
                    for sample_id in missing_ids
                ]

    verdicts = result.verdicts.select(
        "request_id", "request_kind", "verdict", "n_changed"
    )
    assert_same_rows(verdicts, EXPECTED["stream_registry_changes"](data))
    registry_violations = result.offences.where("entry_no IS NULL")
    assert_same_rows(
        registry_violations.select("request_id", "study", "finding", "bad_value"),
        expected_violations,
    )


@pytest.mark.parametrize(
    ("seed", "max_claims_per_task"), [(1, 100_000), (2, 0), (3, 1500)]
)
def test_verdicts_and_violations_are_independent_of_task_size(
    spark, folder_of, seed, max_claims_per_task
):
    tables = Tables(spark, folder_of(f"messy-{seed}"))
    assert_matches_sequential_replay(
        answer(tables, max_claims_per_task=max_claims_per_task), tables.folder
    )


def test_long_chain_of_overlapping_requests_matches_sequential_replay(make_tables):
    tables = make_tables(
        id_requests=[
            make_add_request(i, entry(f"{i}"), entry(f"{i + 1}")) for i in range(400)
        ]
    )
    assert_matches_sequential_replay(
        answer(tables, max_claims_per_task=10), tables.folder
    )


def test_large_chained_requests_process_only_shared_ids_sequentially(
    make_tables, monkeypatch
):
    requests = [
        make_add_request(i, *(entry(f"{1999 * i + offset}") for offset in range(2000)))
        for i in range(30)
    ]
    tables = make_tables(id_requests=requests)
    input_row_counts = []

    def spy_map_records(df, *args):
        input_row_counts.append(df.count())
        return map_records(df, *args)

    monkeypatch.setattr(claims, "map_records", spy_map_records)
    result = answer(tables)
    expected = [
        (i, "already_registered", 0) if i % 2 else (i, "added", 2000) for i in range(30)
    ]
    assert_same_rows(
        result.verdicts.select("request_id", "verdict", "n_changed"), expected
    )
    assert result.offences.count() == 2 * 15
    # At most five rows per request: two IDs each for the first and last entries, plus one row for all other entries.
    assert 0 < sum(input_row_counts) <= 30 * 5


def test_duplicate_requests_skip_sequential_pass(make_tables, monkeypatch):
    monkeypatch.delattr(claims, "_decide_in_order")
    tables = make_tables(
        id_requests=[make_add_request(i, entry("1")) for i in range(2000)]
    )
    assert_matches_sequential_replay(
        answer(tables, max_claims_per_task=10), tables.folder
    )


def test_bulk_add_then_remove_restores_original_entries(make_tables, out):
    tables = make_tables(id_registry=[entry("old")])
    new_entries = make_tables(
        id_registry=[entry(f"{i:03d}") for i in range(50)]
    ).id_registry
    registry = Registry.create(tables.id_registry, out)
    add_result = registry.apply(
        Requests.to_add(new_entries, 1, make_timestamp()), tables.studies
    )
    assert_same_rows(add_result["ids_per_study"], [(1, "ASH", 50)])
    assert registry.entries().count() == 51
    registry.apply(
        Requests.to_remove("ASH", new_entries, 2, make_timestamp()), tables.studies
    )
    assert_same_rows(registry.entries().drop("request_id"), tables.id_registry)


def test_apply_is_atomic_and_idempotent(make_tables, out, fail_in):
    tables = make_tables(
        id_registry=[entry("old")],
        id_requests=[
            make_add_request(1, entry("new")),
            make_remove_request(2, "ASH", "old"),
        ],
    )
    requests = Requests.from_log(tables.id_requests)
    registry = Registry.create(tables.id_registry, out)
    initial_version_path = registry.store.latest().location
    initial_contents = read_tree(initial_version_path)
    with fail_in("samplegate.runtime.files.Folder.writing"):
        registry.apply(requests, tables.studies)
    assert_same_rows(
        registry.entries().select("sample_id", "request_id"), [("old", None)]
    )

    for _ in range(2):
        Registry.create(tables.id_registry, out).apply(requests, tables.studies)
    assert_same_rows(registry.entries().select("sample_id", "request_id"), [("new", 1)])
    assert_same_rows(
        registry.verdicts().select("request_id", "verdict"),
        [(1, "added"), (2, "removed")],
    )
    assert read_tree(initial_version_path) == initial_contents


def test_change_based_on_stale_state_is_not_committed(make_tables, out, monkeypatch):
    tables = make_tables(
        id_registry=[entry("old")], id_requests=[make_add_request(1, entry("new"))]
    )
    registry = Registry.create(tables.id_registry, out)

    def answer_with_concurrent_commit(*args):
        registry.restore(Archives.from_table(tables.registry_archives))
        return answer_requests(*args)

    monkeypatch.setattr(
        "samplegate.plans.registry.answer_requests", answer_with_concurrent_commit
    )
    with pytest.raises(RuntimeError, match="meanwhile"):
        registry.apply(Requests.from_log(tables.id_requests), tables.studies)
    assert registry.entries().count() == 1


def test_snapshots_remain_readable_across_versions_and_restore(make_tables, out):
    tables = make_tables(
        id_registry=[entry("a")],
        id_requests=[
            make_add_request(1, entry("b")),
            make_remove_request(2, "ASH", "a"),
            make_add_request(3, entry("b")),
            make_add_request(4, entry("a", "again"), at=0),
            make_add_request(5, entry("c")),
        ],
        registry_archives=[
            {
                "archive_id": 1,
                "archived_at": make_timestamp(),
                "json_text": '{"ASH": {"x": [], "y": []}}',
            }
        ],
    )
    registry = Registry.create(tables.id_registry, out)
    registry.apply(
        Requests.from_log(tables.id_requests.where("request_id <= 3")),
        tables.studies,
        rewrite=False,
    )
    registry.apply(
        Requests.from_log(tables.id_requests.where("request_id <= 4")), tables.studies
    )
    registry.restore(Archives.from_table(tables.registry_archives))
    registry.apply(Requests.from_log(tables.id_requests), tables.studies)

    add_label = "before_add_20240131_2358"
    remove_label = "before_rm_ASH_20240131_2358"
    expected = [
        (1, add_label, 1, "a"),
        (2, remove_label, 1, "ab"),
        (4, add_label, 2, "b"),
        (5, add_label, 3, "xy"),
    ]
    assert_same_rows(
        registry.snapshots(), [(*keys, len(ids)) for *keys, ids in expected]
    )
    for _, label, version_no, ids in expected:
        assert sorted(
            row.sample_id for row in registry.snapshot(label, version_no).collect()
        ) == list(ids)
    with pytest.raises(KeyError):
        registry.snapshot(add_label, 4)
    lookups = [
        {"lookup_id": lookup_id, "snapshot_label": label, "version_no": version}
        for lookup_id, label, version, _ in expected
    ]
    lookup_results = registry.look_up(
        make_tables(snapshot_lookups=lookups).snapshot_lookups
    )
    assert_same_rows(
        lookup_results.select("lookup_id", "sample_id"),
        [
            (lookup_id, sample_id)
            for lookup_id, *_, ids in expected
            for sample_id in ids
        ],
    )


def test_restore_is_idempotent_and_preserves_previous_version(messy, out):
    registry = Registry.create(messy.id_registry, out)
    archives = Archives.from_table(messy.registry_archives)
    assert_same_rows(
        registry.restore(archives)["entries"], registry.restore(archives)["entries"]
    )
    assert_same_rows(
        registry.store.versions()[0]["entries"].drop("request_id"), messy.id_registry
    )


def test_missing_registry_raises_file_not_found(spark, out):
    with pytest.raises(FileNotFoundError):
        Registry(spark, out).entries()


def test_dry_run_shuffles_only_affected_samples_and_entries(make_tables, tmp_path):
    master_rows = [*map(sample, range(3000)), sample(2, replicate=2)]
    tables = make_tables(
        master_samples=master_rows,
        id_registry=list(map(entry_of, master_rows)),
        id_requests=[make_remove_request(1, "ASH", "T1-1", "T2-1")],
        exclusion_lines=[{"line_text": "ASH_000002_s2"}],
    )
    metrics = measure_shuffle(registry_change_impact, tables.folder, tmp_path)
    assert metrics.rows == [
        ["ASH", "T1-1", "m1", "ASH_000001_s1", "0001", "not_registered", 1, None, 1]
    ]
    assert metrics.shuffled_records < len(master_rows) / 10

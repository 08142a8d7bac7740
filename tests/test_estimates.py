"""Test approximate aggregates against exact results, and models against held-out rows or injected cases."""

import random
from bisect import bisect_left, bisect_right
from statistics import mean

import pytest

from samplegate.queries import estimates
from samplegate.template import AGE_COLUMNS
from tests.bruteforce import Data
from tests.bruteforce.data import group, values
from tests.bruteforce.files import is_number
from tests.builders import rows_of, sample, submission
from tests.compare import assert_same_rows
from tests.costs import measure_shuffle


def test_participant_counts_are_within_five_percent(spark, collection):
    data = Data(collection)
    keyed_rows = [
        (key, row)
        for row in data.master_samples + data.submitted_samples
        for key in [
            ("both", row["region_for_qc"], row["phenotype"]),
            ("region", row["region_for_qc"], None),
            ("phenotype", None, row["phenotype"]),
            ("all", None, None),
        ]
    ]
    groups = group((row | {"cell": key} for key, row in keyed_rows), "cell")
    actual = estimates.approx_participant_counts(spark, collection).collect()
    assert_same_rows(
        [row[:4] for row in actual], [(*key, len(rows)) for key, rows in groups.items()]
    )
    for row in actual:
        exact_count = len(values(groups[row[:3]], "participant_id") - {None})
        assert row.approx_participants == pytest.approx(exact_count, rel=0.05)


def test_age_quantile_rank_error_is_within_half_a_percent(spark, collection):
    ages_by_group = {
        (phenotype, column): sorted(
            float(row[column]) for row in rows if row[column] and is_number(row[column])
        )
        for phenotype, rows in group(
            Data(collection).master_samples, "phenotype"
        ).items()
        for column in AGE_COLUMNS
    }
    actual = estimates.approx_age_quantiles(spark, collection).collect()
    expected = [
        (*key, len(ages), ages[0], ages[-1])
        for key, ages in ages_by_group.items()
        if ages
    ]
    assert_same_rows([(*row[:4], row.max_age) for row in actual], expected)
    for row in actual:
        for percentile in (1, 25, 50, 75, 99):
            ages, estimate = ages_by_group[row[:2]], row[f"p{percentile:02d}"]
            ranks = range(
                bisect_left(ages, estimate) + 1, bisect_right(ages, estimate) + 1
            )
            assert (
                min(abs(rank - percentile / 100 * len(ages)) for rank in ranks)
                <= 0.005 * len(ages) + 1
            )


def test_phenotype_coding_is_accurate_on_held_out_rows(spark, folder_of):
    predictions = estimates.learn_phenotype_coding(spark, folder_of("sf0.01")).collect()
    assert sum(row.n_agreeing for row in predictions) >= 0.95 * sum(
        row.n_rows for row in predictions
    )
    assert all(0 < row.confidence <= 1 for row in predictions)


def test_phenotype_coding_ignores_case_and_submitted_labels_and_handles_unseen_text(
    spark, make_tables
):
    master_rows = [sample()] * 3 + [
        sample(diagnosis="healthy partner", phenotype="Control")
    ]
    master_rows += [sample(diagnosis="healthy", phenotype="contrl")] * 9 + [
        sample(diagnosis=None)
    ]
    expected = {
        "HEALTHY": "Control",
        "dx: healthy [4]": "Control",
        "probable pd": "PD",
        "never seen": "PD",
        "": "PD",
    }
    submitted_rows = rows_of(
        1,
        *(
            sample(diagnosis=diagnosis, phenotype="AD")
            for diagnosis in [*expected, None]
        ),
    )

    def predict_phenotypes(training_rows):
        folder = make_tables(
            master_samples=training_rows, submitted_samples=submitted_rows
        ).folder
        return {
            row.diagnosis: row[2]
            for row in estimates.learn_phenotype_coding(spark, folder).collect()
        }

    assert predict_phenotypes(master_rows) == expected
    assert predict_phenotypes([]) == dict.fromkeys(expected)


def test_onset_predictions_beat_mean_baseline_on_held_out_rows(spark, folder_of):
    rows = (
        estimates.learn_onset_ages(spark, folder_of("sf0.01"))
        .where("reported_onset IS NOT NULL")
        .collect()
    )
    mean_onset = mean(row.reported_onset for row in rows)
    mae = mean(abs(row.expected_onset - row.reported_onset) for row in rows)
    assert mae <= 0.3 * mean(abs(mean_onset - row.reported_onset) for row in rows)


def test_onset_predictions_stay_in_range_and_require_training_rows(spark, make_tables):
    master_rows = [
        sample(age_of_onset=onset, age_at_diagnosis="60")
        for onset in ("57", "57", "5", "250", ">89", None)
    ]
    diagnosis_ages = ["70", "1", "121", "70y", None]
    submitted_rows = rows_of(
        1, *(sample(age_at_diagnosis=age, age_of_onset="-9") for age in diagnosis_ages)
    )
    with_training_dir = make_tables(
        master_samples=master_rows, submitted_samples=submitted_rows
    ).folder
    assert_same_rows(
        estimates.learn_onset_ages(spark, with_training_dir),
        [(1, 2, None, 67.0), (1, 3, None, 0.0)],
    )
    without_training_dir = make_tables(submitted_samples=submitted_rows).folder
    assert_same_rows(
        estimates.learn_onset_ages(spark, without_training_dir),
        [(1, 2, None, None), (1, 3, None, None)],
    )


def generate_baseline_participants(n_participants, seed, **overrides):
    rng = random.Random(seed)
    for participant in range(n_participants):
        (sex, sex_code), onset = rng.choice(
            [("Male", "1"), ("Female", "2")]
        ), rng.randint(40, 79)
        numeric_fields = {
            "age": onset + 5,
            "age_of_onset": onset,
            "dna_conc": rng.randint(40, 250),
        }
        numeric_fields["age_at_diagnosis"] = onset + rng.randint(0, 3)
        fields = {"biological_sex_for_qc": sex, "sex": sex_code} | {
            name: str(value) for name, value in numeric_fields.items()
        }
        yield sample(participant, **fields | overrides)


def test_links_duplicate_enrolments_but_not_near_matches(spark, make_tables):
    baseline_rows = [
        *generate_baseline_participants(1000, 1, study="ASH"),
        *generate_baseline_participants(1000, 2, study="ELM"),
    ]
    rare_values = {
        "region_for_qc": "DEU",
        "age_of_onset": "23.4",
        "age_at_diagnosis": "31",
        "age_at_death": "58",
    }
    duplicates = [
        sample(5001, study="ASH", alternative_id1="BB-20417733"),
        sample(5001, study="ELM", alternative_id2=" bb-20417733", region_for_qc="USA"),
        sample(5002, study="ASH", **rare_values),
        sample(5002, study="FIR", **rare_values | {"age_at_diagnosis": "31.0"}),
    ]
    near_matches = [
        *(
            sample(6001, study=study, alternative_id1="n/a", alternative_id2="unknown")
            for study in ("ASH", "ELM")
        ),
        *(
            sample(6002, study=study, alternative_id1="BB-99110042")
            for study in ("OAK-A", "OAK-B")
        ),
        *(
            sample(6003, alternative_id1="BB-55500321") | {"study": spelling}
            for spelling in ("ASH", "ash ")
        ),
        sample(6004, study="ASH", alternative_id1="BB-31313131"),
        sample(
            6004,
            study="ELM",
            alternative_id1="BB-31313131",
            biological_sex_for_qc="Female",
        ),
        {},
    ]
    tables = make_tables(
        master_samples=baseline_rows + duplicates + duplicates[:1] + near_matches,
        submitted_samples=rows_of(
            1, sample(5001, study="FIR", alternative_id1="BB-20417733")
        ),
        studies=[
            {"study": study, "study_family": "OAK"} for study in ("OAK-A", "OAK-B")
        ],
    )
    links_df = estimates.link_participants_across_studies(spark, tables.folder)
    expected = [("ASH_005001", f"{study}_005001", 3) for study in ("ASH", "ELM", "FIR")]
    expected += [("ASH_005002", f"{study}_005002", 2) for study in ("ASH", "FIR")]
    assert_same_rows(
        links_df.select("person_id", "participant_id", "n_study_families"), expected
    )


def test_studies_with_the_same_sequential_ids_are_not_linked(spark, make_tables):
    participants = [
        row | {"alternative_id1": f"{i:06d}"}
        for seed, study in enumerate(["ASH", "ELM"])
        for i, row in enumerate(
            generate_baseline_participants(200, seed, study=study), start=1
        )
    ]
    assert estimates.link_participants_across_studies(
        spark, make_tables(master_samples=participants).folder
    ).isEmpty()


def test_identifies_single_swapped_plate_in_large_batch(spark, make_tables):
    batch = [
        row | {"plate_name": f"plate {i // 96}"}
        for i, row in enumerate(generate_baseline_participants(960, 1))
    ]
    batch[96:192] = [row | {"phenotype": "Control"} for row in batch[96:192]]
    tables = make_tables(
        master_samples=list(generate_baseline_participants(300, 0)),
        submissions=[submission(1)],
        submitted_samples=rows_of(1, *batch),
    )
    actual = estimates.unusual_batches(spark, tables.folder).first()
    assert (actual.is_unusual, actual.unusual_features, actual.unusual_plates) == (
        True,
        ["phenotype"],
        ["plate 1"],
    )


def test_flags_batches_with_injected_errors_but_not_random_variation(
    spark, make_tables
):
    swapped_sex_rows = [
        row | {"sex": "2" if row["sex"] == "1" else "1"}
        for row in generate_baseline_participants(30, 101)
    ]
    donor = next(generate_baseline_participants(1, 107))
    repeat_donor_rows = [
        donor | {"dna_conc": row["dna_conc"]}
        for row in generate_baseline_participants(60, 108)
    ]
    batches = {
        101: swapped_sex_rows,
        102: generate_baseline_participants(30, 102, dna_conc="0.12"),
        103: generate_baseline_participants(30, 103, phenotype="Control", age="1e99"),
        104: generate_baseline_participants(
            2, 104, dna_conc="-1", age="old", phenotype="Control"
        ),
        105: [],
        106: [*generate_baseline_participants(10, 106), *repeat_donor_rows],
        **{
            submission_id: generate_baseline_participants(30, submission_id)
            for submission_id in range(1, 41)
        },
    }
    tables = make_tables(
        master_samples=list(generate_baseline_participants(300, 0)),
        submissions=[submission(submission_id) for submission_id in batches],
        submitted_samples=[
            row
            for submission_id, rows in batches.items()
            for row in rows_of(submission_id, *rows)
        ],
    )
    actual = estimates.unusual_batches(spark, tables.folder).collect()
    assert len(actual) == len(batches)
    anomalies = {
        row.submission_id: row.unusual_features for row in actual if row.is_unusual
    }
    assert anomalies == {
        101: ["sex_coding"],
        102: ["dna_conc"],
        103: ["age", "phenotype"],
    }


def test_feature_shifts_match_full_contingency_table(spark, make_tables):
    counts = {"PD": (2, 30), "Control": (7, 10), "AD": (0, 5), "LBD": (3, 0)}
    batch, history = (
        [
            sample(participant, phenotype=name)
            for name in counts
            for participant in range(counts[name][i])
        ]
        for i in (0, 1)
    )
    tables = make_tables(
        master_samples=history,
        submissions=[submission(1)],
        submitted_samples=rows_of(1, *batch),
    )
    actual = (
        estimates.batch_feature_shifts(spark, tables.folder)
        .where("feature = 'phenotype'")
        .first()
    )

    cells = [
        (n, sum(pair) * size / 57)
        for pair in counts.values()
        for n, size in zip(pair, (12, 45))
    ]
    chi_squared = sum(
        (observed - expected) ** 2 / expected for observed, expected in cells
    )
    assert actual.z_score == pytest.approx(
        ((chi_squared / 3) ** (1 / 3) - 1 + 2 / 27) / (2 / 27) ** 0.5, abs=1e-3
    )
    assert actual.shift == pytest.approx(
        sum(
            abs(n_batch / 12 - n_history / 45) for n_batch, n_history in counts.values()
        )
        / 2,
        abs=1e-6,
    )
    assert (actual.n_batch, actual.n_history, actual.excess_value) == (
        12,
        45,
        "Control",
    )


def test_unique_ids_and_keys_are_pruned_early(make_tables, tmp_path):
    rng = random.Random(7)
    participants = [
        sample(participant, alternative_id1=f"BB-{rng.randrange(10**20):020d}")
        for participant in range(2000)
    ]
    duplicate = sample(
        1, study="ELM", alternative_id1=participants[1]["alternative_id1"]
    )
    folder = make_tables(master_samples=[*participants, duplicate]).folder
    metrics = measure_shuffle(
        estimates.link_participants_across_studies, folder, tmp_path
    )
    assert sorted(row[:2] for row in metrics.rows) == [
        ["ASH_000001", "ASH_000001"],
        ["ASH_000001", "ELM_000001"],
    ]
    assert metrics.shuffled_records < 65 * len(participants)

"""Generate a small synthetic dataset in which every kind of data quality issue, and every combination, is common.

The malformed workbooks, CSV files and JSON documents are corrupted on purpose.
"""

import csv
import json
import random
from collections import Counter, defaultdict

from samplegate.template import (
    AGE_COLUMNS,
    ENTRY_COLUMNS,
    MANIFEST_COLUMNS,
    REQUIRED_COLUMNS,
)
from tests.builders import (
    SELF_CHECK_TAG,
    VOCABULARIES,
    make_add_request,
    csv_text,
    entry_of,
    make_sheet_rows,
    make_timestamp,
    make_remove_request,
    rows_of,
    sample,
    submission,
    make_upload,
    workbook,
)

EDGE_CASE_TEXTS = [
    'a "b", c',
    "two\nlines",
    "back\\slash\\",
    " pad ",
    "",
    "NA",
    "n/a",
    "#2",
    "é👍",
    '"',
    "${x}",
    "{a},",
]
EDGE_CASE_AGES = [
    "61",
    "61.0",
    "6.1e1",
    "-0",
    "0",
    ".5",
    "250",
    ">89",
    "61d",
    " 61",
    "",
    "NaN",
    "1e100",
    "61\n",
    None,
]
EDGE_CASE_LOCAL_IDS = [
    "T1-1",
    "t1-1",
    "T1-11",
    "T1-",
    "T2-1",
    "T1-é",
    "T1-👍",
    "",
    "NA",
    " T1",
    "T1\n",
    "a#b",
    '{"T"},',
    None,
]
BAD_VALUES_BY_COLUMN = {
    **dict.fromkeys(AGE_COLUMNS, EDGE_CASE_AGES),
    "study": ["STRAY", "", None],
    "participant_id": ["STRAY_000001", "nobody", "0001", "", None],
    "clinical_id": ["0001", "0002", "1", "", None],
    "sample_id": EDGE_CASE_LOCAL_IDS,
    "global_sample_id": ["STRAY_000001_s1", "", None],
    "study_type": ["Prodromal", "Monogenic", "Brain bank", None],
    "phenotype": ["Control", "LBD", "Prodromal", "XD", "pd ", "PÉ", None],
    "diagnosis": ["other PD", None],
    "region_for_qc": ["usa", "", "JPÑ", "Japan"],
    "manifest_id": ["M2", "m2b", "m02", "m0", "m100", "1m0", "m1234567890", None],
    "replicate_no": ["s1", "S1", "s01", "s100", None],
}
VALID_OVERRIDES = [
    {"biological_sex_for_qc": "Female", "sex": "2"},
    {"race_for_qc": "White", "race": "code 1"},
    {"region_for_qc": "USA", "family_history_for_qc": "Yes", "phenotype_for_qc": "PD"},
    {
        "study_type": "Prodromal",
        "study_arm": "at risk",
        "phenotype": "Control",
        "diagnosis": "healthy",
    },
    {"age_of_onset": "61", "age_at_diagnosis": "63.5"},
    {"age_of_onset": "6.1e1"},
]
LATE_RULE_VIOLATIONS = [
    {"phenotype": "LBD", "diagnosis": "Lewy bodies"},
    {"phenotype": "Prodromal", "diagnosis": "hyposmia"},
    {"study_type": "Monogenic", "study_arm": "kindreds", "family_history_for_qc": None},
    {"study_type": "Monogenic"},
    {"phenotype": "AD"},
    {"replicate_no": "s1", "race_for_qc": "White"},
]
EDGE_CASE_STUDIES = ["", "..", "A/B", "a b ", "É$1\\", "_X", "%2E", "q?#*["]
EDGE_CASE_DOCUMENTS = [
    "",
    "{}",
    "[]",
    "null",
    '{"F0": {}} x',
    '{"F0": null}',
    '{"F0": {"a": null}}',
    '{"F0": {"a": [7, "b"]}}',
    '{"F0": {"a": ["b", "c", []]}}',
    "{'F0': {}}",
    ' {"F1": {"a": ["x"], "a": ["y", "\\u00e9\\n"], "b": []}, "F2": {"c": [null]}, "F2": {}}\n',
]


def generate_messy_tables(seed, n_families=400):
    return _MessyDataGenerator(seed).tables(n_families)


class _MessyDataGenerator:
    def __init__(self, seed):
        self.random = random.Random(seed)
        self.rows = defaultdict(list)

    def tables(self, n_families):
        for family_no in range(n_families):
            self.add_family(f"F{family_no}")
        for study in EDGE_CASE_STUDIES:
            self.add_flawless_first_batch(study)
        for text in EDGE_CASE_DOCUMENTS:
            self.add_archive(text)
        self.rows["exclusion_lines"] += [
            {"line_text": text} for text in ("", " \t", "unknown")
        ]
        rows_without_ids = [
            {"clinical_id": "1"},
            {"clinical_id": "2"},
            {},
            {"global_sample_id": "", "clinical_id": "NA"},
        ]
        self.rows["id_corrections"] += rows_without_ids
        self.rows["master_samples"].append({})
        for rows in self.rows.values():
            self.random.shuffle(rows)
        self.add_lookups(n_families)
        return dict(self.rows, vocabularies=VOCABULARIES * 2)

    def chance(self, probability):
        return self.random.random() < probability

    def one_of(self, *choices):
        return self.random.choice(choices)

    def rarely(self, default, *alternatives, probability=0.1):
        return self.one_of(*alternatives) if self.chance(probability) else default

    def some_moment(self):
        return make_timestamp(self.random.randrange(0, 300, 30))

    def add_family(self, family):
        linked_studies = [f"{family}-A", f"{family}-B"]
        studies = self.one_of(
            [family], [family], linked_studies, [*linked_studies, family]
        )
        listed_studies = [
            study for study in studies if study != family or self.chance(0.8)
        ]
        self.rows["studies"] += [
            {"study": study, "study_family": family} for study in listed_studies
        ]
        replicate_counts = Counter(
            {participant: self.one_of(0, 0, 8) for participant in range(1, 7)}
        )

        def generate_batch(study, manifest_id, error_rate):
            participants = [
                participant
                for participant in replicate_counts
                if studies[participant % len(studies)] == study
            ]
            rows = []
            for participant in self.random.choices(
                participants, k=self.random.randint(1, 5)
            ):
                replicate_counts[participant] += 1
                rows.append(
                    self.varied(
                        sample(
                            participant,
                            replicate_counts[participant],
                            study,
                            manifest_id,
                        ),
                        error_rate,
                    )
                )
            return rows

        if self.chance(0.9):
            self.add_file(f"{family}/", None)
        samples = []
        n_batches = self.one_of(0, 1, 2, 3)
        error_rate = self.one_of(0, 0, 0.05, 0.4)
        for batch_no in range(1, n_batches + 1):
            study, manifest_id = self.one_of(*studies), f"m{batch_no}"
            rows = generate_batch(study, manifest_id, error_rate)
            samples += rows
            if in_master := self.chance(0.7):
                self.rows["master_samples"] += rows + rows[:1] * self.chance(error_rate)
            if not in_master or self.chance(0.4):
                self.add_published(
                    f"{family}/{study}_{SELF_CHECK_TAG}_{manifest_id}", rows
                )
        study = self.one_of(*studies)
        for _ in range(self.one_of(1, 2, 3)):
            study, manifest_id = (
                self.rarely(study, *studies, probability=0.4),
                f"m{self.rarely(n_batches + 1, 1, 7)}",
            )
            rows = generate_batch(study, manifest_id, self.one_of(0, 0, 0.4))
            samples += rows
            self.add_submission(study, manifest_id, rows)
            if self.chance(0.3):
                self.add_submission(
                    study,
                    manifest_id,
                    [
                        self.varied(row, 0.2)
                        for row in rows + rows[:1]
                        if self.chance(0.7)
                    ],
                )
        self.add_ids(family, studies, samples)

    def add_flawless_first_batch(self, study):
        submission_id = len(self.rows["submissions"]) + 1
        row = sample(study=study)
        self.rows["studies"].append({"study": study, "study_family": study})
        self.rows["submissions"].append(
            submission(submission_id, study, first_confirmed=True)
        )
        self.rows["submitted_samples"] += rows_of(submission_id, row)
        self.rows["uploads"].append(make_upload("first", [row], study))
        self.rows["id_registry"].append(entry_of(row))
        self.add_file(f"{study}/", None)

    def varied(self, row, error_rate):
        row = row | self.rarely({"sex": "1"}, *VALID_OVERRIDES, probability=0.4)
        row["remarks"] = self.rarely(None, *EDGE_CASE_TEXTS, probability=0.5)
        row["family_index"] = self.rarely(
            None, "0001", "0002", "0003", "0004", "0005", "9", probability=0.4
        )
        if self.chance(error_rate):
            column = self.one_of(*BAD_VALUES_BY_COLUMN)
            bad_field = {column: self.one_of(*BAD_VALUES_BY_COLUMN[column])}
            row |= self.one_of(
                bad_field,
                bad_field,
                bad_field,
                self.one_of(*LATE_RULE_VIOLATIONS),
                self.one_of(*LATE_RULE_VIOLATIONS),
            )
        return row | self.rarely(
            {}, {self.one_of(*REQUIRED_COLUMNS): None}, probability=error_rate / 10
        )

    def some_header(self):
        header = self.one_of(
            list(MANIFEST_COLUMNS), self.random.sample(MANIFEST_COLUMNS[:-1], 40)
        )
        extra_column = self.one_of("gdpr_flag", "Study", " age", "remarks", None)
        return self.rarely(
            header,
            header[1:],
            [*header, extra_column],
            [extra_column, *header],
            probability=0.12,
        )

    def add_file(self, path, text):
        self.rows["finalized_files"].append(
            {"file_path": path, "saved_at": self.some_moment(), "csv_text": text}
        )

    def add_published(self, stem, rows):
        header, *records = make_sheet_rows(rows, self.some_header())
        records = [
            self.rarely(record, record[:20], [*record, "surplus"], [])
            for record in records
        ]
        line_terminator = self.one_of("\n", "\r\n")
        quoting = self.one_of(csv.QUOTE_ALL, csv.QUOTE_MINIMAL)
        dialect = {"lineterminator": line_terminator, "quoting": quoting}
        text = self.one_of("", "\n", "\N{BYTE ORDER MARK}") + csv_text(
            [header, *records], **dialect
        )
        self.add_file(f"{stem}.csv", self.rarely(text, None, "", csv_text([header])))
        if self.chance(0.25):
            folder, name = stem.split("/")
            name_variants = [
                f"{name} (1).csv",
                f"{name}.csv.csv",
                f"{name}.CSV",
                f"old/{name}.csv",
                f"_[a]:%20*{name}.csv",
            ]
            self.add_file(f"{folder}/{self.one_of(*name_variants)}", text)

    def add_submission(self, study, manifest_id, rows):
        submission_id = len(self.rows["submissions"]) + 1
        other_tags = [
            *["selfQCV2_2024-01-31"] * 4,
            "selfQC_240131",
            "selfQCV3_123456789",
            "final",
        ]
        tag = self.rarely(SELF_CHECK_TAG, *other_tags, probability=0.3)
        folder = self.rarely(
            study, study.split("-")[0], f"{study}/..", ".hidden", probability=0.4
        )
        path = f"{folder}/{study} {submission_id}_{tag}.xlsx"
        header = self.some_header()
        flags = {
            name: self.one_of(True, True, False, None)
            for name in ("first_confirmed", "may_overwrite")
        }
        self.rows["submissions"].append(
            submission(
                submission_id,
                study,
                manifest_id,
                object_path=path,
                header_names=header,
                **flags,
            )
            | {"submitted_at": self.some_moment()}
        )
        self.rows["submitted_samples"] += rows_of(
            self.rarely(submission_id, -submission_id, probability=0.04), *rows
        )

        relabeled_first_row = [dict(row, manifest_id="m9") for row in rows[:1]]
        row_variants = [
            [],
            rows[1:],
            [*rows, {}],
            [*rows, {"study": "NA"}],
            relabeled_first_row + rows[1:],
        ]
        uploaded_rows = self.rarely(rows, *row_variants, probability=0.25)
        content = workbook(
            make_sheet_rows(uploaded_rows, header), shared=self.chance(0.5)
        )
        self.rows["uploads"].append(
            {
                "object_path": path,
                "uploaded_at": self.some_moment(),
                "study": self.rarely(study, None, probability=0.05),
                "mid": self.rarely(manifest_id, None, probability=0.05),
                "workbook": self.rarely(
                    content, b"", b"not a workbook", content[:-40], probability=0.06
                ),
            }
        )

    def add_ids(self, family, studies, samples):
        entries = {}
        for row in samples:
            global_id = row["global_sample_id"] and row["global_sample_id"].replace(
                f"{row['study']}_", f"{family}_"
            )
            entry = entry_of(row, study=family, global_sample_id=global_id)
            bad_ids = [
                {"clinical_id": None},
                {"global_sample_id": None},
                {"global_sample_id": "X", "clinical_id": "é"},
            ]
            entry |= self.rarely(
                {},
                *bad_ids,
                {"sample_id": self.one_of(*EDGE_CASE_LOCAL_IDS)},
                probability=0.08,
            )
            for study in [family, *(studies if self.chance(0.1) else [])]:
                entries[study, entry["sample_id"]] = dict(entry, study=study)
            self.add_to_lists(row)
        entries = [
            entry for entry in entries.values() if entry["sample_id"] is not None
        ]
        if self.chance(0.85):
            self.rows["id_registry"] += entries
        for _ in range(self.one_of(0, 1, 3)):
            document = {study: {} for study in (family, studies[0])}
            for entry in entries * self.chance(0.9):
                if entry["study"] in document and self.chance(0.8):
                    ids = [entry["global_sample_id"], entry["clinical_id"]]
                    document[entry["study"]][entry["sample_id"]] = self.rarely(
                        ids, ids[:1], [*ids, "note"]
                    )
            text = json.dumps(
                document, indent=self.one_of(None, 2), ensure_ascii=self.chance(0.5)
            )
            self.add_archive(self.rarely(text, text[:-1]))
        for _ in range(self.one_of(0, 3, 25)):
            self.add_request([family, *studies])

    def add_to_lists(self, row):
        if row["global_sample_id"] is not None:
            for _ in range(self.rarely(0, 1, 1, 2, probability=0.08)):
                padding = self.one_of(
                    "", " ", "\t", "\r", "\N{NO-BREAK SPACE}", "\N{IDEOGRAPHIC SPACE}"
                )
                self.rows["exclusion_lines"].append(
                    {"line_text": f"{padding}{row['global_sample_id']}{padding}"}
                )
            for _ in range(self.rarely(0, 1, 1, 1, 2, probability=0.04)):
                clinical_id = self.one_of(
                    row["clinical_id"], row["clinical_id"], "007", "", None
                )
                note = self.one_of(*EDGE_CASE_TEXTS)
                correction = {
                    "global_sample_id": row["global_sample_id"],
                    "clinical_id": clinical_id,
                    "note": note,
                }
                self.rows["id_corrections"].append(correction)

    def add_lookups(self, n_families):
        for lookup_id in range(400):
            family = f"F{self.random.randrange(n_families)}"
            label = f"before_{self.one_of('add', 'add', f'rm_{family}')}_{self.some_moment():%Y%m%d_%H%M}"
            version_no = self.one_of(None, 0, 1, 1, 2, self.random.randrange(100))
            study = self.rarely(family, f"{family}-A", "STRAY", None, probability=0.12)
            lookup = {
                "lookup_id": lookup_id,
                "snapshot_label": label,
                "version_no": version_no,
                "study": study,
            }
            self.rows["snapshot_lookups"].append(lookup)

    def add_archive(self, text):
        archive_id = 1000 - 3 * len(self.rows["registry_archives"])
        archive = {
            "archive_id": archive_id,
            "archived_at": self.some_moment(),
            "json_text": text,
        }
        self.rows["registry_archives"].append(archive)

    def add_request(self, studies):
        def generate_sample_id():
            return self.rarely(
                self.one_of("T1-1", "T2-1", "T3-1", "N1"),
                *EDGE_CASE_LOCAL_IDS,
                probability=0.06,
            )

        def generate_entry():
            study = self.one_of(*studies)
            global_id = f"{self.rarely(study, 'X', probability=0.02)}_00000{self.random.randint(1, 5)}_s1"
            entry = dict(
                zip(
                    ENTRY_COLUMNS,
                    (
                        study,
                        generate_sample_id(),
                        global_id,
                        self.rarely("0001", None, "0002", "1 "),
                    ),
                )
            )
            return self.rarely(
                entry,
                None,
                entry | {self.one_of(*ENTRY_COLUMNS): None},
                probability=0.04,
            )

        request_id = len(self.rows["id_requests"]) + 1
        time_offset = self.random.randrange(0, 300, 20)
        indices = range(self.one_of(0, 1, 1, 1, 1, 2, 2, 3))
        add_request = make_add_request(
            request_id, *(generate_entry() for _ in indices), at=time_offset
        )
        target_study = self.rarely(self.one_of(*studies), None, "STRAY")
        remove_request = make_remove_request(
            request_id,
            target_study,
            *(generate_sample_id() for _ in indices),
            at=time_offset,
        )
        edge_case_requests = [
            remove_request | {"entries": add_request["entries"]},
            remove_request | add_request,
            add_request | {"request_kind": "merge"},
            add_request | {"entries": None},
            remove_request | {"sample_ids": None},
        ]
        self.rows["id_requests"].append(
            self.rarely(self.one_of(add_request, remove_request), *edge_case_requests)
        )

"""Brute-force reference implementations of manifest validation, ingestion, combining, auditing and publishing."""

from collections import Counter
from functools import cache
from operator import itemgetter

from samplegate.template import (
    AGE_COLUMNS,
    CODED_COLUMNS,
    MANIFEST_COLUMNS,
    REQUIRED_COLUMNS,
    TEMPLATE_COLUMNS,
    TRAIT_COLUMNS,
)
from tests.bruteforce.data import group, select_values, states, values
from tests.bruteforce.files import (
    catalog,
    edited_rows,
    is_number,
    build_manifest_row,
    build_published_filename,
    read_workbook,
)
from tests.bruteforce.registry import (
    get_ordered_requests,
    initial_state,
    replay_requests,
)

cached_initial_state = cache(initial_state)

RULE_ORDER = [
    "required_nulls",
    "several_studies",
    "duplicate_sample_id",
    "identity",
    "vocabulary",
    "age",
    "arm_type",
    "diagnosis_phenotype",
    "lbd",
    "prodromal",
]


def find_cell_violations(data, row):
    """Return a (rule, column) pair for each row-level rule violation."""
    study_type = row["study_type"]
    phenotype = row["phenotype"]
    non_null_columns = {name for name in row if row[name] is not None}
    cross_column_checks = {
        "monogenic_history": study_type == "Monogenic"
        and phenotype != "Control"
        and row["family_history_for_qc"] is None,
        "lbd": phenotype == "LBD" and study_type != "Brain Bank",
        "prodromal": phenotype == "Prodromal" and study_type != "Prodromal",
        "control_in_prodromal": phenotype == "Control" and study_type == "Prodromal",
    }
    return [
        *(
            ("required_nulls", name)
            for name in REQUIRED_COLUMNS
            if name not in non_null_columns
        ),
        *(
            ("vocabulary", name)
            for name in CODED_COLUMNS
            if name in non_null_columns and (name, row[name]) not in data.allowed
        ),
        *(
            ("age", name)
            for name in AGE_COLUMNS
            if name in non_null_columns and not is_number(row[name])
        ),
        *(
            (rule, "phenotype")
            for rule, is_violated in cross_column_checks.items()
            if is_violated
        ),
    ]


def find_row_violations(data, row):
    return list(
        dict.fromkeys(
            rule
            for rule, _ in find_cell_violations(data, row)
            if rule != "control_in_prodromal"
        )
    )


def find_group_violations(rows):
    for rule, key_column, dependent_column in [
        ("duplicate_sample_id", "sample_id", None),
        ("identity", "participant_id", "clinical_id"),
        ("identity", "clinical_id", "participant_id"),
        ("arm_type", "study_arm", "study_type"),
        ("diagnosis_phenotype", "diagnosis", "phenotype"),
    ]:
        for key, group_rows in group(rows, itemgetter("study", key_column)).items():
            if (
                None not in key
                and len(
                    values(group_rows, dependent_column)
                    if dependent_column
                    else group_rows
                )
                > 1
            ):
                yield rule, key_column, dependent_column, group_rows


def find_violations_by_row(data, rows):
    violations = {id(row): set(find_row_violations(data, row)) for row in rows}
    for rule, _, _, group_rows in find_group_violations(rows):
        for row in group_rows:
            violations[id(row)].add(rule)
    return [violations[id(row)] for row in rows]


def findings(data, header, rows):
    def count_conflicting_values(group_rows, column, *finding):
        return (
            (*finding, n_rows, value)
            for value, n_rows in Counter(row.get(column) for row in group_rows).items()
        )

    for name in set(TEMPLATE_COLUMNS) ^ set(header) - {"modality", None}:
        yield (
            "unexpected_columns" if name in header else "missing_columns"
        ), None, name, None, None, None
    cell_counts = Counter(
        (rule, row["study"], name, row[name])
        for row in rows
        for rule, name in find_cell_violations(data, row)
    )
    yield from ((*cell, n_rows, None) for cell, n_rows in cell_counts.items())
    for rule, key_column, dependent_column, group_rows in find_group_violations(rows):
        yield from count_conflicting_values(
            group_rows,
            dependent_column,
            rule,
            group_rows[0]["study"],
            key_column,
            group_rows[0][key_column],
        )
    if len(values(rows, "study")) > 1:
        yield from count_conflicting_values(
            rows, "study", "several_studies", None, "study", None
        )
    for arm, group_rows in group(rows, "study_arm").items():
        if arm is not None and len(values(group_rows, "diagnosis")) > 1:
            yield from count_conflicting_values(
                group_rows, "diagnosis", "arm_diagnoses", None, "study_arm", arm
            )


def validate(data, header, rows):
    if set(TEMPLATE_COLUMNS) - set(header):
        return "missing_columns"
    if set(header) - {*MANIFEST_COLUMNS, None}:
        return "unexpected_columns"
    violated_rules = set().union(*find_violations_by_row(data, rows))
    if len(values(rows, "study")) > 1:
        violated_rules.add("several_studies")
    return next((rule for rule in RULE_ORDER if rule in violated_rules), "ok")


def ingest(data, upload):
    """Return the verdict, and the header and rows with ``manifest_id`` and ``filename`` added."""
    path = upload["object_path"]
    workbook = read_workbook(upload["workbook"])
    if not workbook:
        return "unreadable", None, None
    header = workbook[0] + [
        name for name in ("manifest_id", "filename") if name not in workbook[0]
    ]
    workbook_mids = values(workbook[1].values(), "manifest_id")
    rows = [
        dict(row, manifest_id=upload["mid"], filename=build_published_filename(upload))
        for row in workbook[1].values()
    ]
    if not build_published_filename(upload):
        verdict = "no_tag"
    elif "_selfQCV2_" not in path and "_selfQCV3_" not in path:
        verdict = "bad_version"
    elif "_selfQCV2_" in path and workbook_mids != {upload["mid"]}:
        verdict = "several_mids" if len(workbook_mids) > 1 else "mid_mismatch"
    else:
        verdict = validate(data, header, rows)
    return verdict, header, rows


@cache
def history(data, family):
    files = [file for file in catalog(data) if file["family"] == family]
    if not has_folder(data, family):
        return "no_folder", []
    if any(file["is_duplicate"] for file in files):
        return "duplicate_mid", []
    rows = [dict(row, origin="master") for row in data.master_of[family]]
    rows += [
        dict(row, origin="file")
        for file in files
        if file["is_pending"]
        for row in file["rows"]
    ]
    return "ok" if rows else "empty", rows


def has_folder(data, family):
    return any(
        file["file_path"].startswith(f"{family}/") for file in data.finalized_files
    )


def combine(data, submission, rows):
    """Append the rows to the family's history. Return the verdict, the expected manifest ID and the combined rows."""
    family = data.family(submission["study"])
    status, history_rows = history(data, family)
    if status == "empty":
        return (
            ("first", None, rows)
            if submission["first_confirmed"]
            else ("no_history", None, None)
        )
    if status != "ok":
        return status, None, None
    if len(values(rows, "study")) != 1 or any(
        data.family(row["study"]) != family for row in history_rows + rows
    ):
        return "different_studies", None, None
    if len(values(rows, "manifest_id")) > 1:
        return "several_mids", None, None
    mid_numbers = [
        (mid or "").replace("m", "") for mid in values(history_rows, "manifest_id")
    ]
    if not all(
        number.isascii() and number.isdigit() and len(number) <= 9
        for number in mid_numbers
    ):
        return "bad_history", None, None
    expected_mid = f"m{max(map(int, mid_numbers)) + 1}"
    return (
        ("ok", expected_mid, history_rows + rows)
        if rows[0]["manifest_id"] == expected_mid
        else ("out_of_sequence", expected_mid, None)
    )


def reconcile(data, study, rows, state=None):
    """Match rows against the registry ``state`` (default: the initial state). Return the verdict and unmatched rows."""
    family, state = data.family(study), (
        cached_initial_state(data) if state is None else state
    )
    if family not in state:
        return "unknown_study", None
    id_columns = ["sample_id", "global_sample_id", "clinical_id"]
    registered_ids = {(sample_id, *ids[:2]) for sample_id, ids in state[family].items()}
    if family != study:
        registered_ids = {
            (
                sample_id,
                global_id and global_id.replace(f"{family}_", f"{study}_"),
                clinical_id,
            )
            for sample_id, global_id, clinical_id in registered_ids
        }
        rows = [row for row in rows if row["study"] == study]
    unmatched = [
        row for row in rows if select_values(row, id_columns) not in registered_ids
    ]
    return "unmatched_ids" if unmatched else "ok", unmatched


def audit(data, study, submitted_rows, combined_rows):
    """Return the verdict, the excluded sample count, the trait conflict count and the unmatched rows."""
    excluded_rows = [
        row for row in combined_rows if row["global_sample_id"] in data.excluded
    ]
    n_excluded = len(values(excluded_rows, "global_sample_id"))
    exempt_participants = values(excluded_rows, "participant_id") - {None}
    remaining_rows = [
        dict(row)
        for row in combined_rows
        if row["global_sample_id"] not in data.excluded
    ]
    for row in remaining_rows:
        corrections = data.corrections_of[row["global_sample_id"]]
        if len(corrections) > 1:
            return "repeated_correction", n_excluded, None, None
        if corrections and corrections[0]["clinical_id"] is not None:
            row["clinical_id"] = corrections[0]["clinical_id"]
    verdict = validate(
        data,
        MANIFEST_COLUMNS,
        [dict(row, study=data.family(row["study"])) for row in remaining_rows],
    )
    if verdict != "ok":
        return verdict, n_excluded, None, None
    n_conflicts = 0
    submitted_participants = values(submitted_rows, "participant_id")
    for participant, samples in group(remaining_rows, "participant_id").items():
        n_conflicting_traits = sum(
            len(values(samples, trait)) > 1 for trait in TRAIT_COLUMNS
        )
        if n_conflicting_traits and len(values(samples, "replicate_no")) < len(samples):
            return "repeated_replicate", n_excluded, None, None
        n_conflicts += n_conflicting_traits * (participant in submitted_participants)
    verdict, unmatched = reconcile(
        data,
        study,
        [
            row
            for row in remaining_rows
            if row["participant_id"] not in exempt_participants
        ],
    )
    return verdict, n_excluded, n_conflicts, unmatched


def publish(data, submission, rows, existing_paths, state=None):
    """Return the verdict, the target path and the number of rows written. Adds new paths to ``existing_paths``."""
    filename = build_published_filename(submission)
    family = data.family(submission["study"])
    if not filename:
        return "no_tag", None, 0
    path = f"{family}/{filename}"
    id_verdict, _ = reconcile(data, submission["study"], rows, state)
    for verdict in validate(data, submission["header_names"], rows), id_verdict:
        if verdict != "ok":
            return verdict, path, 0
    if values(rows, "filename") != {filename}:
        return "wrong_filename", path, 0
    if not has_folder(data, family):
        return "no_folder", path, 0
    if path in existing_paths:
        return (
            ("overwritten", path, len(rows))
            if submission["may_overwrite"]
            else ("exists", path, 0)
        )
    existing_paths.add(path)
    return "published", path, len(rows)


def sort_assigned_uploads(data):
    assigned_uploads = [
        upload
        for upload in data.uploads
        if None not in (upload["study"], upload["mid"])
    ]
    return sorted(
        assigned_uploads,
        key=lambda upload: (upload["uploaded_at"], upload["object_path"]),
    )


def size(rows):
    return None if rows is None else len(rows)


def run_base_check(data, header, rows):
    arm_groups = [
        arm_rows
        for arm, arm_rows in group(rows, "study_arm").items()
        if arm is not None
    ]
    return (
        validate(data, header, rows),
        len(rows),
        any(
            row["phenotype"] == "Control" and row["study_type"] == "Prodromal"
            for row in rows
        ),
        any(len(values(arm_rows, "diagnosis")) > 1 for arm_rows in arm_groups),
    )


@states
def validate_manifests(data):
    for submission in data.submissions:
        rows = data.rows_of[submission["submission_id"]]
        yield submission["submission_id"], *run_base_check(
            data, submission["header_names"], rows
        )


@states
def validate_published_files(data):
    return [
        (file["file_path"], *run_base_check(data, file["header"], file["rows"]))
        for file in catalog(data)
    ]


@states
def submission_findings(data):
    for submission in data.submissions:
        for finding in findings(
            data, submission["header_names"], data.rows_of[submission["submission_id"]]
        ):
            is_warning = finding[0] in ("control_in_prodromal", "arm_diagnoses")
            yield submission["submission_id"], *finding, (
                "warning" if is_warning else "error"
            )


@states
def validate_master_sheet(data):
    row_violations = zip(
        data.master_samples, find_violations_by_row(data, data.master_samples)
    )
    counts = Counter(
        (row["study"], rule)
        for row, rules in row_violations
        for rule in rules
        if rule in RULE_ORDER
    )
    return [(*key, n_rows) for key, n_rows in counts.items()]


@states
def stream_row_checks(data):
    for row in data.submitted_samples:
        violations = find_row_violations(data, row)
        yield row["submission_id"], row["row_no"], (
            "quarantined" if violations else "accepted"
        ), violations


@states
def ingest_uploads(data):
    for upload in sort_assigned_uploads(data):
        verdict, _, rows = ingest(data, upload)
        yield upload["object_path"], verdict, build_published_filename(upload), size(
            rows
        )


@states
def stream_upload_intake(data):
    upload_results = zip(sort_assigned_uploads(data), ingest_uploads(data))
    for batch_key, uploads in group(
        upload_results, lambda pair: (pair[0]["study"], pair[0]["mid"])
    ).items():
        valid_uploads = [
            (path, filename, n_rows)
            for _, (path, verdict, filename, n_rows) in uploads
            if verdict == "ok"
        ]
        yield *batch_key, *(
            valid_uploads[-1] if valid_uploads else (None, None, None)
        ), len(uploads), len(uploads) - len(valid_uploads)


@states
def load_history(data):
    for family in {
        data.family(row["study"]) for row in data.studies + data.submissions
    }:
        status, rows = history(data, family)
        counts = Counter((row["origin"], row["manifest_id"]) for row in rows) or {
            (None, None): 0
        }
        yield from (
            (family, status, *batch_key, n_samples)
            for batch_key, n_samples in counts.items()
        )


@states
def combine_with_history(data):
    for submission in data.submissions:
        verdict, expected_mid, combined_rows = combine(
            data, submission, data.rows_of[submission["submission_id"]]
        )
        yield submission["submission_id"], verdict, expected_mid, size(combined_rows)


@states
def audit_consistency(data):
    for submission in data.submissions:
        rows = data.rows_of[submission["submission_id"]]
        if (combined_rows := combine(data, submission, rows)[2]) is not None:
            *outcome, unmatched = audit(data, submission["study"], rows, combined_rows)
            yield submission["submission_id"], *outcome, size(unmatched)


@states
def publish_manifests(data):
    existing_paths = values(data.finalized_files, "file_path")
    for submission in sorted(
        data.submissions, key=lambda item: (item["submitted_at"], item["submission_id"])
    ):
        yield submission["submission_id"], *publish(
            data, submission, data.rows_of[submission["submission_id"]], existing_paths
        )


@states
def resume_publishing(data):
    existing_files = {file["file_path"]: (None, file["rows"]) for file in catalog(data)}
    written_files = {
        path: (
            submission_id,
            [build_manifest_row(row.items()) for row in data.rows_of[submission_id]],
        )
        for submission_id, _, path, n_written in publish_manifests(data)
        if n_written and path.count("/") == 1
    }
    for path, (submission_id, rows) in (existing_files | written_files).items():
        yield path, submission_id, len(rows), len(values(rows, "sample_id") - {None})


@states
def intake_to_publish(data):
    existing_paths = values(data.finalized_files, "file_path")
    attempted_families = set()

    def process_upload(upload):
        verdict, header, rows = ingest(data, upload)
        if verdict != "ok":
            return "ingest", verdict, None, None, 0
        submission = dict(
            upload, header_names=header, first_confirmed=True, may_overwrite=False
        )
        verdict, _, combined_rows = combine(data, submission, rows)
        if combined_rows is None:
            return "combine", verdict, None, None, 0
        verdict, _, n_conflicts, _ = audit(data, upload["study"], rows, combined_rows)
        if verdict != "ok":
            return "audit", verdict, None, None, 0
        if data.family(upload["study"]) in attempted_families:
            return "publish", "batch_taken", n_conflicts, None, 0
        attempted_families.add(data.family(upload["study"]))
        verdict, path, n_written = publish(data, submission, rows, existing_paths)
        return "publish", verdict, n_conflicts, path if n_written else None, n_written

    return [
        (upload["object_path"], *process_upload(upload))
        for upload in sort_assigned_uploads(data)
    ]


@states
def register_to_publish(data):
    existing_paths = values(data.finalized_files, "file_path")
    state = initial_state(data)
    pending_requests = get_ordered_requests(data)[::-1]
    replay = replay_requests(data, state)
    for submission in sorted(
        data.submissions, key=lambda item: (item["submitted_at"], item["submission_id"])
    ):
        while (
            pending_requests
            and pending_requests[-1]["requested_at"] <= submission["submitted_at"]
        ):
            pending_requests.pop()
            next(replay)
        rows = data.rows_of[submission["submission_id"]]
        verdict, *write_result = publish(data, submission, rows, existing_paths, state)
        yield submission["submission_id"], verdict, size(
            reconcile(data, submission["study"], rows, state)[1]
        ), *write_result


@states
def review_working_copies(data):
    is_modified = {row[0]: row[-1] for row in edited_rows(data)}
    audit_results = {row[0]: (row[1], row[3]) for row in audit_consistency(data)}
    master_violations = group(
        validate_master_sheet(data), lambda violation: data.family(violation[0])
    )
    for submission in data.submissions:
        submission_id, study = select_values(submission, ["submission_id", "study"])
        rows, (audit_verdict, n_conflicts) = data.rows_of[
            submission_id
        ], audit_results.get(submission_id, (None, None))
        base_verdict = validate(data, submission["header_names"], rows)
        id_verdict = reconcile(data, study, rows)[0]
        verdicts = (
            base_verdict,
            id_verdict,
            combine(data, submission, rows)[0],
            audit_verdict,
        )
        rules = sorted(values(master_violations[data.family(study)], 1))
        yield submission_id, is_modified.get(
            submission_id
        ), *verdicts, n_conflicts, rules, base_verdict == id_verdict == audit_verdict == "ok"

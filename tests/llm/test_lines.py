import hashlib
import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from samplegate.llm import queries
from samplegate.llm.lines import remove_repeated_lines, is_within_edit_distance
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    documents,
    make_edge_case_documents,
    make_random_text,
    write_tables,
)


def edit_distance(left, right):
    previous_row = range(len(right) + 1)
    for i, left_char in enumerate(left, 1):
        current_row = [i]
        for j, right_char in enumerate(right):
            current_row.append(
                min(
                    current_row[-1] + 1,
                    previous_row[j + 1] + 1,
                    previous_row[j] + (left_char != right_char),
                )
            )
        previous_row = current_row
    return previous_row[-1]


def brute_force_line_dedup(rows, max_edits):
    seen_lines = set()
    for doc_id, text in sorted(rows):
        lines, removed = text.split("\n") if text else [], []
        for line_no, line in enumerate(lines):
            if line.strip():
                if any(
                    edit_distance(line, seen_line) <= max_edits
                    for seen_line in seen_lines
                ):
                    removed.append(line_no)
                seen_lines.add(line)
        deduped_text = "\n".join(
            line for line_no, line in enumerate(lines) if line_no not in removed
        )
        yield doc_id, deduped_text, removed, len(lines), len(removed)


@given(st.text("ab", max_size=7), st.text("ab", max_size=7), st.integers(0, 3))
def test_is_within_edit_distance_matches_full_levenshtein(left, right, max_edits):
    assert is_within_edit_distance(left, right, max_edits) == (
        edit_distance(left, right) <= max_edits
    )


@pytest.mark.parametrize("max_edits", [0, 1, 2])
def test_random_lines_match_brute_force(spark, many_partitions, max_edits):
    rng = random.Random(max_edits)
    lines = ["".join(rng.choices("aab🙂 ", k=rng.randrange(13))) for _ in range(450)]
    rows = [
        (doc_id, "\n".join(lines[5 * n : 5 * n + 5]))
        for n, doc_id in enumerate(rng.sample(range(999), 90))
    ]
    assert_same_rows(
        remove_repeated_lines(documents(spark, rows), max_edits),
        brute_force_line_dedup(rows, max_edits),
    )


def test_handles_edge_cases_and_edits_anywhere_in_long_line(spark, tmp_path):
    long_line = make_random_text("line", 20_000)
    edited_lines = [
        f"#{long_line}",
        long_line[:-1],
        f"{long_line[:70_000]}#{long_line[70_001:]}",
        f"{long_line[:500]}##{long_line[500:]}",
    ]
    rows = [
        *make_edge_case_documents(),
        (20, long_line),
        (21, "\n\n".join(edited_lines)),
    ]
    result = queries.line_dedup(
        spark, write_tables(spark, tmp_path, documents=rows)
    ).collect()

    assert len(result) == len(rows)
    by_id = {row.doc_id: row for row in result}
    assert by_id[21][1:] == (
        7,
        3,
        hashlib.sha256(f"\n\n\n{edited_lines[3]}".encode()).hexdigest(),
        [0, 2, 4],
    )
    assert by_id[1][1:] == by_id[2][1:] == (0, 0, hashlib.sha256().hexdigest(), [])
    assert {row.doc_id for row in result if row.n_removed} == {None, 5, 21}
    # Only one of the two documents with id 5 keeps their shared line. Exact duplicate rows count as one document.
    tied_counts = sorted(
        (row.n_lines, row.n_removed) for row in result if row.doc_id == 5
    )
    assert tied_counts in ([(1, 0), (1, 0), (2, 1)], [(1, 1), (1, 1), (2, 0)])


def test_keeps_first_of_many_lines_sharing_one_variant(spark):
    rows = [(n, f"Chapter {chr(0x4E00 + n)} of the book") for n in range(20_000)]
    result = remove_repeated_lines(documents(spark, rows))
    assert_same_rows(result.where("n_removed = 0").select("doc_id"), [(0,)])


def test_long_single_character_runs_are_matched_in_linear_time(spark):
    separator = "=" * 100_000
    rows = enumerate(
        [
            separator,
            f"{separator}=",
            f"{separator[:500]}-{separator[501:]}",
            f"{separator}===",
        ]
    )
    result = remove_repeated_lines(documents(spark, rows))
    assert_same_rows(result.select("doc_id", "n_removed"), enumerate([0, 1, 1, 0]))

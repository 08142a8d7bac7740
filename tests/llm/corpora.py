"""Small synthetic corpora and the edge-case rows that every operator must handle."""

import random
import re

from samplegate.llm.tables import SCHEMAS

# Caller-supplied column names that could collide with the operators' intermediate or output columns.
COLLIDING_COLUMN_NAMES = (
    "rank",
    "text_key",
    "_rank",
    "RANK_",
    "row",
    "node",
    "start",
    "end",
    "length",
    "pieces",
    "ids",
    "score",
    "bands",
    "n_tokens",
    "n_words",
    "n_removed",
    "removed",
    "spans",
    "terms",
    "fingerprint",
    "kept",
    "a.b",
    "odd`name",
)


def make_random_text(seed, n_words, vocabulary_size=5000):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary_size)}" for _ in range(n_words))


def split_into_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def rank_of(doc_id):
    return 2**63 - 1 if doc_id is None else doc_id


def make_edge_case_documents():
    """Return documents with nulls, empty and very long texts, unusual characters, duplicate IDs and duplicate rows."""
    shared_text = make_random_text("shared", 70)
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\x0b\x0c"),
        (4, "one"),
        (5, shared_text),
        (5, shared_text),
        (5, f"{make_random_text('tied', 30)}\n{shared_text}"),
        (None, shared_text),
        (None, make_random_text("no id", 60)),
        (None, None),
        (-7, "Ünï cödé 漢字 🙂 \x00 <|endoftext|> İ\r\nline  two \x1c"),
        (2**62, f"{make_random_text('long', 60_000)} {shared_text}"),
        (8, "x" * 100_000),
        (9, "echo " * 5_000),
        (10, "echo " * 60),
    ]


def documents(spark, rows, n_partitions=3):
    return spark.createDataFrame(list(rows), "doc_id bigint, text string").coalesce(
        n_partitions
    )


def write_tables(spark, folder, **tables):
    """Write Parquet tables to ``folder``, padding each row with trailing nulls to match the schema."""
    for name, rows in tables.items():
        n_columns = len(SCHEMAS[name].split(", "))
        padded_rows = [(*row, *[None] * (n_columns - len(row))) for row in rows]
        spark.createDataFrame(padded_rows, SCHEMAS[name]).coalesce(3).write.parquet(
            f"{folder}/{name}.parquet"
        )
    return str(folder)


def component_ids(ids, edges):
    """Return the smallest non-null ID in each row's connected component. ``edges`` are pairs of row indices."""
    components = [{row} for row in range(len(ids))]
    for src, dst in edges:
        if components[src] is not components[dst]:
            for row in (merged := components[src] | components[dst]):
                components[row] = merged
    return [
        min((ids[row] for row in component), key=rank_of) for component in components
    ]

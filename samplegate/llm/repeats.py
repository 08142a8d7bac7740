"""Shared helpers for both substring deduplication algorithms: word splitting, minimisers and span removal.

Words are byte sequences delimited by ASCII whitespace, compared without normalization. A *window* is ``min_words``
consecutive words in one document. It is a *duplicate* if it also occurs in a document with a smaller id, in which
case all of its words are removed. Duplicates are detected on the original input, before any removal.
"""

import re

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from samplegate.llm.corpus import (
    DOC_KEY,
    DOC_KEY_SCHEMA,
    join_on_doc_key,
    select_with_doc_key,
    text_bytes,
)
from samplegate.llm.digests import RollingHash, hash_words
from samplegate.llm.tasks import expand_rows, stored_step, with_computed_columns
from samplegate.operators.frames import lookup
from samplegate.runtime.scratch import materialize

_WORD_AND_SPACE = re.compile(rb"\S+\s*")
_WINDOWS_PER_STEP = 1 << 15


class Minimisers:
    """A document's windows, grouped into runs that share a minimiser (the seed with the smallest hash in a window).

    A seed is an n-gram one third the length of a window. The minimiser depends only on the window's words, so
    identical windows select the same seed at the same offset. Run ``i`` covers the windows from ``starts[i]``
    up to ``starts[i + 1]``, and has the seed hash ``seeds[i]`` at word index ``positions[i]``. The document must
    contain at least one window.
    """

    def __init__(self, words: list[bytes], min_words: int):
        seed_words = max(1, min_words // 3)
        seed_hashes = RollingHash(hash_words(words)).sliding(seed_words)
        windows = sliding_window_view(seed_hashes, min_words - seed_words + 1)
        min_positions = np.arange(len(windows))
        for start in range(0, len(windows), _WINDOWS_PER_STEP):
            min_positions[start : start + _WINDOWS_PER_STEP] += windows[
                start : start + _WINDOWS_PER_STEP
            ].argmin(axis=1)
        self.starts = np.concatenate(
            [
                [0],
                np.flatnonzero(min_positions[1:] != min_positions[:-1]) + 1,
                [len(min_positions)],
            ]
        )
        self.positions = min_positions[self.starts[:-1]]
        self.seeds = seed_hashes[self.positions].view(np.int64)


def with_shared_runs(docs: DataFrame, min_words: int) -> DataFrame:
    """Return ``DOC_KEY``, ``text`` and ``runs`` for documents that share a minimiser with a document of another id.

    Windows outside these runs cannot occur in any other document, so they are safe to skip.
    """
    if min_words < 1:
        raise ValueError("min_words must be at least 1")
    texts = docs.select("doc_id", "text")
    return select_with_doc_key(
        join_on_doc_key(texts, _shared_runs(texts, min_words), "inner"),
        text_bytes().alias("text"),
        "runs",
    )


@stored_step
def _shared_runs(docs: DataFrame, min_words: int) -> DataFrame:
    def extract_seeds(rank: int, text_key: int, text: bytes):
        if len(words := text.split()) >= min_words:
            seeds = Minimisers(words, min_words).seeds
            yield rank, text_key, np.arange(len(seeds), dtype=np.int32), seeds

    seeds = materialize(
        expand_rows(
            select_with_doc_key(docs, text_bytes()),
            extract_seeds,
            f"{DOC_KEY_SCHEMA}, run int, seed bigint",
        )
    )
    seed_flags = seeds.groupBy("seed").agg(
        (F.min("rank") < F.max("rank")).alias("is_shared")
    )
    shared_seeds = lookup(seeds, seed_flags.where("is_shared"), ["seed"], "left_semi")
    return shared_seeds.groupBy(*DOC_KEY).agg(
        F.sort_array(F.collect_set("run")).alias("runs")
    )


def resolve_pending_windows(candidates: DataFrame) -> DataFrame:
    """Keep confirmed duplicates, plus pending rows whose ``open_window`` also occurs with a smaller ``rank``.

    A task marks a window as pending, by storing its hash in ``open_window``, if other tasks may have seen it too.
    """
    pending = candidates.where("open_window IS NOT NULL")
    first_ranks = pending.groupBy("open_window").agg(F.min("rank").alias("first_rank"))
    duplicates = (
        lookup(pending, first_ranks, ["open_window"])
        .where("rank > first_rank")
        .drop("first_rank")
    )
    return candidates.where("open_window IS NULL").union(duplicates)


def _merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans. Requires at least one span."""
    order = np.argsort(starts)
    starts = starts[order]
    ends = np.maximum.accumulate(ends[order])
    has_gap = starts[1:] > ends[:-1]
    return starts[np.append(True, has_gap)], ends[np.append(has_gap, True)]


def collect_spans_per_document(spans: DataFrame) -> DataFrame:
    """Aggregate rows of ``DOC_KEY``, ``start`` and ``end`` into one ``removed_spans`` array per document."""
    return spans.groupBy(*DOC_KEY).agg(
        F.collect_set(F.struct("start", "end")).alias("removed_spans")
    )


def remove_spans(docs: DataFrame, spans_per_document: DataFrame) -> DataFrame:
    """Remove the word spans from ``text``, and add ``n_words``, ``n_removed`` and the merged ``removed_spans``.

    Each word is removed with its trailing whitespace. All other bytes are preserved, and null texts stay null.
    """

    def remove_from_text(text: bytes | None, spans: list[dict] | None) -> tuple:
        if not spans:
            return text, len((text or b"").split()), 0, []
        starts, ends = _merge_spans(
            *np.array([(span["start"], span["end"]) for span in spans]).T
        )
        words = _WORD_AND_SPACE.findall(text)
        leading_whitespace = text[: len(text) - len(text.lstrip())]
        kept_segments = (
            b"".join(words[start:end])
            for start, end in zip([0, *ends], [*starts, len(words)])
        )
        return (
            leading_whitespace + b"".join(kept_segments),
            len(words),
            (ends - starts).sum(),
            list(zip(starts, ends)),
        )

    schema = "text binary, n_words bigint, n_removed bigint, removed_spans array<struct<start bigint, end bigint>>"
    input_columns = [F.col("text").cast("binary"), F.col("removed_spans")]
    cleaned = with_computed_columns(
        join_on_doc_key(docs, spans_per_document),
        remove_from_text,
        input_columns,
        schema,
    )
    return cleaned.withColumn("text", F.col("text").cast("string"))

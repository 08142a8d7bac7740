"""Substring deduplication with a sparse suffix array (based on Grabowski and Raniszewski, 2015).

1. Sample the suffixes that start at a minimiser (about one in eighteen), and keep those whose seed also occurs
   in another document. Each row includes the left and right context covered by its windows.
2. Range-partition and sort the suffixes. This also mitigates skew by spreading a hot seed over many tasks.
3. Within each chunk of the sorted order, compare adjacent suffixes word by word, and extend matches to the
   left and right until they cover a full window.
4. Suffixes with the same seed may span multiple chunks. Those chunks also emit the windows with no local
   duplicate, and a global aggregation resolves them.

This produces the same result as ``suffix_trees``, using fewer but larger intermediate rows.
"""

from collections.abc import Iterator, Sequence
from itertools import batched, chain, count

import numpy as np
from pyspark.sql import DataFrame
from xxhash import xxh3_128_digest

from samplegate.llm.corpus import DOC_KEY, DOC_KEY_SCHEMA
from samplegate.llm.repeats import (
    Minimisers,
    remove_spans,
    collect_spans_per_document,
    resolve_pending_windows,
    with_shared_runs,
)
from samplegate.llm.tasks import stored_step
from samplegate.runtime.scratch import materialize
from samplegate.runtime.tasks import map_records

_PAD_WORD_ID = 0


def remove_repeats(
    docs: DataFrame, min_words: int = 50, chunk_size: int = 1 << 13
) -> DataFrame:
    """Remove every passage of at least ``min_words`` words that also occurs in a document with a smaller id.

    See ``repeats`` for the matching rules and ``repeats.remove_spans`` for the output columns. Passages repeated
    only within one document or one id are kept. Null texts and texts with fewer than ``min_words`` words are
    unchanged. Null ids sort last, duplicate rows get identical results, other columns are passed through, and
    empty input produces empty output.

    ``chunk_size`` is the number of suffixes a task holds in memory at a time, and does not affect the result.
    """
    return remove_spans(docs, _repeated_spans(docs, min_words, chunk_size))


@stored_step
def _repeated_spans(docs: DataFrame, min_words: int, chunk_size: int) -> DataFrame:
    def scan_partition(records: Iterator[tuple]) -> Iterator[tuple]:
        for chunk in batched(records, chunk_size):
            yield from _find_duplicates_in_chunk(chunk, min_words)

    sort_keys = ("seed", "suffix", *DOC_KEY, "position")
    suffixes = materialize(_sample_suffixes(docs, min_words))
    suffix_array = suffixes.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys
    )
    schema = f"{DOC_KEY_SCHEMA}, start bigint, end bigint, open_window binary"
    return collect_spans_per_document(
        resolve_pending_windows(
            materialize(map_records(suffix_array, scan_partition, schema))
        )
    )


def _sample_suffixes(docs: DataFrame, min_words: int) -> DataFrame:
    """Return one row per shared minimiser, with the ``suffix`` starting at ``position`` and the words ``before`` it."""

    def extract_suffixes(records: Iterator[tuple]) -> Iterator[tuple]:
        for rank, text_key, text, runs in records:
            words, runs = text.split(), np.array(runs)
            minimisers = Minimisers(words, min_words)
            ends = minimisers.starts[runs + 1] + min_words - 1
            bounds = np.column_stack(
                [
                    minimisers.seeds[runs],
                    minimisers.starts[runs],
                    minimisers.positions[runs],
                    ends,
                ]
            )
            for seed, start, position, end in bounds.tolist():
                yield rank, text_key, position, seed, b" ".join(
                    words[start:position]
                ), b" ".join(words[position:end])

    schema = (
        f"{DOC_KEY_SCHEMA}, position bigint, seed bigint, before binary, suffix binary"
    )
    return map_records(with_shared_runs(docs, min_words), extract_suffixes, schema)


def _find_duplicates_in_chunk(
    chunk: Sequence[tuple], min_words: int
) -> Iterator[tuple]:
    """Yield the chunk's duplicate spans, plus pending windows (with a hash) that may have a match in other chunks."""
    ranks, text_keys, positions, seeds, left_contexts, suffixes = zip(*chunk)
    right_ids = _encode_words([suffix.split() for suffix in suffixes], min_words)
    left_ids = _encode_words(
        [context.split()[::-1] for context in left_contexts], min_words
    )
    # Column ``n`` of the masks below represents the window that starts ``n`` words before the suffix.
    offsets = np.arange(min_words)
    is_valid = (offsets <= _count_words(left_ids)) & (
        min_words - offsets <= _count_words(right_ids)
    )
    is_duplicate = _extend_matches(left_ids, right_ids, np.array(ranks), is_valid)

    # All windows of a suffix overlap, so the first and last duplicate windows bound a single span.
    for row in np.flatnonzero(is_duplicate.any(axis=1)).tolist():
        starts = positions[row] - offsets[is_duplicate[row]]
        yield ranks[row], text_keys[row], starts[-1], starts[0] + min_words, None

    is_boundary_seed = np.isin(seeds, [seeds[0], seeds[-1]])
    for row in np.flatnonzero(is_boundary_seed).tolist():
        left_words = left_contexts[row].split()
        words = left_words + suffixes[row].split()
        for offset in offsets[is_valid[row] & ~is_duplicate[row]].tolist():
            window = b" ".join(words[len(left_words) - offset :][:min_words])
            start = positions[row] - offset
            yield ranks[row], text_keys[row], start, start + min_words, xxh3_128_digest(
                window
            )


def _extend_matches(
    left_ids: np.ndarray, right_ids: np.ndarray, ranks: np.ndarray, is_valid: np.ndarray
) -> np.ndarray:
    """Return a mask, by suffix and left offset, of the windows that also occur in a suffix with a smaller rank.

    Suffixes that share their first ``n`` words are adjacent in the suffix array. Those that share their preceding
    ``n`` words are adjacent when sorted by reversed left context. A window matches if both sides match.
    """
    n_suffixes, min_words = right_ids.shape
    left_order = np.argsort(left_ids.view(f"V{left_ids.strides[0]}").ravel())
    right_lcp = _common_prefix_lengths(right_ids)
    left_lcp = _common_prefix_lengths(left_ids[left_order])
    inverse_left_order = np.argsort(left_order)
    rank_order = np.argsort(ranks)

    is_duplicate = np.zeros_like(is_valid)
    for offset in np.flatnonzero(is_valid.any(axis=0)):
        rows = rank_order[is_valid[rank_order, offset]]
        right_group = np.cumsum(right_lcp < min_words - offset)[rows]
        left_group = np.cumsum(left_lcp < offset)[inverse_left_order[rows]]
        window_keys = right_group * (n_suffixes + 1) + left_group
        _, first_indexes, window_ids = np.unique(
            window_keys, return_index=True, return_inverse=True
        )
        is_duplicate[rows, offset] = (
            ranks[rows] > ranks[rows[first_indexes]][window_ids]
        )
    return is_duplicate


def _encode_words(rows: list[list[bytes]], width: int) -> np.ndarray:
    """Dictionary-encode the words as integer ids, padding each row to ``width`` with ``_PAD_WORD_ID``."""
    word_ids = np.full((len(rows), width), _PAD_WORD_ID, np.int32)
    is_word = np.arange(width) < np.fromiter(map(len, rows), int)[:, None]
    word_ids[is_word] = np.fromiter(
        map({}.setdefault, chain.from_iterable(rows), count(_PAD_WORD_ID + 1)), np.int32
    )
    return word_ids


def _count_words(word_ids: np.ndarray) -> np.ndarray:
    return (word_ids != _PAD_WORD_ID).sum(axis=1, keepdims=True)


def _common_prefix_lengths(word_ids: np.ndarray) -> np.ndarray:
    """Return the longest common prefix (LCP) length, in words, between each row and the previous row."""
    matches = (word_ids[1:] == word_ids[:-1]) & (word_ids[1:] != _PAD_WORD_ID)
    return np.append(0, np.logical_and.accumulate(matches, axis=1).sum(axis=1))

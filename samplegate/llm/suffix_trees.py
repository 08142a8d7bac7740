"""Substring deduplication with prefix-partitioned suffix trees (after Mansour et al., VLDB 2011).

The suffix tree of a corpus is too large for one task, but the subtree under a long enough prefix fits:

1. Candidate passages are extracted from the documents and deduplicated. Any suffix outside them ends in
   a leaf before depth ``min_words``, so it cannot be under an internal node at that depth.
2. A prefix shared by too many suffixes is *hot*, and is extended until few enough suffixes share it.
3. The prefixes are hash-partitioned into groups of about ``group_size`` suffixes, and a task builds each
   group's subtrees top-down. An internal node at depth ``min_words`` is a window that occurs more than once.
4. A suffix link leads from such a node to the node of the next window. Following the links while they stay
   among these nodes gives the maximal repeats, so the trees do not need to be any deeper.

Edges span word ranges that triple with each level, and are labelled with a 64-bit hash of their words.
Each suffix is therefore shuffled as just a few integers.
"""

from collections.abc import Iterator
from itertools import accumulate, pairwise
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from samplegate.llm.corpus import DOC_KEY, DOC_KEY_SCHEMA
from samplegate.llm.digests import RollingHash, splitmix64, hash_words
from samplegate.llm.repeats import (
    Minimisers,
    remove_spans,
    collect_spans_per_document,
    resolve_pending_windows,
    with_shared_runs,
)
from samplegate.llm.tasks import expand_rows, stored_step
from samplegate.operators.frames import lookup
from samplegate.runtime.scratch import materialize
from samplegate.runtime.tasks import map_records

_LEAF_KEY = ("rank", "passage_key", "offset")

# Maximum fraction of a group that one prefix may fill, so that hash partitioning keeps the groups balanced.
_MAX_PREFIX_SHARE = 0.25

# Cap on hot prefixes per level, since they are sent to every task. Groups grow instead of exceeding it.
_MAX_HOT_PREFIXES = 1 << 20

# Hot prefixes are estimated from every n-th suffix, with n chosen so that each is sampled about this many times.
_SAMPLES_PER_HOT_PREFIX = 64

# Passages are split at one in this many minimisers, chosen by content, so near-duplicates yield identical passages.
_RUNS_PER_PASSAGE = 3


def remove_repeats(
    docs: DataFrame, min_words: int = 50, group_size: int = 1 << 18
) -> DataFrame:
    """Remove every passage of at least ``min_words`` words that also occurs in a document with a smaller id.

    See ``repeats`` for the semantics and ``repeats.remove_spans`` for the output columns. Passages repeated only
    within one document or under one id are kept, as are null texts and texts shorter than ``min_words`` words.
    Null ids sort last, duplicate rows get identical results, other columns pass through, and empty input
    gives empty output.

    ``group_size`` controls memory use per task and never affects the result.
    """
    return remove_spans(docs, _repeated_spans(docs, min_words, group_size))


@stored_step
def _repeated_spans(docs: DataFrame, min_words: int, group_size: int) -> DataFrame:
    occurrences = materialize(_extract_passages(docs, min_words))
    passages = materialize(
        occurrences.groupBy("passage", "n_words")
        .agg(F.min("rank").alias("rank"))
        .withColumn("digest", _digest())
    )
    leaves = _find_duplicate_leaves(
        passages.withColumn("passage_key", F.xxhash64("digest")), min_words, group_size
    )

    first_ranks = passages.selectExpr("digest", "rank AS first_rank")
    hashed_occurrences = occurrences.select(
        *DOC_KEY, "first_word", "n_words", _digest().alias("digest")
    )
    duplicate_passages = lookup(hashed_occurrences, first_ranks, ["digest"]).where(
        "rank > first_rank"
    )
    partial_duplicates = hashed_occurrences.withColumn(
        "passage_key", F.xxhash64("digest")
    ).join(_find_maximal_repeats(leaves, min_words), ["rank", "passage_key"])
    full_spans = duplicate_passages.selectExpr(
        *DOC_KEY, "first_word AS start", "first_word + n_words AS end"
    )
    partial_spans = partial_duplicates.selectExpr(
        *DOC_KEY, "first_word + start AS start", "first_word + end AS end"
    )
    return collect_spans_per_document(full_spans.union(partial_spans))


def _digest() -> Column:
    return F.unhex(F.sha2("passage", 256))


def _extract_passages(docs: DataFrame, min_words: int) -> DataFrame:
    """Extract runs of windows with shared minimisers as passages, with their words joined by single spaces."""

    def split_into_passages(records: Iterator[tuple]) -> Iterator[tuple]:
        for rank, text_key, text, runs in records:
            words, runs = text.split(), np.array(runs)
            minimisers = Minimisers(words, min_words)
            is_boundary = (np.diff(runs) > 1) | (
                minimisers.seeds[runs[1:]] % _RUNS_PER_PASSAGE == 0
            )
            first_runs = runs[np.append(True, is_boundary)]
            last_runs = runs[np.append(is_boundary, True)]
            for start, end in zip(
                minimisers.starts[first_runs].tolist(),
                minimisers.starts[last_runs + 1].tolist(),
            ):
                passage = words[start : end + min_words - 1]
                yield rank, text_key, start, len(passage), b" ".join(passage)

    schema = f"{DOC_KEY_SCHEMA}, first_word bigint, n_words bigint, passage binary"
    return map_records(with_shared_runs(docs, min_words), split_into_passages, schema)


def _find_duplicate_leaves(
    passages: DataFrame, min_words: int, group_size: int
) -> DataFrame:
    """Return the leaves that share a node at depth ``min_words`` with a leaf of smaller rank.

    A window that is itself hot cannot be split by a longer prefix. Its leaves are salted across all groups,
    and a final aggregation resolves those that rank first within their group.
    """
    n_suffixes = passages.agg(F.sum(F.col("n_words") - min_words + 1)).first()[0] or 1
    n_groups = ceil(n_suffixes / group_size)
    max_suffixes = max(_MAX_PREFIX_SHARE * group_size, n_suffixes / _MAX_HOT_PREFIXES)
    hot_prefixes = estimate_hot_prefixes(passages, min_words, max_suffixes)
    edge_columns = [f"edge_to_{depth}" for depth in _level_depths(min_words)[1:]]

    def partition_suffixes(rank: int, passage_key: int, passage: bytes):
        labels = compute_edge_labels(passage, min_words)
        prefixes, is_hot = find_shortest_prefixes(labels, hot_prefixes)
        groups = np.where(is_hot, prefixes ^ passage_key, prefixes) % n_groups
        yield groups, rank, passage_key, np.arange(len(groups)), *labels

    def search_subtrees(group: pa.Table) -> pa.Table:
        labels = np.array([group[column].to_numpy() for column in edge_columns])
        leaves, nodes = find_deepest_nodes(labels)
        ranks = group["rank"].to_numpy()[leaves]
        first_ranks = np.full(len(group), np.iinfo(np.int64).max)
        np.minimum.at(first_ranks, nodes, ranks)
        is_duplicate = np.zeros(len(group), bool)
        is_duplicate[leaves] = ranks > first_ranks[nodes]
        windows, is_hot = find_shortest_prefixes(labels, hot_prefixes)
        candidates = group.select(_LEAF_KEY).append_column(
            "open_window", pa.array(windows, mask=is_duplicate)
        )
        return candidates.filter(is_duplicate | is_hot)

    schema = ", ".join(
        f"{name} bigint" for name in ("group", *_LEAF_KEY, *edge_columns)
    )
    groups = expand_rows(
        passages.select("rank", "passage_key", "passage"), partition_suffixes, schema
    ).groupBy("group")
    candidates = groups.applyInArrow(
        search_subtrees,
        ", ".join(f"{name} bigint" for name in (*_LEAF_KEY, "open_window")),
    )
    return resolve_pending_windows(materialize(candidates))


def compute_edge_labels(passage: bytes, min_words: int) -> np.ndarray:
    """Return the edge labels of a passage's suffixes of at least ``min_words`` words, indexed by level and suffix."""
    words = passage.split()
    rolling_hash = RollingHash(hash_words(words))
    n_suffixes = len(words) - min_words + 1
    levels = [
        rolling_hash.sliding(end - start)[start:][:n_suffixes]
        for start, end in pairwise(_level_depths(min_words))
    ]
    return np.array(levels).view(np.int64)


def estimate_hot_prefixes(
    passages: DataFrame, min_words: int, max_suffixes: float
) -> np.ndarray:
    """Return the sorted hashes of the prefixes shared by more than about ``max_suffixes`` suffixes.

    Like range partition bounds, these are sampled estimates that only affect which task gets a suffix.
    """
    stride = ceil(max_suffixes / _SAMPLES_PER_HOT_PREFIX)

    def sample_prefixes(passage_key: int, passage: bytes):
        yield (
            _hash_prefixes(
                compute_edge_labels(passage, min_words)[
                    :, passage_key % stride :: stride
                ]
            ).ravel(),
        )

    sampled = passages.where(
        F.pmod("passage_key", F.lit(stride)) <= F.col("n_words") - min_words
    )
    counts = (
        expand_rows(
            sampled.select("passage_key", "passage"), sample_prefixes, "prefix bigint"
        )
        .groupBy("prefix")
        .count()
    )
    return np.sort(
        counts.where(F.col("count") * stride > max_suffixes)
        .toArrow()["prefix"]
        .to_numpy()
    )


def find_shortest_prefixes(
    labels: np.ndarray, hot_prefixes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each suffix's shortest non-hot prefix (its full path if all are hot), and a mask of the all-hot ones."""
    prefixes = _hash_prefixes(labels)
    is_hot = np.searchsorted(hot_prefixes, prefixes, "left") < np.searchsorted(
        hot_prefixes, prefixes, "right"
    )
    is_all_hot = is_hot.all(axis=0)
    levels = np.where(is_all_hot, len(labels) - 1, is_hot.argmin(axis=0))
    return prefixes[levels, np.arange(len(levels))], is_all_hot


def _hash_prefixes(labels: np.ndarray) -> np.ndarray:
    """Return the cumulative hash of the path from the root, indexed by level and suffix."""
    path_hashes = accumulate(
        labels.view(np.uint64), lambda acc, edge: splitmix64(acc) + edge
    )
    return np.array(list(path_hashes)).view(np.int64)


def _level_depths(min_words: int) -> list[int]:
    depths = [0]
    while depths[-1] < min_words:
        depths.append(min(3 * depths[-1] or 1, min_words))
    return depths


def find_deepest_nodes(labels_by_level: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build a suffix tree level by level, and return the suffixes under the internal nodes of the last level.

    At each level, a node's suffixes are split into one child per edge label. A child with a single suffix is a
    leaf and is not expanded further. Returns the indices of the remaining suffixes and the node id of each.
    """
    suffixes = np.arange(len(labels_by_level[0]))
    nodes = np.zeros_like(suffixes)
    for level in labels_by_level:
        order = np.lexsort((level[suffixes], nodes))
        suffixes, parents = suffixes[order], nodes[order]
        labels = level[suffixes]
        children = np.zeros_like(suffixes)
        np.cumsum(
            (parents[1:] != parents[:-1]) | (labels[1:] != labels[:-1]),
            out=children[1:],
        )
        is_internal = np.bincount(children)[children] > 1
        suffixes = suffixes[is_internal]
        nodes = children[is_internal]
    return suffixes, nodes


def _find_maximal_repeats(leaves: DataFrame, min_words: int) -> DataFrame:
    """Merge each passage's consecutive duplicate leaves into half-open word spans ``[start, end)``."""
    passage_offsets = leaves.groupBy("rank", "passage_key").agg(
        F.sort_array(F.collect_list("offset")).alias("offsets")
    )

    def find_run_boundaries(step: int) -> Column:
        return F.filter(
            "offsets",
            lambda offset, index: ~F.get("offsets", index + step).eqNullSafe(
                offset + step
            ),
        )

    spans = F.zip_with(
        find_run_boundaries(-1),
        find_run_boundaries(1),
        lambda first, last: F.struct(
            first.alias("start"), (last + min_words).alias("end")
        ),
    )
    return passage_offsets.select("rank", "passage_key", F.inline(spans))

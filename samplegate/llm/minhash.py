"""Near-duplicate detection using one-permutation MinHash with optimal densification (Shrivastava, ICML 2017).

1. Compute each document's signature in one pass over its shingles, and hash each band to an LSH bucket.
   Documents with identical shingle sets are collapsed into one *node*.
2. The smallest node in a bucket is its hub. Each node is compared with its smallest hub, so the candidate edges
   form star graphs, with at most one edge per node regardless of bucket size.
3. Star edges miss pairs of nodes that are similar to each other but not to the hub. Buckets that still span
   multiple components are therefore partitioned into tiles. Within a tile, each node in turn acts as the hub
   for the nodes it is not yet connected to.

The connected components match those of an all-pairs comparison within every bucket. Each edge is verified
against the full sets of shingle hashes.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from samplegate.llm.corpus import (
    DOC_KEY,
    join_on_doc_key,
    select_with_doc_key,
    rank,
    text_bytes,
    text_key,
    make_unique_name,
)
from samplegate.llm.digests import RollingHash, splitmix64, hash_words
from samplegate.llm.graphs import with_components
from samplegate.llm.tasks import stored_step, with_computed_columns
from samplegate.operators.frames import lookup
from samplegate.runtime.scratch import materialize

# Minimum shingle count per node when sizing tiles. This limits the number of very short texts in a tile.
_MIN_NODE_SIZE = 64


@dataclass(frozen=True)
class MinHash:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Two documents are near-duplicates if their sets of ``shingle_words``-word shingles have a Jaccard similarity
    of at least ``threshold``. The number of rows per band is maximized while keeping the probability that a pair
    at exactly the threshold matches in none of the ``n_bands`` bands at or below ``miss_rate``.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    n_bands: int = 32
    miss_rate: float = 1e-4

    def __post_init__(self):
        if not 0 < self.threshold <= 1 or self.shingle_words < 1:
            raise ValueError(
                "The threshold must lie in (0, 1], and a shingle needs at least one word"
            )

    def shingles(self, text: bytes) -> np.ndarray:
        """Return the sorted, distinct shingle hashes. A non-empty text shorter than a shingle counts as one."""
        words = text.lower().split()
        hashes = RollingHash(hash_words(words)).sliding(
            min(self.shingle_words, len(words)) or 1
        )
        sorted_hashes = np.sort(splitmix64(hashes))
        return np.append(
            sorted_hashes[:1],
            sorted_hashes[1:][sorted_hashes[1:] != sorted_hashes[:-1]],
        )

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Return the minimum hash per bin. An empty bin copies the first non-empty bin in its probe sequence."""
        n_bins = len(self._probe_turns)
        filled_bins, first_indexes = np.unique(shingles % n_bins, return_index=True)
        return shingles[first_indexes][self._probe_turns[:, filled_bins].argmin(axis=1)]

    def buckets(self, shingles: np.ndarray) -> np.ndarray:
        """Return one LSH bucket hash per signature band, or an empty array if there are no shingles."""
        if not len(shingles):
            return np.empty(0, np.int64)
        signature = self.signature(shingles)
        positional_hashes = splitmix64(
            signature + np.arange(len(signature), dtype=np.uint64)
        )
        return positional_hashes.reshape(self.n_bands, -1).sum(axis=1).view(np.int64)

    def links(self, n_shared, size, other_size):
        """Check in exact arithmetic whether two sets with these sizes and overlap meet the Jaccard threshold."""
        return (
            n_shared * self._ratio.denominator
            >= (size + other_size - n_shared) * self._ratio.numerator
        )

    @cached_property
    def _ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(1_000_000)

    @cached_property
    def _probe_turns(self) -> np.ndarray:
        """The position of every bin in each bin's probe sequence. Each bin has its own, starting with itself."""
        band_sizes = (
            rows
            for rows in range(2, 17)
            if (1 - self.threshold**rows) ** self.n_bands <= self.miss_rate
        )
        n_bins = self.n_bands * max(band_sizes, default=1)
        sort_keys = splitmix64(np.arange(1, n_bins**2 + 1, dtype=np.uint64)).reshape(
            n_bins, n_bins
        )
        np.fill_diagonal(sort_keys, 0)
        return sort_keys.argsort(axis=1).argsort(axis=1).astype(np.int16)


def group_near_duplicates(
    docs: DataFrame, minhash: MinHash = MinHash(), tile_shingles: int = 1 << 18
) -> DataFrame:
    """Cluster near-duplicates, returning ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` per input row.

    Text is split on ASCII whitespace, and A to Z are lowercased. ``component_id`` is the smallest id in the
    document's connected component, and ``kept`` is true if that is the document's own id. Null texts and texts
    without words have no shingles and no edges. Null ids sort last, so ``component_id`` is null only if every
    id in the component is null. Duplicate rows and rows that share an id are matched on text only.
    Other columns are dropped, and empty input produces empty output.

    ``tile_shingles`` controls memory use per task and does not affect the result.
    """
    components = _components(docs, minhash, tile_shingles)
    return components.selectExpr(
        "doc_id",
        "n_shingles",
        "first.doc_id AS component_id",
        "doc_id <=> first.doc_id AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, minhash: MinHash = MinHash(), tile_shingles: int = 1 << 18
) -> DataFrame:
    """Keep exactly one unmodified row per ``group_near_duplicates`` component, choosing one with the smallest id.

    Documents without words are all kept, but duplicate rows are still deduplicated.
    """
    components = _components(docs, minhash, tile_shingles)
    canonical_keys = components.where(
        "rank = first.rank AND text_key = first.text_key"
    ).select(*DOC_KEY)
    join_keys = [make_unique_name(docs.columns, name) for name in DOC_KEY]
    deduplicated = docs.withColumns(
        dict(zip(join_keys, (rank(), text_key())))
    ).dropDuplicates(join_keys)
    return deduplicated.join(
        canonical_keys.toDF(*join_keys), join_keys, "left_semi"
    ).drop(*join_keys)


@stored_step
def _components(docs: DataFrame, minhash: MinHash, tile_shingles: int) -> DataFrame:
    """Return each row's ``DOC_KEY``, ``doc_id`` and ``n_shingles``, and the ``first`` document of its component."""

    def compute_fingerprint(text: bytes) -> tuple:
        shingles = minhash.shingles(text)
        return len(shingles), xxh3_128_digest(shingles), minhash.buckets(shingles)

    texts = docs.select("doc_id", "text")
    schema = "n_shingles bigint, set_key binary, buckets array<bigint>"
    fingerprints = materialize(
        with_computed_columns(
            select_with_doc_key(texts, "*"), compute_fingerprint, [text_bytes()], schema
        ).drop("text")
    )

    doc_struct = F.struct(*DOC_KEY, "doc_id")
    grouped_by_set = fingerprints.where("n_shingles > 0").groupBy(
        "set_key", "n_shingles"
    )
    distinct_sets = grouped_by_set.agg(
        F.min(doc_struct).alias("first"), F.any_value("buckets").alias("buckets")
    )
    nodes = materialize(
        distinct_sets.withColumn("node", F.monotonically_increasing_id())
    )

    node_components = nodes.join(
        _link_nodes(nodes, texts, minhash, tile_shingles), "node"
    )
    canonical_by_component = node_components.groupBy("component").agg(
        F.min("first").alias("leader")
    )
    canonical_by_node = lookup(
        node_components, canonical_by_component, ["component"]
    ).select("node", "leader")
    canonical_by_set = nodes.join(canonical_by_node, "node", "left").selectExpr(
        "set_key", "coalesce(leader, first) AS first"
    )
    labelled = lookup(fingerprints, canonical_by_set, ["set_key"])
    return labelled.select(
        *DOC_KEY, "doc_id", "n_shingles", F.coalesce("first", doc_struct).alias("first")
    )


@stored_step
def _link_nodes(
    nodes: DataFrame, texts: DataFrame, minhash: MinHash, tile_shingles: int
) -> DataFrame:
    """Return the connected ``component`` of each ``node`` that shares a bucket with another node."""
    node_buckets = nodes.select("node", F.explode("buckets").alias("bucket"))
    hubs = (
        node_buckets.groupBy("bucket")
        .agg(F.min("node").alias("hub"), F.count("*").alias("n"))
        .where("n > 1")
    )
    bucket_members = materialize(
        lookup(node_buckets, hubs.drop("n"), ["bucket"], "inner")
    )

    node_hubs = bucket_members.groupBy("node").agg(F.min("hub").alias("hub"))
    candidates = nodes.join(node_hubs, "node").select(
        "first.rank", "first.text_key", "node", "hub", "buckets", "n_shingles"
    )
    candidate_texts = join_on_doc_key(texts, candidates, "inner").dropDuplicates(
        ["node"]
    )
    with_shingles = with_computed_columns(
        candidate_texts,
        lambda text: (minhash.shingles(text).tobytes(),),
        [text_bytes()],
        "shingles binary",
    )
    shingle_sets = materialize(with_shingles.drop("doc_id", "text"))

    star_components = materialize(
        with_components(
            shingle_sets.select("node"),
            _verify_star_edges(shingle_sets, minhash),
            "node",
        )
    )
    tiles = _assign_tiles(
        bucket_members.join(star_components, "node"), shingle_sets, tile_shingles
    )
    component_edges = tiles.groupBy("crowd", "row", "column").applyInArrow(
        lambda tile: _link_tile_components(tile, minhash), "node bigint, other bigint"
    )
    return with_components(
        star_components.withColumnRenamed("component", "star"), component_edges, "star"
    ).drop("star")


def _verify_star_edges(shingle_sets: DataFrame, minhash: MinHash) -> DataFrame:
    def meets_threshold(*serialized_sets: bytes) -> tuple[bool]:
        left, right = (
            np.frombuffer(shingles, np.uint64) for shingles in serialized_sets
        )
        return (
            minhash.links(
                len(np.intersect1d(left, right, assume_unique=True)),
                len(left),
                len(right),
            ),
        )

    pairs = shingle_sets.where("node != hub").join(
        shingle_sets.selectExpr("node AS hub", "shingles AS hub_shingles"), "hub"
    )
    checked_pairs = with_computed_columns(
        pairs,
        meets_threshold,
        [F.col("shingles"), F.col("hub_shingles")],
        "is_link boolean",
    )
    return checked_pairs.where("is_link").selectExpr("node", "hub AS other")


def _assign_tiles(
    bucket_members: DataFrame, shingle_sets: DataFrame, tile_shingles: int
) -> DataFrame:
    """Assign the nodes of multi-component buckets to tiles, keyed by ``crowd``, ``row`` and ``column``.

    ``crowd`` is a bucket's largest component. Buckets with the same largest component are processed together,
    so a node is shuffled once for all of them. Their nodes are partitioned into blocks, with the blocks outside
    that component numbered first. A tile is a pair of blocks whose first block is outside the largest
    component, so that component is never compared with itself.
    """
    component_sizes = bucket_members.groupBy("bucket", "component").count()
    largest_component = F.max(F.struct("count", "component"))["component"]
    bucket_stats = component_sizes.groupBy("bucket").agg(
        largest_component.alias("crowd"), F.count("*").alias("n")
    )
    unresolved = lookup(
        bucket_members, bucket_stats.where("n > 1"), ["bucket"], "inner"
    ).select("crowd", "node", "component")
    candidates = (
        materialize(unresolved.distinct())
        .join(shingle_sets, "node")
        .withColumn("is_inner", F.expr("component = crowd"))
    )

    size_expr = f"greatest(n_shingles, {_MIN_NODE_SIZE})"
    block_counts = candidates.groupBy("crowd").agg(
        F.expr(
            f"ceil(sum({size_expr}) FILTER (WHERE NOT is_inner) / {tile_shingles}) AS n_outer"
        ),
        F.expr(
            f"ceil(sum({size_expr}) FILTER (WHERE is_inner) / {tile_shingles}) AS n_inner"
        ),
    )
    with_blocks = lookup(candidates, block_counts, ["crowd"]).selectExpr(
        "*",
        "IF(is_inner, n_outer + pmod(xxhash64(node), n_inner), pmod(xxhash64(node), n_outer)) AS block",
        "explode(sequence(0L, n_outer - 1 + IF(is_inner, 0, n_inner))) AS partner",
    )
    tile_exprs = "least(block, partner) AS row", "greatest(block, partner) AS column"
    return with_blocks.selectExpr(
        "crowd", *tile_exprs, "block", "component", "buckets", "shingles"
    )


def _link_tile_components(tile: pa.Table, minhash: MinHash) -> pa.Table:
    """Return enough verified edges to merge all components that are connected through the tile's two blocks."""
    edges = np.array(list(_iter_star_edges(tile, minhash)), np.int64).reshape(-1, 2)
    return pa.table({"node": edges[:, 0], "other": edges[:, 1]})


def _iter_star_edges(tile: pa.Table, minhash: MinHash) -> Iterator[tuple[int, int]]:
    blocks = tile["block"].to_numpy()
    components = tile["component"].to_numpy().copy()
    buckets = np.array(tile["buckets"].to_pylist())
    hashes = [
        np.frombuffer(shingles, np.uint64) for shingles in tile["shingles"].to_pylist()
    ]
    sizes = np.fromiter(map(len, hashes), np.int64)
    distinct_hashes, shingle_ids = np.unique(
        np.concatenate(hashes), return_inverse=True
    )
    shingle_sets = np.split(shingle_ids, np.cumsum(sizes)[:-1])
    in_column = blocks == tile["column"][0].as_py()
    in_hub = np.zeros(len(distinct_hashes), bool)

    for hub in np.flatnonzero(blocks == tile["row"][0].as_py()):
        unconnected = np.flatnonzero(in_column & (components != components[hub]))
        in_hub[shingle_sets[hub]], in_column[hub] = True, False
        for candidate in unconnected[
            (buckets[unconnected] == buckets[hub]).any(axis=1)
        ]:
            if components[candidate] == components[hub]:
                continue
            if minhash.links(
                np.count_nonzero(in_hub[shingle_sets[candidate]]),
                sizes[hub],
                sizes[candidate],
            ):
                yield components[hub], components[candidate]
                components[components == components[candidate]] = components[hub]
        in_hub[shingle_sets[hub]] = False

"""Near-duplicate embedding detection using a join on spherical-cap filters (see ``product_codes``).

1. Vectors are sorted by their best filter, and identical vectors in a bounded batch are merged into one *point*.
2. Nearby points with the same best filter are clustered into a *cell*. Each point is list-decoded to the filters
   it passes, and a join on those filters yields candidate cell pairs (see ``filter_join``). Most cells hold a
   single point, but a large group of near-duplicates collapses into a few cells and therefore a few pairs.
3. Each cell is bounded by a radius around its centroid. If the bounds put two cells entirely outside or entirely
   within the threshold, all their point pairs are resolved at once.
4. The remaining cell pairs are split into tiles of bounded size, and every cosine similarity in a tile is computed.

Vector pairs are never materialized. Each step emits neighbour counts per point and enough edges to connect them.
"""

from collections.abc import Iterator, Sequence
from itertools import batched, groupby
from math import acos, ceil
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from samplegate.llm.filter_join import Shelving, neighbouring_cells, quantize_vectors
from samplegate.llm.graphs import with_components
from samplegate.llm.product_codes import ProductCode, design_code
from samplegate.llm.tasks import stored_step, with_computed_columns
from samplegate.llm.vectors import (
    ROUNDING_MARGIN,
    angles_between,
    l2_normalize,
    unpack_vectors,
)
from samplegate.operators.frames import lookup, union_all
from samplegate.runtime.scratch import materialize
from samplegate.runtime.tasks import map_records

_ROWS_PER_BATCH = 8192

# Below this size, points are cheaper to process individually than as one wide cell, which has more neighbours.
_MIN_LOOSE_CLUSTER_SIZE = 8

# Each pass over the tiles shuffles about as many vectors as there are input rows, with this as the minimum budget.
_MIN_VECTORS_PER_PASS = 100_000

_MEMBER_SCHEMA = """node bigint, vec_ids array<bigint>, dimension int, vector binary,
    cell bigint, n_points bigint, cell_weight bigint, radius double, sketch binary, reach double"""


@stored_step
def group_near_duplicates(
    embeddings: DataFrame,
    threshold: float = 0.9,
    recall: float = 0.99,
    block_size: int = 1024,
    seed: int = 0,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each row of ``vec_id`` and ``embedding``.

    Two rows are linked if their cosine similarity, in double precision, is at least ``threshold``. There are no
    false positives. A pair exactly at the threshold is found with probability ``recall``, and closer pairs almost
    surely. ``component_id`` is the smallest id in the connected component, and ``kept`` marks rows with that id.

    Vectors that are null, empty or zero, or that contain a null or non-finite value, are never linked, and
    neither are vectors of different dimensions. Duplicate rows count as separate vectors and link to each other.
    Null ids are ignored when choosing the smallest. Other columns are dropped, and empty input gives empty output.

    ``block_size`` controls memory use per task and does not affect the result.
    """
    if not 0 < threshold < 1:
        raise ValueError("The threshold must lie between 0 and 1")
    # Store float32 input as is, at half the size, and upcast it for each calculation.
    is_float32 = embeddings.select("embedding").dtypes[0][1] == "array<float>"
    dtype = np.float32 if is_float32 else np.float64
    vector = F.col("embedding").cast("array<float>" if is_float32 else "array<double>")
    is_finite = F.forall(vector, lambda value: F.abs(value) < float("inf"))
    is_valid = (is_finite & F.exists(vector, lambda value: value != 0)).eqNullSafe(True)
    vec_id = F.col("vec_id").cast("bigint").alias("vec_id")
    valid_df = embeddings.where(is_valid).select(
        vec_id, F.size(vector).alias("dimension"), vector.alias("vector")
    )

    counts_by_dim = dict(valid_df.groupBy("dimension").count().collect())
    max_angle = acos(threshold)
    codes = {
        dim: design_code(dim, count, threshold, recall, seed)
        for dim, count in counts_by_dim.items()
    }
    n_cores = embeddings.sparkSession.sparkContext.defaultParallelism
    shard_plans = {
        dim: Shelving.plan(codes[dim], dim, count, n_cores)
        for dim, count in counts_by_dim.items()
    }

    members = materialize(
        _assign_cells(_with_home_filter(valid_df, codes), dtype, max_angle)
    )
    pairs = _pair_cells(
        members,
        neighbouring_cells(members, shard_plans, dtype, max_angle),
        dtype,
        max_angle,
        block_size,
    )
    vectors_per_pass = max(sum(counts_by_dim.values()), _MIN_VECTORS_PER_PASS)
    tile_matches = _link_by_tiles(
        pairs.where("NOT is_whole"), members, dtype, threshold, vectors_per_pass
    )
    matches = union_all(
        [
            materialize(_link_fully_connected_cells(pairs.where("is_whole"), members)),
            *tile_matches,
        ]
    )

    neighbour_counts = matches.groupBy("node").agg(F.sum("n_near").alias("n_near"))
    points = members.select("node", "vec_ids").join(neighbour_counts, "node")
    labelled = materialize(
        with_components(points, matches.where("other IS NOT NULL"), "node")
    )
    component_ids = labelled.groupBy("component").agg(
        F.min(F.array_min("vec_ids")).alias("component_id")
    )
    clustered = lookup(labelled, component_ids, ["component"]).withColumn(
        "vec_id", F.explode("vec_ids")
    )
    return union_all(
        [clustered, embeddings.where(~is_valid).select(vec_id)]
    ).selectExpr(
        "vec_id",
        "coalesce(n_near - 1, 0) AS n_links",
        "coalesce(component_id, vec_id) AS component_id",
        "vec_id <=> coalesce(component_id, vec_id) AS kept",
    )


def _with_home_filter(df: DataFrame, codes: dict[int, ProductCode]) -> DataFrame:
    """Serialize each ``vector`` to bytes and add its best filter as the ``home`` column."""

    def assign_home_filters(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            dimensions = batch["dimension"].to_numpy()
            for dimension in np.unique(dimensions).tolist():
                group = batch.filter(dimensions == dimension)
                vectors = group["vector"].flatten().to_numpy().reshape(-1, dimension)
                packed = pa.array([vector.tobytes() for vector in vectors], pa.binary())
                home_filters = pa.array(
                    codes[dimension].best_filters(l2_normalize(vectors))
                )
                yield pa.record_batch(
                    [*group.columns[:2], packed, home_filters],
                    [*batch.schema.names, "home"],
                )

    return df.mapInArrow(
        assign_home_filters, "vec_id bigint, dimension int, vector binary, home bigint"
    )


def _assign_cells(df: DataFrame, number: type, limit: float) -> DataFrame:
    """Return one row per point with its ``node``, ``vec_ids`` and ``cell`` (the node id of the cell's centroid)."""

    def cluster_partition(records: Iterator[tuple]) -> Iterator[tuple]:
        for _, group in groupby(records, itemgetter(1)):
            for batch in batched(group, _ROWS_PER_BATCH):
                yield from _assign_cells_in_batch(batch, number, limit)

    sort_keys = ["dimension", "home", "digest", "vec_id"]
    sorted_df = (
        df.withColumn("digest", F.xxhash64("vector"))
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    return map_records(
        sorted_df.drop("digest").withColumn("node", F.monotonically_increasing_id()),
        cluster_partition,
        _MEMBER_SCHEMA,
    )


def _assign_cells_in_batch(
    rows: Sequence[tuple], number: type, limit: float
) -> Iterator[tuple]:
    duplicate_groups = [list(group) for _, group in groupby(rows, itemgetter(2))]
    _, dimensions, vectors, home_filters, nodes = zip(
        *(group[0] for group in duplicate_groups)
    )
    vec_ids = [[row[0] for row in group] for group in duplicate_groups]
    unit_vectors = l2_normalize(unpack_vectors(vectors, number))
    centroids = _assign_centroids(np.array(home_filters), unit_vectors, limit)

    radii = np.zeros(len(unit_vectors))
    np.maximum.at(
        radii, centroids, angles_between(unit_vectors, unit_vectors[centroids])
    )
    sketches, quantization_errors = quantize_vectors(unit_vectors[centroids])
    weights = np.bincount(np.repeat(centroids, list(map(len, duplicate_groups))))
    cell_columns = (
        np.take(values, centroids).tolist()
        for values in (nodes, np.bincount(centroids), weights, radii)
    )
    packed_sketches = (sketch.tobytes() for sketch in sketches)
    return zip(
        nodes,
        vec_ids,
        dimensions,
        vectors,
        *cell_columns,
        packed_sketches,
        (radii[centroids] + quantization_errors).tolist(),
    )


def _assign_centroids(
    home_filters: np.ndarray, unit_vectors: np.ndarray, limit: float
) -> np.ndarray:
    """Return the index of each point's cell centroid, using leader clustering.

    The first point of each home filter is the leader and forms a cell with the points very close to it. A looser
    cluster around them gets a separate cell, so that it does not widen the tight one. The process repeats on the
    unassigned points.
    """

    def get_leaders(indices: np.ndarray) -> np.ndarray:
        return indices[np.searchsorted(home_filters[indices], home_filters[indices])]

    centroids = np.arange(len(home_filters))
    unassigned = np.arange(len(home_filters))
    while len(unassigned):
        leaders = get_leaders(unassigned)
        angles = angles_between(unit_vectors[unassigned], unit_vectors[leaders])
        is_tight = (angles <= limit / 3) | (unassigned == leaders)
        is_loose = ~is_tight & (angles <= limit)
        is_loose &= np.bincount(leaders, is_loose)[leaders] >= _MIN_LOOSE_CLUSTER_SIZE
        centroids[unassigned[is_tight]] = leaders[is_tight]
        centroids[unassigned[is_loose]] = get_leaders(unassigned[is_loose])
        unassigned = unassigned[~(is_tight | is_loose)]
    return centroids


@stored_step
def _pair_cells(
    members: DataFrame,
    neighbours: DataFrame,
    number: type,
    limit: float,
    block_size: int,
) -> DataFrame:
    """Return the cell pairs ``a`` and ``b`` that may contain a link, including each cell paired with itself.

    ``is_whole`` marks fully connected pairs. Full-precision centroids are fetched only for the neighbours whose
    quantized sketches are inconclusive.
    """
    centroid_rows = members.where("node = cell")
    unresolved = neighbours.where("NOT is_whole")
    unresolved_cells = unresolved.selectExpr(
        "explode(array(cell, other_cell)) AS cell"
    ).distinct()
    centroids = materialize(
        _get_cell_members(
            centroid_rows.select("cell", "radius", "vector"), unresolved_cells
        )
    )

    def compute_angle(left: bytes, right: bytes) -> tuple[float]:
        unit_vectors = l2_normalize(unpack_vectors([left, right], number))
        return (angles_between(unit_vectors[:1], unit_vectors[1:]).item(),)

    vector_cols = [F.col("a.vector"), F.col("b.vector")]
    with_angles = with_computed_columns(
        _join_cell_details(unresolved, centroids),
        compute_angle,
        vector_cols,
        "angle double",
    )
    angle = F.col("angle")
    margin = F.expr("a.radius + b.radius") + ROUNDING_MARGIN
    close_pairs = with_angles.where(angle - margin <= limit).withColumn(
        "is_whole", angle + margin <= limit
    )
    candidates = neighbours.where("is_whole").union(
        materialize(close_pairs.select(*neighbours.columns))
    )

    n_blocks = F.ceil(F.col("n_points") / block_size).alias("n_blocks")
    cells = centroid_rows.select(
        "cell", "n_points", F.col("cell_weight").alias("weight"), n_blocks, "radius"
    )
    is_tight = 2 * F.col("a.radius") + ROUNDING_MARGIN <= limit
    self_pairs = cells.selectExpr("struct(*) AS a", "struct(*) AS b").withColumn(
        "is_whole", is_tight
    )
    return (
        _join_cell_details(candidates, cells)
        .select(*self_pairs.columns)
        .union(self_pairs)
    )


def _join_cell_details(pairs: DataFrame, cells: DataFrame) -> DataFrame:
    joined = pairs.join(cells.selectExpr("cell", "struct(*) AS a"), "cell")
    return joined.join(
        cells.selectExpr("cell AS other_cell", "struct(*) AS b"), "other_cell"
    )


def _get_cell_members(members: DataFrame, cells: DataFrame) -> DataFrame:
    # Use a shuffle hash join to avoid sorting the vectors, which could spill them to disk again.
    return lookup(members, cells.hint("shuffle_hash"), ["cell"], "inner")


def _link_fully_connected_cells(pairs: DataFrame, members: DataFrame) -> DataFrame:
    """Return the matches for cell pairs in which every point of one cell is linked to every point of the other.

    A match gives a ``node`` a count ``n_near`` of rows within the threshold (including its own rows), an edge to
    an ``other`` node, or both.
    """
    directed_pairs = pairs.select("a", "b").union(
        pairs.where("a.cell != b.cell").select("b", "a")
    )
    # All points of such a cell are in the same component, even if only connected through the other cell.
    neighbour_counts = directed_pairs.groupBy(
        "a.cell", F.col("a.cell").alias("other")
    ).agg(F.sum("b.weight").alias("n_near"))
    cell_edges = pairs.selectExpr("a.cell AS node", "b.cell AS other")
    return union_all(
        [
            lookup(members, neighbour_counts, ["cell"], "inner").select(
                "node", "n_near", "other"
            ),
            cell_edges,
        ]
    )


def _link_by_tiles(
    pairs: DataFrame,
    members: DataFrame,
    number: type,
    threshold: float,
    vectors_per_pass: int,
) -> list[DataFrame]:
    """Return the matches for cell pairs that need an all-pairs comparison, computed two blocks of points at a time.

    Each point is replicated to many tiles, so tiles are processed in passes that each shuffle about
    ``vectors_per_pass`` vectors.
    """
    (n_vectors,) = pairs.selectExpr(
        "sum(a.n_points * b.n_blocks + b.n_points * a.n_blocks)"
    ).first()
    if not n_vectors:
        return []
    tile_rows = pairs.selectExpr(
        "a", "b", "explode(sequence(0L, a.n_blocks - 1)) AS row"
    )
    column_expr = (
        "explode(sequence(IF(a.cell = b.cell, row, 0L), b.n_blocks - 1)) AS column"
    )
    tiles = tile_rows.repartition("a.cell", "b.cell", "row").selectExpr(
        "*", column_expr
    )
    tile_blocks = tiles.selectExpr(
        "a.cell AS row_cell",
        "b.cell AS column_cell",
        "row",
        "column",
        "stack(2, true, a.cell, row, false, b.cell, column) AS (is_row, cell, block)",
    )
    block_counts = pairs.selectExpr(
        "stack(2, a.cell, a.n_blocks, b.cell, b.n_blocks) AS (cell, n_blocks)"
    ).distinct()
    block_exprs = [
        "cell",
        "pmod(xxhash64(node), n_blocks) AS block",
        "node",
        "size(vec_ids) AS weight",
        "vector",
    ]
    blocks = materialize(
        _get_cell_members(members, block_counts).selectExpr(*block_exprs)
    )
    tile_keys = ["row_cell", "column_cell", "row", "column"]
    n_passes = ceil(n_vectors / vectors_per_pass)

    def process_tile(key: tuple, points: pa.Table) -> pa.Table:
        row_cell, column_cell, row, column = key
        return _compare_tile(
            points,
            number,
            threshold,
            is_diagonal=row_cell == column_cell and row == column,
        )

    def run_pass(pass_index: int) -> DataFrame:
        pass_blocks = tile_blocks.where(
            F.pmod(F.xxhash64(*tile_keys), n_passes) == pass_index
        )
        by_tile = pass_blocks.join(blocks, ["cell", "block"]).groupBy(*tile_keys)
        matches = by_tile.applyInArrow(
            process_tile, "node bigint, n_near bigint, other bigint"
        )
        return materialize(
            matches.groupBy("node", "other").agg(F.sum("n_near").alias("n_near"))
        )

    return list(map(run_pass, range(n_passes)))


def _compare_tile(
    tile: pa.Table, number: type, threshold: float, is_diagonal: bool
) -> pa.Table:
    """Count each point's matching rows in the other block, and link it to the root of its component in the tile."""
    is_row, nodes, weights = (
        tile[name].to_numpy() for name in ("is_row", "node", "weight")
    )
    unit_vectors = l2_normalize(unpack_vectors(tile["vector"].to_pylist(), number))
    rows = np.flatnonzero(is_row)
    columns = np.flatnonzero(~is_row)
    adjacency = unit_vectors[rows] @ unit_vectors[columns].T >= threshold

    neighbour_counts = np.zeros(len(tile), np.int64)
    neighbour_counts[rows] = adjacency @ weights[columns]
    if not is_diagonal:
        neighbour_counts[columns] = weights[rows] @ adjacency

    roots = nodes.copy()
    unvisited_rows = adjacency.any(axis=1)
    unvisited_columns = adjacency.any(axis=0)
    while unvisited_rows.any():
        frontier = np.flatnonzero(unvisited_rows)[:1]
        root = nodes[rows[frontier[0]]]
        while len(frontier):
            reached = np.flatnonzero(
                unvisited_columns & adjacency[frontier].any(axis=0)
            )
            roots[rows[frontier]] = roots[columns[reached]] = root
            unvisited_rows[frontier] = unvisited_columns[reached] = False
            frontier = np.flatnonzero(
                unvisited_rows & adjacency[:, reached].any(axis=1)
            )
    return pa.table({"node": nodes, "n_near": neighbour_counts, "other": roots})

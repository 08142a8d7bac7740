"""Self-join of cells on their spherical-cap filters, within a disk budget of about twice the size of the vectors.

A vector passes a hundred filters or more, and nearly all of its collisions are with unrelated vectors, so neither
filters nor collisions are materialized as rows. Instead, filters are range-partitioned into shards (the ``shelf``
column). A cell is sent once to each shard in which it passes a filter, as a *sketch*: its centroid quantized to
one byte per coordinate. Each shard's task compares the sketches that share a filter, allowing for quantization
error, and emits only the pairs that may contain a link. Shards are joined in passes, each of which releases its
shuffle data before the next begins.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import batched, count, groupby
from math import ceil, pi
from operator import itemgetter

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from samplegate.llm.product_codes import ProductCode
from samplegate.llm.tasks import stored_step
from samplegate.llm.vectors import (
    ROUNDING_MARGIN,
    angles_between,
    l2_normalize,
    unpack_vectors,
)
from samplegate.operators.frames import union_all
from samplegate.runtime.scratch import materialize
from samplegate.runtime.tasks import map_records

_MAX_FILTERS_PER_TASK = 2 << 20
_ELEMENTS_PER_MATMUL = 1 << 20
_PAIRS_PER_OUTPUT_BATCH = 1 << 20
_POINTS_PER_BATCH = 4096

# Shuffle budget for one pass: bytes per coordinate of each vector, with a minimum total for small inputs.
_PASS_BYTES_PER_COORDINATE = 8
_MIN_PASS_BYTES = 16 << 20


@dataclass(frozen=True)
class Shelving:
    """Sharding plan that splits the filters of ``code`` into ``n_passes * n_shelves`` ranges of equal width."""

    code: ProductCode
    dimension: int
    n_passes: int
    n_shelves: int

    @classmethod
    def plan(
        cls, code: ProductCode, dimension: int, n_vectors: int, n_cores: int
    ) -> "Shelving":
        """Return the plan with the fewest passes that fits the shuffle budget, estimated from random vectors."""
        samples = l2_normalize(
            np.random.default_rng(0).standard_normal((100, dimension))
        )
        rows, filters = code.passed_filters(samples)
        scale = n_vectors / len(samples)
        budget = max(
            _PASS_BYTES_PER_COORDINATE * dimension * n_vectors, _MIN_PASS_BYTES
        )
        for n_passes in count(1):
            n_shards = max(
                n_cores, ceil(scale * len(filters) / _MAX_FILTERS_PER_TASK / n_passes)
            )
            shard_plan = cls(code, dimension, n_passes, n_shards)
            n_sketches = len(
                np.unique(filters // shard_plan.width * len(samples) + rows)
            )
            n_bytes = (
                n_sketches * shard_plan.cell_type.itemsize
                + len(filters) * shard_plan.place_type.itemsize
            )
            if scale * n_bytes / n_passes <= budget:
                return shard_plan

    @property
    def width(self) -> int:
        return ceil(self.code.n_filters / (self.n_passes * self.n_shelves))

    @property
    def cell_type(self) -> np.dtype:
        return np.dtype(
            [
                ("cell", "<i8"),
                ("reach", "<f4"),
                ("n_filters", "<i4"),
                ("sketch", "i1", (self.dimension,)),
            ]
        )

    @property
    def place_type(self) -> np.dtype:
        """The dtype of a filter's offset within its shard."""
        return np.min_scalar_type(self.width)


def quantize_vectors(unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the vectors quantized to int8, and the angular quantization error of each."""
    sketches = np.rint(
        127 * unit_vectors / np.abs(unit_vectors).max(axis=1, keepdims=True)
    ).astype(np.int8)
    return sketches, angles_between(unit_vectors, l2_normalize(sketches))


@stored_step
def neighbouring_cells(
    points: DataFrame, shelvings: dict[int, Shelving], number: type, limit: float
) -> DataFrame:
    """Return the pairs ``cell < other_cell`` that share a filter and may have points within the angle ``limit``.

    ``is_whole`` is true if all their points are guaranteed to be within it. ``points`` must have each point's
    ``dimension``, packed ``vector`` and ``cell``, plus that cell's ``sketch`` and ``reach`` (an upper bound on the
    angle between the sketch and any point in the cell).
    """
    n_tasks = max(
        (shard_plan.n_shelves for shard_plan in shelvings.values()), default=1
    )
    n_passes = max(
        (shard_plan.n_passes for shard_plan in shelvings.values()), default=1
    )

    def join_within_shards(records: Iterator[tuple]) -> Iterator[tuple]:
        for (dimension, _), shard_records in groupby(records, itemgetter(0, 1)):
            shard_plan, (_, _, cells, offsets) = shelvings[dimension], zip(
                *shard_records
            )
            cells = np.frombuffer(b"".join(cells), shard_plan.cell_type)
            yield from _find_neighbours_in_shard(
                cells, np.frombuffer(b"".join(offsets), shard_plan.place_type), limit
            )

    def run_pass(pass_index: int) -> DataFrame:
        def route_to_shards(records: Iterator[tuple]) -> Iterator[tuple]:
            for dimension, group in groupby(records, itemgetter(0)):
                if pass_index < shelvings[dimension].n_passes:
                    for batch in batched(group, _POINTS_PER_BATCH):
                        yield from _batch_cells_by_shard(
                            batch, shelvings[dimension], number, pass_index
                        )

        projected = points.select("dimension", "cell", "reach", "sketch", "vector")
        shard_batches = map_records(
            projected,
            route_to_shards,
            "dimension int, shelf int, cells binary, places binary",
            n_tasks,
        )
        shards = shard_batches.repartitionById(n_tasks, "shelf").sortWithinPartitions(
            "dimension", "shelf"
        )
        return materialize(
            map_records(
                shards,
                join_within_shards,
                "cell bigint, other_cell bigint, is_whole boolean",
            ).distinct()
        )

    pairs = union_all(map(run_pass, range(n_passes)))
    return pairs.groupBy("cell", "other_cell").agg(
        F.bool_or("is_whole").alias("is_whole")
    )


def _batch_cells_by_shard(
    points: Iterable[tuple], shard_plan: Shelving, number: type, pass_index: int
) -> Iterator[tuple]:
    """For each shard in this pass, yield the serialized cells that pass its filters, and those filters' offsets."""
    _, cell_ids, reaches, sketches, vectors = zip(*points)
    cell_ids, first_indices, point_to_cell = np.unique(
        cell_ids, return_index=True, return_inverse=True
    )
    cells = np.zeros(len(cell_ids), shard_plan.cell_type)
    cells["cell"], cells["reach"], cells["sketch"] = (
        cell_ids,
        np.take(reaches, first_indices),
        unpack_vectors(sketches, np.int8)[first_indices],
    )

    width = shard_plan.width
    start, stop = (
        n_passes * shard_plan.n_shelves * width
        for n_passes in (pass_index, pass_index + 1)
    )
    rows, filters = shard_plan.code.passed_filters(
        l2_normalize(unpack_vectors(vectors, number)), start, stop
    )
    shard_ids, offsets = np.divmod(filters - start, width)
    entries = _sorted_unique(
        (shard_ids * len(cells) + point_to_cell[rows]) * width + offsets
    )
    shard_bounds = np.searchsorted(
        entries, np.arange(1, shard_plan.n_shelves) * len(cells) * width
    )
    for shard_id, shard_entries in enumerate(np.split(entries, shard_bounds)):
        if len(shard_entries):
            cell_indices, n_filters = np.unique(
                shard_entries // width % len(cells), return_counts=True
            )
            shard_cells = cells[cell_indices]
            shard_cells["n_filters"] = n_filters
            yield shard_plan.dimension, shard_id, shard_cells.tobytes(), (
                shard_entries % width
            ).astype(shard_plan.place_type).tobytes()


def _find_neighbours_in_shard(
    cells: np.ndarray, offsets: np.ndarray, limit: float
) -> Iterator[tuple]:
    def emit_pairs(pairs: list[np.ndarray]) -> Iterator[tuple]:
        pairs = _sorted_unique(np.concatenate(pairs))
        for chunk in _iter_slices(pairs, cells.itemsize):
            left, right = (cells[indices] for indices in np.divmod(chunk, len(cells)))
            angles = angles_between(
                l2_normalize(left["sketch"]), l2_normalize(right["sketch"])
            )
            is_fully_connected = (
                angles + left["reach"] + right["reach"] + ROUNDING_MARGIN <= limit
            )
            yield from zip(
                left["cell"].tolist(),
                right["cell"].tolist(),
                is_fully_connected.tolist(),
            )

    buffer, n_buffered = [np.zeros(0, np.int64)], 0
    for left, right in _find_close_pairs(cells, offsets, limit):
        buffer.append(
            (left * len(cells) + right)[cells["cell"][left] < cells["cell"][right]]
        )
        n_buffered += len(buffer[-1])
        if n_buffered >= _PAIRS_PER_OUTPUT_BATCH:
            yield from emit_pairs(buffer)
            buffer, n_buffered = buffer[:1], 0
    yield from emit_pairs(buffer)


def _find_close_pairs(
    cells: np.ndarray, offsets: np.ndarray, limit: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield index pairs of ``cells`` that share a filter and lie within ``limit`` plus the ``reach`` of both.

    If ``a`` and ``b`` are each cell's contribution to that angle, their cosine is at least
    ``cos a cos b - sin a sin b``. Appending two coordinates turns this test into a single dot product. A cell that
    is too wide for the test is zeroed out, so it matches every other cell in its bucket.
    """
    padded_radii = limit / 2 + cells["reach"].astype(float) + ROUNDING_MARGIN
    norms = np.sqrt(
        np.einsum("ij,ij->i", cells["sketch"], cells["sketch"], dtype=float)
    )
    coefficients = (
        np.stack([1 / norms, np.sin(padded_radii), np.cos(padded_radii)])
        * (padded_radii <= pi / 2)
    ).T.astype(np.float32, "C")
    n_coordinates = cells["sketch"].shape[1] + 2
    tolerance = 4 * n_coordinates * np.finfo(np.float32).eps

    order = np.argsort(offsets)
    cell_indices = np.repeat(np.arange(len(cells)), cells["n_filters"])[order]
    bucket_starts = np.flatnonzero(_is_run_start(offsets[order]))
    bucket_sizes = np.diff(bucket_starts, append=len(offsets))
    for size in _sorted_unique(bucket_sizes[bucket_sizes > 1]).tolist():
        for batch_starts in _iter_slices(
            bucket_starts[bucket_sizes == size], size * max(size, n_coordinates)
        ):
            buckets = cell_indices[batch_starts[:, None] + np.arange(size)]
            factors = coefficients[buckets]
            columns = np.concatenate(
                [cells["sketch"][buckets] * factors[..., :1], factors[..., 1:]], axis=2
            )
            for row_indices in _iter_slices(np.arange(size), size):
                rows = np.take(columns, row_indices, axis=1)
                rows[..., -1] *= -1
                is_close = rows @ columns.transpose(0, 2, 1) >= -tolerance
                is_close[:, np.arange(len(row_indices)), row_indices] = False
                bucket, row, column = np.unravel_index(
                    np.flatnonzero(is_close), is_close.shape
                )
                yield buckets[bucket, row_indices[row]], buckets[bucket, column]


def _iter_slices(items: np.ndarray, elements_per_item: int) -> Iterator[np.ndarray]:
    step = max(1, _ELEMENTS_PER_MATMUL // elements_per_item)
    return (items[start : start + step] for start in range(0, len(items), step))


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return sorted_values[_is_run_start(sorted_values)]


def _is_run_start(sorted_values: np.ndarray) -> np.ndarray:
    return np.concatenate([[True], sorted_values[1:] != sorted_values[:-1]])[
        : len(sorted_values)
    ]

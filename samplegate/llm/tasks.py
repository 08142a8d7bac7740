"""Per-document Python work in small batches, and steps that store their result and clean up after themselves."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import wraps

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from samplegate.runtime.scratch import dropping_intermediates, new_intermediate_path
from samplegate.runtime.tasks import iter_batch_records
from samplegate.session import overriding

_DOCUMENTS_PER_SLICE = 256
_ROWS_PER_BATCH = 1 << 16

_STEP_SPARK_CONF = {
    # Otherwise a shuffle of the corpus stays on disk until the next garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


def with_computed_columns(
    frame: DataFrame,
    compute: Callable[..., tuple],
    arguments: Sequence[Column],
    fields: str,
) -> DataFrame:
    """Add the ``fields`` that ``compute`` makes of each row's ``arguments``, in place of columns of their names."""
    struct = StructType.fromDDL(fields)
    arrow_struct = pa.struct(to_arrow_schema(struct))

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for part in _slice_batches(map(pa.RecordBatch.from_struct_array, batches)):
            yield pa.array(
                [compute(*record) for record in iter_batch_records(part)], arrow_struct
            )

    packed = F.struct(
        *(
            argument.alias(f"argument_{number}")
            for number, argument in enumerate(arguments)
        )
    )
    others = [
        frame["`{}`".format(name.replace("`", "``"))]
        for name in frame.drop(*struct.names).columns
    ]
    # A filter on the new columns cannot be pushed below a generator, where it would run the function again.
    return frame.select(*others, F.inline(F.array(F.arrow_udf(run, struct)(packed))))


def expand_rows(
    frame: DataFrame, expand: Callable[..., Iterable[tuple]], fields: str
) -> DataFrame:
    """Turn each row into many rows of numbers.

    ``expand`` yields them in blocks: one NumPy array per field, or a single number that holds for the block.
    """
    struct = StructType.fromDDL(fields)
    schema = to_arrow_schema(struct)

    def stack(blocks: list[tuple], sizes: list[int]) -> pa.RecordBatch:
        columns = [
            np.concatenate(parts) if np.ndim(parts[0]) else np.repeat(parts, sizes)
            for parts in zip(*blocks)
        ]
        return pa.record_batch(columns, schema=schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks, sizes, n_rows = [], [], 0
        for block in (
            block
            for part in _slice_batches(batches)
            for record in iter_batch_records(part)
            for block in expand(*record)
        ):
            blocks.append(block)
            sizes.append(np.broadcast(*block).size)
            n_rows += sizes[-1]
            if n_rows >= _ROWS_PER_BATCH:
                yield stack(blocks, sizes)
                blocks, sizes, n_rows = [], [], 0
        if n_rows:
            yield stack(blocks, sizes)

    return frame.mapInArrow(run, struct)


def stored_step(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Make a function of a DataFrame run at once and return its result from shared scratch space.

    Each shuffle is released as soon as the table that it feeds is written, and those tables when the step
    ends. The step therefore needs the disk of its largest part, and what follows it survives lost executors.
    """

    @wraps(step)
    def run(frame: DataFrame, *args, **kwargs) -> DataFrame:
        spark = frame.sparkSession
        path = new_intermediate_path(spark, step.__name__.strip("_"))
        with dropping_intermediates(), overriding(spark, _STEP_SPARK_CONF):
            result = step(frame, *args, **kwargs)
            result.write.parquet(path)
        return spark.read.schema(result.schema).parquet(path)

    return run


def _slice_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), _DOCUMENTS_PER_SLICE):
            yield batch.slice(start, _DOCUMENTS_PER_SLICE)

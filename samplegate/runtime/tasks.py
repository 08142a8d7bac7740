"""Utilities for running Python functions inside Spark tasks and running Spark actions concurrently."""

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from importlib import import_module
from itertools import batched
from math import ceil

import pyarrow as pa
from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(import_module("samplegate"))

_RECORDS_PER_BATCH = 4096
_TASKS_PER_CORE = 4
_BYTES_PER_TASK = 64 << 20
_MAX_CONCURRENT_ACTIONS = 8


def map_records(
    df: DataFrame,
    transform: Callable[[Iterator[tuple]], Iterable[tuple]],
    schema: str | StructType,
    records_per_batch: int = _RECORDS_PER_BATCH,
) -> DataFrame:
    """Apply ``transform`` to each partition as an iterator of tuples, transferring data in Arrow batches.

    Use a lower ``records_per_batch`` if ``transform`` yields large records.
    """
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(spark_schema)

    def transform_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        records = (row for batch in batches for row in iter_batch_records(batch))
        for chunk in batched(transform(records), records_per_batch):
            arrays = [
                pa.array(values, field.type)
                for values, field in zip(zip(*chunk), arrow_schema)
            ]
            yield pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)

    return df.mapInArrow(transform_batches, spark_schema)


def iter_batch_records(batch: pa.RecordBatch) -> Iterator[tuple]:
    return zip(*(array.to_pylist() for array in batch.columns))


def repartition_for_parallelism(df: DataFrame, total_bytes: int = 0) -> DataFrame:
    """Repartition round-robin across the cluster, for rows that are expensive to process, such as one row per file.

    Pass ``total_bytes``, the size of the data the rows refer to, to create enough partitions to keep each task small.
    """
    spark = df.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions", "1"))
    cores = spark.sparkContext.defaultParallelism
    return df.repartition(
        max(
            cores,
            min(shuffle_partitions, _TASKS_PER_CORE * cores),
            ceil(total_bytes / _BYTES_PER_TASK),
        )
    )


def run_concurrently[T](
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]

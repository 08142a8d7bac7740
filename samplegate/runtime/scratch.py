"""Scratch space in the cluster's shared checkpoint folder."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

_intermediate_paths: ContextVar[list[tuple[SparkSession, str]]] = ContextVar(
    "intermediates"
)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Name a new folder under ``spark.checkpoint.dir``, which every executor can reach."""
    app_id = spark.sparkContext.applicationId
    return f"{_get_scratch_root(spark)}/samplegate/{app_id}/{prefix}-{uuid.uuid4().hex}"


def new_intermediate_path(spark: SparkSession, prefix: str) -> str:
    """Return a scratch path that is deleted when the enclosing ``dropping_intermediates`` block, if any, exits."""
    path = new_scratch_path(spark, prefix)
    _intermediate_paths.get([]).append((spark, path))
    return path


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to an intermediate Parquet table and return a DataFrame that reads it back.

    Unlike caching, this survives executor loss and truncates the lineage. Downstream reads benefit from
    column pruning, and the optimizer gets accurate size statistics.
    """
    spark = df.sparkSession
    path = new_intermediate_path(spark, "table")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def dropping_intermediates() -> Iterator[None]:
    """Delete the intermediate folders created by a block or job when it exits, even on failure."""
    tracked_paths = []
    token = _intermediate_paths.set(tracked_paths)
    try:
        yield
    finally:
        _intermediate_paths.reset(token)
        for spark, location in tracked_paths:
            path = spark._jvm.org.apache.hadoop.fs.Path(location)
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="samplegate-"))
        root = sc.getCheckpointDir()
    return root.rstrip("/")

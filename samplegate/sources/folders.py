"""Directory trees as DataFrames: list the files, filter them with ordinary joins, then decode only those selected."""

import io
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain, groupby
from operator import itemgetter
from tempfile import SpooledTemporaryFile
from typing import BinaryIO

from pyspark.sql import DataFrame, SparkSession

from samplegate.runtime.files import Folder, require_input_exists
from samplegate.runtime.scratch import materialize
from samplegate.runtime.tasks import map_records, repartition_for_parallelism

_LISTING_SCHEMA = "path string, n_bytes bigint"
_READ_BUFFER_BYTES = 1 << 20
_MAX_BYTES_IN_MEMORY = 4 << 20

# Rows are sent to Python in batches of thousands, so this chunk size keeps each batch to a few megabytes.
_CHUNK_BYTES = 1 << 10


def list_tree(spark: SparkSession, root: str) -> DataFrame:
    """Return a snapshot of the ``path`` and ``n_bytes`` of everything under ``root``. Folder paths end in ``/``.

    The top-level folders are distributed across the executors and listed in parallel.
    """
    require_input_exists(spark, root)
    folder = Folder(spark, root)

    def list_recursively(entries: Iterator[tuple]) -> Iterator[tuple]:
        for path, n_bytes in entries:
            yield path, n_bytes
            if path.endswith("/"):
                yield from folder.list(path, recursive=True)

    def list_top_level(seed_rows: Iterator[tuple]) -> Iterator[tuple]:
        for _ in seed_rows:
            yield from folder.list()

    top_level_df = map_records(
        spark.range(0, 1, numPartitions=1), list_top_level, _LISTING_SCHEMA
    )
    return materialize(
        map_records(
            repartition_for_parallelism(top_level_df), list_recursively, _LISTING_SCHEMA
        )
    )


def decode_files(
    files: DataFrame,
    root: str | None,
    decode: Callable[..., Iterable[tuple]],
    record_schema: str,
    arg_columns: Sequence[str] = (),
    total_bytes: int | None = None,
) -> DataFrame:
    """Apply ``decode`` to every file and return the resulting records, each prefixed with the file's ``path``.

    ``files`` has the ``path`` and ``n_bytes`` of files under ``root``, or ``path`` and ``content`` if ``root`` is None.
    ``decode`` receives a binary stream and the row's values for ``arg_columns``. Tasks are sized by
    ``total_bytes``, which defaults to the sum of the ``n_bytes`` column.
    """
    schema = f"path string, {record_schema}"

    def decode_stream(
        raw_stream: BinaryIO, path: str, *args: object
    ) -> Iterator[tuple]:
        for record in decode(io.BufferedReader(raw_stream, _READ_BUFFER_BYTES), *args):
            yield path, *record

    def read_content(chunks: Iterator[bytes], *row: object) -> Iterator[tuple]:
        with SpooledTemporaryFile(_MAX_BYTES_IN_MEMORY) as raw_stream:
            for chunk in chunks:
                raw_stream.write(chunk)
            raw_stream.seek(0)
            yield from decode_stream(raw_stream, *row)

    if root is None:
        # The content is stored in the rows, so the rebalance shuffle can size the partitions itself.
        return map_contents(
            files.selectExpr("path", "content", *arg_columns).hint("rebalance"),
            read_content,
            schema,
        )

    folder = Folder(files.sparkSession, root)

    def read_files(rows: Iterator[tuple]) -> Iterator[tuple]:
        for path, *args in rows:
            with folder.open(path) as raw_stream:
                yield from decode_stream(raw_stream, path, *args)

    if total_bytes is None:
        (total_bytes,) = files.selectExpr("coalesce(sum(n_bytes), 0)").first()
    return map_records(
        repartition_for_parallelism(
            files.selectExpr("path", *arg_columns), total_bytes
        ),
        read_files,
        schema,
    )


def map_contents(
    files: DataFrame, transform: Callable[..., Iterable[tuple]], schema: str
) -> DataFrame:
    """Apply ``transform`` to each row's ``content`` and other column values, and return the resulting records.

    The content is passed as an iterator of small byte chunks, so Python never has to hold it all in memory.
    Null content is treated as empty.
    """
    offsets_expr = f"sequence(1, greatest(length(whole), 1), {_CHUNK_BYTES})"
    # Binding the content to a lambda variable reads it from the row once rather than once per chunk.
    split_lambda = f"whole -> transform({offsets_expr}, start -> substring(whole, start, {_CHUNK_BYTES}))"
    chunks_expr = f"posexplode(transform(array(CAST(content AS binary)), {split_lambda})[0]) AS (piece_no, piece)"

    def process_partition(records: Iterator[tuple]) -> Iterator[tuple]:
        n_files = 0

        def assign_file_no(record: tuple) -> int:
            nonlocal n_files
            n_files += record[-2] == 0
            return n_files

        for _, file_records in groupby(records, assign_file_no):
            *values, _, first_chunk = next(file_records)
            yield from transform(
                chain([first_chunk or b""], map(itemgetter(-1), file_records)), *values
            )

    return map_records(
        files.selectExpr("*", chunks_expr).drop("content"), process_partition, schema
    )

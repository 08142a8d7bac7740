"""Input fingerprinting to distinguish a resumed run from a different run that reuses its output folder."""

import hashlib
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from samplegate.runtime.files import Folder

_INPUT_DIGEST_FILE = "_INPUTS"


class ChangedInputError(RuntimeError):
    """Raised when a job's output folder belongs to an earlier run with different input."""


def record_or_verify_inputs(
    output_path: str, tables: Sequence[DataFrame], *job_args: object
) -> None:
    """Record a digest of the run's input under ``output_path``, or raise ``ChangedInputError`` if a different one exists.

    The digest covers every value in ``tables`` and is independent of row order and partitioning.
    """
    row_hashes = (
        table.select(F.lit(index), _row_hash(table))
        for index, table in enumerate(tables)
    )
    checksums = (
        reduce(DataFrame.union, row_hashes)
        .toDF("table", "digest")
        .groupBy("table")
        .sum("digest")
    )
    digest = (
        hashlib.sha256(
            repr((sorted(map(tuple, checksums.collect())), job_args)).encode()
        )
        .hexdigest()
        .encode()
    )

    folder = Folder(tables[0].sparkSession, output_path)
    if not folder.exists(_INPUT_DIGEST_FILE):
        folder.make_folder()
        with folder.writing(_INPUT_DIGEST_FILE) as digest_file:
            digest_file.write(digest)
    with folder.open(_INPUT_DIGEST_FILE) as digest_file:
        if digest_file.read() != digest:
            raise ChangedInputError(
                f"{output_path} belongs to a run on other input. Give a new run a new output folder."
            )


def _row_hash(df: DataFrame) -> Column:
    # xxhash64 skips nulls, so hash the null flags too. Serializing to JSON preserves the positions of nested nulls.
    nested_types = ("array", "map", "struct")
    values = [
        F.to_json(name) if dtype.startswith(nested_types) else F.col(name)
        for name, dtype in sorted(df.dtypes)
    ]
    return F.xxhash64(*values, *map(F.isnull, values)).cast("decimal(20, 0)")

"""Generic DataFrame helpers shared by the operators."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_BLOOM_FILTER_WORDS = 1 << 19


def lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    match_nulls: bool = False,
) -> DataFrame:
    """Join ``rows`` to a lookup ``table`` with one row per key, tolerating skewed keys.

    Adaptive query execution splits a skewed join only if both sides come directly from a shuffle, and an
    aggregate that is joined on its own grouping keys does not. Null-safe equality forces that shuffle.
    Spark's size check still decides whether to broadcast the table instead.
    """
    key_aliases = {key: f"_table_{key}" for key in keys}
    if not match_nulls:
        table = drop_nulls(table, *keys)
    join_condition = F.expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in key_aliases.items())
    )
    return rows.join(table.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def bloom_prefilter(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left_semi"
) -> DataFrame:
    """Keep the ``rows`` whose keys may be in ``table`` (null-safe), without shuffling them.

    Uses a Bloom filter of at most 4 MB of bits, intended to precede a highly selective join. A larger
    ``table`` only raises the false positive rate. With ``how`` as ``left_anti``, returns the rejected rows.
    """
    key_hash = f"xxhash64({', '.join(f'CAST({key} AS string)' for key in keys)})"
    word_index = f"pmod({key_hash}, {_BLOOM_FILTER_WORDS})"
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
        for shift in (32, 40, 48)
    )
    bloom_filter = table.groupBy(F.expr(f"{word_index} AS _word")).agg(
        F.expr(f"bit_or({bitmask}) AS _bits")
    )
    return rows.join(
        F.broadcast(bloom_filter),
        F.expr(f"{word_index} = _word AND (({bitmask}) & ~_bits) = 0"),
        how,
    )


def drop_nulls(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of ``columns``. Unlike ``dropna``, the filter is pushed down to the scan."""
    return df.where(" AND ".join(f"{column} IS NOT NULL" for column in columns))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def count_rows(
    df: DataFrame, keys: Sequence[str], output_column: str = "n_rows"
) -> DataFrame:
    return df.groupBy(*keys).agg(F.expr(f"count(*) AS {output_column}"))

"""Ranks, cumulative sums and lags that scale to groups of any size.

A window function runs each group in one task, and an unpartitioned window runs all rows in one. These helpers
range-partition the ordered rows, apply the window per range, and add the carry-over from earlier ranges. Only
that carry-over is computed per group, from one row per range.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from samplegate.operators.frames import count_rows, lookup
from samplegate.runtime.scratch import materialize


def with_exclusive_cumsum(
    rows: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str | Column],
    weight: Column,
    output_column: str,
) -> DataFrame:
    """Add the sum of ``weight`` over the preceding rows of the group. ``order_by`` must have no ties."""
    partitioned = _range_partition(rows, group_by, order_by)
    range_totals = partitioned.groupBy(*group_by, "_range").agg(
        F.sum(weight).alias("_carried")
    )
    offsets = range_totals.withColumn(
        "_carried", F.sum("_carried").over(_preceding_rows_window(group_by, ["_range"]))
    )
    local_sum = F.sum(weight).over(
        _preceding_rows_window([*group_by, "_range"], order_by)
    )
    total = F.coalesce(local_sum, F.lit(0)) + F.coalesce("_carried", F.lit(0))
    joined = lookup(partitioned, offsets, [*group_by, "_range"], match_nulls=True)
    return joined.withColumn(output_column, total).drop("_range", "_carried")


def with_row_number(
    rows: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    output_column: str,
) -> DataFrame:
    """Number each group's rows from 1. ``order_by`` must have no ties."""
    return with_exclusive_cumsum(
        rows, group_by, order_by, F.lit(1), output_column
    ).withColumn(output_column, F.col(output_column) + 1)


def with_rank(
    rows: DataFrame,
    group_by: Sequence[str],
    column: str,
    output_column: str,
    *,
    descending: bool = False
) -> DataFrame:
    """Add each row's rank by ``column`` within its group, nulls last. Ties share a rank and leave gaps."""
    sort_order = F.desc_nulls_last(column) if descending else F.asc_nulls_last(column)
    tie_counts = count_rows(rows, [*group_by, column], "_n_tied")
    ranks = with_exclusive_cumsum(
        tie_counts, group_by, [sort_order], F.col("_n_tied"), output_column
    ).drop("_n_tied")
    return lookup(rows, ranks, [*group_by, column], match_nulls=True).withColumn(
        output_column, F.col(output_column) + 1
    )


def with_lag(
    rows: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    column: str,
    output_column: str,
) -> DataFrame:
    """Add the previous row's ``column`` in the group, or null. Requires non-null values and no ties in ``order_by``."""
    partitioned = _range_partition(rows, group_by, order_by)
    last_per_range = partitioned.groupBy(*group_by, "_range").agg(
        F.max_by(column, F.struct(*order_by)).alias("_carried")
    )
    carry_over = last_per_range.withColumn(
        "_carried",
        F.last("_carried").over(_preceding_rows_window(group_by, ["_range"])),
    )
    previous = F.coalesce(
        F.last(column).over(_preceding_rows_window([*group_by, "_range"], order_by)),
        "_carried",
    )
    joined = lookup(partitioned, carry_over, [*group_by, "_range"], match_nulls=True)
    return joined.withColumn(output_column, previous).drop("_range", "_carried")


def _range_partition(
    rows: DataFrame, group_by: Sequence[str], order_by: Sequence[str | Column]
) -> DataFrame:
    # Range bounds are sampled, so materialize the partition ids to keep them stable across both uses.
    return materialize(
        rows.repartitionByRange(*group_by, *order_by).withColumn(
            "_range", F.spark_partition_id()
        )
    )


def _preceding_rows_window(
    group_by: Sequence[str], order_by: Sequence[str | Column]
) -> Window:
    return (
        Window.partitionBy(*group_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )

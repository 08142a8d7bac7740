"""Min/max ranges: constant-size aggregates that detect whether a group has multiple distinct values.

Most checks test whether rows agree, treating null as a value. A range stores only the group's
minimum and maximum. It supports map-side aggregation with a single shuffle and stays small for a hot key.
Unlike distinct counts, two ranges can be merged into the range of the combined groups.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def min_max_range(value: str, where: str = "true") -> Column:
    """Aggregate the SQL expression ``value`` into a min/max range over the rows that satisfy ``where``."""
    # Wrap the value in a struct, because min and max would otherwise skip nulls.
    wrapped = f"IF({where}, named_struct('value', {value}), NULL)"
    return F.expr(f"named_struct('low', min({wrapped}), 'high', max({wrapped}))")


def hash_range(column: str) -> Column:
    """Aggregate a column's 64-bit hashes into a range. This loses the original values but avoids a sort."""
    hashed = F.xxhash64(column)
    return F.struct(F.min(hashed).alias("low"), F.max(hashed).alias("high"))


def merge_ranges(left: str, right: str) -> Column:
    """Merge two ranges into one that covers both. Either may be null."""
    low = f"least({left}.low, {right}.low)"
    high = f"greatest({left}.high, {right}.high)"
    return F.expr(f"named_struct('low', {low}, 'high', {high})")


def has_multiple_values(range_column: str) -> Column:
    """Check whether a range covers more than one distinct value; false for an empty range."""
    return F.expr(f"{range_column}.low IS DISTINCT FROM {range_column}.high")


def any_column_varies(*columns: str) -> Column:
    """Build an aggregate that checks whether the group's rows differ in any of ``columns``."""
    wrapped = f"struct({', '.join(columns)})"
    return F.expr(f"min({wrapped}) IS DISTINCT FROM max({wrapped})")

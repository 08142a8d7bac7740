"""Column expressions for string cell values."""

import re
import string
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from samplegate.template import MISSING_TOKENS

# Stricter than a cast, which would also accept "61d", "NaN" and padded numbers.
_NUMBER_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]{1,2})?\z"
_OUTER_WHITESPACE_PATTERN = r"(?U)\A\s++|(?<!\s)\s++\z"


def is_numeric(text: Column | str) -> Column:
    """Check whether the entire string is a decimal number; null for null input."""
    return F.regexp_like(text, F.lit(_NUMBER_PATTERN))


def to_number(column: str) -> Column:
    """Parse a string column as a double; null if the value is not numeric."""
    return F.when(is_numeric(column), F.col(column).try_cast("double"))


def is_one_of(column: str, values: Iterable[str]) -> Column:
    """Like ``Column.isin``, but built in one call to the JVM rather than one per value."""
    literals = ", ".join(map(_sql_literal, values))
    return F.expr(f"`{column}` IN ({literals})" if literals else "false")


def string_array(values: Iterable[str]) -> Column:
    """Build an array literal of strings."""
    return F.expr(f"array({', '.join(map(_sql_literal, values))})")


def null_if_missing(column: str) -> Column:
    """Replace empty cells and missing-value tokens with null, keeping the column name."""
    tokens = ", ".join(map(_sql_literal, MISSING_TOKENS))
    return F.expr(f"IF(`{column}` IN ({tokens}), NULL, `{column}`) AS `{column}`")


def strip_white_space(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace; ``trim`` would leave tabs and carriage returns."""
    return F.regexp_replace(text, _OUTER_WHITESPACE_PATTERN, "")


def ascii_lower(text: Column | str) -> Column:
    """Lowercase only ASCII letters, so that the string length never changes."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def nulls_last_key(*columns: Column | str) -> Column:
    """Build a sort key for ``min``, ``max`` and array sorts that orders nulls last."""
    keys = (key for column in columns for key in (F.isnull(column), F.coalesce(column)))
    return F.struct(*(key.alias(f"key{index}") for index, key in enumerate(keys)))


def to_csv_line(cells: Column) -> Column:
    """Format a string array as one CSV record. Null becomes an empty field and an empty string becomes ``""``."""

    def quote_if_needed(cell: Column) -> Column:
        quoted = F.concat(
            F.lit('"'), F.replace(cell, F.lit('"'), F.lit('""')), F.lit('"')
        )
        return F.when(cell.rlike(r'[",\r\n]|\A\z'), quoted).otherwise(cell)

    return F.concat(
        F.array_join(F.transform(cells, quote_if_needed), ",", ""), F.lit("\n")
    )


def _sql_literal(value: str) -> str:
    # "$" is escaped as well because the SQL parser expands "${...}" even inside quotes.
    return "'" + re.sub(r"[\\'$]", lambda match: f"\\u{ord(match[0]):04x}", value) + "'"

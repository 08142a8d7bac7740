"""Document keys, and helpers for joining results back to their documents."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Ids may be null or duplicated, so intermediate tables key a document by its id (nulls last) and text hash.
DOC_KEY = ("rank", "text_key")
DOC_KEY_SCHEMA = "rank bigint, text_key bigint"

_NULL_ID_RANK = 2**63 - 1


def rank() -> Column:
    return F.coalesce(F.col("doc_id").cast("bigint"), F.lit(_NULL_ID_RANK))


def text_key() -> Column:
    return F.xxhash64(text_bytes())


def text_bytes() -> Column:
    return F.coalesce("text", F.lit("")).cast("binary")


def text_string() -> Column:
    """Return the text with invalid UTF-8 bytes replaced by U+FFFD."""
    return F.make_valid_utf8(F.coalesce("text", F.lit("")))


def select_with_doc_key(docs_df: DataFrame, *columns: Column | str) -> DataFrame:
    """Select the ``DOC_KEY`` columns, followed by ``columns``."""
    return docs_df.select(rank().alias("rank"), text_key().alias("text_key"), *columns)


def join_on_doc_key(
    docs_df: DataFrame, results_df: DataFrame, how: str = "left"
) -> DataFrame:
    """Join the non-key columns of ``results_df``, which must have at most one row per ``DOC_KEY``, onto ``docs_df``."""
    result_columns = [name for name in results_df.columns if name not in DOC_KEY]
    rank_alias, text_key_alias = (
        make_unique_name(docs_df.columns, name) for name in DOC_KEY
    )
    # A shuffle hash join streams the texts, whereas a sort-merge join would sort them. Results grow with the
    # corpus and compress tenfold in Parquet, so their on-disk size is not a safe basis for a broadcast join.
    right_df = results_df.withColumnsRenamed(
        {"rank": rank_alias, "text_key": text_key_alias}
    ).hint("shuffle_hash")
    # Null-safe equality gives each side its own shuffle, which lets Spark split a skewed key.
    join_condition = rank().eqNullSafe(F.col(rank_alias)) & text_key().eqNullSafe(
        F.col(text_key_alias)
    )
    return (
        docs_df.drop(*result_columns)
        .join(right_df, join_condition, how)
        .drop(rank_alias, text_key_alias)
    )


def make_unique_name(existing_columns: Iterable[str], name: str) -> str:
    lowercase_names = {column.lower() for column in existing_columns}
    while name in lowercase_names:
        name = f"_{name}"
    return name

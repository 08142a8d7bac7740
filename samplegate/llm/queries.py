"""Predefined queries, each applying one operator to a full table in the input folder (see ``tables``).

Queries return hashes and counts instead of texts and token ids, so that runs are cheap to compare.
Where a query can be expressed in plain SQL, the ``sql`` directory contains a DuckDB equivalent.
"""

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from samplegate.llm import embeddings, minhash, suffix_arrays, suffix_trees
from samplegate.llm.byte_bpe import ByteBpe, decode, encode
from samplegate.llm.lexicon_learning import learn_lexicon
from samplegate.llm.lines import remove_repeated_lines
from samplegate.llm.packing import split_into_chunks, pack_chunks
from samplegate.llm.tables import (
    is_held_out,
    read_table,
    tokenizer_path,
    read_training_labels,
)
from samplegate.llm.token_counts import UnigramVocabulary, count_tokens
from samplegate.llm.toxicity import THRESHOLD, score_toxicity


def load_sql(name: str) -> str:
    """Load the named SQL query. The query expects its input tables to be registered as views."""
    return (files(__package__) / "sql" / f"{name}.sql").read_text(encoding="utf-8")


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Use suffix trees to remove 50-word passages that occur in an earlier document, and summarize what remains."""
    return _summarize_kept_words(
        suffix_trees.remove_repeats(read_table(spark, folder, "documents"))
    )


def suffix_array_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the same result as ``substring_dedup`` using a sparse suffix array."""
    return _summarize_kept_words(
        suffix_arrays.remove_repeats(read_table(spark, folder, "documents"))
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity with a lexicon trained without the labels of the ``held_out`` 25% of ids."""
    docs = read_table(spark, folder, "documents")
    scored = score_toxicity(
        docs, learn_lexicon(docs, read_training_labels(spark, folder))
    )
    predicted = (F.col("score") >= THRESHOLD).cast("int")
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the tokens in each document using the pieces and scores of the 32k SentencePiece vocabulary."""
    vocabulary = UnigramVocabulary.from_model_file(
        tokenizer_path("piece_bpe_32k.model")
    )
    return count_tokens(read_table(spark, folder, "documents"), vocabulary).select(
        "doc_id", "n_tokens"
    )


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's lines within edit distance 1 of an earlier line, and a hash of the remaining text."""
    deduplicated = remove_repeated_lines(read_table(spark, folder, "documents"))
    return deduplicated.select(
        "doc_id",
        "n_lines",
        "n_removed",
        _kept_text_hash(F.col("text")),
        "removed_lines",
    )


def sequence_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Pack documents into 2,048-token sequences, returning each chunk's position and a checksum of its token ids."""
    vocabulary = ByteBpe.from_tokenizer_file(tokenizer_path("byte_bpe_50k.json"))
    chunks = split_into_chunks(read_table(spark, folder, "documents"), vocabulary)
    return pack_chunks(chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's byte-level BPE token count, with hashes of its token ids and decoded text."""
    vocabulary = ByteBpe.from_rank_file(tokenizer_path("byte_bpe_50k.tiktoken"))
    decoded = decode(
        encode(read_table(spark, folder, "documents"), vocabulary), vocabulary
    )
    return decoded.select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def embedding_near_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's neighbour count at cosine similarity >= 0.9, and its connected component."""
    return embeddings.group_near_duplicates(
        read_table(spark, folder, "embeddings"), threshold=0.9
    )


def minhash_near_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster documents into connected components at Jaccard similarity >= 0.85 over 5-word shingles."""
    return minhash.group_near_duplicates(
        read_table(spark, folder, "documents"), minhash.MinHash(threshold=0.85)
    )


def _summarize_kept_words(deduplicated: DataFrame) -> DataFrame:
    normalized_text = F.trim(F.regexp_replace("text", r"\s\s+|[^\S ]", " "))
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", _kept_text_hash(normalized_text)
    )


def _kept_text_hash(text: Column) -> Column:
    return F.sha2(F.coalesce(text, F.lit("")), 256).alias("kept_sha256")

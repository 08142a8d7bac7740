"""Pipeline stages that apply the operators to turn raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output, and the folder containing the input tables. Every
stage except packing preserves its input columns, regardless of their names.

Null and empty texts pass through every stage unchanged and end up as a chunk containing only the end-of-document
token. Null ids sort last. Duplicate rows are deduplicated by the near-duplicate stage. Empty input produces
empty output.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from samplegate.llm.byte_bpe import ByteBpe
from samplegate.llm.lexicon_learning import learn_lexicon
from samplegate.llm.lines import remove_repeated_lines
from samplegate.llm.minhash import MinHash, drop_near_duplicates
from samplegate.llm.packing import split_into_chunks, pack_chunks
from samplegate.llm.suffix_trees import remove_repeats
from samplegate.llm.tables import read_table, tokenizer_path, read_training_labels
from samplegate.llm.tasks import stored_step
from samplegate.llm.toxicity import drop_toxic

type Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def drop_toxic_documents(
    spark: SparkSession, docs: DataFrame, folder: str
) -> DataFrame:
    """Drop toxic documents using a lexicon trained on the folder's labelled ``documents``.

    Held-out labels are excluded from training so that they can be used to evaluate this stage.
    """
    return drop_toxic(
        docs,
        learn_lexicon(
            read_table(spark, folder, "documents"), read_training_labels(spark, folder)
        ),
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove lines within edit distance 1 of an earlier line, and drop documents that lose all their words."""
    return _apply_text_operator(docs, remove_repeated_lines)


def drop_near_duplicate_documents(
    spark: SparkSession, docs: DataFrame, folder: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (Jaccard similarity >= 0.8 over 5-word shingles)."""
    return drop_near_duplicates(docs, MinHash(threshold=0.8, shingle_words=5))


def drop_repeated_passages(
    spark: SparkSession, docs: DataFrame, folder: str
) -> DataFrame:
    """Remove passages of 50+ words that occur in an earlier document, and drop documents that lose all their words."""
    return _apply_text_operator(docs, remove_repeats)


def pack_into_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenize the documents and return their chunks, with token ids and positions in 2,048-token sequences."""
    return pack_chunks(
        split_into_chunks(
            docs, ByteBpe.from_tokenizer_file(tokenizer_path("byte_bpe_50k.json"))
        )
    )


def run_stages(
    spark: SparkSession, folder: str, stages: Sequence[tuple[str, Stage]]
) -> DataFrame:
    """Apply the named ``stages`` in order to the folder's ``documents``.

    Each stage's output is checkpointed as Parquet in shared scratch space, so losing an executor requires
    recomputing at most the current stage. Each checkpoint is deleted once the next one is written.
    """

    @stored_step
    def stage_output(docs: DataFrame, n_stages: int) -> DataFrame:
        _, stage = stages[n_stages - 1]
        return stage(
            spark, stage_output(docs, n_stages - 1) if n_stages > 1 else docs, folder
        )

    return stage_output(read_table(spark, folder, "documents"), len(stages))


def _apply_text_operator(
    docs: DataFrame, operator: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Replace ``text`` with the operator's output, update ``n_chars`` if present, and drop emptied documents."""
    cleaned = operator(
        docs.select(
            "doc_id", "text", F.struct(docs.colRegex("`(?!text$).*`")).alias("row")
        )
    )
    updated_columns = {
        "text": F.col("text"),
        "n_chars": F.length("text").cast("bigint"),
    }
    columns = (
        updated_columns.get(name, F.col("row")[name]).alias(name)
        for name in docs.columns
    )
    return cleaned.where((F.col("n_removed") == 0) | F.col("text").rlike(r"\S")).select(
        *columns
    )

"""Pack tokenized documents into fixed-capacity training sequences with little padding.

``split_into_chunks`` tokenizes, ``pack_chunks`` assigns positions, and ``assemble_sequences`` builds the sequences.
Packing is global: Spark counts the chunks per length, a plan is computed from that histogram (see
``packing_plan``), and the n-th chunk of each length is assigned to the plan's n-th slot for that length.
"""

from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from samplegate.llm.byte_bpe import TOKEN_ID_DTYPE, ByteBpe
from samplegate.llm.corpus import text_string
from samplegate.llm.packing_plan import PackingPattern, plan_sequences
from samplegate.llm.tasks import stored_step, with_computed_columns
from samplegate.operators.ordering import with_row_number
from samplegate.runtime.scratch import materialize

_SLOT_COLUMNS = (
    "length",
    "n_before",
    "n_places",
    "copies",
    "first_sequence",
    "first_offset",
)


def split_into_chunks(
    docs: DataFrame, vocabulary: ByteBpe, capacity: int = 2048, end_id: int = 0
) -> DataFrame:
    """Tokenize into one row per chunk: ``doc_id``, ``piece`` (0-based index), ``start``, ``length`` and ``ids``.

    ``end_id`` is appended to each document's token ids, so a null or empty text produces one single-token chunk.
    Only documents longer than ``capacity`` are split: the first chunk holds the remainder and the rest are
    full. Every input row produces its own chunks, including duplicates and rows with a null id. Other columns
    are dropped, and empty input produces empty output.
    """
    end_token = np.array([end_id], TOKEN_ID_DTYPE)

    def tokenize_and_split(text: str) -> tuple[list[tuple]]:
        ids = np.concatenate([vocabulary.encode(text), end_token])
        bounds = pairwise(
            [0, *range(len(ids) % capacity or capacity, len(ids) + 1, capacity)]
        )
        return (
            [
                (index, start, end - start, ids[start:end].tobytes())
                for index, (start, end) in enumerate(bounds)
            ],
        )

    schema = "pieces array<struct<piece int, start bigint, length bigint, ids binary>>"
    return with_computed_columns(
        docs, tokenize_and_split, [text_string()], schema
    ).select("doc_id", F.inline("pieces"))


def pack_chunks(chunks: DataFrame, capacity: int = 2048) -> DataFrame:
    """Add each chunk's ``sequence_id`` and its ``offset`` in that sequence. Both are 0-based and contiguous.

    Only ``length`` is required, and it must be between 1 and ``capacity``. The other columns are materialized
    once and shuffled once, for the join with the assigned positions.

    Chunks of equal length are assigned in row hash order, which interleaves the sources and is independent
    of the input partitioning. Duplicate rows each get their own position.
    """
    row = F.struct("*")
    key_columns = (
        F.col("length").cast("bigint"),
        F.xxhash64(row),
        F.monotonically_increasing_id(),
    )
    keyed_rows = materialize(
        chunks.select(*key_columns, row).toDF("length", "lot", "row_id", "row")
    )
    with_positions = keyed_rows.join(
        _places(keyed_rows.drop("row"), capacity), "row_id"
    )
    input_columns = (
        F.col("row")[name].alias(name)
        for name in chunks.drop("sequence_id", "offset").columns
    )
    return with_positions.select(*input_columns, "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its token ``ids``, ``n_tokens`` and the start ``offsets`` of its chunks."""
    sequences = packed.groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("parts"),
        F.sum("length").alias("n_tokens"),
    )
    ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, chunk_ids: F.concat(acc, chunk_ids)
    )
    return sequences.select(
        "sequence_id",
        ids.alias("ids"),
        "n_tokens",
        F.col("parts.offset").alias("offsets"),
    )


@stored_step
def _places(tickets: DataFrame, capacity: int) -> DataFrame:
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    counts = dict(tickets.groupBy(valid_length).count().collect())
    if None in counts:
        raise ValueError(
            f"{counts[None]} pieces have no length between 1 and {capacity}"
        )

    slots_pdf = pd.DataFrame(
        _iter_slots(plan_sequences(counts, capacity)),
        columns=_SLOT_COLUMNS,
        dtype="int64",
    )
    slots = tickets.sparkSession.createDataFrame(
        slots_pdf, ", ".join(f"{name} bigint" for name in _SLOT_COLUMNS)
    )
    numbered = with_row_number(tickets, ["length"], ["lot", "row_id"], "turn")
    # Safe to broadcast: the plan size is bounded by the capacity, regardless of the number of chunks.
    candidates = numbered.join(F.broadcast(slots), "length").withColumn(
        "place", F.expr("turn - n_before - 1")
    )
    return candidates.where("place >= 0 AND place < n_places").selectExpr(
        "row_id",
        "first_sequence + place DIV copies AS sequence_id",
        "first_offset + place % copies * length AS offset",
    )


def _iter_slots(patterns: Iterable[PackingPattern]) -> Iterator[tuple[int, ...]]:
    """For each length in each pattern, yield the range of chunks it covers and their starting position."""
    n_assigned, first_sequence = Counter(), 0
    for lengths, n_sequences in patterns:
        offset = 0
        for length, copies in sorted(lengths.items(), reverse=True):
            yield length, n_assigned[
                length
            ], copies * n_sequences, copies, first_sequence, offset
            n_assigned[length] += copies * n_sequences
            offset += copies * length
        first_sequence += n_sequences

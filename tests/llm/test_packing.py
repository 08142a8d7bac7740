import random
import struct
import zlib
from collections import Counter, defaultdict
from itertools import accumulate
from math import ceil

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from samplegate.llm import queries
from samplegate.llm.byte_bpe import ByteBpe, decode
from samplegate.llm.packing import assemble_sequences, split_into_chunks, pack_chunks
from samplegate.llm.packing_plan import best_fit_decreasing, plan_sequences
from samplegate.llm.tables import read_table, tokenizer_path
from tests.builders import get_sample_folder
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    documents,
    make_edge_case_documents,
    make_random_text,
    write_tables,
)

LENGTH_COUNTS = st.dictionaries(st.integers(1, 40), st.integers(1, 30))


def n_sequences(patterns):
    return sum(pattern.n_sequences for pattern in patterns)


def assert_valid_packing(rows, capacity):
    """Assert that sequence ids and offsets are contiguous and no sequence exceeds capacity. Return the sequence count."""
    sequences = defaultdict(list)
    for row in rows:
        sequences[row.sequence_id].append((row.offset, row.length))
    assert sorted(sequences) == list(range(len(sequences)))
    for chunks in sequences.values():
        offsets, lengths = zip(*sorted(chunks))
        assert offsets == (0, *accumulate(lengths[:-1])) and sum(lengths) <= capacity
    return len(sequences)


@given(LENGTH_COUNTS)
@settings(deadline=None)
def test_plan_assigns_each_chunk_once_within_capacity(counts):
    assigned_counts = Counter()
    for lengths, repeats in plan_sequences(counts, 40):
        assert 0 < sum(lengths.elements()) <= 40 and repeats > 0
        assigned_counts.update(
            {length: copies * repeats for length, copies in lengths.items()}
        )
    assert assigned_counts == counts


@given(LENGTH_COUNTS)
@settings(deadline=None)
def test_histogram_best_fit_matches_per_chunk_best_fit(counts):
    bin_loads = []
    for length in sorted(Counter(counts).elements(), reverse=True):
        best_load = max((load for load in bin_loads if load + length <= 40), default=0)
        if best_load:
            bin_loads.remove(best_load)
        bin_loads.append(best_load + length)
    planned_loads = [
        sum(lengths.elements())
        for lengths, repeats in best_fit_decreasing(counts, 40)
        for _ in range(repeats)
    ]
    assert sorted(planned_loads) == sorted(bin_loads)


def test_pair_and_triple_packing_uses_fewer_sequences_than_best_fit():
    counts = {51: 6 * 10**9, 27: 6 * 10**9, 26: 6 * 10**9, 23: 12 * 10**9}
    assert n_sequences(best_fit_decreasing(counts, 100)) == 11 * 10**9
    assert n_sequences(plan_sequences(counts, 100)) == 9 * 10**9


def test_sample_and_edge_case_documents_are_packed_near_optimally(spark, tmp_path):
    rows = [
        *read_table(spark, get_sample_folder(), "documents")
        .select("doc_id", "text")
        .collect(),
        *make_edge_case_documents(),
    ]
    tokenizer = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    expected = []
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for chunk_index, end in enumerate(sorted(range(len(ids), 0, -2048))):
            chunk = ids[max(0, end - 2048) : end]
            checksum = zlib.crc32(struct.pack(f"<{len(chunk)}I", *chunk))
            expected.append(
                (doc_id, chunk_index, end - len(chunk), len(chunk), checksum)
            )

    result = queries.sequence_packing(
        spark, write_tables(spark, tmp_path, documents=rows)
    )
    assert result.schema.simpleString() == (
        "struct<doc_id:bigint,piece:int,start:bigint,length:bigint,ids_crc32:bigint,sequence_id:bigint,offset:bigint>"
    )
    packed = result.collect()
    assert_same_rows([row[:5] for row in packed], expected)
    assert assert_valid_packing(packed, 2048) <= 1.01 * ceil(
        sum(row.length for row in packed) / 2048
    )


def test_packing_is_independent_of_partitioning_with_skewed_lengths(
    spark, many_partitions
):
    rng = random.Random(3)
    rows = [(None, 7)] * 400 + [(n, rng.randint(1, 32)) for n in range(800)]
    chunks = spark.createDataFrame(rows, "turn int, length int")
    packed = pack_chunks(chunks, 32).collect()
    assert assert_valid_packing(packed, 32) <= n_sequences(
        best_fit_decreasing(Counter(length for _, length in rows), 32)
    )
    assert_same_rows(pack_chunks(chunks.repartition(3), 32), packed)


@pytest.mark.parametrize("length", [None, 0, 33])
def test_pack_chunks_rejects_invalid_length(spark, length):
    with pytest.raises(ValueError, match="1 pieces have no length"):
        pack_chunks(spark.createDataFrame([(5,), (length,)], "length int"), 32)


def test_assembled_sequences_decode_to_original_documents(spark):
    vocabulary = ByteBpe.from_tokenizer_file(tokenizer_path("byte_bpe_50k.json"))
    texts = [make_random_text(n, n % 12) for n in range(60)]
    sequences = assemble_sequences(
        pack_chunks(
            split_into_chunks(documents(spark, enumerate(texts)), vocabulary, 64), 64
        )
    )
    decoded = decode(sequences, vocabulary).collect()
    assert all(
        len(row.ids) == 4 * row.n_tokens and len(row.offsets) == row.decoded.count(b"!")
        for row in decoded
    )
    # The end-of-document token (id 0) decodes to "!" in this vocabulary.
    assert sorted(
        text for row in decoded for text in row.decoded.decode().split("!")[:-1]
    ) == sorted(texts)

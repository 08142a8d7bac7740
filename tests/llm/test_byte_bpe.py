import base64
import hashlib
import struct
from pathlib import Path

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from samplegate.llm import queries
from samplegate.llm.byte_bpe import SPLIT_PATTERN, ByteBpe, decode, encode
from samplegate.llm.tables import tokenizer_path
from tests.compare import assert_same_rows
from tests.llm.corpora import make_edge_case_documents, write_tables

EDGE_CASE_TEXTS = st.lists(
    st.sampled_from(
        [
            *"ab1'stl.,!_ \n\t\r\x1c\x85\xa0\u3000é漢。²🙂",
            "  ",
            "'re",
            "'ll",
            "<|endoftext|>",
        ]
    ),
    max_size=60,
).map("".join)


@pytest.fixture(scope="module")
def library():
    lines = Path(tokenizer_path("byte_bpe_50k.tiktoken")).read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        "whole", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def vocabulary():
    return ByteBpe.from_rank_file(tokenizer_path("byte_bpe_50k.tiktoken"))


@pytest.mark.parametrize("chunk_chars", [1, 5])
def test_chunked_encoding_matches_tiktoken(library, chunk_chars):
    chunked_bpe = ByteBpe.from_rank_file(
        tokenizer_path("byte_bpe_50k.tiktoken"), chunk_chars=chunk_chars
    )

    @given(EDGE_CASE_TEXTS | st.text())
    @settings(max_examples=500, deadline=None)
    def check(text):
        assert chunked_bpe.encode(text).tolist() == library.encode_ordinary(text)

    check()


def test_from_tokenizer_file_matches_hugging_face_tokenizer():
    path = tokenizer_path("byte_bpe_50k.json")
    bpe = ByteBpe.from_tokenizer_file(path)
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    tokens = [tokenizer.decode([token_id]) for token_id in range(256, 50_256, 7)]

    @given(
        EDGE_CASE_TEXTS
        | st.text()
        | st.lists(st.sampled_from(tokens)).map(
            lambda parts: "".join(parts).replace(" ", "")
        )
    )
    @settings(max_examples=500, deadline=None)
    def check(text):
        assert (
            bpe.encode(text).tolist()
            == tokenizer.encode(text, add_special_tokens=False).ids
        )

    check()


def test_from_tokenizer_file_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        ByteBpe.from_tokenizer_file(tokenizer_path("word_bpe_49k.json"))


@pytest.mark.parametrize("unit", ["a", " ", "7", "-", "\u3000"])
def test_round_trip_of_million_character_run(vocabulary, unit):
    text = f"x{unit * 1_100_000}y"
    assert vocabulary.decode(vocabulary.encode(text)) == text.encode()


def test_round_trip_of_edge_case_documents(spark, tmp_path, library):
    def make_expected_row(doc_id, text):
        ids = library.encode_ordinary(text or "")
        payloads = (struct.pack(f"<{len(ids)}I", *ids), (text or "").encode())
        return (
            doc_id,
            len(ids),
            *(hashlib.sha256(data).hexdigest() for data in payloads),
        )

    result = queries.bpe_round_trip(
        spark, write_tables(spark, tmp_path, documents=make_edge_case_documents())
    )
    assert result.schema.simpleString() == (
        "struct<doc_id:bigint,n_tokens:bigint,ids_sha256:string,decoded_sha256:string>"
    )
    assert_same_rows(
        result, [make_expected_row(*row) for row in make_edge_case_documents()]
    )


def test_decode_preserves_partial_utf8_and_returns_null_for_invalid_ids(
    spark, vocabulary
):
    first_id = vocabulary.encode("漢")[:1].tobytes()
    rows = [
        (1, first_id),
        (2, None),
        (3, b"\x01"),
        (4, struct.pack("<I", 60_000)),
        (5, b""),
    ]
    decoded = dict(
        decode(spark.createDataFrame(rows, "n int, ids binary"), vocabulary)
        .drop("ids")
        .collect()
    )
    assert 0 < len(decoded[1]) < 3 and "漢".encode().startswith(decoded.pop(1))
    assert decoded == {2: None, 3: None, 4: None, 5: b""}


def test_invalid_utf8_becomes_replacement_character(spark, vocabulary):
    # The text is deliberately invalid UTF-8.
    docs = spark.range(1).select(F.lit(b"a\xffb").cast("string").alias("text"))
    assert (
        decode(encode(docs, vocabulary), vocabulary).select("decoded").first()[0]
        == "a�b".encode()
    )

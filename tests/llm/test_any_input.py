"""Check that every operator handles empty input and colliding column names."""

import pytest
from pyspark.sql import functions as F

from samplegate.llm import embeddings, minhash, suffix_arrays, suffix_trees
from samplegate.llm.byte_bpe import ByteBpe, decode, encode
from samplegate.llm.fingerprints import fingerprint_documents
from samplegate.llm.lines import remove_repeated_lines
from samplegate.llm.packing import split_into_chunks, pack_chunks
from samplegate.llm.token_counts import UnigramVocabulary, count_tokens
from samplegate.llm.toxicity import Lexicon, score_toxicity
from tests.compare import assert_same_rows
from tests.llm.corpora import COLLIDING_COLUMN_NAMES

BYTE_TOKENIZER = ByteBpe({bytes([byte]): byte for byte in range(256)})
TEXT = " ".join(["ab"] * 50)

# Each entry holds an operator, a SQL expression over its output, and the expected values
# for two rows with the same text and embedding.
OPERATORS = {
    "fingerprints": (fingerprint_documents, "length(fingerprint)", [256, 256]),
    "suffix trees": (suffix_trees.remove_repeats, "n_removed", [0, 50]),
    "suffix arrays": (suffix_arrays.remove_repeats, "n_removed", [0, 50]),
    "toxicity": (
        lambda docs: score_toxicity(docs, Lexicon({"ab": 100})),
        "score",
        [1, 1],
    ),
    "token counts": (
        lambda docs: count_tokens(docs, UnigramVocabulary({"▁ab": -1})),
        "n_tokens",
        [50, 50],
    ),
    "lines": (remove_repeated_lines, "n_removed", [0, 1]),
    "packing": (
        lambda docs: pack_chunks(split_into_chunks(docs, BYTE_TOKENIZER)),
        "length + sequence_id",
        [150, 150],
    ),
    "byte BPE": (
        lambda docs: decode(encode(docs, BYTE_TOKENIZER), BYTE_TOKENIZER),
        "string(decoded)",
        [TEXT, TEXT],
    ),
    "embeddings": (embeddings.group_near_duplicates, "kept", [True, False]),
    "MinHash": (minhash.group_near_duplicates, "kept", [True, False]),
}


@pytest.fixture
def docs(spark):
    df = spark.range(2).selectExpr(
        "id AS doc_id",
        f"'{TEXT}' AS text",
        "id AS vec_id",
        "array(1F, 2F) AS embedding",
    )
    return df.withColumns({name: F.lit("foreign") for name in COLLIDING_COLUMN_NAMES})


@pytest.mark.parametrize("name", OPERATORS)
def test_colliding_column_names_do_not_affect_results(docs, name):
    operator, result_expr, expected = OPERATORS[name]
    output_df = operator(docs)
    assert len(set(output_df.columns)) == len(output_df.columns)
    assert_same_rows(
        output_df.selectExpr(output_df.columns[0], result_expr), enumerate(expected)
    )


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_input_returns_no_rows(docs, name):
    assert OPERATORS[name][0](docs.where("doc_id < 0")).collect() == []

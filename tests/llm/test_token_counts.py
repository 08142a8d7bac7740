import random
from itertools import product

import pytest
from tokenizers import Tokenizer, models, pre_tokenizers

from samplegate.llm import queries
from samplegate.llm.tables import read_table, tokenizer_path
from samplegate.llm.token_counts import UnigramVocabulary, count_tokens
from tests.builders import get_sample_folder
from tests.compare import assert_same_rows
from tests.llm.corpora import documents, make_edge_case_documents, write_tables


def get_reference_token_counts(vocabulary, rows):
    """Return (doc_id, token count) per row, using a Hugging Face Unigram tokenizer with the same vocabulary."""
    max_score = max(vocabulary.scores.values())
    reserved_pieces = ["<unk>", *(f"<0x{byte:02X}>" for byte in range(256))]
    pieces = [
        *((piece, max_score) for piece in reserved_pieces),
        *vocabulary.scores.items(),
    ]
    tokenizer = Tokenizer(models.Unigram(pieces, 0, vocabulary.byte_fallback))
    tokenizer.pre_tokenizer = pre_tokenizers.Metaspace()
    return [(doc_id, len(tokenizer.encode(text or "").ids)) for doc_id, text in rows]


def test_sample_and_edge_case_documents_match_reference_counts(spark, tmp_path):
    samples = read_table(spark, get_sample_folder("sf0.001"), "documents").select(
        "doc_id", "text"
    )
    rows = [*samples.collect(), *make_edge_case_documents()]
    vocabulary = UnigramVocabulary.from_model_file(
        tokenizer_path("piece_bpe_32k.model")
    )
    result = queries.token_counts(spark, write_tables(spark, tmp_path, documents=rows))
    assert_same_rows(result, get_reference_token_counts(vocabulary, rows))


@pytest.mark.parametrize("byte_fallback", [False, True])
@pytest.mark.parametrize("unit", [1.0, 0.1])
def test_ties_and_unknown_characters_match_reference_counts(spark, byte_fallback, unit):
    rng = random.Random(5)
    pieces = [
        "".join(letters)
        for length in range(1, 5)
        for letters in product("▁abé", repeat=length)
    ]
    sampled_pieces = [piece for piece in pieces if piece != "é" and rng.random() < 0.55]
    # Scores are mostly proportional to length, so many segmentations tie or differ only by a rounding error.
    scores = {
        piece: -unit * (len(piece) + (rng.random() < 0.2)) for piece in sampled_pieces
    }
    vocabulary = UnigramVocabulary(scores, byte_fallback)
    rows = [
        (n, "".join(rng.choices("aaaabbbbé漢 ▁", k=rng.randrange(25))))
        for n in range(3000)
    ]
    assert_same_rows(
        count_tokens(documents(spark, rows), vocabulary).drop("text"),
        get_reference_token_counts(vocabulary, rows),
    )


def test_tie_break_prefers_longest_last_piece_over_fewest_pieces(spark):
    scores = {"▁": -1, "a": -1, "bcd": -3, "▁abc": -4, "d": -1}
    assert (
        count_tokens(documents(spark, [(1, "abcd")]), UnigramVocabulary(scores))
        .first()
        .n_tokens
        == 3
    )

"""Tests for toxicity scoring. The insults and their obfuscated spellings are synthetic test data."""

import zlib
from math import exp, sqrt

import pytest

from samplegate.llm import queries
from samplegate.llm.lexicon_learning import learn_lexicon
from samplegate.llm.tables import read_table
from samplegate.llm.toxicity import Lexicon, LexiconMatcher, drop_toxic, score_toxicity
from tests.builders import get_sample_folder
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    documents,
    make_edge_case_documents,
    make_random_text,
    write_tables,
)

LEXICON = Lexicon(
    {"idiot": 4.0, "scum": 3.0, "trash": 1.0, "moron*": 2.0, "shut up": 0.5}
)


def counts(text, lexicon=LEXICON):
    densities = LexiconMatcher(lexicon).densities(text)
    return {
        term: round(density / min(densities.values()))
        for term, density in densities.items()
    }


@pytest.mark.parametrize(
    "text",
    [
        "IDIOT!",
        "1d10t",
        "іdіоt",
        "ΙDΙΟΤ",
        "ｉｄｉｏｔ",
        "𝐢𝐝𝐢𝐨𝐭",
        "ídïôt",
        "id\u200bi\xadot",
        "id!ot",
        "(idiot)",
        "i̶diot",
    ],
)
def test_normalizes_obfuscated_spellings(text):
    assert counts(f"you {text} there") == {"idiot": 1}


def test_terms_match_whole_words_phrases_and_wildcard_prefixes():
    assert counts("idiotic scumbag oxymoron shutup") == {}
    assert counts("$cum, morons: shut\n up") == {"scum": 1, "moron*": 1, "shut up": 1}
    assert counts("scum scum scum idiot") == {"scum": 3, "idiot": 1}


def test_exception_phrase_suppresses_only_matches_inside_it():
    assert counts("An idiot-proof trash can, and pond scum in trash bags.") == {}
    assert counts("trash trash can idiot soap scum") == {"trash": 1, "idiot": 1}


def test_keeps_accents_makes_matching_accent_sensitive():
    lexicon = Lexicon({"tarée": 1.0}, keeps_accents=True)
    assert counts("TARÉE", lexicon) == {"tarée": 1} and counts("taree", lexicon) == {}


def test_scores_use_term_weights_and_decrease_with_document_length(spark):
    rows = [
        (1, "you idiot scum idiot now"),
        (2, f"{'calm ' * 9979} idiot"),
        (3, None),
        (4, ""),
        (None, "calm"),
    ]
    docs = documents(spark, rows)
    scores = dict(score_toxicity(docs, LEXICON).drop("text").collect())
    assert scores == pytest.approx(
        {1: 1 - exp(-11 / sqrt(25)), 2: 1 - exp(-4 / 100), 3: 0, 4: 0, None: 0}
    )
    assert_same_rows(drop_toxic(docs, LEXICON), rows[1:])
    assert_same_rows(drop_toxic(docs, Lexicon({}, exceptions=())), rows)


def test_learns_stem_from_inflections_and_skips_invalid_labels(spark):
    toxic_rows = [
        (n, f"{make_random_text(n, 40, 30)} blarg{'aeiou'[n % 5]}x")
        for n in range(100, 130)
    ]
    clean_rows = [(n, make_random_text(n, 40, 30)) for n in range(200, 400)]
    labels = [(n, int(n < 200)) for n, _ in toxic_rows + clean_rows] + [
        (100, 0),
        (None, 1),
        (200, None),
        (1, 1),
        (999, 1),
    ]
    docs = documents(spark, toxic_rows + clean_rows + make_edge_case_documents())
    lexicon = learn_lexicon(
        docs, spark.createDataFrame(labels, "doc_id bigint, toxic int")
    )
    assert all(term.startswith("blarg") for term in lexicon.weights)
    unseen_rows = [
        (1, f"{make_random_text(1, 40, 30)} BL4RGISH"),
        (2, make_random_text(2, 40, 30)),
    ]
    assert_same_rows(
        drop_toxic(documents(spark, unseen_rows), lexicon), unseen_rows[1:]
    )


def test_precision_and_recall_on_held_out_documents(spark):
    folder = get_sample_folder("sf0.1")
    scores = queries.toxicity_scores(spark, folder)
    assert (
        scores.schema.simpleString()
        == "struct<doc_id:bigint,held_out:boolean,score:double,predicted:int>"
    )
    rows = (
        scores.where("held_out")
        .join(read_table(spark, folder, "labels"), "doc_id")
        .collect()
    )
    n_true_positives = sum(row.toxic and row.predicted for row in rows)
    assert n_true_positives >= 0.9 * sum(
        row.toxic for row in rows
    ) and n_true_positives >= 0.9 * sum(row.predicted for row in rows)


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    rows = [
        (
            n,
            f"{make_random_text(n, 30, 40)} {'blarg' * (n % 5 == 0)} {'flurb' * (n % 7 == 0)}",
        )
        for n in range(100, 400)
    ]
    is_held_out = {n: zlib.crc32(str(n).encode()) % 4 == 2 for n, _ in rows}
    labels = [(n, 0, int(n % (7 if is_held_out[n] else 5) == 0)) for n, _ in rows]
    folder = write_tables(
        spark, tmp_path, documents=rows + make_edge_case_documents(), labels=labels
    )
    result = queries.toxicity_scores(spark, folder)
    assert result.where(
        "score BETWEEN 0 AND 1 AND held_out IS NOT NULL"
    ).count() == len(rows + make_edge_case_documents())
    expected = [(n, is_held_out[n], int(n % 5 == 0)) for n, _ in rows]
    assert_same_rows(result.where("doc_id BETWEEN 100 AND 400").drop("score"), expected)

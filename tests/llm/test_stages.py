import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from samplegate.llm.byte_bpe import ByteBpe, decode
from samplegate.llm.tables import read_table, tokenizer_path
from samplegate.runtime.scratch import materialize
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    COLLIDING_COLUMN_NAMES,
    make_edge_case_documents,
    make_random_text,
    write_tables,
)


def test_pipeline_applies_every_stage_and_keeps_clean_documents(spark, tmp_path):
    # "blarg" is a made-up insult.
    labelled_rows = [
        (n, f"{make_random_text(n, 30, 60)} {'blarg' * (n % 4 == 0)}")
        for n in range(100, 200)
    ]
    story = make_random_text("story", 300)
    passage = make_random_text("passage", 60)
    line = "Subscribe to our letter today"
    rows = [
        (1, f"{story}\n{line}"),
        (2, f"{make_random_text(2, 20)} blarg\n{passage}"),
        (3, f"{make_random_text(3, 20)}\n{line}!\n{passage}"),
        (4, f"{story}\n{line}"),
        (5, f"A new opening {story}"),
        (6, f"{make_random_text(6, 80)} {passage} the end"),
        (7, None),
    ]
    labels = [(n, 1, int(n % 4 == 0)) for n, _ in labelled_rows]
    chunks = corpus_pipeline.run(
        spark,
        write_tables(spark, tmp_path, documents=rows + labelled_rows, labels=labels),
    )

    vocabulary = ByteBpe.from_tokenizer_file(tokenizer_path("byte_bpe_50k.json"))
    cleaned_rows = [
        rows[0],
        (3, f"{make_random_text(3, 20)}\n{passage}"),
        (6, f"{make_random_text(6, 80)} the end"),
        (7, ""),
    ]
    expected = [
        (doc_id, f"{text}!".encode())
        for doc_id, text in cleaned_rows + [row for row in labelled_rows if row[0] % 4]
    ]
    assert_same_rows(decode(chunks, vocabulary).select("doc_id", "decoded"), expected)


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_cases_and_preserves_extra_columns(
    spark, tmp_path, name, stage
):
    rows = [
        (doc_id, text, None, None, text and len(text))
        for doc_id, text in make_edge_case_documents()
        if text != ""
    ]
    folder = write_tables(
        spark,
        tmp_path,
        documents=rows,
        labels=[(None, None, None), (5, 0, 0), (5, 0, 0)],
    )
    docs = read_table(spark, folder, "documents").withColumns(
        {column: F.lit(column) for column in COLLIDING_COLUMN_NAMES}
    )
    result = materialize(stage(spark, docs, folder))
    assert {1, 3, 4, 5, None, -7, 2**62} <= {
        row.doc_id for row in result.select("doc_id").collect()
    }
    if name != "sequence_packing":
        assert result.dtypes == docs.dtypes
        assert result.where("NOT n_chars <=> length(text)").isEmpty()
        assert {row[5:] for row in result.collect()} == {COLLIDING_COLUMN_NAMES}


def test_empty_input_produces_no_chunks(spark, tmp_path):
    assert corpus_pipeline.run(
        spark, write_tables(spark, tmp_path, documents=[], labels=[])
    ).isEmpty()

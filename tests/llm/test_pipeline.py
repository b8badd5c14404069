import struct

import pytest

import corpus_pipeline
from dialbook.operators.staging import materialize
from tests.llm.corpus import (
    create_documents_df,
    add_insults,
    make_edge_case_rows,
    make_typical_rows,
    generate_text,
    with_clashing_columns,
)
from tests.support import create_df

# Map the synthetic languages to real language codes that have mixture weights.
LANGUAGE_CODES = {"aa": "en", "bb": "de", "cc": "fr", None: None}
TOXIC_DOC_IDS = set(range(0, 300, 7))
NO_LETTERS = 500
ORIGINAL = 501
COPY = 502
NEAR_COPY = 503


@pytest.fixture(scope="module")
def rows():
    long_text = generate_text("aa", 3000, ORIGINAL)
    typical_rows = [
        (doc_id, add_insults(text, doc_id) if doc_id in TOXIC_DOC_IDS else text, lang)
        for doc_id, text, lang in make_typical_rows(300)
    ]
    injected_rows = [
        (NO_LETTERS, "1 2 3", "aa"),
        (ORIGINAL, long_text, "aa"),
        (COPY, long_text, "aa"),
        (NEAR_COPY, f"{long_text} ka", "aa"),
    ]
    return [
        (doc_id, text, LANGUAGE_CODES[language])
        for doc_id, text, language in typical_rows
        + injected_rows
        + make_edge_case_rows()
    ]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory, rows):
    path = tmp_path_factory.mktemp("corpus")
    labels = [(doc_id, 1, int(doc_id in TOXIC_DOC_IDS)) for doc_id in range(200)] + [
        (None, 1, 1),
        (1, None, None),
        (2, 1, 0),
    ]
    create_df(spark, labels, "doc_id long, quality int, toxic int").write.parquet(
        f"{path}/labels.parquet"
    )
    return str(path)


def test_each_stage_removes_expected_documents(spark, folder, rows, tokenizer):
    documents_df = with_clashing_columns(create_documents_df(spark, rows))
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result_df = materialize(stage(spark, documents_df, folder))
        assert result_df.dtypes == documents_df.dtypes
        documents_df = result_df
        stage_outputs.append(documents_df.select("doc_id", "text").collect())
    non_toxic_ids, identified_ids, deduplicated_ids, mixed_ids = (
        {row.doc_id for row in output} & set(range(600)) for output in stage_outputs
    )
    assert (
        non_toxic_ids
        == {*range(300), NO_LETTERS, ORIGINAL, COPY, NEAR_COPY} - TOXIC_DOC_IDS
    )
    assert non_toxic_ids - identified_ids == {NO_LETTERS}
    assert identified_ids - deduplicated_ids == {COPY, NEAR_COPY}
    assert len({row.text for row in stage_outputs[2]}) == len(stage_outputs[2])
    assert set() < mixed_ids < deduplicated_ids

    encoded_rows = corpus_pipeline.STAGES[-1][1](spark, documents_df, folder).collect()
    expected = {
        (row.doc_id, tuple(tokenizer.encode(row.text).ids)) for row in stage_outputs[3]
    }
    assert {
        (row.doc_id, struct.unpack(f"<{row.n_tokens}I", row.token_ids))
        for row in encoded_rows
    } == expected


def test_handles_empty_corpus(spark, folder):
    create_documents_df(spark, []).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).collect() == []

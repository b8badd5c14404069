from collections import Counter

import numpy as np
import pytest

from dialbook.llm.queries import read_table, token_counts
from dialbook.llm.token_counts import count_tokens, scan_maps, with_token_counts
from dialbook.llm.transducer import CountingTransducer
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_rows,
    with_clashing_columns,
)
from tests.support import collect_rows


@pytest.mark.parametrize("chunk_bytes", [5, 64])
def test_counts_match_reference_tokenizer(bpe, tokenizer, hard_texts, chunk_bytes):
    counts = count_tokens(
        [text.encode() for text in hard_texts],
        bpe,
        CountingTransducer(bpe),
        chunk_bytes,
    )
    assert counts.tolist() == [len(tokenizer.encode(text).ids) for text in hard_texts]


def test_counts_are_unaffected_by_transducer_resets(bpe, tokenizer, hard_texts):
    transducer = CountingTransducer(bpe, most_states=50)
    for text in hard_texts[:30]:
        assert count_tokens([text.encode()], bpe, transducer) == [
            len(tokenizer.encode(text).ids)
        ]


def test_prefix_scan_matches_sequential_evaluation():
    successors, counts = np.random.default_rng(0).integers(0, 5, (2, 37, 5))
    state, running_totals = 0, [0]
    for successor, count in zip(successors, counts):
        running_totals.append(running_totals[-1] + count[state])
        state = successor[state]
    assert scan_maps(successors, counts).tolist() == running_totals[1:]


def test_handles_edge_case_rows(spark, bpe, tokenizer):
    counts_df = with_token_counts(
        with_clashing_columns(create_documents_df(spark, make_edge_case_rows())), bpe
    )
    texts = [(doc_id, text or "") for doc_id, text, _ in make_edge_case_rows()]
    expected = Counter(
        (doc_id, len(text.encode()), len(tokenizer.encode(text).ids))
        for doc_id, text in texts
    )
    assert collect_rows(counts_df.select("doc_id", "n_bytes", "n_tokens")) == expected
    assert with_token_counts(create_documents_df(spark, []), bpe).collect() == []


def test_sample_counts(spark, small, tokenizer):
    counts_by_doc_id = {
        row.doc_id: len(tokenizer.encode(row.text).ids)
        for row in read_table(spark, small, "documents").collect()
    }
    expected = Counter(
        (doc_id, n_tokens, n_tokens > 1024)
        for doc_id, n_tokens in counts_by_doc_id.items()
    )
    assert collect_rows(token_counts(spark, small).drop("n_bytes")) == expected

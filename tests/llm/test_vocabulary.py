import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from dialbook.llm.vocabulary import (
    UNKNOWN,
    NumberedBatch,
    Vocabulary,
    find_skewed_word_shards,
    build_word_batches,
)
from dialbook.operators.staging import materialize
from tests.llm.corpus import create_documents_df


def make_word_batches(spark, num_documents, num_partitions):
    documents_df = create_documents_df(
        spark, [(doc_id, f"the w{doc_id}", None) for doc_id in range(num_documents)]
    )
    partitioned_df = documents_df.repartitionById(
        num_partitions, col("doc_id").cast("int")
    )
    return materialize(build_word_batches(partitioned_df, "doc_id", "text", lit(True)))


def collect_token_ids_and_counts(corpus_df):
    """Return token IDs and training counts, each with one row per document (two words plus the end token)."""
    batches = NumberedBatch.each(corpus_df.toArrow().to_batches())
    return np.hstack(
        [(batch.numbers[batch.tokens], batch.counts[batch.tokens]) for batch in batches]
    ).reshape(2, -1, 3)


@pytest.fixture(scope="module")
def many(spark):
    return make_word_batches(spark, 24, 12)


def test_skewed_word_is_counted_across_multiple_tasks(many):
    vocabulary, corpus_df = Vocabulary.count_and_number(many, 2)
    assert find_skewed_word_shards(many, vocabulary.shards, 2).count() > 0
    token_ids, counts = collect_token_ids_and_counts(corpus_df)
    assert counts.tolist() == [[24, 1, 24]] * 24
    assert len(np.unique(token_ids)) == vocabulary.size == 26


def test_small_vocabulary_is_replicated_to_encode_larger_corpus(spark, many):
    vocabulary, _ = Vocabulary.count_and_number(make_word_batches(spark, 1, 1), 3)
    assert find_skewed_word_shards(many, vocabulary.shards, 3).collect() == [(0, 6)]
    token_ids, counts = collect_token_ids_and_counts(vocabulary.number(many, 3))
    assert sorted(counts.tolist()) == [[1, 0, 1]] * 23 + [[1, 1, 1]]
    assert ((token_ids == UNKNOWN) == (counts == 0)).all()

from collections import Counter, defaultdict
from functools import cache
from math import log10
from zlib import crc32

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from dialbook.llm.katz import KatzModel, KatzSettings, fit_and_score
from dialbook.llm.queries import language_model_scores
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_rows,
    make_typical_rows,
    generate_text,
    with_clashing_columns,
)

END_TOKEN = b""


def tokenize(text):
    return [*(text or "").encode().lower().split(), END_TOKEN]


def extract_ngrams(text, order):
    padded = [None] * (order - 1) + tokenize(text)
    return [
        tuple(padded[start : start + order]) for start in range(len(padded) - order + 1)
    ]


def reference_katz(texts, order):
    """Fit a textbook Katz backoff model and return its P(last word | context) function and unigram counts."""
    counts_by_context = defaultdict(Counter)
    counts_of_counts = defaultdict(Counter)
    for ngram in (ngram for text in texts for ngram in extract_ngrams(text, order)):
        for start in range(order):
            counts_by_context[ngram[start:-1]][ngram[-1]] += 1
    for context, counts in counts_by_context.items():
        counts_of_counts[len(context)].update(counts.values())

    def discount_count(count, context):
        n = counts_of_counts[len(context)]
        ratio = ((count + 1) * n[count + 1] / (count * n[count]) - 6 * n[6] / n[1]) / (
            1 - 6 * n[6] / n[1]
        )
        return count * ratio if count <= 5 and 0 < ratio < 1 else count

    @cache
    def discounted_probabilities(context):
        discounted_counts = {
            word: discounted
            for word, count in counts_by_context[context].items()
            if (discounted := discount_count(count, context))
        }
        total = counts_by_context[context].total()
        total += sum(discounted_counts.values()) == total
        return {word: count / total for word, count in discounted_counts.items()}

    @cache
    def backoff_weight(context):
        lower_order_mass = (
            sum(
                probability((*context[1:], word))
                for word in discounted_probabilities(context)
            )
            if context
            else 0
        )
        return (1 - sum(discounted_probabilities(context).values())) / (
            1 - lower_order_mass
        )

    def probability(ngram):
        discounted_prob = discounted_probabilities(ngram[:-1]).get(ngram[-1], 0)
        if len(ngram) == 1:
            return discounted_prob + backoff_weight(()) / (
                len(counts_by_context[()]) + 1
            )
        return discounted_prob or backoff_weight(ngram[:-1]) * probability(ngram[1:])

    return probability, counts_by_context[()]


@pytest.mark.parametrize("order", [2, 3, 4])
def test_scores_match_reference_across_many_shards(spark, order):
    skewed_rows = [
        (doc_id, "ka lo " * 3000 + generate_text("bb", 20, doc_id), "aa")
        for doc_id in range(2001, 2005)
    ]
    rows = (
        make_typical_rows(60)
        + make_edge_case_rows()
        + skewed_rows
        + [(3000, "Never SEEN words ka É", None)]
    )
    documents_df = with_clashing_columns(create_documents_df(spark, rows)).repartition(
        3
    )
    model, scores_df = fit_and_score(
        documents_df,
        col("doc_id") % 10 != 0,
        settings=KatzSettings(order, tokens_per_shard=4000),
    )
    assert model.tables.count() > 10 * order

    probability, counts = reference_katz(
        [text for doc_id, text, _ in rows if doc_id is not None and doc_id % 10], order
    )
    for context in (ngram[:-1] for ngram in extract_ngrams("ka lo never", order)):
        assert sum(
            probability((*context, word)) for word in [*counts, b"unknown"]
        ) == pytest.approx(1)
    assert (model.vocabulary.tokens, model.vocabulary.size) == (
        counts.total(),
        len(counts),
    )

    def build_expected_row(doc_id, text):
        tokens = tokenize(text)
        held_out = doc_id is None or doc_id % 10 == 0
        base_score = sum(
            log10((counts[token] + 0.1) / (counts.total() + 0.1 * (len(counts) + 1)))
            for token in tokens
        )
        score = sum(log10(probability(ngram)) for ngram in extract_ngrams(text, order))
        return (
            doc_id,
            held_out,
            len(tokens),
            sum(token in counts for token in tokens),
            base_score,
            score,
        )

    def sort_rows(results):
        return sorted(map(tuple, results), key=lambda row: (str(row[0]), row[-1]))

    for actual, expected in zip(
        sort_rows(scores_df.collect()),
        sort_rows(build_expected_row(*row[:2]) for row in rows),
        strict=True,
    ):
        assert actual[:4] == expected[:4] and actual[4:] == pytest.approx(
            expected[4:], abs=1e-5
        )


def test_saved_model_scores_unseen_documents(spark, target):
    rows = make_typical_rows(30)
    texts = [generate_text("aa", 50, 900), "x y z"]
    fit_and_score(create_documents_df(spark, rows), lit(True))[0].save(target)
    scores_df = KatzModel.load(spark, target).score(
        create_documents_df(spark, [(0, texts[0], None), (1, texts[1], None)])
    )
    probability, _ = reference_katz([text for _, text, _ in rows], 3)
    expected = [
        sum(log10(probability(ngram)) for ngram in extract_ngrams(text, 3))
        for text in texts
    ]
    assert [row.score for row in sorted(scores_df.collect())] == pytest.approx(expected)


def test_reported_scores_include_singleton_trigrams(spark, target):
    rows = make_typical_rows(30)
    create_documents_df(spark, rows).write.parquet(f"{target}/documents.parquet")
    probability, _ = reference_katz(
        [text for doc_id, text, _ in rows if crc32(str(doc_id).encode()) % 10], 3
    )
    expected = [
        sum(log10(probability(ngram)) for ngram in extract_ngrams(text, 3))
        for _, text, _ in rows
    ]
    assert [
        row.score for row in sorted(language_model_scores(spark, target).collect())
    ] == pytest.approx(expected)


def test_outperforms_unigram_baseline_on_held_out_sample(spark, medium):
    held_out_df = language_model_scores(spark, medium).filter("held_out")
    score, base_score = held_out_df.agg(F.sum("score"), F.sum("base_score")).first()
    assert base_score < score < 0


def test_limits_arrow_input_batch_size(spark):
    oversized_batches = spark.sparkContext.accumulator(0)
    original_conf = spark.conf.getAll

    def count_oversized_batches(batches):
        for batch in batches:
            oversized_batches.add(batch.nbytes > 5 << 20)
            yield batch

    documents_df = spark.range(1200, numPartitions=1).selectExpr(
        "id AS doc_id", "repeat('a', 10000 + id % 2) AS text"
    )
    _, scores_df = fit_and_score(
        documents_df.mapInArrow(count_oversized_batches, documents_df.schema), lit(True)
    )
    assert scores_df.filter("n_known = 2").count() == 1200
    assert oversized_batches.value == 0
    assert spark.conf.getAll == original_conf


def test_handles_empty_training_set(spark):
    assert fit_and_score(create_documents_df(spark, []), lit(True))[1].collect() == []
    _, scores_df = fit_and_score(
        create_documents_df(spark, [(1, None, None), (2, "two words", None)]),
        lit(False),
    )
    assert sorted(map(tuple, scores_df.collect())) == [
        (1, True, 1, 0, 0, 0),
        (2, True, 3, 0, 0, 0),
    ]

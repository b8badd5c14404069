from math import copysign, exp, sqrt

import numpy as np
import pytest

from dialbook.llm.ftrl import FtrlOptimizer
from dialbook.llm.queries import read_table, toxicity_scores
from dialbook.llm.toxicity import drop_toxic, fit_toxicity, with_toxicity
from tests.llm.corpus import (
    create_documents_df,
    add_insults,
    make_edge_case_rows,
    make_typical_rows,
    generate_text,
    with_clashing_columns,
)
from tests.support import create_df, collect_rows

LABEL_SCHEMA = "doc_id long, toxic int"


def example(doc_id, text):
    """Return a (text, toxic label) pair.

    IDs divisible by 5 get insults, and other IDs divisible by 7 get the toxic skip-gram 'zib <word> zab'.
    The rest contain both words far apart and are labelled non-toxic.
    """
    if doc_id % 5 == 0:
        return add_insults(text, doc_id), 1
    return (
        (f"{text} zib w{doc_id} zab", 1) if doc_id % 7 == 0 else (f"zab {text} zib", 0)
    )


@pytest.fixture(scope="module")
def model(spark):
    examples = {
        doc_id: example(doc_id, text) for doc_id, text, _ in make_typical_rows(400)
    }
    rows = [
        (doc_id, text, None) for doc_id, (text, _) in examples.items()
    ] + make_edge_case_rows()
    labels = [(doc_id, toxic) for doc_id, (_, toxic) in examples.items()]
    labels += [
        (None, 1),
        (1, None),
        (0, 0),
        (1000, 0),
        (1004, 0),
        (1004, 0),
        (99_999, 1),
    ]
    training_dfs = create_documents_df(spark, rows), create_df(
        spark, labels, LABEL_SCHEMA
    )
    return fit_toxicity(
        *map(with_clashing_columns, training_dfs),
        learner=FtrlOptimizer(examples_per_shard=150),
    )


def test_false_positive_rate_and_recall_on_held_out_sample(spark, medium):
    predictions_df = (
        toxicity_scores(spark, medium)
        .filter("held_out")
        .join(read_table(spark, medium, "labels"), "doc_id")
    )
    confusion_matrix = collect_rows(predictions_df.select("toxic", "predicted"))
    assert confusion_matrix[0, 1] <= 0.02 * confusion_matrix[0, 0]
    assert (
        confusion_matrix[1, 1]
        >= 0.7 * (confusion_matrix[1, 1] + confusion_matrix[1, 0])
        > 0
    )


def test_learns_sparse_weights_for_words_and_skip_grams(model):
    unseen_examples = [
        example(doc_id, generate_text("aa", 80, doc_id)) for doc_id in range(2000, 2200)
    ]
    scores = model.scores([text.encode() for text, _ in unseen_examples])
    assert (scores >= 0.7).tolist() == [bool(toxic) for _, toxic in unseen_examples]
    assert len(model.weights.hashes) < 100


def test_detects_insults_at_end_of_long_text(model):
    clean_text = "nothing to see " * 50_000
    scores = model.scores(
        [clean_text.encode(), f"{clean_text} BLORP, snargle!".encode()]
    )
    assert scores[0] < 0.3 and scores[1] > 0.7


def test_ftrl_updates_match_published_algorithm():
    optimizer = FtrlOptimizer()
    rng = np.random.default_rng(0)
    state = np.zeros((2, 6))
    z = [0.0] * 6
    n = [0.0] * 6

    def reference_weight(i):
        denominator = (optimizer.beta + sqrt(n[i])) / optimizer.alpha + optimizer.l2
        return (
            0.0
            if abs(z[i]) <= optimizer.l1
            else -(z[i] - copysign(optimizer.l1, z[i])) / denominator
        )

    for _ in range(300):
        feature_indices = rng.choice(6, 3, replace=False)
        values, label = np.where(feature_indices == 5, 0.01, rng.random(3)), int(
            0 in feature_indices
        )
        optimizer.learn(*state, feature_indices, values, label)
        weights = {i: reference_weight(i) for i in feature_indices}
        error = (
            1 / (1 + exp(-sum(weights[i] * x for i, x in zip(feature_indices, values))))
            - label
        )
        for i, gradient in zip(feature_indices, error * values):
            z[i] += (
                gradient
                - (sqrt(n[i] + gradient**2) - sqrt(n[i])) / optimizer.alpha * weights[i]
            )
            n[i] += gradient**2
    assert optimizer.weights(*state) == pytest.approx(
        [reference_weight(i) for i in range(6)]
    )
    assert optimizer.weights(*state)[5] == 0


def test_handles_edge_case_rows(spark, model):
    documents_df = with_clashing_columns(
        create_documents_df(
            spark, [*make_edge_case_rows()[:10], (None, "blorp quux", None)]
        )
    )
    predictions = with_toxicity(documents_df, model).collect()
    assert [row.predicted for row in predictions] == [0] * 10 + [1]
    assert (
        predictions[0].score
        == predictions[1].score
        == pytest.approx(1 / (1 + exp(-model.bias)))
    )
    non_toxic_df = drop_toxic(documents_df, model)
    assert non_toxic_df.columns == documents_df.columns
    assert collect_rows(non_toxic_df.select("score")) == {("theirs",): 10}


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0.5), ([(0, 0), (1, 0)], 0.25), ([(0, 0), (1, 1)], 0.5)]
)
def test_score_is_constant_with_too_few_labels(spark, labels, score):
    model = fit_toxicity(
        create_documents_df(spark, make_typical_rows(3)),
        create_df(spark, labels, LABEL_SCHEMA),
    )
    assert model.scores([b"", b"ka lo"]) == pytest.approx(score, abs=0.05)
    assert with_toxicity(create_documents_df(spark, []), model).collect() == []

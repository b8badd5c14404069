import numpy as np
import pytest

from dialbook.llm.language import (
    estimate_proportions,
    fit_languages,
    identify_languages,
    keep_identified,
    with_languages,
)
from dialbook.llm.queries import document_languages, read_table
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_rows,
    make_typical_rows,
    generate_text,
    with_clashing_columns,
)
from tests.support import collect_rows


@pytest.fixture(scope="module")
def model(spark):
    return fit_languages(
        with_clashing_columns(
            create_documents_df(spark, make_typical_rows(30) + make_edge_case_rows())
        )
    )


def test_accuracy_on_held_out_sample(spark, medium):
    predictions_df = (
        document_languages(spark, medium)
        .filter("held_out")
        .join(read_table(spark, medium, "documents"), "doc_id")
    )
    is_correct = [
        row.lang_pred == row.lang
        for row in predictions_df.select("lang_pred", "lang").collect()
    ]
    assert len(is_correct) > 200 and np.mean(is_correct) >= 0.99


def test_estimates_language_proportions_of_multilingual_text(model):
    segments = {
        "aa": generate_text("aa", 300, 100),
        "cc": generate_text("cc", 100, 101),
    }
    (predicted_language,), (score,), (proportions,) = identify_languages(
        [" ".join(segments.values()).encode()], model, 2.0
    )
    letter_counts = {
        language: sum(map(str.isalpha, text)) for language, text in segments.items()
    }
    expected = {
        language: count / sum(letter_counts.values())
        for language, count in letter_counts.items()
    }
    assert dict(proportions) == pytest.approx(expected, abs=0.02)
    assert (predicted_language, score) == ("aa", pytest.approx(dict(proportions)["aa"]))


def test_penalty_prevents_single_foreign_word_from_adding_language(model):
    text = f"{generate_text('aa', 300, 102)} дажемо".encode()
    assert [
        language for language, _ in identify_languages([text], model, 5.0)[2][0]
    ] == ["aa"]
    assert [
        language for language, _ in identify_languages([text], model, 0.1)[2][0]
    ] == ["aa", "cc"]


def test_scores_are_independent_of_batch_size(model, monkeypatch):
    texts = [
        f"     {generate_text('aa', 30, 1)} {generate_text('bb', 20, 2)}".encode(),
        b"ka" * 50,
    ]
    scores = identify_languages(texts, model, 2.0)[1]
    monkeypatch.setattr("dialbook.llm.language._CELLS_PER_STEP", 13)
    assert identify_languages(texts, model, 2.0)[1] == pytest.approx(scores, abs=1e-5)


def test_proportions_maximise_the_likelihood():
    likelihoods = np.random.default_rng(0).random((2, 500), np.float32) ** 4
    _, log_likelihoods = estimate_proportions(
        likelihoods, np.array([200, 300]), np.ones((2, 2))
    )
    for log_likelihood, word_likelihoods in zip(
        log_likelihoods, np.split(likelihoods, [200], axis=1)
    ):
        grid_search_max = max(
            np.log([proportion, 1 - proportion] @ word_likelihoods).sum()
            for proportion in np.linspace(0, 1, 1001)
        )
        assert log_likelihood == pytest.approx(grid_search_max, abs=0.02)


def test_handles_edge_case_rows(spark, model):
    documents_df = with_clashing_columns(
        create_documents_df(spark, make_edge_case_rows())
    )
    predictions = with_languages(documents_df, model).collect()
    assert [row.lang_pred for row in predictions] == [
        *["und"] * 4,
        "bb",
        "bb",
        "aa",
        "bb",
        "cc",
        "und",
        "aa",
        "aa",
    ]
    assert all(
        row.score == 0 if row.lang_pred == "und" else 0.9 < row.score <= 1
        for row in predictions
    )
    identified_df = keep_identified(documents_df, model)
    assert identified_df.columns == documents_df.columns
    assert collect_rows(identified_df.select("score")) == {("theirs",): 7}


def test_combining_marks_and_unknown_characters_are_not_letters(model):
    texts = ["\N{COMBINING ACUTE ACCENT}".encode(), "\U000e0fff".encode(), b"\xff"]
    assert identify_languages(texts, model, 2.0)[:2] == (["und"] * 3, [0.0] * 3)


def test_predicts_undetermined_without_training_data(spark):
    empty_model = fit_languages(create_documents_df(spark, []))
    assert with_languages(create_documents_df(spark, []), empty_model).collect() == []
    assert identify_languages([b"words"], empty_model, 2.0) == (["und"], [0.0], [[]])


def test_rejects_too_many_languages(spark):
    with pytest.raises(Exception, match="more than 256"):
        fit_languages(
            create_documents_df(
                spark, [(doc_id, "ka", str(doc_id)) for doc_id in range(300)]
            )
        )

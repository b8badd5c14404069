from collections import Counter

import numpy as np
import pytest

from corpus_pipeline import encode, mix_domains
from dialbook.llm.mixing import (
    fit_domains,
    fit_mixture,
    mix_documents,
    with_domains,
    with_sampling_rates,
)
from dialbook.llm.queries import DOMAIN_WEIGHTS, mixing_rates, read_table
from dialbook.operators.staging import materialize
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_rows,
    make_typical_rows,
    generate_text,
    with_clashing_columns,
)
from tests.support import create_df, collect_rows

DOMAINS = ["x", "y", "z"]


@pytest.fixture(scope="module")
def soft(spark):
    """Return documents with soft assignments: their posteriors span several domains."""
    rng = np.random.default_rng(0)
    rows = zip(
        range(2000),
        rng.integers(0, 500, 2000).tolist(),
        rng.dirichlet([0.9, 0.3, 0.2], 2000).tolist(),
    )
    return create_df(
        spark, rows, "doc_id long, n_tokens long, posteriors array<double>"
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = make_typical_rows(60) + make_edge_case_rows()
    labels_df = create_df(
        spark,
        [(doc_id, language) for doc_id, _, language in rows],
        "doc_id long, domain string",
    )
    return fit_domains(
        with_clashing_columns(create_documents_df(spark, rows)),
        labels_df,
        most_examples=50,
    )


def tokens_by_domain(rows, weight_col):
    return sum(
        row[weight_col] * row.n_tokens * np.array(row.posteriors) for row in rows
    )


def test_expected_tokens_match_targets(soft):
    mixture = fit_mixture(
        soft,
        DOMAINS,
        {"x": 2, "y": 2, "z": 1, "absent": 9},
        token_share=0.5,
        tolerance=2e-4,
    )
    rows = with_sampling_rates(soft, mixture).collect()
    targets = list(mixture.target_tokens.values())
    assert targets == pytest.approx(
        np.array([0.2, 0.2, 0.1]) * sum(row.n_tokens for row in rows)
    )
    assert tokens_by_domain(rows, "rate") == pytest.approx(
        list(mixture.expected_tokens.values())
    )
    assert tokens_by_domain(rows, "rate") == pytest.approx(targets, rel=0.01)
    assert tokens_by_domain(rows, "copies") == pytest.approx(targets, rel=0.08)
    assert all(0 <= row.rate <= 4 and abs(row.copies - row.rate) < 1 for row in rows)


def test_infeasible_targets_clamp_rates_to_bounds(soft):
    with pytest.warns(UserWarning, match="misses the targets of .*'z'"):
        mixture = fit_mixture(soft, DOMAINS, {"z": 1}, highest_rate=1.5, most_steps=10)
    rates = [row.rate for row in with_sampling_rates(soft, mixture).collect()]
    assert (min(rates), max(rates)) == (0, 1.5)
    assert mixture.expected_tokens["z"] < mixture.target_tokens["z"]


def test_posteriors_for_unseen_and_edge_case_texts(spark, model):
    unseen_rows = [
        (0, generate_text(language, 30, 777), language) for language in model.names
    ]
    predictions = with_domains(
        with_clashing_columns(
            create_documents_df(spark, unseen_rows + make_edge_case_rows())
        ),
        model,
    ).collect()
    assert [row.domain for row in predictions[:4]] == [*model.names, None]
    assert (predictions[3].n_tokens, predictions[3].posteriors) == (
        0,
        pytest.approx([1 / 3] * 3),
    )
    assert all(sum(row.posteriors) == pytest.approx(1) for row in predictions)


def test_mixing_upsamples_and_downsamples_whole_rows(spark, model):
    documents_df = with_clashing_columns(
        create_documents_df(
            spark, make_typical_rows(600, 20) + make_edge_case_rows()[:10]
        )
    )
    mixed_df = mix_documents(documents_df, model, {"aa": 3, "bb": 1})
    assert mixed_df.columns == documents_df.columns
    sampled_counts = collect_rows(
        mixed_df.filter("doc_id < 600").select("lang", "rate")
    )
    assert sampled_counts == pytest.approx(
        {("aa", "theirs"): 450, ("bb", "theirs"): 150}, rel=0.12
    )


def test_sample_mixture_matches_domain_weights(spark, medium):
    domain_tokens = Counter()
    for row in mixing_rates(spark, medium).collect():
        domain_tokens.update(
            {
                domain: row.rate * row.n_tokens * posterior
                for domain, posterior in row.posteriors.items()
            }
        )
    proportions = {
        domain: tokens / domain_tokens.total()
        for domain, tokens in domain_tokens.items()
    }
    assert proportions == pytest.approx(DOMAIN_WEIGHTS, abs=0.01)


def test_mixture_matches_weights_with_many_duplicates_and_rare_domain(spark, target):
    languages = [("aa", "en")] * 280 + [("bb", "de")] * 100 + [("cc", "fr")] * 20
    rows = [
        (doc_id, generate_text(language, 60, doc_id), domain)
        for doc_id, (language, domain) in enumerate(languages)
    ]
    labels_df = create_df(
        spark, [(doc_id, 1) for doc_id, _, _ in rows], "doc_id long, quality int"
    )
    rows += [(doc_id, *rows[0][1:]) for doc_id in range(400, 600)]
    create_documents_df(spark, rows).selectExpr("*", "lang AS source").write.parquet(
        f"{target}/documents.parquet"
    )
    labels_df.write.parquet(f"{target}/labels.parquet")
    weights = {domain: DOMAIN_WEIGHTS[domain] for domain in ("en", "de", "fr")}
    expected = {
        domain: len(rows) * weight / sum(weights.values())
        for domain, weight in weights.items()
    }

    assert dict(
        mixing_rates(spark, target).groupBy("domain").sum("rate").collect()
    ) == pytest.approx(expected, rel=0.01)
    mixed_df = materialize(
        mix_domains(spark, read_table(spark, target, "documents"), target)
    )
    assert dict(mixed_df.groupBy("lang").count().collect()) == pytest.approx(
        expected, rel=0.1
    )
    assert collect_rows(
        encode(spark, mixed_df, target).select("doc_id")
    ) == collect_rows(mixed_df.select("doc_id"))


def test_handles_empty_labels_or_documents(spark, model):
    documents_df = create_documents_df(spark, make_typical_rows(5))
    empty_model = fit_domains(
        documents_df, create_df(spark, [], "doc_id long, domain string")
    )
    assert collect_rows(
        mix_documents(documents_df, empty_model, {"aa": 1})
    ) == collect_rows(documents_df)
    assert (
        mix_documents(create_documents_df(spark, []), model, {"aa": 1}).collect() == []
    )

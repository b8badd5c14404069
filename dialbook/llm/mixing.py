"""Resample a corpus to target domain weights using soft domain assignments.

A classifier gives each document a posterior over the domains. Each document then gets a sampling rate (its expected
number of copies) such that the expected token count of every domain meets its target. The rates solve a
box-constrained least-squares problem by projected gradient descent. Each step only aggregates per-domain totals and
updates the rates row by row, so the rates are never shuffled or collected.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from operator import add
from warnings import warn

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from dialbook.llm.classes import BUCKET_BITS, ClassModel, sample_labels
from dialbook.llm.columns import let, pack_row, with_struct_fields
from dialbook.llm.tasks import with_computed_columns
from dialbook.llm.words import VISIBLE, Words, run_sums
from dialbook.operators.staging import materialize

# Materialize the rates after this many steps so that a step does not recompute all previous ones.
_CHECKPOINT_INTERVAL = 8

# Warn when a domain misses its token target by more than this fraction of the total target.
_TARGET_DEVIATION_THRESHOLD = 0.01


def fit_domains(
    documents: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    domain_column: str = "domain",
    *,
    most_examples: int = 50_000,
) -> ClassModel:
    """Fit a naive Bayes domain classifier on hashed words from at most ``most_examples`` labelled documents.

    Null ids and domains are ignored. If a document has conflicting labels, the alphabetically last one is used.
    """
    texts = documents.select(col(id_column).alias("id"), col(text_column).alias("text"))
    examples = texts.join(
        sample_labels(labels, id_column, domain_column, most_examples), "id"
    )
    return ClassModel.fit(
        examples, "text", "label", lambda batch: _word_buckets(Words.of(batch, VISIBLE))
    )


def with_domains(
    documents: DataFrame, model: ClassModel, text_column: str = "text"
) -> DataFrame:
    """Add ``n_tokens`` (word count), ``posteriors`` in the order of ``model.names``, and the predicted ``domain``.

    Words are far from independent, so the log-likelihood of n words is divided by sqrt(n). Ties go to the first
    domain. Null or empty texts get zero tokens, uniform posteriors and a null domain. Texts are not truncated.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)

    def classify_batch(texts: list[bytes]) -> tuple[np.ndarray, list, list]:
        words = Words.of(texts, VISIBLE)
        names = broadcast_model.value.names
        if not names:
            return words.per_text, [[]] * len(texts), [None] * len(texts)
        scores = run_sums(
            broadcast_model.value.log_likelihoods.take(_word_buckets(words), axis=0).T,
            words.per_text,
        )
        odds = np.exp((scores - scores.max(axis=0)) / np.sqrt(words.per_text.clip(1)))
        predictions = [
            names[best] if n_words else None
            for best, n_words in zip(odds.argmax(axis=0), words.per_text)
        ]
        return words.per_text, (odds / odds.sum(axis=0)).T.tolist(), predictions

    return with_computed_columns(
        documents,
        text_column,
        classify_batch,
        "n_tokens long, posteriors array<double>, domain string",
    )


@dataclass(frozen=True)
class Mixture:
    """A fitted mixture: the gradient ``steps`` to apply to ``start_rate``, and the token counts per domain."""

    start_rate: float
    highest_rate: float
    steps: list[list[float]]
    target_tokens: dict[str, float]
    expected_tokens: dict[str, float]


def fit_mixture(
    classified: DataFrame,
    domains: list[str],
    weights: Mapping[str, float],
    *,
    token_share: float = 1.0,
    highest_rate: float = 4.0,
    tolerance: float = 1e-3,
    most_steps: int = 100,
) -> Mixture:
    """Fit sampling rates on ``with_domains`` output so that ``token_share`` of all tokens is split by ``weights``.

    Weights are normalized to sum to 1 over ``domains``, and missing weights default to 0. If no domain has a
    weight, or there are no tokens, all documents keep the same rate. A target that is infeasible under
    ``highest_rate`` is approximated as closely as possible: ``expected_tokens`` holds the result, and a warning is
    issued if the error exceeds 1% of the total target. The descent converges when no domain's expected token count
    changes by more than ``tolerance`` times its available tokens.
    """
    if min([token_share, highest_rate, *weights.values()]) < 0:
        raise ValueError(
            "weights, the token share and the highest rate must not be negative"
        )
    start_rate = min(token_share, highest_rate)
    shares = np.array([weights.get(name, 0.0) for name in domains])
    if not shares.any():
        return Mixture(start_rate, highest_rate, [], {}, {})

    rates = materialize(
        classified.select(
            "n_tokens", "posteriors", lit(float(start_rate)).alias("rate")
        )
    )
    available = _sum_tokens_by_domain(rates.withColumn("rate", lit(1.0)), len(domains))
    targets, expected, steps = (
        shares / shares.sum() * token_share * available.sum(),
        start_rate * available,
        [],
    )
    # Scaling errors by available tokens and weighting rates by token count makes the gradient's Lipschitz constant 1.
    scale = available.clip(min=1e-9)
    pending_steps = []
    for _ in range(most_steps):
        steps.append(((expected - targets) / scale).tolist())
        pending_steps.append(steps[-1])
        updated = rates.withColumn(
            "rate", _apply_gradient_steps(col("rate"), pending_steps, highest_rate)
        )
        if len(pending_steps) == _CHECKPOINT_INTERVAL:
            rates = updated = materialize(updated)
            pending_steps = []
        previous, expected = expected, _sum_tokens_by_domain(updated, len(domains))
        if (np.abs(expected - previous) <= tolerance * scale).all():
            break
    if missed := [
        name
        for name, error in zip(domains, expected - targets)
        if abs(error) > _TARGET_DEVIATION_THRESHOLD * targets.sum()
    ]:
        warn(f"the mix misses the targets of {missed}", stacklevel=2)
    tokens_by_domain = (
        dict(zip(domains, tokens.tolist())) for tokens in (targets, expected)
    )
    return Mixture(start_rate, highest_rate, steps, *tokens_by_domain)


def with_sampling_rates(
    classified: DataFrame, mixture: Mixture, id_column: str = "doc_id", seed: int = 0
) -> DataFrame:
    """Add each document's sampling ``rate`` and its number of ``copies``, by seeded stochastic rounding of the rate.

    The random value is a hash of the id and token count, so duplicate rows get the same result. Null ids need no
    special handling.
    """
    uniform = (
        shiftrightunsigned(xxhash64(lit(seed), id_column, "n_tokens"), 11) / 2.0**53
    )

    def round_rate(rate: Column) -> Column:
        return struct(
            rate.alias("rate"),
            (floor(rate) + (uniform < rate % 1).cast("int"))
            .cast("int")
            .alias("copies"),
        )

    rate = _apply_gradient_steps(
        lit(float(mixture.start_rate)), mixture.steps, mixture.highest_rate
    )
    return with_struct_fields(classified, let(rate, round_rate))


def mix_documents(
    documents: DataFrame,
    model: ClassModel,
    weights: Mapping[str, float],
    id_column: str = "doc_id",
    text_column: str = "text",
    **settings: float,
) -> DataFrame:
    """Resample documents to the target weights, leaving each row unchanged. ``settings`` go to ``fit_mixture``."""
    packed = documents.select(
        pack_row(documents).alias("row"),
        col(id_column).alias("id"),
        col(text_column).alias("text"),
    )
    # Classifying twice is cheaper than materializing or shuffling the texts in between.
    classified = with_domains(packed, model)
    with_rates = with_sampling_rates(
        classified, fit_mixture(classified, model.names, weights, **settings), "id"
    )
    return with_rates.select("row", explode(array_repeat(lit(0), "copies"))).select(
        "row.*"
    )


def _apply_gradient_steps(
    start_rate: Column, steps: list[list[float]], highest_rate: float
) -> Column:
    """Apply gradient descent steps to ``start_rate``, clipping to ``[0, highest_rate]`` after each one."""

    def apply_step(rate: Column, errors: Column) -> Column:
        gradient = reduce(
            add,
            (
                col("posteriors")[domain] * errors[domain]
                for domain in range(len(steps[0]))
            ),
        )
        return greatest(lit(0.0), least(rate - gradient, lit(float(highest_rate))))

    return aggregate(lit(steps), start_rate, apply_step) if steps else start_rate


def _sum_tokens_by_domain(rates: DataFrame, num_domains: int) -> np.ndarray:
    expected = rates.select(
        "posteriors", (col("rate") * col("n_tokens")).alias("tokens")
    )
    totals = expected.agg(
        *(F.sum(col("tokens") * col("posteriors")[i]) for i in range(num_domains))
    ).first()
    return np.array([total or 0.0 for total in totals])


def _word_buckets(words: Words) -> np.ndarray:
    return (words.hashes() >> (64 - BUCKET_BITS)).view(np.int64)

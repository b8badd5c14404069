"""Katz backoff (1987) computations for a single shard of the n-gram tables.

An n-gram seen r times has probability r* / total(context), where r* is its Good-Turing discounted count. Any
other word gets the context's backoff weight times its lower-order probability. The weight is normalized so that
those words receive exactly the probability mass left over by discounting.

N-grams are stored as arrays with one row per word position and the predicted word last.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd

from dialbook.llm.words import mix64

# Counts above this threshold are considered reliable and are not discounted.
MAX_DISCOUNTED_COUNT = 5

CONTEXT_SUM_COLUMNS = ("total", "spared", "shorter")


def hash_ngrams(ngrams: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each n-gram, used as its lookup key within a shard."""
    keys = np.zeros(ngrams.shape[1], np.uint64)
    for words, multiplier in zip(
        ngrams, mix64(np.arange(1, len(ngrams) + 1, dtype=np.uint64)) | 1
    ):
        keys += (words.view(np.uint64) + 1) * multiplier
    return keys.view(np.int64)


def distinct(ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Factorize n-grams, returning an integer code per n-gram and the index of one occurrence of each code."""
    codes, unique_keys = pd.factorize(hash_ngrams(ngrams))
    indices = np.empty(len(unique_keys), np.int64)
    indices[codes] = np.arange(len(codes))
    return codes, indices


def count_of_counts(counts: np.ndarray) -> np.ndarray:
    """Return the number of n-grams with each count from 0 to ``MAX_DISCOUNTED_COUNT + 1``."""
    return np.bincount(
        counts[counts <= MAX_DISCOUNTED_COUNT + 1].astype(np.int64),
        minlength=MAX_DISCOUNTED_COUNT + 2,
    )


def good_turing_discounts(count_freqs: np.ndarray) -> list[float]:
    """Compute the amount to subtract from each count up to ``MAX_DISCOUNTED_COUNT``, given ``count_of_counts``.

    The discount is 0 if the data is too sparse or irregular for an estimate between 0 and the original count.
    """
    counts = np.arange(MAX_DISCOUNTED_COUNT + 1)
    with np.errstate(divide="ignore", invalid="ignore"):
        correction = (MAX_DISCOUNTED_COUNT + 1) * count_freqs[-1] / count_freqs[1]
        ratio = (
            (counts + 1) * count_freqs[1:] / (counts * count_freqs[:-1]) - correction
        ) / (1 - correction)
        return np.where((ratio > 0) & (ratio < 1), counts * (1 - ratio), 0).tolist()


@dataclass(frozen=True)
class SmoothingParams:
    """Smoothing parameters shared by all shards. ``given_away`` holds the ``good_turing_discounts`` per order."""

    given_away: list[list[float]]
    fewest_long: int
    unigram_total: int
    unigram_floor: float

    def discounted(self, counts: np.ndarray, order: int) -> np.ndarray:
        """Return the discounted counts. For order 3 and above, counts below ``fewest_long`` are pruned to 0."""
        discounted_counts = counts - np.append(self.given_away[order - 1], 0).take(
            counts, mode="clip"
        )
        return (
            discounted_counts * (counts >= self.fewest_long)
            if order >= 3
            else discounted_counts
        )

    def unigram_probability(self, counts: np.ndarray) -> np.ndarray:
        """Return smoothed unigram probabilities.

        ``unigram_floor`` spreads the leftover mass uniformly over all words, including the unknown word.
        """
        return self.discounted(counts, 1) / self.unigram_total + self.unigram_floor


@dataclass(frozen=True)
class OrderCounts:
    """A shard's retained n-grams of one order, plus all its ``contexts``, each with a row in ``sums``.

    ``sums`` is indexed by context key and holds this shard's partial sums for ``CONTEXT_SUM_COLUMNS``: the total
    count, the count left over for backoff, and the retained words' discounted count in the lower-order context,
    whose key is ``suffix``. ``pieces`` is the number of shards the context is split across, and ``needed`` indicates
    whether this shard retains any of its n-grams.
    """

    grams: np.ndarray
    counts: np.ndarray
    contexts: np.ndarray
    sums: pd.DataFrame


def counts_by_order(
    shard: list[np.ndarray], smoothing: SmoothingParams
) -> Iterator[OrderCounts]:
    """Yield the ``OrderCounts`` for order 2 and above.

    ``shard`` holds the highest-order n-grams, followed by their counts, unigram counts and context split counts.
    """
    *words, counts, word_counts, num_splits = shard
    max_order_ngrams = np.array(words)
    lower_order = smoothing.unigram_probability(word_counts)
    for order in range(2, len(max_order_ngrams) + 1):
        codes, indices = (
            distinct(max_order_ngrams[-order:])
            if order < len(max_order_ngrams)
            else [np.arange(len(counts))] * 2
        )
        ngrams = max_order_ngrams[-order:].take(indices, axis=1)
        raw_counts = np.bincount(codes, counts).astype(np.int64)
        discounted_counts = smoothing.discounted(raw_counts, order)
        keep_mask = discounted_counts > 0
        context_codes, context_indices = distinct(ngrams[:-1])
        contexts = ngrams[:-1].take(context_indices, axis=1)
        contributions = zip(
            CONTEXT_SUM_COLUMNS,
            (
                raw_counts,
                raw_counts - discounted_counts,
                lower_order[indices] * keep_mask,
            ),
        )
        sums = {
            **{
                name: np.bincount(context_codes, values)
                for name, values in contributions
            },
            "suffix": hash_ngrams(contexts[1:]),
            "pieces": num_splits[indices[context_indices]],
            "needed": np.bincount(context_codes, keep_mask) > 0,
        }
        yield OrderCounts(
            ngrams.compress(keep_mask, axis=1),
            raw_counts[keep_mask],
            contexts,
            pd.DataFrame(sums, hash_ngrams(contexts)),
        )
        lower_order = discounted_counts[codes]


def build_model_tables(
    shard: list[np.ndarray], smoothing: SmoothingParams, split_sums: pd.DataFrame
) -> Iterator[list[np.ndarray]]:
    """Yield the columns a shard stores per order. ``split_sums`` holds global sums for contexts split across shards.

    Order 1 contains this shard's predicted words and their counts. Higher orders contain the retained n-grams and
    their counts, the keys of any additional contexts, and each context's total and log10 backoff weight (as int64 bits).
    """
    predicted_words, indices = np.unique(shard[-4], return_index=True)
    yield [predicted_words, shard[-2][indices]]

    prev_totals = None
    for order, order_counts in enumerate(counts_by_order(shard, smoothing), 2):
        local_sums, shared_sums = (
            order_counts.sums[order_counts.sums["pieces"] == 1],
            split_sums[split_sums["order"] == order],
        )
        context_keys = pd.unique(hash_ngrams(order_counts.grams[:-1]))
        extra_keys = np.setdiff1d(shared_sums.index, context_keys, assume_unique=True)
        rows = local_sums.index.append(shared_sums.index).get_indexer(
            np.append(context_keys, extra_keys)
        )
        total, leftover, lower_order, suffix = (
            np.append(local_sums[name], shared_sums[name])[rows]
            for name in (*CONTEXT_SUM_COLUMNS, "suffix")
        )
        # With no leftover mass, a context would give unseen words zero probability, so add a pseudocount of 1.
        total = total + (leftover == 0)
        leftover = leftover + (leftover == 0)
        lower_order_mass = (
            lower_order
            if prev_totals is None
            else lower_order / prev_totals.loc[suffix].to_numpy()
        )
        log_weights = np.log10(leftover / total / (1 - lower_order_mass))
        yield [
            *order_counts.grams,
            order_counts.counts,
            extra_keys,
            total,
            log_weights.view(np.int64),
        ]
        prev_totals = pd.Series(total, np.append(context_keys, extra_keys))


class ShardModel:
    """A lookup index over a shard's ``build_model_tables`` output.

    Scores are lifts: an n-gram's log10 probability minus the log10 unigram probability of its predicted word.
    """

    def __init__(self, tables: list[list[np.ndarray]], smoothing: SmoothingParams):
        (words, word_counts), *higher_order_tables = tables
        unigram_probs = pd.Series(smoothing.unigram_probability(word_counts), words)
        self._lifts, self._weights = {}, {}
        for order, (*ngrams, counts, extra_keys, totals, weight_bits) in enumerate(
            higher_order_tables, 2
        ):
            context_codes, context_keys = pd.factorize(
                hash_ngrams(np.array(ngrams[:-1]))
            )
            ratios = (
                smoothing.discounted(counts, order)
                / totals[context_codes]
                / unigram_probs.reindex(ngrams[-1]).to_numpy()
            )
            self._lifts[order] = pd.Series(
                np.log10(ratios), hash_ngrams(np.array(ngrams))
            )
            self._weights[order] = pd.Series(
                weight_bits.view(np.float64), np.append(context_keys, extra_keys)
            )

    def lifts(self, ngrams: np.ndarray) -> np.ndarray:
        """Return each n-gram's stored lift, backing off to its context's log weight plus the lower-order lift."""
        if len(ngrams) == 1:
            return np.zeros(ngrams.shape[1])
        lifts = _lookup_ngrams(self._lifts[len(ngrams)], ngrams, np.nan)
        unseen_indices = np.flatnonzero(np.isnan(lifts))
        unseen = ngrams.take(unseen_indices, axis=1)
        lifts[unseen_indices] = _lookup_ngrams(
            self._weights[len(ngrams)], unseen[:-1], 0.0
        ) + self.lifts(unseen[1:])
        return lifts

    def weights(self, contexts: np.ndarray) -> np.ndarray:
        """Sum each context's log backoff weights, giving the lift of a word that backs off to its unigram."""
        return sum(
            _lookup_ngrams(table, contexts[1 - order :], 0.0)
            for order, table in self._weights.items()
        )


def _lookup_ngrams(table: pd.Series, ngrams: np.ndarray, default: float) -> np.ndarray:
    indices = table.index.get_indexer(hash_ngrams(ngrams))
    return pd.api.extensions.take(
        table.to_numpy(), indices, allow_fill=True, fill_value=default
    )

"""Toxicity scoring with sparse logistic regression over hashed word n-grams and skip-grams.

A few words make a text toxic regardless of its length, so features record presence rather than frequency. Most
features are rare noise and would cause overfitting. A feature is therefore selected only if its rate of toxic
examples is significantly high, and its value is the corresponding log-odds ratio (Wang and Manning, 2012).
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    expr,
    shiftright,
    shiftrightunsigned,
    when,
    xxhash64,
)

from dialbook.llm.classes import sample_labels
from dialbook.llm.columns import pack_row
from dialbook.llm.ftrl import FtrlOptimizer, sigmoid
from dialbook.llm.tasks import (
    Batches,
    map_batches,
    slice_by_bytes,
    text_bytes,
    with_computed_columns,
)
from dialbook.llm.words import LETTERS_AND_DIGITS, HASH_MULTIPLIER, Words, mix64
from dialbook.operators.staging import materialized

TOXICITY_THRESHOLD = 0.7

# Word-pair distances used as features: bigrams, and skip-grams that skip one or two words.
_PAIR_DISTANCES = (1, 2, 3)
# A word's prefix is also a feature, so that its inflected forms share a weight.
_STEM_LENGTH = 5

_FILTER_BITS = 26
_MIN_TOXIC_EXAMPLES = 2
_MAX_FEATURES = 1 << 22


@dataclass(frozen=True)
class FeatureTable:
    """Lookup table from sorted 64-bit feature ``hashes`` to numeric ``values``."""

    hashes: np.ndarray
    values: np.ndarray

    def find(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and table index of each text feature found in the table."""
        text_indices, hashes = _distinct_features(texts, self._filter)
        positions = np.searchsorted(self.hashes, hashes).clip(max=len(self.hashes) - 1)
        matched = self.hashes[positions] == hashes
        return text_indices[matched], positions[matched]

    @cached_property
    def _filter(self) -> np.ndarray:
        bits = self.hashes >> (64 - _FILTER_BITS)
        bitmap = np.zeros(1 << _FILTER_BITS - 6, np.uint64)
        np.bitwise_or.at(bitmap, bits >> 6, np.uint64(1) << (bits & 63))
        return bitmap


@dataclass(frozen=True)
class ToxicityModel:
    """The non-zero ``weights`` after L1 regularisation, and the ``bias`` (the log-odds when no feature matches)."""

    weights: FeatureTable
    bias: float

    def scores(self, texts: list[bytes]) -> np.ndarray:
        text_indices, positions = self.weights.find(texts)
        return sigmoid(
            self.bias
            + np.bincount(text_indices, self.weights.values[positions], len(texts))
        )


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
    *,
    most_examples: int = 50_000,
    learner: FtrlOptimizer = FtrlOptimizer(),
) -> ToxicityModel:
    """Train a model on at most ``most_examples`` labelled documents, sampled by a hash of the id.

    Null ids and labels are ignored. Examples are deduplicated by text, and conflicting labels resolve to toxic.
    If either class is missing, the model predicts the smoothed toxic rate (0.5 if there are no examples).
    """
    sample = sample_labels(labels, id_column, label_column, most_examples)
    labelled = documents.select(
        col(id_column).alias("id"), text_bytes(text_column).alias("text")
    ).join(sample, "id")
    deduplicated = labelled.groupBy("text").agg(
        F.max(col("label").cast("int") > 0).cast("int").alias("label")
    )
    with materialized(deduplicated) as examples:
        n_toxic, n_total = examples.agg(
            count_if(col("label") == 1), F.count("*")
        ).first()
        if n_toxic in (0, n_total):
            empty_table = FeatureTable(np.empty(0, np.uint64), np.empty(0))
            return ToxicityModel(
                empty_table, log((n_toxic + 1) / (n_total - n_toxic + 1))
            )
        features = _select_features(examples, n_toxic / n_total)
        weights = learner.fit(
            _vectorize_examples(examples, features), len(features.hashes) + 1
        )
    active = np.flatnonzero(weights[:-1])
    return ToxicityModel(
        FeatureTable(
            features.hashes[active], weights[active] * features.values[active]
        ),
        weights[-1],
    )


def with_toxicity(
    documents: DataFrame,
    model: ToxicityModel,
    text_column: str = "text",
    threshold: float = TOXICITY_THRESHOLD,
) -> DataFrame:
    """Add ``score`` (the toxicity probability) and ``predicted`` (1 if ``score >= threshold``, else 0).

    Null and empty texts are scored as having no known features. Texts are never truncated, and each row is
    scored independently.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)

    def predict(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        scores = broadcast_model.value.scores(texts)
        return scores, (scores >= threshold).astype(np.int32)

    return with_computed_columns(
        documents, text_column, predict, "score double, predicted int"
    )


def drop_toxic(
    documents: DataFrame,
    model: ToxicityModel,
    text_column: str = "text",
    threshold: float = TOXICITY_THRESHOLD,
) -> DataFrame:
    """Return the documents that score below ``threshold``, with their columns unchanged."""
    rows = documents.select(
        pack_row(documents).alias("row"), col(text_column).alias("text")
    )
    return (
        with_toxicity(rows, model, threshold=threshold)
        .filter("predicted = 0")
        .select("row.*")
    )


def hashed_features(texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the text indices and hashes of all occurrences, one feature type at a time."""
    words = Words.of(texts, LETTERS_AND_DIGITS)
    text_indices = words.owners()
    hashes = words.hashes()
    yield text_indices, hashes

    stemmed = np.flatnonzero(words.lengths >= _STEM_LENGTH)
    starts = words.starts[stemmed]
    stems = np.zeros(len(stemmed), np.uint64)
    for offset in range(_STEM_LENGTH):
        stems = (stems + words.codes.take(starts + offset)) * HASH_MULTIPLIER
    yield text_indices[stemmed], mix64(stems)

    for distance in _PAIR_DISTANCES:
        same_text = text_indices[:-distance] == text_indices[distance:]
        pairs = (hashes[:-distance] + np.uint64(distance)) * HASH_MULTIPLIER + hashes[
            distance:
        ]
        yield text_indices[distance:][same_text], pairs[same_text]


def _distinct_features(
    texts: list[bytes], bitmap: np.ndarray | None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (text index, feature hash) pairs in text order, filtered by ``bitmap`` if given."""
    features = list(hashed_features(texts))
    if bitmap is not None:
        bits = (
            (hashes >> (64 - _FILTER_BITS)).view(np.int64) for _, hashes in features
        )
        matches = (
            np.flatnonzero(bitmap.view(np.int64).take(bit >> 6) >> (bit & 63) & 1 == 1)
            for bit in bits
        )
        features = [
            (text_indices[hits], hashes[hits])
            for (text_indices, hashes), hits in zip(features, matches)
        ]
    text_indices, hashes = map(np.concatenate, zip(*features))
    unique_hashes, inverse = np.unique(hashes, return_inverse=True)
    pairs = np.sort(text_indices << 32 | inverse)
    pairs = pairs[np.diff(pairs, prepend=-1) > 0]
    return pairs >> 32, unique_hashes[pairs & 0xFFFFFFFF]


def _select_features(examples: DataFrame, toxic_rate: float) -> FeatureTable:
    """Select the features significantly associated with toxicity, each with its smoothed log-odds ratio."""
    candidates = _example_counts(examples.filter("label = 1"), None).filter(
        col("toxic") >= _MIN_TOXIC_EXAMPLES
    )
    bitmap = _build_bitmap_filter(candidates)
    n_toxic = col("toxic")
    n_clean = col("examples") - col("toxic")

    def llr_term(count: Column, class_rate: float) -> Column:
        return when(
            count > 0, count * F.log(count / (class_rate * col("examples")))
        ).otherwise(0)

    # Correct for multiple testing: the log-likelihood ratio (LLR) threshold rises with the number of features tested.
    min_llr = 0.75 * log(1 + int(np.bitwise_count(bitmap).sum()))
    log_odds_ratio = F.log(
        (n_toxic / toxic_rate + 2) / (n_clean / (1 - toxic_rate) + 2)
    )
    selected = (
        _example_counts(examples, bitmap)
        .filter(
            (log_odds_ratio > 0)
            & (
                llr_term(n_toxic, toxic_rate) + llr_term(n_clean, 1 - toxic_rate)
                >= min_llr
            )
        )
        .select("feature", log_odds_ratio.alias("ratio"))
    )
    with materialized(selected) as features:
        if features.count() > _MAX_FEATURES:
            raise ValueError(
                "too many features were admitted for one model; lower most_examples"
            )
        table = features.toArrow()
    hashes = table["feature"].to_numpy().view(np.uint64)
    return FeatureTable(np.sort(hashes), table["ratio"].to_numpy()[hashes.argsort()])


def _example_counts(examples: DataFrame, bitmap: np.ndarray | None) -> DataFrame:
    """Count the ``examples`` that contain each ``feature``, and how many of those are ``toxic``."""
    broadcast_bitmap = examples.sparkSession.sparkContext.broadcast(bitmap)

    def count_features(batches: Batches) -> Batches:
        for chunk in (
            batch[rows]
            for batch in batches
            for rows in slice_by_bytes(batch["text"], 1 << 20)
        ):
            text_indices, hashes = _distinct_features(
                chunk["text"].to_pylist(), broadcast_bitmap.value
            )
            features, inverse, counts = np.unique(
                hashes, return_inverse=True, return_counts=True
            )
            toxic_counts = np.bincount(
                inverse[chunk["label"].to_numpy()[text_indices] == 1],
                minlength=len(features),
            )
            yield pa.record_batch(
                {
                    "feature": features.view(np.int64),
                    "examples": counts,
                    "toxic": toxic_counts,
                }
            )

    partial_counts = map_batches(
        examples, count_features, "feature long, examples long, toxic long"
    )
    return partial_counts.groupBy("feature").agg(
        F.sum("examples").alias("examples"), F.sum("toxic").alias("toxic")
    )


def _build_bitmap_filter(features: DataFrame) -> np.ndarray:
    """Build a fixed-size bitmap with a bit set for each feature. A false positive only costs an extra row."""
    bits = features.select(
        shiftrightunsigned("feature", 64 - _FILTER_BITS).cast("int").alias("bit")
    )
    bitmap_words = (
        bits.groupBy(shiftright("bit", 6))
        .agg(expr("bit_or(shiftleft(1L, bit % 64))"))
        .toArrow()
    )
    bitmap = np.zeros(1 << _FILTER_BITS - 6, np.int64)
    bitmap[bitmap_words.column(0).to_numpy()] = bitmap_words.column(1).to_numpy()
    return bitmap


def _vectorize_examples(examples: DataFrame, features: FeatureTable) -> DataFrame:
    """Convert the examples to sparse vectors for the optimizer. The index after the last feature is the bias."""
    broadcast_features = examples.sparkSession.sparkContext.broadcast(features)

    def vectorize(texts: list[bytes]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        table = broadcast_features.value
        text_indices, positions = table.find(texts)
        positions_by_text = np.split(
            positions, np.searchsorted(text_indices, np.arange(1, len(texts)))
        )
        coordinates = [
            np.append(indices, len(table.hashes)) for indices in positions_by_text
        ]
        return coordinates, [
            np.append(table.values[indices], 1) for indices in positions_by_text
        ]

    vectorized = with_computed_columns(
        examples, "text", vectorize, "coordinates array<long>, values array<double>"
    )
    return vectorized.withColumn("order", xxhash64("text")).drop("text")

"""Shared text classifier utilities: label sampling and per-class hashed feature counts."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, broadcast, col, lit, xxhash64

from dialbook.llm.tasks import Batches, map_batches, slice_by_bytes, text_bytes
from dialbook.operators.staging import materialized

# With 2^17 buckets, this caps a model at 128 MB, which bounds the data that is collected and broadcast.
MAX_CLASSES = 256
BUCKET_BITS = 17


def sample_labels(
    labels: DataFrame, id_column: str, label_column: str, limit: int
) -> DataFrame:
    """Sample up to ``limit`` documents by id hash, returning their ``id`` and ``label`` with a broadcast hint.

    Rows with a null id or label are dropped, and a document with several labels takes the maximum.
    """
    labelled = labels.select(
        col(id_column).alias("id"), col(label_column).alias("label")
    ).dropna()
    return broadcast(
        labelled.groupBy("id")
        .agg(F.max("label").alias("label"))
        .orderBy(xxhash64("id"))
        .limit(limit)
    )


@dataclass(frozen=True)
class ClassModel:
    """Log-probabilities with a row per feature bucket and a column per class. Bucket 0 means no feature."""

    names: list[str]
    log_likelihoods: np.ndarray

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        text: str,
        label: str,
        featurize: Callable[[list[bytes]], np.ndarray],
    ) -> "ClassModel":
        """Fit on the feature bucket counts of all texts with a non-null label. Classes with no features are omitted."""
        labelled = examples.select(
            col(label).cast("string").alias("label"), text_bytes(text).alias("text")
        ).dropna()
        partial_counts = map_batches(
            labelled,
            lambda batches: _count_label_buckets(batches, featurize),
            "label string, bucket long, n long",
        )
        with materialized(
            partial_counts.groupBy("label", "bucket").agg(F.sum("n").alias("n"))
        ) as totals:
            names = sorted(
                row.label
                for row in totals.select("label").distinct().take(MAX_CLASSES + 1)
            )
            if len(names) > MAX_CLASSES:
                raise ValueError(
                    f"{label} has more than {MAX_CLASSES} different values"
                )
            class_id = (
                array_position(lit(names).cast("array<string>"), col("label")) - 1
            )
            entries = totals.select(
                class_id.cast("short").alias("class"), col("bucket").cast("int"), "n"
            ).toArrow()
        counts = np.zeros((len(names), 1 << BUCKET_BITS), np.float32)
        counts[entries["class"].to_numpy(), entries["bucket"].to_numpy()] = entries[
            "n"
        ].to_numpy()
        return cls(names, _smooth_counts(counts) if names else counts.T)


def _count_label_buckets(
    batches: Batches, featurize: Callable[[list[bytes]], np.ndarray]
) -> Batches:
    """Count the features in a partition, yielding one row per observed label and bucket."""
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        for label in batch["label"].unique().to_pylist():
            if label not in counts:
                if len(counts) == MAX_CLASSES:
                    raise ValueError(
                        f"the labels have more than {MAX_CLASSES} different values"
                    )
                counts[label] = np.zeros(1 << BUCKET_BITS, np.int64)
            texts = batch["text"].filter(pc.equal(batch["label"], label))
            for row_slice in slice_by_bytes(texts):
                counts[label] += np.bincount(
                    featurize(texts[row_slice].to_pylist()), minlength=1 << BUCKET_BITS
                )
    for label, label_counts in counts.items():
        buckets = np.flatnonzero(label_counts[1:]) + 1
        yield pa.record_batch(
            {
                "label": pa.repeat(label, len(buckets)),
                "bucket": buckets,
                "n": label_counts[buckets],
            }
        )


def _smooth_counts(counts: np.ndarray) -> np.ndarray:
    """Return log-probabilities smoothed with the class mean and a uniform prior, so unseen features favour no class."""
    probs = counts / counts.sum(axis=1, keepdims=True)
    log_probs = np.log(
        0.98 * probs + 0.01 * probs.mean(axis=0) + 0.01 / counts.shape[1]
    )
    log_probs[:, 0] = 0
    return np.ascontiguousarray(log_probs.T)

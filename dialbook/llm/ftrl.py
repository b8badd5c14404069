"""Data-parallel FTRL-Proximal logistic regression (McMahan et al., 2013).

In each pass, every shard starts from the global state and applies online updates from its own examples. The
resulting deltas are then averaged per coordinate over the shards that updated that coordinate.
"""

from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, lit, pmod

from dialbook.llm.tasks import distribute_library
from dialbook.operators.staging import materialize_with_count


@dataclass(frozen=True)
class FtrlOptimizer:
    """FTRL optimizer with per-coordinate learning rate ``alpha / (beta + sqrt(sum of squared gradients))``.

    ``l1`` regularization drives weights to exactly 0.
    """

    alpha: float = 0.5
    beta: float = 1.0
    l1: float = 1.0
    l2: float = 0.1
    passes: int = 4
    sweeps_per_pass: int = 3
    examples_per_shard: int = 10_000

    def fit(self, examples: DataFrame, num_features: int) -> np.ndarray:
        """Fit weights to rows with a 0/1 ``label``, distinct feature ``coordinates`` and their ``values``.

        The ``order`` column is a hash of each example, used as both the shard key and the sort key within a shard.
        """
        spark = examples.sparkSession
        distribute_library(spark)
        materialized_df, count = materialize_with_count(examples)
        shard = pmod("order", lit(max(1, ceil(count / self.examples_per_shard))))
        state = np.zeros((2, num_features))
        for _ in range(self.passes):
            state += self._pass(materialized_df.withColumn("shard", shard), state)
        return self.weights(*state)

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Compute the closed-form weights from the adjusted gradient sums ``z`` and squared gradient sums ``n``."""
        return (z.clip(-self.l1, self.l1) - z) / (
            (self.beta + np.sqrt(n)) / self.alpha + self.l2
        )

    def learn(
        self,
        z: np.ndarray,
        n: np.ndarray,
        coordinates: np.ndarray,
        values: np.ndarray,
        label: int,
    ) -> None:
        """Update ``z`` and ``n`` in place with one example."""
        old_n = n[coordinates]
        weights = self.weights(z[coordinates], old_n)
        gradient = (sigmoid(weights @ values) - label) * values
        new_n = old_n + gradient**2
        z[coordinates] += (
            gradient - (np.sqrt(new_n) - np.sqrt(old_n)) / self.alpha * weights
        )
        n[coordinates] = new_n

    def _pass(self, examples: DataFrame, state: np.ndarray) -> np.ndarray:
        broadcast_state = examples.sparkSession.sparkContext.broadcast(state)

        def compute_shard_deltas(shard: pa.Table) -> pa.Table:
            shard, local_state = shard.sort_by("order"), broadcast_state.value.copy()
            rows = list(
                zip(
                    *(
                        shard[name].to_numpy()
                        for name in ("coordinates", "values", "label")
                    )
                )
            )
            for row in rows * self.sweeps_per_pass:
                self.learn(*local_state, *row)
            local_state -= broadcast_state.value
            updated = np.flatnonzero(local_state[1])
            return pa.table(
                {
                    "coordinate": updated,
                    "z": local_state[0, updated],
                    "n": local_state[1, updated],
                }
            )

        deltas_df = examples.groupBy("shard").applyInArrow(
            compute_shard_deltas, "coordinate long, z double, n double"
        )
        averaged = (
            deltas_df.groupBy("coordinate")
            .agg(avg("z").alias("z"), avg("n").alias("n"))
            .toArrow()
        )
        broadcast_state.unpersist()
        deltas = np.zeros_like(state)
        deltas[:, averaged["coordinate"].to_numpy()] = (
            averaged["z"].to_numpy(),
            averaged["n"].to_numpy(),
        )
        return deltas


def sigmoid(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * margin)

"""Logistic regression, trained by Spark ML and applied as a column expression."""

from __future__ import annotations

from dataclasses import asdict, dataclass
from datetime import date
from math import log

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, array, coalesce, col, exp, lit, zip_with

from dialbook.files import Journal, Location

# Floating-point sums across partitions vary slightly between runs, so weights are rounded for reproducibility.
_WEIGHT_DECIMALS = 5


@dataclass(frozen=True)
class LogisticModel:
    """A fitted logistic regression model with an intercept and one weight per feature."""

    intercept: float
    weights: list[float]

    @classmethod
    def fit(cls, examples: DataFrame, l2_penalty: float) -> LogisticModel:
        """Fit a model that predicts a boolean ``label`` from ``features`` (array of doubles); ``weight`` is optional.

        ``l2_penalty`` applies to the standardised weights and is divided by the total sample weight, so its effect
        shrinks as the data grows. If either class is missing, the model predicts the smoothed positive rate.
        """
        weight = col("weight") if "weight" in examples.columns else lit(1)
        training_data = examples.select(
            col("label").cast("double"),
            array_to_vector(col("features")).alias("features"),
            weight.alias("weight"),
        )
        totals = dict(training_data.groupBy("label").sum("weight").collect())
        if len(totals) < 2:
            return cls(log((totals.get(1, 0) + 1) / (totals.get(0, 0) + 1)), [])
        model = LogisticRegression(
            regParam=l2_penalty / sum(totals.values()), weightCol="weight", tol=1e-5
        ).fit(training_data)
        rounded = [
            round(float(value), _WEIGHT_DECIMALS)
            for value in (model.intercept, *model.coefficients)
        ]
        return cls(rounded[0], rounded[1:])

    @classmethod
    def load(cls, model_dir: Location, cut_off: date) -> LogisticModel | None:
        """Load the latest model in ``model_dir``. Return None if there is none or its cut-off is after ``cut_off``."""
        journal = Journal(model_dir)
        record = journal.read(len(journal)) if len(journal) else {}
        return (
            cls(**record)
            if record.pop("cut_off", date.max.isoformat()) <= cut_off.isoformat()
            else None
        )

    def save(self, model_dir: Location, cut_off: date) -> None:
        """Save this model, recording that it was trained only on data before ``cut_off``."""
        journal = Journal(model_dir)
        journal.write(
            len(journal) + 1, {**asdict(self), "cut_off": cut_off.isoformat()}
        )

    def log_odds(self, features: Column) -> Column:
        if not self.weights:
            return lit(self.intercept)
        terms = zip_with(
            features, lit(self.weights), lambda feature, weight: feature * weight
        )
        return aggregate(terms, lit(self.intercept), lambda acc, term: acc + term)

    def probability(self, features: Column) -> Column:
        return sigmoid(self.log_odds(features))


def sigmoid(log_odds: Column) -> Column:
    """Convert log-odds to a probability."""
    return 1 / (1 + exp(-log_odds))


def feature_array(*features: Column) -> Column:
    """Combine numeric and boolean columns into an array of doubles, replacing nulls with 0."""
    return array(*(coalesce(feature.cast("double"), lit(0.0)) for feature in features))

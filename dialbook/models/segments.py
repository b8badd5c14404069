"""K-means segmentation of holders for targeted messaging."""

from math import ceil

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    coalesce,
    col,
    greatest,
    lit,
    log1p,
    stddev_pop,
)

from dialbook.functions.dates import days_until
from dialbook.operators.staging import materialize_with_count
from dialbook.plans.holders import get_eligible_holders
from dialbook.plans.people import with_dependent_count
from dialbook.plans.service_use import usage_counts
from dialbook.rules import DEFAULT_RULES, MAX_PLAUSIBLE_AGE, Rules
from dialbook.sources.tables import Source, open_tables

_HOLDERS_PER_PARTITION = 50_000

# Floating-point sums across partitions vary slightly between runs, so round the means for reproducibility.
_DECIMALS = 8


def holder_segments(
    spark: SparkSession,
    source: Source,
    rules: Rules = DEFAULT_RULES,
    segments: int = 5,
    seed: int = 0,
) -> DataFrame:
    """Group eligible holders with a plausible age and a plan start date into ``segments`` k-means clusters.

    Age and the logarithms of tenure, household size and usage are weighted equally. Segments are numbered
    from youngest to oldest and do not depend on input partitioning or row order.
    """
    tables = open_tables(spark, source)
    valid_holders = (
        get_eligible_holders(tables, rules)
        .filter(col("idade") <= MAX_PLAUSIBLE_AGE)
        .dropna(subset="data_inicio_plano")
    )
    holders, holder_count = materialize_with_count(
        with_dependent_count(valid_holders, tables)
        .join(usage_counts(spark, tables, rules).toDF("id", "uses"), "id", "left")
        .select(
            "id",
            "idade",
            greatest(days_until("data_inicio_plano", rules.as_of), lit(0)).alias(
                "tenure_days"
            ),
            "dependents",
            coalesce("uses", lit(0)).alias("uses"),
        )
    )
    if not holder_count:
        return holders.withColumn("segment", lit(0))
    features = _standardise_features(
        holders, [col("idade"), *map(log1p, ("tenure_days", "dependents", "uses"))]
    )
    # Collapse identical feature vectors into one weighted point. Partition and sort deterministically
    # because k-means initialisation samples per partition.
    weighted_points = (
        holders.groupBy(array(*features).alias("point"))
        .count()
        .repartition(ceil(holder_count / _HOLDERS_PER_PARTITION), "point")
        .sortWithinPartitions("point")
        .select(array_to_vector(col("point")).alias("features"), "count")
    )
    model = KMeans(k=segments, seed=seed, maxIter=50, tol=0.01, weightCol="count").fit(
        weighted_points
    )
    centroids = sorted(
        centroid.round(_DECIMALS).tolist() for centroid in model.clusterCenters()
    )
    distances = array(
        *(
            sum((feature - coord) ** 2 for feature, coord in zip(features, centroid))
            for centroid in centroids
        )
    )
    return holders.withColumn(
        "segment", (array_position(distances, array_min(distances)) - 1).cast("int")
    )


def _standardise_features(df: DataFrame, features: list[Column]) -> list[Column]:
    stats = df.agg(
        *(array(avg(feature), stddev_pop(feature)) for feature in features)
    ).first()
    rounded_stats = (
        (round(mean, _DECIMALS), round(stddev, _DECIMALS)) for mean, stddev in stats
    )
    return [
        (feature - mean) / stddev if stddev else lit(0.0)
        for feature, (mean, stddev) in zip(features, rounded_stats)
    ]

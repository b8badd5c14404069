"""Column profiling for the rendered contact list."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    element_at,
    length,
    lit,
    min_by,
    posexplode,
    struct,
    when,
)

from dialbook.plans.contacts import contact_list
from dialbook.publishing.render import render_text
from dialbook.rules import DEFAULT_RULES, Rules
from dialbook.sources.tables import Source


def contact_list_profile(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute exact column statistics for the rendered list to detect blank, oversized or near-constant columns."""
    return profile_text(render_text(contact_list(spark, source, rules)))


def profile_text(df: DataFrame) -> DataFrame:
    """Profile a DataFrame of non-null strings in a single pass, returning one row per column."""
    value, count = col("value"), col("count")
    cells_df = df.select(posexplode(array("*")).alias("position", "value"))
    # A zero-count placeholder keeps each column in the profile when the input is empty.
    placeholders_df = df.sparkSession.range(len(df.columns), numPartitions=1).select(
        col("id").cast("int"), lit(""), lit(0)
    )
    is_populated = value != ""
    stats_df = (
        cells_df.groupBy("position", "value")
        .count()
        .union(placeholders_df)
        .groupBy((col("position") + 1).alias("column_no"))
        .agg(
            F.sum(count).alias("row_count"),
            F.sum(when(~is_populated, count)).alias("empty_values"),
            count_if(is_populated).alias("distinct_values"),
            F.max(length(value)).alias("max_length"),
            min_by(value, when(is_populated, struct(-count, value))).alias("top_value"),
            F.max(when(is_populated, count).otherwise(0)).alias("top_count"),
        )
    )
    return stats_df.select(
        element_at(lit(df.columns), col("column_no")).alias("column_name"), "*"
    )

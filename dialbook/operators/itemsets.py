"""Exact frequent itemsets over a bounded catalogue of items."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_append, col, posexplode, size

from dialbook.operators.joins import join_salted
from dialbook.operators.staging import materialize, materialize_with_count


def frequent_itemsets(baskets: DataFrame, min_support: int) -> DataFrame:
    """Return every non-empty itemset whose support (total basket weight) is at least ``min_support``.

    Both ``baskets`` and the result have sorted, distinct ``items`` and a ``weight``. Itemsets grow by one
    item per iteration, as in FP-growth: each row holds a frequent prefix and a suffix that follows it in
    some baskets. These rows stay distributed, whereas Spark's FPGrowth builds each item's whole tree in
    one task, which limits its parallelism to the number of items in the catalogue.
    """
    projected = baskets.select(
        F.slice("items", 1, 0).alias("items"), col("items").alias("rest"), "weight"
    )
    levels = []
    while True:
        candidates = projected.select(
            "*", posexplode("rest").alias("place", "item")
        ).select(
            array_append("items", col("item")).alias("items"),
            F.slice("rest", col("place") + 2, size("rest")).alias("rest"),
            "weight",
        )
        support = candidates.groupBy("items").agg(F.sum("weight").alias("weight"))
        frequent, frequent_count = materialize_with_count(
            support.filter(col("weight") >= min_support)
        )
        levels.append(frequent)
        # Apriori property: an itemset of size n + 1 can be frequent only if all n + 1 of its size-n subsets are.
        if frequent_count <= len(levels):
            return reduce(DataFrame.union, levels)
        extendable = (
            candidates.filter(size("rest") > 0)
            .groupBy("items", "rest")
            .agg(F.sum("weight").alias("weight"))
        )
        projected = materialize(
            join_salted(
                extendable,
                frequent.select("items"),
                ["items"],
                "left_semi",
                spread_by="rest",
            )
        )

"""Entity resolution: find records that refer to the same person."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    length,
    lit,
    monotonically_increasing_id,
    when,
)

from dialbook.linkage.records import normalize_records, record_columns
from dialbook.operators.graphs import connected_components
from dialbook.operators.joins import join_salted
from dialbook.operators.similarity import find_similar_records
from dialbook.operators.staging import materialize
from dialbook.rules import DEFAULT_RULES, Rules
from dialbook.sources.tables import Source, open_tables


def similar_name_pairs(
    spark: SparkSession, source: Source, fewest_letters: int = 6
) -> DataFrame:
    """Find record pairs with the same non-placeholder birth date and names within an edit distance of two.

    This catches duplicate registrations that tax id matching misses. Only distinct spellings that share
    a blocking signature are compared; the matches are then joined back to the records.
    """
    all_records = normalize_records(open_tables(spark, source), DEFAULT_RULES)
    with_birth_date = all_records.select(
        "birth", col("name").alias("text"), "record"
    ).filter(col("birth").isNotNull())
    candidates = materialize(with_birth_date).filter(length("text") >= fewest_letters)
    return find_similar_records(candidates, "birth").select(
        *record_columns(col("a"), "a_"),
        *record_columns(col("b"), "b_"),
        col("birth").alias("data_nascimento"),
        "distance",
    )


def person_identity_clusters(
    spark: SparkSession,
    source: Source,
    rules: Rules = DEFAULT_RULES,
    most_sharers: int = 50,
) -> DataFrame:
    """Cluster records by person and return each record with its cluster's root record and size.

    Records match on tax id, or on birth date plus phone number or email address. Matches are transitive.
    Phones and emails on more than ``most_sharers`` records are treated as placeholders and ignored.
    """
    all_records = normalize_records(open_tables(spark, source), rules).drop(
        "cliente_id", "name"
    )
    records = materialize(all_records.withColumn("node", monotonically_increasing_id()))
    nodes = records.select("node", "record")
    components = connected_components(
        materialize(_identity_links(records, most_sharers))
    )
    cluster_stats = (
        components.join(nodes, "node")
        .groupBy("component")
        .agg(F.min("record").alias("root"), count("*").alias("size"))
    )
    clustered_nodes = join_salted(
        components, cluster_stats, ["component"], spread_by="node"
    )
    return nodes.join(clustered_nodes, "node", "left").select(
        *record_columns(col("record")),
        *record_columns(coalesce("root", "record"), "root_"),
        coalesce("size", lit(1)).alias("cluster_size"),
    )


def _identity_links(records: DataFrame, most_sharers: int) -> DataFrame:
    """Link each record to the lowest node with the same match key: a star graph per key instead of all pairs."""
    is_tax_id = col("kind") == "cpf"
    node = col("node")
    match_keys = (
        records.unpivot(["node", "birth"], ["cpf", "phone", "email"], "kind", "value")
        .filter(col("value").isNotNull())
        .withColumn("birth", when(~is_tax_id, col("birth")))
    )
    key_columns = ["kind", "value", "birth"]
    # Each value has one row per birth date here, so the number of possible dates bounds the window partition.
    within_sharing_limit = (
        F.sum("sharers").over(Window.partitionBy("kind", "value")) <= most_sharers
    )
    shared_keys = (
        match_keys.groupBy(*key_columns)
        .agg(count("*").alias("sharers"), F.min(node).alias("first"))
        .withColumn(
            "links", is_tax_id | (within_sharing_limit & col("birth").isNotNull())
        )
        .filter(col("links") & (col("sharers") > 1))
    )
    matches = join_salted(
        match_keys,
        shared_keys.select(*key_columns, "first"),
        key_columns,
        spread_by="node",
        null_safe=True,
    )
    return matches.filter(node != col("first")).select(
        node.alias("a"), col("first").alias("b")
    )

"""Persisted HyperLogLog sketches and Bloom filters of service users."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    call_function,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    pmod,
    shiftright,
    substring_index,
    xxhash64,
)

from dialbook.files import Location
from dialbook.functions.dates import month_start
from dialbook.functions.labels import usage_label
from dialbook.operators.staging import resolve_output_location
from dialbook.plans.service_use import (
    get_dated_service_conversations,
    service_conversations,
)
from dialbook.rules import DEFAULT_RULES, Rules
from dialbook.sinks.table import StoredTable
from dialbook.sources.schemas import HOLDERS
from dialbook.sources.tables import Source, open_tables

# 2^15 registers: at most 32 KB a month, for a standard error of 0.6%.
_HLL_PRECISION = 15

# Setting six bits in one 64-bit word, at 24 bits per user, gives a false positive rate of about 0.1%.
_FILTER_BITS_PER_USER = 24
_FILTER_PROBES = 6

# Only nonzero words are stored. A high word count avoids join skew even when few holders are users.
_MIN_FILTER_WORDS = 1 << 12


def approx_service_users(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Write monthly HyperLogLog sketches of users to ``target`` and return ``estimate_users_from_sketches``."""
    conversations = get_dated_service_conversations(open_tables(spark, source), rules)
    sketches = conversations.groupBy(month_start("day").alias("month")).agg(
        count("*").alias("deliveries"),
        hll_sketch_agg("cliente_id", _HLL_PRECISION).alias("sketch"),
    )
    folder = resolve_output_location(spark, target)
    StoredTable(folder).replace(sketches)
    return estimate_users_from_sketches(spark, folder.path)


def estimate_users_from_sketches(spark: SparkSession, sketches_path: str) -> DataFrame:
    """Return exact deliveries and estimated distinct users per month, year and 'all', without scanning history."""
    first_day = col("month").cast("string")
    periods = array(
        substring_index(first_day, "-", 2),
        substring_index(first_day, "-", 1),
        lit("all"),
    )
    return (
        StoredTable(Location(spark, sketches_path))
        .read()
        .withColumn("period", explode(periods))
        .groupBy("period")
        .agg(
            F.sum("deliveries").alias("deliveries"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("users"),
        )
    )


def approx_usage_flags(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Write a Bloom filter of users to ``target`` and return ``flag_usage_from_bloom_filter`` for all holders.

    The filter is a table of 64-bit words, and each user hashes to a single word. It is built by an
    aggregate and probed by a join, so it never has to fit in one machine's memory.
    """
    tables = open_tables(spark, source)
    folder = resolve_output_location(spark, target)
    holders = tables[HOLDERS]
    users = service_conversations(tables, rules).select(col("cliente_id").alias("id"))
    # Size the filter by the holder count to avoid an extra scan of the history table.
    num_words = max(holders.count() * _FILTER_BITS_PER_USER // 64, _MIN_FILTER_WORDS)
    bloom = users.groupBy(_bloom_word_index(num_words).alias("word")).agg(
        bit_or(_bloom_bit_mask()).alias("bits")
    )
    StoredTable(folder).replace(bloom.withColumn("words", lit(num_words).cast("long")))
    return flag_usage_from_bloom_filter(holders, folder.path)


def flag_usage_from_bloom_filter(holders: DataFrame, filter_path: str) -> DataFrame:
    """Flag each holder's usage from a stored Bloom filter, with no false negatives and about 0.1% false positives."""
    bloom = StoredTable(Location(holders.sparkSession, filter_path)).read()
    (num_words,) = bloom.select("words").first() or (_MIN_FILTER_WORDS,)
    probed = holders.select("id", _bloom_word_index(num_words).alias("word")).join(
        bloom, "word", "left"
    )
    return probed.select(
        "id",
        usage_label(
            col("bits").bitwiseAND(_bloom_bit_mask()) == _bloom_bit_mask()
        ).alias("uso"),
    )


def _bloom_word_index(num_words: int) -> Column:
    return pmod(xxhash64("id"), lit(num_words))


def _bloom_bit_mask() -> Column:
    id_hash = xxhash64("id", lit(1))
    one = lit(1).cast("long")
    bit_positions = (
        shiftright(id_hash, 6 * probe).bitwiseAND(63).cast("int")
        for probe in range(_FILTER_PROBES)
    )
    return reduce(
        lambda mask, pos: mask.bitwiseOR(call_function("shiftleft", one, pos)),
        bit_positions,
        lit(0),
    )

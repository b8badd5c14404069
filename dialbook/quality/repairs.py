"""Detect and correct stored values that are inconsistent with other data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    length,
    max_by,
    substring,
    when,
)

from dialbook.functions.dates import age_on
from dialbook.functions.labels import age_band
from dialbook.functions.text import extract_digits, place_name
from dialbook.operators.joins import join_salted
from dialbook.rules import DEFAULT_RULES, Rules
from dialbook.sources.schemas import ADDRESSES, HOLDERS
from dialbook.sources.tables import Source, open_tables


def stored_age_audit(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find holders whose stored age does not match their birth date, and report the effect on eligibility."""
    stored_age = col("idade")
    computed_age = age_on("data_nascimento", rules.as_of)
    stored_ok = (stored_age >= rules.minimum_age).eqNullSafe(True)
    computed_ok = computed_age >= rules.minimum_age
    effect = (
        when(stored_ok == computed_ok, "none")
        .when(stored_ok, "wrongly_included")
        .otherwise("wrongly_excluded")
    )
    holders_df = open_tables(spark, source)[HOLDERS].filter(
        col("data_nascimento").isNotNull()
    )
    return holders_df.filter(~stored_age.eqNullSafe(computed_age)).select(
        "id",
        stored_age.alias("stored_age"),
        computed_age.alias("computed_age"),
        age_band(stored_age).alias("stored_band"),
        age_band(computed_age).alias("computed_band"),
        effect.alias("effect"),
    )


def city_spelling_repair(spark: SparkSession, source: Source) -> DataFrame:
    """Standardize each address's city to the spelling with an absolute majority in its postal sector, if any.

    A sector is the first five digits of a complete postal code. Addresses without a city are not counted.
    """
    postal_code = extract_digits("cep")
    city = col("cidade")
    addresses_df = open_tables(spark, source)[ADDRESSES].select(
        "id",
        when(length(postal_code) == 8, substring(postal_code, 1, 5)).alias("sector"),
        place_name("cidade").alias("cidade"),
    )
    majority_spellings_df = (
        addresses_df.groupBy("sector", "cidade")
        .agg(count_if(city != "").alias("votes"))
        .groupBy("sector")
        .agg(
            max_by(city, "votes").alias("winner"),
            (2 * F.max("votes") > F.sum("votes")).alias("clear"),
        )
        .filter("clear")
    )
    repaired = coalesce("winner", city)
    return join_salted(
        addresses_df, majority_spellings_df, ["sector"], "left", spread_by="id"
    ).select(
        *addresses_df.columns,
        repaired.alias("repaired_cidade"),
        (~repaired.eqNullSafe(city)).alias("changed")
    )

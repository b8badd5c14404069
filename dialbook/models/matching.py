"""Probabilistic record linkage: estimate whether two records refer to the same person."""

from math import log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    greatest,
    inline,
    least,
    levenshtein,
    lit,
    nullif,
    posexplode,
    split,
    struct,
    unhex,
    when,
)

from dialbook.functions.text import extract_digits, national_number
from dialbook.linkage.records import normalize_records, record_columns
from dialbook.models.logistic import LogisticModel, feature_array, sigmoid
from dialbook.operators.joins import join_many_to_many, join_salted
from dialbook.operators.ordering import previous_non_null, with_running_columns
from dialbook.operators.similarity import find_similar_records
from dialbook.operators.staging import materialize
from dialbook.plans.holders import with_address
from dialbook.plans.people import join_household_members
from dialbook.rules import DEFAULT_RULES, Rules
from dialbook.sources.schemas import HOLDERS
from dialbook.sources.tables import Source, Tables, open_tables

# Comparison fields, each with the maximum edit distance that counts as 'close'.
_MAX_EDIT_DISTANCES = {
    "name": 2,
    "birth": 1,
    "cpf": 1,
    "phone": 1,
    "email": 1,
    "address": 1,
}
_AGREEMENT_LEVELS = ("same", "close", "different")

# To reduce shuffle size, the sort fields are concatenated into one string and the digit-only fields are packed
# at two digits per byte. Values are never empty strings, so an empty string can encode null.
_ORDER_FIELDS = ("name", "birth")
_DIGIT_FIELDS = ("cpf", "phone", "address")

_L2_PENALTY = 1

# Minimum absolute log odds, from fields other than the tax id, for a confident match or non-match.
_CONFIDENT_LOG_ODDS = log(9)


def person_match_model(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return candidate record pairs with per-field agreement levels and a ``match_probability``.

    Candidates include all pairs that share a tax id, or a birth date and a similar name, phone or e-mail.
    Sorted neighbours among records that share any one value are also scored, which exposes the model to
    relatives and namesakes.

    There are no labelled pairs, so the tax id is used as a proxy label: on pairs where both records have one,
    a logistic regression predicts tax id agreement from the other fields. It learns, for example, that
    relatives share a phone and address. Confidently classified pairs are then used to estimate the match
    weight of an equal, similar or different tax id. An agreement level is null if either value is missing.
    """
    records = materialize(_prepare_records(open_tables(spark, source), rules))
    pairs = materialize(
        _compare_pairs(
            _sorted_neighbourhood_pairs(records).unionByName(_rule_based_pairs(records))
        )
    )
    # Exclude pairs found only by tax id, which would bias the model towards predicting a match.
    patterns = materialize(
        pairs.filter("found_without_cpf")
        .groupBy(*_MAX_EDIT_DISTANCES)
        .agg(count("*").alias("weight"))
    )
    features = feature_array(
        *(
            col(field) == level
            for field in _MAX_EDIT_DISTANCES
            if field != "cpf"
            for level in _AGREEMENT_LEVELS
        )
    )
    labelled_patterns = patterns.filter(col("cpf").isNotNull())
    examples = labelled_patterns.select(
        (col("cpf") != "different").alias("label"), features.alias("features"), "weight"
    )
    base_log_odds = LogisticModel.fit(examples, _L2_PENALTY).log_odds(features)
    return pairs.select(
        *record_columns(col("a"), "a_"),
        *record_columns(col("b"), "b_"),
        *(col(field).alias(f"{field}_agreement") for field in _MAX_EDIT_DISTANCES),
        sigmoid(
            base_log_odds + _tax_id_match_weight(labelled_patterns, base_log_odds)
        ).alias("match_probability"),
    )


def _prepare_records(tables: Tables, rules: Rules) -> DataFrame:
    """Return all records with their comparison fields as strings. Dependents inherit their holder's postal code."""
    records = normalize_records(tables, rules).withColumn("id", col("record.id"))
    with_postal_code = join_household_members(
        records, with_address(tables[HOLDERS], tables), ["cep"], "left"
    )
    cleaned_columns = {
        "birth": col("birth").cast("string"),
        "phone": nullif(national_number("phone"), lit("")),
        "address": nullif(extract_digits("cep"), lit("")),
    }
    return with_postal_code.withColumns(cleaned_columns).select(
        "record", *_MAX_EDIT_DISTANCES
    )


def _packed() -> Column:
    """Pack a record into a compact struct that sorts by name, birth date and ``record``, nulls first."""

    def concat_fields(fields: tuple[str, ...], separator: str) -> Column:
        return concat_ws(
            separator, lit(""), *(coalesce(field, lit("")) for field in fields)
        )

    packed_digits = unhex(concat_fields(_DIGIT_FIELDS, "F"))
    return struct(
        concat_fields(_ORDER_FIELDS, " ").alias("person"),
        "record",
        packed_digits.alias("numbers"),
        "email",
    )


def _unpack_record(packed: Column) -> Column:
    parts_by_fields = {
        _ORDER_FIELDS: split(packed["person"], " "),
        _DIGIT_FIELDS: split(F.hex(packed["numbers"]), "F"),
    }
    values = (
        nullif(parts[index], lit("")).alias(field)
        for fields, parts in parts_by_fields.items()
        for index, field in enumerate(fields, 1)
    )
    return struct(*values, *(packed[name].alias(name) for name in ("record", "email")))


def _sorted_neighbourhood_pairs(records: DataFrame) -> DataFrame:
    """Pair each record (``this``) with its predecessor (``other``) in every block of records sharing a value.

    Blocks are sorted by name and birth date so that similar records are adjacent. This links a block of
    any size with one pair per record.
    """
    # Rule-based pairs already cover distinct records sharing a tax id, so block only on tax ids with duplicate records.
    duplicates = (
        records.dropna(subset="cpf")
        .groupBy("cpf", "record")
        .count()
        .filter(col("count") > 1)
    )
    blocking_tax_ids = materialize(
        duplicates.select("cpf", col("cpf").alias("chained_cpf")).distinct()
    )
    packed_records = join_salted(
        records, blocking_tax_ids, ["cpf"], "left", spread_by="record"
    ).withColumn("this", _packed())
    blocking_keys = array(
        *("chained_cpf" if field == "cpf" else field for field in _MAX_EDIT_DISTANCES)
    )
    blocks = packed_records.select(
        "this", posexplode(blocking_keys).alias("field", "value")
    ).dropna(subset="value")
    with_previous = with_running_columns(
        blocks, ["value", "field"], ["this"], {"other": previous_non_null(col("this"))}
    )
    by_cpf = col("field") == [*_MAX_EDIT_DISTANCES].index("cpf")
    return with_previous.dropna(subset="other").select(
        "this", "other", by_cpf.alias("by_cpf")
    )


def _rule_based_pairs(records: DataFrame) -> DataFrame:
    """Return all pairs with the same tax id, or with the same birth date and a similar name, phone or e-mail."""
    tax_ids = records.select("cpf", "record").dropna()
    same_tax_id = join_many_to_many(
        tax_ids.toDF("cpf", "a"),
        tax_ids.toDF("cpf", "b"),
        ["cpf"],
        spread_by=("a", "b"),
    )

    block_entries = (
        struct(concat(lit(field), "birth").alias("block"), col(field).alias("text"))
        for field in ("name", "phone", "email")
    )
    blocks = records.select(inline(array(*block_entries)), "record").dropna()
    thresholds = (
        when(col("block").startswith(field), max_edits)
        for field, max_edits in _MAX_EDIT_DISTANCES.items()
    )
    similar_pairs = find_similar_records(blocks, "block").filter(
        col("distance") <= coalesce(*thresholds)
    )

    tax_id_pairs = same_tax_id.filter("a < b").select(
        "a", "b", lit(True).alias("by_cpf")
    )
    pairs = id_pairs = materialize(
        tax_id_pairs.union(similar_pairs.select("a", "b", lit(False)))
    )
    for side, other_side, alias in (("a", "b", "this"), ("b", "a", "other")):
        packed_records = records.select(
            col("record").alias(side), _packed().alias(alias)
        )
        pairs = join_salted(
            pairs, packed_records, [side], spread_by=other_side, keys_like=id_pairs
        )
    return pairs.select("this", "other", "by_cpf")


def _compare_pairs(candidates: DataFrame) -> DataFrame:
    """Deduplicate candidate pairs as records ``a`` and ``b``, and compute each field's agreement level."""
    this, other = col("this"), col("other")
    record_ids = this["record"], other["record"]
    return (
        candidates.withColumns(
            {"this": _unpack_record(this), "other": _unpack_record(other)}
        )
        .groupBy(
            least(*record_ids).alias("a"),
            greatest(*record_ids).alias("b"),
            *(
                _agreement_level(this[field], other[field], max_edits).alias(field)
                for field, max_edits in _MAX_EDIT_DISTANCES.items()
            ),
        )
        .agg(bool_or(~col("by_cpf")).alias("found_without_cpf"))
    )


def _agreement_level(left: Column, right: Column, max_edits: int) -> Column:
    is_close = levenshtein(left, right, max_edits) > 0
    return (
        when(left == right, "same")
        .when(is_close, "close")
        .when(left != right, "different")
    )


def _tax_id_match_weight(patterns: DataFrame, log_odds: Column) -> Column:
    """Estimate the log likelihood ratio of tax id agreement from pairs that the other fields classify confidently."""
    confident_totals = (
        patterns.filter(F.abs(log_odds) >= _CONFIDENT_LOG_ODDS)
        .groupBy(log_odds > 0, "cpf")
        .sum("weight")
    )
    counts = {
        (is_match, level): weight
        for is_match, level, weight in confident_totals.collect()
    }

    def likelihood(is_match: bool, level: str) -> float:
        return (counts.get((is_match, level), 0) + 1) / sum(
            counts.get((is_match, any_level), 0) + 1 for any_level in _AGREEMENT_LEVELS
        )

    log_ratios = (
        when(
            col("cpf") == level, log(likelihood(True, level) / likelihood(False, level))
        )
        for level in _AGREEMENT_LEVELS
    )
    return coalesce(*log_ratios, lit(0.0))

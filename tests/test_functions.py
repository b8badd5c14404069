"""Tests for column expressions against hand-computed values. Phones and tax ids are synthetic."""

from datetime import date, datetime, timedelta
from decimal import Decimal
from random import Random

import pytest
from pyspark.sql.functions import col, lit

from dialbook.functions import dates, formats, labels, text
from dialbook.rules import BLOCKED_PHONES
from tests.support import create_df


@pytest.fixture
def check(spark):
    def assert_column_mapping(column_fn, input_type, expected):
        input_df = create_df(
            spark, list(enumerate(expected)), f"place INT, value {input_type}"
        )
        actual = (
            input_df.orderBy("place")
            .select(column_fn(col("value")))
            .toArrow()
            .column(0)
            .to_pylist()
        )
        assert dict(zip(expected, actual)) == expected

    return assert_column_mapping


def test_clean_phone_strips_only_formatting_characters(check):
    check(
        text.clean_phone,
        "STRING",
        {"(51) 99999-8888": "51999998888", " ( ) - ": "", None: None},
    )
    check(
        text.clean_phone,
        "STRING",
        {"+55 51 3333.4444": "+55513333.4444", "51\t9": "51\t9"},
    )


def test_case_conversion_is_locale_independent(spark, check):
    locale = getattr(spark._jvm, "java.util.Locale")
    original_locale = locale.getDefault()
    locale.setDefault(locale("tr", "TR"))
    try:
        check(text.place_name, "STRING", {"são luis": "SÃO LUIS"})
        check(text.lower_trimmed, "STRING", {"SÃO LUIS ": "são luis"})
    finally:
        locale.setDefault(original_locale)


def test_missing_and_dummy_phones_are_unusable(check):
    expected = {
        **dict.fromkeys([*BLOCKED_PHONES, "", None], False),
        "0": True,
        "51999998888": True,
    }
    check(lambda phone: text.is_usable_phone(phone, BLOCKED_PHONES), "STRING", expected)
    check(
        lambda phone: text.is_usable_phone(phone, ()), "STRING", {"51": True, "": False}
    )


def test_country_code_is_distinguished_from_area_code_55(check):
    check(
        text.national_number,
        "STRING",
        {
            "+5552912345678": "52912345678",
            "55912345678": "55912345678",
            "00555233334444": "5233334444",
            "x": "",
        },
    )
    check(
        text.line_type,
        "STRING",
        {"52912345678": "mobile", "5233334444": "landline", "5263334444": "invalid"},
    )


def test_place_name_removes_tabs_before_trimming_spaces(check):
    check(
        text.place_name, "STRING", {" \t são\tzé \t ": "SÃOZÉ", "\t ": "", None: None}
    )
    check(
        text.place_name,
        "STRING",
        {"\N{NO-BREAK SPACE}a b\n": "\N{NO-BREAK SPACE}A B\n"},
    )


def test_cpf_key_normalizes_tax_ids(check):
    check(
        text.cpf_key,
        "STRING",
        {
            "123.456.789-01": "12345678901",
            "111111111": "00111111111",
            "000000000": None,
            "12345678": None,
            None: None,
        },
    )


@pytest.mark.parametrize(
    "day, ages",
    [
        (
            date(2025, 2, 28),
            {
                date(2000, 2, 29): 25,
                date(2006, 3, 1): 18,
                date(2025, 3, 10): -1,
                None: None,
            },
        ),
        (date(2025, 2, 27), {date(2000, 2, 29): 24}),
        (date(2024, 2, 28), {date(2000, 2, 29): 23, date(2001, 2, 28): 23}),
        (date(2001, 1, 1), {date(2000, 12, 31): 0}),
    ],
)
def test_age_on_reference_date(check, day, ages):
    check(lambda birth_date: dates.age_on(birth_date, day), "DATE", ages)


def test_age_band_boundaries(check):
    boundaries = {
        "Idade inválida": (None, -1),
        "0 a 18": (0, 18),
        "19 a 34": (19, 34),
        "35 a 55": (35, 55),
        "56 a 75": (56, 75),
        "75+": (76, 999),
    }
    check(
        labels.age_band,
        "INT",
        {age: band for band, ages in boundaries.items() for age in ages},
    )


def test_tenure_label_boundaries(check):
    boundaries = {
        " Meses": [None],
        "1 Dia": [-5, 0, 1],
        "2 Dias": [2],
        "30 Dias": [30],
        "2 Meses": [31, 60],
        "3 Meses": [61],
        "12 Meses": [360],
        "1 Anos": [361, 690],
        "2 Anos": [691, 721],
        "1.000 Anos": [360_000],
    }
    check(
        labels.tenure_label,
        "INT",
        {days: label for label, tenures in boundaries.items() for days in tenures},
    )


def test_parse_day_accepts_only_valid_iso_dates(check):
    invalid = [
        "2023-02-29",
        "0000-01-01",
        "2024-3-1",
        " 2024-03-01",
        "2024-03-01\n",
        "2024-03-01 10:00",
        "2024",
        None,
    ]
    check(
        dates.parse_day,
        "STRING",
        {"2024-02-29": date(2024, 2, 29), **dict.fromkeys(invalid)},
    )


def test_timestamp_functions_ignore_daylight_saving(check):
    dst_gap_time = datetime(2024, 3, 10, 2, 30)
    check(dates.hour_start, "TIMESTAMP_NTZ", {dst_gap_time: datetime(2024, 3, 10, 2)})
    midnight = lit("2024-03-10").cast("timestamp_ntz")
    elapsed_micros = {dst_gap_time: 9000 * 10**6, datetime(2024, 3, 11): 86400 * 10**6}
    check(
        lambda end: dates.microseconds_between(midnight, end),
        "TIMESTAMP_NTZ",
        elapsed_micros,
    )


def test_time_slots_have_fixed_duration(check):
    origin = datetime(1, 1, 1)
    duration = timedelta(minutes=30)
    timestamps = [
        origin,
        datetime(1969, 12, 31, 23, 59, 59, 999_999),
        datetime(1970, 1, 1),
        datetime(2024, 3, 10, 2, 30),
    ]
    slots = {timestamp: (timestamp - origin) // duration for timestamp in timestamps}
    check(
        lambda timestamp: dates.time_slot(timestamp, duration), "TIMESTAMP_NTZ", slots
    )


def test_date_text_formats_any_year(check):
    check(
        formats.date_text,
        "DATE",
        {date(1999, 3, 7): "07/03/1999", date(1, 1, 1): "01/01/0001", None: None},
    )


def test_money_text_formats_decimals_exactly(check):
    check(
        formats.money_text,
        "DECIMAL(12,2)",
        {Decimal("1234.5"): "1234,50", Decimal(-5): "-5,00", Decimal(0): "0,00"},
    )


def test_doubles_are_rounded_by_exact_binary_value(check):
    rng = Random(0)
    values = [
        2.675,
        0.125,
        0.005,
        -0.001,
        5e-324,
        1e13 + 0.998,
        -1e13 - 0.998,
        2.0**63,
        1e23,
        1.7e308,
    ]
    values += [thousandths / 1000 for thousandths in range(1, 3000)]
    values += [rng.uniform(-1, 1) * 10 ** rng.randrange(-4, 40) for _ in range(5000)]
    expected = {value: f"{value:.2f}".replace(".", ",") for value in values}
    check(
        formats.rounded_money_text,
        "DOUBLE",
        {**expected, **dict.fromkeys([float("inf"), float("nan"), None])},
    )


def test_parse_number_accepts_only_decimal_or_scientific_notation(check):
    invalid = [
        "89,90",
        "R$ 5",
        "NaN",
        "Infinity",
        "1d",
        "0x10",
        "\t5",
        "5\n",
        ".",
        "1e",
        "٥",
        "",
        None,
    ]
    check(
        formats.parse_number,
        "STRING",
        {" 1.5e2 ": 150.0, "+.5": 0.5, "-5.": -5.0, **dict.fromkeys(invalid)},
    )

"""Normalization of phone numbers, addresses, tax ids, email addresses and names."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    collate,
    concat,
    lit,
    lower,
    lpad,
    regexp_replace,
    replace,
    substring,
    translate,
    trim,
    upper,
    when,
)

COUNTRY_CODE = "55"

# Formatting characters in a phone number such as "(51) 3333-4444".
_PHONE_FORMAT_CHARS = " ()-"

# Portuguese accented letters and their ASCII equivalents.
_ACCENTED_CHARS = "áàâãéêíóôõúüç"
_UNACCENTED_CHARS = "aaaaeeiooouuc"


def clean_phone(phone: Column | str) -> Column:
    """Remove spaces, parentheses and hyphens. All other characters are kept, including tabs and plus signs."""
    for char in _PHONE_FORMAT_CHARS:
        phone = replace(phone, lit(char))
    return phone


def is_usable_phone(cleaned_phone: Column, blocked_phones: Sequence[str]) -> Column:
    """Check that a cleaned phone number is non-empty and not a known placeholder. Never returns null."""
    return coalesce(~cleaned_phone.isin("", *blocked_phones), lit(False))


def extract_digits(text: Column | str) -> Column:
    """Remove all characters except ASCII digits."""
    return regexp_replace(text, "[^0-9]+", "")


def national_number(phone: Column | str) -> Column:
    """Return a phone number's digits without the trunk prefix (leading zeros) or country code."""
    return regexp_replace(
        extract_digits(phone), rf"\A0*(?:{COUNTRY_CODE}(?=[0-9]{{10,11}}\z))?", ""
    )


def line_type(national: Column) -> Column:
    """Classify a number as 'mobile', 'landline' or 'invalid' by its length and the digit after the area code."""
    length = F.length(national)
    leading_digit = substring(national, 3, 1)
    return (
        when((length == 11) & (leading_digit == "9"), "mobile")
        .when((length == 10) & leading_digit.between("2", "5"), "landline")
        .otherwise("invalid")
    )


def dial_number(national: Column) -> Column:
    """Prefix a national number with the country code, or return null if the number is invalid."""
    return when(line_type(national) != "invalid", concat(lit(COUNTRY_CODE), national))


def usable_dial_number(phone: Column | str, blocked_phones: Sequence[str]) -> Column:
    """Return the ``dial_number`` for a raw phone number, or null if it is invalid or a known placeholder."""
    return when(
        is_usable_phone(clean_phone(phone), blocked_phones),
        dial_number(national_number(phone)),
    )


def upper_case(text: Column | str) -> Column:
    """Convert to uppercase using Unicode rules. By default, Spark's ``upper`` depends on the JVM locale."""
    return collate(upper(collate(text, "UNICODE")), "UTF8_BINARY")


def lower_case(text: Column | str) -> Column:
    """Convert to lowercase using Unicode rules, regardless of the JVM locale."""
    return collate(lower(collate(text, "UNICODE")), "UTF8_BINARY")


def clean_whitespace(text: Column | str) -> Column:
    """Remove all tabs, then trim leading and trailing spaces."""
    return trim(replace(text, lit("\t")))


def place_name(text: Column | str) -> Column:
    """Format a district or city name for the contact list: clean its whitespace and convert to uppercase."""
    return upper_case(clean_whitespace(text))


def lower_trimmed(text: Column | str) -> Column:
    """Trim and lowercase text, to normalize email addresses and channels for comparison."""
    return lower_case(trim(text))


def cpf_key(cpf: Column | str) -> Column:
    """Normalize a CPF (tax id) to 11 digits, restoring up to two missing leading zeros.

    Return null if the length is invalid or the value is a single repeated digit, which indicates a placeholder.
    """
    digits = extract_digits(cpf)
    padded = lpad(digits, 11, "0")
    return when(F.length(digits).between(9, 11) & ~padded.rlike(r"\A(.)\1{10}"), padded)


def fold_case_and_accents(text: Column | str) -> Column:
    """Convert to lowercase and strip Portuguese accents."""
    return translate(lower_case(text), _ACCENTED_CHARS, _UNACCENTED_CHARS)


def normalize_name(name: Column | str) -> Column:
    """Reduce a name to lowercase ASCII letters, so matching ignores case, accents, spacing and punctuation."""
    return regexp_replace(fold_case_and_accents(name), "[^a-z]+", "")

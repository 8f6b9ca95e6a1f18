"""Strict string parsers that return null for malformed input.

Spark's built-in casts are lenient: they accept ``+5``, ``NaN`` or a bare year. Each function here
validates the format first and casts only matching values.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelcare.functions.text import is_full_match

_UNSIGNED_NUMBER = r"(?:[0-9]++\.?[0-9]*+|\.[0-9]++)"
_EXPONENT = r"(?:[eE][+-]?[0-9]++)?"
_ZERO = rf"[+-]?(?:0++\.?0*+|\.0++){_EXPONENT}"
_UNDERFLOW_NUMBER = rf"\+?{_UNSIGNED_NUMBER}[eE]-0*+[0-9]{{5,}}"
_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_OF_DAY = r"(?:[01][0-9]|2[0-3]):[0-5][0-9](?::[0-5][0-9])?"


def _cast_if_matches(text: Column, pattern: str, data_type: str) -> Column:
    return F.when(is_full_match(text, pattern), text.try_cast(data_type))


def parse_integer(text: Column, data_type: str = "bigint") -> Column:
    """Parse ASCII digits with an optional minus sign. The value must fit ``data_type``."""
    return _cast_if_matches(text, "-?[0-9]+", data_type)


def parse_digits(text: Column) -> Column:
    """Parse unsigned ASCII digits, allowing leading zeros."""
    return _cast_if_matches(text, "[0-9]+", "bigint")


def parse_id(text: Column) -> Column:
    """Parse an id in canonical integer form: ``7``, but not ``07`` or ``7.0``."""
    return _cast_if_matches(text, "0|-?[1-9][0-9]*", "bigint")


def parse_year(text: Column) -> Column:
    """Parse a year of exactly four ASCII digits."""
    return _cast_if_matches(text, "[0-9]{4}", "int")


def parse_number(text: Column, *, signed: bool = True) -> Column:
    """Parse a finite double from digits with at most one decimal point, such as ``4``, ``5.`` or ``.5``."""
    number = _cast_if_matches(
        text, f"-?{_UNSIGNED_NUMBER}" if signed else _UNSIGNED_NUMBER, "double"
    )
    return F.nullif(F.nullif(number, F.lit(float("inf"))), F.lit(float("-inf")))


def parse_amount(text: Column, data_type: str) -> Column:
    """Parse a non-negative decimal, rounding half up to ``data_type``.

    A sign and an exponent are allowed. Zeros and values that underflow are handled before the cast,
    which would otherwise expand an arbitrarily large exponent digit by digit.
    """
    return F.when(
        is_full_match(text, f"{_ZERO}|{_UNDERFLOW_NUMBER}"), F.lit(0).cast(data_type)
    ).otherwise(
        _cast_if_matches(
            text,
            rf"\+?{_UNSIGNED_NUMBER}(?:[eE][+-]?(?=[0-9])0*+[0-9]{{0,4}})?",
            data_type,
        )
    )


def parse_date(text: Column) -> Column:
    """Parse a valid calendar date in ``YYYY-MM-DD`` format."""
    return _cast_if_matches(text, _DATE, "date")


def parse_date_time(text: Column) -> Column:
    """Parse a valid timestamp in ``YYYY-MM-DD HH:MM[:SS]`` format, with ``T`` or a space as the separator."""
    return _cast_if_matches(text, f"{_DATE}[T ]{_TIME_OF_DAY}", "timestamp_ntz")


def year_from_title(title: Column) -> Column:
    """Extract the year from a title ending in ``(YYYY)``."""
    return parse_year(F.regexp_extract(title, r"\(([0-9]{4})\)\z", 1))

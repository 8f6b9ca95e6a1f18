"""Test column expressions on hand-picked values."""

from datetime import date, datetime
from decimal import Decimal
from functools import partial

import pytest
from pyspark.sql import functions as F

from reelcare.functions import money, names, parsing, text, times
from tests.support import make_df, collect_tuples

DST_GAP_TIMESTAMP = datetime(2025, 3, 9, 2, 30, 5, 120)


def make_null_cases(*values):
    return dict.fromkeys(values)


CASES = {
    "integer": (
        parsing.parse_integer,
        "string",
        {
            "7": 7,
            "-007": -7,
            str(2**63 - 1): 2**63 - 1,
            **make_null_cases(str(2**63), "+5", "7\n", " 7", "7.0", "٣", ""),
        },
    ),
    "id": (
        parsing.parse_id,
        "string",
        {"0": 0, "-4": -4, "10": 10, **make_null_cases("01", "-0", "+1", "1.0")},
    ),
    "digits": (parsing.parse_digits, "string", {"007": 7, "-7": None, "9" * 20: None}),
    "number": (
        parsing.parse_number,
        "string",
        {
            "5.": 5.0,
            ".5": 0.5,
            "-3": -3.0,
            **make_null_cases(
                "+5", "1e3", "NaN", "Infinity", ".", "1.2.", "9" * 400, ""
            ),
        },
    ),
    "amount": (
        partial(parsing.parse_amount, data_type=money.PRICE_TYPE),
        "string",
        {
            **{
                "12.345": Decimal("12.35"),
                "+1.5E2": Decimal(150),
                "5.": Decimal(5),
                ".005": Decimal("0.01"),
            },
            **{
                "1e000": Decimal(1),
                "9999999999999999.994": Decimal("9999999999999999.99"),
            },
            **dict.fromkeys(
                ["-0", "-0.0e9", "0e999999999999", "1e-999999999999", "1e-50"],
                Decimal(0),
            ),
            **make_null_cases(
                "-0.001", "9999999999999999.995", "1e999999999999", "1e", "1,5", "NaN"
            ),
        },
    ),
    "date": (
        parsing.parse_date,
        "string",
        {
            "2024-02-29": date(2024, 2, 29),
            **make_null_cases(
                "2025-02-29", "2025-13-45", "2025", "2025-1-01", "0000-01-01"
            ),
        },
    ),
    "date and time": (
        parsing.parse_date_time,
        "string",
        {
            "2025-03-04T05:06": datetime(2025, 3, 4, 5, 6),
            "2025-03-09 02:30:07": datetime(2025, 3, 9, 2, 30, 7),
            **make_null_cases(
                "2025-03-04",
                "2025-03-04T24:00",
                "2025-03-04T05:06Z",
                "2025-03-04T05:06:07.5",
            ),
        },
    ),
    "year in a title": (
        parsing.year_from_title,
        "string",
        {
            "X (1999)": 1999,
            "X (1999) cut": None,
            "X (1984) (2001)": 2001,
            "X (2006-2007)": None,
        },
    ),
    "tidy": (text.tidy, "string", {"\t a b\r\n\v\f": "a b", " ": None, "\xa0": "\xa0"}),
    "list": (
        text.split_list,
        "string",
        {"a||a| b|": ["a", "a", " b"], "": [], None: None},
    ),
    "ASCII case": (text.ascii_lower, "string", {"DRAMA Ёж É": "drama Ёж É"}),
    "surname": (
        names.surname_of,
        "string",
        {"Bo Ames": "Ames", "Al": "Al", "Jo  Ann Bell ": "Ann Bell", None: None},
    ),
    "given name": (
        names.given_name_of,
        "string",
        {"Bo Ames": "Bo", "Al": "", " Ames": "", None: None},
    ),
    "UTC time": (
        times.utc_time,
        "bigint",
        {
            -1: datetime(1969, 12, 31, 23, 59, 59),
            1741487400: datetime(2025, 3, 9, 2, 30),
            **make_null_cases(2**38, -(2**63)),
        },
    ),
    "UTC date": (
        times.utc_date,
        "bigint",
        {
            -1: date(1969, 12, 31),
            253402300799: date.max,
            **make_null_cases(253402300800),
        },
    ),
    "microseconds": (
        times.micros_since_epoch,
        "timestamp_ntz",
        {DST_GAP_TIMESTAMP: 1741487405000120},
    ),
    "time as text": (
        times.time_text,
        "timestamp_ntz",
        {DST_GAP_TIMESTAMP: "2025-03-09 02:30:05", None: None},
    ),
    "time in a form": (
        times.form_time_text,
        "timestamp_ntz",
        {DST_GAP_TIMESTAMP: "2025-03-09T02:30"},
    ),
    "price as text": (
        money.price_text,
        money.PRICE_TYPE,
        {Decimal(0): "0.00", Decimal("-1500.5"): "-1500.50"},
    ),
    "half a cent": (
        lambda amount: money.apply_percentage(
            amount, F.lit(50).cast(money.PERCENTAGE_TYPE)
        ),
        money.TOTAL_TYPE,
        {Decimal("0.05"): Decimal("0.03"), Decimal("-0.05"): Decimal("-0.03")},
    ),
}


@pytest.mark.parametrize("case", CASES)
def test_expression_returns_expected_values(case):
    expression, data_type, expected = CASES[case]
    input_df = make_df(f"value {data_type}", [(value,) for value in expected])
    assert (
        dict(
            collect_tuples(
                input_df.select("value", expression(F.col("value")).alias("result"))
            )
        )
        == expected
    )


def test_full_name_skips_nulls_and_blank_patronymic():
    people = make_df(
        "surname string, name string, patronymic string",
        [(" Bell", "Ann", " Lee "), ("Bell", None, "  "), (None, None, None)],
    )
    assert collect_tuples(people.select(names.full_name())) == [
        (" Bell Ann Lee",),
        ("Bell",),
        ("",),
    ]

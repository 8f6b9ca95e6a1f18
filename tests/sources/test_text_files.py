"""Test line reading and field parsing for input text files."""

import csv
import io

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reelcare.session import session_settings
from reelcare.sources.delimited import DELIMITERS, detect_delimiter, parse_field_values
from reelcare.sources.lines import read_delivery
from tests.support import assert_same_rows, make_df, collect_tuples

RECORDS = st.tuples(
    st.lists(st.text(alphabet=',;\t|"\\ aя🙂', max_size=5), min_size=2, max_size=5),
    st.sampled_from(list(DELIMITERS.values())),
    st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
)


def split_lines(rows):
    lines = make_df("line string, delimiter string", rows)
    return [
        values
        for (values,) in collect_tuples(
            lines.select(
                parse_field_values(F.col("line"), F.col("delimiter"), trim=False)
            )
        )
    ]


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(st.lists(RECORDS, min_size=25, max_size=40))
def test_fields_round_trip_through_csv_quoting(records):
    def serialize_record(values, delimiter, quoting):
        buffer = io.StringIO()
        csv.writer(
            buffer, delimiter=delimiter, quoting=quoting, lineterminator=""
        ).writerow(values)
        return buffer.getvalue(), delimiter

    assert split_lines([serialize_record(*record) for record in records]) == [
        values for values, _, _ in records
    ]


def test_unmatched_quotes_are_literal_and_long_fields_are_not_truncated():
    long_field = 'a"",' * 50_000
    lines = [('5" disk,x', ","), ('"open,x', ","), (f'"{long_field}",x', ",")]
    assert split_lines(lines) == [
        ['5" disk', "x"],
        ['"open', "x"],
        [long_field.replace('""', '"'), "x"],
    ]


def test_detects_most_frequent_delimiter_and_breaks_ties_by_candidate_order():
    headers = make_df("header string", [("a;b;c,d",), ("a\tb;c",), ("a",)])
    assert collect_tuples(
        headers.select(detect_delimiter(F.col("header"), ",;\t"))
    ) == [(";",), (";",), (",",)]


def test_line_numbers_are_consecutive_across_input_splits(spark, tmp_path):
    lines = [
        "" if line_no % 7 == 0 else f"строка {line_no}" for line_no in range(1, 3000)
    ]
    root = tmp_path / "my delivery+1"
    (root / "deep" / "er").mkdir(parents=True)
    (root / "deep" / "er" / "tags.txt").write_bytes("\r\n".join(lines).encode())
    (root / "movies.csv").write_text("id\n")
    (root / "readme.md").write_text("not delivered data\n")
    with session_settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "5000",
            "spark.sql.files.openCostInBytes": "0",
        },
    ):
        result = read_delivery(spark, str(root))
    expected = [
        ("deep/er", "tags.txt", line_no, line) for line_no, line in enumerate(lines, 1)
    ]
    assert_same_rows(result, [(".", "movies.csv", 1, "id"), *expected])


def test_missing_folder_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="data folder not found"):
        read_delivery(spark, str(tmp_path / "absent"))

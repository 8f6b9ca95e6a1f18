"""Test that multiline record parsing matches Python's csv module, regardless of input split boundaries."""

import csv
import io
from random import Random

import pytest
from pyspark.sql import functions as F

from reelcare.ingest import jobs
from reelcare.session import session_settings
from reelcare.sources import quoted_lines
from reelcare.sources.delimited import (
    DELIMITERS,
    parse_field_values,
    parse_file_headers,
)
from reelcare.sources.lines import FILE_KEY, read_delivery
from reelcare.sources.store import Store
from tests.support import assert_same_rows


@pytest.fixture(autouse=True)
def short_blocks_and_splits(spark, monkeypatch):
    monkeypatch.setattr(quoted_lines, "LINES_PER_BLOCK", 4)
    with session_settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "900",
            "spark.sql.files.openCostInBytes": "1",
        },
    ):
        yield


def write_input_files(folder, contents):
    folder.mkdir(exist_ok=True)
    for name, text in contents.items():
        (folder / name).write_bytes(text.encode())
    return str(folder)


def read_records(spark, folder):
    lines = read_delivery(spark, folder, multiline=True)
    headers = parse_file_headers(lines, list(DELIMITERS.values()), trim=False)
    records = quoted_lines.join_quoted_lines(lines, headers).join(headers, FILE_KEY)
    return records.select(
        "file_name",
        "line_no",
        parse_field_values(F.col("line"), F.col("delimiter"), trim=False),
    )


def reference_records(file_name, text, delimiter):
    reader = csv.reader(io.StringIO(text, newline="\n"), delimiter=delimiter)
    line_no = 1
    for values in reader:
        yield file_name, line_no, values or [""]
        line_no = reader.line_num + 1


def well_formed(draw, delimiter):
    buffer = io.StringIO()
    tokens = [
        *DELIMITERS.values(),
        '"',
        '"',
        "\n",
        "\n\n",
        "\r\n",
        "\r",
        "\\",
        "я🙂",
        "\n" * 11,
    ]
    for _ in range(120):
        writer = csv.writer(
            buffer,
            delimiter=delimiter,
            quoting=draw.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
        )
        writer.writerow(
            "".join(draw.choices(tokens, k=draw.randrange(5))) for _ in range(3)
        )
    return buffer.getvalue()


def garbled(draw, delimiter):
    """Generate deliberately malformed CSV text with quotes at random positions."""
    return (
        "".join(draw.choices([delimiter, '"', '"', "\n", "\r\n", "a"], k=2_000)) + "end"
    )


@pytest.mark.parametrize("body", [well_formed, garbled])
def test_parsed_records_match_csv_module(spark, tmp_path, body):
    delimiters = {f"{name}.csv": delimiter for name, delimiter in DELIMITERS.items()}
    contents = {
        name: f"a{delimiter}b\n{body(Random(name), delimiter)}"
        for name, delimiter in delimiters.items()
    }
    expected = [
        record
        for name, text in contents.items()
        for record in reference_records(name, text, delimiters[name])
    ]
    assert_same_rows(
        read_records(spark, write_input_files(tmp_path, contents)), expected
    )


def test_unclosed_quote_raises_before_buffering_rest_of_file(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(quoted_lines, "MAX_RECORD_BYTES", 100)
    with pytest.raises(ValueError, match=r"line 3 of \./tags\.csv"):
        read_records(
            spark,
            write_input_files(
                tmp_path, {"tags.csv": 'a,b\n1,2\n3,"open\n' + "4,5\n" * 99}
            ),
        )


def test_loads_all_four_tables_from_multiline_files(spark, tmp_path, output):
    contents = {
        "movies.csv": '\ufeff"id";title;"a\nnote"\r\n1;"Two\r\nlines (1999)";x\r\n2;"\n";y\r\n',
        "ratings.txt": 'userId,note,movieId,rating\n7,"a\n8,9,1.0\n",1,4.5\n\n8,5" disc,1,3',
        "tags.csv": 'userId,movieId,tag\r\n7,1," a\n\n""b""\\\n"\r\n7,1,NULL\r\n',
        "users.txt": 'id|name|occupation\r\n7|"Ann\n|Lee "|writer\r\n',
    }
    counts = jobs.ratings_db_refresh(
        spark,
        write_input_files(tmp_path / "delivery", contents),
        output,
        multiline=True,
    )
    expected_counts = [
        ("movies", 1, 1),
        ("ratings", 2, 0),
        ("tags", 2, 0),
        ("users", 1, 0),
    ]
    assert_same_rows(counts.select("table_name", "loaded", "rejected"), expected_counts)
    movies, ratings, tags, users = Store(spark, output).read_all(
        "movies", "ratings", "tags", "users"
    )
    assert_same_rows(
        movies.select("line_no", "title", "year"), [(3, "Two\r\nlines (1999)", 1999)]
    )
    assert_same_rows(
        ratings.select("id", "line_no", "rating"), [(1, 2, 4.5), (2, 6, 3.0)]
    )
    assert_same_rows(
        tags.select("id", "line_no", "tag"), [(1, 2, 'a\n\n"b"\\'), (2, 6, "NULL")]
    )
    assert_same_rows(users.select("name", "occupation"), [("Ann\n|Lee ", "writer")])

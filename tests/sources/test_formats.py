"""Test that data round-trips losslessly through every table format."""

from datetime import datetime
from random import Random

import pytest

from reelcare.sources.formats import TABLE_FORMATS, read_files, write_files
from tests.messy_data import NOTES
from tests.support import assert_same_rows, make_df

SPECIAL_CHARACTERS = [
    *"\",\\\n\r\t #'aN",
    "\0",
    "\x1a",
    "\x85",
    " ",
    "\ufeff",
    "\uffff",
    "🙂",
]
TIMES = [
    None,
    datetime.min,
    datetime.max,
    datetime(1582, 10, 10),
    datetime(2025, 3, 9, 2, 30, 0, 1),
]


@pytest.mark.parametrize("file_format", TABLE_FORMATS)
def test_round_trip(spark, output, file_format):
    rng = Random(1)
    # Fuzz the format with synthetic, deliberately garbled strings.
    fuzz_strings = [
        "".join(rng.choices(SPECIAL_CHARACTERS, k=rng.randrange(1, 6)))
        for _ in range(3000)
    ]
    texts = [*NOTES, *SPECIAL_CHARACTERS, '""', "\\N", "x" * 100_000, *fuzz_strings]
    rows = [
        (key, text, rng.choice(TIMES), texts[-key]) for key, text in enumerate(texts)
    ]
    df = make_df("id bigint, first string, at timestamp_ntz, last string", rows)
    write_files(df, output, file_format)
    assert_same_rows(read_files(spark, [output], file_format, df.schema), rows)


def test_rejects_unknown_format(spark, output):
    with pytest.raises(ValueError, match="xlsx"):
        write_files(spark.range(1), output, "xlsx")

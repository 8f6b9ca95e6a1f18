"""Output file formats, configured for lossless round trips."""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_FULL_PRECISION_TIMES = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}

_OPTIONS = {
    "parquet": {},
    "text": {},
    "json": _FULL_PRECISION_TIMES,
    "csv": {
        **_FULL_PRECISION_TIMES,
        "header": True,
        "encoding": "UTF-8",
        "escape": '"',
        # Defaults to the NUL character, which would then be dropped from values containing quotes.
        "charToEscapeQuoteEscaping": '"',
        "lineSep": "\n",
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    },
}
# Formats that can store any table; the text format supports only a single string column.
TABLE_FORMATS = ("csv", "json", "parquet")

# Multiline CSV files are not splittable, so keep each file small enough for one task.
ROWS_PER_CSV_FILE = 2_000_000


def _format_options(file_format: str) -> dict:
    if file_format not in _OPTIONS:
        raise ValueError(
            f"unknown file format {file_format!r}; choose one of {', '.join(_OPTIONS)}"
        )
    return _OPTIONS[file_format]


def write_files(
    df: DataFrame, path: str, file_format: str, partition_by: Sequence[str] = ()
) -> None:
    """Write ``df`` to a new directory. CSV encodes null as an empty field and the empty string as ``""``."""
    options = _format_options(file_format)
    if file_format == "csv":
        options = {**options, "maxRecordsPerFile": ROWS_PER_CSV_FILE}
    df.write.format(file_format).options(**options).partitionBy(*partition_by).save(
        path
    )


def read_files(
    spark: SparkSession,
    paths: Sequence[str],
    file_format: str,
    schema: StructType | str,
    base: str | None = None,
) -> DataFrame:
    """Read files written by ``write_files``. Malformed records fail the read instead of becoming nulls.

    Partition columns in the schema are populated from the ``<column>=<value>`` directories under ``base``.
    """
    reader = (
        spark.read.format(file_format)
        .schema(schema)
        .options(mode="FAILFAST", **_format_options(file_format))
    )
    if file_format == "csv":
        # Spark distinguishes an empty field from "" only if nullValue is a sentinel that never occurs in the data.
        reader = reader.options(multiLine=True, nullValue=uuid.uuid4().hex)
    return (
        reader.load(list(paths), basePath=base).select(schema.names)
        if base
        else reader.load(list(paths))
    )

"""Parsing for delimited text whose delimiter and column order vary by file.

Spark's CSV reader uses one delimiter and one header for a whole scan and does not expose line numbers.
This module parses each file's header into a small lookup table and joins it to that file's lines, so
any number of dialects can be parsed in a single pass.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelcare.functions.text import UNICODE_WHITE_SPACE, drop_byte_order_mark
from reelcare.sources.lines import FILE_KEY

DELIMITERS = {"comma": ",", "semicolon": ";", "tab": "\t", "pipe": "|"}

QUOTED_TEXT = '(?:[^"]++|"")*+'
_QUOTED_START = rf'\A"({QUOTED_TEXT})"'
_FIELD_AND_DELIMITER = rf'\G((?:"{QUOTED_TEXT}")?+[^%1$s]*+)[%1$s]'


def detect_delimiter(header: Column, candidates: Column | Sequence[str]) -> Column:
    """Return the most frequent candidate delimiter in the header, breaking ties by candidate order."""
    delimiters = (
        candidates if isinstance(candidates, Column) else F.lit(list(candidates))
    )
    counts = F.transform(
        delimiters,
        lambda delimiter: F.length(header) - F.length(F.replace(header, delimiter)),
    )
    return F.element_at(
        delimiters, F.array_position(counts, F.array_max(counts)).cast("int")
    )


def split_raw_fields(line: Column, delimiter: Column) -> Column:
    """Split a line into fields, preserving quotes. A quote is special only at the start of a field."""
    simple_split = F.split(line, F.concat(F.lit("\\"), delimiter))
    quote_aware_split = F.regexp_extract_all(
        F.concat(line, delimiter), F.format_string(_FIELD_AND_DELIMITER, delimiter), 1
    )
    return F.when(line.contains('"'), quote_aware_split).otherwise(simple_split)


def parse_field_values(
    line: Column, delimiter: Column, *, trim: Column | bool
) -> Column:
    """Parse a line into unquoted values, trimming Unicode whitespace if ``trim`` is true."""

    def parse_field(field: Column) -> Column:
        unescaped = F.replace(
            F.regexp_extract(field, _QUOTED_START, 1), F.lit('""'), F.lit('"')
        )
        suffix = F.regexp_replace(field, _QUOTED_START, "")
        unquoted = F.when(field.startswith('"'), F.concat(unescaped, suffix)).otherwise(
            field
        )
        return F.btrim(unquoted, F.when(F.lit(trim), UNICODE_WHITE_SPACE).otherwise(""))

    return F.transform(split_raw_fields(line, delimiter), parse_field)


def parse_file_headers(
    lines: DataFrame, delimiters: Column | Sequence[str], *, trim: Column | bool
) -> DataFrame:
    """Parse each file's first line into one row with ``header_no``, ``delimiter`` and the column ``names``.

    ``delimiters`` and ``trim`` may be column expressions that depend on the file name.
    """
    # Aggregating a string column requires a sort, so filter out lines that cannot be headers first.
    max_header_no = (
        lines.groupBy(*FILE_KEY)
        .agg(F.min("line_no").alias("start"))
        .agg(F.max("start"))
        .scalar()
    )
    header_candidates = lines.filter(F.col("line_no") <= max_header_no)
    headers = header_candidates.groupBy(*FILE_KEY).agg(
        F.min("line_no").alias("header_no"),
        drop_byte_order_mark(F.min_by("line", "line_no")).alias("header"),
    )
    return (
        headers.withColumn("delimiter", detect_delimiter(F.col("header"), delimiters))
        .withColumn(
            "names", parse_field_values(F.col("header"), F.col("delimiter"), trim=trim)
        )
        .drop("header")
    )


def read_records(
    lines: DataFrame,
    headers: DataFrame,
    aliases: Mapping[str, Sequence[str]],
    *,
    trim: Column | bool,
) -> DataFrame:
    """Parse the non-empty lines after each header into one string column per key of ``aliases``.

    Each column takes the first non-empty value among its case-sensitive aliases. Empty and missing
    values become null, and extra fields are ignored. Columns from both inputs are preserved.
    """
    all_aliases = [alias for names in aliases.values() for alias in names]
    field_indices = F.transform(
        F.lit(all_aliases),
        lambda alias: (F.array_position("names", alias) - 1).cast("int"),
    )
    records = (
        lines.filter(F.col("line") != "")
        .join(headers.withColumn("places", field_indices), FILE_KEY)
        .filter(F.col("line_no") > F.col("header_no"))
        .withColumn(
            "cells", parse_field_values(F.col("line"), F.col("delimiter"), trim=trim)
        )
    )
    field_by_alias = {
        alias: F.expr(f"nullif(get(cells, places[{index}]), '')")
        for index, alias in enumerate(all_aliases)
    }
    column_exprs = {
        column: F.coalesce(*(field_by_alias[alias] for alias in names))
        for column, names in aliases.items()
    }
    return records.withColumns(column_exprs).drop("cells", "places")

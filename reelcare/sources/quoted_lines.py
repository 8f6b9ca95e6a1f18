"""Reassemble delimited records whose quoted fields contain line breaks, without reading files sequentially.

Whether a line starts inside quotes depends on all preceding lines. However, a line can only preserve that quote state,
toggle it, or reset it to a fixed value, and the same holds for a block of lines. A running count of toggles since the
last reset, first within blocks and then across them, therefore gives the quote state of every line.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from reelcare.functions.text import drop_byte_order_mark
from reelcare.plans.scratch import materialize
from reelcare.sources.delimited import QUOTED_TEXT
from reelcare.sources.lines import FILE_KEY

LINES_PER_BLOCK = 16_384
# An unclosed quote turns the rest of the file into one record, which could exceed a task's memory.
MAX_RECORD_BYTES = 256 << 20

_ENDS_IN_QUOTES = rf'\A(?:(?:"{QUOTED_TEXT}"|(?!"))[^%1$s]*+[%1$s])*+"{QUOTED_TEXT}\z'
_BLOCK_KEY = [*FILE_KEY, "block"]


def join_quoted_lines(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Return one row per record of the files listed in ``headers``, with the ``line_no`` of its first line.

    Lines must have been split on line feeds only. Line breaks inside quotes are preserved, and a record's trailing
    carriage return is removed. As in Python's ``csv``, quoting begins only at the start of a field, and the end of the
    file closes an open quote. A record that spans blocks and exceeds ``MAX_RECORD_BYTES`` raises ``ValueError``.
    """
    fragments = materialize(
        _pieces(_add_quote_transitions(lines, headers)), partition_by=["extent"]
    )
    records = fragments.filter("extent = 'whole'").selectExpr(
        *FILE_KEY, "start", "text", "open"
    )
    records = records.unionByName(
        _merge_cross_block_records(fragments.filter("extent = 'part'"))
    )
    line = F.when(F.col("open"), F.concat("text", F.lit('"'))).otherwise(
        F.regexp_replace("text", r"\r\z", "")
    )
    return records.select(
        *FILE_KEY, F.col("start").alias("line_no"), line.alias("line")
    )


def _add_quote_transitions(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Add each line's quote state transition.

    ``opens`` is true if the line ends inside quotes when it starts outside them. ``settles`` is true if the line
    resets the state, meaning that its end state is independent of its start state.
    """

    def ends_in_quotes(text: Column) -> Column:
        return F.regexp_instr(text, F.format_string(_ENDS_IN_QUOTES, "delimiter")) > 0

    line = F.col("line")
    line_without_bom = F.when(
        F.expr("line_no = header_no"), drop_byte_order_mark(line)
    ).otherwise(line)
    has_quotes = line.contains('"')
    stays_open = ends_in_quotes(F.concat(F.lit('"'), line))
    return (
        lines.join(headers.select(*FILE_KEY, "header_no", "delimiter"), FILE_KEY)
        .withColumn("opens", has_quotes & ends_in_quotes(line_without_bom))
        .withColumn("settles", has_quotes & (F.col("opens") == stays_open))
        .selectExpr(
            *FILE_KEY,
            f"line_no DIV {LINES_PER_BLOCK} AS block",
            "line_no",
            "line",
            "opens",
            "settles",
        )
    )


def _accumulate_quote_state(steps: DataFrame, order: WindowSpec) -> DataFrame:
    """Replace each step's ``opens`` and ``settles`` with the cumulative transition up to and including that step."""
    toggle = F.col("opens").cast("int")
    with_toggle_count = steps.withColumn("turns", F.sum(toggle).over(order))
    toggles_before_reset = F.max(
        F.when(F.col("settles"), F.col("turns") - toggle)
    ).over(order)
    is_open = (F.col("turns") - F.coalesce(toggles_before_reset, F.lit(0))) % 2 == 1
    return with_toggle_count.withColumns(
        {"opens": is_open, "settles": toggles_before_reset.isNotNull()}
    ).drop("turns")


def _pieces(lines: DataFrame) -> DataFrame:
    """Group lines into one fragment per record and block. ``start`` is null if the record began in an earlier block."""
    by_block = Window.partitionBy(_BLOCK_KEY).orderBy("line_no")
    by_file = Window.partitionBy(FILE_KEY).orderBy("block")
    lines = _accumulate_quote_state(lines, by_block)
    blocks = lines.groupBy(_BLOCK_KEY).agg(
        *(F.max_by(name, "line_no").alias(name) for name in ("opens", "settles"))
    )
    starts_in_quotes = F.lag("opens", 1, False).over(by_file).alias("entered_open")
    block_start_states = _accumulate_quote_state(blocks, by_file).select(
        *_BLOCK_KEY, starts_in_quotes
    )
    lines = (
        lines.join(block_start_states, _BLOCK_KEY)
        .withColumn("open", F.expr("opens <> (entered_open AND NOT settles)"))
        .withColumn("goes_on", F.coalesce(F.lag("open").over(by_block), "entered_open"))
        .withColumn(
            "start", F.max(F.when(~F.col("goes_on"), F.col("line_no"))).over(by_block)
        )
    )
    fragments = lines.groupBy(*_BLOCK_KEY, "start").agg(
        *_build_concat_aggregates("line", "line_no")
    )
    return fragments.withColumn(
        "extent", F.expr("IF(start IS NULL OR open, 'part', 'whole')")
    )


def _merge_cross_block_records(fragments: DataFrame) -> DataFrame:
    """Concatenate the fragments of records that span blocks. Each block has at most two such fragments."""
    fragments = fragments.withColumn(
        "place", F.expr("2 * block + int(start IS NOT NULL)")
    )
    start = (
        F.max("start")
        .over(Window.partitionBy(FILE_KEY).orderBy("place"))
        .alias("start")
    )
    record_starts = materialize(
        fragments.select(
            *FILE_KEY, "place", start, F.octet_length("text").alias("bytes")
        )
    )
    record_sizes = record_starts.groupBy(*FILE_KEY, "start").agg(
        F.sum("bytes").alias("bytes")
    )
    if oversized := record_sizes.filter(F.col("bytes") > MAX_RECORD_BYTES).first():
        location = f"line {oversized.start} of {oversized.folder}/{oversized.file_name}"
        raise ValueError(
            f"the record at {location} has {oversized.bytes} bytes; is a quote left open?"
        )
    keyed_fragments = fragments.drop("start").join(record_starts, [*FILE_KEY, "place"])
    return keyed_fragments.groupBy(*FILE_KEY, "start").agg(
        *_build_concat_aggregates("text", "place")
    )


def _build_concat_aggregates(text: str, order: str) -> list[Column]:
    """Build aggregates that join ``text`` values in order with line feeds and take the last row's ``open`` flag."""
    sorted_texts = F.sort_array(F.collect_list(F.struct(order, text)))[text]
    return [
        F.array_join(sorted_texts, "\n").alias("text"),
        F.max_by("open", order).alias("open"),
    ]

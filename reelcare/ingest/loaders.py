"""Parse source file lines into typed rows. Each folder is a separate dataset with its own ids."""

from collections import defaultdict
from collections.abc import Collection, Mapping
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelcare.functions.parsing import (
    parse_date,
    parse_integer,
    parse_number,
    year_from_title,
)
from reelcare.functions.text import UNICODE_WHITE_SPACE, drop_byte_order_mark, strip
from reelcare.operators.duplicates import find_duplicate_keys
from reelcare.operators.joins import join_derived
from reelcare.operators.numbering import number_by_position
from reelcare.plans.scratch import materialize
from reelcare.plans.sizing import repartition_if_small
from reelcare.sources.delimited import parse_file_headers, read_records
from reelcare.sources.lines import FILE_KEY, LINE_COLUMNS
from reelcare.sources.quoted_lines import join_quoted_lines
from reelcare.sources.schemas import SCHEMAS
from reelcare.sources.store import Store


@dataclass(frozen=True)
class FileLayout:
    """A table's source file format: each column's header aliases in priority order, and the CSV dialect.

    ``reject_if`` is a SQL predicate on the typed columns and ``has_id``, which is true if the header has an id column.
    """

    aliases: Mapping[str, tuple[str, ...]]
    reject_if: str
    reason: str
    delimiters: tuple[str, ...] = (",", ";", "\t")
    trim: bool = True


def _build_event_layout(value_col: str) -> FileLayout:
    aliases = {
        "id": ("id",),
        "user_id": ("userId", "user_id", "userid"),
        "movie_id": ("movieId", "movie_id", "movieid"),
        value_col: (value_col,),
        "timestamp": ("timestamp", "time", "ts"),
    }
    return FileLayout(aliases, reject_if="id IS NULL AND has_id", reason="id_malformed")


LAYOUTS = {
    "movies": FileLayout(
        {
            "id": ("id", "movieId", "movie_id"),
            "title": ("title",),
            "year": ("year",),
            "genres": ("genres",),
        },
        reject_if="title IS NULL",
        reason="title_missing",
    ),
    "ratings": _build_event_layout("rating"),
    "tags": _build_event_layout("tag"),
    "users": FileLayout(
        {
            name: (name,)
            for name in ("id", "name", "email", "gender", "register_date", "occupation")
        },
        reject_if="id IS NULL",
        reason="id_malformed",
        delimiters=("|",),
        trim=False,
    ),
}
LINES_PER_CHUNK = 2_048
VOCABULARIES = ("genres", "occupation")
VOCABULARY_FILES = [f"{name}.txt" for name in VOCABULARIES]

_PARSERS = {
    "bigint": parse_integer,
    "int": partial(parse_integer, data_type="int"),
    "double": parse_number,
    "date": parse_date,
}


class LoadResult(NamedTuple):
    """Loaded rows and rejected lines (with a ``reason``), keyed by table name.

    ``sources`` lists every source file with its ``table_name`` and whether it was ``chosen`` for loading.
    """

    rows: dict[str, DataFrame]
    rejected: dict[str, DataFrame]
    sources: DataFrame


def get_candidate_file_names(*tables: str) -> list[str]:
    """Return the accepted source file names for the given tables."""
    return [f"{table}.{extension}" for table in tables for extension in ("csv", "txt")]


def coerce_columns(df: DataFrame, schema: str) -> DataFrame:
    """Parse string columns into the types in ``schema``. Malformed values become null."""
    types = {
        field.name: field.dataType.simpleString()
        for field in StructType.fromDDL(schema)
    }
    return df.withColumns(
        {
            name: _PARSERS[dtype](F.col(name))
            for name, dtype in types.items()
            if dtype != "string"
        }
    )


def publish_tables(
    store: Store, lines: DataFrame, tables: Collection[str], multiline: bool = False
) -> LoadResult:
    """Run ``load_tables`` and overwrite the tables and their ``rejected_<table>`` quarantine tables in one commit."""
    result = load_tables(lines, tables, multiline)
    store.commit(
        result.rows
        | {f"rejected_{table}": rejected for table, rejected in result.rejected.items()}
    )
    return result


def load_tables(
    lines: DataFrame, tables: Collection[str], multiline: bool = False
) -> LoadResult:
    """Load any of ``movies``, ``ratings``, ``tags`` and ``users`` from each folder, preferring ``.csv`` to ``.txt``.

    Records that duplicate the id of an earlier valid record are rejected. Valid records without an id get
    sequential ids in line order, starting after the folder's maximum id. All tables are parsed in one pass.

    With ``multiline``, quoted fields may contain line breaks, and rows keep their starting ``line_no``.
    """
    layouts = {table: LAYOUTS[table] for table in tables}
    lineage_cols = ["line_no"] if multiline else []
    if multiline:
        lines = _merge_multiline_records(lines, layouts)
    headers, records = _parse(lines, layouts)
    record_key = ["table_name", "folder", "id"]
    keyed_records = records.filter("kind = 'keyed'")
    with_first_line = keyed_records.join(
        materialize(find_duplicate_keys(keyed_records, record_key, "line_no")),
        record_key,
        "left",
    )
    is_duplicate = F.expr("(line_no > first_line_no) IS TRUE")
    duplicates = (
        with_first_line.filter(is_duplicate)
        .withColumn("reason", F.lit("id_repeated"))
        .select(records.columns)
    )
    rows, rejected = {}, {}
    for table, layout in layouts.items():
        in_table = F.col("table_name") == table
        columns = ["folder", *layout.aliases, *lineage_cols]
        numbered_records = number_by_position(
            records.filter(in_table).filter("kind = 'unnumbered'"),
            ["folder"],
            "line_no",
            "id",
        )
        if table == "movies":
            numbered_records = _offset_generated_ids(
                numbered_records, keyed_records.filter(in_table)
            )
        rows[table] = (
            with_first_line.filter(in_table & ~is_duplicate)
            .select(columns)
            .union(numbered_records.select(columns))
        )
        rejected[table] = (
            records.filter("kind = 'refused'")
            .union(duplicates)
            .filter(in_table)
            .select(*LINE_COLUMNS, "reason")
        )
    return LoadResult(rows, rejected, headers.select(*FILE_KEY, "table_name", "chosen"))


def _merge_multiline_records(
    lines: DataFrame, layouts: Mapping[str, FileLayout]
) -> DataFrame:
    """Merge each multiline record in the tables' files into one row. Lines from other files are unchanged."""
    is_table_file = F.col("file_name").isin(get_candidate_file_names(*layouts))
    headers = materialize(
        parse_file_headers(
            lines.filter(is_table_file), _delimiters(layouts), trim=False
        )
    )
    return join_quoted_lines(lines.filter(is_table_file), headers).unionByName(
        lines.filter(~is_table_file)
    )


def _delimiters(layouts: Mapping[str, FileLayout]) -> Column:
    return _lookup_by_table(
        {table: F.lit(list(layout.delimiters)) for table, layout in layouts.items()}
    )


def _parse(
    lines: DataFrame, layouts: Mapping[str, FileLayout]
) -> tuple[DataFrame, DataFrame]:
    """Return all file headers and the chosen files' typed records, partitioned by ``table_name`` and ``kind``."""
    trim = _lookup_by_table(
        {table: F.lit(layout.trim) for table, layout in layouts.items()}
    )
    is_preferred_file = F.col("file_name") == F.min("file_name").over(
        Window.partitionBy("folder", "table_name")
    )
    table_name = _lookup_by_table({table: F.lit(table) for table in layouts})
    headers = parse_file_headers(lines, _delimiters(layouts), trim=trim).withColumn(
        "table_name", table_name
    )
    headers = materialize(
        headers.withColumn(
            "chosen", F.col("table_name").isNotNull() & is_preferred_file
        )
    )

    # The same header can map to different columns in different tables, so qualify names and aliases by table.
    aliases = defaultdict(list)
    for table, layout in layouts.items():
        for column, names in layout.aliases.items():
            aliases[column] += [f"{table}.{name}" for name in names]
    qualified_names = F.transform(
        "names", lambda name: F.concat_ws(".", "table_name", name)
    )
    chosen_headers = headers.filter("chosen").withColumns(
        {"has_id": F.array_contains("names", "id"), "names": qualified_names}
    )
    table_lines = lines.filter(
        F.col("file_name").isin(get_candidate_file_names(*layouts))
    )
    partitioned_lines = repartition_if_small(
        table_lines, "file_name", F.expr(f"line_no DIV {LINES_PER_CHUNK}")
    )
    raw_records = read_records(partitioned_lines, chosen_headers, aliases, trim=trim)
    if "movies" in layouts:
        raw_records = raw_records.withColumn(
            "year", F.coalesce("year", year_from_title(F.col("title")).cast("string"))
        )
    reason = _lookup_by_table(
        {
            table: F.when(F.expr(layout.reject_if), layout.reason)
            for table, layout in layouts.items()
        }
    )
    typed_records = coerce_columns(
        raw_records, ", ".join(SCHEMAS[table] for table in layouts)
    ).withColumn("reason", reason)
    kind = (
        F.when(F.col("reason").isNotNull(), "refused")
        .when(F.col("id").isNull(), "unnumbered")
        .otherwise("keyed")
    )
    records = typed_records.select(
        *LINE_COLUMNS, *aliases, "reason", "table_name", kind.alias("kind")
    )
    return headers, materialize(records, partition_by=("table_name", "kind"))


def _lookup_by_table(values: Mapping[str, Column]) -> Column:
    """Look up the value for the table matching a row's ``file_name``, or null if no table matches."""
    return F.coalesce(
        *(
            F.when(F.col("file_name").isin(get_candidate_file_names(table)), value)
            for table, value in values.items()
        )
    )


def _offset_generated_ids(
    numbered_records: DataFrame, keyed_records: DataFrame
) -> DataFrame:
    """Offset generated ids by the folder's maximum source id. Only movie files can mix records with and without ids."""
    max_ids = keyed_records.groupBy("folder").agg(F.max("id").alias("largest"))
    offset_id = F.col("id") + F.coalesce("largest", F.lit(0))
    return join_derived(numbered_records, max_ids, ["folder"], "left").withColumn(
        "id", offset_id
    )


def load_vocabularies(lines: DataFrame) -> DataFrame:
    """Return the distinct values of each one-value-per-line file, with ids in order of first appearance."""
    vocabulary_lines = lines.filter(F.col("file_name").isin(VOCABULARY_FILES))
    first_lines = vocabulary_lines.groupBy(*FILE_KEY).agg(
        F.min("line_no").alias("first_no")
    )
    text = F.when(
        F.col("line_no") == F.col("first_no"), drop_byte_order_mark(F.col("line"))
    ).otherwise(F.col("line"))
    values = join_derived(vocabulary_lines, first_lines, FILE_KEY).select(
        "folder",
        F.substring_index("file_name", ".", 1).alias("vocabulary"),
        strip(text, UNICODE_WHITE_SPACE).alias("name"),
        "line_no",
    )
    distinct_values = (
        values.filter("name <> ''")
        .groupBy("folder", "vocabulary", "name")
        .agg(F.min("line_no").alias("line_no"))
    )
    entries = number_by_position(
        distinct_values, ["folder", "vocabulary"], "line_no", "id"
    )
    return entries.select("folder", "vocabulary", "id", "name")

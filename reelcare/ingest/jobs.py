"""Ingestion jobs. ``data_dir`` is a delivery: a directory tree of text files, or a folder with an archive of their lines.

Each job overwrites its tables in the store at ``output`` and quarantines rejected lines in ``rejected_<table>``
with their file, line number and reason. Each line is one record by default. With ``multiline``, quoted fields
may contain line breaks, which costs one shuffle of the text, and rows keep their ``line_no``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelcare.ingest import loaders
from reelcare.ingest.profiling import profile_files, find_out_of_vocabulary_values
from reelcare.operators.joins import union_with_label
from reelcare.plans.scratch import materialize
from reelcare.sources.lines import read_delivery
from reelcare.sources.store import Store


def ratings_db_refresh(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    multiline: bool = False,
) -> DataFrame:
    """Overwrite all four rating tables from a delivery in one commit, and report record counts.

    Returns one row per folder and table with the source file and its total, loaded and rejected counts.
    """
    store = Store(spark, output)
    tables = list(loaders.LAYOUTS)
    join_keys = ["folder", "table_name"]
    lines = read_delivery(spark, data_dir, multiline=multiline)
    sources = loaders.publish_tables(store, lines, tables, multiline).sources

    def count_written_rows(prefix: str, count_col: str) -> DataFrame:
        folders_by_table = {
            table: store.read(prefix + table).select("folder") for table in tables
        }
        return (
            union_with_label(folders_by_table, "table_name")
            .groupBy(*join_keys)
            .agg(F.count("*").alias(count_col))
        )

    expected_tables = (
        sources.select("folder")
        .distinct()
        .withColumn("table_name", F.explode(F.lit(tables)))
    )
    return (
        expected_tables.join(sources.filter("chosen"), join_keys, "left")
        .join(count_written_rows("", "loaded"), join_keys, "left")
        .join(count_written_rows("rejected_", "rejected"), join_keys, "left")
        .fillna(0, ["loaded", "rejected"])
        .selectExpr(
            *join_keys,
            "file_name AS source_file",
            "loaded + rejected AS records",
            "loaded",
            "rejected"
        )
    )


def load_movie_files(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    multiline: bool = False,
) -> DataFrame:
    """Load the movie files, extracting the year from the title when no column provides it."""
    return _load_single_table(spark, data_dir, output, "movies", multiline)


def load_rating_files(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    multiline: bool = False,
) -> DataFrame:
    """Load the rating files with strict numeric parsing, generating ids in line order for files without them."""
    return _load_single_table(spark, data_dir, output, "ratings", multiline)


def load_tag_files(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    multiline: bool = False,
) -> DataFrame:
    """Load the tag files, whose free text may contain delimiters and quotes."""
    return _load_single_table(spark, data_dir, output, "tags", multiline)


def load_user_files(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    multiline: bool = False,
) -> DataFrame:
    """Load the pipe-delimited user files without trimming whitespace."""
    return _load_single_table(spark, data_dir, output, "users", multiline)


def load_vocabularies(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the one-value-per-line genre and occupation files into lookup tables with ids."""
    entries = materialize(
        loaders.load_vocabularies(
            read_delivery(spark, data_dir, loaders.VOCABULARY_FILES)
        )
    )
    lookups = {
        name: entries.filter(F.col("vocabulary") == name).drop("vocabulary")
        for name in loaders.VOCABULARIES
    }
    Store(spark, output).commit(lookups)
    return entries


def profile_delimited_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile a delivery before loading it: delimiters, columns, and counts of empty, short and long records."""
    return profile_files(read_delivery(spark, data_dir))


def check_vocabulary_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the genres and occupations in a delivery that are missing from its vocabulary files."""
    lines = read_delivery(
        spark,
        data_dir,
        loaders.get_candidate_file_names("movies", "users") + loaders.VOCABULARY_FILES,
    )
    tables = loaders.load_tables(lines, ["movies", "users"]).rows
    return find_out_of_vocabulary_values(
        tables["movies"], tables["users"], materialize(loaders.load_vocabularies(lines))
    )


def _load_single_table(
    spark: SparkSession, data_dir: str, output: str | None, table: str, multiline: bool
) -> DataFrame:
    store = Store(spark, output)
    lines = read_delivery(
        spark, data_dir, loaders.get_candidate_file_names(table), multiline
    )
    loaders.publish_tables(store, lines, [table], multiline)
    return store.read(table)

"""Batch and streaming readers for the input tables.

A data folder stores each table as ``<name>.parquet``, either a file or a folder of files. Another
job's output can be read instead; if it is a load of several data sets, select one with
``<output>#<folder>``. Normalised users and movies are denormalised on read.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from reelcare.functions.names import format_display_name
from reelcare.sources.schemas import SCHEMAS, USER_LOOKUPS
from reelcare.sources.store import Store, open_input, table_path


def read_named_tables(
    spark: SparkSession, data_dir: str, names: Iterable[str]
) -> dict[str, DataFrame]:
    """Read tables with their declared schemas, keyed by name. Tables from a store all come from the same version."""
    store = open_input(spark, data_dir)
    denormalisers = {"users": _denormalise_users, "movies": _denormalise_movies}
    return {
        name: denormalisers[name](store) if name in denormalisers else store.read(name)
        for name in names
    }


def with_lookup_names(users: DataFrame, store: Store) -> DataFrame:
    """Add ``gender`` and ``occupation`` to normalised users from the lookup tables. Unmatched ids yield null."""
    for column, lookup in USER_LOOKUPS.items():
        users = users.join(
            store.read(lookup).toDF(f"{column}_id", column), f"{column}_id", "left"
        )
    return users


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several tables, in the order given."""
    return list(read_named_tables(spark, data_dir, names).values())


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a single table."""
    return read_named_tables(spark, data_dir, [name])[name]


def file_stream(spark: SparkSession, files_per_batch: int | None) -> DataStreamReader:
    """Return a stream reader limited to ``files_per_batch`` new files per micro-batch, or unlimited if ``None``."""
    return spark.readStream.options(
        **({} if files_per_batch is None else {"maxFilesPerTrigger": files_per_batch})
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table in a data folder as an append-only stream that processes each file once.

    For a store, this reads the data folder it was built from. Tables published by the store cannot be streamed.
    """
    folder = open_input(spark, data_dir).landing_folder(name)
    # The file stream source rejects a plain path to a single file, but accepts a glob pattern that matches it.
    return (
        file_stream(spark, files_per_batch)
        .schema(SCHEMAS[name])
        .parquet(table_path(folder, f"{{{name}}}"))
    )


def _denormalise_users(store: Store) -> DataFrame:
    users = store.read("users")
    if "gender" in users.columns:
        return users
    name = format_display_name(F.col("name"), F.col("surname")).alias("name")
    return with_lookup_names(users, store).select(
        "id", name, "email", "gender", "register_date", "occupation"
    )


def _denormalise_movies(store: Store) -> DataFrame:
    movies = store.read("movies")
    if "genres" in movies.columns:
        return movies
    movie_genres = store.read("movie_genres").join(
        store.read("genres").toDF("genre_id", "genre"), "genre_id"
    )
    genres_agg = F.array_join(F.sort_array(F.collect_set("genre")), "|").alias("genres")
    return movies.join(
        movie_genres.groupBy(F.col("movie_id").alias("id")).agg(genres_agg),
        "id",
        "left",
    )

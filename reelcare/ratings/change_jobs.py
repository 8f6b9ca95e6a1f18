"""Jobs that migrate or modify the rating site's tables and commit the result to the store at ``output``.

The first delete buckets each table by user or movie id. Later deletes rewrite only the buckets that contain
the deleted keys, and inserts append new files to the buckets.

New ids start after the maximum stored id, so the id of a deleted row may be reused. With ``fresh_ids`` they start
after the table's high-water mark, the largest id it has ever held.
"""

from collections import ChainMap
from collections.abc import Callable, Mapping
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelcare.functions.times import unix_midnight
from reelcare.operators.changes import match_requests, restrict_deletes
from reelcare.operators.constraints import (
    REJECTED_ROWS,
    enforce_constraints,
    build_quarantine_table,
)
from reelcare.operators.grouping import limit_task_size
from reelcare.operators.joins import select_ids_as, build_bridge_rows, union_with_label
from reelcare.plans.parallel import run_concurrently, map_concurrently
from reelcare.ratings.additions import (
    validate_movie_posts,
    validate_review_posts,
    validate_user_posts,
)
from reelcare.ratings.normal_form import (
    FLAT_TABLES,
    new_lookup_entries,
    normalise,
    split_movies,
    split_users,
    with_lookup_ids,
)
from reelcare.ratings.rules import RULES
from reelcare.sources.id_marks import ID_MARKS, HighWaterMarkTable
from reelcare.sources.partitions import BucketedTable
from reelcare.sources.posts import PostBatch, extract_form_posts
from reelcare.sources.store import Output, Store
from reelcare.sources.tables import read_named_tables, read_table, with_lookup_names


def normalise_ratings_db(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Migrate the flat tables to third normal form and return the written and rejected row counts per table."""
    flat_tables = read_named_tables(spark, data_dir, FLAT_TABLES)
    with limit_task_size(*flat_tables.values()):
        tables, rejected = normalise(flat_tables)
        store = Store(spark, output, base=data_dir)
        store.commit({**tables, REJECTED_ROWS: rejected})
    written_counts = union_with_label(
        {name: store.read(name).agg(F.count("*").alias("written")) for name in tables},
        "table_name",
    )
    rejected_counts = (
        store.read(REJECTED_ROWS)
        .groupBy("table_name")
        .agg(F.count("*").alias("rejected"))
    )
    return written_counts.join(rejected_counts, "table_name", "left").fillna(
        0, ["rejected"]
    )


def normalise_users(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the normalised users table and its two lookup tables, and return the users with their lookup names."""
    users = enforce_constraints(
        read_table(spark, data_dir, "users"), RULES["users"], {}
    )
    store = Store(spark, output, base=data_dir)
    store.commit(
        {
            **split_users(users.kept),
            REJECTED_ROWS: build_quarantine_table({"users": users.rejected}),
        }
    )
    return with_lookup_names(store.read("users"), store).select(
        "id",
        "surname",
        "name",
        "email",
        "register_date",
        "gender_id",
        "gender",
        "occupation_id",
        "occupation",
    )


def add_users_movies_reviews(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_date: date | None = None,
    fresh_ids: bool = False,
) -> DataFrame:
    """Insert submitted users, movies and reviews in one batch, resolving foreign keys by email, title or name.

    New users and reviews are dated ``run_date``, by default today in UTC. An occupation or genre missing from
    the lookup tables is ignored. Returns one row per review with its resolved keys and, if
    it was accepted, its new ``rating_id``.
    """
    run_date = run_date or datetime.now(timezone.utc).date()
    batch = PostBatch(spark, data_dir, output, "user_add", "movie_add", "review_add")
    store = batch.store
    users, movies, ratings = store.read_all("users", "movies", "ratings")
    new_users, new_movies, user_tables, movie_tables = run_concurrently(
        spark,
        lambda: validate_user_posts(
            batch.posts, users, _id_mark(store, "users", fresh_ids)
        ),
        lambda: validate_movie_posts(
            batch.posts, movies, _id_mark(store, "movies", fresh_ids)
        ),
        lambda: _load_normalised_tables(
            store, split_users, "users", "genders", "occupations"
        ),
        lambda: _load_normalised_tables(
            store, split_movies, "movies", "genres", "movie_genres"
        ),
    )
    all_users = users.select("id", "email").union(
        new_users.accepted.select("id", "email")
    )
    all_movies = movies.select("id", "title", "year").union(
        new_movies.accepted.select("id", "title", "year")
    )
    reviews, new_genders = run_concurrently(
        spark,
        lambda: validate_review_posts(
            batch.posts,
            all_users,
            all_movies,
            ratings,
            _id_mark(store, "ratings", fresh_ids),
        ),
        lambda: new_lookup_entries(
            user_tables["genders"], new_users.accepted, "gender"
        ),
    )
    lookups = {**user_tables, "genders": user_tables["genders"].union(new_genders)}
    registered_users = with_lookup_ids(
        new_users.accepted.withColumn("register_date", F.lit(run_date)), lookups
    )
    rated_at = F.lit(unix_midnight(run_date)).cast("bigint").alias("timestamp")
    new_ratings = reviews.accepted.select(
        "id", "user_id", "movie_id", "rating", rated_at, "review_text"
    )
    batch.commit(
        {
            **_build_append_outputs(
                store, user_tables, {"users": registered_users, "genders": new_genders}
            ),
            **_build_append_outputs(
                store,
                movie_tables,
                _catalogue_rows(new_movies.accepted, movie_tables["genres"]),
            ),
            "ratings": Output(new_ratings, append=True),
        },
        new_users.rejected,
        new_movies.rejected,
        reviews.rejected,
    )
    review_results = reviews.accepted.unionByName(
        reviews.rejected, allowMissingColumns=True
    )
    return review_results.select(
        "seq", "user_id", "movie_id", "rating", F.col("id").alias("rating_id")
    )


def link_new_movie_genres(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    fresh_ids: bool = False,
) -> DataFrame:
    """Insert submitted movies, link each to the existing genres that it lists and return the new links."""
    batch = PostBatch(spark, data_dir, output, "movie_add")
    store = batch.store
    new_movies, movie_tables = run_concurrently(
        spark,
        lambda: validate_movie_posts(
            batch.posts, store.read("movies"), _id_mark(store, "movies", fresh_ids)
        ),
        lambda: _load_normalised_tables(
            store, split_movies, "movies", "genres", "movie_genres"
        ),
    )
    genres = movie_tables["genres"]
    batch.commit(
        _build_append_outputs(
            store, movie_tables, _catalogue_rows(new_movies.accepted, genres)
        ),
        new_movies.rejected,
    )
    return build_bridge_rows(new_movies.accepted, "genres", genres, "genre").selectExpr(
        "id AS movie_id", "genre", "seq"
    )


def delete_movies_restrict(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Delete the requested movies unless they have ratings, and return the outcome for each."""
    batch = PostBatch(spark, data_dir, output, "movie_delete")
    movies, ratings = batch.store.read_all("movies", "ratings")
    requests = extract_form_posts(batch.posts, "movie_delete", ["movie_id AS id"])
    delete_result = restrict_deletes(
        movies, requests, {"rating_count": ratings}, "movie_id"
    )
    key_columns = {"movies": "id"} | (
        {"movie_genres": "movie_id"} if batch.store.has("movie_genres") else {}
    )
    _commit_deletes(batch, key_columns, delete_result.keys, delete_result.rejected)
    return delete_result.outcomes.withColumnRenamed("id", "movie_id")


def delete_users_cascade(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Delete the requested users along with their ratings and tags, and return the keys of all remaining rows."""
    batch = PostBatch(spark, data_dir, output, "user_delete")
    store = batch.store
    matched = match_requests(
        store.read("users"),
        extract_form_posts(batch.posts, "user_delete", ["user_id AS id"]),
    )
    key_columns = {"users": "id", "ratings": "user_id", "tags": "user_id"}
    _commit_deletes(batch, key_columns, matched.keys, matched.rejected)
    remaining_keys = {
        name: store.read(name).selectExpr("id", f"{column} AS user_id")
        for name, column in key_columns.items()
    }
    return union_with_label(remaining_keys, "table_name")


def _commit_deletes(
    batch: PostBatch,
    key_columns: Mapping[str, str],
    keys: DataFrame,
    rejected: DataFrame,
) -> None:
    """Delete each table's rows whose key column matches ``keys``, and commit along with the id high-water marks."""
    store = batch.store

    def compute_id_marks(name: str) -> dict[str, int]:
        table = HighWaterMarkTable(store, name, [key_columns[name]])
        return table.marks_after(table.rows_of(select_ids_as(keys, key_columns[name])))

    changes = map_concurrently(
        store.spark,
        lambda name: BucketedTable(store, name, [key_columns[name]]).delete(keys),
        key_columns,
    )
    id_marks = map_concurrently(
        store.spark,
        compute_id_marks,
        [name for name in key_columns if name in ID_MARKS],
    )
    batch.commit(
        ChainMap(*changes.values()), rejected, marks=ChainMap(*id_marks.values())
    )


def _id_mark(store: Store, table_name: str, fresh_ids: bool) -> int | None:
    return HighWaterMarkTable(store, table_name).id_mark() if fresh_ids else None


def _load_normalised_tables(
    store: Store,
    split_table: Callable[[DataFrame], dict[str, DataFrame]],
    table_name: str,
    *derived_names: str,
) -> dict[str, DataFrame]:
    """Read a table and its derived tables. In an unmigrated store, split the flat table without rejecting any rows."""
    if all(store.has(name) for name in derived_names):
        return {name: store.read(name) for name in (table_name, *derived_names)}
    return split_table(store.read(table_name))


def _catalogue_rows(new_movies: DataFrame, genres: DataFrame) -> dict[str, DataFrame]:
    bridge_rows = build_bridge_rows(new_movies, "genres", genres, "genre")
    return {
        "movies": new_movies.select("id", "title", "year"),
        "movie_genres": bridge_rows.selectExpr("id AS movie_id", "genre_id"),
    }


def _build_append_outputs(
    store: Store, tables: Mapping[str, DataFrame], inserts: Mapping[str, DataFrame]
) -> dict[str, DataFrame | Output]:
    """Return append outputs if all the tables exist in the store, otherwise the full tables including the inserts."""
    if all(store.has(name) for name in tables):
        return {name: Output(df, append=True) for name, df in inserts.items()}
    return {
        **tables,
        **{name: tables[name].unionByName(df) for name, df in inserts.items()},
    }

"""Streaming jobs that incrementally update tables from incoming ratings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelcare.functions.means import EXACT_SUM_TYPE, exact_mean
from reelcare.functions.times import unix_between, utc_date
from reelcare.operators.numbering import first_per_group
from reelcare.plans.scratch import materialize
from reelcare.ratings.rules import RATING_RANGE_CHECK, explode_by_genre, join_movies
from reelcare.sources.partitions import BucketedTable
from reelcare.sources.store import Output, Store
from reelcare.sources.tables import read_table, stream_table
from reelcare.streaming.runner import run_stream


def stream_movie_averages(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain the rating count, mean rating and latest rating timestamp for each known movie."""
    store = Store(spark, output)
    schema = "movie_id bigint, title string, rating_count bigint, avg_rating double, last_rated bigint"
    averages = BucketedTable(store, "movie_averages", ["movie_id"], schema)
    movie_stats = (
        stream_table(spark, data_dir, "ratings", files_per_batch)
        .dropna(subset=["movie_id", "rating"])
        .groupBy("movie_id")
        .agg(
            F.count("*").alias("rating_count"),
            exact_mean("rating").alias("avg_rating"),
            F.max("timestamp").alias("last_rated"),
        )
    )

    def process_batch(batch: DataFrame) -> dict[str, Output]:
        # Materialize the batch so the aggregation runs in full exactly once, which commits its state.
        movies = read_table(spark, data_dir, "movies")
        return averages.upsert(
            join_movies(materialize(batch, reader=spark), movies, "title")
        )

    run_stream(averages.name, movie_stats, store, process_batch, every, mode="update")
    return averages.read()


def stream_current_ratings(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain the latest rating per user and movie, ignoring older ratings that arrive late.

    Each batch is deduplicated together with the existing rows, so no streaming state is needed.
    """
    store = Store(spark, output)
    key_cols = ["user_id", "movie_id"]
    latest_first = [F.desc("timestamp"), F.desc("rating_id")]
    schema = "user_id bigint, movie_id bigint, rating_id bigint, rating double, timestamp bigint"
    current_ratings = BucketedTable(
        store, "current_ratings", key_cols, schema, together="user_id"
    )

    def process_batch(batch: DataFrame) -> dict[str, Output]:
        incoming = materialize(batch, reader=spark)
        return current_ratings.rewrite(
            incoming,
            lambda existing: first_per_group(
                existing.unionByName(incoming), key_cols, latest_first
            ),
        )

    ratings = stream_table(spark, data_dir, "ratings", files_per_batch).dropna(
        subset=key_cols
    )
    run_stream(
        current_ratings.name,
        ratings.withColumnRenamed("id", "rating_id"),
        store,
        process_batch,
        every,
    )
    return current_ratings.read()


def stream_daily_genre_activity(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain the rating count and mean per genre and UTC day, including late-arriving ratings.

    Each batch is pre-aggregated before the join to movies, so a hot movie key contributes only one row per day.
    """
    store = Store(spark, output)
    key_cols = ["genre", "rating_date"]
    schema = f"genre string, rating_date date, rating_count bigint, rating_sum {EXACT_SUM_TYPE}, avg_rating double"
    activity = BucketedTable(
        store, "daily_genre_activity", key_cols, schema, together="rating_date"
    )
    sum_exprs = [F.sum(name).alias(name) for name in ("rating_count", "rating_sum")]

    def process_batch(batch: DataFrame) -> dict[str, Output]:
        movie_totals = batch.groupBy("movie_id", "rating_date").agg(*sum_exprs)
        genre_totals = (
            explode_by_genre(movie_totals, read_table(spark, data_dir, "movies"))
            .groupBy(key_cols)
            .agg(*sum_exprs)
        )
        increments = materialize(genre_totals, reader=spark)

        def merge_totals(existing: DataFrame) -> DataFrame:
            totals = (
                increments.unionByName(existing.drop("avg_rating"))
                .groupBy(key_cols)
                .agg(*sum_exprs)
            )
            return totals.withColumn(
                "avg_rating", F.expr("double(rating_sum / rating_count)")
            )

        return activity.rewrite(increments, merge_totals)

    rated_at = F.col("timestamp")
    ratings = stream_table(spark, data_dir, "ratings", files_per_batch).filter(
        F.expr(RATING_RANGE_CHECK) & unix_between(rated_at)
    )
    dated_ratings = ratings.select(
        "movie_id",
        utc_date(rated_at).alias("rating_date"),
        F.lit(1).alias("rating_count"),
        F.col("rating").cast(EXACT_SUM_TYPE).alias("rating_sum"),
    )
    run_stream(activity.name, dated_ratings, store, process_batch, every)
    return activity.read().drop("rating_sum")

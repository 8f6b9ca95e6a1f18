"""Jobs that write the rating site's reports as files to the store at ``output``."""

from collections.abc import Callable, Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelcare.operators.grids import multiplication_grid
from reelcare.operators.grouping import limit_task_size
from reelcare.operators.joins import union_with_label
from reelcare.plans.parallel import run_concurrently
from reelcare.plans.scratch import materialize
from reelcare.ratings import audience, change_jobs, co_rating, listings, rankings
from reelcare.ratings.normal_form import NORMAL_TABLES
from reelcare.sources.store import Output, Store
from reelcare.sources.tables import read_named_tables, read_table, read_tables

_REPORT_COLUMNS = (
    "report row_no user_id movie_id rating_id name line title year genre level gender occupation cnt ratings_count"
    " rating_count user_count liked_count avg_rating register_date rating rating_date"
).split()


def basic_report_run(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Snapshot the source tables and write the eight listing and registration reports as CSV."""
    store = Store(spark, output)
    movies, users, ratings, tags = _snapshot_tables(
        store, data_dir, "movies", "users", "ratings", "tags"
    )
    reports = {
        "rated_movies": lambda: listings.rated_movies(movies, ratings),
        "users_by_surname_initial": lambda: listings.users_by_surname_initial(users),
        "rating_details": lambda: listings.rating_details(ratings, users, movies),
        "movie_tag_list": lambda: listings.movie_tag_list(movies, tags),
        "newest_movies": lambda: listings.newest_movies(movies).orderBy("movie_id"),
        "dramas_liked_by_women": lambda: audience.count_likes_by_segment(
            movies, ratings, users
        ),
        "registrations_by_year": lambda: audience.registrations_by_year(users).orderBy(
            "year"
        ),
        "registration_extremes": lambda: audience.registration_extremes(users).orderBy(
            "year"
        ),
    }
    return _row_counts(_publish_reports(store, reports))


def advanced_report_run(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Snapshot the source tables and write the eight co-rating, ranking and reshaping reports as CSV."""
    store = Store(spark, output)
    movies, users, ratings = _snapshot_tables(
        store, data_dir, "movies", "users", "ratings"
    )
    reports = {
        "co_rating_pairs": lambda: co_rating.co_rating_pairs(ratings, users, movies),
        "latest_rating_per_user": lambda: listings.latest_rating_per_user(
            ratings, users, movies
        ),
        "best_and_worst_movies": lambda: rankings.best_and_worst_movies(
            movies, ratings
        ),
        "segment_period_stats": lambda: audience.segment_period_stats(ratings, users),
        "movie_leaderboard": lambda: rankings.movie_leaderboard(movies, ratings),
        "newest_users": lambda: listings.newest_users(users),
        "movie_genre_rows": lambda: listings.movie_genre_rows(movies).orderBy(
            "movie_id", "genre"
        ),
        "multiplication_grid": lambda: multiplication_grid(spark)
        .orderBy("i", "j")
        .select("line"),
    }
    return _row_counts(_publish_reports(store, reports))


def normalised_report_run(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_date: date = date(2026, 2, 1),
) -> DataFrame:
    """Migrate to the normalised schema, insert submitted users, movies and reviews, and write eight CSV reports.

    The migration and each submission are applied only once per store, so a rerun resumes where the last run stopped
    and overwrites the reports. Inserted rows are dated ``run_date``. Returns the union of all reports.
    """
    store = Store(spark, output)
    if not all(map(store.has, NORMAL_TABLES)):
        change_jobs.normalise_ratings_db(spark, data_dir, store.root)
    with limit_task_size(
        *Store(spark, store.root).read_all("movies", "users", "ratings")
    ):
        change_jobs.add_users_movies_reviews(spark, data_dir, store.root, run_date)
        movies, users, ratings = read_tables(
            spark, store.root, "movies", "users", "ratings"
        )
        movies, users = run_concurrently(
            spark, lambda: materialize(movies), lambda: materialize(users)
        )
        reports = {
            "users_by_surname_initial": lambda: listings.users_by_surname_initial(
                users
            ),
            "newest_users": lambda: listings.newest_users(users),
            "rating_details": lambda: listings.rating_details(ratings, users, movies),
            "dramas_liked_by_women": lambda: audience.count_likes_by_segment(
                movies, ratings, users
            ),
            "segment_period_stats": lambda: audience.segment_period_stats(
                ratings, users
            ),
            "movie_genre_rows": lambda: listings.movie_genre_rows(movies),
            "top_movies_per_genre": lambda: rankings.top_movies_per_genre(
                movies, ratings
            ),
            "genre_audience_cube": lambda: audience.genre_audience_cube(
                ratings, users, movies
            ),
        }
        published = _publish_reports(Store(spark, store.root), reports)
    return union_with_label(published, "report", fill_missing=True).select(
        _REPORT_COLUMNS
    )


def user_id_extremes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the minimum and maximum user ids in the ratings table, with their row counts, as text."""
    extremes = materialize(
        audience.key_extremes(read_table(spark, data_dir, "ratings"), "user_id")
    )
    lines = (
        extremes.orderBy("user_id")
        .limit(2)
        .selectExpr("user_id || ' ' || row_count AS line")
    )
    Store(spark, output).commit({"user_id_extremes": Output(lines, "text")})
    return extremes


def _snapshot_tables(store: Store, data_dir: str, *table_names: str) -> list[DataFrame]:
    """Snapshot the tables so that all reports see consistent data even if the source changes."""
    store.commit(read_named_tables(store.spark, data_dir, table_names))
    return store.read_all(*table_names)


def _publish_reports(
    store: Store, reports: Mapping[str, Callable[[], DataFrame]]
) -> dict[str, DataFrame]:
    """Publish all reports in a single commit and read each one back from its files."""
    results = run_concurrently(store.spark, *reports.values())
    store.commit({name: Output(df, "csv") for name, df in zip(reports, results)})
    return {name: store.read(name) for name in reports}


def _row_counts(reports: Mapping[str, DataFrame]) -> DataFrame:
    return union_with_label(
        {name: df.agg(F.count("*").alias("row_count")) for name, df in reports.items()},
        "report",
    )

"""Read-only queries over the rating site's tables in ``data_dir``."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from reelcare.operators.numbering import number_rows
from reelcare.ratings import (
    audience,
    listings,
    normal_form,
    offsets,
    rankings,
    recommender,
    segments,
)
from reelcare.sources.tables import read_named_tables, read_table, read_tables


def rated_movies(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Return the first ``n`` movies with at least one rating, ordered by year and title."""
    return listings.rated_movies(*read_tables(spark, data_dir, "movies", "ratings"), n)


def users_by_surname_initial(
    spark: SparkSession, data_dir: str, letter: str = "A", n: int = 5
) -> DataFrame:
    """Return the ``n`` earliest registered users whose surname starts with ``letter``."""
    return listings.users_by_surname_initial(
        read_table(spark, data_dir, "users"), letter, n
    )


def rating_details(spark: SparkSession, data_dir: str, n: int = 50) -> DataFrame:
    """Return the first ``n`` ratings formatted for display, with user name, movie and time."""
    return listings.rating_details(
        *read_tables(spark, data_dir, "ratings", "users", "movies"), n
    )


def movie_tag_list(spark: SparkSession, data_dir: str, n: int = 40) -> DataFrame:
    """Return the first ``n`` movie-tag rows, ordered by year, title and tag."""
    return listings.movie_tag_list(*read_tables(spark, data_dir, "movies", "tags"), n)


def newest_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all movies from the latest release year."""
    return listings.newest_movies(read_table(spark, data_dir, "movies"))


def newest_users(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Return the ``n`` most recently registered users, formatted as surname-first lines."""
    return listings.newest_users(read_table(spark, data_dir, "users"), n)


def movie_genre_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each movie's genre list into one row per genre."""
    return listings.movie_genre_rows(read_table(spark, data_dir, "movies"))


def genre_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct genres with their movie counts."""
    return listings.genre_catalogue(read_table(spark, data_dir, "movies"))


def latest_rating_per_user(
    spark: SparkSession, data_dir: str, n: int = 10
) -> DataFrame:
    """Return the ``n`` most recent ratings, keeping only the latest for each user."""
    return listings.latest_rating_per_user(
        *read_tables(spark, data_dir, "ratings", "users", "movies"), n
    )


def registrations_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count user registrations per year."""
    return audience.registrations_by_year(read_table(spark, data_dir, "users"))


def registration_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the years with the most and the fewest registrations."""
    return audience.registration_extremes(read_table(spark, data_dir, "users"))


def dramas_liked_by_women(
    spark: SparkSession, data_dir: str, anywhere_in_list: bool = False
) -> DataFrame:
    """Count women's high ratings of dramas released after 2005, optionally including multi-genre movies."""
    tables = read_tables(spark, data_dir, "movies", "ratings", "users")
    return audience.count_likes_by_segment(*tables, anywhere_in_list=anywhere_in_list)


def segment_period_stats(
    spark: SparkSession,
    data_dir: str,
    gender: str = "female",
    first: date = date(2010, 1, 1),
    last: date = date(2012, 12, 31),
) -> DataFrame:
    """Return the rating count and mean rating for one gender over a date range."""
    return audience.segment_period_stats(
        *read_tables(spark, data_dir, "ratings", "users"), gender, first, last
    )


def genre_audience_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each genre's ratings by gender and occupation, with subtotals."""
    return audience.genre_audience_cube(
        *read_tables(spark, data_dir, "ratings", "users", "movies")
    )


def approx_genre_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct users who rated each genre, per year and overall."""
    return audience.approx_genre_reach(
        *read_tables(spark, data_dir, "ratings", "movies")
    )


def movie_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rated movie's rating count, mean rating and overall rank."""
    return rankings.movie_averages(*read_tables(spark, data_dir, "movies", "ratings"))


def movie_leaderboard(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """Return the first ``n`` rated movies by year and title, with their mean rating and overall rank."""
    return rankings.movie_leaderboard(
        *read_tables(spark, data_dir, "movies", "ratings"), n
    )


def best_and_worst_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all movies with the highest or lowest mean rating, flagged as recommended or not."""
    return rankings.best_and_worst_movies(
        *read_tables(spark, data_dir, "movies", "ratings")
    )


def top_movies_per_genre(
    spark: SparkSession, data_dir: str, n: int = 10, min_ratings: int = 10
) -> DataFrame:
    """Return the ``n`` top-rated movies per genre, among those with at least ``min_ratings`` ratings."""
    return rankings.top_movies_per_genre(
        *read_tables(spark, data_dir, "movies", "ratings"), n, min_ratings
    )


def top_tags_per_movie(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Return each movie's top ``n`` tags by distinct user count."""
    return rankings.top_tags_per_movie(
        *read_tables(spark, data_dir, "tags", "movies"), n
    )


def assign_rating_ids(spark: SparkSession, data_dir: str, first: int = 1) -> DataFrame:
    """Assign new sequential ids to ratings, ordered by movie and time. Increase ``first`` to skip used ids."""
    ratings = read_table(spark, data_dir, "ratings").select(
        "movie_id", "timestamp", "id"
    )
    return number_rows(ratings, ratings.columns, "new_id", first).select("id", "new_id")


def check_ratings_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the flat tables against the normalised schema's constraints. Run this before migrating."""
    return normal_form.find_integrity_violations(
        read_named_tables(spark, data_dir, normal_form.FLAT_TABLES)
    )


def bias_adjusted_averages(
    spark: SparkSession, data_dir: str, sweeps: int = 10, damping: float = 5.0
) -> DataFrame:
    """Return movie scores adjusted for user bias, regularised where there are few ratings."""
    return offsets.bias_adjusted_averages(
        *read_tables(spark, data_dir, "ratings", "movies"), sweeps, damping
    )


def predict_ratings(
    spark: SparkSession, data_dir: str, cutoff: date = date(2025, 1, 1)
) -> DataFrame:
    """Predict each rating on or after ``cutoff``, training on the ratings before it."""
    return offsets.predict_ratings(read_table(spark, data_dir, "ratings"), cutoff)


def recommend_movies(
    spark: SparkSession, data_dir: str, cutoff: date = date(2025, 1, 1), n: int = 10
) -> DataFrame:
    """Recommend ``n`` movies per user, excluding those the user rated before ``cutoff``."""
    return recommender.recommend_movies(
        read_table(spark, data_dir, "ratings"), cutoff, n
    )


def user_taste_segments(
    spark: SparkSession, data_dir: str, num_segments: int = 8, min_movies: int = 10
) -> DataFrame:
    """Cluster users into audience segments by the genres they rate."""
    return segments.user_taste_segments(
        *read_tables(spark, data_dir, "ratings", "users", "movies"),
        num_segments,
        min_movies
    )

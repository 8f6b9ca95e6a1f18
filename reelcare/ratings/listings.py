"""Sorted listings of movies, users, ratings and tags.

Text sorts by code point and ascending keys put nulls first. ``n=None`` returns all rows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelcare.functions.names import after_first_space, given_name_of, surname_of
from reelcare.functions.text import split_list
from reelcare.functions.times import utc_date, utc_time
from reelcare.operators.numbering import first_per_group, top_joined_rows, top_rows
from reelcare.ratings.rules import parse_genre_lists, join_movies, join_users


def rated_movies(
    movies: DataFrame, ratings: DataFrame, n: int | None = 10
) -> DataFrame:
    """Return the first ``n`` movies with at least one rating, ordered by year and title."""

    def filter_rated(candidates: DataFrame) -> DataFrame:
        return join_movies(
            ratings.select("movie_id").distinct(), candidates, "title", "year"
        )

    top_movies = top_joined_rows(
        movies, ["year", "title"], filter_rated, ["movie_id"], n
    )
    return top_movies.select("row_no", "movie_id", "title", "year")


def users_by_surname_initial(
    users: DataFrame, letter: str = "A", n: int | None = 5
) -> DataFrame:
    """Return the earliest registered users whose surname (the text after the first space) starts with ``letter``."""
    matches = users.filter(
        after_first_space(F.col("name")).startswith(letter)
    ).withColumnRenamed("id", "user_id")
    return top_rows(matches, ["register_date", "user_id"], n).select(
        "row_no", "user_id", "name", "register_date"
    )


def rating_details(
    ratings: DataFrame, users: DataFrame, movies: DataFrame, n: int | None = 50
) -> DataFrame:
    """Return ratings with user and movie details, ordered by user name, title and rating."""

    def join_details(raters: DataFrame) -> DataFrame:
        return join_movies(join_users(ratings, raters, "name"), movies, "title", "year")

    return top_joined_rows(
        users, ["name"], join_details, ["title", "rating", "id"], n
    ).select(
        "row_no",
        F.col("id").alias("rating_id"),
        "name",
        "title",
        "year",
        "rating",
        utc_time(F.col("timestamp")).alias("rating_date"),
    )


def movie_tag_list(movies: DataFrame, tags: DataFrame, n: int | None = 40) -> DataFrame:
    """Return movies joined to their tags, ordered by year, title and tag. Duplicate tags are kept."""

    def join_tags(candidates: DataFrame) -> DataFrame:
        return join_movies(tags.select("movie_id", "tag"), candidates, "title", "year")

    return top_joined_rows(movies, ["year", "title"], join_tags, ["tag"], n).select(
        "row_no", "title", "year", "tag"
    )


def newest_movies(movies: DataFrame) -> DataFrame:
    """Return all movies from the latest release year in the table."""
    latest_year = movies.agg(F.max("year")).scalar()
    return movies.filter(F.col("year") == latest_year).select(
        F.col("id").alias("movie_id"), "title", "year"
    )


def newest_users(users: DataFrame, n: int | None = 10) -> DataFrame:
    """Return the most recently registered users, formatted as ``Surname Given|2024-05-31``."""
    name = F.col("name")
    register_date = F.col("register_date").cast("string")
    line = F.concat(
        surname_of(name), F.lit(" "), given_name_of(name), F.lit("|"), register_date
    )
    latest_users = top_rows(users, [F.desc("register_date"), "id"], n)
    return latest_users.select(
        "row_no", F.col("id").alias("user_id"), line.alias("line")
    )


def movie_genre_rows(movies: DataFrame) -> DataFrame:
    """Explode each genre list into one row per non-empty element, without cleaning or deduplicating."""
    return movies.select(
        F.col("id").alias("movie_id"),
        F.explode(split_list(F.col("genres"))).alias("genre"),
    )


def genre_catalogue(movies: DataFrame) -> DataFrame:
    """Return each distinct genre with its movie count."""
    movie_genres = parse_genre_lists(movies).select(F.explode("genres").alias("genre"))
    return movie_genres.groupBy("genre").agg(F.count("*").alias("movie_count"))


def latest_rating_per_user(
    ratings: DataFrame, users: DataFrame, movies: DataFrame, n: int | None = 10
) -> DataFrame:
    """Return the latest ratings, one per user. Users whose latest rating has no matching movie are excluded."""
    newest_first = [F.desc("timestamp"), F.desc("id")]

    def join_latest_ratings(recent_ratings: DataFrame) -> DataFrame:
        latest_ratings = first_per_group(recent_ratings, ["user_id"], newest_first)
        return join_movies(join_users(latest_ratings, users, "name"), movies, "title")

    return top_joined_rows(ratings, newest_first, join_latest_ratings, [], n).select(
        "row_no",
        "user_id",
        "title",
        "name",
        "rating",
        utc_date(F.col("timestamp")).alias("rating_date"),
    )

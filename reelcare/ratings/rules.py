"""Business rules for the rating site: the rating scale, genre lists and integrity constraints."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelcare.functions.text import split_list
from reelcare.functions.times import unix_midnight
from reelcare.operators.constraints import TableRules, UniqueKey

MIN_RATING = 0.0
MAX_RATING = 5.0
MIN_LIKED_RATING = 4.5
GENDERS = ("male", "female")

RATING_RANGE_CHECK = f"rating BETWEEN {MIN_RATING} AND {MAX_RATING}"
_USER_MOVIE_FOREIGN_KEYS = {"user_id": "users", "movie_id": "movies"}

RULES = {
    "users": TableRules(
        required=("name", "email", "gender"),
        checks={"gender_value": f"gender IN {GENDERS}"},
        unique=UniqueKey("email_repeated", ("email",)),
    ),
    "ratings": TableRules(
        required=("user_id", "movie_id", "rating"),
        checks={"rating_range": RATING_RANGE_CHECK},
        foreign_keys=_USER_MOVIE_FOREIGN_KEYS,
    ),
    "tags": TableRules(
        required=("user_id", "movie_id", "tag"), foreign_keys=_USER_MOVIE_FOREIGN_KEYS
    ),
}


def split_by_cutoff(ratings: DataFrame, cutoff: date) -> tuple[DataFrame, DataFrame]:
    """Split in-range ratings with non-null user and movie ids into before and on/after ``cutoff`` (UTC)."""
    valid_ratings = ratings.filter(RATING_RANGE_CHECK).dropna(
        subset=["user_id", "movie_id"]
    )
    is_before_cutoff = F.col("timestamp") < unix_midnight(cutoff)
    return valid_ratings.filter(is_before_cutoff), valid_ratings.filter(
        ~is_before_cutoff
    )


def parse_genre_lists(movies: DataFrame, *columns: str) -> DataFrame:
    """Select ``movie_id``, ``columns`` and ``genres`` as a deduplicated array (case- and whitespace-sensitive)."""
    genres = F.array_distinct(split_list(F.col("genres")))
    return movies.select(
        F.col("id").alias("movie_id"), *columns, genres.alias("genres")
    )


def explode_by_genre(df: DataFrame, movies: DataFrame, *columns: str) -> DataFrame:
    """Inner join ``df`` to ``movies``, adding the given movie columns, and explode each row by ``genre``."""
    joined = df.join(parse_genre_lists(movies, *columns), "movie_id")
    return joined.withColumn("genre", F.explode("genres")).drop("genres")


def join_movies(df: DataFrame, movies: DataFrame, *columns: str) -> DataFrame:
    """Inner join ``df`` to ``movies`` on ``movie_id``, adding the given movie columns."""
    return df.join(movies.select(F.col("id").alias("movie_id"), *columns), "movie_id")


def join_users(df: DataFrame, users: DataFrame, *columns: str) -> DataFrame:
    """Inner join ``df`` to ``users`` on ``user_id``, adding the given user columns."""
    return df.join(users.select(F.col("id").alias("user_id"), *columns), "user_id")

"""User registration statistics and rating metrics by audience segment."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelcare.functions.means import exact_mean
from reelcare.functions.text import ascii_lower, split_list
from reelcare.functions.times import unix_between, utc_date
from reelcare.operators.grouping import bounded_join, gather_by
from reelcare.operators.joins import semi_join_parent
from reelcare.operators.numbering import number_rows
from reelcare.ratings.rules import (
    MIN_LIKED_RATING,
    RATING_RANGE_CHECK,
    explode_by_genre,
    parse_genre_lists,
    join_movies,
    join_users,
)

# 2^14 registers give a standard error of 0.8%; small counts are practically exact.
REACH_SKETCH_BITS = 14


def registrations_by_year(users: DataFrame) -> DataFrame:
    """Count users per registration year; those without a date are grouped under a null year."""
    return users.groupBy(F.year("register_date").alias("year")).agg(
        F.count("*").alias("cnt")
    )


def registration_extremes(users: DataFrame) -> DataFrame:
    """Return the years with the most and the fewest registrations, including ties."""
    by_year = registrations_by_year(users)
    count = F.col("cnt")
    return by_year.filter(
        (count == by_year.agg(F.max(count)).scalar())
        | (count == by_year.agg(F.min(count)).scalar())
    )


def key_extremes(rows: DataFrame, key: str) -> DataFrame:
    """Return a column's minimum and maximum values with their row counts, labelled min and max in ``bound``."""
    key_counts = (
        rows.dropna(subset=key).groupBy(key).agg(F.count("*").alias("row_count"))
    )
    entry = F.struct(key, "row_count")
    bounds = key_counts.agg(F.min(entry).alias("min"), F.max(entry).alias("max"))
    return (
        bounds.unpivot([], ["min", "max"], "bound", "entry")
        .dropna()
        .select("bound", "entry.*")
    )


def count_likes_by_segment(
    movies: DataFrame,
    ratings: DataFrame,
    users: DataFrame,
    genre: str = "Drama",
    after_year: int = 2005,
    gender: str = "female",
    min_rating: float = MIN_LIKED_RATING,
    anywhere_in_list: bool = False,
) -> DataFrame:
    """Count, per title and year, the high ratings that users of one gender gave to recent movies of a genre.

    Genre matching ignores ASCII case. It must be a movie's only genre unless ``anywhere_in_list`` is set.
    """
    movie_genres = ascii_lower(F.col("genres"))
    target_genre = ascii_lower(F.lit(genre))
    matches_genre = (
        F.array_contains(split_list(movie_genres), target_genre)
        if anywhere_in_list
        else movie_genres == target_genre
    )
    candidates = movies.filter(matches_genre & (F.col("year") > after_year))
    likes = join_movies(
        ratings.filter(F.col("rating") >= min_rating), candidates, "title", "year"
    )
    segment_likes = semi_join_parent(
        likes, "user_id", users.filter(F.col("gender") == gender)
    )
    return number_rows(
        segment_likes.groupBy("title", "year").agg(F.count("*").alias("cnt")),
        ["year", "title"],
    )


def segment_period_stats(
    ratings: DataFrame,
    users: DataFrame,
    gender: str = "female",
    first: date = date(2010, 1, 1),
    last: date = date(2012, 12, 31),
) -> DataFrame:
    """Return one row with the count and rounded mean of one gender's ratings from ``first`` through ``last`` (UTC)."""
    period_ratings = ratings.filter(unix_between(F.col("timestamp"), first, last))
    return semi_join_parent(
        period_ratings, "user_id", users.filter(F.col("gender") == gender)
    ).agg(
        F.count("*").alias("ratings_count"),
        F.round(exact_mean("rating"), 2).alias("avg_rating"),
    )


def genre_audience_cube(
    ratings: DataFrame, users: DataFrame, movies: DataFrame
) -> DataFrame:
    """Aggregate each genre's ratings by gender and occupation, by each dimension alone and overall.

    A user has one gender and one occupation. Once ratings are aggregated to one row per user and genre,
    the distinct user counts are therefore additive at every level.
    """
    ratings_with_genres = bounded_join(
        ratings.filter(RATING_RANGE_CHECK), parse_genre_lists(movies), "movie_id"
    )
    user_genre_stats = (
        gather_by(
            ratings_with_genres, "user_id", split_by="movie_id", sized_like=ratings
        )
        .withColumn("genre", F.explode("genres"))
        .groupBy("user_id", "genre")
        .agg(
            F.count("*").alias("rating_count"),
            F.count_if(F.col("rating") >= MIN_LIKED_RATING).alias("liked_count"),
            F.sum("rating").alias("rating_sum"),
            F.lit(1).alias("user_count"),
        )
    )
    sum_exprs = [
        F.sum(name).alias(name)
        for name in ("rating_count", "user_count", "liked_count", "rating_sum")
    ]
    dimensions = ["genre", "gender", "occupation"]
    segment_stats = (
        join_users(user_genre_stats, users, "gender", "occupation")
        .groupBy(*dimensions)
        .agg(*sum_exprs)
    )
    # Entries must be ordered by Spark's grouping id.
    levels = {
        "both": dimensions,
        "gender": ["genre", "gender"],
        "occupation": ["genre", "occupation"],
        "all": ["genre"],
    }
    level = F.get(F.lit(list(levels)), F.grouping_id().cast("int")).alias("level")
    cube = segment_stats.groupingSets(list(levels.values()), *dimensions).agg(
        level, *sum_exprs
    )
    return cube.selectExpr(
        "genre",
        "level",
        "gender",
        "occupation",
        "rating_count",
        "user_count",
        "liked_count",
        "rating_sum / rating_count AS avg_rating",
    )


def approx_genre_reach(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Estimate distinct raters per genre and UTC year, and over all years in a row with a null year.

    The yearly HyperLogLog sketches are merged for the overall row, so ratings are read once.
    """
    dated_ratings = ratings.filter(
        F.col("user_id").isNotNull() & unix_between(F.col("timestamp"))
    )
    yearly_sketches = (
        explode_by_genre(
            dated_ratings.withColumn("year", F.year(utc_date(F.col("timestamp")))),
            movies,
        )
        .groupBy("genre", "year")
        .agg(
            F.count("*").alias("rating_count"),
            F.hll_sketch_agg("user_id", REACH_SKETCH_BITS).alias("raters"),
        )
    )
    return (
        yearly_sketches.withColumn("year", F.explode(F.array("year", F.lit(None))))
        .groupBy("genre", "year")
        .agg(
            F.sum("rating_count").alias("rating_count"),
            F.hll_sketch_estimate(F.hll_union_agg("raters")).alias("user_estimate"),
        )
    )

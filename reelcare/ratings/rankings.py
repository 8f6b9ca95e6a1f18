"""Mean ratings and the rankings derived from them.

Ratings are aggregated to one row per movie before any join, so popular movies do not skew
the shuffle. Ranks and min/max comparisons use the unrounded mean.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelcare.functions.means import exact_mean
from reelcare.operators.joins import semi_join_parent
from reelcare.operators.numbering import number_rows, top_per_group, top_rows
from reelcare.plans.scratch import materialize
from reelcare.ratings.rules import RATING_RANGE_CHECK, explode_by_genre, join_movies

CATALOGUE_ORDER = ("year", "title", "movie_id")


def mean_ratings(ratings: DataFrame) -> DataFrame:
    """Compute the count and exact mean of non-null ratings per ``movie_id``."""
    rating_counts = ratings.groupBy("movie_id", "rating").agg(
        F.count("rating").alias("times")
    )
    count = F.sum("times").alias("rating_count")
    mean = exact_mean("rating", "times").alias("avg_rating")
    return rating_counts.groupBy("movie_id").agg(count, mean)


def movie_averages(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return each rated movie with its rating count, mean rating and overall dense rank."""
    means = _catalogue_means(movies, ratings)
    return _with_dense_rank(means).select(
        "movie_id", "title", "year", "rating_count", "avg_rating", "rank_by_avg"
    )


def movie_leaderboard(
    movies: DataFrame, ratings: DataFrame, n: int | None = 20
) -> DataFrame:
    """Return the first ``n`` rated movies by year and title, with their mean rating and overall rank."""
    means = _catalogue_means(movies, ratings)
    leaderboard = top_rows(_with_dense_rank(means), CATALOGUE_ORDER, n)
    return leaderboard.select(
        "row_no",
        "movie_id",
        "title",
        "year",
        F.round("avg_rating", 2).alias("avg_rating"),
        "rank_by_avg",
    )


def best_and_worst_movies(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return all movies with the highest or lowest mean rating, flagging the highest as recommended."""
    means = _catalogue_means(movies, ratings)
    mean = F.col("avg_rating")
    is_best = mean == means.agg(F.max(mean)).scalar()
    is_worst = mean == means.agg(F.min(mean)).scalar()
    extremes = means.filter(is_best | is_worst).withColumn(
        "recommended", F.when(is_best, "yes").otherwise("no")
    )
    return number_rows(extremes, CATALOGUE_ORDER).select(
        "movie_id",
        "row_no",
        "title",
        "year",
        F.round(mean, 2).alias("avg_rating"),
        "recommended",
    )


def top_movies_per_genre(
    movies: DataFrame, ratings: DataFrame, n: int = 10, min_ratings: int = 10
) -> DataFrame:
    """Return the ``n`` top-rated movies per genre, among those with at least ``min_ratings`` in-range ratings."""
    eligible_movies = mean_ratings(ratings.filter(RATING_RANGE_CHECK)).filter(
        F.col("rating_count") >= min_ratings
    )
    sort_order = [F.desc("avg_rating"), F.desc("rating_count"), "movie_id"]
    top_movies = top_per_group(
        explode_by_genre(eligible_movies, movies, "title"), ["genre"], sort_order, n
    )
    return top_movies.select(
        "genre", "row_no", "movie_id", "title", "rating_count", "avg_rating"
    )


def top_tags_per_movie(tags: DataFrame, movies: DataFrame, n: int = 3) -> DataFrame:
    """Return each movie's top ``n`` tags by distinct user count, after trimming and lowercasing the tags."""
    clean_tags = (
        tags.select("movie_id", "user_id", F.lower(F.trim("tag")).alias("tag"))
        .dropna()
        .filter("tag <> ''")
    )
    tag_counts = (
        clean_tags.distinct()
        .groupBy("movie_id", "tag")
        .agg(F.count("*").alias("user_count"))
    )
    top_tags = top_per_group(tag_counts, ["movie_id"], [F.desc("user_count"), "tag"], n)
    return semi_join_parent(top_tags, "movie_id", movies).select(
        "movie_id", "row_no", "tag", "user_count"
    )


def _catalogue_means(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Join mean ratings to movies and materialize the result, since several downstream steps reuse it."""
    return materialize(join_movies(mean_ratings(ratings), movies, "title", "year"))


def _with_dense_rank(means: DataFrame) -> DataFrame:
    """Add a dense rank by numbering the distinct means. Null means rank last."""
    score = F.coalesce("avg_rating", F.lit(float("-inf"))).alias("score")
    ranks = number_rows(
        means.select(score).distinct(), [F.desc("score")], "rank_by_avg"
    )
    return means.select("*", score).join(ranks, "score")

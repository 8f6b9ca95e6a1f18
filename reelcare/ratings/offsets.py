"""Baseline predictor that models a rating as the global mean plus a movie bias and a user bias (Koren 2010).

The movie and user biases are fitted alternately, each with the other held fixed. Damping shrinks the biases of
movies and users with few ratings towards zero.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelcare.operators.repeated_join import RepeatedJoin
from reelcare.plans.scratch import materialize, release, transient_shuffles
from reelcare.ratings.rules import (
    MAX_RATING,
    MIN_RATING,
    RATING_RANGE_CHECK,
    split_by_cutoff,
    join_movies,
)

# Held-out error stops improving after two iterations and is lowest with a damping of 2 to 3.
PREDICTION_ITERATIONS = 2
PREDICTION_DAMPING = 3.0


@dataclass(frozen=True)
class BiasModel:
    """The global mean, and the bias (``offset``) and ``rating_count`` per ``movie_id`` and per ``user_id``."""

    mean: float
    movies: DataFrame
    users: DataFrame

    def predict(self, df: DataFrame) -> DataFrame:
        """Add a ``predicted`` column, clipped to the rating range. Unseen users and movies have zero bias."""
        with_biases = df.join(
            self.movies.selectExpr("movie_id", "offset AS movie_offset"),
            "movie_id",
            "left",
        )
        with_biases = with_biases.join(
            materialize(self.users.selectExpr("user_id", "offset AS user_offset")),
            "user_id",
            "left",
        )
        prediction = (
            F.expr("coalesce(movie_offset, 0) + coalesce(user_offset, 0)") + self.mean
        )
        clipped = F.greatest(F.lit(MIN_RATING), F.least(F.lit(MAX_RATING), prediction))
        return with_biases.select(*df.columns, clipped.alias("predicted"))


def aggregate_user_movie_pairs(ratings: DataFrame) -> DataFrame:
    """Return one row per user and movie with the rating count (``times``) and rating sum (``stars``)."""
    return ratings.groupBy("user_id", "movie_id").agg(
        F.count("*").alias("times"), F.sum("rating").alias("stars")
    )


def fit_biases(pairs: DataFrame, sweeps: int, damping: float) -> BiasModel:
    """Fit movie and user biases to the output of ``aggregate_user_movie_pairs`` for ``sweeps`` iterations.

    User biases start at 0. Each update replaces the previous one in shared storage, so at most one update is
    recomputed after executor loss.
    """
    if sweeps < 1:
        raise ValueError("at least one sweep is needed")
    pairs = materialize(pairs)
    global_mean = pairs.agg(
        F.coalesce(F.sum("stars") / F.sum("times"), F.lit(MAX_RATING / 2))
    ).first()[0]

    def compute_biases(key: str, pairs_with_bias: DataFrame) -> DataFrame:
        residual = F.col("stars") - F.col("times") * (F.col("offset") + global_mean)
        bias = F.sum(residual) / (F.sum("times") + damping)
        return pairs_with_bias.groupBy(key).agg(
            bias.alias("offset"), F.sum("times").alias("rating_count")
        )

    movie_biases = materialize(
        compute_biases("movie_id", pairs.withColumn("offset", F.lit(0.0)))
    )
    with (
        transient_shuffles(pairs.sparkSession),
        RepeatedJoin(pairs, "movie_id", grouped_by="user_id") as movie_join,
        RepeatedJoin(pairs, "user_id", grouped_by="movie_id") as user_join,
    ):
        for _ in range(sweeps - 1):
            user_biases = materialize(
                compute_biases("user_id", movie_join.to(movie_biases))
            )
            release(movie_biases)
            movie_biases = materialize(
                compute_biases("movie_id", user_join.to(user_biases))
            )
            release(user_biases)
    return BiasModel(
        global_mean,
        movie_biases,
        users=compute_biases("user_id", pairs.join(movie_biases, "movie_id")),
    )


def bias_adjusted_averages(
    ratings: DataFrame, movies: DataFrame, sweeps: int = 10, damping: float = 5.0
) -> DataFrame:
    """Return each movie's average rating, adjusted for user bias and damped for movies with few ratings."""
    pairs = aggregate_user_movie_pairs(
        ratings.filter(f"{RATING_RANGE_CHECK} AND user_id IS NOT NULL")
    )
    model = fit_biases(join_movies(pairs, movies), sweeps, damping)
    return model.movies.select(
        "movie_id",
        "rating_count",
        (F.col("offset") + model.mean).alias("adjusted_rating"),
    )


def predict_ratings(ratings: DataFrame, cutoff: date) -> DataFrame:
    """Train on the ratings before ``cutoff`` and predict each later one."""
    train_ratings, test_ratings = split_by_cutoff(ratings, cutoff)
    model = fit_biases(
        aggregate_user_movie_pairs(train_ratings),
        PREDICTION_ITERATIONS,
        PREDICTION_DAMPING,
    )
    return model.predict(
        test_ratings.selectExpr("id AS rating_id", "user_id", "movie_id")
    )

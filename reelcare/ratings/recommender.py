"""Movie recommendations using cluster-based collaborative filtering.

Users are clustered into taste groups by the movies they rated. Each group ranks all movies, and users
are recommended the top-ranked movies they have not rated. For a user who rated k movies, the top k + n
contain at least n unrated ones, so the exact top n are found without scoring every user-movie pair.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelcare.operators.grids import explode_sequence
from reelcare.operators.numbering import number_within, top_per_group
from reelcare.operators.repeated_join import RepeatedJoin
from reelcare.plans.scratch import materialize, release, transient_shuffles
from reelcare.plans.sizing import fits_broadcast
from reelcare.ratings.rules import split_by_cutoff

TASTE_COLUMNS = tuple(f"taste{index}" for index in range(16))
NUM_ITERATIONS = 3
# Pseudo-counts that keep rarely rated movies and low-activity users from dominating a taste dimension.
MOVIE_DAMPING = 50
USER_DAMPING = 5
# Ratings at or above this threshold count as votes; every rating adds a small weight as implicit feedback.
MIN_VOTE_RATING = 4.0
INTEREST_WEIGHT = 0.05
# Weight of global popularity relative to popularity within the taste group.
GLOBAL_POPULARITY_WEIGHT = 0.3


def recommend_movies(ratings: DataFrame, cutoff: date, n: int = 10) -> DataFrame:
    """Recommend the top ``n`` movies to each user with ratings before ``cutoff``, excluding those rated by then.

    The score is the movie's blended vote share for the user's taste group, times the user's rated movie count.
    """
    train, _ = split_by_cutoff(ratings, cutoff)
    vote = (F.max("rating") >= MIN_VOTE_RATING).cast("double") + INTEREST_WEIGHT
    interactions = materialize(
        train.groupBy("user_id", "movie_id").agg(vote.alias("vote"))
    )
    user_groups = materialize(assign_taste_groups(interactions))
    rank_limits = user_groups.groupBy("taste").agg((F.max("movies") + n).alias("depth"))
    top_ranked = (
        _rank_movies_by_taste(interactions, user_groups)
        .join(F.broadcast(rank_limits), "taste")
        .filter("place <= depth")
    )
    rankings = materialize(top_ranked.drop("depth"))
    seen = interactions.join(
        rankings.select("movie_id").distinct(), "movie_id", "left_semi"
    )
    seen = materialize(seen.select("user_id", "movie_id"))
    seen_counts = user_groups.join(
        seen.groupBy("user_id").count().hint("merge"), "user_id", "left"
    ).fillna(0, ["count"])
    user_ranks = explode_sequence(seen_counts, F.col("count") + n, "place")
    # Spark's size estimate ignores the explode, so without a join hint it would broadcast user_ranks.
    candidates = user_ranks.join(
        rankings.hint("broadcast" if fits_broadcast(rankings) else "merge"),
        ["taste", "place"],
    )
    unseen = candidates.join(seen.hint("merge"), ["user_id", "movie_id"], "left_anti")
    recommendations = top_per_group(unseen, ["user_id"], ["place"], n)
    return recommendations.selectExpr(
        "user_id", "row_no", "movie_id", "share * movies AS score"
    )


def assign_taste_groups(interactions: DataFrame) -> DataFrame:
    """Return ``user_id``, movie count (``movies``) and group (``taste``), given distinct user-movie pairs.

    User vectors are initialised with pseudo-random signs, then averaged alternately over movies and users
    (iterated random projection, Chen et al. 2019). Users who rate similar movies get similar vectors, and
    each user's group is their largest dimension after scaling by its standard deviation.
    """
    random_signs = (
        f"signum(xxhash64('{taste}', user_id)) AS {taste}" for taste in TASTE_COLUMNS
    )
    with (
        transient_shuffles(interactions.sparkSession),
        RepeatedJoin(interactions, "movie_id", grouped_by="user_id") as movie_join,
        RepeatedJoin(interactions, "user_id", grouped_by="movie_id") as user_join,
    ):
        user_vectors = _update_user_vectors(
            interactions.selectExpr("movie_id", *random_signs), movie_join
        )
        for _ in range(NUM_ITERATIONS - 1):
            previous_vectors, user_vectors = user_vectors, _update_user_vectors(
                user_join.to(user_vectors), movie_join
            )
            release(previous_vectors)
    stddevs = user_vectors.agg(
        *(F.stddev_pop(taste).alias(taste) for taste in TASTE_COLUMNS)
    ).first()
    scaled = F.array(
        *(F.col(taste) / (stddevs[taste] or 1.0) for taste in TASTE_COLUMNS)
    )
    return user_vectors.select(
        "user_id",
        "movies",
        (F.array_position(scaled, F.array_max(scaled)) - 1).alias("taste"),
    )


def _update_user_vectors(
    rater_vectors: DataFrame, movie_join: RepeatedJoin
) -> DataFrame:
    """Compute each user's next vector (the damped mean of their movies' vectors) and movie count (``movies``).

    A movie's vector is the damped mean of its raters' vectors, centred on the global mean.
    """
    sums = [F.expr(f"sum({taste}) AS {taste}") for taste in TASTE_COLUMNS]
    movie_sums = materialize(
        rater_vectors.groupBy("movie_id").agg(F.count("*").alias("raters"), *sums)
    )
    global_mean = movie_sums.selectExpr(
        *(
            f"coalesce(sum({taste}) / sum(raters), 0) AS {taste}"
            for taste in TASTE_COLUMNS
        )
    ).first()
    centred = (
        f"({taste} - raters * {global_mean[taste]}D) / (raters + {MOVIE_DAMPING}) AS {taste}"
        for taste in TASTE_COLUMNS
    )
    means = [
        F.expr(f"sum({taste}) / (count(*) + {USER_DAMPING}) AS {taste}")
        for taste in TASTE_COLUMNS
    ]
    rated_movie_vectors = movie_join.to(movie_sums.selectExpr("movie_id", *centred))
    user_vectors = materialize(
        rated_movie_vectors.groupBy("user_id").agg(F.count("*").alias("movies"), *means)
    )
    release(movie_sums)
    return user_vectors


def _rank_movies_by_taste(interactions: DataFrame, user_groups: DataFrame) -> DataFrame:
    """Rank movies (``place``) within each ``taste`` group by ``share``, a blend of group and global vote shares."""
    vote_sums = [
        F.expr(f"sum(IF(taste = {index}, vote, 0)) AS {taste}")
        for index, taste in enumerate(TASTE_COLUMNS)
    ]
    # Force a sort-merge join: user_groups compresses so well that Spark would broadcast even millions of rows.
    votes = interactions.join(user_groups.hint("merge"), "user_id")
    movie_votes = materialize(
        votes.groupBy("movie_id").agg(F.sum("vote").alias("site"), *vote_sums)
    )
    totals = movie_votes.selectExpr(
        *(
            f"coalesce(nullif(sum({name}), 0), 1) AS {name}"
            for name in ("site", *TASTE_COLUMNS)
        )
    ).first()
    group_shares = F.array(*(F.col(taste) / totals[taste] for taste in TASTE_COLUMNS))
    scored = movie_votes.select(
        "movie_id", "site", F.posexplode(group_shares).alias("taste", "own")
    ).select(
        "taste",
        "movie_id",
        (
            F.col("own") + GLOBAL_POPULARITY_WEIGHT * F.col("site") / totals["site"]
        ).alias("share"),
    )
    return number_within(scored, "taste", [F.desc("share"), "movie_id"], "place")

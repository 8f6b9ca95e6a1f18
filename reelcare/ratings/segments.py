"""Audience segmentation by clustering users on the genres they rate."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelcare.operators.grouping import bounded_join, gather_by
from reelcare.operators.joins import semi_join_parent
from reelcare.operators.numbering import number_rows
from reelcare.plans.scratch import materialize
from reelcare.ratings.listings import genre_catalogue
from reelcare.ratings.rules import parse_genre_lists

SEED = 7


def build_genre_profiles(
    ratings: DataFrame, users: DataFrame, movies: DataFrame, min_movies: int
) -> DataFrame:
    """Return ``user_id``, ``movie_count`` and ``profile``, the genre distribution of the user's rated movies.

    Each genre is one feature. Profiles are sparse vectors, so they store only the genres the user has rated.
    """
    ranked_genres = number_rows(
        genre_catalogue(movies), [F.desc("movie_count"), "genre"], first=0
    )
    genre_indices = materialize(
        ranked_genres.selectExpr("genre", "int(row_no) AS axis")
    )

    user_movies = bounded_join(
        ratings.dropna(subset=["user_id", "movie_id"]),
        parse_genre_lists(movies),
        "movie_id",
    )
    user_movies = user_movies.select("movie_id", "user_id", "genres")
    user_movies = gather_by(
        user_movies, "user_id", split_by="movie_id", sized_like=ratings
    ).distinct()
    genre_counts = (
        user_movies.select("user_id", F.posexplode("genres").alias("position", "genre"))
        .join(genre_indices, "genre")
        .groupBy("user_id", "axis")
        .agg(
            F.count("*").alias("hits"),
            F.count_if(F.col("position") == 0).alias("movies"),
        )
    )
    user_stats = genre_counts.groupBy("user_id").agg(
        F.sum("movies").alias("movie_count"),
        F.sum("hits").alias("total"),
        F.sort_array(F.collect_list(F.struct("axis", "hits"))).alias("genres"),
    )
    genre_shares = F.transform("genres.hits", lambda count: count / F.col("total"))
    profile = _sparse_vector(genre_indices.count(), F.col("genres.axis"), genre_shares)
    active_users = semi_join_parent(
        user_stats.filter(F.col("movie_count") >= min_movies), "user_id", users
    )
    return active_users.select("user_id", "movie_count", profile.alias("profile"))


def user_taste_segments(
    ratings: DataFrame,
    users: DataFrame,
    movies: DataFrame,
    num_segments: int = 8,
    min_movies: int = 10,
) -> DataFrame:
    """Cluster users who rated at least ``min_movies`` movies, using k-means on their genre profiles."""
    profiles = materialize(build_genre_profiles(ratings, users, movies, min_movies))
    if profiles.isEmpty():
        return profiles.select("user_id", "movie_count", F.lit(0).alias("segment"))
    model = KMeans(
        k=num_segments, seed=SEED, featuresCol="profile", predictionCol="segment"
    ).fit(profiles)
    return model.transform(profiles).select("user_id", "movie_count", "segment")


def _sparse_vector(size: int, indices: Column, values: Column) -> Column:
    """Build a sparse vector via JSON, which keeps the work in the JVM. Spark SQL has no sparse vector constructor."""
    fields = {
        "type": F.lit(0),
        "size": F.lit(size),
        "indices": indices,
        "values": values,
    }
    vector = F.struct(*(value.alias(name) for name, value in fields.items()))
    return F.from_json(
        F.to_json(F.struct(vector.alias("vector"))),
        StructType().add("vector", VectorUDT()),
    )["vector"]

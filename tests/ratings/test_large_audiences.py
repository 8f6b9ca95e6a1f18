"""Test that ratings are aggregated per user and genre in bounded partitions without shuffling those aggregates."""

import pytest

from reelcare.operators import grouping
from reelcare.ratings import audience
from tests.support import assert_same_rows, counting_rows, make_df

USERS, MOVIES, RATINGS = 500, 97, 8_000


def site(spark, user_id_expr):
    ratings_df = spark.range(RATINGS).selectExpr(
        "id",
        f"{user_id_expr} AS user_id",
        f"id % {MOVIES} AS movie_id",
        "id % 11 / 2 AS rating",
    )
    users_df = make_df(
        "users",
        [
            {"id": key, "gender": ("male", "female", None)[key % 3]}
            for key in range(USERS)
        ],
    )
    movies_df = make_df(
        "movies",
        [
            (key, "title", None, f"a{key % 7}|b{key % 11}|c{key % 5}")
            for key in range(MOVIES)
        ],
    )
    return ratings_df, users_df, movies_df


@pytest.mark.parametrize(
    "user", [f"id % {USERS}", f"IF(id % 2 = 0, 0, id % {USERS})"], ids=["even", "hot"]
)
def test_cube_does_not_shuffle_a_row_per_rating_and_genre(spark, monkeypatch, user):
    tables = site(spark, user)
    expected = audience.genre_audience_cube(*tables).toArrow()
    monkeypatch.setattr(grouping, "ROWS_PER_TASK", 500)
    with counting_rows(spark) as metrics:
        assert_same_rows(audience.genre_audience_cube(*tables), expected)
    assert metrics["per_task"] <= RATINGS / spark.sparkContext.defaultParallelism + 500


def test_partitions_scale_with_row_count_and_split_hot_key(spark, monkeypatch):
    monkeypatch.setattr(grouping, "ROWS_PER_TASK", 200)
    skewed_df = spark.range(6_000).selectExpr(
        "id", "IF(id % 2 = 0, 0, id % 1000) AS key"
    )
    repartitioned_df = grouping.gather_by(
        skewed_df, "key", split_by="id", sized_like=skewed_df
    )
    assignments_pdf = repartitioned_df.selectExpr(
        "key", "spark_partition_id() AS task"
    ).toPandas()
    assert (
        len(assignments_pdf) == 6_000
        and assignments_pdf.task.value_counts().max() < 400
    )
    assert (
        assignments_pdf[assignments_pdf.key > 0].groupby("key").task.nunique() == 1
    ).all()

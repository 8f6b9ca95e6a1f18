"""Test that shuffle volume per training iteration scales with users and movies, not ratings."""

import pytest

from reelcare.operators import repeated_join
from reelcare.ratings import offsets
from reelcare.session import session_settings
from tests.support import assert_same_rows, counting_rows


@pytest.mark.usefixtures("everything_is_large")
def test_shuffle_per_iteration_is_bounded_by_user_and_movie_counts(spark):
    num_keys = 500
    num_cores = spark.sparkContext.defaultParallelism
    pairs = spark.range(40_000).selectExpr(
        f"id % {num_keys} AS user_id",
        f"pmod(xxhash64(id), {num_keys}) AS movie_id",
        "1L AS times",
        "double(id % 6) AS stars",
    )

    def count_shuffled_rows(num_iterations):
        with session_settings(
            spark, {"spark.sql.shuffle.partitions": "32"}
        ), counting_rows(spark) as metrics:
            offsets.fit_biases(pairs, num_iterations, damping=5.0)
        return metrics["shuffled"]

    assert (
        count_shuffled_rows(3) - count_shuffled_rows(2) <= 5 * num_cores**0.5 * num_keys
    )


@pytest.mark.usefixtures("everything_is_large")
def test_grid_partitioned_join_matches_regular_join(spark, monkeypatch):
    monkeypatch.setattr(repeated_join, "KEYS_PER_BAND", 15)
    left_df = spark.range(2_000).selectExpr(
        "id", "nullif(id % 41, 3) AS key", "nullif(id % 53, 5) AS other"
    )
    right_df = spark.range(5, 60).selectExpr("int(id) AS key", "id * 2 AS value")
    with repeated_join.RepeatedJoin(left_df, "key", grouped_by="other") as grid_join:
        assert_same_rows(grid_join.to(right_df), left_df.join(right_df, "key"))

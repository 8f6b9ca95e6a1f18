"""Test that genre profiles are built within the partition that holds each user's ratings."""

from reelcare.operators import grouping
from reelcare.ratings import segments
from tests.ratings.test_large_audiences import RATINGS, USERS, site
from tests.support import counting_rows


def test_profiles_shuffle_ratings_once(spark, monkeypatch):
    ratings_df, users_df, movies_df = site(spark, f"id % {USERS}")
    expected = segments.build_genre_profiles(
        ratings_df, users_df, movies_df, min_movies=10
    ).collect()
    monkeypatch.setattr(grouping, "ROWS_PER_TASK", 500)
    with counting_rows(spark) as metrics:
        profiles = segments.build_genre_profiles(
            ratings_df, users_df, movies_df, min_movies=10
        ).collect()
    assert len(profiles) == USERS and sorted(profiles) == sorted(expected)
    assert metrics["shuffled"] < 2.1 * RATINGS

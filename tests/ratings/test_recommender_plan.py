"""Test that the recommender's broadcast size is bounded by the movie rankings, not the user count."""

import re
from datetime import date

from reelcare.ratings import recommender


def test_broadcasts_only_top_ranked_movies(spark, capsys):
    ratings = spark.range(6_000).selectExpr(
        "id", "id % 300 user_id", "id movie_id", "4.0D rating", "1L timestamp"
    )
    recs = recommender.recommend_movies(ratings, date(2025, 1, 1))
    recs.explain()
    (rank_join,) = re.findall(r"\w+Join \[taste.*place.*", capsys.readouterr().out)
    assert "BuildRight" in rank_join
    assert recs.filter("movie_id % 300 <> user_id").count() == 3_000

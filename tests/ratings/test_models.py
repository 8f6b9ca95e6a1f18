"""Test estimates and model outputs against exact values and held-out ratings."""

from datetime import date

import pandas as pd
import pytest

from reelcare.functions.times import unix_midnight
from reelcare.plans.scratch import shared_folder
from reelcare.ratings import offsets, queries, recommender, segments
from reelcare.sources import files
from tests.support import assert_same_rows, make_df, run_sql, sample_dir

CUTOFF = date(2025, 1, 1)
VALID_RATINGS_SQL = "SELECT * FROM ratings WHERE rating BETWEEN 0 AND 5 AND user_id IS NOT NULL AND movie_id IS NOT NULL"
RATINGS_BY_GENRE_SQL = """
    FROM ratings
    JOIN (SELECT DISTINCT id AS movie_id, unnest(string_split(genres, '|')) AS genre FROM movies) USING (movie_id)
    WHERE genre <> '' AND user_id IS NOT NULL"""


def split_ratings_at_cutoff(data_dir):
    ratings = run_sql(VALID_RATINGS_SQL, data_dir).to_pandas()
    return (
        ratings[ratings.timestamp < unix_midnight(CUTOFF)],
        ratings[ratings.timestamp >= unix_midnight(CUTOFF)],
    )


def pairs(df):
    return set(zip(df.user_id, df.movie_id))


def flip_ratings_after_cutoff(ratings):
    def is_held_out(row):
        return row["rating"] is not None and (row["timestamp"] or 0) >= unix_midnight(
            CUTOFF
        )

    return [
        {**row, "rating": 5 - row["rating"]} if is_held_out(row) else row
        for row in ratings
    ]


@pytest.mark.usefixtures("everything_is_large")
def test_bias_adjusted_averages_match_pandas_reference(spark, messy_dir):
    ratings = run_sql(
        f"{VALID_RATINGS_SQL} AND movie_id IN (SELECT id FROM movies)", messy_dir
    ).to_pandas()
    centred = ratings.rating - ratings.rating.mean()
    user_bias = 0
    for _ in range(10):
        by_movie = (centred - user_bias).groupby(ratings.movie_id)
        movie_bias = by_movie.transform("sum") / (by_movie.transform("size") + 5)
        by_user = (centred - movie_bias).groupby(ratings.user_id)
        user_bias = by_user.transform("sum") / (by_user.transform("size") + 5)
    result = (
        queries.bias_adjusted_averages(spark, messy_dir)
        .toPandas()
        .set_index("movie_id")
    )
    assert result.rating_count.to_dict() == by_movie.size().to_dict()
    expected = dict(zip(ratings.movie_id, movie_bias + ratings.rating.mean()))
    assert result.adjusted_rating.to_dict() == pytest.approx(expected, abs=1e-12)


def test_fit_retains_only_input_and_final_iteration_in_scratch_dir(spark, messy_dir):
    entries_before = set(files.list_names(spark, shared_folder(spark)))
    queries.bias_adjusted_averages(spark, messy_dir, sweeps=4)
    assert len(set(files.list_names(spark, shared_folder(spark))) - entries_before) == 2


def test_predictions_beat_mean_baseline_on_held_out_ratings(spark):
    train, holdout = split_ratings_at_cutoff(sample_dir("sf0.01"))
    predicted = (
        queries.predict_ratings(spark, sample_dir("sf0.01"))
        .toPandas()
        .set_index("rating_id")
        .predicted
    )
    assert sorted(predicted.index) == sorted(holdout.id)
    rmse = ((holdout.rating - holdout.id.map(predicted)) ** 2).mean() ** 0.5
    assert rmse <= 0.8 * ((holdout.rating - train.rating.mean()) ** 2).mean() ** 0.5


def test_predictions_handle_cold_start_and_ignore_held_out_values(messy):
    cold_start_rating = {
        "id": -99,
        "user_id": -99,
        "movie_id": -99,
        "rating": 1.0,
        "timestamp": unix_midnight(CUTOFF),
    }
    ratings = [*messy["ratings"], cold_start_rating]
    predictions = offsets.predict_ratings(make_df("ratings", ratings), CUTOFF)
    assert predictions.toPandas().predicted.between(0, 5).all()
    flipped_ratings = make_df("ratings", flip_ratings_after_cutoff(ratings))
    assert_same_rows(offsets.predict_ratings(flipped_ratings, CUTOFF), predictions)


def validate_recommendations(result, train):
    recs = result.toPandas().sort_values(["user_id", "row_no"])
    expected_counts = (
        train.movie_id.nunique() - train.groupby("user_id").movie_id.nunique()
    ).clip(upper=10)
    by_user = recs.groupby("user_id")
    assert (
        by_user.movie_id.nunique().to_dict()
        == expected_counts[expected_counts > 0].to_dict()
    )
    assert (recs.row_no == by_user.cumcount() + 1).all()
    assert recs.score.notna().all() and not (by_user.score.diff() > 0).any()
    assert recs.movie_id.isin(train.movie_id).all() and not pairs(recs) & pairs(train)
    return recs


def test_recommendations_beat_popularity_baseline_on_held_out_ratings(spark):
    train, holdout = split_ratings_at_cutoff(sample_dir("sf0.01"))
    recs = validate_recommendations(
        queries.recommend_movies(spark, sample_dir("sf0.01")), train
    )
    popular_movies = train[train.rating >= 4].movie_id.value_counts().index.tolist()
    baseline_pairs = {
        (user, movie)
        for user, seen in train.groupby("user_id").movie_id.agg(set).items()
        for movie in [
            movie for movie in popular_movies[: len(seen) + 10] if movie not in seen
        ][:10]
    }
    liked_pairs = pairs(holdout[holdout.rating >= 4])
    assert len(pairs(recs) & liked_pairs) > len(baseline_pairs & liked_pairs)


@pytest.mark.usefixtures("everything_is_large")
def test_recommends_all_unrated_movies_when_fewer_than_limit(messy, messy_dir):
    train, _ = split_ratings_at_cutoff(messy_dir)
    recs = validate_recommendations(
        recommender.recommend_movies(make_df("ratings", messy["ratings"]), CUTOFF),
        train,
    )
    assert len(recs) < 10 * train.user_id.nunique()


def test_held_out_ratings_do_not_affect_recommendations(messy):
    train = [
        row
        for row in messy["ratings"]
        if (row["timestamp"] or 0) < unix_midnight(CUTOFF)
    ]
    assert len(train) < len(messy["ratings"])
    tables = make_df("ratings", messy["ratings"]), make_df("ratings", train)
    assert_same_rows(
        *(recommender.recommend_movies(ratings, CUTOFF) for ratings in tables)
    )


def test_each_genre_has_unique_feature_index():
    keys = range(600)
    ratings = make_df("ratings", zip(keys, keys, keys))
    users = make_df("users", zip(keys))
    movies = make_df("movies", [(key, "title", None, f"genre {key}") for key in keys])
    profiles = segments.build_genre_profiles(
        ratings, users, movies, min_movies=1
    ).collect()
    assert sorted((*row.profile.indices, *row.profile.values) for row in profiles) == [
        (key, 1.0) for key in keys
    ]


def get_segments_and_profiles(spark, data_dir):
    known_users_sql = f"{RATINGS_BY_GENRE_SQL} AND user_id IN (SELECT id FROM users)"
    rated = run_sql(
        f"SELECT DISTINCT user_id, movie_id, genre {known_users_sql}", data_dir
    ).to_pandas()
    movie_counts = rated.groupby("user_id").movie_id.nunique()
    result = (
        queries.user_taste_segments(spark, data_dir).toPandas().set_index("user_id")
    )
    assert result.movie_count.to_dict() == movie_counts[movie_counts >= 10].to_dict()
    assert result.segment.between(0, 7).all()
    return (
        result.segment,
        pd.crosstab(rated.user_id, rated.genre, normalize="index").loc[result.index],
    )


def test_segments_explain_genre_profile_variance(spark):
    labels, profiles = get_segments_and_profiles(spark, sample_dir("sf0.01"))
    within_cluster_sse = (
        ((profiles - profiles.groupby(labels).transform("mean")) ** 2).to_numpy().sum()
    )
    assert (
        within_cluster_sse <= 0.7 * ((profiles - profiles.mean()) ** 2).to_numpy().sum()
    )


def test_identical_profiles_share_a_segment(spark, messy_dir):
    labels, profiles = get_segments_and_profiles(spark, messy_dir)
    assert (labels.groupby(profiles.apply(tuple, axis=1)).nunique() == 1).all()


@pytest.mark.parametrize("scale", ["sf0.1", None], ids=["sample", "messy"])
def test_reach_estimates_are_within_tolerance(spark, messy_dir, scale):
    data_dir = sample_dir(scale) if scale else messy_dir
    exact = run_sql(
        f"""SELECT genre, year, count(*) AS n, count(DISTINCT user_id) AS users
            FROM (SELECT *, year(make_timestamp(timestamp * 1000000)) AS year
                  {RATINGS_BY_GENRE_SQL} AND timestamp BETWEEN -62135596800 AND 253402300799)
            GROUP BY genre, ROLLUP (year)""",
        data_dir,
    ).to_pandas()
    joined = exact.merge(
        queries.approx_genre_reach(spark, data_dir).toPandas(),
        on=["genre", "year"],
        how="outer",
    )
    assert len(joined) == len(exact) and (joined.n == joined.rating_count).all()
    assert (
        (joined.user_estimate - joined.users).abs()
        <= (0.03 * joined.users).clip(lower=1)
    ).all()

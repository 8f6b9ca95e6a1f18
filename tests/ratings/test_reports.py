"""Test the options, edge cases and output files of the rating reports."""

from pathlib import Path
from random import Random

import pytest

from reelcare.catalog import load_equivalent_sql, jobs
from reelcare.ratings import audience, listings, queries, rankings, report_jobs
from reelcare.sources.store import Store
from tests.support import (
    assert_same_rows,
    read_published_csv,
    make_df,
    run_sql,
    collect_tuples,
)


def make_ratings(*rows):
    """Build a ratings DataFrame from tuples of user ID, movie ID and optional rating and timestamp."""
    return make_df(
        "ratings", [(rating_id, *row) for rating_id, row in enumerate(rows, 1)]
    )


def test_anywhere_in_list_matches_genre_at_any_position():
    genre_lists = ["drama", "Comedy|Drama", "Melodrama", None]
    movies = make_df(
        "movies",
        [(key, f"m{key}", 2010, genres) for key, genres in enumerate(genre_lists)],
    )
    tables = (
        movies,
        make_ratings(*((1, key, 4.5) for key in range(4))),
        make_df("users", [{"id": 1, "gender": "female"}]),
    )
    assert collect_tuples(audience.count_likes_by_segment(*tables), "title") == [
        ("m0",)
    ]
    assert collect_tuples(
        audience.count_likes_by_segment(*tables, anywhere_in_list=True), "title"
    ) == [("m0",), ("m1",)]


def test_leaderboard_ranks_by_unrounded_mean_and_rounds_half_up():
    movies = make_df("movies", [(key, f"m{key}") for key in (1, 2, 3, 4)])
    ratings_by_movie = {
        1: [4.0] * 499 + [4.5],
        2: [4.0] * 124 + [4.5],
        3: [2.0] * 13 + [2.5] * 7,
        4: [None],
        99: [5.0],
    }
    ratings = make_ratings(
        *(
            (1, movie, rating)
            for movie, values in ratings_by_movie.items()
            for rating in values
        )
    )
    leaderboard = rankings.movie_leaderboard(movies, ratings)
    assert collect_tuples(leaderboard, "avg_rating", "rank_by_avg") == [
        (4.0, 2),
        (4.0, 1),
        (2.18, 3),
        (None, 4),
    ]


def test_single_movie_is_recommended():
    extremes = rankings.best_and_worst_movies(
        make_df("movies", [(1, "m")]), make_ratings((1, 1, 0.5), (1, 99, 5.0))
    )
    assert collect_tuples(extremes, "recommended") == [("yes",)]


def test_latest_rating_with_unknown_movie_does_not_fall_back_to_older_rating():
    ratings = make_ratings(
        (1, 1, 1.0, 10), (1, 99, 2.0, 20), (2, 1, 3.0, 5), (2, 1, 4.0, 5)
    )
    latest = listings.latest_rating_per_user(
        ratings, make_df("users", [(1,), (2,)]), make_df("movies", [(1, "m")])
    )
    assert collect_tuples(latest, "user_id", "rating") == [(2, 4.0)]


@pytest.mark.parametrize(
    "run", [report_jobs.basic_report_run, report_jobs.advanced_report_run]
)
def test_report_run_writes_sorted_reports(spark, messy_dir, output, run):
    reports = [
        name for (name,) in collect_tuples(run(spark, messy_dir, output), "report")
    ]
    store = Store(spark, output)
    for name in set(reports) & set(jobs()):
        assert_same_rows(
            store.read(name), run_sql(load_equivalent_sql(jobs()[name]), messy_dir)
        )
        sort_col = next(
            (
                column
                for column in ("row_no", "movie_id", "year")
                if column in store.read(name).columns
            ),
            None,
        )
        sort_keys = [
            int(record[sort_col] or 0)
            for record in read_published_csv(store, name)
            if sort_col
        ]
        assert sort_keys == sorted(sort_keys)


def test_user_id_extremes_are_written_as_two_lines(spark, messy_dir, output):
    result = report_jobs.user_id_extremes(spark, messy_dir, output)
    extremes = {
        bound: f"{user_id} {row_count}"
        for bound, user_id, row_count in collect_tuples(result)
    }
    (output_file,) = Path(output).glob("user_id_extremes/*/*.txt")
    assert output_file.read_text().splitlines() == [extremes["min"], extremes["max"]]


def test_new_rating_ids_start_from_given_value(spark, messy, messy_dir):
    new_ids = [
        new_id
        for _, new_id in collect_tuples(
            queries.assign_rating_ids(spark, messy_dir, first=500)
        )
    ]
    assert new_ids == list(range(500, 500 + len(messy["ratings"])))

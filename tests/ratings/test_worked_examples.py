"""Test reports on a small synthetic ratings dataset against hand-computed results."""

from datetime import date, datetime
from itertools import permutations

import pytest

from reelcare.ingest import jobs as loads
from reelcare.ratings import queries, rankings
from tests.support import assert_same_rows, make_df, write_tables

START_OF_2010 = 1_262_304_000
END_OF_2012 = 1_356_998_399
FILES = {
    ("a", "movies.csv"): [
        "\ufeffid; title ;genres",
        '1;"One; two";Drama|Noir',
        "",
        "2;Short",
        "3;Long;Noir;surplus",
    ],
    ("a", "movies.txt"): ["id\ttitle"],
    ("a", "genres.txt"): ["Drama"],
    ("a", "users.txt"): ["id|occupation", "1|pilot"],
    ("b", "users.txt"): ["id|occupation", "1|pilot", "2|baker", "3|"],
    ("b", "occupation.txt"): [" baker "],
}
RATING_TABLES = {
    "movies": [
        (1, "Beta", 2001, "Drama|Noir|Drama|"),
        (2, "Alpha", 2001, "Noir"),
        (3, "Zeta", None, None),
        (4, "Idle", 1990, " Noir"),
    ],
    "users": [
        (1, "Zoe Abel", None, "female", date(2020, 5, 1), "pilot"),
        (2, "Adam  Ames", None, "male", date(2020, 1, 1), "pilot"),
        (3, "Ada", None, "female", date(2020, 2, 1), None),
        (4, "Bo abel", None, "male", date(2021, 1, 1), None),
        (5, None, None, None, date(2021, 1, 1), None),
        (6, "Cy Aho", None, "male", None, None),
    ],
    "ratings": [
        (1, 1, 1, 5.0, START_OF_2010),
        (2, 1, 1, 4.0, END_OF_2012),
        (3, 2, 2, 4.5, START_OF_2010),
        (4, 3, 2, 7.0, END_OF_2012 + 1),
        (5, 3, 99, 0.5, START_OF_2010),
        (6, 99, 3, None, None),
        (7, 1, None, None, START_OF_2010),
    ],
    "tags": [
        *((tag_id, 1, 1, "Dark") for tag_id in (1, 2)),
        (3, 2, 1, " dark "),
        (4, 2, 1, "ЖУТЬ"),
        (5, None, 2, "x"),
        (6, 1, 99, "x"),
    ],
    "dataset_lines": [
        (0, *file, *line)
        for file, lines in FILES.items()
        for line in enumerate(lines, 1)
    ],
}
EXPECTED = {
    queries.rated_movies: [
        (1, 3, "Zeta", None),
        (2, 2, "Alpha", 2001),
        (3, 1, "Beta", 2001),
    ],
    queries.rating_details: [
        (1, 4, "Ada", "Alpha", 2001, 7.0, datetime(2013, 1, 1)),
        (2, 3, "Adam  Ames", "Alpha", 2001, 4.5, datetime(2010, 1, 1)),
        (3, 2, "Zoe Abel", "Beta", 2001, 4.0, datetime(2012, 12, 31, 23, 59, 59)),
        (4, 1, "Zoe Abel", "Beta", 2001, 5.0, datetime(2010, 1, 1)),
    ],
    queries.movie_tag_list: [
        (1, "Alpha", 2001, "x"),
        *(
            (row_no, "Beta", 2001, tag)
            for row_no, tag in enumerate([" dark ", "Dark", "Dark", "ЖУТЬ"], 2)
        ),
    ],
    queries.users_by_surname_initial: [
        (1, 6, "Cy Aho", None),
        (2, 3, "Ada", date(2020, 2, 1)),
        (3, 1, "Zoe Abel", date(2020, 5, 1)),
    ],
    queries.registrations_by_year: [(2020, 3), (2021, 2), (None, 1)],
    queries.registration_extremes: [(2020, 3), (None, 1)],
    queries.segment_period_stats: [(4, 3.17)],
    queries.genre_catalogue: [("Drama", 1), ("Noir", 2), (" Noir", 1)],
    queries.top_tags_per_movie: [(1, 1, "dark", 2), (1, 2, "жуть", 1)],
    queries.genre_audience_cube: [
        ("Drama", "both", "female", "pilot", 2, 1, 1, 4.5),
        ("Drama", "gender", "female", None, 2, 1, 1, 4.5),
        ("Drama", "occupation", None, "pilot", 2, 1, 1, 4.5),
        ("Drama", "all", None, None, 2, 1, 1, 4.5),
        ("Noir", "both", "female", "pilot", 2, 1, 1, 4.5),
        ("Noir", "both", "male", "pilot", 1, 1, 1, 4.5),
        ("Noir", "gender", "female", None, 2, 1, 1, 4.5),
        ("Noir", "gender", "male", None, 1, 1, 1, 4.5),
        ("Noir", "occupation", None, "pilot", 3, 2, 2, 4.5),
        ("Noir", "all", None, None, 3, 2, 2, 4.5),
    ],
    loads.profile_delimited_files: [
        ("a", "movies.csv", True, "semicolon", "id,title,genres", 3, 1, 1, 1),
        ("a", "movies.txt", False, "tab", "id,title", 0, 0, 0, 0),
        ("a", "users.txt", True, "pipe", "id,occupation", 1, 0, 0, 0),
        ("b", "users.txt", True, "pipe", "id,occupation", 3, 0, 0, 0),
    ],
    loads.check_vocabulary_use: [
        ("a", "genres", "Noir", 2),
        ("b", "occupation", "pilot", 1),
    ],
}


@pytest.fixture(scope="module")
def site(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("site"), **RATING_TABLES)


@pytest.mark.parametrize("job", EXPECTED, ids=lambda job: job.__name__)
def test_report_matches_expected_rows(spark, site, job):
    assert_same_rows(job(spark, site), EXPECTED[job])


def test_genre_ranking_breaks_ties_by_rating_count(spark, site):
    expected = [
        ("Drama", 1, 1, "Beta", 2, 4.5),
        ("Noir", 1, 1, "Beta", 2, 4.5),
        ("Noir", 2, 2, "Alpha", 1, 4.5),
    ]
    assert_same_rows(queries.top_movies_per_genre(spark, site, min_ratings=1), expected)


def test_equal_means_tie_regardless_of_rating_order():
    ratings_by_movie = [
        *permutations([0.1, 0.2, 0.3]),
        [0.2],
        [1e9 + 0.1, 0.5, -1e9],
        [3.3],
        [1e300, 3e300],
    ]
    rows = [
        (0, 1, movie, rating)
        for movie, values in enumerate(ratings_by_movie)
        for rating in values
    ]
    ratings = make_df("ratings", rows).coalesce(1)
    movies = make_df("movies", [(movie, "title") for movie in range(10)])
    ranked = rankings.movie_averages(movies, ratings).select(
        "avg_rating", "rank_by_avg"
    )
    assert_same_rows(ranked, [(0.2, 3)] * 8 + [(3.3, 2), (2e300, 1)])
    assert_same_rows(
        rankings.best_and_worst_movies(movies, ratings).select("recommended"),
        [("no",)] * 8 + [("yes",)],
    )

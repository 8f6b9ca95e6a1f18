"""Test the published output of the rating site's migration and change jobs. All personal data is synthetic."""

from datetime import date

import pyarrow.parquet as pq
import pytest

from reelcare.catalog import load_equivalent_sql, jobs
from reelcare.ingest.jobs import ratings_db_refresh
from reelcare.ratings import change_jobs, queries, report_jobs
from reelcare.sources.store import Store
from tests.support import (
    arrow_table,
    assert_same_rows,
    read_published_csv,
    run_sql,
    stopping_before_publish,
    collect_tuples,
    write_tables,
)

FOREIGN_KEYS = [
    ("users", "gender_id", "genders"),
    ("users", "occupation_id", "occupations"),
    ("movie_genres", "movie_id", "movies"),
    ("movie_genres", "genre_id", "genres"),
    *(
        (child, f"{parent}_id", f"{parent}s")
        for child in ("ratings", "tags")
        for parent in ("user", "movie")
    ),
]


def test_migrated_store_preserves_referential_integrity_after_changes(
    spark, messy_dir, output
):
    change_jobs.normalise_ratings_db(spark, messy_dir, output)
    change_jobs.add_users_movies_reviews(spark, messy_dir, output)
    change_jobs.delete_users_cascade(spark, messy_dir, output)
    store = Store(spark, output)
    for child, column, parent in FOREIGN_KEYS:
        referenced_ids = set(collect_tuples(store.read(child), column)) - {(None,)}
        assert referenced_ids and referenced_ids <= set(
            collect_tuples(store.read(parent), "id")
        )
    for lookup in ("genders", "occupations", "genres"):
        ids = sorted(collect_tuples(store.read(lookup), "id"))
        assert ids == [(key,) for key in range(1, len(ids) + 1)]


def test_inserts_resolve_natural_keys_and_are_idempotent(spark, tmp_path, output):
    new_user = {
        "surname": "Bell",
        "name": "Ann",
        "email": "ann@example.org",
        "gender": "female",
        "occupation": "pilot",
    }
    review = {
        "email": "ann@example.org",
        "title": "New",
        "year": "2024",
        "rating": "4.5",
        "review_text": "fine",
    }
    submissions = [
        ("review_add", review),
        ("user_add", new_user),
        ("user_add", new_user),
        ("movie_add", {"title": "New", "year": "2024", "genres": ["Heist", "Noir"]}),
        ("review_add", {**review, "year": "2023", "rating": "6"}),
    ]
    posts = [
        {"seq": seq, "form": form, "fields": fields}
        for seq, (form, fields) in enumerate(submissions, 1)
    ]
    data_dir = write_tables(
        tmp_path / "data",
        users=[(4, "Bo Ames", "bo@example.org", "male", None, "glazier")],
        movies=[(7, "Old", 1999, "Fable|Heist")],
        ratings=[(20, 4, 7, 3.0, 5)],
        form_posts=posts * 2,
    )
    with stopping_before_publish():
        change_jobs.add_users_movies_reviews(spark, data_dir, output)
    for run_date in (date(1970, 1, 2), date(1970, 1, 3)):
        change_jobs.add_users_movies_reviews(spark, data_dir, output, run_date)

    store = Store(spark, output)
    assert_same_rows(store.read("genders"), [(1, "male"), (2, "female")])
    assert_same_rows(
        store.read("users"),
        [
            (4, "Ames", "Bo", "bo@example.org", None, 1, 1),
            (5, "Bell", "Ann", "ann@example.org", date(1970, 1, 2), 2, None),
        ],
    )
    assert_same_rows(store.read("movie_genres"), [(7, 1), (7, 2), (8, 2)])
    assert_same_rows(
        store.read("ratings"),
        [(20, 4, 7, 3.0, 5, None), (21, 5, 8, 4.5, 86_400, "fine")],
    )
    assert_same_rows(
        store.read("rejected_posts").select("seq", "errors"),
        [(3, "email_taken"), (5, "movie,rating")],
    )
    assert_same_rows(
        queries.users_by_surname_initial(spark, output, "B"),
        [(1, 5, "Ann Bell", date(1970, 1, 2))],
    )
    assert_same_rows(
        queries.movie_genre_rows(spark, output),
        [(7, "Fable"), (7, "Heist"), (8, "Heist")],
    )


def test_reports_match_on_normalised_and_denormalised_tables(
    spark, messy_dir, tmp_path, output
):
    report_jobs.normalised_report_run(spark, messy_dir, output)
    first_run_ratings_df = Store(spark, output).read("ratings")
    result = (
        report_jobs.normalised_report_run(spark, messy_dir, output)
        .toArrow()
        .to_pylist()
    )
    store = Store(spark, output)
    assert_same_rows(store.read("ratings"), first_run_ratings_df)

    genders, occupations, genres = (
        dict(collect_tuples(store.read(name)))
        for name in ("genders", "occupations", "genres")
    )
    movie_genres = collect_tuples(store.read("movie_genres"))
    users = [
        (
            user_id,
            f"{name} {surname}" if name else surname,
            email,
            genders[gender_id],
            register_date,
            occupations.get(occupation_id),
        )
        for user_id, surname, name, email, register_date, gender_id, occupation_id in collect_tuples(
            store.read("users")
        )
    ]
    movies = [
        (
            *row,
            "|".join(
                genres[genre_id]
                for movie_id, genre_id in movie_genres
                if movie_id == row[0]
            ),
        )
        for row in collect_tuples(store.read("movies"))
    ]
    denormalised_dir = write_tables(
        tmp_path / "flat",
        users=users,
        movies=movies,
        ratings=collect_tuples(first_run_ratings_df),
    )
    assert (
        date(2026, 2, 1) in {user[4] for user in users}
        and len({row["report"] for row in result}) >= 7
    )
    for report in {row["report"] for row in result}:
        expected = run_sql(load_equivalent_sql(jobs()[report]), denormalised_dir)
        rows = [
            tuple(map(row.get, expected.column_names))
            for row in result
            if row["report"] == report
        ]
        assert_same_rows(expected, rows)
        assert list(read_published_csv(store, report)[0]) == expected.column_names


def test_delete_affects_only_selected_dataset(spark, tmp_path, output):
    for folder in "ab":
        (tmp_path / "in" / folder).mkdir(parents=True)
        (tmp_path / "in" / folder / "users.txt").write_text(
            f"id|name\n1|First {folder}\n2|Second {folder}\n"
        )
    load_dir = tmp_path / "load"
    posts = [{"seq": 1, "form": "user_delete", "user_id": 1}]
    ratings_db_refresh(spark, str(tmp_path / "in"), str(load_dir))
    with pytest.raises(ValueError, match="name one"):
        change_jobs.delete_users_cascade(
            spark, write_tables(tmp_path / "posts", form_posts=posts), str(load_dir)
        )

    pq.write_table(arrow_table("form_posts", posts), load_dir / "form_posts.parquet")
    change_jobs.delete_users_cascade(spark, f"{load_dir}#a", output)
    assert_same_rows(
        Store(spark, output).read("users").select("id", "name"), [(2, "Second a")]
    )
    assert Store(spark, str(load_dir)).read("users").count() == 4

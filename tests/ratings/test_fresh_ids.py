"""Test that `fresh_ids` prevents reuse of deleted user, movie and review ids. All personal data is synthetic."""

import pytest

from reelcare.ratings import change_jobs
from reelcare.sources.store import Store
from tests.support import assert_same_rows, write_tables

NEW_USER = {
    "surname": "Bell",
    "name": "Ann",
    "email": "ann@example.org",
    "gender": "female",
}
NEW_MOVIE = {"title": "New", "year": "2024", "genres": ["Heist"]}


@pytest.fixture(scope="module")
def after_deletes(spark, tmp_path_factory):
    """Return a store path after deleting user 9, rating 30 and movie 8, each the highest id in its table."""
    posts = [
        {"seq": 1, "form": "user_delete", "user_id": 9},
        {"seq": 2, "form": "user_delete", "user_id": 500},
        {"seq": 3, "form": "movie_delete", "movie_id": 8},
        {"seq": 4, "form": "user_add", "fields": NEW_USER},
        {"seq": 5, "form": "movie_add", "fields": NEW_MOVIE},
        {
            "seq": 6,
            "form": "review_add",
            "fields": {**NEW_USER, **NEW_MOVIE, "rating": "4"},
        },
    ]
    data_dir = write_tables(
        tmp_path_factory.mktemp("site"),
        users=[(4, "Bo Ames"), (9, "Cy Dunn")],
        movies=[(7, "Old", 1999, "Heist"), (8, "Gone", 2001, "Heist")],
        ratings=[(20, 4, 7), (30, 9, 8)],
        tags=[(1, 4, 8, "about the deleted movie")],
        form_posts=posts,
    )
    store_dir = str(tmp_path_factory.mktemp("deleted") / "output")
    change_jobs.delete_users_cascade(spark, data_dir, store_dir)
    change_jobs.delete_movies_restrict(spark, data_dir, store_dir)
    return store_dir


@pytest.mark.parametrize("fresh_ids, ids", [(False, (5, 8, 21)), (True, (10, 9, 31))])
def test_inserts_skip_deleted_ids_only_with_fresh_ids(
    spark, after_deletes, output, fresh_ids, ids
):
    reviews_df = change_jobs.add_users_movies_reviews(
        spark, after_deletes, output, fresh_ids=fresh_ids
    )
    assert_same_rows(reviews_df.select("user_id", "movie_id", "rating_id"), [ids])


def test_new_movie_does_not_inherit_orphaned_tags(spark, after_deletes, output):
    movie_genres_df = change_jobs.link_new_movie_genres(
        spark, after_deletes, output, fresh_ids=True
    )
    assert_same_rows(movie_genres_df, [(9, "Heist", 5)])
    movies_df, tags_df = Store(spark, output).read_all("movies", "tags")
    assert tags_df.join(movies_df, tags_df["movie_id"] == movies_df["id"]).isEmpty()

"""Validate new users, movies and reviews submitted without ids. Fields are taken as is; empty strings become null.

New ids start after the maximum stored id, and after the high-water mark ``id_mark`` if one is given.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelcare.functions.parsing import parse_number, parse_year
from reelcare.operators.constraints import failed_checks
from reelcare.operators.joins import resolve_surrogate_key
from reelcare.operators.numbering import assign_ids, first_per_group
from reelcare.plans.scratch import materialize
from reelcare.ratings.rules import GENDERS, RATING_RANGE_CHECK
from reelcare.sources.posts import extract_form_posts


class ValidatedPosts(NamedTuple):
    """Accepted posts with their new ``id``, and rejected ones with their ``errors``."""

    accepted: DataFrame
    rejected: DataFrame


def validate_user_posts(
    posts: DataFrame, users: DataFrame, id_mark: int | None = None
) -> ValidatedPosts:
    """Accept complete ``user_add`` posts with a new email, keeping only the first valid post per email."""
    submitted = _select_form_posts(
        posts, "user_add", ["surname", "name", "email", "gender", "occupation"]
    )
    checks = {
        "surname": "surname IS NOT NULL",
        "name": "name IS NOT NULL",
        "gender": f"(gender IN {GENDERS}) IS TRUE",
        "email": "email IS NOT NULL",
        "email_taken": "holder IS NULL",
    }
    resolved = resolve_surrogate_key(submitted, users, {"email": "email"}, "holder")
    checked = materialize(resolved.withColumn("errors", failed_checks(checks)))
    valid = checked.filter("errors = ''")
    accepted = assign_ids(
        first_per_group(valid, ["email"], ["seq"]), ["seq"], after=users, mark=id_mark
    )
    duplicates = valid.join(accepted, "seq", "left_anti").withColumn(
        "errors", F.lit("email_taken")
    )
    return ValidatedPosts(
        accepted, checked.filter("errors <> ''").unionByName(duplicates)
    )


def validate_movie_posts(
    posts: DataFrame, movies: DataFrame, id_mark: int | None = None
) -> ValidatedPosts:
    """Accept every ``movie_add`` post that has a title, even if that title already exists."""
    submitted = _select_form_posts(
        posts, "movie_add", ["title", "year", "genres"]
    ).withColumn("year", parse_year(F.col("year")))
    return ValidatedPosts(
        assign_ids(
            submitted.filter("title IS NOT NULL"), ["seq"], after=movies, mark=id_mark
        ),
        submitted.filter("title IS NULL").withColumn("errors", F.lit("title")),
    )


def validate_review_posts(
    posts: DataFrame,
    users: DataFrame,
    movies: DataFrame,
    ratings: DataFrame,
    id_mark: int | None = None,
) -> ValidatedPosts:
    """Accept ``review_add`` posts with an in-range rating, a known email and a known title and year."""
    submitted = _select_form_posts(
        posts, "review_add", ["email", "title", "year", "rating", "review_text"]
    )
    parsed = submitted.withColumns(
        {
            "year": parse_year(F.col("year")),
            "rating": parse_number(F.col("rating"), signed=False),
        }
    )
    reviews = parsed.withColumn(
        "rating", F.when(F.expr(RATING_RANGE_CHECK), F.col("rating"))
    )
    reviews = resolve_surrogate_key(reviews, users, {"email": "email"}, "user_id")
    reviews = resolve_surrogate_key(
        reviews, movies, {"title": "title", "year": "year"}, "movie_id"
    )
    checks = {
        "user": "user_id IS NOT NULL",
        "movie": "movie_id IS NOT NULL",
        "rating": "rating IS NOT NULL",
    }
    checked = materialize(reviews.withColumn("errors", failed_checks(checks)))
    accepted = assign_ids(
        checked.filter("errors = ''"), ["seq"], after=ratings, mark=id_mark
    )
    return ValidatedPosts(accepted, checked.filter("errors <> ''"))


def _select_form_posts(posts: DataFrame, form: str, fields: Sequence[str]) -> DataFrame:
    return extract_form_posts(posts, form, fields=fields).replace("", None)

"""Convert the flat rating tables to third normal form."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelcare.functions.names import given_name_of, surname_of
from reelcare.operators.constraints import (
    audit,
    enforce_constraints,
    build_quarantine_table,
)
from reelcare.operators.joins import build_bridge_rows, union_with_label
from reelcare.operators.numbering import assign_ids, number_rows
from reelcare.plans.parallel import run_concurrently, map_concurrently
from reelcare.plans.scratch import materialize
from reelcare.ratings.rules import RULES, parse_genre_lists
from reelcare.sources.schemas import USER_LOOKUPS

FLAT_TABLES = ("movies", "users", "ratings", "tags")
NORMAL_TABLES = (*FLAT_TABLES, *USER_LOOKUPS.values(), "genres", "movie_genres")


def find_integrity_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Check the flat tables against the normalised schema and return each row's constraint violations."""
    return union_with_label(
        {name: audit(tables[name], rules, tables) for name, rules in RULES.items()},
        "table_name",
    )


def build_lookup(df: DataFrame, value: Column) -> DataFrame:
    """Build an (``id``, ``name``) lookup table of the distinct non-null values, numbered from 1 in name order."""
    names = df.select(value.alias("name")).dropna().distinct()
    return materialize(number_rows(names, ["name"], "id").select("id", "name"))


def new_lookup_entries(lookup: DataFrame, df: DataFrame, column: str) -> DataFrame:
    """Return the values of ``column`` missing from ``lookup``, as entries with the next available ids."""
    missing_names = (
        df.select(F.col(column).alias("name"))
        .dropna()
        .distinct()
        .join(lookup, "name", "left_anti")
    )
    return assign_ids(missing_names, ["name"], after=lookup).select("id", "name")


def with_lookup_ids(users: DataFrame, lookups: Mapping[str, DataFrame]) -> DataFrame:
    """Replace gender and occupation with their lookup ids; unmatched values get a null id."""
    for column, table_name in USER_LOOKUPS.items():
        users = users.join(
            lookups[table_name].toDF(f"{column}_id", column), column, "left"
        )
    return users.select(
        "id", "surname", "name", "email", "register_date", "gender_id", "occupation_id"
    )


def split_users(users: DataFrame) -> dict[str, DataFrame]:
    """Normalise users into ``users`` (with split names and lookup ids), ``genders`` and ``occupations``."""
    lookups_by_column = map_concurrently(
        users.sparkSession,
        lambda column: build_lookup(users, F.col(column)),
        USER_LOOKUPS,
    )
    lookups = {
        USER_LOOKUPS[column]: lookup for column, lookup in lookups_by_column.items()
    }
    with_split_names = users.withColumns(
        {"surname": surname_of(F.col("name")), "name": given_name_of(F.col("name"))}
    )
    return {"users": with_lookup_ids(with_split_names, lookups), **lookups}


def split_movies(movies: DataFrame) -> dict[str, DataFrame]:
    """Normalise movies into ``movies``, ``genres`` and the ``movie_genres`` bridge table."""
    genre_lists = parse_genre_lists(movies)
    genres = build_lookup(genre_lists, F.explode("genres"))
    return {
        "movies": movies.select("id", "title", "year"),
        "genres": genres,
        "movie_genres": build_bridge_rows(
            genre_lists, "genres", genres, "genre"
        ).select("movie_id", "genre_id"),
    }


def normalise(
    flat_tables: Mapping[str, DataFrame],
) -> tuple[dict[str, DataFrame], DataFrame]:
    """Return the eight normalised tables, with referential integrity enforced, and the quarantined rows."""
    users = enforce_constraints(flat_tables["users"], RULES["users"], {})
    parent_tables = {"users": users.kept, "movies": flat_tables["movies"]}
    ratings, tags, user_tables, movie_tables = run_concurrently(
        users.kept.sparkSession,
        lambda: enforce_constraints(
            flat_tables["ratings"], RULES["ratings"], parent_tables
        ),
        lambda: enforce_constraints(flat_tables["tags"], RULES["tags"], parent_tables),
        lambda: split_users(users.kept),
        lambda: split_movies(flat_tables["movies"]),
    )
    rejected = build_quarantine_table(
        {"users": users.rejected, "ratings": ratings.rejected, "tags": tags.rejected}
    )
    return {
        **user_tables,
        **movie_tables,
        "ratings": ratings.kept,
        "tags": tags.kept,
    }, rejected

"""Column expressions for parsing and formatting personal names."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelcare.functions.text import empty_to_null

NAME_PARTS = ("surname", "name", "patronymic")


def after_first_space(name: Column) -> Column:
    """Return the substring after the first space, or the whole name if it has no space."""
    return F.substr(name, F.instr(name, " ") + 1)


def surname_of(name: Column) -> Column:
    """Extract the surname from a name written given name first. A single word is treated as a surname."""
    return F.trim(after_first_space(name))


def given_name_of(name: Column) -> Column:
    """Return the substring before the first space, or an empty string for a single word."""
    return F.left(name, F.instr(name, " ") - 1)


def format_display_name(given_name: Column, surname: Column) -> Column:
    """Join the given name and surname with a space, or return only the surname if the given name is empty."""
    return F.when(given_name != "", F.concat_ws(" ", given_name, surname)).otherwise(
        surname
    )


def full_name() -> Column:
    """Concatenate the surname, name and patronymic columns, skipping nulls and a blank patronymic."""
    return F.concat_ws(" ", "surname", "name", empty_to_null(F.trim("patronymic")))

"""Staff and patient reports."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelcare.functions.names import NAME_PARTS
from reelcare.functions.text import ascii_lower
from reelcare.functions.times import month_of
from reelcare.operators.components import find_connected_groups
from reelcare.operators.duplicates import find_duplicate_rows
from reelcare.operators.grids import explode_months


def compute_staff_headcount(
    employees: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Compute hires, dismissals and month-end headcount for every specialization and month in the period.

    Counts are based on dates, not status. Employees with no hire date, or dismissed before it, are excluded.
    """
    valid_employees = employees.filter(
        "hire_date <= coalesce(dismissal_date, hire_date)"
    )
    events = valid_employees.selectExpr(
        "specialization_id",
        "stack(2, hire_date, 1, 0, dismissal_date, 0, 1) AS (day, hired, dismissed)",
    )
    events = events.select(
        "specialization_id", month_of(F.col("day")).alias("month"), "hired", "dismissed"
    )
    month_spine = explode_months(
        valid_employees.select("specialization_id").distinct(), start_date, end_date
    ).selectExpr("*", "0", "0")
    monthly = (
        events.filter(F.col("month") <= end_date)
        .union(month_spine)
        .groupBy("specialization_id", "month")
        .agg(F.sum("hired").alias("hired"), F.sum("dismissed").alias("dismissed"))
    )
    running_window = Window.partitionBy("specialization_id").orderBy("month")
    headcounts = monthly.withColumn(
        "headcount", F.sum(F.col("hired") - F.col("dismissed")).over(running_window)
    )
    return headcounts.filter(F.col("month") >= start_date.replace(day=1))


def group_patients_by_contact(patients: DataFrame) -> DataFrame:
    """Group patients into connected components by shared phone or email, indicating one person or household.

    Phones are normalized to digits; emails are trimmed and ASCII-lowercased.
    """
    normalized = patients.select(
        "id",
        _phone_digits().alias("phone"),
        ascii_lower(F.trim("email")).alias("email"),
    )
    contacts = normalized.unpivot("id", ["phone", "email"], "kind", "contact").filter(
        "contact <> ''"
    )
    return find_connected_groups(
        patients, contacts, ["kind", "contact"]
    ).withColumnRenamed("id", "patient_id")


def find_duplicate_patients(patients: DataFrame) -> DataFrame:
    """Map the ``id`` of each duplicate patient record to ``new_id``, the lowest id in its group.

    Records match on trimmed name parts, birth date and phone digits. Only the
    patronymic may be null or blank.
    """
    trimmed_names = {part: F.trim(F.coalesce(part, F.lit(""))) for part in NAME_PARTS}
    match_keys = {
        **trimmed_names,
        "birth_date": F.col("birth_date"),
        "phone": _phone_digits(),
    }
    normalized = patients.withColumns(match_keys).select("id", *match_keys)
    candidates = normalized.filter("surname <> '' AND name <> '' AND phone <> ''")
    return (
        find_duplicate_rows(candidates, list(match_keys))
        .filter("id <> first_id")
        .selectExpr("id", "first_id AS new_id")
    )


def _phone_digits() -> Column:
    return F.regexp_replace("phone", "[^0-9]", "")

"""Doctor availability and booking outcome reports."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelcare.clinic.rules import CANCELLED, DONE, IS_ACTIVE, SLOT_KEY
from reelcare.functions.times import add_minutes, timestamp_ntz_literal, month_of
from reelcare.operators.intervals import (
    daily_coverage,
    resolve_overlaps_by_id,
    gaps_within_days,
    overlapping_pairs,
)
from reelcare.operators.joins import flag_match

OUTCOMES = ("cancelled", "served", "missed", "upcoming")


def build_booking_intervals(appointments: DataFrame, services: DataFrame) -> DataFrame:
    """Convert active bookings to intervals spanning the service duration, with the doctor as ``owner``."""
    durations = services.filter("duration_minutes > 0").selectExpr(
        "id AS service_id", "duration_minutes"
    )
    bookings = (
        appointments.filter(IS_ACTIVE)
        .dropna(subset=list(SLOT_KEY))
        .join(durations, "service_id")
    )
    start = F.col("appointment_datetime")
    end = add_minutes(start, F.col("duration_minutes"))
    return bookings.select(
        "id",
        F.col("employee_id").alias("owner"),
        start.alias("start"),
        end.alias("end"),
    )


def find_booking_overlaps(appointments: DataFrame, services: DataFrame) -> DataFrame:
    """Return pairs of overlapping active bookings for the same doctor, with the start and end of the overlap."""
    pairs = overlapping_pairs(build_booking_intervals(appointments, services))
    return pairs.toDF("id1", "id2", "employee_id", "overlap_start", "overlap_end")


def find_doctor_free_slots(
    appointments: DataFrame, services: DataFrame, min_minutes: int = 15
) -> DataFrame:
    """Return gaps of at least ``min_minutes`` between a doctor's bookings on the same day."""
    gaps = gaps_within_days(build_booking_intervals(appointments, services))
    meets_min_duration = add_minutes(F.col("start"), F.lit(min_minutes)) <= F.col("end")
    return gaps.filter(meets_min_duration).toDF(
        "employee_id", "free_from", "free_until"
    )


def compute_doctor_working_hours(
    appointments: DataFrame, services: DataFrame
) -> DataFrame:
    """Return the start and end of booked time, the booking count and the busy minutes per doctor and day."""
    coverage = daily_coverage(build_booking_intervals(appointments, services))
    return coverage.toDF(
        "employee_id",
        "work_date",
        "work_from",
        "work_until",
        "booking_count",
        "busy_minutes",
    )


def resolve_booking_overlaps(appointments: DataFrame, services: DataFrame) -> DataFrame:
    """Accept each active booking in id order unless it overlaps one already accepted for the same doctor."""
    return resolve_overlaps_by_id(
        build_booking_intervals(appointments, services)
    ).withColumnRenamed("owner", "employee_id")


def count_booking_outcomes(
    appointments: DataFrame, employees: DataFrame, procedures: DataFrame, as_of: date
) -> DataFrame:
    """Count bookings that are cancelled, served, missed or upcoming at ``as_of``, per specialization and month."""
    dated = appointments.filter("appointment_datetime IS NOT NULL")
    flagged = flag_match(
        dated,
        procedures.select("appointment_id").distinct(),
        {"id": "appointment_id"},
        "recorded",
    )
    status = F.col("status")
    start = F.col("appointment_datetime")
    outcome = (
        F.when(status == CANCELLED, "cancelled")
        .when((status == DONE) | F.col("recorded"), "served")
        .when(start < timestamp_ntz_literal(as_of), "missed")
        .otherwise("upcoming")
    )
    return (
        flagged.select(
            "employee_id", month_of(start).alias("month"), outcome.alias("outcome")
        )
        .join(
            employees.selectExpr("id AS employee_id", "specialization_id"),
            "employee_id",
        )
        .groupBy("specialization_id", "month")
        .agg(
            F.count("*").alias("booked"),
            *(F.count_if(F.col("outcome") == name).alias(name) for name in OUTCOMES)
        )
    )

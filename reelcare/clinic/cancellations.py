"""Predict the probability that a booking will be cancelled.

Each factor, such as patient or weekday, shifts the log-odds according to its level's historical
cancellation rate. Level rates are shrunk towards the overall rate, with the shrinkage strength estimated
per factor from the between-level variance (a beta-binomial fitted by the method of moments). A factor
that is pure noise therefore has negligible effect, and an unseen level contributes no shift.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelcare.clinic.rules import APPOINTMENT_STATUSES, CANCELLED
from reelcare.functions.times import timestamp_ntz_literal
from reelcare.plans.scratch import materialize

FACTORS = {
    "patient": "patient_id",
    "doctor": "employee_id",
    "service": "service_id",
    "weekday": "weekday(date(appointment_datetime))",
    "hour": "hour(appointment_datetime)",
}
# Bounds on the estimated fraction of variance explained by a single factor.
LEAST_EXPLAINED, MOST_EXPLAINED = 1e-6, 0.5


def predict_cancellations(appointments: DataFrame, cutoff: date) -> DataFrame:
    """Fit on bookings that start before ``cutoff`` and predict ``cancel_probability`` for those on or after it."""
    bookings = appointments.filter(
        F.col("status").isin(*APPOINTMENT_STATUSES)
    ).withColumns(
        {
            factor: F.expr(level_expr).cast("bigint")
            for factor, level_expr in FACTORS.items()
        }
    )
    is_past = F.col("appointment_datetime") < timestamp_ntz_literal(cutoff)
    level_counts = materialize(
        bookings.filter(is_past)
        .unpivot("status", list(FACTORS), "factor", "level")
        .groupBy("factor", "level")
        .agg(
            F.count("*").cast("double").alias("booked"),
            F.count_if(F.col("status") == CANCELLED).alias("cancelled"),
        )
    )
    base_rate = level_counts.selectExpr(
        "coalesce((sum(cancelled) + 1) / (sum(booked) + 2), 0.5D)"
    ).first()[0]
    shifts = materialize(_compute_logit_shifts(level_counts.dropna(), base_rate))

    upcoming = bookings.filter(~is_past)
    log_odds = _logit(F.lit(base_rate))
    for factor in FACTORS:
        factor_shifts = shifts.filter(F.col("factor") == factor).selectExpr(
            f"level AS {factor}", f"shift AS {factor}_shift"
        )
        upcoming = upcoming.join(factor_shifts, factor, "left")
        log_odds += F.coalesce(f"{factor}_shift", F.lit(0.0))
    probability = 1 / (1 + F.exp(-log_odds))
    return upcoming.select(
        F.col("id").alias("appointment_id"), probability.alias("cancel_probability")
    )


def _compute_logit_shifts(level_counts: DataFrame, base_rate: float) -> DataFrame:
    booked = F.col("booked")
    cancelled = F.col("cancelled")
    chi_square = F.sum(
        (cancelled - booked * base_rate) ** 2 / (booked * base_rate * (1 - base_rate))
    )
    explained_ratio = F.try_divide(
        chi_square - (F.count("*") - 1),
        F.sum(booked) - F.sum(booked**2) / F.sum(booked),
    )
    clamped_ratio = F.least(
        F.greatest(explained_ratio, F.lit(LEAST_EXPLAINED)), F.lit(MOST_EXPLAINED)
    )
    priors = level_counts.groupBy("factor").agg((1 / clamped_ratio - 1).alias("prior"))
    smoothed_rate = (cancelled + F.col("prior") * base_rate) / (booked + F.col("prior"))
    # Safe to broadcast: there is only one prior per entry in FACTORS.
    return level_counts.join(F.broadcast(priors), "factor").select(
        "factor",
        "level",
        (_logit(smoothed_rate) - _logit(F.lit(base_rate))).alias("shift"),
    )


def _logit(probability: Column) -> Column:
    return F.log(probability / (1 - probability))

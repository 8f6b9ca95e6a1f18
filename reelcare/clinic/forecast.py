"""Forecast daily procedure counts per service category for staff planning.

Each day's forecast is the category's mean for that weekday multiplied by a lift. The lift is the ratio of clinic-wide
volume in the four weeks around the same day in prior years to the historical mean at that time, so it captures
both seasonality and growth. The mean and the lift use the full history, with exponentially decaying yearly weights.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelcare.clinic.rules import split_lookups
from reelcare.functions.times import timestamp_ntz_literal
from reelcare.operators.joins import select_ids_as
from reelcare.plans.scratch import materialize

# A whole number of weeks, so that weekdays align across years.
YEAR_DAYS = 364
SEASON_DAYS = 28
# Weight of each year relative to the following year.
YEARLY_DECAY = 0.3
# Procedure pseudo-count that shrinks the lift towards 1 when history is sparse.
LIFT_DAMPING = 50


def forecast_daily_procedures(
    procedures: DataFrame,
    services: DataFrame,
    lookups: DataFrame,
    start_date: date,
    end_date: date,
) -> DataFrame:
    """Return a ``forecast`` per category and day from ``start_date`` through ``end_date``, using all prior history."""
    if not start_date <= end_date <= start_date + timedelta(YEAR_DAYS - SEASON_DAYS):
        raise ValueError(
            f"a forecast covers from 1 to {YEAR_DAYS - SEASON_DAYS + 1} days"
        )
    days_back = (
        F.date_diff(F.lit(start_date), F.col("completion_date").cast("date")) - 1
    )
    daily_counts = materialize(
        procedures.filter(F.col("completion_date") < timestamp_ntz_literal(start_date))
        .groupBy(
            "service_id",
            days_back.alias("days_back"),
            F.weekday("completion_date").alias("weekday"),
        )
        .count()
        .join(services.selectExpr("id AS service_id", "category_id"), "service_id")
        .withColumn("age", F.expr(f"days_back DIV {YEAR_DAYS}"))
    )
    yearly_counts = daily_counts.groupBy("age").agg(
        F.sum("count").alias("count"),
        F.expr("count(DISTINCT days_back DIV 7) AS weeks"),
    )
    yearly_counts = materialize(yearly_counts)
    weighted_weeks = yearly_counts.agg(_decay_weighted_sum("weeks")).scalar()
    weekday_means = daily_counts.groupBy("category_id", "weekday").agg(
        F.try_divide(_decay_weighted_sum("count"), weighted_weeks).alias("level")
    )
    grid = (
        select_ids_as(split_lookups(lookups)["service_categories"], "category_id")
        .select(
            "*",
            F.posexplode(F.sequence(F.lit(start_date), F.lit(end_date))).alias(
                "days_ahead", "work_date"
            ),
        )
        .withColumn("weekday", F.weekday("work_date"))
    )
    forecast = grid.join(weekday_means, ["category_id", "weekday"], "left").join(
        _compute_lifts(daily_counts, yearly_counts), "days_ahead", "left"
    )
    return forecast.selectExpr(
        "category_id", "work_date", "coalesce(level, 0) * coalesce(lift, 1) AS forecast"
    )


def _decay_weighted_sum(column: str) -> Column:
    return F.sum(F.col(column) * F.pow(YEARLY_DECAY, "age"))


def _compute_lifts(daily_counts: DataFrame, yearly_counts: DataFrame) -> DataFrame:
    """Compute the ``lift`` for each ``days_ahead``, using only years with earlier history to serve as a baseline."""
    prior_years = yearly_counts.withColumn(
        "known_to", F.explode(F.sequence(F.lit(0), "age"))
    ).filter("known_to < age")
    baseline = (
        F.try_divide(_decay_weighted_sum("count"), _decay_weighted_sum("weeks"))
        * SEASON_DAYS
        / 7
    )
    baselines = (
        prior_years.groupBy("known_to")
        .agg(baseline.alias("usual"))
        .withColumnRenamed("known_to", "age")
    )

    window_centers = F.sequence(
        F.col("days_back") - SEASON_DAYS // 2, F.col("days_back") + SEASON_DAYS // 2 - 1
    )
    daily_totals = daily_counts.groupBy("days_back").agg(F.sum("count").alias("count"))
    windowed_counts = daily_totals.select(
        "count", F.explode(window_centers).alias("centre")
    )
    seasonal_totals = (
        windowed_counts.filter("centre >= 0")
        .groupBy("centre")
        .agg(F.sum("count").alias("count"))
    )
    seasonal_totals = seasonal_totals.selectExpr(
        "count",
        f"centre DIV {YEAR_DAYS} AS age",
        f"pmod(-1 - centre, {YEAR_DAYS}) AS days_ahead",
    )
    lift = (_decay_weighted_sum("count") + LIFT_DAMPING) / (
        _decay_weighted_sum("usual") + LIFT_DAMPING
    )
    return (
        seasonal_totals.join(baselines, "age")
        .groupBy("days_ahead")
        .agg(lift.alias("lift"))
    )

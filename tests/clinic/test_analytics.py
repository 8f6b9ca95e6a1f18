"""Test clinic analytics that have no SQL equivalent against reference implementations and holdout data."""

import re
from bisect import bisect_left, bisect_right
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from reelcare.clinic import cancellations, forecast, queries, revenue
from reelcare.clinic.rules import PROCEDURES
from tests.brute_force import accept_in_id_order, flood_fill_components
from tests.support import (
    assert_same_rows,
    make_df,
    load_rows,
    run_sql,
    sample_dir,
    collect_tuples,
)


@pytest.fixture(params=["sample", "messy"])
def data_dir(request, messy_dir):
    return sample_dir("sf0.01") if request.param == "sample" else messy_dir


def test_contact_groups_match_connected_components(spark, data_dir):
    patients = load_rows(data_dir, "patients")
    contacts = [
        (row["id"], ("phone", re.sub("[^0-9]", "", row["phone"] or "")))
        for row in patients
    ]
    contacts += [
        (row["id"], ("email", (row["email"] or "").strip(" ").encode().lower()))
        for row in patients
    ]
    expected = flood_fill_components(
        [row["id"] for row in patients], [entry for entry in contacts if entry[1][1]]
    )
    assert_same_rows(queries.patient_contact_groups(spark, data_dir), expected)


def test_booking_overlaps_are_resolved_in_id_order(spark, data_dir):
    bookings = run_sql(
        """SELECT a.id, employee_id, appointment_datetime, appointment_datetime + to_minutes(duration_minutes)
           FROM appointments a JOIN services s ON s.id = service_id
           WHERE status IN ('planned', 'done') AND duration_minutes > 0
             AND employee_id IS NOT NULL AND appointment_datetime IS NOT NULL""",
        data_dir,
    )
    assert_same_rows(
        queries.resolve_booking_overlaps(spark, data_dir),
        accept_in_id_order(collect_tuples(bookings)),
    )


def test_price_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    sorted_prices = run_sql(
        """SELECT category_id, list(actual_price ORDER BY actual_price)
           FROM procedures_completed JOIN services s ON s.id = service_id WHERE actual_price >= 0 GROUP BY ALL""",
        data_dir,
    )
    prices = dict(collect_tuples(sorted_prices))
    result = collect_tuples(queries.approx_price_quantiles(spark, data_dir))
    assert {category: count for category, count, *_ in result} == {
        key: len(group) for key, group in prices.items()
    }
    for category, count, *estimates in result:
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = bisect_left(prices[category], estimate) + 1
            max_rank = bisect_right(prices[category], estimate)
            tolerance = 0.002 * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * count <= max_rank + tolerance
            )


def test_price_quantiles_preserve_large_decimal_precision():
    prices = {1: Decimal("9999999999999999.99"), 2: Decimal("1234567890123456.78")}
    procedures = make_df(
        PROCEDURES,
        [
            {"id": key, "service_id": key, "actual_price": price}
            for key, price in prices.items()
        ],
    )
    services = make_df("services", [{"id": key, "category_id": key} for key in prices])
    expected = [(key, 1, price, price, price) for key, price in prices.items()]
    assert_same_rows(revenue.estimate_price_quantiles(procedures, services), expected)


def test_cancellation_model_meets_holdout_auc_threshold(spark):
    holdout = run_sql(
        """SELECT id AS appointment_id, status = 'cancelled' AS cancelled FROM appointments
           WHERE appointment_datetime >= '2025-07-01' AND status IN ('planned', 'done', 'cancelled')""",
        sample_dir("sf0.01"),
    ).to_pandas()
    scored = holdout.merge(
        queries.predict_cancellations(spark, sample_dir("sf0.01")).toPandas(),
        how="outer",
    )
    assert len(scored) == len(holdout) and scored.cancel_probability.between(0, 1).all()
    num_cancelled = scored.cancelled.sum()
    u_statistic = (
        scored.cancel_probability.rank()[scored.cancelled].sum()
        - num_cancelled * (num_cancelled + 1) / 2
    )
    assert u_statistic / (num_cancelled * (len(scored) - num_cancelled)) >= 0.65


@pytest.mark.parametrize(
    "cutoff", [date(2025, 7, 1), date(2000, 1, 1)], ids=["with history", "without"]
)
def test_holdout_labels_do_not_leak_into_scores(messy, cutoff):
    def flip_holdout_label(row):
        is_holdout = (
            row["appointment_datetime"] and row["appointment_datetime"].date() >= cutoff
        )
        flipped_status = {"planned": "cancelled", "cancelled": "done"}.get(
            row["status"], row["status"]
        )
        return {**row, "status": flipped_status} if is_holdout else row

    scores = cancellations.predict_cancellations(
        make_df("appointments", messy["appointments"]), cutoff
    )
    assert scores.toPandas().cancel_probability.between(0, 1).all()
    relabelled = make_df("appointments", map(flip_holdout_label, messy["appointments"]))
    assert_same_rows(cancellations.predict_cancellations(relabelled, cutoff), scores)


def test_forecast_mae_beats_prior_year_mean_baseline(spark):
    daily_counts = run_sql(
        """SELECT category_id, completion_date::DATE AS work_date, count(*) AS done
           FROM procedures_completed JOIN services s ON s.id = service_id
           WHERE completion_date IS NOT NULL GROUP BY ALL""",
        sample_dir("sf0.1"),
    ).to_pandas()
    predictions = (
        queries.forecast_daily_procedures(spark, sample_dir("sf0.1"))
        .toPandas()
        .merge(daily_counts, how="left")
    )
    assert (predictions.groupby("category_id").size() == 92).all() and (
        predictions.forecast >= 0
    ).all()
    prior_year = daily_counts[
        daily_counts.work_date.between(date(2024, 10, 1), date(2025, 9, 30))
    ]
    baseline = predictions.category_id.map(
        prior_year.groupby("category_id").done.sum() / 365
    ).fillna(0)
    actual = predictions.done.fillna(0)
    assert (predictions.forecast - actual).abs().mean() <= 0.85 * (
        baseline - actual
    ).abs().mean()


@pytest.mark.parametrize("weeks_of_history", [3, 60, 120])
def test_forecast_reproduces_weekly_pattern_and_ignores_future_data(weeks_of_history):
    monday = datetime(2025, 10, 6)
    times = (
        [monday - timedelta(weeks=week) for week in range(1, weeks_of_history + 1)] * 2
        + [monday] * 50
        + [None]
    )
    procedures = make_df(
        PROCEDURES,
        [
            {"id": key, "service_id": 1, "completion_date": time}
            for key, time in enumerate(times)
        ],
    )
    lookup_tables = make_df("services", [(1, "s", 5)]), make_df(
        "clinic_lookups", [(5, "category")]
    )
    result = forecast.forecast_daily_procedures(
        procedures, *lookup_tables, monday.date(), date(2025, 10, 7)
    )
    assert_same_rows(result, [(5, monday.date(), 2.0), (5, date(2025, 10, 7), 0.0)])


def test_forecast_uses_full_history():
    monday = datetime(2025, 10, 6)
    times = [monday - timedelta(weeks=week) for week in range(1, 300)] + [
        monday - timedelta(weeks=299, days=-1)
    ]
    procedures = make_df(
        PROCEDURES,
        [
            {"id": key, "service_id": 1, "completion_date": time}
            for key, time in enumerate(times)
        ],
    )
    lookup_tables = make_df("services", [(1, "s", 5)]), make_df(
        "clinic_lookups", [(5, "category")]
    )
    result = forecast.forecast_daily_procedures(
        procedures, *lookup_tables, monday.date(), date(2025, 10, 7)
    )
    assert (
        0
        < dict(collect_tuples(result, "work_date", "forecast"))[date(2025, 10, 7)]
        < 0.01
    )

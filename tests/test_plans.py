"""Tests for physical plan properties that affect job scalability."""

import re

import pytest
from pyspark.sql import functions as F

from reelcare.clinic import queries as clinic
from reelcare.operators.joins import join_derived
from reelcare.ratings import queries as ratings
from reelcare.session import session_settings

SMALL_SKEW_THRESHOLDS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
}


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "job, options, pushed",
    [
        (ratings.segment_period_stats, {}, "GreaterThanOrEqual(timestamp,1262304000)"),
        (ratings.segment_period_stats, {}, "EqualTo(gender,female)"),
        (
            clinic.payroll_for_period,
            {},
            "GreaterThanOrEqual(completion_date,2025-01-01T00:00)",
        ),
        (clinic.doctor_schedules, {"doctor_id": "7"}, "EqualTo(employee_id,7)"),
        (clinic.validate_employee_posts, {}, "EqualTo(form,employee_save)"),
        (clinic.check_row_rules, {}, "LessThan(actual_price,0.00)"),
    ],
)
def test_filters_are_pushed_down(spark, messy_dir, plan_of, job, options, pushed):
    assert any(
        pushed in line
        for line in re.findall(
            "PushedFilters.*", plan_of(job(spark, messy_dir, **options))
        )
    )


@pytest.mark.parametrize(
    "job, unread",
    [
        (ratings.top_movies_per_genre, "timestamp"),
        (clinic.booking_outcomes, "notes"),
        (clinic.check_foreign_keys, "notes"),
        (clinic.validate_appointment_posts, "review_text"),
    ],
)
def test_unused_columns_are_pruned(spark, messy_dir, plan_of, job, unread):
    read_schemas = re.findall("ReadSchema.*", plan_of(job(spark, messy_dir)))
    assert read_schemas and not any(unread in schema for schema in read_schemas)


def test_window_group_limit_is_applied_before_shuffle(spark, messy_dir, plan_of):
    assert re.search(
        r"row_number\(\), 3, Partial",
        plan_of(ratings.top_tags_per_movie(spark, messy_dir)),
    )


def test_join_derived_splits_skewed_partition(spark):
    skewed_df = spark.range(90_000, numPartitions=16).selectExpr(
        "id", "IF(id % 3 = 0, 0, id) AS key"
    )
    counts_df = skewed_df.groupBy("key").count()

    def get_max_partition_fraction(joined_df):
        partition_ids = joined_df.select(
            "id", "count", F.spark_partition_id().alias("task")
        ).toPandas()["task"]
        return partition_ids.value_counts().max() / 90_000

    with session_settings(spark, SMALL_SKEW_THRESHOLDS):
        assert (
            get_max_partition_fraction(join_derived(skewed_df, counts_df, ["key"]))
            < 0.1
        )
        assert get_max_partition_fraction(skewed_df.join(counts_df, "key")) > 1 / 3

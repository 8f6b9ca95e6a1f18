"""Test that a repeated join matches a regular join and handles key skew without adaptive query execution."""

from pyspark.sql import functions as F

from reelcare.operators import repeated_join
from reelcare.session import session_settings
from tests.support import assert_same_rows


def test_repeated_join_matches_regular_join_and_handles_skew(spark, monkeypatch):
    monkeypatch.setattr(repeated_join, "ROWS_PER_SHARD", 10)
    skewed_df = spark.range(1200).selectExpr(
        "id", "CASE WHEN id % 2 = 0 THEN 0 WHEN id > 9 THEN id % 300 END AS key"
    )
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with session_settings(spark, settings), repeated_join.RepeatedJoin(
        skewed_df, "key"
    ) as joiner:
        for iteration in (1, 2):
            values_df = spark.range(250).selectExpr(
                "id AS key", f"id * {iteration} AS value"
            )
            assert_same_rows(joiner.to(values_df), skewed_df.join(values_df, "key"))
        partition_ids = (
            joiner.to(values_df)
            .select(F.spark_partition_id().alias("task"))
            .toPandas()["task"]
        )
    assert partition_ids.value_counts(normalize=True).max() < 0.25

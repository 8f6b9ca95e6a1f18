"""Dense series and grids, generated by exploding short sequences to avoid cross joins."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelcare.functions.times import months
from reelcare.plans.sizing import get_shuffle_partitions

SERIES_BLOCK = 4_096


def explode_months(rows: DataFrame, first: date, last: date) -> DataFrame:
    """Repeat every row once per month of the period, with the month's first day as ``month``."""
    return rows.withColumn("month", F.explode(months(first, last)))


def explode_sequence(rows: DataFrame, last: Column, name: str) -> DataFrame:
    """Repeat every row once per integer from 1 through ``last``, which must be positive.

    Long sequences are split into blocks that are repartitioned across the cluster before being exploded.
    """
    blocks_df = rows.withColumn(
        "_block", F.explode(F.sequence(F.lit(1), last, F.lit(SERIES_BLOCK)))
    )
    block_values = F.sequence(
        "_block", F.least(F.col("_block") + (SERIES_BLOCK - 1), last)
    )
    repartitioned_df = blocks_df.repartition(
        get_shuffle_partitions(rows.sparkSession), *blocks_df.columns
    )
    return repartitioned_df.withColumn(name, F.explode(block_values)).drop("_block")


def multiplication_grid(
    spark: SparkSession, rows: int = 10, columns: int = 10
) -> DataFrame:
    """Build a multiplication table in numeric order, with factors ``i`` and ``j`` and a ``line`` like ``3x4=12``."""
    factors_df = spark.range(1, rows + 1).select(
        F.col("id").alias("i"),
        F.explode(F.sequence(F.lit(1), F.lit(columns), F.lit(1))).alias("j"),
    )
    return factors_df.withColumn(
        "line", F.format_string("%dx%d=%d", "i", "j", F.col("i") * F.col("j"))
    )

"""Size estimates, broadcast checks and partition counts based on the session configuration."""

import re

from pyspark.sql import Column, DataFrame, SparkSession


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_setting_bytes(spark: SparkSession, config_key: str) -> int:
    """Return a session size setting, such as ``64m``, in bytes."""
    number, unit = re.fullmatch(
        r"(\d+)([kmgtp]?)b?", spark.conf.get(config_key).strip().lower()
    ).groups()
    return int(number) * 1024 ** ("", "k", "m", "g", "t", "p").index(unit)


def estimated_bytes(df: DataFrame) -> int:
    """Return Spark's size estimate, which is based on file sizes for a scan but can be far too high for a join."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is within the session's broadcast threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimated_bytes(df) <= threshold


def repartition_if_small(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition a small DataFrame across all cores so that expensive per-row work does not run in a single task."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(num_cores, *keys) if fits_broadcast(df) else df

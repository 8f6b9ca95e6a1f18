"""Spark bucketed tables stored as plain directories. Tables with matching bucketing join without a shuffle.

Spark only gets bucketing metadata from a catalog, so a directory is temporarily registered as an external table
to write it or plan its scan. No persistent metastore is needed, and dropping the table deletes no files.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reelcare.sources import files


@dataclass(frozen=True)
class BucketSpec:
    """Bucket layout: rows are hash-partitioned on ``columns`` into ``count`` buckets and sorted by the same columns."""

    columns: list[str]
    count: int


def write_buckets(df: DataFrame, path: str, bucket_spec: BucketSpec) -> None:
    """Write ``df`` to a new directory, with one Parquet file per non-empty bucket."""
    spark = df.sparkSession
    columns = bucket_spec.columns
    writer = (
        df.repartition(bucket_spec.count, *columns)
        .write.bucketBy(bucket_spec.count, columns)
        .sortBy(columns)
    )
    with _temp_table_name(spark) as table_name:
        writer.saveAsTable(
            table_name, format="parquet", path=files.qualify_path(spark, path)
        )


def read_buckets(
    spark: SparkSession, path: str, schema: StructType, bucket_spec: BucketSpec
) -> DataFrame:
    """Read a bucketed table written by ``write_buckets`` in any session."""
    columns = ", ".join(f"`{column}`" for column in bucket_spec.columns)
    location = files.qualify_path(spark, path).replace("\\", "\\\\").replace("'", "\\'")
    with _temp_table_name(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({schema.toDDL()}) USING parquet"
            f" CLUSTERED BY ({columns}) SORTED BY ({columns}) INTO {bucket_spec.count} BUCKETS LOCATION '{location}'"
        )
        return spark.table(table_name)


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    table_name = f"reelcare_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")

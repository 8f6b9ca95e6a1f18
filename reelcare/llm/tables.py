"""Reader for the corpus tables: ``documents``, ``benchmark``, ``embeddings``, ``pages`` and ``conversations``."""

from pyspark.sql import DataFrame, SparkSession

from reelcare.sources.store import table_path


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read ``<name>.parquet`` from ``data_dir`` without enforcing a schema."""
    return spark.read.parquet(table_path(data_dir, name))

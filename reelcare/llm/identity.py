"""Composite keys that identify documents whose ids may be null or duplicated."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DOC_KEY = ["id_order", "text_hash"]
_NULL_ID_SORT_KEY = 2**63 - 1


def key_columns() -> list[Column]:
    """Return the key columns that order documents by id (nulls last), then by text hash.

    Rows with the same key are treated as the same document.
    """
    id_order = F.coalesce(F.col("doc_id").cast("bigint"), F.lit(_NULL_ID_SORT_KEY))
    return [id_order.alias("id_order"), F.xxhash64("text").alias("text_hash")]


def keyed(docs: DataFrame) -> DataFrame:
    """Select the key columns and nest each row in a ``doc`` struct to avoid name clashes with intermediate columns."""
    return docs.select(*key_columns(), F.struct("*").alias("doc"))


def flatten_doc_struct(df: DataFrame, result_cols: Mapping[str, Column]) -> DataFrame:
    """Flatten the ``doc`` struct and add ``result_cols``, replacing any columns with the same name."""
    doc_cols = {
        name: F.col("doc")[name]
        for name in df.schema["doc"].dataType.names
        if name.lower() not in result_cols
    }
    return df.select(
        *(column.alias(name) for name, column in {**doc_cols, **result_cols}.items())
    )

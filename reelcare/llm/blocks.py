"""Block storage for a corpus: each row holds a few megabytes of whole documents.

One Spark row per word or byte is too expensive, so operators at that granularity encode the texts block
by block, shuffle packed arrays, and join the results back to the blocks.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelcare.operators.joins import union_with_label
from reelcare.plans.scratch import materialize
from reelcare.session import session_settings

BLOCK_DOCUMENTS = 100_000
# Byte-level array operations run on slices small enough to fit in the CPU cache.
SLICE_BYTES = 256 << 10

Messages = Mapping[str, list[dict]]


def to_utf8_bytes(text: str = "text") -> Column:
    """Encode a text column as UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.col(text).cast("string"), F.lit("")).cast("binary")


def flatten_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of ``texts`` and the offsets of each text. The array must not contain nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", dtype=np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_balanced_ranges(
    offsets: np.ndarray, target_size: int
) -> Iterable[tuple[int, int]]:
    """Group whole texts into index ranges of similar size, each exceeding ``target_size`` by at most one text."""
    split_points = np.linspace(
        0, offsets[-1], offsets[-1] // target_size + 1, endpoint=False
    )
    return pairwise(
        sorted({*np.searchsorted(offsets, split_points).tolist(), len(offsets) - 1})
    )


def iter_text_chunks(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the bytes and offsets from ``flatten_texts`` in small chunks of whole texts."""
    data, offsets = flatten_texts(texts)
    for start, end in split_balanced_ranges(offsets, SLICE_BYTES):
        yield data[offsets[start] : offsets[end]], offsets[start : end + 1] - offsets[
            start
        ]


def write_blocks(
    docs: DataFrame,
    carried: list[Column],
    encode: Callable[[pa.Array], tuple[int, bytes]],
    block_bytes: int,
) -> DataFrame:
    """Materialize documents as blocks with ``block``, ``docs`` (the ``carried`` columns), ``size`` and ``content``.

    ``encode`` returns the size and content for about ``block_bytes`` of text. Blocks are written to shared
    storage, so downstream stages and retries see the same blocks even if the input order is nondeterministic.
    """
    input_df = docs.select(
        F.struct(*carried).alias("doc"), to_utf8_bytes().alias("text")
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size, content = encode(batch["text"])
            block_docs = pa.ListArray.from_arrays([0, len(batch)], batch["doc"])
            yield pa.record_batch(
                {"docs": block_docs, "size": [size], "content": [content]}
            )

    schema = f"docs array<{input_df.schema['doc'].dataType.simpleString()}>, size bigint, content binary"
    blocks = input_df.mapInArrow(encode_batches, schema).withColumn(
        "block", F.monotonically_increasing_id()
    )
    batch_limits = {
        "spark.sql.execution.arrow.maxBytesPerBatch": str(block_bytes),
        "spark.sql.execution.arrow.maxRecordsPerBatch": str(BLOCK_DOCUMENTS),
    }
    with session_settings(docs.sparkSession, batch_limits):
        return materialize(blocks)


def total_size(blocks: DataFrame) -> int:
    """Return the sum of the block sizes."""
    return blocks.agg(F.sum("size")).first()[0] or 0


def map_blocks(
    blocks: DataFrame, func: Callable[[dict], Mapping], schema: str
) -> DataFrame:
    """Apply ``func`` to each block. It must return a mapping of output column names to values."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for index in range(len(batch)):
                yield from pa.table(
                    func(_get_block(batch, index)), arrow_schema
                ).to_batches()

    return blocks.mapInArrow(process_batches, schema)


def join_blocks(
    blocks: DataFrame,
    messages: Mapping[str, DataFrame],
    func: Callable[[dict, Messages], Mapping],
    schema: str,
) -> DataFrame:
    """Like ``map_blocks``, but also pass ``func`` the rows of each ``messages`` table, cogrouped on ``block``."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    topics = list(messages)

    def process_cogroup(block: pa.Table, block_messages: pa.Table) -> pa.Table:
        rows = block_messages.to_pylist()
        rows_by_topic = {
            topic: [row for row in rows if row["topic"] == topic] for topic in topics
        }
        return pa.table(func(_get_block(block, 0), rows_by_topic), arrow_schema)

    all_messages = union_with_label(messages, "topic", fill_missing=True)
    return (
        blocks.groupBy("block")
        .cogroup(all_messages.groupBy("block"))
        .applyInArrow(process_cogroup, schema)
    )


def get_passthrough_columns(block: dict) -> dict[str, pa.Array]:
    """Return the passthrough columns of a block's documents, keyed by name."""
    return dict(zip(block["docs"].type.names, block["docs"].flatten()))


def _get_block(table: pa.Table | pa.RecordBatch, index: int) -> dict:
    scalars = {name: table[name][index] for name in table.column_names}
    return {
        name: scalar.values if name == "docs" else scalar.as_py()
        for name, scalar in scalars.items()
    }

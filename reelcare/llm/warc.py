"""Write web pages to Zstandard-compressed WARC archives, and read and validate those archives."""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from reelcare.llm.blocks import to_utf8_bytes
from reelcare.llm.warc_format import (
    FileBytes,
    Record,
    build_dictionary_frame,
    digest_label,
    format_record,
    read_records,
    split_ranges,
)
from reelcare.operators.joins import join_derived
from reelcare.plans.scratch import materialize
from reelcare.plans.sizing import get_shuffle_partitions
from reelcare.sources import files

SUFFIX = ".warc.zst"
PAGE_HEADER = "WARC-Page-ID"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# The compression dictionary is trained on the first bytes of a sample of pages; it affects only archive size.
DICTIONARY_PAGES = 1_000
DICTIONARY_PAGE_BYTES = 4_096
DICTIONARY_BYTES = 32_768
_BATCH_BYTES = 8 << 20

RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
        "error": pa.string(),
    }
)


def write_archives(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 1000,
    captured_at: datetime | None = None,
) -> int:
    """Write one record per row of ``page_id``, ``url`` and ``html`` to a new directory and return the record count.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the row with the largest id becomes a
    response record and the others become revisit records. Rows tied for the largest id are all responses, and null
    ids sort lowest. Null html is treated as empty, a null url is written as ``about:blank``, and other columns are
    ignored. Records are dated ``captured_at``, which defaults to now. Each task writes one archive to a temporary
    file and renames it on completion, so a retry overwrites it. The directory must be on a file system accessible
    to both Spark and PyArrow.
    """
    spark = pages.sparkSession
    if files.list_names(spark, output_dir):
        raise FileExistsError(f"{output_dir} is not empty")
    file_system, hadoop_path = files.resolve_hadoop_path(spark, output_dir)
    file_system.mkdirs(hadoop_path)
    output_uri = file_system.makeQualified(hadoop_path).toUri().toASCIIString()
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    rows = pages.select(
        F.col("page_id").cast("bigint"), to_utf8_bytes("url"), to_utf8_bytes("html")
    ).toDF("page_id", "url", "payload")
    rows = rows.withColumns(
        {"digest": F.unhex(F.sha1("payload")), "size": F.length("payload")}
    )
    by_payload = rows.where(F.col("size") >= min_revisit_bytes).groupBy(
        "digest", "size"
    )
    originals = by_payload.agg(
        F.max("page_id").alias("original"), F.count("*").alias("copies")
    ).where("copies > 1")
    is_revisit = F.col("original").isNotNull() & ~F.col("original").eqNullSafe(
        F.col("page_id")
    )
    records = join_derived(
        rows, originals.drop("copies"), ["digest", "size"], "left"
    ).withColumns(
        {
            "record_id": _record_id("page_id"),
            "refers_to": F.when(is_revisit, _record_id("original")),
            "payload": F.when(is_revisit, F.lit(b"")).otherwise(F.col("payload")),
        }
    )
    dictionary = _train_dictionary(rows, date)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoded_records = (
            _page_record(row, date) for batch in batches for row in batch.to_pylist()
        )
        if (first := next(encoded_records, None)) is not None:
            yield pa.record_batch(
                {
                    "records": [
                        _write_archive(
                            output_uri, dictionary, chain([first], encoded_records)
                        )
                    ]
                }
            )

    return (
        records.mapInArrow(write_partition, "records bigint")
        .agg(F.sum("records"))
        .first()[0]
        or 0
    )


def read_archives(
    spark: SparkSession, input_dir: str, split_bytes: int = 32 << 20
) -> DataFrame:
    """Read ``.warc.zst`` files recursively, one row per frame. Empty files and directories produce no rows.

    A valid record has ``headers``, keyed by lower-case name, and a ``payload`` with any HTTP header stripped. A frame
    that fails to decode, or has an invalid version, header, length or digest, has an ``error`` instead, and
    subsequent frames are still read. Every row has a ``path`` and an ``offset``.

    Files may be of any size. Those larger than ``split_bytes`` are decoded in parallel in splits of that size, and
    must be on a file system that PyArrow can also access.
    """
    if split_bytes < 1:
        raise ValueError("split_bytes must be positive")
    archives = spark.read.format("binaryFile").load(
        input_dir, pathGlobFilter=f"*{SUFFIX}", recursiveFileLookup=True
    )
    schema = from_arrow_schema(RECORD_SCHEMA)
    small_files = archives.where(F.col("length") <= split_bytes).select(
        "path", "content"
    )
    large_files = archives.where(F.col("length") > split_bytes).selectExpr(
        "path", "_metadata.file_path AS uri"
    )
    splits = large_files.mapInArrow(
        lambda batches: _find_splits(batches, split_bytes),
        "path string, uri string, start bigint, stop bigint",
    )
    # Set the partition count explicitly, or Spark would underestimate the work in these few rows and coalesce them.
    splits = splits.repartition(get_shuffle_partitions(spark), "uri", "start")
    return small_files.mapInArrow(_decode_files, schema).union(
        splits.mapInArrow(_decode_splits, schema)
    )


def index_pages(records: DataFrame) -> DataFrame:
    """Return the ``page_id``, full payload size, payload SHA-1 and type of each record from ``read_archives``.

    A revisit takes its size and digest from the response it references, whose page id is ``refers_to``. ``error``
    is set if that response is missing or the record is corrupt.
    """
    headers = F.col("headers")
    entries = records.select(
        headers[PAGE_HEADER.lower()].try_cast("bigint").alias("page_id"),
        F.length("payload").cast("bigint").alias("payload_bytes"),
        F.sha1("payload").alias("payload_digest"),
        headers["warc-type"].alias("record_type"),
        "error",
        headers["warc-record-id"].alias("record_id"),
        headers["warc-refers-to"].alias("target"),
    )
    entries = materialize(entries)
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    non_revisits = entries.where(~is_revisit)
    targets = non_revisits.selectExpr(
        "record_id AS target", "page_id AS refers_to", "payload_bytes", "payload_digest"
    )
    revisits = entries.where(is_revisit).select("page_id", "record_type", "target")
    revisits = join_derived(
        revisits, targets.dropDuplicates(["target"]), ["target"], "left"
    )
    revisits = revisits.withColumn(
        "error",
        F.when(F.col("payload_digest").isNull(), "the revisited record is missing"),
    )
    columns = (
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "error",
    )
    return non_revisits.unionByName(revisits, allowMissingColumns=True).select(*columns)


def _decode_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(batch["path"].to_pylist(), batch["content"]):
            yield from _record_batches(
                path, read_records(memoryview(content.as_buffer()).cast("B"))
            )


def _find_splits(
    batches: Iterator[pa.RecordBatch], split_bytes: int
) -> Iterator[pa.RecordBatch]:
    for file in chain.from_iterable(batch.to_pylist() for batch in batches):
        with _open_archive(file["uri"]) as archive:
            splits = [
                {**file, "start": start, "stop": stop}
                for start, stop in split_ranges(archive, split_bytes)
            ]
        yield pa.RecordBatch.from_pylist(splits)


def _decode_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for split in chain.from_iterable(batch.to_pylist() for batch in batches):
        with _open_archive(split["uri"]) as archive:
            yield from _record_batches(
                split["path"], read_records(archive, split["start"], split["stop"])
            )


def _record_batches(path: str, records: Iterable[Record]) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for record in records:
        rows.append({"path": path, **record._asdict()})
        if (
            buffered_bytes := buffered_bytes + 1024 + len(record.payload or b"")
        ) > _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)
            rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)


@contextmanager
def _open_archive(uri: str) -> Iterator[FileBytes]:
    file_system, path = _arrow_location(uri)
    with file_system.open_input_file(path) as file:
        yield FileBytes(file, file.size())


def _arrow_location(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Spark URI to a PyArrow file system and path."""
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def _record_id(page_id_col: str) -> Column:
    """Build a name-based UUID from the page id and payload digest, so a revisit can derive it without the response."""
    md5_hex = F.md5(F.concat_ws(":", F.hex("digest"), page_id_col))
    return F.regexp_replace(
        md5_hex, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _page_record(row: dict, date: str) -> bytes:
    refers_to = row.get("refers_to")
    headers = {
        "WARC-Type": "revisit" if refers_to else "response",
        "WARC-Record-ID": row["record_id"],
        "WARC-Date": date,
        "WARC-Target-URI": quote(row["url"], safe="%/:?#[]@!$&'()*+,;=")
        or "about:blank",
        PAGE_HEADER: row["page_id"],
        "WARC-Profile": refers_to and REVISIT_PROFILE,
        "WARC-Refers-To": refers_to,
        "WARC-Payload-Digest": digest_label(row["digest"]),
        "Content-Type": "application/http; msgtype=response",
    }
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['size']}\r\n\r\n"
    return format_record(headers, http_header.encode() + row["payload"])


def _train_dictionary(rows: DataFrame, date: str) -> bytes | None:
    """Train a Zstandard dictionary on a sample of the records, or return None if there are too few."""
    payload_prefix = F.substring("payload", 1, DICTIONARY_PAGE_BYTES)
    sample = rows.withColumns(
        {"payload": payload_prefix, "record_id": _record_id("page_id")}
    ).take(DICTIONARY_PAGES)
    encoded_records = [_page_record(row.asDict(), date) for row in sample]
    try:
        return zstandard.train_dictionary(
            DICTIONARY_BYTES, encoded_records, k=512, d=8
        ).as_bytes()
    except zstandard.ZstdError:
        return None


def _write_archive(
    output_uri: str, dictionary: bytes | None, encoded_records: Iterator[bytes]
) -> int:
    (file_system, output_dir), task = _arrow_location(output_uri), TaskContext.get()
    compressor = zstandard.ZstdCompressor(
        dict_data=dictionary and zstandard.ZstdCompressionDict(dictionary),
        write_checksum=True,
    )
    temp_path = f"{output_dir}/.draft-{task.taskAttemptId()}"
    count = 0
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as archive:
        archive.write(build_dictionary_frame(dictionary) if dictionary else b"")
        for count, record in enumerate(encoded_records, 1):
            archive.write(compressor.compress(record))
    file_system.move(temp_path, f"{output_dir}/part-{task.partitionId():05}{SUFFIX}")
    return count

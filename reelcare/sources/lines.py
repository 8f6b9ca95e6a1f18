"""Read delivered text files as one table of lines: folder, file_name, line_no and line.

A delivery is a directory tree of text files, or an archive of such a tree in the table ``dataset_lines``.
Either way, all files are read in a single scan, regardless of their number or size.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelcare.plans.scratch import materialize
from reelcare.sources import files
from reelcare.sources.store import TOP_FOLDER, table_path
from reelcare.sources.tables import file_stream, read_table, stream_table

ARCHIVE = "dataset_lines"
FILE_KEY = ["folder", "file_name"]
LINE_COLUMNS = [*FILE_KEY, "line_no", "line"]


def is_archived(spark: SparkSession, data_dir: str) -> bool:
    """Return whether the folder contains an archive table instead of text files. Fails if the folder is missing."""
    files.require_folder(spark, data_dir)
    return files.exists(spark, table_path(data_dir, ARCHIVE))


def read_delivery(
    spark: SparkSession,
    data_dir: str,
    names: Sequence[str] = (),
    multiline: bool = False,
) -> DataFrame:
    """Recursively read the lines of the named files in a delivery, by default all ``.csv`` and ``.txt`` files.

    With ``multiline``, only line feeds end a line, since a carriage return may be part of a quoted value.
    """
    if is_archived(spark, data_dir):
        return _filter_by_file_name(read_table(spark, data_dir, ARCHIVE), names)
    text_df = spark.read.options(**_scan_options(names)).text(
        str(data_dir), lineSep="\n" if multiline else None
    )
    return _add_line_numbers(spark, _with_file_metadata(text_df), data_dir)


def stream_delivery(
    spark: SparkSession,
    data_dir: str,
    names: Sequence[str],
    files_per_batch: int | None = None,
) -> tuple[DataFrame, Callable[[DataFrame], DataFrame]]:
    """Return a stream of the named files and a function that converts each micro-batch into numbered lines."""
    if is_archived(spark, data_dir):
        return (
            _filter_by_file_name(
                stream_table(spark, data_dir, ARCHIVE, files_per_batch), names
            ),
            lambda lines: lines,
        )
    text_df = (
        file_stream(spark, files_per_batch)
        .options(**_scan_options(names))
        .text(str(data_dir))
    )
    return _with_file_metadata(text_df), lambda batch: _add_line_numbers(
        spark, batch, data_dir
    )


def _filter_by_file_name(archive: DataFrame, names: Sequence[str]) -> DataFrame:
    lines = archive.select(*LINE_COLUMNS)
    return lines.filter(F.col("file_name").isin(*names)) if names else lines


def _scan_options(names: Sequence[str]) -> dict:
    return {
        "recursiveFileLookup": True,
        "pathGlobFilter": "{" + ",".join(names or ["*.csv", "*.txt"]) + "}",
    }


def _with_file_metadata(text_df: DataFrame) -> DataFrame:
    """Add the source file URI and split offset to each row of a batch or streaming text scan."""
    return text_df.selectExpr(
        "value AS line",
        "_metadata.file_path AS uri",
        "_metadata.file_block_start AS split",
    )


def _add_line_numbers(spark: SparkSession, text_df: DataFrame, root: str) -> DataFrame:
    """Number the lines in the unshuffled output of ``_with_file_metadata``, with folders relative to ``root``.

    Each task indexes the rows of its own splits, which are then offset by the line counts of the file's earlier
    splits. A large file therefore never has to be moved into a single partition.
    """
    indexed = materialize(
        text_df.withColumn("position", F.monotonically_increasing_id()), reader=spark
    )
    splits = indexed.groupBy("uri", "split").agg(
        F.max("position").alias("last"), F.count("*").alias("lines")
    )
    cumulative_lines = F.sum("lines").over(Window.partitionBy("uri").orderBy("split"))
    path = _relative_path(F.col("uri"), files.qualify_path(spark, root))
    split_offsets = splits.select(
        "uri",
        "split",
        (cumulative_lines - F.col("last")).alias("offset"),
        F.when(path.contains("/"), F.regexp_replace(path, r"/[^/]*\z", ""))
        .otherwise(TOP_FOLDER)
        .alias("folder"),
        F.substring_index(path, "/", -1).alias("file_name"),
    )
    lines = indexed.join(materialize(split_offsets), ["uri", "split"])
    return lines.withColumn("line_no", F.col("position") + F.col("offset")).select(
        *LINE_COLUMNS
    )


def _relative_path(uri: Column, root: str) -> Column:
    # Escape plus signs: they are literal in a path, but url_decode would turn them into spaces.
    decoded = F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))
    root_length = len(root.partition(":")[2].strip("/"))
    return F.substr(
        F.regexp_replace(decoded, r"\A[^:]*:/+", ""), F.lit(root_length + 2)
    )

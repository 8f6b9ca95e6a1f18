"""Streaming ingestion of rating files with automatic dialect detection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelcare.functions.means import EXACT_SUM_TYPE
from reelcare.ingest.loaders import LAYOUTS, coerce_columns, get_candidate_file_names
from reelcare.operators.constraints import failed_checks
from reelcare.plans.scratch import materialize
from reelcare.ratings.rules import RULES
from reelcare.sources.delimited import parse_file_headers, read_records
from reelcare.sources.lines import FILE_KEY, LINE_COLUMNS, stream_delivery
from reelcare.sources.partitions import BucketedTable
from reelcare.sources.schemas import SCHEMAS
from reelcare.sources.store import Output, Store
from reelcare.streaming.runner import run_stream

_FILE_KEY_SCHEMA = "folder string, file_name string"
_LAYOUT = LAYOUTS["ratings"]
_HEADER_COLUMNS = [*FILE_KEY, "header_no", "delimiter", "names"]
_COUNT_COLUMNS = ["accepted", "rejected", "rating_sum"]


def stream_rating_files(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Ingest each ``ratings.csv`` and ``ratings.txt`` that lands under ``data_dir`` exactly once.

    Text files must be moved into place atomically. A file in the directory's line archive may span multiple
    batches: its header is persisted, and lines arriving before line 1 are buffered in ``waiting_rating_lines``.
    Records with a user, a movie and an in-range rating are appended to ``landed_ratings``; the rest go to
    ``rejected_rating_lines`` with a rejection reason. Returns accepted and rejected counts per file. Files
    that are still buffered are counted using their earliest available line as the header.
    """
    stream, extract_lines = stream_delivery(
        spark, data_dir, get_candidate_file_names("ratings"), files_per_batch
    )
    store = Store(spark, output)
    bucket_expr = ", ".join(FILE_KEY)
    line_schema = f"{_FILE_KEY_SCHEMA}, line_no bigint, line string"
    pending = BucketedTable(
        store, "waiting_rating_lines", FILE_KEY, line_schema, together=bucket_expr
    )
    file_schema = (
        f"{_FILE_KEY_SCHEMA}, header_no bigint, delimiter string, names array<string>,"
        f" accepted bigint, rejected bigint, rating_sum {EXACT_SUM_TYPE}"
    )
    landed_files = BucketedTable(
        store, "landed_files", FILE_KEY, file_schema, together=bucket_expr
    )

    def process_batch(batch: DataFrame) -> dict[str, Output]:
        lines = extract_lines(batch)
        batch_files = materialize(_extract_headers(lines), reader=spark)
        new_headers = batch_files.filter("header_no <= 1")
        known_files = materialize(
            landed_files.rows_of(batch_files).unionByName(
                new_headers, allowMissingColumns=True
            )
        )
        records = _validate_records(
            lines.unionByName(pending.rows_of(new_headers)),
            known_files.select(_HEADER_COLUMNS),
        )
        records = materialize(records, reader=spark)
        accepted = records.filter("reason = ''").select(
            *FILE_KEY, "line_no", *_LAYOUT.aliases
        )
        new_pending = lines.join(
            batch_files.join(known_files, FILE_KEY, "left_anti"), FILE_KEY, "left_semi"
        )
        return {
            "landed_ratings": Output(accepted, append=True),
            "rejected_rating_lines": Output(
                records.filter("reason <> ''").select(*LINE_COLUMNS, "reason"),
                append=True,
            ),
            **landed_files.upsert(
                materialize(
                    known_files.select(_HEADER_COLUMNS).join(
                        _accumulate_counts(records, known_files), FILE_KEY
                    )
                )
            ),
            **pending.rewrite(
                batch_files,
                lambda existing: existing.join(
                    new_headers, FILE_KEY, "left_anti"
                ).unionByName(new_pending),
            ),
        }

    run_stream("landed_ratings", stream, store, process_batch, every)
    fallback_headers = _extract_headers(pending.read())
    previous_counts = landed_files.read().unionByName(
        fallback_headers, allowMissingColumns=True
    )
    totals = _accumulate_counts(
        _validate_records(pending.read(), fallback_headers), previous_counts
    )
    return totals.withColumn("rating_sum", F.col("rating_sum").cast("double"))


def _extract_headers(lines: DataFrame) -> DataFrame:
    return parse_file_headers(lines, _LAYOUT.delimiters, trim=_LAYOUT.trim)


def _validate_records(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Parse data lines into typed records with a rejection ``reason``, which is empty for valid records."""
    typed = coerce_columns(
        read_records(lines, headers, _LAYOUT.aliases, trim=_LAYOUT.trim),
        SCHEMAS["ratings"],
    )
    return typed.select(
        *LINE_COLUMNS,
        *_LAYOUT.aliases,
        failed_checks(RULES["ratings"].row_checks).alias("reason"),
    )


def _accumulate_counts(records: DataFrame, previous_counts: DataFrame) -> DataFrame:
    """Add each file's record counts and rating sum to its previous totals, which may be null."""
    flag_exprs = "bigint(reason = '') AS accepted", "bigint(reason <> '') AS rejected"
    increments = records.selectExpr(
        *FILE_KEY,
        *flag_exprs,
        f"CAST(IF(reason = '', rating, 0) AS {EXACT_SUM_TYPE}) AS rating_sum",
    )
    sum_exprs = (
        F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in _COUNT_COLUMNS
    )
    return (
        increments.union(previous_counts.select(*FILE_KEY, *_COUNT_COLUMNS))
        .groupBy(FILE_KEY)
        .agg(*sum_exprs)
    )

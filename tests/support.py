"""Helpers for building small tables and comparing results."""

import csv
import io
import os
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelcare.sources import files
from reelcare.sources.schemas import SCHEMAS
from reelcare.sources.store import Store

Rows = Iterable[Mapping | tuple]


def sample_dir(scale: str) -> str:
    """Return the sample data directory for a scale factor such as ``sf0.01``."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def arrow_table(schema: str, rows: Rows) -> pa.Table:
    """Build an Arrow table from rows and a DDL schema or input table name. Omitted values are null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    records = [
        row if isinstance(row, Mapping) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(schema: str, rows: Rows) -> DataFrame:
    """Build a DataFrame from the same arguments as ``arrow_table``."""
    return SparkSession.active().createDataFrame(
        arrow_table(schema, rows), SCHEMAS.get(schema, schema)
    )


def write_tables(folder: Path, **tables: Rows) -> str:
    """Write all input tables to ``folder`` as Parquet and return its path. Omitted tables are empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def load_rows(data_dir: str, table_name: str) -> list[dict]:
    """Read an input table as a list of dicts."""
    return pq.read_table(os.path.join(data_dir, f"{table_name}.parquet")).to_pylist()


def write_text_files(folder: Path, lines: Iterable[Mapping]) -> str:
    """Write ``dataset_lines`` rows to text files under ``folder`` and return its path."""
    for line in sorted(lines, key=lambda row: row["line_no"]):
        path = folder / line["folder"] / line["file_name"]
        path.parent.mkdir(parents=True, exist_ok=True)
        with path.open("a", encoding="utf-8") as file:
            file.write(line["line"] + "\n")
    return str(folder)


def read_published_csv(store: Store, table_name: str) -> list[dict]:
    """Read the records of a published CSV table in file and line order."""
    (folder,) = store.paths(table_name)
    buffers = (
        io.StringIO(path.read_bytes().decode(), newline="")
        for path in sorted(Path(folder).glob("*.csv"))
    )
    return [record for buffer in buffers for record in csv.DictReader(buffer)]


def count_parquet_rows(folders: Iterable[str | Path]) -> int:
    """Count the rows in all Parquet files under the given folders, recursively."""
    return sum(
        pq.read_metadata(file).num_rows
        for folder in folders
        for file in Path(folder).rglob("*.parquet")
    )


@contextmanager
def stopping_before_publish() -> Iterator[None]:
    """Inject a failure after data files are written but before they are committed, and expect the job to raise."""
    with patch.object(
        files, "create_text", side_effect=OSError("stopped")
    ), pytest.raises(Exception, match="stopped"):
        yield


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run SQL in an in-memory DuckDB database with the tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return pa.table(connection.sql(sql))


def collect_tuples(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, preserving row order."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(
        zip(*(table[name].to_pylist() for name in columns or table.column_names))
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table | Iterable[tuple]
) -> None:
    """Assert that the rows are equal as multisets, comparing doubles to 12 significant digits."""
    if isinstance(expected, (DataFrame, pa.Table)):
        assert actual.schema.names == expected.schema.names
        expected = collect_tuples(expected)
    actual_rows = _to_multiset(collect_tuples(actual))
    expected_rows = _to_multiset(expected)
    extra = list((actual_rows - expected_rows).elements())
    missing = list((expected_rows - actual_rows).elements())
    assert (
        not extra and not missing
    ), f"{len(extra)} surplus: {extra[:3]}; {len(missing)} missing: {missing[:3]}"


@contextmanager
def counting_rows(spark: SparkSession) -> Iterator[Counter]:
    """Count the rows ``read`` from files and ``shuffled`` by stages run inside the block.

    ``per_task`` is the highest average number of shuffle records written per task in any stage.
    """
    sc, metrics = spark._jsc.sc(), Counter()
    first_stage_id = sc.dagScheduler().nextStageId()
    yield metrics
    sc.listenerBus().waitUntilEmpty()
    for stage_id in range(first_stage_id, sc.dagScheduler().nextStageId()):
        if spark.sparkContext.statusTracker().getStageInfo(stage_id):
            stage = sc.statusStore().lastStageAttempt(stage_id)
            metrics.update(
                read=stage.inputRecords(), shuffled=stage.shuffleWriteRecords()
            )
            metrics["per_task"] = max(
                metrics["per_task"],
                stage.shuffleWriteRecords() // max(stage.numTasks(), 1),
            )


def _to_multiset(rows: Iterable[tuple]) -> Counter:
    return Counter(tuple(map(_to_comparable, row)) for row in rows)


def _to_comparable(value):
    if isinstance(value, float):
        return float(f"{value:.12g}")
    return repr(value) if isinstance(value, (dict, list)) else value

"""Intermediate results in the cluster's shared storage, where they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from reelcare.session import session_settings
from reelcare.sources import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# By default Parquet checks the page size only after 100 rows, and its codecs retain buffers sized to the largest page.
_WRITE_OPTIONS = {"parquet.page.size.row.check.min": "1"}

_tables_in_scope: ContextVar[list[str] | None] = ContextVar(
    "tables_in_scope", default=None
)
_table_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise ValueError(
            f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="reelcare-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a new unique path in the shared directory."""
    return files.join(shared_folder(spark), f"reelcare-{label}-{uuid.uuid4().hex}")


def materialize(
    rows: DataFrame,
    reader: SparkSession | None = None,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Compute ``rows`` once, write them to a scratch Parquet table and return that table.

    Later steps get column pruning and partition pruning on ``partition_by``, and Spark sees the table's actual
    size, so it broadcasts it exactly when that is safe. Pass ``reader`` to read the result in another session.
    """
    path = new_scratch_path(rows.sparkSession, "step")
    if (scoped_paths := _tables_in_scope.get()) is not None:
        scoped_paths.append(path)
    rows.write.options(**_WRITE_OPTIONS).partitionBy(*partition_by).parquet(path)
    table = (reader or rows.sparkSession).read.schema(rows.schema).parquet(path)
    _table_paths[table] = path
    return table


def release(*tables: DataFrame) -> None:
    """Delete tables returned by ``materialize``. They must not be read afterwards."""
    for table in tables:
        _remove(table.sparkSession, _table_paths.pop(table))


def transient_shuffles(spark: SparkSession) -> AbstractContextManager[None]:
    """Within the block, delete a step's shuffle files when it ends instead of waiting for garbage collection."""
    return session_settings(spark, {SHUFFLE_CLEANUP_SETTING: "true"})


def checkpoint_ordered(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a reliable checkpoint, preserving their partitioning and order."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_folder(rows.sparkSession))
    return rows.checkpoint()


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the tables that ``materialize`` wrote inside the block.

    DataFrames built inside the block must not be used afterwards.
    """
    scoped_paths: list[str] = []
    token = _tables_in_scope.set(scoped_paths)
    try:
        yield
    finally:
        _tables_in_scope.reset(token)
        for path in scoped_paths:
            _remove(spark, path)


def _remove(spark: SparkSession, path: str) -> None:
    file_system, hadoop_path = files.resolve_hadoop_path(spark, path)
    file_system.delete(hadoop_path, True)

"""A versioned table store with atomic multi-table commits.

Spark writes each table to a new folder. A small manifest, written last, then lists the folders that
make up the current tables. Readers therefore see either all of a job's changes or none, and an
interrupted job leaves the previous version readable. A job never deletes another job's files.

    <root>/<table>/version=000002-<token>/part-...
    <root>/<partitioned table>/version=000002-<token>/<column>=<value>/part-...
    <root>/_manifests/000002.json
"""

import json
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from posixpath import basename, dirname

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelcare.plans.parallel import map_concurrently
from reelcare.plans.scratch import new_scratch_path
from reelcare.sources import files
from reelcare.sources.buckets import BucketSpec, read_buckets, write_buckets
from reelcare.sources.formats import read_files, write_files
from reelcare.sources.schemas import SCHEMAS

# The data set at the root of a delivery, rather than in a subfolder.
TOP_FOLDER = "."
# Selects the root data set, and raises an error if a table also contains others.
DEFAULT_DATA_SET = ""
_MANIFESTS = "_manifests"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class Layout:
    """A table's partition spec: one ``<column>=<value>`` folder for each value of an SQL expression on its rows.

    Files are sorted by ``sort_by``. ``buckets`` is the number of buckets if the expression is a hash.
    """

    column: str
    expression: str
    sort_by: list[str]
    buckets: int | None = None

    def arrange(self, df: DataFrame) -> DataFrame:
        """Add the partition column and sort the rows for writing.

        Large partitions are written by multiple tasks: adaptive query execution splits skewed hash buckets, and
        a range sort splits partitions in other layouts.
        """
        df = df.withColumn(self.column, F.expr(self.expression))
        sort_keys = [self.column, *self.sort_by]
        return (
            df.hint("rebalance", self.column).sortWithinPartitions(sort_keys)
            if self.buckets
            else df.orderBy(sort_keys)
        )

    def folder_names(self, values: Sequence[str | None]) -> set[str]:
        """Return the partition folder names for numeric or date values given as strings."""
        return {
            f"{self.column}={_NULL_PARTITION if value is None else value}"
            for value in values
        }


@dataclass(frozen=True)
class Output:
    """Rows to publish, along with their write options.

    The rows overwrite the table unless ``append`` is set, which adds files to the table or its partitions. With a
    ``layout``, the rows must include its partition column, and ``replacing`` can limit the overwrite to specific
    partitions. With ``bucketing``, they form a complete Parquet table that can be joined on the bucket columns
    without a shuffle.
    """

    rows: DataFrame
    file_format: str = "parquet"
    append: bool = False
    layout: Layout | None = None
    replacing: Sequence[str | None] | None = None
    bucketing: BucketSpec | None = None

    def __post_init__(self):
        if self.bucketing and (
            self.append or self.layout or self.file_format != "parquet"
        ):
            raise ValueError(
                "a bucketed table is published whole, as Parquet and without partitions"
            )


class Store:
    """The published tables under ``root``, which defaults to a new folder in the cluster's shared scratch space.

    A table that was never published here is read from ``<root>/<name>.parquet``, falling back to ``base``: a data
    folder or another store, with ``#<folder>`` to select one data set of a load. Change jobs can therefore be
    chained and copy only the tables they change. The manifest records the base and the version last used.

    With ``data_set``, loaded tables are filtered to that data set. Only one writer is supported at a time; a commit
    fails if its version already exists.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        base: str | None = None,
        *,
        data_set: str | None = None,
        version: int | None = None,
    ):
        self.spark = spark
        self.root = root or new_scratch_path(spark, "output")
        self.data_set = data_set
        if version is None:
            names = [
                name
                for name in files.list_names(spark, self._manifest_folder)
                if name.endswith(".json")
            ]
            version = max(
                (int(name.removesuffix(".json")) for name in names), default=0
            )
        self.version = version
        self._manifest = {"tables": {}, "marks": {}}
        if version:
            path = files.join(self._manifest_folder, _manifest_name(version))
            self._manifest = json.loads(files.read_text(spark, path))
        self._base = open_input(spark, base) if base else None
        if self._base and files.qualify_path(
            spark, self._base.root
        ) == files.qualify_path(spark, self.root):
            self._base = None
        if self._base is None and self._manifest.get("base"):
            self._base = open_input(
                spark, self._manifest["base"], self._manifest.get("base_version")
            )
        # Maps each folder written by this instance to the last version that referenced it.
        self._own_folders: dict[str, int] = {}

    @property
    def _manifest_folder(self) -> str:
        return files.join(self.root, _MANIFESTS)

    def has(self, name: str) -> bool:
        """Return whether the table has been published in this store or any of its base stores."""
        return name in self._manifest["tables"] or bool(
            self._base and self._base.has(name)
        )

    def mark(self, name: str) -> int | None:
        """Return a progress marker committed with the tables, or None if it is not set."""
        return self._manifest["marks"].get(name, self._base and self._base.mark(name))

    def paths(self, name: str) -> list[str]:
        """Return the data paths of a table published in this store, oldest first."""
        entry = self._manifest["tables"][name]
        return [
            *entry["inherited"],
            *(files.join(self.root, folder) for folder in entry["folders"]),
        ]

    def stamp(self, name: str) -> list:
        """Return a fingerprint of a table's source files, which changes whenever its rows may have changed."""
        source = self._holder(name)
        if (entry := source._manifest["tables"].get(name)) is None:
            return files.list_file_statuses(self.spark, table_path(source.root, name))
        inherited = [
            files.list_file_statuses(self.spark, path) for path in entry["inherited"]
        ]
        return [source.data_set or DEFAULT_DATA_SET, *inherited, *entry["folders"]]

    def landing_folder(self, name: str) -> str:
        """Return the data folder where a table's new files arrive. Raises ``ValueError`` for a published table."""
        source = self._holder(name)
        if name in source._manifest["tables"]:
            raise ValueError(
                f"{name!r} in {source.root} cannot be streamed, since jobs replace it as a whole"
            )
        return source.root

    def layout(self, name: str) -> Layout | None:
        """Return a table's partition layout, or None if it is unpartitioned or not published in this store."""
        layout_spec = self._manifest["tables"].get(name, {}).get("layout")
        return layout_spec and Layout(**layout_spec)

    def read(self, name: str) -> DataFrame:
        """Read the current snapshot of a table. Later commits do not affect the returned DataFrame."""
        source = self._holder(name)
        if source is not self:
            return source.read(name)
        if (entry := self._manifest["tables"].get(name)) is None:
            if (
                name not in SCHEMAS
                or self.data_set is None
                and not self._has_plain(name)
            ):
                raise KeyError(f"no table {name!r} has been published in {self.root}")
            return read_files(
                self.spark, [table_path(self.root, name)], "parquet", SCHEMAS[name]
            )
        if layout := self.layout(name):
            return self._one_data_set(self.read_partitions(name).drop(layout.column))
        schema = StructType.fromJson(entry["schema"])
        if bucketing := entry.get("bucketing"):
            return self._one_data_set(
                read_buckets(
                    self.spark, *self.paths(name), schema, BucketSpec(**bucketing)
                )
            )
        return self._one_data_set(
            read_files(self.spark, self.paths(name), entry["format"], schema)
        )

    def read_partitions(
        self, name: str, values: Sequence[str | None] | None = None
    ) -> DataFrame:
        """Read some or all partitions of a partitioned table.

        The result includes the partition column, and filtering on it prunes partitions.
        """
        entry, paths = self._manifest["tables"][name], self.paths(name)
        if values is not None:
            selected_folders = self.layout(name).folder_names(values)
            paths = [path for path in paths if basename(path) in selected_folders]
        schema = StructType.fromJson(entry["schema"])
        return read_files(
            self.spark, paths, entry["format"], schema, base=files.join(self.root, name)
        )

    def read_all(self, *names: str) -> list[DataFrame]:
        """Read several tables, in the order given."""
        return [self.read(name) for name in names]

    def commit(
        self,
        tables: Mapping[str, DataFrame | Output],
        marks: Mapping[str, int] | None = None,
    ) -> None:
        """Write the tables, then atomically publish them together with the progress markers."""
        outputs = {
            name: table if isinstance(table, Output) else Output(table)
            for name, table in tables.items()
        }
        version = self.version + 1
        version_dir = f"version={version:06d}-{uuid.uuid4().hex[:12]}"
        entries = map_concurrently(
            self.spark,
            lambda name: self._write(name, outputs[name], version_dir),
            outputs,
        )
        manifest = {
            "base": self._base
            and f"{files.qualify_path(self.spark, self._base.root)}#{self._base.data_set}",
            "base_version": self._base and self._base.version,
            "tables": {**self._manifest["tables"], **entries},
            "marks": {**self._manifest["marks"], **(marks or {})},
        }
        files.create_text(
            self.spark,
            self._manifest_folder,
            _manifest_name(version),
            json.dumps(manifest),
        )
        self.version, self._manifest = version, manifest
        current_folders = (
            folder
            for entry in manifest["tables"].values()
            for folder in entry["folders"]
        )
        own_folders = [
            folder
            for folder in current_folders
            if folder in self._own_folders or version_dir in folder
        ]
        self._own_folders |= dict.fromkeys(own_folders, version)

    def drop_own_leftovers(self, retained_versions: int = 0) -> None:
        """Delete folders written by this instance and last referenced more than ``retained_versions`` commits ago."""
        for folder, last_version in list(self._own_folders.items()):
            if last_version < self.version - retained_versions:
                file_system, location = files.resolve_hadoop_path(
                    self.spark, files.join(self.root, folder)
                )
                file_system.delete(location, True)
                del self._own_folders[folder]

    def superseded(self) -> list[str]:
        """List folders left by superseded versions and interrupted jobs, for the owner's retention policy to delete."""
        current_folders = {
            folder
            for entry in self._manifest["tables"].values()
            for folder in entry["folders"]
        }
        parent_folders = {*self._manifest["tables"], *map(dirname, current_folders)}
        existing_folders = {
            f"{folder}/{name}"
            for folder in parent_folders
            for name in self._folders_in(folder)
        }
        return [
            files.join(self.root, folder)
            for folder in sorted(existing_folders - current_folders - parent_folders)
        ]

    def _folders_in(self, folder: str) -> list[str]:
        names = files.list_names(self.spark, files.join(self.root, folder))
        return sorted(name for name in names if not name.startswith((".", "_")))

    def _has_plain(self, name: str) -> bool:
        return name in SCHEMAS and files.exists(self.spark, table_path(self.root, name))

    def _holder(self, name: str) -> "Store":
        """Return the first store in the base chain that has the table, or the last store if none does."""
        if (
            name in self._manifest["tables"]
            or self._base is None
            or self._has_plain(name)
        ):
            return self
        return self._base._holder(name)

    def _one_data_set(self, table: DataFrame) -> DataFrame:
        """Filter to the selected data set. Ids are scoped to a data set, so a job must not read several as one."""
        if self.data_set is None or "folder" not in table.columns:
            return table
        if (
            self.data_set == DEFAULT_DATA_SET
            and not table.filter(F.col("folder") != TOP_FOLDER).isEmpty()
        ):
            raise ValueError(
                f"these tables hold folders of data sets; name one as the input {self.root}#<folder>"
            )
        return table.filter(F.col("folder") == (self.data_set or TOP_FOLDER)).drop(
            "folder"
        )

    def _write(self, name: str, output: Output, version_dir: str) -> dict:
        rows = output.rows
        layout = output.layout
        folder = f"{name}/{version_dir}"
        inherited = []
        retained = []
        entry = self._manifest["tables"].get(name)
        if output.replacing is not None:
            if layout != self.layout(name):
                raise ValueError(
                    f"partitions of {name!r} can be replaced only in the layout that it has"
                )
            replaced = layout.folder_names(output.replacing)
            retained = [
                partition
                for partition in entry["folders"]
                if basename(partition) not in replaced
            ]
        elif output.append and entry:
            inherited = entry["inherited"]
            retained = entry["folders"]
            if layout := self.layout(name):
                rows = layout.arrange(rows)
        elif output.append and self.has(name):
            rows = self.read(name).unionByName(rows, allowMissingColumns=True)
        elif output.append and (source := self._holder(name))._has_plain(name):
            inherited = [files.qualify_path(self.spark, table_path(source.root, name))]
        if output.bucketing:
            write_buckets(rows, files.join(self.root, folder), output.bucketing)
        else:
            write_files(
                rows,
                files.join(self.root, folder),
                output.file_format,
                [layout.column] if layout else [],
            )
        written = (
            [f"{folder}/{partition}" for partition in self._folders_in(folder)]
            if layout
            else [folder]
        )
        if not output.append and (
            conflicts := set(map(basename, written)) & set(map(basename, retained))
        ):
            raise ValueError(
                f"rows for {name!r} fall into {min(conflicts)}, which they were not to replace"
            )
        return {
            "format": output.file_format,
            "schema": rows.schema.jsonValue(),
            "layout": layout and asdict(layout),
            "bucketing": output.bucketing and asdict(output.bucketing),
            "inherited": inherited,
            "folders": [*retained, *written],
        }


def open_input(spark: SparkSession, data_dir: str, version: int | None = None) -> Store:
    """Open a data folder or store as a job's input. A ``#<folder>`` suffix selects one data set of a load."""
    root, _, data_set = str(data_dir).partition("#")
    return Store(spark, root, data_set=data_set, version=version)


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in a plain data folder."""
    return files.join(data_dir, f"{name}.parquet")


def _manifest_name(version: int) -> str:
    return f"{version:06d}.json"

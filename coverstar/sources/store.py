"""A Parquet table store with atomic multi-table commits.

Overwriting several Parquet directories in sequence leaves the warehouse inconsistent if the job fails
midway. This store always writes to new directories and commits a release by creating a small numbered
manifest that lists every table's directories. A failed job leaves the previous tables intact, and
DataFrames that were read earlier still see their original snapshot.

    with store.release() as release:
        customers = release.replace("dim_customers", ...)
        release.append("fact_claims", ...)
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from coverstar.errors import SourceError
from coverstar.paths import ScratchDirectory, SharedPath
from coverstar.scratch import output_folder
from coverstar.small import create_small_df
from coverstar.sources.catalog_tables import set_table_location

# Much of the data is IDs, which Spark's default codec compresses poorly.
COMPRESSION = "zstd"

_RELEASES = "_releases"
_SIDE = "side"


@dataclass
class _TableMetadata:
    """A table's DDL schema and its data directories, each mapped to the release number that added it.

    `database` is the Spark catalog database in which the table is registered.
    """

    schema: str
    folders: dict[str, int] = field(default_factory=dict)
    database: str | None = None


class Snapshot:
    """The tables as of one release, with job metadata such as progress in `notes`.

    `batches` lists the published data directories that jobs read and write directly.
    """

    def __init__(self, root: SharedPath, number: int):
        self.spark = root.spark
        self.number = number
        self._root = root
        manifest = (
            _release_file(root, number).read_json()
            if number
            else {"tables": {}, "notes": {}}
        )
        self.notes: dict[str, Any] = manifest["notes"]
        self.batches: dict[str, list[str]] = manifest.get("batches", {})
        self._tables = {
            name: _TableMetadata(
                table["schema"], table["folders"], table.get("database")
            )
            for name, table in manifest["tables"].items()
        }

    @property
    def table_names(self) -> list[str]:
        return sorted(self._tables)

    def folders(self, name: str) -> list[str]:
        """Return the paths of a table's Parquet directories, which external tools can read directly."""
        return self._located(self._table(name).folders)

    def read(self, name: str) -> DataFrame:
        return self._read(name, self._table(name).folders)

    def location(self, name: str) -> SharedPath:
        """Return the base directory of the named dataset."""
        return self._root / name

    def _table(self, name: str) -> _TableMetadata:
        if name not in self._tables:
            raise SourceError(f"there is no table {name} in {self._root}")
        return self._tables[name]

    def _located(self, folders: Iterable[str]) -> list[str]:
        """Resolve manifest paths. Managed paths are relative so the store can be moved; external ones are URIs."""
        return [
            folder if ":" in folder else f"{self._root}/{folder}" for folder in folders
        ]

    def _read(self, name: str, folders: Iterable[str]) -> DataFrame:
        schema = self._tables[name].schema
        paths = self._located(folders)
        if not paths:
            return create_small_df(self.spark, [], schema)
        return (
            self.spark.read.schema(schema)
            .option("recursiveFileLookup", "true")
            .parquet(*paths)
        )


class Release(Snapshot):
    """A transaction based on release `number`. Its changes are invisible to other readers until published."""

    def __init__(self, root: SharedPath, number: int):
        super().__init__(root, number)
        self.next_number = number + 1
        self._written: list[ScratchDirectory] = []

    def create(self, schemas: Mapping[str, str]) -> None:
        """Create an empty table for each name that does not already exist."""
        for name, schema in schemas.items():
            self._tables.setdefault(name, _TableMetadata(schema))

    def show_in_catalog(self, name: str, database: str) -> None:
        """Register the table in `database` and keep it in sync with this and all later releases."""
        self._table(name).database = database
        self._update_catalog([name])

    def attach(self, name: str, folder: str) -> None:
        """Initialize a table from external Parquet data, which is never copied or modified."""
        self._table(name).folders = {str(SharedPath(self.spark, folder)): 0}

    def clear(self, *names: str) -> None:
        """Truncate the named tables, ignoring any that do not exist."""
        for name in set(names) & set(self._tables):
            self._tables[name].folders = {}

    def replace(self, name: str, df: DataFrame, label: str | None = None) -> DataFrame:
        """Overwrite the table with `df` and return the stored rows. See `append`."""
        self.clear(name)
        return self.append(name, df, label)

    def append(self, name: str, df: DataFrame, label: str | None = None) -> DataFrame:
        """Append `df`, matching columns by name, and return the appended rows as stored.

        A missing table is created with the schema of `df`. `label` names a low-cardinality string
        partition column that is excluded from the table schema but included in the returned DataFrame.
        """
        conformed_df = self._conformed(name, df, label)
        folder = self._write(name, conformed_df, partition_by=label)
        self._add(name, folder)
        return self.spark.read.schema(conformed_df.schema).parquet(str(folder))

    def append_split(
        self, df: DataFrame, condition: Column, true_table: str, false_table: str
    ) -> None:
        """Append each row to one of two tables with the same schema based on `condition`, in a single pass."""
        flagged_df = self._conformed(
            true_table, df.withColumn(_SIDE, F.when(condition, 1).otherwise(0)), _SIDE
        )
        self.create({false_table: self._tables[true_table].schema})
        folder = self._write(true_table, flagged_df, partition_by=_SIDE)
        for name, partition_dir in (
            (true_table, folder / f"{_SIDE}=1"),
            (false_table, folder / f"{_SIDE}=0"),
        ):
            if partition_dir.exists():
                self._add(name, partition_dir)

    def merge_folders(self, name: str, since: int = 0) -> None:
        """Compact the directories added after release `since` into one, so the table opens faster."""
        folders = self._table(name).folders
        folders_to_compact = [
            folder for folder, number in folders.items() if number > since
        ]
        if len(folders_to_compact) > 1:
            self.append(name, self._read(name, folders_to_compact))
            for folder in folders_to_compact:
                del folders[folder]

    def new_batch(self, name: str) -> SharedPath:
        """Allocate an output directory and register it in `batches`. Its name sorts after all earlier batches."""
        folder = ScratchDirectory(
            self.location(name),
            f"batch={self.next_number:010d}-{len(self._written):06d}",
        )
        self._written.append(folder)
        self.batches.setdefault(name, []).append(folder.name)
        return folder

    def publish(self) -> None:
        """Commit the changes. Fails if another writer has published since this release began."""
        tables = {name: asdict(table) for name, table in self._tables.items()}
        manifest = {"tables": tables, "batches": self.batches, "notes": self.notes}
        _release_file(self._root, self.next_number).create_json(manifest)
        self._update_catalog(
            name for name, table in self._tables.items() if table.database
        )

    def discard(self) -> None:
        """Roll back by deleting the data written by this release."""
        for folder in self._written:
            folder.remove()

    def _conformed(self, name: str, df: DataFrame, extra_col: str | None) -> DataFrame:
        if name not in self._tables:
            self.create(
                {
                    name: ", ".join(
                        f"`{column}` {data_type}"
                        for column, data_type in df.dtypes
                        if column != extra_col
                    )
                }
            )
        schema = StructType.fromDDL(self._tables[name].schema)
        cast_exprs = [
            f"CAST(`{column.name}` AS {column.dataType.simpleString()})"
            for column in schema
        ]
        return (
            df.selectExpr(*cast_exprs, extra_col)
            if extra_col
            else df.selectExpr(*cast_exprs)
        )

    def _write(self, name: str, df: DataFrame, partition_by: str | None) -> SharedPath:
        folder = ScratchDirectory(self._root / name, f"release-{self.next_number}")
        self._written.append(folder)
        df.write.parquet(str(folder), partitionBy=partition_by, compression=COMPRESSION)
        return folder

    def _add(self, name: str, folder: SharedPath) -> str:
        relative_path = str(folder).removeprefix(f"{self._root}/")
        self._tables[name].folders[relative_path] = self.next_number
        return relative_path

    def _update_catalog(self, names: Iterable[str]) -> None:
        for name in names:
            table = self._tables[name]
            set_table_location(
                self._root, table.database, name, table.schema, self.folders(name)
            )


class TableStore:
    """Versioned tables under one root directory. Supports a single writer and any number of readers."""

    def __init__(self, spark: SparkSession, path: str | SharedPath):
        self.spark = spark
        self.path = SharedPath(spark, path)

    @classmethod
    def for_output(cls, spark: SparkSession, output_dir: str | None) -> TableStore:
        """Open the store at `output_dir`, defaulting to a new store in the cluster's shared directory."""
        return cls(spark, output_folder(spark, output_dir, "store"))

    def last_release(self) -> int:
        """Return the current release number, or 0 if nothing has been published."""
        manifest_name = (self.path / _RELEASES).last_name("*.json")
        return int(manifest_name.removesuffix(".json")) if manifest_name else 0

    def snapshot(self, number: int | None = None) -> Snapshot:
        """Return a snapshot of the current or given release. Read related tables from one snapshot for consistency."""
        return Snapshot(self.path, self.last_release() if number is None else number)

    def read(self, name: str) -> DataFrame:
        return self.snapshot().read(name)

    @contextmanager
    def release(self) -> Iterator[Release]:
        """Yield a release that is published on success and rolled back if the block raises an exception."""
        release = self.begin()
        try:
            yield release
        except Exception:
            release.discard()
            raise
        release.publish()

    def begin(self) -> Release:
        """Begin a release that the caller must publish or discard. Use `release` to handle this automatically."""
        return Release(self.path, self.last_release())

    def register_views(self) -> None:
        """Register each current table as a temporary view of the same name."""
        snapshot = self.snapshot()
        for name in snapshot.table_names:
            snapshot.read(name).createOrReplaceTempView(name)

    def unused_folders(self, keep_releases: int = 1) -> list[str]:
        """List data directories unreferenced by the last `keep_releases` releases, for a retention job to delete.

        The library never deletes data from earlier runs. Directories of an in-progress release are excluded.
        """
        latest_number = self.last_release()
        retained_snapshots = [
            self.snapshot(number)
            for number in range(
                max(latest_number - max(keep_releases, 1), 0) + 1, latest_number + 1
            )
        ]
        referenced_paths = {
            re.sub(rf"/{_SIDE}=[^/]*$", "", folder)
            for snapshot in retained_snapshots
            for name in snapshot.table_names
            for folder in snapshot.folders(name)
        }
        for snapshot in retained_snapshots:
            referenced_paths.update(
                f"{self.path}/{name}/{batch}"
                for name, batches in snapshot.batches.items()
                for batch in batches
            )
        current_snapshot = self.snapshot(latest_number)
        return [
            f"{self.path}/{name}/{folder}"
            for name in [*current_snapshot.table_names, *current_snapshot.batches]
            for folder in (self.path / name).names()
            if parse_release_number(folder) in range(1, latest_number + 1)
            and f"{self.path}/{name}/{folder}" not in referenced_paths
        ]


def _release_file(root: SharedPath, number: int) -> SharedPath:
    return root / _RELEASES / f"{number:010d}.json"


def parse_release_number(folder: str) -> int | None:
    """Parse the release number from a data directory name, or return None if the name does not match."""
    match = re.fullmatch(r"(?:release-|batch=)(\d+)(?:-\d{6})?-[0-9a-f]{32}", folder)
    return int(match[1]) if match else None

"""A Parquet warehouse that follows the write-audit-publish pattern.

Every write goes to a new directory. A small JSON manifest, the release, lists the directories that make up
each table, and a load commits by adding one release. As a result, a star schema's tables are updated
atomically, a load that is interrupted or fails validation changes nothing, and a table can be rebuilt from
itself. Files are never overwritten or deleted. Only one application may write to a warehouse at a time.
Within it, loads may run concurrently: each reads a snapshot taken when it began, and fails to commit if
another load has since changed a table that it writes, a dimension that its tables reference, or a fact
table that references a table it changes.

Table names are paths that begin with their layer, such as `transformation/helpline/dim_sesso`.
"""

from __future__ import annotations

import json
import re
from abc import ABC, abstractmethod
from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace
from datetime import UTC, datetime
from functools import partial
from threading import RLock
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructType

from starloom.runtime import files, scratch
from starloom.runtime.parallel import run_in_parallel
from starloom.sources.seeds import create_seed_table

_PARTITION_COLUMN = "partition"


@dataclass(frozen=True)
class TableMetadata:
    """A table's schema, its data directories (one per partition or append), and the tables it references."""

    schema: dict
    folders: dict[str, str]
    built_on: list[str] = field(default_factory=list)
    is_partitioned: bool = False


def _partition_name(df: DataFrame, column: str) -> Column:
    """Return the partition directory name for a value: the value itself if it is path-safe, otherwise its hash."""
    text = F.col(column).cast("string")
    digest = F.concat(F.lit("~"), F.coalesce(F.sha2(text, 256), F.lit("null")))
    is_integer = isinstance(df.schema[column].dataType, IntegralType)
    is_path_safe = (
        text.isNotNull() if is_integer else text.rlike(r"\A[a-z0-9_]{1,100}\z")
    )
    return F.when(is_path_safe, text).otherwise(digest).alias(_PARTITION_COLUMN)


def _in_layer(name: str, layer: str) -> bool:
    return not layer or name.startswith(f"{layer}/")


class TableReader(ABC):
    """Read access to stored tables, shared by `Warehouse` and `LoadTransaction`."""

    spark: SparkSession
    root: str

    @abstractmethod
    def _stored(self) -> dict[str, TableMetadata]:
        """Return the metadata of the currently visible tables, keyed by name."""

    def names(self, layer: str = "") -> list[str]:
        return sorted(name for name in self._stored() if _in_layer(name, layer))

    def has(self, name: str) -> bool:
        return name in self._stored()

    def built_on(self, name: str) -> list[str]:
        """Return the names of the tables with foreign keys to the given table."""
        return sorted(
            dependent
            for dependent, table in self._stored().items()
            if name in table.built_on
        )

    def read(self, *names: str) -> DataFrame:
        """Read a table, or the union of several with the same schema. Later loads don't affect the result."""
        tables = self._stored()
        if missing_tables := [name for name in names if name not in tables]:
            raise LookupError(
                f"{self.root} has no table {', '.join(missing_tables)}; has it been loaded?"
            )
        folders = [folder for name in names for folder in tables[name].folders.values()]
        return self._scan(tables[names[0]].schema, folders)

    def read_partitions(self, name: str, keys_df: DataFrame, column: str) -> DataFrame:
        """Read only the partitions whose `column` value appears in `keys_df`."""
        table = self._stored()[name]
        partitions_df = (
            keys_df.select(column).distinct().select(_partition_name(keys_df, column))
        )
        existing_partitions = partitions_df.filter(
            F.col(_PARTITION_COLUMN).isin(list(table.folders))
        ).collect()
        return self._scan(
            table.schema,
            [table.folders[row[_PARTITION_COLUMN]] for row in existing_partitions],
        )

    def _scan(self, schema_json: dict, folders: Collection[str]) -> DataFrame:
        schema = StructType.fromJson(schema_json)
        if not folders:
            return create_seed_table(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(
            *[f"{self.root}/{folder}" for folder in folders]
        )


class Warehouse(TableReader):
    """The published tables under `root`. Without a root they last only as long as the application."""

    # Shared by all instances, because concurrent jobs each create their own Warehouse.
    _lock = RLock()

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (
            str(root).rstrip("/")
            if root
            else scratch.allocate_scratch_folder(spark, "warehouse")
        )
        self._release = 0
        self._tables = {}
        self._notes = {}
        releases = [
            name
            for name in files.list_names(spark, f"{self.root}/releases")
            if name.endswith(".json")
        ]
        if releases:
            self._open(int(releases[-1].removesuffix(".json")))

    @contextmanager
    def load(self, loaded_at: datetime | None = None) -> Iterator[LoadTransaction]:
        """Open a load transaction that commits atomically on exit, unless the block raises."""
        load = LoadTransaction(self, loaded_at or datetime.now(UTC))
        with scratch.scope(self.spark):
            yield load
            self._publish(load)

    def note(self, key: str, default: Any = None) -> Any:
        """Return a metadata value saved by a committed load, such as a stream's progress."""
        with self._lock:
            self._catch_up()
            return self._notes.get(key, default)

    def register_views(self, layer: str = "") -> None:
        """Register the tables as temporary views, replacing `/` and other non-word characters with `_`."""
        for name in self.names(layer):
            self.read(name).createOrReplaceTempView(re.sub(r"\W", "_", name))

    def folders(self, name: str) -> list[str]:
        """Return a table's Parquet directories, for use by external tools."""
        return [
            f"{self.root}/{folder}" for folder in self._stored()[name].folders.values()
        ]

    def retired_folders(self) -> list[str]:
        """Return data directories that no current table uses, which a retention policy can delete between loads."""
        in_use = {
            folder.split("/")[1]
            for table in self._stored().values()
            for folder in table.folders.values()
        }
        all_folders = files.list_names(self.spark, f"{self.root}/data")
        return [
            f"{self.root}/data/{name}" for name in all_folders if name not in in_use
        ]

    def _stored(self) -> dict[str, TableMetadata]:
        with self._lock:
            self._catch_up()
            return self._tables

    def _release_file(self, version: int) -> str:
        return f"{self.root}/releases/{version:010d}.json"

    def _open(self, version: int) -> None:
        release = json.loads(files.read_text(self.spark, self._release_file(version)))
        self._tables = {
            name: TableMetadata(**table) for name, table in release["tables"].items()
        }
        self._release, self._notes = version, release["notes"]

    def _catch_up(self) -> None:
        while files.exists(self.spark, self._release_file(self._release + 1)):
            self._open(self._release + 1)

    def _publish(self, load: LoadTransaction) -> None:
        with self._lock:
            current = self._stored()
            dimensions = [
                name
                for table in load._changes.values()
                if table
                for name in table.built_on
            ]
            facts = [
                name
                for name, table in current.items()
                if not load._changes.keys().isdisjoint(table.built_on)
            ]
            tables_to_check = sorted({*load._changes, *dimensions, *facts})
            if conflicts := [
                name
                for name in tables_to_check
                if current.get(name) != load._found.get(name)
            ]:
                raise RuntimeError(
                    f"another load has changed {', '.join(conflicts)} meanwhile; run this one again"
                )
            tables = {
                name: asdict(table)
                for name, table in (current | load._changes).items()
                if table
            }
            release = {"tables": tables, "notes": {**self._notes, **load.notes}}
            files.create_text_file_atomically(
                self.spark, self._release_file(self._release + 1), json.dumps(release)
            )


class LoadTransaction(TableReader):
    """Uncommitted warehouse changes, visible only to this load. Each write returns the rows read back from storage."""

    def __init__(self, warehouse: Warehouse, loaded_at: datetime):
        self.spark = warehouse.spark
        self.root = warehouse.root
        self.loaded_at = loaded_at
        self.notes: dict[str, Any] = {}
        self._warehouse = warehouse
        self._found = warehouse._stored()
        self._changes: dict[str, TableMetadata | None] = {}

    def note(self, key: str, default: Any = None) -> Any:
        return (
            self.notes[key] if key in self.notes else self._warehouse.note(key, default)
        )

    def replace(
        self, name: str, df: DataFrame, built_on: Sequence[str] = ()
    ) -> DataFrame:
        folder = self._write(name, df, is_fact=bool(built_on))
        self._changes[name] = TableMetadata(
            _serialize_schema(df), {folder: folder}, list(built_on)
        )
        return self.read(name)

    def replace_all(self, tables: Mapping[str, DataFrame]) -> list[DataFrame]:
        """Replace several tables in parallel."""
        return run_in_parallel(
            self.spark,
            *[partial(self.replace, name, df) for name, df in tables.items()],
        )

    def create_if_absent(self, name: str, df: DataFrame) -> DataFrame:
        """Create a table if it doesn't exist. An existing table keeps its rows and schema."""
        return self.read(name) if self.has(name) else self.replace(name, df)

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Append rows by column name, creating the table if needed. Missing columns are filled with null."""
        table = self._stored().get(name) or TableMetadata(_serialize_schema(df), {})
        if table.is_partitioned:
            raise ValueError(f"{name} is written by partition")
        folder = self._write(name, _align_to_schema(df, table))
        self._changes[name] = replace(table, folders={**table.folders, folder: folder})
        return self._scan(table.schema, [folder])

    def compact(self, name: str) -> DataFrame:
        """Compact the small files from repeated appends into one directory. Partitioned tables are unchanged."""
        df, table = self.read(name), self._stored()[name]
        return df if table.is_partitioned else self.replace(name, df, table.built_on)

    def replace_partitions(self, name: str, df: DataFrame, column: str) -> DataFrame:
        """Overwrite the partitions whose `column` value appears in `df`, leaving all others untouched."""
        table = self._stored().get(name) or TableMetadata(_serialize_schema(df), {})
        if table.folders and not table.is_partitioned:
            raise ValueError(f"{name} holds rows that were not written by partition")
        partition_folders = self._write_partitions(
            name, _align_to_schema(df, table), column
        )
        self._changes[name] = replace(
            table, folders={**table.folders, **partition_folders}, is_partitioned=True
        )
        return self._scan(table.schema, partition_folders.values())

    def replace_each(
        self,
        prefix: str,
        df: DataFrame,
        column: str,
        required_values: Collection[str],
        built_on: Sequence[str] = (),
    ) -> DataFrame:
        """Replace one `<prefix><value>` table per value of `column`, in a single pass.

        Any of `required_values` with no rows in `df` gets an empty table.
        """
        schema_json = _serialize_schema(df)
        partition_folders = self._write_partitions(
            prefix, df, column, is_fact=bool(built_on)
        )
        for value in {*required_values, *partition_folders}:
            folders = (
                {value: partition_folders[value]} if value in partition_folders else {}
            )
            self._changes[prefix + value] = TableMetadata(
                schema_json, folders, list(built_on)
            )
        return self._scan(schema_json, partition_folders.values())

    def drop(self, *names: str) -> None:
        """Drop tables, cascading to the tables that reference them."""
        for name in names:
            self._changes[name] = None
            self.drop(*self.built_on(name))

    def empty(self, layer: str) -> None:
        """Drop every table in a layer, so that only those written afterwards remain."""
        self.drop(*self.names(layer))

    def _stored(self) -> dict[str, TableMetadata]:
        return {
            name: table
            for name, table in (self._found | self._changes).items()
            if table
        }

    def _write(
        self,
        name: str,
        df: DataFrame,
        is_fact: bool = False,
        partition_by: str | None = None,
    ) -> str:
        folder = f"data/{name.replace('/', '.')}-{uuid4().hex}"
        # Parquet v2 delta-encodes consecutive ids, which halves a fact table's size. It would also make a large
        # lookup table appear tiny in size estimates, so other tables use v1.
        writer = df.write.option("parquet.writer.version", "v2" if is_fact else "v1")
        writer.parquet(f"{self.root}/{folder}", partitionBy=partition_by)
        return folder

    def _write_partitions(
        self, name: str, df: DataFrame, column: str, is_fact: bool = False
    ) -> dict[str, str]:
        folder = self._write(
            name,
            df.select("*", _partition_name(df, column)),
            is_fact,
            _PARTITION_COLUMN,
        )
        prefix = f"{_PARTITION_COLUMN}="
        entries = files.list_names(self.spark, f"{self.root}/{folder}")
        return {
            entry.removeprefix(prefix): f"{folder}/{entry}"
            for entry in entries
            if entry.startswith(prefix)
        }


def _serialize_schema(df: DataFrame) -> dict:
    return df.schema.toNullable().jsonValue()


def _align_to_schema(df: DataFrame, table: TableMetadata) -> DataFrame:
    schema = StructType.fromJson(table.schema)
    if unknown_columns := sorted(set(df.columns) - set(schema.names)):
        raise ValueError(f"the table has no column named {', '.join(unknown_columns)}")
    missing_columns = {
        name: F.lit(None) for name in schema.names if name not in df.columns
    }
    return df.withColumns(missing_columns).to(schema)

"""Versioned Parquet tables with staged writes and atomic publishing.

Overwriting a Parquet folder in place deletes the old table before the new one exists. Instead, every
write goes to a new folder, and a small version file then lists the folders that make up the table::

    <root>/<table>/data-<id>/part-*.parquet
    <root>/<table>/version-0000000007.json

A failed or rejected job leaves the previous version readable, and a job can read the table that it
overwrites. Files from earlier runs are never deleted. Each table should have one writer at a time.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Collection, Sequence
from dataclasses import asdict, dataclass, replace
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from forecourt.errors import ConcurrentWriteError, ConstraintError, MissingTableError
from forecourt.functions.conditions import isin_null_safe
from forecourt.schemas import SOURCE_TABLES
from forecourt.sources.files import Folder, OwnedFolder, literal_path
from forecourt.sources.scratch import new_scratch_path

# A table is compacted after this many partial overwrites, to keep its read plan simple.
MAX_REPLACEMENTS = 16

# The partition folder value that Spark uses for null or empty partition values.
_NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"

# A (column, values) pair that identifies replaced rows.
Replacement = tuple[str, tuple]


@dataclass(frozen=True)
class TablePart:
    """A Parquet folder, with filters that exclude the rows replaced by later parts.

    If set, ``partition`` is the (column, value) pair shared by all of its rows.
    """

    path: str
    replaced: tuple[Replacement, ...] = ()
    partition: tuple[str, str] | None = None

    def has_one_of(self, column: str, values: Collection) -> bool | None:
        """Return whether the partition value is in ``values``, or None if not partitioned by ``column``."""
        return (
            self.partition[1] in values
            if self.partition and self.partition[0] == column
            else None
        )


@dataclass(frozen=True)
class WriteResult:
    """The schema and parts of written data, either staged or published."""

    schema: StructType
    parts: tuple[TablePart, ...] = ()

    def read(self, spark: SparkSession) -> DataFrame:
        paths = defaultdict(list)
        for part in self.parts:
            paths[part.replaced].append(literal_path(part.path))
        scans = [
            reduce(
                _exclude_replaced_rows,
                replacements,
                spark.read.schema(self.schema).parquet(*folders),
            )
            for replacements, folders in (paths or {(): []}).items()
        ]
        return reduce(DataFrame.union, scans).select(self.schema.names)

    def __add__(self, later: WriteResult) -> WriteResult:
        if later.schema.simpleString() != self.schema.simpleString():
            raise ConstraintError(
                f"cannot add {later.schema.simpleString()} to {self.schema.simpleString()}"
            )
        return WriteResult(self.schema, self.parts + later.parts)

    def __sub__(self, other: WriteResult) -> WriteResult:
        paths = {part.path for part in other.parts}
        return WriteResult(
            self.schema, tuple(part for part in self.parts if part.path not in paths)
        )

    def read_where(
        self, spark: SparkSession, column: str, values: Sequence
    ) -> DataFrame:
        """Read the rows where ``column`` is in ``values``, pruning other partitions before file listing."""
        included_values = set(values)
        parts = tuple(
            part
            for part in self.parts
            if part.has_one_of(column, included_values) is not False
        )
        return (
            WriteResult(self.schema, parts)
            .read(spark)
            .filter(isin_null_safe(F.col(column), values))
        )

    def without(self, column: str, values: Sequence) -> WriteResult:
        """Return a copy that excludes the rows where ``column`` is in ``values``, without rewriting files.

        Matching partitions are omitted, and parts with mixed values are filtered on read.
        """
        excluded_values, parts = set(values), []
        for part in self.parts:
            match part.has_one_of(column, excluded_values):
                case False:
                    parts.append(part)
                case None:
                    parts.append(
                        replace(
                            part, replaced=(*part.replaced, (column, tuple(values)))
                        )
                    )
        return WriteResult(self.schema, tuple(parts))

    def drop(self, *columns: str) -> WriteResult:
        """Return a copy with the columns dropped from the schema, without rewriting files."""
        remaining_fields = [field for field in self.schema if field.name not in columns]
        return WriteResult(StructType(remaining_fields), self.parts)


def _exclude_replaced_rows(rows: DataFrame, replacement: Replacement) -> DataFrame:
    column, values = replacement
    return rows.filter(~isin_null_safe(F.col(column), values))


@dataclass(frozen=True)
class TableVersion:
    """A published table snapshot. ``batch_id`` is the last micro-batch that it includes."""

    number: int
    content: WriteResult
    batch_id: int = -1

    def to_json(self) -> str:
        parts = list(map(asdict, self.content.parts))
        schema = self.content.schema.jsonValue()
        return json.dumps(
            {
                "number": self.number,
                "batch_id": self.batch_id,
                "schema": schema,
                "parts": parts,
            }
        )

    @staticmethod
    def from_json(text: str) -> TableVersion:
        metadata = json.loads(text)
        parts = tuple(
            TablePart(
                part["path"],
                tuple((name, tuple(values)) for name, values in part["replaced"]),
                tuple(part["partition"]) if part.get("partition") else None,
            )
            for part in metadata["parts"]
        )
        content = WriteResult(StructType.fromJson(metadata["schema"]), parts)
        return TableVersion(metadata["number"], content, metadata["batch_id"])


class Warehouse:
    """A collection of versioned tables under one root folder.

    A source table with no published version is read from ``<root>/<table>.parquet``, so a plain
    folder of Parquet exports also works as a warehouse. Tables not found here fall back to ``base``.
    """

    def __init__(self, spark: SparkSession, root: str, base: Warehouse | None = None):
        self.spark = spark
        self.root = Folder(spark, root).qualified_path()
        self._base = base
        self._scans: dict[str, tuple[WriteResult, DataFrame]] = {}
        self._made: dict[str, OwnedFolder] = {}

    def version(self, name: str) -> TableVersion | None:
        """Return the table's current version, or None if the table does not exist."""
        folder = self._folder(name)
        if latest_file := folder.last_match("version-*.json"):
            return TableVersion.from_json(folder.first_line(latest_file))
        if name in SOURCE_TABLES and Folder(self.spark, self.root).exists(
            f"{name}.parquet"
        ):
            export = TablePart(f"{self.root}/{name}.parquet")
            return TableVersion(0, WriteResult(SOURCE_TABLES[name].struct, (export,)))
        return self._base.version(name) if self._base else None

    def exists(self, name: str) -> bool:
        return self.version(name) is not None

    def read(self, name: str) -> DataFrame:
        """Read the table's current snapshot. Later versions do not affect the returned DataFrame."""
        content = self.content(name)
        # Reuse the DataFrame so that steps reading the same version share its file listing and hot key stats.
        scan = self._scans.get(name)
        if scan is None or scan[0] != content:
            scan = self._scans[name] = (content, content.read(self.spark))
        return scan[1]

    def content(self, name: str) -> WriteResult:
        """Return the current version's files. Raises ``MissingTableError`` if the table does not exist."""
        version = self.version(name)
        if version is None:
            raise MissingTableError(f"no table {name} in {self.root}")
        return version.content

    def appended_since(self, name: str, previous_version: TableVersion) -> DataFrame:
        """Read the rows added since ``previous_version``. Assumes that all later writes were appends."""
        return (self.content(name) - previous_version.content).read(self.spark)

    def create_if_absent(self, name: str, schema: StructType) -> None:
        """Publish an empty table if it does not already exist."""
        if not self.exists(name):
            self.replace(name, WriteResult(schema))

    def write(self, name: str, rows: DataFrame) -> WriteResult:
        """Stage rows for a table without publishing them."""
        path = self._new_data_path(name)
        rows.write.parquet(path)
        return WriteResult(rows.schema, (TablePart(path),))

    def write_split(
        self, name: str, rows: DataFrame, condition: Column
    ) -> tuple[WriteResult, WriteResult]:
        """Stage rows in a single pass, split by ``condition``. Returns (non-matching, matching)."""
        path = self._new_data_path(name)
        split_label = F.when(condition, "aside").otherwise("main")
        rows.withColumn("_side", split_label).write.partitionBy("_side").parquet(path)
        folder = Folder(self.spark, path)
        non_matching, matching = (
            WriteResult(
                rows.schema,
                (TablePart(f"{path}/{child}"),) if folder.exists(child) else (),
            )
            for child in ("_side=main", "_side=aside")
        )
        return non_matching, matching

    def write_partitioned(self, name: str, rows: DataFrame, column: str) -> WriteResult:
        """Stage rows partitioned by a string column. Nulls and empty strings share one mixed-value part."""
        path = self._new_data_path(name)
        rows.withColumn("_value", F.col(column)).write.partitionBy("_value").parquet(
            path
        )
        parts = []
        for child in Folder(self.spark, path).matches("_value=*"):
            value = unquote(child.removeprefix("_value="))
            parts.append(
                TablePart(
                    f"{path}/{child}",
                    partition=(
                        None if value == _NULL_PARTITION_VALUE else (column, value)
                    ),
                )
            )
        return WriteResult(rows.schema, tuple(parts))

    def replace(
        self, name: str, rows: DataFrame | WriteResult, batch_id: int | None = None
    ) -> None:
        """Overwrite the table by publishing the rows as a new version."""
        self._publish(name, self.version(name), self._stored(name, rows), batch_id)

    def append(
        self, name: str, rows: DataFrame | WriteResult, batch_id: int | None = None
    ) -> None:
        """Append the rows atomically, creating the table if it does not exist."""
        current = self.version(name)
        staged = self._stored(name, rows)
        self._publish(
            name, current, current.content + staged if current else staged, batch_id
        )

    def replace_where(
        self, name: str, rows: DataFrame | WriteResult, column: str, values: Sequence
    ) -> None:
        """Overwrite only the rows where ``column`` is in ``values``.

        All other rows stay in their existing files, unless the write triggers compaction.
        """
        current = self.version(name)
        content = self._stored(name, rows)
        if current:
            content = current.content.without(column, values) + content
        if any(len(part.replaced) > MAX_REPLACEMENTS for part in content.parts):
            content = self.write(name, content.read(self.spark))
        self._publish(name, current, content, None)

    def discard_superseded(self, name: str) -> list[str]:
        """Delete the data folders written by this instance that the table no longer references.

        This invalidates DataFrames of earlier versions. Returns the superseded folders and exports from
        other runs, which are left for their owner to expire.
        """
        folder = self._folder(name)
        parts = self.content(name).parts
        data_paths = [f"{folder.path}/{child}" for child in folder.matches("data-*")]
        data_paths += [
            f"{self.root}/{file}"
            for file in Folder(self.spark, self.root).matches(f"{name}.parquet")
        ]
        referenced_paths = {
            path for part in parts for path in (part.path, part.path.rpartition("/")[0])
        }
        superseded_paths = [path for path in data_paths if path not in referenced_paths]
        unowned_paths = [path for path in superseded_paths if path not in self._made]
        for path in self._made.keys() & superseded_paths:
            self._made.pop(path).remove()
        return unowned_paths

    def _publish(
        self,
        name: str,
        current: TableVersion | None,
        content: WriteResult,
        batch_id: int | None,
    ) -> None:
        """Write the next version file, unless this micro-batch has already been published."""
        current = current or TableVersion(0, content)
        if batch_id is None:
            batch_id = current.batch_id
        elif batch_id <= current.batch_id:
            return
        version = TableVersion(current.number + 1, content, batch_id)
        if not self._folder(name).create(
            f"version-{version.number:010}.json", version.to_json()
        ):
            raise ConcurrentWriteError(
                f"version {version.number} of {name} already exists"
            )

    def _stored(self, name: str, rows: DataFrame | WriteResult) -> WriteResult:
        return rows if isinstance(rows, WriteResult) else self.write(name, rows)

    def _folder(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.root}/{name}")

    def _new_data_path(self, name: str) -> str:
        folder = OwnedFolder(self.spark, f"{self.root}/{name}", "data")
        self._made[folder.path] = folder
        return folder.path


def read_tables(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    """Read the named tables from a warehouse or a folder of Parquet exports."""
    warehouse = Warehouse(spark, root)
    return [warehouse.read(name) for name in names]


def shallow_clone(spark: SparkSession, root: str) -> Warehouse:
    """Create a zero-copy clone of a warehouse in scratch storage. Writes do not affect the source."""
    return Warehouse(
        spark, new_scratch_path(spark, "warehouse"), base=Warehouse(spark, root)
    )

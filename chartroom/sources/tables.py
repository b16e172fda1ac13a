"""Read tables from a data folder.

A data folder holds plain ``<table>.parquet`` files or folders, tables that jobs published there
through a :class:`~chartroom.sources.workspace.Workspace`, or both. Published tables take precedence,
so the output folder of one job can be the input folder of the next.
"""

import json
from bisect import bisect_left
from collections.abc import Iterable
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from chartroom.filesystem import Folder
from chartroom.sources.schemas import TABLE_SCHEMAS


@dataclass(frozen=True)
class StoredTable:
    """Storage layout of a published table: a plain Parquet folder per partition, or None for an empty partition.

    Tables with multiple partitions are hash-partitioned on the ``by`` columns.
    """

    schema: str
    partitions: list[str | None]
    by: list[str] = field(default_factory=list)

    def partition(self) -> Column:
        fields = StructType.fromDDL(self.schema)
        return pmod(
            xxhash64(*(col(name).cast(fields[name].dataType) for name in self.by)),
            len(self.partitions),
        )

    def paths(
        self, folder: str, partition_ids: Iterable[int] | None = None
    ) -> list[str]:
        relative_paths = (
            self.partitions
            if partition_ids is None
            else map(self.partitions.__getitem__, partition_ids)
        )
        return [f"{folder}/{path}" for path in relative_paths if path]

    def load(
        self,
        spark: SparkSession,
        folder: str,
        partition_ids: Iterable[int] | None = None,
    ) -> DataFrame:
        paths = self.paths(folder, partition_ids)
        return (
            spark.read.schema(self.schema).parquet(*paths)
            if paths
            else empty_table(spark, self.schema)
        )


class CommitLog:
    """A log of numbered JSON files that records the current version of each table in a folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self._folder = Folder(spark, f"{folder}/_commits")
        self.next_number = self._count_commits()
        commit_json = (
            self._folder.read_text(_commit_file_name(self.next_number - 1))
            if self.next_number
            else "{}"
        )
        self.tables = {
            name: StoredTable(**entry)
            for name, entry in json.loads(commit_json).items()
        }

    def commit(self, tables: dict[str, StoredTable]) -> None:
        """Atomically publish new versions of the given tables. Fails if another run committed first."""
        merged = {**self.tables, **tables}
        commit_json = json.dumps(
            {name: asdict(table) for name, table in merged.items()}, indent=1
        )
        self._folder.add_text(_commit_file_name(self.next_number), commit_json)
        self.tables, self.next_number = merged, self.next_number + 1

    def _count_commits(self) -> int:
        """Count commits by exponential search. Commit numbers have no gaps, so no directory listing is needed."""

        def is_missing(commit_number: int) -> bool:
            return not self._folder.has(_commit_file_name(commit_number))

        upper_bound = 0
        while not is_missing(upper_bound):
            upper_bound = 2 * upper_bound + 1
        return bisect_left(range(upper_bound), True, key=is_missing)


class Snapshot:
    """A view of a data folder's tables as of one commit, isolated from later commits."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder
        self._published = CommitLog(spark, folder).tables

    def has(self, name: str) -> bool:
        """Return whether a job published the table to this folder."""
        return name in self._published

    def read(self, name: str) -> DataFrame:
        return self._locate(name).load(self._spark, self._folder)

    def list_files(self, name: str) -> DataFrame:
        """Return one row per file in a table, without reading file contents."""
        paths = self._locate(name).paths(self._folder)
        return (
            self._spark.read.format("binaryFile")
            .load(paths, recursiveFileLookup=True)
            .drop("content")
        )

    def _locate(self, name: str) -> StoredTable:
        if self.has(name):
            return self._published[name]
        if name not in TABLE_SCHEMAS:
            raise KeyError(f"no table {name!r} has been published in {self._folder}")
        return StoredTable(TABLE_SCHEMAS[name], [f"{name}.parquet"])


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the current version of a table from a data folder."""
    return Snapshot(spark, folder).read(name)


def read_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    """Read several tables from a data folder, all as of the same commit."""
    return list(map(Snapshot(spark, folder).read, names))


def empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer recognizes as empty."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return (
        spark.range(0)
        .select(*(lit(None).cast(f.dataType).alias(f.name) for f in fields))
        .limit(0)
    )


def stream_table(
    spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a log table as a stream of incoming Parquet files."""
    if not Folder(spark, folder).has(f"{name}.parquet"):
        raise FileNotFoundError(f"there is no {name}.parquet in {folder}")
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The streaming file source requires a plain path to be a folder; a glob also matches a single file.
    return reader.parquet(f"{folder}/{{{name}.parquet}}")


def _commit_file_name(commit_number: int) -> str:
    return f"{commit_number:010d}.json"

"""Transactional table reads and writes for a job."""

import logging
import uuid
from collections.abc import Iterable, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, when

from chartroom.filesystem import Folder
from chartroom.scaling.keyed import skew_safe_join
from chartroom.scaling.parallelism import input_bytes, map_concurrently
from chartroom.scaling.scratch import new_scratch_path, materialize
from chartroom.sources.tables import CommitLog, Snapshot, StoredTable

logger = logging.getLogger(__name__)

# Target partition size for incrementally updated tables. The count is capped so that a commit file can list them all.
PARTITION_BYTES = 64 << 20
MAX_PARTITIONS = 1 << 15


class Workspace:
    """Context manager for one atomic update of an output directory.

    Every write is staged in a new Parquet directory, and a single commit file publishes them all when
    the block exits without an error. Readers never see a partial update, an interrupted run leaves
    the previous tables intact, and nothing is ever overwritten or deleted.

    ``output_dir`` defaults to a new directory under the cluster's shared scratch directory.
    """

    def __init__(
        self, spark: SparkSession, input_dir: str, output_dir: str | None = None
    ):
        self.spark = spark
        self.output_dir = output_dir or new_scratch_path(spark)
        self._input = Snapshot(spark, input_dir)
        self._log = CommitLog(spark, self.output_dir)
        self._staged: dict[str, StoredTable] = {}

    def __enter__(self) -> "Workspace":
        return self

    def __exit__(self, error_type, error, traceback) -> None:
        if error_type is None and self._staged:
            self._log.commit(self._staged)
            logger.info("published %s in %s", ", ".join(self._staged), self.output_dir)
        self._staged = {}

    def has(self, name: str) -> bool:
        """Return whether this run or an earlier one wrote the table to the output directory."""
        return self._stored(name) is not None

    def knows(self, name: str) -> bool:
        """Return whether the table exists in either the output or the input directory."""
        return self.has(name) or self._input.has(name)

    def read(self, name: str) -> DataFrame:
        """Read the latest version of a table from the output directory, falling back to the input directory."""
        if stored := self._stored(name):
            return stored.load(self.spark, self.output_dir)
        return self.holder_of(name).read(name)

    def read_near(self, name: str, keys_df: DataFrame) -> DataFrame:
        """Read the partitions of an output table that may contain ``keys_df``. Pruned partitions are not even listed."""
        stored = self._stored(name)
        return stored.load(
            self.spark,
            self.output_dir,
            _affected_partitions(stored, keys_df) if stored.by else None,
        )

    def holder_of(self, name: str) -> Snapshot:
        """Return the output snapshot if it had the table or log when this run began, otherwise the input snapshot."""
        is_in_output = name in self._log.tables or Folder(
            self.spark, self.output_dir
        ).has(f"{name}.parquet")
        return Snapshot(self.spark, self.output_dir) if is_in_output else self._input

    def read_input(self, name: str) -> DataFrame:
        """Read a table from the input directory, ignoring the output of earlier runs."""
        return self._input.read(name)

    def write(self, **tables: DataFrame) -> None:
        """Replace tables, writing them concurrently as independent Spark jobs."""
        self._staged.update(
            zip(
                tables,
                map_concurrently(self.spark, self._write_one, tables, tables.values()),
            )
        )

    def write_split(
        self,
        df: DataFrame,
        name: str,
        side_table: str,
        condition: Column,
        columns: Sequence[str] = ("*",),
        aside_columns: Sequence[str] = ("*",),
    ) -> DataFrame:
        """Write rows matching ``condition`` to ``side_table`` and the rest to ``name``, in a single pass.

        ``columns`` and ``aside_columns`` select the columns of the main and side tables. Returns all written data.
        """
        path = self._new_path(name)
        routed_df = df.withColumn("table", when(condition, side_table).otherwise(name))
        routed_df.write.partitionBy("table").parquet(f"{self.output_dir}/{path}")
        for table, table_columns in ((name, columns), (side_table, aside_columns)):
            self._staged[table] = StoredTable(
                _nullable_ddl(df.select(*table_columns)), [f"{path}/table={table}"]
            )
            Folder(self.spark, f"{self.output_dir}/{path}/table={table}").create()
        return self.spark.read.schema(df.schema).parquet(
            f"{self.output_dir}/{path}", recursiveFileLookup=True
        )

    def upsert(
        self,
        name: str,
        df: DataFrame,
        key: Sequence[str],
        removed: DataFrame | None = None,
        by: Sequence[str] | None = None,
    ) -> None:
        """Upsert ``df`` by ``key``, and delete the existing rows whose key is in ``removed``.

        The table is partitioned on ``by``, a subset of the key that defaults to the full key. Only the affected
        partitions are read and rewritten, so a small batch stays cheap on a large table.
        """
        if self.has(name):
            self.partition(name, by or key)
            self._merge(name, df, key, removed)
        else:
            self._staged[name] = self._write_one(name, df)
            self.partition(name, by or key)

    def partition(self, name: str, by: Sequence[str]) -> None:
        """Repartition an output table once its partitions reach twice the target size, which gets rarer as it grows."""
        stored = self._stored(name)

        def is_oversized(partition_ids: list[int] | None) -> bool:
            size_bytes = input_bytes(
                stored.load(self.spark, self.output_dir, partition_ids)
            )
            return size_bytes >= 2 * PARTITION_BYTES * len(
                partition_ids or stored.partitions
            )

        # Hash partitions grow evenly, so check a sample before listing the whole table.
        sample_ids = list(range(min(len(stored.partitions), 8)))
        if (
            len(stored.partitions) < MAX_PARTITIONS
            and is_oversized(sample_ids)
            and is_oversized(None)
        ):
            df = stored.load(self.spark, self.output_dir)
            n_partitions = min(input_bytes(df) // PARTITION_BYTES, MAX_PARTITIONS)
            self._write_partitions(
                name,
                StoredTable(stored.schema, [None] * n_partitions, list(by)),
                df,
                range(n_partitions),
            )

    def append(self, log_name: str, df: DataFrame) -> None:
        """Append rows to a log, a plain Parquet directory that streams can read. The write is not part of the commit."""
        df.write.mode("append").parquet(f"{self.output_dir}/{log_name}.parquet")

    def export_path(self, name: str) -> str:
        """Return an unused path in the output directory for a result that is not a Parquet table."""
        return f"{self.output_dir}/{self._new_path(name)}"

    def _stored(self, name: str) -> StoredTable | None:
        return self._staged.get(name) or self._log.tables.get(name)

    def _new_path(self, name: str) -> str:
        return f"{name}/{self._log.next_number:06d}-{uuid.uuid4().hex[:12]}"

    def _write_one(self, name: str, df: DataFrame) -> StoredTable:
        path = self._new_path(name)
        df.write.parquet(f"{self.output_dir}/{path}")
        return StoredTable(_nullable_ddl(df), [path])

    def _merge(
        self, name: str, df: DataFrame, key: Sequence[str], removed: DataFrame | None
    ) -> None:
        stored = self._stored(name)
        changes_df = df.withColumn("_stays", lit(True))
        if removed is not None:
            changes_df = changes_df.unionByName(
                removed.select(*key), allowMissingColumns=True
            )
        changes_df = materialize(changes_df, self.spark)
        partition_ids = _affected_partitions(stored, changes_df)
        if not partition_ids:
            return
        existing_df = stored.load(self.spark, self.output_dir, partition_ids)
        unchanged_df = skew_safe_join(
            existing_df, changes_df.select(*key), key, "left_anti"
        )
        merged_df = unchanged_df.unionByName(
            changes_df.where("_stays").drop("_stays")
        ).select(existing_df.columns)
        if stored.by:
            self._write_partitions(name, stored, merged_df, partition_ids)
        else:
            self._staged[name] = self._write_one(name, merged_df.hint("rebalance"))

    def _write_partitions(
        self,
        name: str,
        stored: StoredTable,
        df: DataFrame,
        partition_ids: Iterable[int],
    ) -> None:
        path = self._new_path(name)
        partitions = list(stored.partitions)
        partitioned_df = df.withColumn("partition", stored.partition()).hint(
            "rebalance", "partition"
        )
        partitioned_df.write.partitionBy("partition").parquet(
            f"{self.output_dir}/{path}"
        )
        written_dirs = Folder(self.spark, f"{self.output_dir}/{path}").names()
        for index in partition_ids:
            partitions[index] = (
                f"{path}/partition={index}"
                if f"partition={index}" in written_dirs
                else None
            )
        self._staged[name] = replace(stored, partitions=partitions)


def _affected_partitions(stored: StoredTable, keys_df: DataFrame) -> list[int]:
    """Return the partition ids that the keys map to. At most :data:`MAX_PARTITIONS` ids are collected."""
    if not stored.by:
        return [] if keys_df.isEmpty() else [0]
    return sorted(
        index for (index,) in keys_df.select(stored.partition()).distinct().collect()
    )


def _nullable_ddl(df: DataFrame) -> str:
    return df.schema.toNullable().toDDL()

"""Store intermediate results in the cluster's shared folder so that they survive executor loss."""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from chartroom.filesystem import Folder
from chartroom.session import setting

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
# Without this setting, Spark keeps unused shuffle files until garbage collection triggers their cleanup.
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Scratch folders created in the innermost active temporary_scratch block, if any.
_created_folders: ContextVar[list[str]] = ContextVar("made_folders")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured unless Spark runs in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise ValueError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="chartroom-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession) -> str:
    """Return a new, unique path under the shared folder."""
    folder = f"{get_shared_folder(spark)}/chartroom-{spark.sparkContext.applicationId}/{uuid.uuid4().hex}"
    _created_folders.get([]).append(folder)
    return folder


def materialize(frame: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Compute a DataFrame once and truncate its lineage by writing it to Parquet and reading it back.

    Downstream steps get column pruning, filter pushdown and accurate size statistics for join planning.
    The result is read with ``spark``, which defaults to the DataFrame's own session.
    """
    spark = spark or frame.sparkSession
    return _write_and_read(frame, new_scratch_path(spark), spark)


def materialized(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a DataFrame transformation to materialize its result and clean up its intermediate files.

    Shuffle files are deleted as soon as the table that consumes them is written, and the step's
    intermediate tables are deleted when it finishes. Only the result remains on disk.
    """

    @wraps(step)
    def wrapper(frame: DataFrame, *args, **kwargs) -> DataFrame:
        spark = frame.sparkSession
        path = new_scratch_path(spark)
        with temporary_scratch(spark), setting(spark, _SHUFFLE_CLEANUP_SETTING, "true"):
            return _write_and_read(step(frame, *args, **kwargs), path, spark)

    return wrapper


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the folders that :func:`new_scratch_path` allocated inside the block.

    A job's report may still read from them, so write or consume it inside the block.
    """
    folders: list[str] = []
    token = _created_folders.set(folders)
    try:
        yield
    finally:
        _created_folders.reset(token)
        for folder in folders:
            Folder(spark, folder).remove()


def _write_and_read(frame: DataFrame, path: str, spark: SparkSession) -> DataFrame:
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)

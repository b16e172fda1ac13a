"""Read folders of raw files into DataFrames that match the input table schemas."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    regexp_extract,
    regexp_replace,
    split_part,
    unix_micros,
)

from chartroom.scaling.keyed import skew_safe_join
from chartroom.scaling.ordering import add_row_numbers


def read_index_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``<folder>/<repo_namespace>/<repo_name>/index.yaml`` files as ``index_fetches`` rows.

    A file's modification time is used as its fetch time and, in microseconds, as its ``fetch_id``.
    """
    return _to_index_fetches(_files(spark, folder, "index.yaml"))


def stream_index_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Stream snapshots that arrive under new file names (``index*.yaml``). See :func:`read_index_folder`."""
    files = (
        spark.readStream.format("binaryFile")
        .schema(
            "path string, modificationTime timestamp, length bigint, content binary"
        )
        .load(folder, pathGlobFilter="index*.yaml", recursiveFileLookup=True)
    )
    return _to_index_fetches(files)


def read_package_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``*.tgz`` files under a folder as ``downloads`` rows, using each file's path as its URL."""
    return _files(spark, folder, "*.tgz").select(
        col("path").alias("url"),
        lit(200).alias("http_status"),
        lit("application/gzip").alias("content_type"),
        "content",
    )


def read_export_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``<folder>/<Kind>/<page>.json`` files as ``cluster_lists`` rows.

    Pages are ordered by the last number in their file name, then by path.
    """
    files = _files(spark, folder, "*.json")
    page_number = regexp_extract(_path_part(-1), r"(\d+)\D*$", 1).try_cast(
        "decimal(38, 0)"
    )
    page_ids, _ = add_row_numbers(files.select("path"), page_number, "path")
    return skew_safe_join(files, page_ids, ["path"], "inner").select(
        col("position").alias("page_id"),
        _path_part(-2).alias("kind"),
        col("content").cast("string").alias("body"),
    )


def _files(spark: SparkSession, folder: str, glob: str) -> DataFrame:
    return spark.read.format("binaryFile").load(
        folder, pathGlobFilter=glob, recursiveFileLookup=True
    )


def _to_index_fetches(files: DataFrame) -> DataFrame:
    return files.select(
        unix_micros("modificationTime").alias("fetch_id"),
        col("modificationTime").alias("fetched_at"),
        _path_part(-3).alias("repo_namespace"),
        _path_part(-2).alias("repo_name"),
        regexp_replace("path", "/[^/]*$", "").alias("repo_url"),
        lit(200).alias("http_status"),
        "content",
    )


def _path_part(position: int) -> Column:
    return split_part("path", lit("/"), lit(position))

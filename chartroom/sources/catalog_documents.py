"""Convert the catalog to and from the JSON documents used by a document store.

Documents are read from the string column ``info``, so a folder of JSON Lines files and a database dump
read over JDBC are handled the same way.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    from_json,
    get,
    inline,
    isnull,
    length,
    lit,
    nullif,
    regexp_extract,
    struct,
    substr,
    when,
)

from chartroom.functions.charts import chart_id, version_id
from chartroom.keys import CHART_KEY, CHART_VERSION_KEY
from chartroom.sources.schemas import METADATA_DDL, METADATA_FIELDS, VERSIONS_TYPE

_CHART_DOCUMENT_SCHEMA = f"""
    ID string, name string, repo struct<namespace string, name string, url string>, {METADATA_DDL},
    raw_icon binary, icon_content_type string, chartVersions {VERSIONS_TYPE}
"""
_FILES_DOCUMENT_SCHEMA = """
    ID string, Readme string, Values string, Schema string, Digest string,
    Repo struct<namespace string, name string>, Version string
"""

# RFC 3339 timestamps in UTC, with microsecond precision.
_WRITE_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

# Extracts the version from a files document ID, for external documents that have no Version field.
_ID_VERSION_PATTERN = r"/.+?-(v?\d+\.\d.*)\z"


def to_chart_documents(charts: DataFrame) -> DataFrame:
    """Convert ``charts`` to one document per chart."""
    repo = struct(
        col("repo_namespace").alias("namespace"),
        col("repo_name").alias("name"),
        col("repo_url").alias("url"),
    )
    return charts.select(
        chart_id().alias("ID"),
        col("chart_name").alias("name"),
        repo.alias("repo"),
        *METADATA_FIELDS,
        "raw_icon",
        "icon_content_type",
        col("versions").alias("chartVersions"),
    )


def to_file_documents(chart_files: DataFrame) -> DataFrame:
    """Convert ``chart_files`` to one document per chart version.

    An ID such as ``main/db-2-1.0.0`` is ambiguous about where the chart name ends, so the version is
    also stored in a separate field.
    """
    repo = struct(
        col("repo_namespace").alias("namespace"), col("repo_name").alias("name")
    )
    return chart_files.select(
        version_id(col("version")).alias("ID"),
        col("readme").alias("Readme"),
        col("values_yaml").alias("Values"),
        col("schema_json").alias("Schema"),
        col("digest").alias("Digest"),
        repo.alias("Repo"),
        col("version").alias("Version"),
    )


def write_documents(documents: DataFrame, folder: str) -> None:
    """Write documents to a new folder as JSON Lines. Binary columns are base64-encoded."""
    documents.write.options(**_WRITE_OPTIONS).json(folder)


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder of JSON Lines files into a single string column, ``info``."""
    return spark.read.text(folder).toDF("info")


def parse_chart_documents(documents: DataFrame) -> DataFrame:
    """Parse documents into ``charts`` rows with ``chart_id``. ``unreadable`` holds an invalid document's raw text."""
    charts = _parse(documents, _CHART_DOCUMENT_SCHEMA).select(
        col("repo.namespace").alias("repo_namespace"),
        col("repo.name").alias("repo_name"),
        col("name").alias("chart_name"),
        col("repo.url").alias("repo_url"),
        *METADATA_FIELDS,
        "raw_icon",
        "icon_content_type",
        col("chartVersions").alias("versions"),
        col("ID").alias("chart_id"),
        "info",
        "_corrupt_record",
    )
    return _mark_unreadable(charts, *CHART_KEY, get("versions", 0))


def parse_file_documents(documents: DataFrame) -> DataFrame:
    """Parse documents into ``chart_files`` rows. ``unreadable`` holds an invalid document's raw text."""
    version = coalesce(
        "Version", nullif(regexp_extract("ID", _ID_VERSION_PATTERN, 1), lit(""))
    )
    name_length = length("ID") - length("Repo.name") - length(version) - len("/-")
    chart_files = _parse(documents, _FILES_DOCUMENT_SCHEMA).select(
        col("Repo.namespace").alias("repo_namespace"),
        col("Repo.name").alias("repo_name"),
        substr("ID", length("Repo.name") + 2, name_length).alias("chart_name"),
        version.alias("version"),
        col("Digest").alias("digest"),
        col("Readme").alias("readme"),
        col("Values").alias("values_yaml"),
        col("Schema").alias("schema_json"),
        "info",
        "_corrupt_record",
    )
    filled = chart_files.fillna("", ["readme", "values_yaml", "schema_json"])
    return _mark_unreadable(filled, *CHART_VERSION_KEY)


def _parse(documents: DataFrame, schema: str) -> DataFrame:
    options = {"timeZone": "UTC", "columnNameOfCorruptRecord": "_corrupt_record"}
    parsed = from_json("info", f"{schema}, _corrupt_record string", options)
    return documents.select("info", inline(array(parsed)))


def _mark_unreadable(df: DataFrame, *required_cols: Column | str) -> DataFrame:
    is_incomplete = array_contains(array(*map(isnull, required_cols)), True)
    unreadable = when(
        col("_corrupt_record").isNotNull() | is_incomplete, coalesce("info", lit(""))
    )
    return df.withColumn("unreadable", unreadable).drop("info", "_corrupt_record")

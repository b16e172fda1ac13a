"""Parse repository indexes from the fetch log into typed entries."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    inline_outer,
    lit,
    sha2,
    struct,
    transform,
    xxhash64,
)

from chartroom.formats.json_text import scalar_text
from chartroom.formats.trees import Literal, Tree
from chartroom.formats.yaml_text import read_mapping
from chartroom.functions.cells import convert_with_errors
from chartroom.functions.times import parse_instant
from chartroom.keys import REPO_KEY
from chartroom.scaling.keyed import latest_per_key, skew_safe_join
from chartroom.scaling.parallelism import repartition_small_input
from chartroom.scaling.scratch import materialize
from chartroom.sources.schemas import METADATA_DDL

_INDEX_SCHEMA = f"""array<struct<chart_name string, entries array<struct<
    entry_pos int, version string, app_version string, created string, digest string,
    urls array<string>, deprecated boolean, {METADATA_DDL}
>>>>"""


def index_checksum() -> Column:
    """Return the hex SHA-256 of a fetch's ``content``, treating null as empty."""
    return sha2(coalesce("content", lit(b"")), 256)


def fetch_succeeded() -> Column:
    """Return whether a fetch or download succeeded. The result is never null."""
    return col("http_status").eqNullSafe(200)


def file_id() -> Column:
    """Return a hash that identifies a row's source file and changes if the file is replaced."""
    return xxhash64(
        "_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time"
    )


def with_row_location(fetches: DataFrame) -> DataFrame:
    """Add a ``place`` column with each row's file ID and row index. Non-Parquet input is materialized first."""
    if "place" in fetches.columns:
        return fetches
    metadata_columns = fetches._jdf.queryExecution().analyzed().metadataOutput()
    is_from_parquet = (
        metadata_columns.size() == 1
        and "row_index" in metadata_columns.head().dataType().sql()
    )
    source = fetches if is_from_parquet else materialize(fetches)
    return source.withColumn(
        "place",
        struct(file_id().alias("file"), col("_metadata.row_index").alias("row")),
    )


def filter_by_file_ids(log: DataFrame, file_ids: DataFrame) -> DataFrame:
    """Filter a log from :func:`with_row_location` to the given files. Spark prunes the other files.

    The IDs are collected to the driver, where they use less memory than the file listing Spark already holds.
    """
    id_list = ", ".join(str(id_value) for (id_value,) in file_ids.distinct().collect())
    return log.where(expr(f"place.file IN ({id_list})") if id_list else lit(False))


def summarise_fetches(log: DataFrame) -> DataFrame:
    """Replace ``content`` with its ``checksum`` to keep the payload out of sorts and shuffles."""
    return log.withColumn("checksum", index_checksum()).drop("content")


def latest_fetches(log: DataFrame) -> DataFrame:
    """Return a summary of each repository's latest fetch, successful or not. See :func:`summarise_fetches`."""
    return latest_per_key(summarise_fetches(log), REPO_KEY, "fetch_id")


def with_content(summaries: DataFrame, log: DataFrame, condition: Column) -> DataFrame:
    """Join ``content`` from the log back onto the summaries that match ``condition``, leaving it null elsewhere.

    ``log`` must come from :func:`with_row_location`. Only files with a matching fetch are read, and joining on
    ``place`` selects a single copy of a duplicated row. Materializing the summaries gives Spark their size, so it
    can broadcast them instead of shuffling the log.
    """
    summaries = materialize(summaries)
    contents = filter_by_file_ids(
        log, summaries.where(condition).select("place.file")
    ).select("fetch_id", "place", "content")
    joined = contents.join(summaries.where(condition), ["fetch_id", "place"])
    return (
        summaries.where(~condition)
        .unionByName(joined, allowMissingColumns=True)
        .drop("place")
    )


def with_listings(fetches: DataFrame) -> DataFrame:
    """Replace ``content`` with ``listings``, an array of (chart_name, entries) in index order.

    An invalid index has null ``listings`` and an error message in ``problem``. A chart's entries stay in
    one array: they came from a single cell, and they can then be ranked without a shuffle.
    """

    def parse_timestamps(listing: Column) -> Column:
        entries = transform(
            listing["entries"],
            lambda entry: entry.withField("created", parse_instant(entry["created"])),
        )
        return listing.withField("entries", entries)

    return (
        repartition_small_input(fetches)
        .withColumn(
            "_index", convert_with_errors(_read_index, _INDEX_SCHEMA, "content")
        )
        .withColumns(
            {
                "listings": transform("_index.value", parse_timestamps),
                "problem": col("_index.error"),
            }
        )
        .drop("content", "_index")
    )


def latest_listings(fetches: DataFrame, repos: DataFrame | None = None) -> DataFrame:
    """Return (repository key, repo_url, listings, problem) for each repository whose latest fetch succeeded.

    If ``repos`` is given, only those repositories are included.
    """
    log = with_row_location(fetches)
    latest = (
        latest_fetches(log)
        .where(fetch_succeeded())
        .select(*REPO_KEY, "fetch_id", "place", "repo_url")
    )
    if repos is not None:
        latest = latest.join(repos, REPO_KEY, "left_semi")
    return with_listings(with_content(latest, log, lit(True)).drop("fetch_id"))


def last_valid_listings(fetches: DataFrame) -> DataFrame:
    """Like :func:`latest_listings`, but use each repository's latest successful fetch with a valid index.

    Earlier indexes are parsed only if the latest successful fetch is invalid, and only once per distinct content.
    """
    successful_fetches = with_row_location(fetches).where(fetch_succeeded())
    latest = materialize(latest_listings(successful_fetches))
    is_valid = col("problem").isNull()
    summaries = summarise_fetches(successful_fetches).select(
        *REPO_KEY, "fetch_id", "place", "repo_url", "checksum"
    )
    history = skew_safe_join(
        summaries, latest.where(~is_valid).select(*REPO_KEY), REPO_KEY, "left_semi"
    )
    distinct_indexes = with_content(
        latest_per_key(history, [*REPO_KEY, "checksum"], "fetch_id"),
        successful_fetches,
        lit(True),
    )
    fallbacks = latest_per_key(
        with_listings(distinct_indexes).where(is_valid), REPO_KEY, "fetch_id"
    )
    return latest.where(is_valid).unionByName(fallbacks.select(latest.columns))


def index_entries(indexes: DataFrame) -> DataFrame:
    """Explode parsed indexes into one row per entry, plus one ``error`` row per invalid index."""
    has_error = col("problem").isNotNull()
    return (
        indexes.select(*REPO_KEY, "repo_url", "problem", inline_outer("listings"))
        .select(*REPO_KEY, "repo_url", "problem", "chart_name", inline_outer("entries"))
        .where(has_error | col("entry_pos").isNotNull())
        .fillna({"chart_name": "", "entry_pos": -1})
        .withColumn("error", has_error)
    )


def _read_index(content: bytes | None) -> list[tuple]:
    listings = read_mapping((content or b"").decode()).get("entries")
    if listings is None:
        return []
    if not isinstance(listings, dict) or not all(
        map(_is_entry_list, listings.values())
    ):
        raise ValueError("'entries' does not map chart names to lists of entries")
    return [
        (
            chart_name,
            [_parse_entry(position, entry) for position, entry in enumerate(entries)],
        )
        for chart_name, entries in listings.items()
    ]


def _is_entry_list(entries: Tree) -> bool:
    return isinstance(entries, list) and all(
        isinstance(entry, dict) for entry in entries
    )


def _parse_entry(position: int, entry: dict) -> dict:
    deprecated = entry.get("deprecated")
    return {
        "entry_pos": position,
        "version": scalar_text(entry.get("version")),
        "app_version": scalar_text(entry.get("appVersion")),
        "created": scalar_text(entry.get("created")),
        "digest": scalar_text(entry.get("digest")),
        "urls": _map_if_list(scalar_text, entry.get("urls")),
        "deprecated": deprecated is True
        or (isinstance(deprecated, Literal) and deprecated.lower() == "true"),
        "description": scalar_text(entry.get("description")),
        "home": scalar_text(entry.get("home")),
        "icon": scalar_text(entry.get("icon")),
        "keywords": _map_if_list(scalar_text, entry.get("keywords")),
        "sources": _map_if_list(scalar_text, entry.get("sources")),
        "maintainers": _map_if_list(_parse_maintainer, entry.get("maintainers")),
    }


def _parse_maintainer(person: Tree) -> dict | None:
    if not isinstance(person, dict):
        return None
    return {field: scalar_text(person.get(field)) for field in ("name", "email", "url")}


def _map_if_list(convert, items: Tree) -> list | None:
    return list(map(convert, items)) if isinstance(items, list) else None

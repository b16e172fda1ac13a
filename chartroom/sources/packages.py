"""Extract files from downloaded chart package archives."""

import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from hashlib import sha256
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    expr,
    get,
    lit,
    lower,
    substring_index,
    try_element_at,
)

from chartroom.formats.archives import CHUNK_BYTES, stream_members
from chartroom.formats.trees import MAX_CELL_BYTES
from chartroom.functions.cells import convert_with_errors, flat_map_rows
from chartroom.functions.text import decode_utf8_lossy, or_empty
from chartroom.scaling.parallelism import repartition_small_input

# Combined file size guaranteed to fit in one row as text: UTF-8 decoding can expand an invalid byte to three bytes.
MAX_FILE_BYTES_PER_ROW = MAX_CELL_BYTES // 3

_MEMBERS_SCHEMA = "array<struct<path: string, content: binary>>"
_MEMBER_ROW_SCHEMA = """
    ordinal int, path string, size_bytes bigint, sha256 string, error boolean, chunk int, content binary, problem string
"""


def downloaded_packages(downloads: DataFrame) -> DataFrame:
    """Return (url, content) for each successful package download."""
    is_package = col("url").endswith(".tgz") & (col("http_status") == 200)
    return downloads.where(is_package).select("url", "content")


def with_members(packages: DataFrame, path_pattern: str = "") -> DataFrame:
    """Replace ``content`` with ``members``, the (path, content) of the archive's regular files.

    Only files whose path contains a match for the regex ``path_pattern`` are loaded into memory, so the
    others may be any size. If a package is corrupt or its matching files exceed the row size limit, it has
    null ``members`` and an error message in ``problem``.
    """
    path_regex = re.compile(path_pattern)

    def extract_members(content: bytes | None) -> list[tuple[str, bytes]]:
        members, total_bytes = [], 0
        for path, size, chunks in stream_members(content):
            if path_regex.search(path):
                total_bytes += size
                _check_size(path, total_bytes, MAX_FILE_BYTES_PER_ROW)
                members.append((path, b"".join(chunks)))
        return members

    return (
        repartition_small_input(packages)
        .withColumn(
            "_package", convert_with_errors(extract_members, _MEMBERS_SCHEMA, "content")
        )
        .withColumns(
            {"members": col("_package.value"), "problem": col("_package.error")}
        )
        .drop("content", "_package")
    )


def extract_member_texts(
    packages: DataFrame,
    key_columns: Sequence[str],
    paths: Mapping[str, Column],
    max_bytes: int = MAX_FILE_BYTES_PER_ROW,
) -> DataFrame:
    """Return one row per package with a text column for each file in ``paths``, or an error in ``problem``.

    ``key_columns`` must uniquely identify a package. Paths match case-insensitively; the last matching member is
    used, and a missing file becomes ''. Files are emitted in chunks and reassembled in Spark, so a Python worker
    never holds a whole large file in memory. Sizes are checked from the headers first: if they total more than
    ``max_bytes``, ``problem`` is set and no content is returned for that package.
    """

    def iter_chunk_rows(
        content: bytes | None, target_paths: list[str]
    ) -> Iterator[tuple]:
        try:
            yield None, None, None, None
            yield from (
                (*chunk, None)
                for chunk in _iter_last_match_chunks(content, target_paths, max_bytes)
            )
        except ValueError as error:
            yield None, None, None, str(error)

    inputs = repartition_small_input(
        packages.select(*key_columns, "content", array(*paths.values()).alias("paths"))
    )
    chunk_schema = "file int, chunk int, bytes binary, problem string"
    concat_sql = "listagg(bytes) WITHIN GROUP (ORDER BY chunk) FILTER (WHERE file = {})"
    text_columns = (
        or_empty(decode_utf8_lossy(expr(concat_sql.format(path_index)))).alias(name)
        for path_index, name in enumerate(paths)
    )
    chunks = flat_map_rows(
        inputs, key_columns, ["content", "paths"], iter_chunk_rows, chunk_schema
    )
    return (
        chunks.repartition(*key_columns)
        .groupBy(*key_columns)
        .agg(*text_columns, F.max("problem").alias("problem"))
    )


def package_members(packages: DataFrame) -> DataFrame:
    """The files of each package, and one ``error`` row per corrupt package.

    A file's ``content`` comes in rows of at most 4 MiB, numbered by ``chunk`` from 0, so it may be of any size.
    """
    return flat_map_rows(
        repartition_small_input(packages),
        ["url"],
        ["content"],
        _member_rows,
        _MEMBER_ROW_SCHEMA,
    )


def package_folder(members: Column | str) -> Column:
    """Return the chart's root folder, taken from the path of the package's first member."""
    return substring_index(get(members, 0)["path"], "/", 1)


def member_text(members: Column | str, path: Column) -> Column:
    """Return the text of the last member that matches ``path`` case-insensitively, or '' if there is none."""
    matches = F.filter(members, lambda member: lower(member["path"]) == lower(path))
    return or_empty(decode_utf8_lossy(try_element_at(matches, lit(-1))["content"]))


def _iter_last_match_chunks(
    content: bytes | None, target_paths: list[str], max_bytes: int
) -> Iterator[tuple[int, int, bytes]]:
    """Yield (index in ``target_paths``, chunk index, bytes) for each chunk. Multi-chunk files need a second pass."""
    index_by_path = {
        path.lower(): path_index for path_index, path in enumerate(target_paths)
    }
    last_matches = {}
    for ordinal, (path, size, chunks) in enumerate(stream_members(content)):
        if path.lower() in index_by_path:
            last_matches[index_by_path[path.lower()]] = (
                size,
                path,
                ordinal,
                b"".join(chunks) if size <= CHUNK_BYTES else None,
            )
    if last_matches:
        _check_size(
            max(last_matches.values())[1],
            sum(size for size, *_ in last_matches.values()),
            max_bytes,
        )

    yield from (
        (path_index, 0, buffer)
        for path_index, (*_, buffer) in last_matches.items()
        if buffer is not None
    )
    large_files = {
        ordinal: path_index
        for path_index, (*_, ordinal, buffer) in last_matches.items()
        if buffer is None
    }
    for ordinal, member in enumerate(stream_members(content) if large_files else ()):
        if ordinal in large_files:
            yield from (
                (large_files[ordinal], chunk_index, chunk)
                for chunk_index, chunk in enumerate(member.chunks)
            )


def _check_size(path: str, total_bytes: int, max_bytes: int) -> None:
    if total_bytes > max_bytes:
        raise ValueError(
            f"files too large: with {path} they have {total_bytes} bytes, and a row takes {max_bytes}"
        )


def _member_rows(content: bytes | None) -> Iterator[tuple]:
    """Yield chunk rows only after validating the whole package. A package too large to buffer is read twice."""
    try:
        file_infos, buffers = _describe_members(content)
    except ValueError as error:
        yield -1, None, None, None, True, 0, None, str(error)
        return
    contents = (
        buffers
        if buffers is not None
        else (member.chunks for member in stream_members(content))
    )
    for ordinal, (file_info, chunks) in enumerate(zip(file_infos, map(iter, contents))):
        for chunk_index, chunk in enumerate(chain([next(chunks, b"")], chunks)):
            yield ordinal, *file_info, False, chunk_index, chunk, None


def _describe_members(
    content: bytes | None,
) -> tuple[list[tuple[str, int, str]], list[Iterable[bytes]] | None]:
    """Return each file's path, size and SHA-256, plus the buffered chunks if they total at most ``CHUNK_BYTES``."""
    file_infos, buffers, total_bytes = [], [], 0
    for path, _, chunks in stream_members(content):
        digest, start_offset = sha256(), total_bytes
        buffers.append([])
        for chunk in chunks:
            digest.update(chunk)
            total_bytes += len(chunk)
            if total_bytes <= CHUNK_BYTES:
                buffers[-1].append(chunk)
        file_infos.append((path, total_bytes - start_offset, digest.hexdigest()))
    return file_infos, buffers if total_bytes <= CHUNK_BYTES else None

"""Download indexes, packages and icons on the executors.

Downloads are nondeterministic, so write the result before using it more than once.
"""

import http.client
import ssl
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    current_timestamp,
    greatest,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    try_to_binary,
    unix_micros,
    when,
)

from chartroom.functions.secrets import deduplicate_map_entries
from chartroom.functions.text import trim_whitespace
from chartroom.functions.urls import index_url, is_http_url, origin
from chartroom.keys import REPO_KEY
from chartroom.scaling.keyed import skew_safe_join

# HTTP status, content type and content; all None if the server did not respond.
FetchResponse = tuple[int | None, str | None, bytes | None]
# Takes a URL, an Authorization header or None, and additional trusted CA certificates (PEM) or None.
Fetcher = Callable[[str, str | None, str | None], FetchResponse]

TIMEOUT_SECONDS = 10
CONNECTIONS_PER_TASK = 10

# Maps each repository credential to the ``repos`` column that holds its secret reference.
_CREDENTIAL_REF_COLUMNS = {
    "authorization": "auth_header_ref",
    "certificates": "custom_ca_ref",
}

_NO_RESPONSE = (None, None, None)
_RESPONSE_TYPE = pa.struct(
    [
        ("http_status", pa.int32()),
        ("content_type", pa.string()),
        ("content", pa.binary()),
    ]
)


def http_get(
    url: str, authorization: str | None, certificates: str | None
) -> FetchResponse:
    """Send a GET request (the default fetcher). The Authorization header is not forwarded on redirects."""
    try:
        request = urllib.request.Request(url, headers={"User-Agent": "chartroom"})
        if authorization:
            request.add_unredirected_header("Authorization", authorization)
        ssl_context = ssl.create_default_context()
        if certificates:
            ssl_context.load_verify_locations(cadata=certificates)
        with urllib.request.urlopen(
            request, timeout=TIMEOUT_SECONDS, context=ssl_context
        ) as response:
            return (
                response.status,
                response.headers.get("Content-Type"),
                response.read(),
            )
    except urllib.error.HTTPError as error:
        return error.code, None, None
    except (OSError, ValueError, TypeError, http.client.HTTPException):
        return _NO_RESPONSE


def with_credentials(repos: DataFrame, secrets: DataFrame) -> DataFrame:
    """Resolve each repository's secret references into nullable ``authorization`` and ``certificates`` columns.

    ``is_locked_out`` is true if any of the repository's references cannot be resolved.
    """
    secret_entries = secrets.select(
        "namespace",
        "name",
        inline(deduplicate_map_entries("data")).alias("key", "encoded"),
    ).select(
        "namespace",
        struct("name", "key"),
        try_to_binary("encoded", lit("base64")).cast("string"),
    )
    for credential, reference in _CREDENTIAL_REF_COLUMNS.items():
        repos = skew_safe_join(
            repos,
            secret_entries.toDF("repo_namespace", reference, credential),
            ["repo_namespace", reference],
        )
    unresolved_flags = (
        isnotnull(reference) & isnull(credential)
        for credential, reference in _CREDENTIAL_REF_COLUMNS.items()
    )
    return repos.withColumn("is_locked_out", greatest(*unresolved_flags))


def fetch_indexes(repos: DataFrame, fetcher: Fetcher = http_get) -> DataFrame:
    """Download the index of each repository from :func:`with_credentials` and return ``index_fetches`` rows.

    The run's timestamp, in microseconds, is used as the ``fetch_id`` that orders each repository's fetches.
    """
    url = when(~col("is_locked_out"), index_url("url"))
    requests = repos.select(
        *REPO_KEY,
        col("url").alias("repo_url"),
        url.alias("url"),
        *_CREDENTIAL_REF_COLUMNS,
    )
    return _download(requests, fetcher).select(
        unix_micros(current_timestamp()).alias("fetch_id"),
        current_timestamp().alias("fetched_at"),
        *REPO_KEY,
        coalesce("repo_url", lit("")).alias("repo_url"),
        "http_status",
        "content",
    )


def fetch_downloads(
    requested_urls: DataFrame, repos: DataFrame, fetcher: Fetcher = http_get
) -> DataFrame:
    """Download each distinct ``url`` requested by a repository and return ``downloads`` rows.

    An index may link to any host, so a repository's credentials are used only for same-origin URLs (scheme and host).
    """
    repo_credentials = repos.select(
        *REPO_KEY,
        origin(trim_whitespace("url")).alias("own_origin"),
        *_CREDENTIAL_REF_COLUMNS,
    )
    same_origin_credentials = when(
        origin(col("url")) == col("own_origin"), struct(*_CREDENTIAL_REF_COLUMNS)
    )
    requests = (
        skew_safe_join(requested_urls, repo_credentials, REPO_KEY)
        .groupBy("url")
        .agg(F.max(same_origin_credentials).alias("credentials"))
    )
    return _download(requests.select("url", "credentials.*"), fetcher).where(
        col("http_status").isNotNull()
    )


def _download(requests: DataFrame, fetcher: Fetcher) -> DataFrame:
    def send_request(request: dict) -> FetchResponse:
        return fetcher(*request.values()) if request["url"] else _NO_RESPONSE

    def download_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        with ThreadPoolExecutor(CONNECTIONS_PER_TASK) as pool:
            for batch in batches:
                for offset in range(0, len(batch), CONNECTIONS_PER_TASK):
                    sub_batch = batch.slice(offset, CONNECTIONS_PER_TASK).to_pylist()
                    yield pa.array(
                        list(pool.map(send_request, sub_batch)), _RESPONSE_TYPE
                    )

    download_udf = arrow_udf(
        download_batches, "http_status int, content_type string, content binary"
    ).asNondeterministic()
    # URLs are small but responses are large, so the partition count must not depend on the input size.
    return (
        requests.repartition(
            requests.sparkSession.sparkContext.defaultParallelism, "url"
        )
        .withColumn(
            "answer",
            download_udf(
                struct(
                    _http_url_or_null(col("url")).alias("url"), *_CREDENTIAL_REF_COLUMNS
                )
            ),
        )
        .select("*", "answer.*")
        .drop("answer", *_CREDENTIAL_REF_COLUMNS)
    )


def _http_url_or_null(url: Column) -> Column:
    """Replace non-HTTP(S) URLs with null, so an index cannot make executors read ``file:`` URLs."""
    return when(is_http_url(url), trim_whitespace(url))

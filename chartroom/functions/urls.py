"""Column expressions for validating, building and resolving repository and package URLs."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    coalesce,
    concat,
    greatest,
    lit,
    regexp_extract,
    regexp_replace,
    rtrim,
    size,
    split,
    when,
)

from chartroom.functions.text import trim_whitespace

_SCHEME = r"[A-Za-z][A-Za-z0-9+.-]*:"
# Scheme, authority, path, query and fragment, each with its delimiter (RFC 3986, appendix B).
_URL_COMPONENTS = rf"(?s)^({_SCHEME})?(//[^/?#]*)?([^?#]*)(\?[^#]*)?(#.*)?"
_HOST_AND_PATH = rf"(?s)^((?:{_SCHEME}//)?[^/]*)(.*)"
_BASE_DIRECTORY = rf"^{_SCHEME}//[^?#]*/"
_PLAIN_PATH = r"^(?!.*/\.)\w[\w.+/-]*\z"


def is_http_url(url: Column | str) -> Column:
    """Check whether the trimmed string is an http or https URL with a host. Never returns null."""
    return coalesce(trim_whitespace(url).rlike("^https?://[^/]"), lit(False))


def origin(url: Column) -> Column:
    """Return the scheme and authority of a URL."""
    return concat(*_split_url(url)[:2])


def index_url(repo_url: Column | str) -> Column:
    """Build the URL of a repository's ``index.yaml``."""
    return concat(
        regexp_replace(trim_whitespace(repo_url), r"/\z", ""), lit("/index.yaml")
    )


def package_url(repo_url: Column, listed_url: Column) -> Column:
    """Build the package download URL for a sync, appending relative paths to the repository URL."""
    joined_url = concat(rtrim(repo_url, lit("/")), lit("/"), listed_url)
    host, path = (regexp_extract(joined_url, _HOST_AND_PATH, group) for group in (1, 2))
    return (
        when(listed_url.rlike(rf"^(/|{_SCHEME})"), listed_url)
        .when(~joined_url.contains("/."), joined_url)
        .otherwise(concat(host, _remove_dot_segments(path)))
    )


def resolve_url(base: Column, link: Column) -> Column:
    """Resolve a possibly relative link against a base URL (RFC 3986, section 5.2).

    Nearly all links are absolute URLs or plain file paths, so these take a fast path that skips component parsing.
    """
    joined_url = concat(regexp_extract(base, _BASE_DIRECTORY, 0), link)
    return (
        when(link.rlike(rf"^{_SCHEME}//") & ~link.contains("/."), link)
        .when(
            link.rlike(_PLAIN_PATH)
            & base.rlike(_BASE_DIRECTORY)
            & ~base.contains("/."),
            joined_url,
        )
        .otherwise(_resolve_from_components(base, link))
    )


def _resolve_from_components(base: Column, link: Column) -> Column:
    base_scheme, base_authority, base_path, base_query, _ = _split_url(base)
    scheme, authority, path, query, fragment = _split_url(link)
    has_origin = (scheme != "") | (authority != "")
    is_same_document = ~has_origin & (path == "")
    base_dir = when((base_authority != "") & (base_path == ""), "/").otherwise(
        regexp_extract(base_path, "(?s)^(.*/)?", 1)
    )
    merged_path = (
        when(has_origin | path.startswith("/"), path)
        .when(is_same_document, base_path)
        .otherwise(concat(base_dir, path))
    )
    return concat(
        when(scheme != "", scheme).otherwise(base_scheme),
        when(has_origin, authority).otherwise(base_authority),
        _remove_dot_segments(merged_path),
        when(is_same_document & (query == ""), base_query).otherwise(query),
        fragment,
    )


def _split_url(url: Column) -> list[Column]:
    return [regexp_extract(url, _URL_COMPONENTS, group) for group in range(1, 6)]


def _remove_dot_segments(path: Column) -> Column:
    """Resolve '.' and '..' segments without going above the root."""

    def apply_segment(acc: Column, segment: Column) -> Column:
        return (
            when(segment == ".", acc)
            .when(segment == "..", F.slice(acc, 1, greatest(size(acc) - 1, lit(1))))
            .otherwise(array_append(acc, segment))
        )

    # A trailing dot segment refers to a directory, so the result must keep a trailing slash.
    segments = split(regexp_replace(path, r"(/\.\.?)\z", "$1/"), "/")
    return array_join(
        aggregate(segments, array().cast("array<string>"), apply_segment), "/"
    )

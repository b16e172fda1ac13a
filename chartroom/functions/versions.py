"""Validate semantic versions (SemVer 2.0.0) and encode them so that Spark can compare and sort them natively."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    concat,
    length,
    lit,
    lpad,
    ltrim,
    regexp_replace,
    split,
    transform,
    when,
)

_IDENTIFIERS = r"[0-9A-Za-z-]++(?:\.[0-9A-Za-z-]++)*+"
_BUILD = rf"(?:\+{_IDENTIFIERS})?"
_LENIENT_SEMVER = rf"^v?(\d+)(?:\.(\d+))?(?:\.(\d+))?(?:-({_IDENTIFIERS}))?{_BUILD}\z"
_STABLE_SEMVER = rf"^v?\d+(?:\.\d+){{0,2}}{_BUILD}\z"

_NUMBER = r"(?:0|[1-9]\d*)"
_PRE_RELEASE_PART = r"(?!0\d+(?:[.+]|\z))[0-9A-Za-z-]++"
_STRICT_SEMVER = (
    rf"^v?{_NUMBER}\.{_NUMBER}\.{_NUMBER}"
    rf"(?:-{_PRE_RELEASE_PART}(?:\.{_PRE_RELEASE_PART})*+)?{_BUILD}\z"
)


def version_sort_key(version: Column) -> Column:
    """Return a string key that sorts by SemVer precedence, or null if the version cannot be parsed.

    Parsing is lenient: a leading 'v' and leading zeros are allowed, and a missing minor or patch
    defaults to 0. Numbers of any size compare correctly, and build metadata is ignored.
    """
    parts = split(regexp_replace(version, _LENIENT_SEMVER, "$1.0$2.0$3.$4"), r"\.")
    return when(
        version.rlike(_LENIENT_SEMVER),
        array_join(transform(parts, _identifier_sort_key), " "),
    )


def is_parsable(version: Column) -> Column:
    """Check whether :func:`version_sort_key` can parse the version."""
    return version.isNotNull() & version.rlike(_LENIENT_SEMVER)


def is_stable(version: Column) -> Column:
    """Check whether the version is parsable and not a pre-release."""
    return version.isNotNull() & version.rlike(_STABLE_SEMVER)


def is_strict(version: Column) -> Column:
    """Check whether the version strictly conforms to SemVer 2.0.0, allowing a leading 'v'."""
    return version.isNotNull() & version.rlike(_STRICT_SEMVER)


def _identifier_sort_key(part: Column) -> Column:
    """Build a key that sorts numbers first (by length, then digits), then alphanumerics, then an empty pre-release."""
    digits = ltrim(part, lit("0"))
    return (
        when(
            part.rlike(r"^\d+\z"),
            concat(lpad(length(digits).cast("string"), 10, "0"), digits),
        )
        .when(part == "", "z")
        .otherwise(concat(lit("a"), part))
    )

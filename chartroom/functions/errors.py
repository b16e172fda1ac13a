"""Classify and parse error messages from failed release operations."""

from pyspark.sql import Column
from pyspark.sql.functions import arrays_zip, coalesce, lit, regexp_extract_all, when

# HTTP status codes and their case-sensitive message patterns. The first match takes precedence.
STATUS_PATTERNS = (
    (409, r"is still in use|already exists"),
    (403, r"Unauthorized|forbidden"),
    (404, r"not found|no revision for release"),
    (422, r"[rR]elease[^\n]*failed"),
)

# Matches the cluster's access-denied message. (?d) makes \n the only line terminator.
ACCESS_DENIED_PATTERN = (
    r'(?d)User ".*?" cannot (.*?) resource "(.*?)" in API group "(.*?)"'
    r'(?: in the namespace "(.*?)")?'
)
_ACCESS_DENIED_FIELDS = ("verb", "resource", "api_group", "namespace")


def status_code(message: Column, default: int = 500) -> Column:
    """Map an error message to an HTTP status code."""
    matches = [when(message.rlike(pattern), code) for code, pattern in STATUS_PATTERNS]
    return coalesce(*matches, lit(default))


def extract_access_denials(message: Column) -> Column:
    """Extract all access denials, in order, as ``array<struct<verb, resource, api_group, namespace>>``."""
    return arrays_zip(
        *(
            regexp_extract_all(message, lit(ACCESS_DENIED_PATTERN), group).alias(field)
            for group, field in enumerate(_ACCESS_DENIED_FIELDS, start=1)
        )
    )

"""Column expressions for parsing URLs. They accept any string, with or without a scheme."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    array_remove,
    lit,
    lower,
    nullif,
    regexp_extract,
    split,
)

# Scheme, credentials, host (group 1), port and path (group 2).
_URL_PATTERN = (
    r"^\s*+(?:(?:[a-z][a-z0-9+.-]*+:)?//)?+(?:[^/?#]*@)?"
    r"(\[[^\]/]*+\]|[^/?#:\s]*+)[^/?#]*+([^?#\s]*+)"
)


def host_labels(url: Column) -> Column:
    """Extract the lowercase hostname labels, excluding port and credentials."""
    return array_remove(split(regexp_extract(lower(url), _URL_PATTERN, 1), r"\."), "")


def host_name(url: Column) -> Column:
    """Extract the lowercase hostname, or null if there is none."""
    return nullif(array_join(host_labels(url), "."), lit(""))


def path_segments(url: Column) -> Column:
    """Extract the lowercase path segments, excluding query and fragment."""
    return array_remove(split(regexp_extract(lower(url), _URL_PATTERN, 2), "/"), "")

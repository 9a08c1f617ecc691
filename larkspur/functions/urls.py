"""Parts of course-page URLs: host, subject (first host label) and teacher (last segment)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def url_host(url: Column) -> Column:
    """Text after the first '://' up to the next '/', ':' or '?'; NULL without '://'."""
    return F.when(F.instr(url, "://") > 0, F.regexp_extract(url, r"://([^/:?]*)", 1))


def url_subject(url: Column) -> Column:
    """First dot-separated label of the host, as written; NULL when there is no host."""
    return F.substring_index(url_host(url), ".", 1)


def url_teacher(url: Column) -> Column:
    """Text after the last '/' (query string kept, empty after a trailing slash)."""
    return F.substring_index(url, "/", -1)

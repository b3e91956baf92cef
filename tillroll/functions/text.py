"""Text expressions with the null semantics of the warehouse."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def join_tags(tags: Column) -> Column:
    """Comma-join an array of strings in order; NULL elements skipped, '' when absent."""
    return F.concat_ws(",", tags)


def full_name(first: Column, last: Column) -> Column:
    """First name, a space and last name; NULL if either part is NULL."""
    return F.concat(first, F.lit(" "), last)


def blank_if_null(c: Column) -> Column:
    """NULL as '' so that NULL and empty text compare equal."""
    return F.coalesce(c, F.lit(""))

"""Card text and term text expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vitrine.functions.money import WHITE_SPACE

NAME_LIMIT = 150


def _as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lines(text) -> Column:
    """The text split on newline characters, nothing trimmed, empty lines kept."""
    return F.split(_as_col(text), "\n", -1)


def first_containing(arr, needle: str) -> Column:
    """First element that contains ``needle`` (case-sensitive), else NULL."""
    return F.try_element_at(F.filter(arr, lambda x: x.contains(needle)), F.lit(1))


def longest(arr) -> Column:
    """Longest element, the first one on ties; NULL for an empty array."""
    return F.aggregate(
        arr,
        F.lit(None).cast("string"),
        lambda acc, x: F.when(acc.isNull() | (F.length(x) > F.length(acc)), x).otherwise(acc),
    )


def strip(text) -> Column:
    """Remove surrounding white space, Unicode white space and newlines included."""
    return F.regexp_replace(_as_col(text), rf"\A{WHITE_SPACE}+|{WHITE_SPACE}+\z", "")


def cut_name(text) -> Column:
    """Cut a product name to its first 150 characters."""
    return F.substring(_as_col(text), 1, NAME_LIMIT)


def non_empty(text) -> Column:
    """The text, or NULL when it is NULL or empty."""
    return F.nullif(_as_col(text), F.lit(""))


def normalize_words(text) -> Column:
    """Lower-cased, surrounding white space removed, inner white-space runs made one space."""
    return F.regexp_replace(strip(F.lower(_as_col(text))), rf"{WHITE_SPACE}+", " ")


def resolve_link(base_url, href) -> Column:
    """The base URL prefixed to links that start with '/', other links unchanged."""
    href = _as_col(href)
    return F.when(href.startswith("/"), F.concat(_as_col(base_url), href)).otherwise(href)

"""Helpers for rows of documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Some tens of megabytes.
BROADCAST_KEYS = 1_000_000


def column(name: str) -> Column:
    """The column of this very name, which may hold dots."""
    return F.col(f"`{name.replace('`', '``')}`")


def document_key() -> Column:
    """Tells documents (doc_id, text) apart, also those whose doc_id is NULL or shared by other texts."""
    return F.xxhash64(F.col("doc_id").cast("long"), "text")


def without_documents(docs: DataFrame, found: DataFrame) -> DataFrame:
    """``docs``, unchanged, without those whose ``document_key`` is in ``found`` (key)."""
    return docs.join(found.select(F.col("key").alias("__key")).distinct(), document_key() == F.col("__key"), "left_anti")


def broadcast_if_few(keys: DataFrame) -> DataFrame:
    """``keys``, a saved table of a few numbers a row, to be broadcast if it has no more than ``BROADCAST_KEYS`` rows.

    Large tables joined with it then stay where they are; with more keys, Spark shuffles both.
    """
    return F.broadcast(keys) if keys.count() <= BROADCAST_KEYS else keys


def computed_once(df: DataFrame) -> DataFrame:
    """``df`` unchanged, with a boundary that later filters are not merged across.

    Spark moves a filter below a projection by putting the projected expressions
    into it. Where array functions refer to other computed arrays, these would
    then be computed again for every element.
    """
    return df.select(F.inline(F.array(F.struct(*[column(c) for c in df.columns]))))

"""Reading values strictly: a value counts only if its declared type holds it unchanged."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType, StringType, StructType, TimestampType

from vitrine import schemas
from vitrine.session import saved
from vitrine.sources import layers
from vitrine.sources.snapshots import utc_timestamp

TEXT_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss[.SSSSSS]"
REQUIRED = ("offer_id", "store", "observed_at")
REQUIRED_IN_FEED = ("offer_id", "store", "observed_at", "loaded_at")


def strict_value(raw: Column, stored: DataType, wanted: DataType) -> Column:
    """``raw`` as ``wanted``; NULL if it can't be read as that or would change, as 1.5 does in a whole number.

    Times given as text are in UTC, whatever the session time zone.
    """
    if stored == wanted:
        return raw
    if isinstance(stored, StringType):
        if isinstance(wanted, TimestampType):
            return utc_timestamp(raw, TEXT_TIME_FORMAT)
        whole = raw.rlike("^[+-]?[0-9]+$") if isinstance(wanted, IntegralType) else F.lit(True)
        return F.when(whole, raw.try_cast(wanted))
    typed = raw.try_cast(wanted)
    return typed if isinstance(wanted, StringType) else F.when(typed.try_cast(stored) == raw, typed)


def strict_values(stored: DataFrame, schema: StructType) -> list[Column]:
    """The columns of ``schema``, read strictly from those of ``stored``."""
    types = {f.name: f.dataType for f in stored.schema.fields}
    return [strict_value(F.col(f.name), types[f.name], f.dataType).alias(f.name) for f in schema.fields]


def faults(stored: DataFrame, schema: StructType, required: tuple[str, ...]) -> Column:
    """What is wrong with a row: 'unreadable_<column>' or, for required columns, 'null_<column>', in schema order."""
    found = []
    for field, value in zip(schema.fields, strict_values(stored, schema)):
        raw = F.col(field.name)
        found.append(F.when(raw.isNotNull() & value.isNull(), f"unreadable_{field.name}"))
        if field.name in required:
            found.append(F.when(raw.isNull(), f"null_{field.name}"))
    return F.array_compact(F.array(*found))


def raw_json(stored: DataFrame) -> Column:
    return F.to_json(F.struct(*stored.columns), {"ignoreNullFields": "false"})


def land_text_feed(feed: DataFrame, bronze_path: str, quarantine_path: str) -> DataFrame:
    """Append the offers of a feed of plain text to bronze; rows with missing or unreadable values go to the quarantine.

    ``feed`` has the columns of bronze as text. Each of its rows, copies
    included, ends up in one of the two folders, in the quarantine as JSON with
    the names of its bad columns. Returns for each row the offer_id as delivered,
    the values read and ``bad_columns``, which is empty for rows in bronze. The
    feed is read once, so the folders and the result can't disagree.
    """
    read = feed.select(
        raw_json(feed).alias("raw"),
        F.col("offer_id").alias("raw_offer_id"),
        F.transform(faults(feed, schemas.BRONZE, REQUIRED_IN_FEED), lambda x: F.regexp_replace(x, "^[a-z]+_", "")).alias("bad_columns"),
        *strict_values(feed, schemas.BRONZE),
    )
    rows = saved(read, "text-feed")
    good = F.size("bad_columns") == 0
    rows.where(~good).select("raw", "bad_columns").write.mode("append").parquet(quarantine_path)
    layers.write_bronze(rows.where(good), bronze_path)
    return rows.select("raw_offer_id", *REQUIRED_IN_FEED, "bad_columns")

"""Writing and reading the layers: bronze, silver, gold, own-price ledger and alert outbox.

All layers are Parquet folders partitioned by a date or run column. Appends
add files; replacements use dynamic partition overwrite, so a write replaces
only the partitions present in its rows and a retried write leaves the same
folder. A plan never overwrites a folder it is reading from.
"""

from __future__ import annotations

import datetime as dt
from urllib.parse import quote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType

from vitrine import schemas
from vitrine.functions.dates import utc_date
from vitrine.operators.cleaning import clean_offers
from vitrine.sources.snapshots import archive_offers

UNKNOWN_TERM = "Desconhecido"
BRONZE_COLUMNS = [f.name for f in schemas.BRONZE.fields]
SILVER_COLUMNS = [f.name for f in schemas.SILVER.fields]
GOLD_COLUMNS = [f.name for f in schemas.GOLD.fields]
LEDGER_COLUMNS = [f.name for f in schemas.OWN_PRICES.fields]
ALERT_COLUMNS = [f.name for f in schemas.ALERTS.fields]


def with_columns(schema, *fields):
    """``schema`` with extra (name, type) columns appended, e.g. partition columns."""
    return StructType(list(schema.fields) + [StructField(name, dtype, True) for name, dtype in fields])


def read_folder(spark: SparkSession, path: str, schema, base: str | None = None) -> DataFrame:
    """Read a layer folder with its schema; a folder that does not exist yet reads as empty.

    ``path`` may be a part of the layer at ``base``, whose partition columns are then read too.
    """
    try:
        return spark.read.schema(schema).option("basePath", base or path).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return spark.createDataFrame([], schema)
        raise


def by_time_ranges(rows: DataFrame, time_col: str = "observed_at", id_col: str = "offer_id") -> DataFrame:
    """Range-partition rows on (time, id) before a write partitioned by date.

    Each task then holds a contiguous slice of time and writes files for one
    or two dates, instead of every task writing a file for every date; the id
    splits a busy date over several tasks.
    """
    return rows.repartitionByRange(time_col, id_col)


# --- bronze -------------------------------------------------------------------------

def bronze_schema():
    return with_columns(schemas.BRONZE, ("observed_date", DateType()))


def write_bronze(rows: DataFrame, path: str, mode: str = "append") -> None:
    """Write bronze rows partitioned by the UTC observation date."""
    (
        by_time_ranges(rows.select(*BRONZE_COLUMNS))
        .withColumn("observed_date", utc_date("observed_at"))
        .write.mode(mode)
        .partitionBy("observed_date")
        .parquet(path)
    )


def fill_bronze(rows: DataFrame, path: str) -> None:
    """Fill a new bronze folder by date from where the rows lie, without a shuffle; there may be a file per task and date."""
    rows.select(*BRONZE_COLUMNS, utc_date("observed_at").alias("observed_date")).write.partitionBy("observed_date").parquet(path)


def read_bronze(spark: SparkSession, path: str) -> DataFrame:
    return read_folder(spark, path, bronze_schema())


def next_offer_id(bronze: DataFrame) -> int:
    """One above every offer_id stored so far (a single aggregate over one column)."""
    top = bronze.agg(F.max("offer_id")).first()[0]
    return 0 if top is None else int(top) + 1


def append_bronze(offers: DataFrame, path: str, run_ts: dt.datetime, first_id: int | None = None) -> int:
    """Append extracted offers to the bronze folder without deduplication; returns the first new id.

    New offer_ids start above every stored id. Each offer's id is its task's
    base plus its position in the task; rows are sorted within each task first,
    so a retried task assigns the same ids. An offer frame without a term
    column gets the term 'Desconhecido'; an explicit NULL term stays NULL.
    """
    spark = offers.sparkSession
    if first_id is None:
        first_id = next_offer_id(read_bronze(spark, path))
    if "term" not in offers.columns:
        offers = offers.withColumn("term", F.lit(UNKNOWN_TERM))
    order = [c for c in ("fetch_id", "card_pos") if c in offers.columns] or ["observed_at", "url", "product_name"]
    rows = offers.sortWithinPartitions(*order).select(
        (F.lit(first_id) + F.monotonically_increasing_id()).alias("offer_id"),
        "product_name",
        "price_text",
        "store",
        "url",
        "term",
        "observed_at",
        F.lit(run_ts).cast("timestamp").alias("loaded_at"),
    )
    write_bronze(rows, path, "append")
    return first_id


# --- silver -------------------------------------------------------------------------

def silver_schema():
    return with_columns(schemas.SILVER, ("observed_date", DateType()))


def cleaned_by_time(bronze: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """The cleaned offers, dealt out for a write by date.

    Copies of an offer share its time and id, so dealing out the rows brings
    them together too: long names and links are shuffled once.
    """
    return clean_offers(by_time_ranges(bronze), run_ts).withColumn("observed_date", utc_date("observed_at"))


def refresh_silver(bronze: DataFrame, path: str, run_ts: dt.datetime) -> None:
    """Replace the whole silver folder with the cleaned offers of all of bronze."""
    (
        cleaned_by_time(bronze, run_ts)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy("observed_date")
        .parquet(path)
    )


def read_silver(spark: SparkSession, path: str) -> DataFrame:
    return read_folder(spark, path, silver_schema()).select(*SILVER_COLUMNS)


# Offers imported from exported snapshots have no offer_id, but their place in a file.
ARCHIVE_PLACE = (("file_name", StringType()), ("elem_pos", LongType()))
# Order of offers of one price: those of bronze first, by id, then archive offers by file and place.
ARCHIVE_LAST = ("from_archive", "offer_id", "file_name", "elem_pos")


def import_archive(snapshots: DataFrame, path: str, run_ts: dt.datetime) -> None:
    """Add the offers of exported snapshots to the silver folder, leaving out those it already has.

    An offer is known by its file and place, so importing a file again, or after
    an import that was stopped, adds only what is missing.
    """
    spark = snapshots.sparkSession
    stored = read_folder(spark, path, with_columns(schemas.SILVER, *ARCHIVE_PLACE)).where("file_name IS NOT NULL")
    place = ["file_name", "elem_pos"]
    new = archive_offers(snapshots).dropDuplicates(place).join(stored.select(*place), place, "left_anti")
    rows = new.withColumns({"offer_id": F.lit(None).cast("bigint"), "processed_at": F.lit(run_ts).cast("timestamp")})
    (
        rows.select(*SILVER_COLUMNS, *place, utc_date("observed_at").alias("observed_date"))
        .repartition("observed_date")
        .write.mode("append")
        .partitionBy("observed_date")
        .parquet(path)
    )


def read_silver_with_archive(spark: SparkSession, path: str) -> DataFrame:
    """Silver rows with the file and place of archive offers, and ``from_archive``."""
    rows = read_folder(spark, path, with_columns(schemas.SILVER, *ARCHIVE_PLACE))
    return rows.withColumn("from_archive", F.col("file_name").isNotNull())


# --- gold ---------------------------------------------------------------------------

def replace_gold_days(gold: DataFrame, path: str) -> None:
    """Replace the snapshot dates present in ``gold`` for every term; other dates stay; empty writes nothing."""
    (
        gold.select(*GOLD_COLUMNS)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("snapshot_date")
        .parquet(path)
    )


def read_gold(spark: SparkSession, path: str) -> DataFrame:
    return read_folder(spark, path, schemas.GOLD).select(*GOLD_COLUMNS)


# --- own-price ledger ---------------------------------------------------------------

def record_own_prices(updates: DataFrame, path: str) -> None:
    """Append own-price updates to the ledger, skipping update_seq values already stored.

    Copies within the batch collapse (rows equal in update_seq are copies).
    Appending adds files only, so reading the ledger in the same plan is safe.
    """
    spark = updates.sparkSession
    stored = read_folder(spark, path, schemas.OWN_PRICES).select("update_seq")
    new = updates.select(*LEDGER_COLUMNS).distinct().join(stored, "update_seq", "left_anti")
    new.select(*LEDGER_COLUMNS).write.mode("append").parquet(path)


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    return read_folder(spark, path, schemas.OWN_PRICES).select(*LEDGER_COLUMNS)


# --- alert outbox -------------------------------------------------------------------

def write_alert_outbox(rows: DataFrame, path: str, run_id: str) -> None:
    """Write the alerts of one run; a retried run replaces its own alerts, also with none, and no other run's."""
    (
        rows.select(*[c for c in ALERT_COLUMNS if c != "run_id"])
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .parquet(f"{path}/run_id={quote(run_id, safe='')}")
    )


def read_outbox(spark: SparkSession, path: str) -> DataFrame:
    return read_folder(spark, path, schemas.ALERTS).select(*ALERT_COLUMNS)

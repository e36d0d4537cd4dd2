"""Taking offers back out of the layers: those of a faulty collector, and those too old to keep one by one."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vitrine.functions.dates import utc_date
from vitrine.operators import gold
from vitrine.operators.cleaning import clean_offers
from vitrine.sources.folders import MERGED, RETIRED, WITHDRAWN, Folder, finish_stopped_runs, new_run, replace_files
from vitrine.sources.layers import GOLD_COLUMNS, bronze_schema, read_folder, read_silver, silver_schema

KEEP_DAYS = 30
PRICE_COUNTS = "term string, price decimal(18,2), offers bigint, first_offer_id bigint, first_store string, last_day date"


def withdraw_offers(spark: SparkSession, path: str, schema: StructType, store: str, since: dt.datetime, until: dt.datetime) -> None:
    """Move a store's rows with ``since`` <= observed_at < ``until`` from a layer to the hidden folder ``_withdrawn`` in it.

    The layer is partitioned by ``observed_date``. Only files that hold such rows
    are rewritten; without any, nothing changes. Both times need a time zone.
    """
    folder = Folder(spark, path)
    finish_stopped_runs(folder)
    days = [time.astimezone(dt.timezone.utc).date() for time in (since, until)]
    bad = (F.col("store") == store) & (F.col("observed_at") >= F.lit(since)) & (F.col("observed_at") < F.lit(until))
    stored = read_folder(spark, path, schema).where(F.col("observed_date").between(*map(F.lit, days)))
    place = F.concat(F.lit("observed_date="), F.col("observed_date").cast("string")), F.col("_metadata.file_name")
    touched = [tuple(row) for row in stored.where(bad).select(*place).distinct().collect()] if folder.files("observed_date=*") else []
    if not touched:
        return
    run = new_run()
    rows = spark.read.schema(schema).option("basePath", folder.path).parquet(*[f"{folder.path}/{part}/{name}" for part, name in touched])
    is_bad = F.coalesce(bad, F.lit(False))
    rows.where(~is_bad).write.partitionBy("observed_date").parquet(f"{folder.path}/{run}/{MERGED}")
    rows.where(is_bad).write.partitionBy("observed_date").parquet(f"{folder.path}/{run}/{WITHDRAWN}")
    replace_files(folder, run, touched)


def read_withdrawn(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The rows that were withdrawn from the layer at ``path``, as they were stored."""
    return read_folder(spark, f"{path.rstrip('/')}/{WITHDRAWN}", schema)


def replace_gold_from(days: DataFrame, path: str, first_day: dt.date) -> None:
    """Replace all gold rows dated ``first_day`` or later by those in ``days``; dates that it lacks become empty."""
    folder = Folder(days.sparkSession, path)
    finish_stopped_runs(folder)
    run = new_run()
    rows = days.where(F.col("snapshot_date") >= F.lit(first_day)).select(*GOLD_COLUMNS)
    rows.repartition("snapshot_date").write.partitionBy("snapshot_date").parquet(f"{folder.path}/{run}/{MERGED}")
    first = f"snapshot_date={first_day.isoformat()}"
    replace_files(folder, run, [(part, name) for part, name, _ in folder.files("snapshot_date=*/*.parquet") if part >= first])


def withdraw_round(
    spark: SparkSession, bronze: str, silver: str, gold_path: str, store: str, since: dt.datetime, until: dt.datetime
) -> None:
    """Take a store's offers of a time span out of all three layers; after a stop midway, call it again.

    Gold is cumulative, so every day from that of ``since`` on is summed up anew.
    """
    withdraw_offers(spark, bronze, bronze_schema(), store, since, until)
    withdraw_offers(spark, silver, silver_schema(), store, since, until)
    days = gold.backfill_gold(read_silver(spark, silver))
    replace_gold_from(days, gold_path, since.astimezone(dt.timezone.utc).date())


def retire_old_bronze(spark: SparkSession, path: str, keep_days: int = KEEP_DAYS) -> None:
    """Replace the bronze offers of dates more than ``keep_days`` before the latest by counts per term and price.

    The counts hold what gold needs of the offers that cleaning keeps. Each run
    adds its own; ``read_retired_prices`` sums them up. Rows without an
    observation time have no age and stay.
    """
    folder = Folder(spark, path)
    finish_stopped_runs(folder)
    files = [(part, name) for part, name, _ in folder.files("observed_date=[0-9]*/*.parquet")]
    if not files:
        return
    latest = dt.date.fromisoformat(max(files)[0].removeprefix("observed_date="))
    limit = f"observed_date={(latest - dt.timedelta(days=keep_days)).isoformat()}"
    old = [(part, name) for part, name in files if part < limit]
    if not old:
        return
    run = new_run()
    parts = sorted({f"{folder.path}/{part}" for part, _ in old})
    bronze = spark.read.schema(bronze_schema()).option("basePath", folder.path).parquet(*parts)
    offers = gold.termed(clean_offers(bronze, dt.datetime.now(dt.timezone.utc)))
    counts = offers.groupBy("term", "price").agg(
        F.count(F.lit(1)).alias("offers"),
        F.min(F.struct("offer_id", "store")).alias("first"),
        F.max(utc_date("observed_at")).alias("last_day"),
    )
    kept = counts.select("term", "price", "offers", F.col("first.offer_id").alias("first_offer_id"), F.col("first.store").alias("first_store"), "last_day")
    kept.write.parquet(f"{folder.path}/{run}/{RETIRED}/{limit.replace('observed_date', 'before')}")
    replace_files(folder, run, old)


def read_retired_prices(spark: SparkSession, path: str) -> DataFrame:
    """One row per term and price of all retired offers: their number, the first of them, and the last day of any."""
    schema = StructType.fromDDL(PRICE_COUNTS)
    counts = read_folder(spark, f"{path.rstrip('/')}/{RETIRED}", schema).select(*schema.names)
    summed = counts.groupBy("term", "price").agg(
        F.sum("offers").alias("offers"), F.min(F.struct("first_offer_id", "first_store")).alias("first"), F.max("last_day").alias("last_day")
    )
    return summed.select("term", "price", "offers", "first.*", "last_day")


def snapshot_with_retired(silver: DataFrame, retired: DataFrame) -> DataFrame:
    """The gold rows of the latest date from the offers still kept and the price counts of retired ones."""
    first = F.struct(F.col("first_offer_id").alias("offer_id"), F.col("first_store").alias("store"))
    both = gold.price_histogram(gold.termed(silver), ["term"]).unionByName(
        retired.select("term", "price", F.col("offers").alias("cnt"), first.alias("first"))
    )
    days = [gold.latest_date(silver), retired.agg(F.max("last_day")).first()[0]]
    day = max((d for d in days if d), default=dt.date(1970, 1, 1))
    return gold.snapshot_of_prices(both.groupBy("term", "price").agg(F.sum("cnt").alias("cnt"), F.min("first").alias("first")), day)

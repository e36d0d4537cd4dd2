"""Jobs that read and write the layers: bronze, silver, gold, own-price ledger, alert outbox and reports.

Each job writes into a new folder below the shared root (``spark.checkpoint.dir``)
and returns what it wrote, read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from vitrine import schemas
from vitrine.functions.dates import utc_date
from vitrine.operators import cleaning, extraction, gold, market, pricing
from vitrine.plans.common import now_utc, silver_of
from vitrine.session import new_work_dir, saved
from vitrine.sources import compaction, layers, reports, snapshots, validation, withdrawal
from vitrine.sources.tables import Inputs, table_path


def read_bronze_validated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze rows with their declared schema plus the observation date; invalid rows are quarantined.

    Rows with a NULL offer_id, store or observed_at, or with a value that its
    column's declared type can't hold unchanged, go to a quarantine folder with
    the raw row as JSON and the reasons.
    """
    stored = spark.read.parquet(table_path(data_dir, "bronze_offers"))
    reason = F.concat_ws(",", validation.faults(stored, schemas.BRONZE, validation.REQUIRED))
    stored.where(reason != "").select(validation.raw_json(stored).alias("raw"), reason.alias("reason")).write.parquet(
        new_work_dir(spark, "bronze-quarantine")
    )
    values = validation.strict_values(stored, schemas.BRONZE)
    return stored.where(reason == "").select(*values).withColumn("observed_date", utc_date("observed_at"))


def import_json_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offers of exported JSON snapshot files; files that are not valid JSON go to a quarantine folder."""
    snaps = Inputs(spark, data_dir).json_snapshots()
    snapshots.quarantined_snapshots(snaps).write.parquet(new_work_dir(spark, "snapshot-quarantine"))
    return snapshots.import_json_snapshots(snaps)


def conform_silver_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offer rows of the JSON snapshots, their legacy column names mapped to the standard ones."""
    raw = snapshots.snapshot_elements(Inputs(spark, data_dir).json_snapshots())
    return cleaning.conform_columns(raw)


def append_bronze(spark: SparkSession, data_dir: str, run_ts: dt.datetime | None = None) -> DataFrame:
    """Copy bronze into a new folder, append the offers extracted from the captured cards, read it back."""
    inputs = Inputs(spark, data_dir)
    path = new_work_dir(spark, "bronze")
    layers.write_bronze(inputs.bronze(), path, "overwrite")
    offers = extraction.collect_offers(inputs.cards(), inputs.stores())
    layers.append_bronze(offers, path, run_ts or now_utc())
    return layers.read_bronze(spark, path).select(*layers.BRONZE_COLUMNS)


def compact_bronze(spark: SparkSession, data_dir: str, target_bytes: int = compaction.TARGET_BYTES) -> DataFrame:
    """Bronze read back after its small files were merged.

    The folder is filled with the files that one append a load date leaves, so
    that late offers are small files in old dates.
    """
    path = new_work_dir(spark, "bronze")
    bronze = Inputs(spark, data_dir).bronze().withColumn("observed_date", utc_date("observed_at"))
    loads = bronze.repartition(utc_date("loaded_at")).sortWithinPartitions(utc_date("loaded_at"))
    loads.write.partitionBy("observed_date").parquet(path)
    compaction.compact_bronze(spark, path, target_bytes)
    return layers.read_bronze(spark, path)


FAULTY_STORE = "Praça Aurora"
FAULTY_FROM, FAULTY_UNTIL = (dt.datetime(2026, 2, day, tzinfo=dt.timezone.utc) for day in (10, 11))


def withdraw_bad_round(
    spark: SparkSession,
    data_dir: str,
    store: str = FAULTY_STORE,
    since: dt.datetime = FAULTY_FROM,
    until: dt.datetime = FAULTY_UNTIL,
) -> DataFrame:
    """The gold history after a faulty collector's offers were taken out of bronze, silver and gold.

    Bronze is filled by date from where its rows lie, without a shuffle.
    """
    bronze, silver, gold_path = (new_work_dir(spark, layer) for layer in ("bronze", "silver", "gold"))
    layers.fill_bronze(Inputs(spark, data_dir).bronze(), bronze)
    layers.refresh_silver(layers.read_bronze(spark, bronze), silver, now_utc())
    layers.replace_gold_days(gold.backfill_gold(layers.read_silver(spark, silver)), gold_path)
    withdrawal.withdraw_round(spark, bronze, silver, gold_path, store, since, until)
    return layers.read_gold(spark, gold_path)


def retire_old_bronze(spark: SparkSession, data_dir: str, keep_days: int = withdrawal.KEEP_DAYS) -> DataFrame:
    """The price counts that took the place of old bronze offers; the latest gold is written from them and the rest."""
    path = new_work_dir(spark, "bronze")
    layers.write_bronze(Inputs(spark, data_dir).bronze(), path)
    withdrawal.retire_old_bronze(spark, path, keep_days)
    retired = withdrawal.read_retired_prices(spark, path)
    silver = cleaning.clean_offers(layers.read_bronze(spark, path), now_utc())
    layers.replace_gold_days(withdrawal.snapshot_with_retired(silver, retired), new_work_dir(spark, "gold"))
    return retired.drop("last_day")


def refresh_silver(spark: SparkSession, data_dir: str, run_ts: dt.datetime | None = None) -> DataFrame:
    """Rebuild the silver folder from all of bronze and read it back."""
    path = new_work_dir(spark, "silver")
    layers.refresh_silver(Inputs(spark, data_dir).bronze(), path, run_ts or now_utc())
    return layers.read_silver(spark, path)


def replace_gold_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write gold for every date of the data into an empty folder, write the last date again, read back.

    All dates are written by one job (each date is its own partition, so this
    equals writing them one by one), then the last date is rewritten to show a
    retry leaves the folder unchanged.
    """
    silver = silver_of(spark, data_dir)
    path = new_work_dir(spark, "gold")
    layers.replace_gold_days(gold.backfill_gold(silver), path)
    layers.replace_gold_days(gold.gold_snapshot(silver), path)
    return layers.read_gold(spark, path)


def backfill_gold_with_archive(spark: SparkSession, data_dir: str, run_ts: dt.datetime | None = None) -> DataFrame:
    """The gold history of bronze and the exported JSON snapshots together, written by day and read back.

    The snapshots are imported twice, which adds them once.
    """
    inputs = Inputs(spark, data_dir)
    silver_path, gold_path = new_work_dir(spark, "silver"), new_work_dir(spark, "gold")
    run_ts = run_ts or now_utc()
    layers.refresh_silver(inputs.bronze(), silver_path, run_ts)
    for _ in range(2):
        layers.import_archive(inputs.json_snapshots(), silver_path, run_ts)
    snapshots.quarantined_snapshots(inputs.json_snapshots()).write.parquet(new_work_dir(spark, "snapshot-quarantine"))
    offers = layers.read_silver_with_archive(spark, silver_path)
    layers.replace_gold_days(gold.backfill_gold(offers, tie=layers.ARCHIVE_LAST), gold_path)
    return layers.read_gold(spark, gold_path)


def record_own_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the own-price updates to an empty ledger twice and read it back in update order."""
    updates = Inputs(spark, data_dir).own_prices()
    path = new_work_dir(spark, "own-prices")
    layers.record_own_prices(updates, path)
    layers.record_own_prices(updates, path)
    return layers.read_ledger(spark, path).orderBy("update_seq")


def write_alert_outbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the current alerts as run 'r1', again as 'r1', then as 'r2'; read the outbox back."""
    daily = gold.daily_prices(silver_of(spark, data_dir))
    latest = gold.snapshot_from_daily(daily, gold.last_priced_day(daily))
    ledger = pricing.current_own_prices(Inputs(spark, data_dir).own_prices())
    alerts = saved(pricing.price_alerts(pricing.attach_own_price(latest, ledger)), "alerts")
    path = new_work_dir(spark, "outbox")
    for run_id in ("r1", "r1", "r2"):
        layers.write_alert_outbox(pricing.outbox_rows(alerts, run_id), path, run_id)
    return layers.read_outbox(spark, path)


ANALYSIS_REPORT_COLUMNS = ["term", "observed_at", "product_name", "store", "price", "offer_id"]
MARKET_REPORT_COLUMNS = ["term", "offer_id", "product_name", "price", "store", "url", "observed_at"]
# Copies of an offer share its price too.
COPIES_SHARE = (*cleaning.OFFER_IDENTITY, "price")


def _report_schema(columns):
    fields = {f.name: f for f in schemas.SILVER.fields}
    return StructType([fields[c] for c in columns])


def export_analysis_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """In-range offers per term, newest first, written as one CSV folder per term and read back."""
    sightings = cleaning.priced_sightings(Inputs(spark, data_dir).bronze())
    rows = gold.termed(market.filter_price_range(sightings)).select(*ANALYSIS_REPORT_COLUMNS)
    path = new_work_dir(spark, "analysis-report")
    order = [F.col("observed_at").desc(), F.col("offer_id")]
    reports.write_term_report(rows, path, order, COPIES_SHARE)
    return reports.read_sorted_term_report(spark, path, _report_schema(ANALYSIS_REPORT_COLUMNS), order)


def export_market_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """All cleaned offers per term with links, cheapest first, written as one CSV folder per term and read back."""
    rows = gold.termed(cleaning.priced_sightings(Inputs(spark, data_dir).bronze())).select(*MARKET_REPORT_COLUMNS)
    path = new_work_dir(spark, "market-report")
    order = ["price", "offer_id"]
    reports.write_term_report(rows, path, order, COPIES_SHARE)
    return reports.read_sorted_term_report(spark, path, _report_schema(MARKET_REPORT_COLUMNS), order)


def end_of_day(day: dt.date) -> dt.datetime:
    return dt.datetime(day.year, day.month, day.day, 23, 59, 59, 999999, tzinfo=dt.timezone.utc)


def merge_silver_increment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge bronze into silver batch by batch (one batch per UTC load date) and read the result.

    Silver is kept merge-on-read: every batch is written as its own partition
    of cleaned rows, and reading resolves each offer_id to its row from the
    latest batch. Rerunning a batch overwrites only its own partition, so it
    changes nothing. All load dates are written by one job, each batch's
    processed_at being the end of its load date; the last batch is then
    rerun to show the merge is idempotent.
    """
    bronze = Inputs(spark, data_dir).bronze().withColumn("batch_date", utc_date("loaded_at"))
    path = new_work_dir(spark, "silver-increments")
    write_increments(bronze, path)
    last = bronze.agg(F.max("batch_date")).first()[0]
    if last is not None:
        write_increments(bronze.where(F.col("batch_date") == F.lit(last)), path)
    return read_merged_silver(spark, path)


def write_increments(bronze_batches: DataFrame, path: str) -> None:
    """Clean each load-date batch and write it over its own partition of the increments folder."""
    # The last microsecond of the load date in UTC, independent of the session time zone.
    run_ts = F.timestamp_micros(F.unix_date(F.date_add("batch_date", 1)).cast("long") * 86_400_000_000 - 1)
    parsed = cleaning.clean_offers(bronze_batches.drop("processed_at"), dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc))
    batch_of = bronze_batches.select("offer_id", "batch_date").distinct()
    rows = parsed.drop("processed_at").join(batch_of, "offer_id").withColumn("processed_at", run_ts)
    (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_date")
        .parquet(path)
    )


def read_merged_silver(spark: SparkSession, path: str) -> DataFrame:
    """Silver as merged so far: per offer_id, the row of its latest batch."""
    schema = StructType(list(schemas.SILVER.fields) + [StructField("batch_date", DateType(), True)])
    increments = layers.read_folder(spark, path, schema)
    return gold.latest_rows(increments, "offer_id", "batch_date").select(*layers.SILVER_COLUMNS)


def run_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts per refresh stage: cards, offers, bronze and silver by store; gold and alerts overall."""
    inputs = Inputs(spark, data_dir)
    cards, stores, bronze = inputs.cards(), inputs.stores(), inputs.bronze()
    silver = cleaning.clean_offers(bronze, now_utc())
    snapshot = gold.gold_snapshot(silver)
    alerts = pricing.price_alerts(pricing.attach_own_price(snapshot, pricing.current_own_prices(inputs.own_prices())))

    def by_store(stage: str, rows: DataFrame) -> DataFrame:
        return rows.groupBy("store").agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(stage).alias("stage"), "store", "rows"
        )

    def overall(stage: str, rows: DataFrame) -> DataFrame:
        return rows.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(stage).alias("stage"), F.lit(None).cast("string").alias("store"), "rows"
        )

    return (
        by_store("cards", cards.select("fetch_id", "card_pos", "store").distinct())
        .unionByName(by_store("offers", extraction.collect_offers(cards, stores)))
        .unionByName(by_store("bronze", bronze.select("offer_id", "store").distinct()))
        .unionByName(by_store("silver", silver))
        .unionByName(overall("gold", snapshot))
        .unionByName(overall("alerts", alerts))
    )

"""End-to-end jobs: on-demand collection of a term, the scheduled refresh round, the alert job,
the pricing review and the market analysis bundle.

Each job works on its own copy of the layers in a new folder below the shared
root, starting from the given tables, and returns what it wrote, read back.
"""

from __future__ import annotations

import datetime as dt
import logging
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine import schemas
from vitrine.functions.dates import to_date
from vitrine.operators import cleaning, extraction, gold, market, pricing
from vitrine.plans.common import now_utc
from vitrine.session import new_work_dir, saved
from vitrine.sources import layers, reports
from vitrine.sources.tables import Inputs

log = logging.getLogger(__name__)


class Layers:
    """Folders of one deployment's layers below ``root``: bronze, silver, gold, own-price ledger,
    alert outbox and stage counts. Production jobs point this at the live root."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.bronze_path = f"{self.root}/bronze"
        self.silver_path = f"{self.root}/silver"
        self.gold_path = f"{self.root}/gold"
        self.ledger_path = f"{self.root}/own_prices"
        self.outbox_path = f"{self.root}/outbox"
        self.counts_path = f"{self.root}/run_counts"

    def bronze(self) -> DataFrame:
        return layers.read_bronze(self.spark, self.bronze_path).select(*layers.BRONZE_COLUMNS)

    def silver(self) -> DataFrame:
        return layers.read_silver(self.spark, self.silver_path)

    def gold(self) -> DataFrame:
        return layers.read_gold(self.spark, self.gold_path)

    def ledger(self) -> DataFrame:
        return layers.read_ledger(self.spark, self.ledger_path)

    def outbox(self) -> DataFrame:
        return layers.read_outbox(self.spark, self.outbox_path)


class Workspace(Layers):
    """Layers in a new folder below the shared root, seeded from a folder of input tables."""

    def __init__(self, spark: SparkSession, data_dir: str, purpose: str):
        super().__init__(spark, new_work_dir(spark, purpose))
        self.inputs = Inputs(spark, data_dir)

    def seed_bronze(self) -> None:
        layers.fill_bronze(self.inputs.bronze(), self.bronze_path)

    def seed_ledger(self) -> None:
        layers.record_own_prices(self.inputs.own_prices(), self.ledger_path)


def _latest_capture_time(cards: DataFrame):
    return cards.agg(F.max("observed_at")).first()[0]


def busiest_term(cards: DataFrame) -> str | None:
    """The term with the most captured cards (ties to the lowest text)."""
    row = cards.groupBy("term").count().orderBy(F.desc("count"), "term").first()
    return None if row is None else row["term"]


def collect_term(
    lay: Layers, cards: DataFrame, profiles: DataFrame, term: str, stores: list[str] | None, run_ts: dt.datetime
) -> DataFrame:
    """Collect one term from the chosen stores into bronze, rebuild silver, replace the run date's gold.

    Returns the gold rows written for the run date (every term).
    """
    offers = extraction.collect_offers(cards.where(F.col("term") == F.lit(term)), profiles)
    if stores is not None:
        offers = offers.where(F.col("store").isin(list(stores)))
    layers.append_bronze(offers, lay.bronze_path, run_ts)
    layers.refresh_silver(lay.bronze(), lay.silver_path, run_ts)
    day = to_date(run_ts)
    layers.replace_gold_days(gold.gold_snapshot(lay.silver(), day), lay.gold_path)
    return lay.gold().where(F.col("snapshot_date") == F.lit(day))


def collect_term_to_gold(
    spark: SparkSession,
    data_dir: str,
    term: str | None = None,
    stores: list[str] | None = None,
    run_ts: dt.datetime | None = None,
) -> DataFrame:
    """On-demand collection of one term over a workspace seeded from the input tables.

    Defaults: the term with the most captured cards, all enabled stores, and
    the time of the latest captured card as the run time.
    """
    ws = Workspace(spark, data_dir, "collect-term")
    cards, profiles = ws.inputs.cards(), ws.inputs.stores()
    term = term if term is not None else busiest_term(cards)
    run_ts = run_ts or _latest_capture_time(cards) or now_utc()
    ws.seed_bronze()
    return collect_term(ws, cards, profiles, term, stores, run_ts)


def stage_counts(cards: DataFrame, offers: DataFrame, bronze: DataFrame, silver: DataFrame, gold_rows: DataFrame, alerts: DataFrame) -> DataFrame:
    """Row counts per refresh stage, by store where it applies."""

    def by_store(stage: str, rows: DataFrame) -> DataFrame:
        return rows.groupBy("store").agg(F.count(F.lit(1)).alias("rows")).select(F.lit(stage).alias("stage"), "store", "rows")

    def overall(stage: str, rows: DataFrame) -> DataFrame:
        return rows.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(stage).alias("stage"), F.lit(None).cast("string").alias("store"), "rows"
        )

    return (
        by_store("cards", cards.select("fetch_id", "card_pos", "store").distinct())
        .unionByName(by_store("offers", offers))
        .unionByName(by_store("bronze", bronze.select("offer_id", "store").distinct()))
        .unionByName(by_store("silver", silver))
        .unionByName(overall("gold", gold_rows))
        .unionByName(overall("alerts", alerts))
    )


def refresh_round(lay: Layers, cards: DataFrame, profiles: DataFrame, run_id: str, run_ts: dt.datetime) -> DataFrame:
    """One scheduled round over existing layers; returns the outbox rows of ``run_id``.

    Tracked terms are those of gold before the round (the terms of silver);
    with none the round does nothing. Offers of tracked terms from enabled
    stores are appended to bronze, silver is rebuilt, the run date's gold
    replaced, alerts raised with own prices carried forward and written under
    ``run_id``, and the stage counts written next to the outbox.
    """
    spark = lay.spark
    # Copies of an offer share its term, so they need not be collapsed to list the terms.
    tracked = saved(gold.tracked_terms(cleaning.priced_sightings(lay.bronze())), "tracked-terms")
    if tracked.isEmpty():
        return spark.createDataFrame([], schemas.ALERTS)
    offers = extraction.collect_offers(cards.join(tracked, "term", "left_semi"), profiles)
    first_id = layers.append_bronze(offers, lay.bronze_path, run_ts)
    layers.refresh_silver(lay.bronze(), lay.silver_path, run_ts)
    day = to_date(run_ts)
    layers.replace_gold_days(gold.gold_snapshot(lay.silver(), day), lay.gold_path)
    todays_gold = lay.gold().where(F.col("snapshot_date") == F.lit(day))
    ledger = pricing.current_own_prices(lay.ledger())
    alerts = pricing.price_alerts(pricing.attach_own_price(todays_gold, ledger))
    layers.write_alert_outbox(pricing.outbox_rows(alerts, run_id), lay.outbox_path, run_id)
    # The round's offers are the bronze rows from first_id on; Parquet statistics
    # skip every earlier file, so counting them does not extract the cards again.
    appended = lay.bronze().where(F.col("offer_id") >= F.lit(first_id))
    written_alerts = lay.outbox().where(F.col("run_id") == F.lit(run_id))
    counts = stage_counts(cards, appended, lay.bronze(), lay.silver(), todays_gold, written_alerts)
    counts.withColumn("run_id", F.lit(run_id)).write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).partitionBy("run_id").parquet(lay.counts_path)
    return lay.outbox().where(F.col("run_id") == F.lit(run_id))


def scheduled_refresh_round(
    spark: SparkSession, data_dir: str, run_id: str | None = None, run_ts: dt.datetime | None = None
) -> DataFrame:
    """One scheduled round over a workspace seeded from the input tables.

    Defaults: the time of the latest captured card as the run time, and a
    run id derived from it. Rerunning with the same run id replaces that
    run's alerts.
    """
    ws = Workspace(spark, data_dir, "refresh-round")
    cards, profiles = ws.inputs.cards(), ws.inputs.stores()
    run_ts = run_ts or _latest_capture_time(cards) or now_utc()
    run_id = run_id or f"round-{run_ts:%Y%m%dT%H%M%S}"
    ws.seed_bronze()
    ws.seed_ledger()
    return refresh_round(ws, cards, profiles, run_id, run_ts)


def raise_alerts(gold_rows: DataFrame, ledger: DataFrame, outbox_path: str, run_id: str) -> int:
    """Alerts on each term's latest gold row (own price carried forward), written under ``run_id``.

    Returns the number of alerts written. A run without alerts replaces those of an earlier try.
    """
    alerts = pricing.price_alerts(pricing.latest_priced(gold_rows, ledger))
    layers.write_alert_outbox(pricing.outbox_rows(alerts, run_id), outbox_path, run_id)
    written = layers.read_outbox(gold_rows.sparkSession, outbox_path)
    count = written.where(F.col("run_id") == F.lit(run_id)).count()
    log.info("alert run %s wrote %d alerts", run_id, count)
    return count


def alert_run(lay: Layers, run_id: str) -> DataFrame:
    """The alert job over existing layers: gold and the ledger in, the outbox partition of ``run_id`` out."""
    ledger = pricing.current_own_prices(lay.ledger())
    raise_alerts(lay.gold(), ledger, lay.outbox_path, run_id)
    return lay.outbox().where(F.col("run_id") == F.lit(run_id))


def alert_check_run(spark: SparkSession, data_dir: str, run_id: str = "alert-check") -> DataFrame:
    """The alert job alone over a workspace whose gold and ledger come from the input tables.

    Each term's latest gold row equals the snapshot at the latest date, so
    only that day is summarised into the workspace's gold.
    """
    ws = Workspace(spark, data_dir, "alert-check")
    silver = cleaning.clean_offers(ws.inputs.bronze(), now_utc())
    layers.replace_gold_days(gold.gold_snapshot(silver), ws.gold_path)
    ws.seed_ledger()
    return alert_run(ws, run_id)


def review_prices(lay: Layers, latest_gold: DataFrame, updates: list[tuple[str, object]] | None) -> DataFrame:
    """Record own-price updates for the latest gold date in the ledger, then rate every term."""
    spark = lay.spark
    if updates:
        day = latest_gold.agg(F.max("snapshot_date")).first()[0]
        top = lay.ledger().agg(F.max("update_seq")).first()[0] or 0
        entered = now_utc()
        rows = [
            (term, day, None if price is None else Decimal(str(price)), int(top) + 1 + i, entered)
            for i, (term, price) in enumerate(updates)
        ]
        batch = spark.createDataFrame(rows, schemas.OWN_PRICES)
        layers.record_own_prices(batch, lay.ledger_path)
    ledger = pricing.current_own_prices(lay.ledger())
    return pricing.competitiveness_matrix(pricing.attach_own_price(latest_gold, ledger))


def pricing_review_matrix(
    spark: SparkSession, data_dir: str, updates: list[tuple[str, object]] | None = None
) -> DataFrame:
    """The pricing review over a workspace ledger seeded from the input tables.

    ``updates`` are (term, price) pairs in entry order; each gets an
    update_seq above every stored one. Without updates the result is the plain
    competitiveness matrix.
    """
    ws = Workspace(spark, data_dir, "pricing-review")
    ws.seed_ledger()
    latest = gold.gold_snapshot(cleaning.clean_offers(ws.inputs.bronze(), now_utc()))
    return review_prices(ws, latest, updates)


def market_analysis_bundle(spark: SparkSession, data_dir: str) -> DataFrame:
    """The market analysis for all terms from one read of the offers.

    Silver is written once to the shared folder and every view reads that
    table: KPIs, price series, store minima and dispersion are written next to
    it, the analysis report as CSV per term. Returns one row per term with its
    headline numbers, quartiles and the size of each view.
    """
    ws = Workspace(spark, data_dir, "market-bundle")
    layers.refresh_silver(ws.inputs.bronze(), ws.silver_path, now_utc())
    silver = ws.silver()
    kpis = market.market_kpis(gold.gold_snapshot(silver), silver)
    series = market.price_series(silver)
    minima = market.store_min_price(silver)
    spread = market.price_dispersion(gold.termed(silver), ["term"])
    report_rows = gold.termed(market.filter_price_range(silver)).select(
        "term", "observed_at", "product_name", "store", "price", "offer_id"
    )
    for name, view in (("kpis", kpis), ("series", series), ("store_min", minima), ("dispersion", spread)):
        view.write.mode("overwrite").parquet(f"{ws.root}/{name}")
    reports.write_term_report(report_rows, f"{ws.root}/report", [F.col("observed_at").desc(), F.col("offer_id")])

    def read(name: str) -> DataFrame:
        return spark.read.parquet(f"{ws.root}/{name}")

    points = read("series").groupBy("term").agg(F.count(F.lit(1)).alias("series_points"))
    stores = read("store_min").groupBy("term").agg(F.count(F.lit(1)).alias("stores_in_latest_round"))
    quartiles = read("dispersion").select("term", "q1", "q2", "q3", "outliers")
    return (
        read("kpis")
        .join(quartiles, "term", "left")
        .join(points, "term", "left")
        .join(stores, "term", "left")
        .na.fill(0, ["series_points", "stores_in_latest_round"])
    )

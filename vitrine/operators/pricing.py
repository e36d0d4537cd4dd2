"""The user's own price: ledger resolution, attaching it to gold, and the pricing rules.

All thresholds are compared in exact decimals by cross-multiplying
(``gap * 100 > mkt * 10`` rather than ``gap / mkt > 0.1``), so boundary cases
fall on the documented side.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from vitrine.functions.money import money_us
from vitrine.operators.gold import latest_rows
from vitrine.schemas import PRICE

# Rule thresholds in percent of the market's best price.
CRITICAL_PCT = 10
OPPORTUNITY_PCT = 15
OVERPRICED_PCT = 2
UNDERPRICED_PCT = 10
# Flat amount taken off the suggested raise of an underpriced offer.
RAISE_MARGIN = Decimal("10.00")
# Margin below this percentage is a warning.
MARGIN_WARNING_PCT = 15


def current_own_prices(own_prices: DataFrame) -> DataFrame:
    """The ledger resolved per exact (term, effective_date): the highest update_seq wins.

    Its price is kept even when NULL, zero or negative.
    """
    latest = F.max_by(F.struct("own_price", "update_seq"), F.col("update_seq"))
    return (
        own_prices.groupBy("term", "effective_date")
        .agg(latest.alias("_w"))
        .select("term", "effective_date", F.col("_w.own_price").alias("own_price"), F.col("_w.update_seq").alias("update_seq"))
    )


def with_entry_in_force(gold: DataFrame, ledger: DataFrame) -> DataFrame:
    """Each gold row with ``entry`` (effective_date, own_price), the latest ledger entry of its term not after its day.

    An as-of join written as one ordered pass per term over a timeline of gold
    days and ledger entries: both hold at most a few rows per term and day, so a
    term's timeline grows with the number of days, not with the offers.
    A cleared (NULL) entry ends the carry because the entry itself is kept as a struct.
    """
    gold_cols = gold.columns
    entry = F.struct("effective_date", F.col("own_price").cast(PRICE).alias("own_price"))
    days = gold.select(
        "term",
        F.col("snapshot_date").alias("_day"),
        F.lit(1).alias("_kind"),
        F.struct(*gold_cols).alias("_gold"),
        F.lit(None).cast("struct<effective_date:date,own_price:decimal(18,2)>").alias("_entry"),
    )
    entries = ledger.select(
        "term",
        F.col("effective_date").alias("_day"),
        F.lit(0).alias("_kind"),
        F.lit(None).cast(days.schema["_gold"].dataType).alias("_gold"),
        entry.alias("_entry"),
    )
    w = Window.partitionBy("term").orderBy("_day", "_kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    timeline = days.unionByName(entries).withColumn("entry", F.last("_entry", ignorenulls=True).over(w))
    return timeline.where(F.col("_kind") == 1).select(*[F.col(f"_gold.{c}").alias(c) for c in gold_cols], "entry")


def attach_own_price(gold: DataFrame, ledger: DataFrame) -> DataFrame:
    """Each gold row with the own price in force that day, carried forward from the latest entry."""
    priced = with_entry_in_force(gold, ledger)
    return priced.select(*[c for c in gold.columns if c != "own_price"], F.col("entry.own_price").alias("own_price"))


def attach_own_price_same_day(gold: DataFrame, ledger: DataFrame) -> DataFrame:
    """Each gold row with only the own price entered for that very term and day."""
    prices = ledger.select("term", F.col("effective_date").alias("snapshot_date"), "own_price")
    return gold.join(prices, ["term", "snapshot_date"], "left")


def latest_priced(gold: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per term, the newest gold row with the own price carried forward to it."""
    return latest_rows(attach_own_price(gold, ledger), "term", "snapshot_date")


def _gap() -> Column:
    return F.col("own_price") - F.col("min_price")


def competitiveness_status(own: Column, mkt: Column) -> Column:
    gap = own - mkt
    return (
        F.when(own.isNull() | (own == 0), "UNDEFINED")
        .when(gap * 100 > mkt * CRITICAL_PCT, "CRITICAL")
        .when(gap > 0, "ABOVE_MARKET")
        .when(-gap * 100 > mkt * OPPORTUNITY_PCT, "OPPORTUNITY")
        .when(gap < 0, "COMPETITIVE")
        .otherwise("ALIGNED")
    )


def competitiveness_matrix(priced: DataFrame) -> DataFrame:
    """Rate each term's own price against the market's best price."""
    return priced.select(
        "term",
        "own_price",
        "min_price",
        "cheapest_store",
        _gap().cast(PRICE).alias("gap"),
        competitiveness_status(F.col("own_price"), F.col("min_price")).alias("status"),
    )


def _round_half_up_tenths(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator rounded half-up (away from zero) to one decimal, exactly; denominator > 0."""
    scaled = F.abs(numerator) * 10
    tenths = F.call_function("div", scaled * 2 + denominator, denominator * 2)
    signed = F.when(numerator < 0, -tenths).otherwise(tenths)
    return (signed.cast(DecimalType(38, 0)) / 10).cast(DecimalType(18, 1))


def margin_health(priced: DataFrame) -> DataFrame:
    """Treat the own price as a cost and rate the margin left at the market's best price.

    Terms without a positive cost give no row. Thresholds use the exact margin;
    the reported percentage is rounded half-up to one decimal.
    """
    cost, mkt = F.col("own_price"), F.col("min_price")
    rows = priced.where(cost.isNotNull() & (cost > 0))
    margin = _round_half_up_tenths((mkt - cost) * 100, cost)
    status = (
        F.when(mkt < cost, "CRITICAL")
        .when((mkt - cost) * 100 < cost * MARGIN_WARNING_PCT, "WARNING")
        .otherwise("OK")
    )
    color = F.when(status == "CRITICAL", "red").when(status == "WARNING", "orange").otherwise("green")
    shortfall = F.when(mkt < cost, (cost - mkt).cast(PRICE))
    message = F.when(
        mkt < cost,
        F.concat(F.lit("Market best price is below your cost by "), shortfall.cast("string"), F.lit(".")),
    ).otherwise(F.concat(F.lit("Margin at the market's best price: "), margin.cast("string"), F.lit("%.")))
    return rows.select(
        "term",
        F.col("own_price").alias("cost"),
        "min_price",
        margin.alias("margin_pct"),
        status.alias("status"),
        color.alias("color"),
        shortfall.alias("shortfall"),
        message.alias("message"),
    )


def alert_kind(own: Column, mkt: Column) -> Column:
    """OVERPRICED, UNDERPRICED or NULL, from the own price and the market's best."""
    gap = own - mkt
    return (
        F.when(own.isNull() | (own == 0), None)
        .when(gap * 100 > mkt * OVERPRICED_PCT, "OVERPRICED")
        .when(-gap * 100 > mkt * UNDERPRICED_PCT, "UNDERPRICED")
    )


def suggested_change(own: Column, mkt: Column, raise_margin: Decimal = RAISE_MARGIN) -> Column:
    """By how much to lower an overpriced or raise an underpriced own price; NULL without an alert."""
    kind = alert_kind(own, mkt)
    return F.when(kind == "OVERPRICED", own - mkt).when(kind == "UNDERPRICED", mkt - own - F.lit(raise_margin)).cast(PRICE)


def alerts_on_rows(priced: DataFrame, raise_margin: Decimal = RAISE_MARGIN) -> DataFrame:
    """Repricing alerts for any set of priced gold rows: overpriced or underpriced, else no row."""
    own, mkt = F.col("own_price"), F.col("min_price")
    return priced.select(
        "term",
        "snapshot_date",
        alert_kind(own, mkt).alias("kind"),
        "own_price",
        "min_price",
        "cheapest_store",
        suggested_change(own, mkt, raise_margin).alias("suggested_change"),
    ).where(F.col("kind").isNotNull())


def simulate_repricing(gold: DataFrame, ledger: DataFrame, raise_margin: Decimal = RAISE_MARGIN) -> DataFrame:
    """Each term's own price day by day, had every alert's suggestion been followed at once.

    A day starts with the latest ledger price entered for it or a day since the
    previous snapshot, whatever that price is, and otherwise with the price that
    the previous day ended with. A term is folded over its days, of which it has
    one row each; the days after a new ledger price don't depend on those before,
    so each such stretch is a group of its own.
    """
    by_day = Window.partitionBy("term").orderBy("snapshot_date")
    previous = F.lag("snapshot_date").over(by_day)
    entered = F.col("entry").isNotNull() & (previous.isNull() | (F.col("entry.effective_date") > previous))
    days = (
        with_entry_in_force(gold.select("term", "snapshot_date", "min_price"), ledger)
        .withColumn("entered", entered)
        .withColumn("stretch", F.count_if("entered").over(by_day))
    )
    stretches = days.groupBy("term", "stretch").agg(
        F.array_sort(F.collect_list(F.struct("snapshot_date", "min_price"))).alias("days"),
        F.max_by("entry.own_price", F.when(F.col("entered"), 1)).alias("entered_price"),
    )
    step = "array<struct<snapshot_date:date,min_price:decimal(18,2),own_price:decimal(18,2),new_price:decimal(18,2)>>"

    def follow(done: Column, day: Column) -> Column:
        own = F.when(F.size(done) == 0, F.col("entered_price")).otherwise(F.try_element_at(done, F.lit(-1))["new_price"])
        mkt = day["min_price"]
        change = suggested_change(own, mkt, raise_margin)
        new = F.when(alert_kind(own, mkt) == "OVERPRICED", own - change).when(alert_kind(own, mkt) == "UNDERPRICED", own + change).otherwise(own)
        row = F.struct(day["snapshot_date"].alias("snapshot_date"), mkt.alias("min_price"), own.alias("own_price"), new.cast(PRICE).alias("new_price"))
        return F.concat(done, F.array(row)).cast(step)

    folded = stretches.select("term", F.inline(F.aggregate("days", F.array().cast(step), follow)))
    own, mkt = F.col("own_price"), F.col("min_price")
    return folded.select(
        "term",
        "snapshot_date",
        "min_price",
        "own_price",
        alert_kind(own, mkt).alias("kind"),
        suggested_change(own, mkt, raise_margin).alias("suggested_change"),
        "new_price",
    )


def price_alerts(priced_latest: DataFrame, raise_margin: Decimal = RAISE_MARGIN) -> DataFrame:
    """Alerts on each term's latest priced gold row."""
    return alerts_on_rows(priced_latest, raise_margin)


HEADLINES = {
    "OVERPRICED": "Price alert: you are above the market",
    "UNDERPRICED": "Price alert: room to raise your price",
}


def alert_message() -> Column:
    """The readable text of an alert row, with the amounts written as 'R$ 1,234.56'."""
    headline = F.when(F.col("kind") == "OVERPRICED", HEADLINES["OVERPRICED"]).otherwise(HEADLINES["UNDERPRICED"])
    action = F.when(F.col("kind") == "OVERPRICED", "lower it by ").otherwise("raise it by up to ")
    return F.concat(
        headline,
        F.lit("\nTerm: "),
        F.coalesce(F.col("term"), F.lit("")),
        F.lit("\nYour price: "),
        money_us("own_price"),
        F.lit("\nBest offer: "),
        F.coalesce(F.col("cheapest_store"), F.lit("")),
        F.lit(" at "),
        money_us("min_price"),
        F.lit("\nSuggestion: "),
        action,
        money_us("suggested_change"),
    )


def alert_messages(alerts: DataFrame) -> DataFrame:
    """A readable message per alert, and the amounts in it."""
    return alerts.select(
        "term",
        "kind",
        money_us("own_price").alias("own_text"),
        money_us("min_price").alias("market_text"),
        money_us("suggested_change").alias("change_text"),
        alert_message().alias("message"),
    )


def outbox_rows(alerts: DataFrame, run_id: str) -> DataFrame:
    """Alerts with their messages in the outbox shape, stamped with ``run_id``."""
    return alerts.select(
        F.lit(run_id).alias("run_id"),
        "term",
        "snapshot_date",
        "kind",
        "own_price",
        "min_price",
        "cheapest_store",
        "suggested_change",
        alert_message().alias("message"),
    )


def term_scorecard(priced_latest: DataFrame, changes: DataFrame, margins: DataFrame) -> DataFrame:
    """One card per term: best price and its change, gold mean, winning store, own cost, margin status."""
    change = changes.select("term", "snapshot_date", "change")
    status = margins.select("term", F.col("status").alias("margin_status"))
    own = F.col("own_price")
    return (
        priced_latest.join(change, ["term", "snapshot_date"], "left")
        .join(status, "term", "left")
        .select(
            "term",
            "snapshot_date",
            F.col("min_price").alias("best_price"),
            "change",
            "avg_price",
            "cheapest_store",
            F.when(own > 0, own).alias("own_cost"),
            "margin_status",
        )
    )

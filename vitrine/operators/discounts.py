"""Advertised discounts checked against the prices that were really asked before."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions.money import strict_price
from vitrine.operators.cleaning import distinct_offers
from vitrine.schemas import PRICE

_AMOUNT = r"[0-9]{1,3}(?:[.][0-9]{3})*,[0-9]{2}"
CLAIM_PATTERN = rf"De R\$ ({_AMOUNT}) por R\$ ({_AMOUNT})"
HISTORY_HOURS = 720


def claimed_price(text, which: int) -> Column:
    """The former (1) or present (2) price of the last 'De R$ ... por R$ ...' in a price text."""
    last = F.try_element_at(F.regexp_extract_all(text, F.lit(CLAIM_PATTERN), which), F.lit(-1))
    return F.translate(last, ",.", ".").try_cast(PRICE)


def audit_discount_claims(bronze: DataFrame, hours: int = HISTORY_HOURS) -> DataFrame:
    """Each offer that claims a discount, with the offers of the same link in the ``hours`` before its round.

    ``prior_low`` is their lowest price and ``genuine`` whether the claimed price
    is below it; both are NULL without such offers, as for an offer without a
    link. Offers are summed up by link and round before the window, so it holds
    one row a round however many offers a link has.
    """
    micros = F.unix_micros("observed_at")
    offers = distinct_offers(
        bronze.select(
            "offer_id",
            "term",
            "store",
            "observed_at",
            F.nullif("url", F.lit("")).alias("url"),
            strict_price("price_text").alias("price"),
            claimed_price("price_text", 1).alias("was_price"),
            claimed_price("price_text", 2).alias("now_price"),
        )
    ).where("price > 0")
    rounds = offers.where("url IS NOT NULL").groupBy("store", "url", "observed_at").agg(
        F.count(F.lit(1)).alias("n"), F.min("price").alias("low"), F.max(F.col("was_price").isNotNull()).alias("claims")
    )
    before = Window.partitionBy("store", "url").orderBy(micros).rangeBetween(-hours * 3_600_000_000, -1)
    history = (
        rounds.withColumn("sightings", F.sum("n").over(before))
        .withColumn("prior_low", F.min("low").over(before))
        .where("claims")
        .select("store", "url", "observed_at", "sightings", "prior_low")
    )
    claims = offers.where("was_price IS NOT NULL").drop("price")
    return claims.join(history, ["store", "url", "observed_at"], "left").select(
        "offer_id",
        "term",
        "store",
        "observed_at",
        "was_price",
        "now_price",
        F.coalesce("sightings", F.lit(0)).cast("bigint").alias("sightings"),
        "prior_low",
        (F.col("now_price") < F.col("prior_low")).alias("genuine"),
    )

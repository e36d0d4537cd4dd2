"""Grouping sightings of the same listing: connected components over shared links and names.

Two offers of a term are linked when they share a non-empty URL, or a store
and a normalized name. Links and names are replaced by short digests where they
are read. Offers of one name belong together, so only names are nodes of the
graph, linked where they share a URL: its size follows the number of listings,
not how often each was seen. Offers are never paired with each other, so a
key shared by many offers costs one aggregation, not all pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.functions.text import normalize_words
from vitrine.operators.components import connected_components
from vitrine.operators.gold import termed
from vitrine.session import saved


def _digest(*columns: str | Column) -> Column:
    """128 bits that stand for these values; NULL differs from empty text."""
    return F.unhex(F.md5(F.to_json(F.struct(*columns))))


def listing_keys(silver: DataFrame) -> DataFrame:
    """Per row: its offer, term and the keys that link it (``url_key`` is NULL without a URL)."""
    return termed(silver).select(
        "offer_id",
        "term",
        F.when(F.col("url") != "", _digest("term", "url")).alias("url_key"),
        _digest("term", "store", normalize_words("product_name").alias("name")).alias("name_key"),
    )


def listing_groups(silver: DataFrame) -> DataFrame:
    """One row per offer: group_id = the smallest offer_id of its component, and the component size.

    ``silver`` may hold copies of an offer; they count once.
    """
    keys = saved(listing_keys(silver).dropDuplicates(["offer_id"]), "listing-keys")
    seen = saved(
        keys.groupBy("name_key", "url_key").agg(
            F.min("offer_id").alias("first"), F.count(F.lit(1)).alias("offers"), F.min("term").alias("term")
        ),
        "listing-links",
    )
    # The first offer of a name stands for all of them.
    names = saved(
        seen.groupBy("name_key").agg(F.min("first").alias("node"), F.sum("offers").alias("offers"), F.min("term").alias("term")),
        "listing-names",
    )
    by_url = seen.where("url_key IS NOT NULL").join(names.select("name_key", "node"), "name_key").select("url_key", "node")
    lowest = by_url.groupBy("url_key").agg(F.min("node").alias("lowest"))
    links = by_url.join(lowest, "url_key").where("node != lowest").select(F.col("node").alias("a"), F.col("lowest").alias("b"))
    grouped = names.join(connected_components(links), "node", "left").withColumn("group_id", F.coalesce("component", "node"))
    sizes = grouped.groupBy("group_id").agg(F.sum("offers").alias("group_size"))
    found = saved(grouped.join(sizes, "group_id").select("name_key", "term", "group_id", "group_size"), "listing-groups")
    return keys.select("offer_id", "name_key").join(found, "name_key").select("offer_id", "term", "group_id", "group_size")


def listing_price_history(silver: DataFrame, groups: DataFrame) -> DataFrame:
    """Per listing group and UTC day: lowest price, number of sightings and of stores.

    The per-listing series behind "how did this product's price move", built
    from the groups of ``listing_groups`` joined back to the cleaned offers,
    of which ``silver`` may hold copies.
    """
    from vitrine.functions.dates import utc_date

    rows = termed(silver).select("offer_id", "price", "store", utc_date("observed_at").alias("observed_date"))
    joined = rows.dropDuplicates(["offer_id"]).join(groups.select("offer_id", "term", "group_id"), "offer_id")
    return joined.groupBy("term", "group_id", "observed_date").agg(
        F.min("price").alias("min_price"),
        F.count(F.lit(1)).alias("sightings"),
        F.count_distinct("store").alias("stores"),
    )

"""The same product across stores, matched by the words of its name.

Names match if they share a given percentage of their words. Few pairs of names
can: two different sets of n and m words have enough in common only if they
share one of the rarest words of each, so names are joined on those words and
the share is then verified. All pairs of a term are never compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.session import saved

NAME_NOT_FOUND = "Nome não detectado"
SHARED_WORDS_PCT = 90


def name_words(name) -> Column:
    """The distinct words of a name in lower case, sorted; a word is a run of letters, marks and numbers."""
    runs = F.regexp_extract_all(name, F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    return F.array_sort(F.array_distinct(F.transform(runs, lambda word: F.lower(word))))


def named_listings(offers: DataFrame) -> DataFrame:
    """(term, words, listings): per set of name words, the latest offer of each store as (store, offer_id, price).

    The latest offer is the one of the highest observed_at, then offer_id.
    Offers without a term or a word in their name belong to no listing. A set has
    at most one listing a store.
    """
    named = offers.where(F.col("term").isNotNull() & (F.col("product_name") != NAME_NOT_FOUND))
    words = named.select("term", "store", "observed_at", "offer_id", "price", name_words("product_name").alias("words"))
    latest = F.max(F.struct("observed_at", "offer_id", "price")).alias("latest")
    listings = words.where(F.size("words") > 0).groupBy("term", "words", "store").agg(latest)
    offer = F.struct("store", F.col("latest.offer_id").alias("offer_id"), F.col("latest.price").alias("price"))
    return listings.groupBy("term", "words").agg(F.collect_list(offer).alias("listings"))


def similar_names(names: DataFrame, pct: int = SHARED_WORDS_PCT) -> DataFrame:
    """(listings, others) for every ordered pair of different ``names`` (term, words, listings) of a term that match."""
    size = F.size("words")
    # A name of n words and any other differ in one of n + 1 words at least.
    long_enough = names.where(size * 100 >= (size + 1) * pct)
    words = long_enough.select("term", "words", "listings", F.explode("words").alias("word"))
    often = words.groupBy("term", "word").agg(F.count(F.lit(1)).alias("n"))
    rarest_first = F.array_sort(F.collect_list(F.struct("n", "word")))["word"]
    ranked = words.join(often, ["term", "word"]).groupBy("term", "words").agg(
        F.first("listings").alias("listings"), rarest_first.alias("ranked")
    )
    # Names that match share at least pct percent of either's words, so one of all but so many.
    needed = F.ceil(size * pct / 100).cast("int")
    indexed = saved(ranked.select("term", "words", "listings", F.slice("ranked", 1, size - needed + 1).alias("rare")), "name-index")
    one = indexed.withColumn("word", F.explode("rare"))
    other = one.select(
        "term", "word", F.col("words").alias("other_words"), F.col("listings").alias("others"), F.col("rare").alias("other_rare")
    )
    shared = F.size(F.array_intersect("words", "other_words"))
    either = size + F.size("other_words") - shared
    return (
        one.join(other, ["term", "word"])
        .where(F.col("words") != F.col("other_words"))
        # A pair that meets on several words counts on the first of them.
        .where(F.get(F.array_intersect("rare", "other_rare"), F.lit(0)) == F.col("word"))
        .where(shared * 100 >= either * pct)
        .select("listings", "others", "term")
    )


def cheaper_elsewhere(offers: DataFrame, pct: int = SHARED_WORDS_PCT) -> DataFrame:
    """Every listing that other stores have too, with the number of matches, the cheapest one and the saving there.

    ``offers`` are cleaned offers with names. Equal prices go to the lowest
    offer_id; the saving is negative if the listing itself is cheapest.
    """
    names = saved(named_listings(offers), "named-listings")
    same_name = names.select("listings", F.col("listings").alias("others"), "term")
    compared = same_name.union(similar_names(names, pct)).select("term", F.explode("listings").alias("own"), "others")
    rivals = F.filter("others", lambda other: other["store"] != F.col("own.store"))
    priced = F.transform(rivals, lambda x: F.struct(x["price"].alias("price"), x["offer_id"].alias("offer_id"), x["store"].alias("store")))
    best = (
        compared.select("term", "own", priced.alias("rivals"))
        .where(F.size("rivals") > 0)
        .groupBy("term", "own")
        .agg(F.sum(F.size("rivals")).alias("matches"), F.min(F.array_min("rivals")).alias("best"))
    )
    return best.select(
        "own.offer_id",
        "term",
        "own.store",
        "own.price",
        "matches",
        F.col("best.store").alias("best_store"),
        F.col("best.offer_id").alias("best_offer_id"),
        F.col("best.price").alias("best_price"),
        (F.col("own.price") - F.col("best.price")).cast("decimal(18,2)").alias("saving"),
    )

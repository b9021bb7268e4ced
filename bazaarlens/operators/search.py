"""Answer seed searches from the master: by keyword, store or product code.

A search service answers these for the collector; here the same questions are
answered over listings that already landed, so searches can be replayed and
compared with what the service returned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bazaarlens.operators.ranking import rank_within

# Runs of ASCII white space separate tokens and are trimmed from keys.
WHITESPACE = r"\s+"
PAGE_SIZE = 200


def tokens(text: Column) -> Column:
    """Tokens of ``text``: lower-cased, split on runs of white space, no empties."""
    parts = F.split(F.lower(text), WHITESPACE)
    return F.filter(parts, lambda t: t != F.lit(""))


def strip_ws(text: Column) -> Column:
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def seed_keywords(seeds: DataFrame) -> DataFrame:
    """Distinct keywords: seed keys of kind ``keyword`` split on commas,
    trimmed and lower-cased, empties dropped."""
    pieces = (seeds.filter(F.col("kind") == "keyword")
              .select(F.explode(F.split(F.col("search_key"), ",")).alias("piece")))
    return (pieces.select(F.lower(strip_ws(F.col("piece"))).alias("search_key"))
            .filter(F.col("search_key") != "").distinct()
            .withColumn("key_tokens", F.array_distinct(tokens(F.col("search_key")))))


def seed_keys(seeds: DataFrame, kind: str) -> DataFrame:
    """Distinct seed keys of one kind, exactly as stored."""
    return seeds.filter(F.col("kind") == kind).select("search_key").distinct()


def keyword_search(master: DataFrame, seeds: DataFrame) -> DataFrame:
    """(keyword, listing) pairs where every keyword token is a title token.

    Each listing's distinct title tokens are exploded and equi-joined to the
    keywords on the keyword's first token; the remaining tokens are checked
    with ``forall`` on the joined row. No pair is formed without a shared token.
    """
    kw = seed_keywords(seeds).withColumn("anchor", F.col("key_tokens")[0])
    titled = (master.select("url", "price", "obs_id",
                            F.array_distinct(tokens(F.col("title"))).alias("title_tokens"))
              .select("*", F.explode("title_tokens").alias("anchor")))
    matched = titled.join(kw, "anchor").filter(
        F.forall("key_tokens", lambda t: F.array_contains(F.col("title_tokens"), t)))
    return matched.select("search_key", "url", "price", "obs_id")


def store_search(master: DataFrame, seeds: DataFrame) -> DataFrame:
    """(store key, listing) pairs where the listing's store equals the key exactly."""
    keys = seed_keys(seeds, "store").withColumnRenamed("search_key", "store")
    return (master.select("store", "url", "price", "obs_id").join(keys, "store")
            .select(F.col("store").alias("search_key"), "url", "price", "obs_id"))


def upc_search(master: DataFrame, seeds: DataFrame) -> DataFrame:
    """(code key, listing) pairs where the listing's UPC or EAN equals the key.

    The listing's distinct codes are exploded and equi-joined, so a listing
    matching on both codes appears once and no OR-join is needed.
    """
    keys = seed_keys(seeds, "upc")
    codes = F.array_distinct(F.filter(F.array("upc", "ean"), lambda c: c.isNotNull()))
    exploded = master.select("url", "price", "obs_id", F.explode(codes).alias("search_key"))
    return exploded.join(keys, "search_key").select("search_key", "url", "price", "obs_id")


def price_pages(matches: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Order each key's matches by (price, url, obs_id) and cut them into pages.

    Ranks come from a distributed row number, so one very popular key is
    sorted by many tasks rather than one.
    """
    ranked = rank_within(matches, ["search_key"], ["price", "url", "obs_id"], "rank")
    return ranked.select("search_key", "url", "price", "rank",
                         (F.floor((F.col("rank") - 1) / page_size) + 1).cast("int").alias("page"))

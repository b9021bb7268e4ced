"""A stored index of listing titles, so that keyword searches don't read the titles.

Each title's tokens are sorted from rare to common. The index has an entry per
token of a listing, with the listing's more common tokens beside it. A keyword
is looked up by its rarest token alone: a listing that matches has all other
tokens of the keyword after that one. So no search reads the entries of a token
like ``the``, unless a keyword consists of such tokens only.

The order is that of the listings the index was created from, and tokens unknown
then count as rarest. Listings that come later are added in the same order, which
keeps every search exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaarlens.operators.search import seed_keywords, tokens
from bazaarlens.schemas import MASTER

BUCKETS = 32


def _bucket(token: str) -> Column:
    return F.pmod(F.hash(token), F.lit(BUCKETS)).alias("bucket")


def _title_tokens(listings: DataFrame) -> DataFrame:
    price = F.col("price").cast(MASTER["price"].dataType)
    return listings.select("url", price.alias("price"), "obs_id", F.explode(F.array_distinct(tokens(F.col("title")))).alias("token"))


def _rare_first(rows: DataFrame, keys: list[str], location: str) -> DataFrame:
    """One row per ``keys`` with ``words``, its tokens from rare to common."""
    known = rows.sparkSession.read.parquet(f"{location}/tokens")
    order = F.array_sort(F.collect_list(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "token")))
    return rows.join(known, "token", "left").groupBy(*keys).agg(order.getField("token").alias("words"))


def create(listings: DataFrame, location: str) -> None:
    """Write the index of ``listings`` (url, title, price, obs_id; a URL once) to a new folder."""
    _title_tokens(listings).groupBy("token").agg(F.count("*").alias("n")).write.parquet(f"{location}/tokens")
    add(listings, location)


def add(listings: DataFrame, location: str) -> None:
    """Add listings that the index doesn't hold yet."""
    titles = _rare_first(_title_tokens(listings), ["url", "price", "obs_id"], location)
    entries = titles.select("url", "price", "obs_id", "words", F.posexplode("words").alias("place", "token"))
    after = F.slice("words", F.col("place") + 2, F.size("words"))
    (entries.select(_bucket("token"), "token", "url", "price", "obs_id", after.alias("after"))
     .repartitionByRange("bucket", "token", "url").sortWithinPartitions("bucket", "token")
     .write.partitionBy("bucket").mode("append").parquet(f"{location}/entries"))


def search(spark: SparkSession, location: str, seeds: DataFrame) -> DataFrame:
    """(keyword, listing) pairs where every keyword token is a title token, as ``keyword_search`` finds them."""
    keywords = seed_keywords(seeds).select("search_key", F.explode("key_tokens").alias("token"))
    asked = _rare_first(keywords, ["search_key"], location).select("search_key", "words", F.col("words")[0].alias("token"))
    price = MASTER["price"].dataType.simpleString()
    entries = spark.read.schema(f"token string, url string, price {price}, obs_id long, after array<string>, bucket int")
    found = entries.parquet(f"{location}/entries").join(asked.withColumn("bucket", _bucket("token")), ["bucket", "token"])
    others = F.slice("words", 2, F.size("words"))
    return (found.filter(F.forall(others, lambda word: F.array_contains("after", word)))
            .select("search_key", "url", "price", "obs_id"))

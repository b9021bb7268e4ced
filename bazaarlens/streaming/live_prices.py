"""Prices and leads kept current while offers and scraped codes arrive in any order.

Two stored tables hold the state. ``live`` has one row per URL: its first
listing and its latest scrape outcome, either of which may still be missing.
``products`` has per UPC the count, sum and sum of squares of its listings'
prices. When a batch changes what a URL counts for, the old price is subtracted
and the new one added, so no product is computed anew. Only a minimum that was
taken away has to be looked up again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bazaarlens.operators import listings as lst
from bazaarlens.schemas import MONEY, PENDING
from bazaarlens.sources.buckets import BucketedTable

def _struct(**fields: T.DataType) -> T.StructType:
    return T.StructType([T.StructField(name, kind) for name, kind in fields.items()])


# Structs compare by their first fields: the first listing is the least, the latest outcome the greatest.
_TEXT, _LONG, _TIME = T.StringType(), T.LongType(), T.TimestampNTZType()
LISTING = _struct(observed_at=_TIME, obs_id=_LONG, upc_status=_TEXT, upc=_TEXT, ean=_TEXT, price=MONEY, feedback=_LONG)
SCRAPE = _struct(scraped_at=_TIME, upc_status=_TEXT, ean_status=_TEXT, upc=_TEXT, ean=_TEXT)
LIVE = _struct(url=_TEXT, listing=LISTING, scrape=SCRAPE)
PRODUCTS = _struct(upc=_TEXT, n=_LONG, cents=T.DecimalType(38, 0), squares=T.DecimalType(38, 0), min_price=MONEY)


def listing_rows(offers: DataFrame) -> DataFrame:
    """Offers as rows of ``live``."""
    priced = lst.fixed_price_offers(offers)
    return priced.select("url", F.struct(*LISTING.names).alias("listing"), F.lit(None).cast(SCRAPE).alias("scrape"))


def scrape_rows(results: DataFrame) -> DataFrame:
    """Scrape outcomes as rows of ``live``."""
    return results.select("url", F.lit(None).cast(LISTING).alias("listing"), F.struct(*SCRAPE.names).alias("scrape"))


def _counted(listing: Column, scrape: Column, min_code_len: int = 8) -> Column:
    """(upc, price) that a URL adds to its product; null if it has no valid code."""
    takes = (listing["upc_status"] == PENDING) & scrape.isNotNull()
    upc, ean = (F.when(takes, scrape[c]).otherwise(listing[c]) for c in ("upc", "ean"))
    valid = upc.isNotNull() & ((F.length(upc) >= min_code_len) | (F.length(ean) >= min_code_len))
    return F.when(valid & listing["price"].isNotNull(), F.struct(upc.alias("upc"), listing["price"].alias("price")))


class LivePrices:
    """The state below ``root``; ``update`` takes in rows of ``live``."""

    def __init__(self, spark: SparkSession, root: str, n_buckets: int = 8):
        self.live = BucketedTable(spark, f"{root}/live", LIVE, "url", n_buckets)
        self.products = BucketedTable(spark, f"{root}/products", PRODUCTS, "upc", n_buckets)

    def update(self, rows: DataFrame, label: str) -> bool:
        """Whether anything changed. ``label`` names the batch, so that one repeated after a failure counts once."""
        fresh = rows.groupBy("url").agg(F.min("listing").alias("listing"), F.max("scrape").alias("scrape"))
        stored = self.live.read().select("url", F.col("listing").alias("old_listing"), F.col("scrape").alias("old_scrape"))
        merged = fresh.join(stored, "url", "left").select(
            "url", F.least("listing", "old_listing").alias("listing"), F.greatest("scrape", "old_scrape").alias("scrape"),
            "old_listing", "old_scrape")
        changed = merged.filter(~(F.col("listing").eqNullSafe(F.col("old_listing")) & F.col("scrape").eqNullSafe(F.col("old_scrape")))).checkpoint()
        if changed.isEmpty():
            return False
        # Products first: if the run stops between the two saves, the repeated batch
        # finds its listings changed again, but its label already among the products'.
        self._count(changed, label)
        self.live.replace(changed.select("url", "listing", "scrape"))
        return True

    def _count(self, changed: DataFrame, label: str) -> None:
        old, new = _counted(F.col("old_listing"), F.col("old_scrape")), _counted(F.col("listing"), F.col("scrape"))
        moves = (changed.select(old.alias("old"), new.alias("new")).filter(~F.col("old").eqNullSafe(F.col("new")))
                 .select(F.explode(F.array(F.struct(F.lit(-1).alias("sign"), F.col("old").alias("c")),
                                           F.struct(F.lit(1).alias("sign"), F.col("new").alias("c")))).alias("m"))
                 .select("m.sign", "m.c.upc", "m.c.price").filter("upc is not null"))
        cents = (F.col("price") * 100).cast("decimal(14,0)")
        delta = moves.groupBy("upc").agg(
            F.sum("sign").alias("more"), F.sum(F.col("sign") * cents).alias("more_cents"), F.sum(F.col("sign") * cents * cents).alias("more_squares"),
            F.min(F.when(F.col("sign") > 0, F.col("price"))).alias("added"), F.min(F.when(F.col("sign") < 0, F.col("price"))).alias("removed"))
        whole = lambda name, more: (F.coalesce(name, F.lit(0)) + F.col(more)).cast("decimal(38,0)").alias(name)
        after = (delta.join(self.products.read(), "upc", "left").select(
            "upc", (F.coalesce("n", F.lit(0)) + F.col("more")).alias("n"), whole("cents", "more_cents"), whole("squares", "more_squares"),
            F.least("min_price", "added").alias("min_price"), (F.col("removed") <= F.col("min_price")).alias("lost")).checkpoint())
        lost = after.filter("lost and n > 0").select("upc")
        if not lost.isEmpty():
            now = (self.live.read().join(changed.select("url"), "url", "left_anti").unionByName(changed.select("url", "listing", "scrape"))
                   .select(_counted(F.col("listing"), F.col("scrape")).alias("c")).select("c.*").filter("upc is not null"))
            least = now.join(lost, "upc", "left_semi").groupBy("upc").agg(F.min("price").alias("least"))
            after = after.join(least, "upc", "left").withColumn("min_price", F.coalesce("least", "min_price"))
        self.products.replace(after, label)

    def fair_prices(self) -> DataFrame:
        """(upc, mean_price, std_price, min_price, n) of every product with a listing."""
        n = F.col("n").cast("decimal(18,0)")
        spread = (F.col("squares") * n - F.col("cents") * F.col("cents")).cast("double")
        return self.products.read().filter("n > 0").select(
            "upc", (F.col("cents").cast("double") / 100 / F.col("n")).alias("mean_price"),
            F.when(F.col("n") > 1, F.sqrt(spread / F.col("n") / (F.col("n") - 1)) / 100).alias("std_price"), "min_price", "n")

    def leads(self, margin=10, min_feedback: int = 5000) -> DataFrame:
        """Valid listings of trusted sellers priced more than ``margin`` below their product's mean."""
        trusted = (self.live.read().filter(F.col("listing.feedback") > min_feedback)
                   .select("url", _counted(F.col("listing"), F.col("scrape")).alias("c"), F.col("listing.feedback").alias("feedback"))
                   .select("url", "c.upc", "c.price", "feedback").filter("upc is not null"))
        below = (F.col("price") + F.lit(margin).cast(MONEY)) * 100 * F.col("n") < F.col("cents")
        return (trusted.join(self.products.read(), "upc").filter(below)
                .select("url", "upc", "price", (F.col("cents").cast("double") / 100 / F.col("n")).alias("mean_price"), "feedback"))

"""The master of listings: offers filtered, priced and de-duplicated by URL.

A listing is a fixed-price offer with a known item price. Its landed price is
item price plus shipping (absent shipping adds nothing). The master keeps one
row per URL: the first observation by ``(observed_at, obs_id)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bazaarlens.schemas import MONEY

FIXED_PRICE = "FixedPrice"

# Order that decides which observation of a URL comes first.
FIRST_OBSERVATION = ("observed_at", "obs_id")


def landed_price(item_price: Column, shipping: Column) -> Column:
    """Item price plus shipping as money; NULL shipping counts as zero.

    A sum beyond DECIMAL(12,2) becomes NULL instead of failing the job.
    """
    return (item_price + F.coalesce(shipping, F.lit(0).cast(MONEY))).try_cast(MONEY)


def fixed_price_offers(offers: DataFrame) -> DataFrame:
    """Fixed-price offers with an item price, plus their landed ``price``.

    Both predicates are plain column comparisons, so they reach the Parquet
    scan as pushed filters.
    """
    return (offers
            .filter((F.col("listing_type") == FIXED_PRICE) & F.col("item_price").isNotNull())
            .withColumn("price", landed_price(F.col("item_price"), F.col("shipping"))))


def dedup_first(df: DataFrame, key: str = "url", order: tuple[str, ...] = FIRST_OBSERVATION) -> DataFrame:
    """Keep the first row of each ``key`` by ``order`` (ascending).

    ``row_number() == 1`` lets Spark insert a partial group limit before the
    shuffle, so a URL observed millions of times leaves each map task as one
    row: the hot key never reaches a reducer in bulk.
    """
    w = Window.partitionBy(key).orderBy(*[F.col(c).asc() for c in order])
    return (df.withColumn("_first_rank", F.row_number().over(w))
            .filter(F.col("_first_rank") == 1)
            .drop("_first_rank"))


def listings(offers: DataFrame) -> DataFrame:
    """The master: fixed-price offers with a price, first observation per URL."""
    return dedup_first(fixed_price_offers(offers))


def offer_filter(offers: DataFrame, min_price=1.00, max_price=150.00) -> DataFrame:
    """Fixed-price offers whose item price lies in ``[min_price, max_price]``.

    Either bound may be None. The band is on the item price, shipping
    excluded; rows keep their multiplicity.
    """
    cond = (F.col("listing_type") == FIXED_PRICE) & F.col("item_price").isNotNull()
    if min_price is not None:
        cond = cond & (F.col("item_price") >= F.lit(min_price).cast(MONEY))
    if max_price is not None:
        cond = cond & (F.col("item_price") <= F.lit(max_price).cast(MONEY))
    return offers.filter(cond)


def pending_urls(master: DataFrame) -> DataFrame:
    """URLs whose UPC has not been looked for yet (status ``pending``).

    Failed extractions are not listed: they were looked for.
    """
    return master.filter(F.col("upc_status") == "pending").select("url").distinct()


def valid_code_filter(master: DataFrame, min_len: int = 8) -> DataFrame:
    """Listings whose UPC or EAN has at least ``min_len`` characters."""
    return master.filter((F.length("upc") >= min_len) | (F.length("ean") >= min_len))


def union_batches(*batches: DataFrame) -> DataFrame:
    """Stack batches by column name; a column missing from a batch is NULL."""
    out = batches[0]
    for b in batches[1:]:
        out = out.unionByName(b, allowMissingColumns=True)
    return out


def master_append(stored: DataFrame, new: DataFrame, key: str = "url",
                  order: tuple[str, ...] = FIRST_OBSERVATION) -> DataFrame:
    """Insert new rows only for keys absent from ``stored``; stored rows win.

    The new batch is de-duplicated first (its first row per key), then
    anti-joined to the stored keys. Applying it twice changes nothing.
    """
    return insert_absent(stored, dedup_first(new, key, order), key)


def insert_absent(stored: DataFrame, fresh: DataFrame, key: str = "url") -> DataFrame:
    """``stored`` plus the rows of ``fresh`` (one per key) whose key it lacks."""
    absent = fresh.join(stored.select(key), on=key, how="left_anti")
    return stored.unionByName(absent.select(*stored.columns))


def latest_known(offers: DataFrame) -> DataFrame:
    """Per URL the newest known value of every field, from its fixed-price offers.

    Newest means greatest (observed_at, obs_id). A missing value never replaces a
    known one; a code comes with the status it was observed with, and the price
    with its own shipping. URLs never seen with a price are left out. One partial
    aggregate, so a URL observed very often leaves each task as one row.
    """
    when = F.struct("observed_at", "obs_id")

    def newest(value: Column, known: Column) -> Column:
        return F.max_by(value, F.when(known, when))

    def code(name: str) -> Column:
        pair = F.struct(F.col(name).alias("code"), F.col(f"{name}_status").alias("status"))
        return F.coalesce(newest(pair, F.col(name).isNotNull()), F.max_by(pair, when))

    texts = ["title", "condition_id", "feedback", "store", "username"]
    known = (offers.filter(F.col("listing_type") == FIXED_PRICE).groupBy("url")
             .agg(newest(F.struct("item_price", "shipping"), F.col("item_price").isNotNull()).alias("paid"),
                  code("upc").alias("upc"), code("ean").alias("ean"),
                  *[newest(F.col(c), F.col(c).isNotNull()).alias(c) for c in texts],
                  F.max("observed_at").alias("last_seen"))
             .filter("paid is not null"))
    return known.select("url", F.col("upc.code").alias("upc"), F.col("upc.status").alias("upc_status"),
                        F.col("ean.code").alias("ean"), F.col("ean.status").alias("ean_status"),
                        landed_price(F.col("paid.item_price"), F.col("paid.shipping")).alias("price"), *texts, "last_seen")

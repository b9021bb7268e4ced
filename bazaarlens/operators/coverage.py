"""How well each product code is sampled, and the work lists that follow.

Counting listings per UPC drives the refresh of under-sampled codes; the
distinct codes are cut into lookup batches, and seed keys into request plans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaarlens.operators.ranking import rank_within

# Pages a paged search asks for: keywords 1..99, stores 1..100.
LAST_PAGE = {"keyword": 99, "store": 100}


def listings_per_code(master: DataFrame) -> DataFrame:
    """(upc, n): listings per non-NULL UPC, partially aggregated map-side."""
    return master.filter(F.col("upc").isNotNull()).groupBy("upc").agg(F.count(F.lit(1)).alias("n"))


def code_counts(master: DataFrame) -> DataFrame:
    """Listings per UPC (NULL left out), most frequent first, then by code."""
    return listings_per_code(master).orderBy(F.col("n").desc(), F.col("upc").asc())


def undersampled_codes(master: DataFrame, below: int = 30) -> DataFrame:
    """UPCs with fewer than ``below`` listings."""
    return listings_per_code(master).filter(F.col("n") < below)


def distinct_codes(master: DataFrame) -> DataFrame:
    """The distinct non-NULL UPCs, exact text."""
    return master.select("upc").filter(F.col("upc").isNotNull()).distinct()


def code_coverage(master: DataFrame, at_least: int = 3) -> DataFrame:
    """Number of UPCs with at least ``at_least`` listings, and their listings."""
    counts = listings_per_code(master).filter(F.col("n") >= at_least)
    return counts.agg(F.count(F.lit(1)).alias("n_codes"),
                      F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n_listings"))


def refresh_queue(master: DataFrame, below: int = 30, limit: int = 100005) -> DataFrame:
    """Under-sampled UPCs, highest count first, the first ``limit`` of them.

    The position is a distributed global row number, so no task has to hold the queue.
    """
    codes = undersampled_codes(master, below)
    ranked = rank_within(codes.withColumn("_least", -F.col("n")), [], ["_least", "upc"], "queue_pos")
    return ranked.filter(F.col("queue_pos") <= limit).select(*codes.columns, "queue_pos")


def code_batches(master: DataFrame, size: int = 220) -> DataFrame:
    """Distinct UPCs in code order, cut into lookup batches of ``size``.

    The position of each code is a distributed global row number, not a
    window over all codes in one task.
    """
    ranked = rank_within(distinct_codes(master), [], ["upc"], "_pos")
    return ranked.select("upc", (F.floor((F.col("_pos") - 1) / size) + 1).cast("int").alias("batch"))


def request_plan(seeds: DataFrame, last_page: dict[str, int] | None = None) -> DataFrame:
    """Every distinct (kind, key) of the seeds with every page it should fetch.

    Keys are used exactly as stored. Kinds without a page count give nothing.
    """
    last_page = last_page or LAST_PAGE
    last_col = F.lit(None).cast("int")
    for kind, last in last_page.items():
        last_col = F.when(F.col("kind") == kind, F.lit(last)).otherwise(last_col)
    keys = seeds.select("kind", "search_key").distinct().withColumn("_last", last_col)
    return (keys.filter(F.col("_last").isNotNull())
            .select("kind", "search_key",
                    F.explode(F.sequence(F.lit(1), F.col("_last"))).alias("page")))


def unseen_listings(offers: DataFrame) -> DataFrame:
    """How many listings each search would find in all, estimated from those found on one day and on two.

    Chao's bias-corrected estimate: many listings found only once mean many never
    found. Days are gathered per search and URL, so a hot search is spread by URL.
    """
    found = (offers.groupBy("search_kind", "search_key", "url")
             .agg(F.size(F.collect_set(F.to_date("observed_at"))).alias("days")))
    counts = found.groupBy("search_kind", "search_key").agg(
        F.count("*").alias("n_seen"), F.count_if(F.col("days") == 1).alias("n_once"), F.count_if(F.col("days") == 2).alias("n_twice"))
    once = F.col("n_once").cast("double")
    total = F.col("n_seen") + once * (once - 1) / (2 * (F.col("n_twice") + 1))
    return counts.withColumn("est_total", total).withColumn("est_coverage", F.col("n_seen") / F.col("est_total"))

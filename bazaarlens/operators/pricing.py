"""Price statistics per product code and the listings priced below them.

All statistics are single ``groupBy(...).agg(...)`` calls: Spark aggregates
partially in every map task before the shuffle, so a product code holding a
large share of the listings reaches its reducer as one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaarlens.operators.listings import valid_code_filter
from bazaarlens.operators.ranking import running_totals, with_previous
from bazaarlens.schemas import MONEY


def fair_prices(master: DataFrame, min_code_len: int = 8) -> DataFrame:
    """Mean, sample standard deviation, minimum, count and sum of price per UPC.

    Only listings with a UPC or EAN of ``min_code_len`` characters count, and a
    NULL UPC never forms a group.
    """
    valid = valid_code_filter(master, min_code_len).filter(F.col("upc").isNotNull())
    return (valid.groupBy("upc")
            .agg(F.sum("price").alias("sum_price"),
                 F.count("price").alias("n"),
                 F.stddev_samp(F.col("price").cast("double")).alias("std_price"),
                 F.min("price").alias("min_price"))
            .select("upc",
                    (F.col("sum_price").cast("double") / F.col("n")).alias("mean_price"),
                    "std_price", "min_price", "n", "sum_price"))


def underpriced_leads(master: DataFrame, stats: DataFrame | None = None, margin=10,
                      min_feedback: int = 5000, min_code_len: int = 8) -> DataFrame:
    """Valid listings with ``price + margin`` below their UPC's mean price, from
    sellers with feedback above ``min_feedback``.

    The test ``(price + margin) * n < sum_price`` is exact in decimals. The
    mean includes the candidate itself. Without given ``stats``, the
    statistics keep only UPCs that have a trusted seller at all, which both
    shrinks the join side and makes the two branches read the same columns,
    so the master's de-duplication shuffle is computed once and reused. The
    statistics side has one row per UPC; AQE broadcasts it when its measured
    size allows and otherwise splits a hot UPC's partition (skew join).
    """
    valid = valid_code_filter(master, min_code_len).filter(F.col("upc").isNotNull())
    if stats is None:
        stats = (valid.groupBy("upc")
                 .agg(F.sum("price").alias("sum_price"), F.count("price").alias("n"),
                      F.max("feedback").alias("_best_feedback"))
                 .filter(F.col("_best_feedback") > min_feedback)
                 .select("upc", "n", "sum_price",
                         (F.col("sum_price").cast("double") / F.col("n")).alias("mean_price")))
    candidates = valid.filter(F.col("feedback") > min_feedback).select("url", "upc", "price", "feedback")
    margin_col = F.lit(margin).cast(MONEY)
    return (candidates.join(stats.select("upc", "n", "sum_price", "mean_price"), "upc")
            .filter((F.col("price") + margin_col) * F.col("n") < F.col("sum_price"))
            .select("url", "upc", "price", "mean_price", "feedback"))


def lead_backtest(master: DataFrame, margin=10, min_feedback: int = 5000, min_code_len: int = 8) -> DataFrame:
    """Leads as a buyer would have met them, and what later listings asked.

    A lead is priced more than ``margin`` below the mean of its UPC's earlier
    listings, by (observed_at, obs_id); later listings only serve to judge it.
    Prior sums are running totals over ranges of (UPC, time), so a UPC with a
    large share of all listings is spread over many tasks.
    """
    valid = (valid_code_filter(master, min_code_len).filter(F.col("upc").isNotNull())
             .select("url", "upc", "price", "feedback", "observed_at", "obs_id", F.lit(1).cast("long").alias("one")))
    seen = running_totals(valid, ["upc"], ["observed_at", "obs_id"], {"sum_seen": "price", "n_seen": "one"})
    leads = (seen.withColumn("n_prior", F.col("n_seen") - 1).withColumn("sum_prior", F.col("sum_seen") - F.col("price"))
             .filter((F.col("n_prior") > 0) & (F.col("feedback") > min_feedback)
                     & ((F.col("price") + F.lit(margin).cast(MONEY)) * F.col("n_prior") < F.col("sum_prior"))))
    totals = valid.groupBy("upc").agg(F.sum("price").alias("sum_all"), F.count("*").alias("n_all"))
    n_later = F.col("n_all") - F.col("n_seen")
    return leads.join(totals, "upc").select(
        "url", "upc", "price", "feedback", "n_prior", (F.col("sum_prior").cast("double") / F.col("n_prior")).alias("prior_mean"),
        n_later.alias("n_later"),
        F.when(n_later > 0, (F.col("sum_all") - F.col("sum_seen")).cast("double") / n_later).alias("later_mean"))


def condition_price_stats(master: DataFrame, min_code_len: int = 8) -> DataFrame:
    """Mean and minimum price and count per (UPC, condition); NULL condition is a group."""
    valid = valid_code_filter(master, min_code_len).filter(F.col("upc").isNotNull())
    return (valid.groupBy("upc", "condition_id")
            .agg((F.sum("price").cast("double") / F.count("price")).alias("mean_price"),
                 F.min("price").alias("min_price"),
                 F.count("price").alias("n")))


def approx_distinct_codes(master: DataFrame, rsd: float = 0.005) -> DataFrame:
    """HyperLogLog++ estimate of the number of distinct UPCs (one row)."""
    return master.agg(F.approx_count_distinct("upc", rsd).cast("double").alias("n_codes_estimate"))


def approx_price_quantiles(master: DataFrame, accuracy: int = 10000, min_code_len: int = 8) -> DataFrame:
    """Median and 90th percentile of price per UPC from mergeable quantile sketches.

    ``percentile_approx`` keeps a Greenwald-Khanna sketch per group, merged
    across map tasks, with rank error at most n / accuracy.
    """
    valid = valid_code_filter(master, min_code_len).filter(F.col("upc").isNotNull())
    q = F.percentile_approx("price", [0.5, 0.9], accuracy)
    return (valid.groupBy("upc").agg(F.count("price").alias("n"), q.alias("_q"))
            .select("upc", "n", F.col("_q")[0].cast(MONEY).alias("p50"),
                    F.col("_q")[1].cast(MONEY).alias("p90")))


def heavy_codes(master: DataFrame, min_share: float = 0.01) -> DataFrame:
    """UPCs carrying at least ``min_share`` of all listings, with their share.

    Counts per UPC come from a partially aggregated group-by; the total is a
    scalar subquery, computed once.
    """
    total = master.agg(F.count(F.lit(1)).alias("total")).scalar()
    return (master.filter(F.col("upc").isNotNull()).groupBy("upc").agg(F.count(F.lit(1)).alias("n"))
            .select("upc", (F.col("n") / total).alias("share_estimate"))
            .filter(F.col("share_estimate") >= min_share))


def price_change_log(offers: DataFrame) -> DataFrame:
    """Each change of a listing's landed price between consecutive observations.

    Observations are ordered per URL by ``(observed_at, obs_id)``; a re-delivered
    row follows its equal and so shows no change. The previous observation is
    found with a skew-safe lag, so a URL observed very often is still spread
    over many tasks.
    """
    obs = offers.select("url", "obs_id", "observed_at", "price")
    prev = with_previous(obs, ["url"], ["observed_at", "obs_id"], ["price"], prefix="old_")
    return (prev.filter(F.col("old_price").isNotNull() & (F.col("old_price") != F.col("price")))
            .select("url", "obs_id", "observed_at", "old_price", F.col("price").alias("new_price")))


def upc_catalog(master: DataFrame) -> DataFrame:
    """One entry per UPC: most frequent normalised title (ties to the smallest
    text), listing count, cheapest price and first and last observation."""
    coded = master.filter(F.col("upc").isNotNull())
    trimmed = F.regexp_replace(F.col("title"), r"^\s+|\s+$", "")
    titles = (coded.withColumn("norm_title", F.lower(trimmed)).groupBy("upc", "norm_title")
              .agg(F.count(F.lit(1)).alias("c"), F.min("price").alias("min_price"),
                   F.min("observed_at").alias("first_seen"), F.max("observed_at").alias("last_seen")))
    best = F.min(F.struct((-F.col("c")).alias("neg"), F.col("norm_title").alias("t")))
    return (titles.groupBy("upc")
            .agg(best["t"].alias("title"), F.sum("c").alias("n"), F.min("min_price").alias("min_price"),
                 F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen")))

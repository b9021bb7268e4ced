"""Replaying price-cursor crawls from their saved responses.

A cursor crawl asks for a keyword's listings above a minimum price, then
raises the minimum past the prices it has seen and asks again while the
service reports a full page. The saved responses therefore form chains per
keyword. Replaying them shows where each chain stopped and why, and which
listings the cursor stepped over.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaarlens.operators import ingest
from bazaarlens.operators.ranking import running_total, with_previous
from bazaarlens.operators.search import strip_ws
from bazaarlens.schemas import MONEY
from bazaarlens.sources.responses import items_of, parse_responses, response_items

COMPLETE, FAILED, CUT_OFF = "complete", "failed_response", "cut_off"


def cursor_steps(saved: DataFrame) -> DataFrame:
    """Each keyword cursor response with its cursor outcome and chain number.

    A crawl only ever raises its minimum price, so in order of arrival a new
    chain starts where the minimum does not rise. A response saved again (same
    request and body) belongs to the one it repeats: ``copies`` counts those
    with the same fetch time, which may arrive much later; ``repeat`` marks one
    fetched anew right after.
    """
    cursor = saved.filter((F.col("kind") == "keyword") & F.col("page").isNull())
    steps = (ingest.cursor_outcome(parse_responses(cursor))
             .select("response_id", "search_key", "fetched_at", "success", "next_min_price", "has_more",
                     F.coalesce(F.col("min_price"), F.lit(0).cast(MONEY)).alias("min_price"),
                     F.xxhash64("body").alias("body_hash")))
    same = ["search_key", "min_price", "fetched_at", "body_hash"]
    steps = (steps.groupBy(*same).agg(
        F.count(F.lit(1)).alias("copies"),
        F.min_by(F.struct("response_id", "success", "next_min_price", "has_more"), "response_id").alias("r"))
        .select(*same, F.col("copies") - 1, "r.*").toDF(*same, "copies", "response_id", "success", "next_min_price", "has_more"))
    linked = with_previous(steps, ["search_key"], ["response_id"], ["min_price", "body_hash"])
    rises = F.coalesce(F.col("min_price") > F.col("prev_min_price"), F.lit(False))
    repeats = F.coalesce((F.col("prev_min_price") == F.col("min_price"))
                         & (F.col("prev_body_hash") == F.col("body_hash")), F.lit(False))
    flagged = (linked.withColumn("repeat", repeats)
               .withColumn("_start", F.when(rises | repeats, 0).otherwise(1)))
    return running_total(flagged, ["search_key"], ["response_id"], "_start", "chain").drop("_start")


def cursor_chain_replay(saved: DataFrame) -> DataFrame:
    """One row per reconstructed chain: its extent and why it stopped.

    ``stop_reason``: ``complete`` when the last response reported no more
    pages, ``failed_response`` when the last response was unusable, and
    ``cut_off`` when more pages were reported but no saved response asked for
    them. ``n_repeats`` counts responses that repeated the previous request.
    """
    steps = cursor_steps(saved)
    last = F.max_by(F.struct("response_id", "min_price", "next_min_price", "has_more", "success"),
                    "response_id")
    first = F.min_by(F.struct("response_id", "min_price", "fetched_at"), "response_id")
    chains = steps.groupBy("search_key", "chain").agg(
        first.alias("f"), last.alias("l"), F.sum(F.col("copies") + 1).alias("n_responses"),
        F.sum(F.col("copies") + F.col("repeat").cast("int")).cast("bigint").alias("n_repeats"),
        F.max("fetched_at").alias("last_fetched_at"))
    reason = (F.when(~F.col("l.success"), F.lit(FAILED))
              .when(F.col("l.has_more"), F.lit(CUT_OFF))
              .otherwise(F.lit(COMPLETE)))
    return chains.select(
        "search_key", F.col("chain").cast("int").alias("chain"),
        F.col("f.response_id").alias("first_response_id"), F.col("l.response_id").alias("last_response_id"),
        "n_responses", "n_repeats", F.col("f.min_price").alias("start_min_price"),
        F.col("l.min_price").alias("last_min_price"), F.col("l.next_min_price").alias("next_min_price"),
        F.col("f.fetched_at").alias("started_at"), F.col("last_fetched_at").alias("stopped_at"),
        reason.alias("stop_reason"))


def cursor_gaps(saved: DataFrame) -> DataFrame:
    """Per usable cursor response that asked for more: the price interval its
    cursor jumped over, ``[last seen price, next minimum)``."""
    cursor = saved.filter((F.col("kind") == "keyword") & F.col("page").isNull())
    steps = ingest.price_cursor(cursor).filter("has_more")
    items = ingest.priced_items(response_items(cursor).filter(
        F.col("url").isNotNull() & F.col("title").isNotNull()))
    seen = items.groupBy("response_id").agg(F.max("price").alias("gap_low"))
    return (steps.join(seen, "response_id")
            .select("response_id", "search_key", "gap_low", F.col("next_min_price").alias("gap_high"))
            .filter(F.col("gap_low") < F.col("gap_high")))


def _half_dollar(price):
    """The 0.50-wide price bucket holding ``price``."""
    return F.floor(price * 2).cast("long")


def cursor_skipped_offers(saved: DataFrame, matches: DataFrame) -> DataFrame:
    """Listings a cursor crawl could never return: priced inside a gap its
    cursor jumped over, matching the keyword, and returned by none of the keyword's cursor responses.

    ``matches`` holds (search_key, url, price) per keyword. Gaps are at most
    0.50 wide, so gaps and listings meet on (keyword, half-dollar bucket) with
    an equi-join, then the exact interval test; no range or cross join.
    """
    gaps = cursor_gaps(saved).withColumn("keyword", F.lower(strip_ws(F.col("search_key"))))
    gap_buckets = gaps.withColumn("bucket", F.explode(F.sequence(_half_dollar(F.col("gap_low")), _half_dollar(F.col("gap_high")))))
    offer_buckets = matches.select(F.col("search_key").alias("keyword"), "url", "price").withColumn("bucket", _half_dollar(F.col("price")))
    hits = (offer_buckets.join(gap_buckets, ["keyword", "bucket"])
            .filter((F.col("price") >= F.col("gap_low")) & (F.col("price") < F.col("gap_high"))))
    cursor = saved.filter((F.col("kind") == "keyword") & F.col("page").isNull())
    returned = (parse_responses(cursor)
                .select(F.lower(strip_ws(F.col("search_key"))).alias("keyword"), F.explode(items_of(F.col("doc"))).alias("i"))
                .select("keyword", F.lower(F.col("i.viewItemURL")).alias("url")))
    return (hits.join(returned, ["keyword", "url"], "left_anti")
            .select("search_key", "response_id", "url", "price", "gap_low", "gap_high").distinct())

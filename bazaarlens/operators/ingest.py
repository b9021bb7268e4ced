"""From raw search-result items to typed master rows.

Items come from :func:`bazaarlens.sources.responses.response_items`. An item
needs a URL, a title and a readable price; shipping, when present, must be
readable too. The lenient check stops there (as the price-cursor search does);
the strict check of the paged search and the code lookup also needs the
seller's feedback, user name and the condition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaarlens.functions.values import integer, minute_of, money
from bazaarlens.operators.listings import FIXED_PRICE, dedup_first, landed_price
from bazaarlens.schemas import FROM_QUERY, MONEY, PENDING
from bazaarlens.sources.responses import items_of, parse_responses

# A cursor search continues while a response reports at least this many
# entries; after each kept item at or above the cursor it moves 0.50 past it.
CURSOR_THRESHOLD = 200
CURSOR_STEP = "0.50"


def priced_items(items: DataFrame) -> DataFrame:
    """Items with readable prices: ``item_price``, ``shipping`` and landed ``price``.

    Drops items whose price is absent or unreadable, or whose shipping is
    present but unreadable.
    """
    item_price = money(F.col("price_text"))
    shipping = money(F.col("shipping_text"))
    return (items.withColumn("item_price", item_price).withColumn("shipping", shipping)
            .filter(F.col("item_price").isNotNull()
                    & (F.col("shipping_text").isNull() | F.col("shipping").isNotNull()))
            .withColumn("price", landed_price(F.col("item_price"), F.col("shipping")))
            .filter(F.col("price").isNotNull()))


def normalize_items(items: DataFrame, strict: bool = False) -> DataFrame:
    """Typed items: lower-cased URL and title, landed price, integer feedback
    and condition (NULL when unreadable).

    ``strict`` also drops items lacking feedback, user name or condition, or
    whose feedback or condition is not an integer.
    """
    typed = (priced_items(items.filter(F.col("url").isNotNull() & F.col("title").isNotNull()))
             .withColumn("url", F.lower("url"))
             .withColumn("title", F.lower("title"))
             .withColumn("feedback", integer(F.col("feedback_text"), "bigint"))
             .withColumn("condition_id", integer(F.col("condition_text"), "int")))
    if strict:
        typed = typed.filter(F.col("feedback").isNotNull() & F.col("username").isNotNull()
                             & F.col("condition_id").isNotNull())
    return typed


def stamp_provenance(items: DataFrame) -> DataFrame:
    """Initial code fields and minute time stamp from the kind of search.

    A code lookup stores its search key as the UPC (status ``from_query``,
    unchecked); other searches leave the UPC pending. The EAN always starts
    pending.
    """
    by_code = F.col("kind") == "upc"
    return (items
            .withColumn("upc", F.when(by_code, F.col("search_key")))
            .withColumn("upc_status", F.when(by_code, F.lit(FROM_QUERY)).otherwise(F.lit(PENDING)))
            .withColumn("ean", F.lit(None).cast("string"))
            .withColumn("ean_status", F.lit(PENDING))
            .withColumn("url_checked", F.when(by_code, F.lit(False)))
            .withColumn("observed_at", minute_of(F.col("fetched_at"))))


def fixed_price_items(items: DataFrame, strict: bool) -> DataFrame:
    """Typed fixed-price items."""
    return normalize_items(items, strict).filter(F.col("listing_type") == FIXED_PRICE)


def first_rows(typed: DataFrame) -> DataFrame:
    """Typed items as master rows: stamped, the first per URL by ``(fetched_at, response_id, position)``."""
    first = dedup_first(stamp_provenance(typed), "url", ("fetched_at", "response_id", "position"))
    return first.select("url", "upc", "upc_status", "ean", "ean_status", "price", "title",
                        "condition_id", "feedback", "store", "username", "observed_at", "url_checked")


def master_rows(items: DataFrame, strict: bool, min_item_price=None, max_item_price=None) -> DataFrame:
    """Fixed-price items in the item-price band as master rows, one per URL."""
    typed = fixed_price_items(items, strict)
    if min_item_price is not None:
        typed = typed.filter(F.col("item_price") >= F.lit(min_item_price).cast(MONEY))
    if max_item_price is not None:
        typed = typed.filter(F.col("item_price") <= F.lit(max_item_price).cast(MONEY))
    return first_rows(typed)


def cursor_outcome(parsed: DataFrame, step: str = CURSOR_STEP, threshold: int = CURSOR_THRESHOLD) -> DataFrame:
    """Add ``next_min_price``, ``reported_total`` and ``has_more`` to parsed cursor responses.

    The cursor starts at the request's minimum price (NULL counts 0) and is
    folded over the kept items in document order: an item priced at or above
    the cursor moves it to that price plus ``step``. This is a fold with
    ``aggregate`` on the response's own item array, not ``max + step``.
    """
    def item_price(i):
        p = money(i["sellingStatus"]["convertedCurrentPrice"])
        s_text = i["shippingInfo"]["shippingServiceCost"]
        s = money(s_text)
        keep = (i["viewItemURL"].isNotNull() & i["title"].isNotNull() & p.isNotNull()
                & (s_text.isNull() | s.isNotNull()))
        return F.when(keep, landed_price(p, s))

    # A body that is NULL or not well-formed leaves the cursor where it starts.
    prices = F.when(F.col("well_formed"), F.filter(F.transform(items_of(F.col("doc")), item_price), lambda p: p.isNotNull()))
    start = F.coalesce(F.col("min_price"), F.lit(0).cast(MONEY)).cast(MONEY)
    step_col = F.lit(step).cast(MONEY)
    cursor = F.coalesce(F.aggregate(prices, start, lambda c, p: F.when(p >= c, (p + step_col).try_cast(MONEY)).otherwise(c)), start)
    total = F.when(F.col("well_formed"), F.col("doc.paginationOutput.totalEntries"))
    total_n = F.when(total.rlike(r"^\s*[+-]?[0-9]+\s*$"), F.trim(total).try_cast("bigint"))
    return (parsed.withColumn("next_min_price", cursor).withColumn("reported_total", total_n)
            .withColumn("has_more", F.coalesce(total_n >= threshold, F.lit(False))))


def price_cursor(responses: DataFrame, step: str = CURSOR_STEP, threshold: int = CURSOR_THRESHOLD) -> DataFrame:
    """Per price-cursor response (keyword, no page): the next minimum price and
    whether more pages remain."""
    parsed = parse_responses(responses.filter((F.col("kind") == "keyword") & F.col("page").isNull()))
    return cursor_outcome(parsed, step, threshold).select("response_id", "search_key", "next_min_price", "has_more")


def crawl_completeness(responses: DataFrame) -> DataFrame:
    """Per (kind, key): responses, failed responses, items and distinct URLs of
    the usable ones, and the largest total the service reported.

    Distinct URLs are counted with a two-level group-by (key and URL first),
    so no key's URL set is ever held in one place.
    """
    parsed = parse_responses(responses)
    total = F.col("doc.paginationOutput.totalEntries")
    per_resp = parsed.select(
        "kind", "search_key", "success",
        F.when(F.col("success"), F.size(items_of(F.col("doc")))).otherwise(0).alias("n_items"),
        F.when(F.col("success") & total.rlike(r"^\s*[+-]?[0-9]+\s*$"), F.trim(total).try_cast("bigint")).alias("total"))
    counts = per_resp.groupBy("kind", "search_key").agg(
        F.count(F.lit(1)).alias("n_responses"),
        F.sum(F.when(F.col("success"), 0).otherwise(1)).cast("bigint").alias("n_failed"),
        F.sum("n_items").cast("bigint").alias("n_items"),
        F.max("total").alias("reported_total"))
    urls = (parsed.filter("success")
            .select("kind", "search_key", F.explode(items_of(F.col("doc"))).alias("item"))
            .select("kind", "search_key", F.lower(F.col("item.viewItemURL")).alias("u"))
            .filter(F.col("u").isNotNull()).distinct()
            .groupBy("kind", "search_key").agg(F.count(F.lit(1)).alias("n_urls")))
    return (counts.join(urls, ["kind", "search_key"], "left")
            .select("kind", "search_key", "n_responses", "n_failed", "n_items",
                    F.coalesce(F.col("n_urls"), F.lit(0)).cast("bigint").alias("n_urls"),
                    "reported_total"))


def pending_requests(plan: DataFrame, responses: DataFrame) -> DataFrame:
    """Planned (kind, key, page) requests without a successful saved response."""
    done = (parse_responses(responses).filter("success")
            .select("kind", "search_key", "page").distinct())
    return plan.join(done, ["kind", "search_key", "page"], "left_anti")

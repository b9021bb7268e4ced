"""Table schemas, column orders and the status vocabulary of the master."""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(12, 2)

# Code statuses: a code was read from the page; it is still to be looked for;
# the label was absent; the text after the label was not a number; the code
# came from the search key of a code lookup (unchecked).
FOUND = "found"
PENDING = "pending"
NOT_IN_TEXT = "not_in_text"
NOT_A_NUMBER = "not_a_number"
FROM_QUERY = "from_query"

OFFER_FEED = T.StructType([
    T.StructField("obs_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("upc", T.StringType()),
    T.StructField("upc_status", T.StringType()),
    T.StructField("ean", T.StringType()),
    T.StructField("ean_status", T.StringType()),
    T.StructField("item_price", MONEY),
    T.StructField("shipping", MONEY),
    T.StructField("title", T.StringType()),
    T.StructField("condition_id", T.IntegerType()),
    T.StructField("feedback", T.LongType()),
    T.StructField("store", T.StringType()),
    T.StructField("username", T.StringType()),
    T.StructField("listing_type", T.StringType()),
    T.StructField("url_checked", T.BooleanType()),
    T.StructField("observed_at", T.TimestampNTZType()),
    T.StructField("search_kind", T.StringType()),
    T.StructField("search_key", T.StringType()),
])

SEARCH_RESPONSES = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("kind", T.StringType()),
    T.StructField("search_key", T.StringType()),
    T.StructField("page", T.IntegerType()),
    T.StructField("min_price", MONEY),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("body", T.StringType()),
])

CURSOR_RESPONSES = T.StructType([f for f in SEARCH_RESPONSES if f.name not in ("kind", "page")])

LISTING_PAGES = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("html", T.BinaryType()),
])

CODE_RESULTS = T.StructType([
    T.StructField("url", T.StringType()),
    T.StructField("upc", T.StringType()),
    T.StructField("upc_status", T.StringType()),
    T.StructField("ean", T.StringType()),
    T.StructField("ean_status", T.StringType()),
    T.StructField("url_checked", T.BooleanType()),
    T.StructField("scraped_at", T.TimestampNTZType()),
])

SEARCH_SEEDS = T.StructType([
    T.StructField("kind", T.StringType()),
    T.StructField("search_key", T.StringType()),
])

# The legacy export: a blank-header index column, then the eleven master
# columns in this order, every field text.
LEGACY_COLUMNS = ["UPC", "URL", "Price", "Title", "Condition", "Feedback", "Seller",
                  "Username", "EAN", "Timestamp", "URLcheck"]

# The typed master: one row per listing URL.
MASTER = T.StructType([
    T.StructField("url", T.StringType()),
    T.StructField("upc", T.StringType()),
    T.StructField("upc_status", T.StringType()),
    T.StructField("ean", T.StringType()),
    T.StructField("ean_status", T.StringType()),
    T.StructField("price", MONEY),
    T.StructField("title", T.StringType()),
    T.StructField("condition_id", T.IntegerType()),
    T.StructField("feedback", T.LongType()),
    T.StructField("store", T.StringType()),
    T.StructField("username", T.StringType()),
    T.StructField("observed_at", T.TimestampNTZType()),
    T.StructField("url_checked", T.BooleanType()),
])
MASTER_COLUMNS = [f.name for f in MASTER.fields]

# Legacy header for each typed master column.
LEGACY_NAME = {"url": "URL", "upc": "UPC", "price": "Price", "title": "Title",
               "condition_id": "Condition", "feedback": "Feedback", "store": "Seller",
               "username": "Username", "ean": "EAN", "observed_at": "Timestamp",
               "url_checked": "URLcheck"}

TABLES = {
    "offer_feed": OFFER_FEED,
    "search_responses": SEARCH_RESPONSES,
    "cursor_responses": CURSOR_RESPONSES,
    "listing_pages": LISTING_PAGES,
    "code_results": CODE_RESULTS,
    "search_seeds": SEARCH_SEEDS,
}

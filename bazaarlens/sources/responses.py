"""Saved search responses: XML bodies parsed with an explicit schema.

``from_xml`` reads only the leaves named in :data:`RESPONSE_SCHEMA` (column
pruning inside the document), keeps surrounding white space, decodes each
entity once, and marks a body that is not well-formed in ``_corrupt_record``
instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _leaf(name: str) -> T.StructField:
    return T.StructField(name, T.StringType())


def _group(name: str, *leaves: str) -> T.StructField:
    return T.StructField(name, T.StructType([_leaf(x) for x in leaves]))


ITEM_SCHEMA = T.StructType([
    _leaf("title"),
    _leaf("viewItemURL"),
    _group("sellingStatus", "convertedCurrentPrice"),
    _group("shippingInfo", "shippingServiceCost"),
    _group("sellerInfo", "sellerUserName", "feedbackScore"),
    _group("storeInfo", "storeName"),
    _group("condition", "conditionId"),
    _group("listingInfo", "listingType"),
])

RESPONSE_SCHEMA = T.StructType([
    _leaf("ack"),
    T.StructField("searchResult", T.StructType([T.StructField("item", T.ArrayType(ITEM_SCHEMA))])),
    _group("paginationOutput", "totalEntries"),
    _leaf("_corrupt_record"),
])

XML_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt_record",
               "ignoreSurroundingSpaces": "false"}

ROOT_ELEMENT = "findItemsResponse"
_COMMENTS = r"\s*(?:(?:<!--(?s:.*?)-->|<\?(?s:.*?)\?>)\s*)*"
# The document's first element, after an optional declaration, document type,
# comments and white space.
_ROOT_IS = r"\A" + _COMMENTS + r"(?:<!DOCTYPE[^>\[]*(?:\[[^\]]*\]\s*)?>" + _COMMENTS + ")?<" + ROOT_ELEMENT + r"[\s/>]"
# What follows the document's element; only comments may.
_AFTER_ROOT = r"</" + ROOT_ELEMENT + r"\s*>((?s:.*))\z"

NULL_BODY, MALFORMED, FAILURE = "null_body", "malformed", "failure"


def read_response_files(spark: SparkSession, folder: str) -> DataFrame:
    """(day, path, body) of response files kept one per file below ``<folder>/day=<date>/``."""
    files = spark.read.text(folder, wholetext=True)
    return files.select(F.col("day").cast("date").alias("day"), F.col("_metadata.file_path").alias("path"), F.col("value").alias("body"))


def parse_responses(responses: DataFrame) -> DataFrame:
    """Add ``doc`` (the parsed body), ``well_formed``, ``success`` and ``reason``.

    ``success``: well-formed, root ``findItemsResponse`` and ack ``Success``.
    ``reason`` is NULL for a usable response, else why it is not usable.
    """
    doc = F.from_xml(F.col("body"), RESPONSE_SCHEMA, XML_OPTIONS)
    # The parse is the document's only producer: as the output of a
    # one-element explode, later filters on it cannot be pushed beneath it
    # and re-evaluate it, so each body is parsed exactly once.
    parsed = responses.select("*", F.explode(F.array(doc)).alias("doc"))
    well_formed = (F.col("body").isNotNull() & F.col("doc._corrupt_record").isNull()
                   & F.regexp_extract("body", _AFTER_ROOT, 1).rlike(r"\A" + _COMMENTS + r"\z"))
    success = well_formed & F.col("body").rlike(_ROOT_IS) & (F.col("doc.ack") == "Success")
    reason = (F.when(F.col("body").isNull(), F.lit(NULL_BODY))
              .when(~well_formed, F.lit(MALFORMED))
              .when(~success, F.lit(FAILURE)))
    return (parsed.withColumn("well_formed", well_formed)
            .withColumn("success", F.coalesce(success, F.lit(False)))
            .withColumn("reason", reason))


def items_of(doc: Column) -> Column:
    """The item array of a parsed body, empty when absent."""
    return F.coalesce(doc["searchResult"]["item"], F.array().cast(T.ArrayType(ITEM_SCHEMA)))


def response_items(responses: DataFrame) -> DataFrame:
    """One row per item of every well-formed response, with raw leaf texts.

    ``position`` counts items from 0 in document order.
    """
    return items_of_parsed(parse_responses(responses))


def items_of_parsed(parsed: DataFrame) -> DataFrame:
    """:func:`response_items` for responses already passed through
    :func:`parse_responses`."""
    exploded = parsed.filter("well_formed").select("response_id", "kind", "search_key", "page", "min_price", "fetched_at",
                             F.posexplode(items_of(F.col("doc"))).alias("position", "item"))
    return item_fields(exploded, "page", "min_price")


def item_fields(exploded: DataFrame, *more: str) -> DataFrame:
    """The raw leaf texts of each ``item``, with its response's columns and ``more``."""
    i = F.col("item")
    return exploded.select(
        "response_id", F.col("position").cast("int").alias("position"), "kind", "search_key",
        "fetched_at",
        i["title"].alias("title"),
        i["viewItemURL"].alias("url"),
        i["sellingStatus"]["convertedCurrentPrice"].alias("price_text"),
        i["shippingInfo"]["shippingServiceCost"].alias("shipping_text"),
        i["sellerInfo"]["feedbackScore"].alias("feedback_text"),
        i["storeInfo"]["storeName"].alias("store"),
        i["sellerInfo"]["sellerUserName"].alias("username"),
        i["condition"]["conditionId"].alias("condition_text"),
        i["listingInfo"]["listingType"].alias("listing_type"),
        *more)


def response_totals(responses: DataFrame) -> DataFrame:
    """Per response: whether it parsed with an integer ``totalEntries``, that
    total (0 when not), and its number of items (0 when not well-formed)."""
    parsed = parse_responses(responses)
    total_text = F.col("doc.paginationOutput.totalEntries")
    total = F.when(F.col("well_formed") & total_text.rlike(r"^\s*[+-]?[0-9]+\s*$"),
                   F.trim(total_text).try_cast("bigint"))
    return parsed.select(
        "response_id",
        F.coalesce(total.isNotNull(), F.lit(False)).alias("ok"),
        F.coalesce(total, F.lit(0).cast("bigint")).alias("total_entries"),
        F.when(F.col("well_formed"), F.size(items_of(F.col("doc")))).otherwise(0).cast("int").alias("n_items"))


def malformed_responses(responses: DataFrame) -> DataFrame:
    """Responses without a usable result, with the reason."""
    return (parse_responses(responses).filter(F.col("reason").isNotNull())
            .select("response_id", "kind", "search_key", "fetched_at", "reason"))

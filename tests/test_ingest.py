"""Search responses: parsing, normalization and the price cursor."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from bazaarlens.operators import ingest
from bazaarlens.schemas import SEARCH_RESPONSES
from bazaarlens.sources import responses


def item(price=None, shipping=None, title="Red Widget &amp; Case", url="https://Shop.example/itm/A",
         feedback="5001", user="ann", store="store a", condition="1000", listing="FixedPrice"):
    def leaf(tag, value):
        return "" if value is None else f"<{tag}>{value}</{tag}>"
    selling = "" if price is None else f'<sellingStatus><convertedCurrentPrice currencyId="USD">{price}</convertedCurrentPrice></sellingStatus>'
    ship = "" if shipping is None else f'<shippingInfo><shippingServiceCost currencyId="USD">{shipping}</shippingServiceCost></shippingInfo>'
    seller = f"<sellerInfo>{leaf('sellerUserName', user)}{leaf('feedbackScore', feedback)}</sellerInfo>"
    return (f"<item>{leaf('title', title)}{leaf('viewItemURL', url)}{selling}{ship}{seller}"
            f"<storeInfo>{leaf('storeName', store)}</storeInfo><condition>{leaf('conditionId', condition)}</condition>"
            f"<listingInfo>{leaf('listingType', listing)}</listingInfo></item>")


def body(items, total=None, ack="Success"):
    pagination = "" if total is None else f"<paginationOutput><totalEntries>{total}</totalEntries></paginationOutput>"
    return (f'<?xml version="1.0"?><findItemsResponse><ack>{ack}</ack><searchResult>{"".join(items)}'
            f"</searchResult>{pagination}</findItemsResponse>")


def frame(spark, rows):
    data = [(i + 1, kind, key, None, Decimal(mp) if mp is not None else None, "2026-01-05 10:11:12", b)
            for i, (kind, key, mp, b) in enumerate(rows)]
    df = spark.createDataFrame(data, "response_id long, kind string, search_key string, page int, "
                                     "min_price decimal(12,2), fetched_at string, body string")
    return df.withColumn("fetched_at", F.col("fetched_at").cast("timestamp_ntz")).select(
        *[f.name for f in SEARCH_RESPONSES.fields])


def test_price_cursor_is_a_fold(spark):
    saved = frame(spark, [
        ("keyword", "k", "1.00", body([item("5.00"), item("5.20"), item("5.40")], 200)),
        ("keyword", "k", "1.00", body([item("5.00"), item("5.50")], 199)),
        ("keyword", "k", "1.00", "<findItemsResponse><searchResult><item>"),
        ("keyword", "k", None, None),
    ])
    got = {r.response_id: (r.next_min_price, r.has_more) for r in ingest.price_cursor(saved).collect()}
    assert got == {1: (Decimal("5.50"), True), 2: (Decimal("6.00"), False),
                   3: (Decimal("1.00"), False), 4: (Decimal("0.00"), False)}


def test_normalization_lenient_and_strict(spark):
    saved = frame(spark, [("keyword", "k", "1.00", body([
        item("25.00", "4.99"),
        item("25.00"),
        item("25.00", store=None),
        item("25.00", feedback=None, user=None, condition=None),
        item(None),
        item("25.00", title=None),
        item("abc"),
        item("25.00", "N/A"),
    ], 8))])
    items = responses.response_items(saved)
    lenient = {r.position: r for r in ingest.normalize_items(items).collect()}
    strict = {r.position for r in ingest.normalize_items(items, strict=True).collect()}
    assert sorted(lenient) == [0, 1, 2, 3]
    assert strict == {0, 1, 2}
    assert lenient[0].price == Decimal("29.99")
    assert lenient[1].price == Decimal("25.00")
    assert lenient[0].title == "red widget & case"
    assert lenient[0].url == "https://shop.example/itm/a"
    assert lenient[2].store is None
    assert lenient[3].feedback is None and lenient[3].condition_id is None


def test_malformed_and_totals(spark):
    saved = frame(spark, [
        ("keyword", "k", "1.00", body([item("5.00")], 3)),
        ("keyword", "k", "1.00", None),
        ("keyword", "k", "1.00", "<findItemsResponse><ack>Success"),
        ("keyword", "k", "1.00", body([], None, ack="Failure")),
        ("keyword", "k", "1.00", "<html><body>502 Bad Gateway</body></html>"),
    ])
    reasons = {r.response_id: r.reason for r in responses.malformed_responses(saved).collect()}
    assert reasons == {2: "null_body", 3: "malformed", 4: "failure", 5: "failure"}
    totals = {r.response_id: (r.ok, r.total_entries, r.n_items) for r in responses.response_totals(saved).collect()}
    assert totals[1] == (True, 3, 1) and totals[2] == (False, 0, 0) and totals[4] == (False, 0, 0)


def test_code_lookup_stamps_search_key(spark):
    saved = frame(spark, [("upc", "0123", None, body([item("9.00")], 1))])
    rows = ingest.master_rows(responses.response_items(saved), strict=True).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.upc, r.upc_status, r.ean, r.ean_status, r.url_checked) == ("0123", "from_query", None, "pending", False)
    assert str(r.observed_at) == "2026-01-05 10:11:00"


LEAVES = ["title", "viewItemURL", "sellingStatus/convertedCurrentPrice", "shippingInfo/shippingServiceCost",
          "sellerInfo/feedbackScore", "storeInfo/storeName", "sellerInfo/sellerUserName",
          "condition/conditionId", "listingInfo/listingType"]


def _python_items(body):
    import xml.etree.ElementTree as ET
    if body is None:
        return None
    try:
        root = ET.fromstring(body)
    except ET.ParseError:
        return None
    found = root.find("searchResult")
    items = [] if found is None else found.findall("item")

    def leaf(item, path):
        node = item.find(path)
        return None if node is None else node.text
    return [tuple(leaf(i, p) for p in LEAVES) for i in items]


def test_items_match_python_xml_parser(spark, odd, sf001):
    import os
    for folder in (odd, sf001):
        saved = spark.read.parquet(os.path.join(folder, "search_responses.parquet"))
        got = {}
        for r in responses.response_items(saved).collect():
            got.setdefault(r.response_id, []).append((r.position, (
                r.title, r.url, r.price_text, r.shipping_text, r.feedback_text, r.store, r.username,
                r.condition_text, r.listing_type)))
        for row in saved.collect():
            want = _python_items(row.body)
            have = [v for _, v in sorted(got.get(row.response_id, []))]
            assert have == (want or []), row.response_id


def _python_reason(body):
    import xml.etree.ElementTree as ET
    if body is None:
        return "null_body"
    try:
        root = ET.fromstring(body)
    except ET.ParseError:
        return "malformed"
    ack = root.find("ack")
    if root.tag != "findItemsResponse" or ack is None or ack.text != "Success":
        return "failure"
    return None


def test_reasons_match_python_xml_parser(spark, odd, sf001):
    import os
    for folder in (odd, sf001):
        saved = spark.read.parquet(os.path.join(folder, "search_responses.parquet"))
        got = {r.response_id: r.reason for r in responses.malformed_responses(saved).collect()}
        want = {r.response_id: _python_reason(r.body) for r in saved.collect()}
        assert got == {k: v for k, v in want.items() if v is not None}


def test_a_malformed_body_leaves_the_cursor_at_its_start(spark):
    item = "<item><title>t</title><viewItemURL>u</viewItemURL><sellingStatus><convertedCurrentPrice>5.00</convertedCurrentPrice></sellingStatus></item>"
    body = f"<findItemsResponse><ack>Success</ack><searchResult>{item}</searchResult></findItemsResponse>"
    rows = [(n, "keyword", "k", None, Decimal("1.00"), None, b) for n, b in enumerate([body, body + " text after the root", body[:-5], None])]
    saved = spark.createDataFrame(rows, SEARCH_RESPONSES)
    assert {r.response_id: str(r.next_min_price) for r in ingest.price_cursor(saved).collect()} == {0: "5.50", 1: "1.00", 2: "1.00", 3: "1.00"}


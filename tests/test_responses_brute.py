"""Response jobs against straightforward Python over the same landed rows."""

from __future__ import annotations

import os
import re
import xml.etree.ElementTree as ET
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest

from bazaarlens.plans import jobs, runs

DECIMAL = re.compile(r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\s*$")
INTEGER = re.compile(r"^\s*[+-]?[0-9]+\s*$")
CENT = Decimal("0.01")


def money(text):
    if text is None or not DECIMAL.match(text):
        return None
    return Decimal(text.strip()).quantize(CENT, rounding=ROUND_HALF_UP)


def integer(text):
    return int(text.strip()) if text is not None and INTEGER.match(text) else None


def parse(body):
    if body is None:
        return None
    try:
        return ET.fromstring(body)
    except ET.ParseError:
        return None


def leaf(node, path):
    found = node.find(path)
    return None if found is None else found.text


def items(root):
    result = root.find("searchResult") if root is not None else None
    return [] if result is None else result.findall("item")


def success(body):
    root = parse(body)
    ack = None if root is None else root.find("ack")
    return root is not None and root.tag == "findItemsResponse" and ack is not None and ack.text == "Success"


def typed(item):
    """(url, title, item_price, price, feedback, condition, ...) or None when dropped."""
    url, title = leaf(item, "viewItemURL"), leaf(item, "title")
    p_text, s_text = leaf(item, "sellingStatus/convertedCurrentPrice"), leaf(item, "shippingInfo/shippingServiceCost")
    p, s = money(p_text), money(s_text)
    if url is None or title is None or p is None or (s_text is not None and s is None):
        return None
    return {"url": url.lower(), "title": title.lower(), "item_price": p, "price": p + (s or Decimal(0)),
            "feedback": integer(leaf(item, "sellerInfo/feedbackScore")),
            "condition_id": integer(leaf(item, "condition/conditionId")),
            "store": leaf(item, "storeInfo/storeName"), "username": leaf(item, "sellerInfo/sellerUserName"),
            "listing_type": leaf(item, "listingInfo/listingType")}


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def folder(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def saved_rows(spark, folder):
    return spark.read.parquet(os.path.join(folder, "search_responses.parquet")).collect()


def test_price_cursor(spark, folder):
    want = {}
    for r in saved_rows(spark, folder):
        if r.kind != "keyword" or r.page is not None:
            continue
        root = parse(r.body)
        cursor = r.min_price if r.min_price is not None else Decimal("0.00")
        for item in items(root):
            t = typed(item)
            if t is not None and t["price"] >= cursor:
                cursor = t["price"] + Decimal("0.50")
        total = None if root is None else integer(leaf(root, "paginationOutput/totalEntries"))
        want[r.response_id] = (r.search_key, cursor, total is not None and total >= 200)
    got = {r.response_id: (r.search_key, r.next_min_price, r.has_more)
           for r in jobs.price_cursor(spark, folder).collect()}
    assert got == want


def test_crawl_completeness(spark, folder):
    want = {}
    for r in saved_rows(spark, folder):
        k = want.setdefault((r.kind, r.search_key), [0, 0, 0, set(), None])
        k[0] += 1
        if not success(r.body):
            k[1] += 1
            continue
        root = parse(r.body)
        k[2] += len(items(root))
        k[3].update(u.lower() for u in (leaf(i, "viewItemURL") for i in items(root)) if u is not None)
        total = integer(leaf(root, "paginationOutput/totalEntries"))
        if total is not None:
            k[4] = total if k[4] is None else max(k[4], total)
    want = {key: (v[0], v[1], v[2], len(v[3]), v[4]) for key, v in want.items()}
    got = {(r.kind, r.search_key): (r.n_responses, r.n_failed, r.n_items, r.n_urls, r.reported_total)
           for r in jobs.crawl_completeness(spark, folder).collect()}
    assert got == want


def test_keyword_crawl_ingest(spark, folder):
    first = {}
    for r in saved_rows(spark, folder):
        if r.kind != "keyword" or r.page is not None:
            continue
        for pos, item in enumerate(items(parse(r.body))):
            t = typed(item)
            if t is None or t["listing_type"] != "FixedPrice" or not (Decimal(1) <= t["item_price"] <= Decimal(150)):
                continue
            order = (r.fetched_at, r.response_id, pos)
            if t["url"] not in first or order < first[t["url"]][0]:
                minute = datetime(*r.fetched_at.timetuple()[:5])
                first[t["url"]] = (order, (t["url"], None, "pending", None, "pending", t["price"], t["title"],
                                           t["condition_id"], t["feedback"], t["store"], t["username"],
                                           minute, None))
    want = sorted(v for _, v in first.values())
    got = sorted(tuple(r) for r in runs.keyword_crawl_ingest(spark, folder).collect())
    assert got == want

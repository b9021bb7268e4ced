"""Streams over many landed files equal the batch answers, also after a restart."""

from __future__ import annotations

import os
import re
import time
from decimal import Decimal
from xml.etree import ElementTree

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from bazaarlens.operators import listings as lst, pricing
from bazaarlens.sources import  tables
from bazaarlens.streaming import live_prices
from bazaarlens.streaming.live_prices import LivePrices


def land(df, folder, chunks, order):
    """Write ``df`` as ``chunks`` files, one write each, oldest first by ``order``."""
    ranked = df.withColumn("_chunk", F.ntile(chunks).over(Window.orderBy(*order)))
    for i in range(1, chunks + 1):
        ranked.filter(F.col("_chunk") == i).drop("_chunk").coalesce(1).write.mode("append").parquet(folder)
        time.sleep(0.02)
    return folder


def test_a_repeated_batch_counts_once(spark, odd, scratch, monkeypatch):
    rows = live_prices.listing_rows(tables.offer_feed(spark, odd))
    prices = LivePrices(spark, f"{scratch}/state")
    with monkeypatch.context() as patch:  # a stop between the two saves
        patch.setattr(prices.live, "replace", lambda rows: (_ for _ in ()).throw(OSError("stopped")))
        with pytest.raises(OSError):
            prices.update(rows, "batch 0")
    again = LivePrices(spark, f"{scratch}/state")
    assert again.update(rows, "batch 0") and not again.update(rows, "batch 1")
    want = pricing.fair_prices(lst.listings(tables.offer_feed(spark, odd)))
    assert {r.upc: r.n for r in again.fair_prices().collect()} == {r.upc: r.n for r in want.collect()}


def expected_request(row) -> tuple:
    """State and next minimum price after one response, read with Python's own XML parser."""
    try:
        root = ElementTree.fromstring(row.body or "")
        int(root.findtext("paginationOutput/totalEntries") or "")
    except (ElementTree.ParseError, ValueError):
        return "failed", None
    if int(root.findtext("paginationOutput/totalEntries")) < 200:
        return "complete", None
    cursor = row.min_price
    for item in root.findall("searchResult/item"):
        parts = [item.findtext("sellingStatus/convertedCurrentPrice"), item.findtext("shippingInfo/shippingServiceCost") or "0"]
        if item.findtext("viewItemURL") and item.findtext("title") and all(re.fullmatch(r"[0-9]+(\.[0-9]+)?", p or "") for p in parts):
            price = sum(map(Decimal, parts))
            cursor = price + Decimal("0.50") if price >= cursor else cursor
    return "open", cursor

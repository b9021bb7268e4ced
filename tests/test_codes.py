"""Reading codes from page text, checking them, and grouping them into products."""

from __future__ import annotations

from html.parser import HTMLParser

import pytest
from pyspark.sql import functions as F
from bazaarlens.operators import codes

# (label, text, code, status): the collector's reading rule on small texts.
CASES = [
    ("UPC", "UPC: 012345678905", "012345678905", "found"),
    ("UPC", "UPC:\n012345678905\n\n\n\n\n\nBrand", "012345678905", "found"),
    ("UPC", "UPC:\t012345678905\r", "012345678905", "found"),
    ("UPC", "UPC: 012345678905 Brand: X", None, "not_a_number"),
    ("UPC", "UPC: Does not apply", None, "not_a_number"),
    ("UPC", "UPC:\u00a0012345678905", None, "not_a_number"),
    ("UPC", "see UPC", None, "not_a_number"),
    ("UPC", "upc: 012345678905", None, "not_in_text"),
    ("UPC", "UPC:\t\t\t\t\t\t\t\t\t\t012345678905", "012345678", "found"),
    ("UPC", "UPC: 1234\n5678", "12345678", "found"),
    ("UPC", "UPC: 42", "42", "found"),
    ("EAN", "EAN: 4006381333931", "4006381333931", "found"),
    ("EAN", "CLEAN copy. EAN: 4006381333931", None, "not_a_number"),
    ("EAN", "", None, "not_in_text"),
]


def test_latest_successful_page_decides(spark):
    pages = spark.createDataFrame([
        (1, "https://x/A", 200, "2026-01-01 00:00:00", bytearray(b"UPC: 111")),
        (2, "https://x/a", 200, "2026-01-02 00:00:00", bytearray(b"UPC: 222")),
        (3, "https://x/a", 500, "2026-01-03 00:00:00", bytearray(b"UPC: 333")),
        (4, "https://x/b", 200, "2026-01-01 00:00:00", None),
    ], "page_id long, url string, status int, fetched_at string, html binary").withColumn(
        "fetched_at", F.col("fetched_at").cast("timestamp_ntz"))
    rows = {r.url: r for r in codes.latest_codes_per_url(pages).collect()}
    assert list(rows) == ["https://x/a"]
    assert (rows["https://x/a"].upc, rows["https://x/a"].upc_status) == ("222", "found")


def _union_find(pairs, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: min(g) for g in groups.values() for n in g}


def test_product_components_match_union_find(spark):
    # A chain longer than one round, a shared code used as both UPC and EAN,
    # isolated codes and listings without codes.
    rows = [("u1", "e1"), ("u2", "e1"), ("u2", "e2"), ("u3", "e2"), ("u4", None), (None, "e9"),
            ("u5", "u5"), ("e7", "u6"), ("u6", "e8"), (None, None), ("u1", "e1")]
    master = spark.createDataFrame(rows, "upc string, ean string")
    got = {r.code: r.component for r in codes.product_components(master).collect()}
    nodes = {c for pair in rows for c in pair if c is not None}
    pairs = [(a, b) for a, b in rows if a is not None and b is not None]
    assert got == _union_find(pairs, nodes)


def test_long_chain_converges(spark):
    # A path of 300 codes, listed in an order that makes plain propagation slow.
    chain = [(f"c{i:04d}", f"c{i + 1:04d}") for i in range(300)][::-1]
    master = spark.createDataFrame(chain, "upc string, ean string")
    got = {r.component for r in codes.product_components(master).collect()}
    assert got == {"c0000"}


def _python_codes(html_bytes):
    import html as html_lib
    import re
    text = html_bytes.decode("utf-8", "ignore")
    text = re.sub(r"(?is)<!--.*?-->|<script\b[^>]*>.*?</script\s*>|<style\b[^>]*>.*?</style\s*>", "", text)
    text = re.sub(r"<[A-Za-z/!?][^>]*>", "", text)
    text = html_lib.unescape(text)
    out = []
    for label in ("UPC", "EAN"):
        at = text.find(label)
        if at < 0:
            out += [None, "not_in_text"]
            continue
        rest = text[at + 3:at + 23].replace("\n", "").replace(":", "").strip(" \t\n\r\x0b\x0c")
        ok = rest != "" and all("0" <= ch <= "9" for ch in rest)
        out += [rest if ok else None, "found" if ok else "not_a_number"]
    return tuple(out)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_page_codes_match_plain_python(spark, folder):
    import os
    from bazaarlens.plans import jobs
    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    upc = {r.page_id: (r.upc, r.upc_status) for r in jobs.extract_upc(spark, tables_dir).collect()}
    ean = {r.page_id: (r.ean, r.ean_status) for r in jobs.extract_ean(spark, tables_dir).collect()}
    pages = spark.read.parquet(os.path.join(tables_dir, "listing_pages.parquet")).filter(
        "status = 200 AND html IS NOT NULL").collect()
    assert set(upc) == set(ean) == {p.page_id for p in pages}
    for p in pages:
        assert upc[p.page_id] + ean[p.page_id] == _python_codes(bytes(p.html)), p.page_id


class VisibleText(HTMLParser):
    """Text outside scripts and styles, as Python's own parser reads it."""

    def __init__(self):
        super().__init__()
        self.hidden, self.parts = 0, []

    def handle_starttag(self, tag, attrs):
        self.hidden += tag in ("script", "style")

    def handle_endtag(self, tag):
        self.hidden -= tag in ("script", "style")

    def handle_data(self, data):
        if not self.hidden:
            self.parts.append(data)


"""Runs that continue from a stored master: the crawl with its enrichment, and the master CSV."""

from __future__ import annotations

import html
import re

import pytest
from pyspark.errors import AnalysisException

from bazaarlens.plans import runs
from bazaarlens.sources import tables


def label(text: str, name: str) -> str:
    if name not in text:
        return "not in text"
    code = re.sub("[\n:]", "", text.split(name, 1)[1][:20]).strip(" \t\n\r\x0b\x0c")
    return code if re.fullmatch("[0-9]+", code) else "not a number"


def page_texts(spark, folder: str) -> dict[str, str]:
    """Text of the newest successful page per URL, read without the library's functions."""
    newest = {}
    for row in tables.listing_pages(spark, folder).collect():
        if row.status == 200 and row.html is not None:
            newest[row.url.lower()] = max(newest.get(row.url.lower(), ()), (row.fetched_at, row.page_id, bytes(row.html)))
    bare = lambda page: re.sub(r"(?is)<!--.*?-->|<script\b.*?</script\s*>|<style\b.*?</style\s*>|<[^>]*>", "", page)
    return {url: html.unescape(bare(body.decode("utf-8", "ignore"))) for url, (_, _, body) in newest.items()}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_master_csv_is_enriched_and_keeps_every_other_text(spark, request, folder):
    folder = request.getfixturevalue(folder)
    order = ["Timestamp", "Price", "Title", "UPC", "EAN", "Condition", "Feedback", "Seller", "Username", "URLcheck"]
    want = {}
    for row in tables.legacy_master(spark, folder).collect():
        least = tuple(row[c].encode() for c in order)
        want[row.URL] = min(want.get(row.URL, least), least)
    texts = page_texts(spark, folder)
    got = runs.master_csv_enrichment_run(spark, folder).collect()
    assert len(got) == len(want)
    filled = 0
    for row in got:
        old = dict(zip(order, (v.decode() for v in want[row.URL]), strict=True)) | {"URL": row.URL}
        if old["UPC"] == "no upc" and row.URL in texts:
            old |= {"UPC": label(texts[row.URL], "UPC"), "EAN": label(texts[row.URL], "EAN"), "URLcheck": "yes"}
            filled += 1
        assert row.asDict() == old
    assert filled


def test_a_missing_master_csv_fails(spark, sf0001, scratch):
    with pytest.raises(AnalysisException):
        runs.enrich_master_csv(spark, f"{scratch}/none", f"{scratch}/out", tables.listing_pages(spark, sf0001))


def test_ingest_runs_merge_into_one_master_and_stored_rows_win(spark, sf0001, scratch):
    location = f"{scratch}/master"
    first = {r.url: r for r in runs.paged_search_ingest(spark, sf0001, location).collect()}
    both = {r.url: r for r in runs.code_lookup_ingest(spark, sf0001, location).collect()}
    alone = {r.url for r in runs.code_lookup_ingest(spark, sf0001).collect()}
    assert first and alone
    assert both.keys() == first.keys() | alone
    assert all(both[url] == row for url, row in first.items())

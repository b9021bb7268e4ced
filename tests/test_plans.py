"""Physical plans keep the properties the jobs rely on at scale."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from bazaarlens.operators import codes
from bazaarlens.plans import jobs
from bazaarlens.sources import tables


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


CORE = [jobs.fair_prices, jobs.underpriced_leads, jobs.code_counts, jobs.condition_price_stats,
        jobs.keyword_search, jobs.upc_search, jobs.store_search, jobs.enrich_update, jobs.refetch_urls,
        jobs.code_crosswalk, jobs.pending_requests, jobs.crawl_completeness]


@pytest.mark.parametrize("job", CORE, ids=[j.__name__ for j in CORE])
def test_no_python_rows_and_no_cartesian_product(spark, sf001, job):
    text = plan_text(job(spark, sf001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in text


def test_master_filters_reach_the_scan_and_limit_before_shuffle(spark, sf001):
    text = plan_text(jobs.master_listings(spark, sf001).select("url", "price"))
    assert "PushedFilters: [IsNotNull(listing_type), EqualTo(listing_type,FixedPrice), IsNotNull(item_price)]" in text
    assert "row_number(), 1, Partial" in text
    assert "title" not in text.split("ReadSchema:")[1].split("\n")[0]


def test_fair_prices_shuffles_once_after_the_master(spark, sf001):
    # One exchange de-duplicates URLs, one groups by UPC.
    text = plan_text(jobs.fair_prices(spark, sf001))
    assert text.count("Exchange (") == 2
    assert "HashAggregate" in text


def test_each_body_is_parsed_once(spark, sf001):
    assert plan_text(jobs.normalize_lenient(spark, sf001)).count("from_xml(") == 1


def test_page_bodies_are_not_shuffled_and_the_feed_is_read_once(spark, sf001):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan_text(codes.enrich_from_pages(jobs.master_listings(spark, sf001), tables.listing_pages(spark, sf001)))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    exchanges = re.findall(r"\) Exchange\nInput \[[0-9]+\]: (.*)", text)
    assert exchanges and not any("html" in columns for columns in exchanges)
    assert text.count("offer_feed.parquet") == 1


"""Replaying price-cursor chains and the listings a cursor steps over."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from bazaarlens.operators import cursor
from tests.test_ingest import body, frame, item


def responses(spark, rows):
    df = frame(spark, [(k, key, mp, b) for k, key, mp, b, _ in rows])
    times = {i + 1: t for i, (*_, t) in enumerate(rows)}
    stamp = F.create_map(*[x for rid, t in times.items() for x in (F.lit(rid), F.lit(t))])
    return df.withColumn("fetched_at", stamp[F.col("response_id")].cast("timestamp_ntz"))


def test_chains_and_stop_reasons(spark):
    rows = [
        # Chain 1 of "bolt": two links, then the service reports the end.
        ("keyword", "bolt", "1.00", body([item("5.00"), item("5.20")], 200), "2026-01-01 00:00:00"),
        ("keyword", "bolt", "5.50", body([item("6.00")], 10), "2026-01-01 00:01:00"),
        # The same response saved again: a repeat, not a new chain.
        ("keyword", "bolt", "5.50", body([item("6.00")], 10), "2026-01-01 00:01:30"),
        # Chain 2 of "bolt": more pages reported, but nothing asked for them.
        ("keyword", "bolt", "1.00", body([item("5.00")], 500), "2026-01-02 00:00:00"),
        # "drill": the second response fails, ending its chain.
        ("keyword", "drill", "1.00", body([item("9.00")], 300), "2026-01-01 00:00:00"),
        ("keyword", "drill", "9.50", "<findItemsResponse><ack>Success", "2026-01-01 00:02:00"),
        # A paged search is not a cursor chain.
        ("keyword", "drill", "25.00", body([item("30.00")], 300), "2026-01-01 00:03:00"),
    ]
    saved = responses(spark, rows).withColumn("page", F.when(F.col("response_id") == 7, F.lit(1)))
    got = {(r.search_key, r.chain): (r.first_response_id, r.last_response_id, r.n_responses, r.n_repeats,
                                     r.stop_reason)
           for r in cursor.cursor_chain_replay(saved).collect()}
    assert got == {("bolt", 1): (1, 3, 3, 1, "complete"), ("bolt", 2): (4, 4, 1, 0, "cut_off"),
                   ("drill", 1): (5, 6, 2, 0, "failed_response")}


def test_skipped_offers_inside_the_gap(spark):
    rows = [("keyword", "red widget", "1.00",
             body([item("10.00", url="https://x/a"), item("10.10", url="https://x/b")], 200),
             "2026-01-01 00:00:00")]
    saved = responses(spark, rows)
    # The cursor moves to 10.50 (10.10 does not move it), so the gap is
    # [10.10, 10.50). Made-up listings: one inside it not returned, one returned,
    # one at the next minimum, one for another keyword.
    matches = spark.createDataFrame([
        ("red widget", "https://x/b", Decimal("10.10")),
        ("red widget", "https://x/c", Decimal("10.40")),
        ("red widget", "https://x/d", Decimal("10.50")),
        ("blue bolt", "https://x/e", Decimal("10.30")),
    ], "search_key string, url string, price decimal(12,2)")
    got = [(r.url, r.gap_low, r.gap_high) for r in cursor.cursor_skipped_offers(saved, matches).collect()]
    assert got == [("https://x/c", Decimal("10.10"), Decimal("10.50"))]

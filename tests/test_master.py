"""Laws of the master's upkeep: first-wins merges, update-joins, storage."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from bazaarlens.operators import codes, listings as lst
from bazaarlens.plans import jobs
from bazaarlens.sources import storage, tables

STORED = ["url", "obs_id", "price", "upc", "upc_status", "ean", "ean_status", "title", "feedback", "observed_at"]


def test_master_append_is_idempotent_and_stored_rows_win(spark, odd):
    offers = lst.fixed_price_offers(tables.offer_feed(spark, odd)).select(*STORED)
    stored = lst.dedup_first(offers.filter(F.col("observed_at") < "2026-03-01")).select(*STORED)
    new = offers.filter(F.col("observed_at") >= "2026-03-01")
    once = lst.master_append(stored, new)
    twice = lst.master_append(once, new)
    assert sorted(once.collect()) == sorted(twice.collect())
    assert once.select("url").distinct().count() == once.count()
    kept = {r.url: r.obs_id for r in stored.collect()}
    assert all(kept[r.url] == r.obs_id for r in once.collect() if r.url in kept)


def test_enrich_update_twice_changes_nothing(spark, sf0001):
    master = jobs.master_listings(spark, sf0001)
    results = tables.code_results(spark, sf0001)
    once = codes.enrich_update(master, results)
    twice = codes.enrich_update(once, results)
    assert sorted(once.collect()) == sorted(twice.collect())
    assert once.count() == master.count()


def test_versions_switch_only_after_commit(spark, scratch):
    location = os.path.join(scratch, "master")
    assert storage.read_master(spark, location) is None
    first = spark.createDataFrame([("a", 1)], "url string, n int")
    second = spark.createDataFrame([("a", 2), ("b", 3)], "url string, n int")
    p1 = storage.write_version(first, location)
    p2 = storage.write_version(second, location)
    assert sorted(storage.read_master(spark, location).collect()) == sorted(second.collect())
    assert sorted(spark.read.parquet(p1).collect()) == sorted(first.collect())
    assert p1 != p2
    # A directory without a commit record (an abandoned attempt) is never read,
    # and the next write does not collide with it.
    spark.createDataFrame([("z", 9)], "url string, n int").write.parquet(os.path.join(location, "v00000003"))
    assert sorted(storage.read_master(spark, location).collect()) == sorted(second.collect())
    storage.write_version(first, location)
    assert sorted(storage.read_master(spark, location).collect()) == sorted(first.collect())


def test_snapshot_replaces_only_its_label(spark, scratch):
    root = os.path.join(scratch, "snapshots")
    a = spark.createDataFrame([("a", 1)], "url string, n int")
    b = spark.createDataFrame([("b", 2)], "url string, n int")
    storage.write_snapshot(a, root, "202601010000")
    storage.write_snapshot(b, root, "202602020000")
    storage.write_snapshot(b, root, "202601010000")
    rows = spark.read.parquet(root).select("url", F.col("snapshot").cast("string")).collect()
    assert sorted((r.url, r.snapshot) for r in rows) == [("b", "202601010000"), ("b", "202602020000")]


def test_bootstrap_starts_empty_only_when_absent(spark, scratch):
    empty = storage.bootstrap_legacy(spark, os.path.join(scratch, "nothing_here"))
    assert empty.count() == 0 and len(empty.columns) == 13
    broken = os.path.join(scratch, "broken.parquet")
    with open(broken, "wb") as fh:
        fh.write(b"not parquet at all")
    try:
        storage.bootstrap_legacy(spark, broken).collect()
    except Exception:
        pass
    else:
        raise AssertionError("an unreadable master must fail the job")

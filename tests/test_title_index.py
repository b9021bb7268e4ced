"""Keyword searches answered from the stored title index."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from bazaarlens.operators import listings, search, title_index
from bazaarlens.plans import expected_sql as ref
from bazaarlens.plans import runs
from bazaarlens.sources import tables
from tests.compare import assert_same_rows, duck_rows, spark_rows


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_indexed_search_equals_sql(spark, request, folder):
    folder = request.getfixturevalue(folder)
    assert_same_rows(spark_rows(runs.indexed_keyword_search(spark, folder)), duck_rows(ref.KEYWORD_SEARCH_SQL, folder))


def test_listings_added_later_are_found(spark, sf0001, scratch):
    """Also by words that the index didn't know when it was created."""
    master = listings.listings(tables.offer_feed(spark, sf0001)).select("url", "title", "price", "obs_id")
    late = F.crc32("url") % 3 == 0
    master = master.withColumn("title", F.when(late, F.concat("title", F.lit(" Newword newword"))).otherwise(F.col("title")))
    seeds = tables.search_seeds(spark, sf0001).select("kind", "search_key").union(
        spark.createDataFrame([("keyword", "newword"), ("keyword", "nowhere newword"), ("keyword", " , ")], "kind string, search_key string"))
    title_index.create(master.filter(~late), f"{scratch}/index")
    title_index.add(master.filter(late), f"{scratch}/index")
    found = title_index.search(spark, f"{scratch}/index", seeds)
    expected = spark_rows(search.keyword_search(master, seeds))
    assert "newword" in {row[0] for row in expected}
    assert_same_rows(spark_rows(found), expected)
    assert not [path for path in found.inputFiles() if "offer_feed" in path]


def test_index_without_listings(spark, odd, scratch):
    master = listings.listings(tables.offer_feed(spark, odd))
    title_index.create(master.limit(0), f"{scratch}/index")
    seeds = tables.search_seeds(spark, odd)
    assert title_index.search(spark, f"{scratch}/index", seeds).isEmpty()
    title_index.add(master, f"{scratch}/index")
    assert title_index.search(spark, f"{scratch}/index", seeds).count() == search.keyword_search(master, seeds).count()

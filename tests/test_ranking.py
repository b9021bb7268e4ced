"""Skew-safe row numbers and previous-row lookups equal their window forms."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from bazaarlens.operators.ranking import rank_within, with_previous


def skewed(spark):
    # One key holds most rows, so it spans many range partitions.
    hot = [("hot", i, (i * 7919) % 1000) for i in range(3000)]
    cold = [(f"k{i % 17}", 10000 + i, i % 13) for i in range(500)]
    return spark.createDataFrame(hot + cold, "key string, id long, v long")


def test_rank_within_equals_row_number(spark):
    df = skewed(spark)
    got = rank_within(df, ["key"], ["v", "id"], "r", partitions=7)
    want = df.withColumn("r", F.row_number().over(Window.partitionBy("key").orderBy("v", "id")))
    assert sorted(got.collect()) == sorted(want.collect())


def test_global_rank(spark):
    df = skewed(spark).select("id")
    got = {r.id: r.r for r in rank_within(df, [], ["id"], "r", partitions=5).collect()}
    assert sorted(got) == sorted(got, key=got.get) and sorted(got.values()) == list(range(1, len(got) + 1))


def test_with_previous_equals_lag(spark):
    df = skewed(spark)
    got = with_previous(df, ["key"], ["v", "id"], ["v"], partitions=6)
    want = df.withColumn("prev_v", F.lag("v").over(Window.partitionBy("key").orderBy("v", "id")))
    assert sorted(got.collect()) == sorted(want.collect())

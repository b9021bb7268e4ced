"""Consistency checks of the offer feed's code and price fields."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaarlens.schemas import FOUND, FROM_QUERY

def feed_rules() -> dict:
    """Rule name and the condition that breaks it."""
    return {
        "no_price": F.col("item_price").isNull(),
        "upc_missing": F.col("upc_status").isin(FOUND, FROM_QUERY) & F.col("upc").isNull(),
        "upc_unexpected": F.col("upc").isNotNull() & ~F.col("upc_status").isin(FOUND, FROM_QUERY),
        "ean_missing": (F.col("ean_status") == FOUND) & F.col("ean").isNull(),
        "ean_unexpected": F.col("ean").isNotNull() & (F.col("ean_status") != FOUND),
        "short_code": (F.col("upc_status") == FOUND) & (F.length("upc") < 8),
    }


def feed_violations(feed: DataFrame) -> DataFrame:
    """One row per distinct (obs_id, rule) broken; re-delivered rows give one row."""
    broken = F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in feed_rules().items()])
    return (feed.select("obs_id", F.explode(F.filter(broken, lambda r: r.isNotNull())).alias("rule"))
            .distinct())


def clean_feed(feed: DataFrame, violations: DataFrame) -> DataFrame:
    """Feed rows that break no rule."""
    return feed.join(violations.select("obs_id").distinct(), "obs_id", "left_anti")

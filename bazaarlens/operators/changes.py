"""What changed over time: between two copies of the master, and from week to week."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bazaarlens.operators.listings import fixed_price_offers

COMPARED = ["condition_id", "ean", "feedback", "price", "store", "title", "upc", "username"]


def monday(at: Column) -> Column:
    """The Monday of the week a time lies in."""
    day = F.to_date(at)
    return F.date_sub(day, F.weekday(day))


def newest_listings(offers: DataFrame) -> DataFrame:
    """Per URL the fields of its newest fixed-price observation, by (observed_at, obs_id)."""
    newest = F.max_by(F.struct(*COMPARED), F.struct("observed_at", "obs_id"))
    return fixed_price_offers(offers).groupBy("url").agg(newest.alias("n")).select("url", "n.*")


def snapshot_changes(older: DataFrame, newer: DataFrame, key: str = "url", fields: list[str] | None = None) -> DataFrame:
    """One row per ``key`` that is new, gone or changed, with the names of changed fields and the newer values.

    Both copies hold a key once. NULL equals NULL.
    """
    fields = sorted(fields or COMPARED)
    pack = lambda copy, name: copy.select(key, F.struct(*fields).alias(name))
    both = pack(older, "old").join(pack(newer, "new"), key, "full_outer")
    differing = F.filter(F.array(*[F.when(~F.col(f"old.{f}").eqNullSafe(F.col(f"new.{f}")), F.lit(f)) for f in fields]), lambda f: f.isNotNull())
    change = F.when(F.col("old").isNull(), "new").when(F.col("new").isNull(), "gone").when(F.size(differing) > 0, "changed")
    return (both.withColumn("change", change).filter("change is not null")
            .select(key, "change", F.when(F.col("change") == "changed", differing).otherwise(F.array().cast("array<string>")).alias("changed_fields"),
                    *[F.col(f"new.{f}").alias(f) for f in fields]))


def apply_changes(older: DataFrame, changes: DataFrame, key: str = "url") -> DataFrame:
    """The newer copy, from the older one and what :func:`snapshot_changes` found."""
    return (older.join(changes.select(key), key, "left_anti")
            .unionByName(changes.filter("change != 'gone'").select(*older.columns)))


def daily_code_sketches(offers: DataFrame, log_entries: int = 14) -> DataFrame:
    """(day, codes): a theta sketch of each day's distinct UPCs, at most 8 * 2 ** ``log_entries`` bytes."""
    return (offers.filter("upc is not null").groupBy(F.to_date("observed_at").alias("day"))
            .agg(F.theta_sketch_agg("upc", log_entries).alias("codes")))


def weekly_code_turnover(sketches: DataFrame, log_entries: int = 14) -> DataFrame:
    """Per week with codes: how many it had, how many the week before lacked, and how many of that week's are gone.

    Answered from daily sketches alone. Counts are estimates with a standard error
    below 1 percent of both weeks' codes together.
    """
    weeks = sketches.groupBy(monday(F.col("day")).alias("week")).agg(F.theta_union_agg("codes", log_entries).alias("codes"))
    before = weeks.select(F.date_add("week", 7).alias("week"), F.col("codes").alias("old"))
    count = F.theta_sketch_estimate
    return weeks.join(before, "week", "left").select(
        "week", count("codes").alias("n_codes"),
        F.when(F.col("old").isNull(), count("codes")).otherwise(count(F.theta_difference("codes", "old"))).alias("n_new"),
        F.when(F.col("old").isNull(), F.lit(0).cast("bigint")).otherwise(count(F.theta_difference("old", "codes"))).alias("n_gone"))


def weekly_price_index(offers: DataFrame) -> DataFrame:
    """The general price level per week, from products seen both then and in the latest earlier week with any.

    A product is a UPC in one condition. ``change`` is the geometric mean of its
    price ratios; the index starts at 100 and is unchanged where nothing compares.
    """
    seen = (fixed_price_offers(offers).filter("upc is not null and price > 0")
            .select("obs_id", "upc", "condition_id", "price", monday(F.col("observed_at")).alias("week")).dropDuplicates(["obs_id"]))
    means = seen.groupBy("week", "upc", "condition_id").agg((F.sum("price").cast("double") / F.count("*")).alias("mean"))
    # One row per week, so an unpartitioned window stays small.
    in_order = Window.orderBy("week")
    weeks = means.select("week").distinct().withColumn("before", F.lag("week").over(in_order))
    now = means.join(F.broadcast(weeks), "week").alias("now")
    then = means.alias("then")
    same = ((F.col("now.before") == F.col("then.week")) & (F.col("now.upc") == F.col("then.upc"))
            & F.col("now.condition_id").eqNullSafe(F.col("then.condition_id")))
    changes = (now.join(then, same).groupBy("now.week")
               .agg(F.count("*").alias("n_products"), F.avg(F.log(F.col("now.mean") / F.col("then.mean"))).alias("step")))
    return weeks.join(changes, "week", "left").select(
        "week", F.coalesce("n_products", F.lit(0)).alias("n_products"), F.exp("step").alias("change"),
        (100 * F.exp(F.sum(F.coalesce("step", F.lit(0.0))).over(in_order))).alias("index_value"))

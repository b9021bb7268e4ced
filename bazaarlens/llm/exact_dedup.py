"""Exact de-duplication with an extendible-hash index on shared files.

Texts are equal when they are identical after each run of white space became
one space. Every text gets a 64-bit key. Keys held by several rows go to an
index of bucket files: the directory starts with one entry and doubles while a
bucket has more keys than a task should own, splitting only the buckets that
are overfull. A bucket covers a range of keys, and its tasks own the chains in
it: the rows of one key are compared, byte by byte, with the row of the smallest
id; rows that differ (two texts with one key) go on to the next link, until none
is left. A key with very many rows is cut into parts, each a task's work, which
all get the text to compare with.

Only DataFrame functions are used; texts that occur once are never moved.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bazaarlens.llm.storage import stored


def normalised(text: Column) -> Column:
    """White space runs as one space; null as the empty text."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def _cell(depth: int) -> Column:
    """The first ``depth`` bits of the hash."""
    return F.shiftrightunsigned("hash", 64 - depth) if depth else F.lit(0).cast("long")


def directory(keys: DataFrame, bucket_keys: int) -> tuple[int, list[int]]:
    """Depth and bucket numbers: entry i names the bucket of hashes whose first bits are i."""
    depth, entries = 0, [0]
    while True:
        sizes = {row.cell: row.n for row in keys.groupBy(_cell(depth).alias("cell")).agg(F.count("*").alias("n")).collect()}
        held: dict[int, int] = {}
        for cell, bucket in enumerate(entries):
            held[bucket] = held.get(bucket, 0) + sizes.get(cell, 0)
        overfull = {bucket for bucket, n in held.items() if n > bucket_keys}
        if not overfull:
            return depth, entries
        depth += 1
        split, new = [], max(entries) + 1
        for bucket in entries:
            split += [bucket, bucket]
        for bucket in overfull:  # a bucket's entries are neighbours: the upper half moves out
            mine = [i for i, b in enumerate(split) if b == bucket]
            for i in mine[len(mine) // 2:]:
                split[i] = new
            new += 1
        entries = split


def duplicate_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", bucket_keys: int = 1_000_000,
                     part_rows: int = 1_000) -> DataFrame:
    """One row per row of ``docs``: ``key``, keep_id, group_size, kept, text_sha256.

    Of equal texts the row with the smallest id stays. Null texts equal empty
    ones. A row with a null id is in no group: it stays, with a null keep_id.
    Rows that repeat an id and its text are counted but share one decision. The
    rows of one key are written in parts of about ``part_rows``.
    """
    texts = docs.select(F.col(key).alias("id"), normalised(F.col(text)).alias("text"))
    hashed = texts.withColumn("hash", F.xxhash64("text"))
    keys = stored(hashed.select("id", "hash", F.sha2("text", 256).alias("text_sha256")), "dedup_keys")
    shared = stored(keys.filter("id is not null").groupBy("hash").agg(F.count("*").alias("n")).filter("n > 1"), "dedup_shared")

    depth, entries = directory(shared, bucket_keys)
    bucket = F.element_at(F.lit(entries), (_cell(depth) + 1).cast("int")) if depth else F.lit(0)
    parts = F.ceil(F.col("n") / part_rows)
    owned = ["bucket", "part", "hash"]
    chains = stored(hashed.filter("id is not null").join(shared, "hash")
                    .select("id", "hash", "text", bucket.alias("bucket"), parts.alias("parts"), F.pmod(F.xxhash64("id"), parts).alias("part"))
                    .repartition("bucket", "part", F.pmod(F.col("hash"), F.lit(64))), "dedup_buckets")
    links = []
    while True:
        first = (chains.groupBy("bucket", "hash", "parts").agg(F.min(F.struct("id", "text")).alias("first"))
                 .select("bucket", "hash", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"),
                         F.col("first.id").alias("keep_id"), F.col("first.text").alias("first_text")))
        equal = F.col("text") == F.col("first_text")
        link = stored(chains.join(first, owned).select(
            "id", *owned, "parts", "keep_id", equal.alias("equal"), F.when(~equal, F.col("text")).alias("text")), "dedup_links")
        links.append(link.filter("equal").select("id", "hash", "keep_id"))
        chains = link.filter("not equal").select("id", "text", "parts", *owned)
        if chains.isEmpty():
            break
    members = reduce(DataFrame.union, links)
    sizes = members.groupBy("hash", "keep_id").agg(F.count("*").alias("group_size"))
    members = members.distinct().join(sizes, ["hash", "keep_id"])
    keep_id = F.coalesce("keep_id", "id")
    return keys.join(members, ["id", "hash"], "left").select(
        F.col("id").alias(key), keep_id.alias("keep_id"), F.coalesce("group_size", F.lit(1)).alias("group_size"),
        F.coalesce(keep_id == F.col("id"), F.lit(True)).alias("kept"), "text_sha256")


def drop_copies(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without the rows that :func:`duplicate_groups` does not keep."""
    dropped = duplicate_groups(docs, key, text).filter("not kept").select(key)
    return docs.join(dropped, key, "left_anti").select(docs.columns)

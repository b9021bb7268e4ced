"""Shards along a Hilbert curve through several metadata columns.

Each column is cut into ranges of about equal row counts. The range numbers
are coordinates of a cell, and the Hilbert curve visits the cells so that
neighbours on the curve are neighbours in every column. Rows sorted along the
curve and cut into runs give files whose minima and maxima are narrow in all
columns at once, so a filter on any of them skips files.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bazaarlens.llm.storage import stored
from bazaarlens.operators.ranking import running_total

_LOCAL_BITS = 33


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place on the Hilbert curve of each row of ``cells`` (one column per dimension).

    The coordinates' bits are turned, from the highest down, into the curve's own
    axes (an exchange or a complement of the lower bits), then Gray-decoded and interleaved.
    """
    axes = [column.astype(np.int64) for column in cells.T]
    for level in range(bits - 1, 0, -1):
        bit, low = 1 << level, (1 << level) - 1
        for n, axis in enumerate(axes):
            on = (axis & bit) != 0
            swap = np.where(on, 0, (axes[0] ^ axis) & low)
            axes[0] = np.where(on, axes[0] ^ low, axes[0] ^ swap)
            if n:
                axes[n] = axis ^ swap
    for n in range(1, len(axes)):
        axes[n] = axes[n] ^ axes[n - 1]
    turn = np.zeros(len(cells), np.int64)
    for level in range(bits - 1, 0, -1):
        turn ^= np.where(axes[-1] & (1 << level), (1 << level) - 1, 0)
    place = np.zeros(len(cells), np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            place = place << 1 | ((axis ^ turn) >> level & 1)
    return place


def _text_cuts(df: DataFrame, column: str, ranges: int) -> list[str]:
    """Values that cut the column's texts into ``ranges`` ranges of about equal row counts, compared as whole texts."""
    counts = df.filter(F.col(column).isNotNull()).groupBy(F.col(column).cast("string").alias("value")).agg(F.count("*").alias("n"))
    counts = running_total(counts, [], ["value"], "n", "until")
    total = counts.agg(F.max("until")).first()[0] or 1
    reached = (counts.groupBy(F.expr(f"until * {ranges} div {total}").alias("share")).agg(F.min("value").alias("value"))
               .orderBy("share").collect())  # a row per range at most
    cuts: list[str] = []
    for share, value in reached:
        cuts += [value] * (min(share, ranges - 1) - len(cuts))
    return cuts


def _coordinates(df: DataFrame, columns: list[str], ranges: int) -> list[Column]:
    """The number of each column's range, from 0; nulls lie in the first."""
    numeric = [c for c in columns if isinstance(df.schema[c].dataType, (T.NumericType, T.BooleanType))]
    shares = [n / ranges for n in range(1, ranges)]
    found = df.agg(F.lit(0), *[F.percentile_approx(F.col(c).cast("double"), shares, 10_000) for c in numeric]).first()
    cuts = dict(zip(numeric, found[1:], strict=True))

    def coordinate(column: str) -> Column:
        kind, known = ("double", cuts[column] or []) if column in cuts else ("string", _text_cuts(df, column, ranges))
        value = F.col(column).cast(kind)
        return F.size(F.filter(F.array(*map(F.lit, known)).cast(f"array<{kind}>"), lambda cut: cut < value)).cast("long")

    return [coordinate(column) for column in columns]


def hilbert_shards(docs: DataFrame, dimensions: list[str], shards: int, key: str = "doc_id", bits: int = 5) -> DataFrame:
    """``docs`` with ``shard`` (0 to shards - 1) and ``slot`` (place in the shard, from 0).

    Shards hold equal numbers of rows, give or take one. Rows in one cell are
    ordered by ``key``, so a cell that holds most rows is cut like any other.
    Nulls lie in a column's first range. Columns named ``shard`` or ``slot`` are replaced.
    """
    docs = docs.drop("shard", "slot")

    @F.arrow_udf("long")
    def place(*columns: pa.Array) -> pa.Array:
        return pa.array(hilbert_index(np.stack([column.to_numpy(zero_copy_only=False) for column in columns], axis=1), bits))

    placed = docs.select(F.struct(*docs.columns).alias("doc"), place(*_coordinates(docs, dimensions, 1 << bits)).alias("place"))
    runs = stored(placed.repartitionByRange("place", f"doc.{key}").sortWithinPartitions("place", f"doc.{key}")
                  .withColumn("row", F.monotonically_increasing_id()), "hilbert_runs")
    part = F.shiftright("row", _LOCAL_BITS)
    sizes = sorted(runs.groupBy(part.alias("part")).count().collect())  # a row per task
    total = sum(n for _, n in sizes)
    before = np.cumsum([0, *[n for _, n in sizes]]).tolist()
    before = runs.sparkSession.createDataFrame(
        [(p, b) for (p, _), b in zip(sizes, before)], "part long, before long")
    rank = F.col("before") + F.col("row").bitwiseAND((1 << _LOCAL_BITS) - 1)
    ranked = runs.join(F.broadcast(before), part == F.col("part")).select("doc", rank.alias("rank"))
    shard = F.expr(f"rank * {shards} div {max(1, total)}")
    first = F.expr(f"(shard * {total} + {shards - 1}) div {shards}")
    return (ranked.withColumn("shard", shard).withColumn("slot", F.col("rank") - first)
            .select("doc.*", F.col("shard").cast("int").alias("shard"), "slot"))

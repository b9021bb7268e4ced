"""Row numbers and previous-row lookups that stay parallel under key skew.

``row_number().over(Window.partitionBy(key))`` sends every row of a key to one
task; when one search key or URL holds a third of the data that task holds a
third of the data. These helpers range-partition on the key *and* the order
columns instead. Spark samples the sort keys, so a hot key is spread over many
range partitions, each sorted locally. A row's position inside its partition
comes from ``monotonically_increasing_id`` (partition index in the upper bits,
record number in the lower 33 bits), and per-partition block sizes are summed
to stitch partitions together. Only the block table (at most one row per key
per partition) is grouped by key.

The order must be total (unique per row). Range bounds come from sampling,
and a shuffled input can reach the sampler in a different order on each
evaluation, so the tagged rows are written once with ``checkpoint()`` (to the
shared checkpoint folder) and every branch reads that copy. This also cuts
the lineage: a lost executor re-reads the checkpoint instead of recomputing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bazaarlens.session import checkpoint_root

_LOCAL_BITS = 33


def _partitions(df: DataFrame, n: int | None) -> int:
    if n:
        return n
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _same(keys: list[str], left: str, right: str) -> Column:
    conds = [F.col(f"{left}.{k}").eqNullSafe(F.col(f"{right}.{k}")) for k in keys]
    return reduce(lambda a, b: a & b, conds)


def ordered_partitions(df: DataFrame, keys: list[str], order: list[str],
                       partitions: int | None = None) -> DataFrame:
    """Range-partition and sort by ``keys + order``; add ``_part`` and ``_local``.

    ``_part`` is the range partition, ``_local`` the 0-based position inside
    it. No key ever needs to fit in one task.
    """
    cols = [*keys, *order]
    checkpoint_root(df.sparkSession)
    rid = F.monotonically_increasing_id()
    tagged = (df.repartitionByRange(_partitions(df, partitions), *cols)
              .sortWithinPartitions(*cols)
              .withColumn("_rid", rid)
              .withColumn("_part", F.shiftright(F.col("_rid"), _LOCAL_BITS))
              .withColumn("_local", F.col("_rid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1)))
              .drop("_rid"))
    return tagged.checkpoint(eager=True)


def rank_within(df: DataFrame, keys: list[str], order: list[str], rank_col: str = "rank",
                partitions: int | None = None) -> DataFrame:
    """Add ``rank_col``: the 1-based position of each row within its key in ``order``.

    With no keys this is a global row number. Equivalent to
    ``row_number().over(Window.partitionBy(*keys).orderBy(*order))``.
    """
    tagged = ordered_partitions(df, keys, order, partitions)
    blocks = (tagged.groupBy("_part", *keys)
              .agg(F.min("_local").alias("_first"), F.count(F.lit(1)).alias("_size")))
    before = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_before", F.coalesce(F.sum("_size").over(before), F.lit(0)))
    joined = tagged.alias("t").join(
        blocks.alias("b"),
        (F.col("t._part") == F.col("b._part")) & (_same(keys, "t", "b") if keys else F.lit(True)),
        "inner")
    rank = (F.col("b._before") + F.col("t._local") - F.col("b._first") + 1).cast("int")
    return joined.select(*[F.col(f"t.{c}") for c in df.columns], rank.alias(rank_col))


def with_previous(df: DataFrame, keys: list[str], order: list[str], cols: list[str],
                  prefix: str = "prev_", partitions: int | None = None) -> DataFrame:
    """Add ``prefix + c`` for each of ``cols``: the value on the previous row of the
    same key in ``order`` (NULL on a key's first row), like ``lag(c)`` over
    ``Window.partitionBy(*keys).orderBy(*order)``.

    Inside a range partition ``lag`` runs over the partition (a bounded group);
    the first row of each partition looks up the last row of the nearest
    non-empty earlier partition, a table of at most one row per partition.
    """
    tagged = ordered_partitions(df, keys, order, partitions)
    local = Window.partitionBy("_part").orderBy("_local")
    marked = tagged.withColumn("_has_prev", F.lag(F.lit(True)).over(local))
    for k in keys:
        marked = marked.withColumn(f"_prev_key_{k}", F.lag(F.col(k)).over(local))
    for c in cols:
        marked = marked.withColumn(f"{prefix}{c}", F.lag(F.col(c)).over(local))

    # Last row of every non-empty partition, and the partition before it.
    last = (tagged.groupBy("_part")
            .agg(F.max_by(F.struct(*[F.col(k) for k in keys], *[F.col(c) for c in cols]),
                          F.col("_local")).alias("_end")))
    step = Window.orderBy("_part")
    ends = (last.withColumn("_prev_end", F.lag("_end").over(step))
            .select(F.col("_part").alias("_end_part"), "_prev_end"))
    marked = marked.join(F.broadcast(ends), marked["_part"] == ends["_end_part"], "left")

    in_part_same = reduce(lambda a, b: a & b,
                          [F.col(f"_prev_key_{k}").eqNullSafe(F.col(k)) for k in keys],
                          F.col("_has_prev").isNotNull())
    cross_same = reduce(lambda a, b: a & b,
                        [F.col(f"_prev_end.{k}").eqNullSafe(F.col(k)) for k in keys],
                        F.col("_has_prev").isNull() & F.col("_prev_end").isNotNull())
    for c in cols:
        marked = marked.withColumn(
            f"{prefix}{c}",
            F.when(in_part_same, F.col(f"{prefix}{c}"))
             .when(cross_same, F.col(f"_prev_end.{c}")))
    return marked.select(*df.columns, *[f"{prefix}{c}" for c in cols])


def running_total(df: DataFrame, keys: list[str], order: list[str], value: str, out_col: str,
                  partitions: int | None = None) -> DataFrame:
    """Add ``out_col``: the sum of ``value`` over the rows of the same key up to
    and including this one in ``order``, like ``sum(value)`` over
    ``Window.partitionBy(*keys).orderBy(*order)`` with a rows frame.

    Sums run inside each (range partition, key) block; block totals are then
    carried forward per key over the block table.
    """
    return running_totals(df, keys, order, {out_col: value}, partitions)


def running_totals(df: DataFrame, keys: list[str], order: list[str], values: dict[str, str],
                   partitions: int | None = None) -> DataFrame:
    """:func:`running_total` for several columns at once, given as {new column: summed column}."""
    tagged = ordered_partitions(df, keys, order, partitions)
    inside = (Window.partitionBy("_part", *keys).orderBy("_local")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = tagged.withColumns({f"_inside_{c}": F.sum(value).over(inside) for c, value in values.items()})
    blocks = tagged.groupBy("_part", *keys).agg(*[F.sum(value).alias(f"_block_{c}") for c, value in values.items()])
    before = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumns({f"_before_{c}": F.coalesce(F.sum(f"_block_{c}").over(before), F.lit(0)) for c in values})
    joined = local.alias("t").join(
        blocks.alias("b"),
        (F.col("t._part") == F.col("b._part")) & (_same(keys, "t", "b") if keys else F.lit(True)),
        "inner")
    return joined.select(*[F.col(f"t.{c}") for c in df.columns],
                         *[(F.col(f"b._before_{c}") + F.col(f"t._inside_{c}")).alias(c) for c in values])

"""Intermediate tables in the shared folder, sums of long vectors, and connected components."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaarlens.session import run_folder

CLEAN_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder that all executors share, and read it back.

    Later steps then start from the table instead of repeating its work, also
    after an executor is lost. What was shuffled for it leaves the executors' disks
    at once, so those of a long job never hold more than one step's.
    """
    spark = df.sparkSession
    folder = run_folder(spark, name)
    before = spark.conf.get(CLEAN_SHUFFLES, None)
    spark.conf.set(CLEAN_SHUFFLES, "true")
    try:
        df.write.parquet(folder)
    finally:
        if before is None:
            spark.conf.unset(CLEAN_SHUFFLES)
        else:
            spark.conf.set(CLEAN_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(folder)


def vector_sum(parts: DataFrame, dtype: type, fan_in: int = 16,
               finish: Callable[[np.ndarray], np.ndarray] | None = None) -> np.ndarray | None:
    """Sum of the binary column ``vector`` over all rows; None without rows.

    Each task sends one vector; ``fan_in`` tasks add them up as they stream in,
    one task adds those sums, and only the total reaches the driver. Short
    vectors need no more than that one task. ``finish`` is applied to the total in
    that task, which spares the driver the work and memory; it returns 32-bit floats.
    """
    def adding(last: bool):
        def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = None
            for batch in batches:
                for value in batch.column(0):
                    one = np.frombuffer(value.as_buffer(), dtype)
                    total = one.copy() if total is None else np.add(total, one, out=total)
            if total is not None:
                yield pa.RecordBatch.from_pydict({"vector": [(finish(total) if last and finish else total).tobytes()]})
        return added

    sums = parts.select("vector")
    for tasks in (fan_in, 1) if fan_in > 1 else (1,):
        sums = sums.repartition(tasks).mapInArrow(adding(tasks == 1), "vector binary")
    rows = sums.collect()
    return np.frombuffer(rows[0].vector, np.float32 if finish else dtype) if rows else None


def components(links: DataFrame, name: str = "components") -> DataFrame:
    """(id, component) for every id in the pairs ``a``, ``b``: the least id it is linked with, over any path.

    Each round gives every id the least label among its neighbours, then lets
    labels follow their own label, so that long chains halve. It ends when no
    label changes. The labels live in the shared folder between rounds.
    """
    # One row makes both directions, so whatever finds the links runs once.
    ways = F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))))
    both = stored(links.select(ways.alias("way")).select("way.*").distinct(), f"{name}_links")
    labels = stored(both.groupBy(F.col("a").alias("id"))
                    .agg(F.least(F.col("id"), F.min("b")).alias("component")), name)
    while True:
        near = (both.join(labels.withColumnRenamed("id", "b"), "b")
                .groupBy(F.col("a").alias("id")).agg(F.min("component").alias("near")))
        lower = labels.join(near, "id").select("id", F.least("component", "near").alias("label"), "component")
        jump = labels.select(F.col("id").alias("label"), F.col("component").alias("next"))
        after = stored(lower.join(jump, "label").select(
            "id", F.least("label", "next").alias("component"), F.col("component").alias("before")), name)
        labels = after.select("id", "component")
        if after.filter("component != before").isEmpty():
            return labels

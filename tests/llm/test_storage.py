"""Intermediate tables: what writing them leaves behind."""

from __future__ import annotations

import tempfile
from pathlib import Path

from pyspark.sql import functions as F

from bazaarlens.llm.storage import stored


def test_a_stored_table_leaves_no_shuffled_data_behind(spark):
    folder = Path(spark.sparkContext.getConf().get("spark.local.dir", tempfile.gettempdir()))
    shuffled = lambda: set(folder.glob("**/blockmgr-*/*/shuffle_*"))
    before = shuffled()
    counts = spark.range(10_000).groupBy((F.col("id") % 7).alias("k")).count()
    assert stored(counts, "counts").count() == 7
    left = shuffled() - before
    # Counting the stored rows shuffles one number; the groups are gone.
    assert sum(path.stat().st_size for path in left if path.suffix == ".data") < 200

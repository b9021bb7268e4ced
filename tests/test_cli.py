"""The command line runs a job by name and writes its result."""

from __future__ import annotations

import os

from bazaarlens.__main__ import main


def test_writes_the_result(spark, sf0001, scratch):
    out = os.path.join(scratch, "fair_prices")
    main(["fair_prices", sf0001, out])
    assert spark.read.parquet(out).columns == ["upc", "mean_price", "std_price", "min_price", "n", "sum_price"]

"""Sketch-based jobs stay within their tolerances of the exact answers."""

from __future__ import annotations

import math
import os

import pytest

from bazaarlens.plans import jobs


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def folder(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def listings(spark, folder):
    return jobs.master_listings(spark, folder).select("url", "upc", "ean", "price").collect()


def test_distinct_codes_estimate(spark, folder):
    exact = len({r.upc for r in listings(spark, folder) if r.upc is not None})
    estimate = jobs.approx_distinct_codes(spark, folder).first().n_codes_estimate
    assert abs(estimate - exact) <= 0.02 * exact


def test_heavy_codes(spark, folder):
    rows = listings(spark, folder)
    counts = {}
    for r in rows:
        if r.upc is not None:
            counts[r.upc] = counts.get(r.upc, 0) + 1
    share = {u: c / len(rows) for u, c in counts.items()}
    got = {r.upc: r.share_estimate for r in jobs.approx_heavy_codes(spark, folder).collect()}
    assert {u for u, s in share.items() if s >= 0.01} <= set(got)
    assert all(share[u] >= 0.009 and abs(got[u] - share[u]) <= 0.001 for u in got)


def test_price_quantiles(spark, folder):
    prices = {}
    for r in listings(spark, folder):
        valid = (r.upc is not None and len(r.upc) >= 8) or (r.ean is not None and len(r.ean) >= 8)
        if valid and r.upc is not None:
            prices.setdefault(r.upc, []).append(r.price)
    got = {r.upc: r for r in jobs.approx_price_quantiles(spark, folder).collect()}
    assert set(got) == set(prices)
    for upc, values in prices.items():
        values.sort()
        n = len(values)
        slack = max(1, 0.01 * n)
        assert got[upc].n == n
        for q, value in ((0.5, got[upc].p50), (0.9, got[upc].p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == value]
            assert ranks and min(abs(k - target) for k in ranks) <= slack, (upc, q)

"""Changes between copies of the master, and code turnover from sketches."""

from __future__ import annotations

import pytest

from bazaarlens.operators import changes
from bazaarlens.plans import expected_sql as ref
from bazaarlens.plans import runs
from bazaarlens.sources import tables
from tests.compare import duck_rows


def test_changes_applied_to_the_older_copy_give_the_newer(spark, odd):
    feed = tables.offer_feed(spark, odd)
    older = changes.newest_listings(feed.filter("observed_at < '2026-02-15'"))
    newer = changes.newest_listings(feed.filter("observed_at >= '2026-02-01'"))
    found = changes.snapshot_changes(older, newer)
    assert {r.change for r in found.select("change").distinct().collect()} == {"new", "gone", "changed"}
    patched = changes.apply_changes(older, found)
    assert patched.exceptAll(newer).isEmpty() and newer.exceptAll(patched).isEmpty()
    assert changes.snapshot_changes(older, older).isEmpty()


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_code_turnover_is_close_to_exact_counts(spark, request, folder):
    folder = request.getfixturevalue(folder)
    exact = {row[0]: row[1:] for row in duck_rows(ref.WEEKLY_CODE_TURNOVER_SQL, folder)}
    got = {r.week: tuple(r)[1:] for r in runs.weekly_code_turnover(spark, folder).collect()}
    assert got.keys() == exact.keys()
    for week, counts in exact.items():
        both = counts[0] + counts[2]
        assert all(abs(a - b) <= 0.05 * both for a, b in zip(got[week], counts, strict=True))

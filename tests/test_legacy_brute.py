"""Legacy import against a direct Python reading of the same export rows."""

from __future__ import annotations

import os
import re
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest

from bazaarlens.plans import jobs

PLAIN = re.compile(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$")
INTEGER = re.compile(r"^\s*[+-]?[0-9]+\s*$")
MARKERS = {"no upc": "pending", "not a number": "not_a_number", "not in text": "not_in_text"}


def when_time(text):
    for fmt, size in (("%Y%m%d%H%M", 12), ("%Y%m%d%H%M%S", 14)):
        if text is not None and len(text) == size and text.isdigit():
            try:
                return datetime.strptime(text, fmt)
            except ValueError:
                return None
    return None


def to_int(text, bits):
    if text is None or not INTEGER.match(text):
        return None
    value = int(text.strip())
    return value if -(1 << (bits - 1)) <= value < (1 << (bits - 1)) else None


def expected(r):
    cond, title = r.Condition, r.Title
    if r.URLcheck == "no" and not re.fullmatch(r"[0-9]+", cond or "") and cond != "unfound":
        cond, title = title, cond
    if r.UPC in MARKERS:
        upc, upc_status = None, MARKERS[r.UPC]
    else:
        upc, upc_status = r.UPC, "found" if r.URLcheck == "yes" else "from_query"
    if r.EAN == " ":
        ean, ean_status = None, "pending"
    elif r.EAN in MARKERS:
        ean, ean_status = None, MARKERS[r.EAN]
    else:
        ean, ean_status = r.EAN, "found"
    price = Decimal(r.Price).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP) if PLAIN.match(r.Price) else None
    return (r.URL, upc, upc_status, ean, ean_status, price, title,
            None if cond == "unfound" else to_int(cond, 32),
            None if r.Feedback == "unfound" else to_int(r.Feedback, 64),
            None if r.Seller == "no store" else r.Seller,
            None if r.Username == "unfound" else r.Username,
            when_time(r.Timestamp), {"yes": True, "no": False}.get(r.URLcheck))


@pytest.mark.parametrize("name", ["odd", "sf0.01"])
def test_legacy_import_matches_python(spark, name):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], name)
    rows = spark.read.parquet(os.path.join(folder, "legacy_master.parquet")).collect()
    got = [tuple(r) for r in jobs.legacy_master_import(spark, folder).collect()]
    want = [expected(r) for r in rows]
    assert sorted(got, key=_text_key) == sorted(want, key=_text_key)


def _text_key(row):
    return tuple("" if v is None else str(v) for v in row)

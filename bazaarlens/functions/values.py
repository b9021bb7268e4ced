"""Column expressions for reading text values: numbers, money and time stamps.

All are built-in Spark expressions, so they run inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from bazaarlens.schemas import MONEY

# A decimal number as the search service writes it: optional sign, digits with
# at most one point; surrounding white space is tolerated.
DECIMAL_TEXT = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\s*$"
# A plain decimal number with nothing around it (legacy export fields).
PLAIN_DECIMAL = r"\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\z"
INTEGER_TEXT = r"^\s*[+-]?[0-9]+\s*$"


def money(text: Column, pattern: str = DECIMAL_TEXT) -> Column:
    """Text as DECIMAL(12,2), rounded half up; NULL unless it is a decimal number."""
    return F.when(text.rlike(pattern), F.trim(text).try_cast(MONEY))


def integer(text: Column, kind: str = "bigint") -> Column:
    """Text as an integer; NULL unless it is an integer."""
    return F.when(text.rlike(INTEGER_TEXT), F.trim(text).try_cast(kind))


def minute_of(ts: Column) -> Column:
    """A TIMESTAMP_NTZ truncated to the minute, without any time-zone step."""
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts),
                                F.minute(ts), F.lit(0))


def compact_time(text: Column) -> Column:
    """``yyyyMMddHHmm`` or ``yyyyMMddHHmmss`` text as TIMESTAMP_NTZ; NULL when
    it is neither or not a valid time."""
    def parse(fmt: str) -> Column:
        ok = F.try_to_timestamp(text, F.lit(fmt)).isNotNull()
        return F.when(ok, F.to_timestamp_ntz(text, F.lit(fmt)))
    return (F.when(text.rlike(r"\A[0-9]{12}\z"), parse("yyyyMMddHHmm"))
            .when(text.rlike(r"\A[0-9]{14}\z"), parse("yyyyMMddHHmmss")))


def compact_minute(ts: Column) -> Column:
    """A time stamp as ``yyyyMMddHHmm`` text."""
    return F.date_format(ts, "yyyyMMddHHmm")

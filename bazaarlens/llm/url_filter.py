"""URL filtering by host reputation, with rules that come first.

The share of bad pages of a host is estimated from labelled pages by empirical
Bayes: a suffix (``org``) starts from the share over all pages, a registered
domain (``example.org``) from its suffix, a host (``www.example.org``) from its
domain. How far a group's own pages outweigh where it starts depends on how
much the groups of its level differ beyond chance. A host is blocked when even
the lower bound of its posterior share is above a limit, so hosts with few or
no labelled pages are only blocked if their domain or suffix is bad.

Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bazaarlens.llm.storage import stored

# Suffixes of two labels under which domains are registered; all others have one.
LONG_SUFFIXES = ["co.uk", "org.uk", "ac.uk", "gov.uk", "com.au", "net.au", "org.au", "co.nz", "co.jp", "ne.jp", "or.jp",
                 "co.kr", "co.in", "co.za", "com.br", "com.cn", "com.mx", "com.tr", "com.tw"]


def host_of(url: Column) -> Column:
    """What lies between the first ``://`` and ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"\A(?s:.*?)://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end; else empty."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"\A(?s:.*?)://[^/?#]*([^?#]*)", 1)


def matching_rule(rules: list[tuple[str, str, str]], host: Column, path: Column) -> Column:
    """(rule, verdict) of the longest of ``rules`` (verdict, host, path) that fits; else null.

    A rule fits its host and every subdomain when the path starts with its path.
    """
    fits = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, name, start in sorted(rules, key=lambda rule: len(rule[1]) + len(rule[2])):
        fit = ((host == name) | host.endswith("." + name)) & path.startswith(start)
        fits = F.when(fit, F.struct(F.lit(name + start).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(fits)
    return fits


def _levels(host: Column, long_suffixes: list[str]) -> dict[str, Column]:
    labels = F.split(host, r"\.")
    last = lambda n: F.array_join(F.slice(labels, F.greatest(F.lit(1), F.size(labels) - n + 1), n), ".")
    long = last(2).isin(long_suffixes)
    return {"suffix": F.when(long, last(2)).otherwise(last(1)), "domain": F.when(long, last(3)).otherwise(last(2))}


def reputations(outcomes: DataFrame, bound: float = 1.645, long_suffixes: list[str] = LONG_SUFFIXES) -> DataFrame:
    """Per ``host``: ``bad_share`` and its lower bound ``bad_least``.

    ``outcomes`` has ``host`` and ``bad`` (true, false, or null for a page without a label).
    Below one of ``long_suffixes`` a registered domain has three labels, elsewhere two.
    """
    hosts = stored(outcomes.groupBy("host").agg(F.count("bad").alias("n"), F.coalesce(F.sum(F.col("bad").cast("long")), F.lit(0)).alias("k"))
                   .withColumns(_levels(F.col("host"), long_suffixes)), "hosts")
    n, k = hosts.agg(F.sum("n"), F.sum("k")).first()
    # Half a bad and half a good page keep the overall share away from 0 and 1.
    start = F.lit(((k or 0) + 0.5) / ((n or 0) + 1.0))
    above, columns = None, []
    for level in ("suffix", "domain", "host"):
        columns = [*columns, level]
        groups = hosts.groupBy(*columns).agg(F.sum("n").alias("n"), F.sum("k").alias("k"))
        groups = groups.withColumn("start", start) if above is None else groups.join(above, columns[:-1])
        off = F.pow(F.col("k") - F.col("n") * F.col("start"), 2) / (F.col("n") * F.col("start") * (1 - F.col("start")))
        spread, free = groups.filter("n > 0").agg(F.sum(off - 1), F.sum(F.col("n") - 1)).first()
        alike = min(0.99, max(1e-4, (spread or 0.0) / free)) if free else 0.01
        weight = 1 / alike - 1
        groups = groups.select(*columns, (F.col("start") * weight + F.col("k")).alias("a"),
                               ((1 - F.col("start")) * weight + F.col("n") - F.col("k")).alias("b"))
        above = groups.select(*columns, (F.col("a") / (F.col("a") + F.col("b"))).alias("start"))
    total = F.col("a") + F.col("b")
    share = F.col("a") / total
    return groups.select("host", share.alias("bad_share"),
                         F.greatest(F.lit(0.0), share - bound * F.sqrt(share * (1 - share) / (total + 1))).alias("bad_least"))


def judge(pages: DataFrame, bad: DataFrame, rules: list[tuple[str, str, str]], most_bad: float = 0.5,
          key: str = "page_id", url: str = "url", long_suffixes: list[str] = LONG_SUFFIXES) -> DataFrame:
    """Per row of ``pages``: ``key``, host, path, rule, verdict, bad_share, bad_least.

    ``bad`` holds the labelled pages as (``key``, bad). A null url or one without
    ``://`` has an empty host and is judged like the pages of any other host.
    """
    labels = bad.groupBy(F.col(key).alias("_key")).agg(F.max("bad").alias("bad"))
    parts = pages.select(key, host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path"))
    known = reputations(parts.join(labels, F.col(key) == F.col("_key"), "left").select("host", "bad"),
                        long_suffixes=long_suffixes)
    rule = matching_rule(rules, F.col("host"), F.col("path"))
    method = F.when(F.col("bad_least") > most_bad, "block").otherwise("allow")
    return (parts.join(known, "host").withColumn("fits", rule)
            .select(key, "host", "path", F.col("fits.rule").alias("rule"),
                    F.coalesce("fits.verdict", method).alias("verdict"), "bad_share", "bad_least"))


def allowed(pages: DataFrame, verdicts: DataFrame, key: str = "page_id") -> DataFrame:
    """The pages that ``verdicts`` does not block."""
    return pages.join(verdicts.filter("verdict = 'block'").select(key), key, "left_anti").select(pages.columns)

"""Product codes of listings: extraction from pages, enrichment of the master,
and how codes relate to each other."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bazaarlens.functions.codes import gs1_check_ok, gtin14, label_code
from bazaarlens.functions.text import html_text
from bazaarlens.operators.listings import pending_urls
from bazaarlens.schemas import FOUND, FROM_QUERY, PENDING
from bazaarlens.session import checkpoint_root

CODE_COLUMNS = ["upc", "upc_status", "ean", "ean_status", "url_checked"]


def page_text(pages: DataFrame) -> DataFrame:
    """Visible text of every fetched page, with its URL and status."""
    return pages.select("page_id", "url", "status", html_text(F.col("html")).alias("text"))


def successful_pages(pages: DataFrame) -> DataFrame:
    """Pages fetched with status 200 and a body."""
    return pages.filter((F.col("status") == 200) & F.col("html").isNotNull())


def extract_codes(texts: DataFrame) -> DataFrame:
    """Add UPC and EAN read from ``text``, their statuses and ``url_checked``."""
    upc = label_code(F.col("text"), "UPC")
    ean = label_code(F.col("text"), "EAN")
    return (texts.withColumn("_upc", upc).withColumn("_ean", ean)
            .withColumn("upc", F.col("_upc.code")).withColumn("upc_status", F.col("_upc.status"))
            .withColumn("ean", F.col("_ean.code")).withColumn("ean_status", F.col("_ean.status"))
            .withColumn("url_checked", F.lit(True))
            .drop("_upc", "_ean"))


def page_codes(pages: DataFrame) -> DataFrame:
    """Codes read from each successful page (one row per page)."""
    texts = page_text(successful_pages(pages))
    return extract_codes(texts).select("page_id", "url", *CODE_COLUMNS)


def latest_codes_per_url(pages: DataFrame) -> DataFrame:
    """The scrape-result table: per lower-cased URL, the codes of the successful
    page of greatest (fetched_at, page_id).

    Codes are read where the pages are scanned, so only short rows are shuffled.
    """
    texts = successful_pages(pages).select("page_id", F.lower("url").alias("url"), "fetched_at",
                                           html_text(F.col("html")).alias("text"))
    newest = Window.partitionBy("url").orderBy(F.col("fetched_at").desc(), F.col("page_id").desc())
    return (extract_codes(texts).select("page_id", "url", "fetched_at", *CODE_COLUMNS)
            .withColumn("_r", F.row_number().over(newest)).filter("_r = 1").select("url", *CODE_COLUMNS))


def apply_codes(master: DataFrame, codes: DataFrame, only_pending: bool = False) -> DataFrame:
    """Update-join by URL: listings with a code row take its five code fields,
    NULL codes and failures included; others keep theirs; code rows for
    unknown URLs add nothing. ``codes`` must hold at most one row per URL.
    With ``only_pending``, listings already looked up keep theirs too."""
    incoming = codes.select("url", *[F.col(c).alias(f"_new_{c}") for c in CODE_COLUMNS],
                            F.lit(True).alias("_matched"))
    joined = master.join(incoming, "url", "left")
    takes = F.col("_matched") & (F.col("upc_status") == PENDING) if only_pending else F.col("_matched")
    joined = joined.withColumn("_takes", takes)
    for c in CODE_COLUMNS:
        joined = joined.withColumn(c, F.when(F.col("_takes"), F.col(f"_new_{c}")).otherwise(F.col(c)))
    return joined.select(*master.columns)


def latest_scrape_results(results: DataFrame) -> DataFrame:
    """Per URL the scrape outcome of greatest ``scraped_at``; rows tied on it are
    ordered by (upc_status, ean_status, upc, ean) descending, NULL lowest."""
    w = Window.partitionBy("url").orderBy(
        F.col("scraped_at").desc(), F.col("upc_status").desc_nulls_last(),
        F.col("ean_status").desc_nulls_last(), F.col("upc").desc_nulls_last(),
        F.col("ean").desc_nulls_last())
    return results.withColumn("_r", F.row_number().over(w)).filter("_r = 1").drop("_r")


def enrich_update(master: DataFrame, results: DataFrame) -> DataFrame:
    """Apply the latest scrape outcome of each URL to the master."""
    return apply_codes(master, latest_scrape_results(results))


def enrich_from_pages(master: DataFrame, pages: DataFrame) -> DataFrame:
    """Fill codes of pending listings from their latest successful page.

    Codes are read where the pages are scanned, so page bodies never take part
    in the join, and the master is read once. Failed extractions are recorded;
    URLs without a successful fetch stay pending.
    """
    return apply_codes(master, latest_codes_per_url(pages), only_pending=True)


def coded_from_pages(master: DataFrame, pages: DataFrame) -> DataFrame:
    """The pending listings with a successfully fetched page, with the codes read from it."""
    pending = master.filter(F.col("upc_status") == PENDING).drop(*CODE_COLUMNS)
    return pending.join(latest_codes_per_url(pages), "url").select(*master.columns)


def refetch_urls(master: DataFrame, pages: DataFrame) -> DataFrame:
    """Pending URLs without a successful fetch, with attempts and last status."""
    history = (pages.withColumn("url", F.lower("url"))
               .groupBy("url")
               .agg(F.count(F.lit(1)).alias("attempts"),
                    F.max_by("status", F.struct("fetched_at", "page_id")).alias("last_status"),
                    F.max((F.col("status") == 200).cast("int")).alias("_ok")))
    return (pending_urls(master).join(history, "url", "left")
            .filter(F.coalesce(F.col("_ok"), F.lit(0)) == 0)
            .select("url", F.coalesce(F.col("attempts"), F.lit(0)).cast("bigint").alias("attempts"),
                    "last_status"))


def code_crosswalk(master: DataFrame) -> DataFrame:
    """(UPC, EAN) pairs found on the same listings, with their listing count."""
    return (master.filter(F.col("upc").isNotNull() & F.col("ean").isNotNull())
            .groupBy("upc", "ean").agg(F.count(F.lit(1)).alias("n")))


def code_check_digits(master: DataFrame) -> DataFrame:
    """Every distinct UPC and EAN with its length and GS1 check result."""
    codes = (master.select(F.explode(F.array(
        F.struct(F.col("upc").alias("code"), F.lit("upc").alias("kind")),
        F.struct(F.col("ean").alias("code"), F.lit("ean").alias("kind")))).alias("c"))
        .select("c.code", "c.kind").filter(F.col("code").isNotNull()).distinct())
    return codes.select("code", "kind", F.length("code").cast("int").alias("length"),
                        gs1_check_ok(F.col("code")).alias("check_ok"))


def query_code_audit(master: DataFrame, results: DataFrame) -> DataFrame:
    """Codes copied from a search key, checked against those scraped from the listing.

    ``confirmed`` if the code equals either scraped code, leading zeros aside;
    ``contradicted`` if both were scraped and neither equals it; else ``open``,
    as a product's UPC and EAN may differ.
    """
    bare = lambda code: F.regexp_replace(code, "^0+", "")
    scraped = latest_scrape_results(results).select("url", F.col("upc").alias("scraped_upc"), F.col("ean").alias("scraped_ean"))
    equal = [F.coalesce(bare(F.col("upc")) == bare(F.col(c)), F.lit(False)) for c in ("scraped_upc", "scraped_ean")]
    return (master.filter((F.col("upc_status") == FROM_QUERY) & F.col("upc").isNotNull())
            .select("url", "upc").join(scraped, "url", "left")
            .withColumn("verdict", F.when(equal[0] | equal[1], "confirmed")
                        .when(F.col("scraped_upc").isNotNull() & F.col("scraped_ean").isNotNull(), "contradicted")
                        .otherwise("open")))


def product_components(master: DataFrame) -> DataFrame:
    """Connected components of the UPC-EAN graph, labelled by the smallest code.

    Nodes are the distinct codes; each listing with both codes joins them.
    Labels propagate by min over edges, one join and group-by per round, plus
    a pointer jump (a code takes its label's label), until no label changes;
    labels only ever decrease, so this ends. The group-by aggregates partially,
    so a code linked to many others is never collected in one place; each
    round's labels are a reliable checkpoint, so lineage stays one round long.
    """
    checkpoint_root(master.sparkSession)
    pairs = master.filter(F.col("upc").isNotNull() & F.col("ean").isNotNull()).select("upc", "ean")
    edges = (pairs.select(F.col("upc").alias("src"), F.col("ean").alias("dst"))
             .union(pairs.select(F.col("ean").alias("src"), F.col("upc").alias("dst")))
             .filter(F.col("src") != F.col("dst")).distinct()).checkpoint()
    nodes = (master.select(F.explode(F.array("upc", "ean")).alias("code"))
             .filter(F.col("code").isNotNull()).distinct())
    labels = nodes.select("code", F.col("code").alias("component")).checkpoint()
    while True:
        offers = (edges.join(labels.withColumnRenamed("code", "src"), "src")
                  .select(F.col("dst").alias("code"), F.col("component").alias("offer")))
        best = offers.groupBy("code").agg(F.min("offer").alias("offer"))
        spread = (labels.join(best, "code", "left")
                  .select("code", F.least("component", F.coalesce("offer", "component")).alias("component"),
                          F.coalesce(F.col("offer") < F.col("component"), F.lit(False)).alias("_changed")))
        # Pointer jumping: a code also takes the label of its label, so long
        # chains collapse in a logarithmic number of rounds.
        hop = labels.select(F.col("code").alias("_via"), F.col("component").alias("_hop"))
        jumped = (spread.join(hop, spread["component"] == hop["_via"], "left")
                  .select("code", F.least("component", F.coalesce("_hop", "component")).alias("component"),
                          (F.col("_changed") | F.coalesce(F.col("_hop") < F.col("component"), F.lit(False)))
                          .alias("_changed")))
        updated = jumped.checkpoint()
        changed = updated.filter("_changed").limit(1).count()
        labels = updated.select("code", "component")
        if not changed:
            return labels


def code_database(offers: DataFrame, results: DataFrame, legacy: DataFrame) -> DataFrame:
    """Every verified product code with its usual title and the listings that show it, per source.

    Codes read from pages count, in the feed, the scrape outcomes and the rows of
    the old master whose page was checked; codes copied from a search key don't.
    """
    def shown(rows: DataFrame, source: str, codes: list) -> DataFrame:
        code = F.explode(F.array(*[gtin14(c) for c in codes]))
        return rows.select(F.lower("url").alias("url"), code.alias("gtin"), F.lit(source).alias("source")).filter("gtin is not null")

    found = [F.when(F.col(f"{kind}_status") == FOUND, F.col(kind)) for kind in ("upc", "ean")]
    checked = legacy.filter(F.col("URLcheck") == "yes").select(F.col("URL").alias("url"), "UPC", "EAN")
    evidence = (shown(offers, "feed", found).union(shown(results, "scraped", found))
                .union(shown(checked, "legacy", [F.col("UPC"), F.col("EAN")])))
    sources = ("feed", "scraped", "legacy")
    links = evidence.groupBy("gtin", "url").agg(*[F.max((F.col("source") == s).cast("int")).alias(s) for s in sources])
    counts = links.groupBy("gtin").agg(F.count("*").alias("n_urls"), *[F.sum(s).alias(f"n_{s}") for s in sources])
    title = F.lower(F.regexp_replace("title", r"^\s+|\s+$", ""))
    titles = (offers.select("obs_id", F.lower("url").alias("url"), title.alias("title")).dropDuplicates(["obs_id"])
              .groupBy("url", "title").agg(F.count("*").alias("n")))
    usual = (links.select("gtin", "url").join(titles, "url").groupBy("gtin", "title").agg(F.sum("n").alias("n"))
             .groupBy("gtin").agg(F.min(F.struct((-F.col("n")).alias("n"), F.col("title").alias("title")))["title"].alias("title")))
    return counts.join(usual, "gtin", "left").select("gtin", "title", "n_urls", *[f"n_{s}" for s in sources])

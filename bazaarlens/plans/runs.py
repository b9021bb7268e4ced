"""End-to-end runs: ingest, merge, enrich and price, writing what they produce.

Each run reads landed tables from a folder. Ingest runs merge into the master at
the location ``master``, so each continues from what the last one left; without
it, and in other runs, the master starts in a fresh folder below the session's
checkpoint folder. A merge writes only what is new, in the buckets it belongs to,
and readers only ever see a committed state. The returned DataFrame is read back
from storage, so it reflects exactly what was written.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from bazaarlens.operators import changes, codes, coverage, ingest, listings as lst, pricing, title_index
from bazaarlens.schemas import MASTER, MASTER_COLUMNS
from bazaarlens.session import run_folder
from bazaarlens.sources import legacy, responses, storage, tables
from bazaarlens.sources.buckets import BucketedTable


def _label() -> str:
    return datetime.now(timezone.utc).strftime("%Y%m%d%H%M%S")


def ingest_responses(spark: SparkSession, saved: DataFrame, location: str, strict: bool,
                     min_item_price=None, max_item_price=None, snapshot_root: str | None = None) -> DataFrame:
    """Ingest saved responses into the master at ``location``; stored URLs win.

    Also writes the count of responses whose body did not parse next to the
    master, and (when ``snapshot_root`` is given) a labelled snapshot of the
    merged master, taken before any code enrichment.
    """
    # Response and parse-failure counts are observed while the merge runs,
    # so bodies are parsed once.
    counts = Observation("ingest_counts")
    parsed = responses.parse_responses(saved).observe(
        counts, F.count(F.lit(1)).alias("responses"),
        F.sum(F.when(F.col("well_formed"), 0).otherwise(1)).alias("unparsed"))
    items = responses.items_of_parsed(parsed)
    master = BucketedTable(spark, location, MASTER)
    master.insert(ingest.master_rows(items, strict, min_item_price, max_item_price))
    seen = counts.get
    spark.createDataFrame([(int(seen.get("responses") or 0), int(seen.get("unparsed") or 0))],
                          "responses long, unparsed long").write.mode("append").json(f"{location}/ingest_metrics")
    current = master.read()
    if snapshot_root is not None:
        storage.write_snapshot(current, snapshot_root, _label())
    return current


def enrich_stored(spark: SparkSession, location: str, pages: DataFrame) -> DataFrame:
    """Fill codes of the pending listings stored at ``location`` from ``pages``; other buckets stay unwritten."""
    master = BucketedTable(spark, location, MASTER)
    master.replace(codes.coded_from_pages(master.read(), pages))
    return master.read()


def keyword_crawl_ingest(spark: SparkSession, tables_dir: str, master: str | None = None) -> DataFrame:
    """Price-cursor keyword responses into the master (band 1.00..150.00)."""
    saved = tables.search_responses(spark, tables_dir).filter(
        (F.col("kind") == "keyword") & F.col("page").isNull())
    run = run_folder(spark, "keyword_crawl")
    return ingest_responses(spark, saved, master or f"{run}/master", strict=False, min_item_price="1.00",
                            max_item_price="150.00", snapshot_root=f"{run}/snapshots")


def paged_search_ingest(spark: SparkSession, tables_dir: str, master: str | None = None) -> DataFrame:
    """Paged keyword and store responses into the master, strictly, from 25.00."""
    saved = tables.search_responses(spark, tables_dir).filter(
        F.col("kind").isin("keyword", "store") & F.col("page").isNotNull())
    run = run_folder(spark, "paged_search")
    return ingest_responses(spark, saved, master or f"{run}/master", strict=True, min_item_price="25.00")


def code_lookup_ingest(spark: SparkSession, tables_dir: str, master: str | None = None) -> DataFrame:
    """Code-lookup responses into the master, tagged with the searched code."""
    saved = tables.search_responses(spark, tables_dir).filter(F.col("kind") == "upc")
    run = run_folder(spark, "code_lookup")
    return ingest_responses(spark, saved, master or f"{run}/master", strict=True)


def code_enrichment_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fill codes of pending listings from fetched pages and rewrite the master."""
    location = f"{run_folder(spark, 'code_enrichment')}/master"
    master = lst.listings(tables.offer_feed(spark, tables_dir)).select(*MASTER_COLUMNS)
    enriched = codes.enrich_from_pages(master, tables.listing_pages(spark, tables_dir))
    storage.write_version(enriched, location)
    return storage.read_master(spark, location).select("url", *codes.CODE_COLUMNS)


def keyword_crawl_enrichment_run(spark: SparkSession, tables_dir: str, master: str | None = None,
                                 stops: tuple[str | None, ...] = ("2026-03-01 00:00:00", None)) -> DataFrame:
    """Crawl runs on one lasting master: merge what has landed, back up, then fill codes from pages.

    Each run sees the responses and pages fetched before its entry of ``stops``
    (None: all) and starts from the master that the run before left at ``master``.
    """
    run = run_folder(spark, "keyword_crawl_enrichment")
    location = master or f"{run}/master"
    for stop in stops:
        landed = F.lit(True) if stop is None else F.col("fetched_at") < F.lit(stop).cast("timestamp_ntz")
        saved = tables.search_responses(spark, tables_dir).filter((F.col("kind") == "keyword") & F.col("page").isNull() & landed)
        ingest_responses(spark, saved, location, strict=False, min_item_price="1.00",
                         max_item_price="150.00", snapshot_root=f"{location}_backups")
        master_now = enrich_stored(spark, location, tables.listing_pages(spark, tables_dir).filter(landed))
    return master_now.select(
        "url", "title", "price", "observed_at", "upc", "upc_status", "ean", "ean_status", "url_checked")


def enrich_master_csv(spark: SparkSession, source: str, target: str, pages: DataFrame) -> DataFrame:
    """Read the master CSV at ``source``, fill missing codes from ``pages``, write it to ``target``.

    A missing or unreadable file fails the run; it never starts empty.
    """
    master = legacy.read_legacy_csv(spark, source)
    pending = master.filter(F.col("UPC") == legacy.NO_UPC).select(F.col("URL").alias("url"))
    found = codes.latest_codes_per_url(pages).join(pending, "url", "left_semi")
    enriched = legacy.enrich_legacy(master, found)
    enriched.write.options(**legacy.CSV_OPTIONS).csv(target)
    return spark.read.options(**legacy.CSV_OPTIONS).schema(legacy.LEGACY_TEXT_SCHEMA).csv(target)


def master_csv_enrichment_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Continue from the old master's CSV file: fill its codes and write it back as CSV."""
    run = run_folder(spark, "master_csv")
    tables.legacy_master(spark, tables_dir).write.options(**legacy.CSV_OPTIONS).csv(f"{run}/export")
    return enrich_master_csv(spark, f"{run}/export", f"{run}/master", tables.listing_pages(spark, tables_dir))


def fair_price_leads_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the price statistics table, then the leads computed against it.

    The master's columns that pricing needs are written once, so the feed is
    de-duplicated once for both tables.
    """
    run = run_folder(spark, "fair_price_leads")
    (lst.listings(tables.offer_feed(spark, tables_dir))
     .select("url", "upc", "ean", "price", "feedback").write.parquet(f"{run}/listings"))
    master = spark.read.parquet(f"{run}/listings")
    pricing.fair_prices(master).write.parquet(f"{run}/price_stats")
    stats = spark.read.parquet(f"{run}/price_stats")
    pricing.underpriced_leads(master, stats).write.parquet(f"{run}/leads")
    return spark.read.parquet(f"{run}/leads")


def undersampled_refresh_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refresh under-sampled codes: queue them, ingest their code-lookup
    responses, merge (stored rows win) and autosave, back up, then enrich the
    pending rows from fetched pages and save again."""
    run = run_folder(spark, "undersampled_refresh")
    location = f"{run}/master"
    master = lst.listings(tables.offer_feed(spark, tables_dir)).select(*MASTER_COLUMNS)
    table = BucketedTable(spark, location, MASTER)
    table.insert(master)
    queue = coverage.undersampled_codes(table.read())
    lookups = (tables.search_responses(spark, tables_dir).filter(F.col("kind") == "upc")
               .join(queue.select(F.col("upc").alias("search_key")), "search_key", "left_semi"))
    ingest_responses(spark, lookups, location, strict=True, snapshot_root=f"{run}/backups")
    return enrich_stored(spark, location, tables.listing_pages(spark, tables_dir))


def crawl_files_run(spark: SparkSession, files_dir: str, master: str | None = None) -> DataFrame:
    """Take in the XML files of every crawled day and report what each day added to the master.

    Files lie one per response below ``<files_dir>/day=<date>/``. Each day, earliest
    first, is one save: (day, n_files, n_unreadable, n_items, n_new, n_master).
    Unreadable files are listed in a table next to the master. A day taken in
    again adds nothing.
    """
    run = run_folder(spark, "crawl_files")
    location = master or f"{run}/master"
    parsed = responses.parse_responses(responses.read_response_files(spark, files_dir))
    usable = F.when(F.col("success"), responses.items_of(F.col("doc")))
    (parsed.select("day", "path", "reason", "success", usable.alias("items")).write.parquet(f"{run}/files"))
    files = spark.read.parquet(f"{run}/files")
    files.filter("not success").select("day", "path", "reason").write.mode("append").parquet(f"{location}_unreadable")
    items = files.select("day", F.col("path").alias("response_id"), F.posexplode("items").alias("position", "item"), F.lit("keyword").alias("kind"),
                         F.lit(None).cast("string").alias("search_key"), F.col("day").cast("timestamp_ntz").alias("fetched_at"))
    typed = ingest.fixed_price_items(responses.item_fields(items, "day"), strict=False)
    typed.write.parquet(f"{run}/items")
    typed = spark.read.schema(typed.schema).parquet(f"{run}/items")
    counts = (files.groupBy("day").agg(F.count("*").alias("n_files"), F.count_if(~F.col("success")).alias("n_unreadable"))
              .join(typed.groupBy("day").agg(F.count("*").alias("n_items")), "day", "left"))
    table = BucketedTable(spark, location, MASTER)
    # A listing enters on its first day, so one comparison with the stored master serves all days.
    first = table.missing(ingest.first_rows(typed)).withColumn("day", F.to_date("observed_at"))
    first.hint("rebalance", "day").write.partitionBy("day").parquet(f"{run}/new")
    first = spark.read.schema(first.schema).parquet(f"{run}/new")
    stored, saves = table.read().count(), []
    for day in sorted(row.day for row in counts.select("day").collect()):
        new = table.append(first.filter(F.col("day") == day))
        stored += new
        saves.append((day, new, stored))
    return counts.join(spark.createDataFrame(saves, "day date, n_new long, n_master long"), "day").select(
        "day", "n_files", "n_unreadable", F.coalesce("n_items", F.lit(0)).alias("n_items"), "n_new", "n_master")


def code_database_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the database of verified product codes, from the feed, the scrapes and the old master."""
    out = f"{run_folder(spark, 'code_database')}/codes"
    codes.code_database(tables.offer_feed(spark, tables_dir), tables.code_results(spark, tables_dir),
                        tables.legacy_master(spark, tables_dir)).write.parquet(out)
    return spark.read.parquet(out)


def snapshot_changes(spark: SparkSession, tables_dir: str, months: tuple[str, str] = ("2026-02", "2026-03")) -> DataFrame:
    """Save the listings of two months as labelled copies and compare what was saved."""
    root = run_folder(spark, "snapshot_changes")
    offers = tables.offer_feed(spark, tables_dir).withColumn("month", F.date_format("observed_at", "yyyy-MM"))
    older, newer = (storage.write_snapshot(changes.newest_listings(offers.filter(F.col("month") == month)), root, month) for month in months)
    return changes.snapshot_changes(older, newer)


def weekly_code_turnover(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store a sketch of each day's codes, and answer week by week from those."""
    out = f"{run_folder(spark, 'code_turnover')}/days"
    changes.daily_code_sketches(tables.offer_feed(spark, tables_dir)).write.parquet(out)
    return changes.weekly_code_turnover(spark.read.parquet(out))


def indexed_keyword_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings each seed keyword matches, looked up in a stored index of the master's titles."""
    location = run_folder(spark, "title_index")
    title_index.create(lst.listings(tables.offer_feed(spark, tables_dir)), location)
    return title_index.search(spark, location, tables.search_seeds(spark, tables_dir)).select("search_key", "url")

"""Jobs over a folder of landed tables.

Each job takes a session and the folder holding the tables
(``<folder>/<table>.parquet``) and returns a lazy DataFrame. Jobs that keep
state (a stored master, snapshots, stream checkpoints) write below the
session's checkpoint folder, in a fresh folder per run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaarlens.operators import (changes, codes, coverage, cursor, ingest, listings as lst, models, pricing, quality,
                                  search, similarity)
from bazaarlens.schemas import MONEY
from bazaarlens.session import run_folder
from bazaarlens.sources import legacy, responses, storage, tables


def master_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The master built from the offer feed: first fixed-price observation per URL."""
    return lst.listings(tables.offer_feed(spark, tables_dir))


# --- master upkeep -----------------------------------------------------------

def dedup_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every offer-feed row's URL once: its first observation."""
    return lst.dedup_first(tables.offer_feed(spark, tables_dir))


def offer_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fixed-price offers in the cursor-search band 1..150 (item price)."""
    return (lst.offer_filter(tables.offer_feed(spark, tables_dir), 1.00, 150.00)
            .select("obs_id", "url", "item_price", "shipping", "listing_type"))


def pending_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Master URLs whose UPC is still to be looked for."""
    return lst.pending_urls(master_listings(spark, tables_dir))


def valid_code_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Master listings with a UPC or EAN of 8 or more characters."""
    return lst.valid_code_filter(master_listings(spark, tables_dir)).select("url", "upc", "ean", "price")


def union_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The offer feed split into per-kind batches of differing columns, stacked back
    by name (plus one empty batch)."""
    feed = tables.offer_feed(spark, tables_dir)
    keyword = feed.filter(F.col("search_kind") == "keyword")
    store = feed.filter(F.col("search_kind") == "store").drop("search_key")
    upc = feed.filter(F.col("search_kind") == "upc").drop("store")
    empty = feed.limit(0).select("obs_id", "url")
    return lst.union_batches(keyword, store, upc, empty).select(*feed.columns)


def master_append(spark: SparkSession, tables_dir: str, cutoff: str = "2026-03-01 00:00:00") -> DataFrame:
    """Stored master = listings observed before ``cutoff`` (first per URL); the
    later ones arrive as new rows and are inserted only for absent URLs."""
    offers = lst.fixed_price_offers(tables.offer_feed(spark, tables_dir))
    at = F.lit(cutoff).cast("timestamp_ntz")
    stored = lst.dedup_first(offers.filter(F.col("observed_at") < at))
    new = offers.filter(F.col("observed_at") >= at)
    cols = ["url", "obs_id", "price", "upc", "upc_status", "ean", "ean_status", "title",
            "feedback", "observed_at"]
    return lst.master_append(stored.select(*cols), new.select(*cols))


# --- pricing -----------------------------------------------------------------

def fair_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price statistics per UPC over listings with a valid code."""
    return pricing.fair_prices(master_listings(spark, tables_dir))


def underpriced_leads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trusted-seller listings priced more than 10 below their UPC's mean."""
    return pricing.underpriced_leads(master_listings(spark, tables_dir))


def condition_price_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price statistics per UPC and item condition."""
    return pricing.condition_price_stats(master_listings(spark, tables_dir))


def approx_distinct_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch estimate of the number of distinct UPCs in the master."""
    return pricing.approx_distinct_codes(master_listings(spark, tables_dir))


def approx_price_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch estimates of the median and 90th-percentile price per UPC."""
    return pricing.approx_price_quantiles(master_listings(spark, tables_dir))


def approx_heavy_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """UPCs holding at least 1% of all master listings, with their share."""
    return pricing.heavy_codes(master_listings(spark, tables_dir), 0.01)


def price_change_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every change of a listing's landed price between consecutive observations."""
    offers = lst.fixed_price_offers(tables.offer_feed(spark, tables_dir))
    return pricing.price_change_log(offers)


def upc_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One catalog entry per UPC."""
    return pricing.upc_catalog(master_listings(spark, tables_dir))


# --- coverage ----------------------------------------------------------------

def code_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings per UPC, most frequent first."""
    return coverage.code_counts(master_listings(spark, tables_dir))


def undersampled_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """UPCs with fewer than 30 listings."""
    return coverage.undersampled_codes(master_listings(spark, tables_dir), 30)


def distinct_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The distinct UPCs of the master."""
    return coverage.distinct_codes(master_listings(spark, tables_dir))


def code_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """UPCs with at least 3 listings, and the listings they hold."""
    return coverage.code_coverage(master_listings(spark, tables_dir), 3)


def refresh_queue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Under-sampled UPCs queued for refresh, highest count first, at most 100,005."""
    return coverage.refresh_queue(master_listings(spark, tables_dir), 30, 100005)


def code_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct UPCs in code order, in lookup batches of 220."""
    return coverage.code_batches(master_listings(spark, tables_dir), 220)


def request_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every seed key with every page to request."""
    return coverage.request_plan(tables.search_seeds(spark, tables_dir))


# --- search ------------------------------------------------------------------

def keyword_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings each seed keyword matches."""
    matches = search.keyword_search(master_listings(spark, tables_dir), tables.search_seeds(spark, tables_dir))
    return matches.select("search_key", "url")


def store_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings of each seed store."""
    matches = search.store_search(master_listings(spark, tables_dir), tables.search_seeds(spark, tables_dir))
    return matches.select("search_key", "url")


def upc_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings carrying each seed product code as UPC or EAN."""
    matches = search.upc_search(master_listings(spark, tables_dir), tables.search_seeds(spark, tables_dir))
    return matches.select("search_key", "url")


def price_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each search key's listings, cheapest first, in pages of 200."""
    master = master_listings(spark, tables_dir)
    return search.price_pages(master.select("search_key", "url", "price", "obs_id"))


def keyword_result_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each seed keyword's matching listings, cheapest first, in pages of 200."""
    return search.price_pages(search.keyword_search(master_listings(spark, tables_dir),
                                                    tables.search_seeds(spark, tables_dir)))


def store_result_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each seed store's listings, cheapest first, in pages of 200."""
    return search.price_pages(search.store_search(master_listings(spark, tables_dir),
                                                  tables.search_seeds(spark, tables_dir)))


# --- search responses ----------------------------------------------------------

def response_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per item of every well-formed saved response, raw leaf texts."""
    items = responses.response_items(tables.search_responses(spark, tables_dir))
    return items.drop("page", "min_price")


def response_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per saved response: parsed, reported total, number of items."""
    return responses.response_totals(tables.search_responses(spark, tables_dir))


def malformed_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Saved responses without a usable result, with the reason, written to
    their own quarantine table; returns the table as stored."""
    path = f"{run_folder(spark, 'malformed_responses')}/quarantine"
    responses.malformed_responses(tables.search_responses(spark, tables_dir)).write.parquet(path)
    return spark.read.parquet(path)


def normalize_lenient(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed items needing only URL, title and a readable price."""
    items = responses.response_items(tables.search_responses(spark, tables_dir))
    return ingest.normalize_items(items, strict=False).select(*NORMALIZED_COLUMNS)


def normalize_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed items also needing feedback, user name and condition."""
    items = responses.response_items(tables.search_responses(spark, tables_dir))
    return ingest.normalize_items(items, strict=True).select(*NORMALIZED_COLUMNS)


NORMALIZED_COLUMNS = ["response_id", "position", "url", "title", "price", "feedback", "store",
                      "username", "condition_id", "listing_type"]


def landed_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each item's landed price; items with unreadable price or shipping dropped."""
    items = responses.response_items(tables.search_responses(spark, tables_dir))
    return ingest.priced_items(items).select("response_id", "position", "item_price", "shipping", "price")


def stamp_provenance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each item's initial code fields and minute time stamp."""
    items = responses.response_items(tables.search_responses(spark, tables_dir))
    return ingest.stamp_provenance(items).select("response_id", "position", "upc", "upc_status", "ean",
                                                 "ean_status", "url_checked", "observed_at")


def price_cursor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next minimum price and whether more pages remain, per cursor response."""
    return ingest.price_cursor(tables.search_responses(spark, tables_dir))


def crawl_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per search key: responses, failures, items, distinct URLs, reported total."""
    return ingest.crawl_completeness(tables.search_responses(spark, tables_dir))


def pending_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Planned search pages without a successful saved response."""
    plan = coverage.request_plan(tables.search_seeds(spark, tables_dir))
    return ingest.pending_requests(plan, tables.search_responses(spark, tables_dir))


# --- pages and codes -------------------------------------------------------------

def page_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visible text of every fetched page."""
    return codes.page_text(tables.listing_pages(spark, tables_dir))


def extract_upc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """UPC read from each successful page."""
    return codes.page_codes(tables.listing_pages(spark, tables_dir)).select(
        "page_id", "url", "upc", "upc_status", "url_checked")


def extract_ean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """EAN read from each successful page."""
    return codes.page_codes(tables.listing_pages(spark, tables_dir)).select(
        "page_id", "url", "ean", "ean_status")


def latest_codes_per_url(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per URL, the codes of its latest successful page."""
    return codes.latest_codes_per_url(tables.listing_pages(spark, tables_dir))


def enrich_update(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The master after applying the latest scrape outcome per URL."""
    updated = codes.enrich_update(master_listings(spark, tables_dir), tables.code_results(spark, tables_dir))
    return updated.select("url", *codes.CODE_COLUMNS)


def refetch_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pending URLs still lacking a successful fetch, with their history."""
    return codes.refetch_urls(master_listings(spark, tables_dir), tables.listing_pages(spark, tables_dir))


def code_crosswalk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """UPC-EAN pairs on the same listings, with counts."""
    return codes.code_crosswalk(master_listings(spark, tables_dir))


def code_check_digits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """GS1 length and check-digit test of every distinct master code."""
    return codes.code_check_digits(master_listings(spark, tables_dir))


def product_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes grouped into products by transitive UPC-EAN links."""
    return codes.product_components(master_listings(spark, tables_dir))


# --- legacy export -----------------------------------------------------------------

def drop_index_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The legacy master without stray index columns."""
    return legacy.drop_index_columns(tables.legacy_master(spark, tables_dir))


def legacy_master_import(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed listing rows from the legacy text export."""
    return legacy.legacy_import(tables.legacy_master(spark, tables_dir))


def numeric_price_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Legacy rows with a readable price, typed as money."""
    return legacy.numeric_price_filter(tables.legacy_master(spark, tables_dir))


def legacy_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Legacy rows with unreadable price, time stamp or URL, written apart from
    the imported ones; returns the quarantined rows as stored."""
    legacy_rows = tables.legacy_master(spark, tables_dir)
    run = run_folder(spark, "legacy_quarantine")
    legacy.legacy_quarantine(legacy_rows).write.parquet(f"{run}/quarantine")
    legacy.legacy_import(legacy.importable(legacy_rows)).write.parquet(f"{run}/imported")
    return spark.read.parquet(f"{run}/quarantine")


# --- stored master -------------------------------------------------------------------

STORED_COLUMNS = ["url", "obs_id", "price", "upc", "upc_status", "ean", "ean_status", "title",
                  "feedback", "observed_at"]


def master_bootstrap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored master (here the legacy export) as text, or an empty one."""
    return storage.bootstrap_legacy(spark, tables.table_path(tables_dir, "legacy_master"))


def master_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the master as a new version and read it back."""
    location = run_folder(spark, "master")
    storage.write_version(master_listings(spark, tables_dir).select(*STORED_COLUMNS), location)
    return storage.read_master(spark, location)


def master_snapshot(spark: SparkSession, tables_dir: str, label: str = "202604041200") -> DataFrame:
    """Save a labelled copy of the master and return the stored copy."""
    root = run_folder(spark, "snapshots")
    return storage.write_snapshot(master_listings(spark, tables_dir).select(*STORED_COLUMNS), root, label)


def master_csv_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the master as the legacy 11-column CSV and read the file back as text."""
    path = f"{run_folder(spark, 'export')}/master_csv"
    exported = legacy.legacy_export(master_listings(spark, tables_dir))
    exported.write.options(**legacy.CSV_OPTIONS).csv(path)
    return spark.read.options(**legacy.CSV_OPTIONS).schema(legacy.LEGACY_TEXT_SCHEMA).csv(path)


def master_latest_update(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write a master in which every listing has the newest value known of each field."""
    location = f"{run_folder(spark, 'latest_update')}/master"
    storage.write_version(lst.latest_known(tables.offer_feed(spark, tables_dir)), location)
    return storage.read_master(spark, location)


def lead_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Past leads judged by earlier prices only, with what later listings asked."""
    return pricing.lead_backtest(master_listings(spark, tables_dir))


def query_code_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unverified codes of code lookups against the codes scraped from the listings."""
    return codes.query_code_audit(master_listings(spark, tables_dir), tables.code_results(spark, tables_dir))


def legacy_code_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numeric codes of the legacy export with their lost leading zeros restored."""
    return legacy.code_repair(tables.legacy_master(spark, tables_dir))


# --- feed checks ----------------------------------------------------------------------

def feed_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed rows breaking a code or price rule, one row per (obs_id, rule); the
    violations and the clean feed are written apart."""
    feed = tables.offer_feed(spark, tables_dir)
    run = run_folder(spark, "feed_validation")
    quality.feed_violations(feed).write.parquet(f"{run}/violations")
    violations = spark.read.parquet(f"{run}/violations")
    quality.clean_feed(feed, violations).write.parquet(f"{run}/clean")
    return violations


# --- titles and cursor replay -------------------------------------------------------------

def similar_title_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of distinct code-less titles with token Jaccard of at least 0.8."""
    return similarity.similar_title_pairs(master_listings(spark, tables_dir), "0.8")


def cursor_chain_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each keyword's price-cursor chains rebuilt from saved responses, with why each stopped."""
    return cursor.cursor_chain_replay(tables.search_responses(spark, tables_dir))


def cursor_skipped_offers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Master listings that a cursor crawl stepped over for its keyword."""
    saved = tables.search_responses(spark, tables_dir)
    keys = (saved.filter((F.col("kind") == "keyword") & F.col("page").isNull())
            .select(F.lit("keyword").alias("kind"), "search_key").distinct())
    matches = search.keyword_search(master_listings(spark, tables_dir), keys)
    return cursor.cursor_skipped_offers(saved, matches)


# --- learned helpers ---------------------------------------------------------------------

def title_price_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fair price predicted from title and condition for every listing, fitted on
    all listings, with the listings priced more than 10 below it flagged."""
    master = master_listings(spark, tables_dir).select("url", "upc", "title", "condition_id", "price")
    if master.filter("price > 0").isEmpty():  # nothing to learn from
        return master.withColumn("predicted_price", F.lit(None).cast(MONEY)).withColumn("underpriced", F.lit(None).cast("boolean")).drop("title")
    model = models.fit_price_model(master)
    return models.predict_prices(model, master).select(
        "url", "upc", "condition_id", "price", "predicted_price", "underpriced")


def title_code_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A proposed UPC for every pending listing, from the most similar title of a
    listing whose code was found, with the similarity as confidence."""
    return models.code_proposals(master_listings(spark, tables_dir))


def unseen_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many listings each search would find in all."""
    return coverage.unseen_listings(tables.offer_feed(spark, tables_dir))


def weekly_price_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The general price level from week to week."""
    return changes.weekly_price_index(tables.offer_feed(spark, tables_dir))

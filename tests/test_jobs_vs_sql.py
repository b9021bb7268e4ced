"""Each job equals its plain-SQL statement, run in DuckDB over the same tables."""

from __future__ import annotations

import pytest

from bazaarlens.plans import jobs, runs
from bazaarlens.plans import expected_sql as ref
from tests.compare import assert_same_rows, duck_rows, spark_rows

CASES = [
    (jobs.dedup_first, ref.DEDUP_FIRST_SQL),
    (jobs.offer_filter, ref.OFFER_FILTER_SQL),
    (jobs.pending_urls, ref.PENDING_URLS_SQL),
    (jobs.valid_code_filter, ref.VALID_CODE_FILTER_SQL),
    (jobs.union_batches, ref.UNION_BATCHES_SQL),
    (jobs.master_append, ref.MASTER_APPEND_SQL),
    (jobs.fair_prices, ref.FAIR_PRICES_SQL),
    (jobs.underpriced_leads, ref.UNDERPRICED_LEADS_SQL),
    (jobs.condition_price_stats, ref.CONDITION_PRICE_STATS_SQL),
    (jobs.code_counts, ref.CODE_COUNTS_SQL),
    (jobs.undersampled_codes, ref.UNDERSAMPLED_CODES_SQL),
    (jobs.distinct_codes, ref.DISTINCT_CODES_SQL),
    (jobs.code_coverage, ref.CODE_COVERAGE_SQL),
    (jobs.refresh_queue, ref.REFRESH_QUEUE_SQL),
    (jobs.code_batches, ref.CODE_BATCHES_SQL),
    (jobs.upc_catalog, ref.UPC_CATALOG_SQL),
    (jobs.request_plan, ref.REQUEST_PLAN_SQL),
    (jobs.store_search, ref.STORE_SEARCH_SQL),
    (jobs.upc_search, ref.UPC_SEARCH_SQL),
    (jobs.keyword_search, ref.KEYWORD_SEARCH_SQL),
    (jobs.price_pages, ref.PRICE_PAGES_SQL),
    (jobs.keyword_result_pages, ref.KEYWORD_RESULT_PAGES_SQL),
    (jobs.store_result_pages, ref.STORE_RESULT_PAGES_SQL),
    (jobs.price_change_log, ref.PRICE_CHANGE_LOG_SQL),
    (jobs.code_crosswalk, ref.CODE_CROSSWALK_SQL),
    (jobs.code_check_digits, ref.CODE_CHECK_DIGITS_SQL),
    (jobs.enrich_update, ref.ENRICH_UPDATE_SQL),
    (jobs.refetch_urls, ref.REFETCH_URLS_SQL),
    (jobs.feed_validation, ref.FEED_VALIDATION_SQL),
    (jobs.master_latest_update, ref.MASTER_LATEST_UPDATE_SQL),
    (jobs.lead_backtest, ref.LEAD_BACKTEST_SQL),
    (jobs.query_code_audit, ref.QUERY_CODE_AUDIT_SQL),
    (jobs.legacy_code_repair, ref.LEGACY_CODE_REPAIR_SQL),
    (jobs.master_write, ref.MASTER_WRITE_SQL),
    (jobs.master_snapshot, ref.MASTER_SNAPSHOT_SQL),
    (runs.fair_price_leads_run, ref.UNDERPRICED_LEADS_SQL),
    (jobs.unseen_listings, ref.UNSEEN_LISTINGS_SQL),
    (jobs.weekly_price_index, ref.WEEKLY_PRICE_INDEX_SQL),
    (runs.snapshot_changes, ref.SNAPSHOT_CHANGES_SQL),
    (runs.code_database_run, ref.CODE_DATABASE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_sql(spark, job, sql, folder):
    import os
    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same_rows(spark_rows(job(spark, tables_dir)), duck_rows(sql, tables_dir))

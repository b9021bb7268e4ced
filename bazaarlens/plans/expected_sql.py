"""Plain SQL statements of what several jobs return, for cross-checking.

Each constant states one job's result over views named like the tables
(``offer_feed``, ``search_seeds``, ...). They are written for DuckDB and used by
the tests to check the Spark jobs against an independent engine.
"""

# The master: fixed-price offers with an item price, landed price added, first
# observation per URL by (observed_at, obs_id).
LISTINGS_CTE = """
WITH listings AS (
  SELECT * FROM (
    SELECT f.*, CAST(item_price + coalesce(shipping, 0) AS DECIMAL(12,2)) AS price,
           row_number() OVER (PARTITION BY url ORDER BY observed_at, obs_id) AS rn
    FROM offer_feed f
    WHERE listing_type = 'FixedPrice' AND item_price IS NOT NULL) t
  WHERE rn = 1),
valid AS (
  SELECT * FROM listings
  WHERE (length(upc) >= 8 OR length(ean) >= 8) AND upc IS NOT NULL)
"""

DEDUP_FIRST_SQL = """
SELECT obs_id, url, upc, upc_status, ean, ean_status, item_price, shipping, title, condition_id,
       feedback, store, username, listing_type, url_checked, observed_at, search_kind, search_key
FROM (SELECT *, row_number() OVER (PARTITION BY url ORDER BY observed_at, obs_id) AS rn
      FROM offer_feed) WHERE rn = 1
"""

OFFER_FILTER_SQL = """
SELECT obs_id, url, item_price, shipping, listing_type FROM offer_feed
WHERE listing_type = 'FixedPrice' AND item_price BETWEEN 1.00 AND 150.00
"""

PENDING_URLS_SQL = LISTINGS_CTE + """
SELECT DISTINCT url FROM listings WHERE upc_status = 'pending'
"""

VALID_CODE_FILTER_SQL = LISTINGS_CTE + """
SELECT url, upc, ean, price FROM listings WHERE length(upc) >= 8 OR length(ean) >= 8
"""

UNION_BATCHES_SQL = """
SELECT obs_id, url, upc, upc_status, ean, ean_status, item_price, shipping, title, condition_id,
       feedback, store, username, listing_type, url_checked, observed_at, search_kind,
       CASE WHEN search_kind = 'store' THEN NULL ELSE search_key END AS search_key
FROM offer_feed WHERE search_kind IN ('keyword', 'store')
UNION ALL
SELECT obs_id, url, upc, upc_status, ean, ean_status, item_price, shipping, title, condition_id,
       feedback, NULL AS store, username, listing_type, url_checked, observed_at, search_kind, search_key
FROM offer_feed WHERE search_kind = 'upc'
"""

MASTER_APPEND_SQL = """
WITH offers AS (
  SELECT *, CAST(item_price + coalesce(shipping, 0) AS DECIMAL(12,2)) AS price FROM offer_feed
  WHERE listing_type = 'FixedPrice' AND item_price IS NOT NULL),
stored AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY url ORDER BY observed_at, obs_id) rn
                 FROM offers WHERE observed_at < TIMESTAMP '2026-03-01 00:00:00') WHERE rn = 1),
fresh AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY url ORDER BY observed_at, obs_id) rn
                 FROM offers WHERE observed_at >= TIMESTAMP '2026-03-01 00:00:00') WHERE rn = 1)
SELECT url, obs_id, price, upc, upc_status, ean, ean_status, title, feedback, observed_at FROM stored
UNION ALL
SELECT url, obs_id, price, upc, upc_status, ean, ean_status, title, feedback, observed_at FROM fresh
WHERE url NOT IN (SELECT url FROM stored)
"""

FAIR_PRICES_SQL = LISTINGS_CTE + """
SELECT upc, CAST(sum(price) AS DOUBLE) / count(*) AS mean_price,
       stddev_samp(CAST(price AS DOUBLE)) AS std_price, min(price) AS min_price,
       count(*) AS n, sum(price) AS sum_price
FROM valid GROUP BY upc
"""

UNDERPRICED_LEADS_SQL = LISTINGS_CTE + """,
stats AS (SELECT upc, count(*) AS n, sum(price) AS s FROM valid GROUP BY upc)
SELECT v.url, v.upc, v.price, CAST(s.s AS DOUBLE) / s.n AS mean_price, v.feedback
FROM valid v JOIN stats s ON v.upc = s.upc
WHERE v.feedback > 5000 AND (v.price + 10) * s.n < s.s
"""

CONDITION_PRICE_STATS_SQL = LISTINGS_CTE + """
SELECT upc, condition_id, CAST(sum(price) AS DOUBLE) / count(*) AS mean_price,
       min(price) AS min_price, count(*) AS n
FROM valid GROUP BY upc, condition_id
"""

CODE_COUNTS_SQL = LISTINGS_CTE + """
SELECT upc, count(*) AS n FROM listings WHERE upc IS NOT NULL GROUP BY upc ORDER BY n DESC, upc
"""

UNDERSAMPLED_CODES_SQL = LISTINGS_CTE + """
SELECT upc, count(*) AS n FROM listings WHERE upc IS NOT NULL GROUP BY upc HAVING count(*) < 30
"""

DISTINCT_CODES_SQL = LISTINGS_CTE + """
SELECT DISTINCT upc FROM listings WHERE upc IS NOT NULL
"""

CODE_COVERAGE_SQL = LISTINGS_CTE + """,
counts AS (SELECT upc, count(*) AS n FROM listings WHERE upc IS NOT NULL GROUP BY upc)
SELECT count(*) AS n_codes, coalesce(sum(n), 0) AS n_listings FROM counts WHERE n >= 3
"""

REFRESH_QUEUE_SQL = LISTINGS_CTE + """,
counts AS (SELECT upc, count(*) AS n FROM listings WHERE upc IS NOT NULL GROUP BY upc HAVING count(*) < 30)
SELECT upc, n, queue_pos FROM (
  SELECT upc, n, CAST(row_number() OVER (ORDER BY n DESC, upc) AS INTEGER) AS queue_pos FROM counts)
WHERE queue_pos <= 100005
"""

CODE_BATCHES_SQL = LISTINGS_CTE + """
SELECT upc, CAST((row_number() OVER (ORDER BY upc) - 1) // 220 + 1 AS INTEGER) AS batch
FROM (SELECT DISTINCT upc FROM listings WHERE upc IS NOT NULL)
"""

CODE_CROSSWALK_SQL = LISTINGS_CTE + """
SELECT upc, ean, count(*) AS n FROM listings
WHERE upc IS NOT NULL AND ean IS NOT NULL GROUP BY upc, ean
"""

UPC_CATALOG_SQL = LISTINGS_CTE + """,
coded AS (SELECT * FROM listings WHERE upc IS NOT NULL),
titles AS (
  SELECT upc, t, row_number() OVER (PARTITION BY upc ORDER BY c DESC, t) AS r FROM (
    SELECT upc, lower(regexp_replace(title, '^\\s+|\\s+$', '', 'g')) AS t, count(*) AS c
    FROM coded GROUP BY 1, 2))
SELECT c.upc, t.t AS title, count(*) AS n, min(price) AS min_price,
       min(observed_at) AS first_seen, max(observed_at) AS last_seen
FROM coded c JOIN titles t ON c.upc = t.upc AND t.r = 1
GROUP BY c.upc, t.t
"""

REQUEST_PLAN_SQL = """
SELECT kind, search_key, CAST(page AS INTEGER) AS page
FROM (SELECT DISTINCT kind, search_key FROM search_seeds) k,
     range(1, 101) AS r(page)
WHERE (kind = 'keyword' AND page <= 99) OR kind = 'store'
"""

STORE_SEARCH_SQL = LISTINGS_CTE + """
SELECT DISTINCT k.search_key, l.url
FROM listings l JOIN (SELECT DISTINCT search_key FROM search_seeds WHERE kind = 'store') k
  ON l.store = k.search_key
"""

UPC_SEARCH_SQL = LISTINGS_CTE + """
SELECT DISTINCT k.search_key, l.url
FROM listings l JOIN (SELECT DISTINCT search_key FROM search_seeds WHERE kind = 'upc') k
  ON l.upc = k.search_key OR l.ean = k.search_key
"""

# Keywords: comma-separated pieces, trimmed and lower-cased; tokens split on
# runs of white space; a match needs every keyword token among the title's.
KEYWORDS_CTE = """,
pieces AS (
  SELECT DISTINCT lower(regexp_replace(p, '^\\s+|\\s+$', '', 'g')) AS search_key
  FROM (SELECT unnest(string_split(search_key, ',')) AS p FROM search_seeds WHERE kind = 'keyword')),
keywords AS (
  SELECT search_key, list_filter(regexp_split_to_array(search_key, '\\s+'), lambda x: x <> '') AS kt
  FROM pieces WHERE search_key <> ''),
matches AS (
  SELECT k.search_key, l.url, l.price, l.obs_id
  FROM listings l, keywords k
  WHERE list_has_all(list_filter(regexp_split_to_array(lower(l.title), '\\s+'), lambda x: x <> ''), k.kt))
"""

KEYWORD_SEARCH_SQL = LISTINGS_CTE + KEYWORDS_CTE + """
SELECT search_key, url FROM matches
"""

PAGES_TAIL = """
SELECT search_key, url, price, CAST(rk AS INTEGER) AS rank, CAST((rk - 1) // 200 + 1 AS INTEGER) AS page
FROM (SELECT *, row_number() OVER (PARTITION BY search_key ORDER BY price, url, obs_id) AS rk FROM m)
"""

KEYWORD_RESULT_PAGES_SQL = LISTINGS_CTE + KEYWORDS_CTE + """, m AS (SELECT * FROM matches)
""" + PAGES_TAIL

STORE_RESULT_PAGES_SQL = LISTINGS_CTE + """,
m AS (SELECT k.search_key, l.url, l.price, l.obs_id
      FROM listings l JOIN (SELECT DISTINCT search_key FROM search_seeds WHERE kind = 'store') k
        ON l.store = k.search_key)
""" + PAGES_TAIL

PRICE_PAGES_SQL = LISTINGS_CTE + """,
m AS (SELECT search_key, url, price, obs_id FROM listings)
""" + PAGES_TAIL

PRICE_CHANGE_LOG_SQL = """
WITH obs AS (
  SELECT DISTINCT obs_id, url, observed_at, CAST(item_price + coalesce(shipping, 0) AS DECIMAL(12,2)) AS price
  FROM offer_feed WHERE listing_type = 'FixedPrice' AND item_price IS NOT NULL),
seq AS (SELECT *, lag(price) OVER (PARTITION BY url ORDER BY observed_at, obs_id) AS old_price FROM obs)
SELECT url, obs_id, observed_at, old_price, price AS new_price FROM seq
WHERE old_price IS NOT NULL AND old_price <> price
"""

STORED_COLUMNS_SQL = "url, obs_id, price, upc, upc_status, ean, ean_status, title, feedback, observed_at"

MASTER_WRITE_SQL = LISTINGS_CTE + f"""
SELECT {STORED_COLUMNS_SQL} FROM listings
"""

MASTER_SNAPSHOT_SQL = LISTINGS_CTE + f"""
SELECT {STORED_COLUMNS_SQL}, '202604041200' AS snapshot FROM listings
"""

ENRICH_UPDATE_SQL = LISTINGS_CTE + """,
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY url ORDER BY scraped_at DESC, upc_status DESC NULLS LAST,
                                 ean_status DESC NULLS LAST, upc DESC NULLS LAST, ean DESC NULLS LAST) AS r
    FROM code_results) WHERE r = 1)
SELECT l.url,
       CASE WHEN c.url IS NULL THEN l.upc ELSE c.upc END AS upc,
       CASE WHEN c.url IS NULL THEN l.upc_status ELSE c.upc_status END AS upc_status,
       CASE WHEN c.url IS NULL THEN l.ean ELSE c.ean END AS ean,
       CASE WHEN c.url IS NULL THEN l.ean_status ELSE c.ean_status END AS ean_status,
       CASE WHEN c.url IS NULL THEN l.url_checked ELSE c.url_checked END AS url_checked
FROM listings l LEFT JOIN latest c ON l.url = c.url
"""

REFETCH_URLS_SQL = LISTINGS_CTE + """,
pend AS (SELECT DISTINCT url FROM listings WHERE upc_status = 'pending'),
hist AS (SELECT lower(url) AS url, count(*) AS attempts, max(CASE WHEN status = 200 THEN 1 ELSE 0 END) AS ok
         FROM listing_pages GROUP BY lower(url)),
last AS (SELECT url, status FROM (
           SELECT lower(url) AS url, status,
                  row_number() OVER (PARTITION BY lower(url) ORDER BY fetched_at DESC, page_id DESC) AS r
           FROM listing_pages) WHERE r = 1)
SELECT p.url, coalesce(h.attempts, 0) AS attempts, l.status AS last_status
FROM pend p LEFT JOIN hist h ON p.url = h.url LEFT JOIN last l ON p.url = l.url
WHERE coalesce(h.ok, 0) = 0
"""

FEED_VALIDATION_SQL = """
SELECT DISTINCT obs_id, rule FROM (
  SELECT obs_id, 'no_price' AS rule FROM offer_feed WHERE item_price IS NULL
  UNION ALL SELECT obs_id, 'upc_missing' FROM offer_feed
            WHERE upc_status IN ('found', 'from_query') AND upc IS NULL
  UNION ALL SELECT obs_id, 'upc_unexpected' FROM offer_feed
            WHERE upc IS NOT NULL AND upc_status NOT IN ('found', 'from_query')
  UNION ALL SELECT obs_id, 'ean_missing' FROM offer_feed WHERE ean_status = 'found' AND ean IS NULL
  UNION ALL SELECT obs_id, 'ean_unexpected' FROM offer_feed WHERE ean IS NOT NULL AND ean_status <> 'found'
  UNION ALL SELECT obs_id, 'short_code' FROM offer_feed WHERE upc_status = 'found' AND length(upc) < 8)
"""

# GS1 check: weights 3, 1, 3, ... on the digits left of the check digit,
# counted from the right.
CODE_CHECK_DIGITS_SQL = LISTINGS_CTE + """,
codes AS (SELECT DISTINCT upc AS code, 'upc' AS kind FROM listings WHERE upc IS NOT NULL
          UNION SELECT DISTINCT ean, 'ean' FROM listings WHERE ean IS NOT NULL)
SELECT code, kind, CAST(length(code) AS INTEGER) AS length,
       CASE WHEN regexp_full_match(code, '[0-9]+') AND length(code) IN (8, 12, 13, 14) THEN
         CAST(right(code, 1) AS INTEGER) = (10 - list_sum(list_transform(range(1, length(code)),
           lambda i: CAST(substr(code, length(code) - i, 1) AS INTEGER) * CASE WHEN i % 2 = 1 THEN 3 ELSE 1 END)) % 10) % 10
       ELSE false END AS check_ok
FROM codes
"""


MASTER_LATEST_UPDATE_SQL = """
SELECT url,
       (list(upc ORDER BY upc IS NOT NULL DESC, observed_at DESC, obs_id DESC))[1] AS upc,
       (list(upc_status ORDER BY upc IS NOT NULL DESC, observed_at DESC, obs_id DESC))[1] AS upc_status,
       (list(ean ORDER BY ean IS NOT NULL DESC, observed_at DESC, obs_id DESC))[1] AS ean,
       (list(ean_status ORDER BY ean IS NOT NULL DESC, observed_at DESC, obs_id DESC))[1] AS ean_status,
       (list(item_price + coalesce(shipping, 0) ORDER BY item_price IS NOT NULL DESC, observed_at DESC, obs_id DESC))[1] AS price,
       (list(title ORDER BY title IS NOT NULL DESC, observed_at DESC, obs_id DESC))[1] AS title,
       (list(condition_id ORDER BY condition_id IS NOT NULL DESC, observed_at DESC, obs_id DESC))[1] AS condition_id,
       (list(feedback ORDER BY feedback IS NOT NULL DESC, observed_at DESC, obs_id DESC))[1] AS feedback,
       (list(store ORDER BY store IS NOT NULL DESC, observed_at DESC, obs_id DESC))[1] AS store,
       (list(username ORDER BY username IS NOT NULL DESC, observed_at DESC, obs_id DESC))[1] AS username,
       max(observed_at) AS last_seen
FROM offer_feed WHERE listing_type = 'FixedPrice' GROUP BY url HAVING count(item_price) > 0
"""

LEAD_BACKTEST_SQL = LISTINGS_CTE + """,
placed AS (
  SELECT url, upc, price, feedback, count(*) OVER before AS n_prior, sum(price) OVER before AS sum_prior,
         count(*) OVER after AS n_later, sum(price) OVER after AS sum_later
  FROM valid
  WINDOW before AS (PARTITION BY upc ORDER BY observed_at, obs_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
         after AS (PARTITION BY upc ORDER BY observed_at, obs_id ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING))
SELECT url, upc, price, feedback, n_prior, CAST(sum_prior AS DOUBLE) / n_prior AS prior_mean,
       n_later, CASE WHEN n_later > 0 THEN CAST(sum_later AS DOUBLE) / n_later END AS later_mean
FROM placed WHERE n_prior > 0 AND feedback > 5000 AND (price + 10) * n_prior < sum_prior
"""

QUERY_CODE_AUDIT_SQL = LISTINGS_CTE + """,
scraped AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY url ORDER BY scraped_at DESC, upc_status DESC NULLS LAST,
      ean_status DESC NULLS LAST, upc DESC NULLS LAST, ean DESC NULLS LAST) AS place
    FROM code_results) WHERE place = 1)
SELECT l.url, l.upc, s.upc AS scraped_upc, s.ean AS scraped_ean,
       CASE WHEN ltrim(l.upc, '0') IN (ltrim(coalesce(s.upc, 'x'), '0'), ltrim(coalesce(s.ean, 'x'), '0')) THEN 'confirmed'
            WHEN s.upc IS NOT NULL AND s.ean IS NOT NULL THEN 'contradicted' ELSE 'open' END AS verdict
FROM listings l LEFT JOIN scraped s ON l.url = s.url
WHERE l.upc_status = 'from_query' AND l.upc IS NOT NULL
"""

LEGACY_CODE_REPAIR_SQL = """
WITH codes AS (
  SELECT UPC AS code, count(*) AS n FROM legacy_master WHERE regexp_full_match(UPC, '[0-9]+') GROUP BY UPC),
summed AS (
  SELECT *, list_sum(list_transform(range(1, length(code)), lambda i:
      CAST(code[length(code) - i] AS INT) * CASE WHEN i % 2 = 1 THEN 3 ELSE 1 END)) AS s FROM codes)
SELECT code, CASE WHEN length(code) < 12 AND length(code) <> 8 AND ltrim(code, '0') <> ''
                   AND CAST(right(code, 1) AS INT) = (10 - coalesce(s, 0) % 10) % 10
             THEN lpad(code, 12, '0') ELSE code END AS repaired_code, n
FROM summed
"""

SNAPSHOT_CHANGES_SQL = """
WITH newest AS (
  SELECT * FROM (
    SELECT strftime(observed_at, '%Y-%m') AS month, url, condition_id, ean, feedback, store, title, upc, username,
           CAST(item_price + coalesce(shipping, 0) AS DECIMAL(12,2)) AS price,
           row_number() OVER (PARTITION BY strftime(observed_at, '%Y-%m'), url ORDER BY observed_at DESC, obs_id DESC) AS rn
    FROM offer_feed WHERE listing_type = 'FixedPrice' AND item_price IS NOT NULL) WHERE rn = 1),
o AS (SELECT * FROM newest WHERE month = '2026-02'), n AS (SELECT * FROM newest WHERE month = '2026-03'),
compared AS (
  SELECT coalesce(o.url, n.url) AS url,
         CASE WHEN o.url IS NULL THEN 'new' WHEN n.url IS NULL THEN 'gone' ELSE 'changed' END AS change,
         list_filter([CASE WHEN o.condition_id IS DISTINCT FROM n.condition_id THEN 'condition_id' END,
                      CASE WHEN o.ean IS DISTINCT FROM n.ean THEN 'ean' END,
                      CASE WHEN o.feedback IS DISTINCT FROM n.feedback THEN 'feedback' END,
                      CASE WHEN o.price IS DISTINCT FROM n.price THEN 'price' END,
                      CASE WHEN o.store IS DISTINCT FROM n.store THEN 'store' END,
                      CASE WHEN o.title IS DISTINCT FROM n.title THEN 'title' END,
                      CASE WHEN o.upc IS DISTINCT FROM n.upc THEN 'upc' END,
                      CASE WHEN o.username IS DISTINCT FROM n.username THEN 'username' END], lambda x: x IS NOT NULL) AS fields,
         n.condition_id, n.ean, n.feedback, n.price, n.store, n.title, n.upc, n.username
  FROM o FULL JOIN n ON o.url = n.url)
SELECT url, change, CASE WHEN change = 'changed' THEN fields ELSE [] END, condition_id, ean, feedback, price, store, title, upc, username
FROM compared WHERE change <> 'changed' OR len(fields) > 0
"""

UNSEEN_LISTINGS_SQL = """
WITH found AS (
  SELECT search_kind, search_key, url, count(DISTINCT CAST(observed_at AS DATE)) AS days FROM offer_feed GROUP BY ALL),
counts AS (
  SELECT search_kind, search_key, count(*) AS n_seen, count(*) FILTER (days = 1) AS n_once, count(*) FILTER (days = 2) AS n_twice
  FROM found GROUP BY ALL)
SELECT *, n_seen + n_once * (n_once - 1) / (2.0 * (n_twice + 1)) AS est_total, n_seen / est_total AS est_coverage FROM counts
"""

WEEKLY_PRICE_INDEX_SQL = """
WITH seen AS (
  SELECT DISTINCT ON (obs_id) CAST(date_trunc('week', observed_at) AS DATE) AS week, upc, condition_id,
         CAST(item_price + coalesce(shipping, 0) AS DECIMAL(12,2)) AS price
  FROM offer_feed WHERE listing_type = 'FixedPrice' AND upc IS NOT NULL AND item_price IS NOT NULL
    AND item_price + coalesce(shipping, 0) > 0),
means AS (SELECT week, upc, condition_id, CAST(sum(price) AS DOUBLE) / count(*) AS mean FROM seen GROUP BY ALL),
weeks AS (SELECT week, lag(week) OVER (ORDER BY week) AS before FROM (SELECT DISTINCT week FROM means)),
steps AS (
  SELECT w.week, count(t.mean) AS n_products, avg(ln(n.mean / t.mean)) AS step
  FROM weeks w JOIN means n ON n.week = w.week
  LEFT JOIN means t ON t.week = w.before AND t.upc = n.upc AND t.condition_id IS NOT DISTINCT FROM n.condition_id
  GROUP BY w.week)
SELECT week, n_products, exp(step), 100 * exp(sum(coalesce(step, 0)) OVER (ORDER BY week)) FROM steps
"""

# A code counts if, filled to 14 digits, its weighted digits sum to a multiple of 10.
CODE_DATABASE_SQL = """
WITH shown AS (
  SELECT lower(url) AS url, unnest([CASE WHEN upc_status = 'found' THEN upc END, CASE WHEN ean_status = 'found' THEN ean END]) AS code,
         'feed' AS source FROM offer_feed
  UNION ALL
  SELECT lower(url), unnest([CASE WHEN upc_status = 'found' THEN upc END, CASE WHEN ean_status = 'found' THEN ean END]), 'scraped' FROM code_results
  UNION ALL
  SELECT lower(URL), unnest([UPC, EAN]), 'legacy' FROM legacy_master WHERE URLcheck = 'yes'),
evidence AS (
  SELECT url, source, lpad(code, 14, '0') AS gtin FROM shown
  WHERE regexp_full_match(code, '[0-9]{1,14}') AND regexp_matches(code, '[1-9]')),
good AS (
  SELECT * FROM evidence
  WHERE list_sum(list_transform(range(1, 15), lambda i: CAST(substr(gtin, i, 1) AS INT) * (CASE WHEN i % 2 = 1 THEN 3 ELSE 1 END))) % 10 = 0),
counts AS (
  SELECT gtin, count(DISTINCT url) AS n_urls, count(DISTINCT url) FILTER (source = 'feed') AS n_feed,
         count(DISTINCT url) FILTER (source = 'scraped') AS n_scraped, count(DISTINCT url) FILTER (source = 'legacy') AS n_legacy
  FROM good GROUP BY gtin),
titles AS (
  SELECT gtin, title, row_number() OVER (PARTITION BY gtin ORDER BY count(*) DESC, title) AS rn
  FROM (SELECT DISTINCT gtin, url FROM good) JOIN
       (SELECT DISTINCT ON (obs_id) lower(url) AS url, lower(regexp_replace(title, '^\\s+|\\s+$', '', 'g')) AS title FROM offer_feed) USING (url)
  GROUP BY gtin, title)
SELECT gtin, title, n_urls, n_feed, n_scraped, n_legacy FROM counts LEFT JOIN (SELECT * FROM titles WHERE rn = 1) USING (gtin)
"""

# Exact counts; the job answers within 5 percent of both weeks' codes.
WEEKLY_CODE_TURNOVER_SQL = """
WITH codes AS (SELECT DISTINCT CAST(date_trunc('week', observed_at) AS DATE) AS week, upc FROM offer_feed WHERE upc IS NOT NULL),
new AS (SELECT week, count(*) AS n, count(*) FILTER (NOT EXISTS (
          SELECT 1 FROM codes b WHERE b.week = a.week - 7 AND b.upc = a.upc)) AS n_new FROM codes a GROUP BY week),
gone AS (SELECT week + 7 AS week, count(*) FILTER (NOT EXISTS (
          SELECT 1 FROM codes b WHERE b.week = a.week + 7 AND b.upc = a.upc)) AS n_gone FROM codes a GROUP BY a.week)
SELECT week, n, n_new, coalesce(n_gone, 0) FROM new LEFT JOIN gone USING (week)
"""

# Offers and scrape outcomes met: pending listings take the codes of their latest outcome.
ENRICHED_LEADS_SQL = """
WITH first AS (
  SELECT * FROM (
    SELECT f.*, CAST(item_price + coalesce(shipping, 0) AS DECIMAL(12,2)) AS price,
           row_number() OVER (PARTITION BY url ORDER BY observed_at, obs_id) AS rn
    FROM offer_feed f WHERE listing_type = 'FixedPrice' AND item_price IS NOT NULL) WHERE rn = 1),
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY url ORDER BY scraped_at DESC, upc_status DESC, ean_status DESC,
                                 upc DESC NULLS LAST, ean DESC NULLS LAST) AS rn FROM code_results) WHERE rn = 1),
coded AS (
  SELECT f.url, f.price, f.feedback,
         CASE WHEN f.upc_status = 'pending' AND l.url IS NOT NULL THEN l.upc ELSE f.upc END AS upc,
         CASE WHEN f.upc_status = 'pending' AND l.url IS NOT NULL THEN l.ean ELSE f.ean END AS ean
  FROM first f LEFT JOIN latest l USING (url)),
valid AS (SELECT * FROM coded WHERE upc IS NOT NULL AND (length(upc) >= 8 OR length(ean) >= 8)),
means AS (SELECT upc, sum(price) AS total, count(*) AS n FROM valid GROUP BY upc)
SELECT url, upc, price, CAST(total AS DOUBLE) / n AS mean_price, feedback
FROM valid JOIN means USING (upc) WHERE (price + 10) * n < total AND feedback > 5000
"""

"""DuckDB SQL stating what the sales-feed jobs return, over the raw tables as views.

Tests run these against the same Parquet tables and compare them with the Spark results.
"""

_COMPLETE = "date IS NOT NULL AND store IS NOT NULL AND item IS NOT NULL AND sales IS NOT NULL"
_CLEAN = f"""(SELECT *, CAST(dayofweek(date) + 1 AS INT) AS day_of_week,
    CAST(month(date) AS INT) AS month
  FROM sales_feed WHERE {_COMPLETE} AND sales >= 0)"""

DROP_INCOMPLETE = f"""SELECT date, store, item, sales, source_file, loaded_at FROM sales_feed
WHERE {_COMPLETE} AND source_file IS NOT NULL AND loaded_at IS NOT NULL"""

KEEP_NON_NEGATIVE = """SELECT date, store, item, sales, source_file, loaded_at FROM sales_feed
WHERE sales >= 0"""

CALENDAR_FEATURES = """SELECT date, store, item, sales, source_file, loaded_at,
  CAST(dayofweek(date) + 1 AS INT) AS day_of_week, CAST(month(date) AS INT) AS month
FROM sales_feed"""

NULL_PROFILE = """WITH n AS (SELECT count(*) AS r,
  count(*) FILTER (WHERE date IS NULL) AS d, count(*) FILTER (WHERE store IS NULL) AS s,
  count(*) FILTER (WHERE item IS NULL) AS i, count(*) FILTER (WHERE sales IS NULL) AS v,
  count(*) FILTER (WHERE source_file IS NULL) AS f, count(*) FILTER (WHERE loaded_at IS NULL) AS l
  FROM sales_feed)
SELECT 'date' AS column_name, d AS null_count, r AS row_count FROM n
UNION ALL SELECT 'store', s, r FROM n UNION ALL SELECT 'item', i, r FROM n
UNION ALL SELECT 'sales', v, r FROM n UNION ALL SELECT 'source_file', f, r FROM n
UNION ALL SELECT 'loaded_at', l, r FROM n"""

TABLE_SHAPE = f"""SELECT 'raw' AS stage, count(*) AS row_count, CAST(6 AS INT) AS column_count
FROM sales_feed
UNION ALL SELECT 'clean', count(*), CAST(8 AS INT) FROM {_CLEAN}"""

NEGATIVE_COUNT = f"""SELECT count(*) FILTER (WHERE sales < 0) AS negative_count FROM sales_feed
WHERE {_COMPLETE} AND source_file IS NOT NULL AND loaded_at IS NOT NULL"""

MEASURE_SUMMARY = f"""SELECT count(*) AS row_count, avg(sales) AS sales_mean,
  stddev_samp(sales) AS sales_std, CAST(min(sales) AS BIGINT) AS sales_min,
  CAST(max(sales) AS BIGINT) AS sales_max FROM {_CLEAN}"""

DATE_RANGE = f"SELECT min(date) AS date_min, max(date) AS date_max FROM {_CLEAN}"

DISTINCT_COUNTS = """SELECT
  count(DISTINCT store) + max(CASE WHEN store IS NULL THEN 1 ELSE 0 END) AS store_count,
  count(DISTINCT item) + max(CASE WHEN item IS NULL THEN 1 ELSE 0 END) AS item_count
FROM sales_feed"""

SALES_FEED_BATCH = f"""SELECT date, store, item, sales, source_file, loaded_at, day_of_week, month
FROM {_CLEAN}"""

SALES_STATS_BY_STORE = f"""SELECT store, count(*) AS row_count, avg(sales) AS sales_mean,
  stddev_samp(sales) AS sales_std, CAST(min(sales) AS BIGINT) AS sales_min,
  CAST(max(sales) AS BIGINT) AS sales_max, min(date) AS date_min, max(date) AS date_max,
  count(DISTINCT item) AS item_count
FROM {_CLEAN} GROUP BY store"""

SALES_STATS_BY_MONTH = f"""SELECT CAST(year(date) AS INT) AS year, CAST(month(date) AS INT) AS month,
  count(*) AS row_count, CAST(sum(sales) AS BIGINT) AS total_sales, avg(sales) AS sales_mean,
  stddev_samp(sales) AS sales_std, count(DISTINCT store) AS store_count,
  count(DISTINCT item) AS item_count
FROM {_CLEAN} GROUP BY 1, 2"""

SALES_FILE_QUALITY = f"""SELECT source_file, count(*) AS row_count,
  count(*) FILTER (WHERE NOT ({_COMPLETE})) AS incomplete,
  count(*) FILTER (WHERE {_COMPLETE} AND sales < 0) AS negative,
  count(*) FILTER (WHERE {_COMPLETE} AND sales >= 0) AS kept,
  min(loaded_at) AS first_loaded, max(loaded_at) AS last_loaded
FROM sales_feed GROUP BY source_file"""

SALES_EXACT_REPEATS = """SELECT date, store, item, sales, source_file, loaded_at, count(*) AS copies
FROM sales_feed GROUP BY ALL HAVING count(*) >= 2"""

SALES_KEY_CONFLICTS = f"""SELECT date, store, item, count(DISTINCT sales) AS figures,
  count(DISTINCT loaded_at) AS loads,
  arg_min(sales, (loaded_at, -sales)) AS first_sales,
  arg_max(sales, (loaded_at, sales)) AS last_sales
FROM sales_feed WHERE {_COMPLETE} GROUP BY date, store, item
HAVING count(DISTINCT sales) >= 2"""

SALES_LOAD_LAG = """WITH t AS (SELECT store,
  CAST(date_diff('day', date, CAST(timezone('UTC', loaded_at) AS DATE)) AS INT) AS lag
  FROM sales_feed WHERE date IS NOT NULL AND store IS NOT NULL)
SELECT store, count(*) AS rows, avg(lag) AS lag_mean, max(lag) AS lag_max,
  count(*) FILTER (WHERE lag > 1) AS late_rows FROM t GROUP BY store"""

SALES_DAILY_TOTALS = f"""SELECT store, date, CAST(sum(sales) AS BIGINT) AS total_sales,
  count(*) AS rows, count(DISTINCT item) AS items FROM {_CLEAN} GROUP BY store, date"""

SALES_WEEKDAY_PROFILE = f"""SELECT store, day_of_week, count(*) AS rows, avg(sales) AS sales_mean
FROM {_CLEAN} GROUP BY store, day_of_week"""

SALES_TOP_ITEMS = f"""WITH t AS (SELECT store, item, CAST(sum(sales) AS BIGINT) AS total_sales
  FROM {_CLEAN} GROUP BY store, item),
r AS (SELECT store, CAST(row_number() OVER (PARTITION BY store
  ORDER BY total_sales DESC, item) AS INT) AS rank, item, total_sales FROM t)
SELECT * FROM r WHERE rank <= 10"""

SALES_FEED_UPSERT = f"""SELECT date, store, item,
  arg_max(sales, (loaded_at, sales, source_file)) AS sales,
  max(loaded_at) AS loaded_at,
  arg_max(source_file, (loaded_at, sales, source_file)) AS source_file
FROM sales_feed WHERE {_COMPLETE} GROUP BY date, store, item"""

SALES_MISSING_DAYS = """SELECT store, min(date) AS first_day, max(date) AS last_day,
  count(DISTINCT date) AS days_reported,
  CAST(date_diff('day', min(date), max(date)) + 1 - count(DISTINCT date) AS BIGINT) AS missing_days
FROM sales_feed WHERE date IS NOT NULL AND store IS NOT NULL GROUP BY store"""

SALES_MONITOR_HISTORY = """
WITH kept AS (
    SELECT *, CAST(loaded_at AS DATE) AS load_date FROM sales_feed
    WHERE date IS NOT NULL AND store IS NOT NULL AND item IS NOT NULL AND sales >= 0
), days AS (SELECT DISTINCT load_date FROM kept)
SELECT d.load_date, count(*) AS row_count, avg(sales) AS sales_mean, stddev_samp(sales) AS sales_std,
       min(sales) AS sales_min, max(sales) AS sales_max, min(date) AS date_min, max(date) AS date_max,
       count(DISTINCT store) AS store_count, count(DISTINCT item) AS item_count
FROM days d JOIN kept k ON k.load_date <= d.load_date
GROUP BY d.load_date
"""

SALES_FORECAST_BASELINE = """
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY date, store, item ORDER BY loaded_at DESC, sales DESC) AS place
    FROM sales_feed WHERE date IS NOT NULL AND store IS NOT NULL AND item IS NOT NULL AND sales IS NOT NULL
), current AS (SELECT date, store, item, sales FROM ranked WHERE place = 1 AND sales >= 0
), judged AS (
    SELECT a.store, a.sales, (SELECT avg(b.sales) FROM current b
        WHERE b.store = a.store AND b.item = a.item AND b.date < a.date) AS forecast
    FROM current a
)
SELECT store, count(*) AS forecasts, avg(sales) AS sales_mean, avg(abs(sales - forecast)) AS mae
FROM judged WHERE forecast IS NOT NULL GROUP BY store
"""

SALES_SUSPECT_FIGURES = f"""
WITH kept AS (SELECT * FROM sales_feed WHERE {_COMPLETE} AND sales >= 0),
usual AS (SELECT item, quantile_disc(sales, 0.5) AS usual FROM kept GROUP BY item)
SELECT date, store, item, sales, usual, source_file, loaded_at FROM kept JOIN usual USING (item)
WHERE sales > 10 * greatest(usual, 1)
"""

SALES_TRAINING_SET = f"""
WITH kept AS (SELECT * FROM sales_feed WHERE {_COMPLETE}),
current AS (SELECT date, store, item, arg_max(sales, (loaded_at, sales)) AS sales FROM kept GROUP BY ALL),
known AS (
    SELECT c.date, c.store, c.item, k.date AS day, arg_max(k.sales, (k.loaded_at, k.sales)) AS figure
    FROM current c JOIN kept k ON k.store = c.store AND k.item = c.item AND k.date < c.date AND k.loaded_at < c.date
    GROUP BY ALL
), past AS (
    SELECT date, store, item, count(*) AS past_days, avg(figure) AS past_mean,
           count(*) FILTER (day >= date - 28) AS recent_days, avg(figure) FILTER (day >= date - 28) AS recent_mean
    FROM known WHERE figure >= 0 GROUP BY ALL
)
SELECT date, store, item, sales, CAST(dayofweek(date) + 1 AS INT) AS day_of_week, CAST(month(date) AS INT) AS month,
       coalesce(past_days, 0) AS past_days, past_mean, coalesce(recent_days, 0) AS recent_days, recent_mean
FROM current LEFT JOIN past USING (date, store, item) WHERE sales >= 0
"""

"""DuckDB statements of what the building-block jobs return."""

from .frames_sql import LABEL_SCAN
from .sales_feed_sql import SALES_FEED_BATCH

_KEPT = """FROM sales_feed WHERE date IS NOT NULL AND store IS NOT NULL AND item IS NOT NULL
  AND sales IS NOT NULL AND sales >= 0"""

PARQUET_OVERWRITE = SALES_FEED_BATCH
PARQUET_COMPACT = SALES_FEED_BATCH
LABEL_PROJECTION = LABEL_SCAN

DAY_OF_WEEK = f"""SELECT date, store, item, sales, source_file, loaded_at,
  CAST(dayofweek(date) + 1 AS INT) AS day_of_week {_KEPT}"""

MONTH_OF_YEAR = f"""SELECT date, store, item, sales, source_file, loaded_at,
  CAST(month(date) AS INT) AS month {_KEPT}"""

STATS_RECORD = f"""SELECT count(*) AS row_count, avg(sales) AS sales_mean,
  stddev_samp(sales) AS sales_std, CAST(min(sales) AS BIGINT) AS sales_min,
  CAST(max(sales) AS BIGINT) AS sales_max,
  CASE WHEN count(*) > 0 THEN [strftime(min(date), '%Y-%m-%d'), strftime(max(date), '%Y-%m-%d')] END
    AS date_range,
  count(DISTINCT store) AS store_count, count(DISTINCT item) AS item_count
{_KEPT}"""

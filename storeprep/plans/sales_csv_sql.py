"""DuckDB SQL stating what the sales CSV jobs return, over the raw line table as a view.

Tests run these against the same Parquet tables and compare them with the Spark results.
"""

# Lines with the carriage return removed and split into fields.
_LINES = r"""lines AS (
  SELECT source_file, line_no, line, regexp_replace(line, '\r$', '') AS body
  FROM sales_csv_lines),
data AS (
  SELECT source_file, line_no, line, string_split(body, ',') AS f FROM lines
  WHERE line_no > 1 AND body <> '')"""


def _clean(x: str) -> str:
    return f"""nullif(trim(regexp_replace(trim({x}), '^"(.*)"$', '\\1')), '')"""


def _int(x: str) -> str:
    return f"CASE WHEN regexp_full_match({x}, '[+-]?[0-9]+') THEN TRY_CAST({x} AS INTEGER) END"


def _dbl(x: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({x}, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') "
        f"THEN TRY_CAST({x} AS DOUBLE) END"
    )


def _strict_date(x: str) -> str:
    return f"CASE WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST({x} AS DATE) END"


def _lenient_date(x: str) -> str:
    parts = ", ".join(f"CAST(split_part(trim({x}), '-', {i}) AS INT)" for i in (1, 2, 3))
    return (
        f"CASE WHEN regexp_full_match(trim({x}), '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') "
        f"THEN TRY_CAST(format('{{:04d}}-{{:02d}}-{{:02d}}', {parts}) AS DATE) END"
    )


_TYPED = f"""typed AS (
  SELECT source_file, line_no, line,
    {_strict_date(_clean('f[1]'))} AS date,
    {_int(_clean('f[2]'))} AS store,
    {_int(_clean('f[3]'))} AS item,
    {_int(_clean('f[4]'))} AS sales
  FROM data),
classified AS (
  SELECT *, CASE WHEN date IS NULL OR store IS NULL OR item IS NULL OR sales IS NULL
    THEN 'incomplete' WHEN sales < 0 THEN 'negative' END AS reason FROM typed)"""

_STATUS = r"""CASE WHEN header = 'date,store,item,sales' THEN 'exact'
  WHEN list_transform(string_split(header, ','), lambda x: lower(trim(x))) = ['date','store','item','sales'] THEN 'loose'
  WHEN len(string_split(header, ',')) = 4
   AND list_sort(list_transform(string_split(header, ','), lambda x: lower(trim(x)))) = ['date','item','sales','store']
   THEN 'reordered' ELSE 'other' END"""

_HEADERS = r"""headers AS (
  SELECT source_file, any_value(regexp_replace(line, '\r$', '')) AS header
  FROM sales_csv_lines WHERE line_no = 1 GROUP BY source_file)"""

_NAMED = f"""layout AS (
  SELECT source_file, list_transform(string_split(header, ','), lambda x: lower(trim(x))) AS names
  FROM headers),
named AS (
  SELECT d.source_file, d.line_no, d.f, l.names,
    list_position(l.names, 'date') AS pd, list_position(l.names, 'store') AS ps,
    list_position(l.names, 'item') AS pi, list_position(l.names, 'sales') AS pv,
    list_position(l.names, 'promo') AS pp
  FROM data d LEFT JOIN layout l USING (source_file)),
bound AS (
  SELECT source_file, line_no,
    CASE WHEN pd > 0 THEN {_clean('f[pd]')} END AS date,
    {_int(f"CASE WHEN ps > 0 THEN {_clean('f[ps]')} END")} AS store,
    {_int(f"CASE WHEN pi > 0 THEN {_clean('f[pi]')} END")} AS item,
    {_dbl(f"CASE WHEN pv > 0 THEN {_clean('f[pv]')} END")} AS sales,
    CASE WHEN pp > 0 THEN {_clean('f[pp]')} END AS promo,
    coalesce(len(names) > 0 AND len(f) >= len(names)
      AND len(list_filter(f[1:len(names)], lambda x: {_clean('x')} IS NULL)) = 0, false) AS complete
  FROM named),
monitored AS (
  SELECT source_file, line_no, {_lenient_date('date')} AS date, store, item, sales, promo,
    complete AND {_lenient_date('date')} IS NOT NULL AND store IS NOT NULL AND item IS NOT NULL
      AND sales IS NOT NULL AS ok
  FROM bound)"""

CSV_SCAN_TYPED = f"""WITH {_LINES}, {_TYPED}
SELECT source_file, line_no, date, store, item, sales FROM typed"""

SALES_BATCH = f"""WITH {_LINES}, {_TYPED}
SELECT date, store, item, sales, CAST(dayofweek(date) + 1 AS INT) AS day_of_week,
  CAST(month(date) AS INT) AS month
FROM classified WHERE reason IS NULL"""

SALES_CSV_QUARANTINE = f"""WITH {_LINES}, {_TYPED}
SELECT source_file, line_no, reason, line FROM classified WHERE reason IS NOT NULL"""

CSV_HEADER_CHECK = f"""WITH {_HEADERS}, files AS (
  SELECT source_file, count(*) FILTER (WHERE line_no > 1 AND regexp_replace(line, '\\r$', '') <> '')
    AS data_lines
  FROM sales_csv_lines GROUP BY source_file)
SELECT source_file, header, {_STATUS} AS status, data_lines
FROM files LEFT JOIN headers USING (source_file)"""

SALES_BATCH_CHECKED_HEADER = f"""WITH {_LINES}, {_TYPED}, {_HEADERS}
SELECT date, store, item, sales, CAST(dayofweek(date) + 1 AS INT) AS day_of_week,
  CAST(month(date) AS INT) AS month
FROM classified JOIN headers USING (source_file)
WHERE reason IS NULL AND ({_STATUS}) IN ('exact', 'loose')"""

UPLOAD_FILE_QUALITY = f"""WITH {_LINES}, {_TYPED}, {_HEADERS},
files AS (
  SELECT source_file,
    coalesce(bool_and(ends_with(line, chr(13))) FILTER (WHERE line <> ''), false) AS crlf
  FROM sales_csv_lines GROUP BY source_file),
outcomes AS (
  SELECT source_file, count(*) AS data_lines, count(*) FILTER (WHERE reason IS NULL) AS kept,
    count(*) FILTER (WHERE reason = 'incomplete') AS incomplete,
    count(*) FILTER (WHERE reason = 'negative') AS negative
  FROM classified GROUP BY source_file)
SELECT source_file, {_STATUS} AS status, coalesce(data_lines, 0) AS data_lines,
  coalesce(kept, 0) AS kept, coalesce(incomplete, 0) AS incomplete,
  coalesce(negative, 0) AS negative, crlf
FROM files LEFT JOIN headers USING (source_file) LEFT JOIN outcomes USING (source_file)"""

CSV_SCAN_INFERRED = f"""WITH {_LINES}, {_HEADERS}, {_NAMED}
SELECT source_file, line_no, date, store, item, sales, promo FROM bound"""

DATE_CAST = f"""WITH {_LINES}, {_HEADERS}, {_NAMED}
SELECT source_file, line_no, date, store, item, sales, promo FROM monitored"""

PREPARE_SALES = f"""WITH {_LINES}, {_HEADERS}, {_NAMED}
SELECT date, store, item, sales, CAST(dayofweek(date) + 1 AS INT) AS day_of_week,
  CAST(month(date) AS INT) AS month
FROM monitored WHERE ok"""

SALES_QUALITY_REPORT = f"""WITH {_LINES}, {_HEADERS}, {_NAMED},
agg AS (
  SELECT count(*) FILTER (WHERE date IS NULL) AS nd, count(*) FILTER (WHERE store IS NULL) AS ns,
    count(*) FILTER (WHERE item IS NULL) AS ni, count(*) FILTER (WHERE sales IS NULL) AS nv,
    count(*) AS rows_before, count(*) FILTER (WHERE ok) AS rows_after,
    count(*) FILTER (WHERE ok AND sales < 0) AS negative_after
  FROM monitored)
SELECT 'date' AS column_name, nd AS null_count, rows_before, rows_after, 6 AS column_count,
  negative_after FROM agg
UNION ALL SELECT 'store', ns, rows_before, rows_after, 6, negative_after FROM agg
UNION ALL SELECT 'item', ni, rows_before, rows_after, 6, negative_after FROM agg
UNION ALL SELECT 'sales', nv, rows_before, rows_after, 6, negative_after FROM agg"""

PUBLISH_SALES = f"""WITH {_LINES}, {_HEADERS}, {_NAMED},
p AS (SELECT * FROM monitored WHERE ok)
SELECT count(*) AS row_count, avg(sales) AS sales_mean,
  stddev_samp(sales) AS sales_std, CAST(trunc(min(sales)) AS BIGINT) AS sales_min,
  CAST(trunc(max(sales)) AS BIGINT) AS sales_max,
  CASE WHEN count(*) > 0 THEN [strftime(min(date), '%Y-%m-%d'), strftime(max(date), '%Y-%m-%d')] END
    AS date_range,
  count(DISTINCT store) + max(CASE WHEN store IS NULL THEN 1 ELSE 0 END) AS store_count,
  count(DISTINCT item) + max(CASE WHEN item IS NULL THEN 1 ELSE 0 END) AS item_count
FROM p"""

"""DuckDB statements of the camera jobs' results."""

LABELLED = r"""frames AS (
  SELECT *, row_number() OVER (PARTITION BY camera ORDER BY name) - 1 AS idx FROM (
    SELECT split_part(path, '/frames/', 1) AS camera,
      substr(path, length(split_part(path, '/frames/', 1)) + 9) AS name
    FROM camera_jpegs WHERE contains(path, '/frames/'))
  WHERE NOT contains(name, '/') AND (name LIKE '%.jpg' OR name LIKE '%.png')),
lines AS (
  SELECT regexp_replace(label_path, '/labels[.]csv$', '') AS camera,
    regexp_extract_all(',' || regexp_replace(line, '\r$', ''), ',((?:[^",]|"[^"]*")*)', 1) AS fields,
    row_number() OVER (PARTITION BY label_path ORDER BY line_no) - 2 AS idx
  FROM camera_label_lines
  WHERE label_path LIKE '%/labels.csv' AND regexp_replace(line, '\r$', '') <> ''),
headers AS (SELECT camera, list_position(fields, 'count') AS pos FROM lines
  WHERE idx = -1 AND list_contains(fields, 'count')),
labelled AS (
  SELECT f.camera, f.name, f.idx, try_cast(trim(trim(trim(l.fields[h.pos]), '"')) AS DOUBLE) AS label,
    CAST(try_strptime(left(f.name, 8), '%Y%m%d') AS DATE) AS date
  FROM frames f JOIN headers h USING (camera) LEFT JOIN lines l ON l.camera = f.camera AND l.idx = f.idx)"""

CAMERA_COUNT_DRIFT = f"""WITH {LABELLED},
weeks AS (SELECT camera, CAST(date_trunc('week', date) AS DATE) AS week_start, count(*) AS frames, sum(label) AS people
  FROM labelled WHERE date IS NOT NULL AND label IS NOT NULL GROUP BY ALL)
SELECT w.camera, w.week_start, w.frames, w.people / w.frames AS count_mean,
  (SELECT sum(e.people) / sum(e.frames) FROM weeks e
   WHERE e.camera = w.camera AND e.week_start < w.week_start) AS earlier_mean
FROM weeks w"""

STORE_VISITORS_SALES = f"""WITH {LABELLED},
people AS (SELECT CAST(regexp_extract(camera, 'store_([0-9]+)', 1) AS INTEGER) AS store, date,
    count(*) AS frames, avg(label) AS people_mean
  FROM labelled WHERE date IS NOT NULL AND label IS NOT NULL GROUP BY ALL),
sold AS (SELECT store, date, CAST(sum(sales) AS BIGINT) AS total_sales FROM sales_feed
  WHERE sales >= 0 AND item IS NOT NULL GROUP BY ALL)
SELECT store, date, frames, people_mean, total_sales FROM people LEFT JOIN sold USING (store, date)"""

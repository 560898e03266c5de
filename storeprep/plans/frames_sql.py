"""DuckDB SQL stating what the frame listing, ordering, label and alignment jobs return.

Only jobs whose result does not depend on decoding pixels are stated here; tests run these
over the same Parquet tables (``frame_files``, ``frame_labels``) and compare with Spark.
"""

# Files with their camera folder (first three path segments) and the name after it.
_FILES = """files AS (
  SELECT path, length, modified_at, content,
         array_to_string(string_split(path, '/')[1:3], '/') AS folder,
         len(string_split(path, '/')) AS segments
  FROM frame_files),
named AS (
  SELECT *, CASE WHEN segments > 3 THEN substr(path, length(folder) + 2) END AS rest FROM files)"""

_LISTING = """listing AS (
  SELECT folder, rest AS file_name, length FROM named
  WHERE segments = 4 AND rest <> '')"""

_FRAMES = """frames AS (
  SELECT * FROM listing WHERE ends_with(file_name, '.jpg') OR ends_with(file_name, '.png')),
ordered AS (
  SELECT folder, row_number() OVER (PARTITION BY folder ORDER BY file_name) - 1 AS frame_idx,
         file_name
  FROM frames)"""

_LABELS = """scanned AS (
  SELECT folder,
         row_number() OVER (PARTITION BY folder ORDER BY label_path, row_no) - 1 AS frame_idx,
         CAST("count" AS DOUBLE) AS label, frame_name
  FROM frame_labels)"""

FRAME_LISTING = f"""WITH {_FILES}, {_LISTING}
SELECT folder, file_name, length FROM listing"""

FRAME_SUFFIX_FILTER = f"""WITH {_FILES}, {_LISTING}, {_FRAMES}
SELECT folder, file_name, length FROM frames"""

FRAME_ORDER = f"""WITH {_FILES}, {_LISTING}, {_FRAMES}
SELECT folder, frame_idx, file_name FROM ordered"""

FRAME_LISTING_SKIPPED = f"""WITH {_FILES}, {_LISTING}, {_FRAMES}
SELECT path, CASE WHEN segments > 4 THEN 'subfolder' ELSE 'suffix' END AS reason
FROM named
WHERE NOT (segments = 4 AND rest <> ''
           AND (ends_with(rest, '.jpg') OR ends_with(rest, '.png')))"""

LABEL_SCAN = f"""WITH {_LABELS}
SELECT folder, frame_idx, label FROM scanned"""

LABEL_SUMMARY = """SELECT folder,
  coalesce(avg(CAST("count" AS DOUBLE)), 0.0) AS label_mean,
  coalesce(min(CAST("count" AS DOUBLE)), 0.0) AS label_min,
  coalesce(max(CAST("count" AS DOUBLE)), 0.0) AS label_max
FROM frame_labels GROUP BY folder"""

FRAME_LABEL_ALIGN = f"""WITH {_FILES}, {_LISTING}, {_FRAMES}, {_LABELS}
SELECT o.folder, o.frame_idx, o.file_name, s.label
FROM ordered o LEFT JOIN scanned s USING (folder, frame_idx)"""

FRAME_LABEL_ALIGN_FULL = f"""WITH {_FILES}, {_LISTING}, {_FRAMES}, {_LABELS}
SELECT coalesce(o.folder, s.folder) AS folder, coalesce(o.frame_idx, s.frame_idx) AS frame_idx,
       o.file_name, s.label
FROM ordered o FULL JOIN scanned s ON o.folder = s.folder AND o.frame_idx = s.frame_idx"""

FRAME_LABEL_NAME_AUDIT = f"""WITH {_FILES}, {_LISTING}, {_FRAMES}, {_LABELS}
SELECT o.folder, o.frame_idx, o.file_name, s.frame_name, s.label
FROM ordered o JOIN scanned s USING (folder, frame_idx)
WHERE s.frame_name IS NOT NULL AND s.frame_name <> o.file_name"""

FRAME_INGEST_GATE = f"""WITH {_FILES}
SELECT DISTINCT folder, folder IN (SELECT folder FROM frame_labels) AS ready FROM files"""

FRAME_DUPLICATE_CONTENT = """WITH present AS (
  SELECT path, modified_at, content FROM frame_files WHERE length > 0),
groups AS (
  SELECT content, count(*) AS copies, first(path ORDER BY modified_at, path) AS original
  FROM present GROUP BY content HAVING count(*) > 1)
SELECT p.path, g.original, g.copies FROM present p JOIN groups g USING (content)"""

FRAME_LANDING_LAG = f"""WITH {_FILES}, {_LISTING}, {_FRAMES},
stamped AS (
  SELECT f.folder, n.modified_at, f.file_name,
    CASE
      WHEN regexp_matches(f.file_name, '^[0-9]{{8}}_[0-9]{{6}}_[0-9]+[.]')
        THEN try_strptime(substr(f.file_name, 1, 15), '%Y%m%d_%H%M%S')
      WHEN regexp_matches(f.file_name, '^cam[0-9]+-[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}-[0-9]{{2}}-[0-9]{{2}}[.]')
        THEN try_strptime(regexp_extract(f.file_name, '^cam[0-9]+-(.{{19}})', 1), '%Y-%m-%dT%H-%M-%S')
    END AS captured
  FROM frames f JOIN named n ON n.folder = f.folder AND n.rest = f.file_name AND n.segments = 4),
lags AS (
  SELECT folder,
    (epoch_us(modified_at) - epoch_us(CAST(captured AS TIMESTAMP) AT TIME ZONE 'UTC')) / 60000000.0 AS lag
  FROM stamped WHERE captured IS NOT NULL)
SELECT folder, count(*) AS timed_frames, avg(lag) AS lag_mean_minutes, max(lag) AS lag_max_minutes,
  count(*) FILTER (WHERE lag > 1440) AS late_frames, count(*) FILTER (WHERE lag < 0) AS early_frames
FROM lags GROUP BY folder"""

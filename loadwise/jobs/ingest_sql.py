"""Reference SQL (DuckDB) for the ingest jobs at their default run dates."""

from loadwise.jobs.ingest import REPLACE_END, REPLACE_START, REQUIRED_DAY

_ROOT = "CASE feed WHEN 'exercise' THEN 'exercise' WHEN 'steps' THEN 'steps' ELSE 'activeZoneMinutes' END"


def _civil(raw: str, root: str) -> str:
    part = "TRY_CAST(json_extract_string({raw}, '$.' || {root} || '.interval.civilStartTime.date.{p}') AS INTEGER)"
    y, m, d = (part.format(raw=raw, root=root, p=p) for p in ("year", "month", "day"))
    return f"TRY_CAST(printf('%04d-%02d-%02d', {y}, {m}, {d}) AS DATE)"


LAND_API_PAGES_SQL = f"""
WITH a AS (
  SELECT page_id, subject_id, feed, day, CAST(CASE WHEN json_valid(body) THEN json_extract(body, '$.dataPoints') END AS JSON[]) AS pts FROM api_pages
),
e AS (SELECT page_id, subject_id, feed, day, pts, unnest(generate_series(1, len(pts))) AS i FROM a WHERE len(pts) > 0)
SELECT page_id, CAST(i AS INTEGER) AS position, subject_id, feed, day,
  json_extract_string(pts[i], '$.name') AS name, CAST(pts[i] AS VARCHAR) AS raw,
  {_civil("CAST(pts[i] AS VARCHAR)", _ROOT)} AS civil_date
FROM e
"""

STORED_SQL = f"""
SELECT 'exercise' AS feed, subject_id, name, raw, {_civil("raw", "'exercise'")} AS civil_date FROM exercise_raw
UNION ALL SELECT 'steps', subject_id, name, raw, {_civil("raw", "'steps'")} FROM steps_raw
UNION ALL SELECT 'active_zone_minutes', subject_id, name, raw, {_civil("raw", "'activeZoneMinutes'")} FROM azm_raw
"""

FETCH_OUTCOMES_SQL = f"""
WITH f AS (
  SELECT subject_id, feed, day, count(*) AS attempts,
    arg_max(http_status, (attempt, fetch_id)) AS final_status
  FROM fetch_log GROUP BY subject_id, feed, day
),
a AS (
  SELECT *, CASE WHEN final_status = 200 THEN 'replace'
    WHEN final_status = 403 AND day < DATE '{REQUIRED_DAY.isoformat()}' THEN 'keep_stale' ELSE 'fail' END AS action
  FROM f
)
SELECT subject_id, feed, day, attempts, CAST(final_status AS INTEGER) AS final_status, action,
  bool_or(action = 'fail') OVER (PARTITION BY subject_id, feed) AS subject_failed
FROM a
"""

LANDING_CHECK_SQL = """
WITH p AS (
  SELECT *, CASE WHEN json_valid(body) THEN body END AS js FROM api_pages
),
q AS (
  SELECT fetch_id, page_no, coalesce(json_type(js) = 'OBJECT' AND coalesce(json_type(js, '$.dataPoints'), 'ARRAY') = 'ARRAY', false) AS ok,
    coalesce(json_array_length(js, '$.dataPoints'), 0) AS n, coalesce(json_extract_string(js, '$.nextPageToken'), '') <> '' AS more
  FROM p
),
g AS (
  SELECT fetch_id, count(*) AS pages, sum(CASE WHEN ok THEN n ELSE 0 END) AS points, bool_and(ok) AS ok,
    list_sort(list(page_no)) = range(1, count(*) + 1) AND list(more ORDER BY page_no) = list_transform(range(1, count(*) + 1), lambda x: x < count(*)) AS whole
  FROM q GROUP BY fetch_id
)
SELECT fetch_id, subject_id, feed, day, coalesce(pages, 0), CAST(coalesce(points, 0) AS BIGINT),
  CASE WHEN pages IS NULL THEN 'no_pages' WHEN NOT ok THEN 'unreadable' WHEN NOT whole THEN 'incomplete'
    WHEN points = 0 THEN 'empty' ELSE 'complete' END AS verdict
FROM fetch_log LEFT JOIN g USING (fetch_id) WHERE http_status = 200
"""

# A successful fetch with missing or faulty pages counts as one without a response.
FAULTLESS_LOG = f"""(
  SELECT l.* REPLACE (CASE WHEN f.fetch_id IS NULL THEN l.http_status END AS http_status) FROM fetch_log l
  LEFT JOIN (SELECT fetch_id FROM ({LANDING_CHECK_SQL}) WHERE verdict NOT IN ('complete', 'empty')) f USING (fetch_id)
)"""

APPLY_FETCHED_BATCH_SQL = f"""
WITH r AS (
  SELECT subject_id, feed, day FROM ({FETCH_OUTCOMES_SQL.replace("fetch_log", FAULTLESS_LOG)})
  WHERE action = 'replace' AND NOT subject_failed
),
s AS ({STORED_SQL}),
l AS (SELECT l.* FROM ({LAND_API_PAGES_SQL}) l SEMI JOIN r USING (subject_id, feed, day))
SELECT feed, subject_id, name, raw, civil_date FROM s
WHERE NOT EXISTS (SELECT 1 FROM r WHERE r.subject_id = s.subject_id AND r.feed = s.feed AND r.day = s.civil_date)
  AND NOT EXISTS (SELECT 1 FROM l WHERE l.subject_id = s.subject_id AND l.feed = s.feed AND l.raw = s.raw)
UNION ALL
SELECT feed, subject_id, name, raw, civil_date FROM l
"""

_LO = f"DATE '{REPLACE_START.isoformat()}'"
_HI = f"DATE '{REPLACE_END.isoformat()}'"

REPLACE_CIVIL_RANGE_SQL = f"""
WITH s AS (SELECT subject_id, name, raw, {_civil("raw", "'steps'")} AS civil_date FROM steps_raw)
SELECT * FROM s WHERE civil_date IS NULL OR civil_date < {_LO} OR civil_date >= {_HI}
UNION ALL
SELECT subject_id, name, raw, civil_date FROM ({LAND_API_PAGES_SQL})
WHERE feed = 'steps' AND civil_date >= {_LO} AND civil_date < {_HI}
"""

PURGE_CIVIL_RANGE_SQL = f"""
SELECT subject_id, name, raw, loaded_at FROM steps_raw
WHERE {_civil("raw", "'steps'")} IS NULL OR {_civil("raw", "'steps'")} < DATE '2026-02-01'
  OR {_civil("raw", "'steps'")} >= DATE '2026-02-08'
"""


def _tokyo_start(raw: str, root: str) -> str:
    ts = (f"TRY_CAST(regexp_replace(json_extract_string({raw}, '$.{root}.interval.startTime'), "
          r"'(\.\d{6})\d+', '\1') AS TIMESTAMPTZ)")
    return f"CAST(timezone('Asia/Tokyo', {ts}) AS DATE)"


FRESHNESS_GATE_SQL = f"""
WITH b AS ({APPLY_FETCHED_BATCH_SQL}),
st AS (
  SELECT subject_id, count(*) AS n FROM b
  WHERE feed = 'steps' AND json_extract_string(raw, '$.dataSource.platform') = 'FITBIT'
    AND {_tokyo_start("raw", "steps")} = DATE '{REQUIRED_DAY.isoformat()}'
  GROUP BY subject_id
),
ex AS (
  SELECT subject_id, sum(COALESCE(CAST(json_extract_string(raw, '$.exercise.metricsSummary.activeZoneMinutes') AS BIGINT), 0)) AS z
  FROM b WHERE feed = 'exercise' AND {_tokyo_start("raw", "exercise")} = DATE '{REQUIRED_DAY.isoformat()}'
  GROUP BY subject_id
),
az AS (
  SELECT subject_id, count(*) AS n FROM b
  WHERE feed = 'active_zone_minutes' AND {_tokyo_start("raw", "activeZoneMinutes")} = DATE '{REQUIRED_DAY.isoformat()}'
  GROUP BY subject_id
),
j AS (
  SELECT s.subject_id, COALESCE(st.n, 0) AS steps_rows, CAST(COALESCE(ex.z, 0) AS BIGINT) AS exercise_azm,
    COALESCE(az.n, 0) AS azm_rows
  FROM subjects s LEFT JOIN st USING (subject_id) LEFT JOIN ex USING (subject_id) LEFT JOIN az USING (subject_id)
)
SELECT subject_id, steps_rows, exercise_azm, azm_rows,
  CASE WHEN steps_rows = 0 THEN 'error_steps' WHEN exercise_azm > 0 AND azm_rows = 0 THEN 'error_azm'
    WHEN azm_rows = 0 THEN 'warning' ELSE 'ok' END AS status
FROM j
"""

TOUCHED_LOCAL_DATES_SQL = f"""
WITH b AS (
  SELECT 'exercise' AS feed, subject_id, name, raw FROM exercise_raw
  UNION ALL SELECT 'steps', subject_id, name, raw FROM steps_raw
  UNION ALL SELECT 'active_zone_minutes', subject_id, name, raw FROM azm_raw
),
a AS (SELECT feed, subject_id, name, raw FROM ({APPLY_FETCHED_BATCH_SQL})),
c AS (
  SELECT feed, subject_id, name, raw, sum(nb) AS nb, sum(na) AS na FROM (
    SELECT *, 1 AS nb, 0 AS na FROM b UNION ALL SELECT *, 0, 1 FROM a
  ) GROUP BY feed, subject_id, name, raw
),
changed AS (SELECT * FROM c WHERE nb <> na),
names AS (SELECT DISTINCT subject_id, name FROM changed WHERE feed = 'exercise'),
rows AS (
  SELECT feed, subject_id, raw FROM changed
  UNION ALL
  SELECT c.feed, c.subject_id, c.raw FROM c JOIN names n
    ON c.subject_id = n.subject_id AND c.name IS NOT DISTINCT FROM n.name WHERE c.feed = 'exercise'
)
SELECT DISTINCT subject_id, feed, CASE feed
    WHEN 'exercise' THEN {_tokyo_start("raw", "exercise")}
    WHEN 'steps' THEN {_tokyo_start("raw", "steps")}
    ELSE {_tokyo_start("raw", "activeZoneMinutes")} END AS activity_date
FROM rows WHERE activity_date IS NOT NULL
"""


def over_batch(sql: str) -> str:
    """A statement over the raw tables, rewritten to read the raw feeds after the batch."""
    after = f"({APPLY_FETCHED_BATCH_SQL})"
    return (sql.replace("FROM exercise_raw", f"FROM (SELECT subject_id, name, raw FROM {after} WHERE feed = 'exercise')")
            .replace("FROM steps_raw", f"FROM (SELECT subject_id, name, raw FROM {after} WHERE feed = 'steps')")
            .replace("FROM azm_raw", f"FROM (SELECT subject_id, name, raw FROM {after} WHERE feed = 'active_zone_minutes')"))


INGEST_SQL = {
    "land_api_pages": LAND_API_PAGES_SQL,
    "fetch_outcomes": FETCH_OUTCOMES_SQL,
    "apply_fetched_batch": APPLY_FETCHED_BATCH_SQL,
    "replace_civil_range": REPLACE_CIVIL_RANGE_SQL,
    "purge_civil_range": PURGE_CIVIL_RANGE_SQL,
    "freshness_gate": FRESHNESS_GATE_SQL,
    "touched_local_dates": TOUCHED_LOCAL_DATES_SQL,
}

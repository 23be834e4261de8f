"""Reference SQL (DuckDB) for the jobs on arrivals, pages and the sources of load."""

from loadwise.jobs.ingest_sql import LANDING_CHECK_SQL, STORED_SQL
from loadwise.jobs.marts_sql import (
    ACWR_DAILY_SQL, CATEGORY_CASE, EXERCISE_DAILY_SQL, STAGE_AZM_SQL, STAGE_EXERCISE_SQL, STAGE_STEPS_SQL, STEPS_DAILY_SQL, _tokyo, _ts,
)
from loadwise.jobs.reports import WEEK_A

ARRIVAL_DELAY_SQL = f"""
WITH loaded AS (
  SELECT 'exercise' AS feed, subject_id, raw, loaded_at FROM exercise_raw
  UNION ALL SELECT 'steps', subject_id, raw, loaded_at FROM steps_raw
  UNION ALL SELECT 'active_zone_minutes', subject_id, raw, loaded_at FROM azm_raw
),
first AS (SELECT feed, subject_id, raw, min(loaded_at) AS arrived FROM loaded GROUP BY ALL),
days AS (SELECT DISTINCT feed, raw, civil_date FROM ({STORED_SQL})),
late AS (
  SELECT feed, date_diff('day', civil_date, {_tokyo("CAST(arrived AS TIMESTAMPTZ)")}) AS days_late, count(*) AS points
  FROM first JOIN days USING (feed, raw) GROUP BY ALL
)
SELECT feed, CAST(days_late AS INTEGER), points, CASE WHEN days_late IS NOT NULL THEN
  (SELECT sum(points) FROM late b WHERE b.feed = a.feed AND b.days_late <= a.days_late)
  / (SELECT sum(points) FROM late b WHERE b.feed = a.feed AND b.days_late IS NOT NULL) END
FROM late a
"""

LOAD_BY_ACTIVITY_SQL = f"""
WITH z AS (SELECT row_number() OVER () AS id, * FROM ({STAGE_AZM_SQL}) WHERE start_time IS NOT NULL),
e AS (
  SELECT subject_id, name, start_time AS lo, end_time AS hi,
    {CATEGORY_CASE} AS category
  FROM ({STAGE_EXERCISE_SQL})
),
o AS (
  SELECT z.id, any_value(z.subject_id) AS subject_id, any_value(z.start_time) AS began, any_value(z.value) AS value,
    first(category ORDER BY lo DESC NULLS LAST, name NULLS LAST) AS category
  FROM z LEFT JOIN e ON e.subject_id = z.subject_id AND lo <= z.start_time AND z.start_time < hi GROUP BY z.id
)
SELECT subject_id, {_tokyo("began")} AS activity_date, category, CAST(sum(value) AS BIGINT) AS load FROM o GROUP BY ALL
"""

SECOND_PLATFORM_STEPS_SQL = f"""
WITH r AS (
  SELECT subject_id, json_extract_string(raw, '$.dataSource.platform') AS platform,
    json_extract_string(raw, '$.steps.interval.startTime') AS t, min(raw) AS raw
  FROM steps_raw GROUP BY ALL
),
o AS (
  SELECT subject_id, platform, {_ts("t")} AS began, TRY_CAST(json_extract_string(raw, '$.steps.count') AS BIGINT) AS steps
  FROM r WHERE t IS NOT NULL AND platform IS DISTINCT FROM 'FITBIT'
),
s AS (SELECT subject_id, start_time FROM ({STAGE_STEPS_SQL})),
m AS (
  SELECT *, EXISTS (SELECT 1 FROM s WHERE s.subject_id = o.subject_id AND s.start_time > o.began - INTERVAL 1 SECOND
    AND s.start_time < o.began + INTERVAL 1 SECOND) AS matched FROM o
)
SELECT subject_id, {_tokyo("began")} AS activity_date, platform, count(*), count(*) FILTER (NOT matched),
  CAST(coalesce(sum(steps) FILTER (NOT matched), 0) AS BIGINT) FROM m GROUP BY ALL
"""

# Sessions are linked with a recursive walk over all pairs that overlap.
OVERLAPPING_SESSIONS_SQL = f"""
WITH RECURSIVE e AS (
  SELECT row_number() OVER (ORDER BY subject_id, start_time, end_time, name) AS id, subject_id, start_time AS lo, end_time AS hi, source_app
  FROM ({STAGE_EXERCISE_SQL}) WHERE start_time < end_time
),
pair AS (SELECT a.id AS a, b.id AS b FROM e a JOIN e b ON a.subject_id = b.subject_id AND a.lo < b.hi AND b.lo < a.hi),
reach(id, root) AS (SELECT id, id FROM e UNION SELECT p.b, r.root FROM reach r JOIN pair p ON p.a = r.id),
c AS (SELECT id, min(root) AS root FROM reach GROUP BY id)
SELECT subject_id, min(lo), max(hi), count(*), count(DISTINCT source_app),
  CAST(sum(date_diff('microsecond', lo, hi) // 60000000) AS BIGINT), date_diff('microsecond', min(lo), max(hi)) // 60000000
FROM e JOIN c USING (id) GROUP BY subject_id, root HAVING count(*) > 1
"""

OVERLOAD_EPISODES_SQL = f"""
WITH a AS (SELECT *, coalesce(acwr > 1.5, false) AS high FROM ({ACWR_DAILY_SQL})),
l AS (SELECT subject_id, activity_date, category, coalesce(load, 0) AS load FROM ({LOAD_BY_ACTIVITY_SQL})),
s AS (
  SELECT subject_id, d AS start_date, (SELECT min(x.d) FROM a x WHERE x.subject_id = a.subject_id AND x.d > a.d AND NOT x.high) AS over
  FROM a WHERE high AND NOT EXISTS (SELECT 1 FROM a y WHERE y.subject_id = a.subject_id AND y.d = a.d - 1 AND y.high)
),
r AS (SELECT s.subject_id, start_date, max(d) AS end_date, count(*) AS days, max(acwr) AS peak
  FROM s JOIN a ON a.subject_id = s.subject_id AND a.d >= start_date AND (over IS NULL OR a.d < over) GROUP BY ALL),
m AS (SELECT r.subject_id, start_date, category, sum(l.load) AS part
  FROM r JOIN l ON l.subject_id = r.subject_id AND activity_date BETWEEN start_date - 6 AND end_date GROUP BY ALL)
SELECT r.*, CAST((SELECT sum(load) FROM a WHERE a.subject_id = r.subject_id AND d BETWEEN start_date - 6 AND end_date) AS BIGINT),
  f.category, CAST(f.part AS BIGINT)
FROM r LEFT JOIN (SELECT * FROM m QUALIFY row_number() OVER (PARTITION BY subject_id, start_date ORDER BY part DESC, category NULLS LAST) = 1) f
  USING (subject_id, start_date)
"""

COHORT_STANDING_SQL = f"""
WITH a AS (
  SELECT subject_id, CAST(d - CAST(dayofweek(d) AS INTEGER) AS DATE) AS week_start, sum(load) AS load FROM ({ACWR_DAILY_SQL}) GROUP BY ALL
),
w AS (
  SELECT subject_id, week_start, CAST(coalesce((SELECT sum(duration_minutes) FROM ({EXERCISE_DAILY_SQL}) e
      WHERE e.subject_id = a.subject_id AND activity_date BETWEEN week_start AND week_start + 6), 0) AS BIGINT) AS exercise_min,
    CAST(load AS BIGINT) AS load, CAST(coalesce((SELECT sum(steps) FROM ({STEPS_DAILY_SQL}) s
      WHERE s.subject_id = a.subject_id AND activity_date BETWEEN week_start AND week_start + 6), 0) AS BIGINT) AS steps
  FROM a WHERE week_start BETWEEN DATE '{WEEK_A}' - 175 AND DATE '{WEEK_A}'
)
SELECT subject_id, week_start, count(*) OVER k, exercise_min, load, steps,
  CASE WHEN count(*) OVER k > 1 THEN percent_rank() OVER (k ORDER BY exercise_min) END,
  CASE WHEN count(*) OVER k > 1 THEN percent_rank() OVER (k ORDER BY load) END,
  CASE WHEN count(*) OVER k > 1 THEN percent_rank() OVER (k ORDER BY steps) END
FROM w WINDOW k AS (PARTITION BY week_start)
"""

INSIGHT_SQL = {
    "arrival_delay": ARRIVAL_DELAY_SQL,
    "landing_check": LANDING_CHECK_SQL,
    "load_by_activity": LOAD_BY_ACTIVITY_SQL,
    "second_platform_steps": SECOND_PLATFORM_STEPS_SQL,
    "overlapping_sessions": OVERLAPPING_SESSIONS_SQL,
    "overload_episodes": OVERLOAD_EPISODES_SQL,
    "cohort_standing": COHORT_STANDING_SQL,
}

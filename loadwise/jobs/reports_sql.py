"""Reference SQL (DuckDB) for the report jobs at their default dates.

Written independently of the DataFrame code over the landed tables, reusing
the mart statements of :mod:`loadwise.jobs.marts_sql` as subqueries.
"""

from datetime import timedelta

from loadwise.jobs import AS_OF
from loadwise.jobs.marts_sql import (
    ACWR_DAILY_SQL,
    EXERCISE_DAILY_CATEGORIZED_SQL,
    EXERCISE_DAILY_SQL,
    LOAD_DAILY_SQL,
    STEPS_DAILY_SQL,
    STRENGTH_DAILY_SQL,
    STRENGTH_WEEKLY_SQL,
    order_free_sum_sql,
)
from loadwise.jobs.reports import WEEK_A, WEEK_B

A = f"DATE '{WEEK_A.isoformat()}'"
B = f"DATE '{WEEK_B.isoformat()}'"
D90 = f"DATE '{(AS_OF - timedelta(days=90)).isoformat()}'"
D30 = f"DATE '{(AS_OF - timedelta(days=30)).isoformat()}'"
D180 = f"DATE '{(AS_OF - timedelta(days=180)).isoformat()}'"
WEEKS26 = f"(SELECT CAST(unnest(generate_series({A} - INTERVAL 175 DAY, {A}, INTERVAL 7 DAY)) AS DATE) AS week_start)"


def _r(x: str, n: int = 2) -> str:
    return f"round(({x}) * {10 ** n}.0) / {10 ** n}.0"


def _cat_sums(prefix: str = "", suffix: str = "", cond: str = "TRUE") -> str:
    cats = (("walk", "ウォーキング"), ("power_walk", "パワーウォーク"), ("strength", "筋トレ"), ("other", "その他運動"))
    return ",\n  ".join(
        f"CAST(COALESCE(sum(CASE WHEN {cond} AND c.category = '{label}' THEN c.duration_minutes END), 0) AS BIGINT) AS {prefix}{name}{suffix}"
        for name, label in cats)


WEEK_KPI_SQL = f"""
SELECT s.subject_id, {_cat_sums(suffix='_min')},
  CAST(COALESCE(sum(c.duration_minutes), 0) AS BIGINT) AS total_min
FROM subjects s LEFT JOIN ({EXERCISE_DAILY_CATEGORIZED_SQL}) c
  ON c.subject_id = s.subject_id AND c.activity_date BETWEEN {A} AND {A} + 6
GROUP BY s.subject_id
"""

WEEK_LOAD_SQL = f"""
SELECT s.subject_id, CAST(COALESCE(sum(a.load), 0) AS BIGINT) AS total_load,
  {_r("avg(a.acwr)")} AS avg_acwr,
  {_r("arg_max(a.acwr, a.d) FILTER (WHERE a.acwr IS NOT NULL)")} AS latest_acwr
FROM subjects s LEFT JOIN ({ACWR_DAILY_SQL}) a ON a.subject_id = s.subject_id AND a.d BETWEEN {A} AND {A} + 6
GROUP BY s.subject_id
"""

_DAYS = f"(SELECT CAST(unnest(generate_series({A}, {A} + 6, INTERVAL 1 DAY)) AS DATE) AS day)"
_CATS = "(SELECT unnest(['ウォーキング', 'パワーウォーク', '筋トレ', 'その他運動']) AS category)"

DAILY_CATEGORIZED_GRID_SQL = f"""
SELECT s.subject_id, g.day, k.category, CAST(COALESCE(c.duration_minutes, 0) AS BIGINT) AS minutes
FROM subjects s CROSS JOIN {_DAYS} g CROSS JOIN {_CATS} k
LEFT JOIN ({EXERCISE_DAILY_CATEGORIZED_SQL}) c
  ON c.subject_id = s.subject_id AND c.activity_date = g.day AND c.category = k.category
"""

DAILY_LOAD_GRID_SQL = f"""
SELECT s.subject_id, g.day, CAST(COALESCE(l.load, 0) AS BIGINT) AS load
FROM subjects s CROSS JOIN {_DAYS} g
LEFT JOIN ({LOAD_DAILY_SQL}) l ON l.subject_id = s.subject_id AND l.activity_date = g.day
"""

ACWR_IN_WEEK_SQL = f"""
SELECT s.subject_id, g.day, {_r("a.acwr")} AS acwr, {_r("a.acute_7d", 1)} AS acute_7d, {_r("a.chronic_28d", 1)} AS chronic_28d
FROM subjects s CROSS JOIN {_DAYS} g
LEFT JOIN ({ACWR_DAILY_SQL}) a ON a.subject_id = s.subject_id AND a.d = g.day
"""

# A day's amounts as rows of (what, amount), from which each column picks its own.
DAILY_TABLE_SQL = f"""
WITH amounts AS (
  SELECT subject_id, activity_date AS day, category AS what, duration_minutes AS amount FROM ({EXERCISE_DAILY_CATEGORIZED_SQL})
  UNION ALL SELECT subject_id, d, 'load', load FROM ({ACWR_DAILY_SQL})
),
sums AS (SELECT subject_id, day, what, CAST(sum(amount) AS BIGINT) AS amount FROM amounts GROUP BY ALL),
days AS (SELECT subject_id, {A} + CAST(k AS INTEGER) AS day FROM subjects, range(7) t(k))
SELECT subject_id, day, substr('月火水木金土日', CAST(isodow(day) AS INTEGER), 1) AS dow,
  coalesce(any_value(amount) FILTER (what = 'ウォーキング'), 0), coalesce(any_value(amount) FILTER (what = 'パワーウォーク'), 0),
  coalesce(any_value(amount) FILTER (what = '筋トレ'), 0), coalesce(any_value(amount) FILTER (what = 'その他運動'), 0),
  CAST(coalesce(sum(amount) FILTER (what <> 'load'), 0) AS BIGINT), coalesce(any_value(amount) FILTER (what = 'load'), 0),
  (SELECT {_r("any_value(acwr)")} FROM ({ACWR_DAILY_SQL}) r WHERE r.subject_id = days.subject_id AND r.d = days.day)
FROM days LEFT JOIN sums USING (subject_id, day) GROUP BY subject_id, day
"""

DAILY_TABLE_WITH_TOTAL_SQL = f"""
WITH t(subject_id, day, dow, walk_min, power_walk_min, strength_min, other_min, total_min, load, acwr) AS ({DAILY_TABLE_SQL})
SELECT *, FALSE AS is_total FROM t
UNION ALL
SELECT subject_id, NULL, NULL, CAST(sum(walk_min) AS BIGINT), CAST(sum(power_walk_min) AS BIGINT),
  CAST(sum(strength_min) AS BIGINT), CAST(sum(other_min) AS BIGINT), CAST(sum(total_min) AS BIGINT),
  CAST(sum(load) AS BIGINT), NULL, TRUE
FROM t GROUP BY subject_id
"""

ACWR_BOUNDS_IN_WEEK_SQL = f"""
SELECT subject_id, greatest(max(COALESCE(acwr, 0)) * 1.1, 1.7) AS y_max
FROM ({ACWR_IN_WEEK_SQL}) GROUP BY subject_id
"""


def _week_side(x: str, ws: str) -> str:
    return (f"{_cat_sums(suffix='_' + x, cond=f'c.activity_date BETWEEN {ws} AND {ws} + 6')},\n"
            f"  CAST(COALESCE(sum(CASE WHEN c.activity_date BETWEEN {ws} AND {ws} + 6 THEN c.duration_minutes END), 0) AS BIGINT) AS total_{x}")


KPI_COMPARE_SQL = f"""
WITH cat AS (
  SELECT s.subject_id, {_week_side('a', A)}, {_week_side('b', B)}
  FROM subjects s LEFT JOIN ({EXERCISE_DAILY_CATEGORIZED_SQL}) c ON c.subject_id = s.subject_id
  GROUP BY s.subject_id
),
lw AS (
  SELECT s.subject_id,
    CAST(COALESCE(sum(CASE WHEN a.d BETWEEN {A} AND {A} + 6 THEN a.load END), 0) AS BIGINT) AS load_a,
    CAST(COALESCE(sum(CASE WHEN a.d BETWEEN {B} AND {B} + 6 THEN a.load END), 0) AS BIGINT) AS load_b,
    {_r(f"arg_max(a.acwr, a.d) FILTER (WHERE a.acwr IS NOT NULL AND a.d BETWEEN {A} AND {A} + 6)")} AS acwr_a,
    {_r(f"arg_max(a.acwr, a.d) FILTER (WHERE a.acwr IS NOT NULL AND a.d BETWEEN {B} AND {B} + 6)")} AS acwr_b
  FROM subjects s LEFT JOIN ({ACWR_DAILY_SQL}) a ON a.subject_id = s.subject_id
  GROUP BY s.subject_id
)
SELECT cat.subject_id, walk_a, walk_b, power_walk_a, power_walk_b, strength_a, strength_b, other_a, other_b,
  total_a, total_b, load_a, load_b, acwr_a, acwr_b
FROM cat JOIN lw USING (subject_id)
"""

KPI_DELTA_SQL = f"""
SELECT subject_id, walk_a - walk_b AS walk_delta, power_walk_a - power_walk_b AS power_walk_delta,
  strength_a - strength_b AS strength_delta, other_a - other_b AS other_delta, total_a - total_b AS total_delta,
  load_a - load_b AS load_delta, acwr_a - acwr_b AS acwr_delta
FROM ({KPI_COMPARE_SQL})
"""

_OFFSETS = f"""(
  SELECT o.day_offset, w.week_id, w.week_label, CAST(w.ws + o.day_offset AS DATE) AS day,
    ['日', '月', '火', '水', '木', '金', '土'][o.day_offset + 1] AS dow
  FROM (SELECT CAST(unnest(range(7)) AS INTEGER) AS day_offset) o
  CROSS JOIN (SELECT * FROM (VALUES ({A}, 'A', '基準週 (A)'), ({B}, 'B', '比較週 (B)')) v(ws, week_id, week_label)) w
)"""

DOW_EXERCISE_SQL = f"""
SELECT s.subject_id, g.day_offset, g.dow, g.week_id, g.week_label, k.category,
  CAST(COALESCE(c.duration_minutes, 0) AS BIGINT) AS minutes
FROM subjects s CROSS JOIN {_OFFSETS} g CROSS JOIN {_CATS} k
LEFT JOIN ({EXERCISE_DAILY_CATEGORIZED_SQL}) c
  ON c.subject_id = s.subject_id AND c.activity_date = g.day AND c.category = k.category
"""

DOW_EXERCISE_CATEGORY_SQL = f"SELECT * FROM ({DOW_EXERCISE_SQL}) WHERE category = '筋トレ'"

DOW_LOAD_SQL = f"""
SELECT s.subject_id, g.day_offset, g.dow, g.week_label, CAST(COALESCE(l.load, 0) AS BIGINT) AS load
FROM subjects s CROSS JOIN {_OFFSETS} g
LEFT JOIN ({LOAD_DAILY_SQL}) l ON l.subject_id = s.subject_id AND l.activity_date = g.day
"""

DOW_ACWR_SQL = f"""
SELECT s.subject_id, g.day_offset, g.dow, g.week_label, {_r("a.acwr")} AS acwr
FROM subjects s CROSS JOIN {_OFFSETS} g
LEFT JOIN ({ACWR_DAILY_SQL}) a ON a.subject_id = s.subject_id AND a.d = g.day
"""

ACWR_RECENT_SQL = f"SELECT * FROM ({ACWR_DAILY_SQL}) WHERE d >= {D90}"

ACWR_CHART_BOUNDS_SQL = f"""
SELECT s.subject_id, COALESCE(greatest(max(a.acwr) * 1.1, 1.7), 1.7) AS y_max
FROM subjects s LEFT JOIN ({ACWR_DAILY_SQL}) a ON a.subject_id = s.subject_id AND a.d >= {D90}
GROUP BY s.subject_id
"""

LOAD_RECENT_SQL = f"""
SELECT subject_id, d, load, acute_7d AS acute_7d_avg, chronic_28d AS chronic_28d_avg
FROM ({ACWR_DAILY_SQL}) WHERE d >= {D90}
"""

DAILY_EXERCISE_RECENT_SQL = f"""
SELECT subject_id, activity_date, activity_name, duration_minutes FROM ({EXERCISE_DAILY_SQL}) WHERE activity_date >= {D90}
"""

STEPS_RECENT_SQL = f"SELECT * FROM ({STEPS_DAILY_SQL}) WHERE activity_date >= {D90}"

STRENGTH_LAST30_SQL = f"""
SELECT s.subject_id, CAST(COALESCE(sum(d.session_count), 0) AS BIGINT) AS sessions_30d,
  CAST(COALESCE(sum(d.duration_minutes), 0) AS BIGINT) AS minutes_30d,
  CAST(COALESCE({order_free_sum_sql("d.calories_kcal")}, 0) AS DOUBLE) AS calories_30d
FROM subjects s LEFT JOIN ({STRENGTH_DAILY_SQL}) d ON d.subject_id = s.subject_id AND d.activity_date >= {D30}
GROUP BY s.subject_id
"""

STRENGTH_WEEKLY_RECENT_SQL = f"SELECT * FROM ({STRENGTH_WEEKLY_SQL}) WHERE week_start >= {D180}"

STRENGTH_DAILY_RECENT_SQL = f"""
SELECT subject_id, activity_date, duration_minutes, session_count FROM ({STRENGTH_DAILY_SQL}) WHERE activity_date >= {D90}
"""

STEPS_WEEKLY_SQL = f"""
SELECT subject_id, CAST(date_trunc('week', activity_date) AS DATE) AS week_start,
  avg(steps) AS avg_steps, CAST(sum(steps) AS BIGINT) AS total_steps
FROM ({STEPS_DAILY_SQL}) GROUP BY ALL
"""

ACWR_ZONE_DAYS_SQL = f"""
SELECT subject_id, CASE WHEN acwr < 0.8 THEN 'under_load' WHEN acwr <= 1.3 THEN 'optimal'
  WHEN acwr <= 1.5 THEN 'elevated' WHEN acwr > 1.5 THEN 'overload' END AS zone, count(*) AS days
FROM ({ACWR_DAILY_SQL}) GROUP BY ALL
"""

STEP_GOAL_DAYS_SQL = f"""
SELECT s.subject_id, CAST(COALESCE(s.step_goal, 10000) AS BIGINT) AS goal, count(d.subject_id) AS days,
  count(*) FILTER (WHERE d.steps >= COALESCE(s.step_goal, 10000)) AS goal_days
FROM subjects s LEFT JOIN ({STEPS_DAILY_SQL}) d ON d.subject_id = s.subject_id
GROUP BY s.subject_id, s.step_goal
"""

WEEKLY_KPI_ALL_WEEKS_SQL = f"""
SELECT s.subject_id, w.week_start, {_cat_sums(suffix='_min')},
  CAST(COALESCE(sum(c.duration_minutes), 0) AS BIGINT) AS total_min
FROM subjects s CROSS JOIN {WEEKS26} w
LEFT JOIN ({EXERCISE_DAILY_CATEGORIZED_SQL}) c
  ON c.subject_id = s.subject_id AND c.activity_date BETWEEN w.week_start AND w.week_start + 6
GROUP BY s.subject_id, w.week_start
"""

WEEK_COMPARE_ALL_WEEKS_SQL = f"""
WITH cat AS ({EXERCISE_DAILY_CATEGORIZED_SQL}), a AS ({ACWR_DAILY_SQL}),
m AS (
  SELECT s.subject_id, w.week_start,
    (SELECT CAST(COALESCE(sum(c.duration_minutes), 0) AS BIGINT) FROM cat c
      WHERE c.subject_id = s.subject_id AND c.activity_date BETWEEN w.week_start AND w.week_start + 6) AS total,
    (SELECT CAST(COALESCE(sum(x.load), 0) AS BIGINT) FROM a x
      WHERE x.subject_id = s.subject_id AND x.d BETWEEN w.week_start AND w.week_start + 6) AS load,
    (SELECT {_r("arg_max(x.acwr, x.d)")} FROM a x
      WHERE x.subject_id = s.subject_id AND x.d BETWEEN w.week_start AND w.week_start + 6 AND x.acwr IS NOT NULL) AS acwr
  FROM subjects s CROSS JOIN {WEEKS26} w
)
SELECT ma.subject_id, ma.week_start AS week_start_a, mb.week_start AS week_start_b,
  ma.total AS total_a, mb.total AS total_b, ma.load AS load_a, mb.load AS load_b, ma.acwr AS acwr_a, mb.acwr AS acwr_b,
  ma.total - mb.total AS total_delta, ma.load - mb.load AS load_delta, ma.acwr - mb.acwr AS acwr_delta
FROM m ma JOIN m mb ON mb.subject_id = ma.subject_id AND mb.week_start = ma.week_start - 7
"""

ACWR_BOUNDS_DOW_SQL = f"""
SELECT subject_id, greatest(max(COALESCE(acwr, 0)) * 1.1, 1.7) AS y_max FROM ({DOW_ACWR_SQL}) GROUP BY subject_id
"""

STEPS_DAILY_GOAL_SQL = f"""
SELECT d.subject_id, d.activity_date, d.steps, CAST(COALESCE(s.step_goal, 10000) AS BIGINT) AS goal,
  COALESCE(d.steps >= COALESCE(s.step_goal, 10000), FALSE) AS meets_goal
FROM ({STEPS_DAILY_SQL}) d LEFT JOIN subjects s ON s.subject_id = d.subject_id
"""

REPORT_SQL = {
    "week_kpi": WEEK_KPI_SQL,
    "week_load": WEEK_LOAD_SQL,
    "daily_categorized_grid": DAILY_CATEGORIZED_GRID_SQL,
    "daily_load_grid": DAILY_LOAD_GRID_SQL,
    "acwr_in_week": ACWR_IN_WEEK_SQL,
    "daily_table": DAILY_TABLE_SQL,
    "daily_table_with_total": DAILY_TABLE_WITH_TOTAL_SQL,
    "acwr_bounds_in_week": ACWR_BOUNDS_IN_WEEK_SQL,
    "kpi_compare": KPI_COMPARE_SQL,
    "kpi_delta": KPI_DELTA_SQL,
    "dow_exercise": DOW_EXERCISE_SQL,
    "dow_exercise_category": DOW_EXERCISE_CATEGORY_SQL,
    "dow_load": DOW_LOAD_SQL,
    "dow_acwr": DOW_ACWR_SQL,
    "acwr_recent": ACWR_RECENT_SQL,
    "acwr_chart_bounds": ACWR_CHART_BOUNDS_SQL,
    "load_recent": LOAD_RECENT_SQL,
    "daily_exercise_recent": DAILY_EXERCISE_RECENT_SQL,
    "steps_recent": STEPS_RECENT_SQL,
    "strength_last30": STRENGTH_LAST30_SQL,
    "strength_weekly_recent": STRENGTH_WEEKLY_RECENT_SQL,
    "strength_daily_recent": STRENGTH_DAILY_RECENT_SQL,
    "steps_weekly": STEPS_WEEKLY_SQL,
    "acwr_zone_days": ACWR_ZONE_DAYS_SQL,
    "step_goal_days": STEP_GOAL_DAYS_SQL,
    "weekly_kpi_all_weeks": WEEKLY_KPI_ALL_WEEKS_SQL,
    "week_compare_all_weeks": WEEK_COMPARE_ALL_WEEKS_SQL,
    "acwr_bounds_dow": ACWR_BOUNDS_DOW_SQL,
    "steps_daily_goal": STEPS_DAILY_GOAL_SQL,
}

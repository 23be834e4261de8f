"""Reference SQL (DuckDB) for the jobs over the whole chain."""

from loadwise.jobs.ingest_sql import over_batch
from loadwise.jobs.marts_sql import ACWR_DAILY_SQL, MART_SQL, STEPS_DAILY_SQL
from loadwise.jobs.reports_sql import REPORT_SQL

REFRESH_MART_RANGE_SQL = f"""
SELECT * FROM ({STEPS_DAILY_SQL}) WHERE activity_date IS NULL OR activity_date NOT BETWEEN DATE '2026-02-20' AND DATE '2026-02-28'
UNION ALL
SELECT * FROM ({over_batch(STEPS_DAILY_SQL)}) WHERE activity_date BETWEEN DATE '2026-02-20' AND DATE '2026-02-28'
"""

EXPORT_MARTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS mart, count(*) AS row_count FROM ({MART_SQL[name]})"
    for name in ("exercise_daily", "exercise_daily_categorized", "steps_daily", "load_daily", "strength_daily",
                 "exercise_weekly", "exercise_monthly", "acwr_daily", "strength_weekly", "strength_streak"))

DAILY_REFRESH_SQL = over_batch(ACWR_DAILY_SQL)

PAGES = (
    "week_kpi", "week_load", "daily_categorized_grid", "daily_load_grid", "acwr_in_week", "daily_table", "kpi_compare",
    "dow_exercise", "dow_load", "dow_acwr", "acwr_recent", "acwr_chart_bounds", "load_recent", "daily_exercise_recent",
    "exercise_weekly", "exercise_monthly", "steps_recent", "steps_weekly", "strength_streak", "strength_last30",
    "strength_weekly_recent", "strength_daily_recent",
)

DASHBOARD_BUILD_SQL = " UNION ALL ".join(
    f"SELECT s.subject_id, '{name}' AS report, count(q.subject_id) AS row_count FROM subjects s "
    f"LEFT JOIN ({(MART_SQL | REPORT_SQL)[name]}) q ON q.subject_id = s.subject_id GROUP BY s.subject_id"
    for name in PAGES)

MART_DAY = {
    "exercise_daily": "activity_date", "exercise_daily_categorized": "activity_date", "steps_daily": "activity_date",
    "load_daily": "activity_date", "strength_daily": "activity_date", "exercise_weekly": "week_start", "exercise_monthly": "month_start",
    "acwr_daily": "d", "strength_weekly": "week_start", "strength_streak": "CAST(NULL AS DATE)",
}

MART_CHANGES_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS mart, subject_id, count(*) FILTER (old) AS removed_rows, count(*) FILTER (NOT old) AS added_rows, min({day}) AS first_date
FROM (
  SELECT *, TRUE AS old FROM (({MART_SQL[name]}) EXCEPT ALL ({over_batch(MART_SQL[name])}))
  UNION ALL SELECT *, FALSE FROM (({over_batch(MART_SQL[name])}) EXCEPT ALL ({MART_SQL[name]}))
) GROUP BY subject_id""" for name, day in MART_DAY.items())

DAILY_SQL = {
    "refresh_mart_range": REFRESH_MART_RANGE_SQL,
    "export_marts": EXPORT_MARTS_SQL,
    "daily_refresh": DAILY_REFRESH_SQL,
    "dashboard_build": DASHBOARD_BUILD_SQL,
    "mart_changes": MART_CHANGES_SQL,
}

"""Reference SQL (DuckDB) for the quality jobs."""

from datetime import timedelta

from loadwise.jobs import AS_OF
from loadwise.jobs.ingest_sql import over_batch
from loadwise.jobs.marts_sql import MART_SQL, EXERCISE_DAILY_SQL, STAGE_EXERCISE_SQL, STEPS_DAILY_SQL, STRENGTH_STREAK_SQL
from loadwise.jobs.quality import PROFILED_NUMERIC, PROFILED_TEXT
from loadwise.jobs.reports import WEEK_A
from loadwise.plans.audits import NOT_NULL, UNIQUE_GRAIN

AUDIT_NOT_NULL_SQL = "\nUNION ALL\n".join(
    f"SELECT '{mart}' AS mart, '{col}' AS column_name, count(*) FILTER (WHERE {col} IS NULL) AS null_rows, "
    f"count(*) FILTER (WHERE {col} IS NULL) = 0 AS passed FROM ({MART_SQL[mart]})"
    for mart, cols in NOT_NULL.items() for col in ("subject_id", *cols)
)

AUDIT_UNIQUE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{mart}' AS mart, subject_id, {grain} AS grain_date, count(*) AS copies FROM ({MART_SQL[mart]}) "
    f"GROUP BY subject_id, {grain} HAVING count(*) > 1"
    for mart, grain in UNIQUE_GRAIN.items()
)

AUDIT_STEPS_HAS_ROWS_SQL = f"""
SELECT s.subject_id, count(d.subject_id) AS rows_in_range, count(d.subject_id) > 0 AS passed
FROM subjects s LEFT JOIN ({STEPS_DAILY_SQL}) d ON d.subject_id = s.subject_id
  AND d.activity_date BETWEEN DATE '{WEEK_A.isoformat()}' AND DATE '{(WEEK_A + timedelta(days=6)).isoformat()}'
GROUP BY s.subject_id
"""


def _counted(rule_id: int, dim: str, col: str, passed: str, table: str) -> str:
    return (f"SELECT {rule_id} AS rule_id, '{dim}' AS dimension, '{col}' AS column_name, "
            f"CAST({passed} AS BIGINT) AS passed_count, count(*) AS evaluated_count, "
            f"CASE WHEN count(*) > 0 THEN CAST({passed} AS DOUBLE) / count(*) END AS pass_ratio, "
            f"CASE WHEN count(*) > 0 THEN CAST({passed} AS DOUBLE) / count(*) END = 1.0 AS rule_passed FROM {table}")


STEPS_QUALITY_SCAN_SQL = f"""
WITH d AS ({STEPS_DAILY_SQL}),
u AS (SELECT *, count(*) OVER (PARTITION BY subject_id, activity_date) AS copies FROM d)
{_counted(1, 'COMPLETENESS', 'activity_date', 'count(activity_date)', 'd')}
UNION ALL {_counted(2, 'UNIQUENESS', 'activity_date', 'count(*) FILTER (WHERE copies = 1)', 'u')}
UNION ALL {_counted(3, 'VALIDITY', 'steps', 'count(*) FILTER (WHERE steps BETWEEN 0 AND 100000)', 'd')}
UNION ALL SELECT 4, 'FRESHNESS', '(table)', NULL, NULL, NULL,
  COALESCE(max(activity_date) >= DATE '{(AS_OF - timedelta(days=2)).isoformat()}', FALSE) FROM d
"""

STEPS_QUALITY_SUMMARY_SQL = f"""
WITH s AS ({STEPS_QUALITY_SCAN_SQL})
SELECT CASE WHEN count(*) = 0 THEN 'error' WHEN count(*) FILTER (WHERE NOT COALESCE(rule_passed, FALSE)) = 0 THEN 'pass' ELSE 'fail' END AS status,
  100.0 * count(*) FILTER (WHERE COALESCE(rule_passed, FALSE)) / count(*) AS score,
  count(*) FILTER (WHERE NOT COALESCE(rule_passed, FALSE)) AS failed_rules,
  COALESCE(bool_and(COALESCE(rule_passed, FALSE)) FILTER (WHERE dimension = 'COMPLETENESS'), TRUE) AS completeness_ok,
  COALESCE(bool_and(COALESCE(rule_passed, FALSE)) FILTER (WHERE dimension = 'UNIQUENESS'), TRUE) AS uniqueness_ok,
  COALESCE(bool_and(COALESCE(rule_passed, FALSE)) FILTER (WHERE dimension = 'VALIDITY'), TRUE) AS validity_ok,
  COALESCE(bool_and(COALESCE(rule_passed, FALSE)) FILTER (WHERE dimension = 'FRESHNESS'), TRUE) AS freshness_ok
FROM s
"""

EXERCISE_QUALITY_PROPOSED_SQL = f"""
WITH e AS ({STAGE_EXERCISE_SQL}), k AS ({STRENGTH_STREAK_SQL})
{_counted(1, 'VALIDITY', 'end_time', 'count(*) FILTER (WHERE end_time > start_time)', 'e')}
UNION ALL {_counted(2, 'VALIDITY', 'exercise_type', "count(*) FILTER (WHERE exercise_type IN ('STRENGTH_TRAINING', 'WALKING', 'RUNNING', 'BIKING', 'SWIMMING', 'YOGA', 'HIKING', 'OTHER'))", 'e')}
UNION ALL {_counted(3, 'VALIDITY', 'current_streak_weeks', 'count(*) FILTER (WHERE current_streak_weeks <= best_streak_weeks)', 'k')}
"""


def _profile_one(col: str) -> str:
    v = f"CAST({col} AS DOUBLE)"
    cdf = (f"(SELECT v, c, sum(c) OVER (ORDER BY v) AS cum, sum(c) OVER () AS tot FROM "
           f"(SELECT {v} AS v, count(*) AS c FROM e WHERE {col} IS NOT NULL GROUP BY 1))")
    qs = ", ".join(f"(SELECT min(v) FROM {cdf} WHERE cum >= {q} * tot) AS p{int(q * 100)}" for q in (0.25, 0.5, 0.75))
    return (f"SELECT '{col}' AS column_name, count(*) AS row_count, "
            f"CASE WHEN count(*) > 0 THEN (count(*) - count({col})) / count(*) END AS null_ratio, "
            f"CASE WHEN count(*) > 0 THEN count(DISTINCT {v}) / count(*) END AS distinct_ratio, "
            f"min({v}) AS min, max({v}) AS max, avg({v}) AS mean, {qs} FROM e")


COLUMN_PROFILE_SQL = f"WITH e AS ({STAGE_EXERCISE_SQL})\n" + "\nUNION ALL\n".join(_profile_one(c) for c in PROFILED_NUMERIC)

FREQUENT_VALUES_SQL = f"""
WITH e AS ({STAGE_EXERCISE_SQL}),
v AS ({" UNION ALL ".join(f"SELECT '{c}' AS column_name, {c} AS value FROM e" for c in PROFILED_TEXT)}),
c AS (SELECT column_name, value, count(*) AS value_count FROM v WHERE value IS NOT NULL GROUP BY 1, 2)
SELECT column_name, CAST(rank AS INTEGER) AS rank, value, value_count FROM (
  SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY value_count DESC, value) AS rank FROM c
) WHERE rank <= 5
"""

_A = EXERCISE_DAILY_SQL
_B = over_batch(EXERCISE_DAILY_SQL)

# Each build is materialized once: summing doubles twice in parallel may differ in the last bit.
PARITY_DIFF_SQL = f"""
WITH a AS MATERIALIZED ({_A}), b AS MATERIALIZED ({_B})
SELECT 'a_only' AS side, * FROM (SELECT * FROM a EXCEPT SELECT * FROM b)
UNION ALL
SELECT 'b_only' AS side, * FROM (SELECT * FROM b EXCEPT SELECT * FROM a)
"""

TABLE_DIFF_SQL = f"""
SELECT COALESCE(a.subject_id, b.subject_id) AS subject_id,
  CASE WHEN a.subject_id IS NOT NULL THEN a.activity_date ELSE b.activity_date END AS activity_date,
  CASE WHEN a.subject_id IS NOT NULL THEN a.activity_name ELSE b.activity_name END AS activity_name,
  CASE WHEN a.subject_id IS NULL THEN 'added' WHEN b.subject_id IS NULL THEN 'removed' ELSE 'changed' END AS change,
  a.duration_minutes AS duration_minutes_a, b.duration_minutes AS duration_minutes_b,
  a.calories_kcal AS calories_kcal_a, b.calories_kcal AS calories_kcal_b
FROM ({_A}) a FULL OUTER JOIN ({_B}) b
  ON a.subject_id = b.subject_id AND a.activity_date IS NOT DISTINCT FROM b.activity_date
  AND a.activity_name IS NOT DISTINCT FROM b.activity_name
WHERE a.subject_id IS NULL OR b.subject_id IS NULL
  OR a.duration_minutes IS DISTINCT FROM b.duration_minutes OR a.distance_km IS DISTINCT FROM b.distance_km
  OR a.calories_kcal IS DISTINCT FROM b.calories_kcal
"""

QUALITY_SQL = {
    "audit_not_null": AUDIT_NOT_NULL_SQL,
    "audit_unique": AUDIT_UNIQUE_SQL,
    "audit_steps_has_rows": AUDIT_STEPS_HAS_ROWS_SQL,
    "steps_quality_scan": STEPS_QUALITY_SCAN_SQL,
    "steps_quality_summary": STEPS_QUALITY_SUMMARY_SQL,
    "exercise_quality_proposed": EXERCISE_QUALITY_PROPOSED_SQL,
    "column_profile": COLUMN_PROFILE_SQL,
    "frequent_values": FREQUENT_VALUES_SQL,
    "parity_diff": PARITY_DIFF_SQL,
    "table_diff": TABLE_DIFF_SQL,
}

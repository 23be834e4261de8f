"""Audit specifications of the marts and reports over all of them.

Every mart is audited for NULLs in its key and measure columns; marts that
promise one row per subject and date or week are audited for repeats; the
daily steps mart must have rows in the refreshed range.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadwise.operators.quality import audit_has_rows, audit_unique, null_counts

# Columns that must never be NULL, per mart (the subject key is added to each).
NOT_NULL = {
    "exercise_daily": ("activity_date", "activity_name", "duration_minutes"),
    "exercise_daily_categorized": ("activity_date", "category", "duration_minutes"),
    "steps_daily": ("activity_date", "steps"),
    "load_daily": ("activity_date", "load"),
    "strength_daily": ("activity_date", "session_count", "duration_minutes"),
    "exercise_weekly": ("week_start", "activity_name", "duration_minutes"),
    "exercise_monthly": ("month_start", "activity_name", "duration_minutes"),
    "acwr_daily": ("d", "load"),
    "strength_weekly": ("week_start", "sessions"),
    "strength_streak": ("current_streak_weeks", "best_streak_weeks"),
}

# Marts with one row per subject and this date column.
UNIQUE_GRAIN = {
    "steps_daily": "activity_date",
    "load_daily": "activity_date",
    "strength_daily": "activity_date",
    "acwr_daily": "d",
    "strength_weekly": "week_start",
}


def not_null_report(marts: Mapping[str, DataFrame], keys=("subject_id",)) -> DataFrame:
    """One row per mart and audited column: ``mart, column_name, null_rows, passed``."""
    parts = []
    for mart, cols in NOT_NULL.items():
        if mart in marts:
            counts = null_counts(marts[mart], [*keys, *cols])
            parts.append(counts.select(F.lit(mart).alias("mart"), "column_name",
                                       F.col("null_rows").cast("bigint").alias("null_rows")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("passed", F.col("null_rows") == 0)


def unique_report(marts: Mapping[str, DataFrame], keys=("subject_id",)) -> DataFrame:
    """Repeated grain values: ``mart, subject_id, grain_date, copies``; no rows when all marts keep their grain."""
    parts = []
    for mart, grain in UNIQUE_GRAIN.items():
        if mart in marts:
            v = audit_unique(marts[mart], list(keys), grain)
            parts.append(v.select(F.lit(mart).alias("mart"), *keys, F.col(grain).alias("grain_date"), "copies"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def steps_has_rows(steps_daily: DataFrame, subjects: DataFrame, start, end) -> DataFrame:
    """Per subject: daily steps rows in ``[start, end]`` and whether there is one."""
    return audit_has_rows(steps_daily, subjects, "activity_date", start, end)

"""The ten marts: daily, weekly and monthly totals, workload ratio and strength streaks.

Daily marts (exercise_daily, exercise_daily_categorized, steps_daily,
load_daily, strength_daily) are keyed by subject and local activity date and
can be refreshed by date range. Derived marts (exercise_weekly,
exercise_monthly, acwr_daily, strength_weekly, strength_streak) are rebuilt
from the daily ones in full, because period edges and rolling windows reach
back past any refreshed range.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadwise import SUBJECT
from loadwise.functions.dates import DEFAULT_TZ, local_date, month_start, week_start_monday, week_start_sunday, whole_minutes
from loadwise.functions.numeric import order_free_sum, ratio
from loadwise.operators.timeseries import calendar, densify, period_rollup, run_lengths, trailing_mean

# Category labels of exercise sessions, as shown in the reports.
STRENGTH = "筋トレ"
POWER_WALK = "パワーウォーク"
WALK = "ウォーキング"
OTHER = "その他運動"
CATEGORIES = (WALK, POWER_WALK, STRENGTH, OTHER)

STRENGTH_TYPE = "STRENGTH_TRAINING"
WALKING_TYPE = "WALKING"
# A walk is a power walk at this many zone minutes per active minute or more.
POWER_WALK_INTENSITY = 0.5

ACUTE_DAYS = 7
CHRONIC_DAYS = 28
STRENGTH_TARGET_SESSIONS = 3


def _sessions(stg_exercise: DataFrame, keys: Sequence[str], tz: str) -> DataFrame:
    """Staged sessions with a start time, their local start date and whole minutes."""
    return stg_exercise.where(F.col("start_time").isNotNull()).withColumn(
        "activity_date", local_date(F.col("start_time"), tz)
    ).withColumn("minutes", whole_minutes(F.col("start_time"), F.col("end_time")))


def exercise_daily(stg_exercise: DataFrame, keys: Sequence[str] = SUBJECT, tz: str = DEFAULT_TZ) -> DataFrame:
    """Per key, local start date and exact activity name: minutes, distance and calories.

    A session across midnight counts wholly on its start day; minutes are
    truncated per session before summing.
    """
    keys = list(keys)
    return _sessions(stg_exercise, keys, tz).groupBy(*keys, "activity_date", "activity_name").agg(
        F.sum("minutes").alias("duration_minutes"),
        order_free_sum(F.col("distance_km")).alias("distance_km"),
        order_free_sum(F.col("calories_kcal")).alias("calories_kcal"),
    )


def exercise_category(exercise_type, active_zone_minutes, active_duration_sec):
    """Category of a session; the first matching rule wins.

    A walk with zone minutes and an active duration is a power walk when zone
    minutes per active minute (at least one minute) reach the threshold.
    """
    intensity = active_zone_minutes / F.greatest(active_duration_sec / 60.0, F.lit(1.0))
    return (
        F.when(exercise_type == STRENGTH_TYPE, STRENGTH)
        .when((exercise_type == WALKING_TYPE) & active_zone_minutes.isNotNull()
              & active_duration_sec.isNotNull() & (intensity >= POWER_WALK_INTENSITY), POWER_WALK)
        .when(exercise_type == WALKING_TYPE, WALK)
        .otherwise(OTHER)
    )


def exercise_daily_categorized(stg_exercise: DataFrame, keys: Sequence[str] = SUBJECT,
                               tz: str = DEFAULT_TZ) -> DataFrame:
    """Per key, local date and category (strength, power walk, walk, other): minutes."""
    keys = list(keys)
    sessions = _sessions(stg_exercise, keys, tz).withColumn(
        "category", exercise_category(F.col("exercise_type"), F.col("active_zone_minutes"), F.col("active_duration_sec"))
    )
    return sessions.groupBy(*keys, "activity_date", "category").agg(F.sum("minutes").alias("duration_minutes"))


def steps_daily(stg_steps: DataFrame, keys: Sequence[str] = SUBJECT, tz: str = DEFAULT_TZ) -> DataFrame:
    """Per key and local date: total steps."""
    keys = list(keys)
    return stg_steps.groupBy(*keys, local_date(F.col("start_time"), tz).alias("activity_date")).agg(
        F.sum("steps").alias("steps")
    )


def load_daily(stg_azm: DataFrame, keys: Sequence[str] = SUBJECT, tz: str = DEFAULT_TZ) -> DataFrame:
    """Per key and local date: training load, the unweighted sum of zone minutes over all zones."""
    keys = list(keys)
    return (
        stg_azm.where(F.col("start_time").isNotNull())
        .groupBy(*keys, local_date(F.col("start_time"), tz).alias("activity_date"))
        .agg(F.sum("value").alias("load"))
    )


def strength_daily(stg_exercise: DataFrame, keys: Sequence[str] = SUBJECT, tz: str = DEFAULT_TZ) -> DataFrame:
    """Per key and local date, strength sessions only: count, minutes, calories and zone minutes."""
    keys = list(keys)
    strength = _sessions(stg_exercise.where(F.col("exercise_type") == STRENGTH_TYPE), keys, tz)
    return strength.groupBy(*keys, "activity_date").agg(
        F.count(F.lit(1)).alias("session_count"),
        F.sum("minutes").alias("duration_minutes"),
        order_free_sum(F.col("calories_kcal")).alias("calories_kcal"),
        F.sum("active_zone_minutes").alias("active_zone_minutes"),
    )


def exercise_weekly(exercise_daily_df: DataFrame, keys: Sequence[str] = SUBJECT) -> DataFrame:
    """Per key, Monday week and activity name: minutes."""
    keys = list(keys)
    return period_rollup(
        exercise_daily_df, [*keys, "activity_name"], "activity_date",
        week_start_monday(F.col("activity_date")), "week_start",
        {"duration_minutes": F.sum("duration_minutes")},
    ).select(*keys, "week_start", "activity_name", "duration_minutes")


def exercise_monthly(exercise_daily_df: DataFrame, keys: Sequence[str] = SUBJECT) -> DataFrame:
    """Per key, month and activity name: minutes."""
    keys = list(keys)
    return period_rollup(
        exercise_daily_df, [*keys, "activity_name"], "activity_date",
        month_start(F.col("activity_date")), "month_start",
        {"duration_minutes": F.sum("duration_minutes")},
    ).select(*keys, "month_start", "activity_name", "duration_minutes")


def acwr_daily(load_daily_df: DataFrame, steps_daily_df: DataFrame, exercise_daily_df: DataFrame,
               keys: Sequence[str] = SUBJECT, acute: int = ACUTE_DAYS, chronic: int = CHRONIC_DAYS) -> DataFrame:
    """Gap-filled daily acute:chronic workload ratio per key.

    The calendar runs from the first to the last date found in any of the three
    daily marts; missing load is 0. ``acute_7d`` and ``chronic_28d`` are trailing
    means, partial at the start; ``acwr`` is their ratio from the ``chronic``-th
    calendar date on, NULL when the chronic mean is 0.
    """
    keys = list(keys)
    dates = (
        load_daily_df.select(*keys, "activity_date")
        .unionByName(steps_daily_df.select(*keys, "activity_date"))
        .unionByName(exercise_daily_df.select(*keys, "activity_date"))
    )
    bounds = dates.groupBy(*keys).agg(F.min("activity_date").alias("lo"), F.max("activity_date").alias("hi"))
    days = calendar(bounds, keys, "lo", "hi", "d")
    load = load_daily_df.select(*keys, F.col("activity_date").alias("d"), F.col("load").cast("bigint"))
    filled = densify(load, days, keys, "d", {"load": 0})
    acute_mean = trailing_mean("load", keys, "d", acute)
    chronic_mean = trailing_mean("load", keys, "d", chronic)
    position = F.row_number().over(Window.partitionBy(*keys).orderBy("d"))
    out = filled.select(*keys, "d", "load", acute_mean.alias("acute_7d"), chronic_mean.alias("chronic_28d"),
                        position.alias("_pos"))
    return out.select(
        *keys, "d", "load", "acute_7d", "chronic_28d",
        F.when(F.col("_pos") >= chronic, ratio(F.col("acute_7d"), F.col("chronic_28d"))).alias("acwr"),
    )


def strength_weekly(strength_daily_df: DataFrame, exercise_daily_df: DataFrame, keys: Sequence[str] = SUBJECT,
                    target: int = STRENGTH_TARGET_SESSIONS) -> DataFrame:
    """Zero-filled Sunday weeks of strength training per key, and whether each met the target.

    Weeks run from the week of the key's first strength session to the week of
    its last exercise of any type; a key without strength history has no rows.
    ``meets_target`` counts sessions, not days.
    """
    keys = list(keys)
    spans = (
        strength_daily_df.select(*keys, F.col("activity_date").alias("s_date"), F.lit(None).cast("date").alias("e_date"))
        .unionByName(exercise_daily_df.select(*keys, F.lit(None).cast("date").alias("s_date"), F.col("activity_date").alias("e_date")))
        .groupBy(*keys)
        .agg(week_start_sunday(F.min("s_date")).alias("lo"), week_start_sunday(F.max("e_date")).alias("hi"))
    )
    weeks = calendar(spans, keys, "lo", "hi", "week_start", step_days=7)
    weekly = strength_daily_df.groupBy(*keys, week_start_sunday(F.col("activity_date")).alias("week_start")).agg(
        F.sum("session_count").alias("sessions"),
        F.count("activity_date").alias("active_days"),
        F.sum("duration_minutes").alias("duration_minutes"),
        order_free_sum(F.col("calories_kcal")).alias("calories_kcal"),
    )
    filled = densify(weekly, weeks, keys, "week_start",
                     {"sessions": 0, "active_days": 0, "duration_minutes": 0, "calories_kcal": 0.0})
    return filled.select(
        *keys, "week_start",
        F.col("sessions").cast("bigint").alias("sessions"),
        F.col("active_days").cast("bigint").alias("active_days"),
        F.col("duration_minutes").cast("bigint").alias("duration_minutes"),
        F.col("calories_kcal").cast("double").alias("calories_kcal"),
        (F.col("sessions") >= target).alias("meets_target"),
    )


def strength_streak(strength_weekly_df: DataFrame, subjects: DataFrame, keys: Sequence[str] = SUBJECT) -> DataFrame:
    """Current and best run of consecutive weeks on target, one row per subject.

    The current run is the one ending at the latest week, even if that week is
    not over yet; a latest week below target gives 0. Subjects without weeks
    get 0 and 0.
    """
    keys = list(keys)
    runs = run_lengths(strength_weekly_df, keys, "week_start", "meets_target")
    return subjects.select(*keys).join(runs, keys, "left").select(
        *keys,
        F.coalesce(F.col("current"), F.lit(0)).cast("bigint").alias("current_streak_weeks"),
        F.coalesce(F.col("best"), F.lit(0)).cast("bigint").alias("best_streak_weeks"),
    )

"""Report jobs: the week board, the two-week comparison, trailing views and counts.

Dates default to the run of :data:`loadwise.jobs.AS_OF`: the newest report week
(the previous Sunday week on a Sunday), the week before it for comparisons,
and trailing windows ending at ``as_of``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwise.jobs import AS_OF
from loadwise.plans import reports as r
from loadwise.plans.build import MartSet
from loadwise.sources.tables import Tables

WEEK_A, WEEK_B = r.default_weeks(AS_OF)


def _m(spark: SparkSession, folder: str) -> MartSet:
    return MartSet.from_tables(Tables(spark, folder))


def week_kpi_job(spark: SparkSession, folder: str, ws=WEEK_A) -> DataFrame:
    m = _m(spark, folder)
    return r.week_kpi(m.exercise_daily_categorized, m.subjects, ws)


def week_load_job(spark: SparkSession, folder: str, ws=WEEK_A) -> DataFrame:
    m = _m(spark, folder)
    return r.week_load(m.acwr_daily, m.subjects, ws)


def daily_categorized_grid_job(spark: SparkSession, folder: str, ws=WEEK_A) -> DataFrame:
    m = _m(spark, folder)
    return r.daily_categorized_grid(m.exercise_daily_categorized, m.subjects, ws)


def daily_load_grid_job(spark: SparkSession, folder: str, ws=WEEK_A) -> DataFrame:
    m = _m(spark, folder)
    return r.daily_load_grid(m.load_daily, m.subjects, ws)


def acwr_in_week_job(spark: SparkSession, folder: str, ws=WEEK_A) -> DataFrame:
    m = _m(spark, folder)
    return r.acwr_in_week(m.acwr_daily, m.subjects, ws)


def daily_table_job(spark: SparkSession, folder: str, ws=WEEK_A) -> DataFrame:
    m = _m(spark, folder)
    return r.daily_table(m.exercise_daily_categorized, m.acwr_daily, m.subjects, ws)


def daily_table_with_total_job(spark: SparkSession, folder: str, ws=WEEK_A) -> DataFrame:
    m = _m(spark, folder)
    return r.with_total_row(r.daily_table(m.exercise_daily_categorized, m.acwr_daily, m.subjects, ws))


def acwr_bounds_in_week_job(spark: SparkSession, folder: str, ws=WEEK_A) -> DataFrame:
    m = _m(spark, folder)
    return r.acwr_bounds_in_week(r.acwr_in_week(m.acwr_daily, m.subjects, ws))


def kpi_compare_job(spark: SparkSession, folder: str, week_a=WEEK_A, week_b=WEEK_B) -> DataFrame:
    m = _m(spark, folder)
    return r.kpi_compare(m.exercise_daily_categorized, m.acwr_daily, m.subjects, week_a, week_b)


def kpi_delta_job(spark: SparkSession, folder: str, week_a=WEEK_A, week_b=WEEK_B) -> DataFrame:
    m = _m(spark, folder)
    return r.kpi_delta(r.kpi_compare(m.exercise_daily_categorized, m.acwr_daily, m.subjects, week_a, week_b))


def dow_exercise_job(spark: SparkSession, folder: str, week_a=WEEK_A, week_b=WEEK_B) -> DataFrame:
    m = _m(spark, folder)
    return r.dow_exercise(m.exercise_daily_categorized, m.subjects, week_a, week_b)


def dow_exercise_category_job(spark: SparkSession, folder: str, week_a=WEEK_A, week_b=WEEK_B,
                              category: str = r.STRENGTH) -> DataFrame:
    """The day-of-week comparison narrowed to one category (strength by default)."""
    m = _m(spark, folder)
    return r.dow_exercise(m.exercise_daily_categorized, m.subjects, week_a, week_b).where(
        F.col("category") == category)


def dow_load_job(spark: SparkSession, folder: str, week_a=WEEK_A, week_b=WEEK_B) -> DataFrame:
    m = _m(spark, folder)
    return r.dow_load(m.load_daily, m.subjects, week_a, week_b)


def dow_acwr_job(spark: SparkSession, folder: str, week_a=WEEK_A, week_b=WEEK_B) -> DataFrame:
    m = _m(spark, folder)
    return r.dow_acwr(m.acwr_daily, m.subjects, week_a, week_b)


def weekly_kpi_all_weeks_job(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    m = _m(spark, folder)
    return r.weekly_kpi_all_weeks(m.exercise_daily_categorized, m.subjects, as_of)


def week_compare_all_weeks_job(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    m = _m(spark, folder)
    return r.week_compare_all_weeks(m.exercise_daily_categorized, m.acwr_daily, m.subjects, as_of)


def acwr_recent_job(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    return r.acwr_recent(_m(spark, folder).acwr_daily, as_of)


def acwr_chart_bounds_job(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    m = _m(spark, folder)
    return r.acwr_chart_bounds(m.acwr_daily, m.subjects, as_of)


def load_recent_job(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    return r.load_recent(_m(spark, folder).acwr_daily, as_of)


def daily_exercise_recent_job(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    return r.daily_exercise_recent(_m(spark, folder).exercise_daily, as_of)


def steps_recent_job(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    return r.steps_recent(_m(spark, folder).steps_daily, as_of)


def strength_last30_job(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    m = _m(spark, folder)
    return r.strength_last30(m.strength_daily, m.subjects, as_of)


def strength_weekly_recent_job(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    return r.strength_weekly_recent(_m(spark, folder).strength_weekly, as_of)


def strength_daily_recent_job(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    return r.strength_daily_recent(_m(spark, folder).strength_daily, as_of)


def steps_weekly_job(spark: SparkSession, folder: str) -> DataFrame:
    return r.steps_weekly(_m(spark, folder).steps_daily)


def acwr_zone_days_job(spark: SparkSession, folder: str) -> DataFrame:
    return r.acwr_zone_days(_m(spark, folder).acwr_daily)


def step_goal_days_job(spark: SparkSession, folder: str) -> DataFrame:
    m = _m(spark, folder)
    return r.step_goal_days(m.steps_daily, m.subjects)


def acwr_bounds_dow_job(spark: SparkSession, folder: str, week_a=WEEK_A, week_b=WEEK_B) -> DataFrame:
    """Upper chart bound over the two compared weeks' daily ratios per subject (a missing ratio counts as 0)."""
    m = _m(spark, folder)
    return r.acwr_bounds_in_week(r.dow_acwr(m.acwr_daily, m.subjects, week_a, week_b))


def steps_daily_goal_job(spark: SparkSession, folder: str) -> DataFrame:
    """Daily steps per subject with the subject's goal and whether the day met it."""
    m = _m(spark, folder)
    return r.steps_daily_goal(m.steps_daily, m.subjects)


def steps_goal_streak_job(spark: SparkSession, folder: str) -> DataFrame:
    m = _m(spark, folder)
    return r.steps_goal_streak(m.steps_daily, m.subjects)


def monthly_load_job(spark: SparkSession, folder: str) -> DataFrame:
    return r.monthly_load(_m(spark, folder).acwr_daily)

"""Jobs that stage the raw feeds and build the ten marts."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from loadwise.operators.quality import require_not_null, require_unique
from loadwise.plans.build import MartSet
from loadwise.session import new_location
from loadwise.sources.marts_io import write_mart
from loadwise.sources.tables import Tables

log = logging.getLogger(__name__)


def _marts(spark: SparkSession, folder: str) -> MartSet:
    return MartSet.from_tables(Tables(spark, folder))


def stage_exercise_job(spark: SparkSession, folder: str) -> DataFrame:
    """Newest version of each exercise point, typed."""
    return _marts(spark, folder).stg_exercise


def stage_steps_job(spark: SparkSession, folder: str) -> DataFrame:
    """Primary-platform step intervals, one per start-time text, typed."""
    return _marts(spark, folder).stg_steps


def stage_azm_job(spark: SparkSession, folder: str) -> DataFrame:
    """One zone-minutes point per start-time text and zone, typed."""
    return _marts(spark, folder).stg_azm


def _daily(name: str):
    def job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
        mart = _marts(spark, folder).mart(name)
        return write_mart(mart, out or new_location(spark, name), partition_by="activity_date")

    job.__name__ = f"{name}_job"
    job.__doc__ = f"Build the daily mart ``{name}`` and write it partitioned by activity date."
    return job


exercise_daily_job = _daily("exercise_daily")
exercise_daily_categorized_job = _daily("exercise_daily_categorized")
load_daily_job = _daily("load_daily")
strength_daily_job = _daily("strength_daily")


def steps_daily_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Build the daily mart ``steps_daily``, partitioned by activity date; a build without rows never replaces ``out``."""
    staged = write_mart(_marts(spark, folder).steps_daily, new_location(spark, "steps_daily"), "activity_date")
    if staged.isEmpty():
        log.error("the daily steps mart has no rows and was not published")
        return staged
    return write_mart(staged, out, "activity_date") if out else staged


def exercise_weekly_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Rebuild the Monday-week exercise mart in full."""
    return write_mart(_marts(spark, folder).exercise_weekly, out or new_location(spark, "exercise_weekly"))


def exercise_monthly_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Rebuild the monthly exercise mart in full."""
    return write_mart(_marts(spark, folder).exercise_monthly, out or new_location(spark, "exercise_monthly"))


def _audited(mart: DataFrame, name: str, filled: list[str], grain: str | None, out: str | None) -> DataFrame:
    """Write ``mart`` aside, audit it there, and only then replace the table at ``out``."""
    staged = write_mart(mart, new_location(mart.sparkSession, name))
    require_not_null(staged, name, filled)
    if grain:
        require_unique(staged, name, ["subject_id"], grain)
    return write_mart(staged, out) if out else staged


def acwr_daily_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Rebuild the workload-ratio mart in full; a NULL or repeated grain stops publication."""
    return _audited(_marts(spark, folder).acwr_daily, "acwr_daily", ["subject_id", "d", "load"], "d", out)


def strength_weekly_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Rebuild the Sunday-week strength mart in full; a NULL or repeated grain stops publication."""
    return _audited(_marts(spark, folder).strength_weekly, "strength_weekly", ["subject_id", "week_start", "sessions"],
                    "week_start", out)


def strength_streak_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Rebuild the streak mart in full; a NULL streak stops publication."""
    return _audited(_marts(spark, folder).strength_streak, "strength_streak",
                    ["subject_id", "current_streak_weeks", "best_streak_weeks"], None, out)

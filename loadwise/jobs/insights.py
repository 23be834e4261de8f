"""Jobs that check what arrived, explain the load and look ahead."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwise.functions.payloads import FEEDS
from loadwise.jobs import AS_OF
from loadwise.plans import ingest, insights, patterns
from loadwise.plans.build import MartSet
from loadwise.plans.reports import report_weeks
from loadwise.session import new_location
from loadwise.sources.marts_io import write_mart
from loadwise.sources.tables import Tables

log = logging.getLogger(__name__)

FORECAST_FROM = date(2026, 2, 18)


def arrival_delay_job(spark: SparkSession, folder: str) -> DataFrame:
    """How many days after their day points arrive, to choose how many days each run fetches again."""
    tables = Tables(spark, folder)
    return insights.arrival_delay({feed: tables.raw(feed) for feed in FEEDS})


def landing_check_job(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every successful fetch by its pages; pages of fetches that may not be applied are set aside."""
    tables = Tables(spark, folder)
    checked = write_mart(ingest.landing_check(tables.fetch_log, tables.api_pages), new_location(spark, "landing-check"))
    refused = checked.where(~F.col("verdict").isin(*ingest.USABLE))
    aside = new_location(spark, "pages-set-aside")
    write_mart(tables.api_pages.join(refused.select("fetch_id", "verdict"), "fetch_id"), aside)
    for r in refused.groupBy("verdict").count().collect():
        log.warning("%d fetches are %s; their pages are in %s", r[1], r.verdict, aside)
    return checked


def load_by_activity_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each subject's daily load by the category of session that caused it."""
    m = MartSet.from_tables(Tables(spark, folder))
    return insights.load_by_activity(m.stg_azm, m.stg_exercise)


def second_platform_steps_job(spark: SparkSession, folder: str) -> DataFrame:
    """Walks that only another platform recorded, which the daily steps leave out."""
    m = MartSet.from_tables(Tables(spark, folder))
    return insights.second_platform_steps(m.steps_raw, m.stg_steps)


def load_forecast_job(spark: SparkSession, folder: str, as_of: date = FORECAST_FROM) -> DataFrame:
    """Expected load and workload ratio for the week after ``as_of``, from the points known by then."""
    tables = Tables(spark, folder)
    return insights.load_forecast(insights.known_by({feed: tables.raw(feed) for feed in FEEDS}, as_of).acwr_daily, as_of)


def overlapping_sessions_job(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions recorded twice or at the same time, whose minutes the daily totals count twice."""
    return patterns.overlapping_sessions(MartSet.from_tables(Tables(spark, folder)).stg_exercise)


def overload_episodes_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each subject's stretches of overload and what caused them."""
    m = MartSet.from_tables(Tables(spark, folder))
    return patterns.overload_episodes(m.acwr_daily, insights.load_by_activity(m.stg_azm, m.stg_exercise))


def activity_labels_job(spark: SparkSession, folder: str) -> DataFrame:
    """One label for all spellings of an activity name, so that a chart shows one series for them."""
    return patterns.activity_labels(MartSet.from_tables(Tables(spark, folder)).stg_exercise)


def cohort_standing_job(spark: SparkSession, folder: str, as_of: date = AS_OF) -> DataFrame:
    """Where each subject stands among all active subjects in every report week."""
    m = MartSet.from_tables(Tables(spark, folder))
    return patterns.cohort_standing(m.exercise_daily, m.acwr_daily, m.steps_daily, [week for week, _ in report_weeks(as_of)])

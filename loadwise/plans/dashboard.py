"""The dashboard: every page's table, computed from written marts and published as one set.

Pages never read the raw feeds. A build writes the ten marts, then each page's
full table beside them, and is published in one step when all of it is there,
so readers see the tables of one build and nothing of the one before.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadwise.plans import reports as r
from loadwise.plans.build import DerivedMarts, MartSet
from loadwise.plans.daily import Build, Warehouse, write_marts
from loadwise.sources.marts_io import write_mart

# Page tables are small next to the marts; several at a time keep a cluster busy.
WRITERS = 4


def page_tables(m: MartSet, as_of: date) -> dict[str, DataFrame]:
    """Every page's table as of a run date: the week board, the comparison with the week before, and trailing views."""
    week, before = r.default_weeks(as_of)
    return {
        "week_kpi": r.week_kpi(m.exercise_daily_categorized, m.subjects, week),
        "week_load": r.week_load(m.acwr_daily, m.subjects, week),
        "daily_categorized_grid": r.daily_categorized_grid(m.exercise_daily_categorized, m.subjects, week),
        "daily_load_grid": r.daily_load_grid(m.load_daily, m.subjects, week),
        "acwr_in_week": r.acwr_in_week(m.acwr_daily, m.subjects, week),
        "daily_table": r.daily_table(m.exercise_daily_categorized, m.acwr_daily, m.subjects, week),
        "kpi_compare": r.kpi_compare(m.exercise_daily_categorized, m.acwr_daily, m.subjects, week, before),
        "dow_exercise": r.dow_exercise(m.exercise_daily_categorized, m.subjects, week, before),
        "dow_load": r.dow_load(m.load_daily, m.subjects, week, before),
        "dow_acwr": r.dow_acwr(m.acwr_daily, m.subjects, week, before),
        "acwr_recent": r.acwr_recent(m.acwr_daily, as_of),
        "acwr_chart_bounds": r.acwr_chart_bounds(m.acwr_daily, m.subjects, as_of),
        "load_recent": r.load_recent(m.acwr_daily, as_of),
        "daily_exercise_recent": r.daily_exercise_recent(m.exercise_daily, as_of),
        "exercise_weekly": m.exercise_weekly,
        "exercise_monthly": m.exercise_monthly,
        "steps_recent": r.steps_recent(m.steps_daily, as_of),
        "steps_weekly": r.steps_weekly(m.steps_daily),
        "strength_streak": m.strength_streak,
        "strength_last30": r.strength_last30(m.strength_daily, m.subjects, as_of),
        "strength_weekly_recent": r.strength_weekly_recent(m.strength_weekly, as_of),
        "strength_daily_recent": r.strength_daily_recent(m.strength_daily, as_of),
    }


def page_path(build: Build, name: str) -> str:
    return build.table_path(f"page_{name}")


def rows_per_subject(tables: dict[str, DataFrame], subjects: DataFrame) -> DataFrame:
    """How many rows each table has for each subject, 0 when none: ``subject_id, report, row_count``."""
    counted = subjects.select("subject_id", F.explode(F.array(*[F.lit(name) for name in tables])).alias("report"), F.lit(0).alias("n"))
    for name, table in tables.items():
        counted = counted.unionByName(table.select("subject_id", F.lit(name).alias("report"), F.lit(1).alias("n")))
    totals = counted.groupBy("subject_id", "report").agg(F.sum("n").alias("row_count"), F.min("n").alias("least"))
    return totals.where("least = 0").drop("least")  # rows of people who are no subjects (any more) have no 0


def build_dashboard(fresh: MartSet, subjects: DataFrame, warehouse: Warehouse, as_of: date) -> dict[str, DataFrame]:
    """Write the marts and every page's table to a new build, publish it, and return the page tables as stored."""
    build = warehouse.new_build()
    stored = DerivedMarts(write_marts(build, fresh, subjects), subjects)
    tables = page_tables(stored, as_of)
    with ThreadPoolExecutor(WRITERS) as pool:
        written = dict(zip(tables, pool.map(lambda name: write_mart(tables[name], page_path(build, name)), tables)))
    build.mark(Warehouse.COMPLETE)
    build.mark(Warehouse.PUBLISHED)
    return written

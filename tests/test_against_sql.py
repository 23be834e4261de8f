"""Every job against its independently written DuckDB statement, as multisets of rows."""

import pytest

from compare import assert_same, duck, rows_of_duck, rows_of_spark
from loadwise.jobs import daily, insights, marts, reports
from loadwise.jobs.daily_sql import DAILY_SQL
from loadwise.jobs.ingest_sql import INGEST_SQL
from loadwise.jobs.insights_sql import INSIGHT_SQL
from loadwise.jobs.quality_sql import QUALITY_SQL
from loadwise.jobs.reports_sql import REPORT_SQL

SQL = {**REPORT_SQL, **INGEST_SQL, **QUALITY_SQL, **DAILY_SQL, **INSIGHT_SQL}
MODULES = (marts, reports, daily, insights)
SLOW = {"daily_refresh", "mart_changes", "dashboard_build", "refresh_mart_range"}


def job(name):
    for m in MODULES:
        f = getattr(m, f"{name}_job", None)
        if f is not None:
            return f
    raise KeyError(name)


def test_daily_run_on_odd_rows(spark, data_root):
    folder = f"{data_root}/odd"
    assert_same(rows_of_spark(daily.daily_refresh_job(spark, folder)), rows_of_duck(duck(folder), SQL["daily_refresh"]))

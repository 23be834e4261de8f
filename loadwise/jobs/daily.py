"""Jobs over the whole chain: range refresh, whole-mart extracts, and the daily run."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwise.jobs import AS_OF
from loadwise.jobs.ingest import REQUIRED_DAY, RUN_END, apply_to_store, batch_after, feeds_by_name, load_raw_store
from loadwise.plans.build import ALL_MARTS, DAILY_MARTS, DerivedMarts, MartSet
from loadwise.plans.changes import update_marts
from loadwise.plans.daily import Warehouse, build_all, daily_run
from loadwise.plans.dashboard import build_dashboard, rows_per_subject
from loadwise.session import new_location
from loadwise.sources.marts_io import read_back, refresh_range, write_mart
from loadwise.sources.tables import Tables


def refresh_mart_range_job(spark: SparkSession, folder: str, start=date(2026, 2, 20), end=date(2026, 2, 28)) -> DataFrame:
    """Rebuild the daily steps mart, then refresh the inclusive range ``[start, end]`` after the newest batch."""
    tables = Tables(spark, folder)
    path = new_location(spark, "steps_daily")
    old = write_mart(MartSet.from_tables(tables).steps_daily, path, "activity_date")
    after = feeds_by_name(batch_after(spark, folder, RUN_END).feeds)
    fresh = MartSet(after["exercise"], after["steps"], after["active_zone_minutes"]).steps_daily
    refresh_range(path, fresh, "activity_date", start, end)
    return read_back(spark, path, old)


def export_marts_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write every mart in full to its own folder and return each extract's row count.

    With ``out``, the extracts take the place of those exported there before, all ten at once:
    ``Warehouse(spark, out).published()`` is always one whole export.
    """
    tables = Tables(spark, folder)
    export = Warehouse(spark, out or new_location(spark, "extracts")).new_build()
    fresh = MartSet.from_tables(tables).persist_staging()
    written = {name: write_mart(fresh.mart(name), export.table_path(name)) for name in DAILY_MARTS}
    fresh.unpersist_staging()
    derived = DerivedMarts(written, tables.subjects)
    for name in ALL_MARTS:
        if name not in written:
            written[name] = write_mart(derived.mart(name), export.table_path(name))
    export.mark(Warehouse.PUBLISHED)
    counts = [written[name].agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("mart"), "row_count")
              for name in ALL_MARTS]
    total = counts[0]
    for c in counts[1:]:
        total = total.unionByName(c)
    return total


def dashboard_build_job(spark: SparkSession, folder: str, as_of: date = AS_OF, out: str | None = None) -> DataFrame:
    """Build all marts and every dashboard page's table, and return how many rows each subject has on each page.

    With ``out``, the tables take the place of those built there before, all at once.
    """
    tables = Tables(spark, folder)
    pages = build_dashboard(MartSet.from_tables(tables), tables.subjects, Warehouse(spark, out or new_location(spark, "dashboard")), as_of)
    return rows_per_subject(pages, tables.subjects)


def daily_refresh_job(spark: SparkSession, folder: str, run_end=RUN_END, expected_date=REQUIRED_DAY) -> DataFrame:
    """The daily run over marts already built from the given raw feeds; returns the ratio mart after it."""
    tables = Tables(spark, folder)
    store = load_raw_store(spark, folder)
    warehouse = Warehouse(spark, new_location(spark, "warehouse"))
    build_all(store, tables.subjects, warehouse)
    report = daily_run(store, warehouse, tables.subjects, tables.fetch_log, tables.api_pages, run_end,
                       expected_date, apply_to_store)
    return report.marts["acwr_daily"]


def mart_changes_job(spark: SparkSession, folder: str, run_end=RUN_END) -> DataFrame:
    """Update marts built from the given raw feeds by the newest batch's changes, and count the changed rows per subject."""
    tables = Tables(spark, folder)
    store = load_raw_store(spark, folder)
    warehouse = Warehouse(spark, new_location(spark, "warehouse"))
    build_all(store, tables.subjects, warehouse)
    return update_marts(store, warehouse, tables.subjects, tables.fetch_log, tables.api_pages, run_end, apply_to_store)

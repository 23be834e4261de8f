"""Bringing published marts up to date by the rows a batch changes, and handing those rows on.

Only subjects whose raw rows changed are computed again. Their new mart rows are
compared with the published ones, and the difference is both the update and a
table of its own, from which dashboards and exports can follow without reading
whole marts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadwise.plans import ingest
from loadwise.plans.build import ALL_MARTS, DAILY_MARTS, MartSet
from loadwise.plans.daily import Build, Warehouse, store_marts
from loadwise.session import new_location
from loadwise.sources.files import path_exists
from loadwise.sources.raw_store import RawStore

# The date by which each mart's rows are ordered; the streak mart has none.
MART_DAY = {name: "activity_date" for name in DAILY_MARTS} | {
    "exercise_weekly": "week_start", "exercise_monthly": "month_start", "acwr_daily": "d", "strength_weekly": "week_start"}
CHANGING = "changing_subjects"


def compared(old: DataFrame, new: DataFrame) -> DataFrame:
    """The distinct rows of both, with how often each ``was`` in the old and is ``now`` in the new table.

    Rows are compared on all columns, NULL equal to NULL. Sums of doubles in the
    marts do not depend on row order, so equal inputs give equal values.
    """
    columns = new.columns
    both = old.select(*columns, F.lit(1).alias("was"), F.lit(0).alias("now")).unionByName(
        new.select(*columns, F.lit(0).alias("was"), F.lit(1).alias("now")))
    return both.groupBy(*columns).agg(F.sum("was").alias("was"), F.sum("now").alias("now"))


def of_subjects(rows: DataFrame, subjects: DataFrame, how: str = "left_semi") -> DataFrame:
    return rows.join(subjects, "subject_id", how)


def left_by_stopped_runs(warehouse: Warehouse) -> DataFrame | None:
    """Subjects that runs after the newest complete build meant to change, but whose marts they did not finish."""
    left = None
    for build in warehouse.after_complete():
        if path_exists(build.spark, f"{build.table_path(CHANGING)}/_SUCCESS"):
            rows = build.spark.read.schema("subject_id bigint").parquet(build.table_path(CHANGING))
            left = rows if left is None else left.unionByName(rows)
    return left


def read_changes(build: Build, mart: str) -> DataFrame:
    """The rows that a build's batch removed from a mart (``was > now``) and added to it (``now > was``)."""
    return build.spark.read.parquet(build.table_path(f"compared_{mart}")).where("was <> now")


def update_marts(store: RawStore, warehouse: Warehouse, subjects: DataFrame, fetch_log: DataFrame, api_pages: DataFrame,
                 run_end, apply) -> DataFrame:
    """Apply a batch to the store and publish a build that differs from the last one by the batch's changes.

    ``apply`` is called as ``apply(store, fetch_log, api_pages, run_end, report_path=path)``
    and reports the changed raw rows per subject there. The subjects a batch may
    change are noted before that, so that a run that stops half-way leaves them to
    the next one. Returns, per mart and subject with a difference, the
    rows removed and added and the first date among them.
    """
    spark = store.spark
    last, stopped = warehouse.newest(Warehouse.COMPLETE), left_by_stopped_runs(warehouse)
    build = warehouse.new_build()
    outcomes = ingest.fetch_outcomes(ingest.without_faulty(fetch_log, api_pages), run_end)
    build.write(CHANGING, ingest.replaced_days(outcomes).select("subject_id").distinct())
    report = new_location(spark, "batch-changes")
    apply(store, fetch_log, api_pages, run_end, report_path=report)
    changed = spark.read.parquet(report).select("subject_id")
    changed = build.write("changed_subjects", (changed if stopped is None else changed.unionByName(stopped)).distinct())

    whole = store_marts(store, subjects)
    fresh = MartSet(*(of_subjects(x, changed) for x in (whole.exercise_raw, whole.steps_raw, whole.azm_raw, subjects))).persist_staging()
    totals = None
    for name in ALL_MARTS:
        new = fresh.mart(name)
        old = last.read(name, new)
        rows = build.write(f"compared_{name}", compared(of_subjects(old, changed), new))
        build.write(name, of_subjects(old, changed, "left_anti").unionByName(rows.where("now > 0").select(*new.columns)))
        differing = read_changes(build, name)
        day = F.min(MART_DAY[name]) if name in MART_DAY else F.lit(None).cast("date")
        part = differing.groupBy("subject_id").agg(
            F.sum(F.greatest(F.col("was") - F.col("now"), F.lit(0))).alias("removed_rows"),
            F.sum(F.greatest(F.col("now") - F.col("was"), F.lit(0))).alias("added_rows"), day.alias("first_date"))
        part = part.select(F.lit(name).alias("mart"), "subject_id", "removed_rows", "added_rows", "first_date")
        totals = part if totals is None else totals.unionByName(part)
    fresh.unpersist_staging()
    build.mark(Warehouse.COMPLETE)
    build.mark(Warehouse.PUBLISHED)
    return totals

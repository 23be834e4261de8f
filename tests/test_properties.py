"""Laws the jobs must keep, checked on the smallest landed tables."""

import pytest
from pyspark.sql import functions as F

from compare import assert_same, rows_of_spark
from loadwise.jobs import AS_OF
from loadwise.plans.build import MartSet
from loadwise.plans.daily import Warehouse
from loadwise.plans.dashboard import build_dashboard, page_path, rows_per_subject
from loadwise.session import new_location
from loadwise.sources.tables import Tables


def test_keyed_run_equals_each_subject_alone(spark, data_root):
    t = Tables(spark, f"{data_root}/sf0.01")
    whole = MartSet.from_tables(t).acwr_daily
    ids = [r.subject_id for r in t.subjects.select("subject_id").limit(3).collect()]
    for sid in ids:
        alone = MartSet(*(t.raw(f).where(F.col("subject_id") == sid) for f in ("exercise", "steps", "active_zone_minutes")),
                        t.subjects.where(F.col("subject_id") == sid)).acwr_daily
        assert_same(rows_of_spark(alone), rows_of_spark(whole.where(F.col("subject_id") == sid)))


def test_period_totals_equal_daily_totals_and_streaks_are_bounded(spark, data_root):
    m = MartSet.from_tables(Tables(spark, f"{data_root}/sf0.01"))
    key = ["subject_id", "activity_name"]
    daily = m.exercise_daily.groupBy(*key).agg(F.sum("duration_minutes").alias("m"))
    for period in (m.exercise_weekly, m.exercise_monthly):
        assert_same(rows_of_spark(period.groupBy(*key).agg(F.sum("duration_minutes").alias("m"))), rows_of_spark(daily))
    assert m.strength_streak.where("current_streak_weeks > best_streak_weeks").count() == 0
    steps = m.stg_steps.groupBy("subject_id").agg(F.sum("steps").alias("s"))
    assert_same(rows_of_spark(m.steps_daily.groupBy("subject_id").agg(F.sum("steps").alias("s"))), rows_of_spark(steps))


def test_ratio_mart_is_gap_free(spark, data_root):
    acwr = MartSet.from_tables(Tables(spark, f"{data_root}/sf0.01")).acwr_daily
    spans = acwr.groupBy("subject_id").agg(F.count("*").alias("n"), F.min("d").alias("lo"), F.max("d").alias("hi"))
    assert spans.where(F.col("n") != F.datediff("hi", "lo") + 1).count() == 0


def test_order_free_sum_ignores_row_order(spark):
    import math
    import random

    from loadwise.functions.numeric import order_free_sum

    # Made-up distances with six decimals, the shape the tracker reports; their
    # plain double sum changes in the last bits with the order of addition.
    rnd = random.Random(7)
    values = [round(rnd.uniform(0.1, 40.0), 6) for _ in range(400)]
    totals = set()
    for seed, parts in ((1, 1), (2, 3), (3, 8), (4, 16)):
        shuffled = values[:]
        random.Random(seed).shuffle(shuffled)
        df = spark.createDataFrame([(v,) for v in shuffled], "x double").repartition(parts)
        totals.add(df.agg(order_free_sum(F.col("x")).alias("s")).first().s)
    assert len(totals) == 1
    assert math.isclose(totals.pop(), math.fsum(values), rel_tol=1e-15)

    def total(rows):
        return spark.createDataFrame(rows, "x double").agg(order_free_sum(F.col("x")).alias("s")).first().s

    assert total([(None,), (None,)]) is None
    assert total([(1.5,), (None,), (2.25,)]) == 3.75
    assert total([(1e30,), (1.0,)]) == 1e30  # beyond the decimal range: plain double sum
    assert math.isnan(total([(float("nan"),), (1.0,)]))


def test_rows_without_a_stored_start_date_are_still_found(spark):
    import datetime as dt

    from loadwise.plans.daily import rows_starting_on

    # Made-up step points; the second was stored without its start date.
    on_day = '{"steps": {"interval": {"startTime": "2026-02-27T16:30:00Z"}}}'
    other = '{"steps": {"interval": {"startTime": "2026-02-20T01:00:00Z"}}}'
    no_start = '{"steps": {"count": "5"}}'
    day = dt.date(2026, 2, 28)  # 16:30 UTC on the 27th is the 28th in Tokyo
    rows = spark.createDataFrame(
        [(1, "a", on_day, day), (2, "b", on_day, None), (3, "c", other, dt.date(2026, 2, 20)), (4, "d", no_start, None)],
        "subject_id bigint, name string, raw string, start_date date")
    found = sorted(r.subject_id for r in rows_starting_on(rows, "steps", [day]).collect())
    assert found == [1, 2]


def test_a_second_dashboard_leaves_nothing_of_the_first(spark, data_root):
    t, out = Tables(spark, f"{data_root}/sf0.001"), new_location(spark, "dashboard")
    warehouse = Warehouse(spark, out)
    build_dashboard(MartSet.from_tables(t), t.subjects, warehouse, AS_OF)
    some = t.subjects.limit(1)
    counts = rows_per_subject(build_dashboard(MartSet.from_tables(t), some, warehouse, AS_OF), some)
    assert counts.count() == 22
    week = spark.read.parquet(page_path(Warehouse(spark, out).published(), "week_kpi"))
    assert week.count() == 1 and t.subjects.count() > 1

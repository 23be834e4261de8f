"""Hand-worked cases for edges the landed tables may not reach. All rows are made up for the tests."""

from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from loadwise.functions.numeric import order_free_sum
from loadwise.plans import insights, marts, reports, staging

D0 = date(2026, 1, 1)
LOAD = "subject_id bigint, activity_date date, load bigint"
STEPS = "subject_id bigint, activity_date date, steps bigint"
EXD = "subject_id bigint, activity_date date, activity_name string, duration_minutes bigint, distance_km double, calories_kcal double"


def acwr_of(spark, loads, steps_days=()):
    load = spark.createDataFrame([(1, D0 + timedelta(days=i), v) for i, v in loads], LOAD)
    steps = spark.createDataFrame([(1, D0 + timedelta(days=i), 100) for i in steps_days], STEPS)
    ex = spark.createDataFrame([], EXD)
    return {r.d: r for r in marts.acwr_daily(load, steps, ex).collect()}


def test_ratio_warms_up_for_28_days(spark):
    rows = acwr_of(spark, [(i, 10) for i in range(21)] + [(i, 20) for i in range(21, 28)])
    assert all(rows[D0 + timedelta(days=i)].acwr is None for i in range(27))
    day28 = rows[D0 + timedelta(days=27)]
    assert (day28.acute_7d, day28.chronic_28d, day28.acwr) == (20.0, 12.5, 1.6)


def test_marts_of_one_person_need_no_key(spark):
    days = [(D0 + timedelta(days=i), 10 + i) for i in range(30)]
    load = spark.createDataFrame(days, "activity_date date, load bigint")
    steps, ex = (spark.createDataFrame([(1, D0)], schema).drop("subject_id") for schema in ("subject_id bigint, activity_date date",) * 2)
    alone = marts.acwr_daily(load, steps, ex, keys=[]).orderBy("d").collect()
    assert [tuple(r) for r in alone] == [tuple(r)[1:] for r in sorted(acwr_of(spark, enumerate(x for _, x in days)).values(), key=lambda r: r.d)]
    strength = spark.createDataFrame([(D0, 3, 90, 5.0, 1)], "activity_date date, session_count bigint, duration_minutes bigint, calories_kcal double, active_zone_minutes bigint")
    assert [(r.sessions, r.meets_target) for r in marts.strength_weekly(strength, ex, keys=[]).collect()] == [(3, True)]


@pytest.mark.parametrize("values,total", [
    ([0.1] * 10, 1.0), ([1e26, 0.1, 0.2, 0.3], 1e26), ([float("nan"), 1.0], float("nan")), ([float("inf"), 1.0], float("inf")),
    ([None, None], None), ([None, 2.5], 2.5), ([-1e15, 1e15, 0.1, 0.2], 0.3), ([9e13] * 20, 1.8e15),
])
def test_sums_do_not_depend_on_order(spark, values, total):
    rows = spark.createDataFrame([(x,) for x in values], "x double")
    assert repr(rows.agg(order_free_sum(F.col("x"))).first()[0]) == repr(total)


def test_missing_load_is_zero_and_calendar_spans_all_marts(spark):
    rows = acwr_of(spark, [(0, 28)], steps_days=[28])
    assert len(rows) == 29
    assert rows[D0 + timedelta(days=1)].acute_7d == 14.0 and rows[D0 + timedelta(days=1)].chronic_28d == 14.0
    assert rows[D0 + timedelta(days=27)].acwr == 0.0
    assert rows[D0 + timedelta(days=28)].acwr is None


def test_empty_inputs_give_no_ratio_rows(spark):
    assert acwr_of(spark, []) == {}


@pytest.mark.parametrize("sessions,expected", [
    ([3, 4, 3, 0, 3, 3], (2, 3)), ([3, 3, 2], (0, 2)), ([1, 2], (0, 0)), ([], (0, 0)),
])
def test_streaks(spark, sessions, expected):
    weekly = spark.createDataFrame(
        [(1, D0 + timedelta(days=7 * i), s, s >= 3) for i, s in enumerate(sessions)],
        "subject_id bigint, week_start date, sessions bigint, meets_target boolean")
    subjects = spark.createDataFrame([(1,)], "subject_id bigint")
    r = marts.strength_streak(weekly, subjects).collect()[0]
    assert (r.current_streak_weeks, r.best_streak_weeks) == expected


STG = ("subject_id bigint, name string, start_time timestamp, end_time timestamp, exercise_type string, "
       "activity_name string, active_duration_sec double, calories_kcal double, distance_mm double, distance_km double, "
       "steps bigint, active_zone_minutes bigint, notes string, source_app string")


def session(i, start, seconds, kind="STRENGTH_TRAINING", name="Weights", azm=None, active=None):
    return (1, f"p{i}", start, start + timedelta(seconds=seconds), kind, name, active, 100.0, None, None, None, azm,
            None, None)


def utc(*a):
    return datetime(*a, tzinfo=timezone.utc)


def test_strength_weeks_are_zero_filled_to_the_last_exercise(spark):
    sunday = utc(2026, 4, 5, 1)  # 10:00 in Tokyo on Sunday 5 April
    rows = [session(i, sunday + timedelta(minutes=60 * i), 1800) for i in range(3)]
    rows.append(session(9, utc(2026, 4, 20, 1), 1800, kind="WALKING", name="Walk"))
    stg = spark.createDataFrame(rows, STG)
    weekly = marts.strength_weekly(marts.strength_daily(stg), marts.exercise_daily(stg)).orderBy("week_start").collect()
    assert [(r.week_start, r.sessions) for r in weekly] == [
        (date(2026, 4, 5), 3), (date(2026, 4, 12), 0), (date(2026, 4, 19), 0)]
    assert weekly[0].active_days == 1 and weekly[0].meets_target


@pytest.mark.parametrize("azm,active,expected", [
    (15, 1800.0, marts.POWER_WALK), (14, 1800.0, marts.WALK), (1, 0.0, marts.POWER_WALK),
    (None, 1800.0, marts.WALK), (5, None, marts.WALK),
])
def test_walk_categories(spark, azm, active, expected):
    stg = spark.createDataFrame([session(1, utc(2026, 4, 1, 1), 1800, "WALKING", "Walk", azm, active)], STG)
    assert marts.exercise_daily_categorized(stg).collect()[0].category == expected


def test_minutes_truncate_per_session(spark):
    start = utc(2026, 4, 1, 1)
    stg = spark.createDataFrame([session(1, start, 90), session(2, start + timedelta(hours=1), 90)], STG)
    assert marts.exercise_daily(stg).collect()[0].duration_minutes == 2


def test_local_dates_and_week_starts(spark):
    stg = spark.createDataFrame([
        session(1, utc(2026, 4, 1, 14, 59, 59), 60), session(2, utc(2026, 4, 1, 15, 0, 0), 60)], STG)
    assert sorted(r.activity_date for r in marts.exercise_daily(stg).collect()) == [date(2026, 4, 1), date(2026, 4, 2)]
    from loadwise.functions.dates import week_start_monday, week_start_sunday
    r = spark.range(1).select(week_start_monday(F.lit(date(2026, 4, 5))).alias("m"),
                              week_start_sunday(F.lit(date(2026, 4, 5))).alias("s")).collect()[0]
    assert (r.m, r.s) == (date(2026, 3, 30), date(2026, 4, 5))


RAW = "subject_id bigint, name string, raw string"


def test_staging_dedup(spark):
    older = '{"exercise":{"updateTime":"2026-04-01T10:00:00Z","displayName":"Old","interval":{"startTime":"2026-04-01T01:00:00Z"}}}'
    newer = '{"exercise":{"updateTime":"2026-04-02T10:00:00.5Z","displayName":"New","interval":{"startTime":"2026-04-03T01:00:00Z"}}}'
    undated = '{"exercise":{"displayName":"None","interval":{"startTime":"2026-04-01T01:00:00Z"}}}'
    ex = spark.createDataFrame([(1, "p", older), (1, "p", newer), (1, "p", undated), (1, "p", newer)], RAW)
    assert [r.activity_name for r in staging.stage_exercise(ex).collect()] == ["New"]

    def step(platform, start, count):
        return f'{{"dataSource":{{"platform":"{platform}"}},"steps":{{"count":"{count}","interval":{{"startTime":"{start}"}}}}}}'
    steps = spark.createDataFrame([
        (1, "a", step("FITBIT", "2026-04-01T01:00:00Z", 10)), (1, "a", step("FITBIT", "2026-04-01T01:00:00Z", 10)),
        (1, "b", step("HEALTH_CONNECT", "2026-04-01T01:00:00.004Z", 10))], RAW)
    assert [r.steps for r in staging.stage_steps(steps).collect()] == [10]

    def zone(z):
        return f'{{"activeZoneMinutes":{{"heartRateZone":"{z}","activeZoneMinutes":2,"interval":{{"startTime":"2026-04-01T01:00:00Z"}}}}}}'
    azm = spark.createDataFrame([(1, "z1", zone("CARDIO")), (1, "z2", zone("PEAK"))], RAW)
    assert sorted(r.heart_rate_zone for r in staging.stage_azm(azm).collect()) == ["CARDIO", "PEAK"]


FETCHED_PAGES = "page_id bigint, fetch_id bigint, subject_id bigint, feed string, day date, page_no int, body string"
LOG = "fetch_id bigint, subject_id bigint, feed string, day date, attempt int, http_status int"
STORED = RAW + ", civil_date date"
DAY = date(2026, 4, 9)


def one_fetch_each(spark, bodies):
    """A successful steps fetch of one day per subject; ``bodies`` lists each subject's numbered pages."""
    log = spark.createDataFrame([(i, i, "steps", DAY, 1, 200) for i in bodies], LOG)
    pages = [(10 * i + k, i, i, "steps", DAY, no, body) for i, numbered in bodies.items() for k, (no, body) in enumerate(numbered)]
    return log, spark.createDataFrame(pages, FETCHED_PAGES)


def test_report_weeks():
    assert reports.report_weeks("2026-04-10")[0] == (date(2026, 4, 5), "2026-04-05 〜 04-11")
    assert reports.report_weeks("2026-04-12")[0][0] == date(2026, 4, 5)
    assert reports.report_weeks("2026-04-13")[0][0] == date(2026, 4, 12)
    assert len(reports.report_weeks("2026-04-13")) == 26


def freshness_feeds(spark, steps_rows, exercise_azm, azm_rows):
    day = "2026-04-09T03:00:00Z"
    st = f'{{"dataSource":{{"platform":"FITBIT"}},"steps":{{"interval":{{"startTime":"{day}"}}}}}}'
    ex = f'{{"exercise":{{"interval":{{"startTime":"{day}"}},"metricsSummary":{{"activeZoneMinutes":"{exercise_azm}"}}}}}}'
    az = f'{{"activeZoneMinutes":{{"interval":{{"startTime":"{day}"}}}}}}'
    return {
        "steps": spark.createDataFrame([(1, "s", st)] * steps_rows, RAW),
        "exercise": spark.createDataFrame([(1, "e", ex)] if exercise_azm else [], RAW),
        "active_zone_minutes": spark.createDataFrame([(1, "z", az)] * azm_rows, RAW),
    }


PAGES = "page_id bigint, subject_id bigint, feed string, day date, body string"


def test_goal_streak_breaks_at_missing_and_missed_days(spark):
    steps = spark.createDataFrame(
        [(1, D0, 9000), (1, D0 + timedelta(days=1), 8000), (1, D0 + timedelta(days=3), 8000), (2, D0, 9999), (3, D0, 10000)], STEPS)
    subjects = spark.createDataFrame([(1, 8000), (2, None), (3, None), (4, 1)], "subject_id bigint, step_goal bigint")
    rows = reports.steps_goal_streak(steps, subjects).collect()
    assert {r.subject_id: (r.current_streak_days, r.best_streak_days) for r in rows} == {1: (1, 2), 2: (0, 0), 3: (1, 1), 4: (0, 0)}


def test_monthly_load_averages_daily_ratios(spark):
    days = [(1, date(2026, 1, 31), 10, None), (1, date(2026, 2, 1), 4, 1.0), (1, date(2026, 2, 2), 0, 0.5)]
    rows = reports.monthly_load(spark.createDataFrame(days, "subject_id bigint, d date, load bigint, acwr double")).collect()
    assert {(r.month_start, r.load, r.avg_acwr) for r in rows} == {(date(2026, 1, 1), 10, None), (date(2026, 2, 1), 4, 0.75)}


def test_forecast_repeats_the_median_and_extends_the_calendar(spark):
    rows = [(1, D0 + timedelta(days=i), 14) for i in range(26)] + [(2, D0, 5)]
    ratios = spark.createDataFrame(rows, "subject_id bigint, d date, load bigint")
    out = {(r.subject_id, r.d): r for r in insights.load_forecast(ratios, D0 + timedelta(days=25)).collect()}
    assert len(out) == 14
    assert out[1, D0 + timedelta(days=26)].forecast_acwr is None
    assert (out[1, D0 + timedelta(days=27)].forecast_load, out[1, D0 + timedelta(days=27)].forecast_acwr) == (14.0, 1.0)
    assert out[2, D0 + timedelta(days=32)].forecast_load == 0.0

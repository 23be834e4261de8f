"""Questions about the feeds themselves: late points, doubtful pages, the sources of load, and what comes next."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadwise.functions.dates import local_date, to_instant
from loadwise.functions.numeric import ratio
from loadwise.functions.payloads import FEEDS, parse_once, point_civil_date, point_start_date
from loadwise.operators.dedup import keep_first
from loadwise.operators.timeseries import calendar, densify, trailing_mean
from loadwise.plans.build import MartSet
from loadwise.plans.marts import ACUTE_DAYS, CHRONIC_DAYS, exercise_category
from loadwise.plans.staging import PRIMARY_PLATFORM

SECOND = 1_000_000
# Spans of time, in microseconds, under which sessions are filed: 4 hours and up, each 64 times the last.
SPANS = tuple(4 * 3600 * SECOND * 64 ** k for k in range(5))
FORECAST_DAYS = 7


def arrival_delay(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Per feed and number of days between a point's civil date and its first arrival: points and the share arrived by then."""
    late = None
    for feed in FEEDS:
        points = feeds[feed].groupBy("subject_id", "raw").agg(F.min("loaded_at").alias("arrived"))
        days = F.datediff(local_date(F.col("arrived")), point_civil_date(F.col("raw"), feed))
        part = points.select(F.lit(feed).alias("feed"), days.alias("days_late"))
        late = part if late is None else late.unionByName(part)
    counts = late.groupBy("feed", "days_late").agg(F.count(F.lit(1)).alias("points"))
    dated = F.when(F.col("days_late").isNotNull(), F.col("points"))
    whole = Window.partitionBy("feed")
    so_far = F.sum(dated).over(whole.orderBy("days_late")) / F.sum(dated).over(whole)
    return counts.select("feed", "days_late", "points", F.when(F.col("days_late").isNotNull(), so_far).alias("share_arrived"))


def load_by_activity(stg_azm: DataFrame, stg_exercise: DataFrame) -> DataFrame:
    """Daily load per category of the session in which it arose; NULL for the rest of the day.

    Sessions are filed under the one or two spans of time they touch, of a
    length that fits them, so that a point meets only the sessions near it.
    """
    begin, end = F.unix_micros("start_time"), F.unix_micros("end_time")
    length = F.col("end") - F.col("begin")
    span = F.lit(SPANS[-1])
    for s in reversed(SPANS[:-1]):
        span = F.when(length <= s, F.lit(s)).otherwise(span)
    sessions = (
        stg_exercise.select(
            "subject_id", begin.alias("begin"), end.alias("end"), "name",
            exercise_category(F.col("exercise_type"), F.col("active_zone_minutes"), F.col("active_duration_sec")).alias("category"))
        .where(F.col("begin") < F.col("end")).withColumn("span", span)
        .withColumn("slot", F.explode(F.sequence(F.floor(F.col("begin") / F.col("span")), F.floor((F.col("end") - 1) / F.col("span")))))
    )
    points = stg_azm.where(F.col("start_time").isNotNull()).groupBy("subject_id", "start_time").agg(F.sum("value").alias("load"))
    filed = (
        points.withColumn("at", F.unix_micros("start_time")).withColumn("span", F.explode(F.array(*[F.lit(s) for s in SPANS])))
        .withColumn("slot", F.floor(F.col("at") / F.col("span")))
    )
    met = filed.join(sessions, ["subject_id", "span", "slot"], "left")
    inside = (F.col("begin") <= F.col("at")) & (F.col("at") < F.col("end"))
    rank = F.struct(-F.col("begin"), F.col("name").isNull(), F.col("name"), F.col("category"))
    owned = met.groupBy("subject_id", "start_time", "load").agg(F.min(F.when(inside, rank))["category"].alias("category"))
    return owned.groupBy("subject_id", local_date(F.col("start_time")).alias("activity_date"), "category").agg(F.sum("load").alias("load"))


def second_platform_steps(steps_raw: DataFrame, stg_steps: DataFrame) -> DataFrame:
    """Daily steps points of other platforms, and those that no primary point within a second repeats."""
    head = parse_once(F.col("raw"), "dataSource struct<platform string>, steps struct<count string, interval struct<startTime string>>")
    others = (
        steps_raw.select("subject_id", "raw", head)
        .select("subject_id", "raw", F.col("dataSource.platform").alias("platform"), F.col("steps.interval.startTime").alias("start_text"))
        .where(F.col("start_text").isNotNull() & ~F.col("platform").eqNullSafe(PRIMARY_PLATFORM))
    )
    once = keep_first(others, by=["subject_id", "platform", "start_text"], order=["raw"], columns=["raw"])
    at = F.unix_micros(to_instant(F.col("start_text")))
    count = F.get_json_object("raw", "$.steps.count").cast("bigint")
    points = once.select("subject_id", "platform", "start_text", at.alias("at"), count.alias("steps"))
    second = F.floor(F.col("at") / SECOND)
    # Points less than a second apart lie in the same second or in neighbouring ones.
    near = points.withColumn("second", F.explode_outer(F.when(F.col("at").isNotNull(), F.sequence(second - 1, second + 1))))
    primary = (
        stg_steps.where(F.col("start_time").isNotNull()).select("subject_id", F.unix_micros("start_time").alias("at"))
        .groupBy("subject_id", second.alias("second")).agg(F.min("at").alias("first"), F.max("at").alias("last"))
    )
    close = ((F.col("first").isNotNull() & (F.col("second") == second))
             | ((F.col("second") < second) & (F.col("last") > F.col("at") - SECOND))
             | ((F.col("second") > second) & (F.col("first") < F.col("at") + SECOND)))
    judged = near.join(primary, ["subject_id", "second"], "left").groupBy("subject_id", "platform", "start_text", "at", "steps").agg(
        F.max(F.coalesce(close, F.lit(False))).alias("matched"))
    alone = ~F.col("matched")
    day = local_date(F.timestamp_micros("at"))
    return judged.groupBy("subject_id", day.alias("activity_date"), "platform").agg(
        F.count(F.lit(1)).alias("points"), F.count_if(alone).alias("unmatched_points"),
        F.coalesce(F.sum(F.when(alone, F.col("steps"))), F.lit(0).cast("bigint")).alias("unmatched_steps"))


def known_by(feeds: Mapping[str, DataFrame], as_of: date) -> MartSet:
    """The marts over the points that start on ``as_of`` or earlier."""
    known = {feed: feeds[feed].where(point_start_date(F.col("raw"), feed) <= F.lit(as_of)) for feed in FEEDS}
    return MartSet(known["exercise"], known["steps"], known["active_zone_minutes"])


def expected_load() -> Column:
    """Median of the last ``CHRONIC_DAYS`` daily loads: it keeps the mean absolute error low."""
    return F.median("load")


def load_forecast(acwr_daily: DataFrame, as_of: date, days: int = FORECAST_DAYS) -> DataFrame:
    """Expected load on each of the ``days`` days after ``as_of``, and the workload ratio it leads to.

    ``acwr_daily`` may hold no date after ``as_of``. Days without a row count as 0.
    """
    keys = ["subject_id"]
    bounds = acwr_daily.groupBy(*keys).agg(F.min("d").alias("lo")).withColumn("hi", F.lit(as_of))
    past = densify(acwr_daily.select(*keys, "d", F.col("load").cast("double")), calendar(bounds, keys, "lo", "hi", "d"), keys, "d", {"load": 0.0})
    recent = past.where(F.col("d") > F.lit(as_of - timedelta(days=CHRONIC_DAYS)))
    coming = F.array(*[F.lit(as_of + timedelta(days=i)) for i in range(1, days + 1)])
    ahead = recent.groupBy(*keys).agg(expected_load().alias("load")).select(*keys, F.explode(coming).alias("d"), "load")
    position = F.row_number().over(Window.partitionBy(*keys).orderBy("d"))
    all_days = past.unionByName(ahead).select(
        *keys, "d", "load", trailing_mean("load", keys, "d", ACUTE_DAYS).alias("acute"),
        trailing_mean("load", keys, "d", CHRONIC_DAYS).alias("chronic"), position.alias("position"))
    return all_days.where(F.col("d") > F.lit(as_of)).select(
        *keys, "d", F.col("load").alias("forecast_load"),
        F.when(F.col("position") >= CHRONIC_DAYS, ratio(F.col("acute"), F.col("chronic"))).alias("forecast_acwr"))

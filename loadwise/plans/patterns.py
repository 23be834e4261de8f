"""Patterns in sessions and load: doubled sessions, overload, spellings of activities, standing among all subjects."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadwise import SUBJECT
from loadwise.functions.dates import week_start_sunday, whole_minutes
from loadwise.functions.names import plain_names
from loadwise.plans.marts import ACUTE_DAYS
from loadwise.plans.reports import acwr_zone


def overlapping_sessions(stg_exercise: DataFrame, keys: Sequence[str] = SUBJECT) -> DataFrame:
    """Clusters of two or more sessions linked by overlaps, with the minutes counted and the minutes covered.

    Sessions that only touch do not overlap. In order of their starts, a session
    opens a new cluster when all before it have ended.
    """
    keys = list(keys)
    before = Window.partitionBy(*keys).orderBy("start_time", "end_time").rowsBetween(Window.unboundedPreceding, -1)
    upto = Window.partitionBy(*keys).orderBy("start_time", "end_time").rowsBetween(Window.unboundedPreceding, 0)
    opens = F.coalesce(F.col("start_time") >= F.max("end_time").over(before), F.lit(True))
    sessions = stg_exercise.where("start_time < end_time").select(*keys, "start_time", "end_time", "source_app", opens.alias("opens"))
    clusters = sessions.withColumn("cluster", F.sum(F.col("opens").cast("bigint")).over(upto)).groupBy(*keys, "cluster").agg(
        F.min("start_time").alias("start_time"), F.max("end_time").alias("end_time"), F.count(F.lit(1)).alias("sessions"),
        F.count_distinct("source_app").alias("apps"), F.sum(whole_minutes(F.col("start_time"), F.col("end_time"))).alias("counted_minutes"))
    return clusters.where("sessions > 1").drop("cluster").withColumn(
        "covered_minutes", whole_minutes(F.col("start_time"), F.col("end_time")))


def overload_episodes(acwr_daily: DataFrame, load_by_activity: DataFrame, keys: Sequence[str] = SUBJECT) -> DataFrame:
    """Each run of consecutive days in overload: length, peak, load and the category that caused most of it.

    Causes reach back to the first day that the first ratio's short mean takes in.
    """
    keys = list(keys)
    # Within a run of consecutive dates, the date minus its place is the same.
    place = F.row_number().over(Window.partitionBy(*keys).orderBy("d"))
    high = acwr_daily.where(acwr_zone(F.col("acwr")) == "overload").select(*keys, "d", "acwr", F.date_sub("d", place).alias("run"))
    episodes = high.groupBy(*keys, "run").agg(
        F.min("d").alias("start_date"), F.max("d").alias("end_date"), F.count(F.lit(1)).alias("days"), F.max("acwr").alias("peak_acwr")).drop("run")
    days = episodes.select(*keys, "start_date", F.explode(F.sequence(F.date_sub("start_date", ACUTE_DAYS - 1), "end_date")).alias("d"))
    loads = days.join(acwr_daily.select(*keys, "d", "load"), [*keys, "d"]).groupBy(*keys, "start_date").agg(F.sum("load").alias("load"))
    causes = load_by_activity.select(*keys, F.col("activity_date").alias("d"), "category", F.coalesce("load", F.lit(0)).alias("part"))
    parts = days.join(causes, [*keys, "d"]).groupBy(*keys, "start_date", "category").agg(F.sum("part").alias("part"))
    most = F.min(F.struct(-F.col("part"), F.col("category").isNull().alias("outside"), "category", "part"))
    main = parts.groupBy(*keys, "start_date").agg(most.alias("main"))
    return episodes.join(loads, [*keys, "start_date"], "left").join(main, [*keys, "start_date"], "left").select(
        *keys, "start_date", "end_date", "days", "peak_acwr", "load", F.col("main.category").alias("main_category"), F.col("main.part").alias("main_load"))


def activity_labels(stg_exercise: DataFrame) -> DataFrame:
    """For every spelling of an activity name, the most frequent spelling of its group as label."""
    names = stg_exercise.where(F.col("activity_name").isNotNull()).groupBy("activity_name").agg(F.count(F.lit(1)).alias("sessions"))
    spelled = names.withColumn("plain", plain_names(F.col("activity_name")))
    groups = spelled.groupBy("plain").agg(
        F.min(F.struct(-F.col("sessions"), "activity_name"))["activity_name"].alias("label"), F.sum("sessions").alias("group_sessions"))
    return spelled.join(groups, "plain").select("activity_name", "label", "sessions", "group_sessions")


STANDINGS = ("exercise_min", "load", "steps")


def cohort_standing(exercise_daily: DataFrame, acwr_daily: DataFrame, steps_daily: DataFrame, weeks: Sequence[date]) -> DataFrame:
    """Each subject's sums per week, and the share of the week's other subjects with a smaller sum.

    A week's subjects are counted per sum first. The running count then goes over
    distinct sums, which the length of a week bounds, not over all subjects.
    """
    def part(mart: DataFrame, day: str, name: str, value: str) -> DataFrame:
        week = week_start_sunday(F.col(day))
        amounts = [(F.col(value) if x == name else F.lit(0)).cast("bigint").alias(x) for x in STANDINGS]
        return mart.where(week.isin(list(weeks))).select("subject_id", week.alias("week_start"), *amounts, F.lit(name == "load").alias("active"))

    sums = (
        part(exercise_daily, "activity_date", "exercise_min", "duration_minutes").unionByName(part(acwr_daily, "d", "load", "load"))
        .unionByName(part(steps_daily, "activity_date", "steps", "steps")).groupBy("subject_id", "week_start")
        .agg(*[F.coalesce(F.sum(x), F.lit(0)).alias(x) for x in STANDINGS], F.max("active").alias("active")).where("active").drop("active")
    )
    out = sums.join(sums.groupBy("week_start").agg(F.count(F.lit(1)).alias("cohort")), "week_start")
    smaller = Window.partitionBy("week_start").orderBy("value").rowsBetween(Window.unboundedPreceding, -1)
    for x in STANDINGS:
        counts = sums.groupBy("week_start", F.col(x).alias("value")).agg(F.count(F.lit(1)).alias("n"))
        below = counts.select("week_start", F.col("value").alias(x), F.coalesce(F.sum("n").over(smaller), F.lit(0)).alias(f"{x}_smaller"))
        out = out.join(below, ["week_start", x])
    shares = [F.try_divide(F.col(f"{x}_smaller"), F.col("cohort") - 1).alias(f"{x.removesuffix('_min')}_below") for x in STANDINGS]
    return out.select("subject_id", "week_start", "cohort", *STANDINGS, *shares)

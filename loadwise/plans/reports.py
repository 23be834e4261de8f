"""Report queries over the marts: week boards, two-week comparisons and trailing views.

Every report takes the marts as DataFrames and its dates as parameters, and
returns one frame for all subjects at once. Reports that promise a row per
subject (or a fixed grid per subject) start from ``subjects``, so subjects
without data still get their zero or NULL rows. Fixed grids (days, categories,
weeks) are generated per subject row with ``explode`` of a literal array, never
with a join, and mart rows are narrowed to the report's dates by literal
filters before they meet the grid.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadwise import SUBJECT
from loadwise.functions.dates import as_date, previous_sunday_week, trailing_start, week_start_monday
from loadwise.functions.numeric import order_free_sum, round_half_away
from loadwise.plans.marts import CATEGORIES, OTHER, POWER_WALK, STRENGTH, WALK

# Weekday labels from Sunday to Saturday.
WEEKDAY_LABELS = ("日", "月", "火", "水", "木", "金", "土")
# Labels of the two compared weeks.
WEEK_A_LABEL = "基準週 (A)"
WEEK_B_LABEL = "比較週 (B)"
# Chart bound of the workload ratio: headroom over the maximum, and its floor.
CHART_HEADROOM = 1.1
CHART_FLOOR = 1.7
DEFAULT_STEP_GOAL = 10000
REPORT_WEEKS = 26

# Measure columns per category, in report order.
CATEGORY_COLUMNS = (("walk", WALK), ("power_walk", POWER_WALK), ("strength", STRENGTH), ("other", OTHER))


# ---------------------------------------------------------------- week dimension

def report_weeks(as_of, n: int = REPORT_WEEKS) -> list[tuple[date, str]]:
    """The ``n`` Sunday weeks offered for a report run on ``as_of``, newest first, with labels.

    On a Sunday the newest week is the previous one. Labels read
    ``yyyy-MM-dd 〜 MM-dd`` (start and end of the week).
    """
    newest = previous_sunday_week(as_of)
    weeks = []
    for i in range(n):
        start = newest - timedelta(days=7 * i)
        end = start + timedelta(days=6)
        weeks.append((start, f"{start.isoformat()} 〜 {end.strftime('%m-%d')}"))
    return weeks


def default_weeks(as_of) -> tuple[date, date]:
    """Default compared weeks for ``as_of``: the newest report week and the one before it."""
    a = previous_sunday_week(as_of)
    return a, a - timedelta(days=7)


def _week_days(ws) -> list[date]:
    start = as_date(ws)
    return [start + timedelta(days=i) for i in range(7)]


def _in_week(col: Column, ws) -> Column:
    start = as_date(ws)
    return col.between(F.lit(start), F.lit(start + timedelta(days=6)))


def _in_any_week(col: Column, weeks: Sequence) -> Column:
    starts = sorted(as_date(w) for w in weeks)
    return col.between(F.lit(starts[0]), F.lit(starts[-1] + timedelta(days=6)))


def _weekday_label(d: Column) -> Column:
    return F.element_at(F.array(*[F.lit(x) for x in WEEKDAY_LABELS]), F.dayofweek(d))


def _subject_days(subjects: DataFrame, keys: Sequence[str], ws) -> DataFrame:
    return subjects.select(*keys, F.explode(F.array(*[F.lit(d) for d in _week_days(ws)])).alias("day"))


def _zero(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)


# ---------------------------------------------------------------- one-week board

def weekly_measures(categorized: DataFrame | None, acwr: DataFrame | None, subjects: DataFrame,
                    weeks: Sequence, keys: Sequence[str] = SUBJECT) -> DataFrame:
    """Per subject and week start in ``weeks``: category minutes, load and ratios, zero-filled.

    A week runs from its start to start + 6; weeks may overlap. Each mart row is
    assigned to every listed week containing its date by filtering a literal
    array of week starts (a range join against a small fixed list, done inside
    the task), then one aggregate per subject and week computes all measures.
    ``avg_acwr`` and ``latest_acwr`` (the ratio of the latest day with one) are
    rounded to 2 places. Either mart may be ``None`` to skip its measures.
    """
    keys = list(keys)
    week_list = F.array(*[F.lit(as_date(w)) for w in weeks])

    def weeks_of(d: Column) -> Column:
        return F.explode(F.filter(week_list, lambda w: (d >= w) & (d <= F.date_add(w, 6))))

    parts = []
    if categorized is not None:
        parts.append(categorized.where(_in_any_week(F.col("activity_date"), weeks)).select(
            *keys, weeks_of(F.col("activity_date")).alias("week_start"),
            F.col("category"), F.col("duration_minutes").cast("bigint").alias("minutes"),
            F.lit(None).cast("bigint").alias("load"), F.lit(None).cast("double").alias("acwr"),
            F.lit(None).cast("date").alias("d"),
        ))
    if acwr is not None:
        parts.append(acwr.where(_in_any_week(F.col("d"), weeks)).select(
            *keys, weeks_of(F.col("d")).alias("week_start"),
            F.lit(None).cast("string").alias("category"), F.lit(None).cast("bigint").alias("minutes"),
            F.col("load").cast("bigint").alias("load"), F.col("acwr"), F.col("d"),
        ))
    rows = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    aggs = [F.sum(F.when(F.col("category") == label, F.col("minutes"))).alias(f"{name}_min")
            for name, label in CATEGORY_COLUMNS]
    aggs += [
        F.sum("minutes").alias("total_min"),
        F.sum("load").alias("total_load"),
        F.avg("acwr").alias("avg_acwr"),
        F.max_by("acwr", F.when(F.col("acwr").isNotNull(), F.col("d"))).alias("latest_acwr"),
    ]
    measures = rows.groupBy(*keys, "week_start").agg(*aggs)
    grid = subjects.select(*keys, F.explode(week_list).alias("week_start"))
    return grid.join(measures, [*keys, "week_start"], "left").select(
        *keys, "week_start",
        *[_zero(f"{name}_min") for name, _ in CATEGORY_COLUMNS],
        _zero("total_min"), _zero("total_load"),
        round_half_away(F.col("avg_acwr"), 2).alias("avg_acwr"),
        round_half_away(F.col("latest_acwr"), 2).alias("latest_acwr"),
    )


def week_kpi(categorized: DataFrame, subjects: DataFrame, ws, keys: Sequence[str] = SUBJECT) -> DataFrame:
    """One week's minutes per category and in total for each subject, 0 when empty."""
    keys = list(keys)
    m = weekly_measures(categorized, None, subjects, [ws], keys)
    return m.select(*keys, "walk_min", "power_walk_min", "strength_min", "other_min", "total_min")


def week_load(acwr: DataFrame, subjects: DataFrame, ws, keys: Sequence[str] = SUBJECT) -> DataFrame:
    """One week's total load, mean ratio and last available ratio for each subject."""
    keys = list(keys)
    m = weekly_measures(None, acwr, subjects, [ws], keys)
    return m.select(*keys, "total_load", "avg_acwr", "latest_acwr")


def daily_categorized_grid(categorized: DataFrame, subjects: DataFrame, ws,
                           keys: Sequence[str] = SUBJECT) -> DataFrame:
    """7 days by 4 categories of minutes in the week ``ws`` per subject, zero-filled."""
    keys = list(keys)
    grid = _subject_days(subjects, keys, ws).select(
        *keys, "day", F.explode(F.array(*[F.lit(c) for c in CATEGORIES])).alias("category"))
    week = categorized.where(_in_week(F.col("activity_date"), ws)).select(
        *keys, F.col("activity_date").alias("day"), "category", F.col("duration_minutes").alias("minutes"))
    return grid.join(week, [*keys, "day", "category"], "left").select(*keys, "day", "category", _zero("minutes"))


def daily_load_grid(load_daily: DataFrame, subjects: DataFrame, ws, keys: Sequence[str] = SUBJECT) -> DataFrame:
    """7 days of load in the week ``ws`` per subject, zero-filled."""
    keys = list(keys)
    week = load_daily.where(_in_week(F.col("activity_date"), ws)).select(
        *keys, F.col("activity_date").alias("day"), "load")
    return _subject_days(subjects, keys, ws).join(week, [*keys, "day"], "left").select(*keys, "day", _zero("load"))


def acwr_in_week(acwr: DataFrame, subjects: DataFrame, ws, keys: Sequence[str] = SUBJECT) -> DataFrame:
    """7 days of ratio (2 places) and trailing means (1 place) per subject; missing days stay NULL."""
    keys = list(keys)
    week = acwr.where(_in_week(F.col("d"), ws)).select(*keys, F.col("d").alias("day"), "acwr", "acute_7d", "chronic_28d")
    return _subject_days(subjects, keys, ws).join(week, [*keys, "day"], "left").select(
        *keys, "day",
        round_half_away(F.col("acwr"), 2).alias("acwr"),
        round_half_away(F.col("acute_7d"), 1).alias("acute_7d"),
        round_half_away(F.col("chronic_28d"), 1).alias("chronic_28d"),
    )


def daily_table(categorized: DataFrame, acwr: DataFrame, subjects: DataFrame, ws,
                keys: Sequence[str] = SUBJECT) -> DataFrame:
    """Seven rows per subject for the week ``ws``: weekday, minutes per category, total, load and ratio.

    Load comes from the ratio mart (0 when absent); the ratio is rounded to 2
    places and stays NULL when absent.
    """
    keys = list(keys)
    pivot = categorized.where(_in_week(F.col("activity_date"), ws)).groupBy(
        *keys, F.col("activity_date").alias("day")).agg(
        *[F.sum(F.when(F.col("category") == label, F.col("duration_minutes"))).alias(f"{name}_min")
          for name, label in CATEGORY_COLUMNS])
    ratio = acwr.where(_in_week(F.col("d"), ws)).select(*keys, F.col("d").alias("day"), "load", "acwr")
    joined = _subject_days(subjects, keys, ws).join(pivot, [*keys, "day"], "left").join(ratio, [*keys, "day"], "left")
    minutes = [f"{name}_min" for name, _ in CATEGORY_COLUMNS]
    filled = joined.select(*keys, "day", *[_zero(c) for c in minutes], _zero("load"), "acwr")
    return filled.select(
        *keys, "day", _weekday_label(F.col("day")).alias("dow"), *minutes,
        sum((F.col(c) for c in minutes[1:]), F.col(minutes[0])).alias("total_min"),
        "load", round_half_away(F.col("acwr"), 2).alias("acwr"),
    )


def with_total_row(table: DataFrame, keys: Sequence[str] = SUBJECT) -> DataFrame:
    """The daily table plus one total row per subject summing minutes and load; its ratio is NULL."""
    keys = list(keys)
    summed = ["walk_min", "power_walk_min", "strength_min", "other_min", "total_min", "load"]
    days = table.withColumn("is_total", F.lit(False))
    totals = table.groupBy(*keys).agg(*[F.sum(c).cast("bigint").alias(c) for c in summed]).select(
        *keys, F.lit(None).cast("date").alias("day"), F.lit(None).cast("string").alias("dow"), *summed,
        F.lit(None).cast("double").alias("acwr"), F.lit(True).alias("is_total"))
    return days.unionByName(totals)


def chart_bound(max_ratio: Column) -> Column:
    """Upper chart bound: 10% over the largest ratio, never below 1.7 (NULL ratios ignored)."""
    return F.greatest(max_ratio * CHART_HEADROOM, F.lit(CHART_FLOOR))


def acwr_bounds_in_week(week_ratios: DataFrame, keys: Sequence[str] = SUBJECT) -> DataFrame:
    """Chart bound over a subject's displayed weekly ratios, a missing ratio counted as 0."""
    keys = list(keys)
    return week_ratios.groupBy(*keys).agg(chart_bound(F.max(F.coalesce(F.col("acwr"), F.lit(0.0)))).alias("y_max"))


# ---------------------------------------------------------------- two-week comparison

def kpi_compare(categorized: DataFrame, acwr: DataFrame, subjects: DataFrame, week_a, week_b,
                keys: Sequence[str] = SUBJECT) -> DataFrame:
    """Weekly KPIs of weeks A and B side by side, one row per subject.

    Minutes per category and in total and the week's load are 0 when empty; the
    end-of-week ratio (latest day with one, 2 places) is NULL when none.
    """
    keys = list(keys)
    weeks = {"a": week_a, "b": week_b}
    cat = categorized.where(_in_any_week(F.col("activity_date"), weeks.values())).select(
        *keys, F.col("activity_date").alias("d"), "category", F.col("duration_minutes").alias("minutes"),
        F.lit(None).cast("bigint").alias("load"), F.lit(None).cast("double").alias("acwr"))
    ratio = acwr.where(_in_any_week(F.col("d"), weeks.values())).select(
        *keys, "d", F.lit(None).cast("string").alias("category"), F.lit(None).cast("bigint").alias("minutes"),
        F.col("load").cast("bigint").alias("load"), "acwr")
    rows = cat.unionByName(ratio)
    aggs = []
    for x, ws in weeks.items():
        inside = _in_week(F.col("d"), ws)
        for name, label in CATEGORY_COLUMNS:
            aggs.append(F.sum(F.when(inside & (F.col("category") == label), F.col("minutes"))).alias(f"{name}_{x}"))
        aggs.append(F.sum(F.when(inside, F.col("minutes"))).alias(f"total_{x}"))
        aggs.append(F.sum(F.when(inside, F.col("load"))).alias(f"load_{x}"))
        aggs.append(F.max_by("acwr", F.when(inside & F.col("acwr").isNotNull(), F.col("d"))).alias(f"acwr_{x}"))
    per_subject = rows.groupBy(*keys).agg(*aggs)
    counted = [f"{n}_{x}" for n in ("walk", "power_walk", "strength", "other", "total", "load") for x in weeks]
    return subjects.select(*keys).join(per_subject, keys, "left").select(
        *keys, *[_zero(c) for c in counted],
        *[round_half_away(F.col(f"acwr_{x}"), 2).alias(f"acwr_{x}") for x in weeks],
    )


def kpi_delta(compare: DataFrame, keys: Sequence[str] = SUBJECT) -> DataFrame:
    """Week A minus week B for the seven KPIs; the ratio delta is NULL when either ratio is."""
    keys = list(keys)
    names = ("walk", "power_walk", "strength", "other", "total", "load", "acwr")
    return compare.select(*keys, *[(F.col(f"{n}_a") - F.col(f"{n}_b")).alias(f"{n}_delta") for n in names])


def _compared_weeks(week_a, week_b) -> Column:
    return F.array(
        F.struct(F.lit(as_date(week_a)).alias("week_start"), F.lit("A").alias("week_id"), F.lit(WEEK_A_LABEL).alias("week_label")),
        F.struct(F.lit(as_date(week_b)).alias("week_start"), F.lit("B").alias("week_id"), F.lit(WEEK_B_LABEL).alias("week_label")),
    )


def _offset_grid(subjects: DataFrame, keys: Sequence[str], week_a, week_b) -> DataFrame:
    """Per subject, day offset 0..6 and compared week: the date, offset label and week labels."""
    return (
        subjects.select(*keys, F.explode(F.sequence(F.lit(0), F.lit(6))).alias("day_offset"))
        .select(*keys, "day_offset", F.explode(_compared_weeks(week_a, week_b)).alias("w"))
        .select(*keys, F.col("day_offset").cast("int").alias("day_offset"),
                F.element_at(F.array(*[F.lit(x) for x in WEEKDAY_LABELS]), F.col("day_offset") + 1).alias("dow"),
                "w.week_id", "w.week_label", F.date_add(F.col("w.week_start"), F.col("day_offset")).alias("day"))
    )


def dow_exercise(categorized: DataFrame, subjects: DataFrame, week_a, week_b,
                 keys: Sequence[str] = SUBJECT) -> DataFrame:
    """Minutes by day offset, compared week and category: 56 zero-filled rows per subject.

    Weekday labels follow the offset from the week start, so week starts are
    expected to be Sundays.
    """
    keys = list(keys)
    grid = _offset_grid(subjects, keys, week_a, week_b).select(
        "*", F.explode(F.array(*[F.lit(c) for c in CATEGORIES])).alias("category"))
    marts = categorized.where(_in_any_week(F.col("activity_date"), [week_a, week_b])).select(
        *keys, F.col("activity_date").alias("day"), "category", F.col("duration_minutes").alias("minutes"))
    return grid.join(marts, [*keys, "day", "category"], "left").select(
        *keys, "day_offset", "dow", "week_id", "week_label", "category", _zero("minutes"))


def dow_load(load_daily: DataFrame, subjects: DataFrame, week_a, week_b, keys: Sequence[str] = SUBJECT) -> DataFrame:
    """Load by day offset and compared week: 14 zero-filled rows per subject."""
    keys = list(keys)
    marts = load_daily.where(_in_any_week(F.col("activity_date"), [week_a, week_b])).select(
        *keys, F.col("activity_date").alias("day"), "load")
    return _offset_grid(subjects, keys, week_a, week_b).join(marts, [*keys, "day"], "left").select(
        *keys, "day_offset", "dow", "week_label", _zero("load"))


def dow_acwr(acwr: DataFrame, subjects: DataFrame, week_a, week_b, keys: Sequence[str] = SUBJECT) -> DataFrame:
    """Ratio (2 places) by day offset and compared week: 14 rows per subject, NULL when missing."""
    keys = list(keys)
    marts = acwr.where(_in_any_week(F.col("d"), [week_a, week_b])).select(*keys, F.col("d").alias("day"), "acwr")
    return _offset_grid(subjects, keys, week_a, week_b).join(marts, [*keys, "day"], "left").select(
        *keys, "day_offset", "dow", "week_label", round_half_away(F.col("acwr"), 2).alias("acwr"))


# ---------------------------------------------------------------- all report weeks at once

def weekly_kpi_all_weeks(categorized: DataFrame, subjects: DataFrame, as_of, n: int = REPORT_WEEKS,
                         keys: Sequence[str] = SUBJECT) -> DataFrame:
    """The one-week minute KPIs for every subject and every report week of ``as_of``."""
    keys = list(keys)
    weeks = [w for w, _ in report_weeks(as_of, n)]
    m = weekly_measures(categorized, None, subjects, weeks, keys)
    return m.select(*keys, "week_start", "walk_min", "power_walk_min", "strength_min", "other_min", "total_min")


def week_compare_all_weeks(categorized: DataFrame, acwr: DataFrame, subjects: DataFrame, as_of,
                           n: int = REPORT_WEEKS, keys: Sequence[str] = SUBJECT) -> DataFrame:
    """Each report week (but the oldest) against the week before it, for every subject."""
    keys = list(keys)
    weeks = [w for w, _ in report_weeks(as_of, n)]
    m = weekly_measures(categorized, acwr, subjects, weeks, keys).select(
        *keys, "week_start", F.col("total_min").alias("total"), F.col("total_load").alias("load"),
        F.col("latest_acwr").alias("acwr"))
    older = Window.partitionBy(*keys).orderBy("week_start")
    paired = m.select(
        *keys, F.col("week_start").alias("week_start_a"), F.lag("week_start").over(older).alias("week_start_b"),
        F.col("total").alias("total_a"), F.lag("total").over(older).alias("total_b"),
        F.col("load").alias("load_a"), F.lag("load").over(older).alias("load_b"),
        F.col("acwr").alias("acwr_a"), F.lag("acwr").over(older).alias("acwr_b"),
    ).where(F.col("week_start_b").isNotNull())
    return paired.select(
        *keys, "week_start_a", "week_start_b", "total_a", "total_b", "load_a", "load_b", "acwr_a", "acwr_b",
        (F.col("total_a") - F.col("total_b")).alias("total_delta"),
        (F.col("load_a") - F.col("load_b")).alias("load_delta"),
        (F.col("acwr_a") - F.col("acwr_b")).alias("acwr_delta"),
    )


# ---------------------------------------------------------------- trailing views

def _since(col: str, as_of, days: int) -> Column:
    return F.col(col) >= F.lit(trailing_start(as_of, days))


def acwr_recent(acwr: DataFrame, as_of, days: int = 90) -> DataFrame:
    """Ratio mart rows of the last ``days`` days (``d >= as_of - days``), unrounded."""
    return acwr.where(_since("d", as_of, days))


def acwr_chart_bounds(acwr: DataFrame, subjects: DataFrame, as_of, days: int = 90,
                      keys: Sequence[str] = SUBJECT) -> DataFrame:
    """Chart bound over each subject's ratios of the last ``days`` days; 1.7 without any."""
    keys = list(keys)
    peak = acwr.where(_since("d", as_of, days)).groupBy(*keys).agg(F.max("acwr").alias("peak"))
    return subjects.select(*keys).join(peak, keys, "left").select(*keys, chart_bound(F.col("peak")).alias("y_max"))


def load_recent(acwr: DataFrame, as_of, days: int = 90, keys: Sequence[str] = SUBJECT) -> DataFrame:
    """Load and both trailing means of the last ``days`` days."""
    keys = list(keys)
    return acwr.where(_since("d", as_of, days)).select(
        *keys, "d", "load", F.col("acute_7d").alias("acute_7d_avg"), F.col("chronic_28d").alias("chronic_28d_avg"))


def daily_exercise_recent(exercise_daily: DataFrame, as_of, days: int = 90, keys: Sequence[str] = SUBJECT) -> DataFrame:
    """Minutes by activity name of the last ``days`` days."""
    keys = list(keys)
    return exercise_daily.where(_since("activity_date", as_of, days)).select(
        *keys, "activity_date", "activity_name", "duration_minutes")


def steps_recent(steps_daily: DataFrame, as_of, days: int = 90) -> DataFrame:
    """Daily steps of the last ``days`` days."""
    return steps_daily.where(_since("activity_date", as_of, days))


def strength_last30(strength_daily: DataFrame, subjects: DataFrame, as_of, days: int = 30,
                    keys: Sequence[str] = SUBJECT) -> DataFrame:
    """Strength sessions, minutes and calories of the last ``days`` days per subject, 0 when none."""
    keys = list(keys)
    sums = strength_daily.where(_since("activity_date", as_of, days)).groupBy(*keys).agg(
        F.sum("session_count").alias("sessions_30d"), F.sum("duration_minutes").alias("minutes_30d"),
        order_free_sum(F.col("calories_kcal")).alias("calories_30d"))
    return subjects.select(*keys).join(sums, keys, "left").select(
        *keys, _zero("sessions_30d"), _zero("minutes_30d"),
        F.coalesce(F.col("calories_30d"), F.lit(0.0)).alias("calories_30d"))


def strength_weekly_recent(strength_weekly: DataFrame, as_of, days: int = 180) -> DataFrame:
    """Strength weeks that start within the last ``days`` days."""
    return strength_weekly.where(_since("week_start", as_of, days))


def strength_daily_recent(strength_daily: DataFrame, as_of, days: int = 90, keys: Sequence[str] = SUBJECT) -> DataFrame:
    """Daily strength minutes and sessions of the last ``days`` days."""
    keys = list(keys)
    return strength_daily.where(_since("activity_date", as_of, days)).select(
        *keys, "activity_date", "duration_minutes", "session_count")


def local_day_range(df: DataFrame, start, end, column: str = "activity_date") -> DataFrame:
    """Rows whose local date is in the inclusive range ``[start, end]``."""
    return df.where(F.col(column).between(F.lit(as_date(start)), F.lit(as_date(end))))


def ordered(df: DataFrame, *columns: str) -> DataFrame:
    """Sort a report for display; a global sort, so apply it last and only where rows are shown."""
    return df.orderBy(*columns)


# ---------------------------------------------------------------- other views

def steps_weekly(steps_daily: DataFrame, keys: Sequence[str] = SUBJECT) -> DataFrame:
    """Per Monday week: mean steps over the days present (no zero-fill) and total steps."""
    keys = list(keys)
    return steps_daily.groupBy(*keys, week_start_monday(F.col("activity_date")).alias("week_start")).agg(
        F.avg("steps").alias("avg_steps"), F.sum("steps").alias("total_steps"))


# Zone bounds of the workload ratio: below 0.8 under-load, up to 1.3 optimal, up to 1.5 elevated, above overload.
UNDER_LOAD_BELOW = 0.8
OPTIMAL_UP_TO = 1.3
ELEVATED_UP_TO = 1.5


def acwr_zone(acwr: Column) -> Column:
    """Workload zone of a ratio; NULL stays NULL."""
    return (
        F.when(acwr < UNDER_LOAD_BELOW, "under_load")
        .when(acwr <= OPTIMAL_UP_TO, "optimal")
        .when(acwr <= ELEVATED_UP_TO, "elevated")
        .when(acwr > ELEVATED_UP_TO, "overload")
    )


def acwr_zone_days(acwr: DataFrame, keys: Sequence[str] = SUBJECT) -> DataFrame:
    """Days per subject and workload zone, the NULL zone (no ratio yet) included."""
    keys = list(keys)
    return acwr.groupBy(*keys, acwr_zone(F.col("acwr")).alias("zone")).agg(F.count(F.lit(1)).alias("days"))


def with_step_goal(steps_daily: DataFrame, goal: int = DEFAULT_STEP_GOAL) -> DataFrame:
    """Daily steps with ``meets_goal``: the day's total reaches ``goal`` (a NULL total never does)."""
    return steps_daily.withColumn("meets_goal", F.coalesce(F.col("steps") >= goal, F.lit(False)))


def steps_daily_goal(steps_daily: DataFrame, subjects: DataFrame, default_goal: int = DEFAULT_STEP_GOAL,
                     keys: Sequence[str] = SUBJECT) -> DataFrame:
    """Daily steps with each subject's goal (``default_goal`` when unset) and whether the day met it."""
    keys = list(keys)
    goals = subjects.select(*keys, F.coalesce(F.col("step_goal"), F.lit(default_goal)).cast("bigint").alias("goal"))
    return steps_daily.join(goals, keys, "left").select(
        *keys, "activity_date", "steps", F.coalesce(F.col("goal"), F.lit(default_goal)).cast("bigint").alias("goal"),
        F.coalesce(F.col("steps") >= F.col("goal"), F.lit(False)).alias("meets_goal"))


def step_goal_days(steps_daily: DataFrame, subjects: DataFrame, default_goal: int = DEFAULT_STEP_GOAL,
                   keys: Sequence[str] = SUBJECT) -> DataFrame:
    """Per subject: the goal used, days with a step total and days meeting the goal."""
    keys = list(keys)
    goals = subjects.select(*keys, F.coalesce(F.col("step_goal"), F.lit(default_goal)).cast("bigint").alias("goal"))
    joined = goals.join(steps_daily.select(*keys, "steps", F.lit(1).alias("_day")), keys, "left")
    return joined.groupBy(*keys, "goal").agg(
        F.count("_day").alias("days"),
        F.count_if(F.col("steps") >= F.col("goal")).alias("goal_days"),
    )


def steps_goal_streak(steps_daily: DataFrame, subjects: DataFrame, keys: Sequence[str] = SUBJECT,
                      default_goal: int = 10000) -> DataFrame:
    """Current and best run of consecutive dates on which each subject met the daily step goal.

    A date without a row ends a run. The current run ends on the subject's latest date with steps.
    """
    keys = list(keys)
    goal = F.coalesce(F.col("step_goal"), F.lit(default_goal))
    days = (steps_daily.where("activity_date IS NOT NULL").join(subjects.select(*keys, "step_goal").distinct(), keys)
            .withColumn("_last", F.max("activity_date").over(Window.partitionBy(*keys))).where(F.col("steps") >= goal))
    place = F.row_number().over(Window.partitionBy(*keys).orderBy("activity_date"))
    runs = (days.withColumn("_run", F.date_sub("activity_date", place)).groupBy(*keys, "_run")
            .agg(F.count(F.lit(1)).alias("days"), (F.max("activity_date") == F.max("_last")).alias("newest")))
    best = runs.groupBy(*keys).agg(F.max(F.when(F.col("newest"), F.col("days"))).alias("current"), F.max("days").alias("best"))
    return subjects.select(*keys).join(best, keys, "left").select(
        *keys, F.coalesce("current", F.lit(0)).cast("bigint").alias("current_streak_days"),
        F.coalesce("best", F.lit(0)).cast("bigint").alias("best_streak_days"))


def monthly_load(acwr_daily: DataFrame, keys: Sequence[str] = SUBJECT) -> DataFrame:
    """Load per month and the mean of the month's daily workload ratios, NULL where it has none."""
    month = F.trunc("d", "month").alias("month_start")
    return acwr_daily.groupBy(*keys, month).agg(F.sum("load").cast("bigint").alias("load"), F.avg("acwr").alias("avg_acwr"))

"""Calendars, gap filling, trailing means, runs and period roll-ups, per key.

All operators take ``keys`` (for example ``["subject_id"]``) and add them to
every grouping and window partition, so one plan serves a whole population.
Windows are only ever partitioned by ``keys`` over daily or weekly rows, whose
count per key is bounded by the date span, never by the raw row volume.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def calendar(bounds: DataFrame, keys: Sequence[str], lo: str, hi: str, out: str,
             step_days: int = 1) -> DataFrame:
    """Every date from ``lo`` to ``hi`` inclusive, ``step_days`` apart, per row of ``bounds``.

    Rows whose ``lo`` is after ``hi`` or NULL give no dates. The dates are
    generated inside each task with ``sequence`` and ``explode``; no join.
    """
    step = F.expr(f"INTERVAL {int(step_days)} DAYS")
    valid = bounds.where(F.col(lo) <= F.col(hi))
    return valid.select(*keys, F.explode(F.sequence(F.col(lo), F.col(hi), step)).alias(out))


def densify(facts: DataFrame, cal: DataFrame, keys: Sequence[str], on: str,
            fill: Mapping[str, object]) -> DataFrame:
    """Left-join ``facts`` onto the calendar ``cal`` on ``keys`` and ``on``, filling gaps.

    ``facts`` hold at most one row per key and date (a mart grain). Measures
    absent on a calendar date take their ``fill`` value (``None`` keeps NULL);
    fact rows outside the calendar are dropped.

    Written as a union and one aggregate on the key rather than a join: the
    result comes out hash-partitioned by ``keys``, which is what a following
    window over ``keys`` needs, so the calendar and facts cross the network once.
    """
    keys = list(keys)
    measures = [c for c in facts.columns if c not in keys and c != on]
    cal_rows = cal.select(*keys, on, F.lit(True).alias("_in_calendar"),
                          *[F.lit(None).cast(facts.schema[m].dataType).alias(m) for m in measures])
    fact_rows = facts.select(*keys, on, F.lit(False).alias("_in_calendar"), *measures)
    both = cal_rows.unionByName(fact_rows)
    merged = (
        (both.repartition(*keys) if keys else both)
        .groupBy(*keys, on)
        .agg(F.max("_in_calendar").alias("_in_calendar"), *[F.max(m).alias(m) for m in measures])
        .where("_in_calendar")
    )
    out = []
    for m in measures:
        value = fill.get(m)
        out.append(F.coalesce(F.col(m), F.lit(value)).alias(m) if value is not None else F.col(m))
    return merged.select(*keys, on, *out)


def trailing_mean(value: str, keys: Sequence[str], order: str, rows: int) -> Column:
    """Mean of ``value`` over the current and up to ``rows - 1`` preceding rows, per key."""
    w = Window.partitionBy(*keys).orderBy(order).rowsBetween(1 - rows, 0)
    return F.avg(value).over(w)


def run_lengths(df: DataFrame, keys: Sequence[str], order: str, flag: str) -> DataFrame:
    """Longest and latest run of consecutive rows with ``flag`` true, per key.

    Gaps and islands: counting the false rows seen so far names each run of
    true rows. ``current`` is the length of the run that ends at the key's last
    row, 0 when that row is false. Input rows must be gap-free in ``order``.
    Returns ``keys, best, current``; keys without a true row get 0 and 0.
    """
    keys = list(keys)
    upto = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy(*keys)
    tagged = df.select(
        *keys, order, flag,
        F.sum(F.when(F.col(flag), 0).otherwise(1)).over(upto).alias("_run"),
        F.max(order).over(whole).alias("_last"),
    )
    runs = tagged.groupBy(*keys, "_run").agg(
        F.count_if(F.col(flag)).alias("_len"),
        F.max(F.when(F.col(flag), F.col(order))).alias("_end"),
        F.max("_last").alias("_last"),
    )
    return runs.groupBy(*keys).agg(
        F.max("_len").cast("bigint").alias("best"),
        F.coalesce(F.max(F.when(F.col("_end") == F.col("_last"), F.col("_len"))), F.lit(0)).cast("bigint").alias("current"),
    )


def period_rollup(df: DataFrame, keys: Sequence[str], date_col: str, period: Column, out: str,
                  measures: Mapping[str, Column]) -> DataFrame:
    """Re-aggregate daily rows to periods (weeks or months) given by ``period``."""
    return df.groupBy(*keys, period.alias(out)).agg(*[c.alias(name) for name, c in measures.items()])

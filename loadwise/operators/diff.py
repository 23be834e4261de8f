"""Comparing two builds of a table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def parity_diff(a: DataFrame, b: DataFrame) -> DataFrame:
    """Distinct rows found in only one of ``a`` and ``b``, tagged ``a_only`` or ``b_only``.

    Rows compare on all columns with NULL equal to NULL; duplicate counts are
    ignored. No rows means parity.
    """
    cols = a.columns
    b = b.select(*cols)
    return (a.subtract(b).select(F.lit("a_only").alias("side"), *cols)
            .unionByName(b.subtract(a).select(F.lit("b_only").alias("side"), *cols)))


def table_diff(a: DataFrame, b: DataFrame, grain: Sequence[str], measures: Sequence[str],
               shown: Sequence[str] | None = None) -> DataFrame:
    """Grain values whose rows were ``added`` (only in b), ``removed`` (only in a) or ``changed``.

    Grains match NULL to NULL; a grain is changed when any of ``measures``
    differs, NULL-safe. Unchanged grains are left out. ``shown`` measures are
    output as ``<m>_a`` and ``<m>_b``.
    """
    grain = list(grain)
    shown = list(shown if shown is not None else measures)
    left = a.select(*[F.col(g).alias(f"_a_{g}") for g in grain], F.lit(True).alias("_in_a"),
                    *[F.col(m).alias(f"{m}_a") for m in measures])
    right = b.select(*[F.col(g).alias(f"_b_{g}") for g in grain], F.lit(True).alias("_in_b"),
                     *[F.col(m).alias(f"{m}_b") for m in measures])
    cond = None
    for g in grain:
        c = F.col(f"_a_{g}").eqNullSafe(F.col(f"_b_{g}"))
        cond = c if cond is None else cond & c
    joined = left.join(right, cond, "full_outer")
    differs = None
    for m in measures:
        d = ~F.col(f"{m}_a").eqNullSafe(F.col(f"{m}_b"))
        differs = d if differs is None else differs | d
    change = (F.when(F.col("_in_a").isNull(), "added").when(F.col("_in_b").isNull(), "removed")
              .when(differs, "changed"))
    return joined.select(
        *[F.when(F.col("_in_a"), F.col(f"_a_{g}")).otherwise(F.col(f"_b_{g}")).alias(g) for g in grain],
        change.alias("change"),
        *[c for m in shown for c in (F.col(f"{m}_a"), F.col(f"{m}_b"))],
    ).where(F.col("change").isNotNull())

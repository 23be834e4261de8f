"""Deduplication to one row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keep_first(df: DataFrame, by: Sequence[str], order: Sequence[Column | str],
               columns: Sequence[str] | None = None) -> DataFrame:
    """One row per ``by`` group: the row whose ``order`` values sort first, ascending.

    ``order`` columns compare left to right with NULL first, so callers put an
    explicit flag ahead of a nullable sort value when NULL must lose. The last
    order column should make the winner unique, or the winner among exact ties
    is whichever sorts first on ``columns``. A column given by name is both
    sorted by and returned, and travels through the shuffle once.

    This is a ``min`` over a struct, so Spark combines each group map-side before
    the shuffle: a hot key (one subject with a third of all rows, or every row
    without a name) costs one row per map task in the exchange, not a third of
    the data in one task as a window ``row_number`` would.
    """
    cols = list(columns) if columns is not None else [c for c in df.columns if c not in by]
    key = [F.col(o) if isinstance(o, str) else o.alias(f"_order{i}") for i, o in enumerate(order)]
    rest = [F.col(c) for c in cols if c not in [o for o in order if isinstance(o, str)]]
    winner = F.min(F.struct(*key, *rest)).alias("_winner")
    return df.groupBy(*by).agg(winner).select(*by, *[F.col("_winner")[c].alias(c) for c in cols])

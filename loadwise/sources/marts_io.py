"""Writing marts: whole-table rebuilds and date-range refreshes.

A daily mart is a Parquet table partitioned by its date column. A rebuild
overwrites the table; a range refresh replaces just the partitions of the
range, and clears range dates that have no new rows.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwise.functions.dates import as_date
from loadwise.sources.partitions import MAX_RECORDS_PER_FILE, PartitionedTable, for_partitioned_write


def read_back(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """Read a written table with the schema and column order of ``like``."""
    return spark.read.schema(like.schema).parquet(path).select(*like.columns)


def write_mart(df: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    """Overwrite the whole table at ``path`` with ``df`` and return the table as read back.

    With ``partition_by``, rows are grouped by that column first so each date
    partition is written by few tasks into few files.
    """
    writer_df = for_partitioned_write(df, partition_by) if partition_by else df
    writer = writer_df.write.mode("overwrite").option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)
    return read_back(df.sparkSession, path, df)


def date_range(start, end) -> list[date]:
    """Dates from ``start`` to ``end`` inclusive; empty when ``start`` is after ``end``."""
    lo, hi = as_date(start), as_date(end)
    return [lo + timedelta(days=i) for i in range((hi - lo).days + 1)]


def refresh_dates(path: str, fresh: DataFrame, column: str, dates) -> dict:
    """Replace the listed dates of the date-partitioned table at ``path`` with the rows of ``fresh``.

    Rows of ``fresh`` on other dates are ignored. Dates without new rows are
    cleared and no other partition is touched. Returns the number of rows
    written and the dates cleared.
    """
    days = sorted({as_date(d) for d in dates})
    table = PartitionedTable(fresh.sparkSession, path, fresh.schema, [column])
    written = table.replace(fresh.where(F.col(column).isin(days)), [(d,) for d in days])
    return {"written": sum(written.values()), "cleared": [d for d in days if (d,) not in written]}


def refresh_range(path: str, fresh: DataFrame, column: str, start, end) -> dict:
    """Replace the inclusive date range ``[start, end]`` of the table at ``path`` with ``fresh``.

    Range dates without new rows are cleared, even if the table had rows there.
    """
    return refresh_dates(path, fresh, column, date_range(start, end))

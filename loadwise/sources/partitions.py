"""Replacing whole partitions of a Parquet table so that a stop at any moment loses no row.

Spark's dynamic partition overwrite removes a partition's old files before it
moves the new ones in. A process that dies in between would leave neither. New
contents are therefore written beside the table first and marked as ready; the
next process that opens the table finishes every replacement that was ready
and not done. Doing one twice gives the same table.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from loadwise.sources.files import create_marker, path_exists, remove_own_folder, subfolders

# Cap on rows per written file, so one busy date does not become one huge file.
MAX_RECORDS_PER_FILE = 5_000_000

READY = "_READY"
DONE = "_DONE"


def for_partitioned_write(df: DataFrame, *columns: str) -> DataFrame:
    """Group rows by the partition columns for a partitioned write, in evenly sized tasks.

    The ``rebalance`` hint lets adaptive execution split a busy date over
    several tasks and merge quiet ones, so a few dates do not cap the write
    parallelism and no task writes a file per date it happens to hold.
    """
    return df.hint("rebalance", *columns)


class PartitionedTable:
    """A Parquet table at ``path`` partitioned by ``columns`` (dates or plain names), with one writer at a time.

    Opening it finishes what a stopped writer left ready, so open the table
    before reading rows that a replacement is computed from.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType | str, columns: Sequence[str]):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.columns = list(columns)
        self.pending = f"{self.path}.pending"
        for name in sorted(subfolders(spark, self.pending)):
            staged = f"{self.pending}/{name}"
            if path_exists(spark, f"{staged}/{READY}") and not path_exists(spark, f"{staged}/{DONE}"):
                self._publish(staged)
                create_marker(spark, f"{staged}/{DONE}")

    def replace(self, rows: DataFrame, partitions: Iterable[tuple]) -> dict[tuple, int]:
        """Make the listed partitions hold exactly ``rows``, which may lie in no other partition.

        Partitions without rows end up empty; no other partition is touched.
        Returns the number of rows of each partition that has some.
        """
        partitions = list(partitions)
        if not partitions:
            return {}
        number = max((int(x) for x in subfolders(self.spark, self.pending)), default=0) + 1
        staged = f"{self.pending}/{number:08d}"
        rows.select(*self.schema.names).write.parquet(f"{staged}/rows")
        key = StructType([self.schema[c] for c in self.columns])
        self.spark.createDataFrame(partitions, key).write.parquet(f"{staged}/partitions")
        create_marker(self.spark, f"{staged}/{READY}")
        counts = self._publish(staged)
        # Without its marker first: half-deleted rows must never count as ready.
        remove_own_folder(self.spark, f"{staged}/{READY}")
        remove_own_folder(self.spark, staged)
        return counts

    def _publish(self, staged: str) -> dict[tuple, int]:
        rows = self.spark.read.schema(self.schema).parquet(f"{staged}/rows")
        listed = [tuple(r) for r in self.spark.read.parquet(f"{staged}/partitions").collect()]
        # At most one count per listed partition.
        counts = {tuple(r)[:-1]: r[-1] for r in rows.groupBy(*self.columns).count().collect()}
        if counts:
            (for_partitioned_write(rows, *self.columns).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE).partitionBy(*self.columns).parquet(self.path))
        empty = rows.drop(*self.columns).limit(0)
        for values in listed:
            if values not in counts:
                empty.write.mode("overwrite").parquet(self._folder(values))
        return counts

    def _folder(self, values: tuple) -> str:
        names = ("__HIVE_DEFAULT_PARTITION__" if v is None else str(v) for v in values)
        return "/".join([self.path, *(f"{c}={v}" for c, v in zip(self.columns, names))])

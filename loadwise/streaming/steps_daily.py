"""The daily steps mart maintained from a stream of appended raw step rows.

Rows may arrive in any order and any split into micro-batches; the result
always equals the batch mart over every row seen so far. Deduplication needs
memory of every point seen before, so the stream keeps its state in a table:
the winning (smallest) raw text of each subject and start-time text, with its
local date and step count, partitioned by local date. Each micro-batch:

1. filters and parses its rows on the JVM and keeps the best row per key;
2. merges them with the stored winners of the dates it touches (a ``min``
   over both, so merging the same rows twice changes nothing);
3. rewrites those date partitions of the winners table and recomputes the
   mart's rows of those dates from them.

Offsets live in the stream's checkpoint, and every write replaces whole date
partitions with values that depend only on the rows seen, so a micro-batch
replayed after a stop or crash writes exactly the same files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loadwise.functions.dates import DEFAULT_TZ, local_date, to_instant
from loadwise.functions.payloads import parse_once
from loadwise.operators.dedup import keep_first
from loadwise.plans.staging import PRIMARY_PLATFORM
from loadwise.session import new_location
from loadwise.sources.files import path_exists, remove_own_folder
from loadwise.sources.partitions import PartitionedTable
from loadwise.sources.tables import RAW_SCHEMA

MART_SCHEMA = "subject_id bigint, activity_date date, steps bigint"
WINNERS_SCHEMA = "subject_id bigint, start_text string, raw string, steps bigint, activity_date date"


def candidate_rows(raw_rows: DataFrame, tz: str = DEFAULT_TZ, platform: str = PRIMARY_PLATFORM) -> DataFrame:
    """Primary-platform step rows with a start time: ``subject_id, start_text, raw, steps, activity_date``."""
    head = parse_once(F.col("raw"), "dataSource struct<platform string>, steps struct<count string, interval struct<startTime string>>")
    parsed = raw_rows.select("subject_id", "raw", head)
    start = F.col("steps.interval.startTime")
    return parsed.where((F.col("dataSource.platform") == platform) & start.isNotNull()).select(
        "subject_id", start.alias("start_text"), "raw", F.col("steps.count").cast("bigint").alias("steps"),
        local_date(to_instant(start), tz).alias("activity_date"))


def _best(rows: DataFrame) -> DataFrame:
    return keep_first(rows, ["subject_id", "start_text"], ["raw"], ["raw", "steps", "activity_date"])


def _on_dates(days: list) -> F.Column:
    cond = F.col("activity_date").isin([d for d in days if d is not None])
    if any(d is None for d in days):
        cond = cond | F.col("activity_date").isNull()
    return cond


def apply_micro_batch(spark: SparkSession, batch: DataFrame, winners_path: str, mart_path: str, tz: str = DEFAULT_TZ) -> None:
    """Merge one micro-batch of raw step rows into the winners table and refresh the mart's touched dates."""
    # Opened first: the winners of an interrupted micro-batch must be complete before they are merged again.
    winners = PartitionedTable(spark, winners_path, WINNERS_SCHEMA, ["activity_date"])
    fresh = _best(candidate_rows(batch, tz))
    staged_new = new_location(spark, "steps-candidates")
    fresh.write.mode("overwrite").parquet(staged_new)
    fresh = spark.read.schema(WINNERS_SCHEMA).parquet(staged_new)
    # Local dates of one micro-batch: bounded by the span of dates the feed covers.
    days = [r[0] for r in fresh.select("activity_date").distinct().collect()]
    if not days:
        remove_own_folder(spark, staged_new)
        return
    if path_exists(spark, winners_path):
        stored = spark.read.schema(WINNERS_SCHEMA).parquet(winners_path).where(_on_dates(days))
        merged = _best(stored.unionByName(fresh))
    else:
        merged = fresh
    touched = [(d,) for d in days]
    winners.replace(merged, touched)
    best = spark.read.schema(WINNERS_SCHEMA).parquet(winners_path).where(_on_dates(days))
    totals = best.groupBy("subject_id", "activity_date").agg(F.sum("steps").alias("steps"))
    PartitionedTable(spark, mart_path, MART_SCHEMA, ["activity_date"]).replace(totals, touched)
    remove_own_folder(spark, staged_new)


def start_steps_daily(spark: SparkSession, source: str, mart_path: str, checkpoint: str, state_path: str,
                      available_now: bool = True, max_files_per_trigger: int | None = None,
                      tz: str = DEFAULT_TZ) -> StreamingQuery:
    """Start maintaining the daily steps mart at ``mart_path`` from raw step files appended under ``source``.

    ``checkpoint`` holds the stream's offsets and ``state_path`` the winners
    table; restarting with the same two folders resumes where the stream stopped.
    """
    reader = spark.readStream.schema(RAW_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)

    def sink(batch: DataFrame, batch_id: int) -> None:
        apply_micro_batch(batch.sparkSession, batch, state_path, mart_path, tz)

    writer = reader.parquet(source).writeStream.option("checkpointLocation", checkpoint).foreachBatch(sink)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_mart(spark: SparkSession, mart_path: str) -> DataFrame:
    """The maintained mart: ``subject_id, activity_date, steps``."""
    if not path_exists(spark, mart_path):
        return spark.createDataFrame([], MART_SCHEMA)
    return spark.read.schema(MART_SCHEMA).parquet(mart_path).select("subject_id", "activity_date", "steps")

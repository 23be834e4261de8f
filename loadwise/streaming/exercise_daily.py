"""The daily exercise mart maintained from a stream of appended session versions.

Sessions are corrected upstream: a newer version can change a session's
measures, its activity or its day, and versions may arrive in any order. The
stream therefore keeps the newest version of every session seen so far in a
table partitioned by local start date. Each micro-batch:

1. reduces its rows to one version per session and looks up the stored
   versions of just those sessions;
2. finds the sessions whose newest version changed, and notes the dates these
   leave and enter;
3. rewrites those date partitions of the sessions table, and the mart's rows of
   those dates from them. What a replaced version had added to a day is gone
   with it.

The dates are noted before anything is rewritten. When a micro-batch is
replayed after a stop, the sessions may have moved already; the noted dates
still name every part of the mart that has to follow.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loadwise.functions.dates import DEFAULT_TZ
from loadwise.functions.payloads import point_start_date
from loadwise.plans.marts import exercise_daily
from loadwise.plans.staging import newest_versions, stage_exercise
from loadwise.session import new_location
from loadwise.sources.files import path_exists, remove_own_folder
from loadwise.sources.marts_io import write_mart
from loadwise.sources.partitions import PartitionedTable
from loadwise.sources.tables import RAW_SCHEMA

MART_SCHEMA = ("subject_id bigint, activity_date date, activity_name string, duration_minutes bigint, "
               "distance_km double, calories_kcal double")
SESSIONS_SCHEMA = "subject_id bigint, name string, raw string, activity_date date"


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)


def _same_session(a: str, b: str) -> Column:
    """Sessions are named per subject; a subject's unnamed points are versions of one session."""
    return F.expr(f"{a}.subject_id = {b}.subject_id AND {a}.name <=> {b}.name")


def changed_sessions(stored: DataFrame, batch: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Sessions whose newest version changes with the ``batch``: that version, and the date it had before.

    Columns ``subject_id, name, raw, activity_date, known, old_date``.
    """
    fresh = newest_versions(batch).alias("fresh")
    known = stored.alias("stored").join(fresh, _same_session("stored", "fresh"), "left_semi")
    newest = newest_versions(known.select("subject_id", "name", "raw").unionByName(fresh.select("subject_id", "name", "raw")))
    both = newest.alias("new").join(known.alias("old"), _same_session("new", "old"), "left")
    return both.where("NOT new.raw <=> old.raw").select(
        "new.*", point_start_date(F.col("new.raw"), "exercise", tz).alias("activity_date"),
        F.col("old.raw").isNotNull().alias("known"), F.col("old.activity_date").alias("old_date"))


def apply_versions(spark: SparkSession, batch: DataFrame, batch_id: int, state_path: str, mart_path: str,
                   tz: str = DEFAULT_TZ) -> None:
    """Merge one micro-batch of raw exercise rows into the sessions and refresh the mart on the dates this changes."""
    sessions_path, dates_path = f"{state_path}/sessions", f"{state_path}/dates/batch={batch_id}"
    # Opened first: this finishes an interrupted rewrite of the sessions.
    sessions = PartitionedTable(spark, sessions_path, SESSIONS_SCHEMA, ["activity_date"])
    mart = PartitionedTable(spark, mart_path, MART_SCHEMA, ["activity_date"])
    stored = _read(spark, sessions_path, SESSIONS_SCHEMA)
    staged = new_location(spark, "exercise-changes")
    changed = write_mart(changed_sessions(stored, batch, tz), staged)
    if not path_exists(spark, f"{dates_path}/_SUCCESS"):
        write_mart(changed.select("activity_date").unionByName(changed.where("known").select(F.col("old_date").alias("activity_date"))).distinct(),
                   dates_path)
    # At most the dates the feed covers.
    dates = [tuple(r) for r in spark.read.schema("activity_date date").parquet(dates_path).collect()]
    if dates:
        days = [d for d, in dates if d is not None]
        touched = F.col("activity_date").isin(days) | (F.col("activity_date").isNull() if (None,) in dates else F.lit(False))
        stay = stored.where(touched).alias("stored").join(changed.alias("changed"), _same_session("stored", "changed"), "left_anti")
        sessions.replace(stay.unionByName(changed.select(*stay.columns)), dates)
        now = _read(spark, sessions_path, SESSIONS_SCHEMA).where(F.col("activity_date").isin(days))
        mart.replace(exercise_daily(stage_exercise(now), tz=tz), dates)
    remove_own_folder(spark, staged)


def start_exercise_daily(spark: SparkSession, source: str, mart_path: str, checkpoint: str, state_path: str,
                         available_now: bool = True, max_files_per_trigger: int | None = None,
                         tz: str = DEFAULT_TZ) -> StreamingQuery:
    """Start maintaining the daily exercise mart at ``mart_path`` from raw files appended under ``source``.

    ``checkpoint`` holds the stream's offsets and ``state_path`` the sessions;
    restarting with the same two folders resumes where the stream stopped.
    """
    reader = spark.readStream.schema(RAW_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)

    def sink(batch: DataFrame, batch_id: int) -> None:
        apply_versions(batch.sparkSession, batch, batch_id, state_path, mart_path, tz)

    writer = reader.parquet(source).writeStream.option("checkpointLocation", checkpoint).foreachBatch(sink)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_mart(spark: SparkSession, mart_path: str) -> DataFrame:
    """The maintained mart, with the columns of :func:`loadwise.plans.marts.exercise_daily`."""
    return _read(spark, mart_path, MART_SCHEMA).select(*[c.split()[0] for c in MART_SCHEMA.split(", ")])

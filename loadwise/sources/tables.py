"""Explicit schemas and readers for the landed tables.

A folder holds one Parquet dataset per table, ``<folder>/<name>.parquet``.
Reading with an explicit schema skips inference and lets Spark prune columns
and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RAW_SCHEMA = "subject_id bigint, name string, raw string, loaded_at timestamp"

SCHEMAS = {
    "subjects": "subject_id bigint, display_name string, enrolled_on date, step_goal bigint",
    "steps_raw": RAW_SCHEMA,
    "exercise_raw": RAW_SCHEMA,
    "azm_raw": RAW_SCHEMA,
    "fetch_log": (
        "fetch_id bigint, subject_id bigint, feed string, day date, attempt int, "
        "http_status int, fetched_at timestamp"
    ),
    "api_pages": (
        "page_id bigint, fetch_id bigint, subject_id bigint, feed string, day date, "
        "page_no int, received_at timestamp, body string"
    ),
}

# Raw table of each feed.
RAW_TABLE = {"exercise": "exercise_raw", "steps": "steps_raw", "active_zone_minutes": "azm_raw"}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder`` with its explicit schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def read_raw(spark: SparkSession, folder: str, feed: str) -> DataFrame:
    """Scan the raw table of ``feed`` (``exercise``, ``steps`` or ``active_zone_minutes``)."""
    return read_table(spark, folder, RAW_TABLE[feed])


class Tables:
    """The landed tables of one folder, read lazily by name."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.folder, name)
        raise AttributeError(name)

    def raw(self, feed: str) -> DataFrame:
        return read_raw(self.spark, self.folder, feed)

"""Stored tables after an interrupted change, and what jobs leave beside their results. All rows are made up."""

import logging
from datetime import date

import pytest

from compare import rows_of_spark
from loadwise.jobs import daily, marts
from loadwise.plans.daily import Warehouse
from loadwise.session import new_location
from loadwise.sources.files import path_exists, remove_own_folder
from loadwise.sources.partitions import PartitionedTable
from loadwise.streaming import steps_daily as stream

DAY = date(2026, 4, 9)
ROWS = "subject_id bigint, name string, raw string, loaded_at timestamp, feed string, civil_date date"


def names(store):
    return sorted(r.name for r in store.read().collect())


def stop_after_deleting(monkeypatch, folder):
    """Stop a rewrite where Spark has removed the old partition and not yet moved the new one in."""
    def stopped(self, staged):
        remove_own_folder(self.spark, f"{self.path}/{folder}")
        raise KeyboardInterrupt
    monkeypatch.setattr(PartitionedTable, "_publish", stopped)


def test_an_interrupted_micro_batch_keeps_earlier_steps(spark, monkeypatch):
    def batch(subject, clock, count):
        raw = (f'{{"dataSource":{{"platform":"FITBIT"}},"steps":{{"count":"{count}",'
               f'"interval":{{"startTime":"2026-04-09T{clock}:00Z"}}}}}}')
        return spark.createDataFrame([(subject, "s", raw, None)], "subject_id bigint, name string, raw string, loaded_at timestamp")

    winners, mart = new_location(spark, "winners"), new_location(spark, "mart")
    stream.apply_micro_batch(spark, batch(1, "01:00", 10), winners, mart)
    with monkeypatch.context() as m:
        stop_after_deleting(m, f"activity_date={DAY}")
        with pytest.raises(KeyboardInterrupt):
            stream.apply_micro_batch(spark, batch(2, "02:00", 5), winners, mart)
    stream.apply_micro_batch(spark, batch(2, "02:00", 5), winners, mart)
    assert sorted(rows_of_spark(stream.read_mart(spark, mart))) == [(1, DAY, 10), (2, DAY, 5)]


def test_an_export_replaces_the_one_before(spark, data_root):
    out = new_location(spark, "exports")
    first = daily.export_marts_job(spark, f"{data_root}/sf0.001", out).collect()
    path = Warehouse(spark, out).published().path
    assert daily.export_marts_job(spark, f"{data_root}/sf0.001", out).collect() == first
    newest = Warehouse(spark, out).published()
    assert newest.path != path and path_exists(spark, newest.table_path("acwr_daily"))


def test_an_empty_steps_build_is_not_published(spark, tmp_path, caplog):
    from loadwise.sources.tables import SCHEMAS
    for name, schema in SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/{name}.parquet")
    out = new_location(spark, "steps")
    with caplog.at_level(logging.ERROR):
        assert marts.steps_daily_job(spark, str(tmp_path), out).count() == 0
    assert not path_exists(spark, out) and "not published" in caplog.text

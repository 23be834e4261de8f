"""Versions of sessions in any order, in pieces, with stops. All sessions are made up."""

import itertools
import json
import random

import pytest

from compare import assert_same, rows_of_spark
from loadwise.plans.marts import exercise_daily
from loadwise.plans.staging import stage_exercise
from loadwise.session import new_location
from loadwise.sources.partitions import PartitionedTable
from loadwise.streaming import exercise_daily as stream

RAW = "subject_id bigint, name string, raw string"


def version(subject, name, day, updated, activity="Walk", kcal=None, minutes=30):
    interval = {"startTime": f"2026-04-{day:02}T01:00:00Z", "endTime": f"2026-04-{day:02}T01:{minutes}:00Z"} if day else {}
    body = {"displayName": activity, "interval": interval, "metricsSummary": {"caloriesKcal": kcal} if kcal else {}}
    return subject, name, json.dumps({"exercise": body | ({"updateTime": f"2026-05-{updated:02}T00:00:00Z"} if updated else {})})


VERSIONS = [
    version(1, "a", 1, 1, kcal=100), version(1, "a", 2, 2), version(1, "a", 1, None, "Run"),       # moves to another day, loses its calories
    version(1, "b", 1, 1, kcal=7), version(1, "b", 1, 1, kcal=9), version(1, "b", 1, 1, kcal=9),   # a tie and a repeat
    version(1, "c", 3, 1), version(1, "c", None, 2),                                               # loses its start
    version(2, None, 1, 1), version(2, None, 5, 3, "Swim"), version(2, None, 4, 2),                # unnamed points are one session
    version(2, "a", 1, 1, "Row", 1.5),
]


def check(spark, landed, mart):
    assert_same(rows_of_spark(stream.read_mart(spark, mart)), rows_of_spark(exercise_daily(stage_exercise(spark.createDataFrame(landed, RAW)))))


@pytest.mark.parametrize("seed", [1, 2])
def test_any_order_of_versions_gives_the_daily_mart(spark, seed):
    order = random.Random(seed).sample(VERSIONS, len(VERSIONS))
    state, mart = new_location(spark, "sessions"), new_location(spark, "mart")
    for i, rows in enumerate(itertools.batched(order, 4)):
        stream.apply_versions(spark, spark.createDataFrame(list(rows), RAW), i, state, mart)
        check(spark, order[:4 * i + 4], mart)


@pytest.mark.parametrize("stop_at", [1, 2])
def test_a_replay_after_a_stop_takes_back_the_old_share(spark, monkeypatch, stop_at):
    """The stop comes before the sessions are rewritten, or between them and the mart."""
    state, mart = new_location(spark, "sessions"), new_location(spark, "mart")
    stream.apply_versions(spark, spark.createDataFrame(VERSIONS[:1], RAW), 0, state, mart)
    real, calls = PartitionedTable.replace, []

    def replace(*args):
        calls.append(1)
        if len(calls) == stop_at:
            raise RuntimeError("stopped")
        return real(*args)

    monkeypatch.setattr(PartitionedTable, "replace", replace)
    moved = spark.createDataFrame(VERSIONS[1:2], RAW)
    with pytest.raises(RuntimeError, match="stopped"):
        stream.apply_versions(spark, moved, 1, state, mart)
    stream.apply_versions(spark, moved, 1, state, mart)
    check(spark, VERSIONS[:2], mart)

"""Spellings, overlaps and overload on small made-up rows."""

from datetime import date, datetime, timedelta, timezone

from loadwise.functions.names import plain_name
from loadwise.plans import patterns


def test_spellings_share_the_most_frequent_label(spark):
    names = ["Walk"] * 3 + [" walk"] * 3 + ["Ｗａｌｋ", "Walk　 ", "ウォーキング", "ウォｰキング", "Straße  run", "STRASSE RUN", "", " \t", "Café", "Cafe", None]
    rows = {r.activity_name: (r.label, r.sessions, r.group_sessions) for r in patterns.activity_labels(spark.createDataFrame([(x,) for x in names], "activity_name string")).collect()}
    walks = {x: (" walk", names.count(x), 8) for x in ("Walk", " walk", "Ｗａｌｋ", "Walk　 ")}
    assert {k: rows[k] for k in walks} == walks
    assert rows["Straße  run"] == ("STRASSE RUN", 1, 2) and rows[" \t"] == ("", 1, 2) and rows["Café"][0] == "Café"
    assert len(rows) == len(set(names) - {None}) and all(rows[label][0] == label for label, _, _ in rows.values())
    assert plain_name("\x1cA\x1c") == "\x1ca\x1c"


def test_touching_sessions_do_not_overlap(spark):
    def at(h, m):
        return datetime(2026, 4, 1, h, m, tzinfo=timezone.utc)
    rows = [(1, at(10, 0), at(11, 0), "a"), (1, at(10, 50), at(11, 20), None), (1, at(11, 20), at(11, 40), "a"),
            (2, at(8, 0), at(12, 0), "a"), (2, at(8, 30), at(8, 40), "b"), (2, at(11, 0), at(11, 30), "b"), (2, at(9, 0), at(8, 0), "c")]
    got = patterns.overlapping_sessions(spark.createDataFrame(rows, "subject_id bigint, start_time timestamp, end_time timestamp, source_app string"))
    assert {r.subject_id: (r.sessions, r.apps, r.counted_minutes, r.covered_minutes) for r in got.collect()} == {1: (2, 1, 90, 80), 2: (3, 2, 280, 240)}


def test_a_missing_ratio_ends_an_episode(spark):
    first = date(2026, 4, 1)
    ratios = [None, 1.5, 1.6, 1.9, None, 1.7]
    days = spark.createDataFrame([(1, first + timedelta(days=i), 10, x) for i, x in enumerate(ratios)], "subject_id bigint, d date, load bigint, acwr double")
    loads = spark.createDataFrame([(1, first, None, 5), (1, first, "b", 5), (1, first, "a", 5), (1, first + timedelta(days=4), None, 9)],
                                  "subject_id bigint, activity_date date, category string, load bigint")
    rows = patterns.overload_episodes(days, loads).orderBy("start_date").collect()
    assert [tuple(r)[1:] for r in rows] == [(first + timedelta(days=2), first + timedelta(days=3), 2, 1.9, 40, "a", 5),
                                            (first + timedelta(days=5), first + timedelta(days=5), 1, 1.7, 60, None, 14)]

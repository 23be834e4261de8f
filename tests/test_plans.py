"""The physical plans the marts should have: JVM-only, partitioned by subject, narrow scans."""

from loadwise.plans.build import MartSet
from loadwise.sources.tables import Tables


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_marts_run_without_python(spark, data_root):
    m = MartSet.from_tables(Tables(spark, f"{data_root}/sf0.001"))
    for df in (m.acwr_daily, m.strength_streak, m.exercise_daily_categorized, m.steps_daily):
        text = plan(df)
        assert "Python" not in text and "ArrowEval" not in text


def test_ratio_windows_are_partitioned_by_subject(spark, data_root):
    text = plan(MartSet.from_tables(Tables(spark, f"{data_root}/sf0.001")).acwr_daily)
    windows = [line for line in text.splitlines() if "Window [" in line]
    # The two trailing means and the row position share one window, partitioned by subject.
    assert len(windows) == 1 and "], [subject_id#" in windows[0]


def test_scans_read_only_needed_columns(spark, data_root):
    m = MartSet.from_tables(Tables(spark, f"{data_root}/sf0.001"))
    text = plan(m.steps_daily)
    assert "ReadSchema: struct<subject_id:bigint,raw:string>" in text
    assert "loaded_at" not in text


def test_dedup_combines_before_the_shuffle(spark, data_root):
    text = plan(MartSet.from_tables(Tables(spark, f"{data_root}/sf0.001")).stg_steps)
    assert "partial_min" in text


def test_dedup_shuffles_the_raw_text_once(spark, data_root):
    text = plan(MartSet.from_tables(Tables(spark, f"{data_root}/sf0.001")).stg_steps)
    assert "_order0" not in text and "partial_min(struct(raw, raw#" in text

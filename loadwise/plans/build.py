"""All staged frames and marts over one set of raw feeds, built lazily and shared.

A job asks for the marts it needs; each is defined once, so a plan that uses
``exercise_daily`` twice (for example the ratio mart and the weekly mart) holds
one subtree that Spark can reuse.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame

from loadwise import SUBJECT
from loadwise.functions.dates import DEFAULT_TZ
from loadwise.plans import marts, staging
from loadwise.sources.tables import Tables

DAILY_MARTS = ("exercise_daily", "exercise_daily_categorized", "steps_daily", "load_daily", "strength_daily")
DERIVED_MARTS = ("exercise_weekly", "exercise_monthly", "acwr_daily", "strength_weekly", "strength_streak")
ALL_MARTS = DAILY_MARTS + DERIVED_MARTS
# Date column of each daily mart, by which it is partitioned and refreshed.
MART_DATE = {name: "activity_date" for name in DAILY_MARTS}


class MartSet:
    """Staging frames and the ten marts over the given raw feeds and subjects."""

    def __init__(self, exercise_raw: DataFrame, steps_raw: DataFrame, azm_raw: DataFrame,
                 subjects: DataFrame | None = None, keys: Sequence[str] = SUBJECT, tz: str = DEFAULT_TZ):
        self.exercise_raw = exercise_raw
        self.steps_raw = steps_raw
        self.azm_raw = azm_raw
        self._subjects = subjects
        self.keys = list(keys)
        self.tz = tz

    @classmethod
    def from_tables(cls, tables: Tables, **kw) -> "MartSet":
        return cls(tables.exercise_raw, tables.steps_raw, tables.azm_raw, tables.subjects, **kw)

    @property
    def subjects(self) -> DataFrame:
        if self._subjects is None:
            raise ValueError("these marts were built without a subjects table")
        return self._subjects

    @cached_property
    def stg_exercise(self) -> DataFrame:
        return staging.stage_exercise(self.exercise_raw, self.keys)

    @cached_property
    def stg_steps(self) -> DataFrame:
        return staging.stage_steps(self.steps_raw, self.keys)

    @cached_property
    def stg_azm(self) -> DataFrame:
        return staging.stage_azm(self.azm_raw, self.keys)

    @cached_property
    def exercise_daily(self) -> DataFrame:
        return marts.exercise_daily(self.stg_exercise, self.keys, self.tz)

    @cached_property
    def exercise_daily_categorized(self) -> DataFrame:
        return marts.exercise_daily_categorized(self.stg_exercise, self.keys, self.tz)

    @cached_property
    def steps_daily(self) -> DataFrame:
        return marts.steps_daily(self.stg_steps, self.keys, self.tz)

    @cached_property
    def load_daily(self) -> DataFrame:
        return marts.load_daily(self.stg_azm, self.keys, self.tz)

    @cached_property
    def strength_daily(self) -> DataFrame:
        return marts.strength_daily(self.stg_exercise, self.keys, self.tz)

    @cached_property
    def exercise_weekly(self) -> DataFrame:
        return marts.exercise_weekly(self.exercise_daily, self.keys)

    @cached_property
    def exercise_monthly(self) -> DataFrame:
        return marts.exercise_monthly(self.exercise_daily, self.keys)

    @cached_property
    def acwr_daily(self) -> DataFrame:
        return marts.acwr_daily(self.load_daily, self.steps_daily, self.exercise_daily, self.keys)

    @cached_property
    def strength_weekly(self) -> DataFrame:
        return marts.strength_weekly(self.strength_daily, self.exercise_daily, self.keys)

    @cached_property
    def strength_streak(self) -> DataFrame:
        return marts.strength_streak(self.strength_weekly, self.subjects, self.keys)

    def persist_staging(self) -> "MartSet":
        """Keep the staged frames while several marts are built from them.

        Staged exercise feeds three daily marts; persisting it (memory, then
        local disk, recomputed from lineage if an executor is lost) runs its
        deduplicating shuffle once instead of three times.
        """
        for name in ("stg_exercise", "stg_steps", "stg_azm"):
            self.__dict__[name] = getattr(self, name).persist(StorageLevel.MEMORY_AND_DISK)
        return self

    def unpersist_staging(self) -> None:
        for name in ("stg_exercise", "stg_steps", "stg_azm"):
            if name in self.__dict__:
                self.__dict__[name].unpersist()

    def mart(self, name: str) -> DataFrame:
        if name not in ALL_MARTS:
            raise KeyError(name)
        return getattr(self, name)


def register_views(marts: MartSet, prefix: str = "") -> list[str]:
    """Name the staged frames and the marts as temporary views for ad hoc SQL; returns the view names."""
    names = []
    for name in ("stg_exercise", "stg_steps", "stg_azm", *ALL_MARTS):
        if name == "strength_streak" and marts._subjects is None:
            continue
        getattr(marts, name).createOrReplaceTempView(prefix + name)
        names.append(prefix + name)
    return names


class DerivedMarts(MartSet):
    """Marts over the five daily marts, which are given (for example read from storage).

    Derived marts are computed from them, unless they are given, too.
    """

    def __init__(self, given: dict[str, DataFrame], subjects: DataFrame | None = None,
                 keys: Sequence[str] = SUBJECT, tz: str = DEFAULT_TZ):
        super().__init__(None, None, None, subjects, keys, tz)
        if missing := set(DAILY_MARTS) - set(given):
            raise ValueError(f"daily marts not given: {sorted(missing)}")
        self.__dict__.update(given)

"""The daily run: apply the newest batch, gate freshness, refresh touched days, rebuild, audit.

Daily marts are refreshed only on the local dates the batch touched (a date
partition is recomputed for all subjects at once); derived marts are rebuilt
from the refreshed daily marts as stored. The result equals a full rebuild
from the raw feeds after the batch. Marts are published only when every
blocking audit passes.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwise.functions.dates import DEFAULT_TZ
from loadwise.functions.payloads import FEEDS, point_start_date
from loadwise.plans import ingest
from loadwise.plans.audits import not_null_report, steps_has_rows, unique_report
from loadwise.plans.build import DAILY_MARTS, DERIVED_MARTS, DerivedMarts, MartSet
from loadwise.session import shared_root
from loadwise.sources.files import create_marker, path_exists, subfolders
from loadwise.sources.marts_io import read_back, write_mart
from loadwise.sources.raw_store import RawStore

log = logging.getLogger(__name__)

# The raw feed whose rows each daily mart is computed from.
MART_FEED = {
    "exercise_daily": "exercise",
    "exercise_daily_categorized": "exercise",
    "strength_daily": "exercise",
    "steps_daily": "steps",
    "load_daily": "active_zone_minutes",
}


class Build:
    """One set of marts and reports below its own folder."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def table_path(self, name: str) -> str:
        return f"{self.path}/{name}"

    def write(self, name: str, df: DataFrame) -> DataFrame:
        return write_mart(df, self.table_path(name), "activity_date" if name in DAILY_MARTS else None)

    def read(self, name: str, like: DataFrame) -> DataFrame:
        return read_back(self.spark, self.table_path(name), like)

    def mark(self, marker: str) -> None:
        create_marker(self.spark, self.table_path(marker))


class Warehouse:
    """Builds of the ten marts below one folder, of which one is published.

    A build is written beside the published one. Creating its ``PUBLISHED``
    marker is a single step, so readers find all ten marts of one build or all
    of the other. A build that failed its audits is ``COMPLETE`` but not
    published; the next run continues from it, since its marts belong to the
    raw rows as stored.
    """

    COMPLETE = "_COMPLETE"
    PUBLISHED = "_PUBLISHED"

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _numbers(self, marker: str | None = None) -> list[int]:
        numbers = sorted(int(x.removeprefix("build-")) for x in subfolders(self.spark, self.path) if x.startswith("build-"))
        return [n for n in numbers if marker is None or path_exists(self.spark, self._build(n).table_path(marker))]

    def _build(self, number: int) -> Build:
        return Build(self.spark, f"{self.path}/build-{number:08d}")

    def new_build(self) -> Build:
        return self._build(max(self._numbers(), default=0) + 1)

    def newest(self, marker: str) -> Build:
        numbers = self._numbers(marker)
        if not numbers:
            raise ValueError(f"no build with {marker} in {self.path}")
        return self._build(numbers[-1])

    def published(self) -> Build:
        return self.newest(self.PUBLISHED)

    def after_complete(self) -> list[Build]:
        """Builds begun after the newest complete one: those of runs that stopped half-way, or of the current run."""
        done = self._numbers(self.COMPLETE)[-1]
        return [self._build(n) for n in self._numbers() if n > done]

    def dates_to_refresh(self) -> dict[str, list]:
        """Per feed, the dates touched since the newest complete build, runs that stopped half-way included."""
        dates: dict[str, set] = {feed: set() for feed in FEEDS}
        for build in self.after_complete():
            touched = build.table_path(TOUCHED)
            if path_exists(self.spark, f"{touched}/_SUCCESS"):
                for r in self.spark.read.schema("feed string, activity_date date").parquet(touched).collect():
                    dates[r.feed].add(r.activity_date)
        return {feed: sorted(d for d in days if d is not None) for feed, days in dates.items()}


TOUCHED = "touched_dates"


def rows_starting_on(rows: DataFrame, feed: str, dates, tz: str = DEFAULT_TZ, undated: bool = False) -> DataFrame:
    """Stored raw rows of ``feed`` whose point starts on one of the local ``dates``, or with ``undated`` on no known date.

    Uses the store's ``start_date`` column, so the filter reaches the Parquet
    scan; rows stored without one are parsed instead.
    """
    days = list(dates)
    computed = point_start_date(F.col("raw"), feed, tz)
    wanted = computed.isin(days) | computed.isNull() if undated else computed.isin(days)
    if "start_date" not in rows.columns or tz != DEFAULT_TZ:
        return rows.where(wanted)
    stored = F.col("start_date")
    return rows.where(stored.isin(days) | (stored.isNull() & wanted))


def exercise_rows_for_dates(exercise_raw: DataFrame, dates, tz: str = DEFAULT_TZ) -> DataFrame:
    """Every stored version of the exercise points that may win on one of ``dates``.

    A point's winning version is one of its versions, so a point that wins on a
    date has some version starting on that date. Only those points are
    deduplicated again when a few dates are refreshed, instead of the whole
    feed. Unnamed points share one group per subject and are kept together.
    """
    on_dates = rows_starting_on(exercise_raw, "exercise", dates, tz)
    points = on_dates.select(F.col("subject_id").alias("_s"), F.col("name").alias("_n")).distinct()
    same = (exercise_raw["subject_id"] == points["_s"]) & exercise_raw["name"].eqNullSafe(points["_n"])
    return exercise_raw.join(points, same, "left_semi").select("subject_id", "name", "raw")


def rows_for_dates(store: RawStore, dates_by_feed: dict[str, list], tz: str = DEFAULT_TZ) -> dict[str, DataFrame]:
    """Per feed, the stored rows that decide the daily marts on that feed's ``dates``.

    Steps and zone minutes deduplicate on keys that include the start time
    text, so every version of a point starts on the same day and only rows
    starting on a listed date matter. Exercise points deduplicate by name
    across days, so every version of a point with one version on a listed date
    is kept. A feed without dates gives no rows, but for steps without a
    readable start: the daily steps mart counts them under no date.
    """
    out = {}
    for feed in FEEDS:
        rows = store.feed(feed)
        dates = sorted(dates_by_feed.get(feed, []))
        if feed == "steps":
            out[feed] = rows_starting_on(rows, feed, dates, tz, undated=True).select("subject_id", "name", "raw")
        elif not dates:
            out[feed] = rows.where(F.lit(False)).select("subject_id", "name", "raw")
        elif feed == "exercise":
            out[feed] = exercise_rows_for_dates(rows, dates, tz)
        else:
            out[feed] = rows_starting_on(rows, feed, dates, tz).select("subject_id", "name", "raw")
    return out


def store_marts(store: RawStore, subjects: DataFrame) -> MartSet:
    """The marts over the raw feeds currently in ``store``."""
    feeds = {feed: store.feed(feed).select("subject_id", "name", "raw") for feed in FEEDS}
    return MartSet(feeds["exercise"], feeds["steps"], feeds["active_zone_minutes"], subjects)


def write_marts(build: Build, fresh: MartSet, subjects: DataFrame) -> dict[str, DataFrame]:
    """Write daily marts from the raw feeds, then derived marts from the stored daily marts; returns all ten as stored."""
    fresh.persist_staging()
    daily = {name: build.write(name, fresh.mart(name)) for name in DAILY_MARTS}
    fresh.unpersist_staging()
    derived = DerivedMarts(daily, subjects)
    return {**daily, **{name: build.write(name, derived.mart(name)) for name in DERIVED_MARTS}}


def build_all(store: RawStore, subjects: DataFrame, warehouse: Warehouse) -> dict[str, DataFrame]:
    """Full build of the ten marts, published."""
    build = warehouse.new_build()
    marts = write_marts(build, store_marts(store, subjects), subjects)
    build.mark(Warehouse.COMPLETE)
    build.mark(Warehouse.PUBLISHED)
    return marts


@dataclass
class DailyRunReport:
    """What one daily run did; ``violations`` holds every finding of each audit."""

    marts: dict[str, DataFrame]
    freshness: DataFrame
    violations: dict[str, DataFrame]
    refreshed_dates: dict[str, list] = field(default_factory=dict)
    freshness_failed: bool = False
    published: bool = False


def audit_build(build: Build, marts: dict[str, DataFrame], subjects: DataFrame, steps_dates: list) -> dict[str, DataFrame]:
    """Store every violation of the blocking audits beside the marts and return them per audit."""
    found = {
        "null_values": not_null_report(marts).where(~F.col("passed")),
        "repeated_grain": unique_report(marts),
    }
    if steps_dates:
        has_rows = steps_has_rows(marts["steps_daily"], subjects, steps_dates[0], steps_dates[-1])
        found["no_steps_in_range"] = has_rows.where(~F.col("passed"))
    return {name: build.write(f"audit_{name}", rows) for name, rows in found.items()}


def daily_run(store: RawStore, warehouse: Warehouse, subjects: DataFrame, fetch_log: DataFrame,
              api_pages: DataFrame, run_end, expected_date, apply) -> DailyRunReport:
    """Run the daily job over an existing store and warehouse.

    ``apply(store, fetch_log, api_pages, run_end, landed=points)`` applies the
    batch to the store, given the pages already parsed into points. The touched
    local dates are stored before that, so a run that stops later leaves them
    to the next one. All marts go to a new build, which is published only when
    no audit finds a violation.
    """
    shared_root(store.spark)  # checkpoint() below writes to the shared folder
    # Parse the pages once: the touched dates, the rewritten partitions and the
    # apply step all read the same points.
    landed = ingest.stage_points(api_pages)
    before = {feed: store.feed(feed).drop("feed") for feed in FEEDS}
    after = ingest.apply_batch(before, fetch_log, api_pages, run_end, landed=landed)
    touched = ingest.touched_dates(before, after.feeds, parts=after.parts)
    last = warehouse.newest(Warehouse.COMPLETE)
    build = warehouse.new_build()
    build.write(TOUCHED, touched.select("feed", "activity_date").distinct())
    per_feed = warehouse.dates_to_refresh()

    apply(store, fetch_log, api_pages, run_end, landed=landed)

    gate = build.write("freshness", ingest.freshness({f: store.feed(f).drop("feed") for f in FEEDS}, subjects, expected_date))
    failed_gate = ingest.freshness_failed(gate, build.table_path("freshness"))

    narrowed = rows_for_dates(store, per_feed)
    fresh = MartSet(narrowed["exercise"], narrowed["steps"], narrowed["active_zone_minutes"], subjects)
    fresh.persist_staging()
    refreshed = {name: per_feed[MART_FEED[name]] for name in DAILY_MARTS}
    daily = {}
    for name, dates in refreshed.items():
        new = fresh.mart(name)
        again = F.col("activity_date").isin(dates) | F.col("activity_date").isNull()
        kept = last.read(name, new).where(~again)
        daily[name] = build.write(name, kept.unionByName(new.where(again)))
    fresh.unpersist_staging()
    derived = DerivedMarts(daily, subjects)
    marts = {**daily, **{name: build.write(name, derived.mart(name)) for name in DERIVED_MARTS}}
    build.mark(Warehouse.COMPLETE)

    violations = audit_build(build, marts, subjects, refreshed["steps_daily"])
    found = {name: rows.count() for name, rows in violations.items()}
    passed = not any(found.values())
    if passed:
        build.mark(Warehouse.PUBLISHED)
    else:
        log.error("not published, audit violations: %s; all of them in %s", found, build.path)
    return DailyRunReport(marts=marts, freshness=gate, violations=violations, refreshed_dates=refreshed,
                          freshness_failed=failed_gate, published=passed)

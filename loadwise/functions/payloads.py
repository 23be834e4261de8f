"""Schemas of the JSON data points of the three feeds.

The point's own ``name`` is not part of these schemas: the raw tables carry
it as a column. Every leaf is read as a string and cast afterwards, because numbers arrive
either quoted or bare; a string leaf keeps both spellings. Unknown fields are
ignored and missing ones are NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from loadwise.functions.dates import DEFAULT_TZ, civil_date, local_date, to_instant

# Feed names as used in tables and fetch logs, and the payload root of each.
FEEDS = ("exercise", "steps", "active_zone_minutes")
FEED_ROOT = {
    "exercise": "exercise",
    "steps": "steps",
    "active_zone_minutes": "activeZoneMinutes",
}

_INTERVAL = (
    "interval struct<startTime string, endTime string, "
    "civilStartTime struct<date struct<year string, month string, day string>>>"
)

EXERCISE_POINT = (
    "dataSource struct<platform string, application struct<packageName string>>, "
    "exercise struct<exerciseType string, displayName string, activeDuration string, "
    "updateTime string, notes string, " + _INTERVAL + ", "
    "metricsSummary struct<caloriesKcal string, distanceMillimeters string, "
    "steps string, activeZoneMinutes string>>"
)

STEPS_POINT = (
    "dataSource struct<platform string, device struct<formFactor string>>, "
    "steps struct<count string, " + _INTERVAL + ">"
)

AZM_POINT = (
    "dataSource struct<platform string>, "
    "activeZoneMinutes struct<heartRateZone string, activeZoneMinutes string, " + _INTERVAL + ">"
)

FEED_POINT = {"exercise": EXERCISE_POINT, "steps": STEPS_POINT, "active_zone_minutes": AZM_POINT}

# The part every feed shares: the interval under the feed's root.
_CIVIL_ONLY = "{root} struct<interval struct<civilStartTime struct<date struct<year string, month string, day string>>>>"
_START_ONLY = "{root} struct<interval struct<startTime string>>"
_CIVIL_AND_START = ("{root} struct<interval struct<startTime string, "
                    "civilStartTime struct<date struct<year string, month string, day string>>>>")

PAGE_BODY = "dataPoints array<string>, nextPageToken string"


def parse_point(raw: Column, feed: str) -> Column:
    """Parse a data point of ``feed`` into a struct with string leaves."""
    return F.from_json(raw, FEED_POINT[feed])


def point_civil_date(raw: Column, feed: str) -> Column:
    """Device-local civil start date of a point; NULL when missing or impossible."""
    root = FEED_ROOT[feed]
    p = F.from_json(raw, _CIVIL_ONLY.format(root=root))
    d = p[root]["interval"]["civilStartTime"]["date"]
    return civil_date(d["year"], d["month"], d["day"])


def point_civil_date_any(raw: Column, feed: Column) -> Column:
    """:func:`point_civil_date` for a row whose feed name is in a column."""
    branches = None
    for name in FEEDS:
        value = point_civil_date(raw, name)
        branches = F.when(feed == name, value) if branches is None else branches.when(feed == name, value)
    return branches


def point_start_text(raw: Column, feed: str) -> Column:
    """Start time text of a point, as written."""
    root = FEED_ROOT[feed]
    return F.from_json(raw, _START_ONLY.format(root=root))[root]["interval"]["startTime"]


def point_start_date(raw: Column, feed: str, tz: str = DEFAULT_TZ) -> Column:
    """Local date of a point's start time in ``tz``; NULL without a valid start time."""
    return local_date(to_instant(point_start_text(raw, feed)), tz)


def point_start_date_any(raw: Column, feed: Column, tz: str = DEFAULT_TZ) -> Column:
    """:func:`point_start_date` for a row whose feed name is in a column."""
    branches = None
    for name in FEEDS:
        value = point_start_date(raw, name, tz)
        branches = F.when(feed == name, value) if branches is None else branches.when(feed == name, value)
    return branches


def point_dates(raw: Column, feed: str, tz: str = DEFAULT_TZ) -> tuple[Column, Column]:
    """``(civil date, local start date)`` of a point from one parse of ``raw``."""
    root = FEED_ROOT[feed]
    interval = F.from_json(raw, _CIVIL_AND_START.format(root=root))[root]["interval"]
    d = interval["civilStartTime"]["date"]
    return civil_date(d["year"], d["month"], d["day"]), local_date(to_instant(interval["startTime"]), tz)


def point_name(raw: Column) -> Column:
    """Top-level ``name`` of a point, NULL if absent."""
    return F.get_json_object(raw, "$.name")


def parse_once(raw: Column, schema: str) -> Column:
    """Generator expression giving the top-level fields of ``schema`` parsed from ``raw`` as columns.

    Catalyst rewrites a ``from_json`` read through several fields into one
    narrower parse per field, and a filter pushed below the projection parses
    again, so a point could be parsed four times. Parsing inside a one-row
    ``inline`` keeps it to a single parse per row. Use as
    ``df.select(*columns, parse_once(F.col("raw"), schema))``.
    """
    return F.inline(F.array(F.from_json(raw, schema)))

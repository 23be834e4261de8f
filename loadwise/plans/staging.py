"""Staging: deduplicate raw data points and extract typed columns.

Each stage reads a raw feed (``subject_id, name, raw, ...``), keeps one row per
point key and parses the winning JSON text once with an explicit schema. Only
the key and the raw text travel through the deduplicating shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadwise import SUBJECT
from loadwise.functions.dates import to_instant
from loadwise.functions.payloads import AZM_POINT, EXERCISE_POINT, STEPS_POINT, parse_once
from loadwise.operators.dedup import keep_first

# Steps from other platforms repeat the same walk a few milliseconds apart.
PRIMARY_PLATFORM = "FITBIT"


def newest_versions(exercise_raw: DataFrame, keys: Sequence[str] = SUBJECT) -> DataFrame:
    """The raw text of each exercise point's newest version: ``keys, name, raw``.

    Per ``keys`` and point ``name`` (NULL names form one group) the row with the
    latest ``exercise.updateTime`` wins; rows without one lose and ties go to the
    smallest raw text.
    """
    keys = list(keys)
    updated = to_instant(F.get_json_object("raw", "$.exercise.updateTime"))
    return keep_first(
        exercise_raw.select(*keys, "name", "raw", updated.alias("update_time")),
        by=[*keys, "name"],
        order=[F.col("update_time").isNull(), -F.unix_micros("update_time"), "raw"],
        columns=["raw"],
    )


def stage_exercise(exercise_raw: DataFrame, keys: Sequence[str] = SUBJECT) -> DataFrame:
    """Newest version of each exercise point, with typed session columns.

    Dedup (see :func:`newest_versions`) runs before any date filter: an update
    can move a session to another day.
    """
    keys = list(keys)
    winners = newest_versions(exercise_raw, keys)
    e = F.col("exercise")
    m = e["metricsSummary"]
    distance_mm = m["distanceMillimeters"].cast("double")
    return winners.select(*keys, "name", parse_once(F.col("raw"), EXERCISE_POINT)).select(
        *keys,
        "name",
        to_instant(e["interval"]["startTime"]).alias("start_time"),
        to_instant(e["interval"]["endTime"]).alias("end_time"),
        e["exerciseType"].alias("exercise_type"),
        e["displayName"].alias("activity_name"),
        F.regexp_replace(e["activeDuration"], "s$", "").cast("double").alias("active_duration_sec"),
        m["caloriesKcal"].cast("double").alias("calories_kcal"),
        distance_mm.alias("distance_mm"),
        (distance_mm / 1e6).alias("distance_km"),
        m["steps"].cast("bigint").alias("steps"),
        m["activeZoneMinutes"].cast("bigint").alias("active_zone_minutes"),
        e["notes"].alias("notes"),
        F.col("dataSource.application.packageName").alias("source_app"),
    )


def stage_steps(steps_raw: DataFrame, keys: Sequence[str] = SUBJECT,
                platform: str = PRIMARY_PLATFORM) -> DataFrame:
    """Primary-platform step intervals, one per start-time text, with typed columns.

    The platform and start-time filter runs before deduplication; the order
    changes the result. Two spellings of one instant stay two rows.
    """
    keys = list(keys)
    head = parse_once(F.col("raw"), "dataSource struct<platform string>, steps struct<interval struct<startTime string>>")
    kept = (
        steps_raw.select(*keys, "raw", head)
        .where((F.col("dataSource.platform") == platform) & F.col("steps.interval.startTime").isNotNull())
        .select(*keys, "raw", F.col("steps.interval.startTime").alias("start_text"))
    )
    winners = keep_first(kept, by=[*keys, "start_text"], order=["raw"], columns=["raw"])
    s = F.col("steps")
    return winners.select(*keys, "start_text", parse_once(F.col("raw"), STEPS_POINT)).select(
        *keys,
        to_instant(F.col("start_text")).alias("start_time"),
        to_instant(s["interval"]["endTime"]).alias("end_time"),
        s["count"].cast("bigint").alias("steps"),
    )


def stage_azm(azm_raw: DataFrame, keys: Sequence[str] = SUBJECT) -> DataFrame:
    """One active-zone-minutes point per start-time text and heart-rate zone.

    Two zones at one start are both real and stay two rows; a missing start or
    zone forms its own group. There is no platform filter.
    """
    keys = list(keys)
    head = F.from_json("raw", "activeZoneMinutes struct<heartRateZone string, interval struct<startTime string>>")
    keyed = azm_raw.select(
        *keys, "raw",
        head["activeZoneMinutes"]["interval"]["startTime"].alias("start_text"),
        head["activeZoneMinutes"]["heartRateZone"].alias("heart_rate_zone"),
    )
    winners = keep_first(keyed, by=[*keys, "start_text", "heart_rate_zone"], order=["raw"], columns=["raw"])
    a = F.col("activeZoneMinutes")
    return winners.select(*keys, "start_text", "heart_rate_zone", parse_once(F.col("raw"), AZM_POINT)).select(
        *keys,
        to_instant(F.col("start_text")).alias("start_time"),
        to_instant(a["interval"]["endTime"]).alias("end_time"),
        F.col("heart_rate_zone"),
        a["activeZoneMinutes"].cast("bigint").alias("value"),
    )

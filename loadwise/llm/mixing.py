"""Mixing sources to target weights by balanced sampling (the cube method).

Each source gets a target number of words; its documents get equal inclusion probabilities, counted in
copies, that meet the target on average. The probabilities are then moved to whole numbers along
directions that leave both the words and the documents of the source unchanged, three documents at a
time. Blocks of a source are worked on apart; the at most two documents that each block leaves
undecided meet in later rounds, until the last two of a source are rounded and single documents are
exchanged to meet the words nearly exactly.

Rules for odd rows: a null text has no words. It gets copies like any other document of its source, which add
nothing to the words taken. A null source is a source of its own, ordered last. Every row is a document of its own, also where a doc_id repeats. The choice depends on
ids and sizes only, so reruns agree.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadwise.llm.shared import stage, table

WEIGHTS = (3, 1, 2)
TOTAL_SHARE = 1.5
MOST_COPIES = 2
BLOCK = 4096
UNIT_SCHEMA = "doc_id long, source string, size long, blocks long, block long, share double"


def with_word_counts(docs: DataFrame) -> DataFrame:
    words = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(r"[^\x20\x09-\x0D]+"))
    return docs.select("doc_id", "source", words.cast("long").alias("size"))


def source_targets(sizes: DataFrame) -> DataFrame:
    """One row per source: documents, words, and the words it should give to the mix.

    The shares follow the weights, but no source gives more than `MOST_COPIES` times its words. What it
    cannot give goes to the others by weight, so that each gives its weight times one common level or its
    most. With the sources ordered by where they reach their most, that level is the largest of the
    levels that arise when all sources before one have reached it.
    """
    every = Window.orderBy(F.col("source").asc_nulls_last())
    by_limit = Window.orderBy("limit", "position")
    whole = Window.partitionBy()
    weight = F.element_at(F.array(*map(F.lit, WEIGHTS)), (F.col("position") % len(WEIGHTS) + 1).cast("int"))
    before = F.sum("most").over(by_limit) - F.col("most")
    after = F.sum("weight").over(whole) - F.sum("weight").over(by_limit) + F.col("weight")
    return (
        sizes.groupBy("source").agg(F.count(F.lit(1)).alias("documents"), F.sum("size").alias("source_size"))
        .withColumn("position", F.row_number().over(every) - 1)
        .withColumn("weight", weight)
        .withColumn("most", F.col("source_size") * F.lit(float(MOST_COPIES)))
        .withColumn("limit", F.col("most") / F.col("weight"))
        .withColumn("level", (F.sum("source_size").over(whole) * TOTAL_SHARE - before) / after)
        .withColumn("target", F.least("most", F.max("level").over(whole) * F.col("weight")))
        .select("source", "documents", "source_size", "target")
    )


def balance(sizes: np.ndarray, shares: np.ndarray, seed: int) -> np.ndarray:
    """Move fractional shares to 0 or 1, all but two at most, keeping their sum and their word total."""
    shares = shares.copy()
    chance = np.random.default_rng(seed).random(len(sizes) + 1)
    waiting = [int(i) for i in np.flatnonzero((shares > 0) & (shares < 1))[::-1]]
    active: list[int] = []
    for luck in chance:
        while len(active) < 3 and waiting:
            active.append(waiting.pop())
        if len(active) < 3:
            break
        a, b, c = (float(sizes[i]) for i in active)
        step = np.array([c - b, a - c, b - a]) if not a == b == c else np.array([1.0, -1.0, 0.0])
        step /= np.abs(step).max()
        now = shares[active]
        moving = np.abs(step) > 1e-12
        room = np.where(step > 0, 1 - now, now)[moving] / np.abs(step[moving])
        back = np.where(step > 0, now, 1 - now)[moving] / np.abs(step[moving])
        forward, backward = room.min(), back.min()
        now = now + step * forward if luck * (forward + backward) < backward else now - step * backward
        now[now < 1e-9], now[now > 1 - 1e-9] = 0, 1
        shares[active] = now
        active = [i for i in active if 0 < shares[i] < 1]
    return shares


def _land(sizes: np.ndarray, shares: np.ndarray, wanted: float) -> np.ndarray:
    """Round the last undecided shares, then change single documents while that brings the words nearer."""
    left = np.flatnonzero((shares > 0) & (shares < 1))
    rest = wanted - float(sizes @ np.where(shares == 1, 1, 0))
    options = [np.array([k >> i & 1 for i in range(len(left))], float) for k in range(1 << len(left))]
    shares[left] = min(options, key=lambda x: abs(float(sizes[left] @ x) - rest))
    error = float(sizes @ shares) - wanted
    while True:
        after = np.abs(error + np.where(shares == 1, -sizes, sizes))
        best = int(after.argmin())
        if after[best] >= abs(error):
            return shares
        error += sizes[best] * (1 - 2 * shares[best])
        shares[best] = 1 - shares[best]


def _settle(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values(["size", "doc_id"], ascending=[False, True], kind="stable")
    sizes, first = rows["size"].to_numpy(), rows.iloc[0]
    seed = zlib.crc32(f"{first['source']}/{first['block']}/{len(rows)}".encode())
    open_shares = rows["share"].to_numpy()
    shares = balance(sizes, open_shares, seed)
    if first["blocks"] == 1 and ((open_shares > 0) & (open_shares < 1)).all():
        shares = _land(sizes, shares, float(sizes @ open_shares))
    return rows.assign(share=shares)


def mix_sources(docs: DataFrame) -> DataFrame:
    """Each document with its size, its source's size and target, and the words and copies taken of it."""
    sizes = stage(with_word_counts(docs), "sizes")
    targets = stage(source_targets(sizes), "targets")
    copies = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    planned = (
        sizes.join(targets.hint("merge"), sizes["source"].eqNullSafe(targets["source"])).drop(targets["source"])
        .withColumn("whole", F.floor(copies + 1e-12)).withColumn("share", F.greatest(copies - F.col("whole"), F.lit(0.0)))
    )
    open_units = (
        planned.withColumn("blocks", F.ceil(F.col("documents") / BLOCK))
        .withColumn("block", F.pmod(F.xxhash64("doc_id", "size"), "blocks"))
        .select("doc_id", "source", "size", "blocks", "block", "share")
    )
    settled = None
    while True:
        units = stage(open_units.groupBy("source", "block").applyInPandas(_settle, UNIT_SCHEMA), "units")
        done = units.filter("share in (0, 1)")
        settled = done if settled is None else settled.unionByName(done)
        undecided = units.filter("share not in (0, 1)")
        counts = undecided.groupBy("source").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("rest"))
        if undecided.isEmpty():
            break
        open_units = (
            undecided.join(counts.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
            .withColumn("blocks", F.col("rest")).withColumn("block", F.pmod(F.xxhash64("doc_id", "size"), "blocks"))
            .drop("_source", "rest")
        )
    whole = F.floor(copies + 1e-12)
    return (
        settled.join(targets.hint("merge"), settled["source"].eqNullSafe(targets["source"]))
        .drop(targets["source"])
        .withColumn("copies", (whole + F.col("share")).cast("long"))
        .select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies", "source")
    )


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the words that the mix takes of it."""
    return mix_sources(table(spark, folder, "documents"))


def apply_mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The mix itself: each document as many times as it is taken.

    Rows that share a doc_id are taken alike; rows without one are taken once.
    """
    copies = mix_sources(docs).groupBy("doc_id").agg(F.max("copies").alias("_copies"))
    repeated = F.explode(F.array_repeat(F.lit(0), F.coalesce("_copies", F.lit(1)).cast("int")))
    return docs.join(copies, "doc_id", "left").withColumn("_copy", repeated).select(docs.columns)

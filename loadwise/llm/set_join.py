"""Similar documents by the Jaccard similarity of their word n-grams, with vertical partitioning.

All n-grams are put in one global order, the rarest first. By that order a pair can only be similar if
the two documents share one of their first few n-grams. Documents that meet in this way are first
compared by a small parity bitmap of their sets, whose differing bits never exceed the differing
n-grams, so that no similar pair is lost. For the groups that remain, the order is cut into fragments;
the overlap of every two documents is counted fragment by fragment and the counts are summed, which
gives exact similarities. Groups of any size are cut into blocks, and each pair of blocks is a group of
its own.

Documents with equal n-gram sets are joined first and compared once. The rarity of n-grams comes from a
count of all documents in a table of fixed size; it orders the n-grams and decides no similarity.

Rules for odd rows: null and empty texts, and texts of white space, have no n-grams and no partner. A
text with fewer words than an n-gram is its own single n-gram. Repeated rows are equal sets. Rows
without a doc_id are left out of the comparison and keep a null component.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwise.llm.components import components
from loadwise.llm.shared import pieces, stage, table, text_bytes
from loadwise.llm.words import HASH_BITS, mix, shingle_sets

RARITY_CELLS = 1 << 19
RARITY_SLICE = 1 << 13
PREFIXES_PER_TASK = 1 << 20
BLOCK = 512
GROUPED_PER_TASK = 4096
FRAGMENT = 2048

SET_SCHEMA = "slice int, counts binary, doc_id long, n_shingles long, set_id binary, bitmap binary"
PREFIX_SCHEMA = "bucket int, entries binary"
MEMBER_SCHEMA = "component long, doc_id long"
OVERLAP_SCHEMA = "a long, b long, links long"
ENTRY = np.dtype([("gram", "<u8"), ("doc", "<i8")])


def _doc_ids(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column(0).to_numpy(zero_copy_only=False).astype(np.int64)


def parity_bitmaps(grams: np.ndarray, sizes: np.ndarray, percent: int) -> list[bytes]:
    """For each set, whether an even or odd number of its n-grams falls on each bit.

    The length is a power of two and grows with the set and with the difference that is allowed, so that
    unrelated sets differ in more than twice the bits that similar ones may.
    """
    wanted = np.maximum(sizes * (100 - percent) / 20, 64)
    bits = 1 << np.ceil(np.log2(wanted)).astype(np.int64)
    ends = np.cumsum(bits)
    places = np.repeat(ends - bits, sizes) + (grams & np.repeat(bits - 1, sizes).astype(np.uint64)).astype(np.int64)
    packed = np.packbits(np.bincount(places, minlength=int(ends[-1])).astype(np.uint8) & 1)
    return [packed[i:j].tobytes() for i, j in zip((ends - bits) // 8, ends // 8)]


def describe_sets(width: int, percent: int):
    """Size and identity of each row's n-gram set, and the task's share of the rarity table."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(RARITY_CELLS, np.int64)
        for piece in pieces(batches):
            grams, sizes = shingle_sets(*text_bytes(piece.column(1)), width)
            counts += np.bincount((grams % np.uint64(RARITY_CELLS)).astype(np.int64), minlength=RARITY_CELLS)
            ends = np.concatenate([[0], np.cumsum(sizes)])
            identity = np.zeros((len(sizes), 2), "<u8")
            for k, salt in enumerate((1, 2)):
                total = np.zeros(len(grams) + 1, np.uint64)
                np.cumsum(mix(grams * np.uint64(2) + np.uint64(salt)), out=total[1:])
                identity[:, k] = total[ends[1:]] - total[ends[:-1]]
            none = pa.nulls(len(sizes))
            yield pa.RecordBatch.from_arrays(
                [none.cast(pa.int32()), none.cast(pa.binary()), piece.column(0), pa.array(sizes, pa.int64()),
                 pa.array([x.tobytes() for x in identity], pa.binary()), pa.array(parity_bitmaps(grams, sizes, percent), pa.binary())],
                ["slice", "counts", "doc_id", "n_shingles", "set_id", "bitmap"],
            )
        if counts.any():
            parts = [x.astype("<i8").tobytes() for x in counts.reshape(-1, RARITY_SLICE)]
            none = pa.nulls(len(parts))
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(len(parts)), pa.int32()), pa.array(parts, pa.binary()), none.cast(pa.int64()),
                 none.cast(pa.int64()), none.cast(pa.binary()), none.cast(pa.binary())],
                ["slice", "counts", "doc_id", "n_shingles", "set_id", "bitmap"],
            )

    return run


def _add_counts(key: tuple, group: pa.Table) -> pa.Table:
    total = sum(np.frombuffer(x.as_py(), "<i8") for x in group.column("counts"))
    return pa.table({"slice": pa.array([key[0].as_py()], pa.int32()), "counts": [total.tobytes()]})


def rarity_classes(described: DataFrame) -> np.ndarray:
    """For each cell of the rarity table, how far its count lies above the median, in 16 steps.

    The table has a fixed size, whatever the number of documents.
    """
    summed = (described.filter("slice is not null").select("slice", "counts")
              .groupBy("slice").applyInArrow(_add_counts, "slice int, counts binary").collect())
    counts = np.ones(RARITY_CELLS)
    for row in summed:
        counts[row["slice"] * RARITY_SLICE:][:RARITY_SLICE] += np.frombuffer(row["counts"], "<i8")
    return np.clip(4 * np.log2(counts / np.median(counts)), 0, 15).astype(np.uint8)


def rare_prefixes(width: int, percent: int, buckets: int, classes: Broadcast):
    """Each document under its first n-grams in the global order."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            grams, sizes = shingle_sets(*text_bytes(piece.column(1)), width)
            rows = np.repeat(np.arange(len(sizes)), sizes)
            rarity = classes.value[(grams % np.uint64(RARITY_CELLS)).astype(np.int64)]
            order = np.argsort(((rows << 4) | rarity).astype(np.uint16), kind="stable")
            place = np.arange(len(rows)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            chosen = order[place < (sizes - -(-percent * sizes // 100) + 1)[rows]]
            entries = np.empty(len(chosen), ENTRY)
            entries["gram"], entries["doc"] = grams[chosen], _doc_ids(piece)[rows[chosen]]
            bucket = (mix(entries["gram"]) % np.uint64(buckets)).astype(np.int32)
            entries = entries[np.argsort(bucket, kind="stable")]
            present, counts = np.unique(bucket, return_counts=True)
            cuts = np.concatenate([[0], np.cumsum(counts)])
            yield pa.RecordBatch.from_arrays(
                [pa.array(present), pa.array([entries[i:j].tobytes() for i, j in zip(cuts[:-1], cuts[1:])], pa.binary())],
                ["bucket", "entries"],
            )

    return run


def meetings(group: pa.Table) -> pa.Table:
    """The different sets of documents that meet under some n-gram, each named by a hash of its members."""
    entries = np.concatenate([np.frombuffer(x.as_buffer(), ENTRY) for x in group.column("entries")])
    entries = np.unique(entries)
    starts = np.flatnonzero(np.append(True, entries["gram"][1:] != entries["gram"][:-1]))
    counts = np.diff(np.append(starts, len(entries)))
    names = np.add.reduceat(mix(entries["doc"].astype(np.uint64) + np.uint64(1)), starts)
    _, first = np.unique(names, return_index=True)
    first = first[counts[first] > 1]
    rows = np.repeat(starts[first] - np.cumsum(counts[first]) + counts[first], counts[first]) + np.arange(counts[first].sum())
    return pa.table({"component": np.repeat(names[first].astype(np.int64), counts[first]), "doc_id": entries["doc"][rows]})


def overlaps(grams: list[np.ndarray]) -> np.ndarray:
    """How many n-grams every two sets share: partial counts over fragments of the order, summed."""
    owners = np.repeat(np.arange(len(grams)), [len(x) for x in grams])
    _, column, uses = np.unique(np.concatenate(grams), return_inverse=True, return_counts=True)
    shared = np.cumsum(uses > 1) - 1
    keep = uses[column] > 1
    owners, column = owners[keep], shared[column[keep]]
    order = np.argsort(column, kind="stable")
    owners, column = owners[order], column[order]
    total = np.zeros((len(grams), len(grams)), np.float32)
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, FRAGMENT):
        i, j = np.searchsorted(column, [first, first + FRAGMENT])
        fragment = np.zeros((len(grams), FRAGMENT), np.float32)
        fragment[owners[i:j], column[i:j] - first] = 1
        total += fragment @ fragment.T
    return total


def _local_roots(similar: np.ndarray) -> np.ndarray:
    """For each row of a symmetric link matrix, the first row it is connected with."""
    roots = np.arange(len(similar))
    while True:
        lower = np.minimum(roots, np.where(similar, roots[None, :], len(similar)).min(1))
        lower = lower[lower]
        if (lower == roots).all():
            return roots
        roots = lower


def by_bitmaps(percent: int, group: dict[str, np.ndarray | list[bytes]]) -> np.ndarray:
    """Which pairs may be similar: their bitmaps differ in no more bits than similar sets differ in n-grams."""
    sizes = group["n_shingles"]
    bits = np.array([8 * len(x) for x in group["bitmap"]])
    maybe = np.zeros((len(sizes), len(sizes)), bool)
    for length in np.unique(bits):
        rows = np.flatnonzero((bits == length) | (bits == 2 * length))
        if len(rows) < 2:
            continue
        signs = np.empty((len(rows), length), np.float32)
        for k, row in enumerate(rows):
            own = np.frombuffer(group["bitmap"][row], np.uint8)
            if bits[row] > length:
                own = own[:len(own) // 2] ^ own[len(own) // 2:]
            signs[k] = np.unpackbits(own)
        signs = 1 - 2 * signs
        apart = (length - signs @ signs.T) / 2
        maybe[np.ix_(rows, rows)] |= (100 + percent) * apart <= (100 - percent) * (sizes[rows][:, None] + sizes[rows][None, :]) + 0.5
    return maybe


def by_overlaps(percent: int, group: dict[str, np.ndarray | list[bytes]]) -> np.ndarray:
    """Which pairs are similar, exactly."""
    grams = [np.frombuffer(x, "<u8") for x in group["grams"]]
    sizes = np.array([len(x) for x in grams])
    both = overlaps(grams)
    return 100 * both >= percent * (sizes[:, None] + sizes[None, :] - both)


def compare_groups(percent: int, compare):
    """Links within each group of a task: to the smallest document it is connected with, and link counts."""

    def run(group: pa.Table) -> pa.Table:
        group = group.sort_by([("component", "ascending"), ("doc_id", "ascending")])
        columns = {
            x: group.column(x).to_pylist() if x in ("grams", "bitmap") else group.column(x).to_numpy() for x in group.column_names
        }
        component, docs, block, copies = (columns[x] for x in ("component", "doc_id", "block", "copies"))
        cuts = np.flatnonzero(np.concatenate([[True], component[1:] != component[:-1], [True]]))
        across = columns["first"][0] != columns["second"][0]
        found = [np.zeros((0, 3), np.int64)]
        for i, j in zip(cuts[:-1], cuts[1:]):
            if j - i < 2:
                continue
            similar = compare(percent, {x: y[i:j] for x, y in columns.items()})
            np.fill_diagonal(similar, False)
            if across:
                similar &= block[i:j, None] != block[None, i:j]
            linked = similar.any(1)
            if linked.any():
                found.append(np.stack([docs[i:j], docs[i:j][_local_roots(similar)], similar @ copies[i:j]], 1)[linked])
        rows = np.concatenate(found)
        return pa.table({"a": rows[:, 0], "b": rows[:, 1], "links": rows[:, 2]})

    return run


def compare_members(members: DataFrame, details: DataFrame, percent: int, compare) -> DataFrame:
    """Compare the documents of each component (component, doc_id), whose `details` tell their contents.

    Small components share tasks; large ones are cut into blocks, and every two blocks meet in a task.
    """
    sizes = stage(members.groupBy("component").agg(F.count(F.lit(1)).alias("members")).filter("members > 1"), "group_sizes")
    tasks = 1 + (sizes.agg(F.sum("members")).first()[0] or 0) // GROUPED_PER_TASK
    placed = (
        members.join(sizes, "component").withColumn("blocks", F.ceil(F.col("members") / BLOCK))
        .withColumn("block", F.pmod(F.xxhash64("doc_id"), "blocks"))
        .withColumn("task", F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("component"), F.lit(tasks))).otherwise(F.col("component")))
        .withColumn("whole", F.col("blocks") == 1).drop("members")
    )
    paired = details.join(placed, "doc_id").withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    return (
        paired.withColumn("first", F.least("block", "other")).withColumn("second", F.greatest("block", "other")).drop("blocks", "other")
        .groupBy("task", "whole", "first", "second").applyInArrow(compare_groups(percent, compare), OVERLAP_SCHEMA)
    )


def _with_grams(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            at = piece.schema.get_field_index("text")
            grams, sizes = shingle_sets(*text_bytes(piece.column(at)), width)
            cuts = np.concatenate([[0], np.cumsum(sizes)])
            packed = pa.array([grams[i:j].tobytes() for i, j in zip(cuts[:-1], cuts[1:])], pa.binary())
            yield piece.set_column(at, "grams", packed)

    return run


def set_components(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id and n_links.

    Two documents are linked when their sets of `width`-word n-grams have a Jaccard similarity of at
    least `percent` / 100; component_id is the smallest doc_id reachable by links.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    described = stage(texts.mapInArrow(describe_sets(width, percent), SET_SCHEMA), "sets")
    sets = described.filter("slice is null").drop("slice", "counts")
    classes = spark.sparkContext.broadcast(rarity_classes(described))
    total = sets.agg(F.sum("n_shingles")).first()[0] or 0
    buckets = 1 + total * (100 - percent) // 100 // PREFIXES_PER_TASK
    groups = stage(
        sets.filter("n_shingles > 0").groupBy("set_id")
        .agg(F.min("doc_id").alias("doc_id"), F.count(F.lit(1)).alias("copies"), F.first("n_shingles").alias("n_shingles"), F.first("bitmap").alias("bitmap")),
        "equal_sets",
    )
    firsts = groups.filter("doc_id is not null").select("doc_id", "copies", "n_shingles", "bitmap")

    known = texts.filter("doc_id is not null")
    met = (
        known.mapInArrow(rare_prefixes(width, percent, buckets, classes), PREFIX_SCHEMA)
        .groupBy("bucket").applyInArrow(meetings, MEMBER_SCHEMA)
    )
    met = stage(met.distinct().join(firsts.select("doc_id"), "doc_id", "left_semi"), "meetings")
    near = components(compare_members(met, firsts, percent, by_bitmaps).select("a", "b"))
    near = stage(near.withColumnRenamed("node", "doc_id"), "near_sets")

    grams = known.join(near.select("doc_id"), "doc_id", "left_semi").mapInArrow(_with_grams(width), "doc_id long, grams binary")
    links = stage(compare_members(near, grams.join(firsts.select("doc_id", "copies"), "doc_id"), percent, by_overlaps), "set_links")
    verdicts = stage(
        groups.join(components(links.select("a", "b")).withColumnRenamed("node", "doc_id"), "doc_id", "left")
        .join(links.groupBy(F.col("a").alias("doc_id")).agg(F.sum("links").alias("links")), "doc_id", "left")
        .select("set_id", F.coalesce("component", "doc_id").alias("component_id"),
                (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")),
        "set_verdicts",
    )
    own = sets.select("doc_id", "n_shingles", "set_id")
    joined = own.filter("n_shingles > 0").join(verdicts.hint("merge"), "set_id")
    alone = own.filter("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"), F.lit(0).cast("long").alias("n_links"))
    return joined.select("doc_id", "n_shingles", "component_id", "n_links").unionByName(alone)


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its component of documents sharing nine tenths of their three-word n-grams."""
    return set_components(table(spark, folder, "documents"), width=3, percent=90)


def drop_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies (four fifths of the five-word n-grams): the smallest doc_id."""
    verdicts = set_components(docs, width=5, percent=80)
    dropped = verdicts.filter("component_id != doc_id").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)

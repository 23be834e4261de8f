"""Document fingerprints as Merkle trees over paragraphs and sections.

The leaves are runs of up to eight words. A paragraph is a line and hashes its leaves, a section hashes
eight paragraphs, and the root hashes the sections. Equal roots mean equal texts; where two roots
differ, the paragraphs and leaves that differ show where the texts were edited. A fingerprint is
written as `root:leaf.leaf|leaf.leaf`, with a bar between paragraphs and each leaf by its last 32 bits.

Rules for odd rows: a null text is empty. Rows that repeat a doc_id follow each other by text. A row
without a doc_id has no place in the order; its own text stands in for that of its neighbour when no
other such row follows. A single document is its own neighbour. An empty table gives no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadwise.llm.shared import stage, table

LEAF = r"(?: *+[^ ]++){1,8}+ *+| ++"
SECTION = 8
DOC_BITS = 6
BLOCK_BITS = 10


def leaves(text: Column) -> Column:
    """Hashes of the runs of words of each paragraph."""
    return F.transform(
        F.split(text, "\n", -1),
        lambda line: F.transform(F.regexp_extract_all(line, F.lit(LEAF), F.lit(0)), lambda run: F.xxhash64(run)),
    )


def fingerprint(tree: Column) -> Column:
    """The written form of a tree given by its leaves."""
    paragraphs = F.transform(tree, lambda x: F.xxhash64(x))
    sections = F.transform(
        F.sequence(F.lit(0), F.floor((F.size(tree) - 1) / SECTION).cast("int")),
        lambda i: F.hex(F.xxhash64(F.slice(paragraphs, i * SECTION + 1, F.lit(SECTION)))),
    )
    written = F.transform(tree, lambda x: F.array_join(F.transform(x, lambda leaf: F.lower(F.right(F.hex(leaf), F.lit(8)))), "."))
    return F.concat(F.sha2(F.array_join(sections, ","), 256), F.lit(":"), F.array_join(written, "|"))


def likeness(tree: Column, other: Column) -> Column:
    """The share of different leaves that two trees have in common; equal trees, also empty ones, have 1."""
    ours, theirs = F.array_distinct(F.flatten(tree)), F.array_distinct(F.flatten(other))
    both = F.size(ours) + F.size(theirs)
    return F.when(tree == other, 1.0).when(both == 0, 0.0).otherwise(2.0 * F.size(F.array_intersect(ours, theirs)) / both)


def _following(blocks: DataFrame) -> DataFrame:
    """(key, next_id) for rows (key, first_id): the first_id of the next larger key, null after the last.

    Keys are compared within groups of 1024 neighbouring numbers, and groups in the same way above them,
    so that no task sees all keys.
    """
    low, high = blocks.agg(F.min("key"), F.max("key")).first()
    within = Window.partitionBy("above").orderBy("key")
    grouped = blocks.withColumn("above", F.shiftright("key", BLOCK_BITS))
    led = grouped.withColumn("next_id", F.lead("first_id").over(within))
    if low is None or low >> BLOCK_BITS == high >> BLOCK_BITS:
        return led.select("key", "next_id")
    above = _following(grouped.groupBy(F.col("above").alias("key")).agg(F.min("first_id").alias("first_id")))
    beyond = above.select(F.col("key").alias("above"), F.col("next_id").alias("beyond"))
    return led.join(beyond, "above", "left").select("key", F.coalesce("next_id", "beyond").alias("next_id"))


def with_next_text(docs: DataFrame) -> DataFrame:
    """Each document (doc_id, text) with the text of the next doc_id; the first follows the last.

    Texts meet within blocks of neighbouring ids; only the first text of each block travels to the
    block before it.
    """
    blocked = docs.withColumn("block", F.shiftright("doc_id", DOC_BITS))
    firsts = stage(
        blocked.filter("block is not null").groupBy(F.col("block").alias("key"))
        .agg(F.min("doc_id").alias("first_id"), F.min_by("text", F.struct("doc_id", "text")).alias("first_text")),
        "first_texts",
    )
    start = firsts.agg(F.min("first_id")).first()[0]
    links = _following(firsts.select("key", "first_id")).withColumn("next_id", F.coalesce("next_id", F.lit(start).cast("long")))
    beyond = links.join(firsts.select(F.col("first_id").alias("next_id"), "first_text"), "next_id").select(F.col("key").alias("block"), "first_text")
    order = Window.partitionBy("block").orderBy("doc_id", "text")
    led = blocked.withColumn("next_text", F.lead("text").over(order))
    return led.join(beyond, "block", "left").select(
        "doc_id", "text", F.coalesce("next_text", "first_text", "text").alias("next_text")
    )


def compare_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints of each text, of the text with its second half replaced by the next one's start, and
    how alike they and the next document's fingerprint are."""
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    half = F.floor(F.col("n_chars") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.col("n_chars").cast("int") - half), F.substring("next_text", F.lit(1), half))
    trees = (
        with_next_text(texts).withColumn("n_chars", F.char_length("text").cast("long")).withColumn("edited", edited)
        .select("doc_id", "n_chars", F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
                leaves(F.col("text")).alias("own"), leaves(F.col("edited")).alias("changed"), leaves(F.col("next_text")).alias("following"))
    )
    return trees.select(
        "doc_id", "n_chars", "edited_sha256", fingerprint(F.col("own")).alias("fingerprint"),
        fingerprint(F.col("changed")).alias("edited_fingerprint"),
        likeness(F.col("own"), F.col("changed")).alias("near_edited"),
        likeness(F.col("own"), F.col("following")).alias("near_next"),
    )


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint, compared with an edited copy and with the next document."""
    return compare_edits(table(spark, folder, "documents"))

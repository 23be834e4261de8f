"""Exact deduplication against a persistent index of text digests.

The index is a Parquet table bucketed and sorted by digest. A batch of documents is reduced to one
row per digest, anti-joined with the index by a sort-merge join that needs no shuffle of the index,
and the digests not seen before are appended. Texts are equal when they are identical after
lower-casing the letters A to Z; a null text counts as empty.

Rules for odd rows: of equal texts within a batch the largest doc_id stays; a text already in the
index keeps the document stored there. Rows that repeat a doc_id and its text share one verdict. A
null doc_id stays only if no equal text has an id. An empty batch adds nothing.
"""

from __future__ import annotations

import string
import zlib
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwise.llm.shared import new_folder, stage, table
from loadwise.sources.files import path_exists

DIGESTS_PER_BUCKET = 2_000_000


def ascii_lower(text: Column) -> Column:
    """Lower-case A to Z and nothing else; texts of single-byte characters take the faster `lower`."""
    filled = F.coalesce(text, F.lit(""))
    plain = F.octet_length(filled) == F.char_length(filled)
    return F.when(plain, F.lower(filled)).otherwise(
        F.translate(filled, string.ascii_uppercase, string.ascii_lowercase)
    )


def text_digest(text: Column) -> Column:
    """SHA-256 of the normalised text in UTF-8, as lower-case hex."""
    return F.sha2(ascii_lower(text).cast("binary"), 256)


@dataclass(frozen=True)
class DigestIndex:
    """An index of (digest, keep_id) rows at `path`.

    The number of buckets is chosen when the index is created and kept beside its rows, so that every later
    session reads all of them. `buckets` only counts for a new index.
    """

    spark: SparkSession
    path: str
    buckets: int = 8

    @staticmethod
    def fresh(docs: DataFrame) -> DigestIndex:
        """A new index with a bucket for every two million documents of its first batch, and eight at least."""
        spark = docs.sparkSession
        return DigestIndex(spark, new_folder(spark, "digest_index"), 8 + docs.count() // DIGESTS_PER_BUCKET)

    @property
    def name(self) -> str:
        return f"digest_index_{zlib.crc32(self.path.encode()):08x}"

    @cached_property
    def stored_buckets(self) -> int:
        layout = f"{self.path}/_layout"  # readers of the rows skip names with an underscore
        if not path_exists(self.spark, f"{layout}/_SUCCESS"):
            self.spark.createDataFrame([(self.buckets,)], "buckets int").write.mode("overwrite").parquet(layout)
        return self.spark.read.parquet(layout).first().buckets

    def open(self) -> DataFrame:
        """The index as a table that knows its buckets; created empty where there is none yet."""
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} (digest STRING, keep_id BIGINT) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {self.stored_buckets} BUCKETS LOCATION '{self.path}'"
        )
        return self.spark.table(self.name)

    def append_new(self, digests: DataFrame) -> None:
        """Add the digests of a batch (doc_id, digest) that the index lacks."""
        known = self.open()
        fresh = (
            digests.groupBy("digest").agg(F.max("doc_id").alias("keep_id"))
            .join(known.hint("merge"), "digest", "left_anti")
        )
        (fresh.repartition(self.stored_buckets, "digest").write.mode("append").format("parquet")
         .bucketBy(self.stored_buckets, "digest").sortBy("digest").saveAsTable(self.name))

    def verdicts(self, digests: DataFrame) -> DataFrame:
        """For each row of a batch (doc_id, digest): keep_id, group_size in the batch, and kept.

        The index is read through its buckets, so only the batch moves. The groups found are staged and
        read as plain files, so that both sides of the last join are shuffled and adaptive execution can
        split the rows of a text with very many copies.
        """
        self.spark.catalog.refreshTable(self.name)
        sizes = digests.groupBy("digest").agg(F.count(F.lit(1)).alias("group_size"))
        groups = stage(sizes.join(self.open().hint("merge"), "digest"), "digest_groups")
        return digests.join(groups.hint("merge"), "digest").select(
            "doc_id", "keep_id", "group_size",
            F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
            F.col("digest").alias("text_sha256"),
        )


def deduplicate(docs: DataFrame, index: DigestIndex) -> DataFrame:
    """Add a batch of documents to the index and return the verdict on every row."""
    digests = stage(docs.select("doc_id", text_digest(F.col("text")).alias("digest")), "digests")
    index.append_new(digests)
    return index.verdicts(digests)


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the document that stays for its text, judged by a fresh index."""
    docs = table(spark, folder, "documents")
    return deduplicate(docs, DigestIndex.fresh(docs))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that stay, with all their columns; fully repeated rows are reduced to one.

    Rows that share a doc_id go only if none of them stays. Rows without a doc_id cannot be referred
    to, so they always stay.
    """
    verdicts = deduplicate(docs, DigestIndex.fresh(docs))
    dropped = verdicts.groupBy("doc_id").agg(F.max("kept").alias("stays")).filter(~F.col("stays")).select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns).dropDuplicates()

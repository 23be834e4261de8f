"""Phrases of two to four words that occur together far more often than their parts do apart.

Texts are cut into pieces at `.,;:!?` and line ends, and pieces into words at spaces and tabs; A to Z are lower-cased.
Prefix polynomials over the words of a block of text give every run of words its fingerprint. Fingerprints are
counted over the whole corpus, and only runs whose fingerprint is frequent are written out as phrases. A block keeps one
place for each fingerprint and compares all other places with it, word by word, so that different phrases with one
fingerprint are counted apart; the final counts are those of the texts themselves.

Three passes over the texts keep the shuffles small: words and pairs first, then only those longer runs all of whose
pairs are frequent, then the phrases. Between the passes the frequent fingerprints are held in a filter of at most
`FILTER_BITS` bits, which every task receives. It lets some others through, the more the fuller it is, but it
never stops a frequent one: a corpus too large for it costs a larger shuffle, not a phrase.

Rules for odd rows: a null text is empty, a null language is `und`. Repeated rows all count, doc_id is not used, and
other columns are ignored. An empty table, or a language without frequent phrases, gives no rows.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from loadwise.llm.shared import pieces, stage, table, text_bytes
from loadwise.llm.words import BYTE_VALUES, mix, range_hashes

LEAST_COUNT = 30
LONGEST = 4
#: A phrase goes when a longer one has at least this share of its occurrences.
COVERED_PERCENT = 80
TOP = 2000
PARTS = 100
FILTER_BITS = 1 << 29
BITS_PER_KEY = 16
SLICE_BITS = 1 << 20
BLOCK_BYTES = 2 << 20
LONG_WORD = 1 << 20

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BREAK = np.zeros(256, bool)
_BREAK[[*b".,;:!?", *range(10, 14)]] = True
_GAP = _BREAK.copy()
_GAP[[9, 32]] = True


@dataclass
class Words:
    """The words of a block of rows in order."""

    names: pa.Array      # distinct words
    ids: np.ndarray      # each word's place in `names`
    hashes: np.ndarray
    pieces: np.ndarray   # the piece that each word lies in; pieces never span rows
    rows: np.ndarray

    def runs(self, length: int) -> np.ndarray:
        """Where runs of `length` words start that lie within one piece."""
        if len(self.ids) < length:
            return np.zeros(0, np.int64)
        return np.flatnonzero(self.pieces[length - 1:] == self.pieces[:len(self.pieces) - length + 1])

    def fingerprints(self, starts: np.ndarray, length: int, seeds: np.ndarray) -> np.ndarray:
        """One number for each run, equal for equal words under an equal seed of the row."""
        return mix(range_hashes(self.hashes, starts, starts + length) + seeds[self.rows[starts]] + np.uint64(length))


def name_hashes(names: pa.Array) -> np.ndarray:
    """Hashes of distinct words, from prefix polynomials over their bytes; huge words are hashed one by one."""
    data, offsets = text_bytes(names)
    hashes = np.zeros(len(names), np.uint64)
    first = 0
    while first < len(names):
        last = max(int(np.searchsorted(offsets, offsets[first] + LONG_WORD, "right")) - 1, first)
        if last == first:
            digest = blake2b(data[offsets[first]:offsets[first + 1]].tobytes(), digest_size=8).digest()
            hashes[first] = int.from_bytes(digest, "little")
            first += 1
            continue
        at = offsets[first:last + 1] - offsets[first]
        hashes[first:last] = range_hashes(BYTE_VALUES[data[offsets[first]:offsets[last]]], at[:-1], at[1:])
        first = last
    return hashes


def read_words(column: pa.Array) -> Words:
    data, offsets = text_bytes(column)
    inside = ~_GAP[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    begins = inside.copy()
    begins[1:] &= ~inside[:-1] | edge[1:-1]
    starts = np.flatnonzero(begins)
    letters = _LOWER[data[inside]]
    cuts = np.append(np.cumsum(inside, dtype=np.int64)[starts] - 1, len(letters)) if len(starts) else np.zeros(1, np.int64)
    buffers = [None, pa.py_buffer(cuts), pa.py_buffer(letters)]
    coded = pa.Array.from_buffers(pa.large_binary(), len(starts), buffers).dictionary_encode()
    ids = coded.indices.to_numpy()
    rows = np.searchsorted(offsets, starts, "right") - 1
    return Words(coded.dictionary, ids, name_hashes(coded.dictionary)[ids], np.searchsorted(np.flatnonzero(_BREAK[data]), starts) + rows, rows)


def frequent(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether each fingerprint may be a frequent one."""
    found = np.ones(len(keys), bool)
    for place in places(keys, len(bits) * 8):
        found &= (bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1
    return found


def places(keys: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The two bits of a filter of `size` bits (a power of two) that stand for each fingerprint."""
    return keys & np.uint64(size - 1), (keys >> np.uint64(32)) & np.uint64(size - 1)


def known_runs(words: Words, seeds: np.ndarray, bits: np.ndarray, length: int) -> np.ndarray:
    """Starts of the runs of `length` words all of whose pairs may be frequent."""
    pairs = np.zeros(len(words.ids) + 1, bool)
    starts = words.runs(2)
    pairs[starts] = frequent(bits, words.fingerprints(starts, 2, seeds))
    runs = words.runs(length)
    return runs[np.logical_and.reduce([pairs[runs + i] for i in range(length - 1)])]


def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[Words, np.ndarray, pa.Array]]:
    """Words, a seed for each row's language, and the languages."""
    for batch in pieces(batches, most_bytes=BLOCK_BYTES):
        lang = batch.column(0).dictionary_encode()
        seeds = mix(np.array([zlib.crc32(x.encode()) for x in lang.dictionary.to_pylist()], np.uint64))
        yield read_words(batch.column(1)), seeds[lang.indices.to_numpy()], batch.column(0)


def count_fingerprints(filter_bits: Callable[[], np.ndarray] | None):
    """Fingerprints with their counts in each block: of words and pairs, or of longer runs of frequent pairs."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words, seeds, _ in blocks(batches):
            if filter_bits is None:
                runs = {n: words.runs(n) for n in (1, 2)}
            else:
                runs = {n: known_runs(words, seeds, filter_bits(), n) for n in range(3, LONGEST + 1)}
            for length, starts in runs.items():
                keys, counts = np.unique(words.fingerprints(starts, length, seeds), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(counts)], ["key", "count"])

    return run


def write_phrases(pair_bits: Callable[[], np.ndarray], run_bits: Callable[[], np.ndarray]):
    """Phrases that may be frequent with their counts in each block, and the number of all words as the phrase ''."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words, seeds, lang in blocks(batches):
            sizes = np.bincount(words.rows, minlength=len(lang))
            yield phrase_batch(lang, pa.array([""] * len(lang)), 0, sizes)
            for length in range(1, LONGEST + 1):
                starts = words.runs(length) if length < 3 else known_runs(words, seeds, pair_bits(), length)
                keys = words.fingerprints(starts, length, seeds)
                kept = frequent(pair_bits() if length < 3 else run_bits(), keys)
                starts, keys = starts[kept], keys[kept]
                _, pointer, member = np.unique(keys, return_index=True, return_inverse=True)
                first = starts[pointer][member]
                same = seeds[words.rows[starts]] == seeds[words.rows[first]]
                for i in range(length):
                    same &= words.ids[starts + i] == words.ids[first + i]
                shown = np.concatenate([starts[pointer], starts[~same]])
                counts = np.concatenate([np.bincount(member[same], minlength=len(pointer)), np.ones(np.count_nonzero(~same), np.int64)])
                parts = [words.names.take(pa.array(words.ids[shown + i])) for i in range(length)]
                text = pc.binary_join_element_wise(*parts, pa.scalar(b" ", pa.large_binary()))
                for at in range(0, len(shown), 1 << 16):
                    part = slice(at, at + (1 << 16))
                    yield phrase_batch(lang.take(pa.array(words.rows[shown[part]])), text[part].cast(pa.large_string()).cast(pa.string()), length, counts[part])

    return run


def phrase_batch(lang: pa.Array, phrase: pa.Array, length: int, counts: np.ndarray) -> pa.RecordBatch:
    lengths = pa.array(np.full(len(lang), length, np.int32))
    return pa.RecordBatch.from_arrays([lang, phrase, lengths, pa.array(counts.astype(np.int64))], ["lang", "phrase", "words", "count"])


def fill_slices(size: int):
    """The filter's bytes, slice by slice, from fingerprints' bits dealt by slice."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices: dict[int, np.ndarray] = {}
        for batch in batches:
            number, place = (x.to_numpy() for x in batch.columns)
            for n in np.unique(number).tolist():
                bits = slices.setdefault(n, np.zeros(min(size, SLICE_BITS), bool))
                bits[place[number == n] % SLICE_BITS] = True
        rows = [(n, np.packbits(bits, bitorder="little").tobytes()) for n, bits in slices.items()]
        yield pa.RecordBatch.from_arrays([pa.array([x[0] for x in rows], pa.int64()), pa.array([x[1] for x in rows], pa.binary())], ["slice", "bits"])

    return run


def make_filter(keys: DataFrame) -> Callable[[], np.ndarray]:
    """A filter of the given fingerprints for all tasks; it is put together from slices of fixed size."""
    spark = keys.sparkSession
    size = min(1 << (max(keys.count(), 1024) * BITS_PER_KEY - 1).bit_length(), FILTER_BITS)

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = np.unique(np.concatenate(places(batch.column(0).to_numpy().view(np.uint64), size))).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(place // SLICE_BITS), pa.array(place)], ["slice", "place"])

    dealt = keys.mapInArrow(split, "slice long, place long").repartition("slice")
    bits = np.zeros(size // 8, np.uint8)
    for row in dealt.mapInArrow(fill_slices(size), "slice long, bits binary").collect():
        part = np.frombuffer(row.bits, np.uint8)
        bits[row.slice * SLICE_BITS // 8:][:len(part)] = part
    shared = spark.sparkContext.broadcast(bits)
    return lambda: shared.value


def frequent_phrases(docs: DataFrame, least: int = LEAST_COUNT) -> DataFrame:
    """All phrases of one to four words with at least `least` occurrences in their language: lang, phrase, words, count.

    The phrase '' stands for all words of a language.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))

    def common(filter_bits: Callable[[], np.ndarray] | None, name: str) -> DataFrame:
        counts = texts.mapInArrow(count_fingerprints(filter_bits), "key long, count long")
        return stage(counts.groupBy("key").agg(F.sum("count").alias("count")).where(F.col("count") >= least).select("key"), name)

    pair_bits = make_filter(common(None, "frequent_pairs"))
    run_bits = make_filter(common(pair_bits, "frequent_runs"))
    found = texts.mapInArrow(write_phrases(pair_bits, run_bits), "lang string, phrase string, words int, count long")
    total = found.groupBy("lang", "phrase", "words").agg(F.sum("count").alias("count"))
    return stage(total.where((F.col("count") >= least) | (F.col("words") == 0)), "frequent_phrases")


def weakest_cuts(phrases: DataFrame) -> DataFrame:
    """Every phrase of several words with its lowest score over all cuts, and the counts l and r of the parts there."""
    words = F.split("phrase", " ")
    cuts = phrases.where("words > 1").select(
        "lang", "phrase", "words", F.col("count").alias("a"), F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k")
    )
    parts = cuts.select(
        "*", F.array_join(F.slice(words, 1, F.col("k")), " ").alias("head"),
        F.array_join(F.slice(words, F.col("k") + 1, F.col("words") - F.col("k")), " ").alias("tail"),
    )
    known = phrases.where(F.col("words").between(1, LONGEST - 1))
    heads = known.select("lang", F.col("phrase").alias("head"), F.col("count").alias("l"))
    tails = known.select("lang", F.col("phrase").alias("tail"), F.col("count").alias("r"))
    scored = parts.join(heads, ["lang", "head"]).join(tails, ["lang", "tail"]).withColumn(
        "score", F.expr("CAST(2000000 * CAST(a AS DECIMAL(19, 0)) DIV (CAST(l AS DECIMAL(19, 0)) + r) AS BIGINT)")
    )
    return scored.groupBy("lang", "phrase", "words", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")).select(
        "lang", "phrase", "words", "a", "cut.l", "cut.r", "cut.score"
    )


def covering_counts(phrases: DataFrame) -> DataFrame:
    """For every phrase inside a longer one, the count of the most frequent such longer phrase."""
    inner = F.expr(
        "flatten(transform(sequence(2, words - 1), n -> transform(sequence(1, words - n + 1), i -> array_join(slice(split(phrase, ' '), i, n), ' '))))"
    )
    return phrases.where("words > 2").select("lang", F.explode(inner).alias("phrase"), "count").groupBy("lang", "phrase").agg(
        F.max("count").alias("covering")
    )


def collocations(docs: DataFrame, least: int = LEAST_COUNT, top: int = TOP) -> DataFrame:
    """Each language's best phrases by score: lang, rank, phrase, its count a, l, r, the number of all words n, score."""
    phrases = frequent_phrases(docs, least)
    covered = F.coalesce("covering", F.lit(0)) * 100 >= F.col("a") * COVERED_PERCENT
    kept = weakest_cuts(phrases).join(covering_counts(phrases), ["lang", "phrase"], "left").where(~covered)

    def order_in(*keys: str) -> WindowSpec:
        return Window.partitionBy(*keys).orderBy(F.desc("score"), F.desc("a"), "phrase")

    # First the best of every hundredth part, so that one task need not sort all phrases of a language.
    part = F.pmod(F.xxhash64("phrase"), F.lit(PARTS))
    few = kept.withColumn("part", part).withColumn("rank", F.row_number().over(order_in("lang", "part"))).where(F.col("rank") <= top)
    best = few.withColumn("rank", F.row_number().over(order_in("lang"))).where(F.col("rank") <= top)
    sizes = phrases.where("words = 0").select("lang", F.col("count").alias("n"))
    return best.join(sizes, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def common_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The collocations of every language of the documents."""
    return collocations(table(spark, folder, "documents"))

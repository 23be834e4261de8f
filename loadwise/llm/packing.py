"""Packing documents into training sequences of a fixed length.

Token ids are cut into full sequences first; what remains of each document is packed by first-fit
decreasing, with a tournament tree over the free room of the open sequences, in groups of documents
chosen at random by hash. The emptiest sequences of a group are then cut up to fill the others, and its
last tokens form sequences whose lengths are powers of two, so that none needs padding.

Rules for odd rows: a null or empty text is a document of the end token alone. Every row is packed, also
where a doc_id repeats or is null. An empty table gives no sequences.
"""

from __future__ import annotations

import os
import unicodedata
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from loadwise.llm.shared import pieces, table

SEQUENCE = 2048
END = 1
GROUP_BYTES = 8 << 20
WORDS_KEPT = 500_000
#: How the vocabulary splits lower-cased text before merging pairs.
SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+")
CUT_SCHEMA = "doc_id long, bin_group long, start long, length long, ids_crc32 long, doc_tokens long, ids binary"
PIECE_SCHEMA = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


class WordIds(dict):
    """Token ids of words as little-endian bytes, asked of the tokenizer once for each word."""

    def __init__(self, path: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        special = {x.content: i for i, x in self.tokenizer.get_added_tokens_decoder().items()}
        self.special = {k: np.array([i], "<u4").tobytes() for k, i in special.items()}
        self.marks = regex.compile("(" + "|".join(map(regex.escape, special)) + ")") if special else None

    def __missing__(self, word: str) -> bytes:
        ids = np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()
        if len(self) >= WORDS_KEPT:
            self.clear()
        self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """The ids of a whole text, as the tokenizer itself gives them."""
        if self.marks and "<|" in text:
            return b"".join(self.special.get(x) or self._plain(x) for x in self.marks.split(text))
        return self._plain(text)

    def _plain(self, text: str) -> bytes:
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        return b"".join(map(self.__getitem__, SPLIT.findall(text)))


@cache
def words_for(path: str) -> WordIds:
    """One table of word ids per Python worker, so that later tasks find the words of earlier ones."""
    return WordIds(path)


def cut_documents(tokenizer_path: str):
    """Full sequences of each document, already summed up, and the ids of what remains."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = words_for(tokenizer_path)
        end = np.array([END], "<u4").tobytes()
        for piece in pieces(batches):
            rows = []
            for doc_id, group, text in zip(*(piece.column(x).to_pylist() for x in ("doc_id", "bin_group", "text"))):
                ids = words.encode(text or "") + end
                total = len(ids) // 4
                for start in range(0, total, SEQUENCE):
                    part = ids[4 * start:4 * (start + SEQUENCE)]
                    full = len(part) == 4 * SEQUENCE
                    rows.append((doc_id, group, start, len(part) // 4, zlib.crc32(part), total, None if full else part))
            names = [x.split()[0] for x in CUT_SCHEMA.split(", ")]
            kinds = [pa.int64()] * 6 + [pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*rows), kinds)], names)

    return run


def first_fit(lengths: list[int]) -> list[list[int]]:
    """Bins of item positions: each item goes to the first bin with room for it, in the order given."""
    leaves = 1 << max(len(lengths) - 1, 0).bit_length()
    room = [SEQUENCE] * (2 * leaves)
    bins: list[list[int]] = []
    for item, length in enumerate(lengths):
        node = 1
        while node < leaves:
            node = 2 * node if room[2 * node] >= length else 2 * node + 1
        if node - leaves == len(bins):
            bins.append([])
        bins[node - leaves].append(item)
        room[node] -= length
        while node > 1:
            node //= 2
            room[node] = max(room[2 * node], room[2 * node + 1])
    return bins


def fill_up(lengths: list[int], bins: list[list[int]]) -> list[list[tuple[int, int, int]]]:
    """Sequences of (item, first, last) without padding, made by cutting up the emptiest bins."""
    bins = sorted(bins, key=lambda x: -sum(lengths[i] for i in x))
    full, rest = divmod(sum(lengths), SEQUENCE)
    sequences = [[(i, 0, lengths[i]) for i in x] for x in bins[:full]]
    open_rooms = [(x, SEQUENCE - sum(last - first for _, first, last in x)) for x in sequences]
    for bit in reversed(range(SEQUENCE.bit_length())):
        if rest >> bit & 1:
            sequences.append([])
            open_rooms.append((sequences[-1], 1 << bit))
    rooms = iter([x for x in open_rooms if x[1]])
    target, room = next(rooms, (None, 0))
    for item in (i for x in bins[full:] for i in x):
        first = 0
        while first < lengths[item]:
            last = min(lengths[item], first + room)
            target.append((item, first, last))
            room -= last - first
            first = last
            if not room:
                target, room = next(rooms, (None, 0))
    return sequences


def pack_group(key: tuple, group: pa.Table) -> pa.Table:
    """Sequences of one group; their ids are unique over all groups."""
    group = group.sort_by([("length", "descending"), ("doc_id", "ascending"), ("start", "ascending"), ("ids_crc32", "ascending")])
    doc_id, start, length, crc, total, ids = (group.column(x).to_pylist() for x in ("doc_id", "start", "length", "ids_crc32", "doc_tokens", "ids"))
    whole = sum(x is None for x in ids)
    base = key[0].as_py() << 32
    rows = [(doc_id[i], start[i], length[i], crc[i], total[i], base + i, 0) for i in range(whole)]
    lengths = length[whole:]
    for number, sequence in enumerate(fill_up(lengths, first_fit(lengths)), base + whole):
        offset = 0
        for item, first, last in sequence:
            k = whole + item
            rows.append((doc_id[k], start[k] + first, last - first, zlib.crc32(ids[k][4 * first:4 * last]), total[k], number, offset))
            offset += last - first
    names = [x.split()[0] for x in PIECE_SCHEMA.split(", ")]
    return pa.table([pa.array(x, pa.int64()) for x in zip(*rows)], names)


def pack(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """One row per piece of a document: where it lies in the document and in which sequence."""
    size = F.octet_length(F.coalesce("text", F.lit("")))
    groups = 1 + (docs.agg(F.sum(size.cast("long"))).first()[0] or 0) // GROUP_BYTES
    dealt = docs.select(
        F.col("doc_id").cast("long"), F.pmod(F.xxhash64(F.lit("bins"), "doc_id", size), F.lit(groups)).alias("bin_group"),
        F.col("text").cast("string").alias("text"),
    )
    cut = dealt.mapInArrow(cut_documents(tokenizer_path), CUT_SCHEMA)
    return cut.groupBy("bin_group").applyInArrow(pack_group, PIECE_SCHEMA)


def packed_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return pack(table(spark, folder, "documents"), os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def pack_corpus(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The given documents packed into sequences of 2048 tokens."""
    return pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))

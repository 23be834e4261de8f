"""Exact token counts by a tokenizer compiled to finite-state transducers.

The first transducer reads character classes and marks where words begin. It has eight states, so a
chunk of text is a map of eight states to eight states; the maps of all chunks compose by a parallel
prefix scan, which tells each chunk the state it starts in. The second reads the bytes of a word, and
each of its transitions carries how many tokens the byte adds to the count (or takes back when tokens
merge). Its states are what byte-pair merging can still change: the open beginnings of tokens, with
the token before each. They are compiled when first reached.

Rules for odd rows: null and empty texts have no tokens. Repeated rows are counted alike. A null doc_id
is carried along. The vocabulary's special strings count as one token each, as in its library.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwise.llm.shared import pieces, table
from loadwise.llm.words import mix, range_hashes

TOKEN_LIMIT = 1024
CHUNK = 256
TRANSITIONS_KEPT = 1_000_000
WORDS_KEPT = 1_000_000
COUNT_SCHEMA = "doc_id long, n_bytes long, n_tokens long"

LETTER, NUMBER, OTHER, QUOTE_1, QUOTE_2, LAST_BLANK, LAST_SPACE, SPACE = range(8)
CLOSED, LETTERS, NUMBERS, OTHERS, SPACES, BLANK, SUFFIX_1, SUFFIX_2 = range(8)


def _word_transducer() -> tuple[np.ndarray, np.ndarray]:
    """Next state and "a word begins here", by symbol * 8 + state.

    QUOTE_1 and QUOTE_2 are apostrophes with a suffix of one or two letters ('s, 're) behind them;
    LAST_BLANK and LAST_SPACE are the last white space before other text, of which a blank joins the
    next word.
    """
    step, begins = np.zeros((8, 8), np.uint8), np.ones((8, 8), bool)
    for symbol, run in ((LETTER, LETTERS), (NUMBER, NUMBERS), (OTHER, OTHERS), (QUOTE_1, OTHERS), (QUOTE_2, OTHERS)):
        step[symbol] = run
        begins[symbol, [run, BLANK]] = False
    for symbol, state in ((QUOTE_1, SUFFIX_1), (QUOTE_2, SUFFIX_2)):
        step[symbol, [CLOSED, LETTERS, NUMBERS, SPACES]] = state
    step[LETTER, SUFFIX_1], step[LETTER, SUFFIX_2] = CLOSED, SUFFIX_1
    begins[LETTER, [SUFFIX_1, SUFFIX_2]] = False
    step[LAST_BLANK], step[LAST_SPACE], step[SPACE] = BLANK, CLOSED, SPACES
    begins[SPACE, SPACES] = False
    return step.ravel(), begins.ravel()


STEP, BEGINS = _word_transducer()


@cache
def character_classes() -> np.ndarray:
    """LETTER, NUMBER, OTHER or SPACE for every code point."""
    kinds = np.full(0x110000, OTHER, np.uint8)
    for point in range(0x110000):
        kind = unicodedata.category(chr(point))[0]
        if kind in "LN":
            kinds[point] = LETTER if kind == "L" else NUMBER
        elif kind == "Z":
            kinds[point] = SPACE
    kinds[[*range(9, 14), 0x85]] = SPACE
    return kinds


def symbols(points: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The first transducer's symbol for every code point; `ends` marks the last one of each text."""
    kinds = character_classes()[points]
    space = kinds == SPACE
    followed = np.zeros(len(points), bool)
    followed[:-1] = ~space[1:]
    followed[ends] = False
    kinds[space & followed] = LAST_SPACE
    kinds[(points == 32) & followed] = LAST_BLANK
    quotes = np.flatnonzero((points == 39) & followed)
    padded = np.concatenate([points, [0, 0]])
    first, second = padded[quotes + 1], padded[quotes + 2]
    pairs = np.zeros(len(quotes), bool)
    last = np.zeros(len(points) + 2, bool)
    last[ends] = True
    for pair in ("re", "ve", "ll"):
        pairs |= (first == ord(pair[0])) & (second == ord(pair[1])) & ~last[quotes + 1]
    kinds[quotes[pairs]] = QUOTE_2
    kinds[quotes[np.isin(first, [ord(x) for x in "stmd"])]] = QUOTE_1
    return kinds


def word_starts(points: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Positions where words begin, over many texts laid end to end."""
    if not len(points):
        return np.zeros(0, np.int64)
    chunks = -(-len(points) // CHUNK)
    rows = np.full(chunks * CHUNK, SPACE, np.uint8)
    rows[:len(points)] = symbols(points, ends)
    fresh = np.zeros(chunks * CHUNK, bool)
    fresh[starts] = True
    rows, fresh = np.ascontiguousarray(rows.reshape(chunks, CHUNK).T) << 3, np.ascontiguousarray(fresh.reshape(chunks, CHUNK).T)
    maps = np.tile(np.arange(8, dtype=np.uint8), (chunks, 1))
    for symbol, new in zip(rows, fresh):
        maps[new] = CLOSED
        maps = STEP[symbol[:, None] | maps]
    distance = 1
    while distance < chunks:
        maps[distance:] = np.take_along_axis(maps[distance:], maps[:-distance].astype(np.intp), 1)
        distance *= 2
    state = np.concatenate([[CLOSED], maps[:-1, CLOSED]]).astype(np.uint8)
    found = np.empty(rows.shape, bool)
    for k, (symbol, new) in enumerate(zip(rows, fresh)):
        state[new] = CLOSED
        at = symbol | state
        found[k] = BEGINS[at]
        state = STEP[at]
    return np.flatnonzero(found.T.ravel()[:len(points)])


class MergeTransducer:
    """Counts the tokens of a word byte by byte; states and transitions are compiled on first use."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            described = json.load(file)
        # The file writes bytes as printable characters: those that are not printable follow from 256 on.
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        names = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(sorted({*range(256)} - {*plain}))}
        as_bytes = lambda text: bytes(names[c] for c in text)
        self.tokens = {as_bytes(x) for x in described["model"]["vocab"]}
        merges = (x.split(" ") if isinstance(x, str) else x for x in described["model"]["merges"])
        self.ranks = {(as_bytes(a), as_bytes(b)): i for i, (a, b) in enumerate(merges)}
        self.special = [x["content"] for x in described["added_tokens"]]
        self.beginnings = {x[:i] for x in self.tokens for i in range(1, len(x))}
        self.fits: dict[tuple[bytes, bytes], bool] = {}
        self.clear()

    def clear(self) -> None:
        self.transitions: dict[int, tuple[int, int]] = {}
        self.numbers = {((b"", b"", 0),): 0}
        self.states = [((b"", b"", 0),)]

    def merged(self, word: bytes) -> list[bytes]:
        """The word's tokens by the merge rules."""
        parts = [word[i:i + 1] for i in range(len(word))]
        while len(parts) > 1:
            rank, at = min((self.ranks.get(x, 1 << 30), i) for i, x in enumerate(zip(parts, parts[1:])))
            if rank == 1 << 30:
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def may_follow(self, before: bytes, token: bytes) -> bool:
        pair = before, token
        if pair not in self.fits:
            if len(self.fits) > TRANSITIONS_KEPT:
                self.fits.clear()
            self.fits[pair] = self.merged(before + token) == ([before, token] if before else [token])
        return self.fits[pair]

    def compile(self, state: int, byte: int) -> tuple[int, int]:
        """The state after one more byte, and how the number of tokens changes."""
        grown = [(open_ + bytes([byte]), before, count) for open_, before, count in self.states[state]]
        token, added = next(
            (x, count + 1) for x, before, count in grown if x in self.tokens and self.may_follow(before, x)
        )
        after = (*((x, before, count - added) for x, before, count in grown if x in self.beginnings), (b"", token, 0))
        number = self.numbers.setdefault(after, len(self.states))
        if number == len(self.states):
            self.states.append(after)
        return number, added

    def count(self, word: bytes) -> int:
        if len(self.transitions) > TRANSITIONS_KEPT:
            self.clear()
        state = total = 0
        for byte in word:
            key = state << 8 | byte
            found = self.transitions.get(key)
            if found is None:
                found = self.transitions[key] = self.compile(state, byte)
            state = found[0]
            total += found[1]
        return total


class TokenCounter:
    """Counts tokens of many texts; distinct words are counted once and remembered."""

    def __init__(self, path: str):
        self.transducer = MergeTransducer(path)
        self.known: dict[int, int] = {}

    def split(self, texts: list[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Texts cut at special strings, the text of each part, and the special strings per text."""
        parts, owners, marks = [], [], np.zeros(len(texts), np.int64)
        for i, text in enumerate(texts):
            own = [text]
            for mark in self.transducer.special:
                if mark in text:
                    own = [y for x in own for y in x.split(mark)]
            parts += own
            owners += [i] * len(own)
            marks[i] = len(own) - 1
        return parts, np.array(owners), marks

    def count(self, texts: list[str]) -> np.ndarray:
        parts, owners, totals = self.split(texts)
        lengths = np.array([len(x) for x in parts])
        filled = lengths > 0
        owners, lengths = owners[filled], lengths[filled]
        whole = "".join(parts)
        points = np.frombuffer(whole.encode("utf-32-le"), "<u4")
        starts = np.cumsum(lengths) - lengths
        words = word_starts(points, starts, starts + lengths - 1)
        if not len(words):
            return totals
        ends = np.append(words[1:], len(points))
        hashes = range_hashes(mix(points.astype(np.uint64) + np.uint64(1)), words, ends)
        distinct, first, inverse = np.unique(hashes, return_index=True, return_inverse=True)
        counts, known = np.empty(len(distinct), np.int64), self.known
        if len(known) > WORDS_KEPT:
            known.clear()
        for i, key in enumerate(distinct.tolist()):
            number = known.get(key)
            if number is None:
                at = first[i]
                number = known[key] = self.transducer.count(whole[words[at]:ends[at]].encode())
            counts[i] = number
        text_of_word = owners[np.searchsorted(starts, words, "right") - 1]
        return totals + np.bincount(text_of_word, counts[inverse], len(texts)).astype(np.int64)


@cache
def counter_for(path: str) -> TokenCounter:
    """One counter per Python worker, so that later tasks find the words of earlier ones."""
    return TokenCounter(path)


def count_batches(path: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = counter_for(path)
        for piece in pieces(batches):
            texts = [x or "" for x in piece.column(1).to_pylist()]
            sizes = pa.array([len(x.encode()) for x in texts], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [piece.column(0), sizes, pa.array(counter.count(texts), pa.int64())], ["doc_id", "n_bytes", "n_tokens"]
            )

    return run


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds the limit of one context."""
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(count_batches(tokenizer_path), COUNT_SCHEMA).withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def document_tokens(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Token counts of all documents by the byte-level vocabulary."""
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return count_tokens(table(spark, folder, "documents"), path)

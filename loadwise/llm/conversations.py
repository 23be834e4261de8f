"""Cheapest repairs that give a conversation a proper structure.

A repaired conversation is empty, or holds pairs of a user's and an assistant's turn after at most one system
turn. Rows can be kept (free), given the role user or assistant (1) or deleted (2), and turns with an empty text
can be inserted anywhere (5). Blank rows and repeated rows must be deleted; a row whose text breaks off costs 5 more
if it stays. Of the cheapest repairs the one whose letters (D, I, K, R) come first in ASCII order is taken.

The costs to finish from every later row are worked out backwards, but kept only at about the square root of
the number of rows. Walking forward, each stretch between two kept places is worked out again.

The rows are put in order once, by ranges, so that a very long conversation is spread over tasks. The costs need
one byte for each row, and the repaired texts flow through a running hash, so neither holds a conversation's texts.
The letters of one conversation are one value of the result, which bounds a conversation's rows by a string's length.

Rules for odd rows: a null role or text counts as one space. Rows without a turn come first; rows of the same turn are
ordered by role, then text. A null conv_id is a conversation of its own. A role that starts with neither s, u nor a
cannot be kept. Other columns are ignored, and an empty table gives no rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadwise.llm.shared import stage, table

REROLE, DELETE, INSERT, BROKEN_OFF = 1, 2, 5, 5
FOREVER = 1 << 60

#: What a row holds, as one byte: its role's initial plus four times its fault.
ROLES = {"s": 0, "u": 1, "a": 2}
OTHER_ROLE = 3
SOUND, CUT, BLANK, REPEATED = 0, 4, 8, 12
#: Stands for a row that is gone: it only says that the conversation exists.
GONE = 255

#: Where a repaired conversation stands: nothing yet, after a system, a user's or an assistant's turn.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The turn of a user or assistant that may come next.
NEXT = (USER, USER, ASSISTANT, USER)
DONE = (0, FOREVER, FOREVER, 0)

SPACES = r"\x20\x09-\x0D"
RESULT = ("gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string")


def kept_as(code: int, state: int) -> int | None:
    """Where the conversation stands after the row is kept, or None if it cannot be."""
    role = code & 3
    if code >= BLANK or role == OTHER_ROLE:
        return None
    if role == 0:
        return SYSTEM if state == START else None
    return role + 1 if NEXT[state] == role + 1 else None


def with_inserts(costs: list[int]) -> tuple[int, ...]:
    """Costs to finish when turns may be inserted before going on; two in a row are the most that can help."""
    for _ in range(2):
        costs = [min(x, INSERT + costs[NEXT[state]]) for state, x in enumerate(costs)]
    return tuple(costs)


@lru_cache(maxsize=1 << 16)
def before(code: int, after: tuple[int, ...]) -> tuple[int, ...]:
    """The costs to finish in front of a row, from those behind it."""
    stay = BROKEN_OFF if code & 12 == CUT else 0
    costs = []
    for state in range(4):
        best = DELETE + after[state]
        kept = kept_as(code, state)
        if kept is not None:
            best = min(best, stay + after[kept])
        if code < BLANK:
            best = min(best, stay + REROLE + after[NEXT[state]])
        costs.append(min(best, FOREVER))
    return with_inserts(costs)


def step(code: int | None, state: int, ahead: tuple[int, ...], after: tuple[int, ...] | None) -> tuple[str, int]:
    """The first letter in ASCII order that keeps to the least cost, and where it leads; '' at the end."""
    rest = ahead[state]
    if code is not None and rest == DELETE + after[state]:
        return "D", state
    if rest == INSERT + ahead[NEXT[state]]:
        return "I", NEXT[state]
    if code is None:
        return "", state
    stay = BROKEN_OFF if code & 12 == CUT else 0
    kept = kept_as(code, state)
    if kept is not None and rest == stay + after[kept]:
        return "K", kept
    return "R", NEXT[state]


def cheapest_edits(codes: bytes) -> tuple[int, str]:
    """The least cost of a repair, and its letters."""
    end = with_inserts(list(DONE))
    width = isqrt(len(codes)) + 1
    marks = {}
    costs = end
    for i in range(len(codes), 0, -1):
        if i % width == 0 or i == len(codes):
            marks[i] = costs
        costs = before(codes[i - 1], costs)
    least, state, letters = costs[START], START, []
    for first in range(0, len(codes), width):
        last = min(first + width, len(codes))
        stretch = [marks[last]]
        for i in range(last, first, -1):
            stretch.append(before(codes[i - 1], stretch[-1]))
        for i in range(first, last):
            letter = "I"
            while letter == "I":
                letter, state = step(codes[i], state, stretch[last - i], stretch[last - i - 1])
                letters.append(letter)
    letter = "I"
    while letter == "I":
        letter, state = step(None, state, end, None)
        letters.append(letter)
    return least, "".join(letters)


@lru_cache(maxsize=1 << 14)
def short_edits(codes: bytes) -> tuple[int, str]:
    return cheapest_edits(codes)


LEGAL_PAIRS = np.zeros((4, 4), bool)
LEGAL_PAIRS[[0, 1, 2], [1, 2, 1]] = True


def findings(codes: np.ndarray, turns: np.ndarray) -> tuple:
    """The result columns of one conversation from its rows' codes and its known turns, both in order."""
    codes = codes[codes != GONE]
    faults, roles = codes & 12, codes & 3
    cost, audit = (short_edits if len(codes) <= 64 else cheapest_edits)(codes.tobytes())
    gaps = int(turns[-1] - turns[0]) - int(np.count_nonzero(np.diff(turns))) if len(turns) else 0
    counts = (int(np.count_nonzero(faults == x)) for x in (BLANK, REPEATED, CUT))
    return gaps, *counts, int(np.count_nonzero(~LEGAL_PAIRS[roles[:-1], roles[1:]])), cost, audit


def runs(column: pa.Array) -> list[tuple[int, int]]:
    """First and last row of each run of equal values."""
    values = column.fill_null(0).to_numpy()
    known = column.is_valid().to_numpy(zero_copy_only=False)
    cuts = np.flatnonzero((values[1:] != values[:-1]) | (known[1:] != known[:-1])) + 1
    return list(zip([0, *cuts.tolist()], [*cuts.tolist(), len(values)]))


def inspect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row of findings for each conversation, from rows sorted by conversation and place."""
    names = [x.split()[0] for x in RESULT.split(", ")]
    kinds = [pa.string() if x.endswith("string") else pa.int64() for x in RESULT.split(", ")]

    def packed(rows: list[tuple]) -> pa.RecordBatch:
        columns = zip(*rows) if rows else [[]] * (len(names) + 1)
        return pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(columns, [pa.int64(), *kinds])], ["conv_id", *names])

    conversation: int | None = None
    codes: list[np.ndarray] = []
    turns: list[np.ndarray] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        done = []
        number, code, turn = (batch.column(x) for x in ("conv_id", "code", "turn"))
        code_values = code.to_numpy().astype(np.uint8)
        turn_known = turn.is_valid().to_numpy(zero_copy_only=False) & (code_values != GONE)
        turn_values = turn.fill_null(0).to_numpy()
        for first, last in runs(number):
            value = number[first].as_py()
            if codes and value != conversation:
                done.append((conversation, *findings(np.concatenate(codes), np.concatenate(turns))))
                codes, turns = [], []
            conversation = value
            codes.append(code_values[first:last])
            turns.append(turn_values[first:last][turn_known[first:last]])
        yield packed(done)
    if codes:
        yield packed([(conversation, *findings(np.concatenate(codes), np.concatenate(turns)))])


class Repaired:
    """The running hash of a repaired conversation; edits are applied as its rows pass."""

    def __init__(self, letters: str):
        self.letters, self.at, self.state = letters, 0, START
        self.hash, self.empty = hashlib.sha256(), True

    def write(self, role: str, text: str) -> None:
        self.hash.update(f"{'' if self.empty else chr(10)}{role}:{text}".encode())
        self.empty = False

    def turn(self, text: str) -> None:
        """The user's or assistant's turn that has to follow."""
        self.state = NEXT[self.state]
        self.write("user" if self.state == USER else "assistant", text)

    def inserted(self) -> None:
        while self.at < len(self.letters) and self.letters[self.at] == "I":
            self.turn("")
            self.at += 1

    def row(self, role: str, text: str) -> None:
        self.inserted()
        letter = self.letters[self.at]
        self.at += 1
        if letter == "K":
            self.state = ROLES[role[0]] + 1
            self.write(role, text)
        elif letter == "R":
            self.turn(text)

    def digest(self) -> str:
        self.inserted()
        return self.hash.hexdigest()


def hash_repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The hash of each repaired conversation; its letters come first, then its rows in order."""
    conversation, repaired = None, None
    for batch in batches:
        done = []
        for number, role, text, audit in zip(*(batch.column(x) for x in ("conv_id", "role", "text", "audit"))):
            if audit.is_valid:
                if repaired:
                    done.append((conversation, repaired.digest()))
                conversation, repaired = number.as_py(), Repaired(audit.as_py())
            else:
                repaired.row(role.as_py(), text.as_py())
        yield pa.RecordBatch.from_arrays([pa.array([x[0] for x in done], pa.int64()), pa.array([x[1] for x in done], pa.string())], ["conv_id", "repaired_sha256"])
    if repaired:
        yield pa.RecordBatch.from_arrays([pa.array([conversation], pa.int64()), pa.array([repaired.digest()])], ["conv_id", "repaired_sha256"])


def in_order(rows: DataFrame) -> DataFrame:
    """The rows with their place in the whole table, staged; only this step sorts by text."""
    keys = ["conv_id", "turn", "role", "text"]
    placed = rows.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("place", F.monotonically_increasing_id())
    return stage(placed, "ordered_turns")


def row_codes(rows: DataFrame) -> DataFrame:
    """Each row's role and fault as one byte; a row repeats if its role and text came before."""
    same = Window.partitionBy("conv_id", "content").orderBy("place")
    content = F.sha2(F.concat_ws(":", F.length("role"), "role", "text"), 256)
    last = F.regexp_extract("text", rf"([^{SPACES}])[{SPACES}]*\z", 1)
    role = F.create_map(*(F.lit(x) for pair in ROLES.items() for x in pair))[F.substring("role", 1, 1)]
    coded = rows.where("present").select(
        "conv_id", "turn", "place", content.alias("content"), last.alias("last"), F.coalesce(role, F.lit(OTHER_ROLE)).alias("initial")
    ).repartition("conv_id")
    fault = (
        F.when(F.col("last") == "", BLANK).when(F.row_number().over(same) > 1, REPEATED)
        .when(F.col("last").isin(".", "!", "?"), SOUND).otherwise(CUT)
    )
    return coded.select("conv_id", "turn", "place", (F.col("initial") + fault).alias("code")).unionByName(
        rows.where("NOT present").select("conv_id", "turn", "place", F.lit(GONE).alias("code"))
    )


def repair(conversations: DataFrame) -> DataFrame:
    """Faults and the cheapest repair of each conversation (conv_id, turn, role, text).

    A column `present` may mark rows that are gone: they count for nothing, but their conversation is reported.
    """
    present = F.col("present") if "present" in conversations.columns else F.lit(True)
    rows = in_order(conversations.select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"), present.alias("present"),
    ))
    coded = row_codes(rows).repartition("conv_id").sortWithinPartitions("conv_id", "place")
    found = stage(coded.mapInArrow(inspect, f"conv_id long, {RESULT}"), "conversation_findings")
    none = F.lit(None).cast("string")
    letters = found.select("conv_id", F.lit(-1).cast("long").alias("place"), none.alias("role"), none.alias("text"), "audit")
    texts = rows.where("present").select("conv_id", "place", "role", "text", none.alias("audit"))
    hashes = letters.unionByName(texts).repartition("conv_id").sortWithinPartitions("conv_id", "place").mapInArrow(
        hash_repaired, "conv_id long, repaired_sha256 string"
    )
    return found.alias("f").join(hashes.alias("h"), F.expr("f.conv_id <=> h.conv_id")).select("f.*", "repaired_sha256")


def damage(conversations: DataFrame) -> DataFrame:
    """Damage a fixed share of the rows, to measure how well repairs work.

    By a checksum of conversation and turn, one row in twenty each is dropped, loses its text, loses its full stops,
    exclamation and question marks, comes twice, or takes the role user.
    """
    space = F.lit(" ")
    kind = F.crc32(F.concat_ws(":", *(F.coalesce(F.col(x).cast("string"), space) for x in ("conv_id", "turn"))).cast("binary")) % 20
    role, text = F.coalesce("role", space), F.coalesce("text", space)
    damaged = conversations.select("conv_id", "turn", role.alias("role"), text.alias("text"), kind.alias("kind"))
    return damaged.select(
        "conv_id", "turn", F.when(F.col("kind") == 4, "user").otherwise(F.col("role")).alias("role"),
        F.when(F.col("kind") == 1, "").when(F.col("kind") == 2, F.translate("text", ".!?", "")).otherwise(F.col("text")).alias("text"),
        (F.col("kind") != 0).alias("present"),
        F.explode(F.when(F.col("kind") == 3, F.array(F.lit(1), F.lit(2))).otherwise(F.array(F.lit(1)))).alias("copy"),
    ).drop("copy")


def repaired_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """The repair of every conversation after its rows were damaged."""
    return repair(damage(table(spark, folder, "conversations")))

"""Removing passages that an earlier document already has, exact to the byte.

Every byte inside a 50-byte string that also starts in a document with a smaller doc_id is removed.
The texts are parsed into phrases at triggers, which a rolling hash of 20 bytes picks by content alone,
so that each 50-byte string belongs to one phrase and equal strings meet at equal triggers. Repeated
text then costs a comparison per phrase, not per byte:

1. Triggers that no other place has are dropped with their phrases; most text ends here.
2. Of the phrases at a shared trigger, equal ones are a single entry of the dictionary. All but the
   earliest document's copy are removed whole.
3. Only where a trigger has several different phrases are their 50-byte strings compared one by one.

Texts lie in blocks of about 2 MB. In each step a block asks about its distinct keys, the keys are dealt
out by hash, and the answers come back as one byte for each. A key that very many documents share is
asked once per block.

Rules for odd rows: null and empty texts, and texts under 50 bytes, lose nothing. Rows that repeat a
doc_id are the same document for the rule, so they lose nothing to each other. A missing doc_id counts
as larger than all others. An empty table gives no rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwise.llm.blocks import NO_ID, deal, text_blocks
from loadwise.llm.shared import stage, table
from loadwise.llm.words import BASE, BYTE_VALUES, INVERSE, mix, powers

LENGTH = 50
GRAM = 20
ASKED_PER_TASK = 12 << 20
PLACE = np.uint64((1 << 31) - 1)
QUESTION_SCHEMA = "dealt long, block long, keys binary, parents binary, docs binary"
ANSWER_SCHEMA = "step int, block long, dealt long, answers binary"
RESULT_SCHEMA = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"
ONCE, COVERED, CONTESTED = 0, 1, 2


class Phrases:
    """The phrases of one block and what the earlier steps answered about them."""

    def __init__(self, row: dict, answers: dict[int, np.ndarray], tasks: int):
        self.ids, self.lengths = np.frombuffer(row["ids"], "<i8"), np.frombuffer(row["lengths"], "<i8")
        self.data, self.tasks, self.answers = np.frombuffer(row["data"], np.uint8), np.uint64(tasks), answers
        self.offsets = np.concatenate([[0], np.cumsum(self.lengths)])
        self.first = self.last = np.zeros(0, np.int64)
        if (self.lengths >= LENGTH).any():
            self._parse()

    def _hash(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * powers(INVERSE, len(self.sums))[starts])

    def _parse(self) -> None:
        n = len(self.data)
        self.sums = np.zeros(n + 1, np.uint64)
        np.cumsum(BYTE_VALUES[self.data] * powers(BASE, n), out=self.sums[1:])
        grams = self.sums[GRAM:] - self.sums[:-GRAM]
        grams *= powers(INVERSE, n)[:len(grams)]
        grams = mix(grams)
        least = (grams & ~PLACE) | np.arange(len(grams), dtype=np.uint64)
        span = 1
        while 2 * span <= LENGTH - GRAM + 1:
            least = np.minimum(least[:-span], least[span:])
            span *= 2
        shift = LENGTH - GRAM + 1 - span
        least = np.minimum(least[:len(least) - shift], least[shift:]) & PLACE
        inside = np.zeros(n + 1, np.int8)
        long = self.lengths >= LENGTH
        np.add.at(inside, self.offsets[:-1][long], 1)
        np.add.at(inside, self.offsets[1:][long] - LENGTH + 1, -1)
        starts = np.flatnonzero(np.cumsum(inside[:len(least)]))
        triggers = least[starts].astype(np.int64)
        new = np.concatenate([[True], (triggers[1:] != triggers[:-1]) | (starts[1:] != starts[:-1] + 1)])
        self.first = starts[new]
        self.last = starts[np.append(np.flatnonzero(new)[1:], len(starts)) - 1]
        self.trigger = grams[triggers[new]]
        self.doc = self.ids[np.searchsorted(self.offsets, self.first, "right") - 1]

    def shared_triggers(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Distinct triggers, which of them each phrase has, and how often each occurs."""
        keys = (self.trigger % self.tasks << np.uint64(32)) | (self.trigger >> np.uint64(32))
        return np.unique(keys, return_inverse=True, return_counts=True)

    def ask_triggers(self) -> tuple[np.ndarray, ...]:
        keys = self.shared_triggers()[0]
        return keys >> np.uint64(32), keys.astype("<u4"), None, None

    def dictionary(self) -> None:
        """Keep the phrases at shared triggers, one entry for each distinct phrase."""
        _, which, counts = self.shared_triggers()
        shared = ((counts > 1) | (self.answers[1] != ONCE))[which]
        self.first, self.last, self.trigger, self.doc = (x[shared] for x in (self.first, self.last, self.trigger, self.doc))
        self.entries = _distinct(self.trigger % self.tasks, self._hash(self.first, self.last + LENGTH), self.doc)

    def ask_phrases(self) -> tuple[np.ndarray, ...]:
        self.dictionary()
        tasks, keys, docs, rows, _ = self.entries
        return tasks, keys, self.trigger[rows], docs

    def strings(self) -> None:
        """The 50-byte strings of the phrases that are not settled as a whole."""
        self.dictionary()
        _, _, docs, _, which = self.entries
        rows = np.flatnonzero((self.answers[2] == CONTESTED)[which] & (self.doc == docs[which]))
        counts = self.last[rows] - self.first[rows] + 1
        self.starts = np.repeat(self.first[rows] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        owners = np.repeat(self.doc[rows], counts)
        keys = self._hash(self.starts, self.starts + LENGTH)
        self.string_docs, self.string_entries = owners, _distinct(keys % self.tasks, keys, owners)

    def ask_strings(self) -> tuple[np.ndarray, ...]:
        self.strings()
        tasks, keys, docs, _, _ = self.string_entries
        return tasks, keys, None, docs

    def removed(self) -> np.ndarray:
        """Which bytes an earlier document has."""
        change = np.zeros(len(self.data) + 1, np.int32)
        if len(self.first):
            self.strings()
            _, _, docs, _, which = self.entries
            whole = (self.answers[2] == COVERED)[which] | (self.doc > docs[which])
            np.add.at(change, self.first[whole], 1)
            np.add.at(change, self.last[whole] + LENGTH, -1)
            _, _, docs, _, which = self.string_entries
            covered = (self.answers[3] == COVERED)[which] | (self.string_docs > docs[which])
            np.add.at(change, self.starts[covered], 1)
            np.add.at(change, self.starts[covered] + LENGTH, -1)
        return np.cumsum(change[:-1]) > 0


def _distinct(tasks: np.ndarray, keys: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct keys in order of task, each with its smallest document and that row, and each row's key."""
    order = np.lexsort((docs, keys, tasks))
    new = np.ones(len(order), bool)
    new[1:] = keys[order[1:]] != keys[order[:-1]]
    rows = order[new]
    which = np.empty(len(order), np.int64)
    which[order] = np.cumsum(new) - 1
    return tasks[rows], keys[rows], docs[rows], rows, which


def _phrases(left: pa.Table, right: pa.Table, tasks: int) -> Phrases:
    answers: dict[int, list[tuple[int, bytes]]] = {1: [], 2: [], 3: []}
    for row in right.to_pylist():
        answers[row["step"]].append((row["dealt"], row["answers"]))
    joined = {k: np.frombuffer(b"".join(x for _, x in sorted(v)), np.uint8) for k, v in answers.items()}
    return Phrases(left.to_pylist()[0], joined, tasks)


def ask(step: int, tasks: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """A block's questions of one step, one row for each task that answers some of them."""

    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        phrases = _phrases(left, right, tasks)
        if not len(phrases.first):
            return deal(left, np.zeros(0, np.int64), keys=None, parents=None, docs=None)
        dealt, keys, parents, docs = (phrases.ask_triggers, phrases.ask_phrases, phrases.ask_strings)[step - 1]()
        return deal(left, dealt, keys=keys, parents=parents, docs=docs)

    return run


def answer(step: int) -> Callable[[pa.Table], pa.Table]:
    """For every key asked: whether it occurs elsewhere, an earlier document has it, or its trigger is contested."""

    def run(group: pa.Table) -> pa.Table:
        blobs = [x.as_py() for x in group.column("keys")]
        keys = np.concatenate([np.frombuffer(x, "<u4" if step == 1 else "<u8") for x in blobs])
        distinct, which, counts = np.unique(keys, return_inverse=True, return_counts=True)
        if step == 1:
            found = (counts > 1)[which].astype(np.uint8)
        else:
            docs = np.concatenate([np.frombuffer(x.as_py(), "<i8") for x in group.column("docs")])
            least = np.full(len(distinct), np.iinfo(np.int64).max)
            np.minimum.at(least, which, docs)
            found = np.where(docs > least[which], COVERED, ONCE).astype(np.uint8)
            if step == 2:
                parents = np.concatenate([np.frombuffer(x.as_py(), "<u8") for x in group.column("parents")])
                one_each = np.empty(len(distinct), np.uint64)
                one_each[which] = parents
                _, parent, phrases = np.unique(one_each, return_inverse=True, return_counts=True)
                found[(found == ONCE) & (phrases > 1)[parent][which]] = CONTESTED
        cuts = np.cumsum([0, *(len(x) // (4 if step == 1 else 8) for x in blobs)])
        return pa.table({
            "step": pa.array([step] * len(blobs), pa.int32()), "block": group.column("block"), "dealt": group.column("dealt"),
            "answers": pa.array([found[i:j].tobytes() for i, j in zip(cuts[:-1], cuts[1:])], pa.binary()),
        })

    return run


def remove(tasks: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        phrases = _phrases(left, right, tasks)
        gone = phrases.removed()
        rows = []
        for doc_id, i, j in zip(phrases.ids.tolist(), phrases.offsets[:-1], phrases.offsets[1:]):
            own = gone[i:j]
            spans = int(own[:1].sum() + (own[1:] & ~own[:-1]).sum())
            kept = phrases.data[i:j][~own].tobytes()
            rows.append((None if doc_id == NO_ID else doc_id, int(j - i), int(own.sum()), spans, hashlib.sha256(kept).hexdigest()))
        return pa.table([pa.array(x) for x in zip(*rows)], schema=pa.schema([
            ("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept_sha256", pa.string()),
        ]))

    return run


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Per document: its bytes, how many are removed in how many runs, and the digest of the rest."""
    total = docs.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    tasks = 1 + total // ASKED_PER_TASK
    blocks = text_blocks(docs, total)
    answers = docs.sparkSession.createDataFrame([], ANSWER_SCHEMA)
    for step in (1, 2, 3):
        asked = blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(ask(step, tasks), QUESTION_SCHEMA)
        found = stage(asked.groupBy("dealt").applyInArrow(answer(step), ANSWER_SCHEMA), f"answers_{step}")
        answers = answers.unionByName(found) if step > 1 else found
    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(remove(tasks), RESULT_SCHEMA)


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with what is left after removing passages of earlier documents."""
    return remove_repeats(table(spark, folder, "documents"))

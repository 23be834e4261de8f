"""Conversation repair against a search through all edits; every turn is made up, and damaged on purpose."""

import hashlib
import heapq
import itertools
import random
import re
import zlib

import pytest
from loadwise.llm import conversations as C

SCHEMA = "conv_id long, turn long, role string, text string"
SPACES = " \t\n\v\f\r"


def first_faults(rows):
    seen, faults = set(), []
    for role, text in rows:
        body = text.strip(SPACES)
        faults.append("blank" if not body else "duplicate" if (role, text) in seen else "truncated" if body[-1] not in ".!?" else None)
        seen.add((role, text))
    return faults


def best_repair(rows):
    """The cheapest letters, ASCII-least among equals, by trying whole edit strings in order of cost."""
    faults = first_faults(rows)
    todo, done = [(0, "", 0, ())], set()
    while todo:
        cost, letters, at, out = heapq.heappop(todo)
        shape = "".join(role[:1] or "?" for role, _ in out)
        if at == len(rows) and re.fullmatch("(s?(ua)+)?", shape):
            return cost, letters, "\n".join(f"{r}:{t}" for r, t in out)
        if not re.fullmatch("s?(ua)*u?", shape) or (at, shape[-1:], len(shape) > 0) in done:
            continue
        done.add((at, shape[-1:], len(shape) > 0))
        for role in ("user", "assistant"):
            heapq.heappush(todo, (cost + 5, letters + "I", at, (*out, (role, ""))))
        if at < len(rows):
            heapq.heappush(todo, (cost + 2, letters + "D", at + 1, out))
            if faults[at] in (None, "truncated"):
                stay = 5 if faults[at] else 0
                heapq.heappush(todo, (cost + stay, letters + "K", at + 1, (*out, rows[at])))
                for role in ("user", "assistant"):
                    heapq.heappush(todo, (cost + stay + 1, letters + "R", at + 1, (*out, (role, rows[at][1]))))


def expected(rows):
    """Result columns for the (turn, role, text) of one conversation."""
    rows = sorted(((t, r or " " if r is None else r, " " if x is None else x) for t, r, x in rows), key=lambda x: (x[0] is not None, x[0] or 0, x[1], x[2]))
    turns = [t for t, _, _ in rows if t is not None]
    pairs = [(r, x) for _, r, x in rows]
    faults, initials = first_faults(pairs), [r[:1] for r, _ in pairs]
    cost, letters, text = best_repair(pairs)
    return (max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0, *(faults.count(x) for x in ("blank", "duplicate", "truncated")),
            sum(a + b not in ("su", "ua", "au") for a, b in itertools.pairwise(initials)), cost, letters, hashlib.sha256(text.encode()).hexdigest())


def test_repairs_are_the_cheapest_and_least(spark):
    pick = random.Random(5)
    roles, texts = ["system", "user", "assistant", "assistant", "user", None, "", "tool"], ["A.", "B!", "C?", "cut", "x. ", " \n", "", None, "é。"]
    rows = [(c, pick.choice([None, *range(9)]), pick.choice(roles), pick.choice(texts) if pick.random() < .5 else f"{pick.random()}.") for c in range(400) for _ in range(pick.randint(1, 7))]
    got = {r.conv_id: tuple(r[1:]) for r in C.repair(spark.createDataFrame([(*r, 7) for r in rows], SCHEMA + ", place int")).collect()}
    assert got == {c: expected([r[1:] for r in rows if r[0] == c]) for c in range(400)}


def test_long_conversations_equal_one_table_of_costs():
    pick = random.Random(3)
    for n in (0, 1, 2, 70, 5000):
        codes = bytes(pick.choice([1, 2, 1, 2, 0, 3, 5, 6, 9, 13]) for _ in range(n))
        table = [C.with_inserts(list(C.DONE))]
        for code in reversed(codes):
            table.append(C.before(code, table[-1]))
        cost, letters = C.cheapest_edits(codes)
        assert cost == table[-1][C.START] and len(letters) - letters.count("I") == n


def test_damage_follows_the_checksum(spark):
    rows = [(c, t, "assistant", "One. Two!") for c in range(30) for t in (0, 1, None)] + [(None, 1, None, None)]
    got = C.damage(spark.createDataFrame(rows, SCHEMA)).collect()
    for c, t, role, text in rows:
        kind = zlib.crc32(f"{' ' if c is None else c}:{' ' if t is None else t}".encode()) % 20
        role, text = role or " ", text or " "
        want = (c, t, "user" if kind == 4 else role, {1: "", 2: re.sub("[.!?]", "", text)}.get(kind, text), kind != 0)
        assert [tuple(r) for r in got if (r.conv_id, r.turn) == (c, t)] == [want] * (2 if kind == 3 else 1)


def test_conversations_that_lost_all_rows_are_reported(spark):
    rows = spark.createDataFrame([(1, 4, "user", "Hi.", False), (None, 1, "user", "Hi.", True), (None, 2, "assistant", "x" * 3_000_000 + ".", True)], SCHEMA + ", present boolean")
    got = {r.conv_id: r for r in C.repair(rows).collect()}
    assert tuple(got[1]) == (1, 0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest()) and got[None].audit == "KK"
    assert C.repair(rows.limit(0)).count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_whole_tables(spark, data_root, scale):
    damaged, rows = C.damage(spark.read.parquet(f"{data_root}/{scale}/conversations.parquet")).collect(), {}
    for r in damaged:
        rows.setdefault(r.conv_id, []).extend([(r.turn, r.role, r.text)] * r.present)
    got = {r.conv_id: tuple(r[1:]) for r in C.repaired_conversations(spark, f"{data_root}/{scale}").collect()}
    assert got == {c: expected(x) for c, x in rows.items()}

"""Exact, near and passage deduplication against brute force on small invented texts."""

import hashlib
import random
import re

import numpy as np
from loadwise.llm import exact_index, repeated_bytes, set_join
from loadwise.llm.components import components
from loadwise.llm.shared import new_folder

ODD = [(1, None), (2, ""), (3, " \n\t "), (4, "one"), (5, "one"), (None, "one"), (6, "ÄB"), (7, "Äb"), (8, "äb")]


def test_largest_id_of_equal_texts_stays(spark, make_docs):
    index = exact_index.DigestIndex(spark, new_folder(spark, "index"), buckets=4)
    rows = {r.doc_id: r for r in exact_index.deduplicate(make_docs(ODD), index).collect()}
    assert [i for i, r in rows.items() if r.kept] and rows[1].keep_id == 2 and rows[4].keep_id == 5
    assert rows[6].keep_id == 7 and rows[8].keep_id == 8 and rows[None].keep_id == 5 and rows[5].group_size == 3
    assert rows[2].text_sha256 == hashlib.sha256(b"").hexdigest()


def test_later_batches_keep_what_the_index_has(spark, make_docs):
    index = exact_index.DigestIndex(spark, new_folder(spark, "index"), buckets=4)
    exact_index.deduplicate(make_docs([(5, "same"), (6, "other")]), index).collect()
    rows = {r.doc_id: r.keep_id for r in exact_index.deduplicate(make_docs([(9, "SAME"), (10, "new")]), index).collect()}
    assert rows == {9: 5, 10: 10}
    assert index.open().count() == 3


def test_stage_drops_copies_and_repeated_rows(spark, make_docs):
    docs = make_docs([(1, "a"), (2, "A"), (3, "b"), (3, "b"), (4, None)])
    left = exact_index.drop_exact_copies(spark, docs, "")
    assert left.columns == docs.columns and sorted(r.doc_id for r in left.collect()) == [2, 3, 4]
    assert exact_index.drop_exact_copies(spark, docs.limit(0), "").count() == 0


def near_texts(words):
    base, random_ = words(0, 120), random.Random(3)
    texts = []
    for i in range(30):
        own = list(base)
        for _ in range(i % 5):
            own[random_.randrange(len(own))] = f"edit{i}"
        texts.append(" ".join(own))
    return texts + [" ".join(words(1000 * k, 40 + k)) for k in range(1, 12)]


def brute_components(rows, width, percent):
    def grams(text):
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        return {tuple(w[i:i + width]) for i in range(max(len(w) - width + 1, 1))} if w else set()

    sets = {i: grams(t) for i, t in rows}
    root = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= percent * len(sets[a] | sets[b]) and root[a] != root[b]:
                    root[a] = root[b] = min(root[a], root[b])
                    changed = True
    return {i: (len(sets[i]), root[i]) for i in sets}


def test_set_join_equals_brute_force(spark, make_docs, words):
    rows = [*enumerate(near_texts(words)), (100, None), (101, ""), (102, "two words"), (103, "Two  words"), (104, "two")]
    for width, percent in ((3, 90), (5, 80)):
        got = {r.doc_id: (r.n_shingles, r.component_id) for r in set_join.set_components(make_docs(rows), width, percent).collect()}
        assert got == brute_components(rows, width, percent)


def test_blocks_of_a_large_group_find_the_same_links(spark, make_docs, words, monkeypatch):
    rows = list(enumerate(near_texts(words)))
    monkeypatch.setattr(set_join, "BLOCK", 7)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in set_join.set_components(make_docs(rows), 3, 90).collect()}
    assert got == brute_components(rows, 3, 90)


def test_set_join_of_nothing(spark, make_docs):
    assert set_join.set_components(make_docs([]), 3, 90).count() == 0


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(1, 20)] + [(50, 30 + i) for i in range(5)] + [(7, 7)]
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 1 for i in range(1, 21)}, **{30 + i: 30 for i in range(5)}, 50: 30}


def brute_removed(rows):
    seen, out = set(), {}
    for doc_id, text in sorted(rows, key=lambda r: r[0]):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        own = {data[i:i + 50] for i in range(len(data) - 49)}
        for i in range(len(data) - 49):
            if data[i:i + 50] in seen:
                gone[i:i + 50] = True
        seen |= own
        kept = bytes(np.frombuffer(data, np.uint8)[~gone])
        spans = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
        out[doc_id] = (len(data), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest())
    return out


def test_repeated_bytes_equal_brute_force(spark, make_docs):
    random_ = random.Random(5)
    parts = ["".join(random_.choices("abcdé 🎉", k=k)) for k in (20, 49, 50, 51, 90, 200, 400)]
    rows = [(i, "".join(random_.choices([*parts, "aaaa" * 20, "xyz" * 30, "q"], k=random_.randint(0, 6)))) for i in range(60)]
    rows += [(100, None), (101, "a" * 49), (102, "a" * 5000), (103, parts[5]), (104, parts[5])]
    got = {r[0]: tuple(r[1:]) for r in repeated_bytes.remove_repeats(make_docs(rows)).collect()}
    assert got == brute_removed(rows)
    assert repeated_bytes.remove_repeats(make_docs([])).count() == 0


def brute_covered(rows):
    """Words of each document in fifty or more of which an earlier document has eight ninths of the runs."""
    runs = {i: [tuple(t.split()[k:k + 5]) for k in range(len(t.split()) - 4)] for i, t in rows}
    out = set()
    for i, own in runs.items():
        for j in (j for j in runs if j < i):
            other = set(runs[j])
            total = np.cumsum([0, *(r in other for r in own)]).tolist()
            out |= {(i, j) for a in range(len(own)) for b in range(a + 46, len(own) + 1) if 9 * (total[b] - total[a]) >= 8 * (b - a)}
    return out


def test_a_reopened_index_knows_all_its_texts(spark, make_docs):
    path = new_folder(spark, "reopened")
    docs = make_docs([(i, f"text {i}") for i in range(400)])
    exact_index.deduplicate(docs, exact_index.DigestIndex(spark, path, 20))
    # Another session has no table of that name and does not know how many buckets there are.
    spark.sql(f"DROP TABLE {exact_index.DigestIndex(spark, path).name}")
    again = exact_index.DigestIndex(spark, path)
    verdicts = exact_index.deduplicate(make_docs([(1000 + i, f"TEXT {i}") for i in range(500)]), again)
    assert again.open().count() == 500
    assert {r.doc_id: r.keep_id for r in verdicts.collect()} == {1000 + i: i if i < 400 else 1000 + i for i in range(500)}

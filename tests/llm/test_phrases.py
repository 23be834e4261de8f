"""Phrase mining against plain counting; all texts are made up."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from loadwise.llm import phrases

SCHEMA = "doc_id long, text string, lang string, phrase string"


def expected(docs, least, top):
    """The best phrases of (text, lang) pairs, counted directly."""
    rows = []
    for lang in {x or "und" for _, x in docs}:
        counts, total = Counter(), 0
        for text in (t or "" for t, x in docs if (x or "und") == lang):
            for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda x: x[0].lower(), text)):
                words = re.findall(r"[^\x20\x09]+", piece)
                total += len(words)
                counts.update(tuple(words[i:i + n]) for n in range(1, 5) for i in range(len(words) - n + 1))
        common = {p: a for p, a in counts.items() if len(p) > 1 and a >= least}
        covered = {p[i:i + n] for p, a in common.items() for n in range(2, len(p)) for i in range(len(p) - n + 1) if 100 * a >= 80 * common[p[i:i + n]]}
        found = []
        for p, a in common.items():
            score, _, left, right = min((2_000_000 * a // (counts[p[:k]] + counts[p[k:]]), k, counts[p[:k]], counts[p[k:]]) for k in range(1, len(p)))
            if p not in covered:
                found.append((-score, -a, " ".join(p).encode(), left, right))
        rows += [(lang, i + 1, p.decode(), -a, left, right, total, -score) for i, (score, a, p, left, right) in enumerate(sorted(found)[:top])]
    return sorted(rows)


def made_up(count):
    pick = random.Random(1)
    words = ["a", "B", "b", "of", "the", "é", "ÉÉ", "x-y", "new", "York", "city", "日本", "\x01", " "]
    gaps = [" "] * 12 + ["\t ", ". ", ",", "\n", "; ", "\r", "\x0b", "  "]
    rows = [("".join(pick.choice(words) + pick.choice(gaps) for _ in range(pick.randint(0, 60))), pick.choice(["en", "en", "de", None])) for _ in range(count)]
    return [*rows, *[("New York City of the", "en")] * 40, (None, "en"), ("", "fr"), ("one two", "fr"), (" .", None)]


def mine(spark, docs, **options):
    frame = spark.createDataFrame([(i, t, x, "extra") for i, (t, x) in enumerate(docs)], SCHEMA)
    return sorted(tuple(r) for r in phrases.collocations(frame, **options).collect())


@pytest.mark.parametrize("least,top", [(30, 2000), (3, 50)])
def test_phrases_equal_plain_counts(spark, least, top):
    docs = made_up(500)
    assert mine(spark, docs, least=least, top=top) == expected(docs, least, top)


def test_equal_fingerprints_do_not_mix_phrases(spark):
    """Words that differ only by swapped letters in this pattern have equal polynomials modulo 2 ** 64."""
    one = "".join("ab"[i.bit_count() % 2] for i in range(1 << 11))
    other = one.translate(str.maketrans("ab", "ba"))
    hashes = phrases.read_words(phrases.pa.array([f"{one} {other}"])).hashes
    assert hashes[0] == hashes[1]
    docs = [(f"{one} x {other} x", "en")] * 3 + [(f"{other} x", "en")]
    assert mine(spark, docs, least=2) == expected(docs, 2, 2000)


def test_a_full_filter_only_lets_more_through(spark, monkeypatch):
    monkeypatch.setattr(phrases, "FILTER_BITS", 64)
    docs = made_up(50)
    assert mine(spark, docs, least=3) == expected(docs, 3, 2000)


def test_a_very_long_text_and_word(spark):
    docs = [("x y " * 700_000 + "z" * 3_000_000, "en"), ("z" * 3_000_000, "en")]
    assert mine(spark, docs) == expected(docs, 30, 2000)


def test_an_empty_table(spark):
    assert mine(spark, []) == []
    assert len(phrases.read_words(phrases.pa.array([], "string")).ids) == 0 and phrases.places(np.zeros(0, np.uint64), 8)[0].size == 0


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_whole_tables(spark, data_root, scale):
    docs = [(r.text, r.lang) for r in spark.read.parquet(f"{data_root}/{scale}/documents.parquet").select("text", "lang").collect()]
    assert sorted(tuple(r) for r in phrases.common_phrases(spark, f"{data_root}/{scale}").collect()) == expected(docs, 30, 2000)

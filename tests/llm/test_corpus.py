"""Archives, packing, token counts, fingerprints, mixing and quality on small invented rows."""

import hashlib
import os
import zlib

import numpy as np
import pytest
import zstandard
from loadwise.llm import archives, fingerprints, mixing, packing, quality, token_counts
from loadwise.llm.shared import new_folder
from tokenizers import Tokenizer

TEXTS = ["", "a", "don't we'll 's ''s !'s", "a  b\n\n 'tis\t\tx ", "   ", "x　y é ½ ² 日本語 🙂🙂", "a <|endoftext|> b<|endoftext|>", "=" * 500,
         " " * 300 + "end", "ΑΣ Σ Éa", "word " * 3000, "abc" * 4000]


def test_token_counts_equal_the_library(spark, make_docs, tokenizers):
    path = os.path.join(tokenizers, "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    got = {r.doc_id: (r.n_bytes, r.n_tokens, r.over_limit) for r in token_counts.count_tokens(make_docs([*enumerate(TEXTS), (99, None)]), path).collect()}
    sizes = [len(x.ids) for x in library.encode_batch(TEXTS, add_special_tokens=False)]
    assert got == {**{i: (len(t.encode()), n, n > 1024) for i, (t, n) in enumerate(zip(TEXTS, sizes))}, 99: (0, 0, False)}


def test_packing_holds_every_token_once_without_padding(spark, make_docs, tokenizers):
    path = os.path.join(tokenizers, "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    rows = packing.pack(make_docs([*enumerate(TEXTS), (99, None)]), path).collect()
    for i, text in [*enumerate(TEXTS), (99, "")]:
        ids, at = np.array([*library.encode(text, add_special_tokens=False).ids, 1], "<u4"), 0
        for r in sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start):
            assert r.start == at and r.ids_crc32 == zlib.crc32(ids[at:at + r.length].tobytes())
            at += r.length
        assert at == len(ids)
    ends = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert all(n <= 2048 and n & (n - 1) == 0 for n in ends.values())
    assert packing.pack(make_docs([]), path).count() == 0


def test_first_fit_takes_the_first_bin_with_room():
    assert packing.first_fit([1500, 1000, 900, 500, 100]) == [[0, 3], [1, 2, 4]]


def test_archives_give_back_every_page(spark):
    long = "<p>" + "x" * 200
    pages = [(1, "http://a/ü b", long), (2, None, long), (3, "u", "short"), (4, "u", "short"), (5, "u", None), (6, "u", "é" * 90 + "\r\n\r\n"), (7, "u", "y" * 3_000_000)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    index = archives.write_archives(table, new_folder(spark, "pages"))
    got = {r.page_id: tuple(r[1:]) for r in archives.read_archives(index).collect()}
    payload = {i: (h or "").encode() for i, _, h in pages}
    assert got == {i: (len(p), hashlib.sha256(p).hexdigest(), *(("revisit", 1) if i == 2 else ("response", None))) for i, p in payload.items()}
    path = index.first()["bundle"].removeprefix("file:")
    with open(path, "rb") as file:
        plain = zstandard.ZstdDecompressor().stream_reader(file, read_across_frames=True).read()
    assert plain.startswith(b"WARC/1.1\r\n")
    assert archives.read_archives(archives.write_archives(table.limit(0), new_folder(spark, "pages"))).count() == 0


def test_fingerprints_follow_the_edit(spark, make_docs):
    texts = {1: "one two three\nfour five six seven eight nine ten eleven", 5: None, 70: "ä🎉" * 40, 9000: "one two three\nfour", 9001: "one two three\nfour"}
    rows = {r.doc_id: r for r in fingerprints.compare_edits(make_docs(texts.items())).collect()}
    order = sorted(texts)
    for i, after in zip(order, [*order[1:], order[0]]):
        text, other = texts[i] or "", texts[after] or ""
        half = len(text) // 2
        edited = text[:len(text) - half] + other[:half]
        assert (rows[i].n_chars, rows[i].edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
    assert rows[9000].fingerprint == rows[9001].fingerprint and rows[9000].near_next == 1.0
    assert len({r.fingerprint for r in rows.values()}) == 4
    assert fingerprints.compare_edits(make_docs([])).count() == 0


@pytest.mark.parametrize("block,most_off", [(4096, 2), (20, 50)])
def test_mix_meets_its_targets(spark, make_docs, monkeypatch, block, most_off):
    monkeypatch.setattr(mixing, "BLOCK", block)
    docs = None
    for k, source in enumerate(["b", "a", None]):
        part = make_docs([(1000 * k + i, "w " * (1 + i * 7 % 50)) for i in range(150 * (k + 1))] + [(9000 + k, None)], source)
        docs = part if docs is None else docs.unionByName(part)
    rows = mixing.mix_sources(docs).collect()
    assert len(rows) == docs.count() and all(0 <= r.taken <= 2 * r.size for r in rows)
    targets = {r.source: r.target for r in rows}
    assert sum(targets.values()) == pytest.approx(1.5 * sum(r.size for r in rows))
    for source, target in targets.items():
        assert sum(r.taken for r in rows if r.source == source) == pytest.approx(target, abs=most_off)
    again = {(r.doc_id, r.taken) for r in mixing.mix_sources(docs).collect()}
    assert again == {(r.doc_id, r.taken) for r in rows}
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_classifier_learns_on_held_out_rows(spark, data_root):
    from loadwise.llm.shared import table
    folder = f"{data_root}/sf0.01"
    rows = quality.document_quality(spark, folder).join(table(spark, folder, "labels"), "doc_id").where("held_out").collect()
    assert sum(r.predicted == r.quality for r in rows) >= 0.9 * len(rows)


def test_classifier_without_labels_scores_one_half(spark, make_docs):
    labels = spark.createDataFrame([(1, None)], "doc_id long, quality int")
    docs = make_docs([(1, None), (2, ""), (None, "x" * 1000)])
    assert [r.score for r in quality.score(docs, quality.train(docs, labels)).collect()] == [0.5] * 3

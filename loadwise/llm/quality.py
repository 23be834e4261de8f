"""A quality classifier that reads raw bytes: a small convolutional network written in numpy.

Filters over five bytes run along the whole text. Their largest responses in each chunk of 256 bytes,
and in each pair of neighbouring chunks, are combined over all chunks into one probability. The network
is fitted on a bounded sample of labelled documents; every document is scored whole.

Rules for odd rows: null and empty texts are scored as a text of padding alone. Documents without a
label, or whose label is null, are never learned from. Without both labels among the rows to learn
from, the score is their mean label, or one half. Repeated rows get equal scores.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwise.llm.shared import pieces, table, text_bytes

WIDTH = 5
FILTERS = 16
CHUNK = 256
HIDDEN = 16
#: At most so many labelled documents are learned from, chosen by a hash of their id.
SAMPLE_ROWS = 4000
EPOCHS = 6
ACCEPT = 0.7
SCORE_SCHEMA = "doc_id long, score double"


@dataclass
class ByteNetwork:
    """filters: (WIDTH, 256, FILTERS); the rest is a two-layer network over pooled responses."""

    filters: np.ndarray
    inner: np.ndarray
    inner_bias: np.ndarray
    outer: np.ndarray
    outer_bias: np.ndarray

    @staticmethod
    def fresh(seed: int = 7) -> ByteNetwork:
        rng = np.random.default_rng(seed)
        pooled = 3 * FILTERS
        return ByteNetwork(
            rng.normal(0, 0.2, (WIDTH, 256, FILTERS)).astype(np.float32),
            rng.normal(0, pooled ** -0.5, (pooled, HIDDEN)).astype(np.float32), np.zeros(HIDDEN, np.float32),
            rng.normal(0, HIDDEN ** -0.5, HIDDEN).astype(np.float32), np.zeros(1, np.float32),
        )

    def weights(self) -> list[np.ndarray]:
        return [self.filters, self.inner, self.inner_bias, self.outer, self.outer_bias]

    def respond(self, data: np.ndarray) -> np.ndarray:
        """Filter responses at every position of the padded bytes."""
        n = len(data) - WIDTH + 1
        total = self.filters[0][data[:n]]
        for k in range(1, WIDTH):
            total += self.filters[k][data[k:k + n]]
        return total

    def pool(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Padded bytes, the place of the largest response per chunk and filter, and its value."""
        chunks = max(1, -(-len(text) // CHUNK))
        data = np.zeros(chunks * CHUNK + WIDTH - 1, np.uint8)
        data[:len(text)] = text
        responses = self.respond(data).reshape(chunks, CHUNK, FILTERS)
        places = responses.argmax(1)
        return data, places, np.take_along_axis(responses, places[:, None], 1)[:, 0]

    def features(self, best: np.ndarray) -> np.ndarray:
        """Mean and least response over the chunks, and the least over overlapping pairs of chunks."""
        active = np.tanh(best)
        pairs = np.maximum(active[:-1], active[1:]) if len(active) > 1 else active
        return np.concatenate([active.mean(0), active.min(0), pairs.min(0)])

    def probability(self, features: np.ndarray) -> np.ndarray:
        hidden = np.tanh(features @ self.inner + self.inner_bias)
        return 1 / (1 + np.exp(-np.clip(hidden @ self.outer + self.outer_bias[0], -30, 30)))


def _gradients(net: ByteNetwork, text: np.ndarray, label: float, sums: list[np.ndarray]) -> None:
    """Add one document's gradient of the log loss to the sums."""
    data, places, best = net.pool(text)
    active = np.tanh(best)
    features = net.features(best)
    raised = np.tanh(features @ net.inner + net.inner_bias)
    error = float(1 / (1 + np.exp(-np.clip(raised @ net.outer + net.outer_bias[0], -30, 30)))) - label
    sums[3] += error * raised
    sums[4] += error
    back = error * net.outer * (1 - raised ** 2)
    sums[1] += np.outer(features, back)
    sums[2] += back
    mean, least, pair = np.split(net.inner @ back, 3)
    each = np.repeat(mean[None, :] / len(active), len(active), 0)
    columns = np.arange(FILTERS)
    each[active.argmin(0), columns] += least
    if len(active) > 1:
        first = np.maximum(active[:-1], active[1:]).argmin(0)
        first = first + (active[first + 1, columns] > active[first, columns])
    else:
        first = np.zeros(FILTERS, int)
    each[first, columns] += pair
    each *= 1 - active ** 2
    at = places + np.arange(len(active))[:, None] * CHUNK
    for k in range(WIDTH):
        np.add.at(sums[0][k], (data[at + k], columns[None, :]), each)


def fit(texts: list[bytes], labels: list[int], epochs: int = EPOCHS, batch: int = 32) -> ByteNetwork:
    """Fit by stochastic gradients with adaptive steps; the same rows give the same network."""
    net, labels = ByteNetwork.fresh(), np.asarray(labels, np.float32)
    mean = float(labels.mean()) if len(labels) else 0.5
    if not len(labels) or not 0 < mean < 1:
        net.outer[:] = 0
        net.outer_bias[:] = 0 if not len(labels) else (30 if mean else -30)
        return net
    net.outer_bias[:] = np.log(mean / (1 - mean))
    rng = np.random.default_rng(11)
    first, second = ([np.zeros_like(w) for w in net.weights()] for _ in range(2))
    rounds = max(epochs, -(-epochs * 2000 // len(texts)))
    steps, total = 0, rounds * -(-len(texts) // batch)
    arrays = [np.frombuffer(t, np.uint8) for t in texts]
    for _ in range(rounds):
        order = rng.permutation(len(texts))
        for start in range(0, len(order), batch):
            sums = [np.zeros_like(w) for w in net.weights()]
            chosen = order[start:start + batch]
            for i in chosen:
                _gradients(net, arrays[i], float(labels[i]), sums)
            steps += 1
            rate = 0.01 * (1 - steps / (total + 1))
            for w, g, m, v in zip(net.weights(), sums, first, second):
                g /= len(chosen)
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                w -= rate * (m / (1 - 0.9 ** steps)) / (np.sqrt(v / (1 - 0.99 ** steps)) + 1e-6)
    return net


def text_scores(net: ByteNetwork, texts: pa.Array) -> np.ndarray:
    """The probability of each whole text."""
    data, offsets = text_bytes(texts)
    features = [net.features(net.pool(data[i:j])[2]) for i, j in zip(offsets[:-1], offsets[1:])]
    return net.probability(np.stack(features)).astype(float)


def score_texts(net: ByteNetwork):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            scores = text_scores(net, piece.column(1))
            yield pa.RecordBatch.from_arrays([piece.column(0), pa.array(scores)], ["doc_id", "score"])

    return run


def held_out(doc_id: Column) -> Column:
    """The quarter of the ids that is kept for measuring and never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def train(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> ByteNetwork:
    """Fit the network on at most `sample_rows` labelled documents."""
    sample = (
        labels.filter(F.col("quality").isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
        .select("doc_id", "quality").orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(sample_rows)
    )
    rows = (docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
            .select(F.coalesce("text", F.lit("")).alias("text"), "quality", "doc_id").collect())
    rows.sort(key=lambda r: (r["doc_id"], r["quality"], r["text"]))
    return fit([r["text"].encode() for r in rows], [int(r["quality"]) for r in rows])


def score(docs: DataFrame, net: ByteNetwork) -> DataFrame:
    """Each document's probability of being of good quality, and whether it is accepted."""
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(score_texts(net), SCORE_SCHEMA).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= ACCEPT).cast("int").alias("predicted"),
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality score, by a network fitted on the labelled documents."""
    docs = table(spark, folder, "documents")
    return score(docs, train(docs, table(spark, folder, "labels")))


def drop_poor_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that the classifier accepts; rows without text or id are judged like all others."""
    net = train(table(spark, folder, "documents"), table(spark, folder, "labels"))
    return keep_accepted(docs, net)


def keep_accepted(docs: DataFrame, net: ByteNetwork) -> DataFrame:
    """The rows whose text the network accepts, with all their columns."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            text = piece.column(piece.schema.get_field_index("text"))
            yield piece.filter(pa.array(text_scores(net, text) >= ACCEPT))

    return docs.mapInArrow(run, docs.schema)

"""Toxicity scores from a small recurrent network that is trained in NumPy.

A word enters as the sum of a vector for the word and the mean of vectors for its
character pieces, so unseen forms of a known stem are recognised. A bidirectional
gated recurrent network reads overlapping windows of words, attention pools each
window, and a document scores as its worst window. Labels are given per document:
training therefore goes on with the window of each document that scores highest.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from markbook.llm.bytetext import SPACE, Block, blocks, mix, runs, spans
from markbook.sources.tables import table_path

WINDOW, STRIDE = 64, 48
UNITS, WIDTH = 12, 16
BUCKETS = 1 << 14
PIECE = 4
BATCH = 1024
# Distinct words whose vectors are put together at a time.
STRIP = 1 << 14
THRESHOLD = 0.7

# At most so many documents are learned from, none longer than so many characters.
TRAINING_DOCS = 6_000
TRAINING_CHARS = 20_000


class Words(NamedTuple):
    """The words of some texts: which distinct word each is, and the parts of those."""

    runs: np.ndarray    # where each text's words begin
    which: np.ndarray   # distinct word of each word
    bucket: np.ndarray  # vector of each distinct word
    pieces: np.ndarray  # vectors of their character pieces, word after word
    first: np.ndarray   # where each distinct word's pieces begin


def read_words(block: Block) -> Words:
    """Distinct words (A-Z lower-cased) and their pieces of four bytes, edges marked."""
    words = spans(block, SPACE, lower=True)
    order = np.argsort(words.hash)
    ranked = words.hash[order]
    new = np.append(True, ranked[1:] != ranked[:-1])[:len(ranked)]
    which = np.empty(len(order), np.int64)
    which[order] = np.cumsum(new) - 1
    start, length = words.start[order[new]], words.length[order[new]]
    # Lay the distinct words out one after another, each between white space.
    first = np.cumsum(length) - length
    at = np.repeat(start - first, length) + np.arange(length.sum())
    text = np.full(len(at) + 3 * len(length) + PIECE, 32, np.uint8)
    text[np.arange(len(at)) + np.repeat(3 * np.arange(len(length)), length) + 2] = (
        np.where((c := block.data[at]) - 65 < 26, c + 32, c) if len(at) else 0)
    place = np.arange(len(at)) + np.repeat(3 * np.arange(len(length)), length)
    code = sum(text[place + i].astype(np.uint64) << np.uint64(8 * i) for i in range(PIECE))
    size = np.uint64(BUCKETS)
    return Words(runs(words.row, block.rows), which, (ranked[new] % size).astype(np.int64),
                 (mix(code + np.uint64(1)) % size).astype(np.int64), first)


def windows_of(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, first word and length of every window; a text without words has none."""
    count = np.diff(words.runs)
    each = np.where(count > 0, 1 + -(-np.maximum(count - WINDOW, 0) // STRIDE), 0)
    row = np.repeat(np.arange(len(count)), each)
    number = np.arange(len(row)) - np.repeat(np.cumsum(each) - each, each)
    first = words.runs[row] + number * STRIDE
    return row, first, np.minimum(WINDOW, words.runs[row + 1] - first)


def _squash(x: np.ndarray) -> np.ndarray:
    """Softsign: from -1 to 1 like tanh, at a tenth of its cost in NumPy."""
    y = np.abs(x)
    y += 1
    return np.divide(x, y, out=y)


def _slope(y: np.ndarray) -> np.ndarray:
    """The derivative of `_squash` where its value is y."""
    return np.square(1 - np.abs(y))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class Network:
    """Weights by name, with the forward pass, its gradient and the optimiser's step."""

    def __init__(self, seed: int = 3):
        rng = np.random.default_rng(seed)
        draw = lambda scale, *shape: rng.normal(0, scale, shape).astype(np.float32)
        # Vectors start at zero, so words that were never learned say nothing.
        self.w = {"word": np.zeros((BUCKETS, WIDTH), np.float32),
                  "piece": np.zeros((BUCKETS, WIDTH), np.float32),
                  "attend": draw(0.3, 2 * UNITS), "judge": draw(0.3, 2 * UNITS),
                  "bias": np.zeros(1, np.float32)}
        for way in "fb":
            self.w |= {f"in_{way}": draw(WIDTH ** -0.5, WIDTH, 3 * UNITS),
                       f"own_{way}": draw(UNITS ** -0.5, UNITS, 3 * UNITS),
                       f"bias_{way}": np.zeros(3 * UNITS, np.float32)}
        self.moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in self.w.items()}
        self.steps = 0
        self.rare: dict[str, np.ndarray] = {}

    def learn_only_common(self, words: Words) -> None:
        """Leave the vectors of what fewer than three texts hold at zero: it can't generalise."""
        row = np.repeat(np.arange(len(words.runs) - 1), np.diff(words.runs))
        pairs = np.sort(words.which * len(words.runs) + row)
        texts = np.bincount(pairs[np.append(True, pairs[1:] != pairs[:-1])] // len(words.runs))
        size = np.diff(np.append(words.first, len(words.pieces)))
        self.rare = {
            "word": np.bincount(words.bucket, texts, BUCKETS) < 3,
            "piece": np.bincount(words.pieces, np.repeat(texts, size), BUCKETS) < 3}

    def vectors(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Each distinct word's vector, and how many pieces it has."""
        size = np.diff(np.append(words.first, len(words.pieces)))
        if not len(size):
            return np.zeros((0, WIDTH), np.float32), size
        found = self.w["word"][words.bucket]
        for i in range(0, len(size), STRIP):
            first = words.first[i:i + STRIP]
            own = self.w["piece"][words.pieces[first[0]:first[-1] + size[i:i + STRIP][-1]]]
            found[i:i + STRIP] += (np.add.reduceat(own, first - first[0], axis=0)
                                   / size[i:i + STRIP, None].astype(np.float32))
        return found, size

    def run(self, inputs: dict[str, np.ndarray], at: np.ndarray, inside: np.ndarray, keep: bool = False):
        """Logit of each window. `at` (window, word) indexes `inputs`; `inside` masks the padding."""
        n, steps = at.shape
        attend, judge = (np.zeros((steps, n), np.float32) for _ in "ab")
        states, h3 = {}, 2 * UNITS
        for way, order in (("f", range(steps)), ("b", range(steps - 1, -1, -1))):
            own, h, trace = self.w[f"own_{way}"], np.zeros((n, UNITS), np.float32), {}
            half = slice(0, UNITS) if way == "f" else slice(UNITS, None)
            for t in order:
                x, u = inputs[way][at[:, t]], h @ own
                gates = 0.5 + 0.5 * _squash(x[:, :h3] + u[:, :h3])
                reset, update = gates[:, :UNITS], gates[:, UNITS:]
                new = _squash(x[:, h3:] + reset * u[:, h3:])
                after = (new + update * (h - new)) * inside[:, t, None]
                if keep:
                    trace[t] = (h, reset, update, new, u[:, h3:], after)
                h = after
                attend[t] += h @ self.w["attend"][half]
                judge[t] += h @ self.w["judge"][half]
            states[way] = trace
        attend = np.where(inside.T, attend, -np.inf)
        share = np.exp(attend - attend.max(axis=0))
        share /= share.sum(axis=0)
        return (share * judge).sum(axis=0) + self.w["bias"][0], share, judge, states

    def inputs(self, vectors: np.ndarray) -> dict[str, np.ndarray]:
        return {way: vectors @ self.w[f"in_{way}"] + self.w[f"bias_{way}"] for way in "fb"}

    def learn(self, words: Words, at: np.ndarray, inside: np.ndarray, wanted: np.ndarray,
              rate: float) -> None:
        """One step on the cross-entropy of some windows."""
        used, at = np.unique(at, return_inverse=True)
        at = at.reshape(inside.shape)
        begins, size = words.first[used], np.diff(np.append(words.first, len(words.pieces)))[used]
        pieces = words.pieces[np.repeat(begins - (np.cumsum(size) - size), size) + np.arange(size.sum())]
        own = Words(words.runs, at, words.bucket[used], pieces, np.cumsum(size) - size)
        x, _ = self.vectors(own)
        logit, share, judge, states = self.run(self.inputs(x), at, inside, keep=True)

        g = {k: np.zeros_like(v) for k, v in self.w.items()}
        error = ((_sigmoid(logit) - wanted) / len(wanted)).astype(np.float32)
        g["bias"][0] = error.sum()
        by_judge = share * error
        by_attend = share * (judge - (share * judge).sum(axis=0)) * error
        by_x = np.zeros_like(x)
        steps = inside.shape[1]
        for way, order in (("f", range(steps - 1, -1, -1)), ("b", range(steps))):
            half = slice(0, UNITS) if way == "f" else slice(UNITS, None)
            w_own, back = self.w[f"own_{way}"], np.zeros((len(wanted), UNITS), np.float32)
            by_in = np.zeros((len(x), 3 * UNITS), np.float32)
            for t in order:
                h, reset, update, new, u_new, after = states[way][t]
                g["judge"][half] += by_judge[t] @ after
                g["attend"][half] += by_attend[t] @ after
                back = (back + by_judge[t][:, None] * self.w["judge"][half]
                        + by_attend[t][:, None] * self.w["attend"][half]) * inside[:, t, None]
                d_new = back * (1 - update) * _slope(new)
                d_update = 0.5 * back * (h - new) * _slope(2 * update - 1)
                d_reset = 0.5 * d_new * u_new * _slope(2 * reset - 1)
                d_u = np.concatenate([d_reset, d_update, d_new * reset], axis=1)
                g[f"own_{way}"] += h.T @ d_u
                np.add.at(by_in, at[:, t], np.concatenate([d_reset, d_update, d_new], axis=1))
                back = back * update + d_u @ w_own.T
            g[f"in_{way}"] = x.T @ by_in
            g[f"bias_{way}"] = by_in.sum(axis=0)
            by_x += by_in @ self.w[f"in_{way}"].T
        np.add.at(g["word"], own.bucket, by_x)
        np.add.at(g["piece"], own.pieces, np.repeat(by_x / size[:, None].astype(np.float32), size, axis=0))

        for k, rows in self.rare.items():
            g[k][rows] = 0
        self.steps += 1
        for k, (mean, square) in self.moments.items():
            mean += 0.1 * (g[k] - mean)
            square += 0.01 * (g[k] ** 2 - square)
            step = rate * mean / (1 - 0.9 ** self.steps)
            self.w[k] -= step / (np.sqrt(square / (1 - 0.99 ** self.steps)) + 1e-7)

    def judge(self, words: Words) -> tuple[np.ndarray, tuple]:
        """Logit of every window of some texts."""
        found = row, first, length = windows_of(words)
        logits, inputs = np.zeros(len(row), np.float32), self.inputs(self.vectors(words)[0])
        order = np.argsort(length, kind="stable")
        for i in range(0, len(order), BATCH):
            some = order[i:i + BATCH]
            logits[some] = self.run(inputs, *laid_out(words, first[some], length[some]))[0]
        return logits, found


def laid_out(words: Words, first: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct word at each place of some windows, and which places are not padding."""
    place = np.arange(length.max())
    inside = place < length[:, None]
    return words.which[np.where(inside, first[:, None] + place, first[:, None])], inside


def train(texts: pa.Array, toxic: np.ndarray, steps: int = 300, batch: int = 128, rate: float = 0.01,
          seed: int = 5) -> Network:
    """Fit a network to texts with a 0/1 label each; half of every batch is toxic.

    The first windows are drawn at random. Later on, each document shows the window that
    it scores highest on, and clean documents show random ones as well.
    """
    rng, net = np.random.default_rng(seed), Network()
    block = next(blocks(texts, size=1 << 40), None)
    if block is None:
        return net
    words = read_words(block)
    row, first, length = windows_of(words)
    label = np.asarray(toxic)[row]
    bad, good = np.flatnonzero(label == 1), np.flatnonzero(label == 0)
    if not len(bad) or not len(good):
        return net
    net.learn_only_common(words)
    for step in range(steps):
        if step >= steps // 3 and step % (steps // 10 or 1) == 0:
            logits, _ = net.judge(words)
            order = np.lexsort((-logits, row))
            top = order[np.append(True, row[order][1:] != row[order][:-1])]
            bad, worst = top[label[top] == 1], top[label[top] == 0]
            good = np.concatenate([worst, rng.choice(np.flatnonzero(label == 0), len(worst))])
        some = np.concatenate([rng.choice(bad, batch // 2), rng.choice(good, batch - batch // 2)])
        net.learn(words, *laid_out(words, first[some], length[some]), label[some],
                  rate * (1 - 0.9 * step / steps))
    return net


def training_sample(docs: DataFrame, labels: DataFrame, most: int = TRAINING_DOCS) -> DataFrame:
    """Texts and labels to learn from: at most a third of `most` toxic, the rest clean.

    Documents are drawn by a hash of their id. Those with contradicting or missing
    labels, without text, or longer than TRAINING_CHARS characters are left out.
    """
    agreed = (labels.groupBy("doc_id").agg(F.min("toxic").alias("toxic"), F.max("toxic").alias("most"))
              .where("toxic = most").select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "doc_id"))
    drawn = (agreed.where("toxic = 1").limit(most // 3)
             .unionByName(agreed.where("toxic = 0").limit(most - most // 3)))
    return (docs.select("doc_id", "text").join(drawn, "doc_id")
            .where(F.length("text").between(1, TRAINING_CHARS)).select("text", "toxic").limit(most))


def learn_toxicity(docs: DataFrame, labels: DataFrame) -> Network:
    """Train on a bounded sample of labelled documents; without both labels it knows nothing.

    One task trains, so that only the finished weights (2 MB) reach the driver. Should its
    executor be lost, the next attempt reads the same sample and gets the same weights.
    """
    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        read = list(batches)
        if read:
            sample = pa.Table.from_batches(read).sort_by([("text", "ascending"), ("toxic", "ascending")])
            network = train(sample["text"].combine_chunks(), sample["toxic"].to_numpy())
            network.moments = {}
            yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(network)])], ["network"])

    found = training_sample(docs, labels).coalesce(1).mapInArrow(fit, "network binary").collect()
    return pickle.loads(found[0].network) if found else Network()


def scores(network: Network, texts: pa.Array) -> Iterator[np.ndarray]:
    """The score of each text, block by block: that of its worst window, 0 without words."""
    for block in blocks(texts):
        logits, (row, _, _) = network.judge(read_words(block))
        worst = np.full(block.rows, -np.inf)
        np.maximum.at(worst, row, logits)
        yield _sigmoid(worst)


def score_documents(docs: DataFrame, network: Network) -> DataFrame:
    """doc_id and score (0 to 1) of every row; NULL and empty texts score 0, other columns go."""
    shared = docs.sparkSession.sparkContext.broadcast(network)  # 2 MB, whatever the corpus

    def tasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.concatenate([np.zeros(0), *scores(shared.value, batch.column(1))])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found)], ["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(tasks, f"doc_id {kind}, score double")


def without_toxic(docs: DataFrame, network: Network, threshold: float = THRESHOLD) -> DataFrame:
    """The documents that score below the threshold, with all their columns."""
    shared = docs.sparkSession.sparkContext.broadcast(network)
    text = docs.columns.index("text")

    def tasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.concatenate([np.zeros(0), *scores(shared.value, batch.column(text))])
            yield batch.filter(pa.array(found < threshold))

    return docs.mapInArrow(tasks, docs.schema)


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept for testing: a third of all ids, by checksum."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with a network that never saw the held-out labels."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    labels = spark.read.parquet(table_path(folder, "labels"))
    network = learn_toxicity(docs, labels.where(~held_out(F.col("doc_id"))))
    return score_documents(docs, network).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))

"""Toxicity scores from a bidirectional gated recurrent network with attention pooling.

Each word enters as a hashed word vector beside the mean of its hashed character n-grams, so new forms of
an insult are known by their stem.  The network reads windows of words in both directions, attention
picks the words that matter, and a document's score is that of its most toxic window.  Windows overlap
and cover the whole text.

The network is trained in numpy on a bounded number of labelled texts.  A label names a document, not a
place in it, so each document is learned from the window that looks worst: first by how much oftener
its n-grams occur in toxic texts, later by the network's own score.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from hublink.llm.common import id_bucket, read_table, spread_sample, text_slices

THRESHOLD = 0.3
WINDOW = 32
STEP = 24
UNITS = 8
WORD_BUCKETS = 1 << 13
GRAM_BUCKETS = 1 << 15
GRAM_SIZES = (3, 4, 5)
# Labelled texts to learn from, half of them toxic if there are as many.
TRAINING_ROWS = 4_000
EPOCHS = 8
SEED = 42
# Windows scored at once, and words whose inputs a worker keeps.
BLOCK = 512
MEMO_WORDS = 150_000
# Text scored at once; its words and windows take many times its size.
SLICE_BYTES = 1 << 20
# Words whose inputs are computed at once.
VOCABULARY_BLOCK = 20_000
PUNCTUATION = ".,;:!?\"'()[]{}<>|*_-"


def word_features(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word buckets, and the n-gram buckets of all words with each word's first place among them."""
    marked = [f"^{w.strip(PUNCTUATION)}$$$$".encode("utf-8", "replace") for w in words]
    sizes = np.fromiter(map(len, marked), np.int64, len(marked))
    codes = np.frombuffer(b"".join(marked), dtype=np.uint8).astype(np.uint32)
    ends = np.cumsum(sizes)
    starts = ends - sizes
    # A word is padded to the longest n-gram, so n-grams start anywhere but in the padding.
    inner = np.ones(len(codes), dtype=bool)
    for back in range(1, 4):
        inner[ends - back] = False
    at = np.flatnonzero(inner)
    codes = np.append(codes, np.zeros(8, np.uint32))
    mixed, grams = np.zeros(len(at), np.uint32), []
    for i in range(max(GRAM_SIZES)):
        mixed = (mixed ^ codes[np.minimum(at + i, len(codes) - 1)]) * np.uint32(0x01000193) + np.uint32(i)
        if i + 1 in GRAM_SIZES:
            grams.append((mixed ^ (mixed >> np.uint32(15))) % np.uint32(GRAM_BUCKETS))
    whole = np.add.reduceat(codes[:-8] * (np.arange(len(codes) - 8, dtype=np.uint32) - np.repeat(starts, sizes).astype(np.uint32) + 7) ** 3, starts) if len(words) else codes[:0]
    counts = (sizes - 3) * len(GRAM_SIZES)
    return ((whole ^ (whole >> np.uint32(13))) % np.uint32(WORD_BUCKETS)).astype(np.int64), np.stack(grams, axis=1).ravel().astype(np.int64), np.cumsum(counts) - counts


def _scatter(places: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    """Sums of the rows of ``values`` by place."""
    return np.stack([np.bincount(places, column, size) for column in values.T], axis=1)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def window_places(count: int) -> np.ndarray:
    """Word places (windows x ``WINDOW``) of overlapping windows over ``count`` words; -1 pads the last."""
    starts = np.arange(0, max(1, count - WINDOW + STEP), STEP)
    places = starts[:, None] + np.arange(WINDOW)
    return np.where(places < count, places, -1)


def _by_step(table: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Gates of windows of words, (WINDOW, 2, windows, 3 * UNITS), the backward half in reversed order."""
    return np.stack([table[0].take(words.T, axis=0), table[1].take(words.T[::-1], axis=0)], axis=1)


@dataclass
class Network:
    """Weights by name.  Arrays with a leading 2 hold the forward and the backward direction."""

    weights: dict[str, np.ndarray]
    memo: dict[str, int] = field(default_factory=dict)
    table: np.ndarray | None = None

    @staticmethod
    def start(seed: int = SEED) -> Network:
        draw = np.random.default_rng(seed).standard_normal
        shapes = {"words": (WORD_BUCKETS, UNITS, 0.1), "grams": (GRAM_BUCKETS, UNITS, 0.3), "input": (2, 2 * UNITS, 3 * UNITS, 0.4),
                  "bias": (2, 1, 3 * UNITS, 0.0), "state": (2, UNITS, 3 * UNITS, 0.3), "focus": (2 * UNITS, 0.5), "out": (2 * UNITS, 0.5), "base": (1, 0.0)}
        return Network({name: (draw(shape) * scale).astype(np.float32) for name, (*shape, scale) in shapes.items()})

    def inputs(self, features: tuple[np.ndarray, np.ndarray, np.ndarray]) -> np.ndarray:
        words, grams, starts = features
        counts = np.diff(np.append(starts, len(grams)))[:, None]
        return np.hstack([self.weights["words"][words], np.add.reduceat(self.weights["grams"][grams], starts) / counts]).astype(np.float32)

    def gates(self, inputs: np.ndarray) -> np.ndarray:
        """What the words add to the gates, (2, words, 3 * UNITS)."""
        return inputs @ self.weights["input"] + self.weights["bias"]

    def forward(self, gates: np.ndarray, real: np.ndarray, keep: bool = False) -> tuple[np.ndarray, tuple]:
        """Logits of windows; ``gates`` come from ``_by_step``."""
        n, steps, recurrent = UNITS, [], self.weights["state"]
        state = np.zeros((2, gates.shape[2], n), np.float32)
        states = np.empty((WINDOW, 2, gates.shape[2], n), np.float32)
        for t in range(WINDOW):
            carried = state @ recurrent
            update, reset = np.split(_sigmoid(gates[t][..., :2 * n] + carried[..., :2 * n]), 2, axis=-1)
            fresh = np.tanh(gates[t][..., 2 * n:] + reset * carried[..., 2 * n:])
            if keep:
                steps.append((state, update, reset, fresh, carried[..., 2 * n:]))
            state = fresh + update * (state - fresh)
            states[t] = state
        both = np.concatenate([states[:, 0], states[::-1, 1]], axis=-1)
        scores = np.where(real.T, both @ self.weights["focus"], -1e9)
        attention = np.exp(scores - scores.max(axis=0))
        attention /= attention.sum(axis=0)
        pooled = np.einsum("tb,tbn->bn", attention, both)
        return pooled @ self.weights["out"] + self.weights["base"][0], (steps, both, attention, pooled)

    def backward(self, error: np.ndarray, kept: tuple) -> tuple[dict[str, np.ndarray], np.ndarray]:
        """Gradients of the weights above the inputs, and of the gates."""
        steps, both, attention, pooled = kept
        n, w = UNITS, self.weights
        grads = {"out": pooled.T @ error, "base": error.sum(keepdims=True)}
        to_pooled = error[:, None] * w["out"]
        to_scores = attention * (np.einsum("tbn,bn->tb", both, to_pooled) - (pooled * to_pooled).sum(axis=1))
        grads["focus"] = np.einsum("tb,tbn->n", to_scores, both)
        to_both = attention[..., None] * to_pooled + to_scores[..., None] * w["focus"]
        to_states = np.stack([to_both[..., :n], to_both[::-1, :, n:]], axis=1)
        to_gates = np.empty((WINDOW, 2, len(error), 3 * n), np.float32)
        grads["state"], flow = np.zeros_like(w["state"]), np.zeros_like(to_states[0])
        for t in reversed(range(WINDOW)):
            before, update, reset, fresh, carried = steps[t]
            flow = flow + to_states[t]
            to_fresh = flow * (1 - update) * (1 - fresh * fresh)
            to_update = flow * (before - fresh) * update * (1 - update)
            to_reset = to_fresh * carried * reset * (1 - reset)
            to_gates[t] = np.concatenate([to_update, to_reset, to_fresh], axis=-1)
            to_carried = np.concatenate([to_update, to_reset, to_fresh * reset], axis=-1)
            grads["state"] += before.transpose(0, 2, 1) @ to_carried
            flow = flow * update + to_carried @ w["state"].transpose(0, 2, 1)
        return grads, to_gates

    def score_words(self, table: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Logits of windows given as rows of ``table`` (the gates of each word, word 0 for padding)."""
        logits = []
        for i in range(0, len(places), BLOCK):
            block = places[i:i + BLOCK]
            logits.append(self.forward(_by_step(table, block), block > 0)[0])
        return np.concatenate(logits)

    def score_texts(self, texts: list[str | None]) -> np.ndarray:
        """Toxicity of each whole text, from 0 to 1; 0 without words."""
        if len(self.memo) > MEMO_WORDS or self.table is None:
            self.memo, self.table = {}, np.zeros((2, 1, 3 * UNITS), np.float32)
        split = [(t or "").lower().split() for t in texts]
        new = list({w for words in split for w in words}.difference(self.memo))
        if new:
            self.memo.update(zip(new, range(len(self.memo) + 1, len(self.memo) + len(new) + 1), strict=True))
            # A word has many n-grams, so a part of the words at a time keeps the worker small.  A word's last n-gram
            # reaches into the next word, so each part ends in an empty one: scores don't depend on how words are dealt.
            parts = [[*new[i:i + VOCABULARY_BLOCK - 1], ""] for i in range(0, len(new), VOCABULARY_BLOCK - 1)]
            self.table = np.concatenate([self.table, *(self.gates(self.inputs(word_features(part)))[:, :-1] for part in parts)], axis=1)
        known, windows = self.memo.__getitem__, []
        for words in split:
            ids = np.fromiter(map(known, words), np.int64, len(words))
            windows.append(np.append(ids, 0)[window_places(len(ids))])
        logits = self.score_words(self.table, np.concatenate(windows))
        sizes = np.fromiter(map(len, windows), np.int64, len(windows))
        best = _sigmoid(np.maximum.reduceat(logits, np.cumsum(sizes) - sizes).astype(float))
        return np.where([len(s) > 0 for s in split], best, 0.0)


def train(texts: list[str], toxic: list[int], epochs: int = EPOCHS, seed: int = SEED) -> Network:
    """Fit a network to whole texts and their labels (1: toxic)."""
    net, rng, labels = Network.start(seed), np.random.default_rng(seed), np.array(toxic, dtype=np.float32)
    vocabulary: dict[str, int] = {}
    windows = []
    for text in texts:
        ids = np.array([vocabulary.setdefault(w, len(vocabulary) + 1) for w in text.lower().split()] + [0], dtype=np.int32)
        windows.append(ids[window_places(len(ids) - 1)])
    if not vocabulary or len(set(toxic)) < 2:
        net.weights["out"][:] = 0
        net.weights["base"][0] = 4.0 * (2 * labels.mean() - 1) if len(labels) else -4.0
        return net
    distinct = list(vocabulary)
    parts = [word_features(distinct[i:i + VOCABULARY_BLOCK]) for i in range(0, len(distinct), VOCABULARY_BLOCK)]
    words, grams = (np.concatenate([p[i] for p in parts]).astype(np.int32) for i in (0, 1))
    before = np.cumsum([0, *(len(p[1]) for p in parts)])
    starts = np.concatenate([p[2] + n for p, n in zip(parts, before[:-1], strict=True)])
    stops = np.append(starts[1:], len(grams))
    owner = np.repeat(np.arange(len(windows)), [len(w) for w in windows])
    places = np.concatenate(windows)
    first = np.searchsorted(owner, np.arange(len(windows)))

    # How much likelier each n-gram is in a toxic text; a word counts as its most telling n-gram.
    seen = np.zeros((2, GRAM_BUCKETS))
    for ids, label in zip(windows, toxic, strict=True):
        known = np.unique(ids)[np.unique(ids) > 0] - 1
        if len(known):
            seen[label, np.unique(np.concatenate([grams[a:b] for a, b in zip(starts[known], stops[known], strict=True)]))] += 1
    share = (seen + 0.5) / (np.array([[np.sum(labels == 0)], [np.sum(labels == 1)]]) + 1)
    telling = np.append(0, np.maximum.reduceat((share[1] * np.log(share[1] / share[0])).astype(np.float32)[grams], starts))
    suspicion = telling[places].max(axis=1)

    moments = {name: (np.zeros_like(w), np.zeros_like(w)) for name, w in net.weights.items()}
    step = 0
    for epoch in range(epochs):
        if epoch and epoch % 3 == 0:
            parts = [slice(i, i + VOCABULARY_BLOCK) for i in range(0, len(words), VOCABULARY_BLOCK)]
            table = np.concatenate([np.zeros((2, 1, 3 * UNITS), np.float32), *(
                net.gates(net.inputs((words[p], grams[starts[p][0]:stops[p][-1]], starts[p] - starts[p][0]))) for p in parts)], axis=1)
            suspicion = net.score_words(table, places)
        worst = np.lexsort((-suspicion, owner))[first]
        others = rng.choice(np.flatnonzero(labels[owner] == 0), len(worst))
        chosen = rng.permutation(np.concatenate([worst, others]))
        # Few texts go in smaller batches, so that they teach in as many steps.
        for batch in np.array_split(chosen, max(1, len(chosen) // 128, min(40, len(chosen) // 8))):
            step += 1
            ids, where = np.unique(places[batch], return_inverse=True)
            where = where.reshape(places[batch].shape)
            used = ids[ids > 0] - 1
            sizes = stops[used] - starts[used]
            at = np.cumsum(sizes) - sizes
            own = np.repeat(starts[used] - at, sizes) + np.arange(sizes.sum())
            inputs = net.inputs((words[used], grams[own], at))
            pad = int(ids[0] == 0)
            table = np.concatenate([np.zeros((2, pad, 3 * UNITS), np.float32), net.gates(inputs)], axis=1)
            logits, kept = net.forward(_by_step(table, where), places[batch] > 0, keep=True)
            error = ((_sigmoid(logits) - labels[owner[batch]]) / len(batch)).astype(np.float32)
            grads, to_gates = net.backward(error, kept)
            by_side = np.stack([_scatter(side.T.ravel(), to_gates[:, i].reshape(-1, 3 * UNITS), table.shape[1])[pad:]
                                for i, side in enumerate((where, where[:, ::-1]))])
            grads["input"], grads["bias"] = inputs.T @ by_side, by_side.sum(axis=1, keepdims=True)
            to_inputs = (by_side @ net.weights["input"].transpose(0, 2, 1)).sum(axis=0)
            grads["words"] = _scatter(words[used], to_inputs[:, :UNITS], WORD_BUCKETS)
            grads["grams"] = _scatter(grams[own], np.repeat(to_inputs[:, UNITS:] / sizes[:, None], sizes, axis=0), GRAM_BUCKETS)
            for name, grad in grads.items():
                mean, square = moments[name]
                mean += 0.1 * (grad - mean)
                square += 0.01 * (grad * grad - square)
                net.weights[name] -= 0.01 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-6)
    return net


def fit_toxicity(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> Network:
    """Train on at most about ``rows`` labelled texts: ``docs`` (``doc_id``, ``text``), ``labels`` (``doc_id``, ``toxic``).

    They are chosen by a hash of their id, half of each label as far as there are enough.  Null labels
    and texts teach nothing.  The driver holds these texts only.
    """
    known = labels.where("toxic in (0, 1) and doc_id is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    counts = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    chosen = F.lit(False)
    for toxic, count in counts.items():
        chosen |= (F.col("toxic") == toxic) & spread_sample(rows // 2, count, "doc_id")
    # The sample has about ``rows`` rows however many labels there are, so it can be sent to every task.
    sample = docs.where("text is not null").select("doc_id", "text").join(F.broadcast(known.where(chosen)), "doc_id")
    found = sample.orderBy("doc_id", "text").collect()
    return train([r["text"] for r in found], [r["toxic"] for r in found])


def append_scores(docs: DataFrame, network: Network, name: str) -> DataFrame:
    """``docs`` with the toxicity of each whole text as column ``name``, which must be new."""
    shared = docs.sparkSession.sparkContext.broadcast(network.weights)
    worker: list[Network] = []

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not worker:
            worker.append(Network(shared.value))
        for part in text_slices(batches, max_bytes=SLICE_BYTES):
            yield part.append_column(name, pa.array(worker[0].score_texts(part["text"].to_pylist())))

    return docs.mapInArrow(score, StructType([*docs.schema.fields, StructField(name, DoubleType())]))


def score_toxicity(docs: DataFrame, network: Network) -> DataFrame:
    """``(doc_id, score)`` of each whole text.  Null texts and texts without words score 0; repeated rows each get a row."""
    return append_scores(docs.select("doc_id", "text"), network, "score").select("doc_id", "score")


def drop_toxic(docs: DataFrame, network: Network, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` without the rows that score ``threshold`` or more."""
    return append_scores(docs, network, "_toxicity").where(F.col("_toxicity") < threshold).select(docs.columns)


def run_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a quarter of the ids is held out of training."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    held_out = id_bucket("doc_id", 4) == 2
    network = fit_toxicity(docs, labels.where(~held_out))
    return score_toxicity(docs, network).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))

"""Language-model scores from a hashed maximum-entropy model with a class-factored softmax.

A word's probability is that of its class times that of the word within the class.  Both are softmaxes over
weights of hashed context features: the word before, the one before that (a skip), and the pair.
Frequent words have classes of 32 with weights of their own.  All other words share classes by their
ending, and within those a word counts by its smoothed corpus frequency, so the vocabulary is open.

Weights are trained by distributed gradient updates: tasks run through their texts from the same
weights, and the changes are averaged by how often each feature was seen.  Word counts cover all training
texts and stay distributed: texts are dealt into chunks, and each chunk asks for the counts of its words.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from hublink.llm.common import id_bucket, materialize, read_table, text_slices

SMOOTHING = 0.1
MEMBERS = 32
HEAD_CLASSES = 24
TAIL_CLASSES = 8
CLASSES = HEAD_CLASSES + TAIL_CLASSES
HEAD_WORDS = HEAD_CLASSES * MEMBERS
ENDINGS = 256
# Contexts: a frequent word, an ending of the others, or the start of a text.
CONTEXTS = HEAD_WORDS + ENDINGS + 1
START = CONTEXTS - 1
PAIR_ROWS = 1 << 13
CLASS_ROWS = 2 * CONTEXTS + PAIR_ROWS
WORD_ROWS = 1 << 14
ROUNDS = 2
RATE = 0.5
BLOCK = 1 << 14
TURNED = 256
CHUNK_BYTES = 8 << 20
# Not a word, as it is white space: the end of a text.
END = b"\n"
EMPTY = -30.0


def tokens_of(texts: list[bytes | None]) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """All texts' tokens as places in an array of distinct ones, that array, and the tokens of each text.

    Words are cut at ASCII white space, A-Z in lower case, and every text ends in ``END``.
    """
    words, sizes = [], np.zeros(len(texts), dtype=np.int64)
    for i, text in enumerate(texts):
        found = (text or b"").lower().split()
        sizes[i] = len(found) + 1
        words += found
        words.append(END)
    coded = pa.array(words, pa.binary()).dictionary_encode()
    return coded.indices.to_numpy(), coded.dictionary, sizes


def ending_of(word: bytes) -> int:
    return zlib.crc32(word[-2:]) % ENDINGS


@dataclass
class Model:
    """Frequent words by rank, and weights of the class and the word softmax, biases apart."""

    head: dict[bytes, int]
    class_bias: np.ndarray
    word_bias: np.ndarray
    class_weights: np.ndarray
    word_weights: np.ndarray

    def contexts(self, distinct: pa.Array) -> np.ndarray:
        ranks = pc.fill_null(pc.index_in(distinct, pa.array(list(self.head), pa.binary())), -1).to_numpy().astype(np.int64)
        coded = pc.binary_slice(distinct, -2).dictionary_encode()
        endings = np.array([ending_of(e) for e in coded.dictionary.to_pylist()], dtype=np.int64)
        return np.where(ranks < 0, HEAD_WORDS + endings[coded.indices.to_numpy()], ranks)


def classes_of(contexts: np.ndarray) -> np.ndarray:
    return np.where(contexts < HEAD_WORDS, contexts // MEMBERS, HEAD_CLASSES + contexts % TAIL_CLASSES)


def features(contexts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Rows of the class weights for each token: the word before, the one before that, and both."""
    one, two = np.append(START, contexts[:-1]), np.append([START, START], contexts[:-2])[:len(contexts)]
    starts = np.cumsum(sizes) - sizes
    one[starts] = two[starts] = START
    two[(starts + 1)[sizes > 1]] = START
    pair = (one * 1031 + two) * 40503 % 1048573 % PAIR_ROWS
    return np.stack([one, CONTEXTS + two, 2 * CONTEXTS + pair])


def _softmax(weights: np.ndarray, rows: np.ndarray, bias: np.ndarray, target: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Natural log probability of each target; and for each outcome a row of all tokens' chances, to be divided by the totals."""
    by_token = weights.take(rows[0], axis=0)
    by_token += weights.take(rows[1], axis=0)
    by_token += weights.take(rows[2], axis=0)
    by_token += bias
    # Sums and maxima over few outcomes are much faster along the tokens.  Turning a part at a time stays in the cache.
    logits = np.empty(by_token.shape[::-1], by_token.dtype)
    for i in range(0, len(target), TURNED):
        logits[:, i:i + TURNED] = by_token[i:i + TURNED].T
    logits -= logits.max(axis=0)
    own = logits[target, np.arange(len(target))]
    chances = np.exp(logits, out=logits)
    total = chances.sum(axis=0)
    return own - np.log(total), chances, total


def _word_rows(rows: np.ndarray, classes: np.ndarray) -> np.ndarray:
    return (rows * CLASSES + classes) * 40503 % 1048573 % WORD_ROWS


def context_scores(model: Model, contexts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Natural log probability of each token's class, and of the word within it if the word is frequent."""
    rows, classes, scores = features(contexts, sizes), classes_of(contexts), np.zeros(len(contexts))
    for i in range(0, len(contexts), BLOCK):
        part = slice(i, i + BLOCK)
        scores[part] = _softmax(model.class_weights, rows[:, part], model.class_bias, classes[part])[0]
        head = np.flatnonzero(contexts[part] < HEAD_WORDS) + i
        own = classes[head]
        scores[head] += _softmax(model.word_weights, _word_rows(rows[:, head], own), model.word_bias[own], contexts[head] % MEMBERS)[0]
    return scores


def _descend(weights: np.ndarray, seen: np.ndarray, rows: np.ndarray, bias: np.ndarray, target: np.ndarray) -> None:
    """One gradient step; a feature moves by the mean error of its tokens, less if it has few."""
    _, error, total = _softmax(weights, rows, bias, target)
    error /= total
    error[target, np.arange(len(target))] -= 1
    for feature in rows:
        used, where = np.unique(feature, return_inverse=True)
        counts = np.bincount(where, minlength=len(used))
        change = np.stack([np.bincount(where, outcome, len(used)) for outcome in error], axis=1)
        weights[used] -= RATE * change / (counts + 4)[:, None]
        seen[used] += counts


def train_round(texts: DataFrame, model: Model) -> Model:
    """One distributed update from ``texts`` (``text``): the mean change of each row, weighted by its tokens."""
    shared = texts.sparkSession.sparkContext.broadcast(model)

    def learn(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start = shared.value
        tables = [start.class_weights.copy(), start.word_weights.copy()]
        seen = [np.zeros(len(t)) for t in tables]
        for part in text_slices(batches):
            indices, distinct, sizes = tokens_of(part["text"].cast(pa.binary()).to_pylist())
            contexts = start.contexts(distinct)[indices]
            rows, classes = features(contexts, sizes), classes_of(contexts)
            for i in range(0, len(contexts), BLOCK):
                block = slice(i, i + BLOCK)
                _descend(tables[0], seen[0], rows[:, block], start.class_bias, classes[block])
                head = np.flatnonzero(contexts[block] < HEAD_WORDS) + i
                if len(head):
                    own = classes[head]
                    _descend(tables[1], seen[1], _word_rows(rows[:, head], own), start.word_bias[own], contexts[head] % MEMBERS)
        changes = np.concatenate([tables[0] - start.class_weights, tables[1] - start.word_weights])
        counts = np.concatenate(seen)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_pydict({"row": used, "seen": counts[used], "change": pa.array(list(changes[used].astype(np.float32)), pa.list_(pa.float32()))})

    def average(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, counts = np.zeros((CLASS_ROWS + WORD_ROWS, MEMBERS)), np.zeros(CLASS_ROWS + WORD_ROWS)
        for batch in batches:
            if batch.num_rows:
                rows, seen = batch["row"].to_numpy(), batch["seen"].to_numpy()
                np.add.at(total, rows, np.stack(batch["change"].to_numpy(zero_copy_only=False)) * seen[:, None])
                np.add.at(counts, rows, seen)
        used = np.flatnonzero(counts)
        mean = (total[used] / counts[used, None]).astype(np.float32)
        yield pa.RecordBatch.from_pydict({"row": used, "change": pa.array(list(mean), pa.list_(pa.float32()))})

    # Each task sends a copy of the weights, so a task takes several input splits.
    tasks = max(1, math.ceil(texts.rdd.getNumPartitions() / 4))
    changes = (texts.coalesce(tasks).mapInArrow(learn, "row long, seen double, change array<float>")
               .repartition(8, "row").mapInArrow(average, "row long, change array<float>")).toArrow()
    weights = np.concatenate([model.class_weights, model.word_weights])
    if changes.num_rows:
        weights[changes["row"].to_numpy()] += np.stack(changes["change"].to_numpy())
    return Model(model.head, model.class_bias, model.word_bias, weights[:CLASS_ROWS], weights[CLASS_ROWS:])


def _start_model(head: list[tuple[bytes, int]], tail: np.ndarray) -> Model:
    """Weights of zero over biases that give the words' own frequencies."""
    counts = np.zeros(HEAD_WORDS)
    counts[:len(head)] = [n for _, n in head]
    members = counts.reshape(HEAD_CLASSES, MEMBERS)
    totals = np.concatenate([members.sum(axis=1), tail + SMOOTHING])
    with np.errstate(divide="ignore"):
        class_bias = np.maximum(np.log(totals / totals.sum()), EMPTY)
        word_bias = np.maximum(np.log(members / np.maximum(members.sum(axis=1, keepdims=True), 1)), EMPTY)
    return Model({w: i for i, (w, _) in enumerate(head)}, class_bias.astype(np.float32), word_bias.astype(np.float32),
                 np.zeros((CLASS_ROWS, CLASSES), np.float32), np.zeros((WORD_ROWS, MEMBERS), np.float32))


def score_texts(docs: DataFrame, training: Column, rounds: int = ROUNDS) -> DataFrame:
    """Score each whole text, after learning from the rows that ``training`` selects.

    Returns ``doc_id``, ``n_tokens`` (words and one end), ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (smoothed unigram) and ``score`` (this model), both as log10
    probabilities of the text.  Null texts count as empty: one end.  Repeated rows each get a row.
    """
    rows = docs.select("doc_id", "text", F.coalesce(training, F.lit(False)).alias("_train"))
    volume = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    chunks = max(1, math.ceil(volume / CHUNK_BYTES))
    dealt = rows.withColumn("_chunk", F.pmod(F.xxhash64("doc_id", "text"), F.lit(chunks)).cast("int"))

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, max_bytes=CHUNK_BYTES):
            indices, distinct, sizes = tokens_of(part["text"].cast(pa.binary()).to_pylist())
            train, chunk = (np.repeat(part[c].to_numpy(zero_copy_only=False), sizes) for c in ("_train", "_chunk"))
            for number in np.unique(chunk):
                mine = chunk == number
                asked = np.flatnonzero(np.bincount(indices[mine], minlength=len(distinct)))
                n = np.bincount(indices[mine & train], minlength=len(distinct))[asked]
                yield pa.RecordBatch.from_pydict({"word": distinct.take(pa.array(asked)), "_chunk": np.full(len(asked), number, np.int32), "n": n})

    asked = dealt.repartition(chunks, "_chunk").mapInArrow(count, "word binary, _chunk int, n long")
    counts = materialize(asked.withColumn("count", F.sum("n").over(Window.partitionBy("word"))), "word-counts")
    ending = F.crc32(F.substring("word", -2, 2)) % ENDINGS % TAIL_CLASSES
    # A word's chunks share its count; its own counts in each add up to it.
    head = [(bytes(r["word"]), r["count"]) for r in counts.where("count > 0").groupBy("word").agg(F.max("count").alias("count"))
            .orderBy(F.desc("count"), "word").limit(HEAD_WORDS).collect()]
    by_ending = (counts.where("count > 0").groupBy("word").agg(F.max("count").alias("count")).groupBy(ending.alias("ending"))
                 .agg(F.sum("count").alias("tokens"), F.count("*").alias("words")).collect())
    tokens, words, tail = sum(r["tokens"] for r in by_ending), sum(r["words"] for r in by_ending), np.zeros(TAIL_CLASSES)
    for r in by_ending:
        tail[r["ending"]] = r["tokens"] + SMOOTHING * r["words"]
    for word, n in head:
        tail[ending_of(word) % TAIL_CLASSES] -= n + SMOOTHING
    tail = np.maximum(tail, 0)
    model = _start_model(head, tail)
    # Each training text is in one round.
    for number in range(rounds):
        part = F.pmod(F.xxhash64(F.lit("round"), "doc_id"), F.lit(rounds)) == number
        model = train_round(rows.where(F.col("_train") & part).select("text"), model)

    shared = docs.sparkSession.sparkContext.broadcast(model)
    base_total, tail_total = math.log10(tokens + SMOOTHING * (words + 1)), np.log10(tail + SMOOTHING)
    kind = docs.schema["doc_id"].dataType.simpleString()

    def score(texts: pa.Table, answers: pa.Table) -> pa.Table:
        model, words, counts = shared.value, answers["word"].combine_chunks(), answers["count"].to_numpy()
        results = []
        for part in text_slices(texts.select(["doc_id", "text"]).to_batches()):
            indices, distinct, sizes = tokens_of(part["text"].cast(pa.binary()).to_pylist())
            known = counts[pc.index_in(distinct, words).to_numpy()]
            contexts = model.contexts(distinct)
            base = np.log10(known + SMOOTHING)
            within = np.where(contexts < HEAD_WORDS, 0.0, base - tail_total[contexts % TAIL_CLASSES])
            starts = np.cumsum(sizes) - sizes
            ours = context_scores(model, contexts[indices], sizes) / math.log(10) + within[indices]
            results.append(pa.RecordBatch.from_pydict({
                "doc_id": part["doc_id"], "n_tokens": sizes, "n_known": np.add.reduceat((known > 0).astype(np.int64)[indices], starts),
                "train_tokens": np.full(len(sizes), tokens), "base_score": np.add.reduceat((base - base_total)[indices], starts),
                "score": np.add.reduceat(ours, starts)}))
        return pa.Table.from_batches(results)

    return (dealt.select("doc_id", "text", "_chunk").groupBy("_chunk").cogroup(counts.select("_chunk", "word", "count").groupBy("_chunk"))
            .applyInArrow(score, f"doc_id {kind}, n_tokens long, n_known long, train_tokens long, base_score double, score double"))


def run_language_model(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document; a tenth of the ids is held out of training."""
    held_out = id_bucket("doc_id", 10) == 0
    scored = score_texts(read_table(spark, folder, "documents"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), *scored.columns[1:])

"""Licence scans with a suffix automaton of licence notices.

One automaton holds every notice, word by word.  Streaming a text through it gives matching
statistics: for each word, the longest notice passage that ends there.  Long matches that follow one
another in a notice are chained, and a chain that covers enough of the notice is a licence span, so
edited or re-wrapped notices are found too.  Phrases that name a licence are read off the same walk.
"""

from __future__ import annotations

import functools
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hublink.llm.common import read_table, text_slices
from hublink.llm.license_texts import NOTICES, PHRASES

# Shortest match, in words, that a chain is built from.
MIN_MATCH = 4
# Words that may be missing or added between two matches of a chain.
MAX_GAP = 12
# Notices of fewer words allow no gap, as one word can make them another licence.
GAP_WORDS = 20
# Share of a notice's words that a chain must cover.
MIN_COVERAGE = 0.6

SPANS = "array<struct<label:string,first_word:long,last_word:long,coverage:double>>"

# Lower-cases A-Z and turns every other ASCII character but a-z and 0-9 into a space; UTF-8 keeps the rest.
_FOLD = bytes(b if b > 0x7F or chr(b).isalnum() else 0x20 for b in bytes(range(256)).lower())


def words_of(text: bytes | None) -> list[bytes]:
    """Runs of ASCII letters, digits and non-ASCII characters of a UTF-8 text, in lower case."""
    return (text or b"").translate(_FOLD).split()


@dataclass
class State:
    length: int
    link: int
    next: dict[int, int]
    # Places (notice, index of the last word) where this state's passages end.
    ends: set[tuple[int, int]] = field(default_factory=set)
    # Phrases (number of words, label) that every long enough match in this state ends with.
    phrases: list[tuple[int, str]] = field(default_factory=list)


class NoticeIndex:
    """A generalised suffix automaton of notices, each a ``(label, text)``, and of licence phrases."""

    def __init__(self, notices: list[tuple[str, str]], phrases: dict[str, str]) -> None:
        self.labels = [label for label, _ in notices]
        texts = [words_of(text.encode()) for _, text in notices]
        names = [(words_of(p.encode()), label) for p, label in phrases.items()]
        self.sizes = [len(t) for t in texts]
        vocabulary = dict.fromkeys(w for t in [*texts, *(n for n, _ in names)] for w in t)
        self.ids = {w: i for i, w in enumerate(vocabulary, 1)}
        self.states = [State(0, -1, {})]
        for i, text in enumerate(texts):
            at = 0
            for j, word in enumerate(text):
                at = self._extend(at, self.ids[word])
                self.states[at].ends.add((i, j))
        named = []
        for name, label in names:
            at = 0
            for word in name:
                at = self._extend(at, self.ids[word])
            named.append((at, len(name), label))
        for at, size, label in named:
            self.states[self._holding(at, size)].phrases.append((size, label))
        by_length = sorted(range(1, len(self.states)), key=lambda s: self.states[s].length)
        for s in reversed(by_length):
            self.states[self.states[s].link].ends |= self.states[s].ends
        for s in by_length:
            self.states[s].phrases += self.states[self.states[s].link].phrases

    def _holding(self, at: int, size: int) -> int:
        """The state, at or above ``at``, of its passages' last ``size`` words."""
        while self.states[self.states[at].link].length >= size:
            at = self.states[at].link
        return at

    def _extend(self, last: int, word: int) -> int:
        """Add ``word`` after the passage that ``last`` stands for; returns the new passage's state."""
        states = self.states
        if (known := states[last].next.get(word)) is not None and states[known].length == states[last].length + 1:
            return known
        new = None
        if known is None:
            new = len(states)
            states.append(State(states[last].length + 1, 0, {}))
            while last >= 0 and word not in states[last].next:
                states[last].next[word] = new
                last = states[last].link
            if last < 0:
                return new
            known = states[last].next[word]
            if states[known].length == states[last].length + 1:
                states[new].link = known
                return new
        # Passages that also end here are split off from the longer ones of the same state.
        split = len(states)
        states.append(State(states[last].length + 1, states[known].link, dict(states[known].next), set(states[known].ends)))
        while last >= 0 and states[last].next.get(word) == known:
            states[last].next[word] = split
            last = states[last].link
        states[known].link = split
        if new is None:
            return split
        states[new].link = split
        return new

    def matches(self, words: list[int]) -> Iterator[tuple[int, int, State]]:
        """Matching statistics: for each word, its index, the longest match's length, and the state."""
        states, at, size = self.states, 0, 0
        for i, word in enumerate(words):
            while at and word not in states[at].next:
                at = states[at].link
                size = states[at].length
            if (after := states[at].next.get(word)) is not None:
                at, size = after, size + 1
            yield i, size, states[at]

    def scan(self, words: list[bytes]) -> tuple[list[tuple[int, str]], list[dict]]:
        """``(start, label)`` of each phrase, and the spans of chained matches."""
        ids = np.fromiter(map(self.ids.get, words, repeat(0)), np.int32, len(words))
        edges = np.flatnonzero(np.diff(np.concatenate([[0], ids != 0, [0]])))
        starts, stops = edges[::2], edges[1::2]
        phrases: list[tuple[int, str]] = []
        long: list[tuple[int, int, State]] = []
        # No phrase or match is a single word, so only runs of known words are walked.
        for start, stop in zip(starts[stops - starts > 1].tolist(), stops[stops - starts > 1].tolist(), strict=True):
            last = (0, 0, None)
            for i, size, state in self.matches(ids[start:stop].tolist()):
                phrases += [(start + i - n + 1, label) for n, label in state.phrases if n <= size]
                if last[1] >= MIN_MATCH and size <= last[1]:
                    long.append((start + last[0], last[1], last[2]))
                last = (i, size, state)
            if last[1] >= MIN_MATCH:
                long.append((start + last[0], last[1], last[2]))
        return phrases, self._chain(long)

    def _chain(self, long: list[tuple[int, int, State]]) -> list[dict]:
        """Join matches that continue each other in a notice; keep chains that cover enough of it."""
        spans, open_chains = [], {}
        for end, size, state in long:
            for notice, place in sorted(state.ends):
                chain = open_chains.get(notice)
                begin = place - size + 1
                gap = MAX_GAP if self.sizes[notice] >= GAP_WORDS else 0
                if chain and -size < begin - chain["place"] - 1 <= gap and end - size - chain["last_word"] <= gap and place > chain["place"]:
                    chain["covered"] += min(size, place - chain["place"])
                    chain |= {"place": place, "last_word": end}
                else:
                    chain = {"notice": notice, "place": place, "first_word": end - size + 1, "last_word": end, "covered": size}
                    open_chains[notice] = chain
                    spans.append(chain)
        for chain in spans:
            chain |= {"label": self.labels[chain["notice"]], "coverage": chain["covered"] / self.sizes[chain["notice"]]}
        return [{k: c[k] for k in ("label", "first_word", "last_word", "coverage")} for c in spans if c["coverage"] >= MIN_COVERAGE]


@functools.cache
def _standard_index() -> NoticeIndex:
    return NoticeIndex(NOTICES, PHRASES)


def scan_licenses(docs: DataFrame, index: NoticeIndex | None = None) -> DataFrame:
    """Licence phrases and spans of each whole text, with word indices from 0.

    Returns ``doc_id``, ``n_words``, ``phrases`` (each place of a phrase, with its label) and ``spans``
    (chained notice passages: label, first and last word, share of the notice).  A null or empty text
    has no words and empty lists.  Repeated rows each get a row.
    """
    shared = docs.sparkSession.sparkContext.broadcast(index) if index else None

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        notices = shared.value if shared else _standard_index()
        for part in text_slices(batches):
            texts = [words_of(t) for t in part["text"].cast(pa.binary()).to_pylist()]
            found = [notices.scan(words) for words in texts]
            yield pa.RecordBatch.from_arrays([
                part["doc_id"], pa.array([len(t) for t in texts], pa.int64()),
                pa.array([[{"first_word": start, "label": label} for start, label in f[0]] for f in found],
                         pa.list_(pa.struct({"first_word": pa.int64(), "label": pa.string()}))),
                pa.array([f[1] for f in found], pa.list_(pa.struct(
                    {"label": pa.string(), "first_word": pa.int64(), "last_word": pa.int64(), "coverage": pa.float64()}))),
            ], ["doc_id", "n_words", "phrases", "spans"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        scan, f"doc_id {kind}, n_words long, phrases array<struct<first_word:long,label:string>>, spans {SPANS}")


def run_license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Licence labels of every document: those its phrases name, and those found by notice passages too."""
    starts = F.col("phrases.first_word")
    found = scan_licenses(read_table(spark, folder, "documents"))
    joined = [F.array_join(F.array_sort(F.array_distinct(c)), ",")
              for c in (F.col("phrases.label"), F.concat("phrases.label", "spans.label"))]
    return found.select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"), joined[0].alias("base_labels"), joined[1].alias("labels"),
        F.coalesce(F.least(F.array_max("spans.coverage"), F.lit(1.0)), F.lit(0.0)).alias("score"), "spans")

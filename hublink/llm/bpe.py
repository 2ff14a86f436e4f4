"""Byte-pair encoding by speculation and verification, and decoding.

Encoding replays merges in rank order, which is slow word by word.  Here a greedy longest match
proposes each word's tokens.  A proposal is the true encoding exactly when every adjacent token pair
is stable, that is, when encoding the pair's joined text gives the same two tokens back.  Pairs are
tested together in numpy by undoing their merges, latest first, and looking for a merge across the
border that would have come sooner.  Only words with an unstable pair go through exact merging.
"""

from __future__ import annotations

import functools
import hashlib
import heapq
import json
import os
import re
import struct
import unicodedata
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hublink.llm.common import read_table, text_slices

VOCABULARY_FILE = "word_bpe_49k.json"
# White space of the vocabulary's normaliser.  Python's own also counts the separators U+001C to U+001F.
SPACE = "\t-\r \x85\xa0  -     　"
SEPARATORS = re.compile("[\x1c-\x1f]")
WORD_END = "</w>"
# Inside lookups each byte is the character of the same number, and this one is the word end.
END = "\u0100"
NEVER = np.iinfo(np.int64).max
# Exact merging scans words of up to this many bytes and keeps a queue for longer ones.
SCAN_BYTES = 64
# Encoded words kept between texts, per worker.
MEMO_WORDS = 250_000


def _byte_characters() -> dict[int, int]:
    """The byte that each vocabulary character stands for: printable ones themselves, the others from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return {b if b in printable else next(others): b for b in range(256)}


# English contractions, runs of letters, single digits, and runs of anything else but white space.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")


class Vocabulary:
    """A byte-level vocabulary with word ends, read from the JSON text of a tokenizer file."""

    def __init__(self, text: str) -> None:
        spec = json.loads(text)
        ids = spec["model"]["vocab"]
        merges = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        size = max([*ids.values(), *self.special.values()]) + 1
        self.tokens = np.full(size, "", dtype=object)
        for token, i in [*ids.items(), *self.special.items()]:
            self.tokens[i] = token
        to_byte = _byte_characters()
        self.ids = {t.removesuffix(WORD_END).translate(to_byte) + END * t.endswith(WORD_END): i for t, i in ids.items()}
        # Every beginning of a token, with the token's id if it is one itself.
        self.prefixes = {t[:n]: -1 for t in self.ids for n in range(1, len(t))} | self.ids
        self.left = np.full(size, -1)
        self.right = np.full(size, -1)
        self.rank = np.full(size, -1)
        pairs = np.array([(ids[a], ids[b], ids[a + b]) for a, b in merges], dtype=np.int64).reshape(-1, 3)
        self.left[pairs[:, 2]], self.right[pairs[:, 2]] = pairs[:, 0], pairs[:, 1]
        self.rank[pairs[:, 2]] = np.arange(len(pairs))
        keys = pairs[:, 0] * size + pairs[:, 1]
        order = np.argsort(keys)
        self.size, self.pair_keys, self.pair_ranks = size, np.append(keys[order], NEVER), np.append(order, NEVER)
        self.merges = {(int(a), int(b)): (r, int(c)) for r, (a, b, c) in enumerate(pairs)}
        self.specials = re.compile("(" + ("|".join(map(re.escape, self.special)) or "(?!)") + ")")
        self.memo: dict[str, bytes] = {}

    def propose(self, word: str) -> list[int]:
        """Greedy longest match over a word that ends in ``END``; the end never stands alone."""
        found, at, size, known = [], 0, len(word), self.prefixes.get
        while at < size:
            stop = at + 1
            while stop <= size and (token := known(word[at:stop])) is not None:
                if token >= 0 and stop != size - 1:
                    best, end = token, stop
                stop += 1
            found.append(best)
            at = end
        return found

    def stable(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether each token pair stays two tokens when its joined text is encoded."""
        result = np.ones(len(left), dtype=bool)
        rows, until, by_right = np.arange(len(left)), np.full(len(left), NEVER), np.zeros(len(left), dtype=bool)
        while len(rows):
            keys = left * self.size + right
            at = np.searchsorted(self.pair_keys, keys)
            across = np.where(self.pair_keys[at] == keys, self.pair_ranks[at], NEVER)
            # Merges of equal rank apply from the left, so one across the border comes before one on its right.
            clash = (across < until) | ((across == until) & by_right & (across < NEVER))
            result[rows[clash]] = False
            ranks = self.rank[left], self.rank[right]
            go = ~clash & (np.maximum(*ranks) >= 0)
            rows, left, right, ranks = rows[go], left[go], right[go], (ranks[0][go], ranks[1][go])
            by_right = ranks[1] >= ranks[0]
            until = np.maximum(*ranks)
            left, right = np.where(by_right, left, self.right[left]), np.where(by_right, self.left[right], right)
        return result

    def merge(self, word: str) -> list[int]:
        """Exact encoding: apply the lowest-ranked merge, leftmost first, until none is left."""
        symbols = [self.ids[c] for c in word[:-2]] + [self.ids[word[-2:]]]
        if len(symbols) <= SCAN_BYTES:
            return self._merge_scanning(symbols)
        after = [*range(1, len(symbols)), -1]
        before = [*range(-1, len(symbols) - 1)]
        queue = [(*self.merges[pair], i, pair) for i, pair in enumerate(zip(symbols, symbols[1:])) if pair in self.merges]
        queue = [(rank, i, new, pair) for rank, new, i, pair in queue]
        heapq.heapify(queue)
        while queue:
            _, i, new, pair = heapq.heappop(queue)
            j = after[i]
            if j < 0 or (symbols[i], symbols[j]) != pair:
                continue
            symbols[i], symbols[j], after[i] = new, -1, after[j]
            if after[j] >= 0:
                before[after[j]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b >= 0 and (found := self.merges.get((symbols[a], symbols[b]))):
                    heapq.heappush(queue, (found[0], a, found[1], (symbols[a], symbols[b])))
        return [s for s in symbols if s >= 0]

    def _merge_scanning(self, symbols: list[int]) -> list[int]:
        none = (NEVER, -1)
        best = self.merges.get
        steps = [best(pair, none) for pair in zip(symbols, symbols[1:])]
        while steps and (step := min(steps)) is not none:
            i = steps.index(step)
            symbols[i:i + 2] = [step[1]]
            del steps[i]
            if i:
                steps[i - 1] = best((symbols[i - 1], symbols[i]), none)
            if i < len(steps):
                steps[i] = best((symbols[i], symbols[i + 1]), none)
        return symbols

    def encode_words(self, words: list[str]) -> list[list[int]]:
        """Token ids of each word (in byte characters, ending in ``END``)."""
        found = [self.propose(w) for w in words]
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        flat = np.fromiter((t for f in found for t in f), np.int64, int(lengths.sum()))
        word_of = np.repeat(np.arange(len(words)), lengths)
        inner = np.flatnonzero(word_of[1:] == word_of[:-1])
        pairs, where = np.unique(flat[inner] * self.size + flat[inner + 1], return_inverse=True)
        unstable = ~self.stable(*np.divmod(pairs, self.size))[where]
        for i in np.unique(word_of[inner[unstable]]):
            found[i] = self.merge(words[i])
        return found

    def _learn(self, chunks: list[str]) -> None:
        """Encode texts without white space and remember their ids as 32-bit little-endian bytes."""
        parts = [WORDS.findall(chunk) for chunk in chunks]
        words = list({w for p in parts for w in p})
        ids = self.encode_words([w.encode("utf-8", "replace").decode("latin-1") + END for w in words])
        packed = {w: struct.pack(f"<{len(i)}I", *i) for w, i in zip(words, ids, strict=True)}
        self.memo.update((chunk, b"".join([packed[w] for w in p])) for chunk, p in zip(chunks, parts, strict=True))

    def _chunks(self, text: str) -> list[str]:
        """Normalised text (composed, lower case) cut at white space, which no token crosses."""
        # str.lower() would turn a capital sigma at a word's end into its final form.
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        return regex.split(f"[{SPACE}]+", text) if SEPARATORS.search(text) else text.split()

    def encode_batch(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text as 32-bit little-endian bytes; special tokens in a text become their ids."""
        # Texts between special tokens stand at even places, the special tokens themselves at odd ones.
        pieces = [self.specials.split(t or "") for t in texts]
        chunks = [[self._chunks(p) for p in parts[::2]] for parts in pieces]
        used = {c for parts in chunks for p in parts for c in p}
        self._learn(list(used.difference(self.memo)))
        if len(self.memo) > MEMO_WORDS:
            self.memo = {c: self.memo[c] for c in used}
        known, found = self.memo.__getitem__, []
        for parts, cut in zip(pieces, chunks, strict=True):
            ids = [b"".join(map(known, c)) for c in cut]
            for special, rest in zip(parts[1::2], ids[1:]):
                ids[0] += self.special[special].to_bytes(4, "little") + rest
            found.append(ids[0])
        return found

    def decode(self, ids: bytes | np.ndarray) -> str:
        """The tokens' texts, special ones too, with a space between each two: the file names no other decoder."""
        ids = np.frombuffer(ids, dtype="<u4") if isinstance(ids, bytes) else ids
        return " ".join(self.tokens[ids].tolist())


@functools.lru_cache(maxsize=2)
def load_vocabulary(text: str) -> Vocabulary:
    return Vocabulary(text)


def read_vocabulary(folder: str | None = None, file: str = VOCABULARY_FILE) -> str:
    """The text of a vocabulary file; ``folder`` defaults to the environment variable TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], file), encoding="utf-8") as f:
        return f.read()


def encode_documents(docs: DataFrame, vocabulary: str, keep_ids: bool = True) -> DataFrame:
    """Encode each whole text and decode it again.

    Returns ``doc_id``, ``n_tokens``, ``ids_sha256`` (of the ids as 32-bit little-endian numbers),
    ``decoded_sha256``, and with ``keep_ids`` the ids themselves as ``ids``, in the same bytes.
    A null text counts as empty: no tokens.  Repeated rows each get a row.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = load_vocabulary(shared.value)
        for part in text_slices(batches):
            ids = words.encode_batch(part["text"].to_pylist())
            columns = {
                "doc_id": part["doc_id"],
                "n_tokens": pa.array([len(i) // 4 for i in ids], pa.int64()),
                "ids_sha256": pa.array([hashlib.sha256(i).hexdigest() for i in ids], pa.string()),
                "decoded_sha256": pa.array([hashlib.sha256(words.decode(i).encode()).hexdigest() for i in ids], pa.string()),
            }
            yield pa.RecordBatch.from_pydict(columns | ({"ids": pa.array(ids, pa.binary())} if keep_ids else {}))

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return docs.select("doc_id", "text").mapInArrow(encode, schema + (", ids binary" if keep_ids else ""))


def decode_documents(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """``(doc_id, text)`` from rows of ``doc_id`` and ``ids``; null ids give an empty text."""
    shared = encoded.sparkSession.sparkContext.broadcast(vocabulary)

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = load_vocabulary(shared.value)
        for part in text_slices(batches, "ids"):
            texts = [words.decode(i or b"") for i in part["ids"].to_pylist()]
            yield pa.RecordBatch.from_pydict({"doc_id": part["doc_id"], "text": pa.array(texts, pa.string())})

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", F.col("ids").cast("binary").alias("ids")).mapInArrow(decode, f"doc_id {kind}, text string")


def run_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of every document's ids and of the text decoded from them."""
    return encode_documents(read_table(spark, folder, "documents"), read_vocabulary(), keep_ids=False)

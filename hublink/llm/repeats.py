"""Remove long passages that occur elsewhere in the corpus, with longest-previous-factor arrays.

A passage of 400 bytes repeats if some other place holds the same bytes.  Sorting every suffix of a corpus
by machine is out of reach, so suffixes are first brought to where their repeats must be: each passage
is named by the one of its shorter substrings with the smallest hash, which depends on its bytes alone.
Runs of neighbouring passages share that anchor.  Runs whose anchor occurs once cannot repeat, and
runs that are equal from end to end are settled as copies; both are most of a corpus.

The different runs around one anchor meet in one place, which sorts their suffixes and derives the
longest previous factor: for each position, how far it matches an earlier one.  With equal suffixes in
order of position, the previous smaller position of a repeat is its neighbour in suffix order.

Passages can also be measured in words.  They then start and end where words do, and a suffix is a
sequence of words and of what stands between them, so passages still match byte for byte.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from hublink.llm.common import materialize, read_table, text_slices
from hublink.operators.skew import join_per_key

MIN_BYTES = 400
ANCHOR_BYTES = 100
ANCHOR_WORDS = 16
# Starts looked at together in one text, and bytes of runs whose suffixes are sorted together.
PIECE = 1 << 19
SORT_BYTES = 2 << 20

_BASE = 0x9E3779B97F4A7C15
_MIX = np.uint64(0xD6E8FEB86659FD93)


@functools.lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse, modulo 2**64."""
    inverse = pow(_BASE, -1, 1 << 64)
    both = []
    for base in (_BASE, inverse):
        steps = np.full(size, base, dtype=np.uint64)
        steps[0] = 1
        both.append(np.multiply.accumulate(steps))
    return both[0], both[1]


@functools.cache
def _byte_codes() -> np.ndarray:
    return np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _MIX
    return x ^ (x >> np.uint64(29))


def _window_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbouring values, from running minima of blocks in both directions."""
    blocks = -(-len(values) // width)
    padded = np.full(blocks * width, np.iinfo(np.uint64).max, dtype=np.uint64)
    padded[:len(values)] = values
    grid = padded.reshape(blocks, width)
    ahead = np.minimum.accumulate(grid, axis=1).ravel()
    behind = np.minimum.accumulate(grid[:, ::-1], axis=1)[:, ::-1].ravel()
    count = len(values) - width + 1
    return np.minimum(behind[:count], ahead[width - 1:width - 1 + count])


@functools.cache
def _unspaced() -> np.ndarray:
    """Whether two bytes begin a character of a script without spaces: Thai, Lao, Burmese, Khmer, Chinese or Japanese."""
    found = np.zeros(1 << 16, dtype=bool)
    for first, last in ((0xE0B8, 0xE0BB), (0xE180, 0xE182), (0xE19E, 0xE19F), (0xE380, 0xE9BF)):
        found[first:last + 1] = True
    return found


def word_edges(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each word of UTF-8 text starts and ends.

    Words are cut at ASCII white space.  In scripts without spaces each character counts as one.
    """
    space = np.ones(len(data) + 2, dtype=bool)
    space[1:-1] = (data == 32) | ((data >= 9) & (data <= 13))
    pairs = data.astype(np.uint16) << np.uint16(8)
    pairs[:-1] |= data[1:]
    alone = _unspaced()[pairs]
    # All these characters take three bytes.
    alone[3:] |= alone[:-3].copy()
    begins = np.append(~space[1:-1] & (space[:-2] | alone), True)
    return np.flatnonzero(begins[:-1]), np.flatnonzero(~space[1:-1] & (space[2:] | begins[1:])) + 1


def anchored_runs(text: bytes, size: int = MIN_BYTES, words: bool = False) -> np.ndarray:
    """Runs of passage starts with one anchor: rows of anchor hash, hash of the run's bytes, its first byte and its end."""
    found, begin, anchor = [], 0, ANCHOR_WORDS if words else ANCHOR_BYTES
    starts, ends = word_edges(np.frombuffer(text, np.uint8)) if words else (None, None)
    count = len(starts) if words else len(text)
    while begin + size <= count:
        stop = int(np.searchsorted(starts, starts[begin] + PIECE)) if words else begin + PIECE
        stop = min(stop + size - 1, count)
        low, high = (int(starts[begin]), int(ends[stop - 1])) if words else (begin, stop)
        data = np.frombuffer(text, np.uint8, high - low, low)
        powers, inverses = _powers(max(PIECE + (1 << 16), len(data)))
        sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(_byte_codes()[data] * powers[:len(data)], out=sums[1:])
        before, after, inverses = sums[:-1], sums[1:], inverses[:len(data)]
        if words:
            at = starts[begin:stop] - low
            before, after, inverses = sums[at], sums[ends[begin:stop] - low], inverses[at]
        places = len(before) - anchor + 1
        grams = _mixed((after[anchor - 1:] - before[:places]) * inverses[:places])
        placed = (grams & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(grams), dtype=np.uint64)
        anchors = (_window_minimum(placed, size - anchor + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)
        first = np.flatnonzero(np.concatenate([[True], anchors[1:] != anchors[:-1]]))
        last = np.append(first[1:], len(anchors)) - 1
        at = anchors[first]
        whole = (after[last + size - 1] - before[first]) * inverses[first]
        whole = _mixed(_mixed(whole) + (last - first).astype(np.uint64) * _MIX + (at - first).astype(np.uint64))
        first, end = first + begin, last + begin + size
        if words:
            first, end = starts[first], ends[end - 1]
        found.append(np.stack([grams[at].view(np.int64), whole.view(np.int64), first, end], axis=1))
        begin = stop - size + 1
    return np.concatenate(found) if found else np.empty((0, 4), dtype=np.int64)


def _runs(docs: DataFrame, size: int, words: bool) -> DataFrame:
    """Anchored runs of all texts that have a copy or must be compared: ``copied``, ``later`` (not the first copy), ``open``."""
    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            rows = [anchored_runs(t or b"", size, words) for t in part["text"].cast(pa.binary()).to_pylist()]
            owner = pa.array(np.repeat(np.arange(len(rows)), [len(r) for r in rows]))
            columns = np.concatenate(rows).T
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"].take(owner), part["_text_hash"].take(owner), *(pa.array(np.ascontiguousarray(c)) for c in columns)],
                ["doc_id", "_text_hash", "anchor", "run", "first", "end"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    runs = docs.select("doc_id", "_text_hash", "text").mapInArrow(cut, f"doc_id {kind}, _text_hash long, anchor long, run long, first long, end long")
    runs = materialize(runs, "passage-runs")
    # Most anchors occur once, so their runs go before any are counted.
    per_anchor = (runs.groupBy("anchor").agg(F.count("*").alias("places"), (F.min("run") != F.max("run")).alias("contested"))
                  .where("places > 1").drop("places"))
    runs = materialize(join_per_key(runs, per_anchor, "anchor"), "shared-anchors")
    runs = runs.select("doc_id", "_text_hash", "first", "end", "contested", F.struct("anchor", "run").alias("same"))
    place = F.struct("doc_id", "_text_hash", "first")
    # Counts meet in one task, not runs, so an anchor or run that fills a large part of the corpus can be split.
    per_run = runs.groupBy("same").agg(F.count("*").alias("copies"), F.min(place).alias("leading"))
    # A repeated row holds the same places once more, so its runs are as early as their copies.
    leads = place.eqNullSafe(F.col("leading"))
    return (join_per_key(runs, per_run, "same")
            .select("doc_id", "_text_hash", F.col("same.anchor").alias("anchor"), "first", "end",
                    (~leads).alias("later"), (F.col("copies") > 1).alias("copied"), (leads & F.col("contested")).alias("open"))
            .where("copied or open"))


def repeated_starts(data: np.ndarray, starts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Which ``starts`` (in rising order) match an earlier and a later one over ``size`` bytes, or numbers below ``len(data)``.

    Suffixes are ranked by 8 bytes or one number, then by twice as many each time.
    """
    ranks, width = np.concatenate([data, np.zeros(2 * size, data.dtype)]), 1
    if data.dtype == np.uint8:
        data, ranks = ranks, np.zeros(len(ranks) - 7, dtype=np.uint64)
        for i in range(8):
            ranks = (ranks << np.uint64(8)) | data[i:i + len(ranks)]
        ranks, width = np.unique(ranks, return_inverse=True)[1], 8
    while 2 * width <= size:
        ahead = np.concatenate([ranks[width:], np.zeros(width, ranks.dtype)])
        ranks, width = np.unique(ranks * len(ranks) + ahead, return_inverse=True)[1], 2 * width
    suffixes = ranks[starts] * len(ranks) + ranks[starts + size - width]
    order = np.argsort(suffixes, kind="stable")
    matches = suffixes[order[1:]] == suffixes[order[:-1]]
    earlier, later = np.zeros(len(starts), dtype=bool), np.zeros(len(starts), dtype=bool)
    earlier[order[1:]], later[order[:-1]] = matches, matches
    return earlier, later


def _word_numbers(text: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Words and what stands between them in turn, equal bytes as equal numbers."""
    offsets = np.stack([starts, ends], axis=1).ravel()
    parts = pa.Array.from_buffers(pa.large_binary(), max(len(offsets) - 1, 0), [None, pa.py_buffer(offsets), pa.py_buffer(text)])
    return parts.dictionary_encode().indices.to_numpy().astype(np.int64)


def _distinct_places(rows: pa.Table) -> pa.Table:
    """``rows``, which are in order, without those of the same place as the row before: a repeated document has its passages twice."""
    same = None
    for name in ("anchor", "doc_id", "_text_hash", "first"):
        code = rows[name].combine_chunks().dictionary_encode("encode").indices.to_numpy()
        same = code[1:] == code[:-1] if same is None else same & (code[1:] == code[:-1])
    return rows.filter(pa.array(np.concatenate([[True], ~same])))


def _passages(docs: DataFrame, size: int, keep_first: bool, words: bool) -> DataFrame:
    """``first`` byte and ``end`` of stretches to remove, by ``doc_id`` and ``_text_hash``.

    ``docs`` is joined here with all its columns, as it is when the stretches are cut, so that Spark
    shuffles the texts once for both.
    """
    runs = materialize(_runs(docs, size, words), "repeated-runs")
    copies = runs.where("later" if keep_first else "copied").select("doc_id", "_text_hash", "first", "end")
    kind = docs.schema["doc_id"].dataType.simpleString()
    wanted = _by_document(runs.where("open"), "anchor", "first", "end")

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            texts, places = part["text"].cast(pa.binary()).to_pylist(), part["_places"].to_pylist()
            rows = [(i, p["anchor"], p["first"], p["end"], texts[i][p["first"]:p["end"]]) for i, found in enumerate(places) for p in found]
            owner, anchor, first, end, passage = zip(*rows, strict=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchor), part["doc_id"].take(pa.array(owner)), part["_text_hash"].take(pa.array(owner)), pa.array(first), pa.array(end), pa.array(passage)],
                ["anchor", "doc_id", "_text_hash", "first", "end", "passage"])

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sort the suffixes of whole anchor groups, as many at a time as ``SORT_BYTES`` holds."""
        waiting = None
        for part in text_slices(batches, "passage", SORT_BYTES):
            waiting = pa.Table.from_batches([part]) if waiting is None else pa.concat_tables([waiting, pa.Table.from_batches([part])])
            anchors = waiting["anchor"].to_numpy()
            cuts = np.flatnonzero(anchors[1:] != anchors[:-1]) + 1
            if len(cuts) and waiting["passage"].nbytes >= SORT_BYTES:
                yield from sort(waiting.slice(0, cuts[-1]))
                waiting = waiting.slice(cuts[-1])
        if waiting is not None:
            yield from sort(waiting)

    def sort(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        rows = _distinct_places(rows)
        passages = rows["passage"].to_pylist()
        between = b"\n" if words else b""
        text = between.join(passages)
        lengths = np.fromiter(map(len, passages), np.int64, len(passages)) + len(between)
        begins, data = np.cumsum(lengths) - lengths, np.frombuffer(text, np.uint8)
        starts, ends = word_edges(data) if words else (np.arange(len(data)), np.arange(1, len(data) + 1))
        units = np.searchsorted(starts, begins)
        counts = np.diff(units, append=len(starts)) - size + 1
        owner = np.repeat(np.arange(len(passages)), counts)
        at = np.arange(len(owner)) + np.repeat(units - np.cumsum(counts) + counts, counts)
        if words:
            earlier, later = repeated_starts(_word_numbers(text, starts, ends), 2 * at, 2 * size - 1)
        else:
            earlier, later = repeated_starts(data, at, size)
        found = np.flatnonzero(earlier if keep_first else earlier | later)
        if len(found):
            new = np.flatnonzero(np.concatenate([[True], (np.diff(found) != 1) | (owner[found[1:]] != owner[found[:-1]])]))
            first, last = found[new], found[np.append(new[1:], len(found)) - 1]
            shift = (rows["first"].to_numpy() - begins)[owner[first]]
            kept = rows.select(["doc_id", "_text_hash"]).take(pa.array(owner[first])).combine_chunks()
            yield from (kept.append_column("first", pa.array(starts[at[first]] + shift)).append_column("end", pa.array(ends[at[last] + size - 1] + shift)).to_batches())

    schema = f"doc_id {kind}, _text_hash long, first long, end long"
    matches = (_with_places(docs, wanted, "inner")
               .mapInArrow(cut, f"anchor long, {schema}, passage binary")
               .repartition("anchor").sortWithinPartitions("anchor", "doc_id", "_text_hash", "first")
               .mapInArrow(compare, schema))
    return copies.unionByName(matches)


def _by_document(places: DataFrame, *columns: str) -> DataFrame:
    """One row per document with its distinct ``places``."""
    return (places.groupBy("doc_id", "_text_hash").agg(F.collect_set(F.struct(*columns)).alias("_places"))
            .select(F.col("doc_id").alias("_place_id"), F.col("_text_hash").alias("_place_hash"), "_places"))


def _with_places(docs: DataFrame, places: DataFrame, how: str) -> DataFrame:
    same = F.col("doc_id").eqNullSafe(F.col("_place_id")) & F.col("_text_hash").eqNullSafe(F.col("_place_hash"))
    return docs.join(places, same, how).drop("_place_id", "_place_hash")


def cut_passages(text: bytes, places: list[dict] | None) -> tuple[bytes, int]:
    """What is left of a text without ``places``, and how many stretches went."""
    kept, at, stretches = [], 0, 0
    for place in sorted(places or [], key=lambda p: p["first"]):
        if place["first"] > at or not stretches:
            kept.append(text[at:place["first"]])
            stretches += 1
        at = max(at, place["end"])
    return b"".join([*kept, text[at:]]), stretches


def _cut_documents(docs: DataFrame, size: int, keep_first: bool, words: bool, schema: StructType,
                   write: Callable[[pa.RecordBatch, list[tuple[bytes, int]]], pa.RecordBatch]) -> DataFrame:
    """Rows that ``write`` makes of each slice of ``docs`` and of what is left of its texts."""
    keyed = docs.withColumn("_text_hash", F.xxhash64("text"))
    places = _by_document(_passages(keyed, size, keep_first, words), "first", "end")

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            texts = part["text"].cast(pa.binary()).to_pylist()
            yield write(part, [cut_passages(t or b"", p) for t, p in zip(texts, part["_places"].to_pylist(), strict=True)])

    return _with_places(keyed, places, "left").select(*docs.columns, "_places").mapInArrow(cut, schema)


def remove_repeats(docs: DataFrame, size: int = MIN_BYTES, keep_first: bool = True) -> DataFrame:
    """``docs`` with ``kept`` (the UTF-8 bytes left of ``text``) and ``n_spans`` (stretches removed).

    Every byte of a ``size``-byte passage that also starts elsewhere, in the same text or another, is
    removed.  With ``keep_first`` the first place, by ``doc_id``, stays.  Passages may overlap, and are
    judged on the texts as given.  Null texts count as empty, and texts shorter than ``size`` stay.
    Repeated rows are the same place twice if the first is kept, and copies of each other if not.
    Columns of the new ones' names are replaced.
    """
    docs = docs.drop("kept", "n_spans")
    columns = docs.columns

    def write(part: pa.RecordBatch, left: list[tuple[bytes, int]]) -> pa.RecordBatch:
        return (part.select(columns).append_column("kept", pa.array([k for k, _ in left], pa.binary()))
                .append_column("n_spans", pa.array([n for _, n in left], pa.int64())))

    return _cut_documents(docs, size, keep_first, False, StructType([*docs.schema.fields, StructField("kept", BinaryType()), StructField("n_spans", LongType())]), write)


def rewrite_without_repeats(docs: DataFrame, size: int = MIN_BYTES, words: bool = False) -> DataFrame:
    """``docs`` with repeated passages of ``size`` bytes, or ``words``, gone from ``text``, but for the first place of each.

    Characters that a removed passage cuts in two go with it.  Null texts stay null.
    """
    columns = docs.columns

    def write(part: pa.RecordBatch, left: list[tuple[bytes, int]]) -> pa.RecordBatch:
        given = part["text"].is_valid().to_pylist()
        texts = pa.array([kept.decode("utf-8", "ignore") if known else None for known, (kept, _) in zip(given, left, strict=True)], pa.string())
        return part.select(columns).set_column(columns.index("text"), "text", texts)

    return _cut_documents(docs, size, True, words, docs.schema, write)


def run_repeat_removal(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without any passage of 400 bytes that occurs twice.

    ``kept_text`` is the text that remains; a character that a removed passage cuts in two is replaced.
    """
    left = remove_repeats(read_table(spark, folder, "documents").select("doc_id", "text"), keep_first=False)
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return left.select("doc_id", size.alias("n_bytes"), (size - F.octet_length("kept")).alias("n_removed"), "n_spans",
                       F.sha2("kept", 256).alias("kept_sha256"), F.make_valid_utf8(F.col("kept").cast("string")).alias("kept_text"))

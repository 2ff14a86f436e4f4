"""Near-duplicate documents by SimHash fingerprints, found with pigeonring filtering.

Cut 64 bits into a ring of segments.  If two fingerprints differ in at most ``d`` bits, then from some
segment on, every chain of ``l`` consecutive segments differs in at most ``l * d / segments`` bits (Qin
and Xiao, "Pigeonring: A Principle for Faster Thresholded Similarity Search", PVLDB 2018).  With
``d + 1`` segments the chain's first segment is equal.  The start of the chain is looked up by
equality, with as many of its parts left out as bits may differ there; what meets has to pass the
budget of every chain length before the full distance is checked.  No pair within ``d`` bits is lost.

Equal fingerprints are one node, and a bucket of similar ones gives a spanning tree instead of all its
pairs, so a group of copies of any size stays linear.
"""

from __future__ import annotations

import functools
import itertools
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hublink.llm.common import materialize, read_table, text_slices
from hublink.operators.components import connected_components
from hublink.operators.skew import join_per_key

BITS = 64
SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42


def fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """64 majority bits over the hashes of a text's word shingles, repeats included; 0 without words.

    Words are cut at ASCII white space and A-Z lower-cased; a text of fewer words is one shingle.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    width = min(shingle_words, len(words))
    digest = xxhash.xxh64_intdigest
    spans = zip(starts[:len(words) - width + 1].tolist(), ends[width - 1:].tolist(), strict=True)
    hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in spans], dtype="<u8")
    counts = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``(doc_id, fingerprint)`` of each row's whole text, the fingerprint as a signed 64-bit number."""
    def compute(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            found = [fingerprint(t, shingle_words) for t in part["text"].cast(pa.binary()).to_pylist()]
            yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(np.array(found, dtype=np.uint64).view(np.int64))],
                                             ["doc_id", "fingerprint"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(compute, f"doc_id {kind}, fingerprint long")


@functools.cache
def _segments(distance: int) -> tuple[int, ...]:
    """Bit masks of the ring's ``distance + 1`` segments."""
    edges = [BITS * i // (distance + 1) for i in range(distance + 2)]
    return tuple(sum(1 << b for b in range(a, z)) for a, z in itertools.pairwise(edges))


@functools.cache
def _chains(distance: int) -> list[list[tuple[int, int]]]:
    """For each start, the bits of its chains of growing length and the differences each may hold.

    The longest chain is the whole ring, and its budget is the full distance.
    """
    ring = _segments(distance)
    return [[(sum(ring[(start + i) % len(ring)] for i in range(length)), length * distance // len(ring))
             for length in range(1, len(ring) + 1)] for start in range(len(ring))]


def _lookup_masks(distance: int, length: int, parts: int) -> list[tuple[int, int]]:
    """``(start, mask)``: bits to compare for equality, so that chains of ``length`` segments within budget meet.

    The first segment is equal; the others hold at most ``budget`` differing bits, which lie in at most
    that many of their ``parts``, so each choice of parts to leave out gives one mask.
    """
    masks = []
    for start, chains in enumerate(_chains(distance)):
        (first, _), (bits, budget) = chains[0], chains[length - 1]
        tail = [b for b in range(BITS) if (bits ^ first) >> b & 1]
        cut = [sum(1 << int(b) for b in part) for part in np.array_split(tail, parts)] if tail else []
        masks += [(start, first | sum(kept)) for kept in itertools.combinations(cut, max(0, len(cut) - budget))]
    return masks


def choose_masks(distance: int, rows: int) -> list[tuple[int, int]]:
    """The cheapest masks for ``rows`` fingerprints: one lookup per mask and row, one test per chance meeting."""
    plans = [_lookup_masks(distance, length, parts) for length in range(1, min(4, distance + 1) + 1)
             for parts in range(length * distance // (distance + 1) + 1, 9)]
    return min(plans, key=lambda masks: sum(1 + rows / 2.0 ** m.bit_count() / 8 for _, m in masks))


def within(a: np.ndarray, b: np.ndarray, start: int, distance: int) -> np.ndarray:
    """Which pairs keep the budget of every chain from ``start`` on, the full distance last."""
    differing = a ^ b
    left = np.arange(len(differing))
    for bits, budget in _chains(distance)[start]:
        left = left[np.bitwise_count(differing[left] & np.uint64(bits)) <= budget]
    passed = np.zeros(len(differing), dtype=bool)
    passed[left] = True
    return passed


def _tree(members: np.ndarray, start: int, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Edges of a spanning forest of a bucket's links: what is reached is not compared again."""
    waiting = members
    while len(waiting) > 1:
        queue, waiting = [waiting[:1]], waiting[1:]
        while queue and len(waiting):
            node = queue.pop()
            near = within(waiting, node, start, distance)
            if near.any():
                found, waiting = waiting[near], waiting[~near]
                yield np.broadcast_to(node, found.shape), found
                queue += np.split(found, len(found))


def near_pairs(prints: DataFrame, distance: int = MAX_DISTANCE) -> DataFrame:
    """Links ``(src, dst)`` that join all distinct ``fingerprint`` values within ``distance`` bits.

    Each linked group is connected by them; links that a group needs no more are left out.
    """
    masks = choose_masks(distance, prints.count())
    start_of = np.array([start for start, _ in masks])

    def look_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch["fingerprint"].to_numpy().view(np.uint64)
            for slot, (_, mask) in enumerate(masks):
                yield pa.RecordBatch.from_pydict({
                    "slot": np.full(len(values), slot, np.int32), "part": (values & np.uint64(mask)).view(np.int64),
                    "fingerprint": values.view(np.int64)})

    def link(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Compare within buckets of rows in order; a bucket that a batch cuts goes on in the next."""
        open_rows = [np.empty(0, np.int64)] * 3  # slot, part, fingerprint
        for batch in itertools.chain(batches, [None]):
            if batch is not None:
                rows = [np.concatenate([kept, batch[c].to_numpy()]) for kept, c in zip(open_rows, ("slot", "part", "fingerprint"), strict=True)]
            else:
                rows = open_rows
            slot, part, value = rows
            new = np.flatnonzero((slot[1:] != slot[:-1]) | (part[1:] != part[:-1])) + 1
            done = len(slot) if batch is None else int(new[-1]) if len(new) else 0
            open_rows = [r[done:] for r in rows]
            starts = np.concatenate([[0], new[new < done]]).astype(np.int64)
            sizes = np.diff(np.append(starts, done))
            values, edges = value[:done].view(np.uint64), []
            # Most buckets that hold more than one row hold two.
            for chain in range(distance + 1):
                first = starts[(sizes == 2) & (start_of[slot[starts]] == chain)] if done else starts[:0]
                linked = first[within(values[first], values[first + 1], chain, distance)]
                edges.append((values[linked], values[linked + 1]))
            for at, size in zip(starts[sizes > 2].tolist(), sizes[sizes > 2].tolist(), strict=True):
                edges += _tree(values[at:at + size], start_of[slot[at]], distance)
            src, dst = (np.concatenate(e).view(np.int64) for e in zip(*edges, strict=True))
            yield pa.RecordBatch.from_pydict({"src": src, "dst": dst})

    return (prints.select("fingerprint").mapInArrow(look_up, "slot int, part long, fingerprint long")
            .repartition("slot", "part").sortWithinPartitions("slot", "part")
            .mapInArrow(link, "src long, dst long"))


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE) -> DataFrame:
    """``(doc_id, fingerprint, component_id)``: documents linked, directly or by others, within ``distance`` bits.

    ``component_id`` is the smallest ``doc_id`` of the group.  Null and empty texts have fingerprint 0
    and are linked like any other.  Repeated rows each get a row; null ids count only if a group has no other.
    """
    prints = materialize(fingerprints(docs, shingle_words), "fingerprints")
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    groups = connected_components(near_pairs(distinct, distance)).select(F.col("node").alias("fingerprint"), "component")
    members = distinct.join(groups, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    smallest = members.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = join_per_key(members.select("fingerprint", "component"), smallest, "component").drop("component")
    return join_per_key(prints, named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_per_group(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE) -> DataFrame:
    """``docs`` without the documents that are near copies of one with a smaller id.

    One row of each group stays, also where ids repeat or are null: the first one with the smallest id, null ids last.
    """
    if docs.groupBy("doc_id").count().where("count > 1 or doc_id is null").isEmpty():
        copies = near_duplicate_groups(docs, shingle_words, distance).where("doc_id <> component_id").select("doc_id")
        return docs.join(copies, "doc_id", "left_anti").select(docs.columns)
    # Such rows need numbers of their own, which are fixed by writing them.
    numbered = materialize(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered-rows")
    keyed = numbered.select(F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "_row").alias("doc_id"), "text")
    copies = near_duplicate_groups(keyed, shingle_words, distance).where("doc_id <> component_id").select("doc_id._row")
    return numbered.join(copies, "_row", "left_anti").select(docs.columns)


def run_simhash_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = near_duplicate_groups(read_table(spark, folder, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")

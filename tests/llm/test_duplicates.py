"""Near-duplicate, repeat and neighbour operators against brute force."""

import collections
import random
import re

import numpy as np
from rows import ODD_TEXTS, documents, prose

from hublink.llm import embeddings, hamming_search, repeats, simhash


def _components(ids, linked):
    smallest = dict(zip(ids, ids, strict=True))
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(smallest[a], smallest[b])
            changed |= smallest[a] != low or smallest[b] != low
            smallest[a] = smallest[b] = low
    return smallest


def test_lookup_masks_lose_no_near_fingerprint():
    draw = random.Random(2)
    for distance in (0, 1, 4, 7):
        for rows in (100, 10**6, 10**10):
            masks = simhash.choose_masks(distance, rows)
            for _ in range(50):
                a = draw.getrandbits(64)
                b = a ^ sum(1 << i for i in draw.sample(range(64), distance))
                pair = np.array([a], np.uint64), np.array([b], np.uint64)
                assert any(a & mask == b & mask and simhash.within(*pair, start, distance).all() for start, mask in masks)


def test_near_copies_form_groups(spark):
    texts = [prose(i % 12, 300) for i in range(60)]
    for i in range(12, 60):
        words = texts[i].split()
        words[i] = "changed"
        texts[i] = " ".join(words)
    docs = documents(spark, texts + ODD_TEXTS)
    rows = simhash.near_duplicate_groups(docs).collect()
    prints = {r.doc_id: r.fingerprint & (1 << 64) - 1 for r in rows}
    linked = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 4]
    expected = _components(sorted(prints), linked)
    assert {r.doc_id: r.component_id for r in rows} == expected
    assert prints[61] == prints[62] == prints[63] == 0
    assert {r.doc_id for r in simhash.keep_one_per_group(docs).collect()} == set(expected.values())


def test_one_near_copy_stays_whatever_the_ids(spark):
    texts = [prose(1, 80)] * 4 + [prose(2, 80)] * 2 + [prose(3, 80), prose(4, 80)]
    docs = documents(spark, texts, doc_id=[2, 1, 1, None, None, None, 1, None])
    left = simhash.keep_one_per_group(docs)
    assert left.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text) for r in left.collect()) == sorted([(1, texts[0]), (0, texts[4]), (1, texts[6]), (0, texts[7])])


def test_repeats_against_all_passages(spark):
    size, shared = 120, prose(99, 60)
    texts = [f"{prose(i, 30)} {shared[i:i + 200 + 3 * i]} {prose(50 + i, 20)}" for i in range(12)]
    texts += [texts[3], "ab" * 300, "é" * 200, *ODD_TEXTS[:-1]]
    docs = documents(spark, texts)
    for keep_first in (True, False):
        places = collections.defaultdict(list)
        for i, text in enumerate(texts):
            raw = (text or "").encode()
            for at in range(len(raw) - size + 1):
                places[raw[at:at + size]].append((i, at))
        gone = collections.defaultdict(set)
        for found in places.values():
            for i, at in (found[1:] if keep_first else found if len(found) > 1 else []):
                gone[i].update(range(at, at + size))
        for r in repeats.remove_repeats(docs, size, keep_first).collect():
            raw = (r.text or "").encode()
            assert r.kept == bytes(b for at, b in enumerate(raw) if at not in gone[r.doc_id - 1])
            assert r.n_spans == sum(at - 1 not in gone[r.doc_id - 1] for at in gone[r.doc_id - 1])
    assert repeats.rewrite_without_repeats(docs, size).columns == docs.columns


def test_repeated_words_against_all_passages(spark):
    size, shared = 51, prose(98, 90, "a i o ba").split()
    texts = [f"{prose(i, 30)}  {' '.join(shared[i:i + 46 + i])}\n{prose(50 + i, 20)}" for i in range(12)]
    texts += [texts[9], "ab " * 80, "\u8a9e\u6587 x" * 40, "\u8a9e" * 60 + " end", *ODD_TEXTS]
    places, edges = collections.defaultdict(list), []
    for i, text in enumerate(texts):
        found = [m.span() for m in re.finditer(r"[\u3000-\u9fff]|[^\s\u3000-\u9fff]+", text or "")]
        edges.append(found)
        for at in range(len(found) - size + 1):
            places[text[found[at][0]:found[at + size - 1][1]]].append((i, at))
    gone = collections.defaultdict(set)
    for same in places.values():
        for i, at in same[1:]:
            gone[i].update(range(edges[i][at][0], edges[i][at + size - 1][1]))
    assert len(gone) > 6
    for r in repeats.rewrite_without_repeats(documents(spark, texts), size, words=True).collect():
        i = r.doc_id - 1
        assert r.text == (None if texts[i] is None else "".join(c for at, c in enumerate(texts[i]) if at not in gone[i]))


def test_repeated_rows_keep_their_first_place(spark):
    text = prose(1, 100)
    docs = documents(spark, [text, text], doc_id=[7, 7])
    assert {r.text for r in repeats.rewrite_without_repeats(docs, 120).collect()} == {text}


def test_repeated_rows_keep_a_passage_that_a_later_document_shares(spark):
    shared = prose(1, 60)
    texts = [f"{prose(2, 30)} {shared} {prose(3, 30)}"] * 2 + [f"{prose(4, 30)} {shared} {prose(5, 30)}"]
    docs = documents(spark, texts, doc_id=[7, 7, 9]).withColumnRenamed("size", "places")
    for size, words in ((200, False), (51, True)):
        left = repeats.rewrite_without_repeats(docs, size, words)
        assert left.columns == docs.columns
        assert sorted((r.doc_id, shared in r.text, r.places) for r in left.collect()) == [(7, True, -1), (7, True, -1), (9, False, -1)]


def test_repeats_shuffle_the_texts_once(spark, scratch_dir, capsys):
    shared = prose(1, 60)
    texts = [f"{prose(i, 30)} {shared} {prose(9 + i, 30)}" for i in range(4)]
    documents(spark, texts).write.parquet(f"{scratch_dir}/documents.parquet")
    docs = spark.read.parquet(f"{scratch_dir}/documents.parquet")
    # Tables this small would be broadcast.
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for left in (repeats.remove_repeats(docs, 200), repeats.rewrite_without_repeats(docs, 51, words=True)):
            assert len(left.collect()) == 4
            capsys.readouterr()
            left.explain()
            assert "ReusedExchange" in capsys.readouterr().out
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def _vectors(spark, count=400):
    draw = np.random.default_rng(4)
    centres = draw.standard_normal((40, 16))
    rows = [(i, (centres[i % 40] + 0.25 * draw.standard_normal(16)).tolist()) for i in range(count)]
    rows += [(count + i, rows[5][1]) for i in range(30)]
    return rows + [(900, None), (901, [0.0] * 16), (902, [None] * 16), (903, [float("nan")] * 16), (904, [])]


def test_similar_vectors_against_all_pairs(spark):
    rows = _vectors(spark)
    found = embeddings.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()
    ids, vectors = zip(*rows[:-5], strict=True)
    units = np.array(vectors, dtype=np.float32).astype(float)
    units /= np.linalg.norm(units, axis=1)[:, None]
    similar = units @ units.T >= 0.95
    linked = [(ids[i], ids[j]) for i, j in zip(*np.nonzero(similar), strict=True) if i < j]
    expected = _components([r[0] for r in rows], linked)
    counts = dict(zip(ids, (similar.sum(axis=1) - 1).tolist(), strict=True))
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in found} == {
        i: (counts.get(i, 0), expected[i], expected[i] == i) for i, _ in rows}


def test_vectors_link_within_their_length_and_whatever_their_ids(spark):
    rows = [(1, [1.0, 0.0]), (2, [3.0, 0.0, 1.0]), (3, [3.0, 0.0, 1.0]), (4, [3.0, 0.01, 1.0]),
            (7, [0.0, 1.0]), (7, [-1.0, 0.0]), (8, [0.01, 1.0])]
    found = embeddings.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>").coalesce(1)).collect()
    assert sorted(map(tuple, found)) == [(1, 0, 1, True), (2, 2, 2, True), (3, 2, 2, False), (4, 2, 2, False),
                                         (7, 0, 7, True), (7, 1, 7, True), (8, 1, 7, False)]


def test_spanning_links_join_what_all_links_join():
    draw = np.random.default_rng(8)
    for size in (2, 30, 300):
        i, j = draw.integers(0, size, (2, size))
        labels, tree = np.arange(size), []
        for half in (slice(0, size // 2), slice(size // 2, size)):
            tree += [pair for x, y in embeddings.spanning_links(labels, i[half], j[half]) for pair in zip(x.tolist(), y.tolist(), strict=True)]
        joined = _components(range(size), list(zip(i.tolist(), j.tolist(), strict=True)))
        assert _components(range(size), tree) == joined
        assert len(tree) == size - len(set(joined.values()))


def test_nearest_codes_against_all_rows(spark):
    vectors = spark.createDataFrame(_vectors(spark), "vec_id long, embedding array<float>")
    codes = hamming_search.binary_codes(vectors)
    rows = [(r.vec_id, r.code & (1 << 64) - 1) for r in codes.collect()]
    assert len(rows) == 430
    found = collections.defaultdict(list)
    for r in hamming_search.nearest_codes(codes, hamming_search.F.col("vec_id") % 50 == 0, 5).orderBy("vec_id", "rank").collect():
        found[r.vec_id].append((r.distance, r.neighbour_id))
    for i, code in rows:
        if i % 50 == 0:
            assert found[i] == sorted(((code ^ other).bit_count(), j) for j, other in rows if j != i)[:5]
    few = hamming_search.nearest_codes(codes.where("vec_id < 3"), hamming_search.F.col("vec_id") == 0, 5)
    assert few.count() == 2

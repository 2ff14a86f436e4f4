"""Vector codes, filter audits and spot signatures against plain versions."""

import collections
import itertools
import math
import random
import re

import numpy as np
import pytest
from rows import ODD_TEXTS, SCHEMA, documents, prose

from hublink.llm import filter_audit, spot_signatures, vector_codes

VECTORS = "vec_id long, embedding array<float>, code string"


def _plain_codes(vectors, parts, entries, rounds):
    """Codes, errors and codebooks by comparing every part with every entry in every round."""
    x = np.floor(np.array(vectors, np.float32).astype(float) * 4096).astype(np.int64).reshape(len(vectors), parts, -1)
    books = x[:entries].swapaxes(0, 1).copy()
    for last in [*[False] * rounds, True]:
        squares = ((x[:, :, None] - books[None]) ** 2).sum(axis=-1)
        found = squares.argmin(axis=-1)
        if last:
            return found, squares.min(axis=-1).sum(axis=1), books
        for part, entry in np.ndindex(books.shape[:2]):
            own = x[found[:, part] == entry, part]
            if len(own):
                books[part, entry] = own.sum(axis=0) // len(own)


@pytest.mark.parametrize("parts, entries, rounds", [(4, 8, 6), (2, 1, 2), (1, 16, 0)])
def test_vector_codes_against_full_comparison(spark, monkeypatch, parts, entries, rounds):
    draw = np.random.default_rng(3)
    good = [*(draw.standard_normal((30, 16))[draw.integers(0, 30, 300)] + 0.1 * draw.standard_normal((300, 16))).tolist(), [0.0] * 16]
    good += [good[7]] * 20
    rows = [(i, v, "extra") for i, v in enumerate(good)]
    odd = [(900, None, ""), (901, [None] * 16, ""), (902, [math.nan] * 16, ""), (903, [math.inf] * 16, ""), (904, [], ""), (905, [1.0] * 3, "")]
    random.Random(1).shuffle(rows)
    coded, books = vector_codes.compress_vectors(spark.createDataFrame(rows + odd, VECTORS), parts, entries, rounds)
    codes, errors, expected = _plain_codes(good, parts, entries, rounds)
    assert (books == expected).all()
    assert {r.vec_id: (list(r.code), r.error) for r in coded.collect()} == {
        i: (c.tolist(), e) for i, (c, e) in enumerate(zip(codes, errors.tolist(), strict=True))}


def test_bounds_spare_comparisons():
    draw = np.random.default_rng(5)
    centres = 4096 * draw.integers(-9, 9, (8, 1, 4))
    units = (centres[draw.integers(0, 8, 4000)] + draw.integers(-99, 99, (4000, 1, 4))).astype(np.int64)
    history = [np.swapaxes(centres, 0, 1)]
    bounds, first = vector_codes.assign(units, None, history)
    history.append(history[0] + 5)
    bounds, later = vector_codes.assign(units, bounds, history)
    assert first == 4000 and later < 400


def test_few_or_no_vectors(spark):
    few, books = vector_codes.compress_vectors(spark.createDataFrame([(1, [1.0, 2.0], ""), (1, [1.0, 2.0], "")], VECTORS), 2, 16)
    assert [r.error for r in few.collect()] == [0, 0] and books.shape == (2, 2, 1)
    assert vector_codes.compress_vectors(spark.createDataFrame([], VECTORS))[0].count() == 0


def test_filter_orders_against_running_them(spark):
    texts = [*ODD_TEXTS, prose(1, 250), prose(1, 250), prose(2, 250).upper(), "a b " * 150, f"{prose(3, 220)} #", prose(4, 230)]
    langs = [None, "", "x", "y", "x"] * 3
    docs = documents(spark, texts, lang=langs)
    # Document 9 is labelled twice.
    labels = [(10, 1, 0), (11, 1, 1), (9, 0, 1), (9, 1, None), (99, 1, 1)]
    marked = filter_audit.mark_failures(docs, filter_audit.text_failures(), copies="E")
    found = filter_audit.audit_orders(filter_audit.count_masks(marked, spark.createDataFrame(labels, "doc_id long, quality int, toxic int")), "ABCDE")

    fails, rows = {}, collections.defaultdict(list)
    for i, text in enumerate(texts):
        text, words = text or "", re.findall(r"[^\x20\x09-\x0D]+", text or "")
        checks = (len(words) < 200, 2 * len(set(words)) < len(words), 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
                  bool(re.search(r"[#$%&*|]", text)), text in [t or "" for t in texts[:i]])
        fails[i] = {letter for letter, failed in zip("ABCDE", checks, strict=True) if failed}
        rows[langs[i] or ""].append(i)
    assert set().union(*fails.values()) == set("ABCDE")
    good, toxic = ({r[0] - 1 for r in labels if r[column] == 1} for column in (1, 2))
    expected, by_filter = {}, collections.Counter()
    for part, members in rows.items():
        for order in itertools.permutations("ABCDE"):
            left = members
            for step, letter in enumerate(order, 1):
                gone = {i for i in left if letter in fails[i]}
                left = [i for i in left if i not in gone]
                expected[part, "".join(order), step] = [
                    len(left), len(gone), sum(letter in fails[i] for i in members) - len(gone),
                    sum(fails[i] == {letter} for i in members), len(gone & good), len(gone & toxic)]
                by_filter[part, letter] += len(gone)
    assert {tuple(r[:3]): list(r[3:]) for r in found.collect()} == {
        key: [*row, by_filter[key[0], key[1][key[2] - 1]]] for key, row in expected.items()}


def test_audit_of_no_documents(spark):
    marked = filter_audit.mark_failures(spark.createDataFrame([], SCHEMA), filter_audit.text_failures(), copies="E")
    cells = filter_audit.count_masks(marked, spark.createDataFrame([], "doc_id long, quality int, toxic int"))
    assert filter_audit.audit_orders(cells, "ABCDE").count() == 0


def _plain_chains(text):
    words = ["", *re.findall(r"[^\W_]+", (text or "").lower())]
    common = {"", *spot_signatures.COMMON_WORDS}
    return frozenset((w, *[v for v in words[i + 1:i + 9] if v not in common][:2]) for i, w in enumerate(words) if w in common)


def test_signature_sets_against_plain_chains(spark):
    draw = random.Random(6)
    words = [*spot_signatures.COMMON_WORDS, *prose(5, 60).split()]
    texts = [" ".join(draw.choices(words, k=draw.randint(1, 120))) for _ in range(40)]
    texts += [f"{t}, and {t.title()}!" for t in texts[:10]] + ["the " * 3000, *ODD_TEXTS]
    signed = spot_signatures.with_signatures(documents(spark, texts)).withColumn("print", spot_signatures.fingerprint("signatures"))
    rows = signed.collect()
    chains = {r.doc_id: _plain_chains(texts[r.doc_id - 1]) for r in rows}
    assert all(len(r.signatures) == len(chains[r.doc_id]) for r in rows)
    assert all((a.print == b.print) == (chains[a.doc_id] == chains[b.doc_id]) for a in rows for b in rows)

    other = signed.selectExpr("doc_id as other_id", "signatures as other")
    pairs = signed.join(other, signed.doc_id % 5 == other.other_id % 5)
    for least in (0.01, 0.5, 0.8):
        for r in pairs.select("doc_id", "other_id", spot_signatures.likeness("signatures", "other", least).alias("near")).collect():
            a, b = chains[r.doc_id], chains[r.other_id]
            exact = len(a & b) / len(a | b)
            assert r.near == pytest.approx(exact if exact >= least else 0)

"""Operators on whole texts, against plain versions and held-out rows."""

import hashlib
import os
import random
import re

import numpy as np
import pytest
from rows import ODD_TEXTS, documents, prose

from hublink.llm import bpe, language_model, languages, licenses, mixing, toxicity

GERMAN, SPANISH = "ung sch ein der keit ver tz", "ción os ado la ente ll ra"


def test_languages_of_held_out_texts(spark):
    texts = [prose(i, 60, GERMAN if i % 2 else SPANISH) for i in range(60)]
    docs = documents(spark, texts, lang=["de" if i % 2 else "es" for i in range(60)])
    profiles = languages.fit_profiles(docs.where("doc_id <= 40"))
    found = languages.identify_languages(docs.where("doc_id > 40"), profiles).collect()
    assert len(found) == 20
    assert all(r.lang_pred == ("es" if r.doc_id % 2 else "de") and 0 <= r.score <= 1 for r in found)


def test_languages_of_odd_texts(spark):
    docs = documents(spark, ODD_TEXTS, lang=["de"] * len(ODD_TEXTS))
    found = {r.doc_id: r.lang_pred for r in languages.identify_languages(docs, languages.fit_profiles(docs)).collect()}
    assert [found[i] for i in (1, 2, 3, 5)] == ["und"] * 4
    assert {found[i] for i in (4, 6, 7, 8, 9)} == {"de"}
    untrained = languages.identify_languages(docs, languages.fit_profiles(docs.where("false"))).collect()
    assert {r.lang_pred for r in untrained} == {"und"}


@pytest.fixture(scope="module")
def vocabulary():
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    return bpe.read_vocabulary()


def test_encoding_equals_the_tokenizer_library(spark, vocabulary):
    from tokenizers import Tokenizer

    draw = random.Random(5)
    texts = [*ODD_TEXTS, "It's <|endoftext|> 12 ΑΣ\x1cÉ", *("".join(draw.choices("aabbest'lé !1", k=draw.randint(1, 60))) for _ in range(500))]
    library = Tokenizer.from_str(vocabulary)
    found = {r.doc_id: r for r in bpe.encode_documents(documents(spark, texts), vocabulary).collect()}
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        row = found[i + 1]
        assert np.frombuffer(row.ids, "<u4").tolist() == ids and row.n_tokens == len(ids)
        assert row.decoded_sha256 == hashlib.sha256(library.decode(ids, skip_special_tokens=False).encode()).hexdigest()


def test_decoding_gives_the_tokens_texts(spark, vocabulary):
    encoded = bpe.encode_documents(documents(spark, ["hello there", None]), vocabulary)
    found = {r.doc_id: r.text for r in bpe.decode_documents(encoded, vocabulary).collect()}
    assert found == {1: "hello</w> there</w>", 2: ""}


def test_toxic_stems_are_found_in_new_forms(spark):
    # "grumpf" is a made-up insult with changing endings.
    draw = random.Random(1)
    texts = [prose(i, 90) for i in range(240)]
    for i in range(0, 240, 3):
        words = texts[i].split()
        words[draw.randrange(90)] = "grumpf" + draw.choice(["", "a", "ik", "loti"])
        texts[i] = " ".join(words)
    docs = documents(spark, texts)
    labels = spark.createDataFrame([(i + 1, int(i % 3 == 0)) for i in range(160)] + [(161, None)], "doc_id long, toxic int")
    network = toxicity.fit_toxicity(docs, labels)
    found = {r.doc_id: r.score for r in toxicity.score_toxicity(docs.where("doc_id > 161"), network).collect()}
    right = sum((score >= toxicity.THRESHOLD) == ((i - 1) % 3 == 0) for i, score in found.items())
    assert right >= 0.9 * len(found)
    kept = toxicity.drop_toxic(docs, network)
    assert kept.columns == docs.columns and 130 <= kept.count() <= 190


def test_toxicity_of_odd_texts_and_without_labels(spark):
    docs = documents(spark, ODD_TEXTS)
    network = toxicity.fit_toxicity(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    found = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, network).collect()}
    assert len(found) == len(ODD_TEXTS) and found[1] == found[2] == found[3] == 0
    assert all(0 <= score < toxicity.THRESHOLD for score in found.values())


def test_targets_fill_up_to_their_caps():
    assert mixing.fill_targets([10, 100, 100], [5, 2, 1], 150) == pytest.approx([20, 260 / 3, 130 / 3])
    assert mixing.fill_targets([10, 10], [1, 1], 100) == [20, 20]
    assert mixing.fill_targets([], [], 0) == []


def test_mix_takes_each_sources_target(spark):
    texts = [prose(i, 5 + i % 40) for i in range(300)] + [None, ""]
    sources = [["a", "b", None][i % 3] for i in range(302)]
    docs = documents(spark, texts, source=sources)
    rows = mixing.mix_sources(docs).collect()
    again = {r.doc_id: r.taken for r in mixing.mix_sources(docs).collect()}
    assert len(rows) == 302 and {r.doc_id: r.taken for r in rows} == again
    for source in ("a", "b", None):
        own = [r for r in rows if r.source == source]
        assert sum(r.size for r in own) == own[0].source_size
        assert abs(sum(r.taken for r in own) - own[0].target) <= 1
        assert all(0 <= r.taken <= 2 * r.size for r in own)
    mix = mixing.repeat_documents(mixing.mix_sources(docs))
    assert sum(len(r.text.split()) for r in mix.collect()) == sum(r.taken for r in rows)


def test_language_model_counts_and_beats_frequencies(spark):
    # Words that follow each other in a fixed order, which frequencies alone can't see.
    texts = [" ".join(f"w{(i + j) % 20}" for j in range(80)) for i in range(60)] + ODD_TEXTS
    found = language_model.score_texts(documents(spark, texts), language_model.F.col("doc_id") % 5 != 0).collect()
    tokens = {i + 1: [*re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower()), "\n"] for i, t in enumerate(texts)}
    counts: dict = {}
    for i, words in tokens.items():
        for w in words if i % 5 else []:
            counts[w] = counts.get(w, 0) + 1
    total = sum(counts.values())
    for r in found:
        words = tokens[r.doc_id]
        base = sum(np.log10((counts.get(w, 0) + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in words)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(w in counts for w in words), total)
        assert r.base_score == pytest.approx(base)
    held_out = [r for r in found if r.doc_id % 5 == 0 and r.doc_id <= 60]
    assert sum(r.score for r in held_out) > sum(r.base_score for r in held_out) + 10


def test_suffix_automaton_against_all_substrings():
    draw = random.Random(3)
    for _ in range(60):
        texts = [draw.choices("abc", k=draw.randint(1, 9)) for _ in range(3)]
        index = licenses.NoticeIndex([("x", " ".join(t)) for t in texts], {"a b": "p", "c a b": "q"})
        passages = {tuple(t[i:j]) for t in [*texts, ["a", "b"], ["c", "a", "b"]] for i in range(len(t)) for j in range(i + 1, len(t) + 1)}
        words = draw.choices("abcd", k=30)
        for i, size, _ in index.matches([index.ids.get(w.encode(), 0) for w in words]):
            assert size == max(n for n in range(i + 2) if n == 0 or tuple(words[i - n + 1:i + 1]) in passages)
        places = sorted((i, label) for name, label in (("ab", "p"), ("cab", "q")) for i in range(30) if "".join(words).startswith(name, i))
        assert sorted(index.scan([w.encode() for w in words])[0]) == places


def test_creative_commons_licences_are_told_apart():
    index = licenses.NoticeIndex(licenses.NOTICES, licenses.PHRASES)
    names = {"": "", "-nc": "-NonCommercial", "-sa": "-ShareAlike", "-nd": "-NoDerivatives",
             "-nc-sa": "-NonCommercial-ShareAlike", "-nc-nd": "-NonCommercial-NoDerivatives"}
    for short, name in names.items():
        for version in ("4.0", "3.0"):
            for text in (f"licensed under CC BY{short} {version}", f"licensed under a Creative Commons Attribution{name} {version} International License"):
                assert {s["label"] for s in index.scan(licenses.words_of(text.encode()))[1]} == {f"cc-by{short}"}, text


def test_license_notices_and_phrases(spark):
    edited = "Redistribution and use in source or binary forms, with or without changes or modification, are permitted provided that the following conditions are met:"
    texts = ["Under the MIT\nLicense, not the mit-license", "Licensed under CC BY-NC 4.0.", edited + " " + licenses.NOTICES[6][1][180:], *ODD_TEXTS]
    found = {r.doc_id: r for r in licenses.scan_licenses(documents(spark, texts)).collect()}
    assert [(p.first_word, p.label) for p in found[1].phrases] == [(2, "mit"), (6, "mit")]
    assert [s.label for s in found[2].spans] == ["cc-by-nc"] and not found[2].phrases
    assert {s.label for s in found[3].spans} == {"bsd"}
    assert all(not found[i].phrases and not found[i].spans for i in range(4, 4 + len(ODD_TEXTS)))


def test_toxicity_scoring_computes_few_new_words_at_once(monkeypatch):
    sizes, plain = [], toxicity.word_features
    monkeypatch.setattr(toxicity, "word_features", lambda words: sizes.append(len(words)) or plain(words))
    text = " ".join(f"word{i}" for i in range(50_000))
    network = toxicity.Network.start()
    whole = network.score_texts([text, "word7 word9"])
    assert sum(sizes) >= 50_000 and max(sizes) <= toxicity.VOCABULARY_BLOCK
    assert np.allclose(whole, [toxicity.Network(network.weights).score_texts([t])[0] for t in (text, "word7 word9")], atol=1e-5)


def test_context_scores_are_plain_softmaxes():
    draw = np.random.default_rng(1)
    lm, table = language_model, lambda *shape: draw.standard_normal(shape).astype(np.float32)
    model = lm.Model({b"a": 0, b"b": 40}, table(lm.CLASSES), table(lm.HEAD_CLASSES, lm.MEMBERS), table(lm.CLASS_ROWS, lm.CLASSES), table(lm.WORD_ROWS, lm.MEMBERS))
    contexts, sizes = draw.integers(0, lm.START, 700), np.array([1, 2, 697])
    rows, classes = lm.features(contexts, sizes), lm.classes_of(contexts)

    def chance(logits, target):
        return float(logits[target] - np.log(np.exp(logits.astype(float)).sum()))

    want = []
    for i, (context, own) in enumerate(zip(contexts, classes, strict=True)):
        want.append(chance(model.class_weights[rows[:, i]].sum(axis=0) + model.class_bias, own))
        if context < lm.HEAD_WORDS:
            want[-1] += chance(model.word_weights[lm._word_rows(rows[:, i], own)].sum(axis=0) + model.word_bias[own], context % lm.MEMBERS)
    assert np.allclose(lm.context_scores(model, contexts, sizes), want, atol=1e-4)

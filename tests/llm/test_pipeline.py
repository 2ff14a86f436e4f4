"""The corpus pipeline on a small made-up corpus, and every operator on empty tables."""

import os

import pytest
from rows import SCHEMA, documents, prose

import corpus_pipeline
from hublink.llm import embeddings, hamming_search, language_model, languages, licenses, mixing, repeats, simhash, toxicity

VECTORS = "vec_id long, embedding array<float>"


def test_pipeline_drops_copies_and_encodes_the_rest(spark, scratch_dir):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    texts = [prose(i, 150) for i in range(40)]
    documents(spark, [*texts, *texts[:10]], source=["a", "b"] * 25).write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    found = corpus_pipeline.run(spark, scratch_dir).collect()
    assert {r.doc_id for r in found} <= set(range(1, 41)) and all(r.n_tokens > 0 for r in found)


def test_pipeline_cuts_short_words_from_fifty_one_on(spark, scratch_dir):
    short, kept = prose(1, 51, "a i o"), prose(2, 50, "a i o")
    assert len(short) < 300
    docs = documents(spark, [f"{prose(10 + i, 60)} {short} {prose(20 + i, 60)} {kept} {prose(30 + i, 60)}" for i in range(3)])
    texts = [r.text for r in corpus_pipeline.cut_repeats(spark, docs, scratch_dir).orderBy("doc_id").collect()]
    assert [short in t for t in texts] == [True, False, False] and all(kept in t for t in texts)


@pytest.mark.parametrize("run", [
    lambda d, v: languages.identify_languages(d, languages.fit_profiles(d)),
    lambda d, v: toxicity.drop_toxic(d, toxicity.fit_toxicity(d, d.selectExpr("doc_id", "1 as toxic"))),
    lambda d, v: mixing.repeat_documents(mixing.mix_sources(d)),
    lambda d, v: language_model.score_texts(d, d.doc_id > 0),
    lambda d, v: licenses.scan_licenses(d),
    lambda d, v: simhash.keep_one_per_group(d),
    lambda d, v: repeats.rewrite_without_repeats(d),
    lambda d, v: embeddings.near_duplicate_vectors(v),
    lambda d, v: hamming_search.nearest_codes(hamming_search.binary_codes(v), hamming_search.F.lit(True)),
])
def test_empty_tables_give_empty_results(spark, run):
    assert run(spark.createDataFrame([], SCHEMA), spark.createDataFrame([], VECTORS)).count() == 0

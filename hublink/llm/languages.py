"""Language identification by rank-order profiles of character n-grams.

Each language is described by its most frequent n-grams in order of frequency (Cavnar and Trenkle,
"N-Gram-Based Text Categorization", 1994).  A document gets the same kind of profile, and the
language whose ranks lie closest, by the sum of out-of-place distances, is its prediction.
"""

from __future__ import annotations

import functools
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hublink.llm.common import id_bucket, read_table, spread_sample, text_slices

UNDETERMINED = "und"
PROFILE_SIZE = 400
# Training texts per language; profiles of frequent n-grams are stable well below this.
TRAINING_ROWS = 4_000
BOUNDARY = 0x20
# A code point needs 21 bits, so up to three of them fit one 64-bit n-gram code.
CODE_BITS = 21


@dataclass(frozen=True)
class Profiles:
    """``ranks[i, j]``: rank of n-gram ``grams[j]`` in language ``i``; the last column is for unknown n-grams."""

    languages: list[str]
    grams: np.ndarray
    ranks: np.ndarray


@functools.cache
def _letters() -> np.ndarray:
    """For each code point, the lower-case letter it stands for, or the word boundary."""
    table = np.full(0x110000, BOUNDARY, dtype=np.int64)
    for code in range(0x110000):
        char = chr(code)
        if char.isalpha():
            lower = char.lower()
            table[code] = ord(lower) if len(lower) == 1 else code
    return table


def _gram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of one to three characters in code order, and their counts."""
    raw = np.frombuffer(f" {text} ".encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    codes = _letters()[raw]
    inside = codes != BOUNDARY
    keep = inside.copy()
    keep[1:] |= inside[:-1]
    keep[0] = True
    codes = codes[keep]
    inside = codes != BOUNDARY
    pairs = (codes[:-1] << CODE_BITS) | codes[1:]
    triples = ((pairs[:-1] << CODE_BITS) | codes[2:])[inside[1:-1]]
    grams = np.sort(np.concatenate([codes[inside], pairs, triples]))
    if not inside.any():
        return grams[:0], grams[:0]
    starts = np.flatnonzero(np.concatenate([[True], grams[1:] != grams[:-1]]))
    return grams[starts], np.diff(np.append(starts, len(grams)))


def _profile(text: str, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``size`` most frequent n-grams and their ranks; equal counts share their mean rank."""
    grams, counts = _gram_counts(text)
    order = np.argsort(-counts, kind="stable")[:size]
    falling = -counts[order]
    ranks = (np.searchsorted(falling, falling, "left") + np.searchsorted(falling, falling, "right") - 1) / 2
    return grams[order], ranks


def classify(text: str | None, profiles: Profiles) -> tuple[str, float]:
    """The closest language, and how far it leads the next one (0: a tie, 1: a perfect match).

    Ties go to the first language in alphabetical order; a text without a letter is undetermined.
    """
    size = profiles.ranks.shape[1] - 1
    grams, ranks = _profile(text or "", PROFILE_SIZE)
    if not len(grams) or not profiles.languages:
        return UNDETERMINED, 0.0
    at = np.minimum(np.searchsorted(profiles.grams, grams), size - 1)
    at[profiles.grams[at] != grams] = size
    distance = np.minimum(np.abs(profiles.ranks[:, at] - ranks), PROFILE_SIZE).sum(axis=1)
    best = int(distance.argmin())
    others = np.delete(distance, best)
    rival = others.min() if len(others) else float(PROFILE_SIZE * len(grams))
    return profiles.languages[best], float(1 - distance[best] / rival) if rival > 0 else 0.0


def fit_profiles(docs: DataFrame, rows_per_language: int = TRAINING_ROWS) -> Profiles:
    """Learn a profile for each non-null ``lang`` of ``docs`` (``doc_id``, ``text``, ``lang``).

    At most about ``rows_per_language`` texts of each language are read, chosen by a hash of
    their id.  N-grams are counted in the tasks and summed by Spark; only the top of each
    profile reaches the driver.
    """
    labelled = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("doc_id", "text", "lang")
    available = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    chosen = F.lit(False)
    for lang, count in available.items():
        chosen |= (F.col("lang") == lang) & spread_sample(rows_per_language, count, "doc_id")

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            found: dict[str, list] = {}
            for lang, text in zip(part["lang"].to_pylist(), part["text"].to_pylist(), strict=True):
                found.setdefault(lang, []).append(text)
            for lang, texts in found.items():
                grams, counts = _gram_counts(" ".join(texts))
                yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * len(grams), pa.string()),
                                                  "gram": grams, "n": counts.astype(np.int64)})

    counts = (labelled.where(chosen).mapInArrow(count, "lang string, gram long, n long")
              .groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    first = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    top = (counts.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= PROFILE_SIZE)
           .select("lang", "gram", "rank").collect())
    languages = sorted({r["lang"] for r in top})
    grams = np.unique(np.array([r["gram"] for r in top], dtype=np.int64))
    ranks = np.full((len(languages), len(grams) + 1), 2.0 * PROFILE_SIZE)
    for r in top:
        ranks[languages.index(r["lang"]), np.searchsorted(grams, r["gram"])] = r["rank"] - 1
    return Profiles(languages, grams, ranks)


def identify_languages(docs: DataFrame, profiles: Profiles) -> DataFrame:
    """``(doc_id, lang_pred, score)`` for each row of ``docs``, read from the whole text.

    Null texts, and texts without a letter, are ``und`` with score 0.  Repeated rows each get a row.
    """
    shared = docs.sparkSession.sparkContext.broadcast(profiles)

    def predict(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            found = [classify(text, shared.value) for text in part["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())],
                ["doc_id", "lang_pred", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(predict, f"doc_id {kind}, lang_pred string, score double")


def run_language_id(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of every document; a quarter of the ids is held out of training."""
    docs = read_table(spark, folder, "documents")
    held_out = id_bucket("doc_id", 4) == 2
    profiles = fit_profiles(docs.where(~held_out))
    return identify_languages(docs, profiles).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")

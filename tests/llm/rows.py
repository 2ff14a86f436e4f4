"""Small corpora that the tests make up."""

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, size long"


def documents(spark: SparkSession, texts: list, **columns) -> DataFrame:
    """One row per text with ids from 1, and extra columns whose names operators use themselves."""
    rows = []
    for i, text in enumerate(texts):
        row = {"doc_id": i + 1, "text": text, "lang": None, "source": None, "n_chars": len(text or ""), "score": "extra", "size": -1}
        rows.append(tuple((row | {k: v[i] for k, v in columns.items()}).values()))
    return spark.createDataFrame(rows, SCHEMA)


def prose(seed: int, words: int, syllables: str = "ba de ki lo mu ra se ti vo zu") -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices(syllables.split(), k=draw.randint(1, 4))) for _ in range(words))


ODD_TEXTS = [None, "", " \t\n", "a", "!!!", "é" * 3, "same text here", "same text here", "x" * 70_000]

"""Mix document sources to target weights by capped water-filling.

Each source's share of the mix follows its weight, but no source is repeated more than a maximum number
of times.  What a capped source cannot supply is shared out again by weight among the others, until
every target is feasible.  A target of 1.4 times a source's size takes each document once, and then a
seeded random choice of documents again, until the target is met; the last one is taken in part.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hublink.llm.common import materialize, read_table

WEIGHTS = (5.0, 2.0, 1.0)
SHARE = 1.5
MAX_EPOCHS = 2.0
SEED = 42
# Documents whose order is settled in one group; a source of any size is many such groups.
GROUP_ROWS = 4096
WORD = r"[^\x20\x09-\x0D]+"
MIX_COLUMNS = ("size", "source_size", "target", "taken")


def fill_targets(sizes: Sequence[int], weights: Sequence[float], total: float, max_epochs: float = MAX_EPOCHS) -> list[float]:
    """Split ``total`` by weight with each part at most ``max_epochs`` times its size.

    If the caps together hold less than ``total``, every part is at its cap.
    """
    targets, open_parts, left = [0.0] * len(sizes), list(range(len(sizes))), float(total)
    while open_parts:
        weight = sum(weights[i] for i in open_parts)
        level = left / weight if weight > 0 else 0.0
        full = [i for i in open_parts if weights[i] * level >= max_epochs * sizes[i]]
        if not full:
            for i in open_parts:
                targets[i] = weights[i] * level
            break
        for i in full:
            targets[i] = max_epochs * sizes[i]
            left = max(0.0, left - targets[i])
        open_parts = [i for i in open_parts if i not in full]
    return targets


def word_count(text: str = "text") -> Column:
    """Words of a text, cut at ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def mix_sources(docs: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE,
                max_epochs: float = MAX_EPOCHS, seed: int = SEED) -> DataFrame:
    """Add to each document how many words of it a mix takes.

    ``weights`` repeat over the sources in code-point order, the null source last.  The mix holds
    ``share`` times all words.  New columns: ``size`` (words), ``source_size``, ``target`` (both of the
    source) and ``taken`` (words taken, repeats counted); columns of the same names are replaced.
    Texts without words, and null texts, have size 0 and are never taken.  The driver holds one number
    per source, as it does the weights.
    """
    groups = max(1, math.ceil(docs.count() / GROUP_ROWS))
    draw = F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text"), F.lit(1 << 40))
    drawn = (docs.drop(*MIX_COLUMNS).withColumn("size", word_count()).withColumn("_draw", draw)
             .withColumn("_group", F.floor(F.col("_draw") * groups / F.lit(1 << 40))))
    by_group = materialize(drawn.groupBy(F.col("source").alias("_mix_source"), F.col("_group").alias("_mix_group"))
                           .agg(F.sum("size").alias("_words")), "mix-groups")
    sources = sorted(by_group.groupBy("_mix_source").agg(F.sum("_words")).collect(),
                     key=lambda r: (r[0] is None, (r[0] or "").encode()))
    sizes = [size for _, size in sources]
    targets = fill_targets(sizes, [w for w, _ in zip(cycle(weights), sources)], share * sum(sizes), max_epochs)
    plan = docs.sparkSession.createDataFrame(
        [(name, size, t) for (name, size), t in zip(sources, targets, strict=True)], "_planned string, source_size long, target double")

    earlier = Window.partitionBy("_mix_source").orderBy("_mix_group").rowsBetween(Window.unboundedPreceding, -1)
    starts = by_group.withColumn("_before", F.coalesce(F.sum("_words").over(earlier), F.lit(0))).drop("_words")
    starts = starts.join(plan, F.col("_mix_source").eqNullSafe(F.col("_planned"))).drop("_planned")
    inside = Window.partitionBy("source", "_group").orderBy("_draw", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = (drawn.withColumn("_inside", F.coalesce(F.sum("size").over(inside), F.lit(0)))
              .join(starts, F.col("source").eqNullSafe(F.col("_mix_source")) & (F.col("_group") == F.col("_mix_group"))))
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    rest = F.round(F.col("target") - epochs * F.col("source_size")).cast("long")
    again = F.greatest(F.lit(0), F.least(F.col("size"), rest - F.col("_before") - F.col("_inside")))
    return (placed.withColumn("taken", (epochs * F.col("size") + again).cast("long"))
            .select(*[c for c in docs.columns if c not in MIX_COLUMNS], *MIX_COLUMNS))


def repeat_documents(mixed: DataFrame) -> DataFrame:
    """The mix itself: each document as often as it is taken, the part of a last repetition as its first words."""
    whole = F.when(F.col("size") > 0, F.floor(F.col("taken") / F.col("size"))).otherwise(0).cast("int")
    part = (F.col("taken") - whole * F.col("size")).cast("int")
    words = F.regexp_extract_all("text", F.lit(r"[\x20\x09-\x0D]*" + WORD), F.lit(0))
    last = F.when(part > 0, F.array(F.array_join(F.slice(words, 1, part), ""))).otherwise(F.array().cast("array<string>"))
    texts = F.concat(F.array_repeat("text", whole), last)
    columns = [F.explode(texts).alias("text") if c == "text" else F.col(c) for c in mixed.columns if c not in MIX_COLUMNS]
    return mixed.where("taken > 0").select(*columns)


def run_source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of all documents takes from each, with its source's size and target."""
    return mix_sources(read_table(spark, folder, "documents")).select("doc_id", *MIX_COLUMNS)

"""How text filters interact: what each removes, after any others, in every order they could run in.

A document's failures are a bit mask, so the corpus shrinks to one count per mask.  A recursive query then
extends every prefix of filters by each filter it lacks and carries the bits applied so far.  Each level
joins the masks' counts and gives the figures of that step, for all orders that begin alike at once.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hublink.llm.common import materialize, read_table
from hublink.operators.skew import join_per_key

MIN_WORDS = 200
MIN_DISTINCT_PERCENT = 50
MAX_CAPITAL_PERCENT = 3
SYMBOLS = r"[#$%&*|]"
WORD = r"[^\x20\x09-\x0D]+"


def text_failures() -> dict[str, Column]:
    """Filters on ``text`` and its ``words``: A few words, B repeated words, C many capitals, D symbols."""
    return {
        "A": F.size("words") < MIN_WORDS,
        "B": 100 * F.size(F.array_distinct("words")) < MIN_DISTINCT_PERCENT * F.size("words"),
        "C": 100 * F.length(F.regexp_replace("text", "[^A-Z]+", "")) > MAX_CAPITAL_PERCENT * F.length("text"),
        "D": F.col("text").rlike(SYMBOLS),
    }


def mark_failures(docs: DataFrame, filters: Mapping[str, Column], copies: str | None = None) -> DataFrame:
    """``(doc_id, part, mask)``: the language of each row, or an empty text, and a bit for each filter that it fails.

    The first filter has the lowest bit.  Filters see a null text as an empty one.  ``copies`` names one more,
    which any text fails that a row with a smaller ``doc_id`` has too, whether or not other filters remove that row.
    """
    texts = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), F.coalesce("text", F.lit("")).alias("text"))
    # Words are a column of their own, so that they are cut once for all filters.
    worded = texts.withColumn("words", F.regexp_extract_all("text", F.lit(WORD), F.lit(0)))
    mask = sum((failed.cast("int") * (1 << i) for i, failed in enumerate(filters.values())), F.lit(0))
    if copies is None:
        return worded.select("doc_id", "part", mask.alias("mask"))
    marked = materialize(worded.select("doc_id", "part", mask.alias("mask"), F.unhex(F.sha2("text", 256)).alias("digest")), "filter-masks")
    first = marked.groupBy("digest").agg(F.min("doc_id").alias("first_id"))
    repeated = (F.col("doc_id") > F.col("first_id")).cast("int") * (1 << len(filters))
    return join_per_key(marked, first, "digest").select("doc_id", "part", (F.col("mask") + repeated).alias("mask"))


def count_masks(marked: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per ``part`` with its ``cells``: documents, good ones and toxic ones for each mask that occurs.

    ``labels`` has ``doc_id``, ``quality`` and ``toxic``; a document is good or toxic if any of its rows says so.
    """
    known = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    counts = (marked.join(known, "doc_id", "left").groupBy("part", "mask")
              .agg(F.count("*").alias("docs"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic")))
    return counts.groupBy("part").agg(F.collect_list(F.struct("mask", "docs", "good", "toxic")).alias("cells"))


def _total(count: str, condition: str) -> str:
    return f"aggregate(cells, 0L, (n, c) -> n + if({condition}, c.{count}, 0L))"


STEPS_SQL = f"""
WITH RECURSIVE steps AS (
  SELECT part, '' AS prefix, 0 AS step, 0 AS applied, '' AS filter, 0L AS kept, 0L AS removed, 0L AS redundant,
         0L AS unique_fails, 0L AS good_lost, 0L AS toxic_lost
  FROM {{cells}}
  UNION ALL
  SELECT part, concat(prefix, letter), step + 1, applied | bit, letter,
         {_total("docs", "c.mask & (applied | bit) = 0")},
         {_total("docs", "c.mask & bit != 0 AND c.mask & applied = 0")},
         {_total("docs", "c.mask & bit != 0 AND c.mask & applied != 0")},
         {_total("docs", "c.mask = bit")},
         {_total("good", "c.mask & bit != 0 AND c.mask & applied = 0")},
         {_total("toxic", "c.mask & bit != 0 AND c.mask & applied = 0")}
  FROM steps JOIN {{unused}} USING (applied) JOIN {{cells}} USING (part)
)
SELECT * FROM steps WHERE step > 0 LIMIT ALL
"""

ORDERS_SQL = """
WITH orders AS (
  SELECT part, prefix AS filter_order, explode(sequence(1, step)) AS step FROM {steps} WHERE step = {length}
)
SELECT part, filter_order, step, kept, removed, redundant, unique_fails, good_lost, toxic_lost,
       sum(removed) OVER (PARTITION BY part, filter) AS shapley
FROM (SELECT *, left(filter_order, step) AS prefix FROM orders) JOIN {steps} USING (part, prefix, step)
"""


def audit_orders(cells: DataFrame, filters: str) -> DataFrame:
    """The figures of every step of every order of ``filters``, one letter each, for each part of ``count_masks``.

    ``kept`` is left after the step, ``removed`` goes in it, ``redundant`` fails its filter but went earlier,
    ``unique_fails`` fails no other filter.  ``good_lost`` and ``toxic_lost`` are labelled documents among the
    removed, and ``shapley`` is what the step's filter removes in all orders together.  Without documents
    there are no parts, and no rows.
    """
    spark = cells.sparkSession
    unused = [(applied, letter, 1 << i) for applied in range(1 << len(filters)) for i, letter in enumerate(filters) if not applied >> i & 1]
    steps = materialize(spark.sql(STEPS_SQL, cells=materialize(cells, "mask-counts"),
                                  unused=spark.createDataFrame(unused, "applied int, letter string, bit int")), "filter-steps")
    return spark.sql(ORDERS_SQL, steps=steps, length=len(filters))


def run_filter_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Five quality filters in all 120 orders, per language."""
    marked = mark_failures(read_table(spark, folder, "documents"), text_failures(), copies="E")
    return audit_orders(count_masks(marked, read_table(spark, folder, "labels")), "ABCDE")

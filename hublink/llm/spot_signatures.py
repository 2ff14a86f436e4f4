"""Fingerprints of documents from the words that follow common ones.

Function words are spread all over natural text and hardly anywhere in menus, tables and addresses.  Each one is
an anchor, and the content words after it form a chain; a text's set of chains is its fingerprint (Theobald,
Siddharth and Paepcke, "SpotSigs", SIGIR 2008).  Edits change only the chains around them.

Two sets can't be more alike than the shorter is long against the longer.  So sets belong to partitions by
length, and only those of the same or neighbouring partitions are compared.

Everything here is a built-in Spark expression.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Common words of English, German, Spanish and French.
COMMON_WORDS = """
a an and are as at be but by for from had has have he her his i in is it not of on or she that the they this to was we were which with you
aber als auch auf aus bei das dem den der des die ein eine einen er es für ich im ist mit nach nicht sich sie sind und von war wie wird zu
al como con de del el en era es está la las lo los más no o para pero por que se sin su sus un una y
au aux avec ce ces dans de des du elle en est et il ils je la le les mais ne nous on ou par pas pour qui sur un une vous
""".split()
CHAIN_WORDS = 2
# Words after an anchor among which its content words are looked for.
REACH = 8
# Likeness below this counts as none.
LEAST_LIKENESS = 0.01


def signatures(words: str, chain_words: int = CHAIN_WORDS) -> Column:
    """The distinct chains in a column of lower-case ``words``, the first one empty, as sorted 32-bit hashes."""
    # The empty word before the first one is an anchor too, so that every text has a chain.
    common = ["", *sorted(set(COMMON_WORDS))]

    def chain(word: Column, at: Column) -> Column:
        content = F.filter(F.slice(words, at + 2, F.lit(REACH)), lambda w: ~w.isin(common))
        return F.when(word.isin(common), F.hash(word, F.slice(content, 1, chain_words)))

    return F.sort_array(F.array_distinct(F.array_compact(F.transform(words, chain))))


def with_signatures(docs: DataFrame, text: str = "text", signatures_column: str = "signatures") -> DataFrame:
    """``docs`` with the signature set of ``text``; a column of that name is replaced.

    Words are runs of letters and digits, in lower case.  Texts without any, null ones included, all have
    the same set of one signature.
    """
    spaced = F.regexp_replace(F.concat(F.lit(" "), F.lower(F.coalesce(text, F.lit("")))), r"[^\p{L}\p{N}]+", " ")
    # Words are a column of their own, so that they are cut once and not for each anchor.
    return (docs.withColumn("_words", F.split(F.rtrim(spaced), " "))
            .withColumn(signatures_column, signatures("_words")).drop("_words"))


def fingerprint(signatures: str) -> Column:
    """A short name of a signature set: equal sets have equal ones."""
    return F.md5(F.array_join(F.col(signatures).cast("array<string>"), " "))


def likeness(left: str, right: str, least: float = LEAST_LIKENESS) -> Column:
    """Jaccard similarity of two signature sets, or 0 if it is below ``least``.

    Sets that are ``least`` alike lie in the same or in neighbouring length partitions; others aren't compared.
    """
    sizes = F.size(left), F.size(right)
    a, b = (F.floor(F.log(size) / -math.log(least)) for size in sizes)
    shared = F.size(F.array_intersect(left, right))
    found = shared / (sizes[0] + sizes[1] - shared)
    near = (F.abs(a - b) <= 1) & (F.least(*sizes) >= least * F.greatest(*sizes))
    return F.when(near & (found >= least), found).otherwise(0.0)

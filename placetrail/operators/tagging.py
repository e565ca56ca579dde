"""Tagging texts with the keywords they contain.

A keyword matches a text when it occurs in it as an exact substring: case matters,
nothing is trimmed, and there is no tokenising (Thai has no spaces between words).
A short keyword list is broadcast, after its size is checked, and tested against
every text; a long one is matched by an equi-join of one n-gram of each keyword
with the character n-grams of the texts, then checked in full. That n-gram is the
one that the fewest keywords have in common, as many names begin or end alike.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placetrail.session import keep

# Keyword lists up to this many entries are broadcast and tested against every text
# (cost: texts x keywords substring tests); longer lists take the n-gram join.
BROADCAST_KEYWORDS = 256
# Characters of a keyword used as the join key for long lists; shorter keywords are used whole.
GRAM = 6
PIECE = 64
# Join keys of lists up to this many entries are broadcast, so that the texts' n-grams are not shuffled.
BROADCAST_GRAMS = 1_000_000


def rarest_grams(keywords: DataFrame) -> DataFrame:
    """(keyword, g): of each keyword's n-grams, the one that the fewest keywords contain."""
    starts = F.sequence(F.lit(1), F.greatest(F.length("keyword") - GRAM + 1, F.lit(1)))
    grams = keywords.select("keyword", F.explode(starts).alias("i")).select("keyword", F.expr(f"substring(keyword, i, {GRAM})").alias("g"))
    shared = grams.groupBy("g").agg(F.count(F.lit(1)).alias("n"))
    return grams.join(shared, "g").groupBy("keyword").agg(F.min(F.struct("n", "g")).getField("g").alias("g"))


def candidate_pairs(texts: DataFrame, keywords: DataFrame, id_col: str) -> DataFrame:
    """(id, keyword) for every text that has the keyword's rarest n-gram; all matches are among them."""
    keys = keep(rarest_grams(keywords))
    lengths = [row["n"] for row in keys.select(F.length("g").alias("n")).distinct().collect()]  # GRAM at most
    if not lengths:
        return texts.crossJoin(keys).select(id_col, "keyword")
    if keys.count() <= BROADCAST_GRAMS:
        keys = F.broadcast(keys)
    # A character's place is found by counting from the start, so long texts are cut into overlapping pieces first.
    pieces = texts.select(id_col, "text", F.explode(F.sequence(F.lit(1), F.greatest(F.length("text"), F.lit(1)), F.lit(PIECE))).alias("at"))
    pieces = pieces.select(id_col, F.expr(f"substring(text, at, {PIECE + GRAM - 1})").alias("piece"))
    starts = pieces.select(id_col, "piece", F.explode(F.sequence(F.lit(1), F.lit(PIECE))).alias("i")).where("i <= length(piece)")
    grams = starts.select(id_col, F.explode(F.array(*[F.expr(f"substring(piece, i, {n})") for n in lengths])).alias("g"))
    return grams.join(keys, "g").select(id_col, "keyword").distinct()


def _gram_join(texts: DataFrame, keywords: DataFrame, id_col: str) -> DataFrame:
    candidates = candidate_pairs(texts, keywords, id_col)
    return candidates.join(texts, id_col).where(F.col("text").contains(F.col("keyword"))).select(id_col, "keyword").distinct()


def tag_by_keyword(texts: DataFrame, keywords: DataFrame, id_col: str = "id",
                   broadcast_keywords: int = BROADCAST_KEYWORDS) -> DataFrame:
    """(id, keyword) for every text that contains a keyword; empty keywords are never used."""
    kw = keywords.select("keyword").where(F.col("keyword").isNotNull() & (F.length("keyword") > 0)).distinct()
    t = texts.select(id_col, "text").where(F.col("text").isNotNull())
    if kw.count() <= broadcast_keywords:
        return t.join(F.broadcast(kw), F.col("text").contains(F.col("keyword"))).select(id_col, "keyword").distinct()
    return _gram_join(t, kw, id_col)


def count_containing(texts: DataFrame, keywords: DataFrame, id_col: str = "id") -> DataFrame:
    """(keyword, n): how many distinct texts contain each keyword; 0 when none."""
    tags = tag_by_keyword(texts, keywords, id_col)
    counts = tags.groupBy("keyword").agg(F.countDistinct(id_col).alias("n"))
    kw = keywords.select("keyword").where(F.col("keyword").isNotNull() & (F.length("keyword") > 0)).distinct()
    return kw.join(counts, "keyword", "left").select("keyword", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"))

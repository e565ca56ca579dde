"""Keyword lookups in a gazetteer, which stands in for a geocoding service.

A keyword matches an entry when the entry's name or one of its aliases, trimmed and
lower-cased, equals the trimmed, lower-cased keyword. Keywords with no such entry may
instead be completed: entries of one country whose name starts with the keyword.
Only entries with a point take part. All lookups are equi-joins; completion joins whole
keywords with the beginnings of names, of the lengths that occur among the keywords.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placetrail.functions.text import is_blank, normalized
from placetrail.session import keep


def _with_point(gazetteer: DataFrame) -> DataFrame:
    return gazetteer.where(F.col("lat").isNotNull() & F.col("lng").isNotNull())


def name_keys(gazetteer: DataFrame) -> DataFrame:
    """(gaz_id, rank, lat, lng, key): one row per distinct normalised name or alias."""
    names = F.concat(F.array(F.col("name")), F.coalesce(F.col("aliases"), F.array().cast("array<string>")))
    return (
        _with_point(gazetteer)
        .select("gaz_id", "rank", "lat", "lng", F.explode(names).alias("n"))
        .select("gaz_id", "rank", "lat", "lng", normalized(F.col("n")).alias("key"))
        .where(F.col("key").isNotNull() & (F.col("key") != ""))
        .dropDuplicates(["gaz_id", "key"])
    )


def keyword_matches(keywords: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """(keyword, gaz_id, rank, lat, lng) for every entry whose name or alias matches the keyword."""
    kw = keywords.select("keyword").where(~is_blank(F.col("keyword"))).distinct()
    kw = kw.withColumn("key", normalized(F.col("keyword")))
    return kw.join(name_keys(gazetteer), "key").select("keyword", "gaz_id", "rank", "lat", "lng").dropDuplicates(
        ["keyword", "gaz_id"]
    )


def completions(keywords: DataFrame, gazetteer: DataFrame, country: str = "TH") -> DataFrame:
    """(keyword, gaz_id, name, rank, lat, lng) for entries of ``country`` whose normalised name
    starts with the normalised keyword."""
    kw = keywords.select("keyword").where(~is_blank(F.col("keyword"))).distinct()
    kw = kw.withColumn("key", normalized(F.col("keyword")))
    # As many as the longest keyword has characters, at most.
    lengths = [row["n"] for row in kw.select(F.length("key").alias("n")).distinct().collect()]
    entries = _with_point(gazetteer).where(F.col("country") == country).withColumn("nkey", normalized(F.col("name")))
    fitting = F.filter(F.array(*map(F.lit, lengths)).cast("array<int>"), lambda n: n <= F.length("nkey"))
    starts = entries.select("gaz_id", "name", "rank", "lat", "lng", "nkey", F.explode(fitting).alias("n"))
    starts = starts.withColumn("key", F.substring("nkey", F.lit(1), F.col("n")))
    return kw.join(starts, "key").select("keyword", "gaz_id", "name", "rank", "lat", "lng")


def best_entry(rows: DataFrame, keep: list[str]) -> DataFrame:
    """One row per keyword: the entry with the lowest rank, then the lowest gaz_id."""
    w = F.min(F.struct("rank", "gaz_id", *[c for c in keep if c not in ("rank", "gaz_id")])).alias("_w")
    return rows.groupBy("keyword").agg(w).select(
        "keyword", *[F.col("_w").getField(c).alias(c) for c in ["rank", "gaz_id"] + [c for c in keep if c not in ("rank", "gaz_id")]]
    )


def keyword_candidates(keywords: DataFrame, gazetteer: DataFrame, country: str = "TH") -> DataFrame:
    """What each keyword without a point resolves to.

    One row per distinct keyword that has any candidate: the proposed point (``plat``,
    ``plng``, the best-ranked candidate), the probes (every matching entry, or only the
    chosen completion when nothing matches exactly) and ``via`` ('exact' or 'completion').
    """
    exact = keep(keyword_matches(keywords, gazetteer))
    exact_best = best_entry(exact, ["lat", "lng"])
    exact_probes = exact.groupBy("keyword").agg(F.collect_set(F.struct("lat", "lng")).alias("probes"))
    via_exact = exact_best.join(exact_probes, "keyword").select(
        "keyword", F.col("gaz_id"), F.col("lat").alias("plat"), F.col("lng").alias("plng"), "probes",
        F.lit("exact").alias("via"),
    )
    missing = keywords.select("keyword").join(exact.select("keyword"), "keyword", "left_anti")
    comp = best_entry(completions(missing, gazetteer, country), ["lat", "lng"])
    via_comp = comp.select(
        "keyword", "gaz_id", F.col("lat").alias("plat"), F.col("lng").alias("plng"),
        F.array(F.struct("lat", "lng")).alias("probes"), F.lit("completion").alias("via"),
    )
    return via_exact.unionByName(via_comp)

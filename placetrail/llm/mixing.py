"""Mixing sources to target weights by Poisson replication.

Each document gets a random number of copies whose mean is its source's repetition rate, so
every source reaches its share of the mixture without any count over single documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placetrail.llm.tables import small_side
from placetrail.session import keep

# A draw is inverted from a table of this distribution's terms; higher rates sum up several draws.
HIGHEST_MEAN = 16
TERMS = 80


def repetition_rates(docs: DataFrame, weights: dict[str, float] | None = None, temperature: float = 0.7,
                     scale: float = 1.0) -> DataFrame:
    """The mean number of copies for each source: ``source`` and ``rate``.

    ``weights`` gives each source's share of the mixture by characters (normalised here; sources
    left out get nothing). Without weights, shares follow the source's size to the power
    ``temperature``, which lifts small sources. The mixture has ``scale`` times the characters
    of the input. A null source counts as the empty name.
    """
    source = F.coalesce(F.col("source").cast("string"), F.lit(""))
    size = F.coalesce(F.length("text"), F.lit(0)).cast("double") + 1  # an empty text still takes a place
    sizes = docs.select(source.alias("source"), size.alias("size")).groupBy("source").agg(F.sum("size").alias("size"))
    if weights is None:
        sizes = sizes.withColumn("weight", F.pow("size", F.lit(float(temperature))))
    else:
        given = F.map_from_arrays(F.array(*map(F.lit, weights)), F.array(*[F.lit(float(w)) for w in weights.values()]))
        sizes = sizes.withColumn("weight", F.coalesce(F.try_element_at(given, F.col("source")), F.lit(0.0)))
    sizes = keep(sizes)
    total = sizes.agg(F.sum("size").alias("size"), F.sum("weight").alias("weight")).first()
    if not total["weight"]:
        return sizes.select("source", F.lit(0.0).alias("rate"))
    return sizes.select("source", (F.col("weight") / total["weight"] * total["size"] * scale / F.col("size")).alias("rate"))


def mix_sources(docs: DataFrame, weights: dict[str, float] | None = None, temperature: float = 0.7,
                scale: float = 1.0, seed: int = 0) -> DataFrame:
    """The mixture: every document as often as a Poisson draw with its source's rate says, shuffled.

    Returns the input's columns and ``copy`` (1, 2, ...; an input column of that name is
    replaced). Draws and order depend on the seed, id and text alone, so a rerun gives the same
    mixture in the same order, and equal rows get equal numbers of copies. Null texts and ids
    are mixed like any others.
    """
    rates = repetition_rates(docs, weights, temperature, scale)
    plan = rates.withColumn("draws", F.ceil(F.col("rate") / HIGHEST_MEAN).cast("int")) \
        .withColumn("mean", F.col("rate") / F.greatest("draws", F.lit(1))) \
        .select("source", "draws", F.expr(f"""
            aggregate(sequence(1, {TERMS}),
                      named_struct('term', exp(-mean), 'sum', exp(-mean), 'sums', array(exp(-mean))),
                      (a, k) -> named_struct('term', a.term * mean / k, 'sum', a.sum + a.term * mean / k,
                                             'sums', concat(a.sums, array(a.sum + a.term * mean / k))),
                      a -> a.sums)""").alias("below"))
    row = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns if c.lower() != "copy"]).alias("row"),
        F.coalesce(F.col("source").cast("string"), F.lit("")).alias("source"),
        F.xxhash64(F.lit(seed), F.col("doc_id"), F.col("text")).alias("key"))
    uniform = "shiftrightunsigned(xxhash64(key, i), 11) * 1.1102230246251565E-16D"
    copies = F.expr(f"aggregate(sequence(0, draws - 1), 0, (n, i) -> n + size(filter(below, b -> b <= {uniform})))")
    return (row.join(small_side(plan, 16 * TERMS, ("source",)), "source")
            .where("draws > 0").withColumn("copies", copies).where("copies > 0")
            .select("row", "key", F.explode(F.sequence(F.lit(1), "copies")).alias("copy"))
            .withColumn("place", F.xxhash64(F.lit("place"), "key", "copy"))
            .repartition("place").sortWithinPartitions("place")
            .select("row.*", "copy"))

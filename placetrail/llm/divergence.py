"""How far the sources of a language differ in their vocabulary.

The terms that enough documents of a language hold are found without listing all terms. Prefixes of
a few bytes are counted first; only those in enough documents are extended to three times their length,
until every term left is complete. Each level counts documents inside the tasks and adds up the
counts, so a level shuffles no more than one row for each task and surviving prefix. All shares
and distances are whole numbers and exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from placetrail.llm.tables import small_side, steps
from placetrail.session import keep

LEAST_DOCS = 30
# Shorter prefixes are nearly all frequent, so counting them would rule out little.
FIRST_BYTES = 8
TOP_TERMS = 50
# Added to every count, so that a term that a source never uses keeps a share.
PRIOR = 5
UNIT = 1_000_000_000

# Terms are runs of letters and characters beyond ASCII; all other bytes separate them.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
# Ends the prefix of a term that goes on; no term holds it.
GOES_ON = b" "

# Kept prefixes travel to the tasks as a bit table of this many places. Its size is fixed: when prefixes
# share a place, more terms are counted than needed and the counts still decide.
PLACES = 1 << 24
# Spark hashes a row of columns from this seed on, each column with the hash so far.
SEED = 42
# Text that a task counts in one step.
STEP_BYTES = 16 << 20


def source_divergence(docs: DataFrame, least_docs: int = LEAST_DOCS, top_terms: int = TOP_TERMS) -> DataFrame:
    """Compares the vocabulary of each source with the other sources of its language and with all of it.

    A language's vocabulary is the terms in at least ``least_docs`` of its documents. A source's
    share of a term is 1 + floor(10^9 * (count + 5) / (all counts + 5 * size of the vocabulary)).
    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``, with two parts:

    - ``pair``: for each other source of the language, the sum of differing shares over the vocabulary;
    - ``term``: the ``top_terms`` terms that the source uses most above the whole language's share.

    Null texts, languages and sources read as empty. Ranks start with the highest value, ties by the
    item's bytes. A language without a vocabulary has pairs of value 0 and no terms.
    """
    docs = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    terms = frequent_terms(docs, least_docs)
    groups = keep(docs.select("lang", "source").distinct())
    counts = _occurrences(docs, terms, groups)
    sources = _shares(counts, groups, terms)
    whole = _shares(counts.groupBy("lang", "term").agg(F.sum("count").alias("count")).withColumn("source", F.lit("")),
                    groups.select("lang", F.lit("").alias("source")).distinct(), terms)
    return _ranked(_pairs(sources, groups), "pair").unionByName(
        _ranked(_outstanding(sources, whole), "term").where(F.col("rank") <= top_terms))


def frequent_terms(docs: DataFrame, least_docs: int = LEAST_DOCS) -> DataFrame:
    """``lang`` and ``term`` (as bytes) of the terms in at least ``least_docs`` documents of a language."""
    size, before, table, complete = FIRST_BYTES, 0, None, []
    while True:
        level = keep(_level(docs, before, size, table).where(F.col("docs") >= least_docs))
        goes_on = F.endswith("key", F.lit(GOES_ON))
        complete.append(level.where(~goes_on).select("lang", F.col("key").alias("term")))
        table = _bit_table(level.where(goes_on), "key")
        if table is None:
            break
        before, size = size, 3 * size
    terms = complete[0]
    for more in complete[1:]:
        terms = terms.unionByName(more)
    return terms


def _level(docs: DataFrame, before: int, size: int, table: bytes | None) -> DataFrame:
    """How many documents hold each term of up to ``size`` bytes, and each prefix of a longer one.

    Terms of up to ``before`` bytes are complete already, and of the others only those whose
    prefix of that length is in the table of kept ones can still be frequent.
    """
    def keys_of(lang: int, terms: pa.Array) -> pa.Array:
        keys = pc.if_else(pc.greater(pc.binary_length(terms), size), _prefixes(terms, size), terms)
        if table is None:
            return keys
        # Many terms share a prefix, so each prefix is looked up once.
        begun = pc.if_else(pc.greater(pc.binary_length(terms), before), _prefixes(terms, before), pa.scalar(None, pa.binary()))
        begun = begun.dictionary_encode()
        kept = pa.array(_marked(table, _codes(begun.dictionary, lang))).take(begun.indices)
        return pc.if_else(kept, keys, pa.scalar(None, pa.binary()))

    return _counted(docs, "lang", keys_of, pa.binary()).withColumnRenamed("count", "docs")


def _occurrences(docs: DataFrame, terms: DataFrame, groups: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``term`` and ``count``: how often each source uses the terms of its language.

    Most rows shuffled here are counts of single tasks, so sources and terms travel as 64-bit hashes.
    """
    table = _bit_table(terms, "term") or bytes(PLACES // 8)

    def keys_of(lang: int, terms: pa.Array) -> pa.Array:
        codes = _codes(terms, lang)
        return pa.array(codes.view(np.int64), mask=~_marked(table, codes))

    found = _counted(docs.withColumn("group", F.xxhash64("lang", "source")), "group", keys_of, pa.int64())
    names = small_side(groups.select("source", F.xxhash64("lang", "source").alias("group")), 24, ("source",))
    coded = small_side(terms.select("lang", "term", F.xxhash64("lang", "term").alias("key")), 48, ("lang", "term"))
    return keep(found.join(coded, "key").join(names, "group").select("lang", "source", "term", "count"))


def _counted(docs: DataFrame, by: str, keys_of: Callable[[int, pa.Array], pa.Array], key_type: pa.DataType) -> DataFrame:
    """Counts of keys (``by``, ``key``, ``count``), added up over all tasks.

    ``keys_of`` gives the key of each distinct term of a language, null for terms that don't count. By
    ``lang``, a key counts once for each document that holds it; by ``group``, at every occurrence.
    """
    docs = docs.select("lang", "text", *{by} - {"lang"})
    group_type = docs.schema[by].dataType.simpleString()

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in steps(batch, "text", STEP_BYTES):
                for lang in pc.unique(part.column("lang")).to_pylist():
                    yield count(lang, part.filter(pc.equal(part.column("lang"), lang)))

    def count(lang: str, part: pa.RecordBatch) -> pa.RecordBatch:
        rows, numbers, terms = _terms(part.column("text"))
        keys = keys_of(xxhash.xxh64_intdigest(lang.encode(), SEED), terms).dictionary_encode()
        found = pc.fill_null(keys.indices, -1).to_numpy(zero_copy_only=False)[numbers]
        groups = part.column(by).dictionary_encode()
        owners = rows if by == "lang" else groups.indices.to_numpy()[rows]
        width = max(len(keys.dictionary), 1)
        pairs, counts = np.unique((owners.astype(np.int64) * width + found)[found >= 0], return_counts=True)
        owners, found = np.divmod(pairs, width)
        if by == "lang":
            found, counts = np.unique(found, return_counts=True)
            owners = np.zeros(len(found), np.int64)
        return pa.RecordBatch.from_arrays([groups.dictionary.take(pa.array(owners)), keys.dictionary.take(pa.array(found)),
                                           pa.array(counts, pa.int64())], [by, "key", "count"])

    found = docs.mapInArrow(tally, f"{by} {group_type}, key {'binary' if key_type == pa.binary() else 'bigint'}, count bigint")
    return found.groupBy(by, "key").agg(F.sum("count").alias("count"))


def _terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """The row and the number of every term of the texts, in order, and the distinct terms by number."""
    texts = texts.cast(pa.large_binary())
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
    joined = b"".join(t.as_buffer() for t in texts if t.is_valid).translate(TERM_BYTES)
    inside = np.frombuffer(joined, np.uint8) != TERM_BYTES[0]
    # A term starts, or ends, where its neighbour is a separator or belongs to another text.
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    borders = ends[(ends > 0) & (ends < len(inside))]
    first[borders], last[borders - 1] = inside[borders], inside[borders - 1]
    starts = np.flatnonzero(first)
    offsets = np.zeros(len(starts) + 1, np.int32)
    np.cumsum(np.flatnonzero(last) - starts + 1, out=offsets[1:])
    letters = joined.translate(None, TERM_BYTES[:1])
    terms = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(letters)]).dictionary_encode()
    rows = np.repeat(np.arange(len(ends)), np.diff(np.searchsorted(starts, ends), prepend=0))
    return rows, terms.indices.to_numpy(), terms.dictionary


def _prefixes(terms: pa.Array, size: int) -> pa.Array:
    return pc.binary_join_element_wise(pc.binary_slice(terms, 0, size), GOES_ON, b"")


def _codes(keys: pa.Array, lang: int) -> np.ndarray:
    """The hashes that Spark's ``xxhash64`` gives for a language, known by its own hash, and each key."""
    return np.fromiter((xxhash.xxh64_intdigest(k, lang) for k in keys.to_numpy(zero_copy_only=False)), np.uint64, len(keys))


def _marked(table: bytes, codes: np.ndarray) -> np.ndarray:
    """Whether the table has the keys with these hashes; other keys may share the place."""
    places = (codes % np.uint64(PLACES)).astype(np.int64)
    return (np.frombuffer(table, np.uint8)[places >> 3] >> (places & 7) & 1).astype(bool)


def _bit_table(rows: DataFrame, key: str) -> bytes | None:
    """The places of the rows' languages and keys as ``PLACES`` bits; None without rows."""
    place = F.pmod(F.xxhash64("lang", key), F.lit(PLACES)) + 1
    parts = rows.select(place.alias("place")).groupBy(F.bitmap_bucket_number("place").alias("part")) \
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits")).collect()
    if not parts:
        return None
    table = np.zeros(PLACES // 8, np.uint8)
    for p in parts:
        start = (p["part"] - 1) * len(p["bits"])
        table[start:start + len(p["bits"])] = np.frombuffer(p["bits"], np.uint8)
    return table.tobytes()


def _shares(counts: DataFrame, groups: DataFrame, terms: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``term``, ``count`` and ``share``, also for terms that a source never uses."""
    sizes = terms.groupBy("lang").agg(F.count("*").alias("terms"))
    used = counts.groupBy("lang", "source").agg(F.sum("count").alias("used"))
    groups = groups.join(used, ["lang", "source"], "left").join(sizes, "lang").select(
        "lang", "source", (F.coalesce("used", F.lit(0)) + PRIOR * F.col("terms")).cast("decimal(28,0)").alias("all"))
    groups = small_side(keep(groups), 32, ("lang", "source"))
    none = terms.select("lang", "term").join(groups.select("lang", "source"), "lang").withColumn("count", F.lit(0).cast("bigint"))
    full = none.unionByName(counts.select("lang", "term", "source", "count")) \
        .groupBy("lang", "source", "term").agg(F.sum("count").alias("count"))
    share = F.expr(f"1 + ({UNIT} * cast(count + {PRIOR} as decimal(28,0))) div all")
    return keep(full.join(groups, ["lang", "source"]).withColumn("share", share).drop("all"))


def _pairs(shares: DataFrame, groups: DataFrame) -> DataFrame:
    """The distance of each source to each other one of its language."""
    a = shares.select("lang", "term", "source", F.col("share").alias("own"))
    b = shares.select("lang", "term", F.col("source").alias("item"), F.col("share").alias("other"))
    apart = keep(a.join(b, ["lang", "term"]).where("source < item").groupBy("lang", "source", "item")
                 .agg(F.sum(F.abs(F.col("own") - F.col("other"))).alias("value")))
    both = apart.unionByName(apart.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), "value"))
    wanted = groups.join(groups.withColumnRenamed("source", "item"), "lang").where("source != item")
    return wanted.join(both, ["lang", "source", "item"], "left").withColumn("value", F.coalesce("value", F.lit(0)))


def _outstanding(shares: DataFrame, whole: DataFrame) -> DataFrame:
    """The terms that a source uses and holds a higher share of than its whole language."""
    own = shares.where("count > 0")
    both = own.join(whole.select("lang", "term", F.col("share").alias("usual")), ["lang", "term"]).where("share > usual")
    return both.select("lang", "source", F.col("term").cast("string").alias("item"), (F.col("share") - F.col("usual")).alias("value"))


def _ranked(rows: DataFrame, part: str) -> DataFrame:
    order: list[Column] = [F.col("value").desc(), F.col("item").asc()]
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(*order))
    return rows.select("lang", "source", F.lit(part).alias("part"), "item", F.col("value").cast("bigint").alias("value"), rank.alias("rank"))

"""Near-duplicate documents by SimHash: 64-bit fingerprints that differ in two bits at most.

No pairs are formed, so a large family of copies costs as much as so many documents of their own:

1. Equal fingerprints become one.
2. A fingerprint is cut into 32 segments; the number of set bits in each gives a point in a grid.
   The Manhattan distance of two points is never above the number of differing bits. Each
   fingerprint is entered in its own cell and in those one step away; two within two steps meet.
   Fingerprints that meet nobody are done.
3. Two fingerprints differ in two bits at most exactly when some 64-bit number is within one bit of
   both. The fingerprints left are entered at all numbers within one bit, and those that meet
   there are linked. At most 65 can meet at one number.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placetrail.llm.similarity import connected
from placetrail.llm.tables import LOWER_ASCII, bytes_of, small_side, steps
from placetrail.session import keep

WORDS = 3
SEED = 42
# Segments of two bits: with larger ones, fingerprints that have nothing in common meet more often.
SEGMENTS = 32
# Shingles hashed at a time, so that a very long text needs little memory beside its own.
BLOCK = 1 << 16


def fingerprint(text: bytes, words: int = WORDS) -> int:
    """The SimHash of a text's shingles, as a signed 64-bit number.

    Words are runs without white space, A-Z in lower case; a shingle's repeats count. A bit is set
    if it is set in over half of the shingles' hashes. With fewer words than a shingle has, the
    whole sequence is the only one; a text without words has fingerprint zero.
    """
    found = text.translate(LOWER_ASCII).split()
    if not found:
        return 0
    joined, words = b" ".join(found), min(words, len(found))
    sizes = np.fromiter(map(len, found), np.int64, len(found))
    ends = np.cumsum(sizes + 1) - 1
    starts, ends = (ends - sizes)[:len(found) - words + 1], ends[words - 1:]
    total = np.zeros(64, np.int64)
    for k in range(0, len(starts), BLOCK):
        places = zip(starts[k:k + BLOCK].tolist(), ends[k:k + BLOCK].tolist())
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in places], "<u8")
        total += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(total * 2 > len(starts), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, words: int = WORDS) -> DataFrame:
    """``doc_id`` and ``print``, the fingerprint of each whole text; null texts are empty."""
    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in steps(batch, "text"):
                prints = pa.array([fingerprint(t, words) for t in bytes_of(part)], pa.int64())
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), prints], ["doc_id", "print"])

    rows = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(make, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, print bigint")


def simhash_duplicates(docs: DataFrame, words: int = WORDS) -> DataFrame:
    """Classes of documents whose fingerprints differ in two bits at most.

    Returns ``doc_id``, ``fingerprint`` (16 hexadecimal digits) and ``component_id``, the smallest id
    that links reach. Texts without words are linked like any others. One row per input row,
    repeated ids included; a null id never names a class that has another id.
    """
    rows = keep(fingerprints(docs, words))
    prints = keep(rows.groupBy("print").agg(F.min("doc_id").alias("doc_id")))
    classes = connected(_links(_in_company(prints.select("print"))))
    named = prints.join(classes.select(F.col("node").alias("print"), "class"), "print", "left") \
        .withColumn("class", F.coalesce("class", "print"))
    first = named.groupBy("class").agg(F.min("doc_id").alias("component_id"))
    named = keep(named.join(first, "class").select("print", "component_id"))
    # One group of copies can hold a third of all rows; names fit a broadcast or the join splits that key.
    return rows.join(small_side(named, 16), "print").select(
        "doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")


def _cell(code: Column) -> Column:
    """The fingerprint's cell: the bit count of each segment, in two bits each."""
    parts = [F.shiftleft(F.bit_count(code.bitwiseAND(_segment(i, 3))).cast("bigint"), 2 * i) for i in range(SEGMENTS)]
    cell = parts[0]
    for part in parts[1:]:
        cell = cell.bitwiseOR(part)
    return cell


def _segment(i: int, bits: int) -> Column:
    return F.shiftleft(F.lit(bits).cast("bigint"), 2 * i)


def _one_step(cell: Column) -> Column:
    """The cell and those that differ from it by one in one segment."""
    near = [cell]
    for i in range(SEGMENTS):
        count = cell.bitwiseAND(_segment(i, 3))
        near.append(F.when(count != _segment(i, 2), cell.bitwiseXOR(_segment(i, 1))))  # none and one
        near.append(F.when(count != 0, cell.bitwiseXOR(_segment(i, 3))))  # one and two
    return F.array(*near)


def _in_company(prints: DataFrame) -> DataFrame:
    """The fingerprints within two steps of another one in the grid."""
    entered = prints.select("print", _cell(F.col("print")).alias("own")) \
        .select("print", F.explode(_one_step(F.col("own"))).alias("cell")).where("cell is not null")
    shared = keep(entered.groupBy("cell").agg(F.min("print").alias("low"), F.max("print").alias("high"))
                  .where("low != high").select("cell"))
    return keep(entered.join(small_side(shared, 8), "cell", "left_semi").select("print").distinct())


def _links(prints: DataFrame) -> DataFrame:
    """Links (``node``, ``other``) that connect all fingerprints differing in two bits at most."""
    code = F.col("print")
    near = F.array(code, *[code.bitwiseXOR(F.shiftleft(F.lit(1).cast("bigint"), i)) for i in range(64)])
    met = prints.select("print", F.explode(near).alias("middle")).groupBy("middle") \
        .agg(F.collect_list("print").alias("prints")).where(F.size("prints") > 1)
    return met.select(F.explode("prints").alias("node"), F.array_min("prints").alias("other")) \
        .where("node != other").distinct()

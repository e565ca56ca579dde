"""Near-duplicate documents: an exact Jaccard join on five-word shingles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placetrail.llm.similarity import link_sets
from placetrail.llm.tables import LOWER_ASCII, bytes_of, steps
from placetrail.session import keep

WORDS = 5
LEAST_PERCENT = 80
ROW = "_row_number"
# Odd factors that give each place in a shingle its own weight, modulo 2**64, and mix the result.
PLACES = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5, 0x85EBCA77C2B2AE63], np.uint64)
MIX = np.uint64(0xFF51AFD7ED558CCD)


def shingle_hashes(text: bytes, words: int = WORDS) -> np.ndarray:
    """The sorted distinct hashes of a text's shingles, as signed 64-bit numbers.

    Words are runs without white space, A-Z in lower case. With fewer words than a shingle has,
    the whole sequence is the only one; a text without words has none.
    """
    found = text.translate(LOWER_ASCII).split()
    if not found:
        return np.empty(0, np.int64)
    if len(found) < words:
        return np.array([xxhash.xxh3_64_intdigest(b" ".join(found), len(found))], np.uint64).view(np.int64)
    codes = np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))
    size = len(found) - words + 1
    total = codes[:size] * PLACES[0]
    for k in range(1, words):
        part = codes[k:k + size] * PLACES[k % len(PLACES)] + np.uint64(k)
        total = (total ^ (total >> np.uint64(29))) + part
    total = (total ^ (total >> np.uint64(33))) * MIX
    return np.unique((total ^ (total >> np.uint64(32))).view(np.int64))


def shingle_sets(docs: DataFrame, words: int = WORDS) -> DataFrame:
    """``doc_id`` and ``items``, the set of shingles of each whole text."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in steps(batch, "text"):
                sets = [shingle_hashes(t, words) for t in bytes_of(part)]
                offsets = np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.ListArray.from_arrays(offsets, np.concatenate(sets))], ["doc_id", "items"])

    rows = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(cut, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, items array<bigint>")


def near_duplicates(docs: DataFrame, words: int = WORDS, least_percent: int = LEAST_PERCENT) -> DataFrame:
    """Classes of near-duplicate documents: ``doc_id``, ``n_shingles`` and ``component_id``.

    Two documents are linked when their shared shingles are at least ``least_percent`` of all
    shingles of both; the component is the smallest id that links reach. Texts without words are
    linked with nothing. One row per input row.
    """
    return link_sets(docs, lambda some: shingle_sets(some, words), least_percent).withColumnRenamed("n_items", "n_shingles")


def keep_one_of_each(docs: DataFrame, words: int = WORDS, least_percent: int = LEAST_PERCENT) -> DataFrame:
    """The documents without near duplicates: of each class one row stays, with the smallest id.

    Null ids come last, and rows with equal ids are told apart. Rows without words all stay.
    """
    # Numbers are stored with the rows, as a second reading could number them differently.
    numbered = keep(docs.withColumn(ROW, F.monotonically_increasing_id()))
    classes = near_duplicates(numbered.select(F.col(ROW).alias("doc_id"), "text"), words, least_percent) \
        .select(F.col("doc_id").alias(ROW), "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", ROW)).alias("first")
    kept = numbered.select("doc_id", ROW).join(classes, ROW).groupBy("component_id").agg(first).select(F.col(f"first.{ROW}"))
    return numbered.join(kept, ROW, "left_semi").select(docs.columns)

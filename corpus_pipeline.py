"""From raw documents to tokens for training: filter, deduplicate, clean, mix, encode.

Each stage takes (spark, docs, data_dir) and returns a DataFrame, which is written to the shared
folder and read back as the next stage's documents. All stages but the last return the columns
of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placetrail.llm.mixing import mix_sources
from placetrail.llm.pieces import encode_texts
from placetrail.llm.quality import judge_quality
from placetrail.llm.secrets import redact_secrets
from placetrail.llm.shingles import ROW, keep_one_of_each
from placetrail.llm.tables import read_table, small_side
from placetrail.session import keep


def filter_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents that break the quality rules or lie far outside their source's statistics.

    Each row is judged by itself, also where ids are null or repeated. Null and empty texts go.
    """
    # Numbers are stored with the rows, as a second reading could number them differently.
    numbered = keep(docs.withColumn(ROW, F.monotonically_increasing_id()))
    rejected = judge_quality(numbered.withColumn("doc_id", F.col(ROW))).where("not kept").select(F.col("doc_id").alias(ROW))
    return numbered.join(small_side(keep(rejected), 8), ROW, "left_anti").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, the one with the smallest id; rows without words all stay."""
    return keep_one_of_each(docs)


def remove_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace credentials in the texts by a mark; null texts stay null."""
    return redact_secrets(docs)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat and leave out documents so that small sources gain weight, and shuffle all of them."""
    return mix_sources(docs).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Piece ids of every text; one row for each document, null and empty texts without ids."""
    return encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("filter_quality", filter_quality),
    ("drop_near_duplicates", drop_near_duplicates),
    ("remove_secrets", remove_secrets),
    ("mix", mix),
    ("encode", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stage in turn over the documents of a data folder."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = keep(stage(spark, docs, data_dir))
    return docs

"""Named jobs over a data folder: each reads its whole table and applies one operator."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from placetrail.llm.divergence import source_divergence
from placetrail.llm.html_text import extract_articles
from placetrail.llm.language_model import hold_out, score_texts
from placetrail.llm.licenses import scan_licenses
from placetrail.llm.mixing import mix_sources
from placetrail.llm.pieces import encode_texts
from placetrail.llm.quality import judge_quality
from placetrail.llm.secrets import scan_secrets, span_report
from placetrail.llm.shingles import near_duplicates
from placetrail.llm.simhash import simhash_duplicates
from placetrail.llm.tables import read_table

PIECE_MODEL = "piece_bpe_32k.model"


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents mixed so that small sources gain weight, in shuffled order, with copy numbers."""
    return mix_sources(read_table(spark, data_dir, "documents"))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model scores of all documents, from a model of nine tenths of them."""
    return score_texts(hold_out(read_table(spark, data_dir, "documents")))


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_articles(read_table(spark, data_dir, "pages"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics and the quality verdict of every document."""
    return judge_quality(read_table(spark, data_dir, "documents"))


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Piece ids of every document, with the model in the folder that TOKENIZER_DIR names."""
    return encode_texts(read_table(spark, data_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL))


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near duplicates that every document belongs to."""
    return near_duplicates(read_table(spark, data_dir, "documents"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of secrets in every document."""
    return span_report(scan_secrets(read_table(spark, data_dir, "documents")))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licenses that every document states or holds."""
    return scan_licenses(read_table(spark, data_dir, "documents"))


def vocabulary_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the vocabulary of each source lies from the others of its language, and its outstanding terms."""
    return source_divergence(read_table(spark, data_dir, "documents"))


def document_simhashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fingerprint of every document and the class of those that differ from it in two bits at most."""
    return simhash_duplicates(read_table(spark, data_dir, "documents"))

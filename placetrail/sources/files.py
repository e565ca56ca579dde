"""Files that batch loaders read: JSON documents, JSON Lines and delimited text.

Loader inputs arrive as a table with one row per file (``file_id`` gives the load
order, ``parent_id`` the id the caller supplies, ``body`` the whole document). A file
that is not one valid JSON value is a reject; the others are parsed with the fixed
schema of their kind.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from placetrail.sources.envelopes import is_json

# The list that each file kind holds, as a JSON path, for kinds that have one.
LIST_PATHS = {
    "places": "$.places",
    "queries": "$.queries",
    "fb_posts": "$.data",
    "fb_comments": "$.data",
    "fq_tips": "$.tips.items",
    "fq_photos": "$.photos.items",
}


def _list_length(kind: Column, body: Column) -> Column:
    expr = None
    for k, path in LIST_PATHS.items():
        n = F.json_array_length(F.get_json_object(body, path))
        expr = F.when(kind == k, n) if expr is None else expr.when(kind == k, n)
    return expr


def read_json_documents(files: DataFrame) -> DataFrame:
    """One row per file: whether it is valid JSON, its top-level key count and list length."""
    ok = F.coalesce(is_json(F.col("body")), F.lit(False))
    keys = F.json_object_keys("body")
    return files.select(
        "file_id",
        "kind",
        ok.alias("ok"),
        F.when(ok, F.size(keys)).cast("int").alias("top_keys"),
        F.when(ok, _list_length(F.col("kind"), F.col("body"))).cast("int").alias("list_len"),
    )


def file_rejects(files: DataFrame) -> DataFrame:
    """Files that are not valid JSON, in the rejects layout."""
    return files.where(~F.coalesce(is_json(F.col("body")), F.lit(False))).select(
        F.col("file_id").alias("seq"), "kind", F.lit(-1).alias("pos"), F.col("path").alias("item_id"),
        F.lit("bad json").alias("reason"), F.lit(None).cast("string").alias("body"),
    )


def parsed_files(files: DataFrame, kind: str, schema: str) -> DataFrame:
    """Valid files of one kind with the body parsed as column ``b``."""
    return files.where((F.col("kind") == kind) & F.coalesce(is_json(F.col("body")), F.lit(False))).select(
        "file_id", "path", "parent_id", F.from_json("body", schema).alias("b")
    )


def read_json_lines(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """JSON Lines files (one document per line) under a fixed schema."""
    return spark.read.schema(schema).json(path)


# A whole number, as it may appear in the age field.
_INTEGER = r"^[+-]?[0-9]+$"


def parse_delimited(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """``name,age`` lines to typed rows. Lines without a comma give no row; the name is the
    text before the first comma as is; the age is the trimmed second field as an INT, null
    when it is empty, not a whole number or out of range; further fields are ignored."""
    v = F.col(value_col)
    parts = F.split(v, ",", -1)
    age_text = F.trim(F.get(parts, 1))
    age = F.when(age_text.rlike(_INTEGER), age_text.try_cast("int"))
    return lines.where(F.instr(v, ",") > 0).select(
        *[c for c in lines.columns if c != value_col], F.get(parts, 0).alias("name"), age.alias("age")
    )


def read_delimited(spark: SparkSession, path: str) -> DataFrame:
    """Delimited text files without a header, one ``name,age`` record per line."""
    return parse_delimited(spark.read.text(path), "value")

"""One-off load of a historical tweet export.

The export holds whole tweet documents; the same document may be repeated, and the
same tweet may appear under another archive id. The backfill tags every tweet with
the seed or registered keywords its text contains (a retweet is judged by its original's
full text), stores one row per (tweet, keyword) match, stores every author whether their
tweets matched or not, and archives one JSON line per stored row. It runs only when
the tweet table does not exist yet, and writes no feed rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placetrail import schemas
from placetrail.functions.text import hashtag_texts
from placetrail.functions.time import iso_time
from placetrail.operators.dedup import first_per_key
from placetrail.operators.tagging import count_containing, tag_by_keyword
from placetrail.sources.files import parsed_files
from placetrail.sources.store import Store
from placetrail.session import keep


def clean_tweet_export(export: DataFrame) -> DataFrame:
    """Unwrap the ``$date`` time, drop the archive id, and give a retweet its original's text."""
    return export.select(
        "id_str",
        iso_time(F.col("created_at").getField("$date")).alias("created_at"),
        F.when(F.col("retweeted_status").isNotNull(), F.col("retweeted_status.text")).otherwise(F.col("text")).alias("text"),
        "favorite_count",
        "favorited",
        F.col("user.id_str").alias("user_id"),
        "entities",
        "coordinates",
        "user",
        "lang",
    )


def seed_keywords(files: DataFrame) -> DataFrame:
    """Distinct non-empty keyword texts of the valid keyword files."""
    q = parsed_files(files, "queries", schemas.QUERIES_FILE)
    return (
        q.select(F.explode("b.queries").alias("q"))
        .select(F.col("q.keyword").alias("keyword"))
        .where(F.col("keyword").isNotNull() & (F.length("keyword") > 0))
        .distinct()
    )


def export_texts(export: DataFrame) -> DataFrame:
    """(id, text) of every export document, a retweet's text being its original's."""
    return export.select(
        F.col("id_str").alias("id"), F.coalesce(F.col("retweeted_status.text"), F.col("text")).alias("text")
    )


def tag_export(export: DataFrame, keywords: DataFrame) -> DataFrame:
    """(id_str, keyword) for every tweet some document of which contains the keyword."""
    return tag_by_keyword(export_texts(export), keywords).withColumnRenamed("id", "id_str")


def count_export(export: DataFrame, keywords: DataFrame) -> DataFrame:
    """(keyword, tweets): distinct tweets whose text contains each keyword; 0 when none."""
    return count_containing(export_texts(export), keywords).withColumnRenamed("n", "tweets")


def export_documents(export: DataFrame) -> DataFrame:
    """One document per tweet id: the one with the smallest archive id."""
    return first_per_key(export.where(F.col("id_str").isNotNull()), ["id_str"], ["_id"])


def export_authors(export: DataFrame) -> DataFrame:
    """One author per user id over all documents, from the document with the smallest archive id."""
    users = export.where(F.col("user.id_str").isNotNull()).select(
        "_id", F.col("user.id_str").alias("id"), F.col("user.name").alias("name"),
        F.col("user.screen_name").alias("screen_name"),
    )
    return first_per_key(users, ["id"], ["_id"]).select("id", "name", "screen_name")


def backfill_rows(export: DataFrame, keywords: DataFrame) -> DataFrame:
    """One tweet row per (tweet, keyword) match, with the keyword's ``query_id`` and the document's raw JSON."""
    docs = keep(export_documents(export))
    texts = docs.select(F.col("id_str").alias("id"), F.coalesce(F.col("retweeted_status.text"), F.col("text")).alias("text"))
    tags = tag_by_keyword(texts, keywords).join(keywords.select("keyword", "query_id"), "keyword")
    coords = F.col("coordinates.coordinates")
    rows = docs.select(
        F.col("id_str").alias("id"),
        iso_time(F.col("created_at").getField("$date")).alias("created_at"),
        F.coalesce(F.col("retweeted_status.text"), F.col("text")).alias("text"),
        hashtag_texts(F.col("entities.hashtags")).alias("hashtags"),
        F.get(coords, 1).alias("lat"),
        F.get(coords, 0).alias("lng"),
        "favorite_count",
        F.col("user.id_str").alias("tw_user_id"),
        F.to_json(F.struct(*[c for c in docs.columns if c != "_id"])).alias("raw"),
    )
    return rows.join(tags, "id")


def registered_keywords(store: Store) -> DataFrame:
    """The non-empty keywords that registration has stored, each with its id as ``query_id``."""
    return store.read("QUERY").where(F.length("keyword") > 0).select("keyword", F.col("id").alias("query_id"))


def backfill(store: Store, export: DataFrame, files: DataFrame | None = None) -> dict[str, DataFrame] | None:
    """Load the export once. Returns the frames it wrote, or None when the tweet table exists.

    Tweets are tagged with the keywords of the starter-list ``files``; without files, with the
    registered keywords, whose ids the stored rows keep.
    """
    if store.exists("TW_TWEET"):
        return None
    no_id = F.lit(None).cast("string")
    keywords = keep(registered_keywords(store) if files is None else seed_keywords(files).withColumn("query_id", no_id))
    rows = keep(backfill_rows(export, keywords))
    authors = export_authors(export)
    if not rows.isEmpty():
        rows.select("raw").write.mode("overwrite").text(f"{store.path('TW_ARCHIVE')}/batch=backfill")
    store.create_if_absent("TW_USER", authors)
    store.create_if_absent(
        "TW_TWEET",
        rows.select(
            "id", F.lit(None).cast("bigint").alias("seq"), "keyword", "created_at", "text", "hashtags", "lat", "lng",
            "favorite_count", "tw_user_id", "query_id",
            F.lit(None).cast("string").alias("place_id"),
        ),
    )
    return {"keywords": keywords, "rows": rows, "authors": authors}


def load_counts(store: Store, export: DataFrame, keywords: DataFrame) -> DataFrame:
    """What a backfill read and wrote: keywords, documents, tagged rows, authors, archive lines."""
    # No archive is written when no tweet has a keyword.
    folder = f"{store.path('TW_ARCHIVE')}/batch=backfill"
    archive = store.spark.read.text(folder) if store.has_folder(folder) else store.spark.createDataFrame([], "value STRING")
    parts = [
        keywords.select(F.lit("keywords").alias("measure"), F.count(F.lit(1)).alias("value")),
        export.select(F.lit("documents").alias("measure"), F.count(F.lit(1)).alias("value")),
        store.read("TW_TWEET").select(F.lit("tagged_rows").alias("measure"), F.count(F.lit(1)).alias("value")),
        store.read("TW_USER").select(F.lit("authors").alias("measure"), F.count(F.lit(1)).alias("value")),
        archive.select(F.lit("archive_lines").alias("measure"), F.count(F.lit(1)).alias("value")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out

"""Twitter ingestion: tweets, their authors, the raw archive and feed rows.

A tweet is stored once, under the first group that delivered it; later copies change
nothing, even with a higher favourite count. Only tweets stored by a batch yield
authors, archive lines and feed rows, so a replay adds nothing. The raw archive keeps
each stored tweet's full JSON object, unknown fields included, as one line in a
folder per batch, named by the batch's own tweets, that only a retry overwrites.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from placetrail import schemas
from placetrail.operators.dedup import first_per_key
from placetrail.plans import feed
from placetrail.plans.items import ORDER, tweet_items
from placetrail.sources.envelopes import envelope_rejects
from placetrail.sources.store import Store
from placetrail.session import keep

TWEET_COLUMNS = [
    "id", "seq", "created_at", "text", "hashtags", "lat", "lng", "favorite_count", "tw_user_id", "query_id", "place_id",
]


def flatten_tweets(envelopes: DataFrame) -> DataFrame:
    """Every tweet element as a typed row, repeats kept."""
    return tweet_items(envelopes).select(
        *ORDER, "id", "created_at", "text", "hashtags", "lat", "lng", "favorite_count", "tw_user_id", "query_id"
    )


def twitter_users(envelopes: DataFrame) -> DataFrame:
    """One author per user id, from the first tweet element that names it."""
    users = tweet_items(envelopes).where(F.col("tw_user_id").isNotNull()).select(
        *ORDER, F.col("tw_user_id").alias("id"), F.col("user_name").alias("name"),
        F.col("user_screen_name").alias("screen_name"),
    )
    return first_per_key(users, ["id"], ORDER).select("id", "name", "screen_name")


def tweet_reject_reason():
    return F.when(F.col("id").isNull(), F.lit("null id")).when(F.col("created_at").isNull(), F.lit("bad time"))


def first_tweets(items: DataFrame) -> DataFrame:
    """One row per accepted tweet id, from its first occurrence, with its raw JSON.
    ``items`` are the rows of ``tweet_items``."""
    accepted = items.where(tweet_reject_reason().isNull())
    cols = [*ORDER, *[c for c in TWEET_COLUMNS if c != "seq"], "user_name", "user_screen_name", "raw"]
    return first_per_key(accepted.select(*cols), ["id"], ORDER)


def archive_folder(store: Store, fresh: DataFrame) -> str | None:
    """The archive folder of a batch's new tweets, the same for a retry and different for any
    other batch; None without tweets."""
    tweets = fresh.agg(F.min("seq").alias("low"), F.max("seq").alias("high"), F.bit_xor(F.xxhash64("id", "seq")).alias("mark")).first()
    if tweets["low"] is None:
        return None
    return f"{store.path('TW_ARCHIVE')}/batch={tweets['low']}_{tweets['high']}_{tweets['mark'] & (1 << 64) - 1:016x}"


def ingest_tweets(store: Store, envelopes: DataFrame) -> DataFrame:
    """Store new tweets; write their authors, archive lines and feed rows first."""
    # Bodies are parsed once; rejects and first copies both read the staged items.
    items = keep(tweet_items(envelopes))
    rejects = items.where(tweet_reject_reason().isNotNull()).select(
        "seq", F.lit("tweets").alias("kind"), "group_pos", "pos", F.col("id").alias("item_id"),
        tweet_reject_reason().alias("reason"), F.lit(None).cast("string").alias("body"),
    )
    # A tweet is stored once: one that a backfill stored under its keywords is not new.
    live = first_tweets(items).withColumn("keyword", F.lit(None).cast("string"))
    fresh = store.unseen("TW_TWEET", live, ["id"])
    fresh = keep(fresh)

    store.insert_rejects(rejects)
    store.insert_rejects(envelope_rejects(envelopes, ["tweets"]))
    authors = first_per_key(
        fresh.where(F.col("tw_user_id").isNotNull()).select(
            *ORDER, F.col("tw_user_id").alias("id"), F.col("user_name").alias("name"),
            F.col("user_screen_name").alias("screen_name"),
        ),
        ["id"], ORDER,
    ).select("id", "name", "screen_name")
    store.insert_new("TW_USER", authors)
    folder = archive_folder(store, fresh)
    if folder:
        fresh.select("raw").write.mode("overwrite").text(folder)
    store.insert_new("FEED", feed.feed_from_tweets(fresh))
    store.insert_new("TW_TWEET", fresh.select(*TWEET_COLUMNS, "keyword"), ["id"])
    return fresh.select(*TWEET_COLUMNS)


def read_archive(store: Store) -> DataFrame:
    """The raw archive read back: one row per line, typed by the tweet schema."""
    from placetrail.sources.files import read_json_lines

    return read_json_lines(store.spark, store.path("TW_ARCHIVE"), schemas.TWEET)


def latest_tweets(tweets: DataFrame, k: int = 10) -> DataFrame:
    """The k newest tweets with a time, ties broken by the smaller id; rank 1 is the newest."""
    top = tweets.where(F.col("created_at").isNotNull()).orderBy(F.desc("created_at"), F.asc("id")).limit(k)
    w = Window.orderBy(F.desc("created_at"), F.asc("id"))
    return top.select(F.row_number().over(w).alias("rank"), "id", "created_at", "text")

"""Flattening request bodies into typed rows, one per record.

Item lists are unnested with ``posexplode`` so every row keeps its position; with the
envelope's ``seq`` that gives the arrival order used to decide which copy of a
repeated item is the first: lowest ``seq``, then group position, then item position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placetrail import schemas
from placetrail.functions.text import full_name, hashtag_texts, photo_url
from placetrail.functions.time import epoch_seconds, twitter_time
from placetrail.sources.envelopes import decoded

ORDER = ["seq", "group_pos", "pos"]


def tweet_items(envelopes: DataFrame) -> DataFrame:
    """One row per element of ``twitter[].tweets[]``, typed, with its raw JSON text."""
    groups = decoded(envelopes, "tweets").select(
        "seq", "received_at", F.posexplode("b.twitter").alias("group_pos", "g")
    )
    elements = groups.select(
        "seq", "received_at", "group_pos",
        F.col("g.query.id").alias("query_id"), F.col("g.query.place_id").alias("place_id"),
        F.posexplode("g.tweets").alias("pos", "raw"),
    )
    t = elements.select("*", F.from_json("raw", schemas.TWEET).alias("t"))
    coords = F.col("t.coordinates.coordinates")
    return t.select(
        "seq", "received_at", "group_pos", "pos",
        F.col("t.id_str").alias("id"),
        twitter_time(F.col("t.created_at")).alias("created_at"),
        F.col("t.created_at").alias("created_at_text"),
        F.col("t.text").alias("text"),
        hashtag_texts(F.col("t.entities.hashtags")).alias("hashtags"),
        F.get(coords, 1).alias("lat"),
        F.get(coords, 0).alias("lng"),
        F.col("t.favorite_count").alias("favorite_count"),
        F.col("t.user.id_str").alias("tw_user_id"),
        F.col("t.user.name").alias("user_name"),
        F.col("t.user.screen_name").alias("user_screen_name"),
        "query_id", "place_id", "raw",
    )


def _fq_items(envelopes: DataFrame, kind: str) -> DataFrame:
    env = decoded(envelopes, kind)
    return env.select(
        "seq", "received_at", F.lit(0).alias("group_pos"), F.col("b.venueId").alias("venueid"),
        F.posexplode(f"b.{kind}.items").alias("pos", "it"),
    )


def _user_cols() -> list:
    return [
        F.col("it.user.id").alias("userid"),
        full_name(F.col("it.user.firstName"), F.col("it.user.lastName")).alias("user_name"),
        F.col("it.user.gender").alias("gender"),
    ]


def tip_items(envelopes: DataFrame, *more: Column) -> DataFrame:
    """One row per element of ``tips.items``: tip id, time, text, venue and author.

    ``more`` are further columns, taken from the element ``it``.
    """
    return _fq_items(envelopes, "tips").select(
        "seq", "received_at", "group_pos", "pos",
        F.col("it.id").alias("tipid"),
        epoch_seconds(F.col("it.createdAt")).alias("created_at"),
        F.col("it.text").alias("message"),
        "venueid", *_user_cols(), *more,
    )


def photo_items(envelopes: DataFrame) -> DataFrame:
    """One row per element of ``photos.items``: photo id, time, URL, venue and author."""
    return _fq_items(envelopes, "photos").select(
        "seq", "received_at", "group_pos", "pos",
        F.col("it.id").alias("photoid"),
        epoch_seconds(F.col("it.createdAt")).alias("created_at"),
        photo_url(F.col("it.prefix"), F.col("it.suffix")).alias("photo"),
        F.col("it.suffix").alias("suffix"),
        "venueid", *_user_cols(),
    )


def venue_rows(envelopes: DataFrame) -> DataFrame:
    """One row per decodable venue envelope: id, name, own point and first category."""
    env = decoded(envelopes, "venue")
    first_cat = F.get(F.col("b.venue.categories"), 0)
    return env.select(
        "seq",
        F.col("b.venue.id").alias("venueid"),
        F.col("b.venue.name").alias("name"),
        F.col("b.venue.location.lat").alias("lat"),
        F.col("b.venue.location.lng").alias("lng"),
        first_cat.getField("id").alias("cateid"),
        first_cat.getField("name").alias("category_name"),
    )


def checkin_rows(envelopes: DataFrame) -> DataFrame:
    """One row per decodable check-in envelope: venue and head count, stamped on arrival."""
    return decoded(envelopes, "checkin").select(
        "seq",
        F.col("b.venueId").alias("venueid"),
        F.col("received_at").alias("created_at"),
        F.col("b.hereNow.count").alias("count"),
    )


def unnest_items(envelopes: DataFrame) -> DataFrame:
    """Every element of the item lists of tweet, tip and photo bodies, with its parent id."""
    tw = tweet_items(envelopes).select(
        "seq", F.lit("tweets").alias("kind"), "group_pos", "pos", F.col("query_id").alias("parent"),
        F.col("id").alias("item_id"),
    )
    tips = tip_items(envelopes).select(
        "seq", F.lit("tips").alias("kind"), "group_pos", "pos", F.col("venueid").alias("parent"),
        F.col("tipid").alias("item_id"),
    )
    photos = photo_items(envelopes).select(
        "seq", F.lit("photos").alias("kind"), "group_pos", "pos", F.col("venueid").alias("parent"),
        F.col("photoid").alias("item_id"),
    )
    return tw.unionByName(tips).unionByName(photos)

"""The activity feed: tweets, tips, photos and check-ins as one table keyed by place.

Foursquare activity reaches a place through its venue: venue -> keyword -> place.
A venue's place is the one its first registration gave it, and activity only
resolves against a venue registered before it arrived (lower ``seq``); activity of
an unknown or later-registered venue is stored but stays out of the feed. Feed rows
of Foursquare activity carry the place's point, not the venue's; tweets carry their
own point and the place id their payload named. Facebook data never enters the feed.

``number_of_checkin`` mixes favourites (tweets), ones (tips, photos) and head counts
(check-ins), so its sums are comparable only within one source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placetrail.session import keep
from placetrail.sources.store import Store

FEED_COLUMNS = [
    "source", "source_id", "created_at", "place_seq", "place_id", "lat", "lng", "message", "number_of_checkin",
]

# Venue maps up to this many rows are broadcast to the activity join; larger ones are
# shuffled, where adaptive execution splits the partition of a hot venue.
BROADCAST_VENUE_ROWS = 100_000


def venue_places(venues: DataFrame, keywords: DataFrame, places: DataFrame) -> DataFrame:
    """(venueid, vseq, place_seq, place_name, place_lat, place_lng) for every stored venue whose
    keyword and place exist; ``vseq`` is the venue's first registration."""
    kw = keywords.select(F.col("id").alias("query_id"), "place_seq")
    pl = places.select(
        "place_seq", F.col("name").alias("place_name"), F.col("lat").alias("place_lat"), F.col("lng").alias("place_lng")
    )
    return venues.select("venueid", F.col("seq").alias("vseq"), "query_id").join(kw, "query_id").join(pl, "place_seq").select(
        "venueid", "vseq", "place_seq", "place_name", "place_lat", "place_lng"
    )


def stored_venue_places(store: Store) -> DataFrame:
    """The venue-to-place map of a store, computed once and broadcast when its size is known to be small."""
    vp = keep(venue_places(store.read("FQ_VENUE"), store.read("QUERY"), store.read("PLACE")))
    return F.broadcast(vp) if vp.count() <= BROADCAST_VENUE_ROWS else vp


def attach_place(activity: DataFrame, venue_map: DataFrame) -> DataFrame:
    """Add ``resolved``, ``place_seq`` and the place's point to activity rows (seq, venueid)."""
    vm = venue_map.select("venueid", "vseq", "place_seq", "place_lat", "place_lng")
    joined = activity.join(vm, "venueid", "left")
    ok = F.coalesce((F.col("vseq") < F.col("seq")) & F.col("place_seq").isNotNull(), F.lit(False))
    return joined.select(
        *activity.columns,
        ok.alias("resolved"),
        F.when(ok, F.col("place_seq")).alias("place_seq"),
        F.when(ok, F.col("place_lat")).alias("place_lat"),
        F.when(ok, F.col("place_lng")).alias("place_lng"),
    )


def feed_from_tweets(tweets: DataFrame) -> DataFrame:
    return tweets.select(
        F.lit("twitter").alias("source"),
        F.col("id").alias("source_id"),
        "created_at",
        F.lit(None).cast("bigint").alias("place_seq"),
        "place_id",
        "lat",
        "lng",
        F.col("text").alias("message"),
        F.col("favorite_count").alias("number_of_checkin"),
    )


def _fq_feed(rows: DataFrame, source: str, source_id, message, count) -> DataFrame:
    return rows.where("resolved").select(
        F.lit(source).alias("source"),
        source_id.cast("string").alias("source_id"),
        "created_at",
        "place_seq",
        F.lit(None).cast("string").alias("place_id"),
        F.col("place_lat").alias("lat"),
        F.col("place_lng").alias("lng"),
        message.alias("message"),
        count.cast("bigint").alias("number_of_checkin"),
    )


def feed_from_tips(tips: DataFrame) -> DataFrame:
    """Resolved tips (with ``resolved`` and place columns from attach_place) as feed rows."""
    return _fq_feed(tips, "FQ_TIP", F.col("tipid"), F.col("message"), F.lit(1))


def feed_from_photos(photos: DataFrame) -> DataFrame:
    return _fq_feed(photos, "FQ_PHOTO", F.col("photoid"), F.col("photo"), F.lit(1))


def feed_from_checkins(checkins: DataFrame) -> DataFrame:
    return _fq_feed(checkins, "FQ_CHECKIN", F.col("seq"), F.lit(""), F.col("count"))

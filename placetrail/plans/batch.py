"""One ingestion step over a batch of envelopes: every request kind, every stored table.

Place and venue requests are resolved first, in ``seq`` order, so that activity in the
same batch can resolve against venues registered before it. The same step serves a
one-off batch run over a whole envelope table and each micro-batch of a stream; the
stored tables carry all state between steps.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placetrail.plans import feed, foursquare, twitter
from placetrail.plans.items import photo_items, tip_items
from placetrail.plans.registration import Registration, register_envelopes
from placetrail.sources.envelopes import envelope_rejects, laid_out
from placetrail.sources.store import Store
from placetrail.session import keep

# Stored tables that a batch run reports on.
REPORTED_TABLES = [
    "PLACE", "QUERY", "FEED", "TW_TWEET", "TW_USER", "FQ_VENUE", "FQ_CATEGORY", "FQ_CHECKIN", "FQ_TIP", "FQ_PHOTO",
    "FQ_USER",
]

KNOWN_KINDS = ["place", "venue", "tweets", "checkin", "tips", "photos"]


@dataclass
class BatchResult:
    registration: Registration
    venues: DataFrame
    tweets: DataFrame
    checkins: DataFrame
    tips: DataFrame
    photos: DataFrame


def ingest_step(spark: SparkSession, store: Store, envelopes: DataFrame, gazetteer: DataFrame) -> BatchResult:
    """Run every request kind over ``envelopes`` against the store."""
    envelopes = laid_out(envelopes)
    with store.collect_rejects():
        store.insert_rejects(envelope_rejects(envelopes.where(~F.col("kind").isin(*KNOWN_KINDS))))
        reg = register_envelopes(spark, store, envelopes, gazetteer)
        venues = foursquare.ingest_venues(store, envelopes, reg)
        venue_map = feed.stored_venue_places(store)
        tweets = twitter.ingest_tweets(store, envelopes)
        checkins = foursquare.ingest_checkins(store, envelopes, venue_map)
        tip_rows, photo_rows = keep(tip_items(envelopes)), keep(photo_items(envelopes))
        foursquare.insert_users(store, foursquare.authored(tip_rows, photo_rows))
        tips = foursquare.ingest_tips(store, envelopes, venue_map, tip_rows)
        photos = foursquare.ingest_photos(store, envelopes, venue_map, photo_rows)
    return BatchResult(reg, venues, tweets, checkins, tips, photos)


def table_counts(store: Store, tables: list[str] | None = None) -> DataFrame:
    """One row per stored table with its row count."""
    frames = [
        store.read(name).select(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count"))
        for name in (tables or REPORTED_TABLES)
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out

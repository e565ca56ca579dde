"""Structured Streaming over arriving envelopes.

Each micro-batch runs the same ingestion step as a batch run, inside ``foreachBatch``.
The stored tables are the state: keys already stored are never inserted again, with
no watermark, so an item however late is still new if it was never seen. Every write
is an insert of unseen keys, which makes a replayed or retried micro-batch harmless;
the query's checkpoint lets a stopped stream resume where it left off.

Micro-batches are assumed to arrive in ``seq`` order (the files of the envelope
stream are written in arrival order); within a batch, place and venue requests are
resolved in ``seq`` order before any activity.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from placetrail.operators.dedup import first_per_key
from placetrail.plans.batch import ingest_step
from placetrail.plans.items import ORDER, photo_items, tip_items, tweet_items
from placetrail.plans.registration import register_envelopes
from placetrail.sources.envelopes import laid_out
from placetrail.sources.store import Store
from placetrail.session import stage_scope


def _start(stream: DataFrame, step, checkpoint_location: str, available_now: bool, query_name: str | None) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(step).option("checkpointLocation", checkpoint_location)
    if query_name:
        writer = writer.queryName(query_name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def start_ingest(spark: SparkSession, envelopes: DataFrame, store: Store, gazetteer: DataFrame,
                 checkpoint_location: str, available_now: bool = False, query_name: str | None = None) -> StreamingQuery:
    """Run every request kind over a stream of envelopes, writing all stored tables each micro-batch."""

    def step(batch: DataFrame, epoch_id: int) -> None:
        with stage_scope(batch.sparkSession, f"epoch-{epoch_id}"):
            ingest_step(batch.sparkSession, store, batch, gazetteer)

    return _start(envelopes, step, checkpoint_location, available_now, query_name)


def seen_items(envelopes: DataFrame) -> DataFrame:
    """(source, item_id, seq, group_pos, pos, received_at) for every tweet, tip and photo item
    with an id."""
    cols = [*ORDER, "received_at"]
    tw = tweet_items(envelopes).select(F.lit("twitter").alias("source"), F.col("id").alias("item_id"), *cols)
    tips = tip_items(envelopes).select(F.lit("FQ_TIP").alias("source"), F.col("tipid").alias("item_id"), *cols)
    photos = photo_items(envelopes).select(F.lit("FQ_PHOTO").alias("source"), F.col("photoid").alias("item_id"), *cols)
    return tw.unionByName(tips).unionByName(photos).where(F.col("item_id").isNotNull())


def insert_seen(store: Store, envelopes: DataFrame) -> None:
    """Record the first sighting of every item id not seen before."""
    firsts = first_per_key(seen_items(envelopes), ["source", "item_id"], ORDER)
    store.insert_new(
        "SEEN_ITEM",
        firsts.select("source", "item_id", F.col("seq").alias("first_seq"), F.col("received_at").alias("first_received_at")),
    )


def start_insert_new(envelopes: DataFrame, store: Store, checkpoint_location: str, available_now: bool = False,
                     query_name: str | None = None) -> StreamingQuery:
    """Keep the first sighting of every tweet, tip and photo id across micro-batches."""

    def step(batch: DataFrame, epoch_id: int) -> None:
        with stage_scope(batch.sparkSession, f"epoch-{epoch_id}"):
            insert_seen(store, batch)

    return _start(envelopes, step, checkpoint_location, available_now, query_name)


def start_register(envelopes: DataFrame, store: Store, gazetteer: DataFrame, checkpoint_location: str,
                   available_now: bool = False, query_name: str | None = None) -> StreamingQuery:
    """Register place and venue requests across micro-batches against the stored places."""

    def step(batch: DataFrame, epoch_id: int) -> None:
        with stage_scope(batch.sparkSession, f"epoch-{epoch_id}"):
            kinds = laid_out(batch.where(F.col("kind").isin("place", "venue")))
            register_envelopes(batch.sparkSession, store, kinds, gazetteer)

    return _start(envelopes, step, checkpoint_location, available_now, query_name)

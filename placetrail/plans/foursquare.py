"""Foursquare ingestion: venues, categories, check-in snapshots, tips, photos and users.

Each job decodes its envelopes, sends bad ones to the rejects table with a reason,
keeps the first copy of every key, and inserts only keys that are not stored yet.
Tables that depend on the new rows (users, feed) are written before the table that
decides what is new, so a rerun after a crash between writes equals a clean run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from placetrail.functions.geo import valid_point
from placetrail.functions.ids import keyword_id, stable_id
from placetrail.operators.dedup import first_per_key
from placetrail.plans import feed
from placetrail.plans.items import ORDER, checkin_rows, photo_items, tip_items, venue_rows
from placetrail.plans.registration import Registration
from placetrail.sources.envelopes import envelope_rejects
from placetrail.sources.store import Store
from placetrail.session import keep


def _rejects(rows: DataFrame, kind: str, reason, item_col: str | None = None) -> DataFrame:
    return rows.where(reason.isNotNull()).select(
        "seq",
        F.lit(kind).alias("kind"),
        (F.col("pos") if "pos" in rows.columns else F.lit(-1)).cast("int").alias("pos"),
        (F.col(item_col) if item_col else F.lit(None)).cast("string").alias("item_id"),
        reason.alias("reason"),
        F.lit(None).cast("string").alias("body"),
    )


# --- venues and categories ------------------------------------------------------------------


def venue_categories(envelopes: DataFrame) -> DataFrame:
    """One row per category id, counting only each venue body's first category."""
    cats = venue_rows(envelopes).where(F.col("cateid").isNotNull()).select(
        "cateid", "seq", F.col("category_name").alias("name")
    )
    return first_per_key(cats, ["cateid"], ["seq"]).select("cateid", "name")


def venue_reject_reason():
    ok = F.coalesce(valid_point(F.col("lat"), F.col("lng")), F.lit(False))
    return F.when(F.col("venueid").isNull(), F.lit("null venue id")).when(~ok, F.lit("bad location"))


def ingest_venues(store: Store, envelopes: DataFrame, registration: Registration) -> DataFrame:
    """Store each new venue with its first category and its name keyword.

    ``registration`` holds the result of registering the same envelopes' requests; a
    venue's place is the place its name keyword points to after its first request.
    Returns venueid, seq, lat, lng, cateid, category_name, place_seq for every venue
    first registered in this batch.
    """
    rows = venue_rows(envelopes)
    reason = venue_reject_reason()
    rejects = _rejects(rows, "venue", reason, "venueid")
    accepted = rows.where(reason.isNull())
    firsts = first_per_key(accepted, ["venueid"], ["seq"])
    reqs = registration.requests.select(
        "seq", F.col("keyword").alias("reg_keyword"), F.col("keyword_place_seq").alias("place_seq")
    )
    venues = firsts.join(reqs, "seq", "left").select(
        "venueid", "seq", "lat", "lng", "cateid", "category_name", "place_seq",
        F.when(F.col("reg_keyword").isNotNull(), keyword_id(F.col("reg_keyword"))).alias("query_id"),
    )
    fresh = keep(store.unseen("FQ_VENUE", venues, ["venueid"]))

    cats = accepted.where(F.col("cateid").isNotNull()).select("cateid", "seq", F.col("category_name").alias("name"))
    store.insert_rejects(rejects.unionByName(envelope_rejects(envelopes, ["venue"])))
    store.insert_new("FQ_CATEGORY", first_per_key(cats, ["cateid"], ["seq"]).select("cateid", "name"))
    store.insert_new("FQ_VENUE", fresh.select("venueid", "seq", "query_id", "lat", "lng", "cateid"))
    return fresh.select("venueid", "seq", "lat", "lng", "cateid", "category_name", "place_seq")


# --- check-ins ---------------------------------------------------------------------------------


def checkin_snapshots(envelopes: DataFrame) -> DataFrame:
    """One snapshot per decodable check-in with a venue and a head count; zeros kept."""
    return checkin_rows(envelopes).where(F.col("venueid").isNotNull() & F.col("count").isNotNull())


def checkin_reject_reason() -> Column:
    """Why a decoded check-in is not stored; null when it is."""
    return (
        F.when(F.col("venueid").isNull(), F.lit("null venue id"))
        .when(F.col("count").isNull(), F.lit("null count"))
        .when(F.col("count") < 0, F.lit("negative count"))
    )


def accepted_checkins(envelopes: DataFrame) -> DataFrame:
    """The snapshots that ``ingest_checkins`` stores, with or without a place."""
    return checkin_rows(envelopes).where(checkin_reject_reason().isNull())


def ingest_checkins(store: Store, envelopes: DataFrame, venue_map: DataFrame) -> DataFrame:
    """Store every accepted snapshot and feed the resolved ones; returns the snapshots with
    their place_seq (null when unresolved)."""
    rows = checkin_rows(envelopes)
    reason = checkin_reject_reason()
    rejects = _rejects(rows, "checkin", reason)
    snaps = rows.where(reason.isNull()).withColumn("id", stable_id("checkin", F.col("venueid"), F.col("seq")))
    fresh = store.unseen("FQ_CHECKIN", snaps, ["id"])
    placed = keep(feed.attach_place(fresh, venue_map))
    store.insert_rejects(rejects.unionByName(envelope_rejects(envelopes, ["checkin"])))
    store.insert_new("FEED", feed.feed_from_checkins(placed))
    store.insert_new("FQ_CHECKIN", placed.select("id", "seq", "venueid", "created_at", "count"))
    return placed.select("seq", "venueid", "created_at", "count", "place_seq")


# --- tips, photos and their authors ------------------------------------------------------------


def foursquare_users(items: DataFrame) -> DataFrame:
    """One user per id, from its first item (tips and photos share one arrival order)."""
    users = items.where(F.col("userid").isNotNull()).select(*ORDER, "userid", F.col("user_name").alias("name"), "gender")
    return first_per_key(users, ["userid"], ORDER).select("userid", "name", "gender")


def authored(tips: DataFrame, photos: DataFrame) -> DataFrame:
    """Tip and photo items together, with what they tell about their authors."""
    cols = [*ORDER, "userid", "user_name", "gender"]
    return tips.select(*cols).unionByName(photos.select(*cols))


def all_fq_items(envelopes: DataFrame) -> DataFrame:
    return authored(tip_items(envelopes), photo_items(envelopes))


def insert_users(store: Store, items: DataFrame) -> None:
    """Store the authors of the items that are not stored yet."""
    store.insert_new("FQ_USER", keep(foursquare_users(items)))


def _ingest_items(store: Store, envelopes: DataFrame, venue_map: DataFrame, kind: str, staged: DataFrame | None) -> DataFrame:
    if kind == "tips":
        rows, key, table, source, payload = tip_items, "tipid", "FQ_TIP", feed.feed_from_tips, "message"
    else:
        rows, key, table, source, payload = photo_items, "photoid", "FQ_PHOTO", feed.feed_from_photos, "photo"
    # Bodies are parsed once; rejects, first copies and authors read the staged items.
    items = keep(rows(envelopes)) if staged is None else staged
    reason = F.when(F.col(key).isNull(), F.lit("null id")).when(F.col("created_at").isNull(), F.lit("null time"))
    rejects = _rejects(items, kind, reason, key)
    accepted = items.where(reason.isNull()).select(*ORDER, key, "created_at", payload, "venueid", "userid")
    firsts = first_per_key(accepted, [key], ORDER)
    fresh = store.unseen(table, firsts, [key])
    placed = keep(feed.attach_place(fresh, venue_map))

    store.insert_rejects(rejects.unionByName(envelope_rejects(envelopes, [kind])))
    if staged is None:
        insert_users(store, items)
    store.insert_new("FEED", source(placed))
    store.insert_new(table, placed.select(key, "seq", "created_at", payload, "venueid", "userid"))
    return placed.select(key, "seq", "created_at", payload, "venueid", "userid", "place_seq")


def ingest_tips(store: Store, envelopes: DataFrame, venue_map: DataFrame, staged: DataFrame | None = None) -> DataFrame:
    """Store new tips and every new author, feed the resolved tips; returns the tips stored
    by this batch with their place_seq (null when unresolved). ``staged`` holds the
    tip items of the envelopes if the caller has them already; it then stores their authors too
    (those of tips and photos together)."""
    return _ingest_items(store, envelopes, venue_map, "tips", staged)


def tips_by_missing_field(envelopes: DataFrame) -> list[DataFrame]:
    """The first copy of every tip in three batches: without a text, by authors without a last name, the rest.

    Types read from the first two alone would differ from the third's, as one field is always missing there.
    """
    no_last_name = F.col("it.user.lastName").isNull().alias("no_last_name")
    found = tip_items(envelopes, no_last_name).where(F.col("tipid").isNotNull() & F.col("created_at").isNotNull())
    tips = keep(first_per_key(found, ["tipid"], ORDER))
    no_text = F.col("message").isNull()
    return [tips.where(no_text), tips.where(~no_text & F.col("no_last_name")), tips.where(~no_text & ~F.col("no_last_name"))]


def ingest_photos(store: Store, envelopes: DataFrame, venue_map: DataFrame, staged: DataFrame | None = None) -> DataFrame:
    """As ingest_tips, for photos; ``photo`` is the prefix followed by the suffix."""
    return _ingest_items(store, envelopes, venue_map, "photos", staged)

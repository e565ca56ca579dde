"""Batch loaders for JSON files: Facebook pages, posts and comments; Foursquare venues,
check-ins, tips, photos and popular hours; and the starter lists of places and keywords.

Files are taken in ``file_id`` order and items in list order; for every key the first
file and position win. The caller supplies each file's parent id (the keyword of a
page, the page of a post file, the post of a comment file, the venue of a Foursquare
activity file). Files that are not valid JSON are rejects.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from placetrail import schemas
from placetrail.functions.geo import parse_latlng, valid_point
from placetrail.functions.ids import stable_id
from placetrail.functions.text import full_name
from placetrail.functions.time import epoch_seconds, facebook_time
from placetrail.operators.dedup import first_per_key
from placetrail.plans.registration import Registration, register, write_registration
from placetrail.sources.files import file_rejects, parsed_files
from placetrail.sources.store import Store
from placetrail.session import keep

FILE_ORDER = ["file_id", "pos"]
# Seeds come before any envelope, so their order numbers lie below all arrival numbers.
BEFORE_ENVELOPES = 1 << 40

# --- Facebook ------------------------------------------------------------------------------------


def facebook_pages(files: DataFrame) -> DataFrame:
    pages = parsed_files(files, "fb_page", schemas.FB_PAGE_FILE).select(
        "file_id", F.col("b.id").alias("pageid"), F.col("parent_id").alias("query_id")
    ).where(F.col("pageid").isNotNull())
    return first_per_key(pages, ["pageid"], ["file_id"]).select("pageid", "query_id")


def _fb_items(files: DataFrame, kind: str, schema: str) -> DataFrame:
    return parsed_files(files, kind, schema).select(
        "file_id", "parent_id", F.posexplode("b.data").alias("pos", "it")
    )


def facebook_posts(files: DataFrame) -> DataFrame:
    posts = _fb_items(files, "fb_posts", schemas.FB_POSTS_FILE).select(
        *FILE_ORDER,
        F.col("it.id").alias("postid"),
        facebook_time(F.col("it.created_time")).alias("created_at"),
        F.col("it.message").alias("message"),
        F.col("parent_id").alias("pageid"),
    ).where(F.col("postid").isNotNull())
    return first_per_key(posts, ["postid"], FILE_ORDER).select("postid", "created_at", "message", "pageid")


def _comment_items(files: DataFrame) -> DataFrame:
    return _fb_items(files, "fb_comments", schemas.FB_COMMENTS_FILE).select(
        *FILE_ORDER,
        F.col("it.id").alias("commentid"),
        facebook_time(F.col("it.created_time")).alias("created_at"),
        F.col("it.message").alias("message"),
        F.col("parent_id").alias("postid"),
        F.col("it.from.id").alias("userid"),
        F.col("it.from.name").alias("name"),
    )


def facebook_comments(files: DataFrame) -> DataFrame:
    comments = _comment_items(files).where(F.col("commentid").isNotNull())
    return first_per_key(comments.drop("name"), ["commentid"], FILE_ORDER).select(
        "commentid", "created_at", "message", "postid", "userid"
    )


def facebook_users(files: DataFrame) -> DataFrame:
    users = _comment_items(files).where(F.col("userid").isNotNull()).select(*FILE_ORDER, "userid", "name")
    return first_per_key(users, ["userid"], FILE_ORDER).select("userid", "name")


def load_facebook(store: Store, files: DataFrame) -> DataFrame:
    """Write page, post, comment and user tables; returns each stored comment with its post's page."""
    fb = files.where(F.col("kind").isin("fb_page", "fb_posts", "fb_comments"))
    store.insert_rejects(file_rejects(fb))
    store.insert_new("FB_PAGE", facebook_pages(fb))
    store.insert_new("FB_POST", facebook_posts(fb))
    store.insert_new("FB_USER", facebook_users(fb))
    store.insert_new("FB_COMMENT", facebook_comments(fb))
    posts = store.read("FB_POST").select("postid", "pageid")
    return store.read("FB_COMMENT").join(posts, "postid", "left").select(
        "commentid", "created_at", "message", "postid", "userid", "pageid"
    )


# --- Foursquare ------------------------------------------------------------------------------------


def _fq_file_items(files: DataFrame, kind: str, schema: str, field: str) -> DataFrame:
    return parsed_files(files, kind, schema).select(
        "file_id", F.col("parent_id").alias("venueid"), F.posexplode(f"b.{field}.items").alias("pos", "it")
    )


def _fq_file_users(items: DataFrame) -> DataFrame:
    return items.select(
        *FILE_ORDER, F.col("it.user.id").alias("userid"),
        full_name(F.col("it.user.firstName"), F.col("it.user.lastName")).alias("name"),
        F.col("it.user.gender").alias("gender"),
    ).where(F.col("userid").isNotNull())


def _accepted(store: Store, rows: DataFrame, kind: str, item: str, reasons: dict[str, Column]) -> DataFrame:
    """The rows that no reason holds against; the others become rejects with the first that does."""
    reason = F.coalesce(*[F.when(test, F.lit(name)) for name, test in reasons.items()])
    pos = F.col("pos") if "pos" in rows.columns else F.lit(None).cast("int")
    store.insert_rejects(rows.where(reason.isNotNull()).select(
        F.col("file_id").alias("seq"), F.lit(kind).alias("kind"), pos.alias("pos"), F.col(item).alias("item_id"),
        reason.alias("reason"), F.lit(None).cast("string").alias("body")))
    return rows.where(reason.isNull())


def load_foursquare(store: Store, files: DataFrame) -> DataFrame:
    """Write venue, category, check-in, tip, photo and user tables from files, with no
    place resolution and no feed; returns each table's stored row count."""
    fq = files.where(F.col("kind").isin("fq_venue", "fq_checkin", "fq_tips", "fq_photos"))
    store.insert_rejects(file_rejects(fq))

    v = parsed_files(fq, "fq_venue", schemas.VENUE_BODY)
    first_cat = F.get(F.col("b.venue.categories"), 0)
    venues = v.select(
        "file_id", F.col("b.venue.id").alias("venueid"), F.col("b.venue.location.lat").alias("lat"),
        F.col("b.venue.location.lng").alias("lng"), first_cat.getField("id").alias("cateid"),
        first_cat.getField("name").alias("category_name"),
    )
    located = F.coalesce(valid_point(F.col("lat"), F.col("lng")), F.lit(False))
    venues = _accepted(store, venues, "fq_venue", "venueid", {
        "null venue id": F.col("venueid").isNull(), "bad location": ~located})
    cats = venues.where(F.col("cateid").isNotNull()).select("file_id", "cateid", F.col("category_name").alias("name"))

    c = _accepted(store, parsed_files(fq, "fq_checkin", schemas.CHECKIN_BODY).select(
        "file_id", F.col("parent_id").alias("venueid"), F.col("b.hereNow.count").alias("count")
    ), "fq_checkin", "venueid", {
        "null venue id": F.col("venueid").isNull(), "null count": F.col("count").isNull(), "negative count": F.col("count") < 0})

    tips = _fq_file_items(fq, "fq_tips", schemas.TIPS_BODY, "tips")
    photos = _fq_file_items(fq, "fq_photos", schemas.PHOTOS_BODY, "photos")
    tip_rows = _accepted(store, tips.select(
        *FILE_ORDER, F.col("it.id").alias("tipid"), epoch_seconds(F.col("it.createdAt")).alias("created_at"),
        F.col("it.text").alias("message"), "venueid", F.col("it.user.id").alias("userid"),
    ), "fq_tips", "tipid", {"null id": F.col("tipid").isNull(), "bad time": F.col("created_at").isNull()})
    photo_rows = _accepted(store, photos.select(
        *FILE_ORDER, F.col("it.id").alias("photoid"), epoch_seconds(F.col("it.createdAt")).alias("created_at"),
        F.concat(F.col("it.prefix"), F.col("it.suffix")).alias("photo"), "venueid", F.col("it.user.id").alias("userid"),
    ), "fq_photos", "photoid", {"null id": F.col("photoid").isNull(), "bad time": F.col("created_at").isNull()})
    users = _fq_file_users(tips).unionByName(_fq_file_users(photos))

    store.insert_new("FQ_USER", first_per_key(users, ["userid"], FILE_ORDER).select("userid", "name", "gender"))
    store.insert_new("FQ_CATEGORY", first_per_key(cats, ["cateid"], ["file_id"]).select("cateid", "name"))
    store.insert_new(
        "FQ_CHECKIN",
        c.select(
            stable_id("checkin-file", F.col("file_id")).alias("id"), F.lit(None).cast("bigint").alias("seq"),
            "venueid", F.lit(None).cast("timestamp").alias("created_at"), "count",
        ),
    )
    store.insert_new(
        "FQ_TIP", first_per_key(tip_rows, ["tipid"], FILE_ORDER).select(
            "tipid", F.lit(None).cast("bigint").alias("seq"), "created_at", "message", "venueid", "userid")
    )
    store.insert_new(
        "FQ_PHOTO", first_per_key(photo_rows, ["photoid"], FILE_ORDER).select(
            "photoid", F.lit(None).cast("bigint").alias("seq"), "created_at", "photo", "venueid", "userid")
    )
    store.insert_new(
        "FQ_VENUE", first_per_key(venues, ["venueid"], ["file_id"]).select(
            "venueid", F.lit(None).cast("bigint").alias("seq"), F.lit(None).cast("string").alias("query_id"),
            "lat", "lng", "cateid")
    )
    from placetrail.plans.batch import table_counts

    return table_counts(store, ["FQ_VENUE", "FQ_CATEGORY", "FQ_CHECKIN", "FQ_TIP", "FQ_PHOTO", "FQ_USER"])


def popular_hours(files: DataFrame) -> DataFrame:
    """One row per venue and day of its popular timeframes, from each timeframe's first open
    interval; the first file and timeframe win for a (venue, day)."""
    h = parsed_files(files, "fq_hours", schemas.HOURS_FILE).select(
        "file_id", F.col("parent_id").alias("venueid"), F.posexplode("b.popular.timeframes").alias("tpos", "tf")
    )
    first_open = F.get(F.col("tf.open"), 0)
    days = h.select(
        "file_id", "tpos", "venueid", F.explode("tf.days").alias("day"),
        first_open.getField("start").alias("start"), first_open.getField("end").alias("end"),
    ).where(F.col("venueid").isNotNull() & F.col("day").isNotNull() & first_open.isNotNull())
    return first_per_key(days, ["venueid", "day"], ["file_id", "tpos"]).select("venueid", "day", "start", "end")


def load_popular_hours(store: Store, files: DataFrame) -> DataFrame:
    """Store the popular hours of valid hour files; a (venue, day) already stored is kept."""
    store.insert_rejects(file_rejects(files.where(F.col("kind") == "fq_hours")))
    store.insert_new("FQ_POPULARHOUR", popular_hours(files))
    return store.read("FQ_POPULARHOUR")


# --- starter lists ---------------------------------------------------------------------------------


def seed_items(files: DataFrame) -> DataFrame:
    """Entries of the place lists, then of the keyword lists, each in file then list order,
    numbered from 1: (item_no, keyword, geolocation, has_point)."""
    places = parsed_files(files, "places", schemas.PLACES_FILE).select(
        F.lit(0).alias("part"), "file_id", F.posexplode("b.places").alias("pos", "e")
    ).select("part", "file_id", "pos", F.col("e.name").alias("keyword"), F.col("e.geolocation").alias("geolocation"))
    queries = parsed_files(files, "queries", schemas.QUERIES_FILE).select(
        F.lit(1).alias("part"), "file_id", F.posexplode("b.queries").alias("pos", "e")
    ).select("part", "file_id", "pos", F.col("e.keyword").alias("keyword"), F.lit(None).cast("string").alias("geolocation"))
    entries = places.unionByName(queries)
    # Number entries by the running total of list lengths over files, so the ordering
    # window runs over one row per file rather than one per entry.
    per_file = entries.groupBy("part", "file_id").agg(F.count(F.lit(1)).alias("n"))
    w = Window.orderBy("part", "file_id").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_file.select("part", "file_id", F.coalesce(F.sum("n").over(w), F.lit(0)).alias("offset"))
    return entries.join(offsets, ["part", "file_id"]).select(
        (F.col("offset") + F.col("pos") + 1).cast("bigint").alias("item_no"), "keyword", "geolocation",
        (F.col("part") == 0).alias("is_place"),
    )


def seed_requests(files: DataFrame) -> DataFrame:
    """Seed entries as registration requests, ordered before every envelope."""
    items = seed_items(files)
    p = parse_latlng(F.col("geolocation"))
    return items.select(
        (F.col("item_no") - BEFORE_ENVELOPES).alias("seq"),
        F.when(F.col("is_place"), F.lit("seed_place")).otherwise(F.lit("seed_keyword")).alias("kind"),
        "keyword",
        F.col("geolocation").isNotNull().alias("has_point"),
        p.getField("ok").alias("point_ok"),
        p.getField("lat").alias("lat"),
        p.getField("lng").alias("lng"),
    )


def seed_places(spark: SparkSession, store: Store, files: DataFrame, gazetteer: DataFrame) -> Registration:
    """Register the starter lists before any envelope, with the rules of live registration."""
    reg = register(spark, seed_requests(files), gazetteer, store.read("PLACE"), store.read("QUERY"))
    reg.requests = keep(reg.requests)
    store.insert_rejects(file_rejects(files.where(F.col("kind").isin("places", "queries"))))
    write_registration(store, reg)
    return reg

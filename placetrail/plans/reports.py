"""Reports and small jobs over stored tables and inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placetrail import schemas
from placetrail.functions.geo import parse_latlng
from placetrail.functions.time import epoch_seconds, facebook_time, iso_time, minute_of_day, twitter_time
from placetrail.plans.items import checkin_rows, photo_items, tip_items, tweet_items
from placetrail.sources.envelopes import decoded
from placetrail.sources.files import parsed_files
from placetrail.sources.store import Store


def venue_keywords(envelopes: DataFrame, venues: DataFrame, keywords: DataFrame) -> DataFrame:
    """Every venue id named by check-in, tip or photo envelopes, with the keyword its stored
    venue row points to (null when the venue is not stored)."""
    named = None
    for kind in ("checkin", "tips", "photos"):
        ids = decoded(envelopes, kind).select(F.col("b.venueId").alias("venueid"))
        named = ids if named is None else named.unionByName(ids)
    named = named.where(F.col("venueid").isNotNull()).distinct()
    kw = venues.select("venueid", "query_id").join(
        keywords.select(F.col("id").alias("query_id"), "keyword"), "query_id", "left"
    )
    return named.join(kw, "venueid", "left").select("venueid", "keyword")


def list_venues(venues: DataFrame) -> DataFrame:
    """Every stored venue as one JSON object (null values left out)."""
    return venues.select("venueid", F.to_json(F.struct("venueid", "query_id", "lat", "lng", "cateid")).alias("json"))


def keyword_place_audit(keywords: DataFrame, places: DataFrame) -> DataFrame:
    """Full outer match of keywords and places by the keyword's kept place."""
    k = keywords.select("keyword", F.col("place_seq").alias("k_place"))
    p = places.select(F.col("place_seq").alias("p_place"))
    return k.join(p, k["k_place"] == p["p_place"], "full_outer").select(
        "keyword", F.coalesce("k_place", "p_place").alias("place_seq")
    )


def place_activity(tips: DataFrame, places: DataFrame) -> DataFrame:
    """Resolved tips with their place's founding seq, name and point."""
    p = places.select("place_seq", F.col("name").alias("place_name"), F.col("lat").alias("place_lat"),
                      F.col("lng").alias("place_lng"))
    return tips.where(F.col("place_seq").isNotNull()).join(p, "place_seq").select(
        "tipid", "created_at", "message", "place_seq", "place_name", "place_lat", "place_lng"
    )


def place_activity_counts(feed: DataFrame) -> DataFrame:
    """Feed rows per (place, source), with the first and last activity time."""
    return feed.where(F.col("place_seq").isNotNull()).groupBy("place_seq", "source").agg(
        F.count(F.lit(1)).alias("rows"), F.min("created_at").alias("first_at"), F.max("created_at").alias("last_at")
    )


def delete_where(store: Store, table: str, column: str, value: str) -> DataFrame:
    """Replace a table by itself without the rows whose ``column`` equals ``value`` exactly;
    rows where the column is null stay. Readers see the old or the new table, never a mix."""
    current = store.read(table)
    kept = current.where(~F.col(column).eqNullSafe(F.lit(value)))
    store.replace(table, kept)
    return store.read(table)


def most_common(df: DataFrame, column: str) -> str | None:
    """The most frequent non-null value of a column, ties broken by the smallest value."""
    row = (
        df.where(F.col(column).isNotNull()).groupBy(column).count()
        .orderBy(F.desc("count"), F.asc(column)).select(column).first()
    )
    return row[0] if row else None


def first_rows(df: DataFrame, key: str, n: int) -> DataFrame:
    """The first n rows of a table by its key (binary order)."""
    return df.orderBy(F.asc(key)).limit(n)


def lookup_by_key(df: DataFrame, column: str, value: str) -> DataFrame:
    """Every row whose column equals the value exactly; the filter reaches the Parquet scan."""
    return df.where(F.col(column) == F.lit(value))


def filter_people(people: DataFrame, low: int = 13, high: int = 19, not_name: str = "Deenok",
                  contains: str = "a") -> DataFrame:
    """Rows with age in [low, high], a name other than ``not_name`` (null names kept by that
    test) and a name containing ``contains`` (case-sensitive)."""
    age_ok = F.col("age").between(low, high)
    name_ok = ~F.col("name").eqNullSafe(F.lit(not_name))
    return people.where(age_ok & name_ok & F.col("name").contains(contains))


def timestamp_texts(envelopes: DataFrame, files: DataFrame, export: DataFrame) -> DataFrame:
    """(style, raw, ts): distinct provider time texts in every style, each parsed to UTC."""
    tw = tweet_items(envelopes).select(F.lit("twitter").alias("style"), F.col("created_at_text").alias("raw"))
    fb = (
        parsed_files(files, "fb_posts", schemas.FB_POSTS_FILE).select(F.explode("b.data.created_time").alias("raw"))
        .unionByName(parsed_files(files, "fb_comments", schemas.FB_COMMENTS_FILE).select(
            F.explode("b.data.created_time").alias("raw")))
        .select(F.lit("facebook").alias("style"), "raw")
    )
    ex = export.select(F.lit("export").alias("style"), F.col("created_at").getField("$date").alias("raw"))
    ep = decoded(envelopes, "tips").select(F.explode("b.tips.items.createdAt").alias("n")).select(
        F.lit("epoch").alias("style"), F.col("n").cast("string").alias("raw")
    )
    texts = tw.unionByName(fb).unionByName(ex).unionByName(ep).where(F.col("raw").isNotNull()).distinct()
    ts = (
        F.when(F.col("style") == "twitter", twitter_time(F.col("raw")))
        .when(F.col("style") == "facebook", facebook_time(F.col("raw")))
        .when(F.col("style") == "export", iso_time(F.col("raw")))
        .when(F.col("style") == "epoch", epoch_seconds(F.col("raw")))
    )
    return texts.select("style", "raw", ts.alias("ts"))


def coordinate_texts(envelopes: DataFrame, files: DataFrame) -> DataFrame:
    """(raw, ok, lat, lng): distinct 'lat,lng' texts of place requests and starter place lists."""
    env = decoded(envelopes, "place").select(F.col("b.geolocation").alias("raw"))
    seeds = parsed_files(files, "places", schemas.PLACES_FILE).select(
        F.explode("b.places.geolocation").alias("raw")
    )
    raw = env.unionByName(seeds).where(F.col("raw").isNotNull()).distinct()
    p = parse_latlng(F.col("raw"))
    return raw.select("raw", p.getField("ok").alias("ok"), p.getField("lat").alias("lat"), p.getField("lng").alias("lng"))


def unresolved_activity(store: Store) -> DataFrame:
    """Stored activity (source, source_id, seq, venueid) whose venue gives it no place, with why:
    'unknown venue', 'venue registered later' or 'venue without place'."""
    from placetrail.plans.feed import venue_places

    activity = (
        store.read("FQ_TIP").select(F.lit("FQ_TIP").alias("source"), F.col("tipid").alias("source_id"), "seq", "venueid")
        .unionByName(store.read("FQ_PHOTO").select(
            F.lit("FQ_PHOTO").alias("source"), F.col("photoid").alias("source_id"), "seq", "venueid"))
        .unionByName(store.read("FQ_CHECKIN").select(
            F.lit("FQ_CHECKIN").alias("source"), F.col("seq").cast("string").alias("source_id"), "seq", "venueid"))
    )
    venues = store.read("FQ_VENUE").select("venueid", F.col("seq").alias("vseq"))
    placed = venue_places(store.read("FQ_VENUE"), store.read("QUERY"), store.read("PLACE")).select("venueid", "place_seq")
    joined = activity.join(venues, "venueid", "left").join(placed, "venueid", "left")
    reason = (
        F.when(F.col("vseq").isNull(), F.lit("unknown venue"))
        .when(F.col("vseq") >= F.col("seq"), F.lit("venue registered later"))
        .when(F.col("place_seq").isNull(), F.lit("venue without place"))
    )
    return joined.where(reason.isNotNull()).select("source", "source_id", "seq", "venueid", reason.alias("reason"))


# Venues publish their hours in Thai time, which has no summer time.
VENUE_ZONE = "Asia/Bangkok"


def busy_hours(checkins: DataFrame, hours: DataFrame, zone: str = VENUE_ZONE) -> DataFrame:
    """Head counts of each venue by weekday (1 is Monday) and hour, beside its published popular hours.

    ``checkins`` has venueid, created_at (UTC) and count; ``hours`` has venueid, day, start and end
    ('HHmm'). ``popular`` tells whether the hour's first minute lies in that day's interval, and is
    null when the venue publishes none that can be read. An interval that ends past midnight covers
    the rest of its own day only. A busy venue is counted in every task before the shuffle.
    """
    local = F.from_utc_timestamp("created_at", zone)
    counted = checkins.groupBy("venueid", (F.weekday(local) + 1).alias("day"), F.hour(local).alias("hour")).agg(
        F.count(F.lit(1)).alias("snapshots"), F.avg("count").alias("mean_count"), F.max("count").alias("max_count"))
    published = hours.select("venueid", "day", minute_of_day(F.col("start")).alias("opens"), minute_of_day(F.col("end")).alias("closes"))
    minute = F.col("hour") * 60
    popular = (minute >= F.col("opens")) & ((minute < F.col("closes")) | (F.col("closes") <= F.col("opens")))
    popular = F.when(F.col("opens").isNotNull() & F.col("closes").isNotNull(), popular)
    return counted.join(published, ["venueid", "day"], "left").select(
        "venueid", "day", "hour", "snapshots", "mean_count", "max_count", popular.alias("popular"))

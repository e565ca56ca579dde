"""Runnable jobs: each takes a session and the folder of input tables and returns a DataFrame.

Jobs that store tables write them to a fresh store in the session's shared checkpoint
folder and return what they stored, so every job can be run on its own and re-run
without touching earlier results. The input folder holds one ``<name>.parquet`` per
input table (``envelopes``, ``gazetteer``, ``loader_files``, ``tweet_export``,
``people_lines``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placetrail.operators.dedup import first_per_key, keys_present as keys_present_op
from placetrail.operators.gazetteer import best_entry, completions, keyword_matches
from placetrail.operators.selection import kth_smallest
from placetrail.plans import backfill, batch, feed, foursquare, items, loaders, places, reports, twitter, upkeep
from placetrail.plans.registration import register_envelopes
from placetrail.session import fresh_folder, keep
from placetrail.sources import envelopes as env_source
from placetrail.sources import files as file_source
from placetrail.sources.inputs import read_input, stream_input
from placetrail.sources.store import Store
from placetrail.streaming import ingest as streaming


def _inputs(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_input(spark, data_dir, n) for n in names]


def new_store(spark: SparkSession) -> Store:
    """An empty store in a fresh folder under the session's shared checkpoint folder."""
    return Store(spark, fresh_folder(spark, "store"))


# --- decoding and flattening -----------------------------------------------------------------------


def decode_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every envelope with whether it decodes, why not, and how many records it yields; the
    undecodable ones are stored in the rejects table with their body and reason."""
    (env,) = _inputs(spark, data_dir, "envelopes")
    new_store(spark).insert_rejects(env_source.envelope_rejects(env))
    return env_source.decode_payloads(env)


def unnest_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per element of the tweet, tip and photo item lists, with parent id and positions."""
    (env,) = _inputs(spark, data_dir, "envelopes")
    return items.unnest_items(env)


def flatten_tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every tweet element as a typed row (time, text, hashtags, point, favourites, author, keyword id)."""
    (env,) = _inputs(spark, data_dir, "envelopes")
    return twitter.flatten_tweets(env)


def twitter_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """One tweet author per user id, from the first tweet element that names it."""
    (env,) = _inputs(spark, data_dir, "envelopes")
    return twitter.twitter_users(env)


def flatten_venues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every venue body as a row with its own point and first category id."""
    (env,) = _inputs(spark, data_dir, "envelopes")
    v = items.venue_rows(env)
    return v.select("seq", "venueid", "lat", "lng", "cateid")


def venue_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """One category per id, counting only each venue body's first category."""
    (env,) = _inputs(spark, data_dir, "envelopes")
    return foursquare.venue_categories(env)


def checkin_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every check-in with a venue and a head count, stamped with its arrival time."""
    (env,) = _inputs(spark, data_dir, "envelopes")
    return foursquare.checkin_snapshots(env).select("seq", "venueid", "created_at", "count")


def flatten_tips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every tip item as a typed row with its venue and author."""
    (env,) = _inputs(spark, data_dir, "envelopes")
    return items.tip_items(env).select("seq", "pos", "tipid", "created_at", "message", "venueid", "userid")


def flatten_photos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every photo item as a typed row with its URL, venue and author."""
    (env,) = _inputs(spark, data_dir, "envelopes")
    return items.photo_items(env).select("seq", "pos", "photoid", "created_at", "photo", "venueid", "userid")


def foursquare_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """One author per user id over tip and photo items, with full name and gender."""
    (env,) = _inputs(spark, data_dir, "envelopes")
    return foursquare.foursquare_users(foursquare.all_fq_items(env))


def first_photo_per_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct photo items by id, the earliest arrival winning."""
    (env,) = _inputs(spark, data_dir, "envelopes")
    p = items.photo_items(env).where(F.col("photoid").isNotNull()).select(*items.ORDER, "photoid", "suffix", "userid")
    return first_per_key(p, ["photoid"], items.ORDER).select("photoid", "seq", "pos", "suffix", "userid")


def normalize_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct provider time text with the UTC instant it denotes."""
    env, files, export = _inputs(spark, data_dir, "envelopes", "loader_files", "tweet_export")
    return reports.timestamp_texts(env, files, export)


def normalize_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct 'lat,lng' text with its parsed point, or not ok."""
    env, files = _inputs(spark, data_dir, "envelopes", "loader_files")
    return reports.coordinate_texts(env, files)


# --- places and keywords ---------------------------------------------------------------------------


def _registered(spark: SparkSession, data_dir: str) -> Store:
    env, gaz = _inputs(spark, data_dir, "envelopes", "gazetteer")
    env = env_source.laid_out(env.where(F.col("kind").isin("place", "venue")))
    store = new_store(spark)
    register_envelopes(spark, store, env, gaz)
    return store


def register_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every accepted place or venue request with its place and its keyword's kept place."""
    store = _registered(spark, data_dir)
    return store.read("REGISTRATION").select(
        "seq", "keyword", "place_seq", "place_lat", "place_lng", "keyword_place_seq"
    )


def place_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The places founded by registering every request, with stable generated ids."""
    store = _registered(spark, data_dir)
    return store.read("PLACE").select("id", "place_seq", "name", "lat", "lng")


def keyword_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The keywords registered by every request, each with the place it keeps."""
    store = _registered(spark, data_dir)
    return store.read("QUERY").select("keyword", "id", "first_seq", "place_seq", "frequency")


def resolve_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every accepted request with whether its keyword was new and the keyword's kept place."""
    store = _registered(spark, data_dir)
    return store.read("REGISTRATION").select("seq", "keyword", "is_new", "keyword_place_seq")


def first_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five keywords that sort first, with their first request's seq."""
    store = _registered(spark, data_dir)
    q = store.read("QUERY").select("keyword", F.col("first_seq"))
    return reports.first_rows(q, "keyword", 5)


def keyword_place_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keywords and places matched in full outer fashion, showing places no keyword points to."""
    store = _registered(spark, data_dir)
    return reports.keyword_place_audit(store.read("QUERY"), store.read("PLACE"))


def delete_most_common_place_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place table rewritten without its most common place name."""
    store = _registered(spark, data_dir)
    name = reports.most_common(store.read("PLACE"), "name")
    out = reports.delete_where(store, "PLACE", "name", name) if name is not None else store.read("PLACE")
    return out.select("place_seq", "name", "lat", "lng")


def reverse_geocode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every place with the address of the nearest gazetteer entry within 100 m."""
    (gaz,) = _inputs(spark, data_dir, "gazetteer")
    store = _registered(spark, data_dir)
    return places.reverse_geocode(store.read("PLACE"), gaz)


def resolve_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places founded by venue points alone, in arrival order, by the 100 m rule."""
    (env,) = _inputs(spark, data_dir, "envelopes")
    return places.resolve_venue_points(spark, env)


def match_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyword-only requests whose candidates lie within 100 m of an earlier place with a point."""
    env, gaz = _inputs(spark, data_dir, "envelopes", "gazetteer")
    return places.match_candidates(spark, env, gaz)


def radius_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pairs of venues at most 100 m apart, with the distance."""
    (env,) = _inputs(spark, data_dir, "envelopes")
    return places.venue_pairs(env)


def _place_keywords(env: DataFrame) -> DataFrame:
    return env_source.decoded(env, "place").select(F.col("b.keyword").alias("keyword"))


def geocode_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place keywords paired with the gazetteer entries whose name or alias matches."""
    env, gaz = _inputs(spark, data_dir, "envelopes", "gazetteer")
    return keyword_matches(_place_keywords(env), gaz)


def autocomplete_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completions within one country for keywords with no exact gazetteer match."""
    env, gaz = _inputs(spark, data_dir, "envelopes", "gazetteer")
    kws = _place_keywords(env)
    missing = kws.join(keyword_matches(kws, gaz).select("keyword"), "keyword", "left_anti")
    return completions(missing, gaz).select("keyword", "gaz_id", "name", "rank")


def pick_candidate(spark: SparkSession, data_dir: str) -> DataFrame:
    """One gazetteer entry per keyword: the best-ranked match, else the best completion."""
    env, gaz = _inputs(spark, data_dir, "envelopes", "gazetteer")
    kws = _place_keywords(env)
    exact = keyword_matches(kws, gaz)
    missing = kws.join(exact.select("keyword"), "keyword", "left_anti")
    rows = exact.select("keyword", "gaz_id", "rank", "lat", "lng").unionByName(
        completions(missing, gaz).select("keyword", "gaz_id", "rank", "lat", "lng")
    )
    return best_entry(rows, ["lat", "lng"]).select("keyword", "gaz_id", "lat", "lng")


# --- Foursquare and the feed -----------------------------------------------------------------------


def _venues(spark: SparkSession, data_dir: str, *kinds: str) -> tuple[Store, DataFrame, DataFrame]:
    """Store all venues; the envelopes returned hold the requests of places, venues and ``kinds``."""
    env, gaz = _inputs(spark, data_dir, "envelopes", "gazetteer")
    env = env_source.laid_out(env.where(F.col("kind").isin("place", "venue", *kinds)))
    store = new_store(spark)
    reg = register_envelopes(spark, store, env, gaz)
    venues = foursquare.ingest_venues(store, env, reg)
    return store, env, venues


def ingest_venues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Venues stored by registering every venue envelope, with category and place."""
    _, _, venues = _venues(spark, data_dir)
    return venues


def scan_venue_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The venue table read back under its declared schema."""
    store, _, _ = _venues(spark, data_dir)
    return store.read("FQ_VENUE").select("venueid", "query_id", "lat", "lng", "cateid")


def list_venues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored venue exported as one JSON object."""
    store, _, _ = _venues(spark, data_dir)
    return reports.list_venues(store.read("FQ_VENUE"))


def venue_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every venue named by activity, with the keyword its stored venue points to."""
    store, env, _ = _venues(spark, data_dir, "checkin", "tips", "photos")
    return reports.venue_keywords(env, store.read("FQ_VENUE"), store.read("QUERY"))


def venue_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored venue with its place (through its keyword), the place's name and point."""
    store, _, _ = _venues(spark, data_dir)
    vp = feed.venue_places(store.read("FQ_VENUE"), store.read("QUERY"), store.read("PLACE"))
    return vp.select("venueid", "place_seq", "place_name", F.col("place_lat").alias("lat"), F.col("place_lng").alias("lng"))


def venue_place_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored venue with the name of its place."""
    store, _, _ = _venues(spark, data_dir)
    vp = feed.venue_places(store.read("FQ_VENUE"), store.read("QUERY"), store.read("PLACE"))
    return vp.select("venueid", "place_name")


def _with_venues(spark: SparkSession, data_dir: str, *kinds: str):
    store, env, _ = _venues(spark, data_dir, *kinds)
    return store, env, feed.stored_venue_places(store)


def ingest_checkins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every accepted check-in stored, resolved ones fed; returns snapshots with their place."""
    store, env, vm = _with_venues(spark, data_dir, "checkin")
    return foursquare.ingest_checkins(store, env, vm)


def ingest_tips(spark: SparkSession, data_dir: str) -> DataFrame:
    """New tips and authors stored, resolved tips fed; returns the tips with their place."""
    store, env, vm = _with_venues(spark, data_dir, "tips")
    return foursquare.ingest_tips(store, env, vm)


def ingest_photos(spark: SparkSession, data_dir: str) -> DataFrame:
    """New photos and authors stored, resolved photos fed; returns the photos with their place."""
    store, env, vm = _with_venues(spark, data_dir, "photos")
    return foursquare.ingest_photos(store, env, vm)


def feed_from_checkins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed rows of resolved check-ins, at their place's point."""
    store, env, vm = _with_venues(spark, data_dir, "checkin")
    foursquare.ingest_checkins(store, env, vm)
    return store.read("FEED").where(F.col("source") == "FQ_CHECKIN").drop("place_id")


def feed_from_tips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed rows of resolved tips, at their place's point."""
    store, env, vm = _with_venues(spark, data_dir, "tips")
    foursquare.ingest_tips(store, env, vm)
    return store.read("FEED").where(F.col("source") == "FQ_TIP").drop("place_id")


def feed_from_photos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed rows of resolved photos, at their place's point."""
    store, env, vm = _with_venues(spark, data_dir, "photos")
    foursquare.ingest_photos(store, env, vm)
    return store.read("FEED").where(F.col("source") == "FQ_PHOTO").drop("place_id")


def place_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is happening at each place: resolved tips with their place's name and point."""
    store, env, vm = _with_venues(spark, data_dir, "tips")
    tips = foursquare.ingest_tips(store, env, vm)
    return reports.place_activity(tips, store.read("PLACE"))


def attach_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored tip, photo and snapshot, resolved to a place or not."""
    store, env, vm = _with_venues(spark, data_dir, "checkin", "tips", "photos")
    c = foursquare.ingest_checkins(store, env, vm).select(
        F.lit("FQ_CHECKIN").alias("source"), F.col("seq").cast("string").alias("source_id"), "venueid", "place_seq")
    t = foursquare.ingest_tips(store, env, vm).select(
        F.lit("FQ_TIP").alias("source"), F.col("tipid").alias("source_id"), "venueid", "place_seq")
    p = foursquare.ingest_photos(store, env, vm).select(
        F.lit("FQ_PHOTO").alias("source"), F.col("photoid").alias("source_id"), "venueid", "place_seq")
    rows = c.unionByName(t).unionByName(p)
    return rows.select("source", "source_id", "venueid", F.col("place_seq").isNotNull().alias("resolved"), "place_seq")


def lookup_tips_of_busiest_venue(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stored tips of the venue named by the most tip envelopes."""
    (env,) = _inputs(spark, data_dir, "envelopes")
    venue = reports.most_common(env_source.decoded(env, "tips").select(F.col("b.venueId").alias("venueid")), "venueid")
    store = new_store(spark)
    vm = spark.createDataFrame([], "venueid STRING, vseq BIGINT, place_seq BIGINT, place_lat DOUBLE, place_lng DOUBLE")
    foursquare.ingest_tips(store, env, vm)
    return reports.lookup_by_key(store.read("FQ_TIP"), "venueid", venue).select("tipid", "created_at", "message")


def _tip_batches(env: DataFrame, parts: int = 4) -> list[DataFrame]:
    """Envelopes split into consecutive seq ranges (the last one takes the rest)."""
    bounds = [kth_smallest(env, "seq", q) for q in _quantile_ranks(env, parts)]
    out, low = [], None
    for b in bounds:
        cond = F.col("seq") <= b if low is None else (F.col("seq") > low) & (F.col("seq") <= b)
        out.append(env.where(cond))
        low = b
    out.append(env.where(F.col("seq") > low) if low is not None else env)
    return out


def _quantile_ranks(env: DataFrame, parts: int) -> list[int]:
    n = env.count()
    return sorted({max(1, (n * i) // parts) for i in range(1, parts)}) if n else []


def insert_new_tips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tips inserted batch by batch (and one batch replayed): the first occurrence of every id."""
    (env,) = _inputs(spark, data_dir, "envelopes")
    env = env_source.laid_out(env.where(F.col("kind") == "tips"))
    store = new_store(spark)
    vm = spark.createDataFrame([], "venueid STRING, vseq BIGINT, place_seq BIGINT, place_lat DOUBLE, place_lng DOUBLE")
    batches = _tip_batches(env)
    for b in batches:
        foursquare.ingest_tips(store, b, vm)
    if len(batches) > 1:
        foursquare.ingest_tips(store, batches[1], vm)
    return store.read("FQ_TIP").select("tipid", "seq", "message")


def append_checkins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check-ins appended in several batches by arrival, after one that holds none."""
    (env,) = _inputs(spark, data_dir, "envelopes")
    store = new_store(spark)
    vm = spark.createDataFrame([], "venueid STRING, vseq BIGINT, place_seq BIGINT, place_lat DOUBLE, place_lng DOUBLE")
    env = keep(env)
    for b in [env.where("kind != 'checkin'"), *_tip_batches(env, 6)]:
        foursquare.ingest_checkins(store, b, vm)
    return store.read("FQ_CHECKIN").select("seq", "venueid", "count")


def append_typed_tips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tips appended in batches that lack a text or every author's last name; one schema reads all."""
    (env,) = _inputs(spark, data_dir, "envelopes")
    store = new_store(spark)
    columns = ["tipid", "seq", "created_at", "message", "venueid", "userid"]
    for batch in foursquare.tips_by_missing_field(env):
        store.append("FQ_TIP", batch.select(*columns))
    return store.read("FQ_TIP").select("tipid", "created_at", "message", "venueid", "userid")


def keys_present(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tip ids of the later half of the envelopes, and whether the earlier half stored them."""
    (env,) = _inputs(spark, data_dir, "envelopes")
    env = keep(env)
    n = env.count()
    m = kth_smallest(env, "seq", (n + 1) // 2)
    store = new_store(spark)
    vm = spark.createDataFrame([], "venueid STRING, vseq BIGINT, place_seq BIGINT, place_lat DOUBLE, place_lng DOUBLE")
    foursquare.ingest_tips(store, env.where(F.col("seq") <= m), vm)
    batch_ids = items.tip_items(env.where(F.col("seq") > m)).select("tipid")
    return keys_present_op(batch_ids, store.read("FQ_TIP"), "tipid")


# --- Twitter ---------------------------------------------------------------------------------------


def _tweets(spark: SparkSession, data_dir: str) -> tuple[Store, DataFrame]:
    (env,) = _inputs(spark, data_dir, "envelopes")
    store = new_store(spark)
    return store, twitter.ingest_tweets(store, env)


def ingest_tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    """New tweets stored with their authors, archive lines and feed rows."""
    _, tweets = _tweets(spark, data_dir)
    return tweets


def feed_from_tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed rows of stored tweets, with their own point and given place id."""
    store, _ = _tweets(spark, data_dir)
    return store.read("FEED").where(F.col("source") == "twitter").drop("place_seq")


def latest_tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten newest stored tweets, ranked."""
    store, _ = _tweets(spark, data_dir)
    return twitter.latest_tweets(store.read("TW_TWEET"))


def archive_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """The archive lines parsed back, one row per stored tweet, with its arrival seq."""
    store, _ = _tweets(spark, data_dir)
    lines = spark.read.text(store.path("TW_ARCHIVE"))
    parsed = lines.select(F.get_json_object("value", "$.id_str").alias("id_str"), F.col("value").alias("line"))
    return parsed.join(store.read("TW_TWEET").select(F.col("id").alias("id_str"), "seq"), "id_str", "left").select(
        "id_str", "seq", "line"
    )


def read_json_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw tweet archive read back under the tweet schema."""
    store, _ = _tweets(spark, data_dir)
    a = twitter.read_archive(store)
    return a.select("id_str", "created_at", "text", F.col("user.id_str").alias("user_id"))


# --- the whole envelope table ----------------------------------------------------------------------


def _batch(spark: SparkSession, data_dir: str) -> Store:
    env, gaz = _inputs(spark, data_dir, "envelopes", "gazetteer")
    store = new_store(spark)
    batch.ingest_step(spark, store, env, gaz)
    return store


def ingest_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every request kind over the whole envelope table; one row per stored table and its count."""
    return batch.table_counts(_batch(spark, data_dir))


def activity_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The activity feed of a batch run over every envelope."""
    return _batch(spark, data_dir).read("FEED").select(*feed.FEED_COLUMNS)


def place_activity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed rows per place and source, with first and last activity time."""
    return reports.place_activity_counts(_batch(spark, data_dir).read("FEED"))


FEED_ROWS_BY_SOURCE_SQL = "SELECT source, COUNT(*) AS rows FROM FEED GROUP BY source"


def sql_over_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored table exposed to SQL by name; answers feed rows per source."""
    store = _batch(spark, data_dir)
    store.register_views()
    return spark.sql(FEED_ROWS_BY_SOURCE_SQL)


def unresolved_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored tips, photos and check-ins that stay out of the feed, with the reason."""
    store = _batch(spark, data_dir)
    return reports.unresolved_activity(store)


def rejects_by_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows a batch run sent to the rejects table, counted by request kind and reason."""
    store = _batch(spark, data_dir)
    return store.read("REJECTS").groupBy("kind", "reason").agg(F.count(F.lit(1)).alias("rows"))


# --- upkeep of a filled store ----------------------------------------------------------------------


def erase_busiest_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase the author of the most tweets and the one of the most tips and photos, with all they wrote."""
    store = _batch(spark, data_dir)
    tweeter = reports.most_common(store.read("TW_TWEET"), "tw_user_id")
    user = reports.most_common(store.read("FQ_TIP").select("userid").unionByName(store.read("FQ_PHOTO").select("userid")), "userid")
    return upkeep.erase_authors(store, *[[i] if i is not None else [] for i in (tweeter, user)])


def compact_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """A store filled by three batches, with the files of every table merged."""
    env, gaz = _inputs(spark, data_dir, "envelopes", "gazetteer")
    store = new_store(spark)
    for part in _tip_batches(env, 3):
        batch.ingest_step(spark, store, part, gaz)
    return upkeep.compact_store(store).where(F.col("table_name").isin(batch.REPORTED_TABLES))


def repair_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed rows added for activity whose venue was registered only after it."""
    return upkeep.repair_feed(_batch(spark, data_dir)).drop("place_id")


# --- streams ---------------------------------------------------------------------------------------


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The envelope table consumed as a stream into a store; returns the resulting feed."""
    (gaz,) = _inputs(spark, data_dir, "gazetteer")
    store = new_store(spark)
    q = streaming.start_ingest(spark, stream_input(spark, data_dir, "envelopes"), store, gaz,
                               f"{store.root}/_stream_checkpoint", available_now=True)
    q.awaitTermination()
    return store.read("FEED").select("source", "source_id", "created_at", "place_id")


def stream_insert_new(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first sighting of every tweet, tip and photo id, kept by a stream."""
    store = new_store(spark)
    q = streaming.start_insert_new(stream_input(spark, data_dir, "envelopes"), store,
                                   f"{store.root}/_stream_checkpoint", available_now=True)
    q.awaitTermination()
    return store.read("SEEN_ITEM")


def stream_register_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place and keyword assignments kept by a stream of registration requests."""
    (gaz,) = _inputs(spark, data_dir, "gazetteer")
    store = new_store(spark)
    q = streaming.start_register(stream_input(spark, data_dir, "envelopes"), store, gaz,
                                 f"{store.root}/_stream_checkpoint", available_now=True)
    q.awaitTermination()
    return store.read("REGISTRATION").select("seq", "keyword", "place_seq", "keyword_place_seq")


# --- historical export and loader files ------------------------------------------------------------


def clean_tweet_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export documents with unwrapped times and a retweet's original text."""
    (export,) = _inputs(spark, data_dir, "tweet_export")
    return backfill.clean_tweet_export(export).select(
        "id_str", "created_at", "text", "favorite_count", "favorited", "user_id"
    )


def tag_by_keyword(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (tweet, seed keyword) whose text contains the keyword exactly."""
    export, files = _inputs(spark, data_dir, "tweet_export", "loader_files")
    return backfill.tag_export(export, backfill.seed_keywords(files))


def count_containing(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each seed keyword, how many tweets contain it."""
    export, files = _inputs(spark, data_dir, "tweet_export", "loader_files")
    return backfill.count_export(export, backfill.seed_keywords(files))


def _backfilled(spark: SparkSession, data_dir: str) -> tuple[Store, DataFrame, DataFrame]:
    export, files = _inputs(spark, data_dir, "tweet_export", "loader_files")
    store = new_store(spark)
    backfill.backfill(store, export, files)
    return store, export, files


def backfill_tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tweet table loaded once from the export: one row per (tweet, keyword) match."""
    store, _, _ = _backfilled(spark, data_dir)
    return store.read("TW_TWEET").select(
        "id", "keyword", "created_at", "text", "hashtags", "lat", "lng", "favorite_count", "tw_user_id"
    )


def backfill_registered(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tweet export loaded once under the registered keywords, each row with its keyword's id and place."""
    (export,) = _inputs(spark, data_dir, "tweet_export")
    store = _registered(spark, data_dir)
    backfill.backfill(store, export)
    places_of = store.read("QUERY").select(F.col("id").alias("query_id"), "place_seq")
    return store.read("TW_TWEET").join(places_of, "query_id", "left").select(
        "id", "keyword", "query_id", "place_seq", "created_at", "text", "hashtags", "lat", "lng", "favorite_count", "tw_user_id"
    )


def load_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the backfill read and wrote, one row per measure."""
    store, export, files = _backfilled(spark, data_dir)
    return backfill.load_counts(store, export, backfill.seed_keywords(files))


def create_if_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """The author table written once from the export; a second write is ignored."""
    (export,) = _inputs(spark, data_dir, "tweet_export")
    store = new_store(spark)
    store.create_if_absent("TW_USER", backfill.export_authors(export))
    store.create_if_absent("TW_USER", backfill.export_authors(export.limit(0)))
    return store.read("TW_USER")


def read_json_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every loader file with whether it is one valid JSON value, its key count and list length;
    malformed files are stored in the rejects table."""
    (files,) = _inputs(spark, data_dir, "loader_files")
    new_store(spark).insert_rejects(file_source.file_rejects(files))
    return file_source.read_json_documents(files)


def facebook_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """One Facebook page per id, linked to the keyword the caller supplied."""
    (files,) = _inputs(spark, data_dir, "loader_files")
    return loaders.facebook_pages(files)


def facebook_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One Facebook post per id, under the page the caller supplied."""
    (files,) = _inputs(spark, data_dir, "loader_files")
    return loaders.facebook_posts(files)


def facebook_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """One Facebook comment per id, under the post the caller supplied."""
    (files,) = _inputs(spark, data_dir, "loader_files")
    return loaders.facebook_comments(files)


def facebook_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """One Facebook comment author per id."""
    (files,) = _inputs(spark, data_dir, "loader_files")
    return loaders.facebook_users(files)


def load_facebook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page, post, comment and user tables loaded from files; returns comments with their page."""
    (files,) = _inputs(spark, data_dir, "loader_files")
    return loaders.load_facebook(new_store(spark), files)


def load_foursquare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Foursquare tables loaded from files without places or feed; returns row counts."""
    (files,) = _inputs(spark, data_dir, "loader_files")
    return loaders.load_foursquare(new_store(spark), files)


def popular_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Popular hours of the hour files, stored one row per venue and day."""
    (files,) = _inputs(spark, data_dir, "loader_files")
    return loaders.load_popular_hours(new_store(spark), files)


def busy_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each venue is busy by its head counts, and whether it publishes those hours as popular."""
    env, files = _inputs(spark, data_dir, "envelopes", "loader_files")
    return reports.busy_hours(foursquare.accepted_checkins(env), loaders.popular_hours(files))


def flatten_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The historical tweet export with every nested field as its own column (a.b as a_b)."""
    from placetrail.operators.nesting import flatten_nested

    (export,) = _inputs(spark, data_dir, "tweet_export")
    return flatten_nested(export)


def seed_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """The starter place and keyword lists registered before any envelope."""
    files, gaz = _inputs(spark, data_dir, "loader_files", "gazetteer")
    reg = loaders.seed_places(spark, new_store(spark), files, gaz)
    return reg.requests.select(
        (F.col("seq") + loaders.BEFORE_ENVELOPES).alias("item_no"), "keyword",
        (F.col("place_seq") + loaders.BEFORE_ENVELOPES).alias("place_item_no"), "place_lat", "place_lng",
    )


def read_delimited(spark: SparkSession, data_dir: str) -> DataFrame:
    """name,age lines as typed rows."""
    (people,) = _inputs(spark, data_dir, "people_lines")
    return file_source.parse_delimited(people)


def filter_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed people rows filtered by age range, name inequality and substring."""
    (people,) = _inputs(spark, data_dir, "people_lines")
    return reports.filter_people(file_source.parse_delimited(people))

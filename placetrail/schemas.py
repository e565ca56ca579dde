"""Fixed schemas: request payloads as providers send them, and the stored tables.

Payloads are decoded with these schemas instead of inferring one per batch, so a
column never changes type between writes. Unknown fields in a payload are ignored.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

# --- request envelopes -------------------------------------------------------

ENVELOPE = "seq BIGINT, received_at TIMESTAMP, kind STRING, body STRING"

# The six request kinds, and the top-level fields each body must hold.
KIND_FIELDS = {
    "place": ["keyword"],
    "venue": ["venue"],
    "tweets": ["twitter"],
    "checkin": ["venueId", "hereNow"],
    "tips": ["venueId", "tips"],
    "photos": ["venueId", "photos"],
}

PLACE_BODY = "keyword STRING, geolocation STRING"

VENUE_BODY = (
    "venue STRUCT<id: STRING, name: STRING, "
    "location: STRUCT<lat: DOUBLE, lng: DOUBLE, cc: STRING, address: STRING>, "
    "categories: ARRAY<STRUCT<id: STRING, name: STRING, primary: BOOLEAN>>>"
)

# One tweet element. Bodies keep each element as JSON text first (so the raw
# archive holds every field), then elements are decoded with this schema.
TWEET = (
    "id_str STRING, created_at STRING, text STRING, favorite_count BIGINT, favorited BOOLEAN, "
    "entities STRUCT<hashtags: ARRAY<STRUCT<text: STRING>>>, "
    "coordinates STRUCT<coordinates: ARRAY<DOUBLE>>, "
    "user STRUCT<id_str: STRING, name: STRING, screen_name: STRING>, lang STRING"
)

TWEETS_BODY = "twitter ARRAY<STRUCT<query: STRUCT<id: STRING, place_id: STRING>, tweets: ARRAY<STRING>>>"

CHECKIN_BODY = "venueId STRING, hereNow STRUCT<count: BIGINT>"

FQ_USER_FIELDS = "user: STRUCT<id: STRING, firstName: STRING, lastName: STRING, gender: STRING>"

TIPS_BODY = (
    "venueId STRING, tips STRUCT<count: BIGINT, items: ARRAY<STRUCT<id: STRING, createdAt: BIGINT, "
    f"text: STRING, {FQ_USER_FIELDS}>>>"
)

PHOTOS_BODY = (
    "venueId STRING, photos STRUCT<count: BIGINT, items: ARRAY<STRUCT<id: STRING, createdAt: BIGINT, "
    f"prefix: STRING, suffix: STRING, width: BIGINT, height: BIGINT, {FQ_USER_FIELDS}>>>"
)

# --- loader files --------------------------------------------------------------

LOADER_FILE = "file_id BIGINT, path STRING, kind STRING, parent_id STRING, body STRING"

PLACES_FILE = "places ARRAY<STRUCT<name: STRING, geolocation: STRING>>"
QUERIES_FILE = "queries ARRAY<STRUCT<keyword: STRING>>"
FB_PAGE_FILE = "id STRING, name STRING"
FB_POSTS_FILE = "data ARRAY<STRUCT<id: STRING, created_time: STRING, message: STRING>>"
FB_COMMENTS_FILE = (
    "data ARRAY<STRUCT<id: STRING, created_time: STRING, message: STRING, "
    "from: STRUCT<id: STRING, name: STRING>>>"
)
HOURS_FILE = (
    "popular STRUCT<timeframes: ARRAY<STRUCT<days: ARRAY<INT>, "
    "open: ARRAY<STRUCT<start: STRING, `end`: STRING>>>>>"
)

# --- historical export and gazetteer ---------------------------------------------

TWEET_EXPORT = (
    "_id STRING, id_str STRING, created_at STRUCT<`$date`: STRING>, text STRING, "
    "retweeted_status STRUCT<text: STRING>, favorite_count BIGINT, favorited BOOLEAN, "
    "entities STRUCT<hashtags: ARRAY<STRUCT<text: STRING>>>, coordinates STRUCT<coordinates: ARRAY<DOUBLE>>, "
    "user STRUCT<id_str: STRING, name: STRING, screen_name: STRING>, lang STRING"
)

GAZETTEER = (
    "gaz_id STRING, name STRING, aliases ARRAY<STRING>, address STRING, country STRING, "
    "rank INT, lat DOUBLE, lng DOUBLE"
)

PEOPLE_LINES = "line_no BIGINT, value STRING"

# --- stored tables -------------------------------------------------------------------

TABLES = {
    "PLACE": "place_seq BIGINT, id STRING, name STRING, lat DOUBLE, lng DOUBLE",
    "QUERY": "keyword STRING, id STRING, first_seq BIGINT, place_seq BIGINT, frequency INT",
    "FEED": (
        "source STRING, source_id STRING, created_at TIMESTAMP, place_seq BIGINT, place_id STRING, "
        "lat DOUBLE, lng DOUBLE, message STRING, number_of_checkin BIGINT"
    ),
    # Live rows leave keyword null; backfilled rows leave seq and place_id null.
    "TW_TWEET": (
        "id STRING, seq BIGINT, keyword STRING, created_at TIMESTAMP, text STRING, hashtags ARRAY<STRING>, "
        "lat DOUBLE, lng DOUBLE, favorite_count BIGINT, tw_user_id STRING, query_id STRING, place_id STRING"
    ),
    "TW_USER": "id STRING, name STRING, screen_name STRING",
    "FQ_VENUE": "venueid STRING, seq BIGINT, query_id STRING, lat DOUBLE, lng DOUBLE, cateid STRING",
    "FQ_CATEGORY": "cateid STRING, name STRING",
    "FQ_CHECKIN": "id STRING, seq BIGINT, venueid STRING, created_at TIMESTAMP, count BIGINT",
    "FQ_TIP": "tipid STRING, seq BIGINT, created_at TIMESTAMP, message STRING, venueid STRING, userid STRING",
    "FQ_PHOTO": "photoid STRING, seq BIGINT, created_at TIMESTAMP, photo STRING, venueid STRING, userid STRING",
    "FQ_USER": "userid STRING, name STRING, gender STRING",
    "FQ_POPULARHOUR": "venueid STRING, day INT, start STRING, `end` STRING",
    "FB_PAGE": "pageid STRING, query_id STRING",
    "FB_POST": "postid STRING, created_at TIMESTAMP, message STRING, pageid STRING",
    "FB_COMMENT": "commentid STRING, created_at TIMESTAMP, message STRING, postid STRING, userid STRING",
    "FB_USER": "userid STRING, name STRING",
    "REGISTRATION": (
        "seq BIGINT, kind STRING, keyword STRING, place_seq BIGINT, place_lat DOUBLE, place_lng DOUBLE, "
        "keyword_place_seq BIGINT, is_new BOOLEAN"
    ),
    "REJECTS": "seq BIGINT, kind STRING, group_pos INT, pos INT, item_id STRING, reason STRING, body STRING",
    "SEEN_ITEM": "source STRING, item_id STRING, first_seq BIGINT, first_received_at TIMESTAMP",
}

# The key each table is deduplicated on before an insert.
TABLE_KEYS = {
    "PLACE": ["place_seq"],
    "QUERY": ["keyword"],
    "FEED": ["source", "source_id"],
    "TW_TWEET": ["id", "keyword"],
    "TW_USER": ["id"],
    "FQ_VENUE": ["venueid"],
    "FQ_CATEGORY": ["cateid"],
    "FQ_CHECKIN": ["id"],
    "FQ_TIP": ["tipid"],
    "FQ_PHOTO": ["photoid"],
    "FQ_USER": ["userid"],
    "FQ_POPULARHOUR": ["venueid", "day"],
    "FB_PAGE": ["pageid"],
    "FB_POST": ["postid"],
    "FB_COMMENT": ["commentid"],
    "FB_USER": ["userid"],
    "REGISTRATION": ["seq"],
    "REJECTS": ["seq", "kind", "group_pos", "pos", "reason"],
    "SEEN_ITEM": ["source", "item_id"],
}

# The feed is partitioned by source so per-source reads prune whole folders.
TABLE_PARTITIONS = {"FEED": ["source"]}


def table_schema(name: str) -> StructType:
    return StructType.fromDDL(TABLES[name])

"""Small inputs built in tests. All ids, names, texts and points are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

from placetrail import schemas

T0 = dt.datetime(2024, 1, 1, 8, 0, 0)


def envelopes(spark, rows):
    """rows: (seq, kind, body) with body a dict (encoded here), a str (kept as is) or None."""
    data = []
    for seq, kind, body in rows:
        text = json.dumps(body, ensure_ascii=False) if isinstance(body, (dict, list)) else body
        data.append((seq, T0 + dt.timedelta(seconds=seq), kind, text))
    return spark.createDataFrame(data, schemas.ENVELOPE)


def gazetteer(spark, rows):
    """rows: (gaz_id, name, aliases, address, country, rank, lat, lng)."""
    return spark.createDataFrame(rows, schemas.GAZETTEER)


def no_gazetteer(spark):
    return spark.createDataFrame([], schemas.GAZETTEER)


def venue(vid, name, lat, lng, cats=None):
    loc = None if lat is None else {"lat": lat, "lng": lng, "cc": "TH"}
    return {"venue": {"id": vid, "name": name, "location": loc,
                      "categories": cats if cats is not None else [{"id": "c1", "name": "Cafe"}]}}


def tips(venue_id, items):
    return {"venueId": venue_id, "tips": {"count": len(items), "items": items}}


def tip(tid, created, text, uid="u1", first="Ann", last=None):
    user = {"id": uid, "firstName": first}
    if last is not None:
        user["lastName"] = last
    return {"id": tid, "createdAt": created, "text": text, "user": user}


def tweet(tid, text, created="Mon Jan 01 08:00:00 +0000 2024", uid="9007199254740993", coords=None,
          hashtags=None, fav=None, favorited=False):
    return {"id_str": tid, "created_at": created, "text": text, "favorite_count": fav, "favorited": favorited,
            "entities": {"hashtags": hashtags}, "coordinates": None if coords is None else {"coordinates": coords},
            "user": {"id_str": uid, "name": "Test User", "screen_name": "test_user"}}


def tweets(groups):
    """groups: list of (query_id, place_id, [tweet dicts])."""
    return {"twitter": [{"query": {"id": q, "place_id": p}, "tweets": ts} for q, p, ts in groups]}


def north(lat, lng, metres):
    """A point ``metres`` due north (along the meridian) on the 6,371,009 m sphere."""
    import math

    return lat + math.degrees(metres / 6371009.0), lng

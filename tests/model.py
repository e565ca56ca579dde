"""A plain-Python model of ingestion that handles one envelope at a time in seq order.

It is written from the rules, not from the Spark code, and is only fit for small
inputs: tests compare the Spark jobs with it.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import re

import pandas as pd

R = 6371009.0
RADIUS = 100.0
FIELDS = {
    "place": ["keyword"],
    "venue": ["venue"],
    "tweets": ["twitter"],
    "checkin": ["venueId", "hereNow"],
    "tips": ["venueId", "tips"],
    "photos": ["venueId", "photos"],
}
DECIMAL = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$")
TWITTER = re.compile(r"^(Mon|Tue|Wed|Thu|Fri|Sat|Sun) [A-Z][a-z]{2} \d{2} \d{2}:\d{2}:\d{2} [+-]\d{4} \d{4}$")


def dist(a_lat, a_lng, b_lat, b_lng):
    p1, p2 = math.radians(a_lat), math.radians(b_lat)
    dp, dl = p2 - p1, math.radians(b_lng - a_lng)
    h = math.sin(dp / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dl / 2) ** 2
    return 2 * R * math.asin(min(1.0, math.sqrt(h)))


def text(v):
    if v is None or isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, int):
        return str(v)
    return json.dumps(v)


def integer(v):
    return v if isinstance(v, int) and not isinstance(v, bool) else None


def number(v):
    if isinstance(v, bool):
        return None
    if isinstance(v, (int, float)):
        return float(v)
    return None


def get(d, *path):
    for p in path:
        if isinstance(d, dict):
            d = d.get(p)
        elif isinstance(d, list) and isinstance(p, int):
            d = d[p] if 0 <= p < len(d) else None
        else:
            return None
    return d


def decode(kind, body):
    if body is None:
        return None, "null body"
    try:
        b = json.loads(body)
    except ValueError:
        return None, "bad json"
    if kind not in FIELDS:
        return None, "unknown kind"
    if not isinstance(b, dict) or not all(f in b for f in FIELDS[kind]):
        return None, "missing field"
    return b, None


def trim(s):
    return s.strip(" ")


def valid_point(lat, lng):
    return lat is not None and lng is not None and not math.isnan(lat) and not math.isnan(lng) \
        and abs(lat) <= 90 and abs(lng) <= 180


def parse_latlng(s):
    parts = s.split(",")
    if len(parts) != 2:
        return None
    a, b = trim(parts[0]), trim(parts[1])
    if not DECIMAL.match(a) or not DECIMAL.match(b):
        return None
    lat, lng = float(a), float(b)
    return (lat, lng) if valid_point(lat, lng) else None


def twitter_time(s):
    if not isinstance(s, str) or not TWITTER.match(s):
        return None
    try:
        t = dt.datetime.strptime(s, "%a %b %d %H:%M:%S %z %Y")
    except ValueError:
        return None
    return t.astimezone(dt.timezone.utc).replace(tzinfo=None)


def epoch(n):
    return None if n is None else dt.datetime(1970, 1, 1) + dt.timedelta(seconds=n)


class Model:
    def __init__(self, envelopes: pd.DataFrame, gazetteer: pd.DataFrame):
        self.env = envelopes.sort_values("seq")
        self.gaz = [g for g in gazetteer.to_dict("records") if g["lat"] is not None and g["lng"] is not None
                    and not (isinstance(g["lat"], float) and math.isnan(g["lat"]))
                    and not (isinstance(g["lng"], float) and math.isnan(g["lng"]))]
        self.places = []  # (seq, lat, lng, name)
        self.keywords = {}  # keyword -> (first_seq, place_seq)
        self.registration = {}  # seq -> row
        self.venues = {}
        self.categories = {}
        self.tips, self.photos, self.checkins, self.tweets = {}, {}, [], {}
        self.fq_users, self.tw_users = {}, {}
        self.feed = {}

    def candidates(self, kw):
        key = trim(kw).lower()
        exact = []
        for g in self.gaz:
            names = [g["name"]] + list(g["aliases"] if g["aliases"] is not None else [])
            if any(n is not None and trim(n).lower() == key and trim(n) != "" for n in names):
                exact.append(g)
        if exact:
            best = min(exact, key=lambda g: (g["rank"], g["gaz_id"]))
            return (best["lat"], best["lng"]), [(g["lat"], g["lng"]) for g in exact]
        comp = [g for g in self.gaz if g["country"] == "TH" and g["name"] is not None
                and trim(g["name"]).lower() != "" and trim(g["name"]).lower().startswith(key)]
        if comp:
            best = min(comp, key=lambda g: (g["rank"], g["gaz_id"]))
            return (best["lat"], best["lng"]), [(best["lat"], best["lng"])]
        return None

    def register(self, seq, kind, kw, point, has_point):
        if kw is None or trim(kw) == "":
            return None
        if has_point:
            if point is None:
                return None
            proposed, probes = point, [point]
        else:
            c = self.candidates(kw)
            if c is None:
                return None
            proposed, probes = c
        place = None
        for (fseq, flat, flng, _) in self.places:
            if any(dist(q[0], q[1], flat, flng) <= RADIUS for q in probes):
                place = fseq
                break
        if place is None:
            self.places.append((seq, proposed[0], proposed[1], kw))
            place = seq
        is_new = kw not in self.keywords
        if is_new:
            self.keywords[kw] = (seq, place)
        p = next(p for p in self.places if p[0] == place)
        self.registration[seq] = dict(seq=seq, keyword=kw, place_seq=place, place_lat=p[1], place_lng=p[2],
                                      keyword_place_seq=self.keywords[kw][1], is_new=is_new)
        return self.keywords[kw][1]

    def resolve(self, venueid, seq):
        v = self.venues.get(venueid)
        if v is None or v["seq"] >= seq or v["place_seq"] is None:
            return None
        return v["place_seq"]

    def place_point(self, place_seq):
        p = next(p for p in self.places if p[0] == place_seq)
        return p[1], p[2]

    def run(self):
        for e in self.env.to_dict("records"):
            b, _ = decode(e["kind"], e["body"])
            if b is None:
                continue
            seq, kind = e["seq"], e["kind"]
            received = e["received_at"]
            if isinstance(received, pd.Timestamp):
                received = received.tz_convert("UTC").tz_localize(None).to_pydatetime() if received.tzinfo else received.to_pydatetime()
            if kind == "place":
                geo = b.get("geolocation")
                self.register(seq, kind, text(b.get("keyword")), parse_latlng(geo) if isinstance(geo, str) else None,
                              geo is not None)
            elif kind == "venue":
                v = b.get("venue") if isinstance(b.get("venue"), dict) else {}
                vid, lat, lng = text(v.get("id")), number(get(v, "location", "lat")), number(get(v, "location", "lng"))
                ok = valid_point(lat, lng)
                if vid is None:
                    continue
                kept = self.register(seq, kind, text(v.get("name")), (lat, lng) if ok else None, True)
                if not ok:
                    continue
                cat = get(v, "categories", 0)
                cateid = text(get(cat, "id")) if isinstance(cat, dict) else None
                if cateid is not None and cateid not in self.categories:
                    self.categories[cateid] = text(get(cat, "name"))
                if vid not in self.venues:
                    self.venues[vid] = dict(venueid=vid, seq=seq, lat=lat, lng=lng, cateid=cateid,
                                            category_name=text(get(cat, "name")) if isinstance(cat, dict) else None,
                                            place_seq=kept)
            elif kind == "checkin":
                vid, count = text(b.get("venueId")), integer(get(b, "hereNow", "count"))
                if vid is None or count is None or count < 0:
                    continue
                place = self.resolve(vid, seq)
                self.checkins.append(dict(seq=seq, venueid=vid, created_at=received, count=count, place_seq=place))
                if place is not None:
                    lat, lng = self.place_point(place)
                    self.feed[("FQ_CHECKIN", str(seq))] = dict(created_at=received, place_seq=place, lat=lat, lng=lng,
                                                              message="", number_of_checkin=count, place_id=None)
            elif kind in ("tips", "photos"):
                vid = text(b.get("venueId"))
                items = get(b, kind, "items")
                for pos, it in enumerate(items if isinstance(items, list) else []):
                    it = it if isinstance(it, dict) else {}
                    uid = text(get(it, "user", "id"))
                    if uid is not None and uid not in self.fq_users:
                        first, last = text(get(it, "user", "firstName")), text(get(it, "user", "lastName"))
                        name = first if last is None else (None if first is None else f"{first} {last}")
                        self.fq_users[uid] = dict(name=name, gender=text(get(it, "user", "gender")))
                    iid, created = text(it.get("id")), integer(it.get("createdAt"))
                    store = self.tips if kind == "tips" else self.photos
                    if iid is None or created is None or iid in store:
                        continue
                    place = self.resolve(vid, seq)
                    if kind == "tips":
                        payload = text(it.get("text"))
                    else:
                        pre, suf = text(it.get("prefix")), text(it.get("suffix"))
                        payload = None if pre is None or suf is None else pre + suf
                    store[iid] = dict(seq=seq, created_at=epoch(created), payload=payload, venueid=vid,
                                      userid=uid, place_seq=place)
                    if place is not None:
                        lat, lng = self.place_point(place)
                        src = "FQ_TIP" if kind == "tips" else "FQ_PHOTO"
                        self.feed[(src, iid)] = dict(created_at=epoch(created), place_seq=place, lat=lat, lng=lng,
                                                     message=payload, number_of_checkin=1, place_id=None)
            elif kind == "tweets":
                groups = b.get("twitter")
                for g in groups if isinstance(groups, list) else []:
                    g = g if isinstance(g, dict) else {}
                    tweets = g.get("tweets")
                    for t in tweets if isinstance(tweets, list) else []:
                        t = t if isinstance(t, dict) else {}
                        tid, created = text(t.get("id_str")), twitter_time(t.get("created_at"))
                        if tid is None or created is None or tid in self.tweets:
                            continue
                        coords = get(t, "coordinates", "coordinates")
                        lat = number(get(coords, 1)) if isinstance(coords, list) else None
                        lng = number(get(coords, 0)) if isinstance(coords, list) else None
                        uid = text(get(t, "user", "id_str"))
                        self.tweets[tid] = dict(seq=seq, created_at=created, text=text(t.get("text")), lat=lat, lng=lng,
                                                favorite_count=integer(t.get("favorite_count")), tw_user_id=uid,
                                                query_id=text(get(g, "query", "id")),
                                                place_id=text(get(g, "query", "place_id")))
                        if uid is not None and uid not in self.tw_users:
                            self.tw_users[uid] = dict(name=text(get(t, "user", "name")),
                                                      screen_name=text(get(t, "user", "screen_name")))
                        self.feed[("twitter", tid)] = dict(created_at=created, place_seq=None, lat=lat, lng=lng,
                                                           message=text(t.get("text")),
                                                           number_of_checkin=integer(t.get("favorite_count")),
                                                           place_id=text(get(g, "query", "place_id")))
        return self

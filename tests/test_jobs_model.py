"""Registered jobs without SQL statements, checked against the one-at-a-time model or brute force."""

import json
import os

import pandas as pd
import pytest

from placetrail import jobs
from placetrail.plans.foursquare import tips_by_missing_field

from compare import _norm
from model import Model, dist, parse_latlng, valid_point

SCALE = "sf0.01"


@pytest.fixture(scope="module")
def data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], SCALE)


@pytest.fixture(scope="module")
def model(data_dir):
    return Model(pd.read_parquet(f"{data_dir}/envelopes.parquet"), pd.read_parquet(f"{data_dir}/gazetteer.parquet")).run()


def rows(df, cols):
    return sorted((tuple(_norm(r[c]) for c in cols) for r in df.select(*cols).collect()), key=repr)


def mrows(records, cols):
    return sorted((tuple(_norm(r.get(c)) for c in cols) for r in records), key=repr)


def test_venue_places(spark, data_dir, model):
    places = {p[0]: p for p in model.places}
    want = [dict(venueid=v["venueid"], place_seq=v["place_seq"], place_name=places[v["place_seq"]][3],
                 lat=places[v["place_seq"]][1], lng=places[v["place_seq"]][2])
            for v in model.venues.values() if v["place_seq"] is not None]
    cols = ["venueid", "place_seq", "place_name", "lat", "lng"]
    assert rows(jobs.venue_places(spark, data_dir), cols) == mrows(want, cols)


def test_ingest_tips_place_seq(spark, data_dir, model):
    want = [dict(tipid=k, seq=v["seq"], place_seq=v["place_seq"]) for k, v in model.tips.items()]
    assert rows(jobs.ingest_tips(spark, data_dir), ["tipid", "seq", "place_seq"]) == mrows(want, ["tipid", "seq", "place_seq"])


def test_latest_tweets(spark, data_dir, model):
    ordered = sorted(((v["created_at"], k) for k, v in model.tweets.items()), key=lambda t: (-t[0].timestamp(), t[1]))[:10]
    want = [dict(rank=i + 1, id=k) for i, (_, k) in enumerate(ordered)]
    assert rows(jobs.latest_tweets(spark, data_dir), ["rank", "id"]) == mrows(want, ["rank", "id"])


def test_resolve_places_among_venue_points(spark, data_dir):
    env = pd.read_parquet(f"{data_dir}/envelopes.parquet").sort_values("seq")
    pts = []
    for e in env.to_dict("records"):
        if e["kind"] != "venue" or e["body"] is None:
            continue
        try:
            b = json.loads(e["body"])
        except ValueError:
            continue
        loc = (b.get("venue") or {}).get("location") if isinstance(b, dict) and isinstance(b.get("venue"), dict) else None
        lat = loc.get("lat") if isinstance(loc, dict) else None
        lng = loc.get("lng") if isinstance(loc, dict) else None
        if isinstance(lat, (int, float)) and isinstance(lng, (int, float)) and valid_point(float(lat), float(lng)):
            pts.append((e["seq"], float(lat), float(lng)))
    places, want = [], {}
    for seq, lat, lng in pts:
        hit = next((f for f in places if dist(lat, lng, f[1], f[2]) <= 100), None)
        if hit is None:
            places.append((seq, lat, lng))
        want[seq] = seq if hit is None else hit[0]
    got = {r["seq"]: r["place_seq"] for r in jobs.resolve_places(spark, data_dir).collect()}
    assert got == want


def test_reverse_geocode_brute_force(spark, data_dir, model):
    gaz = pd.read_parquet(f"{data_dir}/gazetteer.parquet").to_dict("records")
    gaz = [g for g in gaz if g["address"] is not None and g["lat"] is not None and g["lng"] is not None]
    want = []
    for seq, lat, lng, _ in model.places:
        near = [(dist(lat, lng, g["lat"], g["lng"]), g["gaz_id"], g["address"]) for g in gaz]
        near = [n for n in near if n[0] <= 100]
        best = min(near) if near else (None, None, None)
        want.append(dict(place_seq=seq, gaz_id=best[1], address=best[2]))
    cols = ["place_seq", "gaz_id", "address"]
    assert rows(jobs.reverse_geocode(spark, data_dir), cols) == mrows(want, cols)


def test_match_candidates_brute_force(spark, data_dir, model):
    env = pd.read_parquet(f"{data_dir}/envelopes.parquet").sort_values("seq")
    point_model = Model(env, pd.read_parquet(f"{data_dir}/gazetteer.parquet"))
    founders, want = [], {}
    for e in env.to_dict("records"):
        if e["kind"] not in ("place", "venue") or e["body"] is None:
            continue
        try:
            b = json.loads(e["body"])
        except ValueError:
            continue
        if not isinstance(b, dict):
            continue
        if e["kind"] == "place":
            if "keyword" not in b:
                continue
            kw, geo = b.get("keyword"), b.get("geolocation")
            if not isinstance(kw, str) or kw.strip(" ") == "":
                continue
            if geo is None:
                c = point_model.candidates(kw)
                if c is None:
                    continue
                hits = [f for f in founders if f[0] < e["seq"] and any(dist(q[0], q[1], f[1], f[2]) <= 100 for q in c[1])]
                if hits:
                    want[e["seq"]] = min(h[0] for h in hits)
                continue
            p = parse_latlng(geo) if isinstance(geo, str) else None
        else:
            v = b.get("venue") if isinstance(b.get("venue"), dict) else None
            if v is None or v.get("id") is None:
                continue
            kw = v.get("name")
            if not isinstance(kw, str) or kw.strip(" ") == "":
                continue
            loc = v.get("location") if isinstance(v.get("location"), dict) else {}
            lat, lng = loc.get("lat"), loc.get("lng")
            ok = isinstance(lat, (int, float)) and isinstance(lng, (int, float)) and valid_point(float(lat), float(lng))
            p = (float(lat), float(lng)) if ok else None
        if p is None:
            continue
        if not any(dist(p[0], p[1], f[1], f[2]) <= 100 for f in founders):
            founders.append((e["seq"], p[0], p[1]))
    got = {r["seq"]: r["place_seq"] for r in jobs.match_candidates(spark, data_dir).collect()}
    assert got == want


def test_keys_present_and_insert_new(spark, data_dir, model):
    got = {r["tipid"]: (r["seq"], r["message"]) for r in jobs.insert_new_tips(spark, data_dir).collect()}
    assert got == {k: (v["seq"], v["payload"]) for k, v in model.tips.items()}
    env = pd.read_parquet(f"{data_dir}/envelopes.parquet")
    seqs = sorted(env["seq"])
    m = seqs[(len(seqs) + 1) // 2 - 1]
    present = {r["tipid"]: r["present"] for r in jobs.keys_present(spark, data_dir).collect()}
    stored_early = {k for k, v in model.tips.items() if v["seq"] <= m}
    assert present and all(v == (k in stored_early) for k, v in present.items())


def test_place_activity_counts(spark, data_dir, model):
    agg = {}
    for (src, _), v in model.feed.items():
        if v["place_seq"] is None:
            continue
        a = agg.setdefault((v["place_seq"], src), [0, None, None])
        a[0] += 1
        t = v["created_at"]
        if t is not None:
            a[1] = t if a[1] is None or t < a[1] else a[1]
            a[2] = t if a[2] is None or t > a[2] else a[2]
    want = [dict(place_seq=k[0], source=k[1], rows=a[0], first_at=a[1], last_at=a[2]) for k, a in agg.items()]
    cols = ["place_seq", "source", "rows", "first_at", "last_at"]
    assert rows(jobs.place_activity_counts(spark, data_dir), cols) == mrows(want, cols)


def test_archive_lines_are_first_copies(spark, data_dir, model):
    got = {r["id_str"]: r["seq"] for r in jobs.archive_raw(spark, data_dir).collect()}
    assert got == {k: v["seq"] for k, v in model.tweets.items()}
    back = {r["id_str"]: r["text"] for r in jobs.read_json_lines(spark, data_dir).collect()}
    assert back == {k: v["text"] for k, v in model.tweets.items()}


def _files(data_dir):
    out = []
    for f in pd.read_parquet(f"{data_dir}/loader_files.parquet").sort_values("file_id").to_dict("records"):
        try:
            out.append((f, json.loads(f["body"])))
        except ValueError:
            out.append((f, None))
    return out


def test_seed_places_model(spark, data_dir):
    from model import text

    files = _files(data_dir)
    items = []
    for kind, field in (("places", "places"), ("queries", "queries")):
        for f, b in files:
            if f["kind"] == kind and isinstance(b, dict) and isinstance(b.get(field), list):
                for e in b[field]:
                    e = e if isinstance(e, dict) else {}
                    if kind == "places":
                        geo = e.get("geolocation")
                        items.append((text(e.get("name")), geo, geo is not None))
                    else:
                        items.append((text(e.get("keyword")), None, False))
    m = Model(pd.read_parquet(f"{data_dir}/envelopes.parquet").head(0), pd.read_parquet(f"{data_dir}/gazetteer.parquet"))
    for no, (kw, geo, has_point) in enumerate(items, start=1):
        m.register(no, "seed", kw, parse_latlng(geo) if isinstance(geo, str) else None, has_point)
    want = [dict(item_no=r["seq"], keyword=r["keyword"], place_item_no=r["place_seq"], place_lat=r["place_lat"],
                 place_lng=r["place_lng"]) for r in m.registration.values()]
    cols = ["item_no", "keyword", "place_item_no", "place_lat", "place_lng"]
    assert rows(jobs.seed_places(spark, data_dir), cols) == mrows(want, cols)


def test_load_foursquare_counts(spark, data_dir):
    from model import integer, text

    files = _files(data_dir)
    venues, cats, checkins, tips, photos, users = {}, {}, 0, set(), set(), set()
    for f, b in files:
        if not isinstance(b, dict):
            continue
        k = f["kind"]
        if k == "fq_venue":
            v = b.get("venue") if isinstance(b.get("venue"), dict) else {}
            loc = v.get("location") if isinstance(v.get("location"), dict) else {}
            lat, lng = loc.get("lat"), loc.get("lng")
            if text(v.get("id")) is None or not (isinstance(lat, (int, float)) and isinstance(lng, (int, float))
                                                 and valid_point(float(lat), float(lng))):
                continue
            venues.setdefault(text(v.get("id")), 1)
            c = (v.get("categories") or [None])[0] if isinstance(v.get("categories"), list) else None
            if isinstance(c, dict) and text(c.get("id")) is not None:
                cats.setdefault(text(c.get("id")), 1)
        elif k == "fq_checkin":
            count = integer((b.get("hereNow") or {}).get("count")) if isinstance(b.get("hereNow"), dict) else None
            if f["parent_id"] is not None and count is not None and count >= 0:
                checkins += 1
        elif k in ("fq_tips", "fq_photos"):
            field = "tips" if k == "fq_tips" else "photos"
            its = (b.get(field) or {}).get("items") if isinstance(b.get(field), dict) else None
            for it in its if isinstance(its, list) else []:
                it = it if isinstance(it, dict) else {}
                uid = text((it.get("user") or {}).get("id")) if isinstance(it.get("user"), dict) else None
                if uid is not None:
                    users.add(uid)
                if text(it.get("id")) is not None and integer(it.get("createdAt")) is not None:
                    (tips if k == "fq_tips" else photos).add(text(it.get("id")))
    want = {"FQ_VENUE": len(venues), "FQ_CATEGORY": len(cats), "FQ_CHECKIN": checkins, "FQ_TIP": len(tips),
            "FQ_PHOTO": len(photos), "FQ_USER": len(users)}
    got = {r["table_name"]: r["row_count"] for r in jobs.load_foursquare(spark, data_dir).collect()}
    assert got == want


def test_typed_tip_batches(spark, data_dir, model):
    cols = ["tipid", "created_at", "message", "venueid", "userid"]
    want = mrows([dict(v, tipid=k, message=v["payload"]) for k, v in model.tips.items()], cols)
    assert rows(jobs.append_typed_tips(spark, data_dir), cols) == want
    # Made-up tips: the second has no text, the third's author no last name, the last repeats an id.
    items = [{"id": "a", "createdAt": 1, "text": "x", "user": {"id": "u", "firstName": "A", "lastName": "B"}},
             {"id": "b", "createdAt": 2, "user": {"id": "u", "firstName": "A", "lastName": "B"}},
             {"id": "c", "createdAt": 3, "text": "y", "user": {"id": "v", "firstName": "C"}},
             {"id": "a", "createdAt": 4, "user": {"id": "v", "firstName": "C"}}]
    body = json.dumps({"venueId": "1", "tips": {"count": 4, "items": items}})
    made = spark.createDataFrame([(1, None, "tips", body)], "seq BIGINT, received_at TIMESTAMP, kind STRING, body STRING")
    assert [[r.tipid for r in b.collect()] for b in tips_by_missing_field(made)] == [["b"], ["c"], ["a"]]

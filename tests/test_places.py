"""Radius joins and place founding on small made-up inputs.

All ids, names, texts and points here are made up for the tests.
"""

import math
import random

from pyspark.sql import functions as F

from placetrail.operators.election import RoundLimitExceeded, elect_founders
from placetrail.operators.spatial import radius_pairs
from placetrail.plans.registration import accept, elect, register, registration_requests

from builders import envelopes, gazetteer, north, no_gazetteer, venue
from model import dist


def _points(spark, rows):
    return spark.createDataFrame(rows, "id STRING, lat DOUBLE, lng DOUBLE")


def _requests(spark, pts):
    """pts: (seq, lat, lng) point requests."""
    df = spark.createDataFrame(pts, "seq BIGINT, plat DOUBLE, plng DOUBLE")
    return df.withColumn("probes", F.array(F.struct(F.col("plat").alias("lat"), F.col("plng").alias("lng"))))


def _sequential(pts, probes=None):
    places, out = [], {}
    for seq, lat, lng in sorted(pts):
        ps = probes[seq] if probes else [(lat, lng)]
        hit = next((f for f in places if any(dist(q[0], q[1], f[1], f[2]) <= 100 for q in ps)), None)
        if hit is None:
            places.append((seq, lat, lng))
            out[seq] = seq
        else:
            out[seq] = hit[0]
    return out


def test_radius_boundary(spark):
    a = (13.7, 100.5)
    inside, outside = (a[0] + 0.000899, a[1]), (a[0] + 0.000900, a[1])
    pts = _points(spark, [("a", *a), ("in", *inside), ("out", *outside)])
    pairs = {(r["id_a"], r["id_b"]) for r in radius_pairs(pts, "id", "lat", "lng").collect()}
    assert ("a", "in") in pairs and ("a", "out") not in pairs


def test_radius_antimeridian_and_pole(spark):
    pts = _points(spark, [("e", 0.0, 179.9997), ("w", 0.0, -179.9997), ("p1", 89.9997, 0.0), ("p2", 89.9997, 180.0)])
    got = {(r["id_a"], r["id_b"]): r["metres"] for r in radius_pairs(pts, "id", "lat", "lng").collect()}
    assert set(got) == {("e", "w"), ("p1", "p2")}
    assert all(abs(m - 66.7) < 0.1 for m in got.values())


def test_radius_matches_brute_force(spark):
    rnd = random.Random(7)
    rows = [(f"v{i}", 13.7 + rnd.uniform(-0.004, 0.004), 100.5 + rnd.uniform(-0.004, 0.004)) for i in range(300)]
    got = {(r["id_a"], r["id_b"]) for r in radius_pairs(_points(spark, rows), "id", "lat", "lng").collect()}
    want = {(a[0], b[0]) for a in rows for b in rows if a[0] < b[0] and dist(a[1], a[2], b[1], b[2]) <= 100}
    assert got == want


def test_chain_is_not_transitive(spark):
    a = (13.7, 100.5)
    b = north(*a, 67)
    c = north(*a, 134)
    abc = {r["seq"]: r["place_seq"] for r in elect_founders(spark, _requests(spark, [(1, *a), (2, *b), (3, *c)])).collect()}
    assert abc == {1: 1, 2: 1, 3: 3}
    bac = {r["seq"]: r["place_seq"] for r in elect_founders(spark, _requests(spark, [(2, *a), (1, *b), (3, *c)])).collect()}
    assert bac == {1: 1, 2: 1, 3: 1}


def test_earliest_place_wins_over_nearest(spark):
    p1 = (13.7, 100.5)
    p2 = north(*p1, 150)
    x = north(*p1, 90)  # 90 m from the first place, 60 m from the second
    got = {r["seq"]: r["place_seq"] for r in elect_founders(spark, _requests(spark, [(1, *p1), (2, *p2), (3, *x)])).collect()}
    assert got[3] == 1


def test_election_matches_sequential_model(spark):
    rnd = random.Random(11)
    pts = []
    seq = 0
    for line in range(6):  # chains of points 30-120 m apart along lines
        lat, lng = 13.7 + line * 0.01, 100.5
        for _ in range(25):
            seq += 1
            pts.append((seq, lat, lng))
            lat, lng = north(lat, lng, rnd.uniform(30, 120))
    for _ in range(40):  # repeated points and a dense cluster
        seq += 1
        src = rnd.choice(pts)
        pts.append((seq, src[1] + rnd.choice([0, 0.00001]), src[2]))
    order = list(range(1, seq + 1))
    rnd.shuffle(order)
    pts = [(order[i], lat, lng) for i, (_, lat, lng) in enumerate(pts)]
    got = {r["seq"]: r["place_seq"] for r in elect_founders(spark, _requests(spark, pts)).collect()}
    assert got == _sequential(pts)


def test_round_limit_raises(spark):
    a = (13.7, 100.5)
    pts = [(i + 1, *north(*a, 60 * i)) for i in range(8)]
    try:
        elect_founders(spark, _requests(spark, pts), max_rounds=1)
    except RoundLimitExceeded:
        return
    raise AssertionError("expected the round limit to be reached")


def _register(spark, env, gaz):
    reg = register(spark, registration_requests(env), gaz)
    rows = {r["seq"]: r for r in reg.requests.collect()}
    rejects = {r["seq"]: r["reason"] for r in reg.rejects.collect()}
    return rows, rejects, reg


def test_keyword_candidates_and_completion(spark):
    gaz = gazetteer(spark, [
        ("g1", "Old Pier", None, "1 Road", "TH", 2, 13.70, 100.50),
        ("g2", "old pier ", [], "2 Road", "TH", 1, 13.80, 100.60),  # better rank, far away
        ("g3", "Riverside Market Hall", ["Market"], None, "TH", 5, 13.90, 100.70),
        ("g4", "Riverside Garden", None, None, "JP", 1, 13.95, 100.75),
    ])
    near_g1 = north(13.70, 100.50, 40)
    env = envelopes(spark, [
        (1, "place", {"keyword": "Stored", "geolocation": f"{near_g1[0]},{near_g1[1]}"}),
        (2, "place", {"keyword": "Old Pier"}),  # second candidate near the stored place
        (3, "place", {"keyword": "  riverside"}),  # completion, country TH only
        (4, "place", {"keyword": "Nowhere"}),
        (5, "place", {"keyword": "   "}),
        (6, "place", {"keyword": "Bad", "geolocation": "13.7,100.7]"}),
        (7, "place", {"keyword": "Bad", "geolocation": "NaN,0"}),
        (8, "place", {"keyword": "Bad", "geolocation": "91,0"}),
        (9, "place", '{"keyword": "Trunc'),
        (10, "place", {"keyword": "Spaced", "geolocation": "13.5, 100.4"}),
    ])
    rows, rejects, reg = _register(spark, env, gaz)
    assert rows[2]["place_seq"] == 1
    assert rows[3]["place_seq"] == 3 and (rows[3]["place_lat"], rows[3]["place_lng"]) == (13.90, 100.70)
    assert rejects == {4: "no candidate", 5: "blank keyword", 6: "bad point", 7: "bad point", 8: "bad point"}
    assert rows[10]["place_lat"] == 13.5 and rows[10]["place_lng"] == 100.4


def test_better_ranked_candidate_founds(spark):
    gaz = gazetteer(spark, [
        ("g1", "Twin", None, None, "TH", 3, 13.70, 100.50),
        ("g2", "Twin", None, None, "TH", 1, 13.75, 100.55),
        ("g0", "Twin", None, None, "TH", 1, 13.72, 100.52),
    ])
    rows, _, _ = _register(spark, envelopes(spark, [(1, "place", {"keyword": "Twin"})]), gaz)
    assert (rows[1]["place_lat"], rows[1]["place_lng"]) == (13.72, 100.52)


def test_same_name_far_apart_shares_first_place(spark):
    far = north(13.7, 100.5, 5000)
    env = envelopes(spark, [
        (1, "venue", venue("v1", "Same Name", 13.7, 100.5)),
        (2, "venue", venue("v2", "Same Name", *far)),
    ])
    rows, _, reg = _register(spark, env, no_gazetteer(spark))
    assert rows[1]["place_seq"] == 1 and rows[2]["place_seq"] == 2
    assert rows[2]["keyword_place_seq"] == 1
    assert reg.places.count() == 2 and reg.keywords.count() == 1


def test_requests_for_one_keyword_share_its_candidates(spark):
    """Many requests for a widely used name: its candidates are probed once for the name, not for each request."""
    gaz = gazetteer(spark, [(f"g{i}", "Twin Court", [], "a", "TH", i, 13.5 + i / 100, 100.5) for i in range(30)])
    env = envelopes(spark, [(1, "venue", venue("v1", "Far Pier", 13.79, 100.5))]
                    + [(2 + i, "place", {"keyword": "Twin Court"}) for i in range(40)])
    accepted = accept(registration_requests(env), gaz)
    assert accepted.candidates.select(F.explode("probes")).count() == 30
    assert "probes" not in accepted.requests.columns
    assert {r["place_seq"] for r in elect(spark, accepted, accepted.requests).collect()} == {1}

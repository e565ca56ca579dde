"""Ingestion rules on small made-up inputs: dedup, replay, resolution, times and stores.

All ids, names, texts and points here are made up for the tests.
"""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from placetrail import schemas
from placetrail.functions.time import epoch_seconds, facebook_time, iso_time, twitter_time
from placetrail.operators.gazetteer import completions
from placetrail.plans import backfill, feed, foursquare, loaders, reports, twitter
from placetrail.plans.batch import ingest_step, table_counts
from placetrail.sources.files import parse_delimited
from placetrail.sources.store import Store

from builders import envelopes, gazetteer, no_gazetteer, tip, tips, tweet, tweets, venue

EMPTY_MAP = "venueid STRING, vseq BIGINT, place_seq BIGINT, place_lat DOUBLE, place_lng DOUBLE"


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


def test_first_copy_wins_and_replay_adds_nothing(spark, store):
    vm = spark.createDataFrame([], EMPTY_MAP)
    b1 = envelopes(spark, [(1, "tips", tips("v1", [tip("t1", 1700000000, "first"), tip("t1", 1700000001, "again")]))])
    b2 = envelopes(spark, [(2, "tips", tips("v1", [tip("t1", 1700000002, "edited", uid="u2")]))])
    foursquare.ingest_tips(store, b1, vm)
    foursquare.ingest_tips(store, b2, vm)
    foursquare.ingest_tips(store, b2, vm)
    rows = store.read("FQ_TIP").collect()
    assert [(r["tipid"], r["message"], r["seq"]) for r in rows] == [("t1", "first", 1)]
    # A known tip with a new author still stores the author.
    assert sorted(r["userid"] for r in store.read("FQ_USER").collect()) == ["u1", "u2"]


def test_tip_for_unknown_venue_is_stored_unresolved(spark, store):
    env = envelopes(spark, [
        (1, "venue", venue("v1", "Cafe One", 13.7, 100.5)),
        (2, "tips", tips("v1", [tip("t1", 1700000000, "known venue")])),
        (3, "tips", tips("v9", [tip("t2", 1700000000, "unknown venue")])),
    ])
    ingest_step(spark, store, env, no_gazetteer(spark))
    assert store.read("FQ_TIP").count() == 2
    fed = {r["source_id"] for r in store.read("FEED").collect()}
    assert fed == {"t1"}


def test_activity_before_its_venue_is_unresolved(spark, store):
    env = envelopes(spark, [
        (1, "tips", tips("v1", [tip("t1", 1700000000, "too early")])),
        (2, "venue", venue("v1", "Cafe One", 13.7, 100.5)),
        (3, "tips", tips("v1", [tip("t2", 1700000000, "in time")])),
    ])
    ingest_step(spark, store, env, no_gazetteer(spark))
    assert {r["source_id"] for r in store.read("FEED").collect()} == {"t2"}


def test_equal_checkins_are_two_snapshots(spark, store):
    body = {"venueId": "v1", "hereNow": {"count": 5}}
    env = envelopes(spark, [(1, "checkin", body), (2, "checkin", body), (3, "checkin", {"venueId": "v1", "hereNow": {"count": 0}}),
                            (4, "checkin", {"venueId": "v1", "hereNow": {"count": -1}})])
    vm = spark.createDataFrame([], EMPTY_MAP)
    foursquare.ingest_checkins(store, env, vm)
    foursquare.ingest_checkins(store, env, vm)
    assert sorted(r["seq"] for r in store.read("FQ_CHECKIN").collect()) == [1, 2, 3]
    assert {r["reason"] for r in store.read("REJECTS").collect()} == {"negative count"}


def test_tweet_fields_and_authors(spark, store):
    big = "9007199254740993"
    env = envelopes(spark, [
        (1, "tweets", tweets([("q1", "p-missing", [
            tweet("1", "plain", uid=big, fav=7, favorited=False),
            tweet("2", "located", uid=str(int(big) + 1), coords=[100.5, 13.7], hashtags=[{"text": "a"}, {"text": "a"}]),
            tweet("3", "bad time", created="yesterday"),
        ])])),
        (2, "tweets", tweets([("q2", "p2", [tweet("1", "copy", uid="other", fav=99)])])),
    ])
    twitter.ingest_tweets(store, env)
    got = {r["id"]: r for r in store.read("TW_TWEET").collect()}
    assert set(got) == {"1", "2"}
    assert got["1"]["favorite_count"] == 7 and got["1"]["hashtags"] == [] and got["1"]["lat"] is None
    assert got["1"]["place_id"] == "p-missing"
    assert (got["2"]["lat"], got["2"]["lng"]) == (13.7, 100.5) and got["2"]["hashtags"] == ["a", "a"]
    assert sorted(r["id"] for r in store.read("TW_USER").collect()) == [big, str(int(big) + 1)]
    assert {r["reason"] for r in store.read("REJECTS").collect()} == {"bad time"}
    lines = [json.loads(r["value"]) for r in spark.read.text(f"{store.root}/TW_ARCHIVE").collect()]
    assert sorted(line["id_str"] for line in lines) == ["1", "2"]


def test_one_instant_in_every_style(spark):
    df = spark.createDataFrame([("Mon Jan 01 08:00:00 +0000 2024", "2024-01-01T08:00:00+0000",
                                 "2024-01-01T08:00:00.000Z", "1704096000")], "a STRING, b STRING, c STRING, d STRING")
    r = df.select(twitter_time(F.col("a")), facebook_time(F.col("b")), iso_time(F.col("c")), epoch_seconds(F.col("d"))).first()
    assert len(set(r)) == 1 and r[0] == dt.datetime(2024, 1, 1, 8, 0)


def test_backfill_keeps_every_match_and_runs_once(spark, store):
    export = spark.createDataFrame([
        ("a1", "100", {"$date": "2023-05-01T08:00:00.000Z"}, "visit Old Pier and ตลาดน้ำเก่า today", None, 1, False,
         {"hashtags": None}, None, {"id_str": "u1", "name": "U", "screen_name": "u"}, "en"),
        ("a0", "100", {"$date": "2023-05-01T08:00:00.000Z"}, "visit Old Pier and ตลาดน้ำเก่า today", None, 1, False,
         {"hashtags": None}, None, {"id_str": "u1", "name": "U", "screen_name": "u"}, "en"),
        ("a2", "200", None, "RT @x: cut", {"text": "full original text about old pier"}, None, False,
         {"hashtags": []}, None, {"id_str": "u2", "name": "V", "screen_name": "v"}, "en"),
    ], schemas.TWEET_EXPORT)
    files = spark.createDataFrame([(1, "seed/q.json", "queries", None,
                                    json.dumps({"queries": [{"keyword": "Old Pier"}, {"keyword": "น้ำเก่า"}, {"keyword": ""}]}))],
                                  schemas.LOADER_FILE)
    assert backfill.backfill(store, export, files) is not None
    rows = sorted((r["id"], r["keyword"]) for r in store.read("TW_TWEET").collect())
    assert rows == [("100", "Old Pier"), ("100", "น้ำเก่า")]  # other case does not match; Thai inside a run does
    assert store.read("TW_USER").count() == 2
    assert backfill.backfill(store, export, files) is None


def test_backfill_by_registered_keywords_keeps_their_ids(spark, store):
    export = spark.createDataFrame([
        ("a1", "100", None, "Old Pier and New Pier", None, 1, False, None, None, {"id_str": "u1", "name": "U", "screen_name": "u"}, "en"),
        ("a2", "200", None, "elsewhere", None, 1, False, None, None, {"id_str": "u1", "name": "U", "screen_name": "u"}, "en"),
    ], schemas.TWEET_EXPORT)
    store.insert_new("QUERY", spark.createDataFrame(
        [("Old Pier", "k1", 1, 1, 0), ("New Pier", "k2", 2, 1, 0), ("", "k3", 3, 1, 0)],
        "keyword STRING, id STRING, first_seq BIGINT, place_seq BIGINT, frequency INT"))
    assert backfill.backfill(store, export) is not None
    rows = sorted((r["id"], r["keyword"], r["query_id"]) for r in store.read("TW_TWEET").collect())
    assert rows == [("100", "New Pier", "k2"), ("100", "Old Pier", "k1")]


def test_backfill_without_registered_keywords_stores_no_tweet(spark, store):
    assert backfill.backfill(store, spark.createDataFrame([], schemas.TWEET_EXPORT)) is not None
    assert store.read("TW_TWEET").count() == 0


def test_popular_hours_first_interval(spark):
    body = {"popular": {"timeframes": [{"days": [1, 2, 3], "open": [{"start": "0600", "end": "0800"}, {"start": "1700", "end": "1900"}]},
                                       {"days": [4], "open": []}]}}
    files = spark.createDataFrame([(1, "fq/hours/v1.json", "fq_hours", "v1", json.dumps(body))], schemas.LOADER_FILE)
    rows = sorted((r["day"], r["start"], r["end"]) for r in loaders.popular_hours(files).collect())
    assert rows == [(1, "0600", "0800"), (2, "0600", "0800"), (3, "0600", "0800")]


def test_delimited_lines(spark):
    lines = spark.createDataFrame([(1, "Ann,15"), (2, ""), (3, "Bob"), (4, " Cy , 17 ,x"), (5, "Di,12.5"), (6, "Ed,99999999999"), (7, "Fa,")],
                                  "line_no BIGINT, value STRING")
    got = {r["line_no"]: (r["name"], r["age"]) for r in parse_delimited(lines).collect()}
    assert got == {1: ("Ann", 15), 4: (" Cy ", 17), 5: ("Di", None), 6: ("Ed", None), 7: ("Fa", None)}


def test_store_rules(spark, store):
    # A table never written reads as empty with its declared columns.
    assert store.read("FQ_PHOTO").columns == [f.name for f in schemas.table_schema("FQ_PHOTO").fields]
    assert store.read("FQ_PHOTO").count() == 0
    # An empty batch writes no files.
    assert store.append("FQ_PHOTO", store.read("FQ_PHOTO")) is False
    assert not os.path.exists(store.path("FQ_PHOTO"))
    # A batch that cannot be cast to the schema is an error.
    bad = spark.createDataFrame([("x", "not a number")], "photoid STRING, seq STRING")
    with pytest.raises(Exception):
        store.append("FQ_PHOTO", bad.select("photoid", F.col("seq").cast("array<string>").alias("seq")))
    # Replacing a table swaps its content as a whole.
    store.append("FB_USER", spark.createDataFrame([("1", "a"), ("2", None)], "userid STRING, name STRING"))
    store.replace("FB_USER", store.read("FB_USER").where(~F.col("name").eqNullSafe("a")))
    assert [(r["userid"], r["name"]) for r in store.read("FB_USER").collect()] == [("2", None)]


def test_rerun_after_crash_between_writes_equals_clean_run(spark, tmp_path):
    env = envelopes(spark, [
        (1, "venue", venue("v1", "Cafe One", 13.7, 100.5)),
        (2, "tips", tips("v1", [tip("t1", 1700000000, "a"), tip("t2", 1700000001, "b", uid="u2")])),
        (3, "tweets", tweets([("q", "p", [tweet("10", "hello")])])),
    ])
    clean = Store(spark, str(tmp_path / "clean"))
    ingest_step(spark, clean, env, no_gazetteer(spark))
    crashed = Store(spark, str(tmp_path / "crashed"))
    # Simulate a crash after the dependent tables of tips were written but before the tip table.
    ingest_step(spark, crashed, env.where(F.col("kind") != "tips"), no_gazetteer(spark))
    vm = feed.stored_venue_places(crashed)
    crashed.insert_new("FQ_USER", foursquare.foursquare_users(foursquare.all_fq_items(env)))
    crashed.insert_new("FEED", feed.feed_from_tips(feed.attach_place(
        foursquare.tip_items(env).select("seq", "group_pos", "pos", "tipid", "created_at", "message", "venueid", "userid"), vm)))
    ingest_step(spark, crashed, env, no_gazetteer(spark))
    for table in ["FEED", "FQ_TIP", "FQ_USER", "TW_TWEET", "PLACE", "QUERY", "FQ_VENUE"]:
        cols = clean.read(table).columns
        a = sorted(map(tuple, clean.read(table).select(*cols).collect()), key=repr)
        b = sorted(map(tuple, crashed.read(table).select(*cols).collect()), key=repr)
        assert a == b, table


def test_ngram_tagging_equals_broadcast_tagging(spark):
    from placetrail.operators.tagging import tag_by_keyword

    texts = spark.createDataFrame(
        [("1", "Old Pier at dawn"), ("2", "ตลาดน้ำเก่ามาก"), ("3", "x"), ("4", None), ("5", "old pier")], "id STRING, text STRING")
    kws = spark.createDataFrame([("Old Pier",), ("น้ำเก่า",), ("x",), ("",), ("pier",), ("at",)], "keyword STRING")
    a = sorted(map(tuple, tag_by_keyword(texts, kws).collect()))
    b = sorted(map(tuple, tag_by_keyword(texts, kws, broadcast_keywords=0).collect()))
    assert a == b == [("1", "Old Pier"), ("1", "at"), ("2", "น้ำเก่า"), ("3", "x"), ("5", "pier")]


def test_flatten_nested(spark):
    from placetrail.operators.nesting import flatten_nested

    df = spark.createDataFrame([(1, (2, (3,)), [4])], "a INT, b STRUCT<c: INT, d: STRUCT<e: INT>>, f ARRAY<INT>")
    out = flatten_nested(df)
    assert out.columns == ["a", "b_c", "b_d_e", "f"]
    assert tuple(out.first()) == (1, 2, 3, [4])
    clash = spark.createDataFrame([(1, (2,))], "b_c INT, b STRUCT<c: INT>")
    with pytest.raises(ValueError):
        flatten_nested(clash)


def test_unseen_narrows_large_tables_the_same_way(spark, store, monkeypatch):
    import placetrail.sources.store as store_module

    rows = spark.createDataFrame([("a", "x"), ("b", None), ("c", "z")], "userid STRING, name STRING")
    store.append("FB_USER", spark.createDataFrame([("a", "old")], "userid STRING, name STRING"))
    small = sorted(r["userid"] for r in store.unseen("FB_USER", rows).collect())
    monkeypatch.setattr(store_module, "SMALL_TABLE_BYTES", -1)
    large = sorted(r["userid"] for r in store.unseen("FB_USER", rows).collect())
    assert small == large == ["b", "c"]


def test_decode_reasons_in_order(spark):
    from placetrail.sources.envelopes import decode_payloads

    env = envelopes(spark, [
        (1, "ping", None),
        (2, "ping", {}),
        (3, "tips", '{"venueId": "v1"'),
        (4, "tips", {"venueId": "v1"}),
        (5, "tips", [1, 2]),
        (6, "tips", {"venueId": "v1", "tips": None}),
        (7, "tweets", {"twitter": [{"tweets": [{"id_str": "1"}, {"id_str": "2"}]}, {"tweets": None}]}),
        (8, "checkin", {"venueId": None, "hereNow": {"count": 3}, "extra": True}),
    ])
    got = {r["seq"]: (r["ok"], r["reason"], r["items"]) for r in decode_payloads(env).collect()}
    assert got == {
        1: (False, "null body", None), 2: (False, "unknown kind", None), 3: (False, "bad json", None),
        4: (False, "missing field", None), 5: (False, "missing field", None), 6: (True, None, 0),
        7: (True, None, 2), 8: (True, None, 1),
    }


def test_top_k_ties_and_binary_order(spark):
    from placetrail.plans.reports import first_rows

    t = dt.datetime(2024, 1, 1)
    tw = spark.createDataFrame(
        [("b", t, "x"), ("a", t, "y"), ("c", t - dt.timedelta(hours=1), "z"), ("d", None, "w")],
        "id STRING, created_at TIMESTAMP, text STRING",
    )
    got = [(r["rank"], r["id"]) for r in twitter.latest_tweets(tw, k=3).collect()]
    assert got == [(1, "a"), (2, "b"), (3, "c")]
    kws = spark.createDataFrame([("ก",), ("a",), ("Z",), (" z",), ("é",)], "keyword STRING")
    assert [r["keyword"] for r in first_rows(kws, "keyword", 4).collect()] == [" z", "Z", "a", "é"]


def test_busy_hours_across_midnight(spark):
    # Made-up snapshots; 2024-01-01 is a Monday, and Thai time is seven hours ahead.
    at = [("v", dt.datetime(2024, 1, 1, 15, 59), 4), ("v", dt.datetime(2024, 1, 1, 15, 0), 0), ("v", dt.datetime(2024, 1, 1, 17, 0), 5),
          ("v", dt.datetime(2024, 1, 1, 14, 0), 1), ("w", dt.datetime(2024, 1, 1, 1, 0), 2), ("x", dt.datetime(2024, 1, 1, 1, 0), 2)]
    checkins = spark.createDataFrame(at, "venueid string, created_at timestamp, count bigint")
    hours = spark.createDataFrame([("v", 1, "2200", "0200"), ("v", 2, "0100", "0200"), ("w", 1, "8am", "0900"), ("y", 1, "0800", "0900")],
                                  "venueid string, day int, start string, `end` string")
    got = {tuple(r)[:3]: tuple(r)[3:] for r in reports.busy_hours(checkins, hours).collect()}
    assert got == {("v", 1, 22): (2, 2.0, 4, True), ("v", 1, 21): (1, 1.0, 1, False), ("v", 2, 0): (1, 5.0, 5, False),
                   ("w", 1, 8): (1, 2.0, 2, None), ("x", 1, 8): (1, 2.0, 2, None)}


def test_completions_join_whole_keywords(spark):
    names = ["Siam Square", "siam", "Silom", None, "S"]
    entries = gazetteer(spark, [(f"g{i}", n, None, None, "TH", 1, 13.0, 100.0) for i, n in enumerate(names)])
    keywords = spark.createDataFrame([("Siam ",), ("s",), ("siam square mall",), ("",)], "keyword string")
    got = {(r.keyword, r.gaz_id) for r in completions(keywords, entries).collect()}
    assert got == {("Siam ", "g0"), ("Siam ", "g1"), ("s", "g0"), ("s", "g1"), ("s", "g2"), ("s", "g4")}
    assert completions(keywords.limit(0), entries).count() == 0


def test_names_that_begin_alike_are_not_all_tried(spark):
    """A text is tried only against names with a rare part in it, not against all that share its first letters."""
    from placetrail.operators.tagging import candidate_pairs, tag_by_keyword

    kws = spark.createDataFrame([(f"Grand Hall {chr(97 + i // 26) * 3}{chr(97 + i % 26) * 3}",) for i in range(400)] + [("Grand Hall",)], "keyword STRING")
    texts = spark.createDataFrame([(str(i), "at Grand Hall aaabbb now") for i in range(20)], "id STRING, text STRING")
    assert candidate_pairs(texts, kws, "id").count() < 20 * 40
    assert {r["keyword"] for r in tag_by_keyword(texts, kws).collect()} == {"Grand Hall", "Grand Hall aaabbb"}

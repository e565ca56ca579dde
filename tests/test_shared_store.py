"""Jobs that follow each other on one store, bad records and interrupted writes. All inputs are made up."""

import json
import os

import pytest
from pyspark.sql import functions as F

from builders import envelopes, gazetteer, no_gazetteer, tip, tips, tweet, tweets, venue
from placetrail import schemas
from placetrail.functions.time import epoch_seconds
from placetrail.plans import backfill, loaders, twitter
from placetrail.plans.batch import ingest_step
from placetrail.sources.envelopes import is_json
from placetrail.sources.store import Store


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


def loader_files(spark, rows):
    return spark.createDataFrame(
        [(i, f"/f{i}", kind, parent, json.dumps(body)) for i, (kind, parent, body) in enumerate(rows, 1)], schemas.LOADER_FILE)


def test_seeds_backfill_and_live_batches_share_a_store(spark, store):
    files = loader_files(spark, [("places", None, {"places": [
        {"name": "Temple", "geolocation": "13.70,100.50"}, {"name": "Market", "geolocation": "13.80,100.60"}]}),
                                 ("queries", None, {"queries": [{"keyword": "Temple"}]})])
    loaders.seed_places(spark, store, files, no_gazetteer(spark))
    export = spark.createDataFrame(
        [("a" * 24, "77", ("2023-05-01T08:00:00.000Z",), "at the Temple", None, 1, False, ([],), None, ("u", "U", "u"), "en")],
        schemas.TWEET_EXPORT)
    backfill.backfill(store, export, files)
    assert store.read("TW_TWEET").count() == 1

    first = [(1, "venue", venue("v1", "Pier", 14.9, 101.9)), (2, "tips", tips("v1", [tip("t1", 1700000000, "nice")])),
             (3, "tweets", tweets([("q", "p", [tweet("77", "again"), tweet("78", "new")])]))]
    ingest_step(spark, store, envelopes(spark, first), no_gazetteer(spark))
    ingest_step(spark, store, envelopes(spark, [(4, "tweets", tweets([("q", "p", [tweet("79", "later")])]))]), no_gazetteer(spark))

    assert {r.name for r in store.read("PLACE").collect()} == {"Temple", "Market", "Pier"}
    assert [(r.lat, r.lng) for r in store.read("FEED").where("source_id = 't1'").collect()] == [(14.9, 101.9)]
    assert sorted(r.id for r in store.read("TW_TWEET").collect()) == ["77", "78", "79"]
    assert twitter.read_archive(store).count() == 3


def test_every_bad_record_is_one_reject(spark, store):
    bad_times = tweets([("q1", "p", [tweet("1", "x", created="yesterday")]), ("q2", "p", [tweet("2", "y", created="today")])])
    ingest_step(spark, store, envelopes(spark, [
        (1, "place", None), (2, "place", "{bad"), (3, "place", '{"keyword": "a"} x'), (4, "venue", venue("v", "V", None, None)),
        (5, "tweets", bad_times), (6, "7", {}), (7, "tips", tips("v", [tip("t", 1_700_000_000_000_000, "microseconds")])),
    ]), no_gazetteer(spark))
    got = sorted((r.seq, r.reason) for r in store.read("REJECTS").collect())
    assert got == [(1, "null body"), (2, "bad json"), (3, "bad json"), (4, "bad location"), (5, "bad time"), (5, "bad time"),
                   (6, "unknown kind"), (7, "null time")]


def test_batch_of_one_numeric_kind(spark, store):
    ingest_step(spark, store, envelopes(spark, [(1, "7", {})]), gazetteer(spark, []))
    assert [(r.kind, r.reason) for r in store.read("REJECTS").collect()] == [("7", "unknown kind")]


def test_file_items_without_id_or_time_are_rejects(spark, store):
    files = loader_files(spark, [("fq_tips", "v", tips("v", [tip(None, 1700000000, "a"), tip("t", None, "b"), tip("ok", 1700000000, "c")])),
                                 ("fq_venue", None, venue(None, "V", 13.7, 100.5))])
    loaders.load_foursquare(store, files)
    assert sorted((r.seq, r.reason) for r in store.read("REJECTS").collect()) == [(1, "bad time"), (1, "null id"), (2, "null venue id")]


def test_only_whole_json_values_count(spark):
    cases = {'{"a": 1}': True, "[1, 2]": True, ' {"a": "it, \'s"} ': True, '{"a": 1, "a": 2}': True, '{"a": 1} x': False,
             '{"a": 1}{"b": 2}': False, '{"a": 1}, {"b": 2}': False, "{'a': 1}": False, '{"a": NaN}': False, "": False, '{"a": ': False,
             '{"a":1}]': False, '{"a":1}] junk': False, '{"a":1}}': False, "1], [2": False}
    rows = spark.createDataFrame([(c,) for c in cases], "body string").select("body", is_json(F.col("body")).alias("ok"))
    assert {r.body: r.ok for r in rows.collect()} == cases


def test_seconds_out_of_range_are_null(spark):
    rows = spark.createDataFrame([("1700000000",), ("1700000000000000",), ("-99999999999999",), ("x",)], "s string")
    assert [r[0] is None for r in rows.select(epoch_seconds(F.col("s"))).collect()] == [False, True, True, True]


def test_interrupted_writes_do_not_stand_in_the_way(spark, store):
    users = spark.createDataFrame([("1", "A", "a")], schemas.table_schema("TW_USER"))
    os.makedirs(f"{store.root}/TW_USER/_temporary/0")
    assert not store.exists("TW_USER")
    assert store.create_if_absent("TW_USER", users) and not store.create_if_absent("TW_USER", users)
    os.makedirs(f"{store.root}/TW_USER/_v000002")
    store.replace("TW_USER", users.withColumn("name", F.lit("B")))
    assert [r.name for r in store.read("TW_USER").collect()] == ["B"]
    store.append("TW_USER", users)
    assert store.read("TW_USER").count() == 2


def test_counts_of_a_backfill_without_matches(spark, store):
    files = loader_files(spark, [("queries", None, {"queries": [{"keyword": "nowhere"}]})])
    export = spark.createDataFrame([], schemas.TWEET_EXPORT)
    frames = backfill.backfill(store, export, files)
    counts = {r.measure: r.value for r in backfill.load_counts(store, export, frames["keywords"]).collect()}
    assert counts == {"keywords": 1, "documents": 0, "tagged_rows": 0, "authors": 0, "archive_lines": 0}

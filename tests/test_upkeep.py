"""Upkeep of filled stores. All people, texts and places are made up for the tests."""

import pytest

from builders import envelopes, no_gazetteer, tip, tips, tweet, tweets, venue
from placetrail import jobs
from placetrail.plans import twitter
from placetrail.plans.batch import ingest_step
from placetrail.plans.reports import delete_where
from placetrail.sources.store import Store

FIRST = [
    (1, "tips", tips("v1", [tip("early", 1700000000, "before the venue", uid="7")])),
    (2, "checkin", {"venueId": "v1", "hereNow": {"count": 3}}),
    (3, "venue", venue("v1", "Pier", 14.9, 101.9)),
    (4, "tips", tips("v1", [tip("t1", 1700000000, "nice", uid="7"), tip("t2", 1700000001, "so so", uid="8")])),
    (5, "tips", tips("nowhere", [tip("lost", 1700000000, "no venue", uid="8")])),
    (6, "tweets", tweets([("q", "p", [tweet("70", "mine", uid="7"), tweet("71", "hers", uid="9")])])),
]
LATER = [
    (7, "tweets", tweets([("q", "p", [tweet("72", "later", uid="9"), tweet("71", "again", uid="9")])])),
    (8, "tips", tips("v1", [tip("t3", 1700000002, "later", uid="8")])),
]


@pytest.fixture
def store(spark, tmp_path):
    s = Store(spark, str(tmp_path / "store"))
    ingest_step(spark, s, envelopes(spark, FIRST), no_gazetteer(spark))
    return s


def rows(store, name):
    return sorted(map(repr, store.read(name).collect()))


def feed_ids(store):
    return sorted(r.source_id for r in store.read("FEED").collect())


def test_replaced_feed_takes_further_rows(spark, store):
    delete_where(store, "FEED", "source_id", "t1")
    ingest_step(spark, store, envelopes(spark, LATER), no_gazetteer(spark))
    assert feed_ids(store) == ["70", "71", "72", "t2", "t3"]
    assert {r.source for r in store.read("FEED").where("source = 'twitter'").collect()} == {"twitter"}


def test_export_is_tagged_with_every_registered_keyword(spark, sf0001):
    keywords = {r.keyword: (r.id, r.place_seq) for r in jobs.keyword_rows(spark, sf0001).collect()}
    first = {}
    for r in spark.read.parquet(f"{sf0001}/tweet_export.parquet").orderBy("_id").collect():
        original = r.retweeted_status.text if r.retweeted_status else None
        first.setdefault(r.id_str, r.text if original is None else original)
    want = {(i, k, *ids) for i, text in first.items() for k, ids in keywords.items() if text and k and k in text}
    got = jobs.backfill_registered(spark, sf0001).select("id", "keyword", "query_id", "place_seq").collect()
    assert want and len(got) == len(want) and set(map(tuple, got)) == want

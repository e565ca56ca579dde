"""The batch ingestion step compared with the one-envelope-at-a-time model."""

import os

import pandas as pd
import pytest

from placetrail.plans.batch import ingest_step
from placetrail.sources.inputs import read_input
from placetrail.sources.store import Store

from compare import _norm
from model import Model


def _rows(df, cols):
    return sorted((tuple(_norm(r[c]) for c in cols) for r in df.select(*cols).collect()), key=repr)


def _model_rows(records, cols):
    return sorted((tuple(_norm(r.get(c)) for c in cols) for r in records), key=repr)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def ingested(request, spark, tmp_path_factory):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    store = Store(spark, str(tmp_path_factory.mktemp("store")))
    env = read_input(spark, data_dir, "envelopes")
    gaz = read_input(spark, data_dir, "gazetteer")
    ingest_step(spark, store, env, gaz)
    model = Model(pd.read_parquet(f"{data_dir}/envelopes.parquet"), pd.read_parquet(f"{data_dir}/gazetteer.parquet")).run()
    return store, model, env, gaz


def test_registration_matches_model(ingested):
    store, model, _, _ = ingested
    cols = ["seq", "keyword", "place_seq", "place_lat", "place_lng", "keyword_place_seq", "is_new"]
    assert _rows(store.read("REGISTRATION"), cols) == _model_rows(model.registration.values(), cols)
    places = [dict(place_seq=p[0], lat=p[1], lng=p[2], name=p[3]) for p in model.places]
    assert _rows(store.read("PLACE"), ["place_seq", "name", "lat", "lng"]) == _model_rows(places, ["place_seq", "name", "lat", "lng"])
    kws = [dict(keyword=k, first_seq=v[0], place_seq=v[1]) for k, v in model.keywords.items()]
    assert _rows(store.read("QUERY"), ["keyword", "first_seq", "place_seq"]) == _model_rows(kws, ["keyword", "first_seq", "place_seq"])


def test_venues_match_model(ingested):
    store, model, _, _ = ingested
    cols = ["venueid", "seq", "lat", "lng", "cateid"]
    assert _rows(store.read("FQ_VENUE"), cols) == _model_rows(model.venues.values(), cols)
    cats = [dict(cateid=k, name=v) for k, v in model.categories.items()]
    assert _rows(store.read("FQ_CATEGORY"), ["cateid", "name"]) == _model_rows(cats, ["cateid", "name"])


def test_activity_matches_model(ingested):
    store, model, _, _ = ingested
    tips = [dict(tipid=k, message=v["payload"], **v) for k, v in model.tips.items()]
    cols = ["tipid", "seq", "created_at", "message", "venueid", "userid"]
    assert _rows(store.read("FQ_TIP"), cols) == _model_rows(tips, cols)
    photos = [dict(photoid=k, photo=v["payload"], **v) for k, v in model.photos.items()]
    cols = ["photoid", "seq", "created_at", "photo", "venueid", "userid"]
    assert _rows(store.read("FQ_PHOTO"), cols) == _model_rows(photos, cols)
    cols = ["seq", "venueid", "created_at", "count"]
    assert _rows(store.read("FQ_CHECKIN"), cols) == _model_rows(model.checkins, cols)
    users = [dict(userid=k, **v) for k, v in model.fq_users.items()]
    assert _rows(store.read("FQ_USER"), ["userid", "name", "gender"]) == _model_rows(users, ["userid", "name", "gender"])


def test_tweets_match_model(ingested):
    store, model, _, _ = ingested
    tweets = [dict(id=k, **v) for k, v in model.tweets.items()]
    cols = ["id", "seq", "created_at", "text", "lat", "lng", "favorite_count", "tw_user_id", "query_id", "place_id"]
    assert _rows(store.read("TW_TWEET"), cols) == _model_rows(tweets, cols)
    users = [dict(id=k, **v) for k, v in model.tw_users.items()]
    assert _rows(store.read("TW_USER"), ["id", "name", "screen_name"]) == _model_rows(users, ["id", "name", "screen_name"])


def test_feed_matches_model(ingested):
    store, model, _, _ = ingested
    feed = [dict(source=k[0], source_id=k[1], **v) for k, v in model.feed.items()]
    cols = ["source", "source_id", "created_at", "place_seq", "place_id", "lat", "lng", "message", "number_of_checkin"]
    assert _rows(store.read("FEED"), cols) == _model_rows(feed, cols)


def test_replay_adds_nothing(ingested, spark):
    store, _, env, gaz = ingested
    from placetrail.plans.batch import table_counts

    before = {r["table_name"]: r["row_count"] for r in table_counts(store).collect()}
    ingest_step(spark, store, env, gaz)
    after = {r["table_name"]: r["row_count"] for r in table_counts(store).collect()}
    assert before == after

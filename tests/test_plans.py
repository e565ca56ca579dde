"""Physical-plan checks: work stays in native Spark operators and radius joins never compare all pairs."""

import os

from builders import envelopes, no_gazetteer, tip, tips, venue
from placetrail import jobs
from placetrail.operators.dedup import new_rows
from placetrail.operators.spatial import radius_pairs
from placetrail.sources.envelopes import decoded, envelope_rejects, laid_out


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def test_radius_join_is_an_equi_join(spark):
    pts = spark.createDataFrame([("a", 13.7, 100.5), ("b", 13.7001, 100.5)], "id STRING, lat DOUBLE, lng DOUBLE")
    plan = _plan(radius_pairs(pts, "id", "lat", "lng"))
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan


def test_jobs_have_no_python_nodes(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    for job in (jobs.decode_payloads, jobs.flatten_tweets, jobs.unnest_items, jobs.foursquare_users,
                jobs.radius_join, jobs.geocode_keywords, jobs.pick_candidate, jobs.facebook_comments,
                jobs.popular_hours, jobs.normalize_timestamps, jobs.tag_by_keyword):
        plan = _plan(job(spark, data_dir))
        assert not any(node in plan for node in PYTHON_NODES), job.__name__


def test_venue_steps_read_no_bodies_of_other_kinds(spark, tmp_path):
    made_up = [(1, "venue", venue("v1", "Pier", 14.9, 101.9)), (2, "tips", tips("v1", [tip("t1", 1700000000, "nice")])),
               (3, "checkin", {"venueId": "v1", "hereNow": {"count": 3}})]
    envelopes(spark, made_up).write.parquet(str(tmp_path / "envelopes.parquet"))
    no_gazetteer(spark).write.parquet(str(tmp_path / "gazetteer.parquet"))
    _, env, venues = jobs._venues(spark, str(tmp_path), "tips")
    assert [v.venueid for v in venues.collect()] == ["v1"]
    assert sorted(r.kind for r in env.collect()) == ["tips", "venue"]
    assert "PartitionFilters: [isnotnull(kind" in _plan(env.where("kind = 'venue'"))


def test_laid_out_envelopes_are_checked_once(spark):
    made_up = [(1, "tips", tips("v1", [tip("t1", 1700000000, "nice")])), (2, "tips", {"venueId": "v1"}), (3, "tips", "{"),
               (4, "tips", None), (5, "ping", {}), (6, "checkin", {"venueId": "v1", "hereNow": {"count": 3}})]
    env = envelopes(spark, made_up)
    ready = laid_out(env)
    for step in (envelope_rejects, lambda e: decoded(e, "tips"), lambda e: decoded(e, "checkin")):
        assert sorted(map(repr, step(ready).collect())) == sorted(map(repr, step(env).collect()))
        plan = _plan(step(ready))
        assert "PartitionFilters: [" in plan and "reject_reason" in plan and "CASE WHEN" not in plan
    assert {r.seq: r.reason for r in envelope_rejects(ready).collect()} == {
        2: "missing field", 3: "bad json", 4: "null body", 5: "unknown kind"}


def test_only_small_batches_of_keys_pass_through_the_driver(spark):
    stored = spark.range(150_000, 300_000)
    for size, broadcast in ((1_000, True), (200_000, False)):
        fresh = new_rows(spark.range(size), stored, ["id"])
        assert ("strategy=broadcast" in fresh._jdf.queryExecution().analyzed().toString()) == broadcast
        assert fresh.count() == min(size, 150_000)

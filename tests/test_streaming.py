"""Streams over envelope files written in several parts, compared with one batch run."""

import os

from pyspark.sql import functions as F

from placetrail import schemas
from placetrail.plans.batch import ingest_step
from placetrail.sources.inputs import read_input
from placetrail.sources.store import Store
from placetrail.streaming import ingest as streaming

from builders import envelopes, no_gazetteer, tip, tips, venue


def _write_parts(spark, env, folder, bounds, first_part=0):
    """Write the envelopes as one Parquet file per seq range, in arrival order."""
    low = None
    for i, b in enumerate(bounds + [None], start=first_part):
        cond = F.lit(True)
        if low is not None:
            cond = cond & (F.col("seq") > low)
        if b is not None:
            cond = cond & (F.col("seq") <= b)
        env.where(cond).coalesce(1).write.parquet(f"{folder}/part-{i:03d}")
        low = b


def _stream(spark, folder):
    return spark.readStream.schema(schemas.ENVELOPE).option("maxFilesPerTrigger", 1).parquet(f"{folder}/*")


def _feed(store):
    return sorted(tuple(r) for r in store.read("FEED").select("source", "source_id", "created_at", "place_seq").collect())


def test_stream_equals_batch_across_batches_and_restart(spark, tmp_path):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    env = read_input(spark, data_dir, "envelopes")
    gaz = read_input(spark, data_dir, "gazetteer")
    seqs = sorted(r["seq"] for r in env.select("seq").collect())
    folder = str(tmp_path / "incoming")
    cut = seqs[(3 * len(seqs)) // 4]
    _write_parts(spark, env.where(F.col("seq") <= cut), folder, [seqs[len(seqs) // 5], seqs[len(seqs) // 2]])

    batch_store = Store(spark, str(tmp_path / "batch"))
    ingest_step(spark, batch_store, env, gaz)

    stream_store = Store(spark, str(tmp_path / "stream"))
    ckpt = str(tmp_path / "ckpt")
    # The first run handles the files present then; the second resumes from the checkpoint
    # after the last part has arrived.
    q = streaming.start_ingest(spark, _stream(spark, folder), stream_store, gaz, ckpt, available_now=True)
    q.awaitTermination()
    _write_parts(spark, env.where(F.col("seq") > cut), folder, [], first_part=3)
    q = streaming.start_ingest(spark, _stream(spark, folder), stream_store, gaz, ckpt, available_now=True)
    q.awaitTermination()
    assert _feed(stream_store) == _feed(batch_store)
    for table in ["PLACE", "QUERY", "FQ_VENUE", "FQ_TIP", "FQ_PHOTO", "FQ_CHECKIN", "TW_TWEET", "FQ_USER", "TW_USER"]:
        assert stream_store.read(table).count() == batch_store.read(table).count(), table


def test_late_unseen_item_is_new_in_a_later_batch(spark, tmp_path):
    env = envelopes(spark, [
        (1, "tips", tips("v1", [tip("t1", 1700000000, "recent")])),
        (2, "tips", tips("v1", [tip("t2", 1000000000, "years old")])),
        (3, "tips", tips("v1", [tip("t1", 1700000000, "seen before")])),
    ])
    folder = str(tmp_path / "incoming")
    _write_parts(spark, env, folder, [1, 2])
    store = Store(spark, str(tmp_path / "store"))
    q = streaming.start_insert_new(_stream(spark, folder), store, str(tmp_path / "ckpt"), available_now=True)
    q.awaitTermination()
    got = {r["item_id"]: r["first_seq"] for r in store.read("SEEN_ITEM").collect()}
    assert got == {"t1": 1, "t2": 2}


def test_stream_registration_splits_a_chain_like_one_pass(spark, tmp_path):
    from builders import north

    pts = [north(13.7, 100.5, 60 * i) for i in range(6)]
    env = envelopes(spark, [(i + 1, "venue", venue(f"v{i}", f"Venue {i}", *p)) for i, p in enumerate(pts)])
    folder = str(tmp_path / "incoming")
    _write_parts(spark, env, folder, [1, 2, 4])
    store = Store(spark, str(tmp_path / "store"))
    q = streaming.start_register(_stream(spark, folder), store, no_gazetteer(spark), str(tmp_path / "ckpt"),
                                 available_now=True)
    q.awaitTermination()
    got = {r["seq"]: r["place_seq"] for r in store.read("REGISTRATION").collect()}
    assert got == {1: 1, 2: 1, 3: 3, 4: 3, 5: 5, 6: 5}

"""Founding places in arrival order, as set-based rounds.

Requests arrive in ``seq`` order. Each has a proposed point and a set of probe points
(its own point, or the gazetteer candidates of its keyword); the proposed point is
always one of the probes. Taken one at a time, a request joins the earliest-founded
place within 100 m of any of its probes, and otherwise founds a place at its
proposed point. "Within 100 m" is not transitive, so this is not a connected-
components problem: of A, B, C in a line 67 m apart, B joins A and C founds.

The same answer is computed in rounds over the whole set:

* a request with a decided founder of lower seq in range of a probe is *not* a
  founder (its place is settled after the last round);
* an undecided request with no undecided request of lower seq near its probes
  becomes a founder.

"Near" is tested per grid cube, which can only delay a decision, never change it.
Founders lie more than 100 m apart, so every founder-to-probe join is bounded per
cube, and no step emits all pairs of a dense cluster. Places founded earlier are narrowed
once to the cubes that the requests touch. Requests with the same probe
set are first collapsed into the earliest one, which settles every later copy. Each
round cuts its lineage by writing its state as a stage table. The number of rounds grows with
the longest chain of dependent requests; past ``max_rounds`` the job raises rather
than return a partial answer.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placetrail.functions.geo import EARTH_RADIUS_M, PLACE_RADIUS_M, distance_m
from placetrail.operators.dedup import rows_with_keys
from placetrail.operators.spatial import CELL, with_home_cell, with_nearby_cells
from placetrail.session import Scratch, keep

PROBES = "array<struct<lat:double,lng:double>>"
log = logging.getLogger(__name__)


class RoundLimitExceeded(RuntimeError):
    """The election needed more rounds than allowed; no partial answer is returned."""


def _founders_in_range(probe_cells: DataFrame, founders: DataFrame, search_m: float, radius_m: float) -> DataFrame:
    """(seq, fseq) for every founder of lower seq within range of one of the request's probes."""
    j = probe_cells.join(founders, CELL)
    d = distance_m(F.col("qlat"), F.col("qlng"), F.col("flat"), F.col("flng"), radius_m)
    return j.where((F.col("fseq") < F.col("seq")) & (d <= search_m)).select("seq", "fseq")


def earliest_founder(
    requests: DataFrame,
    founders: DataFrame,
    search_m: float = PLACE_RADIUS_M,
    radius_m: float = EARTH_RADIUS_M,
) -> DataFrame:
    """For requests (seq, probes), the earliest founder (place_seq, lat, lng) of lower seq in
    range of any probe; one row (seq, place_seq) per request that has one."""
    pc = _probe_cells(requests, search_m)
    f = _founder_table(founders, search_m)
    return _founders_in_range(pc, f, search_m, radius_m).groupBy("seq").agg(F.min("fseq").alias("place_seq"))


def _probe_cells(requests: DataFrame, search_m: float) -> DataFrame:
    probes = requests.select("seq", F.explode("probes").alias("q")).select(
        "seq", F.col("q.lat").alias("qlat"), F.col("q.lng").alias("qlng")
    )
    return with_nearby_cells(probes, "qlat", "qlng", search_m)


def _founder_table(places: DataFrame, search_m: float) -> DataFrame:
    f = places.select(
        F.col("place_seq").alias("fseq"), F.col("lat").alias("flat"), F.col("lng").alias("flng")
    )
    return with_home_cell(f, "flat", "flng", search_m)


def elect_founders(
    spark: SparkSession,
    requests: DataFrame,
    existing: DataFrame | None = None,
    search_m: float = PLACE_RADIUS_M,
    radius_m: float = EARTH_RADIUS_M,
    max_rounds: int = 1000,
) -> DataFrame:
    """Assign each request the place it joins, or its own seq when it founds one.

    ``requests``: seq BIGINT (unique), plat/plng DOUBLE (proposed point) and probes
    ARRAY<STRUCT<lat, lng>> holding the proposed point. ``existing``: places founded
    earlier, as place_seq, lat, lng. Returns (seq, place_seq, founder).
    """
    scratch = Scratch(spark, "election")
    try:
        return keep(_elect(spark, scratch, requests, existing, search_m, radius_m, max_rounds))
    finally:
        scratch.close()


def _elect(spark, scratch, requests, existing, search_m, radius_m, max_rounds) -> DataFrame:
    req = requests.select(
        "seq", "plat", "plng", F.array_sort(F.array_distinct(F.col("probes").cast(PROBES))).alias("probes")
    )
    # Collapse requests with identical probe sets into the earliest one.
    reps = req.groupBy("probes").agg(F.min("seq").alias("rep"))
    nodes = req.join(reps, "probes").where(F.col("seq") == F.col("rep")).select("seq", "plat", "plng", "probes")
    nodes = scratch.keep(with_home_cell(nodes, "plat", "plng", search_m))
    probe_cells = scratch.keep(_probe_cells(nodes, search_m))

    if existing is None:
        none = spark.range(0).select(F.col("id").alias("place_seq"), F.lit(0.0).alias("lat"), F.lit(0.0).alias("lng"))
        earlier = _founder_table(none, search_m)
    else:
        earlier = rows_with_keys(_founder_table(existing, search_m), probe_cells, CELL)
        earlier = scratch.keep(earlier.select("fseq", "flat", "flng", *CELL))
    # Status per request: U undecided, F founder, N not a founder (place settled at the end).
    state = nodes.select("seq", F.lit("U").alias("status"))
    rounds = 0
    while True:
        if state.where(F.col("status") == "U").isEmpty():
            break
        rounds += 1
        if rounds > max_rounds:
            raise RoundLimitExceeded(f"place election still had undecided requests after {max_rounds} rounds")
        founders = earlier.unionByName(_elected(nodes, state))
        undecided = state.where(F.col("status") == "U").select("seq")
        followers = _founders_in_range(probe_cells.join(undecided, "seq", "left_semi"), founders, search_m, radius_m)
        followers = followers.select("seq").distinct()
        open_ = undecided.join(followers, "seq", "left_anti")
        cell_min = nodes.join(open_, "seq", "left_semi").groupBy(*CELL).agg(F.min("seq").alias("m"))
        blocking = probe_cells.join(open_, "seq", "left_semi").join(cell_min, CELL).groupBy("seq").agg(F.min("m").alias("m"))
        new_founders = blocking.where(F.col("m") >= F.col("seq")).select("seq")
        decided = followers.select("seq", F.lit("N").alias("new")).unionByName(
            new_founders.select("seq", F.lit("F").alias("new"))
        )
        state = scratch.keep(
            state.join(decided, "seq", "left").select("seq", F.coalesce("new", "status").alias("status"))
        )

    log.info("place election: %d rounds", rounds)
    founders = earlier.unionByName(_elected(nodes, state))
    elected = state.where(F.col("status") == "F").select("seq")
    followers = state.where(F.col("status") == "N").select("seq")
    placed = _founders_in_range(probe_cells.join(followers, "seq", "left_semi"), founders, search_m, radius_m)
    placed = placed.groupBy("seq").agg(F.min("fseq").alias("place_seq"))
    rep_place = elected.select("seq", F.col("seq").alias("place_seq")).unionByName(placed)
    rep_of = req.join(reps, "probes").select("seq", "rep")
    return rep_of.join(rep_place.withColumnRenamed("seq", "rep"), "rep").select(
        "seq", "place_seq", (F.col("seq") == F.col("place_seq")).alias("founder")
    )


def _elected(nodes: DataFrame, state: DataFrame) -> DataFrame:
    return nodes.join(state.where(F.col("status") == "F"), "seq", "left_semi").select(
        F.col("seq").alias("fseq"), F.col("plat").alias("flat"), F.col("plng").alias("flng"), *CELL
    )

"""Registering keywords and places.

A registration request names a keyword and, optionally, a point: place requests
carry ``{keyword, geolocation}``, and every venue registration asks to register the
venue's name at the venue's location. Requests are taken in ``seq`` order:

* a blank keyword, or a point that is not two finite numbers in range, is a reject;
* a request without a point is looked up in the gazetteer (exact names first, then
  completions); one with no candidate at all is a reject;
* the request joins the earliest-founded place within 100 m of its point or of any
  exact candidate (or of its chosen completion), else founds a place at its proposed
  point, named by its keyword;
* a keyword (exact text) keeps the place of its first request, so a later request of
  a known keyword may found a place that no keyword points to.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placetrail.functions.geo import parse_latlng, valid_point
from placetrail.functions.ids import keyword_id, place_id
from placetrail.functions.text import is_blank
from placetrail.operators.dedup import rows_with_keys
from placetrail.operators.election import elect_founders
from placetrail.operators.gazetteer import keyword_candidates
from placetrail.sources.envelopes import decoded, envelope_rejects
from placetrail.sources.store import Store
from placetrail.session import keep

def place_requests(envelopes: DataFrame) -> DataFrame:
    """Requests from decodable place envelopes; ``geolocation`` is a 'lat,lng' text."""
    env = decoded(envelopes, "place")
    geo = F.col("b.geolocation")
    p = parse_latlng(geo)
    return env.select(
        "seq",
        F.lit("place").alias("kind"),
        F.col("b.keyword").alias("keyword"),
        geo.isNotNull().alias("has_point"),
        p.getField("ok").alias("point_ok"),
        p.getField("lat").alias("lat"),
        p.getField("lng").alias("lng"),
    )


def venue_requests(envelopes: DataFrame) -> DataFrame:
    """Requests from decodable venue envelopes with an id: the venue's name at its location."""
    env = decoded(envelopes, "venue").where(F.col("b.venue.id").isNotNull())
    lat, lng = F.col("b.venue.location.lat"), F.col("b.venue.location.lng")
    ok = F.coalesce(valid_point(lat, lng), F.lit(False))
    return env.select(
        "seq",
        F.lit("venue").alias("kind"),
        F.col("b.venue.name").alias("keyword"),
        F.lit(True).alias("has_point"),
        ok.alias("point_ok"),
        F.when(ok, lat).alias("lat"),
        F.when(ok, lng).alias("lng"),
    )


def registration_requests(envelopes: DataFrame) -> DataFrame:
    return place_requests(envelopes).unionByName(venue_requests(envelopes))


@dataclass
class Registration:
    """Result of registering a batch of requests."""

    requests: DataFrame  # seq, kind, keyword, place_seq, place_lat, place_lng, keyword_place_seq, is_new
    places: DataFrame  # new places: PLACE layout
    keywords: DataFrame  # new keywords: QUERY layout
    rejects: DataFrame  # seq, kind, reason


@dataclass
class Accepted:
    """Requests that can be placed. Those without a point share what their keyword resolves to."""

    requests: DataFrame  # seq, kind, keyword, plat, plng, looked_up: the keyword, or '' for a request with a point
    candidates: DataFrame  # keyword, plat, plng, probes

    def with_probes(self, requests: DataFrame) -> DataFrame:
        """(seq, plat, plng, probes) of some of the requests. Widely used names have many candidates, so
        ask only for one request for each keyword."""
        pointed = requests.where("looked_up = ''").select(
            "seq", "plat", "plng", F.array(F.struct(F.col("plat").alias("lat"), F.col("plng").alias("lng"))).alias("probes"))
        probes = self.candidates.select(F.col("keyword").alias("looked_up"), "probes")
        return pointed.unionByName(requests.join(probes, "looked_up").select("seq", "plat", "plng", "probes"))


def accept(requests: DataFrame, gazetteer: DataFrame, country: str = "TH") -> Accepted:
    """The requests with a keyword and a proposed point: their own, or the best candidate's."""
    rest = requests.where(~is_blank(F.col("keyword")))
    with_point = rest.where(F.col("has_point") & F.col("point_ok")).select(
        "seq", "kind", "keyword", F.col("lat").alias("plat"), F.col("lng").alias("plng"), F.lit("").alias("looked_up")
    )
    no_point = rest.where(~F.col("has_point"))
    cands = keep(keyword_candidates(no_point.select("keyword"), gazetteer, country).select("keyword", "plat", "plng", "probes"))
    looked_up = no_point.join(cands.select("keyword", "plat", "plng"), "keyword").select(
        "seq", "kind", "keyword", "plat", "plng", F.col("keyword").alias("looked_up")
    )
    return Accepted(keep(with_point.unionByName(looked_up)), cands)


def elect(spark: SparkSession, accepted: Accepted, requests: DataFrame, existing: DataFrame | None = None,
          max_rounds: int = 1000) -> DataFrame:
    """``requests`` (some of the accepted ones) with the place each joins or founds: adds place_seq and founder.

    Requests for the same keyword without a point, or for the same point, go where the earliest of them goes.
    """
    alike = ["looked_up", "plat", "plng"]
    firsts = keep(requests.groupBy(*alike).agg(F.min("seq").alias("seq")))
    elected = elect_founders(spark, accepted.with_probes(firsts), existing, max_rounds=max_rounds)
    placed = firsts.join(elected.select("seq", "place_seq"), "seq").drop("seq")
    return requests.join(placed, alike).withColumn("founder", F.col("seq") == F.col("place_seq"))


def rejected(requests: DataFrame, accepted: DataFrame) -> DataFrame:
    """(seq, kind, reason) for every request that was not accepted."""
    reason = (
        F.when(is_blank(F.col("keyword")), F.lit("blank keyword"))
        .when(F.col("has_point") & ~F.col("point_ok"), F.lit("bad point"))
        .otherwise(F.lit("no candidate"))
    )
    return requests.join(accepted.select("seq"), "seq", "left_anti").select("seq", "kind", reason.alias("reason"))


def register(
    spark: SparkSession,
    requests: DataFrame,
    gazetteer: DataFrame,
    existing_places: DataFrame | None = None,
    existing_keywords: DataFrame | None = None,
    country: str = "TH",
    max_rounds: int = 1000,
) -> Registration:
    """Resolve requests to places in seq order, after any places and keywords already stored."""
    requests = keep(requests)
    accepted = accept(requests, gazetteer, country)
    rejects = rejected(requests, accepted.requests)
    existing = None if existing_places is None else existing_places.select("place_seq", "lat", "lng")
    placed = keep(elect(spark, accepted, accepted.requests, existing, max_rounds))
    # Of the stored places and keywords, only those that the requests came to take part from here on.
    if existing_places is None:
        joined_places = spark.createDataFrame([], "place_seq BIGINT, lat DOUBLE, lng DOUBLE")
    else:
        joined_places = keep(rows_with_keys(existing_places.select("place_seq", "lat", "lng"), placed, ["place_seq"]))
    if existing_keywords is None:
        known = spark.createDataFrame([], "keyword STRING, place_seq BIGINT")
    else:
        known = rows_with_keys(existing_keywords.select("keyword", "place_seq"), placed, ["keyword"])

    new_places = placed.where("founder").select(
        F.col("seq").alias("place_seq"),
        place_id(F.col("plat"), F.col("plng")).alias("id"),
        F.col("keyword").alias("name"),
        F.col("plat").alias("lat"),
        F.col("plng").alias("lng"),
    )
    new_places = new_places.join(joined_places, "place_seq", "left_anti")
    all_places = joined_places.unionByName(new_places.select("place_seq", "lat", "lng"))

    # A keyword keeps the place of its first request; stored keywords keep theirs.
    known = known.withColumnRenamed("place_seq", "known_place")
    first = placed.groupBy("keyword").agg(F.min(F.struct("seq", "place_seq")).alias("_f")).select(
        "keyword", F.col("_f.seq").alias("first_seq"), F.col("_f.place_seq").alias("first_place")
    )
    kept = keep(first.join(known, "keyword", "left").select(
        "keyword", "first_seq", F.coalesce("known_place", "first_place").alias("keyword_place_seq"),
        F.col("known_place").isNull().alias("keyword_new"),
    ))
    new_keywords = kept.where("keyword_new").select(
        "keyword", keyword_id(F.col("keyword")).alias("id"), "first_seq",
        F.col("keyword_place_seq").alias("place_seq"), F.lit(0).cast("int").alias("frequency"),
    )
    out = (
        placed.join(kept, "keyword")
        .join(all_places.withColumnRenamed("lat", "place_lat").withColumnRenamed("lng", "place_lng"), "place_seq", "left")
        .select(
            "seq", "kind", "keyword", "place_seq", "place_lat", "place_lng", "keyword_place_seq",
            (F.col("keyword_new") & (F.col("seq") == F.col("first_seq"))).alias("is_new"),
        )
    )
    return Registration(out, new_places, new_keywords, rejects)


def write_registration(store: Store, reg: Registration) -> None:
    """Store the per-request result, new places and keywords, and the rejected requests."""
    store.insert_new("REGISTRATION", reg.requests)
    # A venue with a bad location is reported once, as a venue.
    venue_points = (F.col("kind") == "venue") & (F.col("reason") == "bad point")
    store.insert_rejects(
        reg.rejects.where(~venue_points).select(
            "seq", "kind", F.lit(-1).alias("pos"), F.lit(None).cast("string").alias("item_id"), "reason",
            F.lit(None).cast("string").alias("body"),
        )
    )
    store.insert_new("PLACE", reg.places)
    store.insert_new("QUERY", reg.keywords)


def register_envelopes(spark: SparkSession, store: Store, envelopes: DataFrame, gazetteer: DataFrame,
                       max_rounds: int = 1000) -> Registration:
    """Register every place and venue request of the envelopes against the store, and write
    the new places, keywords and rejects. Returns the per-request result."""
    reg = register(
        spark, registration_requests(envelopes), gazetteer,
        existing_places=store.read("PLACE") if store.exists("PLACE") else None,
        existing_keywords=store.read("QUERY") if store.exists("QUERY") else None, max_rounds=max_rounds,
    )
    reg.requests = keep(reg.requests)
    store.insert_rejects(envelope_rejects(envelopes, ["place"]))
    write_registration(store, reg)
    return reg

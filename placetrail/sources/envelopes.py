"""Decoding request envelopes.

An envelope is one arriving request: ``seq`` (unique, rising with arrival),
``received_at``, ``kind`` and the JSON ``body``. Decoding checks, in order, for a
null body, invalid JSON, an unknown kind and missing top-level fields; an envelope
that fails is a reject with that reason. Accepted bodies are parsed with the fixed
schema of their kind. Checking reads a body several times, so jobs of several steps lay
their envelopes out with the outcome first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placetrail import schemas
from placetrail.session import keep

BODY_SCHEMAS = {
    "place": schemas.PLACE_BODY,
    "venue": schemas.VENUE_BODY,
    "tweets": schemas.TWEETS_BODY,
    "checkin": schemas.CHECKIN_BODY,
    "tips": schemas.TIPS_BODY,
    "photos": schemas.PHOTOS_BODY,
}


def is_json(body: Column) -> Column:
    """True when the text is one valid JSON value and nothing else.

    As the only element of a list, a value with anything after it does not parse or counts as
    several; as the only field of an object, it can't close the list early. That parser also takes single quotes, so texts that may have them as delimiters go
    through a strict one, which in turn refuses repeated keys.
    """
    alone = F.coalesce(F.json_array_length(F.concat(F.lit("["), body, F.lit("]"))) == 1, F.lit(False))
    field = F.coalesce(F.size(F.json_object_keys(F.concat(F.lit('{"v":'), body, F.lit("}")))) == 1, F.lit(False))
    return alone & field & (~body.rlike(r"[{\[,:]\s*'") | F.try_parse_json(body).isNotNull())


def _has_fields(kind: Column, keys: Column) -> Column:
    expr = None
    for name, fields in schemas.KIND_FIELDS.items():
        missing = F.array_except(F.array(*map(F.lit, fields)), keys)
        test = F.coalesce(F.size(missing) == 0, F.lit(False))
        expr = F.when(kind == name, test) if expr is None else expr.when(kind == name, test)
    return expr.otherwise(F.lit(False))


def reject_reason(kind: Column, body: Column) -> Column:
    """Why an envelope cannot be decoded, or null when it can."""
    keys = F.json_object_keys(body)
    return (
        F.when(body.isNull(), F.lit("null body"))
        .when(~is_json(body), F.lit("bad json"))
        .when(~kind.isin(*schemas.KIND_FIELDS), F.lit("unknown kind"))
        .when(~_has_fields(kind, keys), F.lit("missing field"))
    )


# Holds what ``reject_reason`` gave, in envelopes that ``laid_out`` returned.
CHECKED = "reject_reason"


def laid_out(envelopes: DataFrame) -> DataFrame:
    """The envelopes checked once and stored by kind and outcome: later steps read only the files of
    their kind, and find the rejects without looking at accepted bodies again."""
    checked = envelopes.withColumn(CHECKED, reject_reason(F.col("kind"), F.col("body")))
    return keep(checked, partition_by=["kind", CHECKED])


def _reason(envelopes: DataFrame) -> Column:
    return F.col(CHECKED) if CHECKED in envelopes.columns else reject_reason(F.col("kind"), F.col("body"))


def _size0(arr: Column) -> Column:
    return F.when(arr.isNull(), F.lit(0)).otherwise(F.size(arr))


def item_count(kind: Column, body: Column) -> Column:
    """Records a decodable body yields: 1 for single-record kinds, else its list lengths."""
    tweets = F.from_json(body, "twitter ARRAY<STRUCT<tweets: ARRAY<STRING>>>").getField("twitter")
    n_tweets = F.aggregate(
        F.coalesce(tweets, F.array().cast("array<struct<tweets:array<string>>>")),
        F.lit(0).cast("bigint"),
        lambda acc, g: acc + _size0(g.getField("tweets")),
    )
    n_tips = _size0(F.from_json(body, "tips STRUCT<items: ARRAY<STRING>>").getField("tips").getField("items"))
    n_photos = _size0(F.from_json(body, "photos STRUCT<items: ARRAY<STRING>>").getField("photos").getField("items"))
    return (
        F.when(kind.isin("place", "venue", "checkin"), F.lit(1).cast("bigint"))
        .when(kind == "tweets", n_tweets)
        .when(kind == "tips", n_tips.cast("bigint"))
        .when(kind == "photos", n_photos.cast("bigint"))
    )


def decode_payloads(envelopes: DataFrame) -> DataFrame:
    """One row per envelope: seq, kind, ok, reason and the number of records it yields."""
    reason = reject_reason(F.col("kind"), F.col("body"))
    return envelopes.select(
        "seq",
        "kind",
        reason.isNull().alias("ok"),
        reason.alias("reason"),
        F.when(reason.isNull(), item_count(F.col("kind"), F.col("body"))).alias("items"),
    )


def envelope_rejects(envelopes: DataFrame, kinds: list[str] | None = None) -> DataFrame:
    """Envelopes that cannot be decoded, with their reason, in the rejects layout."""
    env = envelopes if kinds is None else envelopes.where(F.col("kind").isin(*kinds))
    reason = _reason(env)
    return env.where(reason.isNotNull()).select(
        "seq",
        "kind",
        F.lit(None).cast("int").alias("pos"),
        F.lit(None).cast("string").alias("item_id"),
        reason.alias("reason"),
        "body",
    )


def decoded(envelopes: DataFrame, kind: str) -> DataFrame:
    """Accepted envelopes of one kind with the body parsed as column ``b``."""
    env = envelopes.where(F.col("kind") == kind)
    return env.where(_reason(env).isNull()).select(
        "seq", "received_at", "kind", F.from_json("body", BODY_SCHEMAS[kind]).alias("b"), "body"
    )

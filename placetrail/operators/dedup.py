"""Keyed deduplication: the first row per key, and which keys are already stored.

"First" is the lowest arrival order, given as ordering columns (for requests:
``seq``, then the group and item positions inside the body). The winner is found
with one grouped ``min`` over a struct that starts with the ordering columns, so
every executor pre-aggregates its own rows before the shuffle and a hot key costs
one partial row per task, not one giant group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, key: list[str], order: list[str]) -> DataFrame:
    """One row per key: the row that sorts first by ``order``, with all its columns."""
    rest = [c for c in df.columns if c not in key and c not in order]
    winner = F.min(F.struct(*[F.col(c) for c in order + rest])).alias("_w")
    return df.groupBy(*key).agg(winner).select(*key, *[F.col("_w").getField(c).alias(c) for c in order + rest]).select(
        *df.columns
    )


def keys_present(batch: DataFrame, stored: DataFrame, key: str) -> DataFrame:
    """One row per distinct key of the batch, with ``present`` true when it is stored."""
    keys = batch.select(key).where(F.col(key).isNotNull()).distinct()
    hits = stored.select(key).distinct().withColumn("present", F.lit(True))
    return keys.join(hits, key, "left").select(key, F.coalesce("present", F.lit(False)).alias("present"))


# Batches with up to this many distinct keys are broadcast to the scan of the stored keys. A broadcast
# passes through the driver, so larger batches are shuffled.
BROADCAST_KEYS = 100_000


def rows_with_keys(stored: DataFrame, keys: DataFrame, key: list[str], broadcast_keys: int = BROADCAST_KEYS) -> DataFrame:
    """The stored rows whose key occurs among ``keys``; null keys match nothing.

    Few keys (checked by counting them) are broadcast to the scan of the stored rows, so that only
    the rows found take part in later shuffles.
    """
    keys = keys.select(*key).distinct()
    return stored.join(F.broadcast(keys) if keys.count() <= broadcast_keys else keys, key, "left_semi")


def new_rows(batch: DataFrame, stored: DataFrame, key: list[str], broadcast_keys: int = BROADCAST_KEYS) -> DataFrame:
    """Rows of the batch whose key is not in the stored table.

    A left-anti join cannot broadcast its left side, so a plain anti join would shuffle the
    whole stored key column for every batch. When the batch's keys are few (checked by
    counting them), they are broadcast instead: the stored keys are narrowed to those in
    the batch by a broadcast semi join, and the batch is anti-joined with that small set.
    """
    keys = batch.select(*key).distinct()
    s = stored.select(*key)
    if keys.count() <= broadcast_keys:
        s = s.join(F.broadcast(keys), on=[s[k].eqNullSafe(keys[k]) for k in key], how="left_semi")
    return batch.join(s, on=[batch[k].eqNullSafe(s[k]) for k in key], how="left_anti")

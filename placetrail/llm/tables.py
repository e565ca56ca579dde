"""Shared helpers of the text operators: reading tables, joining small sides, Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placetrail.sources.inputs import input_path

# A side of a join is broadcast only when its counted rows, at the declared width, fit in this.
BROADCAST_BYTES = 16 << 20
# Texts handed to one vectorised step at a time, so that memory does not follow the batch size.
STEP_BYTES = 8 << 20

# Word separators of every operator that counts words: space and the ASCII controls 9 to 13.
SPACE_CLASS = r"[\x20\x09-\x0D]+"
LOWER_ASCII = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(input_path(data_dir, name))


def small_side(df: DataFrame, row_bytes: int, texts: tuple[str, ...] = ()) -> DataFrame:
    """Mark a side of a join for broadcast when its measured size fits in ``BROADCAST_BYTES``.

    ``row_bytes`` bounds the fixed-width part of a row; the lengths of the ``texts`` columns are
    summed up. A larger side is returned as it is and joined by a shuffle with the same result.
    """
    width = F.lit(row_bytes)
    for c in texts:
        width = width + F.coalesce(F.octet_length(c), F.lit(0))
    size = df.agg(F.sum(width.cast("bigint")).alias("bytes")).first()["bytes"] or 0
    return F.broadcast(df) if size <= BROADCAST_BYTES else df


def steps(batch: pa.RecordBatch, column: str, limit: int = STEP_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of a batch holding about ``limit`` bytes of the column each, at least one row each."""
    ends = pc.cumulative_sum(pc.fill_null(pc.cast(pc.binary_length(batch.column(column)), pa.int64()), 0)).to_pylist()
    start = 0
    while start < batch.num_rows:
        base = ends[start - 1] if start else 0
        stop = start + 1
        while stop < batch.num_rows and ends[stop] - base <= limit:
            stop += 1
        yield batch.slice(start, stop - start)
        start = stop


def texts_of(batch: pa.RecordBatch, column: str = "text") -> list[str]:
    """The column's texts; null reads as empty."""
    return [t or "" for t in batch.column(column).to_pylist()]


def bytes_of(batch: pa.RecordBatch, column: str = "text") -> list[bytes]:
    """The column's texts as UTF-8; null reads as empty."""
    return [t or b"" for t in batch.column(column).cast(pa.binary()).to_pylist()]

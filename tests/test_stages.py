"""Stage tables: what writing them leaves on disk."""

import os
import time

from pyspark.sql import functions as F

from placetrail.session import keep


def _shuffle_files(spark) -> set[str]:
    folders = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirsString()
    return {name for folder in folders for _, _, names in os.walk(folder) for name in names if name.startswith("shuffle_")}


def test_a_stage_table_leaves_no_shuffle_files(spark):
    before = _shuffle_files(spark)
    kept = keep(spark.range(1000).groupBy((F.col("id") % 10).alias("k")).count())
    # Files are removed in the background.
    deadline = time.time() + 10
    while (left := _shuffle_files(spark) - before) and time.time() < deadline:
        time.sleep(0.1)
    assert not left
    assert kept.count() == 10

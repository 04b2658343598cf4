"""Similarity queries against SQL; model-based queries against their quality bars."""

import time

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from reelstats.session import shuffles_released, stored


def test_released_shuffles_leave_the_disk(spark):
    def shuffled() -> set[str]:
        files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles().mkString("\n")
        return {name for name in files.split("\n") if "/shuffle_" in name}

    before = shuffled()
    with shuffles_released(spark):
        rows = stored(spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count(), "counts")
    deadline = time.monotonic() + 20  # files go in the background
    while shuffled() - before and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not shuffled() - before and rows.count() == 7

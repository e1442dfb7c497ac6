"""Steps written to the checkpoint folder."""

from __future__ import annotations

import time

from pyspark.sql import functions as F

from mirrorfold.session import CLEAN_SHUFFLES, materialize


def shuffle_files(spark) -> set[str]:
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    return {path for path in disk.getAllFiles().mkString("\n").split("\n") if "/shuffle_" in path}


def test_written_steps_leave_no_shuffle_files(spark):
    before, setting = shuffle_files(spark), spark.conf.get(CLEAN_SHUFFLES, None)
    materialize(spark.range(10_000).groupBy((F.col("id") % 100).alias("k")).count())
    left, end = shuffle_files(spark) - before, time.time() + 10
    while left and time.time() < end:  # executors delete them in the background
        time.sleep(0.2)
        left &= shuffle_files(spark)
    assert not left
    assert spark.conf.get(CLEAN_SHUFFLES, None) == setting

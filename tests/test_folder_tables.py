"""Streams over tables stored as folders of part files, and events received out of order between batches."""

from __future__ import annotations

import datetime as dt

from tests.conftest import data_root
from pyspark.sql import functions as F

from shoprec.operators.category import category_closure
from shoprec.functions.parsing import decimal_or_null
from shoprec.streaming import requests


def test_request_stream_reads_a_folder_of_part_files(spark, scratch):
    log = spark.read.parquet(f"{data_root('sf0.001')}/request_log.parquet")
    log.repartition(3).write.parquet(f"{scratch}/request_log.parquet")
    stream = requests.request_stream(spark, scratch)
    query = stream.writeStream.format("memory").queryName("folder_requests").trigger(availableNow=True).start()
    query.awaitTermination()
    assert spark.table("folder_requests").count() == log.count()


def test_closure_has_no_level_limit(spark):
    edges = spark.range(12).select(F.col("id").alias("parentid"), (F.col("id") + 1).alias("categoryid"))
    assert category_closure(edges).count() == 13 * 12 // 2


def test_numbers_may_stand_between_any_white_space(spark):
    row = spark.createDataFrame([("\t1.5\n",)], "v string").select(decimal_or_null("v").alias("v")).first()
    assert row["v"] == 1.5

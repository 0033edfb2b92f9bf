"""Disk use of the factorisation while it is fitted, on invented interactions."""

from __future__ import annotations

import time

from pyspark.sql import functions as F

from shoprec.operators import retrieval


def exchanges_on_disk(spark) -> set[str]:
    """Numbers of the exchanges whose files Spark still holds."""
    files = spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager().getAllFiles()
    names = [files.apply(i).getName() for i in range(files.size())]
    return {name.split("_")[1] for name in names if name.startswith("shuffle_")}


def test_exchanged_factors_leave_the_disk_while_fitting(spark):
    pairs = spark.range(400).select(
        (F.col("id") % 40).alias("visitorid"), (F.col("id") * 7 % 31).alias("itemid"), F.lit(1.0).alias("interaction_value")
    )
    indexed, users, items = (x.cache() for x in retrieval.index_interactions(pairs))
    for table in (indexed, users, items):
        table.count()
    before = exchanges_on_disk(spark)
    model = retrieval.fit_als(indexed, users, items, rank=3, iterations=9)
    for _ in range(50):  # files are removed in the background
        left = exchanges_on_disk(spark) - before
        if len(left) < 12:
            break
        time.sleep(0.2)
    assert len(left) < 12  # two exchanges for each of nine iterations would be 18 and more
    assert model.user_factors().count() == 40 and model.item_factors().count() == 31

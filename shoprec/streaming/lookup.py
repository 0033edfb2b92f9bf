"""Arriving requests joined to the newest visitor feature snapshot.

The snapshot is a static Parquet table. It is read once and kept while it is
younger than the refresh interval; a micro-batch that finds it older looks
for the newest one, so a newly published snapshot is picked up without restarting the
stream. Each micro-batch writes its own output folder, replaced on re-run,
so a batch re-executed after a failure does not duplicate rows.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoprec.functions.parsing import digits_id
from shoprec.sources import sinks

REFRESH_SECONDS = 3600
LOOKUP_COLUMNS = ("total_events", "last_activity", "view_to_cart_rate", "category_diversity")


class SnapshotCache:
    """A feature snapshot re-read when older than ``max_age_seconds``.

    ``locate`` gives the path of the newest snapshot each time it is read.
    """

    def __init__(self, spark: SparkSession, locate: Callable[[], str], max_age_seconds: float = REFRESH_SECONDS, clock=time.monotonic):
        self.spark = spark
        self.locate = locate
        self.max_age = max_age_seconds
        self.clock = clock
        self.loaded_at = None
        self.table = None
        self.reads = 0

    def get(self) -> DataFrame:
        now = self.clock()
        if self.table is None or now - self.loaded_at > self.max_age:
            self.table = self.spark.read.parquet(self.locate()).select("visitorid", *LOOKUP_COLUMNS)
            self.loaded_at = now
            self.reads += 1
        return self.table


def lookup(requests: DataFrame, snapshot: DataFrame) -> DataFrame:
    """One row per request with its visitor's snapshot features (NULL when not found)."""
    r = requests.select("request_id", digits_id("user_id").alias("visitorid"))
    feats = snapshot.withColumn("_found", F.lit(True))
    j = r.join(feats, "visitorid", "left")
    return j.select(
        "request_id", "visitorid", F.coalesce("_found", F.lit(False)).alias("found"), *LOOKUP_COLUMNS
    )


def run_lookup(requests_stream: DataFrame, cache: SnapshotCache, out: str, checkpoint: str) -> None:
    def per_batch(batch: DataFrame, batch_id: int) -> None:
        sinks.write_batch(lookup(batch, cache.get()), out, batch_id)

    query = (
        requests_stream.dropDuplicates(["request_id"])
        .writeStream.foreachBatch(per_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()

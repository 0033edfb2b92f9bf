"""Visit summaries of online events, kept as stream state.

The stream keeps a summary per user and time slot (see :mod:`shoprec.operators.visit_slots`)
as aggregation state and adds late events to it, however late. Each micro-batch appends only
the slots it changed; stored events are never read again. Readers take the newest version of
every slot and join neighbouring slots into visits. A batch that runs again after a failure
appends the same versions again, which changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoprec.operators import visit_slots


def online_slots(events: DataFrame) -> DataFrame:
    return visit_slots.slot_summaries(events, "user_id", "item_id", F.col("event_type") == "transaction")


class SlotLog:
    """Versions of the slots' summaries, one for each micro-batch that changed a slot."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def append(self, changed: DataFrame, batch_id: int) -> None:
        changed.withColumn("version", F.lit(batch_id).cast("bigint")).hint("rebalance").write.mode("append").parquet(self.path)

    def slots(self) -> DataFrame:
        """The newest version of every slot."""
        kept = ("first_ts", "last_ts", "events", "purchases", "items")
        newest = self.spark.read.parquet(self.path).groupBy("user_id", "slot").agg(
            F.max_by(F.struct(*kept), "version").alias("newest")
        )
        return newest.select("user_id", "slot", "newest.*")

    def visits(self) -> DataFrame:
        return visit_slots.visits_from_slots(self.slots(), "user_id").drop("session_id")


def run_sessions(accepted_stream: DataFrame, log: SlotLog, checkpoint: str) -> None:
    """Adds everything available now to the slots' state, resuming from ``checkpoint``."""
    query = (
        online_slots(accepted_stream)
        .writeStream.outputMode("update")
        .foreachBatch(log.append)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()

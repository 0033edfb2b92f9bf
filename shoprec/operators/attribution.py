"""Credit of purchases to the served lists that preceded them, at the price of the time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoprec.functions.parsing import decimal_or_null, epoch_ms_to_ts
from shoprec.operators.evaluation import HORIZON_HOURS, events_in_horizon, served_rows

PURCHASE = ["visitorid", "itemid", "event_ts", "transactionid"]


def price_periods(properties: DataFrame) -> DataFrame:
    """itemid, price, since and until: each price an item had and the time for which it held.

    Of several values with one time the greatest counts. A value that is no number gives a
    period without a price. The last period has no end.
    """
    priced = properties.where((F.col("property") == "price") & F.col("value").isNotNull())
    # One row per item and snapshot time is left, however often the export repeats it.
    changes = priced.groupBy("itemid", "timestamp").agg(F.max("value").alias("value"))
    following = F.lead("timestamp").over(Window.partitionBy("itemid").orderBy("timestamp"))
    return changes.select(
        "itemid", decimal_or_null("value").alias("price"), epoch_ms_to_ts("timestamp").alias("since"),
        epoch_ms_to_ts(following).alias("until"),
    )


def purchase_attribution(events: DataFrame, served: DataFrame, properties: DataFrame, hours: int = HORIZON_HOURS) -> DataFrame:
    """One row per purchase with the price in force and the served row it is credited to, if any.

    Credited is the latest row that offered the visitor the item within ``hours`` before the
    purchase; ties go to the smaller request_id, then the smaller rank. Repeated purchase rows count once.
    """
    bought = events.where(F.col("event_type") == 3).select(*PURCHASE)
    credit = F.struct((-F.unix_micros("ts")).alias("age"), "request_id", "rank", "model_version")
    offers = served_rows(served).select("request_id", "rank", "model_version", "ts", "visitorid", "itemid")
    offered = events_in_horizon(offers, bought.distinct(), True, hours).select(*PURCHASE, credit.alias("credit"))
    # Purchases without an offer join as rows without a credit, which the minimum passes over.
    every = bought.withColumn("credit", F.lit(None).cast(offered.schema["credit"].dataType)).unionByName(offered)
    credited = every.groupBy(*PURCHASE).agg(F.min("credit").alias("credit")).alias("p")
    periods = price_periods(properties).alias("v")
    held = (F.col("p.event_ts") >= F.col("v.since")) & (F.col("v.until").isNull() | (F.col("p.event_ts") < F.col("v.until")))
    return credited.join(periods, (F.col("p.itemid") == F.col("v.itemid")) & held, "left").select(
        *[F.col(f"p.{c}") for c in PURCHASE], "price", "credit.request_id", "credit.rank", "credit.model_version"
    )

"""Request-log metrics on a stream: rate and latency, success share, latency histograms.

Each metric is a streaming aggregation by event-time window after removing
repeated request rows. The aggregation runs in complete mode and every
micro-batch writes a small result table (one row per window), so the
newest table equals the same aggregation over the whole log, whatever the
arrival order. The de-duplication state holds one entry per request id.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoprec.sources import schemas, sinks

# Upper bounds (seconds) of the cumulative latency histogram.
LATENCY_BOUNDS = (0.005, 0.01, 0.025, 0.05, 0.075, 0.1, 0.25, 0.5, 0.75, 1.0, 2.5, 5.0, 7.5, 10.0, math.inf)
PERCENTILES = (0.5, 0.95, 0.99)
#: Size of the quantile sketches: positions are off by at most about 0.2% of an hour's requests.
SKETCH_K = 2000


def request_stream(spark: SparkSession, root: str) -> DataFrame:
    """The request log as a stream, whether the table is one file or a folder of part files."""
    return spark.readStream.schema(schemas.REQUEST_LOG).parquet(f"{root}/request_log.parque[t]")


def unique_requests(requests: DataFrame) -> DataFrame:
    return requests.dropDuplicates(["request_id"])


def rate_latency(requests: DataFrame) -> DataFrame:
    """Sliding 5-minute windows starting every minute: requests, rate per second, mean latency."""
    w = F.window("ts", "5 minutes", "1 minute")
    return unique_requests(requests).groupBy(w.alias("w")).agg(
        F.count(F.lit(1)).alias("requests"), F.avg("latency_ms").alias("mean_latency_ms")
    ).select(
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        "requests",
        (F.col("requests") / F.lit(300.0)).alias("rate_per_second"),
        "mean_latency_ms",
    )


def success_errors(requests: DataFrame) -> DataFrame:
    """Tumbling 5-minute windows: requests, successes (200), their share, server errors (>= 500)."""
    return unique_requests(requests).groupBy(F.window("ts", "5 minutes").alias("w")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("status") == 200).alias("successes"),
        F.count_if(F.col("status") >= 500).alias("errors"),
    ).select(
        F.col("w.start").alias("window_start"),
        "requests",
        "successes",
        (F.col("successes") / F.col("requests")).alias("success_share"),
        "errors",
    )


def with_cumulative_errors(windows: DataFrame) -> DataFrame:
    """Running total of errors over windows in time order (the table has one row per window)."""
    upto = Window.orderBy("window_start").rowsBetween(Window.unboundedPreceding, 0)
    return windows.select(
        "window_start", "requests", "successes", "success_share", "errors",
        F.sum("errors").over(upto).alias("cumulative_errors"),
    )


def latency_histogram(requests: DataFrame, bounds=LATENCY_BOUNDS) -> DataFrame:
    """Hourly cumulative counts of requests with latency at or under each bound (seconds)."""
    secs = F.col("latency_ms") / F.lit(1000.0)
    agg = unique_requests(requests).groupBy(F.window("ts", "1 hour").alias("w")).agg(
        *[F.count_if(secs <= F.lit(b)).alias(f"_b{i}") for i, b in enumerate(bounds)]
    )
    entries = [F.struct(F.lit(float(b)).alias("le"), F.col(f"_b{i}").alias("requests")) for i, b in enumerate(bounds)]
    return agg.select(F.col("w.start").alias("window_start"), F.explode(F.array(*entries)).alias("e")).select(
        "window_start", "e.le", "e.requests"
    )


def latency_sketches(requests: DataFrame, k: int = SKETCH_K) -> DataFrame:
    """Hourly request count and a mergeable KLL sketch of the latencies.

    The sketch is the stream's whole state of an hour's latencies: a few kilobytes, however
    many requests the hour has. Sketches of several hours merge into one of a day
    (``kll_merge_agg_double``).
    """
    return unique_requests(requests).groupBy(F.window("ts", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("n"), F.kll_sketch_agg_double("latency_ms", F.lit(k)).alias("sketch")
    ).select(F.col("w.start").alias("window_start"), "n", "sketch")


def latency_percentiles(sketches: DataFrame) -> DataFrame:
    """The 50th, 95th and 99th latency percentiles; each is a measured latency near the wanted position."""
    names = ("p50_ms", "p95_ms", "p99_ms")
    return sketches.select(
        "window_start", "n",
        *[F.kll_sketch_get_quantile_double("sketch", F.lit(p)).alias(c) for p, c in zip(PERCENTILES, names)],
    )


def run_to_table(result: DataFrame, path: str, checkpoint: str) -> None:
    """Runs a complete-mode aggregation over all available input; the newest batch under ``path`` is its full result."""

    def store(df: DataFrame, batch_id: int) -> None:
        sinks.write_batch(df, path, batch_id)

    query = (
        result.writeStream.outputMode("complete")
        .foreachBatch(store)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()

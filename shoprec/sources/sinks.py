"""Writers for published tables, reports, logs and the results of stream batches.

No writer replaces what a path already holds: tables and reports want a new folder, and a
stream batch that runs again after a failure writes beside its first attempt.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_table(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> str:
    """Writes ``df`` as Parquet into the new folder ``path``."""
    writer = df.write
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def write_csv_report(df: DataFrame, path: str) -> str:
    """Writes a small report table as one headed CSV file (the report is bounded)."""
    (
        df.coalesce(1)
        .write.option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    return path


def read_csv_report(spark: SparkSession, path: str, schema) -> DataFrame:
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("multiLine", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def append_records(df: DataFrame, path: str, time_col: str = "timestamp") -> str:
    """Appends JSON records to a log, partitioned by the run date of ``time_col``."""
    dated = df.withColumn("run_date", F.substring(F.col(time_col).cast("string"), 1, 10))
    dated.write.mode("append").partitionBy("run_date").json(path)
    return path


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Stores one stream batch; each attempt at it has a folder of its own."""
    df.write.parquet(f"{path}/batch={batch_id}/attempt=a{uuid.uuid4().hex}")


def read_batches(spark: SparkSession, path: str, newest_only: bool = False) -> DataFrame:
    """The rows of every batch stored under ``path``, or of the newest one, each from a single finished attempt."""
    rows = spark.read.parquet(path)
    attempts = rows.groupBy("batch").agg(F.max("attempt").alias("attempt"))
    if newest_only:
        attempts = attempts.agg(F.max("batch").alias("batch"), F.max_by("attempt", "batch").alias("attempt"))
    return rows.join(attempts, ["batch", "attempt"], "left_semi").drop("batch", "attempt")

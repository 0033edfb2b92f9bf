"""Token counts of whole texts, kept in a table by content and tokenizer digest.

A text's SHA-256 and the tokenizer file's SHA-256 name its count. Only distinct texts
without a stored count are encoded; their counts are appended to the cache table, which
later runs, also over other document tables, join to.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoprec.llm.encoding import load_tokenizer

CACHE_SCHEMA = "digest string, tokenizer string, n_tokens long"


def tokenizer_digest(path: str) -> str:
    with open(path, "rb") as file:
        return hashlib.file_digest(file, "sha256").hexdigest()


def read_cache(spark: SparkSession, path: str, tokenizer: str) -> DataFrame:
    """Stored counts of one tokenizer version; empty if nothing has been stored yet."""
    try:
        stored = spark.read.schema(CACHE_SCHEMA).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        stored = spark.createDataFrame([], CACHE_SCHEMA)
    # Two runs that miss the same text at once both append it, with equal counts.
    return stored.where(F.col("tokenizer") == tokenizer).groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))


def count_tokens(docs: DataFrame, cache_path: str, tokenizer_path: str, limit: int = 512) -> DataFrame:
    """doc_id, n_bytes, n_tokens and over_limit (more than ``limit`` tokens) for every row of ``docs``.

    A null text counts as empty: 0 bytes, 0 tokens. Repeated rows, repeated or null ids
    each keep a row. Columns other than doc_id and text are ignored. The cache at
    ``cache_path`` is created if missing and only ever appended to.
    """
    spark = docs.sparkSession
    version = tokenizer_digest(tokenizer_path)
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("digest", F.sha2("text", 256))

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = load_tokenizer(tokenizer_path)
        for batch in batches:
            counts = [tokenizer.count(text) for text in batch["text"]]
            yield pd.DataFrame({"digest": batch["digest"], "tokenizer": version, "n_tokens": counts})

    known = read_cache(spark, cache_path, version)
    missing = texts.select("digest", "text").join(known, "digest", "left_anti").dropDuplicates(["digest"])
    missing.mapInPandas(encode, CACHE_SCHEMA).write.mode("append").parquet(cache_path)
    return texts.select("doc_id", "digest", F.octet_length("text").cast("long").alias("n_bytes")).join(
        read_cache(spark, cache_path, version), "digest"
    ).select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))

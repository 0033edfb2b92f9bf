"""Training-corpus pipeline: from raw documents to packed sequences.

Each stage reads what the one before it stored. All but the last return the columns of the
documents table; ``n_chars`` follows the text. Other columns pass through unchanged, whatever
their names. Packing returns its own columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoprec.llm import jobs, line_dedup, mixing, near_duplicates, packing, toxicity
from shoprec.session import materialize

#: Share of the remaining tokens that the mixture takes.
MIXTURE_SHARE = 0.9


#: What the operators read; every other column is set aside, so that it can't clash with one they add.
_READ = ("doc_id", "text", "source", "lang")


def _set_aside(docs: DataFrame) -> DataFrame:
    return docs.select(*_READ, F.struct("doc_id", *[F.col(f"`{c}`") for c in docs.columns if c not in _READ]).alias("others"))


def _restored(result: DataFrame, docs: DataFrame) -> DataFrame:
    return result.select(*[c if c in _READ else F.col(f"others.`{c}`").alias(c) for c in docs.columns])


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity stays below the threshold."""
    scored = toxicity.score_documents(_set_aside(docs), jobs.learn_toxicity(spark, docs, sf_dir))
    return _restored(scored.where(F.col("toxicity") < toxicity.THRESHOLD), docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without later occurrences of runs of three lines; one left without text goes."""
    cut = line_dedup.dedupe_lines(_set_aside(docs))
    left = cut.where((F.col("n_removed") == 0) | (F.col("n_removed") < F.col("n_lines")))
    return _restored(left, docs).withColumn("n_chars", F.length("text").cast("long")).select(*[F.col(f"`{c}`") for c in docs.columns])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of near duplicates."""
    return _restored(near_duplicates.keep_one_of_each(_set_aside(docs)), docs)


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents chosen for the target mixture, each at most once."""
    mixed = mixing.mix_sources(jobs.with_domain(_set_aside(docs)), jobs.MIXTURE, budget_share=MIXTURE_SHARE, max_epochs=1)
    return _restored(mixed, docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place of every piece of the documents in sequences of 2048 tokens."""
    return packing.pack_documents(docs, jobs.tokenizer_path("word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("source_mixing", mix_to_targets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's documents, each stored before the next begins."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs

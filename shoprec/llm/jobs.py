"""The corpus operators applied to the tables of a folder, with production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoprec.llm import (
    fingerprints,
    histogram_search,
    line_dedup,
    mixing,
    near_duplicates,
    packing,
    passages,
    permutation_index,
    quality,
    toxicity,
    vectors,
    whitening,
)
from shoprec.llm import token_counts as counting
from shoprec.session import lasting_folder, materialize

#: Target mixture: weights among siblings, by level of the tree.
MIXTURE = {
    "domain": {"long": 0.7, "short": 0.3},
    "lang": {"en": 0.55, "de": 0.15, "fr": 0.15, "es": 0.15},
}
#: Characters from which on a text counts as long-form.
LONG_FORM = 4000


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Byte-level BPE token count of every document; texts that an earlier run counted aren't encoded again."""
    cache = lasting_folder(spark, "token-counts")
    return counting.count_tokens(_table(spark, root, "documents"), cache, tokenizer_path("byte_bpe_50k.json"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of at most 2048 word-BPE tokens."""
    return packing.pack_documents(_table(spark, root, "documents"), tokenizer_path("word_bpe_49k.json"))


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of every document, its edited text, and their likeness."""
    return fingerprints.fingerprint_documents(_table(spark, root, "documents"))


def deduplicated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the later occurrences of runs of three lines."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    return line_dedup.dedupe_lines(docs)


def with_domain(docs: DataFrame) -> DataFrame:
    """Adds the mixture's top level: long-form or short-form text."""
    return docs.withColumn("domain", F.when(F.length("text") >= LONG_FORM, "long").otherwise("short"))


def source_mixture(spark: SparkSession, root: str) -> DataFrame:
    """The documents chosen for the target mixture, scarce sources up to twice."""
    docs = with_domain(_table(spark, root, "documents"))
    return mixing.mix_sources(docs, MIXTURE, budget_share=1.0, max_epochs=2)


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest vectors to every fiftieth one, by cosine."""
    vectors = _table(spark, root, "embeddings").select("vec_id", "embedding")
    return permutation_index.nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def learn_toxicity(spark: SparkSession, docs: DataFrame, root: str) -> toxicity.ToxicityModel:
    """The toxicity model of these documents and the folder's training labels."""
    return toxicity.learn(materialize(toxicity.labelled_sample(docs, _table(spark, root, "labels")), "labelled"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learned from three quarters of the labels."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    scored = toxicity.score_documents(docs, learn_toxicity(spark, docs, root))
    predicted = (F.col("toxicity") >= toxicity.THRESHOLD).cast("int")
    return scored.select(
        "doc_id", toxicity.held_out().alias("held_out"), F.col("toxicity").alias("score"), predicted.alias("predicted")
    )


def near_duplicate_classes(spark: SparkSession, root: str) -> DataFrame:
    """Class of near duplicates and number of links of every document."""
    return near_duplicates.near_duplicates(_table(spark, root, "documents").select("doc_id", "text"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document from its text, its source and the source's language section; keep: at least even odds."""
    docs = _table(spark, root, "documents").select("doc_id", "text", "source", "lang")
    weights = quality.learn_classifier(quality.labelled_sample(docs, _table(spark, root, "labels")))
    return quality.score_quality(docs, weights).withColumn("keep", (F.col("quality") >= 0.5).cast("int"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the bytes of 400-byte strings that occur more than once."""
    return passages.remove_repeated_passages(_table(spark, root, "documents").select("doc_id", "text"))


def whitened_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The first 16 whitened components of every embedding, fitted to the distinct ones.

    Embeddings are coded in steps of 1/64 around 1,000,000, so that no code is negative.
    """
    codes = vectors.fixed_point(_table(spark, root, "embeddings"), steps=64, origin=1_000_000)
    fitted = whitening.fit_whitening(codes)
    schema = (
        "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    )
    if fitted is None:
        return spark.createDataFrame([], schema)
    shares = F.array(*[F.lit(float(v / fitted.total_variance)) for v in fitted.variances])
    rows = whitening.whiten(codes, fitted).select(
        "vec_id", F.col("deviation").try_cast("long").alias("deviation"), F.posexplode("whitened").alias("place", "whitened")
    )
    return rows.select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(fitted.n).cast("long").alias("n"), "deviation", "whitened",
        shares[F.col("place")].alias("explained"), F.lit(fitted.identity_error).alias("identity_error"),
    )


def largest_products(spark: SparkSession, root: str) -> DataFrame:
    """The five embeddings with the largest inner product with every fiftieth one, exactly, in steps of 1/256."""
    codes = vectors.fixed_point(_table(spark, root, "embeddings"), steps=256)
    return histogram_search.largest_products(codes, codes.where("vec_id % 50 = 0"), k=5)

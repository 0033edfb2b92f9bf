"""Candidate retrieval: id maps, implicit-feedback ALS and top-k by factor scores."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoprec.functions import ordering
from shoprec.functions.topk import block_top_k

# Settings of the implicit-feedback factorisation.
ALS_RANK = 100
ALS_REG = 0.01
ALS_ITERATIONS = 15
ALS_SEED = 42
ALS_CHECKPOINT_INTERVAL = 1


def id_map(ids: DataFrame, key: str, index: str) -> DataFrame:
    """Dense 0-based index of each distinct id in ascending order, computed without a single-task window."""
    distinct = ids.select(key).distinct()
    tagged = ordering.sort_into_slices(distinct, [], [key])
    return ordering.drop_tags(ordering.position_within(tagged, [], index)).select(key, index)


def index_interactions(matrix: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Matrix coordinates of every (visitor, item) pair, plus the two id maps.

    Returns ``(indexed, user_map, item_map)``; ``indexed`` holds one row per
    pair with the summed value.
    """
    users = id_map(matrix, "visitorid", "user_index")
    items = id_map(matrix, "itemid", "item_index")
    summed = matrix.groupBy("visitorid", "itemid").agg(F.sum("interaction_value").alias("value"))
    indexed = summed.join(users, "visitorid").join(items, "itemid")
    return indexed.select("visitorid", "itemid", "user_index", "item_index", "value"), users, items


@dataclass
class FactorModel:
    """A fitted factorisation with its id maps, in the id space of the data."""

    model: ALSModel
    user_map: DataFrame
    item_map: DataFrame

    def user_factors(self) -> DataFrame:
        f = self.model.userFactors
        return f.join(self.user_map, f["id"] == self.user_map["user_index"]).select(
            F.col("visitorid"), F.col("features").alias("factors")
        )

    def item_factors(self) -> DataFrame:
        f = self.model.itemFactors
        return f.join(self.item_map, f["id"] == self.item_map["item_index"]).select(
            F.col("itemid"), F.col("features").alias("factors")
        )

    def factor_table(self) -> DataFrame:
        users = self.user_factors().select(F.lit("user").alias("kind"), F.col("visitorid").alias("id"), "factors")
        items = self.item_factors().select(F.lit("item").alias("kind"), F.col("itemid").alias("id"), "factors")
        return users.unionByName(items)

    def save(self, path: str) -> str:
        self.model.write().save(f"{path}/als")
        self.user_map.write.parquet(f"{path}/user_map")
        self.item_map.write.parquet(f"{path}/item_map")
        return path

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FactorModel":
        return cls(
            ALSModel.load(f"{path}/als"),
            spark.read.parquet(f"{path}/user_map"),
            spark.read.parquet(f"{path}/item_map"),
        )


def fit_als(
    indexed: DataFrame,
    user_map: DataFrame,
    item_map: DataFrame,
    rank: int = ALS_RANK,
    reg: float = ALS_REG,
    iterations: int = ALS_ITERATIONS,
    seed: int = ALS_SEED,
) -> FactorModel:
    """Implicit-feedback ALS with the interaction value as confidence weight.

    Only pairs with a positive value are used; the id maps are restricted to
    the ids of those pairs so every mapped id has factors.
    """
    positive = indexed.where(F.col("value") > 0)
    als = ALS(
        rank=rank,
        maxIter=iterations,
        regParam=reg,
        implicitPrefs=True,
        alpha=1.0,
        seed=seed,
        userCol="user_index",
        itemCol="item_index",
        ratingCol="value",
        coldStartStrategy="drop",
        # Factors exchanged before a checkpoint leave the disk. By default ten iterations pile up.
        checkpointInterval=ALS_CHECKPOINT_INTERVAL,
    )
    train = positive.select(
        F.col("user_index").cast("int"), F.col("item_index").cast("int"), F.col("value").cast("float")
    )
    model = als.fit(train)
    users = user_map.join(positive.select("visitorid").distinct(), "visitorid")
    items = item_map.join(positive.select("itemid").distinct(), "itemid")
    return FactorModel(model, users, items)


def _vectors(factors: DataFrame, key: str) -> DataFrame:
    return factors.select(F.col(key).alias("id"), F.col("factors").alias("vec"))


def top_candidates(user_factors: DataFrame, item_factors: DataFrame, n: int = 100) -> DataFrame:
    """The n best items per user by dot product, seen items included."""
    best = block_top_k(_vectors(user_factors, "visitorid"), _vectors(item_factors, "itemid"), n)
    return best.select(
        F.col("qid").alias("visitorid"), "rank", F.col("tid").alias("itemid"), F.col("score").alias("als_score")
    )


def recommend_unseen(user_factors: DataFrame, item_factors: DataFrame, seen: DataFrame, n: int = 10) -> DataFrame:
    """The n best items per user among items the user has no interaction with.

    Each user asks the block scorer for n plus its number of seen items, so
    after removing the seen ones at least n (or all unseen) remain: exact.
    """
    seen_pairs = seen.select("visitorid", "itemid").distinct()
    item_ids = item_factors.select("itemid")
    seen_in_catalogue = seen_pairs.join(item_ids, "itemid")
    seen_counts = seen_in_catalogue.groupBy("visitorid").agg(F.count(F.lit(1)).alias("_seen"))
    users = user_factors.join(seen_counts, "visitorid", "left").select(
        F.col("visitorid").alias("id"), F.col("factors").alias("vec"), F.coalesce("_seen", F.lit(0)).alias("_seen")
    )
    best = block_top_k(users, _vectors(item_factors, "itemid"), F.col("_seen") + F.lit(n))
    cand = best.select(F.col("qid").alias("visitorid"), F.col("tid").alias("itemid"), F.col("score").alias("als_score"))
    unseen = cand.join(seen_in_catalogue, ["visitorid", "itemid"], "left_anti")
    w = Window.partitionBy("visitorid").orderBy(F.col("als_score").desc(), F.col("itemid").asc())
    ranked = unseen.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    return ranked.select("visitorid", F.col("rank").cast("int"), "itemid", "als_score")


def similar_items(item_factors: DataFrame, n: int = 10) -> DataFrame:
    """The n items with the most similar factors (cosine) per item, itself first."""
    nonzero = item_factors.where(F.exists("factors", lambda x: x != 0))
    vecs = _vectors(nonzero, "itemid")
    best = block_top_k(vecs, vecs, n, cosine=True)
    return best.select(
        F.col("qid").alias("itemid"), "rank", F.col("tid").alias("similar_itemid"), F.col("score").alias("similarity")
    )

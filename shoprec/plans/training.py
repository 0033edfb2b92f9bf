"""Retrieval and training jobs over the factor snapshot and the event export.

Each function takes ``(spark, root)``. Jobs that work from the saved factor
snapshot (``user_factors``, ``item_factors``) score exactly those vectors;
``als_fit`` and ``model_training_run`` fit new factors from the events.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoprec.operators import (
    activity, backtest, candidates, conformal, evaluation, fold_in, lambdarank, ranking, retrieval, served_training,
)
from shoprec.plans.features import (
    build_item_features,
    build_user_features,
    category_tree,
    events_clean,
    item_properties,
)
from shoprec.session import materialize, run_folder, use_utc
from shoprec.sources import sinks
from shoprec.sources.tables import read_item_properties, read_table


def _factors(spark: SparkSession, root: str):
    use_utc(spark)
    users = read_table(spark, root, "user_factors").select("visitorid", "factors")
    items = read_table(spark, root, "item_factors").select("itemid", "factors")
    return users, items


def snapshot_candidates(spark: SparkSession, root: str, n: int = 100) -> DataFrame:
    users, items = _factors(spark, root)
    return retrieval.top_candidates(users, items, n)


def _matrix(spark: SparkSession, root: str) -> DataFrame:
    return activity.interaction_matrix(events_clean(spark, root))


def _stored_matrix(spark: SparkSession, root: str) -> DataFrame:
    return materialize(_matrix(spark, root), "interaction_matrix")


def split_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Labelled snapshot candidates split in time; they are stored once, since every split reads them again."""
    matrix = _stored_matrix(spark, root)
    labelled = candidates.labelled_candidates(snapshot_candidates(spark, root), matrix)
    return candidates.time_split(materialize(labelled, "labelled_candidates"))


# ---------------------------------------------------------------- retrieval
def index_interactions(spark: SparkSession, root: str) -> DataFrame:
    """The interactions by matrix coordinates; both id maps are written beside them."""
    indexed, users, items = retrieval.index_interactions(_matrix(spark, root))
    out = run_folder(spark, "indexed_interactions")
    sinks.write_table(users, f"{out}/user_map")
    sinks.write_table(items, f"{out}/item_map")
    return spark.read.parquet(sinks.write_table(indexed, f"{out}/interactions"))


def als_fit(spark: SparkSession, root: str) -> DataFrame:
    """Fits ALS on the positive interactions, saves it with its id maps, and returns the restored factors."""
    indexed, users, items = retrieval.index_interactions(_matrix(spark, root))
    model = retrieval.fit_als(indexed, users, items)
    path = model.save(run_folder(spark, "als"))
    return retrieval.FactorModel.load(spark, path).factor_table()


def top_candidates(spark: SparkSession, root: str) -> DataFrame:
    return snapshot_candidates(spark, root)


def recommend_unseen(spark: SparkSession, root: str) -> DataFrame:
    users, items = _factors(spark, root)
    return retrieval.recommend_unseen(users, items, events_clean(spark, root))


def recommend_new_visitors(spark: SparkSession, root: str) -> DataFrame:
    """The ten best unseen items of visitors missing from the factor snapshot, without refitting the model."""
    users, items = _factors(spark, root)
    folded = materialize(fold_in.new_visitor_factors(items, _matrix(spark, root), users), "new_visitors")
    return retrieval.recommend_unseen(folded, items, events_clean(spark, root))


def similar_items(spark: SparkSession, root: str) -> DataFrame:
    _, items = _factors(spark, root)
    return retrieval.similar_items(items)


# ---------------------------------------------------------------- candidates and splits
def label_candidates(spark: SparkSession, root: str) -> DataFrame:
    return candidates.label_candidates(snapshot_candidates(spark, root), _stored_matrix(spark, root))


def candidate_timestamps(spark: SparkSession, root: str) -> DataFrame:
    return candidates.candidate_timestamps(snapshot_candidates(spark, root), _stored_matrix(spark, root))


def time_split(spark: SparkSession, root: str) -> DataFrame:
    return split_candidates(spark, root)


def positional_split(spark: SparkSession, root: str) -> DataFrame:
    # Stored tables have a known size. Without it Spark may take the candidates for few rows and broadcast them.
    top = materialize(snapshot_candidates(spark, root), "candidates")
    return candidates.positional_split(candidates.label_candidates(top, _stored_matrix(spark, root)), top)


def time_series_folds(spark: SparkSession, root: str) -> DataFrame:
    return candidates.time_series_folds(split_candidates(spark, root))


def ranking_ndcg_map(spark: SparkSession, root: str) -> DataFrame:
    return evaluation.ranking_ndcg_map(split_candidates(spark, root))


# ---------------------------------------------------------------- conformal intervals on ALS scores
def als_calibration(spark: SparkSession, root: str, alpha: float = conformal.ALPHA):
    split = split_candidates(spark, root)
    n, q_rank, q = conformal.calibrate(split.where(F.col("is_validation")), "als_score", "actual_score", alpha)
    return split, n, q_rank, q


def conformal_calibrate(spark: SparkSession, root: str) -> DataFrame:
    _, n, q_rank, q = als_calibration(spark, root)
    return conformal.calibration_table(spark, n, q_rank, q)


def predict_intervals(spark: SparkSession, root: str) -> DataFrame:
    split, _, _, q = als_calibration(spark, root)
    scored = conformal.with_intervals(split.select("visitorid", "itemid", F.col("als_score").alias("score")), "score", q)
    return scored.select("visitorid", "itemid", "score", "confidence_lower", "confidence_upper")


def conformal_coverage(spark: SparkSession, root: str) -> DataFrame:
    split, _, _, q = als_calibration(spark, root)
    train = conformal.with_intervals(split.where(~F.col("is_validation")), "als_score", q)
    return conformal.coverage(train, "actual_score")



# ---------------------------------------------------------------- the ranker
def ranking_rows(spark: SparkSession, root: str) -> DataFrame:
    """The ranker's training set over the snapshot candidates and the feature tables."""
    events = events_clean(spark, root)
    props = item_properties(spark, root)
    pairs = materialize(activity.pair_summary(events), "pair_summary")
    return ranking.ranking_dataset(
        split_candidates(spark, root),
        build_user_features(events, props, pairs),
        build_item_features(events, props, category_tree(spark, root), pairs),
    )


def ranking_dataset(spark: SparkSession, root: str) -> DataFrame:
    return ranking_rows(spark, root)


def fitted_ranker(spark: SparkSession, root: str, rows: DataFrame | None = None):
    """The group-wise (LambdaRank) ranker fitted on the training rows; validation rows stop boosting."""
    rows = rows if rows is not None else materialize(ranking_rows(spark, root), "ranking_rows")
    ranker = lambdarank.LambdaRanker(ranking.feature_columns(rows)).fit(rows)
    return ranker, rows


def ranker_fit(spark: SparkSession, root: str) -> DataFrame:
    """Fits the ranker, saves it with its parameters, reloads it and scores every candidate."""
    ranker, rows = fitted_ranker(spark, root)
    path = ranker.save(run_folder(spark, "ranker"))
    restored = lambdarank.LambdaRanker.load(spark, path)
    return restored.predict(rows).select("visitorid", "itemid", "is_validation", "score")


def feature_importance(spark: SparkSession, root: str) -> DataFrame:
    ranker, _ = fitted_ranker(spark, root)
    path = sinks.write_csv_report(ranker.importance(spark), run_folder(spark, "feature_importance"))
    return sinks.read_csv_report(spark, path, "feature string, importance double")


def regressor_holdout(spark: SparkSession, root: str) -> DataFrame:
    rows = materialize(ranking_rows(spark, root), "ranking_rows")
    n_train, n_test, r2 = ranking.holdout_r2(rows)
    return spark.createDataFrame([(n_train, n_test, r2)], "n_train bigint, n_test bigint, r2 double")


def last_fold(rows: DataFrame) -> DataFrame:
    """The ranker's rows that take part in the last time fold; ``in_validation`` tells the role."""
    folds = candidates.time_series_folds(rows.select("visitorid", "itemid", "candidate_ts"))
    last = folds.where(F.col("fold") == candidates.FOLDS)
    roles = last.select("visitorid", "itemid", (F.col("role") == "validation").alias("in_validation"))
    return rows.join(roles, ["visitorid", "itemid"])


def tune_ranker(spark: SparkSession, root: str, out: str, grid=None) -> DataFrame:
    """Grid search on the last time fold; the best ranker is saved under ``out`` with its parameters."""
    rows = materialize(ranking_rows(spark, root), "ranking_rows")
    features = ranking.feature_columns(rows)
    results, best = ranking.tune(materialize(last_fold(rows), "last_fold"), features, "in_validation", grid or ranking.GRID)
    if best is not None:
        best[2].save(f"{out}/best_ranker")
    best_point = best[0] if best else None
    table = [
        (
            float(p["learning_rate"]), int(p["depth"]), float(p["l2_leaf_reg"]), float(p["random_strength"]),
            float(p["bagging_temperature"]), None if ndcg is None else float(ndcg), p == best_point,
        )
        for p, ndcg in results
    ]
    return spark.createDataFrame(
        table,
        "learning_rate double, depth int, l2_leaf_reg double, random_strength double, bagging_temperature double, "
        "validation_ndcg double, is_best boolean",
    )


def ranker_tune(spark: SparkSession, root: str) -> DataFrame:
    return tune_ranker(spark, root, run_folder(spark, "ranker_tune"))


def training_run(spark: SparkSession, root: str, out: str, grid=None) -> DataFrame:
    """The daily training job, with every model saved under ``out``.

    Index the interactions, fit ALS on them, take each user's 100 best items
    from the new factors, label them and split them in time, tune the ranker
    on the last time fold (``grid``; the full grid by default), fit it with
    the best settings, calibrate intervals on its validation residuals, and
    save the factors, id maps, ranker and calibration. Returns a manifest.
    """
    use_utc(spark)
    events = events_clean(spark, root)
    matrix = materialize(activity.interaction_matrix(events), "interaction_matrix")
    indexed, users, items = retrieval.index_interactions(matrix)
    factors = retrieval.fit_als(indexed, users, items)
    factors.save(f"{out}/als")
    restored = retrieval.FactorModel.load(spark, f"{out}/als")
    top = materialize(retrieval.top_candidates(restored.user_factors(), restored.item_factors(), 100), "candidates")
    split = candidates.time_split(materialize(candidates.labelled_candidates(top, matrix), "labelled_candidates"))
    props = item_properties(spark, root)
    pairs = materialize(activity.pair_summary(events), "pair_summary")
    rows = materialize(
        ranking.ranking_dataset(
            split,
            build_user_features(events, props, pairs),
            build_item_features(events, props, category_tree(spark, root), pairs),
        ),
        "ranking_rows",
    )
    features = ranking.feature_columns(rows)
    _, best = ranking.tune(materialize(last_fold(rows), "last_fold"), features, "in_validation", grid or ranking.GRID)
    point = best[0] if best else ranking.grid_points()[0]
    ranker = ranking.ranker_for(point, features, rounds=lambdarank.ROUNDS).fit(rows)
    ranker.save(f"{out}/ranker")
    n, q_rank, q = conformal.calibrate(ranker.predict(rows.where(F.col("is_validation"))), "score", "label")
    conformal.calibration_table(spark, n, q_rank, q).write.parquet(f"{out}/calibration")
    manifest = [
        ("als", f"{out}/als", json.dumps({"users": restored.user_map.count(), "items": restored.item_map.count()})),
        ("candidates", "", json.dumps({"rows": rows.count()})),
        ("ranker", f"{out}/ranker", json.dumps({"params": point, "rounds_used": ranker.rounds_used()})),
        ("calibration", f"{out}/calibration", json.dumps({"n": n, "q_rank": q_rank, "q": q})),
    ]
    return spark.createDataFrame(manifest, "artifact string, path string, detail string")


def model_training_run(spark: SparkSession, root: str) -> DataFrame:
    return training_run(spark, root, run_folder(spark, "model_training"))


# ---------------------------------------------------------------- retrieval judged on later weeks
BACKTEST_DAYS = 28


def retrieval_backtest(spark: SparkSession, root: str, days: int = BACKTEST_DAYS) -> DataFrame:
    """Hits of lists from factors fitted before a cut-off in the weeks after it, beside those of a popularity list."""
    events = events_clean(spark, root)
    latest = activity.latest_event_micros(events)
    cutoff = F.timestamp_micros(F.lit(latest - days * 86_400_000_000).cast("bigint"))
    past, future = events.where(F.col("event_ts") < cutoff), events.where(F.col("event_ts") >= cutoff)
    matrix = materialize(activity.interaction_matrix(past), "past_matrix")
    factors = retrieval.fit_als(*retrieval.index_interactions(matrix))
    users, items = factors.user_factors(), factors.item_factors()
    targets = materialize(backtest.new_targets(past, future, users, items), "targets")
    tested = targets.select("visitorid").distinct()
    by_factors = retrieval.recommend_unseen(users.join(tested, "visitorid", "left_semi"), items, past, backtest.LIST_LENGTH)
    als = backtest.list_quality(targets, by_factors, "als")
    popular = backtest.list_quality(targets, backtest.popular_unseen(past, tested, items), "popularity")
    return als.join(F.broadcast(popular), "test_visitors").select(
        cutoff.alias("cutoff"), "test_visitors", "als_recall", "als_hit_rate", "popularity_recall", "popularity_hit_rate"
    )


# ---------------------------------------------------------------- learning from served lists
SERVED_FEATURES = ["rank", "total_events", "total_purchases", "popularity_score", "price", "categoryid"]
#: One of so many training lists decides when to stop.
STOPPING_SHARE = 5


def served_training_set(spark: SparkSession, root: str) -> DataFrame:
    """Every served item with the features known when it was served and what the visitor did with it."""
    events = events_clean(spark, root)
    served = read_table(spark, root, "served_recs")
    return served_training.served_training_set(served, events, read_item_properties(spark, root))


def split_served_lists(rows: DataFrame) -> DataFrame:
    """Adds ``part``: later lists are ``test``; of the others, one in ``STOPPING_SHARE`` is ``stopping``, the rest ``train``."""
    stopping = F.pmod(F.xxhash64("request_id"), F.lit(STOPPING_SHARE)) == 0
    return rows.withColumn("part", F.when(F.col("is_validation"), "test").when(stopping, "stopping").otherwise("train"))


def feedback_ranker_run(spark: SparkSession, root: str) -> DataFrame:
    """Fits the ranker on what visitors did with served lists and compares its order with the served one on later lists."""
    use_utc(spark)
    rows = served_training_set(spark, root).withColumnRenamed("actual_score", "label")
    numbers = [F.coalesce(F.col(c).cast("double"), F.lit(ranking.MISSING)).alias(c) for c in SERVED_FEATURES[1:]]
    lists = materialize(split_served_lists(rows.select("request_id", "rank", "label", "is_validation", *numbers)), "served_lists")
    fitting = lists.where(F.col("part") != "test").withColumn("is_validation", F.col("part") == "stopping")
    ranker = lambdarank.LambdaRanker(SERVED_FEATURES).fit(fitting, group="request_id", tie="rank")
    ranker = lambdarank.LambdaRanker.load(spark, ranker.save(f"{run_folder(spark, 'feedback_ranker')}/ranker"))
    later = Window.partitionBy("request_id")
    test = ranker.predict(lists.where(F.col("part") == "test")).select(
        "request_id", "label", F.row_number().over(later.orderBy("rank")).alias("served"),
        F.row_number().over(later.orderBy(F.desc("score"), "rank")).alias("ranked"),
    )
    served = evaluation.list_ndcg_ap(test, ["request_id"], "served", "label").select("request_id", F.col("ndcg").alias("served"))
    ranked = evaluation.list_ndcg_ap(test, ["request_id"], "ranked", "label").select("request_id", F.col("ndcg").alias("ranked"))
    training_lists = lists.where(F.col("part") != "test").agg(F.count_distinct("request_id")).first()[0]
    return served.join(ranked, "request_id").agg(
        F.lit(training_lists).cast("long").alias("training_lists"),
        F.count("served").alias("validation_lists"), F.avg("served").alias("served_ndcg"), F.avg("ranked").alias("ranker_ndcg")
    )


# ---------------------------------------------------------------- a hold-out check of the ranker
HOLDOUT_DAYS = 28
#: Visitors are dealt into so many parts; one part decides when to stop, another is only reported.
HOLDOUT_PARTS = 5


def ranker_holdout_ndcg(spark: SparkSession, root: str, days: int = HOLDOUT_DAYS) -> DataFrame:
    """The group-wise ranker judged on labels, visitors and a time that its training never saw.

    Factors and features come from events before a cut-off (the latest event minus ``days``),
    labels from the interaction strength of each candidate pair after it. Visitors are dealt whole
    to three parts by a hash of their id: ``train`` fits the trees, ``stopping`` decides on their
    number, and ``test`` takes part in neither. Returns, per part, the visitors with a positive
    label and the mean NDCG of the ranker's order beside that of the factors' order.
    """
    events = events_clean(spark, root)
    latest = activity.latest_event_micros(events)
    cut = F.lit(latest - days * 86_400_000_000).cast("bigint")
    before = events.where(F.unix_micros("event_ts") < cut)
    after = events.where(F.unix_micros("event_ts") >= cut)
    props = item_properties(spark, root)
    pairs = materialize(activity.pair_summary(before), "pair_summary")
    factors = retrieval.fit_als(*retrieval.index_interactions(materialize(activity.interaction_matrix(before), "matrix_before")))
    top = materialize(retrieval.top_candidates(factors.user_factors(), factors.item_factors(), 100), "candidates")
    labels = activity.interaction_matrix(after, latest).select(
        "visitorid", "itemid", F.col("interaction_value").alias("label")
    )
    cands = top.join(labels, ["visitorid", "itemid"], "left").select(
        "visitorid", "itemid", "als_score", F.coalesce("label", F.lit(0.0)).alias("label")
    )
    rows = materialize(
        ranking.candidate_features(
            cands,
            build_user_features(before, props, pairs),
            build_item_features(before, props, category_tree(spark, root), pairs),
        ),
        "holdout_rows",
    )
    features = ranking.feature_columns(rows)
    part = F.pmod(F.xxhash64("visitorid"), F.lit(HOLDOUT_PARTS))
    rows = rows.withColumn("part", F.when(part == 0, "test").when(part == 1, "stopping").otherwise("train"))
    fitting = rows.where(F.col("part") != "test").withColumn("is_validation", F.col("part") == "stopping")
    ranker = lambdarank.LambdaRanker(features).fit(fitting)
    scored = materialize(ranker.predict(rows).select("visitorid", "itemid", "label", "score", "als_score", "part"), "holdout_scores")
    keys = ["part", "visitorid"]
    ranked = evaluation.list_ndcg_ap(_ranked(scored, "score"), keys, "rank", "label").withColumnRenamed("ndcg", "ranker")
    als = evaluation.list_ndcg_ap(_ranked(scored, "als_score"), keys, "rank", "label").withColumnRenamed("ndcg", "als")
    return ranked.select(*keys, "ranker").join(als.select(*keys, "als"), keys).groupBy(F.col("part").alias("split")).agg(
        F.count("ranker").alias("users"), F.avg("ranker").alias("ranker_ndcg"), F.avg("als").alias("als_ndcg"),
        F.lit(ranker.rounds_used()).alias("rounds"),
    )


def _ranked(rows: DataFrame, score: str) -> DataFrame:
    w = Window.partitionBy("visitorid").orderBy(F.col(score).desc(), F.col("itemid").asc())
    return rows.withColumn("rank", F.row_number().over(w))

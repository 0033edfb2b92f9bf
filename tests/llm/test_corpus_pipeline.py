"""Each pipeline stage on what the one before it kept, and the mixture's choice against a plain one."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from shoprec.llm import jobs, mixing, near_duplicates
from shoprec.session import materialize
from tests.conftest import data_root

#: Names that the operators use for columns of their own.
CLASHING = ("toxicity", "n_lines", "n_removed", "epoch", "domain", "others")


@pytest.fixture(scope="module")
def stages(spark):
    """The input and the result of every stage, from documents with columns of clashing names."""
    root = data_root("sf0.001")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    odd = docs.limit(2).select(
        *[
            {"doc_id": F.col("doc_id") + 10_000_000, "text": F.lit(None).cast("string")}.get(c, F.col(c)).alias(c)
            for c in docs.columns
        ]
    )
    docs = docs.unionByName(odd).withColumns({c: F.concat(F.lit(c), F.col("doc_id").cast("string")) for c in CLASHING})
    results = [materialize(docs, "stage-input")]
    for name, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], root), name))
    return results


def test_stages_keep_the_columns_and_foreign_values(stages):
    for before, after in zip(stages[:-2], stages[1:-1]):
        assert after.columns == before.columns
        assert after.where(" or ".join(f"not {c} <=> concat('{c}', doc_id)" for c in CLASHING)).isEmpty()
        assert after.join(before, "doc_id", "left_anti").isEmpty()
        assert after.count() == after.select("doc_id").distinct().count()


def test_toxic_documents_go_and_clean_ones_stay(spark, stages):
    labels = spark.read.parquet(f"{data_root('sf0.001')}/labels.parquet").select("doc_id", "toxic")
    kept = Counter(r["toxic"] for r in stages[1].join(labels, "doc_id").collect())
    given = Counter(r["toxic"] for r in stages[0].join(labels, "doc_id").collect())
    assert kept[1] <= 0.2 * given[1] and kept[0] >= 0.98 * given[0]


def test_no_run_of_three_lines_is_left_twice(stages):
    windows = Counter()
    for row in stages[2].collect():
        lines = (row["text"] or "").split("\n")
        assert row["n_chars"] == (None if row["text"] is None else len(row["text"]))
        windows.update({tuple(lines[i : i + 3]) for i in range(len(lines) - 2) if all(x.strip() for x in lines[i : i + 3])})
    assert not [w for w, n in windows.items() if n > 1]


def test_one_document_of_each_class_stays(stages):
    classes = near_duplicates.near_duplicates(stages[2].select("doc_id", "text"))
    column = next(c for c in classes.columns if "class" in c)
    assert stages[3].count() == classes.select(column).distinct().count()
    assert stages[3].join(classes, "doc_id").groupBy(column).count().where("count > 1").isEmpty()


def test_every_mixed_document_is_packed(stages):
    packed = stages[5]
    assert stages[4].join(packed, "doc_id", "left_anti").isEmpty() and packed.join(stages[4], "doc_id", "left_anti").isEmpty()
    assert packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 2048").isEmpty()


@pytest.mark.parametrize("epochs", [1, 3])
def test_mixture_takes_the_longest_prefix_of_each_leaf(spark, epochs):
    rows = [(i, " ".join(["w"] * (i % 13)), "a" if i % 3 else "b", "en" if i % 5 else None, f"s{i % 2}") for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, domain string, lang string, source string")
    weights = {"domain": {"a": 0.2, "b": 0.8}}
    levels = list(mixing.LEVELS)
    leaf = [F.coalesce(F.col(c), F.lit("")).alias(c) for c in levels]
    keyed = docs.select(
        *leaf, F.col("doc_id").alias("id"), F.xxhash64("text").alias("version"), F.regexp_count("text", F.lit(r"\S+")).alias("tokens")
    )
    supply = keyed.groupBy(*levels).agg(F.sum("tokens").alias("tokens"))
    budgets = {
        tuple(r[c] for c in levels): r["budget"] for r in mixing.leaf_budgets(supply, weights, 0.6, epochs, levels).collect()
    }
    by_leaf = defaultdict(list)
    orders = [mixing._order(7, F.lit(e).cast("long")).alias(f"o{e}") for e in range(epochs)]
    for r in keyed.select("*", *orders).collect():
        by_leaf[tuple(r[c] for c in levels)].append(r)
    wanted = Counter()
    for name, members in by_leaf.items():
        left = budgets[name] + 1e-3
        for epoch in range(epochs):
            for r in sorted(members, key=lambda r: r[f"o{epoch}"]):
                if r["tokens"] > left:
                    left = -1
                    break
                left -= r["tokens"]
                wanted[r["id"], epoch] += 1
            if left < 0:
                break
    mixed = mixing.mix_sources(docs, weights, budget_share=0.6, max_epochs=epochs)
    assert Counter((r["doc_id"], r["epoch"]) for r in mixed.collect()) == wanted

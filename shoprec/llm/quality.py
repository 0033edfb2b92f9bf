"""Document quality with site evidence, by hierarchical empirical Bayes.

A classifier gives each document a chance of being good from its text alone. Averages of
these chances over a site, and over a path of it, are drawn towards the level above (path
to site, site to all documents), the more so the fewer documents they rest on. How strongly is
estimated from the groups themselves: where they differ no more than chance makes them, the level
above decides. A document's odds are then moved by how its path differs from the whole.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoprec.llm.logistic import fit_logistic
from shoprec.session import materialize

#: Labelled documents used for learning, about; beyond it they are sampled by a hash of their id.
MAX_LABELLED = 20_000
FEATURES = 6
_SYMBOL = re.compile(r"[^\w\s.,;:'’()-]")


def features(text: str) -> list[float]:
    """1, then shares of capitals, symbols, distinct words, words without a letter or digit, and the length."""
    words = text.split()
    n = max(1, len(words))
    capitals = sum(map(str.isupper, words)) / n
    symbols = min(1.0, len(_SYMBOL.findall(text)) / n)
    # Longer texts repeat more of their words, so the share is taken on a logarithmic scale.
    distinct = math.log1p(len(set(words))) / math.log1p(n)
    bare = sum(not any(map(str.isalnum, w)) for w in set(words)) / max(1, len(set(words)))
    return [1.0, capitals, symbols, distinct, bare, math.log1p(len(words)) / 10]


def learn_classifier(labelled: DataFrame) -> list[float]:
    """Weights of the features, from documents with ``text`` and ``quality`` (0 or 1)."""

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [features(text or "") for text in batch["text"]]
            yield pd.DataFrame({"features": rows, "quality": batch["quality"].astype(float)})

    rows = labelled.select("text", "quality").mapInPandas(measure, "features array<double>, quality double").collect()
    if len({r["quality"] for r in rows}) < 2:
        return [0.0] * FEATURES
    return list(fit_logistic(np.array([r["features"] for r in rows]), np.array([r["quality"] for r in rows])))


def labelled_sample(docs: DataFrame, labels: DataFrame, most: int = MAX_LABELLED) -> DataFrame:
    """About ``most`` labelled documents; all of them, if there are no more."""
    usable = labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull()).select("doc_id", "quality")
    share = most / max(1, usable.count())
    chosen = usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # ``most`` bounds it


def _odds(chance: Column) -> Column:
    """Log odds; the bounds keep certain chances finite."""
    kept = F.least(F.greatest(chance, F.lit(1e-6)), F.lit(1 - 1e-6))
    return F.log(kept / (1 - kept))


#: Documents that the level above weighs where groups don't differ beyond chance: more than any group has.
NO_DIFFERENCE = 1e15


def prior_strength(groups: DataFrame) -> float:
    """How many documents the mean of the level above is worth to a group, by the method of moments.

    ``groups``: n, good (sum) and squares (sum of squares) of each group, and of the group above it
    as above_n and above_good. The strength is the variance within groups over that between them.
    """
    mean, above = F.col("good") / F.col("n"), F.col("above_good") / F.col("above_n")
    sums = groups.agg(
        F.sum("n").alias("n"), F.count("*").alias("groups"), F.sum(F.col("n") / F.col("above_n")).alias("parents"),
        F.sum(F.col("squares") - F.col("n") * mean * mean).alias("within"), F.sum(F.col("n") * (mean - above) ** 2).alias("between"),
        F.sum(F.col("n") * F.col("n") / F.col("above_n")).alias("uneven"),
    ).first()
    if not sums["n"] or sums["n"] <= sums["groups"]:
        return NO_DIFFERENCE
    within = max(sums["within"], 0.0) / (sums["n"] - sums["groups"])
    spread = sums["between"] - (sums["groups"] - sums["parents"]) * within
    room = sums["n"] - sums["uneven"]
    return min(NO_DIFFERENCE, within * room / spread) if spread > 0 and room > 0 else NO_DIFFERENCE


def score_quality(docs: DataFrame, weights: list[float], host: str = "source", path: str = "lang") -> DataFrame:
    """doc_id, evidence (from the text), site_quality (its path's posterior) and quality, for every row.

    Null hosts and paths form groups of their own. A null text counts as empty. Repeated rows each keep a row.
    """

    @F.pandas_udf("double")
    def evidence(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            sums = [sum(a * b for a, b in zip(weights, features(text))) for text in texts]
            yield 1 / (1 + np.exp(-pd.Series(sums, dtype="float64").clip(-30, 30)))

    keys = [F.coalesce(F.col(f"`{c}`").cast("string"), F.lit("")).alias(n) for c, n in ((host, "host"), (path, "path"))]
    scored = materialize(
        docs.select("doc_id", *keys, evidence(F.coalesce("text", F.lit(""))).alias("evidence")), "quality-evidence"
    )
    # Partial sums first: a site with a third of all documents costs a task one row.
    squared = F.col("evidence") * F.col("evidence")
    paths = materialize(scored.groupBy("host", "path").agg(
        F.sum("evidence").alias("good"), F.count("*").alias("n"), F.sum(squared).alias("squares")
    ), "quality-paths")
    hosts = paths.groupBy("host").agg(*[F.sum(c).alias(f"host_{c}") for c in ("good", "n", "squares")])
    good, n = paths.agg(F.sum("good"), F.sum("n")).first()
    whole = good / n if n else 0.5
    sites = paths.join(hosts, "host")
    for_hosts = prior_strength(hosts.select(
        *[F.col(f"host_{c}").alias(c) for c in ("good", "n", "squares")], F.lit(good).alias("above_good"), F.lit(n).alias("above_n")
    ))
    for_paths = prior_strength(sites.withColumnsRenamed({"host_good": "above_good", "host_n": "above_n"}))
    by_host = (F.col("host_good") + for_hosts * whole) / (F.col("host_n") + for_hosts)
    by_path = (F.col("good") + for_paths * by_host) / (F.col("n") + for_paths)
    sites = sites.select("host", "path", by_path.alias("site_quality"))
    moved = _odds(F.col("evidence")) + _odds(F.col("site_quality")) - _odds(F.lit(whole))
    return scored.join(sites, ["host", "path"]).select(
        "doc_id", "evidence", "site_quality", (1 / (1 + F.exp(-moved))).alias("quality")
    )

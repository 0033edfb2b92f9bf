"""The slice-based ordered scans against a plain per-key computation, on random tables built here."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from shoprec.functions import ordering


def _random_rows(seed: int, n: int = 400):
    # Invented rows: key 0 is hot (most rows), order values repeat and are sometimes NULL.
    rng = np.random.default_rng(seed)
    keys = np.where(rng.random(n) < 0.7, 0, rng.integers(1, 6, n))
    order = rng.integers(0, 40, n).astype(float)
    order[rng.random(n) < 0.05] = np.nan
    tie = np.arange(n)
    value = rng.integers(-3, 4, n)
    return pd.DataFrame({"k": keys, "o": order, "t": tie, "v": value})


def _expected(pdf: pd.DataFrame) -> pd.DataFrame:
    s = pdf.assign(_null=pdf["o"].isna()).sort_values(["k", "_null", "o", "t"], ascending=[True, False, True, True])
    s = s.drop(columns="_null")
    g = s.groupby("k", sort=False)
    s["pos"] = g.cumcount()
    s["prev"] = g["v"].shift(1)
    s["next"] = g["v"].shift(-1)
    s["cum"] = g["v"].cumsum()
    return s.set_index("t")


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_scans_match_per_key_computation(spark, seed):
    old = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")}
    spark.conf.set("spark.sql.shuffle.partitions", "16")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        pdf = _random_rows(seed)
        df = spark.createDataFrame(
            [(int(k), None if np.isnan(o) else float(o), int(t), int(v)) for k, o, t, v in pdf.itertuples(index=False)],
            "k long, o double, t long, v long",
        )
        tagged = ordering.sort_into_slices(df, ["k"], ["o", "t"])
        assert tagged.where("k = 0").select(ordering.SLICE).distinct().count() > 1
        out = ordering.position_within(tagged, ["k"], "pos")
        out = ordering.previous_within(out, ["k"], "v", "prev")
        out = ordering.next_within(out, ["k"], "v", "next")
        out = ordering.running_sum_within(out, ["k"], "v", "cum")
        got = out.select("t", "pos", "prev", "next", "cum").toPandas().set_index("t").sort_index()
        want = _expected(pdf).sort_index()
        assert (got["pos"].to_numpy() == want["pos"].to_numpy()).all()
        assert (got["cum"].to_numpy() == want["cum"].to_numpy()).all()
        for col in ("prev", "next"):
            a, b = got[col].to_numpy(dtype=float), want[col].to_numpy(dtype=float)
            assert ((a == b) | (np.isnan(a) & np.isnan(b))).all()
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)

"""Quotation windows, site posteriors and the lasting count cache, on small made-up rows."""

from __future__ import annotations

import os

import numpy as np
import pytest

from shoprec.llm import jobs, quality, token_counts, toxicity
from shoprec.llm.encoding import JsonTokenizer


def test_only_what_stands_inside_a_quotation_is_quoted():
    """The insults are made up for the test."""
    scorer = toxicity.ToxicityScorer(toxicity.ToxicityModel({"idiot": (0.9, 0.6)}))
    found = lambda text: round(float(np.expm1(scorer.measure(text)[0])), 6)
    plain, quoted = found("you are an idiot today"), found('he was "an idiot" today')
    assert quoted < plain / 3
    assert found('first "one" you idiot then "two" end') == plain
    assert found('a stray " mark, you idiot') == plain and found('one " line\nyou idiot\nnext " line') == plain
    for text in ("so „ein idiot“ eben", "such “an idiot” here", "quel « idiot » alors", "a ‘real idiot’ too"):
        assert found(text) == quoted
    assert found('"' + "far " * 9 + "idiot" + " away" * 9 + '"') == plain
    assert found("someone said idiot again") not in (plain, quoted)


def test_every_significant_term_is_kept(spark):
    """3,000 invented words that only toxic documents use, each after many different words."""
    names = ["".join("bcdfghklmn"[int(d)] + "ou"[int(d) % 2] for d in f"{i:04d}") for i in range(3000)]
    rows = [(" ".join(f"w{k} {w}" for w in names), 1) for k in range(24)] + [("plain words only " * 4000, 0)] * 12
    terms = toxicity.learn_terms(spark.createDataFrame(rows, "text string, toxic int"))
    assert set(names) <= set(terms)


def site_posteriors(rows: list[tuple[str, str, float]]) -> dict:
    """The same estimates from lists: variance within groups over that between them weighs the level above."""
    def strength(groups: dict, parent) -> float:
        values = [(np.array(v), np.array(parent(k))) for k, v in groups.items()]
        n, parents = sum(len(v) for v, _ in values), len({tuple(p) for _, p in values})
        within = sum(((v - v.mean()) ** 2).sum() for v, _ in values) / (n - len(values))
        between = sum(len(v) * (v.mean() - p.mean()) ** 2 for v, p in values) - (len(values) - parents) * within
        room = n - sum(len(v) ** 2 / len(p) for v, p in values)
        return within * room / between if between > 0 else quality.NO_DIFFERENCE

    everything, hosts, paths = [e for *_, e in rows], {}, {}
    for host, path, e in rows:
        hosts.setdefault(host, []).append(e)
        paths.setdefault((host, path), []).append(e)
    a, b = strength(hosts, lambda _: everything), strength(paths, lambda k: hosts[k[0]])
    by_host = {h: (sum(v) + a * np.mean(everything)) / (len(v) + a) for h, v in hosts.items()}
    return {k: (sum(v) + b * by_host[k[0]]) / (len(v) + b) for k, v in paths.items()}


@pytest.mark.parametrize("differ", [True, False])
def test_site_posteriors_equal_brute_force(spark, differ):
    rng = np.random.default_rng(3)
    rows = []
    for host, path, n, share in (("a", "x", 200, 0.1), ("a", "y", 60, 0.3), ("b", "x", 150, 0.9), ("c", "x", 2, 0.9), ("b", "z", 1, 0.5)):
        for _ in range(n):
            shouting = rng.random() < (share if differ else 0.4)
            rows.append((len(rows), " ".join(["LOUD" if shouting else "calm"] * int(rng.integers(3, 9))), host, path))
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    got = quality.score_quality(docs, [1.0, -3.0, 0.0, 0.0, 0.0, 1.0]).collect()
    evidence = {r["doc_id"]: r["evidence"] for r in got}
    want = site_posteriors([(h, p, evidence[i]) for i, _, h, p in rows])
    site = {i: (h, p) for i, _, h, p in rows}
    odds = lambda p: np.log(p / (1 - p))
    whole = np.mean(list(evidence.values()))
    for r in got:
        posterior = want[site[r["doc_id"]]]
        assert r["site_quality"] == pytest.approx(posterior, rel=1e-9)
        assert r["quality"] == pytest.approx(1 / (1 + np.exp(-odds(r["evidence"]) - odds(posterior) + odds(whole))), rel=1e-9)
    drawn = lambda k: abs(want[k] - np.mean([evidence[i] for i, own in site.items() if own == k]))
    assert drawn(("c", "x")) > 10 * drawn(("b", "x")) if differ else abs(want["b", "x"] - whole) < 0.05


def test_counts_of_an_earlier_run_are_used(spark, tmp_path, monkeypatch):
    folder = tmp_path / "data"
    docs = spark.createDataFrame([(1, "some words"), (2, None), (3, "some words")], "doc_id long, text string")
    docs.write.parquet(f"{folder}/documents.parquet")
    monkeypatch.setattr(jobs, "lasting_folder", lambda *_: str(tmp_path / "cache"))
    first = sorted(jobs.token_counts(spark, str(folder)).collect())
    stored = spark.read.parquet(str(tmp_path / "cache"))
    assert stored.count() == 2 and first == sorted(jobs.token_counts(spark, str(folder)).collect())
    assert spark.read.parquet(str(tmp_path / "cache")).count() == 2
    path = jobs.tokenizer_path("byte_bpe_50k.json")
    assert [r["n_tokens"] for r in first] == [JsonTokenizer(path).count(t) for t in ("some words", "", "some words")]
    none = token_counts.count_tokens(docs.limit(0), str(tmp_path / "other"), path)
    assert none.count() == 0 and os.path.exists(path)

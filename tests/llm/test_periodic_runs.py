"""Periodic runs against trying every period at every place, on made-up texts of few different words."""

from __future__ import annotations

import hashlib
import random

from shoprec.llm.periodic_runs import find_runs, summarise_runs


def brute_force(words: list[str]) -> list[tuple[int, int, int]]:
    found = []
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            run = words[start:end + period]
            shorter = any(run[p:] == run[:-p] for p in range(1, period))
            if len(run) >= max(6, 4 * period) and not shorter:
                found.append((start, len(run), period))
            start = max(end, start + 1)
    return sorted(found)


def made_up_texts() -> list[str | None]:
    rng = random.Random(8)
    texts = [None, "", " \t\n", "one", "a a a a a", "a a a a a a", "é é " * 9, "no break here " * 5, "ab " * 2_000]
    for _ in range(150):
        part = rng.choices("abcd"[:rng.randint(1, 4)], k=rng.randint(0, 30)) * rng.choice([1, 1, 4, 5, 7])
        texts.append(" \n".join(part * rng.choice([1, 4]) + rng.choices("ab", k=rng.randint(0, 20)) + part[:9]))
    return texts


def test_runs_and_what_is_left_equal_brute_force(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, "other") for i, t in enumerate(texts)] + [(1, "", "x"), (None, "b " * 6, "x")],
                                 "doc_id long, text string, runs string")
    found = find_runs(docs).cache()
    got = {r["doc_id"]: r for r in found.collect()}
    assert found.count() == len(texts) + 2 and [tuple(r) for r in got[None]["runs"]] == [(0, 6, 1)]
    told = {r["doc_id"]: r for r in summarise_runs(found).collect()}
    many = 0
    for i, text in enumerate(texts):
        words = [w.decode() for w in (text or "").encode().split()]
        runs = brute_force(words)
        assert (got[i]["n_words"], [tuple(r) for r in got[i]["runs"]]) == (len(words), runs)
        gone = {w for start, length, period in runs for w in range(start + period, start + length)}
        assert got[i]["collapsed"] == " ".join(w for at, w in enumerate(words) if at not in gone)
        best = min(runs, key=lambda r: (-r[1] / r[2], r[0], r[2]), default=(None,) * 3)
        lines = "".join(f"{s},{n},{q}\n" for s, n, q in runs)
        assert told[i][1:5] == (len(runs), *best)
        assert told[i]["exponent_milli"] == (1000 * best[1] // best[2] if runs else None)
        assert told[i]["runs_sha256"] == hashlib.sha256(lines.encode()).hexdigest()
        assert told[i]["collapsed_sha256"] == hashlib.sha256(got[i]["collapsed"].encode()).hexdigest()
        many += len(runs)
    assert many > 100

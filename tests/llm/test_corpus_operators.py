"""Corpus operators against brute force, on small made-up rows with odd ones among them."""

from __future__ import annotations

import hashlib
import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from shoprec.llm import (
    fingerprints, line_dedup, mixing, near_duplicates, packing, passages, permutation_index, quality, token_counts, toxicity,
)
from shoprec.llm.lexicon import LexiconAutomaton
from shoprec.llm.suffix_array import common_prefixes, suffix_array
from tests.conftest import data_root

SCHEMA = "doc_id long, text string, lang string, source string, lines string, version long"
TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")


def made_up_texts() -> list[tuple]:
    """Invented documents: copies, near copies, shared passages, nulls, empty and long texts, a repeated row."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdeé", k=rng.randint(2, 7))) for _ in range(300)]
    text = lambda n: "\n".join(" ".join(rng.choices(words, k=9)) for _ in range(n))
    base, shared = text(20), text(8)
    texts = [base, base, base.replace(words[0], "other"), base + "\nend", text(5) + "\n" + shared, shared + "\n" + text(4)]
    texts += [None, "", " ", "one", "same\nsame\nsame\nsame", "<|endoftext|> x y", text(900), *(text(rng.randint(1, 9)) for _ in range(20))]
    rows = [(i, t, rng.choice(["en", "de", None]), rng.choice(["a", "b", None]), "x", 1) for i, t in enumerate(texts)]
    return [*rows, rows[1], (None, base, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up_texts(), SCHEMA).cache()


def test_suffix_array_and_prefixes_equal_sorting():
    rng = random.Random(3)
    for _ in range(60):
        text = [*(rng.randint(1, rng.choice([1, 2, 9])) for _ in range(rng.choice([0, 1, 7, 90]))), 0]
        order = suffix_array(np.array(text, dtype=np.int16))
        assert order.tolist() == sorted(range(len(text)), key=lambda i: text[i:])
        shared = common_prefixes(np.array(text, dtype=np.int16), order)
        for a, b in zip(order, order[1:]):
            assert shared[b] == len(os.path.commonprefix([text[a:], text[b:]]))


def test_repeated_passages_go_to_the_byte(docs):
    texts = [(r["doc_id"], (r["text"] or "").encode()) for r in docs.collect()]
    seen = Counter(t[i:i + 400] for _, t in texts for i in range(len(t) - 399))
    want = []
    for doc_id, text in texts:
        gone = bytearray(len(text))
        for i in range(len(text) - 399):
            if seen[text[i:i + 400]] > 1:
                gone[i:i + 400] = b"\1" * 400
        left = bytes(c for c, g in zip(text, gone) if not g)
        spans = sum(g > before for before, g in zip(b"\0" + gone, gone))
        want.append((doc_id, len(text), len(text) - len(left), spans, hashlib.sha256(left).hexdigest()))
    got = [tuple(r) for r in passages.remove_repeated_passages(docs).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_near_duplicates_equal_all_pairs(docs):
    words = {r["doc_id"]: tuple((r["text"] or "").lower().split()) for r in docs.where("doc_id is not null").collect()}
    first = {w: min(i for i, v in words.items() if v == w) for w in set(words.values())}
    sets = {w: {w[i:i + 5] for i in range(max(1, len(w) - 4))} for w in first if w}
    near = {a: [b for b in sets if b != a and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])] for a in sets}
    got = {r["doc_id"]: r for r in near_duplicates.near_duplicates(docs).where("doc_id is not null").collect()}
    assert {i: (r["copy_id"], r["n_links"]) for i, r in got.items()} == {i: (first[w], len(near.get(w, []))) for i, w in words.items()}
    assert got[0]["class_id"] == got[2]["class_id"] == got[3]["class_id"] == 0


def test_later_line_windows_go(docs):
    got = {r["doc_id"]: r["text"] for r in line_dedup.dedupe_lines(docs).where("doc_id is not null").collect()}
    seen, want = set(), {}
    for doc_id, text in sorted({(r["doc_id"], r["text"]) for r in docs.where("doc_id is not null").collect()}, key=lambda r: r[0]):
        lines, gone = (text or "").split("\n"), set()
        for i in range(len(lines) - 2):
            if tuple(lines[i:i + 3]) in seen:
                gone |= {i, i + 1, i + 2}
            seen.add(tuple(lines[i:i + 3]))
        want[doc_id] = None if text is None else "\n".join(line for i, line in enumerate(lines) if i not in gone)
    # The row without an id holds the first document's text and sorts before it.
    assert got[0] == got[1] == "" and {k: v for k, v in got.items() if k > 3} == {k: v for k, v in want.items() if k > 3}


@pytest.mark.skipif(not TOKENIZERS, reason="needs the tokenizer files")
def test_counts_and_sequences_equal_the_library(docs, scratch):
    from tokenizers import Tokenizer

    texts = [(r["doc_id"], r["text"] or "") for r in docs.collect()]
    path = f"{TOKENIZERS}/byte_bpe_50k.json"
    library = Tokenizer.from_file(path)
    want = sorted((str(i), len(library.encode(t, add_special_tokens=False))) for i, t in texts)
    for _ in range(2):  # the second time from the cache
        got = token_counts.count_tokens(docs, f"{scratch}/cache", path).collect()
        assert sorted((str(r["doc_id"]), r["n_tokens"]) for r in got) == want
    path = f"{TOKENIZERS}/word_bpe_49k.json"
    library, want = Tokenizer.from_file(path), Counter()
    for i, t in texts:
        ids = np.array([*library.encode(t, add_special_tokens=False).ids, 0], dtype="<u4")
        want.update((i, at, zlib.crc32(ids[at:at + 512].tobytes())) for at in range(0, len(ids), 512))
    rows = packing.pack_documents(docs, path, size=512).collect()
    assert Counter((r["doc_id"], r["start"], r["ids_crc32"]) for r in rows) == want
    filled = Counter()
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == filled[r["sequence_id"]]
        filled[r["sequence_id"]] += r["length"]
    assert max(filled.values()) <= 512


def test_fingerprints_follow_the_next_document(docs):
    known = docs.where("doc_id is not null").dropDuplicates(["doc_id"])
    texts = [r["text"] or "" for r in known.orderBy("doc_id").collect()][::-1]
    edited = [a[:len(a) - len(a) // 3] + b[:len(a) // 3] for a, b in zip(texts, texts[1:] + texts[:1])]
    rows = sorted(fingerprints.fingerprint_documents(known).collect(), key=lambda r: -r["doc_id"])
    assert [r["edited_sha256"] for r in rows] == [hashlib.sha256(t.encode()).hexdigest() for t in edited]
    assert [r["kept_prefix"] for r in rows] == [len(os.path.commonprefix([a, b])) for a, b in zip(texts, edited)]
    assert rows[-1]["fingerprint"] == rows[-2]["fingerprint"] and rows[-2]["near_next"] == 1.0


def test_nearest_vectors_reach_nine_in_ten(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(1500, 16))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(9001, None), (9002, [0.0] * 16), (9003, [float("nan")] * 16)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = permutation_index.nearest_neighbours(table, table.where("vec_id % 50 = 0")).collect()
    units = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    best = {(q, int(i)) for q in range(0, 1500, 50) for i in np.argsort(-(units @ units[q]))[1:6]}
    assert len(got) == 150 and len(best & {(r["query_id"], r["vec_id"]) for r in got}) >= 135


def test_shortages_go_to_siblings_first(spark):
    rows = [("x", "en", "a", 100), ("x", "en", "b", 1000), ("x", "de", "a", 1000), ("y", "en", "a", 2000)]
    supply = spark.createDataFrame(rows, "domain string, lang string, source string, tokens long")
    got = {tuple(r)[:3]: r["budget"] for r in mixing.leaf_budgets(supply, {}, 0.5, 1).collect()}
    # 2050 tokens: half for each domain, a quarter for each language; source a lacks what b then takes.
    assert got == pytest.approx({("x", "en", "a"): 100, ("x", "en", "b"): 412.5, ("x", "de", "a"): 512.5, ("y", "en", "a"): 1025})


def test_toxicity_on_held_out_labels(spark):
    docs = spark.read.parquet(f"{data_root('sf0.1')}/documents.parquet")
    labels = spark.read.parquet(f"{data_root('sf0.1')}/labels.parquet")
    model = toxicity.learn(toxicity.labelled_sample(docs, labels))
    tested = toxicity.score_documents(docs, model).join(labels.where(toxicity.held_out()), "doc_id").select("toxicity", "toxic").collect()
    right = sum((r["toxicity"] >= toxicity.THRESHOLD) == r["toxic"] for r in tested)
    assert right / len(tested) > 0.96


def test_lexicon_finds_misspelled_words():
    lexicon = LexiconAutomaton(["stupid", "scum", "idio*"])
    assert [lexicon.match(w) for w in ("stupid", "stupd", "sstupid", "stubid", "scam", "idiotic", "stu")] == [
        ("stupid", 0), ("stupid", 1), ("stupid", 1), ("stupid", 1), None, ("idio*", 0), None
    ]


def test_empty_tables_and_odd_rows(spark, docs, scratch):
    labels = spark.createDataFrame([], "doc_id long, toxic int, quality int")
    for table, n in ((docs.limit(0), 0), (docs, docs.count())):
        assert line_dedup.dedupe_lines(table).count() == n
        assert near_duplicates.near_duplicates(table).count() == n
        assert passages.remove_repeated_passages(table).count() == n
        assert fingerprints.fingerprint_documents(table).count() == n
        assert toxicity.score_documents(table, toxicity.learn(toxicity.labelled_sample(table, labels))).count() == n
        assert quality.score_quality(table, quality.learn_classifier(quality.labelled_sample(table, labels))).count() == n
        assert mixing.mix_sources(table, {}, levels=("lang", "source")).where("text is not null").count() <= n
    vectors = spark.createDataFrame([], "vec_id long, embedding array<double>")
    assert permutation_index.nearest_neighbours(vectors, vectors).count() == 0

"""Toxicity of documents from a learned lexicon, its misspellings and the words around them.

Terms are learned from labelled documents: whole words, and stems that many different
words of toxic documents share. In a document each term counts with its precision on the
labelled documents, less for a misspelling (as those of the labelled documents bear out),
and less again where the words around it are a quotation. A logistic curve, fitted to the
same documents, turns what is found, and the document's length, into a chance.
"""

from __future__ import annotations

import bisect
import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoprec.llm.lexicon import LexiconAutomaton
from shoprec.llm.logistic import fit_logistic

#: Labelled documents used for learning, about; beyond it they are sampled by a hash of their id.
#: This also bounds the terms, which the driver holds.
MAX_LABELLED = 20_000
#: Words on each side of a term that are searched for signs of quotation.
WINDOW = 6
QUOTED, REPORTED = 0.25, 0.6
#: Precision of a term's misspellings before any is seen, and how many documents that assumption weighs.
MISSPELLED, ASSUMED = 0.6, 2.0
THRESHOLD = 0.3

_WORD = re.compile(r"[^\W_]+")
_STEMS = range(4, 9)
#: A quotation within a line. Marks are paired from the left, so what stands between two quotations belongs to neither.
_QUOTATION = re.compile(r'"[^"\n]*"|„[^“\n]*“|“[^”\n]*”|«[^»\n]*»|‘[^’\n]*’')
#: Words that report what someone else said, in English, German, French and Spanish. They are stated, not
#: learned: reports of abuse are so rare that a sample of labelled documents holds a few for each language at most.
_REPORTING = frozenset(
    "said says called quoted quote wrote word term sagte nannte zitat schrieb wort dit appelle citation mot dijo llamó cita palabra".split()
)


def _terms(words: list[str]) -> Iterator[tuple[str, str]]:
    """Each word with the one before it, and each of its stems with the word."""
    for before, word in zip(["", *words], words):
        if 3 <= len(word) <= 40:
            yield word, before
            for n in _STEMS:
                if len(word) > n:
                    yield word[:n] + "*", word


@dataclass(frozen=True)
class ToxicityModel:
    """terms: precision of each term and of its misspellings. curve: weights of 1, the evidence and the length."""

    terms: dict[str, tuple[float, float]]
    curve: tuple[float, float, float] = (-4.0, 3.0, 0.0)


def learn(labelled: DataFrame) -> ToxicityModel:
    """A model from documents with ``text`` and ``toxic`` (0 or 1). Labels of one kind only leave it without terms."""
    terms = learn_terms(labelled)

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        scorer = ToxicityScorer(ToxicityModel(terms))
        for batch in batches:
            rows = [(*scorer.measure(text), label) for text, label in zip(batch["text"], batch["toxic"])]
            yield pd.DataFrame(rows, columns=["evidence", "length", "toxic"])

    measured = labelled.select(F.coalesce("text", F.lit("")).alias("text"), "toxic")
    rows = np.array(  # three numbers for each of MAX_LABELLED documents
        measured.mapInPandas(measure, "evidence double, length double, toxic double").collect()
    ).reshape(-1, 3)
    if not terms or len(set(rows[:, 2])) < 2:
        return ToxicityModel(terms)
    return ToxicityModel(terms, fit_logistic(np.c_[np.ones(len(rows)), rows[:, :2]], rows[:, 2]))


def learn_terms(labelled: DataFrame) -> dict[str, tuple[float, float]]:
    """Terms of toxic documents with the precision of the term and of its misspellings.

    ``labelled``: text and toxic (0 or 1); rows with a null text are passed over.

    A term's support is the number of different words before it (for a stem: of different
    words that begin with it), so copies of one document add nothing. It must exceed what
    chance gives any of the words seen, by the log-likelihood ratio.
    """

    def toxic_terms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for text in batch["text"]:
                found = set(_terms(_WORD.findall(text.lower())))
                yield pd.DataFrame(list(found), columns=["term", "context"])

    def clean_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            uses = Counter()
            for text in batch["text"]:
                words = _WORD.findall(text.lower())
                uses.update(t for t, _ in _terms(words) if t in candidates)
                uses[""] += len(words)
            yield pd.DataFrame(uses.items(), columns=["term", "uses"])

    labelled = labelled.where(F.col("text").isNotNull()).select("text", "toxic")
    toxic, clean = (labelled.where(F.col("toxic") == n).select("text") for n in (1, 0))
    found = toxic.mapInPandas(toxic_terms, "term string, context string").groupBy("term")
    support = found.agg(F.count_distinct("context").alias("contexts")).where("contexts >= 5")
    candidates = {r["term"]: r["contexts"] for r in support.toLocalIterator()}  # MAX_LABELLED bounds them
    words = toxic.agg(F.sum(F.regexp_count("text", F.lit(r"\S+")))).first()[0] or 0
    counted = clean.mapInPandas(clean_counts, "term string, uses long").groupBy("term")
    against = {r["term"]: r["uses"] for r in counted.agg(F.sum("uses").alias("uses")).toLocalIterator()}
    expected = words / max(1, words + against.get("", 0))
    needed = 2 * math.log(100 * max(1, words))
    kept = []
    for term, contexts in candidates.items():
        uses = against.get(term, 0)
        n = contexts + uses
        precision = contexts / (n + 0.5)
        ratio = 2 * contexts * math.log(contexts / (n * expected))
        ratio += 2 * uses * math.log(uses / (n * (1 - expected))) if uses else 0
        if ratio >= needed and precision >= (0.9 if term.endswith("*") else 0.5):
            kept.append((ratio, term, precision))
    terms = {term: precision for _, term, precision in sorted(kept, reverse=True)}

    def misspellings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        lexicon = LexiconAutomaton(list(terms))
        for batch in batches:
            rows = []
            for text, label in zip(batch["text"], batch["toxic"]):
                matches = {lexicon.match(word) for word in set(_WORD.findall(text.lower()))} - {None}
                rows += [(term, label) for term, edits in matches if edits]
            yield pd.DataFrame(rows, columns=["term", "toxic"])

    seen = labelled.mapInPandas(misspellings, "term string, toxic int").groupBy("term")
    counts = {r["term"]: r for r in seen.agg(F.count("*").alias("docs"), F.sum("toxic").alias("bad")).collect()}
    return {
        term: (precision, _misspelled(*(counts[term][c] for c in ("bad", "docs"))) if term in counts else MISSPELLED)
        for term, precision in terms.items()
    }


def _misspelled(bad: int, docs: int) -> float:
    return (bad + MISSPELLED * ASSUMED) / (docs + ASSUMED)


def _context(text: str, spans: list[tuple[int, int]], quotations: list[tuple[int, int]], i: int) -> float:
    """How far the words around the i-th one leave it an abuse: 1 unless quoted or reported.

    A quotation counts if it opens and closes within the window: a phrase held up, not a whole speech.
    """
    first, last = max(0, i - WINDOW), min(len(spans) - 1, i + WINDOW)
    start, end = max(0, spans[first][0] - 1), spans[last][1] + 2
    before = text[start:spans[i][0]]
    at = bisect.bisect(quotations, spans[i]) - 1
    if at >= 0 and start <= quotations[at][0] and spans[i][1] < quotations[at][1] <= end:
        return QUOTED
    return REPORTED if _REPORTING.intersection(_WORD.findall(before)[-3:]) else 1.0


class ToxicityScorer:
    def __init__(self, model: ToxicityModel):
        self._model, self._lexicon = model, LexiconAutomaton(list(model.terms))

    def measure(self, text: str) -> tuple[float, float]:
        """The evidence of all terms found, and the length, both on a logarithmic scale."""
        lowered = text.lower()
        words = _WORD.findall(lowered)
        hits = {word: found for word in set(words) if (found := self._lexicon.match(word))}
        evidence = 0.0
        if hits:
            spans = [m.span() for m in _WORD.finditer(lowered)]
            quotations = [m.span() for m in _QUOTATION.finditer(lowered)]
            for i, word in enumerate(words):
                if word in hits:
                    term, edits = hits[word]
                    chance = self._model.terms[term][edits > 0] * _context(lowered, spans, quotations, i)
                    evidence -= math.log(max(1 - chance, 1e-3))
        return math.log1p(evidence), math.log1p(len(words))

    def score(self, text: str) -> float:
        evidence, length = self.measure(text)
        base, by_evidence, by_length = self._model.curve
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, base + by_evidence * evidence + by_length * length))))


def score_documents(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with ``toxicity`` from 0 to 1, replacing a column of that name.

    Only ``text`` is read; a null one counts as empty, which is scored as a text without terms.
    """
    names = [c for c in docs.columns if c != "toxicity"]

    @F.pandas_udf("double")
    def toxicity(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scorer = ToxicityScorer(model)
        for texts in batches:
            yield texts.map(scorer.score).astype("float64")

    return docs.select(*[F.col(f"`{c}`") for c in names], toxicity(F.coalesce("text", F.lit(""))).alias("toxicity"))


def held_out(doc_id="doc_id"):
    """Whether a document's label is kept for testing: a quarter of them, by the checksum of the id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, most: int = MAX_LABELLED) -> DataFrame:
    """About ``most`` training documents with their label; all of them, if there are no more."""
    usable = labels.where(~held_out() & F.col("toxic").isin(0, 1)).select("doc_id", "toxic")
    share = most / max(1, usable.count())
    chosen = usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # ``most`` bounds it

"""Toxicity scores from a weighted lexicon matched in one pass over the folded text."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm.common import UNSPACED, training_part, with_row_key

#: Most labelled documents that a lexicon is learned from.
LABEL_ROWS = 50_000
STEM_LENGTHS = range(4, 9)
#: In scripts without spaces, so many characters in a row may be a word.
UNSPACED_LENGTHS = range(2, 5)
_UNSPACED_RUN = re.compile(f"[{UNSPACED}]{{2,}}")
#: Harmless phrases around words that are often insults.
EXCEPTIONS = ("trash can", "trash bin", "clown fish", "stupid question", "pathetic fallacy")

# Cyrillic and Greek letters that look like Latin ones, and digits and signs written for letters.
# 1, l and | all stand for i, so that either reading matches.
LOOKALIKES = {
    "а": "a", "в": "b", "е": "e", "ё": "e", "з": "e", "і": "i", "ї": "i", "ј": "j", "к": "k", "м": "m", "н": "h", "о": "o", "р": "p", "с": "c", "ѕ": "s",
    "т": "t", "у": "y", "х": "x", "α": "a", "β": "b", "ε": "e", "η": "n", "ι": "i", "κ": "k", "ν": "v", "ο": "o", "ρ": "p", "τ": "t", "υ": "u", "χ": "x",
    "0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "l": "i", "|": "i",
}
_FOLD = {ord(k): v for k, v in LOOKALIKES.items()}
_FOLD |= {i: " " for i in (*range(33), *range(0x3000, 0x3040), *map(ord, "!\"#$%&'()*+,-./:;<=>?[\\]^_`{}~«»“”‘’…–— "))}
_FOLD |= {0xFF01 + i: chr(0x21 + i).lower().translate(_FOLD) for i in range(94)}  # full-width forms
_FOLD |= {ord(c): None for c in "­​‌‍⁠﻿"}  # invisible characters


def fold(text: str | None) -> str:
    """Lower-case text with lookalikes replaced and punctuation as spaces, between two spaces."""
    return f" {(text or '').lower().translate(_FOLD)} "


class ToxicityModel(NamedTuple):
    weights: dict[str, float]  # folded; a leading space binds to a word's start, a closing one to its end
    exceptions: tuple[str, ...]
    slope: float = 1.0
    offset: float = -3.0

    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for phrase in self.exceptions:
            found.add_word(phrase, (len(phrase), None))
        for term, weight in self.weights.items():
            found.add_word(term, (len(term), weight))
        if self.weights or self.exceptions:
            found.make_automaton()
        return found


def lexicon_sum(text: str | None, automaton: ahocorasick.Automaton) -> float:
    """Weight of all lexicon matches outside exception phrases, per square root of the text's hundreds of words."""
    folded = fold(text)
    if not len(automaton):
        return 0.0
    hits, spared = [], []
    for end, (size, weight) in automaton.iter(folded):
        (spared if weight is None else hits).append((end - size + 1, end, weight))
    # A match counts unless an exception phrase covers its word. Both lists are in order of
    # their ends, so going backwards only the earliest start of the phrases passed matters.
    total, earliest = 0.0, len(folded)
    for start, end, weight in reversed(hits):
        while spared and spared[-1][1] >= end:
            earliest = min(earliest, spared.pop()[0])
        if start < earliest:
            total += weight
    return total / np.sqrt(1 + folded.count(" ") / 100) if total else 0.0


def _terms(text: str) -> set[str]:
    folded = fold(text)
    words = set(folded.split())
    inside = {run[i : i + k] for run in _UNSPACED_RUN.findall(folded) for k in UNSPACED_LENGTHS for i in range(len(run) - k + 1)}
    return {f" {w} " for w in words} | {f" {w[:k]}" for w in words for k in STEM_LENGTHS if len(w) > k} | inside


def fit(docs: DataFrame, labels: DataFrame, label_rows: int = LABEL_ROWS) -> ToxicityModel:
    """Learn the lexicon from the labelled documents of the training part.

    At most ``label_rows`` labels are used, picked by a hash of the id. A word, or
    the stem that several words begin with, enters the lexicon if documents that
    hold it are toxic more often than chance explains; its weight is its log-odds.
    Null texts and labels are left out; without both kinds of label the lexicon is empty.
    """
    known = (labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull() & training_part(F.col("doc_id"), 5))
             .groupBy("doc_id").agg(F.max("toxic").alias("toxic")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(label_rows))
    sample = docs.select("doc_id", "text").join(F.broadcast(known), "doc_id").where("text is not null")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            sides = (Counter(), Counter())
            for text, toxic in zip(b["text"], b["toxic"]):
                sides[int(toxic > 0)].update(_terms(text))
                sides[int(toxic > 0)][""] += 1  # counts the documents
            terms = list(sides[0].keys() | sides[1].keys())
            for i in range(0, len(terms), 50_000):
                part = terms[i : i + 50_000]
                yield pd.DataFrame({"term": part, "clean": [sides[0][t] for t in part], "toxic": [sides[1][t] for t in part]})

    counts = sample.mapInPandas(count, "term string, clean long, toxic long").groupBy("term").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    share = "(toxic / (toxic + clean))"
    found = counts.where(f"term = '' or toxic >= 3 and {share} >= 0.6").toPandas()
    total = found[found.term == ""]
    if total.empty or not int(total.toxic.iloc[0]) or not int(total.clean.iloc[0]):
        return ToxicityModel({}, ())
    clean, toxic = int(total.clean.iloc[0]), int(total.toxic.iloc[0])
    prior, n = toxic / (toxic + clean), found.toxic + found.clean
    # log-likelihood of the term's toxic share against the overall one; it must outweigh the number of terms tried
    gain = found.toxic * np.log(found.toxic / n / prior) + np.where(found.clean > 0, found.clean * np.log(np.maximum(found.clean, 0.5) / n / (1 - prior)), 0)
    found = found[(found.term != "") & (gain >= np.log(20 * (toxic + clean)))].assign(
        weight=lambda f: np.log((f.toxic + 0.5) / (toxic + 1)) - np.log((f.clean + 0.5) / (clean + 1)))
    # a stem stands for several words: where one longer term explains nearly all of it, that one is kept
    longer: Counter[str] = Counter()
    for term, n_toxic in zip(found.term, found.toxic):
        for k in range(STEM_LENGTHS[0] + 1, len(term)):
            longer[term[:k]] = max(longer[term[:k]], n_toxic)
    weights: dict[str, float] = {}
    for term, n_toxic, weight in sorted(zip(found.term, found.toxic, found.weight), key=lambda x: (len(x[0]), x[0])):
        stem = term.rstrip() if len(term) > STEM_LENGTHS[0] + 1 else term  # longer words also count with endings
        if longer[term] < 0.9 * n_toxic and not any(stem[:k] in weights for k in range(STEM_LENGTHS[0] + 1, len(stem) + 1)):
            weights[stem] = float(weight)
    weights = _telling(weights, sample)
    return _calibrate(ToxicityModel(weights, tuple(fold(x).rstrip() for x in EXCEPTIONS)), sample)


def _telling(weights: dict[str, float], sample: DataFrame) -> dict[str, float]:
    """The terms that are the strongest one of some toxic documents.

    Copies of a toxic document make all of its rare words look toxic. The words
    that are it explain those documents better, so the others are never needed.
    """
    def strongest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        automaton = ToxicityModel(weights, ()).automaton()
        for b in batches:
            found = ({folded[end - size + 1 : end + 1] for end, (size, _) in automaton.iter(folded)} for folded in map(fold, b["text"]))
            yield pd.DataFrame({"term": [max(x, key=lambda t: (weights[t], t)) for x in found if x]}, dtype=object)

    if not weights:
        return weights
    counts = sample.where("toxic > 0").mapInPandas(strongest, "term string").groupBy("term").count().where("count >= 2").toPandas()
    return {t: weights[t] for t in sorted(counts["term"])}


def _calibrate(model: ToxicityModel, sample: DataFrame) -> ToxicityModel:
    """Fit the slope and offset that turn lexicon sums into probabilities."""
    rows = sample.mapInPandas(_sums(model, "toxic"), "value double, toxic double").groupBy(
        F.round("value", 1).alias("value"), "toxic").count().toPandas()
    x, y, n = rows["value"].to_numpy(), (rows["toxic"] > 0).to_numpy(float), rows["count"].to_numpy(float)
    a, b = 1.0, -3.0
    for _ in range(50):  # Newton steps; the penalty keeps the slope finite where the sums separate the labels
        p = 1 / (1 + np.exp(-np.clip(a * x + b, -30, 30)))
        w = n * p * (1 - p)
        grad = np.array([np.sum(n * (p - y) * x) + 0.1 * (a - 1), np.sum(n * (p - y)) + 0.1 * (b + 3)])
        hess = np.array([[np.sum(w * x * x) + 0.1, np.sum(w * x)], [np.sum(w * x), np.sum(w) + 0.1]])
        step = np.linalg.solve(hess, grad)
        a, b = a - np.clip(step[0], -1, 1), b - np.clip(step[1], -1, 1)
    return model._replace(slope=float(a), offset=float(b))


def _sums(model: ToxicityModel, carry: str):
    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        automaton = model.automaton()
        for b in batches:
            yield pd.DataFrame({"value": [lexicon_sum(t, automaton) for t in b["text"]], carry: b[carry].astype(float)})
    return scan


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``row`` (the input row's number), ``doc_id`` and ``score`` (0 to 1) of every document.

    The whole text counts. Null and empty texts score as texts without a match,
    repeated rows alike; other columns are ignored.
    """
    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        automaton = model.automaton()
        for b in batches:
            value = np.array([lexicon_sum(t, automaton) for t in b["text"]], dtype=float)
            yield b[["row", "doc_id"]].assign(score=1 / (1 + np.exp(-np.clip(model.slope * value + model.offset, -30, 30))))

    keyed = with_row_key(docs.select("doc_id", "text"), "row")
    return keyed.mapInPandas(scan, f"row long, doc_id {dict(docs.dtypes)['doc_id']}, score double")

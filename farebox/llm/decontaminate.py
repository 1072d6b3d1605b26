"""Find benchmark items that leaked into training documents."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm.common import UNSPACED, saved, with_row_key

#: Test items in one index; a larger benchmark takes several passes over the documents.
INDEX_ITEMS = 20_000
POSTING_BLOCK = 64
K1, B = 1.2, 0.75
SHINGLE_WORDS = 5

_TO_SPACE = bytes.maketrans(bytes(range(33)) + b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~", b" " * 65)
_LONE = re.compile(f"([{UNSPACED}])|[\u3000-\u303f\uff01-\uff0f\uff1a-\uff20]")
_SENTENCE_END = re.compile(r"(?<=[.!?])\s+|(?<=[。！？])|\n+")


def words_of(text: str | None) -> list[bytes]:
    """Lower-case words without ASCII punctuation; in scripts without spaces each character is a word."""
    text = text or ""
    if not text.isascii():
        text = _LONE.sub(lambda m: f" {m[1] or ''} ", text)
    return text.lower().encode().translate(_TO_SPACE).split()


def question_and_answer(text: str) -> tuple[list[bytes], list[bytes]]:
    """An item's words, split before its last sentence; a single sentence is all question."""
    parts = [w for w in map(words_of, _SENTENCE_END.split(text)) if w]
    return (sum(parts[:-1], []), parts[-1]) if len(parts) > 1 else (sum(parts, []), [])


def terms_of(words: list[bytes]) -> list[bytes]:
    """Pairs of adjacent words, or the only word."""
    return [b" ".join(pair) for pair in zip(words, words[1:])] or words


class Statistics(NamedTuple):
    """What BM25 weighs terms by, over all items of a benchmark."""
    items: int
    mean_terms: float
    items_with: dict[bytes, int]


def statistics(items: list[list[bytes]]) -> Statistics:
    """Statistics of items given as their terms."""
    return Statistics(len(items), sum(map(len, items)) / max(len(items), 1), Counter(t for terms in items for t in set(terms)))


class ItemIndex:
    """BM25 inverted index of test items with block-max WAND retrieval.

    Terms are pairs of adjacent words (a lone word if an item has no more). Scores
    are divided by what the item scores against itself, so 1 means that a passage
    holds all of it and one threshold suits long and short items alike. An index of
    only part of a benchmark takes the statistics of the whole.
    """

    def __init__(self, items: list[tuple[int, str]], overall: Statistics | None = None):
        self.items = [(i, *question_and_answer(t)) for i, t in items if words_of(t)]
        self.words: dict[bytes, int] = {}
        overall = overall or statistics([terms_of(q + a) for _, q, a in self.items])
        found, df = [], {}
        for _, question, answer in self.items:
            ids = np.array([self.words.setdefault(w, len(self.words) + 1) for w in question + answer], dtype=np.int64)
            terms = self.terms(ids).tolist()
            found.append(Counter(terms))
            df.update((t, overall.items_with[name]) for t, name in zip(terms, terms_of(question + answer)))
        self.longest = max((len(q) + len(a) for _, q, a in self.items), default=0)
        postings = defaultdict(list)
        for n, c in enumerate(found):
            norm = K1 * (1 - B + B * c.total() / overall.mean_terms)
            own = {t: np.log1p((overall.items - df[t] + 0.5) / (df[t] + 0.5)) * f * (K1 + 1) / (f + norm) for t, f in c.items()}
            for t, x in own.items():
                postings[t].append((n, x / sum(own.values())))
        # per term: item numbers, impacts, and the largest impact of each block of postings
        self.postings = {t: ([n for n, _ in p], [x for _, x in p], [max(x for _, x in p[i : i + POSTING_BLOCK]) for i in range(0, len(p), POSTING_BLOCK)])
                         for t, p in postings.items()}
        self.keys = np.array(sorted(self.postings), dtype=np.int64)
        self.most = np.array([max(self.postings[t][2]) for t in self.keys.tolist()])

    def terms(self, ids: np.ndarray) -> np.ndarray:
        """A number for each pair of adjacent words; 0 where a word is not in the index."""
        if len(ids) == 1:
            return ids
        return np.where((ids[:-1] > 0) & (ids[1:] > 0), ids[:-1] << 32 | ids[1:], 0)

    def search(self, terms: set[int], threshold: float) -> list[tuple[int, float]]:
        """All items that score at least ``threshold`` against the terms of a passage."""
        cursors = [[p[0][0], 0, max(p[2]), p] for p in (self.postings[t] for t in terms if t in self.postings)]
        out = []
        while cursors:
            cursors.sort(key=lambda c: c[0])
            bound = 0.0
            for pivot, c in enumerate(cursors):
                bound += c[2]
                if bound >= threshold:
                    break
            else:
                return out
            item = cursors[pivot][0]
            while pivot + 1 < len(cursors) and cursors[pivot + 1][0] == item:
                pivot += 1
            if cursors[0][0] < item:
                for c in cursors[:pivot]:  # items before the pivot can't reach the threshold
                    while c[1] < len(c[3][0]) and c[3][0][c[1]] < item:
                        # whole blocks that end before the pivot are passed over
                        end = (c[1] // POSTING_BLOCK + 1) * POSTING_BLOCK
                        c[1] = end if end <= len(c[3][0]) and c[3][0][end - 1] < item else c[1] + 1
                    c[0] = c[3][0][c[1]] if c[1] < len(c[3][0]) else None
            else:
                here = cursors[: pivot + 1]
                if sum(c[3][2][c[1] // POSTING_BLOCK] for c in here) >= threshold:
                    score = sum(c[3][1][c[1]] for c in here)
                    if score >= threshold:
                        out.append((item, score))
                for c in here:
                    c[1] += 1
                    c[0] = c[3][0][c[1]] if c[1] < len(c[3][0]) else None
            cursors = [c for c in cursors if c[0] is not None]
        return out

    def passages(self, terms: np.ndarray, threshold: float) -> list[tuple[int, int]]:
        """Stretches of a document in which some item could reach the threshold.

        A stretch as long as the longest item is worth asking about if the largest
        impacts of its terms add up to the threshold. Stretches that touch are one.
        """
        at = np.searchsorted(self.keys, terms)
        at[at == len(self.keys)] = 0
        most = np.where(self.keys[at] == terms, self.most[at], 0.0)
        sums = np.concatenate(([0.0], np.cumsum(most)))
        first = np.flatnonzero(most > 0)  # a stretch may start at a known term
        last = np.minimum(first + self.longest, len(terms))
        hot = sums[last] - sums[first] >= threshold - 1e-9
        out: list[tuple[int, int]] = []
        for i, j in zip(first[hot].tolist(), last[hot].tolist()):
            if out and i <= out[-1][1] and j - out[-1][0] <= 4 * self.longest:
                out[-1] = (out[-1][0], j)
            else:
                out.append((i, j))
        return out


def _shingles(words: list[bytes]) -> set[tuple[bytes, ...]]:
    k = min(SHINGLE_WORDS, len(words))
    return {tuple(words[i : i + k]) for i in range(len(words) - k + 1)} if words else set()


def _overlap(part: list[bytes], passage: list[bytes]) -> float:
    """Share of a part's five-word shingles that the passage holds; a shorter part is one shingle."""
    own = _shingles(part)
    k = min(SHINGLE_WORDS, len(part))
    there = {tuple(passage[i : i + k]) for i in range(len(passage) - k + 1)} if own else set()
    return len(own & there) / len(own) if own else 1.0


def document_leaks(text: str | None, index: ItemIndex, threshold: float, overlap: float) -> dict[int, tuple[float, float, float]]:
    """item number -> (score, question overlap, answer overlap) of the items that a text holds."""
    words = words_of(text)
    if not words or not index.items:
        return {}
    known = index.words.get
    terms = index.terms(np.fromiter((known(w, 0) for w in words), dtype=np.int64, count=len(words)))
    out: dict[int, tuple[float, float, float]] = {}
    for i, j in index.passages(terms, threshold):
        for item, score in index.search(set(terms[i:j].tolist()), threshold):
            _, question, answer = index.items[item]
            passage = words[i : j + 1]
            whole, present = _overlap(question + answer, passage), set(passage)
            answered = sum(w in present for w in answer) / len(answer) if answer else 1.0
            if whole >= overlap and answered >= overlap and score > out.get(item, (0.0,))[0]:
                out[item] = (score, _overlap(question, passage), answered)
    return out


def count_terms(items: DataFrame) -> DataFrame:
    """``part``, ``term``, how many items of the part hold it, and how many terms they have in all (in the row of the empty term, which all items hold)."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            found: Counter[tuple[int, bytes]] = Counter()
            length: Counter[tuple[int, bytes]] = Counter()
            for part, text in zip(b["part"], b["text"]):
                if terms := terms_of(sum(question_and_answer(text), [])):
                    found.update((part, t) for t in {b"", *terms})
                    length[part, b""] += len(terms)
            yield pd.DataFrame([(*k, n, length[k]) for k, n in found.items()], columns=["part", "term", "items", "terms"])

    return (items.select("part", "text").mapInPandas(count, "part long, term binary, items long, terms long")
            .groupBy("part", "term").agg(F.sum("items").alias("items"), F.sum("terms").alias("terms")))


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, threshold: float = 0.5, overlap: float = 0.8, index_items: int = INDEX_ITEMS) -> DataFrame:
    """List the documents that hold test items, one row per document and item.

    Every passage of every document is a query against the index of test items.
    Items that score ``threshold`` of their own score or more are verified: the
    passage must hold ``overlap`` of the item's five-word shingles and of its
    answer's words. A benchmark of more than ``index_items`` takes several indexes,
    which score alike. Returns ``row`` (the input row's number), ``doc_id``,
    ``item_id``, ``score``, ``question_overlap`` and ``answer_overlap``. Null and
    empty texts match nothing, items without words are ignored, repeated rows
    match alike. An empty table on either side gives an empty result.
    """
    spark, kind = docs.sparkSession, dict(docs.dtypes)["doc_id"]
    schema = f"row long, doc_id {kind}, item_id {dict(benchmark.dtypes)['item_id']}, score double, question_overlap double, answer_overlap double"
    keyed = with_row_key(docs.select("doc_id", "text"), "row")
    items = benchmark.select("item_id", "text").where("text is not null").distinct()
    passes = max(1, -(-items.count() // index_items))
    items = items.withColumn("part", F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)))
    terms = saved(count_terms(items), "benchmark_terms")
    everywhere = terms.groupBy("term").agg(F.sum("items").alias("items"), F.sum("terms").alias("terms"))
    results = []
    for n in range(passes):
        known = everywhere.join(terms.where(F.col("part") == n).select("term"), "term", "left_semi").toPandas()
        held = dict(zip(map(bytes, known["term"]), known["items"].tolist()))
        total = held.get(b"", 0)
        part = items.where(F.col("part") == n).sort("item_id", "text")
        index = spark.sparkContext.broadcast(ItemIndex([(r.item_id, r.text) for r in part.collect()], Statistics(total, int(known["terms"].sum()) / max(total, 1), held)))

        def scan(batches: Iterator[pd.DataFrame], index=index) -> Iterator[pd.DataFrame]:
            for b in batches:
                found = [(row, doc, index.value.items[i][0], *x) for row, doc, text in zip(b["row"], b["doc_id"], b["text"])
                         for i, x in document_leaks(text, index.value, threshold, overlap).items()]
                yield pd.DataFrame(found, columns=["row", "doc_id", "item_id", "score", "question_overlap", "answer_overlap"])

        results.append(keyed.mapInPandas(scan, schema))
    out = results[0]
    for more in results[1:]:
        out = out.unionByName(more)
    return out

"""Find periodic runs of words (``a b a b a b ...``) through a grammar of each text, and collapse them.

Re-Pair replaces the most frequent pair of neighbouring symbols by a new one until no
pair occurs twice. A run lies within the expansion of some symbol and crosses the border
between its two halves, so it is enough to look around the border of each symbol once.
What is found there holds at every place where the grammar derives that symbol; of the
stretches found at a place, those that go on beyond the symbol are left to a larger one.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Run = tuple[int, int, int]  # start, length, period


def grammar(words: list[int]) -> tuple[list[int], dict[int, tuple[int, int]]]:
    """What is left of ``words`` when no pair occurs twice, and the rules {symbol: (left, right)}, parts before wholes."""
    symbols = list(words)
    n = len(symbols)
    after = list(range(1, n + 1))
    before = list(range(-1, n - 1))
    places: dict[tuple[int, int], list[int]] = defaultdict(list)
    for at in range(n - 1):
        places[symbols[at], symbols[at + 1]].append(at)
    queue = [(-len(found), pair) for pair, found in places.items() if len(found) > 1]
    heapq.heapify(queue)
    rules, fresh = {}, max(words, default=0) + 1
    while queue:
        count, pair = heapq.heappop(queue)
        left, right = pair
        found = sorted(at for at in places.pop(pair, ()) if symbols[at] == left and after[at] < n and symbols[after[at]] == right)
        standing, end = [], -1  # of overlapping places (a a a) the first counts
        for at in found:
            if at > end:
                standing.append(at)
                end = after[at]
        if len(standing) < 2:
            continue
        if queue and -len(standing) > queue[0][0]:
            places[pair] = found
            heapq.heappush(queue, (-len(standing), pair))
            continue
        rules[fresh] = pair
        changed = set()
        for at in standing:
            gone = after[at]
            symbols[at], symbols[gone] = fresh, -1
            after[at] = follower = after[gone]
            if follower < n:
                before[follower] = at
                places[fresh, symbols[follower]].append(at)
                changed.add((fresh, symbols[follower]))
            if before[at] >= 0:
                places[symbols[before[at]], fresh].append(before[at])
                changed.add((symbols[before[at]], fresh))
        for pair in changed:
            if len(places[pair]) > 1:
                heapq.heappush(queue, (-len(places[pair]), pair))
        fresh += 1
    return [s for s in symbols if s >= 0], rules


class _Names:
    """Names for all stretches of 1, 2, 4, ... words, equal for equal stretches, to find how far two places agree."""

    def __init__(self, words: np.ndarray):
        self.levels = [words]
        while 2 * (half := 1 << len(self.levels) - 1) <= len(words):
            names = self.levels[-1]
            pairs = names[:-half] * (int(names.max()) + 1) + names[half:]
            self.levels.append(np.unique(pairs, return_inverse=True)[1].reshape(-1))

    def agree(self, a: np.ndarray, b: np.ndarray, limit: np.ndarray, step: int) -> np.ndarray:
        """How many words from places ``a`` and ``b`` on are equal, forwards (``step`` 1) or backwards (-1), ``limit`` at most."""
        done = np.zeros(len(a), np.int64)
        for level in range(len(self.levels) - 1, -1, -1):
            size, names = 1 << level, self.levels[level]
            while True:
                fits = np.flatnonzero(done + size <= limit)
                shift = done[fits] if step > 0 else -done[fits] - size + 1
                equal = fits[names[a[fits] + shift] == names[b[fits] + shift]]
                done[equal] += size
                if level < len(self.levels) - 1 or not len(equal):
                    break
        return done


def periodic_runs(words: list[int], least: int = 12) -> list[Run]:
    """All stretches of ``least`` words or more that repeat their first ``period`` words at least once in full, as far as they go.

    The period is the smallest one. Sorted by start, then period.
    """
    n = len(words)
    if n < least:
        return []
    rest, rules = grammar(words)
    length = defaultdict(lambda: 1)
    for symbol, (left, right) in rules.items():
        length[symbol] = length[left] + length[right]
    # Where each symbol long enough for a run stands.
    places: dict[int, list[int]] = defaultdict(list)
    borders = np.cumsum([0] + [length[symbol] for symbol in rest])
    for symbol, at in zip(rest, borders.tolist()):
        if length[symbol] >= least:
            places[symbol].append(at)
    for symbol in reversed(rules):
        left, right = rules[symbol]
        for part, shift in ((left, 0), (right, length[left])):
            if length[part] >= least:
                places[part] += [at + shift for at in places[symbol]]
    # Each node once: start, border, end and symbol. The symbols left over are joined two by two into a balanced tree.
    nodes = [np.array([(places[s][0], places[s][0] + length[rules[s][0]], places[s][0] + length[s], s) for s in rules if length[s] >= least],
                      np.int64).reshape(-1, 4)]
    step = 1
    while step < len(rest):
        i = np.arange(0, len(rest) - step, 2 * step)
        nodes.append(np.column_stack([borders[i], borders[i + step], borders[np.minimum(i + 2 * step, len(rest))], np.full(len(i), -1)]))
        step *= 2
    nodes = np.concatenate(nodes)
    nodes = nodes[nodes[:, 2] - nodes[:, 0] >= least]

    text = np.array(words, np.int64)
    names = _Names(text)
    found: dict[tuple[int, int], int] = {}
    ends = nodes.tolist()
    for which, start, end, period in _crossing(text, names, nodes[:, :3], least):
        first, _, last, symbol = ends[which]
        for at in places[symbol] if symbol >= 0 else (first,):
            begin, stop = at + start - first, at + end - first
            goes_on = (start == first and begin > 0 and words[begin - 1] == words[begin - 1 + period]
                       or end == last and stop < n and words[stop] == words[stop - period])
            if not goes_on:
                found[begin, stop] = min(period, found.get((begin, stop), period))
    return sorted((begin, stop - begin, period) for (begin, stop), period in found.items())


def _crossing(text: np.ndarray, names: _Names, nodes: np.ndarray, least: int) -> Iterator[Run]:
    """(node, start, end, period) of the stretches within each node that cross its border, as far as they go in the node."""
    if not len(nodes):
        return
    spans = (nodes[:, 2] - nodes[:, 0]) // 2
    for some in np.array_split(np.arange(len(nodes)), 1 + int(spans.sum()) // 1_000_000):
        which = np.repeat(some, spans[some])
        period = np.arange(len(which)) - np.repeat(np.cumsum(spans[some]) - spans[some], spans[some]) + 1
        first, border, last = nodes[which].T
        # A stretch has its period once in full to the right of the border, or else to the left of it.
        for shift in (period, -period):
            inside = np.flatnonzero((border - 1 + shift < last) & (border + shift > first) & (border - 1 + np.minimum(shift, 0) >= first))
            inside = inside[text[border[inside] - (shift[inside] > 0)] == text[border[inside] - (shift[inside] > 0) + shift[inside]]]
            q, m, s = period[inside], border[inside], shift[inside]
            lower, upper = np.minimum(m, m + s), np.maximum(m, m + s)
            back = names.agree(lower - 1, upper - 1, lower - first[inside], -1)
            ahead = names.agree(lower, upper, last[inside] - upper, 1)
            start, end = lower - back, upper + ahead
            whole = np.flatnonzero((end - start >= np.maximum(least, 2 * q)) & (start < m) & (end > m))
            yield from zip(which[inside[whole]].tolist(), start[whole].tolist(), end[whole].tolist(), q[whole].tolist())


def may_repeat(words: list, least: int = 12) -> bool:
    """Whether any ``least`` / 2 words in a row occur twice, as they do in every run: a run agrees with itself, moved by its period, for so long."""
    size = (least + 1) // 2
    if len(words) <= size:
        return False
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    mixed = np.zeros(len(words) - size + 1, np.uint64)
    for i in range(size):  # equal rows get equal sums; others seldom do, which costs a search and changes nothing
        mixed = mixed * np.uint64(0x9E3779B97F4A7C15) + hashes[i : i + len(mixed)]
    mixed.sort()
    return bool((mixed[1:] == mixed[:-1]).any())


def collapsed(words: list, runs: list[Run]) -> list:
    """``words`` without those that repeat: of each run the first ``period`` words stay, unless another run drops them."""
    dropped = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        dropped[start + period] += 1
        dropped[start + length] -= 1
    return [words[i] for i in np.flatnonzero(np.cumsum(dropped[:-1]) == 0)] if runs else words


RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def find_repetition(docs: DataFrame, least: int = 12) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``runs`` and ``collapsed``.

    Words are what stands between ASCII white space, numbered from 0. ``runs`` is an array of (start, length, period) by
    start, then period: every stretch of ``least`` words or more that holds its period twice in full, as far as it goes.
    ``collapsed`` has the words that no run repeats, joined by one space. Null and empty texts have no runs and an empty
    result; rows with null or repeated ids are answered one by one; other columns are not read.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs, texts = [], []
            for text in batch.column(1):
                words = (text.as_py() or b"").split()
                found = []
                if may_repeat(words, least):
                    numbers: dict[bytes, int] = {}
                    found = periodic_runs([numbers.setdefault(word, len(numbers)) for word in words], least)
                runs.append([{"start": s, "length": n, "period": p} for s, n, p in found])
                texts.append(b" ".join(collapsed(words, found)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(runs, RUNS), pa.array(texts, pa.binary())], ["doc_id", "runs", "collapsed"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    out = docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(
        search, f"doc_id {id_type}, runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed binary")
    return out.withColumn("collapsed", F.col("collapsed").cast("string"))

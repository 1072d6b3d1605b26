"""Find secrets in texts with one deterministic automaton for all rules.

The regular expressions of all rules are compiled together, by subset construction
and minimisation, into one transition array over bytes. One pass from the end of a
text to its start marks every place where a match of some rule begins. From these
places a small automaton of the rule itself follows the match to its end. So matches
are exactly the leftmost, longest, non-overlapping ones of each rule.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """Matches of ``find`` that ``keep`` matches as a whole are reported as ``kind``; other matches are passed over.

    Patterns know bytes, ``\\xhh``, ``\\`` before a sign, ``[...]``, ``(...)``, ``|``, ``?``, ``*``, ``+``, ``{m}`` and ``{m,}``.
    """

    kind: str
    find: str
    keep: str | None = None
    any_case: bool = False


ASSIGNED = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]"""

#: Secrets that are told by their surroundings or by a rather general form.
BASE_RULES = (
    Rule("assign", ASSIGNED + "+", ASSIGNED + "{12,}", any_case=True),
    Rule("access", "AKIA[A-Z0-9]+", "AKIA[A-Z0-9]{14,}"),
    Rule("hex", "[0-9a-f]{16,}"),
)
#: Keys whose issuers give them a form of their own, and private keys.
ISSUER_RULES = (
    Rule("github", "gh[opsur]_[A-Za-z0-9]+", "gh[opsur]_[A-Za-z0-9]{36,}"),
    Rule("slack", "xox[abprs]-[A-Za-z0-9-]+", "xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("google", "AIza[A-Za-z0-9_-]+", "AIza[A-Za-z0-9_-]{35,}"),
    Rule("stripe", "sk_live_[A-Za-z0-9]+", "sk_live_[A-Za-z0-9]{24,}"),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"),
    Rule("pem", "-----BEGIN ([A-Z]+ )*PRIVATE KEY-----"),
)
RULES = BASE_RULES + ISSUER_RULES


class _Pattern:
    """A pattern as places: which bytes each takes, which may come first or last, and which may follow which."""

    def __init__(self, text: str, any_case: bool = False, backwards: bool = False):
        self.text, self.at, self.any_case = text, 0, any_case
        self.bytes: list[frozenset[int]] = []
        self.follow: list[set[int]] = []
        tree = self._choice()
        if self.at < len(text):
            raise ValueError(f"unexpected {text[self.at]!r} at {self.at} in {text!r}")
        empty, self.first, self.last = self._places(tree)
        if empty:
            raise ValueError(f"{text!r} matches the empty text")
        if backwards:
            self.first, self.last = self.last, self.first
            turned = [set() for _ in self.follow]
            for place, after in enumerate(self.follow):
                for other in after:
                    turned[other].add(place)
            self.follow = turned

    def _next(self) -> str:
        if self.at >= len(self.text):
            raise ValueError(f"{self.text!r} ends too early")
        self.at += 1
        return self.text[self.at - 1]

    def _peek(self) -> str:
        return self.text[self.at : self.at + 1]

    def _choice(self):
        options = [self._sequence()]
        while self._peek() == "|":
            self._next()
            options.append(self._sequence())
        return ("choice", options)

    def _sequence(self):
        parts = []
        while self._peek() not in ("", "|", ")"):
            part = self._atom()
            while self._peek() and self._peek() in "?*+{":
                part = ("repeat", part, *self._count())
            parts.append(part)
        return ("sequence", parts)

    def _count(self) -> tuple[int, int | None]:
        sign = self._next()
        if sign != "{":
            return {"?": (0, 1), "*": (0, None), "+": (1, None)}[sign]
        inside, closed, _ = self.text[self.at :].partition("}")
        if not closed:
            raise ValueError(f"{self.text!r} ends too early")
        self.at += len(inside) + 1
        least, comma, most = inside.partition(",")
        return int(least), int(most) if most else None if comma else int(least)

    def _atom(self):
        sign = self._next()
        if sign == "(":
            inner = self._choice()
            if self._next() != ")":
                raise ValueError(f"a group of {self.text!r} is not closed")
            return inner
        if sign != "[":
            return ("bytes", self._cased({self._byte(sign)}))
        found: set[int] = set()
        while (sign := self._next()) != "]":
            low = high = self._byte(sign)
            if self._peek() == "-" and self.text[self.at + 1 : self.at + 2] != "]":
                self._next()
                high = self._byte(self._next())
            found.update(range(low, high + 1))
        return ("bytes", self._cased(found))

    def _byte(self, sign: str) -> int:
        if sign == "\\":
            sign = self._next()
            if sign == "x":
                return int(self._next() + self._next(), 16)
        if not sign.isascii():
            raise ValueError(f"{sign!r} is not a single byte")
        return ord(sign)

    def _cased(self, found: set[int]) -> frozenset[int]:
        if self.any_case:
            found = found | {b ^ 32 for b in found if chr(b).isascii() and chr(b).isalpha()}
        return frozenset(found)

    def _places(self, tree) -> tuple[bool, set[int], set[int]]:
        kind = tree[0]
        if kind == "bytes":
            self.bytes.append(tree[1])
            self.follow.append(set())
            place = {len(self.bytes) - 1}
            return False, place, set(place)
        if kind == "choice":
            parts = [self._places(t) for t in tree[1]]
            return any(p[0] for p in parts), set().union(*(p[1] for p in parts)), set().union(*(p[2] for p in parts))
        if kind == "sequence":
            return self._joined(self._places(t) for t in tree[1])
        _, inner, least, most = tree
        parts = [self._places(inner) for _ in range(least if most is None and least else most or 1)]
        if most is None:
            for place in parts[-1][2]:
                self.follow[place] |= parts[-1][1]
        return self._joined((empty or i >= least, first, last) for i, (empty, first, last) in enumerate(parts))

    def _joined(self, parts) -> tuple[bool, set[int], set[int]]:
        empty, first, last = True, set(), set()
        for part_empty, part_first, part_last in parts:
            for place in last:
                self.follow[place] |= part_first
            if empty:
                first = first | part_first
            last = last | part_last if part_empty else set(part_last)
            empty = empty and part_empty
        return empty, first, last


@dataclass(frozen=True)
class Automaton:
    """Transitions as one flat array: the entry at ``state + classes[byte]`` is the next state.

    States from ``accepting`` on end a match; ``ended[state]`` lists the patterns. ``dead`` is the state that nothing leaves, or -1.
    """

    classes: bytes
    table: list[int]
    start: int
    accepting: int
    dead: int
    ended: dict[int, tuple[int, ...]]


def compile_patterns(patterns: list[_Pattern], anywhere: bool) -> Automaton:
    """One minimal automaton for all ``patterns``; with ``anywhere``, a match may begin at every byte."""
    taken, follow, first, last = [], [], set(), {}
    for number, p in enumerate(patterns):
        base = len(taken)
        taken += p.bytes
        follow += [frozenset(base + x for x in after) for after in p.follow]
        first |= {base + x for x in p.first}
        last |= {base + x: number for x in p.last}
    # Bytes that every place treats alike share a class.
    kinds: dict[tuple, int] = {}
    distinct = list(dict.fromkeys(taken))
    classes = bytes(kinds.setdefault(tuple(b in d for d in distinct), len(kinds)) for b in range(256))
    place_of = {d: i for i, d in enumerate(distinct)}
    by_class = [frozenset(place for place, d in enumerate(taken) if kind[place_of[d]]) for kind in kinds]

    begin = frozenset([-1])
    states, todo, moves = {begin: 0}, [begin], []
    for state in todo:
        reach = set(first) if anywhere or state == begin else set()
        for place in state - begin:
            reach |= follow[place]
        row = []
        for allowed in by_class:
            after = frozenset(reach & allowed)
            if after not in states:
                states[after] = len(states)
                todo.append(after)
            row.append(states[after])
        moves.append(row)
    ends = [tuple(sorted({last[p] for p in state if p in last})) for state in todo]

    # States are one as long as they end the same patterns and lead to states that are one.
    moves = np.array(moves)
    names: dict[tuple, int] = {}
    same = np.array([names.setdefault(e, len(names)) for e in ends])
    while True:
        _, finer = np.unique(np.column_stack([same, same[moves]]), axis=0, return_inverse=True)
        finer = finer.reshape(-1)
        if finer.max() == same.max():
            break
        same = finer
    of = {int(group): i for i, group in enumerate(same)}  # a state of each group
    order = sorted(of, key=lambda g: (bool(ends[of[g]]), g))
    width = len(kinds)
    number = {g: i * width for i, g in enumerate(order)}
    table = [number[int(same[m])] for g in order for m in moves[of[g]]]
    plain = sum(not ends[of[g]] for g in order)
    dead = [number[g] for g in order if not ends[of[g]] and all(same[m] == g for m in moves[of[g]])]
    return Automaton(classes, table, number[int(same[0])], plain * width, dead[0] if dead else -1,
                     {number[g]: ends[of[g]] for g in order if ends[of[g]]})


class Scanner:
    """The compiled ``rules``."""

    def __init__(self, rules: tuple[Rule, ...] = RULES):
        self.kinds = [r.kind for r in rules]
        self.begins = compile_patterns([_Pattern(r.find, r.any_case, backwards=True) for r in rules], anywhere=True)
        self.finds = [compile_patterns([_Pattern(r.find, r.any_case)], anywhere=False) for r in rules]
        self.keeps = [r.keep and compile_patterns([_Pattern(r.keep, r.any_case)], anywhere=False) for r in rules]

    def spans(self, data: bytes) -> list[tuple[int, int, int]]:
        """(start, rule number, end) of every secret in ``data``, in bytes."""
        table, state, accepting = self.begins.table, self.begins.start, self.begins.accepting
        marked = []
        for back, byte in enumerate(data.translate(self.begins.classes)[::-1], 1):
            state = table[state + byte]
            if state >= accepting:
                marked.append((back, state))
        found, free = [], [0] * len(self.kinds)
        for back, state in reversed(marked):
            start = len(data) - back
            for rule in self.begins.ended[state]:
                if start >= free[rule]:
                    free[rule] = end = _match_end(self.finds[rule], data, start, len(data))
                    if not self.keeps[rule] or _match_end(self.keeps[rule], data, start, end) == end:
                        found.append((start, rule, end))
        return sorted(found)


def _match_end(automaton: Automaton, data: bytes, start: int, stop: int) -> int:
    """Where the longest match from ``start`` on ends, or -1."""
    table, classes, state, end = automaton.table, automaton.classes, automaton.start, -1
    for at in range(start, stop):
        state = table[state + classes[data[at]]]
        if state >= automaton.accepting:
            end = at + 1
        elif state == automaton.dead:
            break
    return end


SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """One row per row of ``docs``: ``doc_id`` and ``spans``, an array of (kind, start, end) by start, then by the order of ``rules``.

    Places count characters from 0, the end is exclusive. Null and empty texts hold
    no secrets; rows with null or repeated ids are answered one by one; other columns
    are not read. A text of any length is scanned whole, in time linear in its length.
    """
    scanner = Scanner(rules)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [_in_characters(scanner, text.as_py() or b"") for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, SPANS)], ["doc_id", "spans"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(
        scan, f"doc_id {id_type}, spans array<struct<kind:string,start:bigint,end:bigint>>")


def _in_characters(scanner: Scanner, data: bytes) -> list[dict]:
    found = scanner.spans(data)
    if not found:
        return []
    # Characters before a byte: all bytes that do not continue a character.
    before = None if data.isascii() else np.concatenate([[0], np.cumsum((np.frombuffer(data, np.uint8) & 0xC0) != 0x80)])
    return [{"kind": scanner.kinds[rule], "start": start if before is None else int(before[start]), "end": end if before is None else int(before[end])}
            for start, rule, end in found]

"""Repair conversations so that users and assistants take turns, at the least cost.

Each turn is kept, given to the other role or deleted, and empty turns may be put in,
until the roles read: perhaps a system turn, then pairs of user and assistant. The
cheapest edits are found by the Viterbi algorithm over the role of the last turn that
stays. Its survivors (the best edits up to here for each such role) share a tree of
backpointers. Where all of them descend from one node, the edits up to it are certain
and leave the tree, so that memory holds only what is still undecided.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COST = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
#: What a turn that breaks off costs unless it is deleted.
TRUNCATED_COST = 5
#: More than it costs to continue any survivor's way from any other one: by putting in a turn and deleting one, which may be
#: a truncated turn less to pay for. A survivor that costs more than this above the cheapest can't win or draw level.
BRIDGE_COST = COST[INSERT] + COST[DELETE]

ROLES = {"u": "user", "a": "assistant"}
#: By the role of the last turn that stays ("" at the start): which role may be given to the next turn.
GIVEN = {"": "u", "s": "u", "u": "a", "a": "u"}
ENDS = ("", "a")

BLANKS = " \t\n\v\f\r"
ADJACENT = {"su", "ua", "au"}


class _Node:
    """The edits of one turn: ``edits`` are the letters, ``turns`` the (role, text) that they leave."""

    __slots__ = ("parent", "edits", "turns", "children")

    def __init__(self, parent, edits, turns):
        self.parent, self.edits, self.turns, self.children = parent, edits, turns, []
        if parent:
            parent.children.append(self)

    def release(self):
        """Remove the node, and every ancestor that only led to it."""
        node = self
        while node.parent and not node.children:
            node.parent.children.remove(node)
            node = node.parent


class Repair:
    """The cheapest edits of one conversation, taken turn by turn.

    ``settled`` yields (edits, turns) as they become certain. Among equally cheap ways
    the one whose edit letters come first in the alphabet wins.
    """

    def __init__(self):
        self.root = _Node(None, "", [])
        # Survivors by last role, in the order of their edits: (cost, node). At the end of a turn no way's edits begin with all of
        # another's, so this order stands for comparing the whole undecided edits, and is carried on from turn to turn.
        self.survivors = {"": (0, self.root)}

    def add(self, role: str, text: str, fault: str | None) -> Iterator[tuple[str, list]]:
        options = []  # (last role, cost, rank of the survivor before, edits, turns, survivor)
        for rank, (last, (cost, node)) in enumerate(self.survivors.items()):
            options.append((last, cost + COST[DELETE], rank, DELETE, [], node))
            if fault in ("blank", "duplicate"):
                continue
            if fault == "truncated":
                cost += TRUNCATED_COST
            inserted = []
            for _ in range(3):  # at most two turns are put in before one; more would lead back to the same role
                edits = INSERT * len(inserted)
                if role[:1] == GIVEN[last] or (role[:1] == "s" and last == ""):
                    options.append((role[:1], cost, rank, edits + KEEP, [*inserted, (role, text)], node))
                given = GIVEN[last]
                options.append((given, cost + COST[REROLE], rank, edits + REROLE, [*inserted, (ROLES[given], text)], node))
                inserted.append((ROLES[given], ""))
                last, cost = given, cost + COST[INSERT]
        best = {}
        for option in sorted(options, key=lambda o: o[1:4]):
            best.setdefault(option[0], option)
        limit = min(o[1] for o in best.values()) + BRIDGE_COST
        chosen = sorted((o for o in best.values() if o[1] <= limit), key=lambda o: o[2:4])
        before = [node for _, node in self.survivors.values()]
        if len(before) == 1:
            yield from self._settle(before)
        if all(o[3] == DELETE for o in chosen) and len(chosen) == len(before) > 1:
            # All ways delete this turn: one more letter for each, but no new node.
            for _, node in self.survivors.values():
                node.edits += DELETE
            self.survivors = {o[0]: (o[1], o[5]) for o in chosen}
            return
        self.survivors = {o[0]: (o[1], _Node(o[5], o[3], o[4])) for o in chosen}
        for node in before:
            node.release()
        yield from self._settle([node for _, node in self.survivors.values()])

    def _settle(self, survivors: list[_Node]) -> Iterator[tuple[str, list]]:
        """Hand out the edits that all survivors share."""
        while True:
            if self.root.edits:
                yield self.root.edits, self.root.turns
                self.root.edits, self.root.turns = "", []
            if len(self.root.children) != 1 or self.root in survivors:
                return
            self.root = self.root.children[0]
            self.root.parent = None

    def finish(self) -> Iterator[tuple[str, list]]:
        """The rest of the edits; sets ``cost``."""
        ways = []
        for rank, (last, (cost, node)) in enumerate(self.survivors.items()):
            added = []
            while last not in ENDS:
                last = GIVEN[last]
                added.append((ROLES[last], ""))
            ways.append((cost + COST[INSERT] * len(added), rank, added, node))
        self.cost, _, added, node = min(ways, key=lambda w: w[:2])
        path = []
        while node:
            path.append((node.edits, node.turns))
            node = node.parent
        yield from reversed(path)
        yield INSERT * len(added), added


def _fault(text: str, seen: bool) -> str | None:
    """The first fault of a turn: blank, duplicate (its role and text stood before) or truncated (no stop at the end)."""
    text = text.rstrip(BLANKS)
    return "blank" if not text else "duplicate" if seen else None if text[-1] in ".!?" else "truncated"


def _in_order(conversations: DataFrame) -> DataFrame:
    """Turns with their conversation's others in one partition, in order, and whether role and text stood before.

    Both the search for earlier copies and the final order use the one shuffle, and sort on disk where memory is short.
    """
    turns = conversations.select(F.col("conv_id").cast("string"), F.col("turn").cast("long"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    same = Window.partitionBy("conv_id", "role", "text").orderBy(F.col("turn").asc_nulls_first())
    return (turns.repartition("conv_id").withColumn("seen", F.row_number().over(same) > 1)
            .sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "role", "text", "seen"))


def _conversations(batches: Iterator[pa.RecordBatch]):
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    return groupby(rows, key=lambda row: row[0])


def _in_batches(rows: Iterator[tuple], schema: pa.Schema, size: int) -> Iterator[pa.RecordBatch]:
    while chunk := list(islice(rows, size)):
        yield pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(zip(*chunk), schema)], schema=schema)


def repaired_turns(conversations: DataFrame) -> DataFrame:
    """The turns of all repaired conversations: ``conv_id``, ``position`` from 0, ``role`` and ``text``.

    See ``repair_report`` for what null and repeated values mean. Conversations of which nothing stays have no rows.
    """
    schema = pa.schema([("conv_id", pa.string()), ("position", pa.int64()), ("role", pa.string()), ("text", pa.string())])

    def rows(batches):
        for conv_id, turns in _conversations(batches):
            position = 0
            for _, kept in _edits(Repair(), turns):
                for role, text in kept:
                    yield conv_id, position, role, text
                    position += 1

    out = _in_order(conversations).mapInArrow(lambda batches: _in_batches(rows(batches), schema, size=4096),
                                              "conv_id string, position bigint, role string, text string")
    return out.withColumn("conv_id", F.col("conv_id").cast(conversations.schema["conv_id"].dataType))


def _edits(repair: Repair, turns) -> Iterator[tuple[str, list]]:
    for _, _, role, text, seen in turns:
        yield from repair.add(role, text, _fault(text, seen))
    yield from repair.finish()


COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")


def repair_report(conversations: DataFrame) -> DataFrame:
    """One row per conversation: its faults, the cheapest edits that repair it, and a checksum of the result.

    ``conversations`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are not read. Turns are read in the
    order of ``turn`` (nulls first), then role and text. ``gaps`` counts turn numbers that are missing between the lowest
    and the highest; ``blank``, ``duplicate`` and ``truncated`` count turns by their first fault; ``illegal`` counts
    neighbours whose roles may not follow each other. ``audit`` has a letter per edit: keep, rerole, delete, insert;
    ``repaired_sha256`` is over the repaired turns as ``role:text`` lines. A null text is blank, and a null or unknown role
    fits nowhere, so such a turn is deleted or given a role. Rows with a null ``conv_id`` make up one conversation.

    One conversation is read as a stream by one task, because its checksum covers it from start to end; the task keeps
    no more of it than the edits that are undecided and the audit letters.
    """
    schema = pa.schema([("conv_id", pa.string()), *((name, pa.int64()) for name in COUNTS), ("audit", pa.string()), ("repaired_sha256", pa.string())])

    def rows(batches):
        for conv_id, turns in _conversations(batches):
            yield conv_id, *_report(turns)

    out = _in_order(conversations).mapInArrow(lambda batches: _in_batches(rows(batches), schema, size=256),
                                              f"conv_id string, {', '.join(f'{name} bigint' for name in COUNTS)}, audit string, repaired_sha256 string")
    return out.withColumn("conv_id", F.col("conv_id").cast(conversations.schema["conv_id"].dataType))


def _report(turns) -> tuple:
    faults = {"blank": 0, "duplicate": 0, "truncated": 0, None: 0}
    lowest = highest = None
    distinct = illegal = 0
    before = None
    repair, audit, digest, separator = Repair(), [], hashlib.sha256(), ""

    def settle(edits):
        nonlocal separator
        for letters, kept in edits:
            audit.append(letters)
            for role, text in kept:
                digest.update(f"{separator}{role}:{text}".encode())
                separator = "\n"

    for _, turn, role, text, seen in turns:
        if turn is not None and turn != highest:
            lowest, highest, distinct = turn if lowest is None else lowest, turn, distinct + 1
        if before is not None and before + role[:1] not in ADJACENT:
            illegal += 1
        before = role[:1]
        fault = _fault(text, seen)
        faults[fault] += 1
        settle(repair.add(role, text, fault))
    settle(repair.finish())
    gaps = highest - lowest + 1 - distinct if distinct else 0
    return gaps, faults["blank"], faults["duplicate"], faults["truncated"], illegal, repair.cost, "".join(audit), digest.hexdigest()


"""Conversation repair against a search of all ways to edit; all chat turns here are made up for the tests."""

import hashlib
import random
import re

import pytest

from farebox.llm.conversation_repair import COUNTS, repair_report, repaired_turns

NEXT = {"": "u", "s": "u", "u": "a", "a": "u"}
NAMES = {"u": "user", "a": "assistant"}


def fault(turn, before):
    text = re.sub(r"[\x20\x09-\x0D]+$", "", turn[1])
    return "blank" if not text else "duplicate" if turn in before else None if text[-1] in ".!?" else "truncated"


def plain_repair(turns):
    """(cost, letters, repaired turns) of the best of all edits worth a look: those within 20 of the cheapest."""
    ways = [("", 0, "", ())]
    for i, (role, text) in enumerate(turns):
        found, flaw = [], fault((role, text), turns[:i])
        for way in ways:
            starts = [way]
            for _ in range(2):
                last, cost, letters, kept = starts[-1]
                starts.append((NEXT[last], cost + 5, letters + "I", (*kept, (NAMES[NEXT[last]], ""))))
            for last, cost, letters, kept in starts:
                found.append((last, cost + 2, letters + "D", kept))
                if flaw in ("blank", "duplicate"):
                    continue
                cost += 5 * (flaw == "truncated")
                if role[:1] == NEXT[last] or (role[:1] == "s" and last == ""):
                    found.append((role[:1], cost, letters + "K", (*kept, (role, text))))
                found.append((NEXT[last], cost + 1, letters + "R", (*kept, (NAMES[NEXT[last]], text))))
        limit = min(way[1] for way in found) + 20
        ways = [way for way in found if way[1] <= limit]
    ended = []
    for last, cost, letters, kept in ways:
        while last not in ("", "a"):
            last, cost, letters, kept = NEXT[last], cost + 5, letters + "I", (*kept, (NAMES[NEXT[last]], ""))
        ended.append((cost, letters, kept))
    return min(ended)


@pytest.fixture(scope="module")
def conversations(spark):
    rng, rows = random.Random(3), []
    for conv in range(400):
        for turn in range(rng.randrange(1, 7)):
            rows.append((conv, turn * rng.choice([1, 1, 2]), rng.choice(["user", "assistant", "user", "assistant", "system", "tool", None]),
                         rng.choice(["", None, "a.", "b. ", "c", "d!", "e", "f?"]), "clash"))
    rows += [(None, None, "user", "q?", None), (None, 3, "assistant", "r.", None), (1000, None, None, None, None)]
    # One long conversation whose turns all break off, and one that only repeats itself.
    rows += [(1001, t, ("user", "assistant")[t % 2], f"turn {t}", None) for t in range(3000)]
    rows += [(1002, t, "user", "again.", None) for t in range(3000)]
    return spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, seen string")


def test_repair_is_the_cheapest(conversations):
    groups = {}
    for r in conversations.collect():
        groups.setdefault(r.conv_id, []).append((r.turn if r.turn is not None else -1, r.role or "", r.text or ""))
    report = {r.conv_id: r for r in repair_report(conversations).collect()}
    kept = {}
    for r in sorted(repaired_turns(conversations).collect(), key=lambda r: r.position):
        kept.setdefault(r.conv_id, []).append((r.role, r.text))
    assert report.keys() == groups.keys()
    for conv, rows in groups.items():
        rows.sort()
        turns, r = [row[1:] for row in rows], report[conv]
        faults = [fault(t, turns[:i]) for i, t in enumerate(turns)] if len(turns) < 100 else None
        if faults:
            cost, letters, repaired = plain_repair(turns)
            assert (r.cost, r.audit, tuple(kept.get(conv, []))) == (cost, letters, repaired)
            assert [r.blank, r.duplicate, r.truncated] == [faults.count(f) for f in ("blank", "duplicate", "truncated")]
        numbers = {row[0] for row in rows if row[0] >= 0}
        assert r.gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        assert r.illegal == sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
        assert r.repaired_sha256 == hashlib.sha256("\n".join(f"{a}:{b}" for a, b in kept.get(conv, [])).encode()).hexdigest()
        assert re.fullmatch("(s?(ua)+)?", "".join(role[0] for role, _ in kept.get(conv, [])))
    assert report[1001].audit == "D" * 3000 and report[1001].cost == 6000
    assert report[1002].audit == "D" * 3000


def test_no_conversations(conversations):
    assert repair_report(conversations.limit(0)).count() == 0 == repaired_turns(conversations.limit(0)).count()
    assert set(COUNTS) < set(repair_report(conversations).columns)

"""Conversation repair against a plain shortest-path search. All turns are made up for the tests."""

from __future__ import annotations

import heapq
import random
from collections import defaultdict
from hashlib import sha256

import pytest

from mistgrid.llm import conversation_repair as repair

SCHEMA = "conv_id int, turn int, role string, text string, copies int, `order` int"
STEPS = {("", "s"), ("", "u"), ("s", "u"), ("u", "a"), ("a", "u")}


def cheapest(rows):
    """Cost, letters and hash of the repaired lines by Dijkstra's algorithm, and the fault of each row."""
    faults, seen = [], set()
    for _, role, text in rows:
        visible = text.strip(repair.SPACES)
        faults.append("blank" if not visible else "duplicate" if (role, text) in seen else "truncated" if visible[-1] not in ".!?" else None)
        seen.add((role, text))
    heap, done = [(0, "", 0, "", ())], set()
    while True:
        cost, letters, at, last, lines = heapq.heappop(heap)
        if at == len(rows) and last in ("", "a"):
            return cost, letters, sha256("\n".join(lines).encode()).hexdigest(), faults
        if (at, last) in done:
            continue
        done.add((at, last))
        for name in ("user", "assistant"):
            if (last, name[0]) in STEPS:
                heapq.heappush(heap, (cost + 3, letters + "I", at, name[0], (*lines, name + ":")))
        if at < len(rows):
            _, role, text = rows[at]
            heapq.heappush(heap, (cost + 4, letters + "D", at + 1, last, lines))
            if faults[at] in (None, "truncated"):
                extra = 3 * (faults[at] == "truncated")
                for price, letter, name in ((0, "K", role), (3, "R", "user"), (3, "R", "assistant")):
                    if (last, name[:1]) in STEPS:
                        heapq.heappush(heap, (cost + price + extra, letters + letter, at + 1, name[:1], (*lines, f"{name}:{text}")))


def expected(turns):
    by_conv = defaultdict(list)
    for conv, turn, role, text, *_ in turns:
        by_conv[conv].append((turn, role or "", text or ""))
    for conv, rows in by_conv.items():
        rows.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
        cost, letters, digest, faults = cheapest(rows)
        numbers = {turn for turn, *_ in rows if turn is not None}
        gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
        illegal = sum(a[1][:1] + b[1][:1] not in repair.SOUND_PAIRS for a, b in zip(rows, rows[1:]))
        yield conv, gaps, *map(faults.count, ("blank", "duplicate", "truncated")), illegal, cost, letters, digest


@pytest.mark.parametrize("chunk_bits", [16, 1])
def test_equals_a_shortest_path_search(spark, monkeypatch, chunk_bits):
    """Also in chunks of two turns, where costs and roles must pass from chunk to chunk."""
    monkeypatch.setattr(repair, "CHUNK_BITS", chunk_bits)
    draw = random.Random(7)
    texts = ["Yes.", "No!", "Why?", "", " \t", None, "It stops", "Well. ", *(f"Line {k}." for k in range(12))]
    turns = [(conv or None, draw.choice([None, *range(9)]), draw.choice(["system", "user", "user", "assistant", "assistant", "tool", None]), draw.choice(texts), 9, 9)
             for conv in range(40) for _ in range(draw.randint(1, 12))]
    turns += [(77, k, "user", f"Question {k}?", 9, 9) for k in range(30)] + [(78, k, "user", "Again?", 9, 9) for k in range(30)] + [(79, 1, "user", "Same.", 9, 9)] * 20
    found = repair.RepairedConversations(spark.createDataFrame(turns, SCHEMA)).report()
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, expected(turns)))


def test_repaired_turns_alternate(spark):
    turns = [(1, 1, "user", "Hello.", 0, 0), (1, 2, "user", "Are you there?", 0, 0), (1, 3, "assistant", "Yes.", 0, 0), (1, 4, "user", "Good.", 0, 0)]
    rows = repair.RepairedConversations(spark.createDataFrame(turns, SCHEMA)).turns().orderBy("order", "step").collect()
    assert [(r["role"], r["text"]) for r in rows] == [("user", "Hello."), ("assistant", ""), ("user", "Are you there?"), ("assistant", "Yes."), ("user", "Good."), ("assistant", "")]


def test_no_turns(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert repair.RepairedConversations(none).report().count() == 0
    row = repair.RepairedConversations(none).report(spark.createDataFrame([(5,)], "conv_id int")).first()
    assert tuple(row) == (5, 0, 0, 0, 0, 0, 0, "", sha256().hexdigest())

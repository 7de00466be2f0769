"""Conversation repair against a search over all edits, on made-up chat turns."""

from __future__ import annotations

import hashlib
import heapq
import random

import numpy as np
import pytest

from tidepool.llm import conversations

SPACES = " \t\n\v\f\r"
FOLLOWS = {"": "u", "s": "u", "u": "a", "a": "u"}
NAMES = {"u": "user", "a": "assistant"}


def best_edits(turns: list[tuple[str, bool, bool]]) -> tuple[int, str]:
    """The cheapest and then least audit of turns (initial, whether it must go, whether it is truncated), by trying all."""
    heap, seen = [(0, "", 0, "")], set()
    while True:
        cost, audit, at, last = heapq.heappop(heap)
        if (at, last) in seen:
            continue
        seen.add((at, last))
        if at == len(turns) and last in ("", "a"):
            return cost, audit
        then = FOLLOWS[last]
        heapq.heappush(heap, (cost + 2, audit + "I", at, then))
        if at < len(turns):
            initial, must_go, truncated = turns[at]
            heapq.heappush(heap, (cost + 3, audit + "D", at + 1, last))
            if not must_go:
                heapq.heappush(heap, (cost + 2 + truncated, audit + "R", at + 1, then))
                if initial == then or (initial == "s" and last == ""):
                    heapq.heappush(heap, (cost + truncated, audit + "K", at + 1, initial))


def expected(rows: list[tuple]) -> tuple:
    """The repair of one conversation from its rows (turn, role, text)."""
    rows = sorted(((t, r or "", x or "") for t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1].encode(), r[2].encode()))
    known, seen, turns, counts = {t for t, _, _ in rows if t is not None}, set(), [], dict.fromkeys(("blank", "duplicate", "truncated"), 0)
    for _, role, text in rows:
        shown = text.rstrip(SPACES)
        fault = "blank" if not shown else "duplicate" if (role, text) in seen else "truncated" if shown[-1] not in ".!?" else None
        seen.add((role, text))
        if fault:
            counts[fault] += 1
        turns.append((role[:1], fault in ("blank", "duplicate"), fault == "truncated"))
    illegal = sum(a[0] + b[0] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    cost, audit = best_edits(turns)
    lines, last, at = [], "", 0
    for edit in audit:
        role, text = rows[at][1:] if edit != "I" else ("", "")
        at += edit != "I"
        if edit != "D":
            last = role[0] if edit == "K" else FOLLOWS[last]
            lines.append(f"{role if edit == 'K' else NAMES[last]}:{text}")
    gaps = max(known) - min(known) + 1 - len(known) if known else 0
    return gaps, *counts.values(), illegal, cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest()


def compare(spark, rows: list[tuple]) -> None:
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r[0]: tuple(r)[1:] for r in conversations.repair(turns).collect()}
    want = {c: expected([r[1:] for r in rows if r[0] == c]) for c in {r[0] for r in rows}}
    assert got == want


ROLES = ["user", "assistant", "user", "assistant", "system", "tool", "", None]
TEXTS = ["Yes.", "No!", "Why?", "Well", "and so on", "", " \n", None, "Fine. \t", "Ü…", "Straße."]


@pytest.mark.parametrize("block", [1 << 16, 5])
def test_repair_equals_a_search_over_all_edits(spark, monkeypatch, block):
    monkeypatch.setattr(conversations, "BLOCK", block)
    luck = random.Random(block)
    rows = [(c, luck.choice([t, t, t + 1, None]), luck.choice(ROLES), luck.choice(TEXTS)) for c in range(60) for t in range(luck.randrange(1, 12))]
    compare(spark, rows + rows[:40] + [(None, 1, "user", "Hi."), (None, 2, "user", "Hi.")])


def test_long_conversation_and_long_text(spark):
    compare(spark, [(1, t, ("user", "assistant")[t % 2], f"Turn {t}.") for t in range(3000)] + [(2, 0, "user", "word " * 200_000), (2, 1, "assistant", "x" * 40)])


def test_blocks_give_the_same_edits(monkeypatch):
    luck = np.random.default_rng(3)
    symbols = np.append(luck.integers(0, 17, 3000), 16)
    whole = conversations.cheapest_edits(symbols)
    monkeypatch.setattr(conversations, "BLOCK", 11)
    parts = conversations.cheapest_edits(symbols)
    assert whole[0] == parts[0] and (whole[1] == parts[1]).all()


def test_no_rows(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string, audit string")
    assert conversations.repair(turns).collect() == []

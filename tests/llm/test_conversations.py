from __future__ import annotations

import hashlib
import random
from functools import lru_cache

import pytest

from ripple.llm import conversations

WHITE = " \t\n\x0b\f\r"


def plain_repair(turns: list[tuple]) -> tuple:
    """The report on one conversation, its audit found from the last turn to the first by comparing whole strings."""
    turns = sorted(((n, r or " ", " " if t is None else t) for n, r, t in turns), key=lambda x: (x[0] is not None, x[0] or 0, *x[1:]))
    faults, seen = [], []
    for _, role, text in turns:
        core = text.strip(WHITE)
        faults.append("blank" if not core else "duplicate" if (role, text) in seen else "truncated" if core[-1] not in ".!?" else "")
        seen.append((role, text))

    @lru_cache(None)
    def best(at: int, end: str, inserts: int = 0) -> tuple[int, str]:
        ways = [(0, "")] if at == len(turns) and end in ("", "a") else []
        role = "a" if end == "u" else "u"
        if inserts < 3:
            cost, rest = best(at, role, inserts + 1)
            ways.append((cost + 2, "I" + rest))
        if at < len(turns):
            cost, rest = best(at + 1, end)
            ways.append((cost + 3, "D" + rest))
            if faults[at] in ("", "truncated"):
                more, own = int(faults[at] == "truncated"), turns[at][1][0]
                cost, rest = best(at + 1, role)
                ways.append((cost + 2 + more, "R" + rest))
                if own == role or (own == "s" and end == ""):
                    cost, rest = best(at + 1, own)
                    ways.append((cost + more, "K" + rest))
        return min(ways, default=(10**9, ""))

    cost, audit = best(0, "")
    left, lines = list(turns), []
    for letter in audit:
        _, role, text = (None, "", "") if letter == "I" else left.pop(0)
        if letter in "RI":
            role = "assistant" if lines and lines[-1].startswith("user:") else "user"
        if letter != "D":
            lines.append(f"{role}:{text}")
    numbers = [n for n, _, _ in turns if n is not None]
    initials = [role[0] for _, role, _ in turns]
    return (
        max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0,
        *(faults.count(fault) for fault in ("blank", "duplicate", "truncated")),
        sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
        cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest(),
    )


def made_up(chance: random.Random, length: int) -> list[tuple]:
    """Turns of a made-up conversation with every fault."""
    texts = ["Yes.", "No!", "cut of", "", " \n", None, "Why?  ", "naïve…", "ends with space.\x0b"]
    roles = ["user", "assistant"] * 4 + ["system", None, "tool"]
    return [
        (chance.choice([None, *range(length + 2)]), chance.choice(roles), chance.choice([*texts, f"Own {i}.", f"And {i}."]))
        for i in range(length)
    ]


@pytest.mark.parametrize("block", [20_000, 7])
def test_repairs_equal_a_plain_search(spark, monkeypatch, block):
    monkeypatch.setattr(conversations, "TURNS_PER_BLOCK", block)
    chance = random.Random(11)
    own = {i: made_up(chance, chance.randrange(1, 14) if i % 20 else 60) for i in range(200)} | {None: [(1, "user", "No id.")]}
    rows = [(conv_id, *turn, "own") for conv_id, turns in own.items() for turn in turns]
    chance.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, block string")
    found = {r[0]: tuple(r[1:]) for r in conversations.digested(conversations.repair(turns)).collect()}
    assert found == {conv_id: plain_repair(turns) for conv_id, turns in own.items()}
    assert conversations.repair(turns.limit(0)).count() == 0


def test_equal_hashes_of_different_letters_are_told_apart(monkeypatch):
    monkeypatch.setattr(conversations, "PRIME", 3)
    chance = random.Random(12)
    for _ in range(300):
        turns = [(chance.choice("usa "), chance.choice(["", "", "", "truncated", "blank"])) for _ in range(chance.randrange(12))]
        rows = [(i, r, {"": f"{i}.", "truncated": f"{i}", "blank": ""}[fault]) for i, (r, fault) in enumerate(turns)]
        found = conversations.audits(turns)
        assert min(found[end] for end in ("", "a") if end in found) == plain_repair(rows)[5:7]


def test_long_conversations_take_linear_time():
    turns = [("u", "")] * 30_000
    cost, audit = conversations.audits(turns)["a"]
    assert cost == 2 * 15_000 and len(audit) == 30_000

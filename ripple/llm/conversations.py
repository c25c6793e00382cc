"""Repairing conversations whose turns are missing, empty, repeated or out of turn.

A repaired conversation may start with a system turn and then has user and
assistant turns in alternation, a user turn first and an assistant turn last;
or it is empty.  Each turn is kept (K), given the other role (R) or deleted (D),
and empty turns can be inserted anywhere (I).  The audit, the letters of the
edits in order, is the cheapest; of equally cheap ones the first in ASCII order.

Audits are found turn by turn: for each role that the repaired turns so far can
end in, the best audit that leads there is kept.  Audits share what they have in
common: each is a node that links to the same letters without the last one, and
also to its ancestors 2, 4, 8... letters back.  Two equally cheap audits are
compared by searching for their longest common beginning with these links and
with rolling hashes of all letters up to a node.  Equal hashes are checked
letter by letter, which ends where both audits come to the same node.

A conversation is repaired by one task, unless it has very many turns.  Such a
conversation is cut into blocks.  A block's best audits are found for every role
that can come before it, and the blocks are then joined.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ripple.llm.corpus import staged

#: Turns of a block.  A conversation with more than this, and more than ``HOT_SHARE`` of all turns, is cut;
#: so there are fewer such conversations than the inverse of that share.
TURNS_PER_BLOCK = 20_000
HOT_SHARE = 1e-5
WHITE = " \t\n\x0b\f\r"
ROLES = {"u": "user", "a": "assistant"}
#: The role that an inserted or changed turn takes after each last initial; "" is the start.
NEXT = {"": "u", "s": "u", "u": "a", "a": "u"}
#: Last initials after which a turn can be kept, by its own initial.
AFTER = {"s": ("",), "u": ("", "s", "a"), "a": ("u",)}
RIGHT = {"su", "ua", "au"}
CHANGE, DELETE, INSERT, CUT_OFF = 2, 3, 2, 1
BASE, PRIME = 911_382_323, (1 << 61) - 1


class Edit:
    """The last letter of an audit, linked to what comes before it."""

    __slots__ = ("letter", "length", "hash", "back")

    def __init__(self, letter: str = "", before: Edit | None = None):
        self.letter, self.length, self.hash, self.back = letter, 0, 0, []
        if before is not None:
            self.length = before.length + 1
            self.hash = (before.hash * BASE + ord(letter)) % PRIME
            self.back.append(before)
            while len(self.back[-1].back) >= len(self.back):  # back[k] is 2**k letters before
                self.back.append(self.back[-1].back[len(self.back) - 1])

    def spelled(self) -> str:
        letters, edit = [], self
        while edit.back:
            letters.append(edit.letter)
            edit = edit.back[0]
        return "".join(reversed(letters))


def same(a: Edit, b: Edit) -> bool:
    """Whether two audits of one length have the same letters."""
    if a is not b and a.hash != b.hash:
        return False
    while a is not b and a.letter == b.letter:
        a, b = a.back[0], b.back[0]
    return a is b


def comes_first(a: Edit, b: Edit) -> bool:
    """Whether the letters of ``a`` are before those of ``b`` in ASCII order."""
    x, y = a, b
    for longer, other in ((a, b), (b, a)):
        edit = longer
        while edit.length > other.length:
            edit = edit.back[(edit.length - other.length).bit_length() - 1]
        x, y = (edit, y) if longer is a else (x, edit)
    if same(x, y):
        return a.length < b.length
    for k in reversed(range(len(x.back))):
        if k < len(x.back) and not same(x.back[k], y.back[k]):
            x, y = x.back[k], y.back[k]
    return x.letter < y.letter


Best = dict[str, tuple[int, Edit]]


def _offer(best: Best, end: str, cost: int, letter: str, before: Edit) -> None:
    known = best.get(end)
    if known is None or cost <= known[0]:
        edit = Edit(letter, before)
        if known is None or cost < known[0] or comes_first(edit, known[1]):
            best[end] = cost, edit


def _with_inserts(best: Best) -> Best:
    """Also the audits that go on by inserting turns."""
    left, done = dict(best), {}
    while left:
        end = min(left, key=lambda e: left[e][0])
        cost, edit = done[end] = left.pop(end)
        if NEXT[end] not in done:
            _offer(left, NEXT[end], cost + INSERT, "I", edit)
    return done


def audits(turns: Iterable[tuple[str, str]], start: str = "") -> dict[str, tuple[int, str]]:
    """Cost and letters of the best audit for each last initial.

    ``turns`` are initials and faults ("", "blank", "duplicate" or "truncated");
    ``start`` is the last initial of what was repaired before them.
    """
    best = _with_inserts({start: (0, Edit())})
    for initial, fault in turns:
        found: Best = {}
        for end, (cost, edit) in best.items():
            _offer(found, end, cost + DELETE, "D", edit)
            if fault in ("", "truncated"):
                kept = cost + CUT_OFF * (fault == "truncated")
                if end in AFTER.get(initial, ()):
                    _offer(found, initial, kept, "K", edit)
                _offer(found, NEXT[end], kept + CHANGE, "R", edit)
        best = _with_inserts(found)
    return {end: (cost, edit.spelled()) for end, (cost, edit) in best.items()}


def repaired(audit: str, turns: Iterable[tuple[str, str]], end: str = "") -> Iterator[tuple[str, str]]:
    """The roles and texts that ``audit`` makes of ``turns`` after the last initial ``end``."""
    left = iter(turns)
    for letter in audit:
        role, text = ("", "") if letter == "I" else next(left)
        if letter != "D":
            role = role if letter == "K" else ROLES[NEXT[end]]
            end = role[:1]
            yield role, text


def fault_of(ending: str, repeated: bool) -> str:
    """A turn's first fault; ``ending`` is its last character that is not white space."""
    return "blank" if not ending else "duplicate" if repeated else "" if ending in ".!?" else "truncated"


def summary(turns: list[tuple[int | None, str, str]], starts: Iterable[str]) -> dict:
    """What joining needs to know of a block: its ``turns`` are number, initial and fault, in order."""
    numbers = [number for number, _, _ in turns if number is not None]
    initials, faults = [initial for _, initial, _ in turns], [fault for *_, fault in turns]
    return {
        "numbers": [numbers[0], numbers[-1], len(set(numbers))] if numbers else None,
        "initials": [initials[0], initials[-1]],
        "faults": {fault: faults.count(fault) for fault in ("blank", "duplicate", "truncated")},
        "illegal": sum(a + b not in RIGHT for a, b in zip(initials, initials[1:])),
        "audits": {start: audits(zip(initials, faults), start) for start in starts},
    }


def joined(blocks: list[dict]) -> tuple[dict, list[tuple[str, str]]]:
    """The report on a whole conversation, and each block's last initial before it and audit."""
    numbers = [block["numbers"] for block in blocks if block["numbers"]]
    distinct = sum(n for *_, n in numbers) - sum(a[1] == b[0] for a, b in zip(numbers, numbers[1:]))
    best: dict[str, tuple[int, list]] = {"": (0, [])}
    for block in blocks:
        found: dict[str, tuple[int, list]] = {}
        for start, (cost, path) in best.items():
            for end, (more, audit) in block["audits"][start].items():
                own = cost + more, [*path, (start, audit)]
                if end not in found or _before(own, found[end]):
                    found[end] = own
        best = found
    cost, path = best[""]  # all turns deleted
    if "a" in best and _before(best["a"], best[""]):
        cost, path = best["a"]
    return {
        "gaps": numbers[-1][1] - numbers[0][0] + 1 - distinct if numbers else 0,
        **{fault: sum(block["faults"][fault] for block in blocks) for fault in ("blank", "duplicate", "truncated")},
        "illegal": sum(block["illegal"] for block in blocks)
        + sum(a["initials"][1] + b["initials"][0] not in RIGHT for a, b in zip(blocks, blocks[1:])),
        "cost": cost,
    }, path


def _before(a: tuple[int, list], b: tuple[int, list]) -> bool:
    if a[0] != b[0]:
        return a[0] < b[0]
    at = next((i for i, (x, y) in enumerate(zip(a[1], b[1])) if x != y), len(a[1]))
    return "".join(audit for _, audit in a[1][at:]) < "".join(audit for _, audit in b[1][at:])


REPORT = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
SCHEMA = (
    "conv_id long, block long, blocks long, " + ", ".join(f"{name} long" for name in REPORT)
    + ", audit string, turns array<struct<role: string, text: string>>"
)


def _prepared(turns: DataFrame) -> DataFrame:
    """Roles and texts without nulls, and ``ending``: a text's last character that is not white space."""
    text = F.coalesce("text", F.lit(" "))
    return turns.select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.coalesce("role", F.lit(" ")).alias("role"),
        text.alias("text"), F.right(F.rtrim(text, F.lit(WHITE)), F.lit(1)).alias("ending"),
    )


def _in_order() -> list[Column]:
    return [F.col("conv_id"), F.col("turn").asc_nulls_first(), F.col("role"), F.col("text")]


def _record(rows: list[tuple]) -> pa.RecordBatch:
    schema = pa.schema(
        [(name, pa.int64()) for name in ["conv_id", "block", "blocks", *REPORT]]
        + [("audit", pa.string()), ("turns", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])))]
    )
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)


def _by_one_task(turns: DataFrame) -> DataFrame:
    """Repair each conversation by itself; its turns are read in order."""

    def repair_one(conv_id: int | None, rows: list[tuple]) -> tuple:
        seen, flagged = set(), []
        for number, role, text, ending in rows:
            flagged.append((number, role[:1], fault_of(ending, (role, text) in seen)))
            seen.add((role, text))
        report, [(_, audit)] = joined([summary(flagged, [""])])
        kept = repaired(audit, ((role, text) for _, role, text, _ in rows))
        return conv_id, 0, 1, *report.values(), audit, [{"role": role, "text": text} for role, text in kept]

    def repair_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, rows = None, []
        for batch in batches:
            done = []
            for conv_id, *turn in zip(*(column.to_pylist() for column in batch.columns)):
                if rows and conv_id != own:
                    done.append(repair_one(own, rows))
                    rows = []
                own = conv_id
                rows.append(tuple(turn))
            if done:
                yield _record(done)
        if rows:
            yield _record([repair_one(own, rows)])

    return turns.repartition("conv_id").sortWithinPartitions(*_in_order()).mapInArrow(repair_all, SCHEMA)


def _by_blocks(turns: DataFrame, total: int) -> DataFrame:
    """Repair conversations of very many turns; each comes back as one row for each block."""
    ordered = turns.repartitionByRange(max(1, -(-total // TURNS_PER_BLOCK)), *_in_order())
    ordered = ordered.sortWithinPartitions(*_in_order()).withColumn("place", F.monotonically_increasing_id())
    ordered = staged(ordered.withColumn("block", F.spark_partition_id().cast("long")), "ordered-turns")
    first = ordered.groupBy("conv_id", "role", F.sha2("text", 256)).agg(F.min("place").alias("place"))
    flagged = ordered.drop("text").join(first.select("place", F.lit(True).alias("first")), "place", "left")

    def summarise(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("place")
        numbers = [None if pd.isna(number) else int(number) for number in rows["turn"]]
        faults = [fault_of(ending, first is not True) for ending, first in zip(rows["ending"], rows["first"])]
        found = summary(list(zip(numbers, rows["role"].str[:1], faults)), NEXT)
        return pd.DataFrame({"conv_id": [key[0]], "block": [key[1]], "summary": [json.dumps(found)]})

    def join(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("block")
        report, path = joined([json.loads(found) for found in rows["summary"]])
        starts, letters = zip(*path)
        return rows[["conv_id", "block"]].assign(blocks=len(rows), **report, start=starts, audit=letters)

    def edit(key: tuple, rows: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        rows, plan = rows.sort_values("place"), found.iloc[0]
        kept = repaired(plan["audit"], zip(rows["role"], rows["text"]), plan["start"])
        return found.drop(columns="start").assign(turns=[[{"role": role, "text": text} for role, text in kept]])

    summaries = flagged.groupBy("conv_id", "block").applyInPandas(summarise, "conv_id long, block long, summary string")
    report = ", ".join(f"{name} long" for name in REPORT)
    plans = summaries.groupBy("conv_id").applyInPandas(
        join, f"conv_id long, block long, blocks long, {report}, start string, audit string"
    )
    rows = ordered.select("conv_id", "block", "place", "role", "text")
    return rows.groupBy("conv_id", "block").cogroup(plans.groupBy("conv_id", "block")).applyInPandas(edit, SCHEMA)


def repair(turns: DataFrame) -> DataFrame:
    """Repair the conversations in ``turns`` (``conv_id, turn, role, text``).

    Turns are taken by number, those without one first; turns with the same number by role and
    text.  Null roles and texts count as one space.  A turn's first fault
    counts: blank, duplicate (role and text as in an earlier turn) or truncated
    (no full stop, exclamation or question mark at the end).

    Returns one row for each conversation: its number of missing turn numbers
    (``gaps``), of each fault and of neighbours whose roles don't alternate
    (``illegal``), the ``cost`` and ``audit`` of its repair, and the repaired
    ``turns``.  A conversation of very many turns has a row for each of its
    ``blocks``, numbered in order by ``block``, with the same figures and its part of the
    audit and of the turns.
    """
    turns = _prepared(turns)
    sizes = staged(turns.groupBy("conv_id").agg(F.count(F.lit(1)).alias("n")), "conversation-sizes")
    total = sizes.agg(F.sum("n")).first()[0] or 0
    large = sizes.where(F.col("n") > max(TURNS_PER_BLOCK, total * HOT_SHARE))
    count = large.agg(F.sum("n")).first()[0]
    if not count:
        return _by_one_task(turns)
    large = F.broadcast(large.select(F.col("conv_id").alias("_large")))  # fewer than 1 / HOT_SHARE rows
    is_large = F.col("conv_id").eqNullSafe(F.col("_large"))
    return _by_one_task(turns.join(large, is_large, "left_anti")).union(
        _by_blocks(turns.join(large, is_large, "left_semi"), count)
    )


def digested(found: DataFrame) -> DataFrame:
    """Rows of :func:`repair` with the whole ``audit`` and ``repaired_sha256`` in place of ``turns`` and blocks.

    The digest is that of the repaired turns as lines ``role:text``.
    """
    lines = F.array_join(F.transform("turns", lambda turn: F.concat(turn["role"], F.lit(":"), turn["text"])), "\n")
    one = F.col("blocks") == 1
    found = found.select(
        "conv_id", "block", "blocks", *REPORT, "audit",
        F.when(one, F.sha2(lines, 256)).alias("digest"),
        F.when(~one & (F.size("turns") > 0), lines).alias("lines"),
    )
    names = ["conv_id", *REPORT]
    schema = pa.schema([(name, pa.int64()) for name in names] + [("audit", pa.string()), ("repaired_sha256", pa.string())])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        audit, sha, started = [], hashlib.sha256(), False
        for batch in batches:
            done = []
            for row in batch.to_pylist():
                if row["lines"] is not None:
                    sha.update(("\n" * started + row["lines"]).encode())
                    started = True
                audit.append(row["audit"])
                if len(audit) == row["blocks"]:
                    whole = {"audit": "".join(audit), "repaired_sha256": row["digest"] or sha.hexdigest()}
                    done.append({name: row[name] for name in names} | whole)
                    audit, sha, started = [], hashlib.sha256(), False
            yield pa.RecordBatch.from_pylist(done, schema=schema)

    types = ", ".join(f"{name} long" for name in names)
    in_order = found.repartition("conv_id").sortWithinPartitions("conv_id", "block")
    return in_order.mapInArrow(digest, f"{types}, audit string, repaired_sha256 string")

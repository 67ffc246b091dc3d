"""Conversations repaired by the cheapest edits of their turns.

A training conversation is an optional system turn and then user and
assistant turns in alternation. Repairs are deductions over weighted items:
an item says that the first turns are repaired and which role came last, and
from it and an edit of the next turn, or an inserted turn, follows a longer
item. An item weighs its cost and then its audit, the initials of its edits.
Edits only add to both, so items popped from an agenda by weight are final at
once, and the first complete repair popped is the lightest (Knuth's
generalisation of shortest paths).

A conversation's turns pass through one task in order, as its audit is one
value, but they are never held together: the agenda works on some hundred
turns at a time and goes on from the at most four items that end them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from heapq import heappop, heappush
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.operators.materialize import materialize

#: Costs of edits. A kept or recast turn that ends amid a sentence costs ``UNFINISHED`` more.
RECAST, DELETE, INSERT, UNFINISHED = 2, 3, 2, 1
#: Turns repaired at a time.
BLOCK = 256

#: Initials that may follow the last role's ("" before the first turn); the last of them is what a recast or inserted turn gets.
FOLLOWING = {"": "su", "s": "u", "u": "a", "a": "u"}
#: Last roles that may end a conversation.
ENDS = ("", "a")
ROLES = {"u": "user", "a": "assistant"}

_SPACES = " \t\n\v\f\r"


class Turn(NamedTuple):
    initial: str  # of its role
    fault: str = ""  # blank, duplicate, truncated or none


class Item(NamedTuple):
    """A repair of the turns so far: its weight first, then where it leads."""

    cost: int
    rank: int  # order of the audits of the turns before this block
    audit: str  # edits within this block
    at: int
    last: str


def deductions(item: Item, turns: list[Turn], final: bool) -> Iterator[Item]:
    """Items that follow from ``item`` by one edit. Turns are inserted before another one, or at the very end."""
    cost, rank, audit, at, last = item
    needed = FOLLOWING[last][-1]
    if at < len(turns) or final:
        yield Item(cost + INSERT, rank, audit + "I", at, needed)
    if at < len(turns):
        initial, fault = turns[at]
        yield Item(cost + DELETE, rank, audit + "D", at + 1, last)
        if fault not in ("blank", "duplicate"):
            kept = cost + UNFINISHED * (fault == "truncated")
            if initial and initial in FOLLOWING[last]:
                yield Item(kept, rank, audit + "K", at + 1, initial)
            yield Item(kept + RECAST, rank, audit + "R", at + 1, needed)


def lightest(starts: Iterable[Item], turns: list[Turn], final: bool) -> list[Item]:
    """From ``starts``, the lightest complete repair of a conversation's last turns, or of others the lightest item for each last role, lightest first."""
    agenda, done, ends = sorted(starts), set(), []
    while agenda:
        item = heappop(agenda)
        if item[3:] in done:
            continue
        done.add(item[3:])
        if item.at == len(turns) and not final:
            ends.append(item)
        elif item.at == len(turns) and item.last in ENDS:
            return [item]
        for follows in deductions(item, turns, final):
            if follows[3:] not in done:
                heappush(agenda, follows)
    return ends


class Repair:
    """The repair of one conversation, turn by turn."""

    def __init__(self) -> None:
        self.turns: list[Turn] = []
        self.starts, self.audits = [Item(0, 0, "", 0, "")], [()]  # an audit is its last part and the audit before that

    def _advance(self, final: bool) -> None:
        ends = sorted(lightest(self.starts, self.turns, final), key=lambda end: (end.rank, end.audit))
        self.audits = [(end.audit, self.audits[end.rank]) for end in ends]
        self.starts = [Item(end.cost, rank, "", 0, end.last) for rank, end in enumerate(ends)]
        self.turns = []

    def add(self, turn: Turn) -> None:
        if len(self.turns) == BLOCK:
            self._advance(final=False)
        self.turns.append(turn)

    def finish(self) -> tuple[int, str]:
        """The least cost, and of its audits the least."""
        self._advance(final=True)
        parts, audit = [], self.audits[0]
        while audit:
            parts.append(audit[0])
            audit = audit[1]
        return self.starts[0].cost, "".join(reversed(parts))


class Report:
    """What one conversation lacks, from its turns in order."""

    def __init__(self) -> None:
        self.repair, self.faults, self.illegal = Repair(), {"blank": 0, "duplicate": 0, "truncated": 0}, 0
        self.first = self.number = self.initial = None
        self.numbers = 0

    def add(self, number: int | None, role: str, text: str, repeated: bool) -> None:
        bare = text.rstrip(_SPACES)
        fault = "blank" if not bare else "duplicate" if repeated else "truncated" if bare[-1] not in ".!?" else ""
        if fault:
            self.faults[fault] += 1
        initial = role[:1]
        if self.initial is not None and not (initial and initial in FOLLOWING.get(self.initial or " ", "")):
            self.illegal += 1
        self.initial = initial
        if number is not None and number != self.number:
            self.first = number if self.first is None else self.first
            self.number, self.numbers = number, self.numbers + 1
        self.repair.add(Turn(initial, fault))

    def row(self) -> tuple:
        gaps = 0 if self.first is None else self.number - self.first + 1 - self.numbers
        return gaps, *self.faults.values(), self.illegal, *self.repair.finish()


_REPORT = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


def _ordered(rows: DataFrame) -> DataFrame:
    """Each conversation's rows together in one partition, by turn, missing turn numbers first."""
    return rows.sortWithinPartitions("conversation", F.col("head").desc(), F.col("turn").asc_nulls_first(), "role", "text")


def _turns(turns: DataFrame) -> DataFrame:
    role, text = (F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text"))
    return turns.select(F.col("conv_id").alias("conversation"), F.lit(False).alias("head"), F.col("turn").cast("long"), role, text)


def _to_arrow(rows: list[tuple], like: pa.RecordBatch, kinds: list[tuple[str, pa.DataType]]) -> pa.RecordBatch:
    kinds = [("conversation", like.schema.field(0).type), *kinds]
    return pa.RecordBatch.from_pylist([dict(zip((name for name, _ in kinds), row)) for row in rows], schema=pa.schema(kinds))


def conversation_repairs(turns: DataFrame) -> DataFrame:
    """For each conversation of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``) its faults and its cheapest repair.

    Turns go by number, missing ones first, then by role and text. Columns:
    ``conversation``; ``gaps``, missing numbers between the first and the
    last; turns that are ``blank``, a ``duplicate`` of an earlier one's role
    and text, or ``truncated`` amid a sentence, each counted once;
    ``illegal``, neighbours whose roles can't follow each other; the repair's
    ``cost`` and ``audit``, one letter for each edit in order: K keeps a
    turn, R gives it the role that is due, D deletes it, I inserts an empty
    one. A null role or text counts as empty, null ids are one conversation,
    other columns are ignored, and an empty table gives an empty result.
    """
    earlier = Window.partitionBy("conversation", "role", "text").orderBy("turn")
    rows = _turns(turns).repartition("conversation").withColumn("repeated", F.row_number().over(earlier) > 1)

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds, report, current, batch = [(k.split()[0], pa.string() if k.endswith("string") else pa.int64()) for k in _REPORT.split(", ")], None, None, None
        for batch in batches:
            out = []
            for conversation, *turn in zip(*(c.to_pylist() for c in batch.columns)):
                if report is None or conversation != current:
                    if report:
                        out.append((current, *report.row()))
                    report, current = Report(), conversation
                report.add(*turn)
            if out:
                yield _to_arrow(out, batch, kinds)
        if report:
            yield _to_arrow([(current, *report.row())], batch, kinds)

    ready = _ordered(rows).select("conversation", "turn", "role", "text", "repeated")
    return ready.mapInArrow(repair, f"conversation {dict(ready.dtypes)['conversation']}, {_REPORT}")


def repaired_turns(turns: DataFrame, repairs: DataFrame) -> DataFrame:
    """The turns of each conversation after the edits of ``repairs``: ``conversation``, ``place`` (from 0), ``role`` and ``text``.

    Rows of a conversation are neighbours in one partition, in order.
    """
    heads = repairs.select("conversation", F.lit(True).alias("head"), F.lit(None).cast("long").alias("turn"), F.lit("").alias("role"), F.col("audit").alias("text"))
    rows = _ordered(heads.unionByName(_turns(turns)).repartition("conversation")).select("conversation", "head", "role", "text")

    def edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        audit, at, place, last = "", 0, 0, ""
        for batch in batches:
            out = []

            def put(conversation: object, role: str, text: str) -> None:
                nonlocal place, last
                out.append((conversation, place, role, text))
                place, last = place + 1, role[:1]

            def insert(conversation: object) -> None:
                nonlocal at
                while audit[at : at + 1] == "I":
                    put(conversation, ROLES[FOLLOWING[last][-1]], "")
                    at += 1

            for conversation, head, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                if head:
                    audit, at, place, last = text, 0, 0, ""
                    insert(conversation)
                    continue
                if audit[at] != "D":
                    put(conversation, role if audit[at] == "K" else ROLES[FOLLOWING[last][-1]], text)
                at += 1
                insert(conversation)
            if out:
                yield _to_arrow(out, batch, [("place", pa.int64()), ("role", pa.string()), ("text", pa.string())])

    return rows.mapInArrow(edit, f"conversation {dict(rows.dtypes)['conversation']}, place long, role string, text string")


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """SHA-256 (``repaired_sha256``, in hexadecimal) of each conversation's ``role:text`` lines; ``repaired`` comes from ``repaired_turns``."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, sha, batch, kind = None, None, None, [("repaired_sha256", pa.string())]
        for batch in batches:
            out = []
            for conversation, place, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                if place == 0:
                    if sha:
                        out.append((current, sha.hexdigest()))
                    current, sha = conversation, hashlib.sha256()
                sha.update(f"{chr(10) if place else ''}{role}:{text}".encode("utf-8", "replace"))
            if out:
                yield _to_arrow(out, batch, kind)
        if sha:
            yield _to_arrow([(current, sha.hexdigest())], batch, kind)

    return repaired.mapInArrow(digest, f"conversation {dict(repaired.dtypes)['conversation']}, repaired_sha256 string")


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """The repairs of all ``conversations`` (ids in ``conv_id``) with a digest of the repaired text.

    A conversation without turns has zeros, an empty audit and the digest of an empty text.
    """
    repairs = materialize(conversation_repairs(turns))
    digests = conversation_digests(repaired_turns(turns, repairs)).withColumnRenamed("conversation", "digested")
    every = conversations.select("conv_id").distinct()
    found = every.join(repairs, every["conv_id"].eqNullSafe(repairs["conversation"]), "left")
    found = found.join(digests, found["conv_id"].eqNullSafe(digests["digested"]), "left")
    counts = [F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    return found.select("conv_id", *counts, F.coalesce("audit", F.lit("")).alias("audit"), F.coalesce("repaired_sha256", F.lit(hashlib.sha256().hexdigest())).alias("repaired_sha256"))

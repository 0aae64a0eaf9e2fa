"""Repair the turns of conversations at the least cost, by weighted interval parsing.

Roles must read: an optional system turn, then user and assistant in turn. A turn is kept,
given another role or deleted, and empty turns can be inserted. The grammar is in Chomsky
normal form. Its nonterminals name the role before a span and the last role in it, as in
``(u, a) -> (u, a) (a, a)``. So every way to cut a span in two gives the same least cost, and
only spans of doubled length are filled, not all. That keeps long conversations affordable.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from latewing.llm.blocks import stored
from latewing.llm.line_dedup import BLANKS

#: What each edit costs. Keeping or renaming a truncated turn costs TRUNCATED more.
RENAME, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
#: Roles that may follow a role, by initials; "" is the start. "s" is never made or inserted.
NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}
FULL_NAMES = {"u": "user", "a": "assistant"}
#: Turns are gathered in pieces of this many before those of a conversation meet.
PIECE = 4096

#: (role before, last role) -> (least cost, its edits).
Cell = dict[tuple[str, str], tuple[int, str]]


def combine(left: Cell, right: Cell) -> Cell:
    """The cell of two adjacent spans: for each pair of roles the cheapest, then least, edits."""
    best: Cell = {}
    for (before, middle), (cost, edits) in left.items():
        for (start, last), (more, others) in right.items():
            if start == middle:
                found = (cost + more, edits + others)
                if found < best.get((before, last), (float("inf"),)):
                    best[before, last] = found
    return best


def _insertions() -> Cell:
    """The cell of a span without turns: what inserting user and assistant turns can reach."""
    cell = {(r, r): (0, "") for r in NEXT} | {(r, "u" if "u" in NEXT[r] else "a"): (INSERT, "I") for r in NEXT}
    while (wider := combine(cell, cell)) != cell:
        cell = wider
    return cell


INSERTED = _insertions()


def _one_turn(role: str, fault: str) -> Cell:
    cell = {(r, r): (DELETE, "D") for r in NEXT}
    if fault not in "bd":
        extra = TRUNCATED if fault == "t" else 0
        for before, allowed in NEXT.items():
            for new in allowed:
                if new == role:
                    cell[before, new] = (extra, "K")
                elif new != "s":
                    cell[before, new] = (RENAME + extra, "R")
    return combine(combine(INSERTED, cell), INSERTED)


def span_cell(codes: str) -> Cell:
    """The cell of a span of turns, two letters each: the role's initial and the fault."""
    return _short_span(codes) if len(codes) <= 64 else _from_halves(codes)


@lru_cache(maxsize=100_000)
def _short_span(codes: str) -> Cell:
    return _one_turn(*codes) if len(codes) == 2 else _from_halves(codes)


def _from_halves(codes: str) -> Cell:
    longest = 2
    while longest * 2 < len(codes):
        longest *= 2
    return combine(span_cell(codes[:longest]), span_cell(codes[longest:]))


def cheapest_edits(codes: str) -> tuple[int, str]:
    """The least cost of repairing a conversation and its edits: K(eep), R(ename), D(elete), I(nsert)."""
    cell = span_cell(codes) if codes else INSERTED
    return min(cell[end] for end in (("", ""), ("", "a")) if end in cell)


def repair_conversations(
    turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """Every edit of every conversation, in order: what became of each turn, and what was added.

    Turns go by ``turn_col`` (nulls first), then role and text. A null role or text counts as
    one space, rows with a null id are one conversation, and other columns are ignored.
    Returns ``id_col``, ``step`` (the order of the edits), ``edit``, ``cost``, ``turn``,
    ``fault`` (blank, duplicate, truncated or null), ``illegal`` (whether the role may not
    follow that of the turn before), and the repaired ``role`` and ``text``. Inserted turns
    have no text, ``turn`` or fault.

    Blank turns and those seen earlier in the conversation must go. Turns are numbered by one
    sort over the cluster, and only two letters of each turn meet in the task that parses its
    conversation, so a very long conversation is no more than a long string there.
    """
    order = ["id", "turn", "role", "text"]
    space = F.lit(" ")
    numbered = stored(
        turns.select(
            F.col(id_col).alias("id"), F.col(turn_col).alias("turn"),
            F.coalesce(role_col, space).alias("role"), F.coalesce(text_col, space).alias("text"),
        )
        .repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("place", F.monotonically_increasing_id()),
        "conversation-turns",
    )
    bare = F.btrim("text", F.lit(BLANKS))
    same = Window.partitionBy("id", "role", "digest").orderBy("place")
    fault = (
        F.when(F.col("blank"), "b").when(F.row_number().over(same) > 1, "d").when(F.col("open"), "t").otherwise("-")
    )
    initial = F.left("role", F.lit(1))
    codes = numbered.select(
        "id", "place", "role", F.sha2("text", 256).alias("digest"), (bare == "").alias("blank"),
        (~F.right(bare, F.lit(1)).isin(".", "!", "?")).alias("open"),
    ).select("id", "place", F.concat(F.when(initial.isin("s", "u", "a"), initial).otherwise("-"), fault).alias("code"))
    gathered = lambda: F.array_sort(F.collect_list(F.struct("place", "code")))
    pieces = codes.groupBy("id", F.expr(f"place div {PIECE}").alias("piece")).agg(gathered().alias("turns")).select(
        "id", F.col("turns")[0]["place"].alias("place"), F.array_join("turns.code", "").alias("code")
    )
    kind = dict(numbered.dtypes)["id"]
    edits = pieces.groupBy("id").agg(gathered().alias("pieces")).mapInArrow(
        _edits, f"id {kind}, step long, edit string, cost long, place long, fault string, illegal boolean, role string"
    )
    source = numbered.select(F.col("place").alias("_place"), "turn", F.col("role").alias("old_role"), "text")
    return edits.join(source, F.col("place") == F.col("_place"), "left").select(
        F.col("id").alias(id_col), "step", "edit", "cost", "turn", "fault", "illegal",
        F.coalesce("role", "old_role").alias("role"), F.coalesce("text", F.lit("")).alias("text"),
    )


FAULTS = {"b": "blank", "d": "duplicate", "t": "truncated"}


def _edits(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per edit; ``role`` is null where a turn keeps its own."""
    names = ["id", "step", "edit", "cost", "place", "fault", "illegal", "role"]
    types = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.bool_(), pa.string()]
    for batch in batches:
        owners, rows = [], []

        def done() -> pa.RecordBatch:
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), types)]
            return pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(owners, "int64")), *columns], names=names)

        for owner, pieces in enumerate(batch.column(1)):
            pieces = pieces.as_py()
            places = (p["place"] + i for p in pieces for i in range(len(p["code"]) // 2))
            codes = "".join(p["code"] for p in pieces)
            turn, last = 0, ""
            for step, edit in enumerate(cheapest_edits(codes)[1]):
                place = fault = role = None
                illegal, cost = False, {"K": 0, "R": RENAME, "D": DELETE, "I": INSERT}[edit]
                if edit != "I":
                    place, fault = next(places), FAULTS.get(codes[turn + 1])
                    illegal = turn > 0 and codes[turn - 2] + codes[turn] not in ("su", "ua", "au")
                    cost += TRUNCATED * (fault == "truncated" and edit != "D")
                if edit == "K":
                    last = codes[turn]
                elif edit != "D":
                    last = "a" if last == "u" else "u"
                    role = FULL_NAMES[last]
                turn += 2 * (edit != "I")
                owners.append(owner)
                rows.append((step, edit, cost, place, fault, illegal, role))
                if len(rows) == 50_000:
                    yield done()
                    owners, rows = [], []
        if rows:
            yield done()


def summarise_repairs(edits: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """One row per conversation of ``repair_conversations``: faults, costs and a digest.

    ``gaps`` is how many turn numbers are missing between the smallest and the largest;
    ``audit`` the initials of the edits; ``repaired_sha256`` the digest of the repaired
    ``role:text``, joined by line ends. Texts are read one at a time in order, so a long
    conversation is never held as a whole.
    """
    kind = dict(edits.dtypes)[id_col]
    return (
        edits.select(F.col(id_col).alias("id"), "step", "edit", "cost", "turn", "fault", "illegal", "role", "text")
        .repartition("id")
        .sortWithinPartitions("id", "step")
        .mapInArrow(
            _summaries,
            f"id {kind}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
            "audit string, repaired_sha256 string",
        )
        .withColumnRenamed("id", id_col)
    )


class _Summary:
    def __init__(self):
        self.counts = dict.fromkeys(["blank", "duplicate", "truncated", "illegal", "cost"], 0)
        self.turns, self.first, self.last = 0, None, None
        self.audit, self.digest, self.empty = [], sha256(), True

    def add(self, edit, cost, turn, fault, illegal, role, text) -> None:
        self.audit.append(edit)
        self.counts["cost"] += cost
        self.counts["illegal"] += illegal
        if fault:
            self.counts[fault] += 1
        if turn is not None and turn != self.last:
            self.first = turn if self.first is None else self.first
            self.turns, self.last = self.turns + 1, turn
        if edit != "D":
            self.digest.update(("" if self.empty else "\n").encode() + f"{role}:{text}".encode())
            self.empty = False

    def row(self) -> tuple:
        gaps = self.last - self.first + 1 - self.turns if self.turns else 0
        return gaps, *self.counts.values(), "".join(self.audit), self.digest.hexdigest()


def _summaries(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows come sorted by conversation and step; ``step`` 0 starts a conversation."""
    names = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]
    owner = summary = None

    def done(ids: list, rows: list) -> pa.RecordBatch:
        columns = [pa.array(c) for c in zip(*rows)]
        return pa.RecordBatch.from_arrays([pa.concat_arrays(ids), *columns], names=["id", *names])

    for batch in batches:
        ids, rows = [], []
        columns = [c.to_pylist() for c in batch.columns[1:]]
        for i, (step, *edit) in enumerate(zip(*columns)):
            if step == 0:
                if summary:
                    ids.append(owner)
                    rows.append(summary.row())
                owner, summary = batch.column(0).slice(i, 1), _Summary()
            summary.add(*edit)
        if rows:
            yield done(ids, rows)
    if summary:
        yield done([owner], [summary.row()])

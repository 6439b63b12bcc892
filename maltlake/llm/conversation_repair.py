"""Repair the turn structure of conversations with the fewest and cheapest edits.

A conversation is well formed when it is empty, or an optional system turn
followed by user and assistant turns in pairs.  Each turn is kept, given
another role or deleted, and empty turns can be inserted.  What the rest of a conversation
costs from each of four states (nothing said, system, user or assistant last) is found
from its end to its beginning, and the edits are then traced from its beginning.

Turns are put in order across the cluster and cut into chunks, so a conversation of any
length is shared by many tasks.  A chunk that does not hold the end of a conversation
starts from a guess of the costs behind it.  Only the differences between the four costs
matter for the edits, and they soon stop depending on the guess.  Chunks
whose guess was wrong by more than a constant are worked out again, until none is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from maltlake.llm.common import settle

INITIALS = "sua"
#: The states, and where each turn said leads to: nothing yet, after system, after user, after assistant.
SAID = {"s": {0: 1}, "u": {0: 2, 1: 2, 3: 2}, "a": {2: 3}}
DUE = "uuau"
DELETE, INSERT, REROLE, TRUNCATED = 4, 3, 3, 3
#: Costs behind a conversation's last turn: only an empty or a paired conversation needs nothing more.
END = (0, 2 * INSERT, INSERT, 0)
SOUND, BLANK, DUPLICATE, CUT_OFF = range(4)

WORD = "[^\\x20\\x09-\\x0D]"
#: Rows of a chunk, as a power of two.
CHUNK_BITS = 16


def _costs(after: tuple[int, ...], initial: str, fault: int) -> tuple[list[int], list[int]]:
    """From each state before a turn: the least cost with the turn as the next edit, and with inserted turns before it as well."""
    direct = []
    for state in range(4):
        ways = [DELETE + after[state]]
        if fault in (SOUND, CUT_OFF):
            extra = TRUNCATED * (fault == CUT_OFF)
            ways.append(REROLE + extra + after[SAID[DUE[state]][state]])
            if state in SAID.get(initial, {}):
                ways.append(extra + after[SAID[initial][state]])
        direct.append(min(ways))
    best = list(direct)
    for _ in range(3):  # no cheapest repair inserts more turns in a row
        best = [min(best[s], INSERT + best[SAID[DUE[s]][s]]) for s in range(4)]
    return direct, best


@cache
def before(after: tuple[int, ...], initial: str, fault: int) -> tuple[int, ...]:
    """The costs before a turn from those behind it, both less their least one."""
    best = _costs(after, initial, fault)[1]
    return tuple(c - min(best) for c in best)


@cache
def edit(after: tuple[int, ...], initial: str, fault: int, state: int) -> tuple[str, str, int]:
    """The alphabetically first of the cheapest edits at a turn, the initials they say ("-" for none), and the next state."""
    best, edits, said = _costs(after, initial, fault)[1], "", ""
    while True:
        due = DUE[state]
        extra = TRUNCATED * (fault == CUT_OFF)
        if best[state] == DELETE + after[state]:
            return edits + "D", said + "-", state
        if best[state] == INSERT + best[SAID[due][state]]:
            edits, said, state = edits + "I", said + due, SAID[due][state]
        elif state in SAID.get(initial, {}) and best[state] == extra + after[SAID[initial][state]]:
            return edits + "K", said + initial, SAID[initial][state]
        else:
            return edits + "R", said + due, SAID[due][state]


def _costs_behind(turns: list[tuple[str, int]], after: tuple[int, ...]) -> tuple[list[tuple[int, ...]], tuple[int, ...]]:
    """The costs behind each of some consecutive turns, and those before the first."""
    behind = []
    for initial, fault in reversed(turns):
        behind.append(after)
        after = before(after, initial, fault)
    return behind[::-1], after


PIECE = "after array<int>, before array<int>, leads array<int>, last string"


def _pieces(chunk: pa.Table) -> Iterator[tuple[int, int, pa.Scalar, list[tuple[str, int]]]]:
    """The turns of every conversation in a chunk sorted by ``at``: from, to, conversation, and (initial, fault) each."""
    conv = chunk["conv"].combine_chunks()
    number = conv.dictionary_encode(null_encoding="encode").indices.to_numpy()
    turns = list(zip(chunk["initial"].to_pylist(), chunk["fault"].to_pylist()))
    cuts = np.flatnonzero(np.diff(number, prepend=-1, append=-1))
    for start, end in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
        yield start, end, conv[start], turns[start:end]


def _measure(conv_type: pa.DataType):
    """The costs before the pieces at a chunk's two edges; those behind them are given, or guessed to be the end's."""
    def measure(key, rows: pa.Table, given: pa.Table) -> pa.Table:
        known = {r["conv"]: tuple(r["after"]) for r in given.to_pylist()}
        out = []
        for start, end, conv, turns in _pieces(rows.sort_by("at")):
            conv = conv.as_py()
            if (start and end < rows.num_rows) or (known and conv not in known):
                continue
            after = known.get(conv, END)
            behind, first = _costs_behind(turns, after)
            leads = []
            for state in range(4):
                for turn, costs in zip(turns, behind):
                    state = edit(costs, *turn, state)[2]
                leads.append(state)
            out.append((key[0].as_py(), conv, after, first, leads, turns[-1][0]))
        names = ["chunk", "conv", "after", "before", "leads", "last"]
        types = [pa.int64(), conv_type, *[pa.list_(pa.int32())] * 3, pa.string()]
        return pa.table({n: pa.array([r[i] for r in out], t) for i, (n, t) in enumerate(zip(names, types))})
    return measure


def _trace(key, rows: pa.Table, given: pa.Table) -> pa.Table:
    """The edits at every turn of a chunk, from the costs behind its pieces and the states before them."""
    known = {r["conv"]: r for r in given.to_pylist()}
    rows = rows.sort_by("at")
    edits, said, illegal = [], [], []
    for start, end, conv, turns in _pieces(rows):
        at_edge = known.get(conv.as_py()) if not start or end == rows.num_rows else None
        after, state, last, final = END, 0, None, True
        if at_edge:
            after, state, last, final = tuple(at_edge["after"]), at_edge["state"], at_edge["previous"], at_edge["final"]
        for turn, costs in zip(turns, _costs_behind(turns, after)[0]):
            done, roles, state = edit(costs, *turn, state)
            edits.append(done)
            said.append(roles)
            illegal.append(last is not None and last + turn[0] not in ("su", "ua", "au"))
            last = turn[0]
        while final and END[state]:
            edits[-1], said[-1], state = edits[-1] + "I", said[-1] + DUE[state], SAID[DUE[state]][state]
    return pa.table({"at": rows["at"], "edits": pa.array(edits, pa.string()), "said": pa.array(said, pa.string()),
                     "illegal": pa.array(illegal, pa.bool_())})


def _in_order(conversations: DataFrame, conv: str, turn: str, role: str, text: str) -> DataFrame:
    """The turns with ``at``, a number that follows their order in the whole table."""
    rows = conversations.select(F.col(conv).alias("conv"), F.col(turn).alias("turn"), F.coalesce(F.col(role), F.lit("")).alias("role"),
                                F.coalesce(F.col(text), F.lit("")).alias("text"))
    order = ["conv", "turn", "role", "text"]
    return settle(rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("at", F.monotonically_increasing_id()), "turns")


def _faults(rows: DataFrame) -> DataFrame:
    """The turns without their texts, each with its role's initial and its first fault."""
    last = F.regexp_extract("text", f"({WORD})[\\x20\\x09-\\x0D]*\\z", 1)
    light = rows.select("at", "conv", F.substring("role", 1, 1).alias("initial"), F.xxhash64("role", "text").alias("said"),
                        last.alias("last"))
    # Joined by row number: that spreads evenly, however often one text is repeated.
    first = light.groupBy("conv", "said").agg(F.min("at").alias("first")).select("first")
    fault = F.when(F.col("last") == "", BLANK).when(F.col("first").isNull(), DUPLICATE).when(
        ~F.col("last").isin(".", "!", "?"), CUT_OFF).otherwise(SOUND)
    return light.join(first, F.col("at") == F.col("first"), "left").select(
        "at", F.shiftright("at", CHUNK_BITS).alias("chunk"), "conv", "initial", fault.alias("fault"))


def _edges(turns: DataFrame) -> DataFrame:
    """Per piece at the edge of a chunk: the true costs behind it up to a constant, and what was said before it."""
    conv_type = turns.schema["conv"].dataType
    schema = f"chunk long, conv {conv_type.simpleString()}, {PIECE}"
    spark = turns.sparkSession
    order = Window.partitionBy("conv").orderBy("chunk")
    end = F.array(*map(F.lit, END))
    measure = _measure(to_arrow_type(conv_type))
    none = spark.createDataFrame([], schema)
    edges = settle(turns.groupBy("chunk").cogroup(none.groupBy("chunk")).applyInArrow(measure, schema), "edges")
    while True:
        due = edges.withColumn("due", F.coalesce(F.lead("before").over(order), end))
        wrong = settle(due.where(F.col("due") != F.col("after")).select("chunk", "conv", *[F.lit(None).cast(t).alias(c) for c, t in
                                                                                           (("before", "array<int>"), ("leads", "array<int>"), ("last", "string"))],
                                                                       F.col("due").alias("after")), "wrong_guesses")
        if wrong.isEmpty():
            break
        again = turns.join(wrong.select("chunk").distinct(), "chunk", "left_semi")
        redone = again.groupBy("chunk").cogroup(wrong.groupBy("chunk")).applyInArrow(measure, schema)
        same = (edges.chunk == wrong.chunk) & edges.conv.eqNullSafe(wrong.conv)
        edges = settle(edges.join(wrong, same, "left_anti").unionByName(redone), "edges")
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    state = F.aggregate(F.collect_list("leads").over(earlier), F.lit(0), lambda s, leads: leads[s])
    return edges.select("chunk", "conv", "after", state.alias("state"), F.lag("last").over(order).alias("previous"),
                        F.lead("chunk").over(order).isNull().alias("final"))


def repair(conversations: DataFrame, conv: str = "conv_id", turn: str = "turn", role: str = "role",
           text: str = "text") -> DataFrame:
    """Every edit of the cheapest repair of every conversation, in the order of ``at`` and ``step``.

    ``edit`` is K (kept), R (given the role user or assistant, cost 3), D (deleted, 4) or I (an
    empty turn inserted, 3); ``role`` and ``text`` are those after the edit, or of
    the deleted turn.  A turn has one fault at most: ``blank``, ``duplicate`` (role and text
    were said before) or ``truncated`` (no full stop, exclamation or question mark at the end).  The
    first two are always deleted, and a truncated turn costs 3 more unless it is.  Of equally cheap
    repairs, the one whose edits come first in alphabetical order is taken.
    ``illegal`` marks a turn that may not follow the one before it; ``fault``, ``illegal``
    and ``turn`` are NULL for inserted turns.

    Turns are ordered by ``turn`` (NULL first), then role and text.  NULL roles
    and texts count as empty, a NULL ``conv`` is one conversation, repeated rows are turns
    of their own.  Other columns are ignored; an empty table has no edits.
    """
    rows = _in_order(conversations, conv, turn, role, text)
    turns = settle(_faults(rows), "faults")
    edges = settle(_edges(turns), "edges")
    traced = turns.groupBy("chunk").cogroup(edges.groupBy("chunk")).applyInArrow(_trace, "at long, edits string, said string, illegal boolean")
    found = rows.join(traced, "at").join(turns.select("at", "fault"), "at")
    each = found.select("*", F.posexplode(F.split("edits", "(?!^)(?=.)")).alias("step", "edit"))
    own = F.col("edit") != "I"
    due = F.when(F.substring("said", F.col("step") + 1, F.lit(1)) == "u", "user").otherwise("assistant")
    names = F.element_at(F.array(*map(F.lit, ("sound", "blank", "duplicate", "truncated"))), F.col("fault") + 1)
    return each.select(
        F.col("conv").alias(conv), "at", "step", "edit", F.when(own, F.col("turn")).alias(turn),
        F.when(F.col("edit").isin("K", "D"), F.col("role")).otherwise(due).alias(role), F.when(own, F.col("text")).otherwise("").alias(text),
        F.when(own, names).alias("fault"), F.when(own, F.col("illegal")).alias("illegal"))


REPORT = {"gaps": "long", "blank": "long", "duplicate": "long", "truncated": "long", "illegal": "long", "cost": "long",
          "audit": "string", "repaired_sha256": "string"}


class _Conversation:
    """What is counted while the edits of one conversation pass by."""

    def __init__(self, conv):
        self.conv, self.edits, self.digest, self.said = conv, [], hashlib.sha256(), False
        self.count = dict.fromkeys(("blank", "duplicate", "truncated", "illegal", "cost", "sound"), 0)
        self.first = self.last = None
        self.turns = 0

    def add(self, edit: str, turn, role: str, text: str, fault: str | None, illegal: bool | None) -> None:
        self.edits.append(edit)
        self.count["cost"] += {"K": 0, "R": REROLE, "D": DELETE, "I": INSERT}[edit] + TRUNCATED * (fault == "truncated" and edit != "D")
        if edit != "D":
            self.digest.update(("\n" * self.said + f"{role}:{text}").encode())
            self.said = True
        if fault:
            self.count[fault] += 1
            self.count["illegal"] += illegal
        if turn is not None and turn != self.last:
            self.first = turn if self.first is None else self.first
            self.last, self.turns = turn, self.turns + 1

    def row(self) -> tuple:
        gaps = self.last - self.first + 1 - self.turns if self.turns else 0
        return (self.conv, gaps, *[self.count[c] for c in ("blank", "duplicate", "truncated", "illegal", "cost")],
                "".join(self.edits), self.digest.hexdigest())


def _report(conv_type: pa.DataType):
    types = [conv_type, *[pa.int64()] * 6, pa.string(), pa.string()]

    def table(found: list[_Conversation]) -> pa.RecordBatch:
        rows = [c.row() for c in found]
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(types)], ["conv", *REPORT])

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now = None
        for batch in batches:
            done = []
            for conv, *turn in zip(*[c.to_pylist() for c in batch.columns]):
                if now is None or conv != now.conv:
                    done += [now] if now else []
                    now = _Conversation(conv)
                now.add(*turn)
            yield table(done)
        if now:
            yield table([now])
    return report


def report(edits: DataFrame, conversations: DataFrame, conv: str = "conv_id", turn: str = "turn", role: str = "role",
           text: str = "text") -> DataFrame:
    """One row for every ``conv`` of ``conversations``: its faults, the cost and edits of its repair, and a digest of the result.

    ``gaps`` counts the whole numbers missing between the first and the last
    ``turn``, ``audit`` joins the edits, and ``repaired_sha256`` is taken over the lines
    ``role:text`` that are left.  A conversation without edits has zeros and empty texts.
    The edits of a conversation pass through one task in order, a batch at a time: a digest cannot be split.
    """
    conv_type = edits.schema[conv].dataType
    ordered = edits.select(F.col(conv).alias("conv"), "at", "step", "edit", F.col(turn).cast("long").alias("turn"), F.col(role).alias("role"),
                           F.col(text).alias("text"), "fault", "illegal").repartition("conv").sortWithinPartitions("conv", "at", "step")
    found = ordered.drop("at", "step").mapInArrow(_report(to_arrow_type(conv_type)), ", ".join(
        [f"conv {conv_type.simpleString()}", *[f"{c} {t}" for c, t in REPORT.items()]]))
    asked = conversations.select(F.col(conv).alias("asked")).distinct()
    nothing = {"long": F.lit(0), "string": F.lit("")}
    digest = {"repaired_sha256": F.lit(hashlib.sha256().hexdigest())}
    return asked.join(found, F.col("asked").eqNullSafe(F.col("conv")), "left").select(
        F.col("asked").alias(conv), *[F.coalesce(F.col(c), digest.get(c, nothing[t])).alias(c) for c, t in REPORT.items()])

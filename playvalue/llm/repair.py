"""Repair the structure of conversations by the cheapest edits.

A well-formed conversation is an optional system turn and then user and assistant turns in
alternation, ending with the assistant; an empty one will do, too. A turn may be kept (free), given the
role user or assistant, or deleted, and empty user and assistant turns may be inserted. Blank turns and
those that repeat an earlier turn must go; a turn that breaks off costs extra if it stays.

What the rest of a conversation costs depends only on the state that the turns before it lead to. These costs,
less the smallest of them, form one of few vectors. For every vector and every block of BLOCK turns a table holds
the vector before the block (the method of the Four Russians), so a conversation is read from its end in
steps of whole blocks. The edits are then traced from its start: each block is expanded backward into
its turns, and of equally cheap edits the one with the first initial is taken.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playvalue.llm.order import numbered
from playvalue.llm.text import WHITE_SPACE
from playvalue.session import cut_lineage

KEEP, REROLE, INSERT, DELETE, BROKEN_OFF = 0, 3, 3, 4, 3
ROLES = {"u": "user", "a": "assistant"}
#: Turns are told apart by the initial of their role and what is wrong with them.
INITIALS, SOUND, BROKEN, UNUSABLE = "sua", 0, 1, 2
SYMBOLS = (len(INITIALS) + 1) * 3
BLOCK = 4
#: States: nothing yet, after the system turn, after a user turn, after an assistant turn.
AFTER = {"s": {0: 1}, "u": {0: 2, 1: 2, 3: 2}, "a": {2: 3}}
DONE = (0, 3)
#: The role that can stand next in each state, apart from the system's.
NEXT = ("u", "u", "a", "u")
#: Symbols of one conversation gathered into one piece before all its pieces are put together.
PIECE = 1 << 16
FIRST_SYMBOL = "A"

_FAR = 10 ** 6


def _with_inserts(costs: list[int]) -> tuple[int, ...]:
    for _ in range(3):
        costs = [min(cost, INSERT + costs[AFTER[NEXT[state]][state]]) for state, cost in enumerate(costs)]
    return tuple(costs)


def turn_edits(symbol: int, state: int) -> Iterator[tuple[str, int, int]]:
    """The edits that use up a turn in a state, by initial: the initial, its cost, the state after it."""
    initial, fault = divmod(symbol, 3)
    yield "D", DELETE, state
    if fault != UNUSABLE:
        extra = BROKEN_OFF if fault == BROKEN else 0
        if initial < len(INITIALS) and state in AFTER[INITIALS[initial]]:
            yield "K", KEEP + extra, AFTER[INITIALS[initial]][state]
        yield "R", REROLE + extra, AFTER[NEXT[state]][state]


@cache
def cost_tables() -> tuple[list[tuple[int, ...]], np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All cost vectors (the first is that of the end), and what lies before a turn and before a block.

    For a vector and a symbol, and for a vector and a block of symbols, there is the vector before it and
    what its smallest cost is more.
    """
    vectors = [_with_inserts([0 if state in DONE else _FAR for state in range(4)])]
    number, before, more = {vectors[0]: 0}, [], []
    for vector in vectors:  # grows as new ones are met
        for symbol in range(SYMBOLS):
            costs = _with_inserts([min(cost + vector[then] for _, cost, then in turn_edits(symbol, state)) for state in range(4)])
            least = min(costs)
            known = tuple(c - least for c in costs)
            if known not in number:
                number[known] = len(vectors)
                vectors.append(known)
            before.append(number[known])
            more.append(least)
    one, one_more = (np.array(x, np.int64).reshape(-1, SYMBOLS) for x in (before, more))
    block, block_more = np.arange(len(vectors))[:, None], np.zeros((len(vectors), 1), np.int64)
    for _ in range(BLOCK):  # one more turn in front of the block, as its highest digit
        block_more = np.concatenate([block_more + one_more[:, s][block] for s in range(SYMBOLS)], 1)
        block = np.concatenate([one[:, s][block] for s in range(SYMBOLS)], 1)
    return vectors, one, one_more, block, block_more


@cache
def cheapest_edits(vector: int, symbol: int, state: int) -> tuple[str, str, int]:
    """The edits up to and with a turn that stands before ``vector``, and the state after it.

    They come as their initials and as the initials of the roles they leave (``-`` for none).
    """
    vectors, one, one_more, *_ = cost_tables()
    then, now, edits, roles = vectors[vector], vectors[one[vector, symbol]], "", ""
    while True:
        due = now[state] + one_more[vector, symbol]
        found = {edit: after for edit, cost, after in turn_edits(symbol, state) if cost + then[after] == due}
        inserted = AFTER[NEXT[state]][state]
        if INSERT + now[inserted] == now[state]:
            found["I"] = inserted
        edit = min(found)
        edits += edit
        roles += "-" if edit == "D" else INITIALS[symbol // 3] if edit == "K" else NEXT[state]
        state = found[edit]
        if edit != "I":
            return edits, roles, state


def plan_edits(symbols: np.ndarray) -> tuple[int, str, str]:
    """The least cost for a conversation, its edits' initials in order, and those of the roles they leave.

    Of equally cheap edits those come first whose initials do by alphabet.
    """
    vectors, one, one_more, block, block_more = cost_tables()
    whole = len(symbols) // BLOCK
    codes = (symbols[:whole * BLOCK].reshape(-1, BLOCK) @ SYMBOLS ** np.arange(BLOCK - 1, -1, -1)).tolist()
    vector, cost = 0, 0
    for symbol in reversed(symbols[whole * BLOCK:].tolist()):
        cost += int(one_more[vector, symbol])
        vector = int(one[vector, symbol])
    ends = [0] * (whole + 1)
    for at in range(whole - 1, -1, -1):
        ends[at] = vector
        cost += int(block_more[vector, codes[at]])
        vector = int(block[vector, codes[at]])
    made, state = [], 0
    for at, end in enumerate(ends):
        inside = symbols[at * BLOCK:(at + 1) * BLOCK].tolist()
        after = [end]
        for symbol in reversed(inside[1:]):
            after.append(int(one[after[-1], symbol]))
        for symbol, behind in zip(inside, reversed(after), strict=False):
            *edits, state = cheapest_edits(behind, symbol, state)
            made.append(edits)
    while state not in DONE:
        made.append(["I", NEXT[state]])
        state = AFTER[NEXT[state]][state]
    return cost + vectors[vector][0], "".join(e for e, _ in made), "".join(r for _, r in made)


def marked_turns(rows: DataFrame) -> DataFrame:
    """Turns in their order (``position``) with their first ``fault`` and their ``symbol``.

    The order is that of ``turn`` (nulls first), then of role and text. Null roles and texts count as empty. Positions count on
    over all conversations; a conversation of any length is spread over many tasks.
    """
    turns = numbered(rows.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")),
                     "conv_id", F.asc_nulls_first("turn"), "role", "text")
    same = ["conv_id", "role", "text"]
    repeated = turns.groupBy(*same).agg(F.min("position").alias("first"), F.count("*").alias("n")).where("n > 1").select(
        F.struct(*same).alias("_same"), "first")
    marked = turns.join(repeated, F.struct(*same).eqNullSafe(F.col("_same")), "left").drop("_same")
    last = F.right(F.rtrim("text", F.lit(WHITE_SPACE)), F.lit(1))
    fault = F.when(last == "", "blank").when(F.col("position") > F.col("first"), "duplicate").when(~last.isin(*".!?"), "truncated")
    initial = F.position(F.substring("role", 1, 1), F.lit(INITIALS))
    kind = F.when(F.col("fault") == "truncated", BROKEN).when(F.col("fault").isNotNull(), UNUSABLE).otherwise(SOUND)
    place = F.when((F.col("role") == "") | (initial == 0), len(INITIALS)).otherwise(initial - 1)
    return marked.withColumn("fault", fault).withColumn("symbol", place * 3 + kind).drop("first")


def repair_plans(turns: DataFrame) -> DataFrame:
    """One row per conversation of ``marked_turns``: counts of faults, and the edits that repair it.

    ``gaps`` counts turn numbers missing between the first and the last; ``blank``, ``duplicate`` and ``truncated`` the turns
    with that fault; ``illegal`` neighbours whose roles may not follow each other. ``audit`` has the initial of every
    edit (keep, rerole, delete, insert), ``roles`` that of the role it leaves, ``cost`` what they cost, ``start`` the first
    position. Only one byte a turn is gathered here.
    """
    faults = ["blank", "duplicate", "truncated"]
    pieces = turns.groupBy("conv_id", F.floor(F.col("position") / PIECE).alias("piece")).agg(
        F.min("position").alias("start"), F.array_sort(F.collect_list(F.struct("position", F.chr(F.col("symbol") + ord(FIRST_SYMBOL)).alias("symbol")))).alias("symbols"),
        *[F.count_if(F.col("fault") == f).alias(f) for f in faults]).withColumn("symbols", F.array_join("symbols.symbol", ""))
    # Distinct turn numbers are counted in two steps, so that no task holds all of one conversation's.
    numbers = turns.where("turn is not null").groupBy("conv_id", "turn").agg(F.lit(1).alias("n")).groupBy("conv_id").agg(
        (F.max("turn") - F.min("turn") + 1 - F.count("*")).cast("long").alias("gaps"))
    whole = pieces.groupBy("conv_id").agg(
        F.min("start").alias("start"), *[F.sum(f).alias(f) for f in faults],
        F.array_join(F.array_sort(F.collect_list(F.struct("piece", "symbols")))["symbols"], "").alias("symbols"))
    legal = np.zeros((len(INITIALS) + 1,) * 2, bool)
    for pair in ("su", "ua", "au"):
        legal[INITIALS.index(pair[0]), INITIALS.index(pair[1])] = True

    def plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text in batch.column(batch.num_columns - 1).to_pylist():
                symbols = np.frombuffer(text.encode(), np.uint8).astype(np.int64) - ord(FIRST_SYMBOL)
                initials = symbols // 3
                found.append((int((~legal[initials[:-1], initials[1:]]).sum()), *plan_edits(symbols)))
            made = zip(*found, strict=True) if found else [()] * 4
            kinds = (pa.int64(), pa.int64(), pa.string(), pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *map(pa.array, made, kinds)],
                                             names=["conv_id", "start", *faults, "illegal", "cost", "audit", "roles"])

    planned = whole.mapInArrow(plan, "conv_id long, start long, blank long, duplicate long, truncated long, "
                                     "illegal long, cost long, audit string, roles string")
    gaps = numbers.withColumnRenamed("conv_id", "_of")
    return planned.join(gaps, F.col("conv_id").eqNullSafe(F.col("_of")), "left").select(
        "conv_id", F.coalesce("gaps", F.lit(0)).alias("gaps"), *faults, "illegal", "cost", "audit", "roles", "start")


def repaired_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The turns of the repaired conversations: ``conv_id``, ``place`` (rising within one), ``role`` and ``text``."""
    def stays(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for conv, start, audit, roles in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                for at in range(0, len(audit), PIECE):
                    edits, left = (np.frombuffer(s[at:at + PIECE].encode(), "S1") for s in (audit, roles))
                    uses = edits != b"I"
                    positions = start + np.cumsum(uses) - uses
                    start += int(uses.sum())
                    kept = np.flatnonzero(edits != b"D")
                    given = [None if edits[i] == b"K" else ROLES[left[i].decode()] for i in kept]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([conv] * len(kept), pa.int64()), pa.array(kept + at), pa.array(positions[kept], mask=~uses[kept]),
                         pa.array(given, pa.string())], names=["conv_id", "place", "position", "given"])

    made = plans.select("conv_id", "start", "audit", "roles").mapInArrow(stays, "conv_id long, place long, position long, given string")
    return made.join(turns.select("position", "role", "text"), "position", "left").select(
        "conv_id", "place", F.coalesce("given", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))


def text_digests(turns: DataFrame) -> DataFrame:
    """Per conversation of ``repaired_turns`` the SHA-256 of its turns as ``role:text``, one a line.

    A digest has to read its conversation in order, so one task streams through it, however long; nothing is gathered.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packed = lambda ids, sums: pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(sums, pa.string())], names=["conv_id", "sha256"])
        current, running = None, None
        for batch in batches:
            ids, sums = [], []
            for conv, line in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                if running is None or conv != current:
                    if running is not None:
                        ids.append(current)
                        sums.append(running.hexdigest())
                    current, running = conv, hashlib.sha256(line.encode())
                else:
                    running.update(b"\n" + line.encode())
            yield packed(ids, sums)
        if running is not None:
            yield packed([current], [running.hexdigest()])

    lines = turns.repartition("conv_id").sortWithinPartitions("conv_id", "place")
    return lines.select("conv_id", F.concat("role", F.lit(":"), "text")).mapInArrow(digest, "conv_id long, sha256 string")


def repair_conversations(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The plans (see ``repair_plans``) and the repaired turns of all conversations in ``rows``.

    ``rows`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are left out. Rows with a null ``conv_id`` form one
    conversation, exact repeats are faults like others, and an empty table gives no plans. A conversation
    of which nothing can stay has a plan, but no turns.
    """
    turns = cut_lineage(marked_turns(rows), "marked_turns")
    plans = cut_lineage(repair_plans(turns), "repair_plans")
    return plans, repaired_turns(turns, plans)

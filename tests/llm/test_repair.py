"""Repair of conversations made up for these tests, against a search through all edits."""

import heapq
import random

import numpy as np

from playvalue.llm.repair import BROKEN, INITIALS, SOUND, UNUSABLE, plan_edits, repair_conversations, text_digests


def cheapest(symbols):
    """All ways to edit, cheapest first and then by the initials of their edits, until one ends well."""
    seen, waiting = set(), [(0, "", 0, "", "")]
    while True:
        cost, edits, at, kept, roles = heapq.heappop(waiting)
        last = kept[-1:]
        if (at, last) in seen:
            continue
        seen.add((at, last))
        if at == len(symbols) and last in ("", "a"):
            return cost, edits, roles
        need = "a" if last == "u" else "u"
        heapq.heappush(waiting, (cost + 3, edits + "I", at, kept + need, roles + need))
        if at == len(symbols):
            continue
        initial, fault = divmod(symbols[at], 3)
        heapq.heappush(waiting, (cost + 4, edits + "D", at + 1, kept, roles + "-"))
        if fault != UNUSABLE:
            extra = 3 * (fault == BROKEN)
            heapq.heappush(waiting, (cost + 3 + extra, edits + "R", at + 1, kept + need, roles + need))
            own = (INITIALS + "-")[initial]
            if own == need or own == "s" and not kept:
                heapq.heappush(waiting, (cost + extra, edits + "K", at + 1, kept + own, roles + own))


def test_plans_are_the_cheapest_and_first_by_alphabet():
    rng = random.Random(5)
    for _ in range(3000):
        symbols = [rng.randrange(12) for _ in range(rng.randint(0, 11))]
        assert plan_edits(np.array(symbols, np.int64)) == cheapest(symbols)


def test_long_conversations_cost_what_their_turns_do():
    sound = [3 * INITIALS.index(i) + SOUND for i in "ua"] * 50000
    assert plan_edits(np.array(sound))[:2] == (0, "K" * 100000)
    assert plan_edits(np.array([*sound, *sound[:1]]))[:2] == (3, "K" * 100001 + "I")


def test_repaired_turns(spark):
    """Conversations made up for this test: sound, empty, out of order, with repeats, a gap and nulls."""
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Why?"), (1, 2, "assistant", "So."),
            (2, 0, "user", " \t"), (2, 1, None, None),
            (3, 5, "assistant", "Second."), (3, 2, "user", "First."), (3, 2, "user", "First."),
            (4, None, "user", "No end"), (None, 1, "user", "Alone.")]
    frame = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, cost string").repartition(4)
    plans, turns = repair_conversations(frame)
    found = {r.conv_id: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit) for r in plans.collect()}
    assert found == {1: (0, 0, 0, 0, 0, 0, "KKK"), 2: (0, 2, 0, 0, 1, 8, "DD"), 3: (2, 0, 1, 0, 1, 4, "KDK"),
                     4: (0, 0, 0, 1, 0, 4, "D"), None: (0, 0, 0, 0, 0, 3, "KI")}
    texts = {}
    for r in turns.orderBy("conv_id", "place").collect():
        texts.setdefault(r.conv_id, []).append((r.role, r.text))
    assert texts == {1: [("system", "Be kind."), ("user", "Why?"), ("assistant", "So.")],
                     3: [("user", "First."), ("assistant", "Second.")], None: [("user", "Alone."), ("assistant", "")]}
    assert text_digests(turns).count() == 3


def test_no_conversations(spark):
    plans, turns = repair_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert plans.count() == turns.count() == text_digests(turns).count() == 0

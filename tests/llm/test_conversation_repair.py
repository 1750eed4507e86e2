"""Conversation repair against a search over all edits.  All turns are made up for the tests."""

import heapq
import random
import re

from custodian.llm.conversation_repair import repair, repair_conversations, turn_faults


def cheapest_repair(turns, faults):
    """Edits tried in order of cost, then of their initials, until the roles are well formed."""
    queue, seen = [(0, "", 0, "", ())], set()
    while True:
        cost, edits, row, roles, kept = heapq.heappop(queue)
        if (row, roles[-2:]) in seen or not re.fullmatch("s?(ua)*u?", roles):
            continue
        seen.add((row, roles[-2:]))
        if row == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, edits, list(kept)
        for role in ("user", "assistant"):
            heapq.heappush(queue, (cost + 3, edits + "I", row, roles + role[0], (*kept, (role, ""))))
        if row < len(turns):
            role, text = turns[row]
            heapq.heappush(queue, (cost + 4, edits + "D", row + 1, roles, kept))
            if faults[row] not in ("blank", "duplicate"):
                cut = 3 if faults[row] else 0
                heapq.heappush(queue, (cost + cut, edits + "K", row + 1, roles + (role[:1] or "?"), (*kept, (role, text))))
                for new in ("user", "assistant"):
                    heapq.heappush(queue, (cost + cut + 3, edits + "R", row + 1, roles + new[0], (*kept, (new, text))))


def test_repairs_equal_the_cheapest_of_all_edits():
    draw = random.Random(3)
    for _ in range(1500):
        turns = [(draw.choice(["user", "assistant", "system", "tool", " ", ""]), draw.choice(["a.", "b!", "c", "", " ", "d?", "e. ", "f"]))
                 for _ in range(draw.randint(0, 8))]
        faults = turn_faults(turns)
        assert repair(turns, faults) == cheapest_repair(turns, faults)


def test_long_conversations_take_time_in_proportion():
    turns = [("system", f"{i}.") for i in range(30_000)]
    cost, edits, repaired = repair(turns, turn_faults(turns))
    assert (cost, len(repaired)) == (3 * 29_998 + 4, 29_999)
    assert edits.count("R") == 29_998


def test_rows_become_one_repair_per_conversation(spark):
    rows = [(1, 5, "assistant", "Yes."), (1, 1, "user", "Really?"), (1, 1, "user", "Really?"), (1, None, "system", "Be brief."),
            (2, None, None, None), (3, 7, "user", "Hello"), (3, 9, "user", "Hello there.")]
    turns = spark.createDataFrame([(*r, "clash") for r in rows], "conv_id long, turn int, role string, text string, audit string")
    got = {r.conv_id: r for r in repair_conversations(turns).collect()}
    first = got[1]
    assert (first.gaps, first.blank, first.duplicate, first.truncated, first.illegal, first.cost, first.audit) == (3, 0, 1, 0, 1, 4, "KKDK")
    assert [tuple(t) for t in first.repaired] == [("system", "Be brief."), ("user", "Really?"), ("assistant", "Yes.")]
    assert (got[2].gaps, got[2].blank, got[2].cost, got[2].audit, got[2].repaired) == (0, 1, 4, "D", [])
    assert (got[3].gaps, got[3].truncated, got[3].illegal, got[3].cost, got[3].audit) == (1, 1, 1, 6, "KR")
    assert repair_conversations(turns.limit(0)).count() == 0

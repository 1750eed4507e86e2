"""Repair of a conversation's structure at the least cost.

A conversation should be an optional system turn and then pairs of a user and an assistant
turn.  Its rows and the role that may come next form a lattice, whose arcs are edits with
integer costs.  An auction finds the cheapest way through: every node has a price, and a path
is extended over the best arc while that keeps its end's price, or else the price is raised
and the path drawn back.  At the end all prices are exact distances, so the arcs whose cost
is the difference of their prices are those of cheapest repairs.  They are followed in
alphabetical order of the edits.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DELETE, INSERT, REROLE, TRUNCATED = 4, 3, 3, 3

_SPACE = " \t\n\v\f\r"
#: What a conversation holds so far: nothing, a system turn, an open user turn, whole pairs.
_EMPTY, _SYSTEM, _USER, _PAIRS = range(4)
#: The role that an inserted or renamed turn gets, and what the conversation then holds.
_NEXT = {_EMPTY: ("user", _USER), _SYSTEM: ("user", _USER), _USER: ("assistant", _PAIRS), _PAIRS: ("user", _USER)}

Turn = tuple[str, str]
Arc = tuple[str, int, int]


def turn_faults(turns: list[Turn]) -> list[str | None]:
    """The first fault of each turn: blank, duplicate of an earlier turn, truncated, or None."""
    seen, faults = set(), []
    for turn in turns:
        text = turn[1].strip(_SPACE)
        faults.append("blank" if not text else "duplicate" if turn in seen
                      else "truncated" if text[-1] not in ".!?" else None)
        seen.add(turn)
    return faults


def _arcs(turns: list[Turn], faults: list[str | None], node: int) -> list[Arc]:
    """(edit, cost, node it leads to), in alphabetical order of the edits; a node is 4 * rows done + state."""
    row, state = divmod(node, 4)
    role, then = _NEXT[state]
    insert = ("I", INSERT, 4 * row + then)
    if row == len(turns):
        return [insert]
    arcs = [("D", DELETE, node + 4), insert]
    if faults[row] in ("blank", "duplicate"):
        return arcs
    extra = TRUNCATED if faults[row] else 0
    initial = turns[row][0][:1]
    if initial == role[0]:
        arcs.append(("K", extra, 4 * row + 4 + then))
    elif initial == "s" and state == _EMPTY:
        arcs.append(("K", extra, 4 * row + 4 + _SYSTEM))
    arcs.append(("R", REROLE + extra, 4 * row + 4 + then))
    return arcs


def auction_prices(turns: list[Turn], faults: list[str | None]) -> list[int]:
    """The least cost from every node to a well-formed end.

    Nodes take turns as the origin of the path, the last rows first.  A path that reaches
    a node settled before is a shortest one, and so are all its parts.  A row's prices start
    from the lowest of the next row, which no repair can undercut, so that they rise only
    a few steps however long the conversation is.
    """
    size = 4 * len(turns) + 4
    price, settled = [0] * size, [False] * size
    settled[size - 4 + _EMPTY] = settled[size - 4 + _PAIRS] = True
    for origin in reversed(range(size)):
        if origin % 4 == 3 and origin < size - 4:
            price[origin - 3:origin + 1] = [min(price[origin + 1:origin + 5])] * 4
        path = [origin]
        while not settled[path[-1]]:
            end = path[-1]
            best, onward = min((cost + price[after], after) for _, cost, after in _arcs(turns, faults, end))
            if price[end] < best:
                price[end] = best
                if len(path) > 1:
                    path.pop()
            else:
                path.append(onward)
        for node in path:
            settled[node] = True
    return price


def repair(turns: list[Turn], faults: list[str | None]) -> tuple[int, str, list[Turn]]:
    """(cost, edits, repaired turns) of the cheapest repair, the alphabetically first of equals.

    Edits are Keep, Rerole, Delete and Insert, by their initials.
    """
    price = auction_prices(turns, faults)
    node, edits, repaired = 0, [], []
    while node < 4 * len(turns) or price[node]:
        edit, _, after = next(a for a in _arcs(turns, faults, node) if a[1] + price[a[2]] == price[node])
        row, state = divmod(node, 4)
        if edit == "K":
            repaired.append(turns[row])
        elif edit != "D":
            repaired.append((_NEXT[state][0], turns[row][1] if edit == "R" else ""))
        edits.append(edit)
        node = after
    return price[0], "".join(edits), repaired


_ALLOWED = {"su", "ua", "au"}
_TURN = pa.struct([("role", pa.string()), ("text", pa.string())])
_COUNTS = ("blank", "duplicate", "truncated", "illegal", "cost")


def _repair_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out: dict[str, list] = {name: [] for name in (*_COUNTS, "audit", "repaired")}
        for rows in batch["turns"]:
            turns = [(t["role"], t["text"]) for t in rows.as_py()]
            faults = turn_faults(turns)
            cost, audit, repaired = repair(turns, faults)
            for fault in ("blank", "duplicate", "truncated"):
                out[fault].append(faults.count(fault))
            initials = [role[:1] for role, _ in turns]
            out["illegal"].append(sum(a + b not in _ALLOWED for a, b in zip(initials, initials[1:])))
            out["cost"].append(cost)
            out["audit"].append(audit)
            out["repaired"].append([{"role": role, "text": text} for role, text in repaired])
        columns = [pa.array(out[c], pa.int64()) for c in _COUNTS]
        yield pa.RecordBatch.from_arrays(
            [batch["conv_id"], batch["gaps"], *columns, pa.array(out["audit"], pa.string()),
             pa.array(out["repaired"], pa.list_(_TURN))], ["conv_id", "gaps", *_COUNTS, "audit", "repaired"])


def repair_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation from rows of conv_id, turn, role and text.

    Columns: conv_id; gaps, the turn numbers missing between the first and the last;
    how many turns are blank, duplicate (same role and text as an earlier one) or truncated
    (not ending in . ! or ?); illegal, the neighbours whose roles don't follow each
    other; cost and audit of the cheapest repair; repaired, an array of role and text.

    Blank and duplicate turns are always deleted.  Turns are in order of `turn`, NULL
    first, then of role and text; repeated rows are all taken.  A NULL role or text is one
    space.  Roles count by their first letter; a turn of any other role can only be deleted
    or given a new role.  A conversation is one row and so one task's work, but takes
    time in proportion to its turns.  Other columns are ignored.
    """
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
                        *[F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c) for c in ("role", "text")])
    grouped = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))
    numbers = F.filter(F.array_distinct("turns.turn"), lambda t: t.isNotNull())
    gaps = F.coalesce(F.array_max(numbers) - F.array_min(numbers) + 1 - F.size(numbers), F.lit(0)).cast("long")
    # Without the numbers, only role and text go to Python.
    bare = F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    counts = ", ".join(f"{c} long" for c in ("gaps", *_COUNTS))
    return grouped.select("conv_id", gaps.alias("gaps"), bare.alias("turns")).mapInArrow(
        _repair_batches, f"conv_id long, {counts}, audit string, repaired array<struct<role:string,text:string>>")

"""Faults in conversations, and the cheapest edits that mend their structure.

A mended conversation has at most one system turn, first, and then user and
assistant turns in alternation, ending with an assistant. Roles are told by their
first letter. Turns may be kept, given the role that is due, or deleted, and empty
turns may be inserted. Blank turns and repeats must go; a truncated one costs
a little to keep.

The edits of a conversation are arcs between points (turns read, last role), and
mending it is a shortest path, found by auction: every point has a price, at
most what remains to be paid from there. A path grows from a point along arcs
whose cost and far price make up the near price. Where there is none, the end of
the path raises its price to the least offer and drops out. Once the path reaches a
point with a final price, all prices on it are final. Points are settled from the
last turn back, so that paths stay short. On final prices the cheapest ways are
just the arcs without slack, and the first one by edit letters is read off.

Cases: a null role or text counts as empty, a null number comes first; turns with
one number are ordered by role and text; repeated turns are faults as named; a row
with neither number, role nor text only names its conversation, which may then
have no turns; rows without a conversation id form one conversation; texts are read
whole; other columns do not matter; an empty table gives an empty table. A
conversation is one row of output, so its turns meet in one task.
"""

from __future__ import annotations

from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLANKS = " \t\n\v\f\r"
DELETE, INSERT, REROLE, TRUNCATED = 3, 2, 2, 1
#: Last role so far: none, system, user, assistant. A conversation may end after the first and the last.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The role that is due after each.
DUE = (USER, USER, ASSISTANT, USER)
NAMES = {USER: "user", ASSISTANT: "assistant"}
#: Where a kept role leads.
KEPT = ({"s": SYSTEM, "u": USER}, {"u": USER}, {"a": ASSISTANT}, {"u": USER})
LEGAL = {"su", "ua", "au"}


def _arcs(turns: str) -> list[list[tuple[str, int, int]]]:
    """Edit letter, cost and next point of each arc, by point and letter; the last point is the end.

    A turn is the first letter of its role, a capital if it is truncated, or "-" if it must go.
    """
    arcs = []
    for at, turn in enumerate([*turns, ""]):
        for last, due in enumerate(DUE):
            here = [("I", INSERT, 4 * at + due)]
            if turn:
                here.insert(0, ("D", DELETE, 4 * at + 4 + last))
            elif last in (START, ASSISTANT):
                here.append(("", 0, 4 * len(turns) + 4))
            if turn and turn != "-":
                extra = TRUNCATED * turn.isupper()
                if turn.lower() in KEPT[last]:
                    here.append(("K", extra, 4 * at + 4 + KEPT[last][turn.lower()]))
                here.append(("R", REROLE + extra, 4 * at + 4 + due))
            arcs.append(here)
    return arcs


def _settle(start: int, arcs: list, price: list[int], final: list[bool]) -> None:
    """Make the price of a point final."""
    path = [start]
    while not final[path[-1]]:
        end = path[-1]
        offer, following = min((cost + price[to], to) for _, cost, to in arcs[end])
        if price[end] < offer:
            price[end] = offer
            if len(path) > 1:
                path.pop()
        else:
            path.append(following)
    for point in path:
        final[point] = True


@lru_cache(maxsize=10_000)
def cheapest_edits(turns: str) -> tuple[int, str]:
    """Cost and letters (Delete, Insert, Keep, Rerole) of the cheapest edits; of several, the first by letters."""
    arcs = _arcs(turns)
    price, final = [0] * (len(arcs) + 1), [False] * len(arcs) + [True]
    for point in reversed(range(len(arcs))):
        _settle(point, arcs, price, final)
    at, letters = 0, []
    while at < len(arcs):
        letter, _, at = next(arc for arc in arcs[at] if price[at] == arc[1] + price[arc[2]])
        letters.append(letter)
    return price[0], "".join(letters)


def _edited(turns: list[tuple[str, str]], letters: str) -> list[dict[str, str]]:
    last, left, out = START, iter(turns), []
    for letter in letters:
        role, text = (None, "") if letter == "I" else next(left)
        if letter == "D":
            continue
        last = KEPT[last][role[0]] if letter == "K" else DUE[last]
        out.append({"role": role if letter == "K" else NAMES[last], "text": text})
    return out


def _repaired(rows: list[dict]) -> dict:
    numbers = {row["turn"] for row in rows} - {None}
    turns = [(row["role"] or "", row["text"] or "") for row in rows]
    faults, seen, kinds = {"blank": 0, "duplicate": 0, "truncated": 0}, set(), []
    for turn in turns:
        said = turn[1].rstrip(BLANKS)
        fault = "blank" if not said else "duplicate" if turn in seen else "truncated" if said[-1] not in ".!?" else None
        seen.add(turn)
        if fault:
            faults[fault] += 1
        kind = turn[0][:1] if turn[0][:1] in ("s", "u", "a") else "o"  # any other role can't be kept
        kinds.append("-" if fault in ("blank", "duplicate") else kind.upper() if fault else kind)
    cost, letters = cheapest_edits("".join(kinds))
    return faults | {
        "gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
        "illegal": sum(a[0][:1] + b[0][:1] not in LEGAL for a, b in zip(turns, turns[1:], strict=False)),
        "cost": cost, "audit": letters, "repaired": _edited(turns, letters)}


def repair_conversations(rows: DataFrame) -> DataFrame:
    """One row for each ``conv_id``: its faults, the ``cost`` and letters (``audit``) of its edits, and the ``repaired`` turns.

    ``gaps`` counts numbers missing between turns; ``blank``, ``duplicate`` and
    ``truncated`` count turns by their first fault, and ``illegal`` the
    neighbours whose roles do not follow each other.
    """
    turn = F.struct("turn", "role", "text")
    said = F.coalesce(F.col("turn").cast("string"), "role", "text").isNotNull()
    grouped = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.when(said, turn))).alias("turns"))
    counts = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    turns = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
    kind = pa.struct([*((name, pa.int64()) for name in counts), ("audit", pa.string()), ("repaired", turns)])

    def of_all(conversations: pa.Array) -> pa.Array:
        return pa.array([_repaired(turns.as_py()) for turns in conversations], kind)

    schema = ", ".join(f"{name} long" for name in counts) + ", audit string, repaired array<struct<role string, text string>>"
    repair = F.arrow_udf(of_all, schema).asNondeterministic()
    return grouped.select("conv_id", repair("turns").alias("out")).select("conv_id", "out.*")


def repair_digests(rows: DataFrame) -> DataFrame:
    """As :func:`repair_conversations`, with a digest of the repaired turns instead of them."""
    told = F.transform("repaired", lambda turn: F.concat(turn["role"], F.lit(":"), turn["text"]))
    return repair_conversations(rows).withColumn("repaired_sha256", F.sha2(F.array_join(told, "\n"), 256)).drop("repaired")

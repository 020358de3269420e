"""Repaired conversations against a plain search of all edits."""

import itertools

from hypothesis import given, settings
from hypothesis import strategies as st

from revwatch.llm.chat_repair import cheapest_edits, repair_conversations, repair_digests

DUE = {"": "u", "s": "u", "u": "a", "a": "u"}


def searched(turns: str) -> tuple[int, str]:
    """The least (cost, letters) by relaxing every point until nothing changes."""
    best = {(at, last): (10**6, "") for at in range(len(turns) + 1) for last in DUE}
    changed = True
    while changed:
        changed = False
        for at, last in best:
            ways = [(0, "")] if at == len(turns) and last in ("", "a") else []

            def go(letter, cost, to, role):
                ways.append((cost + best[to, role][0], letter + best[to, role][1]))

            go("I", 2, at, DUE[last])
            if at < len(turns):
                turn, extra = turns[at].lower(), int(turns[at].isupper())
                go("D", 3, at + 1, last)
                if turn != "-":
                    go("R", 2 + extra, at + 1, DUE[last])
                    if turn == DUE[last] or (turn == "s" and last == ""):
                        go("K", extra, at + 1, turn)
            if min(ways) < best[at, last]:
                best[at, last], changed = min(ways), True
    return best[0, ""]


def test_all_short_conversations():
    for n in range(5):
        for turns in itertools.product("suaoSUAO-", repeat=n):
            assert cheapest_edits("".join(turns)) == searched("".join(turns))


@settings(max_examples=300, deadline=None)
@given(st.text("suaoSUAO-", max_size=14))
def test_longer_conversations(turns):
    assert cheapest_edits(turns) == searched(turns)


def test_long_conversation_is_settled_turn_by_turn():
    assert cheapest_edits("s" + "ua" * 5000 + "u") == (2, "K" * 10_002 + "I")


def test_faults_and_repairs(spark):
    # Made-up turns, each with a fault of its own.
    rows = [
        (1, 1, "user", "Hi."), (1, 2, "user", "Hi."), (1, 5, "assistant", "cut off"), (1, 6, "assistant", " \n"),
        (2, None, None, None), (3, None, "system", "Rules."), (3, 1, None, "Who?"), (3, 1, "assistant", "Me!\n"), (3, 1, "assistant", "Me!\n"),
        (None, 1, "tool", "x" * 300_000),
    ]
    table = spark.createDataFrame([(*row, "extra") for row in rows], "conv_id long, turn long, role string, text string, cost string")
    got = {r.conv_id: r for r in repair_conversations(table).collect()}
    one, none, odd, loose = got[1], got[2], got[3], got[None]
    assert (one.gaps, one.blank, one.duplicate, one.truncated, one.illegal) == (2, 1, 1, 1, 2)
    assert (one.cost, one.audit) == (7, "KDKD") and [tuple(t) for t in one.repaired] == [("user", "Hi."), ("assistant", "cut off")]
    assert (none.gaps, none.cost, none.audit, none.repaired) == (0, 0, "", [])
    assert (odd.gaps, odd.duplicate, odd.illegal, odd.cost, odd.audit) == (0, 1, 3, 5, "KRKD")
    assert [t.role for t in odd.repaired] == ["system", "user", "assistant"]
    assert (loose.truncated, loose.cost, loose.audit) == (1, 3, "D") and loose.repaired == []
    assert repair_digests(table.limit(0)).count() == 0

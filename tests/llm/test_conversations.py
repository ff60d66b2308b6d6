"""Conversation repair against a search of all edits, and the defined results for odd rows.  All turns are made up."""

from __future__ import annotations

import hashlib
import itertools
import random

from tickforge.llm.conversations import (
    FAULTS, INITIALS, MOVES, mark_faults, plan, repair_conversations, repair_report,
)

SCHEMA = "conv_id long, turn long, role string, text string"


def kind(initial: str, fault: str | None) -> int:
    return (INITIALS.index(initial) if initial in INITIALS else 3) * 4 + (FAULTS.index(fault) + 1 if fault else 0)


def is_sound(roles: str) -> bool:
    pairs = roles.removeprefix("s")
    return roles == "" or (pairs != "" and pairs == "ua" * (len(pairs) // 2))


def search(turns: list[tuple[str, str | None]]) -> tuple[int, str]:
    """Least cost and audit over every way to edit the turns, with up to two turns inserted at each place."""
    choices = []
    for initial, fault in turns:
        own = [("D", "", 3)]
        if fault in (None, "truncated"):
            more = 1 if fault else 0
            own += [("K", initial, more), ("R", "u", 2 + more), ("R", "a", 2 + more)]
        choices += [[("I" * n, "".join(r), 2 * n) for n in range(3) for r in itertools.product("ua", repeat=n)], own]
    choices.append([("I" * n, "".join(r), 2 * n) for n in range(3) for r in itertools.product("ua", repeat=n)])
    found = []
    for way in itertools.product(*choices):
        if is_sound("".join(roles for _, roles, _ in way)):
            found.append((sum(c for _, _, c in way), "".join(letters for letters, _, _ in way)))
    return min(found)


def test_cheapest_edits_equal_full_search():
    rng = random.Random(3)
    cases = [[(a, f)] for a in "suax" for f in (None, *FAULTS)]
    cases += [[(rng.choice("ssuuuaaax"), rng.choice((None, None, None, *FAULTS))) for _ in range(n)] for n in (2, 3) for _ in range(60)]
    for turns in cases:
        cost, changes = plan(bytes(kind(*t) for t in turns))
        assert (cost, "".join(c[0] for c in changes)) == search(turns), turns


def test_long_conversations_cost_no_more_than_a_table_of_all_states():
    rng = random.Random(4)
    for n in (50, 1001):
        kinds = bytes(rng.randrange(len(MOVES) - 1) for _ in range(n))
        left = {0: (0, "")}
        for k in (*kinds, len(MOVES) - 1):
            after: dict = {}
            for (a, b), (cost, letters) in MOVES[k].items():
                if a in left:
                    offer = (left[a][0] + cost, left[a][1] + letters)
                    after[b] = min(after.get(b, offer), offer)
            left = after
        cost, changes = plan(kinds)
        assert (cost, "".join(c[0] for c in changes)) == left[0]


def test_repaired_turns(spark):
    turns = spark.createDataFrame([
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hello."), (1, 2, "user", "Hello."), (1, 5, "assistant", "Hi."), (1, 6, "user", "Bye."),
        (2, None, "assistant", " "), (2, None, None, None),
        (3, 0, "user", "What is"), (3, 1, "user", "It is rain."),
        (None, 0, "user", "Lost."),
    ], SCHEMA)
    out = repair_conversations(turns).orderBy("conv_id", "place").collect()
    assert [(r.conv_id, r.change, r.role, r.text) for r in out] == [
        (1, "K", "system", "Be kind."), (1, "K", "user", "Hello."), (1, "K", "assistant", "Hi."), (1, "K", "user", "Bye."), (1, "I", "assistant", ""),
        (3, "K", "user", "What is"), (3, "R", "assistant", "It is rain."),
    ]
    report = {r.conv_id: r for r in repair_report(turns).collect()}
    assert set(report) == {1, 2, 3}
    assert report[1][1:8] == (2, 0, 1, 0, 1, 5, "KKDKKI")
    assert report[2][1:8] == (0, 2, 0, 0, 1, 6, "DD")
    assert report[3][1:8] == (0, 0, 0, 1, 1, 3, "KR")
    assert report[3].repaired_sha256 == hashlib.sha256(b"user:What is\nassistant:It is rain.").hexdigest()
    assert report[2].repaired_sha256 == hashlib.sha256(b"").hexdigest()


def test_extra_columns_and_empty_table(spark):
    turns = spark.createDataFrame([(1, 0, "user", "A.", "x", 5)], SCHEMA + ", position string, kind int")
    assert mark_faults(turns).count() == repair_report(turns).count() == 1
    assert repair_report(turns.where("false")).collect() == []

import itertools
import random
import re

import pytest

from orrery.llm.conversation_repair import BLANK, DUPLICATE, SOUND, TRUNCATED, Costs, repair, repair_conversations


def cheapest(initials, faults):
    """Least (cost, audit) among all edits with up to two insertions in each place."""
    gaps = [(0, "", ""), *((3 * len(r), "I" * len(r), r) for r in ("u", "a", "ua", "au", "uu", "aa"))]
    choices = []
    for name, fault in zip(initials, faults):
        own = [(4, "D", "")]
        if fault not in (BLANK, DUPLICATE):
            extra = 3 if fault == TRUNCATED else 0
            own += [(extra, "K", name), (3 + extra, "R", "u"), (3 + extra, "R", "a")]
        choices += [gaps, own]
    found = []
    for edits in itertools.product(*choices, gaps):
        cost, audit, roles = (sum(e[0] for e in edits), *("".join(e[k] for e in edits) for k in (1, 2)))
        if re.fullmatch("(s?(ua)+)?", roles):
            found.append((cost, audit))
    return min(found)


def test_repairs_equal_an_exhaustive_search():
    rng = random.Random(5)
    for _ in range(60):
        n = rng.randrange(4)
        initials = "".join(rng.choice("suax") for _ in range(n))
        faults = [rng.choice([SOUND, SOUND, BLANK, DUPLICATE, TRUNCATED]) for _ in range(n)]
        cost, audit, turns = repair(initials, tuple(faults))
        assert (cost, audit) == cheapest(initials, faults), (initials, faults)
        roles = "".join(r[:1] or initials[i] for i, r in turns)
        assert re.fullmatch("(s?(ua)+)?", roles)


def test_long_conversations_take_linear_memory():
    initials = "u" * 30_000
    cost, audit, turns = repair(initials, (SOUND,) * len(initials))
    assert cost == 45_000 and len(turns) == 30_000 and audit == "KR" * 15_000


def test_free_insertions_are_refused():
    with pytest.raises(ValueError):
        Costs(insert=0)


def test_faults_and_repaired_turns(spark):
    # Turns made up for the test, with every fault.
    rows = [
        (1, 0, "system", "Be brief.", "x"), (1, 1, "user", "Why?", "x"), (1, 4, "user", "Why?", "x"), (1, 5, "assistant", "Because", "x"),
        (2, None, None, "Hm.", "x"), (2, None, "assistant", " \n\t", "x"),
        (3, 7, "user", None, "x"),
        (None, 0, "user", "Is it?  \n", "x"), (None, 1, "assistant", "It is!", "x"),
    ]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, conversation string")
    got = {r["conversation"]: r for r in repair_conversations(turns).collect()}
    counts = {k: tuple(r)[1:8] for k, r in got.items()}
    assert counts == {
        1: (2, 0, 1, 1, 1, 7, "KKDK"),
        2: (0, 1, 0, 0, 1, 8, "DD"),
        3: (0, 1, 0, 0, 0, 4, "D"),
        None: (0, 0, 0, 0, 0, 0, "KK"),
    }
    assert [tuple(t) for t in got[1]["repaired"]] == [("system", "Be brief."), ("user", "Why?"), ("assistant", "Because")]
    assert got[2]["repaired"] == [] and [t["text"] for t in got[None]["repaired"]] == ["Is it?  \n", "It is!"]
    assert repair_conversations(turns.limit(0)).collect() == []


def test_inserted_turns_are_empty(spark):
    turns = spark.createDataFrame([(1, 0, "assistant", "Hello.")], "conv_id long, turn long, role string, text string")
    row = repair_conversations(turns).first()
    assert (row["cost"], row["audit"]) == (3, "IK")
    assert [tuple(t) for t in row["repaired"]] == [("user", ""), ("assistant", "Hello.")]

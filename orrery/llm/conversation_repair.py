"""Repair the turn structure of conversations at the least cost.

A repaired conversation has an optional system turn, then user and assistant
turns in alternation, ending with the assistant: ``(s?(ua)+)?`` in initials.
Every turn is kept, given another role or deleted, and empty turns may be
inserted. Faulty turns cost more to keep, or can't be kept.

The cheapest repair is a lightest derivation, found with Knuth's agenda. An
item says that the turns from some place on can be repaired, given the role
before them. An item follows from a later one and one edit, and its value is
the pair (cost, audit): the costs' sum, and the edits' initials in order. An
edit put in front never makes a value smaller, and keeps the order of two
values. So the smallest value on the agenda is final, and the search ends when
the item for the whole conversation is taken from it.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orrery.functions import ship_by_value

#: Everything else in a text is visible.
WHITE_SPACE = " \t\n\v\f\r"
#: Last visible characters of a whole text.
ENDS = ".!?"
SYSTEM, USER, ASSISTANT = "system", "user", "assistant"
#: Where a derivation stands: nothing yet, or after a turn of this initial. It may end in the first and the last.
STATES = ("", "s", "u", "a")
FINAL = (0, 3)
#: State and initial of the next turn to the state after it.
FOLLOWS = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
#: For each state, the steps that lead into it.
INTO = [[step for step, target in FOLLOWS.items() if target == state] for state in range(4)]


@dataclass(frozen=True)
class Costs:
    """What edits cost. Keeping a turn is free; a truncated turn that isn't deleted adds ``truncated``."""

    rerole: int = 3
    delete: int = 4
    insert: int = 3
    truncated: int = 3

    def __post_init__(self):
        if min(self.rerole, self.delete, self.truncated) < 0 or self.insert < 1:
            raise ValueError("costs must not be negative, and an insertion must cost something")


#: Conversations whose repair a worker remembers.
REMEMBERED = 1000
#: Faults of a turn, the first that applies, as codes for ``repair``.
SOUND, BLANK, DUPLICATE, TRUNCATED = range(4)


def repair(initials: str, faults: Sequence[int], costs: Costs = Costs()) -> tuple[int, str, list[tuple[int, str]]]:
    """Cost, audit and resulting turns of the cheapest repair; ties go to the audit that is least in ASCII order.

    A resulting turn is the number of its source, or -1 if inserted, and its
    new role, empty if kept. Memory grows with the number of turns.
    """
    n = len(initials)
    # Items are numbered place * 4 + state. Each has its cost, the edit in front, the item behind it and its new role.
    size = 4 * (n + 1)
    cost: list[float] = [math.inf] * size
    edit, behind, role = bytearray(size), [-1] * size, bytearray(size)
    final = bytearray(size)
    #: Finished items of a place, in the order of their audits.
    ranked: list[list[int]] = [[] for _ in range(n + 1)]

    def audit_less(e: int, item: int, f: int, other: int) -> bool:
        """Whether the audit ``e`` + that of ``item`` comes before ``f`` + that of ``other``.

        Equal edits lead to items of one place, whose order is known.
        """
        if e != f or item == other or item < 0 or other < 0:
            return e < f
        own = ranked[item // 4]
        return own.index(item) < own.index(other)

    agenda: list[tuple[int, int, int]] = []

    def offer(item: int, value: int, e: int, follower: int, new_role: int) -> None:
        if final[item] or value > cost[item]:
            return
        if value < cost[item] or audit_less(e, follower, edit[item], behind[item]):
            if value < cost[item]:
                # Among equal costs, items with fewer turns left to add come later: free edits only add turns.
                heapq.heappush(agenda, (value, n - item // 4, item))
            cost[item], edit[item], behind[item], role[item] = value, e, follower, new_role

    for state in FINAL:
        offer(4 * n + state, 0, 0, -1, 0)
    while True:
        value, _, item = heapq.heappop(agenda)
        if final[item]:
            continue
        final[item] = True
        place, after = divmod(item, 4)
        own = ranked[place]
        at = len(own)
        while at and audit_less(edit[item], behind[item], edit[own[at - 1]], behind[own[at - 1]]):
            at -= 1
        own.insert(at, item)
        if item == 0:
            break
        for state, name in INTO[after]:
            if name != "s":
                offer(4 * place + state, value + costs.insert, ord("I"), item, ord(name))
        if not place:
            continue
        fault, earlier = faults[place - 1], 4 * (place - 1)
        offer(earlier + after, value + costs.delete, ord("D"), item, 0)
        if fault in (BLANK, DUPLICATE):
            continue
        extra = costs.truncated if fault == TRUNCATED else 0
        for state, name in INTO[after]:
            if initials[place - 1] == name:
                offer(earlier + state, value + extra, ord("K"), item, 0)
            if name != "s":
                offer(earlier + state, value + extra + costs.rerole, ord("R"), item, ord(name))

    audit, turns, item = bytearray(), [], 0
    while behind[item] >= 0:
        audit.append(edit[item])
        if edit[item] != ord("D"):
            source = -1 if edit[item] == ord("I") else item // 4
            turns.append((source, {0: "", ord("u"): USER, ord("a"): ASSISTANT}[role[item]]))
        item = behind[item]
    return cost[0], audit.decode(), turns


def _first_faults(codes: list[dict]) -> list[int]:
    """The first fault of each turn; turns with the same role and text have the same key."""
    faults, seen = [], set()
    for c in codes:
        faults.append(BLANK if c["blank"] else DUPLICATE if c["key"] in seen else TRUNCATED if c["open"] else SOUND)
        seen.add(c["key"])
    return faults


def repair_conversations(
    turns: DataFrame,
    costs: Costs = Costs(),
    conversation: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
) -> DataFrame:
    """Find the faults of every conversation and repair it; one row each.

    Columns: ``conversation``; ``gaps``, numbers missing between its first and
    last turn; how many turns are ``blank``, else ``duplicate`` (role and text
    as an earlier one), else ``truncated`` (the last visible character ends no
    sentence); ``illegal``, neighbours whose roles can't follow each other;
    ``cost`` and ``audit`` of the cheapest repair, with a K, R, D or I for each
    turn kept, given another role, deleted or inserted; and ``repaired``, the
    resulting ``(role, text)``.

    Turns are taken by number, nulls first, then by role and text. A null role
    or text counts as one space, which is no role and blank. Roles are told by
    their first letter; others than system, user and assistant can't be kept.
    Rows without a conversation id form one conversation. Other columns are
    ignored; an empty table gives an empty result.

    A conversation becomes one row, so it must fit in a task. Its texts stay in
    the JVM; the search gets a few bytes for each turn.
    """
    own = F.struct(
        F.col(turn).alias("turn"),
        F.coalesce(F.col(role).cast("string"), F.lit(" ")).alias("role"),
        F.coalesce(F.col(text).cast("string"), F.lit(" ")).alias("text"),
    )
    grouped = turns.groupBy(F.col(conversation).alias("conversation")).agg(F.sort_array(F.collect_list(own)).alias("turns"))
    numbers = F.array_distinct(F.filter(F.col("turns.turn"), lambda t: t.isNotNull()))
    gaps = F.coalesce(F.array_max(numbers) - F.array_min(numbers) + 1 - F.size(numbers), F.lit(0))

    def code(t: Column) -> Column:
        shown = F.rtrim(t["text"], F.lit(WHITE_SPACE))
        return F.struct(
            F.left(t["role"], F.lit(1)).alias("initial"),
            (shown == "").alias("blank"),
            (~F.right(shown, F.lit(1)).isin(*ENDS)).alias("open"),
            F.unhex(F.sha2(F.concat(F.length(t["role"]), F.lit(":"), t["role"], t["text"]), 256)).alias("key"),
        )

    edits = "array<struct<source: int, role: string>>"
    counts = "blank: bigint, duplicate: bigint, truncated: bigint, illegal: bigint, cost: bigint, audit: string"

    # Most conversations look like others, so a worker remembers some results.
    known: dict[tuple, tuple] = {}

    def repaired(key: tuple[str, tuple[int, ...]]) -> tuple:
        if key not in known:
            if len(known) == REMEMBERED:
                known.clear()
            known[key] = repair(*key, costs)
        return known[key]

    @F.arrow_udf(f"struct<{counts}, edits: {edits}>")
    def plan(conversations: pa.Array) -> pa.Array:
        rows = []
        for codes in conversations:
            codes = codes.as_py()
            faults = _first_faults(codes)
            initials = "".join(c["initial"] or " " for c in codes)
            illegal = sum(pair not in ("su", "ua", "au") for pair in map("".join, zip(initials, initials[1:])))
            cost, audit, made = repaired((initials, tuple(faults)))
            rows.append(
                {"blank": faults.count(BLANK), "duplicate": faults.count(DUPLICATE), "truncated": faults.count(TRUNCATED),
                 "illegal": illegal, "cost": cost, "audit": audit, "edits": [{"source": s, "role": r} for s, r in made]}
            )
        kinds = [(c, pa.int64()) for c in ("blank", "duplicate", "truncated", "illegal", "cost")]
        edit = pa.struct([("source", pa.int32()), ("role", pa.string())])
        return pa.array(rows, pa.struct([*kinds, ("audit", pa.string()), ("edits", pa.list_(edit))]))

    def applied(e: Column) -> Column:
        source = F.get("turns", e["source"])
        return F.struct(
            F.when(e["role"] == "", source["role"]).otherwise(e["role"]).alias("role"),
            F.coalesce(source["text"], F.lit("")).alias("text"),
        )

    planned = grouped.withColumn("plan", plan(F.transform("turns", code)))
    return planned.select(
        "conversation", gaps.cast("long").alias("gaps"), "plan.blank", "plan.duplicate", "plan.truncated", "plan.illegal", "plan.cost", "plan.audit",
        F.transform("plan.edits", applied).alias("repaired"),
    )


ship_by_value(__name__)

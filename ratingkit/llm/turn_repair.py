"""Repair the turns of conversations with as few edits as possible.

A repaired conversation is empty, or an optional system turn and then user and assistant turns
by turns. Turns may be kept, given the other role, deleted, or added with no text.

1. Every turn gets its place in the order and its fault, if it has one.
2. The roles of a conversation are aligned to the alternating roles of each length that can be
   reached, by the dynamic program for edit distances. Seen from the end, a shorter alternating
   string is a part of a longer one, so that all lengths share a table. A simple repair gives a
   first cost, and lengths that would cost more are left out of the table.
3. Of the cheapest repairs, that with the least audit (the initials of its edits) is chosen. Only
   roles and faults go through this step; the texts are joined afterwards.
"""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingkit.llm.arrow import map_rows
from ratingkit.llm.scratch import Scratch

#: Costs of the edits. Keeping a turn costs nothing, but a truncated one that stays costs TRUNCATED.
REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
ROLES = {"u": "user", "a": "assistant"}
#: Something other than white space, and the last of it ending a sentence.
SAID, ENDED = r"[^\x20\x09-\x0D]", r"[.!?][\x20\x09-\x0D]*\z"


def _expected(left: int) -> str:
    """The role of the turn with `left` turns from it to the end of a repaired conversation."""
    return "a" if left % 2 else "u"


def _simple_cost(turns: list[tuple[str, str]]) -> int:
    """What it costs to delete faulty turns and give the others their roles by place."""
    stay = [t for t in turns if t[1] not in "bd"]
    stay = stay[: len(stay) // 2 * 2]
    wrong = sum(role != _expected(len(stay) - k) for k, (role, _) in enumerate(stay))
    return DELETE * (len(turns) - len(stay)) + REROLE * wrong + TRUNCATED * sum(fault == "t" for _, fault in stay)


@lru_cache(maxsize=10_000)
def cheapest_repair(roles: str, faults: str) -> tuple[int, str]:
    """Cost and audit of the best repair of a conversation.

    roles: the initial of each turn's role; faults: b (blank), d (duplicate), t (truncated) or -.
    """
    turns = list(zip(roles, faults, strict=True))
    most = _simple_cost(turns)
    never = most + 1
    rest = {0: 0}
    usable, dropped = 0, 0
    tables = [_with_inserts(rest, 0, 0, most)]
    for role, fault in reversed(turns):
        after, now = tables[-1], {}
        stays = fault not in "bd"
        usable, dropped = usable + stays, dropped + (not stays)
        extra = TRUNCATED if fault == "t" else 0
        for left, cost in after.items():
            now[left] = min(now.get(left, never), cost + DELETE)
            if stays:
                kept = cost + extra + (role != _expected(left + 1)) * REROLE
                now[left + 1] = min(now.get(left + 1, never), kept)
        tables.append(_with_inserts(now, usable, dropped, most))
    tables.reverse()

    found = [(cost, 0, left) for left, cost in tables[0].items() if left % 2 == 0]
    for at, (role, fault) in enumerate(turns):
        if role == "s" and fault not in "bd":
            head = DELETE * at + (TRUNCATED if fault == "t" else 0)
            found += [(head + cost, at + 1, left) for left, cost in tables[at + 1].items() if left and left % 2 == 0]
    least = min(cost for cost, _, _ in found)
    heads = (("D" * (start - 1) + "K" if start else "") + _audit(turns, tables, start, left) for cost, start, left in found if cost == least)
    return least, min(heads)


def _with_inserts(costs: dict[int, int], usable: int, dropped: int, most: int) -> dict[int, int]:
    """Allow turns to be added here, and leave out lengths that no repair of cost `most` has."""
    low = usable - (most - DELETE * dropped) // DELETE
    high = usable + (most - DELETE * dropped) // INSERT
    out, before = {}, None
    for left in range(max(low, 0), high + 1):
        cost = costs.get(left)
        if before is not None and (cost is None or before + INSERT < cost):
            cost = before + INSERT
        if cost is not None and cost <= most:
            out[left] = cost
        before = cost
    return out


def _audit(turns: list[tuple[str, str]], tables: list[dict[int, int]], at: int, left: int) -> str:
    """The least audit among the cheapest ways from turn `at` on, with `left` repaired turns to come."""
    edits = []
    while at < len(turns) or left:
        cost = tables[at][left]
        if at < len(turns) and tables[at + 1].get(left, cost) + DELETE == cost:
            edits.append("D")
            at += 1
        elif left and tables[at].get(left - 1, cost) + INSERT == cost:
            edits.append("I")
            left -= 1
        else:
            edits.append("K" if turns[at][0] == _expected(left) else "R")
            at, left = at + 1, left - 1
    return "".join(edits)


def _repaired(audit: str, places: list[int]) -> list[tuple[int | None, str | None]]:
    """Place of each repaired turn (None if it is new) and its role (None if it keeps its own)."""
    left = sum(edit != "D" for edit in audit)
    out, at = [], 0
    for edit in audit:
        if edit != "D":
            out.append((None if edit == "I" else places[at], None if edit == "K" else ROLES[_expected(left)]))
            left -= 1
        at += edit != "I"
    return out


class Repair:
    """The cheapest repairs of all conversations of a table.

    `summary` has a row per conversation: its id, the numbers of `blank`, `duplicate` and `truncated`
    turns (each counts once, in this order), `illegal` (neighbours whose roles can't follow each
    other), `cost` and `audit` (K keep, R change the role, D delete, I insert).
    `turns` has a row per repaired turn: the conversation's id, `position` from 0, role and text.

    Turns are ordered by number (null first), then role and text. Null role or text counts as
    empty. Rows with a null conversation id form one conversation. Other columns are ignored.
    A conversation's roles and faults must fit in a task, its texts needn't.
    """

    def __init__(self, messages: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"):
        scratch = Scratch(messages.sparkSession, "turn-repair")
        empty = lambda c: F.coalesce(F.col(c), F.lit(""))
        rows = messages.select(F.col(conversation).alias("tree"), F.col(turn).alias("turn"), empty(role).alias("role"), empty(text).alias("text"))
        order = ["tree", "turn", "role", "text"]
        placed = rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id())
        placed = scratch.save(placed.drop("turn"))

        words = F.sha2(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text"), 256)
        first = placed.groupBy("tree", words.alias("words")).agg(F.min("place").alias("place")).select("place", F.lit(True).alias("first"))
        fault = F.when(~F.col("text").rlike(SAID), "b").when(F.col("first").isNull(), "d").when(~F.col("text").rlike(ENDED), "t").otherwise("-")
        start = F.when(F.col("role") == "", "-").otherwise(F.substring("role", 1, 1))
        marks = placed.join(first, "place", "left").select("tree", F.struct("place", start.alias("role"), fault.alias("fault")).alias("mark"))
        grouped = marks.groupBy("tree").agg(F.sort_array(F.collect_list("mark")).alias("marks"))

        def repair(tree, marks):
            roles, faults = ("".join(m[c] for m in marks) for c in ("role", "fault"))
            cost, audit = cheapest_repair(roles, faults)
            illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))
            turns = [{"place": place, "role": role} for place, role in _repaired(audit, [m["place"] for m in marks])]
            yield tree, faults.count("b"), faults.count("d"), faults.count("t"), illegal, cost, audit, turns

        kind = placed.schema["tree"].dataType.simpleString()
        schema = f"tree {kind}, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string, turns array<struct<place:bigint,role:string>>"
        plans = scratch.save(map_rows(grouped, schema, repair))
        self.summary = plans.drop("turns").withColumnRenamed("tree", conversation)
        wanted = plans.select("tree", F.posexplode("turns").alias("position", "new"))
        wanted = wanted.select("tree", "position", F.col("new.place").alias("place"), F.col("new.role").alias("new_role"))
        both = wanted.join(placed.select("place", "role", "text"), "place", "left")
        self.turns = both.select(F.col("tree").alias(conversation), "position", F.coalesce("new_role", "role").alias(role), F.coalesce("text", F.lit("")).alias(text))

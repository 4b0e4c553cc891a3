import heapq
import random

from ratingkit.llm import queries
from ratingkit.llm.turn_repair import Repair, cheapest_repair

NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}


def search(roles, faults):
    """Cost and least audit by trying all edits, the cheapest first."""
    heap, done = [(0, "", 0, "")], {}
    best = None
    while heap:
        cost, audit, at, last = heapq.heappop(heap)
        if best and cost > best[0]:
            return best
        if at == len(roles) and last in ("", "a"):
            best = min(best or (cost, audit), (cost, audit))
        if done.setdefault((at, last), cost) < cost:
            continue
        if at < len(roles):
            heapq.heappush(heap, (cost + 2, audit + "D", at + 1, last))
        for role in NEXT[last]:
            if role != "s":
                heapq.heappush(heap, (cost + 5, audit + "I", at, role))
            if at < len(roles) and faults[at] not in "bd" and (role != "s" or roles[at] == "s"):
                same = roles[at] == role
                heapq.heappush(heap, (cost + 5 * (faults[at] == "t") + (not same), audit + ("K" if same else "R"), at + 1, role))
    return best


def test_costs_and_audits_are_the_least_of_all_repairs():
    chance = random.Random(3)
    for _ in range(1500):
        n = chance.randrange(9)
        roles, faults = "".join(chance.choices("uuaas-", k=n)), "".join(chance.choices("----tbd", k=n))
        assert cheapest_repair(roles, faults) == search(roles, faults), (roles, faults)


def test_long_conversation():
    cost, audit = cheapest_repair("ua" * 300 + "u", "-" * 601)
    assert cost == 2 and len(audit) == 601 and audit.count("D") == 1


def test_faults_edits_and_repaired_turns(spark):
    # Made-up chats; the second has only a blank turn, the third repeats one and lacks an answer.
    rows = [
        (1, 0, "system", "Be kind.", "x"), (1, 1, "user", "Hi!", "x"), (1, 2, "user", "Hello. ", "x"),
        (2, None, None, None, "x"),
        (3, 5, "user", "Why?", "x"), (3, 5, "user", "Why?", "x"), (3, 9, "assistant", "Because", "x"), (3, 7, "assistant", "So.", "x"),
    ]
    said = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, cost string")
    repair = Repair(said)
    summary = {r.conv_id: tuple(r)[1:] for r in repair.summary.collect()}
    assert summary == {1: (0, 0, 0, 1, 1, "KKR"), 2: (1, 0, 0, 0, 2, "D"), 3: (0, 1, 1, 2, 4, "KDKD")}
    turns = sorted(map(tuple, repair.turns.collect()))
    assert turns == [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi!"), (1, 2, "assistant", "Hello. "), (3, 0, "user", "Why?"), (3, 1, "assistant", "So."),
    ]
    ids = spark.createDataFrame([(1,), (2,), (3,), (4,)], "conv_id long")
    gaps = {r.conv_id: (r.gaps, r.audit) for r in queries.repair_digests(said, ids).collect()}
    assert gaps == {1: (0, "KKR"), 2: (0, "D"), 3: (2, "KDKD"), 4: (0, "")}


def test_no_conversations(spark):
    said = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert Repair(said).summary.count() == 0

"""Chat repair and the tree of shared beginnings against brute force; all chats are made up for the tests."""

import hashlib
import heapq
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from markbook.llm.chat_repair import KINDS, cheapest_edits, repair_conversations
from markbook.llm.prefix_tree import prefix_tree
from markbook.llm.turns import joined_sha256

SCHEMA = "conv_id bigint, turn bigint, role string, text string, place string, kind int"
# Role that may follow, per last role ("" at the start).
MAY_FOLLOW = {"": "su", "s": "u", "u": "a", "a": "u"}


@pytest.fixture(scope="module")
def chats(spark):
    def make(rows):
        return spark.createDataFrame([(*r, "other", 0) for r in rows], SCHEMA).repartition(3)
    return make


def least_edits(kinds):
    """Shortest path over (turn, last role), by cost and then by the text of the edits."""
    seen, paths = set(), [(0, "", 0, "", "")]
    while paths:
        cost, edits, at, last, roles = heapq.heappop(paths)
        if (at, last) in seen:
            continue
        seen.add((at, last))
        if at == len(kinds) and last in ("", "a"):
            return cost, edits, roles
        given = [r for r in MAY_FOLLOW[last] if r != "s"]
        for role in given:
            heapq.heappush(paths, (cost + 5, edits + "I", at, role, roles + role))
        if at < len(kinds):
            kind = kinds[at]
            heapq.heappush(paths, (cost + 2, edits + "D", at + 1, last, roles + "-"))
            if kind != "x":
                broken = 5 * kind.isupper()
                if kind.lower() in MAY_FOLLOW[last]:
                    heapq.heappush(paths, (cost + broken, edits + "K", at + 1, kind.lower(), roles + "-"))
                for role in given:
                    heapq.heappush(paths, (cost + 1 + broken, edits + "R", at + 1, role, roles + role))


def test_edits_are_the_first_of_the_cheapest():
    draw = random.Random(5)
    made = ["".join(draw.choice(KINDS[:-1] + "uaua") for _ in range(draw.randrange(15))) for _ in range(3000)]
    assert cheapest_edits(made) == [least_edits(kinds) for kinds in made]


def test_long_conversations_are_mended_in_blocks():
    assert cheapest_edits(["s" + "ua" * 50_000 + "u"]) == [(2, "K" * 100_001 + "D", "-" * 100_002)]
    assert cheapest_edits([]) == [] and cheapest_edits([""]) == [(0, "", "")]


def test_repair_reports_faults_and_returns_the_mended_turns(chats):
    report, repaired = repair_conversations(chats([
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 4, "user", "Hello?"), (1, 5, "user", " \t"),
        (1, 6, "assistant", "Good day."), (1, 7, "user", "And then"),
        (2, None, None, None), (3, None, "tool", "Fine.\n"), (3, 2, "assistant", "Yes!")]))
    assert {tuple(r) for r in report.collect()} == {
        (1, 2, 1, 1, 1, 2, 6, "KKDDKD"), (2, 0, 1, 0, 0, 0, 2, "D"), (3, 0, 0, 0, 0, 1, 1, "RK")}
    assert [tuple(r) for r in repaired.where("conv_id <> 2").orderBy("conv_id", "step").select("conv_id", "role", "text").collect()] == [
        (1, "system", "Be kind."), (1, "user", "Hello?"), (1, "assistant", "Good day."),
        (3, "user", "Fine.\n"), (3, "assistant", "Yes!")]


def test_turns_in_a_row_get_other_roles(chats):
    report, repaired = repair_conversations(chats([(1, 0, "user", "A."), (1, 1, "user", "B."), (1, 2, "user", "C."), (1, 3, "system", "D.")]))
    assert report.first()["cost"] == 2 and report.first()["audit"] == "KRKR"
    assert [r["role"] for r in repaired.orderBy("step").collect()] == ["user", "assistant"] * 2


def brute_tree(conversations):
    members = defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    children, leaves, saved = defaultdict(list), {}, {}
    for node in members:
        if node:
            children[node[:-1]].append(node)
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = sum(saved[c] for c in children[node]) + ((len(members[node]) - 1) * len(node[-1][1]) if node else 0)
    ends = {n: ",".join(str(c) for c in sorted(m) if len(conversations[c]) == len(n)) for n, m in members.items()}
    return {(min(m), len(n), min(members[n[:-1]]) if n else None, len(m), len(children[n]), leaves[n], saved[n],
             hashlib.sha256(ends[n].encode()).hexdigest()) for n, m in members.items()}


def test_tree_equals_brute_force(spark, chats):
    draw = random.Random(9)
    made = {c: [] for c in (-3, 5000)}
    for c in range(150):
        # Long shared beginnings that part inside, between and after blocks; some repeat whole.
        base = [("user" if i % 2 == 0 else "assistant", f"turn {i} é👍") for i in range(draw.choice([3, 7, 8, 9, 16, 30]))]
        made[c] = base[:draw.randrange(len(base) + 1)] + [("user", str(draw.randrange(3)))] * draw.randrange(3)
    rows = [(c, i, role, text) for c, turns in made.items() for i, (role, text) in enumerate(turns)]
    found = prefix_tree(chats(rows), spark.createDataFrame([(c,) for c in made], "conv_id bigint"))
    assert sorted(map(tuple, found.collect()), key=str) == sorted(brute_tree(made), key=str)


def test_tree_takes_nulls_as_empty_and_repeated_rows_as_turns(chats):
    found = prefix_tree(chats([(1, None, None, "a"), (1, None, "", "a"), (2, 0, "", "a")]))
    assert {tuple(r)[:7] for r in found.collect()} == {(1, 0, None, 2, 1, 1, 1), (1, 1, 1, 2, 1, 1, 1), (1, 2, 1, 1, 0, 1, 0)}


def test_joined_digests_follow_the_order_across_batches(spark):
    rows = spark.range(30_000).select((F.col("id") % 3).alias("k"), "id")
    found = joined_sha256(rows, F.col("k"), F.col("id"), F.col("id").cast("string"), "\n")
    want = {k: hashlib.sha256("\n".join(str(i) for i in range(k, 30_000, 3)).encode()).hexdigest() for k in range(3)}
    assert {r["key"]: r["sha256"] for r in found.collect()} == want


def test_empty_tables(chats):
    report, repaired = repair_conversations(chats([]))
    assert report.count() == repaired.count() == prefix_tree(chats([])).count() == 0

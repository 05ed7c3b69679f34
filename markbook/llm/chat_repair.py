"""Find faults in chat conversations and mend their structure with the cheapest edits.

A good conversation is an optional system turn and then pairs of a user and an assistant
turn, or nothing at all. Turns may be kept, given another role, deleted or inserted. The
cost of finishing from each state of this grammar is a vector of four numbers; less its
smallest number, only a few dozen different vectors occur. So one table, made in advance,
says for every vector behind a block of four turns which vector stands before the block.
Conversations are read from the end, a block at a time; then each block is opened again
from its end to read off the edits.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache, lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from markbook.llm.turns import SPACES, ordered_turns
from markbook.session import Scratch

KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 1, 2, 5, 5

# Kinds of turn: the initial of the role (o: any other), in capitals if the text breaks
# off, and x for turns that have to go. The last one stands for no turn and fills blocks.
KINDS = "suaoSUAOx-"
BLOCK = 4
# States: start, after a system turn, after a user turn, after an assistant turn.
NEXT = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
# The role that may come next by a new role or an insertion.
ROLE = ("u", "u", "a", "u")
GOOD_ENDS = (0, 3)

Costs = tuple[int, int, int, int]


def with_insertions(costs: list[int]) -> Costs:
    for _ in NEXT:
        costs = [min(own, INSERT + costs[NEXT[state][ROLE[state]]]) for state, own in enumerate(costs)]
    return tuple(costs)


def edits_of(kind: str, state: int) -> Iterator[tuple[str, int, int]]:
    """What may be done with a turn in a state: the edit's initial, its cost and the next state."""
    yield "D", DELETE, state
    if kind != "x":
        broken = TRUNCATED if kind.isupper() else 0
        if kind.lower() in NEXT[state]:
            yield "K", KEEP + broken, NEXT[state][kind.lower()]
        yield "R", REROLE + broken, NEXT[state][ROLE[state]]


def before_turn(kind: str, after: Costs) -> Costs:
    """Costs of finishing from each state before a turn, given those after it."""
    if kind == "-":
        return after
    return with_insertions([min(cost + after[then] for _, cost, then in edits_of(kind, state)) for state in range(4)])


END = with_insertions([0 if state in GOOD_ENDS else 10 * INSERT for state in range(4)])


@cache
def block_tables() -> tuple[list[Costs], np.ndarray, np.ndarray]:
    """All vectors that occur, and for each and every block of turns the vector before it and the cost added."""
    vectors, known, steps = [END], {END: 0}, []
    for vector in vectors:  # grows while it is read
        for kind in KINDS:
            costs = before_turn(kind, vector)
            least = min(costs)
            rest = tuple(c - least for c in costs)
            if rest not in known:
                known[rest] = len(vectors)
                vectors.append(rest)
            steps.append((known[rest], least))
    then, added = np.array(steps, np.int64).reshape(-1, len(KINDS), 2).transpose(2, 0, 1)
    block, cost = then, added
    for _ in range(BLOCK - 1):  # one more turn in front of each block
        block, cost = (np.stack([then[block, kind] for kind in range(len(KINDS))], axis=1),
                       np.stack([cost + added[block, kind] for kind in range(len(KINDS))], axis=1))
        block, cost = block.reshape(len(vectors), -1), cost.reshape(len(vectors), -1)
    return vectors, block, cost


@lru_cache(1 << 16)
def open_block(vector: int, block: int, state: int) -> tuple[str, str, int]:
    """The first of the cheapest edits of a block in text order, their roles, and the state after it."""
    kinds = [KINDS[block // len(KINDS) ** i % len(KINDS)] for i in reversed(range(BLOCK))]
    costs = [block_tables()[0][vector]]
    for kind in reversed(kinds):
        costs.append(before_turn(kind, costs[-1]))
    edits, roles = "", ""
    for kind, before, after in zip(kinds, costs[:0:-1], costs[-2::-1], strict=True):
        while kind != "-":
            ways = [(edit, then, edit != "I") for edit, cost, then in edits_of(kind, state)
                    if cost + after[then] == before[state]]
            if INSERT + before[NEXT[state][ROLE[state]]] == before[state]:
                ways.append(("I", NEXT[state][ROLE[state]], False))
            edit, then, used = min(ways)
            edits += edit
            roles += ROLE[state] if edit in "IR" else "-"
            state = then
            if used:
                break
    return edits, roles, state


def cheapest_edits(conversations: list[str]) -> list[tuple[int, str, str]]:
    """For each conversation, given as kinds of turn: cost, initials of the edits and roles given."""
    vectors, before, cost = block_tables()
    code = np.zeros(128, np.int64)
    code[np.frombuffer(KINDS.encode(), np.uint8)] = np.arange(len(KINDS))
    sizes = np.array([-(-len(c) // BLOCK) for c in conversations], np.int64)
    # Blocks are filled at their front, so that they end where the conversation ends.
    filled = "".join(c.rjust(n * BLOCK, "-") for c, n in zip(conversations, sizes.tolist(), strict=True))
    digits = code[np.frombuffer(filled.encode(), np.uint8)].reshape(-1, BLOCK)
    blocks = digits @ (len(KINDS) ** np.arange(BLOCK - 1, -1, -1))
    ends = np.cumsum(sizes)
    behind, total = np.zeros(len(blocks), np.int64), np.zeros(len(conversations), np.int64)
    vector, order = np.zeros(len(conversations), np.int64), np.argsort(-sizes, kind="stable")
    longer = len(conversations) - np.searchsorted(np.sort(sizes), np.arange(sizes.max(initial=0)), side="right")
    for turn, count in enumerate(longer.tolist()):
        some = order[:count]
        at = ends[some] - 1 - turn
        behind[at] = vector[some]
        total[some] += cost[vector[some], blocks[at]]
        vector[some] = before[vector[some], blocks[at]]
    total += np.array([v[0] for v in vectors])[vector]
    found, pairs = [], list(zip(behind.tolist(), blocks.tolist(), strict=True))
    for spent, end, size in zip(total.tolist(), ends.tolist(), sizes.tolist(), strict=True):
        state, parts = 0, []
        for vector_behind, block in pairs[end - size:end]:
            edits, roles, state = open_block(vector_behind, block, state)
            parts.append((edits, roles))
        while state not in GOOD_ENDS:
            parts.append(("I", ROLE[state]))
            state = NEXT[state][ROLE[state]]
        found.append((spent, "".join(e for e, _ in parts), "".join(r for _, r in parts)))
    return found


def _mend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = cheapest_edits(batch.column(1).to_pylist())
        cost, edits, roles = zip(*found, strict=True) if found else ((), (), ())
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(cost, pa.int64()), pa.array(edits, pa.string()), pa.array(roles, pa.string())],
            ["conv_id", "cost", "audit", "roles"])


def _unfold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per edit that leaves a turn; `place` is the turn that it changes."""
    names = pa.array(["assistant", "user"])
    for batch in batches:
        audits, roles = ("".join(batch.column(i).to_pylist()).encode() for i in (1, 2))
        edit, role = np.frombuffer(audits, np.uint8), np.frombuffer(roles, np.uint8)
        sizes = np.array([len(a) for a in batch.column(1).to_pylist()], np.int64)
        conversation = np.repeat(np.arange(len(sizes)), sizes)
        own = edit != ord("I")
        first = np.cumsum(sizes) - sizes
        turns_before = np.concatenate([[0], np.cumsum(own)])
        left = np.flatnonzero(edit != ord("D"))
        of, start = conversation[left], first[conversation[left]]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0).take(pa.array(of)), pa.array(left - start),
             pa.array(turns_before[left] - turns_before[start], mask=~own[left]),
             names.take(pa.array((role == ord("u"))[left].astype(np.int64), mask=(role == ord("-"))[left]))],
            ["conv_id", "step", "place", "new_role"])


def turn_faults(turns: DataFrame) -> DataFrame:
    """Ordered turns with their first fault: blank, duplicate, truncated or NULL.

    A duplicate has role and text of an earlier turn; a truncated text does not end in
    `.`, `!` or `?`. `initial` is the role's first letter; `kind` stands for what repairs need to know.
    """
    turns = ordered_turns(turns).withColumn("same", F.sha2(F.concat("role", F.lit("\0"), "text"), 256))
    first = turns.groupBy("conv_id", "same").agg(F.min("place").alias("first"))
    text = F.btrim("text", F.lit(SPACES))
    initial = F.substring("role", 1, 1)
    role = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    return (turns.join(first, ["conv_id", "same"])
            .withColumn("fault", F.when(text == "", "blank").when(F.col("place") > F.col("first"), "duplicate")
                        .when(~F.right(text, F.lit(1)).isin(".", "!", "?"), "truncated"))
            .withColumn("initial", initial)
            .withColumn("kind", F.when(F.col("fault").isin("blank", "duplicate"), "x")
                        .when(F.col("fault") == "truncated", F.upper(role)).otherwise(role))
            .select("conv_id", "place", "turn", "role", "text", "fault", "initial", "kind"))


def in_order(rows: DataFrame, letter: str, out: str, at_once: int = 4096) -> DataFrame:
    """Each conversation's letters joined to one text, first in parts of bounded length."""
    def joined(place: str, text: str):
        return F.array_join(F.transform(F.array_sort(F.collect_list(F.struct(place, text))), lambda s: s[text]), "")
    return (rows.groupBy("conv_id", F.floor(F.col("place") / at_once).alias("part")).agg(joined("place", letter).alias("text"))
            .groupBy("conv_id").agg(joined("part", "text").alias(out)))


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Measure and mend the conversations in turns (conv_id, turn, role, text).

    Returns two tables. The first has one row per conversation: conv_id, gaps (turn numbers missing between
    the smallest and the largest), turns with each first fault (blank, duplicate, truncated), illegal
    (neighbours whose roles may not follow each other), cost of the repair and audit: the
    edits' initials in order (Keep, Rerole, Delete, Insert; of equally cheap ones the first in text order).
    The second holds the mended turns: conv_id, step (rising), role and text.

    Keeping is free, a new role costs 1, a deletion 2 (blank and duplicate turns have to go), an
    insertion of an empty turn 5, and every truncated turn that stays 5 more. NULL role and text
    count as empty, so a turn without text is blank. `ordered_turns` tells how turns are ordered. Other columns are
    left out; an empty table gives empty results.
    """
    scratch = Scratch(turns.sparkSession, "chat-repair")
    turns = scratch.store(turn_faults(turns), "turns")
    kinds_of_fault = ("blank", "duplicate", "truncated")
    numbers = turns.groupBy("conv_id", "turn").agg(*[F.count_if(F.col("fault") == f).alias(f) for f in kinds_of_fault])
    faults = numbers.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).alias("gaps"),
        *[F.sum(f).alias(f) for f in kinds_of_fault])
    follower = turns.select("conv_id", (F.col("place") - 1).alias("place"), F.col("initial").alias("next"))
    illegal = (turns.join(follower, ["conv_id", "place"]).groupBy("conv_id")
               .agg(F.count_if(~F.concat("initial", "next").isin("su", "ua", "au")).alias("illegal")))
    mended = scratch.store(in_order(turns, "kind", "kinds").mapInArrow(
        _mend, f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, cost bigint, audit string, roles string"), "edits")
    report = (faults.join(illegal, "conv_id", "left").join(mended, "conv_id")
              .select("conv_id", "gaps", "blank", "duplicate", "truncated",
                      F.coalesce("illegal", F.lit(0)).alias("illegal"), "cost", "audit"))
    edits = mended.select("conv_id", "audit", "roles").mapInArrow(
        _unfold, f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, step bigint, place bigint, new_role string")
    repaired = (edits.join(turns.select("conv_id", "place", "role", "text"), ["conv_id", "place"], "left")
                .select("conv_id", "step", F.coalesce("new_role", "role").alias("role"),
                        F.coalesce("text", F.lit("")).alias("text")))
    return report, repaired

"""Repair the structure of conversations with the fewest changes.

A sound conversation is empty, or has pairs of a user's and an assistant's turn, after at most one system
turn.  Turns are kept, given another role, deleted or inserted; every change has a cost, and so has keeping a
turn whose text breaks off.  Blank turns and repeats of an earlier one must go.

The cheapest changes follow from a shortest path through four states: nothing yet, after the system turn,
after a user's turn, after an assistant's turn.  They are found by divide and conquer in linear space: the
costs of reaching each state from the front and of finishing from it meet in the middle of a conversation, the
best crossing is chosen, and both halves are solved in the same way.  No table of all turns and states is kept.

Texts are not gathered to decide: a task holds a few bytes for each turn of the conversation it works on, so
even one that has a large share of all turns can be repaired.  The changes are joined back to the turns.

Turns are taken in the order of ``turn`` (null first), then role and text.  A null role or text counts as
empty, rows that occur twice are repeats, and turns without a ``conv_id`` are left out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickforge.sources.storage import saved

DELETE_COST, REROLE_COST, INSERT_COST, TRUNCATED_COST = 3, 2, 2, 1
SPACES = " \t\n\v\f\r"
SOUND_PAIRS = ("su", "ua", "au")
INITIALS = "sua"
FAULTS = ("blank", "duplicate", "truncated")

START, SYSTEM, USER, ASSISTANT = range(4)
#: The role that a new or renamed turn gets in each state; the state after it.
NEXT_ROLE = {START: "user", SYSTEM: "user", USER: "assistant", ASSISTANT: "user"}
AFTER = {"user": USER, "assistant": ASSISTANT}

#: For one turn, or the end of a conversation: (state before, state after) -> (cost, letters of the changes).
Moves = dict[tuple[int, int], tuple[int, str]]


def turn_moves(initial: str, fault: str | None) -> Moves:
    """The cheapest changes at one turn: turns inserted before it, then what becomes of it."""
    moves: Moves = {}

    def offer(before: int, after: int, cost: int, letters: str) -> None:
        moves[before, after] = min(moves.get((before, after), (cost, letters)), (cost, letters))

    for before in range(4):
        state = before
        for inserted in range(3):  # more would only return to a state that fewer reach
            cost, letters = INSERT_COST * inserted, "I" * inserted
            offer(before, state, cost + DELETE_COST, letters + "D")
            if fault not in ("blank", "duplicate"):
                cost += TRUNCATED_COST * (fault == "truncated")
                following = AFTER[NEXT_ROLE[state]]
                offer(before, following, cost + REROLE_COST, letters + "R")
                if initial == NEXT_ROLE[state][0]:
                    offer(before, following, cost, letters + "K")
                elif initial == "s" and state == START:
                    offer(before, SYSTEM, cost, letters + "K")
            state = AFTER[NEXT_ROLE[state]]
    return moves


#: What can stand after the last turn: a sound conversation ends empty or with an assistant's turn.
END: Moves = {(START, START): (0, ""), (ASSISTANT, START): (0, ""), (USER, START): (INSERT_COST, "I"), (SYSTEM, START): (2 * INSERT_COST, "II")}
#: Moves for each kind of turn, numbered by role and fault; the last kind is the end.
MOVES = [turn_moves(initial, fault) for initial in (*INITIALS, "") for fault in (None, *FAULTS)] + [END]


def forward(kinds: bytes, state: int) -> dict[int, tuple[int, int]]:
    """After these turns, for each state: the least cost of reaching it, and the rank of its audit among all states.

    No audit begins another one here, as both have one letter for each turn and end with it.  So of two longer
    audits, the one with the lesser beginning is the lesser.
    """
    reached = {state: (0, 0)}
    for kind in kinds:
        best: dict[int, tuple[int, int, str]] = {}
        for (before, after), (cost, letters) in MOVES[kind].items():
            if before in reached:
                offer = (reached[before][0] + cost, reached[before][1], letters)
                if after not in best or offer < best[after]:
                    best[after] = offer
        order = sorted(best, key=lambda s: best[s][1:])
        reached = {s: (best[s][0], rank) for rank, s in enumerate(order)}
    return reached


def backward(kinds: bytes, state: int) -> dict[int, int]:
    """For each state before these turns: the least cost of getting from it to ``state``."""
    left = {state: 0}
    for kind in reversed(kinds):
        best: dict[int, int] = {}
        for (before, after), (cost, _) in MOVES[kind].items():
            if after in left:
                best[before] = min(best.get(before, 1 << 60), left[after] + cost)
        left = best
    return left


def cheapest_path(kinds: bytes, before: int, after: int) -> list[str]:
    """Letters for each turn on the cheapest way between two states; of equal ones, the least audit."""
    if len(kinds) == 1:
        return [MOVES[kinds[0]][before, after][1]]
    middle = len(kinds) // 2
    front, back = forward(kinds[:middle], before), backward(kinds[middle:], after)
    crossing = min((cost + back[s], rank, s) for s, (cost, rank) in front.items() if s in back)[2]
    return cheapest_path(kinds[:middle], before, crossing) + cheapest_path(kinds[middle:], crossing, after)


def plan(kinds: bytes) -> tuple[int, list[tuple[str, int | None, str | None]]]:
    """Cost of repairing a conversation, and its changes: letter, position of the turn if it has one, and new role."""
    steps = cheapest_path(kinds + bytes([len(MOVES) - 1]), START, START)
    changes, state, cost = [], START, 0
    for position, (kind, letters) in enumerate(zip(kinds + b"\0", steps), 1):
        for letter in letters:
            role = None
            if letter in "IR":
                role = NEXT_ROLE[state]
                state = AFTER[role]
            elif letter == "K":
                state = SYSTEM if state == START and kind < 1 + len(FAULTS) else AFTER[NEXT_ROLE[state]]
            changes.append((letter, None if letter == "I" else position, role))
            truncated = letter in "KR" and kind % (1 + len(FAULTS)) == 3
            cost += {"K": 0, "R": REROLE_COST, "D": DELETE_COST, "I": INSERT_COST}[letter] + TRUNCATED_COST * truncated
    return cost, changes


def mark_faults(turns: DataFrame) -> DataFrame:
    """Turns with their ``position`` (from 1), their first ``fault`` and whether their role may not follow the one before."""
    rows = turns.where("conv_id is not null").select(
        "conv_id", "turn", F.coalesce(F.col("role"), F.lit("")).alias("role"), F.coalesce(F.col("text"), F.lit("")).alias("text"))
    ordered = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    same = Window.partitionBy("conv_id", "role", "text").orderBy("position")
    initial = F.substring("role", 1, 1)
    pair = F.concat(F.lag(initial).over(ordered), initial)
    rows = rows.select("*", F.row_number().over(ordered).alias("position"), F.coalesce(~pair.isin(*SOUND_PAIRS), F.lit(False)).alias("illegal"))
    words = F.rtrim("text", F.lit(SPACES))
    fault = (F.when(words == "", "blank").when(F.row_number().over(same) > 1, "duplicate")
             .when(~F.right(words, F.lit(1)).isin(".", "!", "?"), "truncated"))
    return rows.withColumn("fault", fault)


def plan_repairs(marked: DataFrame) -> DataFrame:
    """``conv_id``, ``cost`` and ``changes`` (letter, position, role) of each conversation of :func:`mark_faults`.

    Letters are K for a turn that is kept, R for one that gets another role, D for a deleted and I for an inserted one.
    """
    by_role = F.position(F.substring("role", 1, 1), F.lit(INITIALS))  # 1 for an empty role too
    role = F.when((F.col("role") == "") | (by_role == 0), len(INITIALS)).otherwise(by_role - 1)
    fault = F.coalesce(F.array_position(F.array(*map(F.lit, FAULTS)), F.col("fault")), F.lit(0))
    kinds = marked.select("conv_id", "position", F.char(ord("a") + role * (1 + len(FAULTS)) + fault).alias("kind"))
    in_order = F.expr("listagg(kind) within group (order by position)")
    planned = F.udf(lambda kinds: plan(bytes(ord(k) - ord("a") for k in kinds)),
                    "cost long, changes array<struct<letter: string, position: int, role: string>>", useArrow=True)
    return kinds.groupBy("conv_id").agg(in_order.alias("kinds")).select("conv_id", planned("kinds").alias("plan")).select("conv_id", "plan.*")


def apply_repairs(marked: DataFrame, plans: DataFrame) -> DataFrame:
    """The repaired turns: ``conv_id``, ``place`` in the conversation, ``change``, ``role`` and ``text``."""
    changes = plans.select("conv_id", F.posexplode("changes").alias("place", "_change")).where("_change.letter != 'D'").select(
        "conv_id", "place", "_change.letter", F.col("_change.position").alias("position"), F.col("_change.role").alias("_role"))
    return changes.join(marked.select("conv_id", "position", "role", "text"), ["conv_id", "position"], "left").select(
        "conv_id", "place", F.col("letter").alias("change"), F.coalesce("_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))


def repair_conversations(turns: DataFrame) -> DataFrame:
    """All turns of the repaired conversations; see :func:`apply_repairs`."""
    marked = saved(mark_faults(turns), "conversations")
    return apply_repairs(marked, plan_repairs(marked))


def transcript_digests(turns: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's lines ``role:text``, read in order so that no conversation is held in memory."""
    lines = turns.select("conv_id", "place", F.concat_ws(":", "role", "text").alias("line"))
    kept = lines.repartition("conv_id").sortWithinPartitions("conv_id", "place")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(batch.column("conv_id"), batch.column("line").to_pylist()))
        ids, digests = [], []
        for conv_id, group in groupby(rows, key=lambda row: row[0]):
            digest = hashlib.sha256(next(group)[1].encode())
            for _, line in group:
                digest.update(b"\n" + line.encode())
            ids.append(conv_id)
            digests.append(digest.hexdigest())
            if len(ids) == 10_000:
                yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(digests)], names=["conv_id", "sha256"])
                ids, digests = [], []
        if ids:
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(digests)], names=["conv_id", "sha256"])

    return kept.mapInArrow(run, T.StructType([turns.schema["conv_id"], T.StructField("sha256", T.StringType())]))


def repair_report(turns: DataFrame) -> DataFrame:
    """For each conversation: missing turn numbers, faults, pairs of roles out of order, and the cheapest repair.

    ``audit`` holds the letters of the changes, ``cost`` their sum, and ``repaired_sha256`` the digest of the result.
    """
    marked = saved(mark_faults(turns), "conversations")
    plans = saved(plan_repairs(marked), "conversations")
    gaps = F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0))
    faults = marked.groupBy("conv_id").agg(gaps.cast("long").alias("gaps"), *[F.count_if(F.col("fault") == f).alias(f) for f in FAULTS],
                                           F.count_if("illegal").alias("illegal"))
    audits = plans.select("conv_id", "cost", F.array_join("changes.letter", "").alias("audit"))
    digests = transcript_digests(apply_repairs(marked, plans))
    return faults.join(audits, "conv_id").join(digests, "conv_id", "left").select(
        *faults.columns, "cost", "audit", F.coalesce("sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("repaired_sha256"))

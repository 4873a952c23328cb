"""Conversations repaired to a legal order of turns and rendered for training.

A legal conversation may start with the system, goes on with the user, and then
alternates between assistant and user. Each turn can stay, take another role,
join the turn before it, or have an empty turn put before it. Dynamic programming
over the last role finds the cheapest repair.

Conversations are worked on in blocks of at most BLOCK turns, cut by their place in
the sorted conversation and not by the numbers they carry. A block's costs from each role to
each other make a small table, the tables of a conversation's blocks are put
together in order, and then each block is repaired by itself. So no conversation
needs to fit into one task, however many turns it has.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlytics.llm import runs

#: The state before the first turn, and the roles.
ROLES = ("", "system", "user", "assistant")
#: Roles that may follow each state.
NEXT = {0: (1, 2), 1: (2,), 2: (3,), 3: (2,)}
#: Roles of turns, in lower case, that mean one of ROLES.
NAMES = {"human": "user", "prompter": "user", "bot": "assistant", "gpt": "assistant", "model": "assistant", "ai": "assistant"}
MERGED, INSERTED, RELABELLED, UNKNOWN = 1.0, 1.5, 2.0, 0.5
BLOCK = 5000


def moves(role: int) -> list[tuple[int, int, float, str, int]]:
    """(state before, state after, cost, action, inserted role) of everything that can happen to a turn.

    `role` is its role's number, 0 if it has none that is known.
    """
    found = []
    for before in range(4):
        for after in (1, 2, 3):
            cost = 0.0 if role == after else UNKNOWN if role == 0 else RELABELLED
            kept = "keep" if role == after else "relabel"
            if after in NEXT[before]:
                found.append((before, after, cost, kept, 0))
            if before == after:
                found.append((before, after, cost + MERGED, "merge", 0))
            for between in NEXT[before]:
                if after in NEXT[between] and after != 1:
                    found.append((before, after, cost + INSERTED, kept, between))
    return sorted(found, key=lambda m: m[2])


MOVES = [moves(role) for role in range(4)]
#: The lowest cost of a turn of each role, from each state to each other.
STEPS = np.full((4, 4, 4), np.inf)
for _role, _moves in enumerate(MOVES):
    for _before, _after, _cost, _, _ in reversed(_moves):
        STEPS[_role, _before, _after] = _cost


def block_costs(roles: list[int]) -> np.ndarray:
    """The cheapest cost of all turns of a block from each state before it to each state after it."""
    costs = np.where(np.eye(4, dtype=bool), 0.0, np.inf)
    for role in roles:
        costs = (costs[:, :, None] + STEPS[role][None]).min(axis=1)
    return costs


def cheapest(roles: list[int], first: int, last: int) -> list[tuple[int, str, int]]:
    """(new role, action, inserted role) of each turn on the cheapest way between two states."""
    best, back = [np.inf] * 4, []
    best[first] = 0.0
    for role in roles:
        now, chosen = [np.inf] * 4, [None] * 4
        for move in MOVES[role]:
            if best[move[0]] + move[2] < now[move[1]]:
                now[move[1]], chosen[move[1]] = best[move[0]] + move[2], move
        best = now
        back.append(chosen)
    found, state = [], last
    for chosen in reversed(back):
        before, after, _, action, inserted = chosen[state]
        found.append((after, action, inserted))
        state = before
    return found[::-1]


def entered(tables: list[list[float]]) -> list[int]:
    """The states before, between and after the blocks of a conversation on its cheapest way."""
    tables = [np.array(t).reshape(4, 4) for t in tables]
    reached = [np.array([0.0, np.inf, np.inf, np.inf])]
    for table in tables:
        reached.append((reached[-1][:, None] + table).min(axis=0))
    states = [int(reached[-1].argmin())]
    for table, before in zip(tables[::-1], reached[-2::-1], strict=True):
        states.append(int((before + table[:, states[-1]]).argmin()))
    return states[::-1]


def rendered(text: Column) -> Column:
    """A turn as training text, with the empty turn before it if there is one.

    A role's marker within `text` gets a blank after its first sign, so that it can't start a turn.
    """
    safe = F.regexp_replace(F.coalesce(text, F.lit("")), rf"(?i)<(?=\|({'|'.join(ROLES[1:])})\|>)", "< ")
    before = F.when(F.col("inserted").isNotNull(), F.concat(F.lit("<|"), "inserted", F.lit("|>\n"))).otherwise("")
    start = F.when(F.col("action") == "merge", "\n").otherwise(F.concat(F.lit("<|"), "new_role", F.lit("|>\n")))
    return F.concat(before, start, safe)


def placed(turns: DataFrame) -> DataFrame:
    """`turns` with `place`, the number of each row in its conversation from 0, in order of `turn`, `role` and `text`.

    All rows are sorted over all tasks, so a large conversation lies in several.
    Rows are counted within each task's part; the first conversation of a part may
    go on from the part before, and then so do its places.
    """
    columns = turns.columns
    # The last key deals out equal rows, which would otherwise all go to one task.
    ordered = turns.withColumn("part", F.monotonically_increasing_id()).orderBy("conv_id", "turn", "role", "text", "part")
    ordered = ordered.select(*columns, F.spark_partition_id().cast("long").alias("part"))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nth, place, last = -1, 0, None
        for batch in batches:
            found = []
            for conv_id in batch.column("conv_id").to_pylist():
                if nth < 0 or conv_id != last:
                    nth, place, last = nth + 1, 0, conv_id
                found.append((nth, place))
                place += 1
            counts = [pa.array([f[i] for f in found], pa.int64()) for i in (0, 1)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *counts], [*batch.schema.names, "nth", "place"])

    schema = ", ".join(f"`{name}` {kind}" for name, kind in ordered.dtypes)
    rows = runs.stored(ordered.mapInArrow(counted, f"{schema}, nth long, place long"))
    parts = rows.groupBy("part").agg(
        F.min_by("conv_id", "nth").alias("first"),
        F.max_by("conv_id", "nth").alias("last"),
        F.max(F.struct("nth", "place")).alias("end"),
    )
    carried, before, held = [], None, 0
    for part in sorted(parts.collect(), key=lambda p: p.part):
        start = held if before is not None and before.last == part.first else 0
        carried.append((part.part, start))
        before, held = part, part.end.place + 1 + (start if part.end.nth == 0 else 0)
    starts = turns.sparkSession.createDataFrame(carried, "part long, start long")
    place = F.col("place") + F.when(F.col("nth") == 0, F.col("start")).otherwise(0)
    return rows.join(F.broadcast(starts), "part").select(*columns, place.alias("place"))


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The turns of `turns` (`conv_id`, `turn`, `role`, `text`) in a legal order of roles.

    Returns one row per turn: `conv_id`, `turn`, `role` as it was, `new_role`,
    `action` (keep, relabel or merge), `inserted` (the role of an empty turn put
    before it, or null) and `rendered`. A conversation's rendered texts, joined in
    order of `turn`, are the repaired conversation: every turn starts with its
    role and the next one's start ends it; merged turns follow a newline.

    Roles are compared in lower case and by common other names; unknown and null
    ones can become any. Null texts are empty turns. Rows with a null `turn` come
    first, turns with the same number are ordered by role and text, and repeated
    rows are turns like any other. Rows with a null `conv_id` are one conversation.
    A text that holds a role's marker can't start a turn: `<|user|>` becomes `< |user|>`.
    Only the roles are gathered into blocks; texts stay in rows of their own.
    """
    name = F.lower(F.trim("role"))
    for other, meant in NAMES.items():
        name = F.when(name == other, meant).otherwise(name)
    number = F.greatest(F.array_position(F.array(*map(F.lit, ROLES[1:])), F.coalesce(name, F.lit(""))), F.lit(0))
    held = placed(turns.select("conv_id", "turn", "role", "text")).withColumns(
        {"number": number.cast("int"), "block": F.floor(F.col("place") / BLOCK)}
    )
    ordered = F.sort_array(F.collect_list(F.struct("place", "number")))
    blocks = runs.stored(held.groupBy("conv_id", "block").agg(ordered.alias("turns")))
    kind = dict(turns.dtypes)

    def costs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [block_costs(numbers).ravel().tolist() for numbers in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(found, pa.list_(pa.float64()))], ["conv_id", "block", "costs"])

    def ways(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [entered([p["costs"] for p in row]) for row in batch.column(1).to_pylist()]
            rows = [i for i, states in enumerate(parts) for _ in states[1:]]
            numbers = [p["block"] for row in batch.column(1).to_pylist() for p in row]
            first, last = ([s for states in parts for s in (states[:-1], states[1:])[i]] for i in (0, 1))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int64())), *(pa.array(x, pa.int64()) for x in (numbers, first, last))],
                ["c", "b", "first", "last"],
            )

    def repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, (turns_, first, last) in enumerate(zip(*(c.to_pylist() for c in batch.columns[1:]), strict=True)):
                found = cheapest([t["number"] for t in turns_], first, last)
                columns = {
                    "c": batch.column(0).take(pa.array([i] * len(found), pa.int64())),
                    "p": pa.array([t["place"] for t in turns_], pa.int64()),
                    "new_role": pa.array([ROLES[role] for role, _, _ in found], pa.string()),
                    "action": pa.array([action for _, action, _ in found], pa.string()),
                    "inserted": pa.array([ROLES[inserted] or None for _, _, inserted in found], pa.string()),
                }
                yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    tables = blocks.select("conv_id", "block", "turns.number").mapInArrow(
        costs, f"conv_id {kind['conv_id']}, block long, costs array<double>"
    )
    parts = tables.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("block", "costs"))).alias("parts"))
    states = parts.mapInArrow(ways, f"c {kind['conv_id']}, b long, first long, last long")
    joined = blocks.join(states, F.col("conv_id").eqNullSafe(F.col("c")) & (F.col("block") == F.col("b")))
    ways_taken = joined.select("conv_id", "turns", "first", "last").mapInArrow(
        repaired, f"c {kind['conv_id']}, p long, new_role string, action string, inserted string"
    )
    repaired_turns = held.join(ways_taken, F.col("conv_id").eqNullSafe(F.col("c")) & (F.col("place") == F.col("p")))
    return repaired_turns.select(
        "conv_id", "turn", "role", "new_role", "action", "inserted", rendered(F.col("text")).alias("rendered")
    )

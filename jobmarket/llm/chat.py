"""Repairs the roles of conversations at the lowest cost and renders them as chat text."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobmarket.llm.order import AT, written_in_order
from jobmarket.llm.tasks import map_batches
from jobmarket.session import new_run_dir

ROLES = ("system", "user", "assistant")
# States of the automaton: before the first message, then the role of the message just read.
START = 3
NEXT = {START: (0, 1), 0: (1,), 1: (2,), 2: (1,)}
ENDS = (1, 2)  # a conversation may end with a question or an answer
KEEP, MERGE, RELABEL, INSERT = 0.0, 1.0, 2.0, 3.0
CHUNK_BITS = 8  # 256 turns are repaired and rendered together
FAR = np.inf


class Move(NamedTuple):
    cost: float
    inserted: tuple[int, ...]  # roles of empty messages before the turn
    merged: bool


def _moves() -> dict[tuple[int, int, int], Move]:
    """The cheapest way to read a turn of some role (3: unknown) that leads from one state to
    another: as a message of its own, after up to two empty ones, or merged into the one before."""
    best: dict[tuple[int, int, int], Move] = {}
    for role in range(4):
        for state in range(4):
            paths = [(state, ())]
            for _ in range(2):
                paths += [(role_in, done + (role_in,)) for at, done in paths
                          for role_in in NEXT[at] if (role_in, done + (role_in,)) not in paths]
            options = [(to, Move(INSERT * len(done) + (KEEP if to == role else RELABEL), done, False))
                       for at, done in paths for to in NEXT[at]]
            if state != START:
                options.append((state, Move(MERGE + (KEEP if state == role else RELABEL), (), True)))
            for to, move in options:
                key = role, state, to
                if key not in best or move < best[key]:
                    best[key] = move
    return best


MOVES = _moves()
COSTS = np.array([[[MOVES[r, a, b].cost if (r, a, b) in MOVES else FAR for b in range(4)]
                   for a in range(4)] for r in range(4)])
# What an ending costs: a conversation of system text alone gets an empty question.
LAST = np.array([0.0 if state in ENDS else INSERT for state in range(3)] + [FAR])


def role_number(role: Column) -> Column:
    """The place of a role in ``ROLES``, ignoring letter case and white space around it; else 3."""
    name = F.lower(F.regexp_replace(role, r"(?U)^\s+|\s+$", ""))
    return F.coalesce(*(F.when(name == known, i) for i, known in enumerate(ROLES)), F.lit(3))


def chunk_costs(roles: list[int]) -> np.ndarray:
    """Lowest cost of reading the turns from each state (row) to each state (column)."""
    total = np.where(np.eye(4, dtype=bool), 0.0, FAR)
    for role in roles:
        total = (total[:, :, None] + COSTS[role]).min(axis=1)
    return total


def best_path(steps: list[np.ndarray], first: int, last: np.ndarray) -> list[int]:
    """The states after each step on a cheapest way from ``first``, where ending in a state costs
    ``last``; of equal ways the one with the smallest states from the end on."""
    costs = [np.where(np.arange(4) == first, 0.0, FAR)]
    for step in steps:
        costs.append((costs[-1][:, None] + step).min(axis=0))
    state = int((costs[-1] + last).argmin())
    path = [state]
    for cost, step in zip(reversed(costs[:-1]), reversed(steps)):
        path.append(int((cost + step[:, path[-1]]).argmin()))
    return path[-2::-1] if len(path) > 1 else []


def render(roles: list[int], texts: list[str | None], first: int, last: int,
           ends: bool) -> tuple[str, float, int, int, int]:
    """The text of one chunk read from state ``first`` to state ``last``, its cost, and how many
    turns were merged, relabelled and inserted. Each message closes when the next one opens."""
    at_last = np.where(np.arange(4) == last, 0.0, FAR)
    path = best_path([COSTS[role] for role in roles], first, at_last)
    pieces: list[str] = []
    cost, merged, relabelled, inserted, state = 0.0, 0, 0, 0, first

    def open_message(role: int) -> None:
        pieces.append(("" if state == START else "<|im_end|>\n") + f"<|im_start|>{ROLES[role]}\n")

    for role, text, to in zip(roles, texts, path):
        move = MOVES[role, state, to]
        cost += move.cost
        relabelled += to != role
        for extra in move.inserted:
            open_message(extra)
            state = extra
            inserted += 1
        if move.merged:
            pieces.append("\n")
            merged += 1
        else:
            open_message(to)
        state = to
        pieces.append(text or "")
    if ends:
        if state not in ENDS:
            open_message(1)
            cost += INSERT
            inserted += 1
        pieces.append("<|im_end|>\n")
    return "".join(pieces), cost, merged, relabelled, inserted


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        costs = [chunk_costs(roles).ravel() for roles in batch.column("roles").to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [batch.column("conv_id"), batch.column("chunk"), pa.array(costs, pa.list_(pa.float64()))],
            names=["conv_id", "chunk", "costs"])


def _entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for conv, chunks in zip(batch.column("conv_id").to_pylist(),
                                batch.column("chunks").to_pylist()):
            steps = [np.array(chunk["costs"]).reshape(4, 4) for chunk in chunks]
            path = [START, *best_path(steps, START, LAST)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([conv] * len(chunks), pa.int64()),
                 pa.array([chunk["chunk"] for chunk in chunks], pa.int64()),
                 pa.array(path[:-1], pa.int32()), pa.array(path[1:], pa.int32()),
                 pa.array([i == len(chunks) - 1 for i in range(len(chunks))]),
                 pa.array(range(len(chunks)), pa.int64())],
                names=["conv_id", "chunk", "first", "last", "ends", "part"])


def _rendered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, 64):
            rows = batch.slice(start, 64).to_pylist()
            done = []
            for row in rows:
                roles = [turn["number"] for turn in row["turns"]]
                texts = [turn["text"] for turn in row["turns"]]
                first, last, ends = row["first"], row["last"], row["ends"]
                if first is None:  # the whole conversation is in this chunk
                    first, ends = START, True
                    last = best_path([COSTS[role] for role in roles], START, LAST)[-1]
                done.append({
                    "conv_id": row["conv_id"], "part": row["part"] or 0, "n_turns": len(roles),
                    **dict(zip(("chat", "cost", "merged", "relabelled", "inserted"),
                               render(roles, texts, first, last, ends)))})
            yield pa.RecordBatch.from_pylist(done, schema=pa.schema([
                ("conv_id", pa.int64()), ("part", pa.int64()), ("n_turns", pa.int64()),
                ("chat", pa.string()), ("cost", pa.float64()), ("merged", pa.int64()),
                ("relabelled", pa.int64()), ("inserted", pa.int64())]))


def repair_chats(turns: DataFrame) -> DataFrame:
    """Renders each conversation (``conv_id``, ``turn``, ``role``, ``text``) as legal chat text.

    Legal is an optional system message, then user and assistant in turn. A turn may join the
    message before it (cost 1), change its role (2) or follow an empty message (3); dynamic
    programming over the automaton's states finds the lowest total. Returns ``conv_id``,
    ``part``, ``n_turns``, ``chat``, ``cost``, ``merged``, ``relabelled`` and ``inserted``.

    Turns are sorted over the cluster and repaired in chunks of up to 256 rows. A conversation of up
    to 256 turns is one chunk and one row. A longer one spans chunks and is solved from their cost
    matrices, which multiply like any step of the program; it yields one row per chunk, and its
    ``chat`` texts in order of ``part`` form the whole. So no conversation has to fit in one task.

    A NULL or other role fits any at the cost of a change, NULL text is empty, NULL turns come
    first, rows with equal turns follow in order of role and text, and all rows without an id
    form one conversation.
    """
    spark = turns.sparkSession
    folder = new_run_dir(spark, "chats")
    ordered = written_in_order(turns.select("conv_id", "turn", "role", "text"),
                               "conv_id", "turn", "role", F.xxhash64("text"))
    numbered = ordered.withColumn("number", role_number(F.col("role"))).drop("role")
    place = F.shiftright(AT, CHUNK_BITS)
    spread = (numbered.groupBy("conv_id", place.alias("chunk")).agg(F.count("*").alias("n"))
              .groupBy("conv_id").agg(F.count("*").alias("chunks"), F.sum("n").alias("n"))
              .where("chunks > 1"))
    spread.select(F.col("conv_id").alias("_id"), (F.col("n") > 1 << CHUNK_BITS).alias("long")
                  ).write.parquet(f"{folder}/spread")
    spread = spark.read.parquet(f"{folder}/spread")
    # Short conversations that cross the border of a chunk come together in one of their own.
    chunked = (numbered.join(spread, F.col("conv_id").eqNullSafe(F.col("_id"))
                             & F.col("long").isNotNull(), "left")
               .withColumn("chunk", F.when(F.coalesce("long", F.lit(True)), place).otherwise(-1)))
    roles = (chunked.where("long").groupBy("conv_id", "chunk").agg(F.transform(
                 F.array_sort(F.collect_list(F.struct(AT, "number"))),
                 lambda x: x["number"]).alias("roles")))
    (roles.transform(map_batches, _summaries, "conv_id long, chunk long, costs array<double>")
     .groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("chunk", "costs")))
                             .alias("chunks"))
     .transform(map_batches, _entries, "conv_id long, chunk long, first int, last int, ends boolean, part long")
     .write.parquet(f"{folder}/entries"))
    entries = spark.read.parquet(f"{folder}/entries").select(
        F.col("conv_id").alias("_id"), F.col("chunk").alias("_chunk"), "first", "last", "ends",
        "part")
    return (chunked.groupBy("conv_id", "chunk")
            .agg(F.array_sort(F.collect_list(F.struct(AT, "number", "text"))).alias("turns"))
            .join(entries, F.col("conv_id").eqNullSafe(F.col("_id"))
                  & (F.col("chunk") == F.col("_chunk")), "left")
            .select("conv_id", "turns", "first", "last", "ends", "part")
            .transform(map_batches, _rendered, "conv_id long, part long, n_turns long, chat string, "
                        "cost double, merged long, relabelled long, inserted long"))

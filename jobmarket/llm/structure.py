"""Repairs the structure of conversations: empty, repeated, missing and misplaced turns."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobmarket.llm.order import AT, written_in_order
from jobmarket.llm.tasks import map_batches
from jobmarket.session import new_run_dir

# What the last message was: none yet, system, user or assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
AFTER = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT,
         (ASSISTANT, "u"): USER}
ANSWER = (USER, USER, ASSISTANT, USER)  # the message that may follow, if it is not the system's
ROLE = {USER: "user", ASSISTANT: "assistant"}
KEEP, REROLE, DELETE, INSERT = "KRDI"
COST = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
# Faults of a turn and the least that each costs, whatever is done about it.
SOUND, BLANK, DUPLICATE, TRUNCATED = "-bdt"
LEAST = {SOUND: 0, BLANK: 3, DUPLICATE: 3, TRUNCATED: 1}
WINDOW = 16  # turns searched at once
# Going on from any state costs at most this much more than going on from any other: an
# insertion or two, and a system message that has to go.
DETOUR = 7
WHITE_SPACE = " \t\n\x0b\f\r"


def _search(turns: list[tuple[str, str]], entries: dict[int, tuple[int, str]],
            last: bool) -> dict[int, tuple[int, str]]:
    """Cheapest edits of some turns from each way to enter them, per state they can end in.

    Depth-first branch and bound: a stack of prefixes, each a position, a state, a cost and the
    edits so far. ``best`` holds for every position and state the cheapest prefix seen; a worse
    one ends there. A prefix also ends when its cost and the least that the remaining turns cost
    exceed the incumbent, the cheapest complete solution so far.
    """
    bound = [0]
    for _, fault in reversed(turns):
        bound.append(bound[-1] + LEAST[fault])
    bound.reverse()
    end = len(turns)
    best: dict[tuple[int, int], tuple[int, str]] = {}
    incumbent = None
    stack = [(0, state, *entry) for state, entry in entries.items()]
    while stack:
        at, state, cost, audit = stack.pop()
        if incumbent is not None and cost + bound[at] > incumbent + (0 if last else DETOUR):
            continue
        known = best.get((at, state))
        if known is not None and known <= (cost, audit):
            continue
        best[at, state] = cost, audit
        if at == end and (not last or state in (START, ASSISTANT)):
            incumbent = cost if incumbent is None else min(incumbent, cost)
        follower = ANSWER[state]
        stack.append((at, follower, cost + COST[INSERT], audit + INSERT))
        if at < end:
            initial, fault = turns[at]
            stack.append((at + 1, state, cost + COST[DELETE], audit + DELETE))
            if fault not in (BLANK, DUPLICATE):
                cost += fault == TRUNCATED
                stack.append((at + 1, follower, cost + COST[REROLE], audit + REROLE))
                kept = AFTER.get((state, initial))
                if kept is not None:
                    stack.append((at + 1, kept, cost, audit + KEEP))
    return {state: found for (at, state), found in best.items() if at == end}


def cheapest_edits(turns: list[tuple[str, str]]) -> tuple[int, str]:
    """Cost and edits (one letter each, in order) that make a conversation legal at the lowest
    cost, of equal costs the first in ASCII order. ``turns`` has each turn's role initial and fault.

    Long conversations are searched window by window. What follows depends on the state alone, so
    only the best prefix per state passes a border, and the result is that of one search.
    """
    entries = {START: (0, "")}
    for start in range(0, max(1, len(turns)), WINDOW):
        last = start + WINDOW >= len(turns)
        entries = _search(turns[start:start + WINDOW], entries, last)
    return min(found for state, found in entries.items() if state in (START, ASSISTANT))


def edited_messages(turns: list[tuple[str, str]], audit: str) -> Iterator[tuple[int | None, str | None]]:
    """The messages that the edits leave: the number of the turn (none if inserted) and the new
    role (none if kept)."""
    turn, state = 0, START
    for edit in audit:
        if edit == KEEP:
            state = AFTER[state, turns[turn][0]]
            yield turn, None
        elif edit != DELETE:
            state = ANSWER[state]
            yield (turn if edit == REROLE else None), ROLE[state]
        turn += edit != INSERT


REPORT = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, "
          "cost long, audit string")
MESSAGES = pa.list_(pa.struct([("source", pa.int64()), ("role", pa.string())]))


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        done = []
        for row in batch.to_pylist():
            turns = [(x["initial"], x["fault"]) for x in row["turns"]]
            numbers = {x["turn"] for x in row["turns"]} - {None}
            cost, audit = cheapest_edits(turns)
            faults = [fault for _, fault in turns]
            initials = [initial for initial, _ in turns]
            done.append({
                "conv_id": row["conv_id"],
                "gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
                "blank": faults.count(BLANK), "duplicate": faults.count(DUPLICATE),
                "truncated": faults.count(TRUNCATED),
                "illegal": sum(pair not in ("su", "ua", "au")
                               for pair in map("".join, zip(initials, initials[1:]))),
                "cost": cost, "audit": audit,
                "messages": [{"source": None if turn is None else row["turns"][turn][AT], "role": role}
                             for turn, role in edited_messages(turns, audit)]})
        counts = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
        yield pa.RecordBatch.from_pylist(done, schema=pa.schema([
            ("conv_id", pa.int64()), *((name, pa.int64()) for name in counts),
            ("audit", pa.string()), ("messages", MESSAGES)]))


class Repair(NamedTuple):
    reports: DataFrame  # one row per conversation: its faults, the cost and the edits
    messages: DataFrame  # the repaired conversations: conv_id, place, role, text


def repair_structure(turns: DataFrame) -> Repair:
    """Finds the faults of each conversation (``conv_id``, ``turn``, ``role``, ``text``) and makes
    it legal at the lowest cost: an optional system message, then user and assistant in turn,
    ending with an answer.

    A turn is blank (no text but white space), else a duplicate (role and text as in an earlier
    turn), else truncated (its text does not end with ``.``, ``!`` or ``?``). Blank turns and
    duplicates have to go. Keeping a turn costs 0, a new role 2, deletion 3 and an inserted empty
    message 2; a truncated turn that stays adds 1. ``audit`` has the initials of the edits in
    order, ``gaps`` counts the turn numbers missing between the first and the last, and
    ``illegal`` the neighbours whose roles may not follow each other.

    Turns are read in order of ``turn``, NULL first, then role and text, so repeated rows have a
    defined order. Roles count by their first letter; a NULL or other role fits nowhere unless
    changed. NULL text is blank. All turns without a ``conv_id`` form one conversation.

    Texts never gather: a task sees two letters and two numbers per turn of a conversation, and the
    messages get their texts back by a join.
    """
    spark = turns.sparkSession
    folder = new_run_dir(spark, "structure")
    ordered = written_in_order(turns.select("conv_id", "turn", "role", "text"),
                               "conv_id", "turn", "role", "text")
    bare = F.rtrim(F.coalesce("text", F.lit("")), F.lit(WHITE_SPACE))
    looks = ordered.select(
        "conv_id", AT, "turn",
        F.coalesce(F.regexp_extract("role", "^[sua]", 0), F.lit("")).alias("initial"),
        F.when(bare == "", BLANK).when(F.right(bare, F.lit(1)).isin(".", "!", "?"), SOUND)
        .otherwise(TRUNCATED).alias("fault"),
        F.sha2(F.to_json(F.struct("role", "text")), 256).alias("said"))
    repeated = looks.groupBy(F.col("conv_id").alias("_id"), F.col("said").alias("_said")).agg(
        F.min(AT).alias("first"), F.count("*").alias("n")).where("n > 1")
    fault = F.when((F.col("fault") != BLANK) & (F.col(AT) > F.col("first")), DUPLICATE).otherwise(
        F.col("fault"))
    (looks.join(repeated, F.col("conv_id").eqNullSafe(F.col("_id"))
                & (F.col("said") == F.col("_said")), "left")
     .groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct(
         AT, "turn", "initial", fault.alias("fault")))).alias("turns"))
     .transform(map_batches, _repaired,
                f"{REPORT}, messages array<struct<source: long, role: string>>")
     .write.parquet(f"{folder}/repaired"))
    repaired = spark.read.parquet(f"{folder}/repaired")
    places = repaired.select("conv_id", F.posexplode("messages").alias("place", "message")).select(
        "conv_id", "place", "message.source", F.col("message.role").alias("new_role"))
    texts = ordered.select(F.col(AT).alias("source"), "role", "text")
    messages = places.join(texts, "source", "left").select(
        "conv_id", "place", F.coalesce("new_role", "role").alias("role"),
        F.coalesce("text", F.lit("")).alias("text"))
    return Repair(repaired.drop("messages"), messages)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("conv_id", pa.int64()), ("sha256", pa.string())])
    current, state = None, None
    for batch in batches:
        done = []
        for conv_id, role, text in zip(*(batch.column(name).to_pylist()
                                         for name in ("conv_id", "role", "text"))):
            if state is None or conv_id != current:
                if state is not None:
                    done.append({"conv_id": current, "sha256": state.hexdigest()})
                current, state = conv_id, hashlib.sha256()
            else:
                state.update(b"\n")
            state.update(f"{role}:{text}".encode())
        yield pa.RecordBatch.from_pylist(done, schema=schema)
    if state is not None:
        yield pa.RecordBatch.from_pylist(
            [{"conv_id": current, "sha256": state.hexdigest()}], schema=schema)


def transcript_digests(messages: DataFrame) -> DataFrame:
    """``conv_id`` and ``sha256`` of the messages of each conversation, written as ``role:text``
    and joined by line breaks. Messages stream past in order, so none has to wait in memory."""
    return (messages.repartition("conv_id").sortWithinPartitions("conv_id", "place")
            .transform(map_batches, _digests, "conv_id long, sha256 string"))


def repair_reports(turns: DataFrame) -> DataFrame:
    """The reports of ``repair_structure`` with ``repaired_sha256``, the digest of each repaired
    conversation; one without a message has that of an empty text."""
    reports, messages = repair_structure(turns)
    digests = transcript_digests(messages).withColumnRenamed("conv_id", "_id")
    return reports.join(digests, F.col("conv_id").eqNullSafe(F.col("_id")), "left").drop(
        "_id").withColumn("repaired_sha256", F.coalesce("sha256", F.sha2(F.lit(""), 256))).drop("sha256")

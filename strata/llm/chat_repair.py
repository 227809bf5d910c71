"""Repairing the turn structure of conversations with the fewest edits.

A sound conversation has an optional system turn and then user and assistant turns in
alternation, the assistant last. Turns may be kept, given the other role, deleted or
inserted, each at a price; blank and repeated turns have to go. The cheapest way is a
shortest path over four states: nothing yet, after the system, the user, the assistant.

A conversation may be of any length, so it is cut into stretches whose length is the
square root of all turns. Each turn travels as one character. One pass goes backward and
keeps the cost of reaching the end from every state only at the end of each stretch, as
a checkpoint. The other goes forward, works out a stretch's costs again from its
checkpoint, and takes the first edits in the alphabet among those on a cheapest path.
Texts are joined to their edits by place, so no task holds a conversation's texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache
from math import isqrt

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructType

from strata.operators import with_dense_id
from strata.sources.tables import checkpointed

START, SYSTEM, USER, ASSISTANT = range(4)  # what the repaired conversation ends with so far
TRUNCATED, BLANK, DUPLICATE = 1, 2, 3
INITIALS = "sua"
LEGAL = {(0, 1), (1, 2), (2, 1)}  # su, ua, au
# Steps: a turn is kept (K), deleted (D) or becomes the user's (U) or assistant's (A);
# small letters insert an empty turn.
EDIT_OF_STEP = str.maketrans("uaUA", "IIRR")
ENDINGS = ["", "ua", "a", ""]


def _next_role(state: int) -> str:
    return "a" if state == USER else "u"


@cache
def _ways(kind: int) -> list[list[tuple[str, int, int]]]:
    """From each state, the ways past a turn of this kind: steps, cost and state after
    it, in the order of the edits' letters."""
    initial, fault = divmod(kind, 4)
    ways = []
    for state in range(4):
        found, inserted = [], ""
        for _ in range(3):  # more than two insertions lead nowhere new
            price = 2 * len(inserted)
            found.append((f"{inserted}D", price + 3, state))
            role = _next_role(state)
            after = USER if role == "u" else ASSISTANT
            if fault not in (BLANK, DUPLICATE):
                price += fault == TRUNCATED
                found.append((inserted + role.upper(), price + 2, after))
                if INITIALS[initial : initial + 1] == role:
                    found.append((f"{inserted}K", price, after))
                elif initial == 0 and state == START:
                    found.append((f"{inserted}K", price, SYSTEM))
            inserted, state = inserted + role, after
        ways.append(sorted(found, key=lambda way: way[0].translate(EDIT_OF_STEP)))
    return ways


@cache
def _costs_before(kind: int, ahead: tuple[int, ...]) -> tuple[int, ...]:
    """The cost to the end from each state before a turn, given that after it; only
    differences matter, so the least is 0 and few tuples occur."""
    costs = [min(cost + ahead[after] for _, cost, after in ways) for ways in _ways(kind)]
    return tuple(c - min(costs) for c in costs)


@cache
def _step(kind: int, state: int, ahead: tuple[int, ...]) -> tuple[str, int, int]:
    """The first way in the alphabet among the cheapest."""
    return min(_ways(kind)[state], key=lambda way: way[1] + ahead[way[2]])


AT_END = tuple(2 * len(steps) for steps in ENDINGS)


def _with_checkpoints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stretches of conversations, last first, with the costs to the end after each."""
    current, ahead = None, AT_END
    for batch in batches:
        found = []
        for conversation, kinds in zip(batch.column("conv_id").to_pylist(), batch.column("kinds").to_pylist(), strict=True):
            if conversation != current:
                current, ahead = conversation, AT_END
                found.append(None)
            else:
                found.append(ahead)
            for kind in reversed(kinds):
                ahead = _costs_before(int(kind, 16), ahead)
        yield batch.append_column("ahead", pa.array(found, pa.list_(pa.int32())))


def _with_steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stretches in order, each with its steps, their cost and the number of neighbouring
    turns whose roles may not follow each other."""
    current, state, before = None, START, None
    for batch in batches:
        out: tuple[list, ...] = ([], [], [])
        columns = (batch.column(c).to_pylist() for c in ("conv_id", "kinds", "ahead"))
        for conversation, kinds, checkpoint in zip(*columns, strict=True):
            if conversation != current:
                current, state, before = conversation, START, None
            numbers = [int(kind, 16) for kind in kinds]
            costs = [tuple(checkpoint) if checkpoint else AT_END]
            for kind in reversed(numbers[1:]):
                costs.append(_costs_before(kind, costs[-1]))
            steps, total, illegal = [], 0, 0
            for kind in numbers:
                taken, cost, state = _step(kind, state, costs.pop())
                steps.append(taken)
                total += cost
                illegal += before is not None and (before, kind // 4) not in LEGAL
                before = kind // 4
            if checkpoint is None:
                steps.append(ENDINGS[state])
                total += AT_END[state]
            for values, value in zip(out, ("".join(steps), total, illegal), strict=True):
                values.append(value)
        kept = batch.select(["conv_id", "start"])
        yield pa.RecordBatch.from_arrays([*kept.columns, *map(pa.array, out)], names=["conv_id", "start", "steps", "cost", "illegal"])


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each conversation's lines, which come one after the other."""
    current, digest = None, None
    for batch in batches:
        done = []
        for conversation, line in zip(batch.column("conv_id"), batch.column("line"), strict=True):
            conversation = conversation.as_py()
            if conversation != current:
                if digest:
                    done.append((current, digest.hexdigest()))
                current, digest = conversation, hashlib.sha256()
            else:
                digest.update(b"\n")
            digest.update(line.as_py().encode())
        yield _digest_rows(done, batch)
    if digest:
        yield _digest_rows([(current, digest.hexdigest())], batch)


def _digest_rows(done: list[tuple], like: pa.RecordBatch) -> pa.RecordBatch:
    ids = pa.array([i for i, _ in done], like.column("conv_id").type)
    return pa.RecordBatch.from_arrays([ids, pa.array([d for _, d in done], pa.string())], names=["conv_id", "repaired_sha256"])


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Faults and cheapest repair of the conversations in ``turns(conv_id, turn, role,
    text)``; other columns do not matter.

    The first table has a row per conversation: ``gaps`` (turn numbers missing between
    the first and the last), ``blank``, ``duplicate`` and ``truncated`` turns (each counts
    for the first of these only), ``illegal`` (neighbours whose roles may not follow each
    other), ``cost`` and ``audit``, the initials of the edits (Keep, Rerole, Delete,
    Insert) in order. Of equally cheap repairs, that whose initials come first counts.

    The second has the repaired turns: ``conv_id``, ``place`` and ``step`` (which order
    them), ``role``, ``text`` and ``edit``.

    Turns are taken by number, nulls first, and those of one number by role and text. A
    null role or text counts as empty, so its turn is blank or of no known role. A row
    without ``conv_id`` belongs to no conversation. Empty tables give empty tables.
    """
    wanted = turns.where("conv_id IS NOT NULL").select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    ordered = checkpointed(with_dense_id(wanted, ["conv_id", "turn", "role", "text"], "place"))
    first = ordered.groupBy("conv_id", "role", F.md5(F.col("text").cast("binary"))).agg(F.min("place").alias("place"))
    last_character = F.regexp_extract("text", r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1)
    light = ordered.select("place", "conv_id", "turn", F.instr(F.lit(INITIALS), F.substring("role", 1, 1)).alias("initial"), "role", last_character.alias("last"))
    fault = (
        F.when(F.col("last") == "", BLANK)
        .when(F.col("first").isNull(), DUPLICATE)
        .when(~F.col("last").isin(".", "!", "?"), TRUNCATED)
        .otherwise(0)
    )
    initial = F.when((F.col("role") == "") | (F.col("initial") == 0), len(INITIALS)).otherwise(F.col("initial") - 1)
    judged = light.join(first.select("place", F.lit(True).alias("first")), "place", "left").select(
        "place", "conv_id", "turn", fault.alias("fault"), F.lower(F.hex(initial * 4 + fault)).alias("kind")
    )
    judged = checkpointed(judged)

    length = 1 + isqrt(judged.count())
    in_order = F.transform(F.array_sort(F.collect_list(F.struct("place", "kind"))), lambda t: t["kind"])
    stretches = judged.groupBy("conv_id", F.floor(F.col("place") / length).alias("stretch")).agg(
        F.min("place").alias("start"), F.array_join(in_order, "").alias("kinds")
    )
    stretches = stretches.select("conv_id", "start", "kinds")
    backward = stretches.repartition("conv_id").sortWithinPartitions("conv_id", F.desc("start"))
    checkpoints = backward.mapInArrow(_with_checkpoints, StructType(stretches.schema.fields).add("ahead", ArrayType(IntegerType())))
    forward = checkpoints.repartition("conv_id").sortWithinPartitions("conv_id", "start")
    walked = StructType(stretches.schema.fields[:2]).add("steps", "string").add("cost", "long").add("illegal", "long")
    repaired = checkpointed(forward.mapInArrow(_with_steps, walked))

    edits = F.transform(F.array_sort(F.collect_list(F.struct("start", "steps"))), lambda s: F.translate(s["steps"], "uaUA", "IIRR"))
    costs = repaired.groupBy("conv_id").agg(F.sum("illegal").alias("illegal"), F.sum("cost").alias("cost"), F.array_join(edits, "").alias("audit"))
    span = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    faults = judged.groupBy("conv_id").agg(
        F.coalesce(span, F.lit(0)).cast("long").alias("gaps"),
        *[F.count_if(F.col("fault") == n).alias(name) for name, n in (("blank", BLANK), ("duplicate", DUPLICATE), ("truncated", TRUNCATED))],
    )

    of_turn = F.regexp_extract_all("steps", F.lit(r"([ua]*[UAKD](?:[ua]+$)?)"), F.lit(1))
    by_turn = repaired.select("start", F.posexplode(of_turn).alias("after", "steps")).select((F.col("start") + F.col("after")).alias("place"), "steps")
    step = F.col("edit")
    kept = (
        ordered.join(by_turn, "place")
        .select("conv_id", "place", "role", "text", F.posexplode(F.split("steps", "")).alias("step", "edit"))
        .where(step.isin(*"uaUAK"))
        .select(
            "conv_id",
            "place",
            "step",
            F.when(step == "K", F.col("role")).when(F.lower(step) == "u", "user").otherwise("assistant").alias("role"),
            F.when(step.isin("u", "a"), "").otherwise(F.col("text")).alias("text"),
            F.translate(step, "uaUA", "IIRR").alias("edit"),
        )
    )
    return faults.join(costs, "conv_id"), kept


def conversation_digests(turns: DataFrame) -> DataFrame:
    """``(conv_id, repaired_sha256)`` of the repaired ``turns``: the digest of their
    ``role:text`` lines. Turns stream through a task in order, so however long a
    conversation is, memory holds one batch of them."""
    lines = turns.select("conv_id", "place", "step", F.concat("role", F.lit(":"), "text").alias("line"))
    in_order = lines.repartition("conv_id").sortWithinPartitions("conv_id", "place", "step")
    return in_order.mapInArrow(_digests, StructType(turns.select("conv_id").schema.fields).add("repaired_sha256", "string"))

"""Repairing the turn structure of chat transcripts with the fewest edits.

Repairs are planned on flags and hashes of the turns, not on their texts. The texts are then
sorted once by conversation, each behind its plan, and edited as they stream past, so even a
very long conversation needs little memory.
"""

from __future__ import annotations

import hashlib
from itertools import chain, groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillwise.llm.common import group_positions
from tillwise.llm.repair_tables import FAULTY, OTHER, repair_tables

SPACE = " \t\n\x0b\x0c\r"
INITIALS = "sua"
NEXT_ROLE = {"s": "user", "u": "assistant", "a": "user"}
ROWS_AT_ONCE = 1_000
COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")


def in_order(turns: DataFrame) -> list[Column]:
    """Turns of one number stand in order of their role and a hash of their text; turns without a number lead."""
    return [F.col("turn").asc_nulls_first(), F.coalesce("role", F.lit("")), F.xxhash64(F.coalesce("text", F.lit("")))]


def whole_conversations(batches):
    """Regroup batches, in which row 1 starts a conversation, so that each table holds whole conversations."""
    held = []
    for batch in batches:
        starts = np.flatnonzero(batch.column("position").to_numpy() == 1)
        if len(starts):
            held.append(batch.slice(0, starts[-1]))
            if sum(map(len, held)):
                yield pa.Table.from_batches(held)
            batch, held = batch.slice(starts[-1]), []
        held.append(batch)
    if held:
        yield pa.Table.from_batches(held)


def seen_before(conversation: np.ndarray, *keys: np.ndarray) -> np.ndarray:
    """Whether an earlier row of the same conversation has the same keys."""
    order = np.lexsort((*keys, conversation))
    same = np.ones(max(0, len(order) - 1), bool)
    for column in (conversation, *keys):
        same &= column[order[1:]] == column[order[:-1]]
    seen = np.zeros(len(order), bool)
    seen[order[1:][same]] = True
    return seen


def repair_plans(turns: DataFrame) -> DataFrame:
    """Faults and cheapest repair of every conversation of ``turns`` (``conv_id, turn, role, text``).

    A turn's first fault counts: ``blank`` (no text), ``duplicate`` (role and text seen earlier
    in the conversation) or ``truncated`` (the last character ends no sentence). ``illegal``
    counts neighbours whose roles do not follow each other, ``gaps`` the missing turn numbers.
    ``audit`` lists the edits of least total ``cost`` after which the roles alternate from a user
    to an assistant, perhaps behind a system turn: K keeps a turn, R gives it the fitting role,
    D deletes it, I inserts an empty one. Blank turns and duplicates are deleted; of equally
    cheap repairs the first in alphabetical order is chosen.

    Null roles and texts count as empty. Turns that share a number are ordered by role and text;
    turns without a number come first and make no gaps; rows without a conversation form one of
    their own. An empty table gives an empty result. Other columns play no part.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    last = F.right(F.rtrim(text, F.lit(SPACE)), F.lit(1))
    flagged = turns.select(
        "conv_id", F.col("turn").cast("long").alias("turn"),
        F.row_number().over(Window.partitionBy("conv_id").orderBy(*in_order(turns))).alias("position"),
        (F.position(F.substring(role, 1, 1), F.lit(INITIALS)) - 1).alias("role"), (role == "").alias("no_role"),
        (last == "").alias("blank"), (~last.isin(".", "!", "?")).alias("cut_short"),
        F.xxhash64(role, text).alias("hash"), F.xxhash64(text, role, F.lit(1)).alias("check"))
    schema = T.StructType([turns.schema["conv_id"], *[T.StructField(c, T.LongType()) for c in COUNTS],
                           T.StructField("audit", T.StringType())])

    def plan(batches):
        tables = repair_tables()
        for table in whole_conversations(batches):
            turn = table.column("turn").to_pandas().to_numpy(float)
            position, role, no_role, blank, cut_short, first_hash, second_hash = (
                table.column(c).to_numpy() for c in ("position", "role", "no_role", "blank", "cut_short", "hash", "check"))
            start, conversation = group_positions(np.cumsum(position == 1))
            role = np.where(no_role | (role < 0), OTHER, role)
            copied = seen_before(conversation, first_hash, second_hash) & ~blank
            cut_short = cut_short & ~blank & ~copied
            follows = conversation[1:] == conversation[:-1]
            illegal = follows & ~np.isin(4 * role[:-1] + role[1:], (1, 6, 9))
            numbered = ~np.isnan(turn)
            fresh = numbered & np.concatenate(([True], ~follows | (turn[1:] != turn[:-1])))
            count = lambda marks: np.bincount(conversation[marks], minlength=len(start))
            # Turns are in order, so the last of a conversation has its greatest number.
            lowest = np.full(len(start), np.inf)
            np.minimum.at(lowest, conversation[numbered], turn[numbered])
            distinct = count(fresh)
            end = np.append(start[1:], len(turn))
            gaps = np.where(distinct > 0, turn[end - 1] - lowest + 1 - distinct, 0)
            cost, audit = tables.repair(np.where(blank | copied, FAULTY, role + 4 * cut_short), np.append(start, len(turn)))
            numbers = [gaps, count(blank), count(copied), count(cut_short), count(np.append(illegal, False)), cost]
            ids = table.column("conv_id").take(pa.array(start)).combine_chunks()
            yield pa.RecordBatch.from_arrays([ids, *[pa.array(n.astype(np.int64)) for n in numbers], pa.array(audit, pa.string())],
                                             schema.names)

    return flagged.mapInArrow(plan, schema)


def streamed_rows(batches, *columns: str):
    return (row for batch in batches for row in zip(*(batch.column(c).to_pylist() for c in columns)))


def edited_rows(rows):
    """Turns that are left, from (conversation, role, text); each conversation starts with a row of its edits."""
    for conversation, turns in groupby(rows, itemgetter(0)):
        position, previous = 0, "s"
        for letter in next(turns)[2]:
            _, role, text = (None, None, None) if letter == "I" else next(turns)
            if letter != "D":
                role = (role or "") if letter == "K" else NEXT_ROLE[previous]
                position, previous = position + 1, role[:1]
                yield conversation, position, role, text or ""


def repaired_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The repaired conversations as ``conv_id, position, role, text``, positions counted from 1.

    ``plans`` comes from :func:`repair_plans` on the same turns. The rows of a conversation follow
    each other in one partition. A conversation of which nothing is left has no row.
    """
    heads = plans.select("conv_id", F.lit(0).alias("part"), F.col("audit").alias("text"))
    rows = turns.select("conv_id", F.lit(1).alias("part"), "turn", "role", "text")
    lined_up = heads.unionByName(rows, allowMissingColumns=True).repartition("conv_id").sortWithinPartitions(
        "conv_id", "part", *in_order(turns))
    schema = T.StructType([turns.schema["conv_id"], T.StructField("position", T.LongType()),
                           T.StructField("role", T.StringType()), T.StructField("text", T.StringType())])

    def edit(batches):
        for first in batches:
            kinds = [first.schema.field("conv_id").type, pa.int64(), pa.string(), pa.string()]
            rows = edited_rows(streamed_rows(chain([first], batches), "conv_id", "role", "text"))
            while part := list(islice(rows, ROWS_AT_ONCE)):
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*part), kinds)], schema.names)

    return lined_up.mapInArrow(edit, schema)


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """SHA-256 of each repaired conversation, written as one ``role:text`` after the other with line breaks between.

    Takes the result of :func:`repaired_turns` as it is, and reads it turn by turn.
    """
    schema = T.StructType([repaired.schema["conv_id"], T.StructField("repaired_sha256", T.StringType())])

    def digest(batches):
        for first in batches:
            ids, digests = [], []
            for conversation, turns in groupby(streamed_rows(chain([first], batches), "conv_id", "role", "text"), itemgetter(0)):
                _, role, text = next(turns)
                state = hashlib.sha256(f"{role}:{text}".encode())
                for _, role, text in turns:
                    state.update(f"\n{role}:{text}".encode())
                ids.append(conversation)
                digests.append(state.hexdigest())
            yield pa.RecordBatch.from_arrays([pa.array(ids, first.schema.field("conv_id").type), pa.array(digests)], schema.names)

    return repaired.mapInArrow(digest, schema)

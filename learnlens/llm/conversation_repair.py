"""Cheapest repair of conversations to the form: system turn if any, then user and assistant in turn.

Each turn may be kept, given to the other speaker or deleted, and an empty turn may
be inserted anywhere. Every turn is reduced to a symbol of what it is. The cost of
finishing a conversation from each of four states (nothing yet, after a system, a user
or an assistant turn) is a vector; less its least value, only a few different ones
exist. So the step over any BLOCK symbols is a table lookup, made once per process
for all blocks and vectors (the method of the Four Russians). A conversation is
walked from its end in blocks. Each block is then expanded backward again, which
gives the vector behind every turn and with it the choice between equally cheap edits.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

BLOCK = 4
#: White space at the ends of a text: space and 0x09 to 0x0D.
SPACE = " \t\n\x0b\x0c\r"
SPEAKERS = {"u": "user", "a": "assistant"}
#: State after a turn, by state before it; a conversation may end in state 0 or 3.
NEXT = {"s": {0: 1}, "u": {0: 2, 1: 2, 3: 2}, "a": {2: 3}}
#: No turn (fills up blocks), a turn that has to go, then role initials (``o``: another role) of complete and truncated turns.
SYMBOLS = [None, "gone", *"suao", *(f"{r}!" for r in "suao")]
#: Pairs of initials that may follow each other.
LEGAL = {"su", "ua", "au"}


class Costs(NamedTuple):
    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5  # for each truncated turn that stays


class Tables(NamedTuple):
    """Vectors are numbered; 0 is the one behind the last turn."""

    vectors: list[tuple[int, ...]]
    step: np.ndarray  # [vector behind a turn, symbol] -> vector before it
    added: np.ndarray  # ... and what its least value gains
    block_step: np.ndarray  # the same for BLOCK symbols, read as the digits of a number
    block_added: np.ndarray


def edits(symbol: str | None, costs: Costs) -> Iterator[tuple[str, str, int]]:
    """What can be done with a turn: letter, initial of the turn that results, cost."""
    yield "D", "", costs.delete
    if symbol != "gone":
        late = costs.truncated if symbol[1:] else 0
        yield "K", symbol[0], late
        for speaker in SPEAKERS:
            yield "R", speaker, late + costs.rerole


def with_inserts(finish: list[int], costs: Costs) -> list[int]:
    """Lower each state's cost where inserting turns first is cheaper."""
    finish = list(finish)
    for _ in finish:
        for after in SPEAKERS:
            for state, to in NEXT[after].items():
                finish[state] = min(finish[state], costs.insert + finish[to])
    return finish


def before(symbol: str, finish: tuple[int, ...], costs: Costs) -> list[int]:
    """Cost from each state before a turn, from the costs behind it."""
    found = []
    for state in range(4):
        ends = [(cost, state if not to else NEXT.get(to, {}).get(state)) for _, to, cost in edits(symbol, costs)]
        found.append(min(cost + finish[to] for cost, to in ends if to is not None))
    return with_inserts(found, costs)


@lru_cache(4)
def tables(costs: Costs) -> Tables:
    far = 10 * sum(costs) + 10
    vectors = [tuple(with_inserts([0, far, far, 0], costs))]
    step, added = [], []
    for vector in vectors:  # grows while new vectors turn up
        row = [(len(step), 0)]
        for symbol in SYMBOLS[1:]:
            found = before(symbol, vector, costs)
            least = min(found)
            found = tuple(x - least for x in found)
            if found not in vectors:
                vectors.append(found)
            row.append((vectors.index(found), least))
        step.append([v for v, _ in row])
        added.append([a for _, a in row])
    step, added = np.array(step), np.array(added)
    digits = np.arange(len(SYMBOLS) ** BLOCK)
    block_step = np.repeat(np.arange(len(vectors))[:, None], len(digits), axis=1)
    block_added = np.zeros_like(block_step)
    for _ in range(BLOCK):  # the last symbol is the lowest digit
        symbol, digits = digits % len(SYMBOLS), digits // len(SYMBOLS)
        block_added += added[block_step, symbol]
        block_step = step[block_step, symbol]
    return Tables(vectors, step, added, block_step, block_added)


@lru_cache(100_000)
def choose(state: int, symbol: int, behind: int, costs: Costs) -> tuple[str, int]:
    """Letters of the cheapest edits up to and including a turn (the least letter at a tie), and the state then reached."""
    vectors = tables(costs).vectors
    letters = ""
    while True:
        finish = vectors[behind]
        here = with_inserts(finish, costs) if symbol == 0 else before(SYMBOLS[symbol], finish, costs)
        options = [("I", NEXT[to][state], costs.insert + here[NEXT[to][state]]) for to in SPEAKERS if state in NEXT[to]]
        if symbol:
            ends = [(letter, state if not to else NEXT.get(to, {}).get(state), cost) for letter, to, cost in edits(SYMBOLS[symbol], costs)]
            options += [(letter, to, cost + finish[to]) for letter, to, cost in ends if to is not None]
        elif state in (0, 3):
            return letters, state
        letter, state = min((letter, to) for letter, to, cost in options if cost == here[state])
        letters += letter
        if letter != "I":
            return letters, state


def cheapest_edits(symbols: bytes, costs: Costs = Costs()) -> tuple[int, list[str]]:
    """Cost and edits of a conversation: for each turn its letter after those of turns inserted before it, then those at the end."""
    table = tables(costs)
    padded = np.frombuffer(bytes(-len(symbols) % BLOCK) + symbols, np.uint8).reshape(-1, BLOCK)
    codes = padded @ len(SYMBOLS) ** np.arange(BLOCK - 1, -1, -1)
    behind, cost = np.zeros(len(codes) + 1, np.int32), 0
    for i in range(len(codes) - 1, -1, -1):
        cost += int(table.block_added[behind[i + 1], codes[i]])
        behind[i] = table.block_step[behind[i + 1], codes[i]]
    state, found = 0, []
    cost += table.vectors[behind[0]][0]
    for block, vector in zip(padded.tolist(), behind[1:].tolist()):
        vectors = [vector]
        for symbol in block[:0:-1]:
            vectors.append(int(table.step[vectors[-1], symbol]))
        for symbol, vector in zip(block, reversed(vectors)):
            if symbol:
                letters, state = choose(state, symbol, vector, costs)
                found.append(letters)
    found.append(choose(state, 0, 0, costs)[0])
    return cost, found


def repair_conversations(turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role",
                         text: str = "text", costs: Costs = Costs()) -> DataFrame:
    """Every turn with its fault and edit, and the inserted turns, for each conversation.

    Turns are taken by number (null first), then by role and text. Faults: ``blank``
    (nothing but white space), ``duplicate`` (role and text as in an earlier turn of
    the conversation), ``truncated`` (doesn't end with a full stop, question or exclamation
    mark), else null. Blank and duplicate turns are always deleted. Of equally cheap repairs, the one
    whose edit letters come first in the alphabet is taken. Null roles and texts
    count as empty ones; rows with a null conversation form one conversation.

    Columns: conv_id, turn, role, text, fault, edit (Keep, Rerole, Delete, Insert:
    the initial), new_role (null if deleted) and cost of the whole conversation. An empty table gives no rows. All rows of a
    conversation lie in one partition one after another, in order, as
    :func:`summarize_repairs` needs them. A task keeps one byte for each turn of a conversation, not
    its texts.
    """
    rows = turns.select(F.col(conv_id).alias("conv_id"), F.col(turn).cast("long").alias("turn"),
                        F.coalesce(F.col(role).cast("string"), F.lit("")).alias("role"),
                        F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text")).repartition("conv_id")
    last = F.substring(F.rtrim("text", F.lit(SPACE)), -1, 1)
    in_order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text")
    alike = Window.partitionBy("conv_id", "role", "text").orderBy(F.asc_nulls_first("turn"))
    fault = (F.when(last == "", "blank").when(F.row_number().over(alike) > 1, "duplicate")
             .when(~last.isin(*".!?"), "truncated"))
    placed = rows.withColumn("fault", fault).withColumn("place", F.row_number().over(in_order))
    initial = F.when(F.substring("role", 1, 1).isin(*"sua"), F.substring("role", 1, 1)).otherwise("o")
    name = F.when(F.col("fault").isin("blank", "duplicate"), "gone").otherwise(
        F.concat(initial, F.when(F.col("fault") == "truncated", "!").otherwise("")))
    symbol = F.array_position(F.array(*[F.lit(s or "") for s in SYMBOLS]), name) - 1
    # The symbols of a conversation come first, then its turns, so that each turn is edited as it passes.
    both = placed.select("conv_id", "place", F.explode(F.array(
        F.struct(symbol.cast("int").alias("symbol"), *[F.lit(None).cast(t).alias(c) for c, t in
                                                       [("turn", "long"), ("role", "string"), ("text", "string"), ("fault", "string")]]),
        F.struct(F.lit(None).cast("int").alias("symbol"), "turn", "role", "text", "fault"))).alias("r"))
    both = both.select("conv_id", "place", "r.*").sortWithinPartitions("conv_id", F.col("symbol").isNull(), "place")
    key = StructField("conv_id", rows.schema["conv_id"].dataType)
    schema = StructType([key, StructField("turn", LongType()), *[StructField(c, StringType()) for c in ("role", "text", "fault", "edit", "new_role")],
                         StructField("cost", LongType())])

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, symbols, waiting, state, cost = object(), bytearray(), None, 0, 0
        for batch in batches:
            out = []
            for conv, symbol, turn, role, text, fault in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "symbol", "turn", "role", "text", "fault"))):
                if symbol is not None:
                    if waiting is not None or conv != current:
                        current, symbols, waiting, state = conv, bytearray(), None, 0
                    symbols.append(symbol)
                    continue
                if waiting is None:
                    cost, found = cheapest_edits(bytes(symbols), costs)
                    waiting, left = iter(found), len(symbols)
                letters, left = next(waiting), left - 1
                for letter in letters + (next(waiting) if not left else ""):
                    if letter == "I":
                        to = "a" if state == 2 else "u"
                        out.append((conv, None, None, "", None, "I", SPEAKERS[to], cost))
                    elif letter == "D":
                        out.append((conv, turn, role, text, fault, "D", None, cost))
                        continue
                    else:
                        to = role[0] if letter == "K" else "a" if state == 2 else "u"
                        out.append((conv, turn, role, text, fault, letter, role if letter == "K" else SPEAKERS[to], cost))
                    state = NEXT[to][state]
            columns = zip(*out) if out else [[]] * 8
            yield pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in zip(columns, [
                batch.schema.field("conv_id").type, pa.int64(), *[pa.string()] * 5, pa.int64()])], names=schema.names)

    return both.mapInArrow(repair, schema)


def summarize_repairs(repaired: DataFrame) -> DataFrame:
    """One row for each conversation of :func:`repair_conversations`, whose result must be passed on as it is.

    Columns: conv_id; gaps (turn numbers that are missing between the first and the last); blank, duplicate, truncated (turns with that fault);
    illegal (neighbouring turns whose roles can't follow each other); cost; audit (the letters
    of all edits in order); repaired_sha256 (of the lines ``role:text`` that remain). Texts are
    hashed as they pass, so that long conversations aren't held in memory.
    """
    key = repaired.schema["conv_id"]
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    schema = StructType([key, *[StructField(c, LongType()) for c in counts], StructField("audit", StringType()), StructField("repaired_sha256", StringType())])

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def result() -> tuple:
            gaps = last - first + 1 - distinct if distinct else 0
            return current, gaps, *(faults[f] for f in counts[1:4]), illegal, cost, "".join(audit), digest.hexdigest()

        def batch_of(rows: list[tuple], conv_type: pa.DataType) -> pa.RecordBatch:
            types = [conv_type, *[pa.int64()] * len(counts), pa.string(), pa.string()]
            return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(types)], names=schema.names)

        started, conv_type = False, None
        for batch in batches:
            conv_type, out = batch.schema.field("conv_id").type, []
            for conv, turn, role, text, fault, edit, new_role, total in zip(*(c.to_pylist() for c in batch.columns)):
                if not started or conv != current:
                    if started:
                        out.append(result())
                    started, current, cost, digest, audit, kept = True, conv, total, hashlib.sha256(), [], False
                    faults, illegal, first, last, distinct, initial = dict.fromkeys(counts, 0), 0, None, None, 0, None
                audit.append(edit)
                if edit != "I":
                    if fault:
                        faults[fault] += 1
                    illegal += initial is not None and initial + role[:1] not in LEGAL
                    initial = role[:1]
                    if turn is not None and turn != last:
                        first, last, distinct = (turn if first is None else first), turn, distinct + 1
                if new_role is not None:
                    digest.update(("\n" * kept + f"{new_role}:{text}").encode())
                    kept = True
            yield batch_of(out, conv_type)
        if started:
            yield batch_of([result()], conv_type)

    return repaired.mapInArrow(fold, schema)

"""Repair the order of roles in conversations at the least cost, then render them for training.

A legal conversation may open with one system turn; then user and assistant take turns, user first. Given
turns often break this. Each can be kept, merged into the turn before it, given another role, or preceded
by an empty turn, at the costs below. Dynamic programming over the automaton of legal turns finds the
cheapest repair of the whole conversation.

Conversations can be of any length, so they are cut into blocks of ``BLOCK`` turns. A block is first
reduced to a table of the least cost from each state to each other one, the tables of a conversation are
chained to fix the state at every cut, and then each block is repaired on its own between two known
states. Only role names take part in this; the texts stay where they are.

Each given turn yields one rendered fragment, and the fragments in order of ``position`` are the
conversation. Marks like ``<|user|>`` within a text are broken up, so a text cannot open a turn.

* Turns are ordered by turn number (NULL first), then role and text; turns that repeat are kept.
* Unknown and NULL roles cost little to replace. NULL texts are empty.
* A turn without a conversation (NULL) is repaired and rendered as a conversation of its own, at position 0.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.ordinal import with_ordinal

ROLES = ("system", "user", "assistant")
#: States: nothing said yet, or the role that spoke last.
STATES = ("", *ROLES)
LEGAL = {"system": ("",), "user": ("", "system", "assistant"), "assistant": ("user",)}
MERGE, INSERT, UNKNOWN_ROLE = 2, 3, 1
#: What it costs to give a turn another role.
RELABEL = {("system", "user"): 4, ("system", "assistant"): 9, ("user", "system"): 9, ("assistant", "system"): 9, ("user", "assistant"): 6, ("assistant", "user"): 6}
BLOCK = 4096
NEVER = 1 << 40


def moves(role: str | None) -> list[tuple[int, int, int, str, str, str | None]]:
    """What can be done with a turn: (state, next state, cost, action, role, role of an inserted turn)."""
    found = []
    for new in ROLES:
        cost = 0 if new == role else RELABEL.get((role, new), UNKNOWN_ROLE)
        action = "keep" if new == role else "relabel"
        for at, state in enumerate(STATES):
            to = STATES.index(new)
            if state in LEGAL[new]:
                found.append((at, to, cost, action, new, None))
            if state == new:
                found.append((at, to, cost + MERGE, "merge", new, None))
            for extra in ("user", "assistant"):
                if state in LEGAL[extra] and extra in LEGAL[new]:
                    found.append((at, to, cost + INSERT, action, new, extra))
    return found


MOVES = {role: moves(role) for role in (*ROLES, None)}


def _moves(role: str | None) -> list:
    return MOVES.get(role, MOVES[None])


def cost_table(roles: Sequence[str | None]) -> list[int]:
    """The least cost from each state (rows) to each state (columns) over ``roles``."""
    n = len(STATES)
    table = [[0 if i == j else NEVER for j in range(n)] for i in range(n)]
    for role in roles:
        after = [[NEVER] * n for _ in range(n)]
        for state, to, cost, *_ in _moves(role):
            for i in range(n):
                after[i][to] = min(after[i][to], table[i][state] + cost)
        table = after
    return [c for row in table for c in row]


def chain(tables: Sequence[Sequence[int]]) -> list[int]:
    """The states before, between and after the blocks on the cheapest way through all of them."""
    n = len(STATES)
    best, back = [0] + [NEVER] * (n - 1), []
    for table in tables:
        ways = [min((best[i] + table[i * n + j], i) for i in range(n)) for j in range(n)]
        best, back = [w[0] for w in ways], back + [[w[1] for w in ways]]
    states = [min(range(n), key=best.__getitem__)]
    for step in reversed(back):
        states.append(step[states[-1]])
    return states[::-1]


def repair(roles: Sequence[str | None], start: int = 0, end: int | None = None) -> list[tuple]:
    """The cheapest ``(action, role, role of an inserted turn)`` for each turn between two states."""
    n = len(STATES)
    best, back = [0 if i == start else NEVER for i in range(n)], []
    for role in roles:
        after, how = [NEVER] * n, [None] * n
        for move in _moves(role):
            if best[move[0]] + move[2] < after[move[1]]:
                after[move[1]], how[move[1]] = best[move[0]] + move[2], move
        best, back = after, back + [how]
    state, found = min(range(n), key=best.__getitem__) if end is None else end, []
    for how in reversed(back):
        move = how[state]
        found.append(move[3:])
        state = move[0]
    return found[::-1]


@F.arrow_udf(T.ArrayType(T.LongType()))
def _cost_tables(blocks: pa.Array) -> pa.Array:
    return pa.array([cost_table(b) for b in blocks.to_pylist()], pa.list_(pa.int64()))


@F.arrow_udf(T.ArrayType(T.IntegerType()))
def _chains(tables: pa.Array) -> pa.Array:
    return pa.array([chain(t) for t in tables.to_pylist()], pa.list_(pa.int32()))


REPAIR = T.StructType([T.StructField(n, T.StringType()) for n in ("action", "role", "inserted")])


@F.arrow_udf(T.ArrayType(REPAIR))
def _repairs(blocks: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
    names = REPAIR.fieldNames()
    found = [
        [dict(zip(names, r)) for r in repair(*given)]
        for given in zip(blocks.to_pylist(), starts.to_pylist(), ends.to_pylist())
    ]
    return pa.array(found, pa.list_(pa.struct([(n, pa.string()) for n in names])))


def format_conversations(
    turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text", block: int = BLOCK
) -> DataFrame:
    """One row for each given turn: its position, what was done with it, and its rendered fragment."""
    given = turns.select(
        F.col(conversation).alias("conversation"), F.col(turn).alias("turn"), F.lower(F.trim(role)).alias("given_role"), F.col(text).alias("text")
    )
    alone = (
        given.where("conversation IS NULL")
        .withColumns({"position": F.lit(0).cast("long"), "roles": F.array("given_role")})
        .withColumn("states", _chains(F.array(_cost_tables("roles"))))
        .withColumn("repair", _repairs("roles", F.get("states", F.lit(0)), F.get("states", F.lit(1)))[0])
    )
    placed = with_ordinal(given.where("conversation IS NOT NULL"), "conversation", ["turn"], "position").withColumn("block", F.floor(F.col("position") / block))
    roles = F.transform(F.sort_array(F.collect_list(F.struct("position", "given_role"))), lambda t: t["given_role"])
    blocks = placed.groupBy("conversation", "block").agg(roles.alias("roles")).checkpoint()
    tables = F.transform(F.sort_array(F.collect_list(F.struct("block", "costs"))), lambda t: t["costs"])
    states = (
        blocks.withColumn("costs", _cost_tables("roles"))
        .groupBy("conversation")
        .agg(tables.alias("tables"))
        .select("conversation", _chains("tables").alias("states"))
    )
    cut = F.col("block").cast("int")
    repaired = (
        blocks.join(states, "conversation")
        .withColumn("repairs", _repairs("roles", F.get("states", cut), F.get("states", cut + 1)))
        .select("conversation", F.posexplode("repairs").alias("at", "repair"), "block")
        .select("conversation", (F.col("block") * block + F.col("at")).alias("position"), "repair")
    )
    mark = lambda name: F.concat(F.lit("<|"), name, F.lit("|>\n"))
    body = F.replace(F.coalesce("text", F.lit("")), F.lit("<|"), F.lit("< |"))
    opened = F.concat(
        F.when(F.col("repair.inserted").isNotNull(), F.concat(mark(F.col("repair.inserted")), F.lit("\n"))).otherwise(""),
        mark(F.col("repair.role")),
    )
    rendered = F.concat(F.when(F.col("repair.action") == "merge", "").otherwise(opened), body, F.lit("\n"))
    columns = ["conversation", "position", "turn", "given_role", "text", "repair"]
    together = placed.join(repaired, ["conversation", "position"]).select(*columns)
    return together.union(alone.select(*columns)).select(
        F.col("conversation").alias(conversation),
        "position",
        F.col("turn").alias(turn),
        "given_role",
        F.col("repair.role").alias("role"),
        F.col("repair.action").alias("action"),
        F.col("repair.inserted").alias("inserted"),
        rendered.alias("rendered"),
    )

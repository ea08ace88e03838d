"""Chat formatting with minimum-cost repair of the roles.

A well-formed conversation may start with a system message, and then user and assistant
take turns, the user first.  Turns that do not fit are repaired: a turn is merged into the
message before it, gets another role, or has an empty message put in front of it.  Dynamic
programming over the last message's role finds the cheapest repairs of a conversation.

A long conversation is cut into chunks by its turn numbers, and where many rows share the
same numbers or have none, by their place in a distributed sort.  What a chunk costs from each role before it to
each role at its end is a small matrix.  Combining the matrices tells every chunk where to
start and end, and all chunks are then repaired and rendered on their own.
"""

from __future__ import annotations

from itertools import product
from math import inf

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, LongType, StringType, StructType

from sightline.operators.components import stored, stored_small
from sightline.sources.tables import table_path

# The role of the last message; at first there is none.
ROLES = ("none", "system", "user", "assistant")
NONE, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = {(NONE, SYSTEM), (NONE, USER), (SYSTEM, USER), (USER, ASSISTANT), (ASSISTANT, USER)}
ENDS = (USER, ASSISTANT)
# What a repair costs.  Turns without a known role cost GUESS in any role.
MERGE, RELABEL, INSERT, GUESS = 1.0, 1.5, 2.0, 0.5
CHUNK = 1024
START, END = "<|{}|>\n", "<|end|>\n"


def _steps() -> dict[int, dict[tuple[int, int], tuple[float, str, int]]]:
    """For a turn's role, the cheapest (cost, repair, inserted role) between two roles.

    Of equally cheap repairs keeping comes first, then merging, relabelling and inserting.
    """
    out: dict[int, dict[tuple[int, int], tuple[float, str, int]]] = {}
    for role in range(4):
        out[role] = {}
        for before, after in product(range(4), range(1, 4)):
            label = GUESS if role == NONE else RELABEL * (role != after)
            ways = []
            if (before, after) in FOLLOWS:
                ways.append((label, "keep" if role == after else "relabel", NONE))
            if before == after:
                ways.append((MERGE + label, "merge", NONE))
            ways += [
                (INSERT + label, "insert", empty) for empty in range(1, 4)
                if (before, empty) in FOLLOWS and (empty, after) in FOLLOWS
            ]
            if ways:
                out[role][before, after] = min(ways, key=lambda w: w[0])
    return out


STEPS = _steps()


def _known(role: str | None) -> int:
    name = (role or "").strip().lower()
    return ROLES.index(name) if name in ROLES[1:] else NONE


def forward(roles: list[int], start: int) -> list[list[float]]:
    """The cost of reaching each role after each turn, beginning with none of them."""
    costs = [[0.0 if s == start else inf for s in range(4)]]
    for role in roles:
        new = [inf] * 4
        for (before, after), (cost, _, _) in STEPS[role].items():
            new[after] = min(new[after], costs[-1][before] + cost)
        costs.append(new)
    return costs


def repairs(roles: list[int], start: int, end: int) -> list[tuple[int, str, int]]:
    """(role, repair, inserted role) of each turn on the cheapest way from start to end."""
    costs, out = forward(roles, start), []
    for at in range(len(roles), 0, -1):
        before = min(
            (b for b, after in STEPS[roles[at - 1]] if after == end),
            key=lambda b: costs[at - 1][b] + STEPS[roles[at - 1]][b, end][0],
        )
        _, repair, inserted = STEPS[roles[at - 1]][before, end]
        out.append((end, repair, inserted))
        end = before
    return out[::-1]


@F.arrow_udf(ArrayType(DoubleType()))
def _matrix(turns: pa.Array) -> pa.Array:
    """What a chunk costs from each role to each role, row by row."""
    rows = [[_known(t["role"]) for t in chunk] for chunk in turns.to_pylist()]
    return pa.array([[c for s in range(4) for c in forward(r, s)[-1]] for r in rows], pa.list_(pa.float64()))


@F.arrow_udf(ArrayType(StructType().add("chunk", StructType().add("turns", LongType()).add("piece", LongType())).add("start", IntegerType()).add("end", IntegerType())))
def _join_up(chunks: pa.Array) -> pa.Array:
    """The roles at which each chunk of a conversation starts and ends."""
    out = []
    for parts in chunks.to_pylist():
        costs = [[0.0, inf, inf, inf]]
        for p in parts:
            costs.append([min(costs[-1][s] + p["matrix"][4 * s + e] for s in range(4)) for e in range(4)])
        end, found = min(ENDS, key=lambda e: costs[-1][e]), []
        if costs[-1][end] == inf:
            end = min(range(4), key=lambda e: costs[-1][e])
        for at in range(len(parts), 0, -1):
            start = min(range(4), key=lambda s: costs[at - 1][s] + parts[at - 1]["matrix"][4 * s + end])
            found.append({"chunk": parts[at - 1]["chunk"], "start": start, "end": end})
            end = start
        out.append(found[::-1])
    return pa.array(out, pa.list_(pa.struct([("chunk", pa.struct([("turns", pa.int64()), ("piece", pa.int64())])), ("start", pa.int32()), ("end", pa.int32())])))


@F.arrow_udf(StructType().add("text", StringType()).add("cost", DoubleType()).add("repairs", ArrayType(StringType())))
def _render(turns: pa.Array, start: pa.Array, end: pa.Array) -> pa.Array:
    """A chunk's repaired messages; the last one is left open for the next chunk."""
    out = []
    for chunk, first, last in zip(turns.to_pylist(), start.to_pylist(), end.to_pylist(), strict=True):
        roles = [_known(t["role"]) for t in chunk]
        text, cost, done, before = [], 0.0, [], first
        for turn, role, (new, repair, inserted) in zip(chunk, roles, repairs(roles, first, last), strict=True):
            cost += STEPS[role][before, new][0]
            words = (turn["text"] or "").replace("<|", "< |")
            for name in (inserted, new if repair != "merge" else NONE):
                if name != NONE:
                    text += [END * (before != NONE), START.format(ROLES[name])]
                    before = name
            text += ["\n" * (repair == "merge"), words, "\n" * (not words.endswith("\n"))]
            before = new
            done.append(repair)
        out.append({"text": "".join(text), "cost": cost, "repairs": done})
    return pa.array(out, pa.struct([("text", pa.string()), ("cost", pa.float64()), ("repairs", pa.list_(pa.string()))]))


def _chunks(turns: DataFrame) -> DataFrame:
    """(conv_id, chunk, turns): the sorted turns of each conversation in arrays of bounded size."""
    turn = F.struct(F.col("turn").isNull().alias("last"), "turn", "role", "text").alias("turn")
    number = F.coalesce(F.floor(F.col("turn") / CHUNK), F.lit(2**62)).cast("long").alias("turns")
    rows = turns.select("conv_id", number, turn)
    same = F.col("conv_id").eqNullSafe(F.col("conv")) & (F.col("turns") == F.col("numbers"))
    full = stored_small(
        rows.groupBy("conv_id", "turns").count().where(F.col("count") > CHUNK)
        .select(F.col("conv_id").alias("conv"), F.col("turns").alias("numbers"))
    )
    chunk = F.struct("turns", F.lit(0).cast("long").alias("piece")).alias("chunk")
    if full.isEmpty():
        return stored(rows.groupBy("conv_id", chunk).agg(F.array_sort(F.collect_set("turn")).alias("turns")))
    small = rows.join(full, same, "left_anti").groupBy("conv_id", chunk).agg(F.array_sort(F.collect_set("turn")).alias("turns"))
    order = ["conv_id", "turns", "turn"]
    # The place has the partition in its upper bits and counts the rows of each from 0.
    placed = stored(
        rows.join(full, same, "left_semi").distinct().repartitionByRange(*order).sortWithinPartitions(*order)
        .withColumn("place", F.monotonically_increasing_id())
    )
    partition = F.shiftright("place", 33)
    before = Window.partitionBy("conv", "numbers").orderBy("partition").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each partition that a full chunk reaches into.
    starts = stored_small(
        placed.groupBy(F.col("conv_id").alias("conv"), F.col("turns").alias("numbers"), partition.alias("partition"))
        .agg(F.min("place").alias("first"), F.count("*").alias("held"))
        .withColumn("offset", F.coalesce(F.sum("held").over(before), F.lit(0)))
    )
    piece = F.floor((F.col("place") - F.col("first") + F.col("offset")) / CHUNK).cast("long").alias("piece")
    large = placed.join(starts, same & (partition == F.col("partition"))).groupBy("conv_id", F.struct("turns", piece).alias("chunk")).agg(
        F.array_sort(F.collect_list("turn")).alias("turns")
    )
    return stored(small.unionByName(large))


def format_chats(turns: DataFrame) -> DataFrame:
    """(conv_id, part, text, cost, repairs) for the conversations in ``turns``.

    Needs conv_id, turn, role and text.  ``text`` is the rendered conversation, ``cost`` the
    cost of its repairs, and ``repairs`` has a word per turn: keep, merge, relabel or insert.
    A conversation whose turn numbers pass a multiple of 1024 has one row for each such
    part, and one for every 1024 turns of a part that has more rows.  They are to be joined
    in order; all other conversations have one row.

    Turns go by number, then role and text; those without a number come last.  Equal rows
    are one turn.  A null or unknown role is guessed from its neighbours, and a null text is
    empty.  ``<|`` in a text is written ``< |``.  Rows without a conv_id form one
    conversation.  Other columns are ignored.
    """
    chunks = _chunks(turns)
    ends = stored(
        chunks.select("conv_id", F.struct("chunk", _matrix("turns").alias("matrix")).alias("part"))
        .groupBy("conv_id").agg(F.array_sort(F.collect_list("part")).alias("parts"))
        .select(F.col("conv_id").alias("conv"), F.posexplode(_join_up("parts")).alias("part", "role"), F.size("parts").alias("all"))
    )
    rendered = chunks.join(
        ends, F.col("conv_id").eqNullSafe(F.col("conv")) & (F.col("chunk") == F.col("role.chunk"))
    ).select("conv_id", "part", "all", _render("turns", "role.start", "role.end").alias("r"))
    closing = F.when(F.col("part") == F.col("all") - 1, F.lit(END)).otherwise(F.lit(""))
    return rendered.select("conv_id", "part", F.concat("r.text", closing).alias("text"), "r.cost", "r.repairs")


def format_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair and render every conversation of the conversations table."""
    return format_chats(spark.read.parquet(table_path(data_dir, "conversations")))

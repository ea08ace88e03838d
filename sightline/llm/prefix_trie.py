"""A trie of conversations that begin alike, to see how much a prefix cache would save.

Conversations are first rebuilt so that neighbours share a beginning.  Each distinct sequence
of first turns is then a node, and the conversations that start with it are its members.  A
node is known by its depth and its smallest member.

Figures of whole subtrees are rolled up in bands of 32 depths.  A node's own figures go only to
its ancestors within its band.  The bands' topmost nodes form a smaller trie, whose subtree
figures are found in the same way, and then go to the ancestors in the band above.  Thus no
node is copied more than 32 times for each such step, and the number of steps is the logarithm
of the longest conversation to the base 32.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sightline.operators.components import stored_small
from sightline.llm.ordering import numbered
from sightline.sources.tables import table_path

BAND = 32
# Every conversation borrows the first turns of the one that leads its group of so many ids.
GROUP_IDS = 5
# It borrows fewer than so many turns.
BORROWED = 9
# Turns of a conversation whose content is summed up by one task.
STRETCH = 1024
# Numbers that tell two sequences of turns apart.
LANES = [f"lane{i}" for i in range(4)]
# Conversations whose ids are joined to one text by one task.
JOINED_IDS = 256
FIGURES = ["n_leaves", "saved_tokens"]


def _turns(conversations: DataFrame) -> DataFrame:
    """(conv_id, position, size, content, bytes): the turns in order, from position 1.

    ``content`` is a digest of role and text, so that texts stay where they are.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turns = stored_small(conversations.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn",
        F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary")).alias("content"),
        F.octet_length(text).cast("long").alias("bytes"),
    ))
    return stored_small(numbered(turns, "conv_id", ["turn", "content"]).select(
        "conv_id", (F.col("place") + 1).alias("position"), "size", "content", "bytes"
    ))


def rebuilt(conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The turns (conv, depth, content, bytes) and lengths (conv, length) of rebuilt conversations.

    Each begins with the first turns of the conversation that leads its group of ids, and
    goes on with its own turns after as many.
    """
    turns = _turns(conversations)
    borrowed = F.crc32(F.col("conv_id").cast("string").cast("binary")) % BORROWED
    sizes = turns.select("conv_id", "size").where("position = 1").withColumn("borrowed", borrowed)
    turn = F.struct("position", "content", "bytes")
    heads = turns.where(F.col("position") < BORROWED).groupBy(F.col("conv_id").alias("leader")).agg(
        F.array_sort(F.collect_list(turn)).alias("head")
    )
    leader = F.col("conv_id") - F.col("conv_id") % GROUP_IDS
    head = F.filter(F.coalesce("head", F.array()), lambda t: t["position"] <= F.col("borrowed"))
    plans = stored_small(sizes.join(heads, F.col("leader") == leader, "left").select(
        F.col("conv_id").alias("conv"), "size", "borrowed", head.alias("head")
    ))
    lent = plans.select("conv", F.inline("head")).withColumnRenamed("position", "depth")
    own = turns.join(plans.select("conv", "borrowed", F.size("head").alias("lent")), F.col("conv") == F.col("conv_id"))
    own = own.where("position > borrowed").select(
        "conv", (F.col("position") - F.col("borrowed") + F.col("lent")).alias("depth"), "content", "bytes"
    )
    length = F.size("head") + F.greatest(F.col("size") - F.col("borrowed"), F.lit(0))
    return lent.unionByName(own), plans.select("conv", length.alias("length"))


def _prefixes(turns: DataFrame, lengths: DataFrame) -> DataFrame:
    """(conv, depth, bytes, lanes) for each prefix of a conversation, the empty one included.

    Two prefixes of one depth are equal if their lanes are: each lane adds up hashes of all
    turns with their depths.  Sums can be made stretch by stretch.
    """
    stretch = F.floor(F.col("depth") / STRETCH).alias("stretch")
    hashed = stored_small(turns.select(
        "conv", stretch, "depth", "bytes",
        *[F.shiftrightunsigned(F.xxhash64(F.lit(i), "depth", "content"), 32).alias(lane) for i, lane in enumerate(LANES)],
    ))
    within = Window.partitionBy("conv", "stretch").orderBy("depth")
    earlier = Window.partitionBy("conv").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    sums = hashed.groupBy("conv", "stretch").agg(*[F.sum(lane).alias(lane) for lane in LANES])
    carried = sums.select("conv", "stretch", *[F.coalesce(F.sum(lane).over(earlier), F.lit(0)).alias(f"{lane}_before") for lane in LANES])
    summed = hashed.select("conv", "stretch", "depth", "bytes", *[F.sum(lane).over(within).alias(lane) for lane in LANES])
    prefixes = summed.join(carried, ["conv", "stretch"]).select(
        "conv", "depth", "bytes", *[(F.col(lane) + F.col(f"{lane}_before")).alias(lane) for lane in LANES]
    )
    empty = lengths.select("conv", *[F.lit(0).cast("long").alias(c) for c in ["depth", "bytes", *LANES]])
    return prefixes.unionByName(empty)


def _band(depth: str) -> Column:
    return F.floor(F.col(depth) / BAND)


def _total(figures: DataFrame) -> DataFrame:
    return figures.groupBy("node", "depth").agg(*[F.sum(f).alias(f) for f in FIGURES])


def rolled_up(paths: DataFrame, figures: DataFrame) -> DataFrame:
    """``figures`` (node, depth, ...) summed over the subtree of every node.

    ``paths`` (conv, depth, node) has the node at each depth of every conversation.  A node's
    name is one of its conversations, so its ancestors are found on that one's path.
    """
    path = paths.select("conv", _band("depth").alias("band"), "depth", "node")
    given = figures.select(F.col("node").alias("conv"), _band("depth").alias("band"), F.col("depth").alias("below"), *FIGURES)
    near = stored_small(_total(given.join(path, ["conv", "band"]).where("depth <= below")))
    if (near.agg(F.max("depth")).first()[0] or 0) < BAND:
        return near
    top = F.col("depth") % BAND == 0
    tops = rolled_up(paths.where(top).withColumn("depth", _band("depth")), near.where(top).withColumn("depth", _band("depth")))
    carried = tops.where("depth > 0").select(F.col("node").alias("conv"), (F.col("depth") - 1).alias("band"), *FIGURES)
    return stored_small(_total(near.unionByName(carried.join(path, ["conv", "band"]).select(near.columns))))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The SHA-256 of each node's ids, whose rows come one after the other.

    Only the running digest is held, however many ids a node has.
    """
    schema = pa.schema([("node", pa.int64()), ("depth", pa.int64()), ("ends_sha256", pa.string())])
    now, running = None, sha256()
    for batch in batches:
        done = []
        for node, depth, ids in zip(*(batch[name].to_pylist() for name in ("node", "depth", "ids")), strict=True):
            if (node, depth) == now:
                running.update(b",")
            else:
                if now:
                    done.append((*now, running.hexdigest()))
                now, running = (node, depth), sha256()
            running.update(ids.encode())
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*done), schema, strict=True)], schema=schema) if done else (
            pa.RecordBatch.from_pylist([], schema=schema)
        )
    if now:
        yield pa.RecordBatch.from_pylist([{"node": now[0], "depth": now[1], "ends_sha256": running.hexdigest()}], schema=schema)


def _ends(paths: DataFrame, lengths: DataFrame) -> DataFrame:
    """(node, depth, ends_sha256) for the nodes at which conversations end."""
    ends = paths.join(lengths.select("conv", F.col("length").alias("depth")), ["conv", "depth"])
    joined = ends.groupBy("node", "depth", F.floor(F.col("conv") / JOINED_IDS).alias("part")).agg(
        F.array_join(F.array_sort(F.collect_list("conv")), ",").alias("ids")
    )
    return joined.repartition("node", "depth").sortWithinPartitions("node", "depth", "part").select(
        "node", "depth", "ids"
    ).mapInArrow(_digests, "node long, depth long, ends_sha256 string")


def prefix_trie(conversations: DataFrame) -> DataFrame:
    """One row for every node of the trie of rebuilt conversations.

    Needs conv_id, turn, role and text.  Returns conv_id (the smallest member), depth,
    parent_conv_id (null for the root), n_convs (members), n_children, n_leaves (childless
    nodes in the subtree), saved_tokens (over the subtree, the bytes of each node's last text
    for every member but one) and ends_sha256 (of the ids of the members that end there, in
    ascending order and joined by commas).

    Turns go by number, those without one first; among equal numbers their order is fixed by
    their content, and equal rows are turns of their own.  A null role or text is empty.  Rows
    without a conv_id are left out, and other columns ignored.  An empty table has no nodes.
    """
    turns, lengths = rebuilt(conversations)
    lengths = stored_small(lengths)
    prefixes = stored_small(_prefixes(turns, lengths))
    nodes = stored_small(prefixes.groupBy("depth", *LANES).agg(
        F.min("conv").alias("node"), F.count("*").alias("n_convs"), F.first("bytes").alias("bytes")
    ))
    paths = stored_small(prefixes.join(nodes, ["depth", *LANES]).select("conv", "depth", "node"))
    above = paths.select(F.col("conv").alias("node"), (F.col("depth") + 1).alias("depth"), F.col("node").alias("parent"))
    nodes = stored_small(nodes.join(above, ["node", "depth"], "left").select("node", "depth", "parent", "n_convs", "bytes"))
    children = nodes.where("depth > 0").groupBy(F.col("parent").alias("node"), (F.col("depth") - 1).alias("depth")).agg(
        F.count("*").alias("n_children")
    )
    nodes = stored_small(nodes.join(children, ["node", "depth"], "left").fillna(0, ["n_children"]))
    figures = rolled_up(paths, nodes.select(
        "node", "depth", (F.col("n_children") == 0).cast("long").alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("bytes")).alias("saved_tokens"),
    ))
    return nodes.join(figures, ["node", "depth"]).join(_ends(paths, lengths), ["node", "depth"], "left").select(
        F.col("node").alias("conv_id"), "depth", F.col("parent").alias("parent_conv_id"), "n_convs", "n_children",
        "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"),
    )


def conversation_trie(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trie of the conversations table."""
    return prefix_trie(spark.read.parquet(table_path(data_dir, "conversations")))

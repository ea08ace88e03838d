"""Near-duplicate documents by BagMinHash signatures.

A document is the multiset of its runs of five words.  Two documents are linked if
the overlap of their multisets (weighted Jaccard similarity) is 0.8 or more, and
linked documents form a group.

BagMinHash gives every run its own Poisson process of points in time and weight,
the weight axis being cut into ranges that double in length.  A document sees the
points below its runs' weights.  Each point falls on one place of the signature,
which keeps its earliest point.  Two signatures then agree at a place with exactly
the probability of the documents' similarity.  As points come in order of time, only
the first few of each run are ever drawn.

Documents whose signatures agree on a whole band share a bucket.  Buckets are dealt out in
blocks of bounded size, each of which also holds the bucket's most central document.
Within a block each document proposes its most similar partner, and the proposals are
checked on the texts' multisets.  A group of n near copies thus takes about n links and
never n * n pairs, and most groups come together in this way.

Documents that may still have a partner outside their group then meet once more, block by
block and with their texts.  Each block compares them exactly and hands on only the links
that join groups, so that many texts that are almost near copies never become rows of pairs.
Large buckets are dealt out so that every two documents of different groups meet in a block.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DoubleType, LongType, StructType

from sightline.operators.components import (
    connected_components,
    stored,
    stored_small,
)
from sightline.sources.tables import bounded_broadcast, table_path

RUN_WORDS = 5
SIMILARITY = 0.8
# A pair of similarity 0.8 shares no band once in 20,000 times.
BANDS, BAND_PLACES = 25, 5
PLACES = BANDS * BAND_PLACES
# Pairs below this share of agreeing places are four standard errors short of the
# similarity and are not checked.
LEAST_AGREEMENT = SIMILARITY - 4 * (SIMILARITY * (1 - SIMILARITY) / PLACES) ** 0.5
# Runs of words that are signed together; a text has its own go if it has more.
SIGNED_RUNS = 40_000
# Rows that Spark and its Python workers hand each other at a time, as texts can be long.
BATCH_ROWS = 500
BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"
# Documents of a bucket that are compared in one go; a long text counts once for each of
# its pieces of so many characters.
BLOCK = 1024
PIECE = 8192
# Up to so many are compared at all places at once.
SMALL_BLOCK = 32
# Up to so many ids are sent to every task; more are joined by a shuffle.
BROADCAST_IDS = 1_000_000
MIX = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB), np.uint64(0x9E3779B97F4A7C15))


def _mix(x: np.ndarray) -> np.ndarray:
    """Scrambled 64-bit integers."""
    x = (x ^ x >> np.uint64(30)) * MIX[0]
    x = (x ^ x >> np.uint64(27)) * MIX[1]
    return x ^ x >> np.uint64(31)


def word_runs(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct runs of five words and how often each occurs.

    Words stand between white space, in lower case.  A text of fewer words is a single
    run, and one without words has none.
    """
    words = (text or "").lower().split()
    if not words:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    hashes = np.frombuffer(b"".join(map(xxhash.xxh64_digest, words)), np.uint64)
    size = min(RUN_WORDS, len(words))
    runs = np.zeros(len(words) - size + 1, np.uint64)
    for place in range(size):
        runs = runs * MIX[2] + hashes[place:place + len(runs)]
    return np.unique(_mix(runs), return_counts=True)


def signatures(texts: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """For each text, given its runs and their counts, the earliest point on each place.

    Every round draws twice as many points of each run as the last, and goes on with the
    runs whose next point may still be earlier than one in their text's signature.
    """
    counts = np.concatenate([c for _, c in texts])
    text = np.repeat(np.arange(len(texts)), [len(c) for _, c in texts])
    levels = np.ceil(np.log2(counts)).astype(np.int64) + 1
    level = np.arange(levels.sum()) - np.repeat(np.cumsum(levels) - levels, levels)
    seeds = _mix(np.repeat(np.concatenate([r for r, _ in texts]), levels) + level.astype(np.uint64) * MIX[2])
    text, weight = np.repeat(text, levels), np.repeat(counts, levels).astype(float)
    low = np.where(level > 0, 2.0 ** (level - 1), 0.0)
    earliest = np.full((len(texts), PLACES), np.inf)
    time, drawn, step = np.zeros(len(seeds)), 0, 1
    while len(seeds):
        length = np.maximum(low, 1.0)[:, None]
        number = np.arange(drawn + 1, drawn + step + 1, dtype=np.uint64)
        chance = _mix(seeds[:, None] + number * MIX[2])
        gaps = -np.log(((chance >> np.uint64(11)) + np.uint64(1)) * 2.0**-53) / length
        gaps[:, 0] += time
        points = np.cumsum(gaps, axis=1)
        mark = _mix(chance)
        place = ((mark & np.uint64(0xFFFFFFFF)) * np.uint64(PLACES) >> np.uint64(32)).astype(np.int64)
        place += text[:, None] * PLACES
        seen = low[:, None] + (mark >> np.uint64(32)) * 2.0**-32 * length < weight[:, None]
        np.minimum.at(earliest.reshape(-1), place[seen], points[seen])
        time, drawn, step = points[:, -1], drawn + step, step * 2
        on = time < earliest.max(axis=1)[text]
        seeds, text, weight, low, time = seeds[on], text[on], weight[on], low[on], time[on]
    return earliest


@F.arrow_udf(StructType().add("bands", ArrayType(LongType())).add("sketch", BinaryType()))
def _sign(texts: pa.Array) -> pa.Array:
    """Per text a hash of each band, and a byte of each place; null without words."""
    bands: list = [None] * len(texts)
    sketches: list = [None] * len(texts)
    some, runs, held = [], [], 0
    for at, text in enumerate(texts):
        found = word_runs(text.as_py())
        if len(found[0]):
            some.append(at)
            runs.append(found)
            held += len(found[0])
        if not some or held < SIGNED_RUNS and at < len(texts) - 1:
            continue
        places = _mix(signatures(runs).view(np.uint64))
        keys = np.arange(BANDS, dtype=np.uint64)
        for column in places.reshape(len(some), BANDS, BAND_PLACES).transpose(2, 0, 1):
            keys = _mix(keys * MIX[2] + column)
        for i, key, sketch in zip(some, keys.view(np.int64), places.astype(np.uint8), strict=True):
            bands[i], sketches[i] = key, sketch.tobytes()
        some, runs, held = [], [], 0
    return pa.StructArray.from_arrays(
        [pa.array(bands, pa.list_(pa.int64())), pa.array(sketches, pa.binary())], ["bands", "sketch"]
    )


def _agreement(sketches: np.ndarray) -> np.ndarray:
    """In how many places every two sketches agree; 0 if too few for near copies."""
    if len(sketches) <= SMALL_BLOCK:
        agree = (sketches[:, None] == sketches).sum(axis=2, dtype=np.uint8)
    else:
        agree = np.zeros((len(sketches), len(sketches)), np.uint8)
        for place in np.ascontiguousarray(sketches.T):
            agree += place[:, None] == place
    agree[agree < LEAST_AGREEMENT * PLACES] = 0
    return agree


def _by_block(blocks: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Each block's ids in ascending order, with their groups and the agreement outside these."""
    members = blocks.flatten()
    all_ids, all_groups = (members.field(name).to_numpy() for name in ("id", "component"))
    all_sketches = np.frombuffer(b"".join(members.field("sketch").to_pylist()), np.uint8).reshape(-1, PLACES)
    sizes = blocks.value_lengths().to_numpy()
    for end, size in zip(np.cumsum(sizes), sizes, strict=True):
        own = end - size + np.argsort(all_ids[end - size:end])
        groups, agree = all_groups[own], _agreement(all_sketches[own])
        agree[groups[:, None] == groups] = 0
        yield all_ids[own], groups, agree


@F.arrow_udf(ArrayType(StructType().add("id", LongType()).add("partner", LongType())))
def _propose(blocks: pa.Array) -> pa.Array:
    """Each block's members that have partners, with the most similar of these."""
    out = []
    for ids, _, agree in _by_block(blocks):
        rows = np.flatnonzero(agree.any(axis=1))
        best = ids[agree[rows].argmax(axis=1)] if len(rows) else rows
        out.append([{"id": i, "partner": j} for i, j in zip(ids[rows], best, strict=True)])
    return pa.array(out, pa.list_(pa.struct([("id", pa.int64()), ("partner", pa.int64())])))


@F.arrow_udf(ArrayType(StructType().add("id", LongType()).add("component", LongType())))
def _unsettled(blocks: pa.Array) -> pa.Array:
    """Each block's members that may have a partner outside their group."""
    out = []
    for ids, groups, agree in _by_block(blocks):
        rows = agree.any(axis=1)
        out.append([{"id": i, "component": g} for i, g in zip(ids[rows], groups[rows], strict=True)])
    return pa.array(out, pa.list_(pa.struct([("id", pa.int64()), ("component", pa.int64())])))


def joining_links(groups: np.ndarray, texts: list[tuple[np.ndarray, np.ndarray]]) -> list[tuple[int, int]]:
    """Places of linked texts, given their runs and counts, that join all ``groups`` with a link.

    A run that occurs n times counts as n different ones.  Each text's overlap with all
    others is counted from the lists of the texts that hold its runs.  Texts of the largest
    group need no turn of their own, as the others are compared with them.
    """
    counts = np.concatenate([c for _, c in texts])
    repeat = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    runs = _mix(np.repeat(np.concatenate([r for r, _ in texts]), counts) + repeat.astype(np.uint64) * MIX[2])
    sizes = np.array([c.sum() for _, c in texts])
    ends = np.cumsum(sizes)
    _, run, held = np.unique(runs, return_inverse=True, return_counts=True)
    holders = np.repeat(np.arange(len(texts)), sizes)[np.argsort(run, kind="stable")]
    first = np.cumsum(held) - held
    names, members = np.unique(groups, return_counts=True)
    groups, found = groups.copy(), []
    for row in np.flatnonzero(groups != names[members.argmax()]):
        own = run[ends[row] - sizes[row]:ends[row]]
        length = held[own]
        at = np.arange(length.sum()) + np.repeat(first[own] - np.cumsum(length) + length, length)
        common = np.bincount(holders[at], minlength=len(texts))
        linked = (common / (sizes[row] + sizes - common) >= SIMILARITY) & (groups != groups[row])
        others, partners = np.unique(groups[linked], return_index=True)
        found += [(row, partner) for partner in np.flatnonzero(linked)[partners]]
        groups[np.isin(groups, others)] = groups[row]
    return found


def _compare_block(block: pa.Table) -> pa.Table:
    """The links (a, b) that join groups of a block's texts."""
    ids = block["id"].to_numpy()
    found = joining_links(block["component"].to_numpy(), [word_runs(text.as_py()) for text in block["text"]])
    return pa.table({"a": pa.array([ids[i] for i, _ in found], pa.int64()), "b": pa.array([ids[j] for _, j in found], pa.int64())})


@F.arrow_udf(DoubleType())
def _overlap(left: pa.Array, right: pa.Array) -> pa.Array:
    """Weighted Jaccard similarity of two texts' runs of words."""
    out = []
    for a, b in zip(left, right, strict=True):
        (x, n), (y, m) = word_runs(a.as_py()), word_runs(b.as_py())
        _, i, j = np.intersect1d(x, y, assume_unique=True, return_indices=True)
        common = np.minimum(n[i], m[j]).sum()
        out.append(common / (n.sum() + m.sum() - common))
    return pa.array(out, pa.float64())


def _shared_buckets(texts: DataFrame) -> DataFrame:
    """(id, pieces, bucket, size) of the texts that share a bucket; ``size`` is the bucket's pieces."""
    banded = texts.select("id", "pieces", F.explode("bands").alias("bucket"))
    sizes = banded.groupBy("bucket").agg(F.count("*").alias("texts"), F.sum("pieces").alias("size")).where("texts > 1")
    return stored(banded.join(sizes, "bucket").select("id", "pieces", "bucket", "size"))


def _blocks(shared: DataFrame) -> DataFrame:
    """(bucket, block, id), each bucket being dealt out in blocks of bounded size.

    A bucket's most central text, the one whose buckets hold the most texts, is in all
    of its blocks.
    """
    central = shared.groupBy("id").agg(F.sum("size").alias("weight"))
    large = shared.where(F.col("size") > BLOCK)
    leaders = large.join(central, "id").groupBy("bucket").agg(F.max_by("id", F.struct("weight", "id")).alias("id"), F.first("size").alias("size"))
    blocks = F.ceil(F.col("size") / BLOCK)
    dealt = shared.select("bucket", F.pmod(F.xxhash64("id", "bucket"), blocks).alias("block"), "id")
    repeated = leaders.select("bucket", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)).alias("block"), "id")
    return dealt.unionByName(repeated).distinct()


def _crossed_blocks(large: DataFrame, groups: DataFrame | None, pieces: Column | None = None) -> DataFrame:
    """(bucket, block, id) in which all texts of a bucket meet that are in different groups.

    Buckets are cut into parts of half a block, and every two parts make a block.  Groups
    that fill a part have parts of their own, which need not meet each other.  A text takes
    the room of its ``pieces``, or of one.
    """
    known = _with_groups(large, groups)
    half = BLOCK // 2
    held = known.groupBy("bucket", "component").agg(F.sum(F.lit(1) if pieces is None else pieces).alias("held"))
    # The group that a part is for; empty in parts for many groups.
    held = stored_small(held.withColumn("only", F.when(F.col("held") >= half, F.col("component").cast("string")).otherwise("")))
    parts = held.groupBy("bucket", "only").agg(F.ceil(F.sum("held") / half).alias("parts"))
    kinds = stored_small(held.join(parts, ["bucket", "only"]).select("bucket", "component", "only", "parts"))
    number = F.pmod(F.xxhash64("id", "bucket"), F.col("parts"))
    dealt = known.join(kinds, ["bucket", "component"]).select("bucket", F.struct("only", number.alias("number")).alias("part"), "id")
    part = parts.select("bucket", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("number"), "only")
    part = stored_small(part.select("bucket", F.struct("only", "number").alias("part")))
    pairs = part.withColumnRenamed("part", "x").join(part.withColumnRenamed("part", "y"), "bucket").where(
        (F.col("x") < F.col("y")) & ((F.col("x.only") != F.col("y.only")) | (F.col("x.only") == ""))
    )
    met = stored_small(pairs.select("bucket", F.xxhash64("x", "y").alias("block"), F.explode(F.array("x", "y")).alias("part")))
    return dealt.join(met, ["bucket", "part"]).select("bucket", "block", "id")


def _with_groups(members: DataFrame, groups: DataFrame | None) -> DataFrame:
    """``members`` with their group as ``component``; one without links is its own group."""
    if groups is None:
        return members.withColumn("component", F.col("id"))
    return members.join(groups, "id", "left").withColumn("component", F.coalesce("component", "id"))


def _in_blocks(members: DataFrame, found: Callable[[str], Column]) -> DataFrame:
    """(bucket, block) and what ``found`` tells of each block's members (id, component, sketch)."""
    blocks = members.groupBy("bucket", "block").agg(F.collect_list(F.struct("id", "component", "sketch")).alias("members"))
    return blocks.where(F.size("members") > 1).select("bucket", "block", F.inline(found("members")))


def _texts_of(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """(id, text) of the documents that ``ids`` (id) names."""
    return docs.select(F.col("doc_id").alias("id"), "text").join(bounded_broadcast(ids, BROADCAST_IDS), "id", "left_semi")


def _proposed_links(docs: DataFrame, members: DataFrame) -> DataFrame:
    """Links (a, b) between texts and their most similar partner in each block."""
    pair = _in_blocks(_with_groups(members, None), _propose)
    proposed = stored_small(pair.select(F.least("id", "partner").alias("a"), F.greatest("id", "partner").alias("b")).distinct())
    whole = _texts_of(docs, proposed.select(F.explode(F.array("a", "b")).alias("id")))
    return stored_small(
        proposed.join(whole.toDF("a", "left"), "a").join(whole.toDF("b", "right"), "b")
        .where(_overlap("left", "right") >= SIMILARITY).select("a", "b")
    )


def _further_links(docs: DataFrame, members: DataFrame, groups: DataFrame | None) -> DataFrame:
    """Links (a, b) that join ``groups``, from comparing all texts of different groups in each block."""
    left = stored_small(_in_blocks(_with_groups(members, groups), _unsettled))
    texts = left.join(_texts_of(docs, left.select("id")), "id")
    return stored_small(texts.groupBy("bucket", "block").applyInArrow(_compare_block, "a long, b long").distinct())


@contextmanager
def _small_batches(spark: SparkSession) -> Iterator[None]:
    """Hand Python workers few rows at a time while the caller's jobs run."""
    before = spark.conf.get(BATCH_SETTING)
    spark.conf.set(BATCH_SETTING, str(min(BATCH_ROWS, int(before)) if int(before) > 0 else BATCH_ROWS))
    try:
        yield
    finally:
        spark.conf.set(BATCH_SETTING, before)


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """(doc_id, group_id, kept) for every row of ``docs`` (doc_id, text).

    ``group_id`` is the smallest doc_id of the group, and ``kept`` marks that document.
    A document whose text is null or white space is in a group of its own.  Rows with
    the same doc_id and text are copies like any other, and both are marked.  A row
    without a doc_id gets the group of its copies, if any, and is always kept.  Other
    columns are ignored.
    """
    with _small_batches(docs.sparkSession):
        return _groups(docs)


def _groups(docs: DataFrame) -> DataFrame:
    rows = docs.select("doc_id", "text", F.md5(F.col("text").cast("binary")).alias("digest"))
    # Texts without words are dropped after the grouping, as an earlier filter would sign every text twice.
    pieces = F.ceil(F.greatest(F.length("text"), F.lit(1)) / PIECE)
    signed = rows.where("doc_id is not null").select("doc_id", "digest", pieces.alias("pieces"), _sign("text").alias("s"))
    texts = stored(signed.groupBy("digest").agg(
        F.min("doc_id").alias("id"), F.first("s.bands").alias("bands"), F.first("s.sketch").alias("sketch"),
        F.first("pieces").alias("pieces"),
    ).where("bands is not null"))
    sketches = texts.select("id", "sketch")
    shared = _shared_buckets(texts)
    links = _proposed_links(docs, _blocks(shared).join(sketches, "id"))
    groups = None if links.isEmpty() else stored_small(connected_components(links))
    whole = shared.where(F.col("size") <= BLOCK).select("bucket", F.lit(0).cast("long").alias("block"), "id")
    crossed = _crossed_blocks(shared.where(F.col("size") > BLOCK), groups, F.col("pieces"))
    further = _further_links(docs, whole.unionByName(crossed).join(sketches, "id"), groups)
    if not further.isEmpty():
        groups = stored_small(connected_components(links.unionByName(further)))
    named = texts.select("digest", "id")
    if groups is not None:
        named = named.join(groups, "id", "left").select("digest", F.coalesce("component", "id").alias("id"))
    return rows.select("doc_id", "digest").join(named, "digest", "left").select(
        "doc_id", F.coalesce("id", "doc_id").alias("group_id"),
    ).withColumn("kept", F.coalesce(F.col("doc_id") == F.col("group_id"), F.lit(True)))


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the near-duplicate documents of the documents table."""
    return near_duplicate_groups(spark.read.parquet(table_path(data_dir, "documents")))

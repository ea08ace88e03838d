"""Merkle trees over datasets, with a proof for every row and a trial of tampered rows.

Every row is a leaf, the digest of its columns.  The leaves of a source, in order of doc_id,
are the bottom of a tree in which each node is the digest of up to 16 consecutive ones below
it.  The tops of all sources are the leaves of one last tree, whose root stands for the whole
dataset.

The trees are persistent: a changed leaf makes a new version that shares all nodes with the
old one, except for the copied ancestors of the leaf.  Trees are cut into aligned blocks of
4096 nodes, three levels high.  A task builds a block's nodes once.  For every version it
copies the three ancestors inside the block, then goes on with those above it, whose
siblings all versions of the block share.  So a tree of n leaves takes log(n) / log(4096)
rounds, no task holds more than a block, and a leaf takes as many digests as its tree is high.
"""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from sightline.operators.components import stored_small
from sightline.llm.ordering import numbered
from sightline.sources.tables import table_path

FANOUT = 16
LEVELS = 3
BLOCK = FANOUT**LEVELS
# A trial tampers with one document in so many.
TAMPERED_OF = 5
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LEAF_COLUMNS = ["doc_id", "source", "lang", "n_chars", "text"]
# What lies above a node: the siblings of its ancestors on each level, before and after them,
# joined, and the roots of its source and of the whole dataset.
ABOVE = "above array<struct<before:string,after:string>>, subroot string, root string"
NODES = "tree string, place bigint, size bigint, digest string"
PATHS = f"tree string, place bigint, {ABOVE}"
PROOFS = "doc_id bigint, leaf string, subroot string, root string, proof_sha256 string, folded_root string"
LEVEL = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))


def node(children: str) -> str:
    """The digest of a node, given its children's digests joined."""
    return sha256(children.encode()).hexdigest()


def leaf_digest(text: Column) -> Column:
    """The digest of a row whose text is ``text``; each column is spelled with its length."""
    columns = [text if name == "text" else F.col(name).cast("string") for name in LEAF_COLUMNS]
    spelled = [
        F.coalesce(F.concat(F.octet_length(c).cast("string"), F.lit(":"), c), F.lit("-")) for c in columns
    ]
    return F.sha2(F.concat(*spelled).cast("binary"), 256)


def lower_ascii(text: Column) -> Column:
    return F.translate(text, CAPITALS, SMALL)


def levels_of(size: int) -> int:
    """How many levels a tree of so many nodes has above them within a block."""
    levels = 0
    while levels < LEVELS and FANOUT**levels < size:
        levels += 1
    return levels


def build(digests: list[str], levels: int) -> list[list[str]]:
    """The nodes of a block on each level, from the given ones up."""
    floors = [digests]
    for _ in range(levels):
        below = floors[-1]
        floors.append([node("".join(below[at:at + FANOUT])) for at in range(0, len(below), FANOUT)])
    return floors


def siblings(floors: list[list[str]], at: int) -> list[tuple[str, str]]:
    """What stands before and after the ancestors of a node, on each level of a block."""
    out = []
    for below in floors[:-1]:
        run = at - at % FANOUT
        out.append(("".join(below[run:at]), "".join(below[at + 1:run + FANOUT])))
        at //= FANOUT
    return out


def copied_root(leaf: str, path: list[tuple[str, str]]) -> str:
    """The root of the version in which a node is ``leaf``, copying its ancestors only."""
    for before, after in path:
        leaf = node(before + leaf + after)
    return leaf


def _floors(nodes: pa.Table) -> tuple[pa.Table, list[list[str]]]:
    """A block's nodes in order, and the digests on each of its levels."""
    nodes = nodes.take(pa.array(np.argsort(nodes["place"].to_numpy())))
    return nodes, build(nodes["digest"].to_pylist(), levels_of(nodes["size"][0].as_py()))


def _top(nodes: pa.Table) -> pa.Table:
    """The node on top of a block, as one of its tree's next floor."""
    nodes, floors = _floors(nodes)
    place, size = nodes["place"][0].as_py() // BLOCK, -(-nodes["size"][0].as_py() // BLOCK)
    return pa.table({"tree": nodes["tree"][:1], "place": [place], "size": [size], "digest": floors[-1]})


def _paths(nodes: pa.Table, above: pa.Table) -> tuple[pa.Table, list[list[tuple[str, str]]]]:
    """A block's nodes in order, and the siblings of each one's ancestors up to the root."""
    nodes, floors = _floors(nodes)
    higher = [(level["before"], level["after"]) for level in above["above"][0].as_py()]
    roots = {name: pa.repeat(above[name][0], len(nodes)) for name in ("subroot", "root")}
    for name, column in roots.items():
        nodes = nodes.append_column(name, column)
    return nodes, [siblings(floors, at) + higher for at in range(len(nodes))]


def _descend(nodes: pa.Table, above: pa.Table) -> pa.Table:
    """What lies above each node of a block."""
    nodes, paths = _paths(nodes, above)
    levels = pa.array([[{"before": b, "after": a} for b, a in path] for path in paths], LEVEL)
    return nodes.select(["tree", "place"]).append_column("above", levels).append_column(
        "subroot", nodes["subroot"]).append_column("root", nodes["root"])


def _prove(leaves: pa.Table, above: pa.Table) -> pa.Table:
    """Each leaf's proof, and the root of the version that its tampered digest makes."""
    leaves, paths = _paths(leaves, above)
    found = [t or leaf for t, leaf in zip(leaves["tampered"].to_pylist(), leaves["digest"].to_pylist(), strict=True)]
    proofs = [node("".join(before + after for before, after in path)) for path in paths]
    folded = [copied_root(leaf, path) for leaf, path in zip(found, paths, strict=True)]
    return pa.table({
        "doc_id": leaves["doc_id"], "leaf": leaves["digest"], "subroot": leaves["subroot"], "root": leaves["root"],
        "proof_sha256": pa.array(proofs, pa.string()), "folded_root": pa.array(folded, pa.string()),
    })


def _blocks(nodes: DataFrame) -> GroupedData:
    return nodes.groupBy("tree", F.floor(F.col("place") / BLOCK))


def _climb(leaves: DataFrame) -> list[DataFrame]:
    """The nodes on the lowest level of all blocks, floor by floor, and at last the roots."""
    floors = [leaves]
    while len(floors) == 1 or (floors[-1].agg(F.max("size")).first()[0] or 0) > 1:
        nodes = floors[-1].select("tree", "place", "size", "digest")
        floors.append(stored_small(_blocks(nodes).applyInArrow(_top, NODES)))
    return floors


def _above(floors: list[DataFrame], roots: DataFrame) -> DataFrame:
    """What lies above the nodes of the lowest of ``floors``, given what lies above the roots."""
    for floor in reversed(floors):
        roots = stored_small(_blocks(floor).cogroup(roots.groupBy("tree", "place")).applyInArrow(_descend, PATHS))
    return roots


def merkle_proofs(docs: DataFrame) -> DataFrame:
    """(doc_id, leaf, subroot, root, proof_sha256, folded_root, verified) for every row of ``docs``.

    A row's ``leaf`` is the SHA-256 digest of its doc_id, source, lang, n_chars and text, each
    with its length before it, or a dash for null.  ``subroot`` is the top of its source's tree
    and ``root`` that of the dataset.  ``proof_sha256`` is the digest of all siblings from the
    leaf up to the root.  In every fifth document, by a hash of doc_id, a trial writes the
    capitals A to Z of the text small.  ``folded_root`` is the root that follows from the leaf
    as found then, and ``verified`` tells whether it is still ``root``.

    Rows without a source form a source, the first one; rows without a doc_id come first in
    theirs and are never tampered with.  Rows with the same doc_id go by their digest.  Other
    columns of ``docs`` are ignored.
    """
    chosen = F.crc32(F.col("doc_id").cast("string").cast("binary")) % TAMPERED_OF == 0
    # Sources sort by their bytes, after the empty name of rows without one.
    name = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))
    digests = stored_small(docs.select(
        name.alias("tree"), F.col("doc_id").cast("long").alias("doc_id"), leaf_digest(F.col("text")).alias("digest"),
        F.when(chosen, leaf_digest(lower_ascii(F.col("text")))).alias("tampered"),
    ))
    leaves = stored_small(numbered(digests, "tree", ["doc_id", "digest"]))
    floors = _climb(leaves)
    tops = floors.pop()
    sources = stored_small(numbered(tops.select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest"), "tree", ["name"]))
    *source_floors, root = _climb(sources)
    above_root = root.select(
        "tree", "place", F.lit([]).cast("array<struct<before:string,after:string>>").alias("above"),
        F.lit("").alias("subroot"), F.col("digest").alias("root"),
    )
    above_sources = _above(source_floors, above_root)
    above_tops = sources.select("place", "name", "digest").join(above_sources, "place").select(
        F.col("name").alias("tree"), F.lit(0).cast("long").alias("place"), "above", F.col("digest").alias("subroot"), "root"
    )
    above = _above(floors[1:], above_tops)
    proofs = _blocks(leaves).cogroup(above.groupBy("tree", "place")).applyInArrow(_prove, PROOFS)
    return proofs.withColumn("verified", F.col("folded_root") == F.col("root"))


def prove_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prove every row of the documents table, a fifth of them after tampering."""
    return merkle_proofs(spark.read.parquet(table_path(data_dir, "documents")))

"""Merkle proofs against trees built by hand, level by level."""

from __future__ import annotations

import zlib
from hashlib import sha256

import pytest

from sightline.llm import merkle

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, root string, place int"


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def leaf(row: tuple) -> str:
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def lower(text: str | None) -> str | None:
    return text and "".join(c.lower() if "A" <= c <= "Z" else c for c in text)


def fold(nodes: list[str]) -> str:
    while len(nodes) > 1:
        nodes = [digest("".join(nodes[i:i + 16])) for i in range(0, len(nodes), 16)]
    return nodes[0]


def beside(nodes: list[str], at: int) -> str:
    """The siblings of a node's ancestors, from its level to the top."""
    out = ""
    while len(nodes) > 1:
        run = at - at % 16
        out += "".join(nodes[run:at] + nodes[at + 1:run + 16])
        nodes, at = [digest("".join(nodes[i:i + 16])) for i in range(0, len(nodes), 16)], at // 16
    return out


def by_hand(rows: list[tuple]) -> list[tuple]:
    trees: dict = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, leaf(r))):
        trees.setdefault(row[1], []).append(row)
    sources = sorted(trees, key=lambda s: (s is not None, (s or "").encode()))
    tops = [fold([leaf(r) for r in trees[s]]) for s in sources]
    out = []
    for number, source in enumerate(sources):
        leaves = [leaf(r) for r in trees[source]]
        for at, row in enumerate(trees[source]):
            found = row
            if row[0] is not None and zlib.crc32(str(row[0]).encode()) % 5 == 0:
                found = (*row[:4], lower(row[4]))
            root = fold(tops)
            if found != row:
                changed = fold([*leaves[:at], leaf(found), *leaves[at + 1:]])
                root = fold([*tops[:number], changed, *tops[number + 1:]])
            proof = digest(beside(leaves, at) + beside(tops, number))
            out.append((row[0], leaves[at], tops[number], fold(tops), proof, root, root == fold(tops)))
    return out


def key(row: tuple) -> str:
    return repr(tuple(row))


# Made up for the test: nulls, repeated ids and rows, an empty text and a very long one.
ODD_ROWS = [
    (1, "a", "en", 3, "Abc"), (2, "a", None, None, None), (2, "a", None, None, None), (2, "a", "en", 1, "É"),
    (None, "a", "de", 0, ""), (7, None, "en", 2, "Hi"), (8, "", "en", 2, "Hi"), (9, "é", "en", 9, "Word " * 50_000),
    (10, "z", "en", 2, "Hi"), (-3, "a", "en", 2, "Hi"),
]


def proofs(spark, rows: list[tuple]) -> list[tuple]:
    docs = spark.createDataFrame([(*row, "clash", 1) for row in rows], SCHEMA)
    return [tuple(r) for r in merkle.merkle_proofs(docs).collect()]


@pytest.mark.parametrize("rows", [
    ODD_ROWS,
    ODD_ROWS[:1],
    [(i, "hot" if i % 8 else f"s{i % 300}", "en", i, f"Text {i}") for i in range(4800)],
], ids=["odd", "single", "many sources, and one of several blocks"])
def test_proofs_equal_trees_built_by_hand(spark, rows):
    assert sorted(proofs(spark, rows), key=key) == sorted(by_hand(rows), key=key)


def test_empty_table(spark):
    assert proofs(spark, []) == []

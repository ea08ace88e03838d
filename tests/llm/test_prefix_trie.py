"""The trie of conversations against one built turn by turn."""

from __future__ import annotations

import zlib
from collections import defaultdict
from hashlib import md5, sha256

import pytest

from sightline.llm import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string, node int"


def content(role: str, text: str) -> str:
    return md5(f"{len(role)}:{role}{text}".encode()).hexdigest()


def by_hand(rows: list[tuple]) -> set[tuple]:
    original = defaultdict(list)
    for conv, turn, role, text in rows:
        if conv is not None:
            role, text = role or "", text or ""
            original[conv].append((turn is not None, turn or 0, content(role, text), role, text))
    original = {c: [t[3:] for t in sorted(turns)] for c, turns in original.items()}
    members, ends = defaultdict(list), defaultdict(list)
    for conv in sorted(original):
        borrowed = zlib.crc32(str(conv).encode()) % 9
        turns = original.get(conv - conv % 5, [])[:borrowed] + original[conv][borrowed:]
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
        ends[tuple(turns)].append(conv)
    children = defaultdict(list)
    for path in members:
        if path:
            children[path[:-1]].append(path)
    leaves, saved = {}, {}
    for path in sorted(members, key=len, reverse=True):
        below = children[path]
        leaves[path] = sum(leaves[p] for p in below) or 1
        saved[path] = sum(saved[p] for p in below) + (len(members[path]) - 1) * len(path[-1][1].encode() if path else b"")
    return {
        (convs[0], len(path), members[path[:-1]][0] if path else None, len(convs), len(children[path]), leaves[path],
         saved[path], sha256(",".join(map(str, ends[path])).encode()).hexdigest())
        for path, convs in members.items()
    }


# Made-up conversations: nulls, repeated rows and numbers, an empty text and a very long one.
ODD_TURNS = [
    (1, 0, "user", "Hi"), (1, 0, "user", "Hi"), (1, None, None, "é"), (1, 1, "assistant", None), (2, 0, "user", ""),
    (2, 0, "system", "A"), (2, 3, "user", "B" * 500_000), (None, 0, "user", "Hi"), (5, 7, None, None), (6, 1, "user", "C"),
    (3, 0, "user", "Hi"), (4, 0, "user", "Hi"),
]


@pytest.mark.parametrize("rows", [
    ODD_TURNS,
    ODD_TURNS[:1],
    # A third of all rows in one conversation, copied once, and many short ones that start alike.
    [(c, t, "user", f"{t % 3}") for c in (1000, 1001) for t in range(2500)]
    + [(c, t, "user", f"{c // 100 if t > 1 else t}") for c in range(900) for t in range(c % 7)],
], ids=["odd", "single", "long and common"])
def test_trie_equals_one_built_by_hand(spark, rows):
    turns = spark.createDataFrame([(*row, "clash", 1) for row in rows], SCHEMA)
    found = [tuple(r) for r in prefix_trie.prefix_trie(turns).collect()]
    expected = by_hand(rows)
    assert len(found) == len(expected)
    assert set(found) == expected


def test_empty_table(spark):
    assert prefix_trie.prefix_trie(spark.createDataFrame([], SCHEMA)).collect() == []

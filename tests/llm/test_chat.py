"""Repairs of made-up chat turns against all possible ways to repair them."""

from __future__ import annotations

import itertools
import re
from math import inf

import pytest

from sightline.llm import chat
from sightline.llm.chat import ENDS, STEPS, format_chats, forward, repairs


def _cheapest(roles, start, end):
    """The lowest cost over all sequences of roles."""
    best = inf
    for way in itertools.product(range(1, 4), repeat=len(roles)):
        if way[-1] == end:
            steps = [STEPS[r].get(pair) for r, pair in zip(roles, itertools.pairwise((start, *way)))]
            best = min(best, sum(s[0] for s in steps) if all(steps) else inf)
    return best


@pytest.mark.parametrize("roles", list(itertools.product(range(4), repeat=4)))
def test_repairs_are_the_cheapest(roles):
    for end in ENDS:
        way = repairs(list(roles), 0, end)
        cost = sum(STEPS[r][pair][0] for r, pair in zip(roles, itertools.pairwise((0, *(w[0] for w in way)))))
        assert cost == forward(list(roles), 0)[-1][end] == _cheapest(roles, 0, end)


def _chats(spark, rows):
    turns = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, part string")
    return format_chats(turns)


def test_rendering(spark):
    rows = [(1, 1, "user", "b"), (1, 0, "user", "a<|end|>"), (1, 2, "assistant", "c"), (2, 0, "system", "s"), (2, 1, " User", None),
            (2, 1, " User", None), (None, 0, None, "?")]
    got = {r.conv_id: r for r in _chats(spark, rows).collect()}
    assert got[1].text == "<|user|>\na< |end|>\n\nb\n<|end|>\n<|assistant|>\nc\n<|end|>\n"
    assert (got[1].cost, got[1].repairs) == (1.0, ["keep", "merge", "keep"])
    assert got[2].text == "<|system|>\ns\n<|end|>\n<|user|>\n\n<|end|>\n" and got[2].cost == 0
    assert got[None].text == "<|user|>\n?\n<|end|>\n"


def test_chunks_join_up(spark, monkeypatch):
    roles = ["user", "user", "assistant", None, "system", "assistant", "assistant", "user", "bot", "user", "user"]
    rows = [(c, t, r, str(t)) for c in (1, 2) for t, r in enumerate(roles * 3)]
    rows += [(2, None, "user", "last")]
    whole = {r.conv_id: r for r in _chats(spark, [r for r in rows if r[0] == 1]).collect()}[1]
    monkeypatch.setattr(chat, "CHUNK", 4)
    parts = sorted(_chats(spark, rows).collect(), key=lambda r: (r.conv_id, r.part))
    cut = [r for r in parts if r.conv_id == 1]
    assert len(cut) == 9 and sum(r.cost for r in cut) == whole.cost
    assert "".join(r.text for r in cut).count("<|end|>") == "".join(r.text for r in cut).count("|>\n") / 2
    assert [r for r in parts if r.conv_id == 2][-1].text.endswith("last\n<|end|>\n")


def test_many_rows_with_the_same_turn_numbers_are_cut(spark, monkeypatch):
    rows = [(None, t % 3, "user", f"{t:03}") for t in range(50)] + [(1, None, "assistant", f"{t:03}") for t in range(30)]
    rows += [(2, 0, "user", "a"), (2, 1, "assistant", "b")]
    whole = {r.conv_id: r for r in _chats(spark, rows).collect()}
    monkeypatch.setattr(chat, "CHUNK", 8)
    parts = sorted(_chats(spark, rows + rows[:5]).collect(), key=lambda r: r.part)
    assert max(len(r.repairs) for r in parts) == 8
    for conv, count in ((None, 7), (1, 4), (2, 1)):
        own = [r for r in parts if r.conv_id == conv]
        assert len(own) == count and sum(r.cost for r in own) == whole[conv].cost
        assert re.findall(r"\d+", "".join(r.text for r in own)) == re.findall(r"\d+", whole[conv].text)


def test_no_turns(spark):
    assert _chats(spark, []).collect() == []

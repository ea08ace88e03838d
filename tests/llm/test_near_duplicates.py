"""Near-duplicate groups against a comparison of all pairs."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import numpy as np

from sightline.llm import near_duplicates
from sightline.llm.near_duplicates import PLACES, near_duplicate_groups, signatures
from sightline.operators.components import stored, stored_small


def _runs(text):
    words = (text or "").lower().split()
    return Counter(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))) if words else Counter()


def _expected(rows):
    """Smallest doc_id reachable over pairs of similarity 0.8 or more, for each row."""
    runs = [_runs(t) for _, t in rows]
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if runs[i] and runs[j] and (runs[i] & runs[j]).total() >= 0.8 * (runs[i] | runs[j]).total():
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    return {rows[i][0]: min(rows[j][0] for j in range(len(rows)) if group[j] == group[i]) for i in range(len(rows))}


def _rows(seed=2):
    """Texts of invented words: copies, near copies of a few originals, and others."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdefghij") for _ in range(4))
    texts = []
    for size, copies in ((60, 30), (200, 25), (12, 5)):
        original = [word() for _ in range(size)]
        texts.append(" ".join(original))
        for _ in range(copies):
            changed = list(original)
            for _ in range(rng.randint(0, 3)):
                changed[rng.randrange(size)] = word()
            texts.append(" ".join(changed))
    texts += [" ".join(word() for _ in range(30)) for _ in range(20)]
    texts += ["", None, " \n ", "one", "one", "one two", "ha " * 50, "ha " * 55, "ha " * 90, "x " * 40000]
    rng.shuffle(texts)
    return [(i * 7 % 1009, t) for i, t in enumerate(texts)]


def test_signatures_estimate_the_weighted_similarity():
    rng = np.random.default_rng(1)
    errors = []
    for _ in range(150):
        runs = np.unique(rng.integers(0, 2**62, 60)).astype(np.uint64)
        a = rng.integers(0, 9, len(runs))
        b = np.where(rng.random(len(runs)) < 0.7, a, rng.integers(0, 9, len(runs)))
        x, y = signatures([(runs[a > 0], a[a > 0]), (runs[b > 0], b[b > 0])])
        errors.append((x == y).mean() - np.minimum(a, b).sum() / np.maximum(a, b).sum())
    assert abs(np.mean(errors)) < 3 * 0.5 / (PLACES * len(errors)) ** 0.5


def test_groups_match_all_pairs(spark):
    rows = _rows()
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, id string, bucket int")
    got = near_duplicate_groups(docs).collect()
    assert {r.doc_id: r.group_id for r in got} == _expected(rows)
    assert len(got) == len(rows) and all(r.kept == (r.doc_id == r.group_id) for r in got)


def test_groups_larger_than_a_block(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 8)
    rows = _rows(5)
    got = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.group_id for r in got} == _expected(rows)


def _template_rows(seed, copies, changes):
    """Texts from one template, each with some of its words replaced by invented ones."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdefghij") for _ in range(6))
    template = [word() for _ in range(300)]
    texts = []
    for _ in range(copies):
        changed = list(template)
        for at in rng.sample(range(5, 295, 5), rng.choice(changes)):
            changed[at] = word()
        texts.append(" ".join(changed))
    return list(enumerate(texts))


def test_partners_behind_refused_ones_are_found(spark):
    rows = _template_rows(1, 40, [4, 4, 4, 5])
    got = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.group_id for r in got} == _expected(rows)


def test_texts_that_are_almost_near_copies_make_no_rows_of_pairs(spark, monkeypatch):
    rows, sizes = _template_rows(3, 150, [8, 9]), []

    def counted(df):
        df = stored_small(df)
        sizes.append(df.count())
        return df

    monkeypatch.setattr(near_duplicates, "stored_small", counted)
    got = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.group_id for r in got} == _expected(rows)
    buckets = near_duplicates.BANDS
    assert max(sizes) <= len(rows) * buckets and sum(sizes) < len(rows) ** 2 / 4


def test_long_texts_are_compared_in_smaller_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "PIECE", 100)
    monkeypatch.setattr(near_duplicates, "BLOCK", 64)
    rows = _template_rows(4, 30, [4, 5, 6])
    got = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.group_id for r in got} == _expected(rows)


def test_all_groups_of_a_large_bucket_meet(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 8)
    shared = spark.createDataFrame([(i, 7, 60) for i in range(60)], "id long, bucket long, size long")
    groups = spark.createDataFrame([(i, 0) for i in range(20)], "id long, component long")
    blocks = {}
    for r in near_duplicates._crossed_blocks(shared, groups).collect():
        blocks.setdefault(r.block, []).append(r.id)
    met = {pair for ids in blocks.values() for pair in combinations(sorted(ids), 2)}
    assert {(a, b) for a, b in combinations(range(60), 2) if b >= 20} <= met


def test_null_ids_and_no_rows(spark):
    got = near_duplicate_groups(spark.createDataFrame([(None, "a b c"), (4, "a b c")], "doc_id long, text string")).collect()
    assert sorted(map(tuple, got), key=str) == [(4, 4, True), (None, 4, True)]
    assert near_duplicate_groups(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_each_text_is_signed_once(spark, monkeypatch):
    plans = []

    def kept_plan(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return stored(df)

    monkeypatch.setattr(near_duplicates, "stored", kept_plan)
    near_duplicates.near_duplicate_groups(spark.createDataFrame([(1, "a b c d e f")], "doc_id long, text string"))
    assert sum(plan.count("_sign(") for plan in plans) == 1

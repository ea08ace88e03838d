"""Bursts against all labellings, and near spellings against all pairs of names."""

from __future__ import annotations

import itertools
import math
from collections import Counter, defaultdict

import numpy as np

from sightline.operators.spelling import town_spelling_groups
from sightline.operators.wording import bursting, word_bursts


def one_slip(a: str) -> set[str]:
    letters = set("abcdeé ")
    cuts = [(a[:i], a[i:]) for i in range(len(a) + 1)]
    return (
        {x + y[1:] for x, y in cuts if y} | {x + c + y for x, y in cuts for c in letters}
        | {x + c + y[1:] for x, y in cuts if y for c in letters} | {x + y[1] + y[0] + y[2:] for x, y in cuts if len(y) > 1}
    ) - {a}


def test_near_towns_equal_those_found_by_comparing_all(spark):
    # Made-up names of few letters, so that many are near each other.
    draw = np.random.default_rng(3)
    names = Counter(("CA" if draw.random() < 0.8 else "NV", "".join(draw.choice(list("abcdé"), draw.integers(1, 7)))) for _ in range(260))
    names.update({("CA", "a" * 40): 2, ("CA", "a" * 39 + "b"): 2})
    groups = {n: {n} for n in names}
    for a, b in itertools.permutations(names, 2):
        if a[0] == b[0] and b[1] in one_slip(a[1]) and groups[a] is not groups[b]:
            merged = groups[a] | groups[b]
            groups.update(dict.fromkeys(merged, merged))
    expected = {
        (state, town, names[state, town], min(group, key=lambda n: (-names[n], n))[1], len(group))
        for (state, town), group in groups.items() if len(group) > 1
    }
    rows = [(f"d\td\t{town.upper()} , {state}\t\t\t",) for (state, town), n in names.items() for _ in range(n)]
    codes = spark.createDataFrame([("CA",), ("NV",)], "code string")
    found = town_spelling_groups(spark.createDataFrame(rows, "value string"), codes)
    assert {tuple(r) for r in found.collect()} == expected


def test_bursts_equal_the_best_of_all_labellings():
    draw = np.random.default_rng(4)
    # Whole numbers, so that many labellings are equally good.
    gain = draw.integers(-3, 4, (200, 9)).astype(float)
    for row, found in zip(gain, bursting(gain, 2.0), strict=True):
        def worth(labels, row=row):
            starts = sum(b and not a for a, b in zip((0, *labels), labels))
            return sum(g for g, b in zip(row, labels) if b) - 2.0 * starts, -sum(labels)
        assert worth(tuple(map(int, found))) == max(map(worth, itertools.product((0, 1), repeat=9)))


def test_word_bursts_equal_a_plain_calculation(spark):
    lines = []
    for month in (*range(1, 13), 13):  # the thirteenth is no month
        for i in range(40):
            wave = "Orb orb" if month in (3, 4, 7) and i < 20 or i == 0 else "quiet"
            lines.append(f"x\t2004{month:02d}{i % 28 + 1:02d}\tTown, CA\t\t{i}\tThe {wave} night")
    found = {(r.word, r.first_month.month, r.last_month.month): (r.reports, r.strength)
             for r in word_bursts(spark.createDataFrame([(v,) for v in lines * 2], "value string")).collect()}
    counts = defaultdict(lambda: [0] * 12)
    for line in set(lines):
        fields = line.split("\t")
        if fields[1][4:6] != "13" and "Orb" in fields[5]:
            counts["orb"][int(fields[1][4:6]) - 1] += 1
    p = sum(counts["orb"]) / 480

    def saved(r: int) -> float:
        return r * math.log(2) + (40 - r) * (math.log(1 - 2 * p) - math.log(1 - p))

    expected = {("orb", 3, 4): (40, 2 * saved(20)), ("orb", 7, 7): (20, saved(20))}
    assert found.keys() == expected.keys()
    for key, (reports, strength) in expected.items():
        assert found[key][0] == reports and math.isclose(found[key][1], strength)


def test_no_lines(spark):
    empty = spark.createDataFrame([], "value string")
    assert word_bursts(empty).collect() == []
    assert town_spelling_groups(empty, spark.createDataFrame([("CA",)], "code string")).collect() == []

"""Made-up events must be found again among unrelated reports."""

from __future__ import annotations

import numpy as np

from sightline.operators.witnesses import NEXT, candidate_pairs, witness_events, witness_reports
from tests.conftest import shuffles

SCHEMA = "source_file string, line_offset long, value string"
TOWNS = [f"{a}{b}" for a in ("Oak", "Elm", "Ash", "Bay", "Fox") for b in ("ton", "ville", " City", "field", "dale")]
SHAPES = ["disk", "light", "orb", "cigar", "cone", "none", ""]


def made_up(draw: np.random.Generator, reports: int, events: int) -> tuple[list[tuple], dict[int, int]]:
    """Report lines, and the event of each line that has one."""
    words = [f"{a}{b}{c}" for a in "bdfgklmnprst" for b in ("a", "ei", "o", "u") for c in ("rk", "n", "sh", "mple", "t")]
    rows, event_of = [], {}

    def add(day, town, shape, minutes, text):
        date = f"200407{day:02d}"
        rows.append(("f", len(rows), f"{date}\t{date}\t {town}, CA\t{shape}\t{minutes} minutes\t{text}"))

    for _ in range(reports):
        add(draw.integers(1, 30), draw.choice(TOWNS), draw.choice(SHAPES), draw.integers(1, 60), " ".join(draw.choice(words, 25)))
    for event in range(events):
        day, town, minutes, said = draw.integers(2, 29), draw.choice(TOWNS), draw.integers(2, 60), draw.choice(words, 25)
        shape = draw.choice(SHAPES[:5])
        for witness in range(3):
            event_of[len(rows)] = event
            own = [w if draw.random() < 0.8 else draw.choice(words) for w in said]
            add(day + (witness == 1), town if witness < 2 else town[:-1], shape if witness else "unknown",
                minutes + witness % 2, " ".join(own))
    return rows, event_of


def test_events_are_found_again(spark):
    rows, event_of = made_up(np.random.default_rng(5), 3000, 60)
    codes = spark.createDataFrame([("CA",)], "code string")
    # Each line comes twice; a resubmitted text is no second witness.
    lines = spark.createDataFrame(rows + [("g", n, v) for _, n, v in rows], SCHEMA)
    groups: dict = {}
    for row in witness_events(lines, codes).collect():
        assert row.source_file == "f"
        groups.setdefault(row.event_id, []).append(row.line_offset)
        assert row.witnesses >= 2
    pairs = {(a, b) for g in groups.values() for a in g for b in g if a < b}
    true = {(a, b) for a in event_of for b in event_of if a < b and event_of[a] == event_of[b]}
    assert len(pairs & true) >= 0.9 * len(true)
    assert len(pairs & true) >= 0.9 * len(pairs)


def test_a_busy_day_makes_no_more_pairs_for_each_report(spark):
    line = "20040701\t20040701\t Oakton, CA\tdisk\t1 minute\tword number "
    lines = spark.createDataFrame([("f", i, f"{line}{chr(97 + i % 26)}{chr(97 + i // 26)}") for i in range(600)], SCHEMA)
    reports = witness_reports(lines, spark.createDataFrame([("CA",)], "code string"))
    assert 0 < candidate_pairs(reports).count() <= 600 * NEXT * 8


def test_pairs_are_not_shuffled(spark):
    rows, _ = made_up(np.random.default_rng(6), 300, 5)
    reports = witness_reports(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame([("CA",)], "code string"))
    pairs = candidate_pairs(reports)
    # The reports are dealt out once; a pair found under several keys still comes once.
    assert shuffles(pairs) <= 1
    assert pairs.count() == pairs.select("a", "b").distinct().count() > 0


def test_no_reports(spark):
    codes = spark.createDataFrame([("CA",)], "code string")
    assert witness_events(spark.createDataFrame([], SCHEMA), codes).collect() == []

"""Gaps in landed files, the saved top ten and places, on rows made up for the tests."""

from __future__ import annotations

import random

from sightline.operators.coverage import landed_file_gaps
from sightline.operators.places import place_lookup
from sightline.operators.saved import saved_top_ten_errors


def test_gaps_equal_a_byte_by_byte_count(spark):
    """Random lines, some repeated and some overlapping, in stretches shorter than a line."""
    rng = random.Random(5)
    rows = []
    for name in ("a", "b", "c"):
        rows += [(name, rng.randrange(400), "é" * rng.randrange(12) if rng.random() < 0.9 else None) for _ in range(25)]
    rows = [*{(r[0], r[1]): r for r in rows}.values()]
    got = landed_file_gaps(spark.createDataFrame(rows + rows[:9], "source_file string, line_offset long, value string"), 16)
    for r in got.collect():
        spans = [(at, at + len((text or "").encode()) + 1) for name, at, text in rows if name == r.source_file]
        end = max(e for _, e in spans)
        missing = sorted(set(range(end)) - {b for s, e in spans for b in range(s, e)})
        starts = [b for b in missing if b - 1 not in missing]
        assert (r.lines, r.file_bytes, r.missing_bytes, r.gaps, r.first_gap) == (
            len(spans), end, len(missing), len(starts), starts[0] if starts else None)


def test_faults_of_a_saved_top_ten(spark):
    counts = {f"s{i:02}": 100 - i for i in range(9)} | {"tie1": 50, "tie2": 50, "low": 1}
    top = {s: n for s, n in counts.items() if s not in ("s03", "tie2", "low")} | {"s04": 7, "low": 1, "new": 3}
    rows = [("r/shapecount/intermediate/output", f"{s}\t{n}") for s, n in counts.items()]
    rows += [("r/shapecount/final/output", f"{n}\t{s}") for s, n in top.items()] + [("r/shapecount/final/output", "x\ty")]
    saved = spark.createDataFrame([(d, "part-00000", i, v) for i, (d, v) in enumerate(rows)],
                                  "output_dir string, part_file string, line_no long, value string")
    assert {tuple(r) for r in saved_top_ten_errors(saved).collect()} == {
        ("r", "s03", 97, None, "missing"), ("r", "s04", 96, 7, "count"), ("r", "low", 1, 1, "surplus"), ("r", "new", None, 3, "count"),
    }


def test_places(spark):
    wanted = {
        " Elm  Grove,, wy": ("elm grove", "WY"), "Ash (by (the, lake), WY": ("ash", "WY"), "Ash (open, WY": ("ash (open", "WY"),
        "WY": (None, None), "Ash, WY, Canada": (None, None), "(all), WY": (None, None),
    }
    lines = spark.createDataFrame([(f"1\t2\t{place}\ta\tb\tc",) for place in wanted] * 2 + [(None,), ("1\t2\t\ta\tb\tc",)], "value string")
    found = place_lookup(lines, spark.createDataFrame([("WY",), ("PR",)], "code string")).collect()
    assert {r.location: (r.town, r.code) for r in found} == wanted and {r.report_count for r in found} == {2}

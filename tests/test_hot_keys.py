"""Hot keys: one file, one position and one shape each holding about a
third of all rows.  Results are checked against plain Python counts.
All rows are made up for the tests."""

from __future__ import annotations

import collections
import datetime as dt

import regex

from sightline.operators import analytics, counting, quality
from sightline.sources.tables import REPORT_LINES_SCHEMA

T0 = dt.datetime(2007, 3, 1)


def _rows(n=3000):
    rows = []
    for i in range(n):
        if i % 3 == 0:
            # a third: copies of one line at one position of the hot file
            rows.append(("bulk.tsv", 7, T0, "19990101\t19990102\t Hot, CA\tlight\t\thot copy"))
        elif i % 3 == 1:
            # a third: distinct lines of the hot file, all with one shape
            rows.append(("bulk.tsv", 100 + i, T0, f"19990101\t2000010{i % 9}\t T{i}, WA\tlight\t\tx{i}"))
        else:
            rows.append((f"f{i % 17}.tsv", i, T0, f"19990101\t2001020{i % 9}\t T{i}, OR\tdisk{i % 5}\t\ty"))
    return rows


def test_hot_keys_count_exactly(spark):
    rows = _rows()
    lines = spark.createDataFrame(rows, REPORT_LINES_SCHEMA).repartition(9)
    copies = collections.Counter((r[0], r[1]) for r in rows)
    dedupe = {(r.source_file, r.line_offset): r.copies for r in quality.dedupe_report_lines(lines).collect()}
    assert dedupe == dict(copies)
    codes = spark.createDataFrame([("CA",), ("WA",), ("OR",)], "code string")
    quality_rows = {r.source_file: (r.lines, r.positions, r.parsed, r.counted)
                    for r in quality.file_quality_report(lines, codes).collect()}
    per_file = collections.defaultdict(lambda: [0, set()])
    for f, o, _, _ in rows:
        per_file[f][0] += 1
        per_file[f][1].add(o)
    assert quality_rows == {f: (n, len(p), n, n) for f, (n, p) in per_file.items()}
    shapes = collections.Counter(r[3].split("\t")[3] for r in rows)
    top = [(r.report_count, r.shape) for r in counting.top_shapes(lines).collect()]
    assert top == sorted(((n, s) for s, n in shapes.items()), key=lambda x: (-x[0], x[1]))[:10]


def test_word_counts_on_unicode_text(spark):
    texts = ["Café &#44 café CAFÉ", "l'été 2009: UFO!! ufo", "ÀÉÎ õü 東京 😀 a1b2", "", "   "]
    rows = [("w.tsv", i, T0, f"1\t2\tT, CA\tdisk\t\t{t}") for i, t in enumerate(texts)]
    lines = spark.createDataFrame(rows, REPORT_LINES_SCHEMA)
    got = {r.word: (r.occurrences, r.reports) for r in analytics.description_word_counts(lines).collect()}
    occurrences, reports = collections.Counter(), collections.Counter()
    for t in texts:
        words = [w.lower() for w in regex.findall(r"\p{L}+", t)]
        occurrences.update(words)
        reports.update(set(words))
    assert got == {w: (occurrences[w], reports[w]) for w in occurrences}


def test_a_hot_text_is_split_between_tasks(spark):
    """One text at a third of all positions: the join that reads the texts
    must be planned as a skew join."""
    rows = [(f"f{i}.tsv", 0, T0, "1\t2\t Hot, CA\tlight\t\thot" if i % 3 else f"1\t2\t T, CA\tlight\t\tx{i // 6}")
            for i in range(6000)]
    lines = spark.createDataFrame(rows, REPORT_LINES_SCHEMA).repartition(20).checkpoint()
    conf = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5"}
    for key, value in conf.items():
        spark.conf.set(key, value)
    try:
        found = quality._repeated_text_rows(lines)
        assert found.count() == 6000
        found.collect()
        plan = found._jdf.queryExecution().executedPlan().toString()
    finally:
        for key in conf:
            spark.conf.unset(key)
    assert "SortMergeJoin(skew=true)" in plan

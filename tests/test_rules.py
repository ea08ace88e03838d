"""Parsing and counting rules on small rows built by the tests.

Each test states one rule.  All content is made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sightline.operators import cleaning, counting
from sightline.operators.quality import state_year_reject_reason
from sightline.sources.tables import REPORT_LINES_SCHEMA

STATES = ("AL AK AZ AR CA CO CT DE FL GA HI ID IL IN IA KS KY LA ME MD MA MI MN MS MO MT NE NV NH NJ "
          "NM NY NC ND OH OK OR PA RI SC SD TN TX UT VT VA WA WV WI WY").split()

T0 = dt.datetime(2008, 1, 1, 0, 0)


def lines_df(spark, values):
    rows = [("t.tsv", i, T0, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, REPORT_LINES_SCHEMA)


@pytest.fixture(scope="module")
def codes(spark):
    rows = [(c, c, "state", "West") for c in STATES] + [("DC", "District", "district", "South"),
                                                        ("PR", "Puerto Rico", "territory", None)]
    states = spark.createDataFrame(rows, "code string, name string, kind string, census_region string")
    return states.where(F.col("kind") == "state").select("code")


def report(sighted="20100401", reported="20100402", place=" Gary, IN", shape="cube", duration="an hour", text="Hummed"):
    return "\t".join([sighted, reported, place, shape, duration, text])


@pytest.mark.parametrize("tabs", [0, 1, 4, 6, 12])
def test_only_lines_of_six_fields_are_reports(spark, codes, tabs):
    lines = lines_df(spark, ["\t" * tabs, "x" + "\t" * tabs, None, report()])
    assert [r.raw for r in cleaning.parse_reports(lines).collect()] == [report()]
    audit = counting.audit_record_counts(lines, codes).first().asDict()
    assert audit == {"total_lines": 4, "parsed": 1, "keyed": 1, "in_us": 1, "distinct_shapes": 1}


def test_empty_fields_get_defaults(spark):
    parsed = cleaning.parse_reports(lines_df(spark, ["\t" * 5])).drop("source_file", "line_offset", "received_at").first()
    assert parsed.asDict() == {
        "sighted_at": 0, "reported_at": 0, "location": "none", "shape": "none", "duration": "none",
        "description": "none", "raw": "\t" * 5,
    }


def test_reports_give_back_their_lines(spark):
    lines = [report(), report(shape="", text=""), report(sighted="soon", place="  "), "\t" * 5]
    restored = cleaning.restore_report_lines(cleaning.parse_reports(lines_df(spark, lines)))
    assert sorted(r.value for r in restored.collect()) == sorted(lines)


def test_shapes_are_ranked_by_count_then_name(spark):
    lines = [report(shape=s) for s in ("ring", "", "arch", "ring", " arch ", "", "none", "bar")]
    top = [tuple(r) for r in counting.top_shapes(lines_df(spark, lines)).collect()]
    assert top == [(3, "none"), (2, "arch"), (2, "ring"), (1, "bar")]


def test_the_year_is_that_of_the_report_not_of_the_sighting(spark, codes):
    lines = [report("19991231", "20000101"), report("19870101", "20000630"), report("20000101", "19991231", "Ames, IA")]
    years = counting.state_year_report(lines_df(spark, lines), codes).collect()
    assert {(r.state, r.year, r.report_count) for r in years} == {("IN", "2000", 2), ("IA", "1999", 1)}


BASE = ["19950101", "19960202", " Town, CA", "disk", "1 min", "text"]


def variant(index, text):
    fields = list(BASE)
    fields[index] = text
    return "\t".join(fields)


# (line, parsed value of the replaced field or None, outcome of the state job)
EDGE_CASES = [
    (variant(0, "R"), 0, ("CA", "1996")),
    (variant(1, ""), 0, ("CA", "none")),
    (variant(1, "1e3"), 0, ("CA", "none")),
    (variant(1, " 19960202"), 0, ("CA", "none")),
    (variant(1, "+19960202"), 19960202, ("CA", "1996")),
    (variant(1, "00001996"), 1996, ("CA", "1996")),
    (variant(1, "0000"), 0, ("CA", "none")),
    (variant(1, "995"), 995, "short_date"),
    (variant(1, "-99"), -99, "short_date"),
    (variant(1, "-19960202"), -19960202, ("CA", "-199")),
    (variant(1, "19961399"), 19961399, ("CA", "1996")),
    (variant(1, "1.5"), 0, ("CA", "none")),
    (variant(1, "9223372036854775808"), 0, ("CA", "none")),
    (variant(1, "１９９６"), 0, ("CA", "none")),
    (variant(2, ""), "none", "no_state"),
    (variant(2, "Town"), "Town", "no_state"),
    (variant(2, "Town,,"), "Town,,", "no_state"),
    (variant(2, "Town, "), "Town, ", "filtered"),
    (variant(2, ",CA"), ",CA", ("CA", "1996")),
    (variant(2, "Town,,CA"), "Town,,CA", "filtered"),
    (variant(2, "Town, ca"), "Town, ca", "filtered"),
    (variant(2, "Washington, DC"), "Washington, DC", "filtered"),
    (variant(2, "Town (north, east), CA"), "Town (north, east), CA", "filtered"),
    (variant(2, "Perth, WA, Australia"), "Perth, WA, Australia", ("WA", "1996")),
    (variant(2, "Town,\u00a0CA"), "Town,\u00a0CA", "filtered"),
    (variant(3, ""), "none", ("CA", "1996")),
    (variant(3, " "), "", ("CA", "1996")),
    (variant(3, " Disk "), "Disk", ("CA", "1996")),
    (variant(3, "\u000bdisk\u0001"), "disk", ("CA", "1996")),
    (variant(3, "none"), "none", ("CA", "1996")),
    (variant(4, " "), " ", ("CA", "1996")),
    (variant(5, ""), "none", ("CA", "1996")),
    (variant(5, '"open quote'), '"open quote', ("CA", "1996")),
    (variant(5, '"a\tb"'), None, "field_count"),
    ("", None, "field_count"),
    ("\t\t\t\t\t", None, "no_state"),
    ("1\t995\tTown\tdisk\t\t", None, "short_date"),
    (None, None, "null_line"),
]
FIELD_NAMES = ["sighted_at", "reported_at", "location", "shape", "duration", "description"]


def _replaced_index(line):
    if line is None:
        return None
    parts = line.split("\t")
    if len(parts) != 6:
        return None
    diff = [i for i, (a, b) in enumerate(zip(parts, BASE)) if a != b]
    return diff[0] if len(diff) == 1 else None


@pytest.fixture(scope="module")
def edge_results(spark, codes):
    lines = lines_df(spark, [line for line, _, _ in EDGE_CASES])
    parsed = {r.line_offset: r for r in cleaning.parse_reports(lines).collect()}
    keyed = cleaning.state_year_rows(lines)
    counted = {r.line_offset for r in cleaning.filter_us_states(keyed, codes).collect()}
    keys = {r.line_offset: (r.state, r.year) for r in keyed.collect()}
    reasons = {r.line_offset: r.reason for r in lines.select(
        "line_offset", state_year_reject_reason().alias("reason")).collect()}
    return parsed, counted, keys, reasons


@pytest.mark.parametrize("case", range(len(EDGE_CASES)))
def test_edge_case(edge_results, case):
    parsed, counted, keys, reasons = edge_results
    line, value, outcome = EDGE_CASES[case]
    index = _replaced_index(line)
    if index is not None:
        assert getattr(parsed[case], FIELD_NAMES[index]) == value
    if isinstance(outcome, tuple):
        assert case in counted and keys[case] == outcome
        assert reasons[case] is None
    elif outcome == "filtered":
        assert case in keys and case not in counted and reasons[case] is None
    else:
        assert reasons[case] == outcome
        assert case not in keys


def test_reject_lists_agree_with_the_audit(spark, codes, edge_results):
    lines = lines_df(spark, [line for line, _, _ in EDGE_CASES])
    rejects = cleaning.reject_invalid_records(lines)
    by_job = {r.job: r["count"] for r in rejects.groupBy("job").count().collect()}
    audit = counting.audit_record_counts(lines, codes).first()
    assert audit.total_lines - audit.parsed == by_job["shape"]
    assert audit.total_lines - audit.keyed == by_job["state_year"]
    null_row = rejects.where(F.col("reason") == "null_line").first()
    assert null_row.field_count is None and null_row.raw is None


def test_top_k_boundary(spark):
    counts = [100, 20, 9, 8, 7, 6, 5, 4, 3, 2, 2, 2]
    values = []
    for i, n in enumerate(counts, start=1):
        values += [variant(3, f"s{i:02d}")] * n
    top = [(r.report_count, r.shape) for r in counting.top_shapes(lines_df(spark, values)).collect()]
    assert top == [(n, f"s{i:02d}") for i, n in enumerate(counts[:10], start=1)]
    assert [r.shape for r in counting.top_shapes(lines_df(spark, values), k=3).collect()] == ["s01", "s02", "s03"]


def test_counts_do_not_depend_on_partitioning(spark, codes):
    values = [line for line, _, _ in EDGE_CASES if line is not None] * 3
    lines = lines_df(spark, values)
    one = sorted(counting.state_year_report(lines.coalesce(1), codes).collect())
    many = sorted(counting.state_year_report(lines.repartition(7), codes).collect())
    assert one == many


# Duration texts made up for the test, with the seconds they stand for.
DURATIONS = {
    "5 minutes": 300, "4-5 sec": 4.5, "2 hrs": 7200, "30 min.": 1800, "?": None, "several minutes": None, "1.5 Hours": 5400,
    "10 to 20 seconds": 15, "instant": None, "3days": 259200, "about 45 s": 45, "": None, "12": None, "1-2 H": 5400,
    "1/2 hour": 1800, "1 1/2 hours": 5400, "5:00 minutes": 300, "1:30 hours": 5400, "5 min 30 sec": 330,
    "2–3 minutes": 150, "1 hour and 20 minutes": 4800, ".5 min": 30, "1/0 min": None,
}


def test_duration_seconds(spark):
    from sightline.functions.fields import duration_seconds

    df = spark.createDataFrame([(t,) for t in DURATIONS], "d string")
    assert {r.d: r.s for r in df.select("d", duration_seconds("d").alias("s")).collect()} == DURATIONS

"""Linked report clusters against plain Python: a union-find over all link
pairs on small inputs, and one over grouped keys on the larger tables.
Report content built here is made up for the tests."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from sightline.functions.fields import CONTROL_AND_SPACE
from sightline.operators.linking import linked_report_clusters
from sightline.sources.tables import REPORT_LINES_SCHEMA


def _int(text):
    import re

    if re.fullmatch(r"[+-]?[0-9]+", text):
        value = int(text)
        if -(2**63) <= value < 2**63:
            return value
    return 0


def brute_force(rows):
    """Components of the link graph, built pair by pair in Python."""
    nodes = {}
    for f, o, _, v in rows:
        if v is not None and len(v.split("\t")) == 6:
            nodes[(f, o)] = v
    keys = list(nodes)
    parent = {k: k for k in keys}

    def find(k):
        while parent[k] != k:
            parent[k] = parent[parent[k]]
            k = parent[k]
        return k

    def sighting(v):
        p = v.split("\t")
        shape = p[3].strip(CONTROL_AND_SPACE)
        s = _int(p[0])
        return (s, p[2], shape) if s != 0 and p[2] != "" and shape != "" else None

    for i, a in enumerate(keys):
        for b in keys[i + 1:]:
            va, vb = nodes[a], nodes[b]
            sa = sighting(va)
            if va == vb or (sa is not None and sa == sighting(vb)):
                parent[find(a)] = find(b)
    groups = {}
    for k in keys:
        groups.setdefault(find(k), []).append(k)
    out = set()
    for members in groups.values():
        if len(members) > 1:
            first = min(members)
            out |= {(m[0], m[1], first[0], first[1], len(members)) for m in members}
    return out


def test_chain_of_links(spark):
    t = dt.datetime(2008, 1, 1)
    rows = [
        ("a", 1, t, "19990101\t1\t Town, CA\tdisk\t\tfirst"),
        ("a", 2, t, "19990101\t2\t Town, CA\t DISK\t\tsecond"),
        ("b", 1, t, "19990101\t3\t Town, CA\tdisk \t\tthird"),
        ("b", 2, t, "R\t3\t Town, CA\tdisk\t\tfirst"),
        ("c", 1, t, "R\t3\t Town, CA\tdisk\t\tfirst"),
        ("c", 1, t, "R\t3\t Town, CA\tdisk\t\tfirst"),
        ("c", 2, t, "0\t3\t Town, CA\tdisk\t\tlonely"),
        ("c", 3, t, "19990101\t3\t\tdisk\t\tno place"),
        ("c", 4, t, "19990101\t3\t\tdisk\t\tno place"),
        ("d", 1, t, "19990101\t3\t Town, CA\tdisk\t\tfirst"),
        ("d", 2, t, None),
        ("d", 3, t, "bad"),
    ]
    df = spark.createDataFrame(rows, REPORT_LINES_SCHEMA)
    got = {tuple(r) for r in linked_report_clusters(df).collect()}
    assert got == brute_force(rows)


def test_matches_brute_force_on_small_tables(spark, sf0001):
    df = spark.read.parquet(os.path.join(sf0001, "report_lines.parquet"))
    rows = [tuple(r) for r in df.collect()]
    got = {tuple(r) for r in linked_report_clusters(df).collect()}
    assert got == brute_force(rows)


def union_find_by_keys(rows):
    """Components found by a plain union-find over positions grouped by
    equal text and by equal sighting key (linear, unlike ``brute_force``)."""
    nodes = {}
    for f, o, _, v in rows:
        if v is not None and len(v.split("\t")) == 6:
            nodes[(f, o)] = v
    parent = {k: k for k in nodes}

    def find(k):
        while parent[k] != k:
            parent[k] = parent[parent[k]]
            k = parent[k]
        return k

    groups = {}
    for node, v in nodes.items():
        p = v.split("\t")
        groups.setdefault(("v", v), []).append(node)
        shape = p[3].strip(CONTROL_AND_SPACE)
        sighted = _int(p[0])
        if sighted != 0 and p[2] != "" and shape != "":
            groups.setdefault(("s", sighted, p[2], shape), []).append(node)
    for members in groups.values():
        for other in members[1:]:
            parent[find(other)] = find(members[0])
    comps = {}
    for k in nodes:
        comps.setdefault(find(k), []).append(k)
    out = set()
    for members in comps.values():
        if len(members) > 1:
            first = min(members)
            out |= {(m[0], m[1], first[0], first[1], len(members)) for m in members}
    return out


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_matches_union_find_on_larger_tables(spark, data_root, tables):
    path = os.path.join(data_root, tables, "report_lines.parquet")
    df = spark.read.parquet(path)
    rows = [tuple(r) for r in df.collect()]
    got = {tuple(r) for r in linked_report_clusters(df).collect()}
    assert got == union_find_by_keys(rows)

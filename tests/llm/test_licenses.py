"""Licence notices, licence files and what lies below them; all files are made up."""

from __future__ import annotations

import textwrap

from sightline.llm.licenses import NOTICES, scan_licences

PROSE = "Some words about nothing in particular.\nAnd the version of the work that follows them.\n"
FILES = [
    ("a/LICENSE", "MIT License\n\nPermission is hereby granted, free of charge, to any person obtaining\na copy of this software and associated documentation files, to deal in the\nSoftware without restriction"),
    ("a/x.py", PROSE), ("a/b/c/y.py", PROSE * 500), ("a/b/z.py", PROSE + "Licensed under the Apache License, Version 2.0."),
    ("a/b/d/COPYING.txt", "All rights reserved."), ("a/b/d/e/w.py", PROSE), ("ab/v.py", PROSE),
    ("top.py", PROSE + "# Released under the MIT License.\r\n" + PROSE), ("n.py", None), ("a/n.py", None), ("a/empty", ""),
    (None, "All rights reserved."),
]
EXPECTED = {
    "a/LICENSE": ("MIT", None), "a/x.py": ("MIT", "a/LICENSE"), "a/b/c/y.py": ("MIT", "a/LICENSE"), "a/b/z.py": ("Apache-2.0", None),
    "a/b/d/COPYING.txt": ("all-rights-reserved", None), "a/b/d/e/w.py": ("all-rights-reserved", "a/b/d/COPYING.txt"),
    "ab/v.py": (None, None), "top.py": ("MIT", None), "n.py": (None, None), "a/n.py": ("MIT", "a/LICENSE"),
    "a/empty": ("MIT", "a/LICENSE"), None: (None, None),
}


def test_notices_and_inheritance(spark):
    files = spark.createDataFrame([(*f, "x", 1) for f in [*FILES, FILES[1]]], "path string, text string, licence string, part int")
    got = scan_licences(files).collect()
    assert len(got) == len(FILES) + 1
    assert {r.path: (r.licence, r.inherited_from) for r in got} == EXPECTED


def test_each_notice_is_found_among_prose(spark):
    files = spark.createDataFrame([(f"{i}.txt", f"{PROSE}{text}\n{PROSE}") for i, (_, text) in enumerate(NOTICES)], "path string, text string")
    got = {r.path: r.licence for r in scan_licences(files).collect()}
    assert got == {f"{i}.txt": licence for i, (licence, _) in enumerate(NOTICES)}


def test_unlisted_licences_are_not_taken_for_listed_ones(spark):
    known = [(f"{i}.txt", f"{PROSE}{text}\n") for i, (_, text) in enumerate(NOTICES * 3)]
    known += [(f"plain{i}.txt", PROSE) for i in range(1500)]
    others = [("isc.txt", "Released under the ISC License."), ("zlib.txt", "Licensed under the Zlib License, Version 2.0.")]
    got = {r.path: r.licence for r in scan_licences(spark.createDataFrame(known + others, "path string, text string")).collect()}
    assert (got["isc.txt"], got["zlib.txt"]) == (None, None)
    assert [got[f"{i}.txt"] for i in range(len(NOTICES))] == [licence for licence, _ in NOTICES]


def test_versions_and_variants_are_told_apart(spark):
    texts = {
        "Licensed under the GNU General Public License version 2.": "GPL-2.0",
        "Licensed under the GNU General Public License version 3.": "GPL-3.0",
        "This library is licensed under the GNU Lesser General Public License, version 2.1": "LGPL-2.1",
        "This work is licensed under the GNU Affero General Public License, version 3.": "AGPL-3.0",
        "Licensed under a Creative Commons Attribution 3.0 License.": "CC-BY-3.0",
        "Licensed under a Creative Commons Attribution 4.0 International License.": "CC-BY-4.0",
        "Licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.": "CC-BY-NC-4.0",
        "Licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.": "CC-BY-ND-4.0",
        "Licensed under CC BY-NC-SA 4.0.": None,
        "Licensed under a Creative Commons Attribution 2.5 Generic License.": None,
        "Licensed under the Apache License, Version 1.1.": None,
        "Licensed under the GNU General Public License, version 1.": None,
    }
    files = [(f"plain{i}.txt", PROSE) for i in range(500)] + [(text, f"{PROSE}{text}\n{PROSE}") for text in texts]
    got = {r.path: r.licence for r in scan_licences(spark.createDataFrame(files, "path string, text string")).collect()}
    assert {text: got[text] for text in texts} == texts


def test_a_notice_in_a_very_long_file(spark):
    files = [(f"plain{i}.txt", PROSE) for i in range(500)]
    files.append(("long.txt", PROSE * 50_000 + "Released under the MIT License.\n" + PROSE))
    got = scan_licences(spark.createDataFrame(files, "path string, text string")).where("licence is not null").collect()
    assert [(r.path, r.licence) for r in got] == [("long.txt", "MIT")]


def test_notices_wrapped_over_lines(spark):
    files = [(f"plain{i}.txt", PROSE) for i in range(200)]
    for i, (_, text) in enumerate(NOTICES):
        for width in (25, 70):
            lines = "\n".join(f" * {line}" for line in textwrap.wrap(text, width))
            files.append((f"{i}-{width}.c", f"/*\n{lines}\n */\n{PROSE}"))
    got = {r.path: r.licence for r in scan_licences(spark.createDataFrame(files, "path string, text string")).collect()}
    assert {p: x for p, x in got.items() if x} == {f"{i}-{w}.c": x for i, (x, _) in enumerate(NOTICES) for w in (25, 70)}


def test_a_licence_at_the_top(spark):
    files = spark.createDataFrame([("LICENSE", "All rights reserved."), ("a/b/c", "x"), ("d", "y")], "path string, text string")
    assert {r.licence for r in scan_licences(files).collect()} == {"all-rights-reserved"}


def test_no_python_in_the_plan_and_no_files(spark):
    none = scan_licences(spark.createDataFrame([], "path string, text string"))
    assert none.collect() == []
    assert "Python" not in none._jdf.queryExecution().toString()

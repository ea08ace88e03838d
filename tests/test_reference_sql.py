"""Every batch query against its reference SQL, run by DuckDB on the same
tables.  The SQL files sit beside the query code and state the rules
independently of the Spark expressions."""

from __future__ import annotations

import pathlib

import pytest

from sightline.plans import ingest, jobs, reports
from tests.conftest import duck_rows, rows_of

SQL_DIR = pathlib.Path(reports.__file__).parent
MODULES = [reports, jobs, ingest]
QUERIES = sorted(
    (module.__name__.rsplit(".", 1)[-1], path.stem)
    for path in SQL_DIR.glob("*.sql")
    for module in MODULES
    if callable(getattr(module, path.stem, None))
)


def test_every_sql_file_has_a_query():
    names = {name for _, name in QUERIES}
    assert names == {p.stem for p in SQL_DIR.glob("*.sql")}


@pytest.mark.parametrize("module,name", QUERIES)
@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_query_matches_reference_sql(spark, data_root, module, name, tables):
    data_dir = f"{data_root}/{tables}"
    ours = getattr({m.__name__.rsplit(".", 1)[-1]: m for m in MODULES}[module], name)(spark, data_dir)
    expected = duck_rows(data_dir, (SQL_DIR / f"{name}.sql").read_text())
    got = rows_of(ours)
    assert len(got) == len(expected), (name, len(got), len(expected))
    assert got == expected, name

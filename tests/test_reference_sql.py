"""Each query against its DuckDB restatement, on the smallest scale and on the odd-rows copy."""

import duckdb
import pytest

from journey.jobs.compare import same_rows
from journey.jobs.reference_sql import statements
from journey.sources.tables import TABLES
from tests.jobs import job

SQL = statements()


def duck(folder: str):
    con = duckdb.connect()
    for t in TABLES:
        con.sql(f"create view {t} as select * from read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql(spark, data_dir, folder, name):
    path = f"{data_dir}/{folder}"
    rel = duck(path).sql(SQL[name])
    expected = rel.fetchall()
    got = [tuple(r) for r in job(name)(spark, path).select(*rel.columns).collect()]
    ok, msg = same_rows(got, expected, 6)
    assert ok, msg

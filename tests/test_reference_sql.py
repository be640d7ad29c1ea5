"""Every job with a reference statement returns exactly the statement's rows.

Run on the regular sample and on the folder of odd rows (nulls, repeated
rows, repeated keys, junk timestamps).
"""

from __future__ import annotations

import duckdb
import pytest

from cardpulse.operators.reference_sql import ORACLE_SQL
from cardpulse.plans import queries
from tests.conftest import assert_same_rows, data_dir

TABLES = [
    "payment_events",
    "card_bins",
    "loans",
    "transactions",
    "processor_policy",
    "issuer_matrix",
    "routing_scenarios",
]


def duck_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_job_matches_reference_sql(spark, name, folder):
    path = data_dir(folder)
    df = getattr(queries, name)(spark, path)
    cols, want = duck_rows(path, ORACLE_SQL[name])
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols]
    got = [tuple(r) for r in df.collect()]
    assert_same_rows(got, want)

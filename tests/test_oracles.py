"""Jobs whose answer SQL can state, compared with that SQL run in DuckDB."""

import os

import duckdb
import pytest

from rankclean.plans import exports, ranking
from rankclean.plans.oracles import (COERCE_NUMERIC_SQL, COMMISSION_FRACTION_SQL, DROP_HELPERS_SQL,
                                     EXACT_AMOUNTS_SQL, FILE_INVENTORY_SQL, FILE_KIND_SQL)

JOBS = [
    (exports.file_kinds, FILE_KIND_SQL),
    (exports.file_inventory, FILE_INVENTORY_SQL),
    (ranking.commission_rows, COMMISSION_FRACTION_SQL),
    (ranking.exact_amount_rows, EXACT_AMOUNTS_SQL),
    (ranking.coerce_numeric_rows, COERCE_NUMERIC_SQL),
    (ranking.drop_helper_rows, DROP_HELPERS_SQL),
]


def _norm(row):
    return tuple(round(v, 9) if isinstance(v, float) else v for v in row)


def _duck(folder):
    con = duckdb.connect()
    for name in ("export_files", "ranking_rows"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_sql(spark, data_root, folder, job, sql):
    base = os.path.join(data_root, folder)
    if not os.path.isdir(base):
        pytest.skip(f"no {folder} tables")
    got = job(spark, base)
    expected = _duck(base).execute(sql)
    assert got.columns == [d[0] for d in expected.description]
    want = sorted((_norm(r) for r in expected.fetchall()), key=repr)
    have = sorted((_norm(tuple(r)) for r in got.collect()), key=repr)
    assert have == want

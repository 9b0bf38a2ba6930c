"""Each job with DuckDB SQL gives the same rows as that SQL, on the regular and the odd test tables."""

import pytest

from drawline.plans import jobs
from drawline.plans.oracles import ORACLES, ORDERED
from tests.compare import compare_rows, duckdb_result


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLES))
def test_job_matches_sql(spark, testdata, name, folder):
    root = f"{testdata}/{folder}"
    df = getattr(jobs, name)(spark, root)
    rows = [tuple(r) for r in df.collect()]
    duck_cols, duck_rows = duckdb_result(root, ORACLES[name])
    problems = compare_rows(df.columns, rows, duck_cols, duck_rows, ordered=name in ORDERED)
    assert not problems, "\n".join(problems)

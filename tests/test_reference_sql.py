"""Every query with reference SQL equals DuckDB running that SQL, on two data sets.

The odd data set holds NULLs, repeated rows and repeated keys; sf0.01 is a clean
sample of realistic size.
"""

from __future__ import annotations

import pytest

from atelier.plans import queries
from tests.helpers import duckdb_rows, reference_names, reference_sql, spark_rows

# A load that stops and is run again ends as one load does.
SQL_OF = {**{name: name for name in reference_names()}, "restart_load_after_stop": "load_warehouse"}


@pytest.mark.parametrize("name", sorted(SQL_OF))
@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_query_matches_reference_sql(spark, data_root, name, folder):
    data_dir = f"{data_root}/{folder}"
    result = getattr(queries, name)(spark, data_dir)
    got = spark_rows(result)
    expected = duckdb_rows(data_dir, reference_sql(SQL_OF[name]), result.columns)
    assert len(got) == len(expected)
    assert got == expected

"""Feed schema profiles against DuckDB's own counts over the same files."""

from __future__ import annotations

import duckdb

from atelier import schemas
from atelier.plans import queries


def test_declared_columns_match_and_counts_agree(spark, sf01):
    profile = queries.feed_schema_check(spark, sf01).collect()
    assert {r["table_name"] for r in profile} == set(schemas.FEED_TABLES)
    declared = [r for r in profile if r["declared_type"] is not None]
    assert all(r["matches"] for r in declared)
    con = duckdb.connect()
    for table in schemas.FEED_TABLES:
        rows = [r for r in profile if r["table_name"] == table]
        path = f"{sf01}/{table}.parquet"
        total = con.execute(f"SELECT count(*) FROM read_parquet('{path}')").fetchone()[0]
        assert {r["row_count"] for r in rows} == {total}
        for r in rows:
            nulls = con.execute(
                f"SELECT count(*) FROM read_parquet('{path}') WHERE \"{r['column_name']}\" IS NULL"
            ).fetchone()[0]
            assert r["null_count"] == nulls
    con.close()

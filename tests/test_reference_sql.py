"""Every query with reference SQL gives the same rows as DuckDB over the same tables."""

from __future__ import annotations

import pytest

import compare
from sitetally.plans import analytics, reports, values


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    folder = f"{data_root}/{request.param}"
    return folder, compare.duckdb_for(folder)


WITHOUT_IDS = [
    (values.khis_value_load, values.KHIS_STORED_VALUES_SQL, "id"),
    (values.datim_value_load, values.DATIM_STORED_VALUES_SQL, "id"),
    (values.khis_master_build, values.KHIS_MASTER_ROWS_SQL, "khis_data_id"),
    (values.datim_master_build, values.DATIM_MASTER_ROWS_SQL, "datim_data_id"),
    (reports.khis_detail_extract, reports.KHIS_DETAIL_ROWS_SQL, "khis_data_id"),
    (reports.datim_detail_extract, reports.DATIM_DETAIL_ROWS_SQL, "datim_data_id"),
    (reports.detail_extract_export, reports.DETAIL_EXPORT_ROWS_SQL, "row_id"),
]


@pytest.mark.parametrize("query,sql,id_col", WITHOUT_IDS, ids=[f.__name__ for f, _, _ in WITHOUT_IDS])
def test_stored_rows_match_apart_from_their_ids(spark, tables, query, sql, id_col):
    folder, con = tables
    df = query(spark, folder)
    ids = df.select(id_col)
    assert ids.filter(f"{id_col} IS NULL").count() == 0
    if "detail" not in query.__name__:
        assert ids.distinct().count() == df.count()
    cols = [c for c in df.columns if c != id_col]
    only_spark, only_sql = compare.diff(compare.rows_of_spark(df, cols), compare.rows_of_duckdb(con, sql, cols))
    assert not only_spark and not only_sql, (only_spark, only_sql)


def test_append_keeps_stored_facts_and_adds_the_load(spark, tables):
    folder, con = tables
    df = analytics.append_facts(spark, folder)
    assert df.select("id").distinct().count() == df.count()
    stored = spark.read.parquet(f"{folder}/analytics_facts.parquet")
    new = df.join(stored.select("id"), "id", "left_anti")
    assert new.select("created_at").distinct().count() <= 1
    assert new.filter("created_at <> updated_at").count() == 0
    cols = [c for c in df.columns if c not in ("id", "created_at", "updated_at")]
    only_spark, only_sql = compare.diff(
        compare.rows_of_spark(df, cols), compare.rows_of_duckdb(con, analytics.APPEND_FACTS_ROWS_SQL, cols)
    )
    assert not only_spark and not only_sql

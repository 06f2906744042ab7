"""Analytics loads: large and odd bodies are read, and a stopped run resumes from the ledger it wrote."""

from __future__ import annotations

import datetime as dt
import json

from sitetally.operators import analytics as A
from sitetally.plans.analytics import last_n_months, load_analytics

RESPONSE = (
    "request_id long, dx string, period string, start_date date, end_date date, fetched_at timestamp, status int, body string"
)
CATALOGUE = "row_order long, khis_uid string, data_element_name string, data_element_code string, program_area string, dataset string"
ROW = ["", "A County", "B Sub County", "C Ward", "Clinic", "ou1", "", "100", "", "5", None]


def _response(spark, *bodies):
    day, at = dt.date(2024, 1, 1), dt.datetime(2024, 3, 31, 22, 30, tzinfo=dt.timezone.utc)
    return spark.createDataFrame(
        [(i, "u1;u2", f"20240{i + 1}", day, day, at, 200 if b else 500, b) for i, b in enumerate(bodies)], RESPONSE
    )


def test_load_then_resume_from_the_written_ledger(spark, scratch):
    catalogue = spark.createDataFrame([(1, "u1", "n", "c", "p", "d"), (2, "u2", "n", "c", "p", "d")], CATALOGUE)
    facts, quarantine, ledger = (f"{scratch}/{x}" for x in ("facts", "rejected", "ledger"))
    body = json.dumps({"rows": [ROW]})
    load_analytics(spark, _response(spark, body, None), catalogue, facts, quarantine, ledger)
    units = spark.createDataFrame([(u, p) for u in ("u1", "u2") for p in ("202401", "202402", "202403")], "dx_value string, period string")
    left = A.skip_completed(units, spark.read.parquet(ledger))
    assert sorted((r.dx_value, r.period) for r in left.collect()) == [(u, p) for u in ("u1", "u2") for p in ("202402", "202403")]
    # The failed month succeeds in a second run and is not asked for again.
    load_analytics(spark, _response(spark, body, body), catalogue, facts, quarantine, ledger)
    written = spark.read.parquet(ledger)
    assert written.select("id").distinct().count() == written.count() == 8
    assert {r.period for r in A.skip_completed(units, written).collect()} == {"202403"}


def test_run_dates_are_utc_dates_in_any_session_zone(spark, scratch):
    _response(spark, "{}").write.parquet(f"{scratch}/analytics_responses.parquet")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Africa/Nairobi")
        assert [r.as_of for r in last_n_months(spark, scratch).collect()] == [dt.date(2024, 3, 31)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_refresh_asks_for_each_dataset_once_and_for_all_metadata(spark):
    from sitetally.operators.work_units import refresh_requests

    datasets = spark.createDataFrame([("KHIS", "d1"), ("KHIS", "d1"), ("DATIM", "d2")], "system string, dataset string")
    got = {(r.system, r.kind, r.dataset): r.path for r in refresh_requests(datasets, dt.date(2024, 1, 1), dt.date(2024, 12, 31)).collect()}
    assert len(got) == 8
    assert got["KHIS", "dataValueSets", "d1"] == (
        "/api/dataValueSets?dataSet=d1&startDate=2024-01-01&endDate=2024-12-31&orgUnit=Tg5wNc8RyBe&children=true"
    )
    assert got["DATIM", "organisationUnits", None].startswith("/api/organisationUnits/Jm2xKp7HvSu?fields=id,name,code")

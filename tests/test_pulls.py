"""Pulls from made-up services: what is asked, stored and reported as failed."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from sitetally.operators.work_units import data_value_requests, metadata_requests, ndw_requests
from sitetally.plans.analytics import resumed_requests
from sitetally.plans.pulls import pull_analytics, pull_data_values, pull_metadata, pull_ndw, pulled_values
from sitetally.sinks.tables import append_rows, read_latest
from sitetally.sources.ndw import ndw_rows, read_extract
from sitetally.sources.tables import SCHEMAS

#: Made-up answers by delivery; the third is cut off and the fourth is an error page.
ANSWERS = {
    1: json.dumps({"dataValues": [
        {"dataElement": "e", "orgUnit": "o", "period": "202401", "categoryOptionCombo": "c", "attributeOptionCombo": "a", "value": "5", "comment": "x"},
        {"dataElement": "e", "period": "202401", "value": "1"},
        {"dataElement": "e", "period": "202401", "value": "1"},
    ]}),
    2: json.dumps({"dataValues": [
        {"dataElement": "e", "orgUnit": "o", "period": "202401", "categoryOptionCombo": "c", "attributeOptionCombo": "a", "value": "7"},
    ]}),
    3: '{"dataValues": [{"dataEl',
}


def test_data_values_from_request_to_stored_rows(spark, scratch):
    def service():
        def answer(request):
            assert request["path"].startswith("/api/dataValueSets?dataSet=ds&startDate=2024-01-01")
            return (200, ANSWERS[request["batch_id"]]) if request["batch_id"] in ANSWERS else (503, None)

        return answer

    asked = [(i, "KHIS", "ds", i, dt.datetime(2024, 2, i)) for i in (1, 2, 3, 4)]
    requests = spark.createDataFrame(asked, "request_id long, system string, dataset string, batch_id long, asked_at timestamp")
    requests = data_value_requests(requests, dt.date(2024, 1, 1), dt.date(2024, 1, 31))
    for again in range(2):
        failed = pull_data_values(spark, requests, service, f"{scratch}/values", f"{scratch}/answers{again}")
        assert sorted(r.batch_id for r in failed.collect()) == [3, 4]
        stored = pulled_values(spark, f"{scratch}/values").select("system", "dataset", "batch_id", "orgUnit", "value", "comment").collect()
        assert sorted(map(tuple, stored), key=str) == [
            ("KHIS", "ds", 1, None, "1", None), ("KHIS", "ds", 1, None, "1", None), ("KHIS", "ds", 2, "o", "7", None)
        ]


def _ndw_service(failing: tuple[int, ...] = ()):
    """A made-up service with seven objects, one of which repeats a key, a number, and a string that holds an object."""
    items = [json.dumps({"FacilityCode": f" {i}\t", "period": "202401", "indicator_value": i}) for i in range(6)]
    items += ['{"FacilityCode": "5", "FacilityCode": "6", "indicator_value": 6}', "12"]

    def answer(request):
        if request["page"] in failing and request["indicator"] == "TXNEW":
            return 200, '{"message": "no items here"}'
        assert f"pageNumber={request['page']}&pageSize={request['page_size']}&" in request["path"]
        start = (request["page"] - 1) * request["page_size"]
        return 200, '{"extract": [' + ",".join(items[start : start + request["page_size"]]) + "]}"

    return lambda: answer


def test_ndw_pull_is_whole_or_changes_nothing(spark, scratch):
    requests = ndw_requests(spark.createDataFrame([(1, "TXCURR", "202401"), (2, "TXNEW", "202401")], "request_id long, indicator string, period string"))
    table = f"{scratch}/ndw"
    failed = pull_ndw(spark, requests, _ndw_service((2,)), table, f"{scratch}/first", page_size=4)
    assert [(r.indicator, r.page) for r in failed.collect()] == [("TXNEW", 2)] and read_latest(spark, table) is None
    for size in (2, 8, 100):
        assert pull_ndw(spark, requests, _ndw_service(), table, f"{scratch}/pages{size}", page_size=size).isEmpty()
        rows = read_latest(spark, table).collect()
        assert sorted((r.indicatorName, r.siteCode, r.value) for r in rows) == [(n, str(i), i) for n in ("TXCURR", "TXNEW") for i in range(7)]
    assert not pull_ndw(spark, requests, _ndw_service((1,)), table, f"{scratch}/last", page_size=100).isEmpty()
    assert read_latest(spark, table).count() == 14


def test_a_string_that_holds_an_object_is_no_item(spark):
    page = json.dumps({"extract": [{"FacilityCode": "1"}, '{"FacilityCode": "2"}', 5, ["x"], None]})
    items = read_extract(spark.createDataFrame([(page, "TXNEW")], "body string, indicator string"), keep=("indicator",))
    assert [r.siteCode for r in ndw_rows(items).collect()] == ["1"]


def test_metadata_is_replaced_by_whole_and_valid_answers_only(spark, scratch):
    requests = metadata_requests(spark).withColumn("request_id", F.monotonically_increasing_id())

    def service(name: str, broken: tuple[str, ...] = (), repeated: tuple[str, ...] = ()):
        def answer(request):
            if request["kind"] in broken:
                return 503, None
            assert request["kind"] in request["path"]
            item = {"id": "a", "name": name, "code": "c"} if "Units" in request["kind"] else {"id": "a", "name": name, "shortName": " s "}
            return 200, json.dumps({request["kind"]: [item] * (1 + (request["kind"] in repeated))})

        return lambda: answer

    def names():
        return {(r.system, r.kind): (r["name"], r.short_name, r.code) for r in read_latest(spark, f"{scratch}/dims").collect()}

    assert pull_metadata(spark, requests, service("old"), f"{scratch}/dims", f"{scratch}/a").isEmpty()
    failed = pull_metadata(spark, requests, service("new", ("dataElements",), ("organisationUnits",)), f"{scratch}/dims", f"{scratch}/b")
    assert {(r.system, r.kind) for r in failed.collect()} == {("KHIS", "dataElements"), ("DATIM", "dataElements")}
    assert names() == {
        (system, kind): row
        for system in ("KHIS", "DATIM")
        for kind, row in {
            "dataElements": ("old", " s ", None), "categoryOptionCombos": ("new", " s ", None), "organisationUnits": ("old", None, "c")
        }.items()
    }


def test_analytics_load_stops_and_resumes(spark, scratch):
    day = dt.date(2024, 1, 1), dt.date(2024, 2, 29)
    catalogue = spark.createDataFrame(
        [(i, f"u{i}", f"n{i}", None, "area", "set") for i in range(1, 8)],
        "row_order long, khis_uid string, data_element_name string, data_element_code string, program_area string, dataset string",
    )
    facts, rejected, ledger = (f"{scratch}/{x}" for x in ("facts", "rejected", "ledger"))
    append_rows(spark.createDataFrame([(1, "u7", "202401", "completed", dt.datetime(2024, 3, 1))], SCHEMAS["load_ledger"]), ledger)

    def service(broken: bool):
        """A made-up service: February fails at first, and one place has no ward."""

        def answer(request):
            if broken and request["period"] == "202402":
                return 504, None
            cells = [str(i) for i, _ in enumerate(request["dx"].split(";"))]
            wards = ["W Ward", None] if request["batch_no"] == 1 else []
            return 200, json.dumps({"rows": [["", "C County", "S Sub County", w, "Clinic", "ou", "", "100", "", *cells] for w in wards]})

        return lambda: answer

    asked = []
    for n, broken in enumerate((True, False, False)):
        requests = resumed_requests(catalogue, spark.read.parquet(ledger), *day)
        asked.append(sorted((r.period, r.dx) for r in requests.collect()))
        if asked[-1]:
            _, failed = pull_analytics(spark, requests, catalogue, service(broken), facts, rejected, ledger, f"{scratch}/answers{n}")
            assert {r.period for r in failed.collect()} == ({"202402"} if broken else set())
    february = [("202402", "u1;u2;u3;u4;u5"), ("202402", "u6;u7")]
    assert asked == [[("202401", "u1;u2;u3;u4;u5"), ("202401", "u6"), *february], february, []]
    stored = sorted((r.period, r.dx_value, r.value, r.countyName) for r in spark.read.parquet(facts).collect())
    assert stored == [(p, f"u{i + 1}", i, "C") for p in ("202401", "202402") for i in range(5)]
    assert {tuple(r.reasons) for r in spark.read.parquet(rejected).collect()} == {("wardName is null",)}
    entries = spark.read.parquet(ledger)
    assert entries.count() == entries.select("id").distinct().count() == 1 + 6 + 7 + 7

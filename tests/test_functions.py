"""Column functions on hand-made rows, including the awkward ones the deliveries contain."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from sitetally.functions import json as J
from sitetally.functions import periods as P
from sitetally.functions import text as T
from sitetally.functions.timestamps import parse_audit_timestamp


def one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_category_combo_parts_keep_their_spaces(spark):
    df = spark.createDataFrame(
        [("15-19, Female, Positive",), ("default",), ("15-19, Female",), (None,)], "name string"
    )
    parts = T.decode_category_combo("name")
    rows = df.select(parts["age_group"], parts["sex"], parts["hiv_status"]).collect()
    assert [tuple(r) for r in rows] == [
        ("15-19", " Female", " Positive"),
        ("default", "default", "default"),
        ("15-19", " Female", " Female"),
        (None, None, None),
    ]


def test_data_element_parts(spark):
    name = "HTS_TST (N, DSD, Index/Age/Sex/Result): HTS received results"
    df = spark.createDataFrame([(name,), ("TX_CURR",)], "name string")
    p = T.decode_data_element("name")
    rows = df.select(p["program_area"], p["service_del"], p["numerdom"], p["disaggregation"], p["modality"]).collect()
    assert tuple(rows[0]) == ("HTS_TST ", " DSD", "N", "Index/Age/Sex/Result): HTS received results", "Index")
    assert tuple(rows[1]) == ("TX_CURR", "TX_CURR", "TX_CURR", "TX_CURR", None)


def test_form_code_is_text_after_last_space(spark):
    got = one_col(spark, ["Positive results 15-19 HV01-20", "HV01-20", "ends with space ", None], T.form_code)
    assert got == ["HV01-20", "HV01-20", "", None]


def test_site_code_removes_prefix_case_sensitively(spark):
    got = one_col(spark, ["Keipsl 10001", "keipsl 10001", " 10002 ", "", None, "\t10003"], T.site_code)
    assert got == ["10001", "keipsl 10001", "10002", "", None, "\t10003"]


def test_numeric_prefix_sums_like_text_columns(spark):
    got = one_col(spark, ["79.0", "12a", " 12", "-4", "", "abc", None, "0"], T.numeric_prefix)
    assert got == [Decimal("79"), Decimal("12"), Decimal("12"), Decimal("-4"), Decimal("0"), Decimal("0"), None, Decimal("0")]


def test_parse_count_accepts_integers_only(spark):
    got = one_col(spark, ["", "0", "79.0", " 12 ", "-3", "+5", None, "12a", "99999999999999999999"], T.parse_count)
    assert got == [None, 0, None, 12, -3, 5, None, None, None]


def test_admin_suffixes_removed_anywhere(spark):
    df = spark.createDataFrame([("Lake County", "North Sub County", "Hill Ward")], "c string, s string, w string")
    names = T.clean_admin_names("c", "s", "w")
    row = df.select(*names.values()).first()
    assert tuple(row) == ("Lake", "North", "Hill")


def test_fixed_fiscal_quarter(spark):
    got = one_col(spark, ["2023Q4", "2024Q1", "2024Q2", "2024Q3", "2024Q4", "202406", "2024Q2 ", None], P.fixed_fiscal_quarter)
    assert got == ["2024Q1", "2024Q2", "2024Q3", "2024Q4", "N/A", "N/A", "N/A", "N/A"]


def test_general_fiscal_quarter(spark):
    got = one_col(spark, ["202310", "2023Q4", "202406", "2024W23", ""], P.general_fiscal_quarter)
    assert got == ["2024Q1", "2024Q1", "2024Q3", None, None]


def _months(spark, start, end, fn):
    df = spark.createDataFrame([(start, end)], "s date, e date")
    return df.select(fn("s", "e")).first()[0]


def test_calendar_months_include_the_last_touched_month(spark):
    assert _months(spark, dt.date(2024, 1, 15), dt.date(2024, 3, 10), P.calendar_months) == ["202401", "202402", "202403"]
    assert _months(spark, dt.date(2024, 3, 1), dt.date(2024, 1, 1), P.calendar_months) == []


def test_stepped_months_clamp_the_day_for_good(spark):
    assert _months(spark, dt.date(2024, 1, 15), dt.date(2024, 3, 10), P.stepped_months) == ["202401", "202402"]
    assert _months(spark, dt.date(2024, 1, 31), dt.date(2024, 3, 30), P.stepped_months) == ["202401", "202402", "202403"]
    assert _months(spark, dt.date(2024, 1, 31), dt.date(2024, 3, 28), P.stepped_months) == ["202401", "202402"]


def test_last_n_months(spark):
    df = spark.createDataFrame([(dt.date(2024, 3, 15),)], "a date")
    rng = P.last_n_months_range("a", 3)
    assert tuple(df.select(rng["start_date"], rng["end_date"]).first()) == (dt.date(2024, 1, 1), dt.date(2024, 3, 31))


def test_audit_timestamps_become_utc_instants(spark):
    texts = [
        "2024-07-05T10:11:12.345+0300",
        "2024-07-05T10:11:12+03:00",
        "2023-10-22T17:56:48.736Z",
        "2023-10-22T17:56:48",
        "2023-10-22",
        "",
        None,
        "2024-07-05 10:11:12",
        "2024",
    ]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(F.date_format(parse_audit_timestamp("t"), "yyyy-MM-dd HH:mm:ss.SSS")).collect()]
    assert got == [
        "2024-07-05 07:11:12.345",
        "2024-07-05 07:11:12.000",
        "2023-10-22 17:56:48.736",
        "2023-10-22 17:56:48.000",
        "2023-10-22 00:00:00.000",
        None,
        None,
        None,
        None,
    ]


def test_json_fields_distinguish_strings_from_numbers(spark):
    items = [
        '{"FacilityCode": " 10001 ", "indicator_value": 40}',
        '{"FacilityCode": 10001, "indicator_value": "12"}',
        '{"FacilityCode": "\\t10015", "indicator_value": 12.0}',
        '{"FacilityCode": null, "indicator_value": 4.5}',
        '{"indicator_value": "12a"}',
        '{"FacilityCode": "1", "indicator_value": 2, "indicator_value": "3", "FacilityCode": "4"}',
        '{"FacilityCode": 1} x',
        '{"FacilityCode": 1}, {"FacilityCode": 2}',
        "not json",
        "[1, 2]",
        '"{}"',
        "",
    ]
    df = spark.createDataFrame([(i,) for i in items], "item string")
    v = J.object_fields("item", "FacilityCode", "indicator_value")
    rows = df.select(T.strip_whitespace(J.string_value(v["FacilityCode"])), J.integral_value(v["indicator_value"]), v.isNotNull()).collect()
    assert [tuple(r) for r in rows] == [
        ("10001", 40, True),
        (None, 12, True),
        ("10015", 12, True),
        (None, None, True),
        (None, None, True),
        ("4", 3, True),
        *[(None, None, False)] * 6,
    ]


def test_run_range_prefers_last_months_and_needs_some_range():
    import pytest

    assert P.resolve_run_range(dt.date(2023, 1, 1), dt.date(2023, 2, 1), last_n=3, as_of=dt.date(2024, 3, 15)) == (
        dt.date(2024, 1, 1),
        dt.date(2024, 3, 31),
    )
    assert P.resolve_run_range(dt.date(2023, 1, 1), dt.date(2023, 2, 1)) == (dt.date(2023, 1, 1), dt.date(2023, 2, 1))
    assert P.resolve_run_range(last_n=2, as_of=dt.date(2024, 1, 10)) == (dt.date(2023, 12, 1), dt.date(2024, 1, 31))
    with pytest.raises(ValueError):
        P.resolve_run_range()

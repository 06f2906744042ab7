"""All nine indicator rules on a few raw rows, with sums and percentages worked out by hand."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter

import pytest

from sitetally.plans import ndw, reports
from sitetally.sources.tables import SCHEMAS

ELEMENTS = {
    "KHIS": {
        "pos17": "Tested positive HV01-17", "pos25": "Tested positive hv01-25", "pos26": "Tested HV01-26",
        "art28": "On treatment HV03-028", "art37": "On treatment HV03-037", "mat19": "Mothers HV02-19", "mat20": "Mothers HV02-20",
        "baby39": "Infants HV02-39",
    },
    "DATIM": {
        "hts": "HTS_TST (N, DSD, Index/Age/Sex/Result): HTS received results", "Pk8dWn2sLqT": "TX_CURR (N, DSD, Age/Sex): Receiving ART",
        "pmtct": "PMTCT_ART (N, DSD, NewExisting): Mothers on ART",
    },
}
# (element, option combo, period, value) in the order of arrival.
KHIS = [
    ("pos17", "all", "202404", "3"), ("pos17", "all", "202404", "5"), ("pos17", "all", "202312", "1"), ("pos25", "all", "202405", " 2.0"),
    ("pos26", "all", "202404", "99"), ("art28", "all", "202406", "10"), ("art28", "all", "202405", "50"), ("art37", "all", "202406", "4x"),
    ("mat19", "all", "202401", "6"), ("mat20", "all", "202401", "9"), ("baby39", "all", "202402", "1"), ("baby39", "all", "202403", ""),
]
DATIM = [
    ("hts", "pos", "2024Q2", "4"), ("hts", "neg", "2024Q2", "90"), ("hts", "pos", "2024Q1", "70"),
    ("Pk8dWn2sLqT", "pos", "2024Q2", "7"), ("pmtct", "neg", "2024Q2", "3"), ("pmtct", "neg", "2024Q3", "40"),
]
NDW = [
    ("HTSTSTPOS", "202404", 1), ("HTSTSTPOS", "202406", "2"), ("HTSTSTPOS", "202407", 100), ("HTSTSTPOS", "202405", None),
    ("TXCURR", "202406", 21.0), ("TXCURR", "202405", 80), ("TXNEW", "202406", 5),
]


@pytest.fixture()
def landed(spark, scratch):
    at = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    values = [
        (1, i, at, system, "ds", element, period, f"{system} clinic", combo, "a", value, None, None, None, None, None)
        for system, rows in (("KHIS", KHIS), ("DATIM", DATIM))
        for i, (element, combo, period, value) in enumerate(rows)
    ]
    item = lambda period, value: json.dumps({"FacilityCode": " 100 ", "FacilityName": "Clinic", "period": period, "indicator_value": value})
    tables = {
        "data_values": values,
        "data_elements": [(i, system, name, None) for system, names in ELEMENTS.items() for i, name in names.items()],
        "option_combos": [("all", "KHIS", "default", None), ("pos", "DATIM", "15-19, Female, Positive", None), ("neg", "DATIM", "15-19, Female, Negative", None)],
        "org_units": [("KHIS clinic", "KHIS", "Clinic", None, "100"), ("DATIM clinic", "DATIM", "Clinic", None, "Keipsl 100")],
        "ndw_items": [(1, name, period, 1, at, item(period, value)) for name, period, value in NDW],
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(f"{scratch}/{name}.parquet")
    return scratch


def test_concordance_of_every_indicator(spark, landed):
    got = {r.indicator: tuple(r)[1:] for r in reports.concordance_report(spark, landed).collect()}
    # siteCode, DATIM, KHIS, NDW, DATIM and NDW in percent of KHIS
    assert got == {
        "HTS_TST_POS": ("100", 4.0, 5 + 1 + 2.0, 1 + 2.0, 50.0, 37.5),
        "TX_CURR": ("100", 7.0, 10 + 4.0, 21.0, 50.0, 150.0),
        "MAT_HAART": ("100", 3.0, 6.0, 0.0, 50.0, 0.0),
        "Infant Profilaxis": ("100", 0.0, 1.0, 0.0, 0.0, 0.0),
    }


def test_rows_behind_the_indicators(spark, landed):
    khis = Counter((r.indicator, r.value) for r in reports.khis_detail_extract(spark, landed).collect())
    assert khis == Counter(
        [("HTS_TST_POS", "5"), ("HTS_TST_POS", "1"), ("HTS_TST_POS", " 2.0"), ("TX_CURR", "10"), ("TX_CURR", "4x")]
        + [("PMTCT_ART(MAT HAART)", "6"), ("Infant Profilaxis", "1"), ("Infant Profilaxis", "")]
    )
    assert sorted(r.value for r in reports.datim_detail_extract(spark, landed).collect()) == ["3", "4", "7"]
    assert sorted((r.indicatorName, r.value or 0) for r in ndw.ndw_detail_extract(spark, landed).collect()) == [
        ("HTSTSTPOS", 0), ("HTSTSTPOS", 1), ("HTSTSTPOS", 2), ("TXCURR", 21)
    ]

"""Stored-table writes: refused dimension refreshes keep the old table, appends create tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sitetally.plans.metadata import refresh_dimensions
from sitetally.sinks.tables import append_rows, read_latest, read_table, replace_table

META = "system string, kind string, id string, name string, short_name string, code string"


def test_refused_refresh_keeps_previous_dimension(spark, scratch):
    table = f"{scratch}/dims"
    first = spark.createDataFrame(
        [("KHIS", "dataElements", "a", "A", None, None), ("KHIS", "organisationUnits", "o", "O", None, "1")], META
    )
    refresh_dimensions(first, table)
    repeated = spark.createDataFrame(
        [
            ("KHIS", "dataElements", "a", "A2", None, None),
            ("KHIS", "dataElements", "a", "A3", None, None),
            ("KHIS", "organisationUnits", "o", "O2", None, "1"),
        ],
        META,
    )
    checks = {r["kind"]: r for r in refresh_dimensions(repeated, table).collect()}
    assert checks["dataElements"]["accepted"] is False and checks["dataElements"]["repeated_ids"] == 1
    stored = {(r["kind"], r["id"]): r["name"] for r in read_latest(spark, table).collect()}
    assert stored == {("dataElements", "a"): "A", ("organisationUnits", "o"): "O2"}


def test_a_stopped_replacement_leaves_the_old_table(spark, scratch):
    table = f"{scratch}/t"
    assert read_latest(spark, table) is None
    replace_table(spark.range(5), table)
    reading = read_latest(spark, table)
    # Stopped while rows are written: one task fails after others have finished.
    broken = spark.range(8, numPartitions=8).select(F.when(F.col("id") == 7, F.raise_error(F.lit("stopped")).cast("long")).otherwise(F.col("id")).alias("id"))
    with pytest.raises(Exception, match="stopped"):
        replace_table(broken, table)
    # Stopped between the rows and the log.
    append_rows(spark.range(9), f"{table}/version-made-up")
    assert read_latest(spark, table).count() == 5
    replace_table(read_latest(spark, table).filter("id > 1"), table)
    assert read_latest(spark, table).count() == 3 and reading.count() == 5
    replace_table(spark.range(0), table)
    assert read_latest(spark, table).count() == 0


def test_append_creates_then_appends(spark, scratch):
    table = f"{scratch}/facts"
    assert read_table(spark, table) is None
    df = spark.createDataFrame([(1, "202401")], "id long, period string")
    append_rows(df, table, ("period",))
    append_rows(df, table, ("period",))
    assert spark.read.parquet(table).count() == 2


def test_report_and_export_files(spark, small, scratch):
    import csv
    import glob

    from sitetally.plans import reports

    report = reports.concordance_report(spark, small, f"{scratch}/report")
    files = glob.glob(f"{scratch}/report/*.csv")
    keys = []
    for file in sorted(files):
        with open(file, newline="") as f:
            lines = list(csv.reader(f))
        assert lines[0] == list(report.columns)
        keys += [(r[0], r[1]) for r in lines[1:]]
    assert keys == sorted(keys) and len(keys) == report.count()

    reports.detail_extract_export(spark, small, f"{scratch}/detail")
    for source in ("KHIS", "DATIM", "NDW"):
        parts = glob.glob(f"{scratch}/detail/source={source}/*.csv")
        assert parts
        for part in parts:
            with open(part, newline="") as f:
                assert next(csv.reader(f)) == ["indicator", "siteCode", "siteName", "period", "value", "row_id"]


def test_csv_text_reads_back_with_standard_readers_and_empty_sources_get_a_dataset(spark, scratch):
    import csv
    import glob

    from sitetally.sinks.tables import export_by_source

    name = '"Lake" Clinic, A'
    export_by_source(spark.createDataFrame([("KHIS", name)], "source string, siteName string").coalesce(1), f"{scratch}/out", ("KHIS", "NDW"))
    rows = {}
    for source in ("KHIS", "NDW"):
        rows[source] = []
        for part in glob.glob(f"{scratch}/out/source={source}/*.csv"):
            with open(part, newline="") as f:
                rows[source] += list(csv.reader(f))
    assert rows == {"KHIS": [["siteName"], [name]], "NDW": [["siteName"]]}


def test_an_unreadable_table_is_not_taken_for_a_missing_one(spark, scratch):
    from pathlib import Path

    import pytest

    Path(scratch, "part-0.parquet").write_text("deliberately not Parquet")
    with pytest.raises(Exception, match="(?i)parquet"):
        read_table(spark, scratch)

"""Plan shape of the flagship report: one scan of the data values, pushed filters, no Python."""

from __future__ import annotations

import contextlib
import io

from sitetally.plans import reports
from sitetally.plans.common import masters


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_report_reads_data_values_once_without_python(spark, small):
    plan = plan_text(reports.build_concordance_report(spark, small))
    assert plan.count("data_values.parquet") == 1
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "MapInPandas" not in plan
    assert "BroadcastHashJoin LeftSemi" in plan
    assert "PushedFilters: [In(indicator" in plan


def test_master_scan_prunes_columns(spark, small):
    plan = plan_text(masters(spark, small, ("KHIS",)))
    scan = [line for line in plan.splitlines() if line.startswith("ReadSchema") and "dataElement" in line][0]
    for unused in ("storedBy", "comment", "created", "lastUpdated", "followup", "dataset"):
        assert unused not in scan
    assert "PushedFilters: [IsNotNull(system), EqualTo(system,KHIS)]" in plan or "EqualTo(system,KHIS)" in plan


def test_spread_only_touches_scans_with_too_few_splits(spark):
    from sitetally.sources.tables import spread

    cores = spark.sparkContext.defaultParallelism
    one = spark.range(0, 1000, 1, 1)
    assert spread(one).rdd.getNumPartitions() == min(cores, 16)
    many = spark.range(0, 1000, 1, cores * 2)
    assert spread(many) is many
    assert sorted(r[0] for r in spread(one).collect()) == list(range(1000))


def test_periods_are_filtered_at_the_scan(spark, small):
    assert "EqualTo(period,202406)" in plan_text(reports.khis_tx_curr(spark, small)).replace("In(period, [202406])", "EqualTo(period,202406)")
    assert "EqualTo(period,2024Q2)" in plan_text(reports.datim_tx_curr(spark, small)).replace("In(period, [2024Q2])", "EqualTo(period,2024Q2)")

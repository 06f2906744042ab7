"""Upserts of landed data values: latest arrival wins, NULL keys kept, replays change nothing."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from sitetally.operators import upsert as U
from sitetally.plans.values import load_values
from sitetally.sinks.tables import compact_table, read_current
from sitetally.sources.tables import scan_table

SCHEMA = (
    "batch_id bigint, seq int, fetched_at timestamp, system string, dataset string, dataElement string, "
    "period string, orgUnit string, categoryOptionCombo string, attributeOptionCombo string, value string, "
    "storedBy string, created string, lastUpdated string, followup boolean, comment string"
)


def row(batch, seq, minute, de="de1", ou="ou1", pe="2024Q2", coc="cc1", aoc="ac1", value="5", system="DATIM"):
    ts = dt.datetime(2024, 7, 1, 0, minute, tzinfo=dt.timezone.utc)
    return (batch, seq, ts, system, "ds1", de, pe, ou, coc, aoc, value, "loader", "2024-07-01", "2024-07-01", False, None)


def _order(t):
    return tuple((x is None, str(x)) for x in t)


def as_set(df, cols=U.VALUE_COLUMNS):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=_order)


def test_latest_arrival_wins_and_null_keys_stay_one_by_one(spark):
    rows = [
        row(1, 0, 0, value="5"),
        row(2, 0, 5, value="7"),
        row(1, 1, 0, aoc=None, value="1"),
        row(1, 1, 0, aoc=None, value="1"),
        row(2, 3, 5, aoc=None, value="2"),
    ]
    cur = U.current_values(spark.createDataFrame(rows, SCHEMA), keep=U.VALUE_COLUMNS)
    values = sorted(((r["attributeOptionCombo"], r["value"]) for r in cur.collect()), key=_order)
    assert values == [("ac1", "7"), (None, "1"), (None, "1"), (None, "2")]


def test_three_column_key_keeps_first_combo_and_last_value(spark):
    rows = [row(1, 0, 0, coc="cc1", value="5"), row(2, 0, 5, coc="cc2", value="7")]
    cur = U.current_values(spark.createDataFrame(rows, SCHEMA), key=U.THREE_KEY, keep=U.VALUE_COLUMNS)
    got = [(r["categoryOptionCombo"], r["value"]) for r in cur.collect()]
    assert got == [("cc1", "7")]


def test_five_column_key_keeps_both_cells(spark):
    rows = [row(1, 0, 0, coc="cc1", value="5"), row(2, 0, 5, coc="cc2", value="7")]
    cur = U.current_values(spark.createDataFrame(rows, SCHEMA), keep=U.VALUE_COLUMNS)
    assert sorted((r["categoryOptionCombo"], r["value"]) for r in cur.collect()) == [("cc1", "5"), ("cc2", "7")]


def test_null_measured_fields_overwrite(spark):
    rows = [row(1, 0, 0, value="5"), row(2, 0, 5, value=None)]
    cur = U.current_values(spark.createDataFrame(rows, SCHEMA), keep=U.VALUE_COLUMNS)
    assert [r["value"] for r in cur.collect()] == [None]


def test_result_does_not_depend_on_partitioning(spark, small):
    landed = scan_table(spark, small, "data_values")
    a = as_set(U.current_values(landed, keep=U.VALUE_COLUMNS))
    b = as_set(U.current_values(landed.repartition(7, "seq"), keep=U.VALUE_COLUMNS))
    assert a == b


def test_row_ids_are_stable_and_distinct(spark, small):
    landed = scan_table(spark, small, "data_values")
    cur = U.assign_row_ids(U.current_values(landed, keep=("system",) + U.FIVE_KEY))
    ids = cur.select("id").collect()
    keyed = cur.filter(~U.any_null(U.FIVE_KEY))
    assert keyed.select("id").distinct().count() == keyed.count()
    again = U.assign_row_ids(U.current_values(landed.repartition(3), keep=("system",) + U.FIVE_KEY))
    assert sorted(r[0] for r in ids) == sorted(r[0] for r in again.select("id").collect())
    assert all(r[0] is not None for r in ids)
    nulls = spark.createDataFrame([("DATIM", "a", None), ("DATIM", None, "a")], "system string, x string, y string")
    two = nulls.select(U.row_id(("system", "x", "y")).alias("id")).collect()
    assert two[0]["id"] != two[1]["id"]


def test_stored_table_loads_batch_by_batch_like_all_at_once(spark, small, scratch):
    landed = scan_table(spark, small, "data_values").filter(F.col("system") == "KHIS")
    whole = f"{scratch}/whole"
    load_values(spark, landed, whole)
    stepwise = f"{scratch}/stepwise"
    batches = sorted(r[0] for r in landed.select("batch_id").distinct().collect())
    # later deliveries first, then earlier ones: arrival order decides, not load order
    for b in reversed(batches):
        load_values(spark, landed.filter(F.col("batch_id") == b), stepwise)
    cols = ["id", *U.FIVE_KEY, "value", "storedBy", "comment", "followup", "created", "lastUpdated"]
    first = as_set(read_current(spark, whole), cols)
    assert first == as_set(read_current(spark, stepwise), cols)
    # replaying a delivery, or the whole load, changes nothing
    load_values(spark, landed.filter(F.col("batch_id") == batches[0]), whole)
    load_values(spark, landed, whole)
    assert first == as_set(read_current(spark, whole), cols)
    assert first == as_set(compact_table(spark, whole, f"{scratch}/compacted"), cols)


def test_change_summary_counts_add_up(spark, small):
    landed = scan_table(spark, small, "data_values")
    summary = U.change_summary(landed)
    per_batch = {r["batch_id"]: r for r in summary.collect()}
    sizes = {r["batch_id"]: r["count"] for r in landed.groupBy("batch_id").count().collect()}
    for b, n in sizes.items():
        r = per_batch[b]
        assert r["inserted"] + r["updated"] + r["unchanged"] + r["null_key"] == n


def test_values_as_of_after_last_arrival_equals_current(spark, small):
    landed = scan_table(spark, small, "data_values")
    late = dt.datetime(2100, 1, 1, tzinfo=dt.timezone.utc)
    assert as_set(U.values_as_of(landed, F.lit(late), keep=U.VALUE_COLUMNS)) == as_set(
        U.current_values(landed, keep=U.VALUE_COLUMNS)
    )


def test_hot_key_and_large_copy_group_stay_exact(spark):
    import contextlib
    import io

    hot = [row(b, 0, b % 60, value=str(b)) for b in range(1, 301)]
    copies = [row(900, 5, 1, aoc=None, value="3")] * 300
    rest = [row(b, 1, 0, de=f"de{b}", value="1") for b in range(1, 301)]
    landed = spark.createDataFrame(hot + copies + rest, SCHEMA).repartition(6)
    cur = U.current_values(landed, keep=U.VALUE_COLUMNS)
    hot_rows = cur.filter((F.col("dataElement") == "de1") & F.col("attributeOptionCombo").isNotNull()).collect()
    latest = max(hot, key=lambda r: (r[2], r[0], r[1]))
    assert [r["value"] for r in hot_rows] == [latest[10]]
    assert cur.filter(F.col("attributeOptionCombo").isNull()).count() == 300
    assert cur.count() == 1 + 300 + 299
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        cur.explain()
    plan = buf.getvalue()
    assert plan.index("partial_max") > plan.index("Exchange hashpartitioning")
    summary = U.change_summary(landed).filter(F.col("batch_id") == 900).first()
    assert (summary["null_key"], summary["inserted"], summary["unchanged"]) == (300, 0, 0)


def test_reading_one_period_touches_only_its_partition(spark, scratch):
    rows = [row(1, i, 0, pe=p, value=str(i)) for i, p in enumerate(["202401", "202402", "202402", "odd"])]
    load_values(spark, spark.createDataFrame(rows, SCHEMA), f"{scratch}/v")
    one = read_current(spark, f"{scratch}/v").filter("_part = '202402'")
    assert [r.value for r in one.collect()] == ["2"]
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(_part" in plan and "(_part" in plan.split("PartitionFilters")[1][:80]


def test_rows_without_a_key_from_two_answers_of_a_batch_both_stay(spark):
    rows = [row(1, 0, 0, aoc=None, value="1"), row(1, 0, 9, aoc=None, value="2")]
    current = U.current_values(spark.createDataFrame(rows, SCHEMA), with_id=True)
    assert sorted(r.value for r in current.collect()) == ["1", "2"] and current.select("id").distinct().count() == 2

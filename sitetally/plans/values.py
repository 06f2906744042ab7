"""Data-value jobs: current values, stored value tables, masters and checks on landed deliveries."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitetally.functions.timestamps import parse_audit_timestamp
from sitetally.operators import quality
from sitetally.operators import upsert as U
from sitetally.operators.dimensions import enrich_data_values as enrich
from sitetally.operators.master import MASTER_COLUMNS, master_for
from sitetally.plans.common import CURRENT_VALUES_SQL, MASTER_SQL, masters
from sitetally.sinks.tables import (
    PARTITION_COLUMN,
    new_table_path,
    period_partition,
    read_current,
    read_latest,
    replace_table,
    upsert_table,
)
from sitetally.sources.tables import Tables, spread

STORED_VALUE_COLUMNS = (
    "id",
    "dataElement",
    "orgUnit",
    "period",
    "categoryOptionCombo",
    "attributeOptionCombo",
    "value",
    "storedBy",
    "comment",
    "followup",
    "created",
    "lastUpdated",
)
AS_OF = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)
WATERMARK = dt.datetime(2024, 10, 1, tzinfo=dt.timezone.utc)


def _utc(ts: dt.datetime):
    """A UTC instant as a timestamp literal independent of the session time zone."""
    return F.to_timestamp(F.lit(ts.strftime("%Y-%m-%dT%H:%M:%S.%fZ")))


def value_batch(landed: DataFrame, parse_times: bool) -> DataFrame:
    """Landed rows merged to one row per stored id, ready to upsert into a stored value table."""
    merged = U.current_values(landed, with_id=True)
    if parse_times:
        merged = merged.withColumn("created", parse_audit_timestamp("created")).withColumn(
            "lastUpdated", parse_audit_timestamp("lastUpdated")
        )
    return merged.withColumn(PARTITION_COLUMN, period_partition("period"))


def load_values(spark: SparkSession, landed: DataFrame, table: str, parse_times: bool = True) -> None:
    """Upserts landed data values into the stored table at ``table`` (five-column key, arrival order).

    Loading the same rows again changes nothing; a stopped load can simply be run again.
    """
    upsert_table(table, value_batch(landed, parse_times))


def _system_value_load(spark: SparkSession, tables_dir: str, system: str) -> DataFrame:
    landed = spread(Tables(spark, tables_dir).data_values.filter(F.col("system") == system))
    table = new_table_path(spark, f"{system.lower()}_data")
    load_values(spark, landed, table)
    return read_current(spark, table).select(*STORED_VALUE_COLUMNS)


def datim_value_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """DATIM data values loaded into a stored table by upsert; returns the stored table."""
    return _system_value_load(spark, tables_dir, "DATIM")


def khis_value_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """KHIS data values loaded into a stored table by upsert; returns the stored table."""
    return _system_value_load(spark, tables_dir, "KHIS")


def upsert_data_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current data values of both systems (five-column key), written as a merged table and read back."""
    landed = spread(Tables(spark, tables_dir).data_values)
    table = new_table_path(spark, "current_values")
    load_values(spark, landed, table, parse_times=False)
    return read_current(spark, table).select(*U.VALUE_COLUMNS)


def upsert_data_values_three_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current data values keyed by element, org unit and period only; combos fixed by the first arrival."""
    landed = spread(Tables(spark, tables_dir).data_values)
    merged = U.current_values(landed, key=U.THREE_KEY, keep=U.VALUE_COLUMNS)
    table = new_table_path(spark, "current_values_three_key")
    replace_table(merged.withColumn(PARTITION_COLUMN, period_partition("period")), table, (PARTITION_COLUMN,))
    return read_latest(spark, table).select(*U.VALUE_COLUMNS)


def values_as_of(spark: SparkSession, tables_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Current data values as they stood at ``as_of`` (rows fetched at or before it)."""
    landed = spread(Tables(spark, tables_dir).data_values)
    return U.values_as_of(landed, _utc(as_of), keep=U.VALUE_COLUMNS)


def data_value_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each data value, with the time span in which it was current."""
    return U.value_history(Tables(spark, tables_dir).data_values)


def assign_row_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current values with a deterministic id of their system and five-column key."""
    current = U.current_values(spread(Tables(spark, tables_dir).data_values), keep=("system",) + U.FIVE_KEY)
    return U.assign_row_ids(current)


def incremental_changed_values(spark: SparkSession, tables_dir: str, watermark: dt.datetime = WATERMARK) -> DataFrame:
    """Current values whose parsed lastUpdated is strictly after the watermark."""
    current = U.current_values(spread(Tables(spark, tables_dir).data_values), keep=U.VALUE_COLUMNS)
    parsed = current.withColumn("lastUpdated", parse_audit_timestamp("lastUpdated"))
    return parsed.filter(F.col("lastUpdated") > _utc(watermark)).select(
        "system", *U.FIVE_KEY, "value", "lastUpdated"
    )


def upsert_change_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivery batch: rows inserting new keys, updating, changing nothing, or with a NULL key."""
    return U.change_summary(spread(Tables(spark, tables_dir).data_values))


def parse_audit_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """created and lastUpdated of every landed row as UTC instants."""
    return Tables(spark, tables_dir).data_values.select(
        "batch_id",
        "seq",
        parse_audit_timestamp("created").alias("created"),
        parse_audit_timestamp("lastUpdated").alias("lastUpdated"),
    )


def enrich_data_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed data value with element, option-combo and org-unit names (orphans keep NULLs)."""
    t = Tables(spark, tables_dir)
    out = enrich(t.data_values, t.data_elements, t.option_combos, t.org_units)
    return out.select(
        "batch_id",
        "seq",
        "system",
        "dataElement",
        "dataElementName",
        "categoryOptionCombo",
        "categoryOptionComboName",
        "orgUnit",
        "orgUnitName",
        "orgUnitCode",
        "period",
        "value",
        "created",
        "lastUpdated",
    )


def _master_build(spark: SparkSession, tables_dir: str, system: str, table: str | None) -> DataFrame:
    master = master_for(masters(spark, tables_dir, (system,)), system)
    path = table or new_table_path(spark, f"{system.lower()}_master")
    replace_table(master.withColumn(PARTITION_COLUMN, period_partition("period")), path, (PARTITION_COLUMN,))
    return read_latest(spark, path).select(*MASTER_COLUMNS[system])


def datim_master_build(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """The DATIM master table, replaced whole, partitioned by period, and read back."""
    return _master_build(spark, tables_dir, "DATIM", table)


def khis_master_build(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """The KHIS master table, replaced whole, partitioned by period, and read back."""
    return _master_build(spark, tables_dir, "KHIS", table)


def orphan_data_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dimension ids used by data values but unknown to their system's dimension tables."""
    t = Tables(spark, tables_dir)
    return quality.orphan_ids(
        t.data_values,
        {"dataElement": t.data_elements, "categoryOptionCombo": t.option_combos, "orgUnit": t.org_units},
    )


def duplicate_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivery batches holding exact repeated rows."""
    return quality.duplicate_deliveries(Tables(spark, tables_dir).data_values).select(
        "batch_id", "system", "rows", "distinct_rows", "repeats"
    )


def late_value_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many days after their period's end data values arrive, per system and period."""
    return quality.late_values(Tables(spark, tables_dir).data_values)


def fiscal_quarter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Master-table quarter of every distinct landed period."""
    from sitetally.functions.periods import fixed_fiscal_quarter

    periods = Tables(spark, tables_dir).data_values.select("period").distinct()
    return periods.select("period", fixed_fiscal_quarter("period").alias("quarter"))


# Reference SQL (DuckDB) of the data-value queries whose output is fixed, over the landed tables.

_KEY_NULL = (
    "(dataElement IS NULL OR orgUnit IS NULL OR period IS NULL "
    "OR categoryOptionCombo IS NULL OR attributeOptionCombo IS NULL)"
)
_VALUE_COLS = (
    "system, dataElement, orgUnit, period, categoryOptionCombo, attributeOptionCombo, "
    "value, storedBy, comment, followup, created, lastUpdated"
)

UPSERT_DATA_VALUES_SQL = f"WITH {CURRENT_VALUES_SQL} SELECT {_VALUE_COLS} FROM current_values"

VALUES_AS_OF_SQL = f"""WITH dv AS (SELECT * FROM data_values WHERE fetched_at <= TIMESTAMPTZ '2024-07-01 00:00:00+00'),
cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY system, dataElement, orgUnit, period, categoryOptionCombo, attributeOptionCombo
      ORDER BY fetched_at DESC, batch_id DESC, seq DESC) AS rn
    FROM dv WHERE NOT {_KEY_NULL})
  WHERE rn = 1
  UNION ALL SELECT * FROM dv WHERE {_KEY_NULL})
SELECT {_VALUE_COLS} FROM cur"""

UPSERT_DATA_VALUES_THREE_KEY_SQL = f"""WITH keyed AS (
  SELECT *,
    first_value(categoryOptionCombo) OVER w_first AS first_coc,
    first_value(attributeOptionCombo) OVER w_first AS first_aoc,
    row_number() OVER (PARTITION BY system, dataElement, orgUnit, period
                       ORDER BY fetched_at DESC, batch_id DESC, seq DESC) AS rn
  FROM data_values
  WHERE dataElement IS NOT NULL AND orgUnit IS NOT NULL AND period IS NOT NULL
  WINDOW w_first AS (PARTITION BY system, dataElement, orgUnit, period ORDER BY fetched_at, batch_id, seq
                     ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING))
SELECT system, dataElement, orgUnit, period, first_coc AS categoryOptionCombo, first_aoc AS attributeOptionCombo,
  value, storedBy, comment, followup, created, lastUpdated
FROM keyed WHERE rn = 1
UNION ALL
SELECT {_VALUE_COLS} FROM data_values WHERE dataElement IS NULL OR orgUnit IS NULL OR period IS NULL"""

# Audit timestamp text as a UTC instant, mirroring the accepted ISO forms.
_TS = r"""(CASE
  WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
    THEN TRY_CAST({c} || 'T00:00:00Z' AS TIMESTAMPTZ)
  WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\.[0-9]{{1,6}})?(Z|[+-][0-9]{{2}}:?[0-9]{{2}})')
    THEN TRY_CAST({c} AS TIMESTAMPTZ)
  WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\.[0-9]{{1,6}})?')
    THEN TRY_CAST({c} || 'Z' AS TIMESTAMPTZ)
END)"""

PARSE_AUDIT_TIMESTAMPS_SQL = f"""SELECT batch_id, seq, {_TS.format(c='created')} AS created,
  {_TS.format(c='lastUpdated')} AS lastUpdated FROM data_values"""

INCREMENTAL_CHANGED_VALUES_SQL = f"""WITH {CURRENT_VALUES_SQL},
parsed AS (SELECT *, {_TS.format(c='lastUpdated')} AS lu FROM current_values)
SELECT system, dataElement, orgUnit, period, categoryOptionCombo, attributeOptionCombo, value, lu AS lastUpdated
FROM parsed WHERE lu > TIMESTAMPTZ '2024-10-01 00:00:00+00'"""

ENRICH_DATA_VALUES_SQL = """SELECT v.batch_id, v.seq, v.system, v.dataElement, e.name AS dataElementName,
  v.categoryOptionCombo, c.name AS categoryOptionComboName, v.orgUnit, o.name AS orgUnitName, o.code AS orgUnitCode,
  v.period, v.value, v.created, v.lastUpdated
FROM data_values v
LEFT JOIN data_elements e ON e.system = v.system AND e.id = v.dataElement
LEFT JOIN option_combos c ON c.system = v.system AND c.id = v.categoryOptionCombo
LEFT JOIN org_units o ON o.system = v.system AND o.id = v.orgUnit"""

ORPHAN_DATA_VALUES_SQL = """WITH used AS (
  SELECT system, 'dataElement' AS dimension, dataElement AS id FROM data_values
  UNION ALL SELECT system, 'categoryOptionCombo', categoryOptionCombo FROM data_values
  UNION ALL SELECT system, 'orgUnit', orgUnit FROM data_values),
known AS (
  SELECT system, 'dataElement' AS dimension, id FROM data_elements
  UNION ALL SELECT system, 'categoryOptionCombo', id FROM option_combos
  UNION ALL SELECT system, 'orgUnit', id FROM org_units)
SELECT u.system, u.dimension, u.id, count(*) AS rows
FROM used u WHERE u.id IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM known k WHERE k.system = u.system AND k.dimension = u.dimension AND k.id = u.id)
GROUP BY u.system, u.dimension, u.id"""

DUPLICATE_DELIVERIES_SQL = """WITH d AS (SELECT DISTINCT * FROM data_values),
per AS (
  SELECT b.batch_id, b.system, b.rows, coalesce(d.n, 0) AS distinct_rows
  FROM (SELECT batch_id, system, count(*) AS rows FROM data_values GROUP BY batch_id, system) b
  LEFT JOIN (SELECT batch_id, system, count(*) AS n FROM d GROUP BY batch_id, system) d
    ON d.batch_id = b.batch_id AND d.system = b.system)
SELECT batch_id, system, rows, distinct_rows, rows - distinct_rows AS repeats FROM per WHERE rows > distinct_rows"""

UPSERT_CHANGE_SUMMARY_SQL = f"""WITH ordered AS (
  SELECT batch_id, system, {_KEY_NULL} AS null_key,
    row_number() OVER w AS rn,
    (value IS NOT DISTINCT FROM lag(value) OVER w) AND (storedBy IS NOT DISTINCT FROM lag(storedBy) OVER w)
      AND (comment IS NOT DISTINCT FROM lag(comment) OVER w) AND (followup IS NOT DISTINCT FROM lag(followup) OVER w)
      AND (created IS NOT DISTINCT FROM lag(created) OVER w)
      AND (lastUpdated IS NOT DISTINCT FROM lag(lastUpdated) OVER w) AS same
  FROM data_values
  WINDOW w AS (PARTITION BY system, dataElement, orgUnit, period, categoryOptionCombo, attributeOptionCombo
               ORDER BY fetched_at, batch_id, seq)),
tagged AS (
  SELECT batch_id, system,
    CASE WHEN null_key THEN 'null_key' WHEN rn = 1 THEN 'inserted' WHEN same THEN 'unchanged' ELSE 'updated' END AS change
  FROM ordered)
SELECT batch_id, system,
  count(*) FILTER (WHERE change = 'inserted') AS inserted,
  count(*) FILTER (WHERE change = 'updated') AS updated,
  count(*) FILTER (WHERE change = 'unchanged') AS unchanged,
  count(*) FILTER (WHERE change = 'null_key') AS null_key
FROM tagged GROUP BY batch_id, system"""

LATE_VALUE_REPORT_SQL = """WITH ends AS (
  SELECT system, period, fetched_at,
    CASE WHEN regexp_full_match(period, '[0-9]{4}(0[1-9]|1[0-2])')
           THEN make_date(CAST(substr(period, 1, 4) AS INT), CAST(substr(period, 5, 2) AS INT), 1) + INTERVAL 1 MONTH
         WHEN regexp_full_match(period, '[0-9]{4}Q[1-4]')
           THEN make_date(CAST(substr(period, 1, 4) AS INT), (CAST(substr(period, 6, 1) AS INT) - 1) * 3 + 1, 1) + INTERVAL 3 MONTH
    END AS period_end
  FROM data_values),
lags AS (
  SELECT system, period,
    CAST(floor((epoch_us(fetched_at) - epoch_us(CAST(period_end AS TIMESTAMP))) / 86400000000.0) AS BIGINT) AS lag_days
  FROM ends WHERE period_end IS NOT NULL)
SELECT system, period, count(*) AS rows, count(*) FILTER (WHERE lag_days > 90) AS late_rows, max(lag_days) AS max_lag_days
FROM lags GROUP BY system, period"""

FISCAL_QUARTER_SQL = """SELECT period,
  CASE period WHEN '2023Q4' THEN '2024Q1' WHEN '2024Q1' THEN '2024Q2'
              WHEN '2024Q2' THEN '2024Q3' WHEN '2024Q3' THEN '2024Q4' ELSE 'N/A' END AS quarter
FROM (SELECT DISTINCT period FROM data_values)"""

# Rows of the stored value tables and masters without their surrogate ids, whose form is open.

_STORED_VALUES = f"""WITH {CURRENT_VALUES_SQL}
SELECT dataElement, orgUnit, period, categoryOptionCombo, attributeOptionCombo, value, storedBy, comment, followup,
  {_TS.format(c='created')} AS created, {_TS.format(c='lastUpdated')} AS lastUpdated
FROM current_values WHERE system = '{{system}}'"""
KHIS_STORED_VALUES_SQL = _STORED_VALUES.replace("{system}", "KHIS")
DATIM_STORED_VALUES_SQL = _STORED_VALUES.replace("{system}", "DATIM")

_MASTER_ROWS = f"""WITH {CURRENT_VALUES_SQL}, {MASTER_SQL}
SELECT categoryOptionComboId, categoryOptionComboName, age_group, sex, hiv_status, dataElementId, dataElementName,
  program_area, service_del, numerdom, disaggregation, modality, siteCode, orgUnitId, orgUnitName, period, quarter,
  value, attributeOptionCombo
FROM master WHERE system = '{{system}}'"""
KHIS_MASTER_ROWS_SQL = _MASTER_ROWS.replace("{system}", "KHIS")
DATIM_MASTER_ROWS_SQL = _MASTER_ROWS.replace("{system}", "DATIM")

DATA_VALUE_HISTORY_SQL = f"""SELECT system, dataElement, orgUnit, period, categoryOptionCombo, attributeOptionCombo,
  CAST(row_number() OVER k AS INT) AS version, value, fetched_at AS valid_from, lead(fetched_at) OVER k AS valid_to
FROM (
  SELECT *, row_number() OVER k > 1 AND value IS NOT DISTINCT FROM lag(value) OVER k AS same
  FROM data_values WHERE NOT {_KEY_NULL}
  WINDOW k AS (PARTITION BY system, dataElement, orgUnit, period, categoryOptionCombo, attributeOptionCombo ORDER BY fetched_at, batch_id, seq))
WHERE NOT same
WINDOW k AS (PARTITION BY system, dataElement, orgUnit, period, categoryOptionCombo, attributeOptionCombo ORDER BY fetched_at, batch_id, seq)"""

"""Jobs over the history of data values: facts against the values of their time, and versions during runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sitetally.operators import history
from sitetally.operators.upsert import value_history
from sitetally.plans.common import NUMERIC_PREFIX_SQL
from sitetally.plans.values import DATA_VALUE_HISTORY_SQL
from sitetally.sources.tables import Tables, spread


def fact_value_asof(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stored analytics fact with the KHIS data value when it was stored, and with today's."""
    t = Tables(spark, tables_dir)
    return history.values_when_stored(t.analytics_facts, spread(t.data_values))


def versions_during_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each analytics request, the versions of the data values it covers that were in force during its run."""
    t = Tables(spark, tables_dir)
    return history.versions_during_runs(t.analytics_responses, value_history(spread(t.data_values)), t.org_unit_tree)


# Reference SQL (DuckDB), over the landed tables: every pair is looked at.

_NUMBER = NUMERIC_PREFIX_SQL.format(v="value")
_HAS_KEY = "categoryOptionCombo IS NOT NULL AND attributeOptionCombo IS NOT NULL"

FACT_VALUE_ASOF_SQL = f"""WITH seen AS (
  SELECT f.id AS fact, v.* EXCLUDE (value), {_NUMBER.replace("value", "v.value")} AS number, v.fetched_at <= f.created_at AS early
  FROM analytics_facts f JOIN data_values v ON v.system = 'KHIS' AND v.orgUnit = f.orgUnitID AND v.dataElement = f.dx_value AND v.period = f.period),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY fact, early, categoryOptionCombo, attributeOptionCombo ORDER BY fetched_at DESC, batch_id DESC, seq DESC) AS n_early,
    row_number() OVER (PARTITION BY fact, categoryOptionCombo, attributeOptionCombo ORDER BY fetched_at DESC, batch_id DESC, seq DESC) AS n_all
  FROM seen)
SELECT f.id, orgUnitID, dx_value, f.period, created_at, f.value,
  CAST(sum(number) FILTER (WHERE early AND (n_early = 1 OR NOT ({_HAS_KEY}))) AS DECIMAL(38,6)) AS value_then,
  CAST(sum(number) FILTER (WHERE n_all = 1 OR NOT ({_HAS_KEY})) AS DECIMAL(38,6)) AS value_now,
  max(fetched_at) FILTER (WHERE early) AS delivered_at
FROM analytics_facts f LEFT JOIN ranked r ON r.fact = f.id GROUP BY ALL"""

VERSIONS_DURING_RUNS_SQL = f"""WITH RECURSIVE versions AS ({DATA_VALUE_HISTORY_SQL}),
way AS (
  SELECT id AS facility, parent_id AS area, [id] AS passed FROM org_unit_tree WHERE level = 5 AND system = 'KHIS'
  UNION ALL
  SELECT w.facility, t.parent_id, list_append(w.passed, t.id)
  FROM way w JOIN org_unit_tree t ON t.system = 'KHIS' AND t.id = w.area WHERE NOT list_contains(w.passed, t.id)),
inside AS (SELECT DISTINCT facility, area FROM way JOIN org_unit_tree t ON t.id = area AND t.system = 'KHIS' WHERE NOT list_contains(passed, area)),
covered AS (SELECT DISTINCT request_id, period, ou_root, start_date, end_date, unnest(string_split(dx, ';')) AS dataElement FROM analytics_responses)
SELECT request_id, v.* EXCLUDE (system)
FROM covered c JOIN versions v ON v.dataElement = c.dataElement AND v.period = c.period AND v.system = 'KHIS'
JOIN inside i ON i.facility = v.orgUnit AND i.area = c.ou_root
WHERE c.start_date <= c.end_date AND v.valid_from < (c.end_date + 1)::TIMESTAMP AT TIME ZONE 'UTC'
  AND (v.valid_to IS NULL OR (v.valid_to > c.start_date::TIMESTAMP AT TIME ZONE 'UTC' AND v.valid_to > v.valid_from))"""

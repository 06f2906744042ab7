"""NDW jobs: the typed fact table, its parts, totals, positivity, gaps and name matching."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sitetally import rules as R
from sitetally.operators import indicators as ind
from sitetally.operators import ndw as N
from sitetally.operators import site_names
from sitetally.operators.quality import missing_months
from sitetally.plans.common import NDW_ROWS_SQL, ndw_fact_rows
from sitetally.sinks.tables import new_table_path, read_latest, replace_table, work_root
from sitetally.sources import ndw as S
from sitetally.sources.tables import Tables


def ndw_extract_load(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """Typed NDW fact table from landed extract items, replaced whole, and read back."""
    path = table or new_table_path(spark, "ndw_data")
    replace_table(ndw_fact_rows(spark, tables_dir), path)
    return read_latest(spark, path).select(*S.NDW_COLUMNS)


def read_indicator_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed NDW site rows with the request they came from."""
    return ndw_fact_rows(spark, tables_dir, keep_request=True)


def clean_text_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Facility code, name and county of each item, stripped; non-string JSON values are NULL."""
    return S.clean_text_fields(Tables(spark, tables_dir).ndw_items)


def split_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Year and month texts of each item's period."""
    return S.period_fields(Tables(spark, tables_dir).ndw_items)


def ndw_detail_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NDW rows behind the two NDW indicator rules, all columns, unlabelled."""
    rules = R.rules_for("NDW")
    rows = ndw_fact_rows(spark, tables_dir, [c.values[0] for r in rules for c in r.conditions])
    tagged = ind.tag_rows(rows, rules)
    return tagged.select(*S.NDW_COLUMNS)


def ndw_indicator_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Totals of all NDW indicators per site and month."""
    return N.indicator_totals(ndw_fact_rows(spark, tables_dir))


def ndw_hts_positivity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NDW test positivity per site and month."""
    rows = ndw_fact_rows(spark, tables_dir, ["HTSTSTPOS", "HTSTST"])
    return N.hts_positivity(N.indicator_totals(rows)).select(
        "siteCode", "ReportMonth_Year", "positives", "tested", "positivity"
    )


def ndw_missing_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Months an NDW site skips for an indicator between its first and last report."""
    return missing_months(ndw_fact_rows(spark, tables_dir))


def ndw_site_name_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NDW items lacking a usable facility code, matched to KHIS org units by name and county."""
    work_root(spark)
    t = Tables(spark, tables_dir)
    return N.site_name_match(ndw_fact_rows(spark, tables_dir), t.org_units, t.org_unit_tree)


def similar_site_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Facility names of the NDW stock with the KHIS org units of their county that are spelt alike."""
    t = Tables(spark, tables_dir)
    return site_names.similar_site_names(S.ndw_rows(t.ndw_stock), t.org_units, t.org_unit_tree)


# Reference SQL (DuckDB) of the NDW queries, over the landed tables.

_NDW_COLS = "siteCode, facilityName, countyName, ReportMonth_Year, month, year, value, program, indicatorName"

NDW_EXTRACT_LOAD_SQL = f"WITH {NDW_ROWS_SQL} SELECT {_NDW_COLS} FROM ndw_rows"

READ_INDICATOR_EXTRACT_SQL = f"WITH {NDW_ROWS_SQL} SELECT request_id, {_NDW_COLS} FROM ndw_rows"

CLEAN_TEXT_FIELDS_SQL = f"""WITH {NDW_ROWS_SQL}
SELECT request_id, siteCode AS FacilityCode, facilityName AS FacilityName, countyName AS County FROM ndw_rows"""

SPLIT_PERIOD_SQL = f"""WITH {NDW_ROWS_SQL}
SELECT request_id, ReportMonth_Year AS period, year, month FROM ndw_rows"""

NDW_DETAIL_EXTRACT_SQL = f"""WITH {NDW_ROWS_SQL}
SELECT {_NDW_COLS} FROM ndw_rows WHERE indicatorName = 'HTSTSTPOS' AND ReportMonth_Year IN ('202404', '202405', '202406')
UNION ALL
SELECT {_NDW_COLS} FROM ndw_rows WHERE indicatorName = 'TXCURR' AND ReportMonth_Year = '202406'"""

_TOTALS = """totals AS (
  SELECT indicatorName, siteCode, ReportMonth_Year, sum(value) AS value, count(*) AS items,
    count(*) FILTER (WHERE value IS NULL) AS null_values
  FROM ndw_rows GROUP BY indicatorName, siteCode, ReportMonth_Year)"""

NDW_INDICATOR_TOTALS_SQL = f"WITH {NDW_ROWS_SQL}, {_TOTALS} SELECT * FROM totals"

NDW_HTS_POSITIVITY_SQL = f"""WITH {NDW_ROWS_SQL}, {_TOTALS},
wide AS (
  SELECT siteCode, ReportMonth_Year,
    sum(CASE WHEN indicatorName = 'HTSTSTPOS' THEN value END) AS positives,
    sum(CASE WHEN indicatorName = 'HTSTST' THEN value END) AS tested
  FROM totals WHERE siteCode IS NOT NULL AND indicatorName IN ('HTSTSTPOS', 'HTSTST')
  GROUP BY siteCode, ReportMonth_Year)
SELECT siteCode, ReportMonth_Year, CAST(positives AS BIGINT) AS positives, CAST(tested AS BIGINT) AS tested,
  CASE WHEN tested <> 0 THEN CAST(positives AS DOUBLE) / tested * 100 END AS positivity
FROM wide"""

NDW_MISSING_MONTHS_SQL = f"""WITH {NDW_ROWS_SQL},
reported AS (
  SELECT DISTINCT indicatorName, siteCode, ReportMonth_Year AS month FROM ndw_rows
  WHERE siteCode IS NOT NULL AND regexp_full_match(ReportMonth_Year, '[0-9]{{4}}(0[1-9]|1[0-2])')),
spans AS (
  SELECT indicatorName, siteCode,
    make_date(CAST(substr(min(month), 1, 4) AS INT), CAST(substr(min(month), 5, 2) AS INT), 1) AS first_m,
    make_date(CAST(substr(max(month), 1, 4) AS INT), CAST(substr(max(month), 5, 2) AS INT), 1) AS last_m
  FROM reported GROUP BY indicatorName, siteCode),
inner_months AS (
  SELECT indicatorName, siteCode, strftime(unnest(generate_series(first_m, last_m, INTERVAL 1 MONTH)), '%Y%m') AS month
  FROM spans)
SELECT i.indicatorName, i.siteCode, list(i.month ORDER BY i.month) AS missing
FROM inner_months i
WHERE NOT EXISTS (SELECT 1 FROM reported r WHERE r.indicatorName = i.indicatorName AND r.siteCode = i.siteCode AND r.month = i.month)
GROUP BY i.indicatorName, i.siteCode"""

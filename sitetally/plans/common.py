"""Shared building blocks of the end-to-end jobs: current values, masters and NDW rows from raw tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitetally.operators.master import ELEMENT_FIELDS, build_master, master_for, relevant_values
from sitetally.operators.upsert import FIVE_KEY, current_values
from sitetally.sources.ndw import ndw_rows
from sitetally.sources.tables import Tables, spread

MASTER_INPUT = ("system",) + FIVE_KEY + ("value", "batch_id", "seq")


def _fetched(rows: DataFrame, until: Column | None) -> DataFrame:
    return rows if until is None else rows.filter(F.col("fetched_at") <= until)


def masters(
    spark: SparkSession,
    tables_dir: str,
    systems: Sequence[str] = ("KHIS", "DATIM"),
    wanted: Sequence[tuple[Column, Column | None]] = (),
    until: Column | None = None,
) -> DataFrame:
    """Decoded master rows of the given systems from landed data values, in one scan and one merge.

    ``wanted`` (element and period predicates) drops values that nobody reads before the merge, and
    ``until`` those that were fetched later.
    """
    t = Tables(spark, tables_dir)
    landed = _fetched(spread(t.data_values), until).filter(F.col("system").isin(list(systems)))
    if wanted:
        landed = relevant_values(landed, t.data_elements.filter(F.col("system").isin(list(systems))), wanted)
    current = current_values(landed, keep=MASTER_INPUT, with_id=True)
    return build_master(current, t.data_elements, t.option_combos, t.org_units)


def system_master(spark: SparkSession, tables_dir: str, system: str) -> DataFrame:
    return master_for(masters(spark, tables_dir, (system,)), system)


def ndw_fact_rows(spark: SparkSession, tables_dir: str, indicators: Sequence[str] | None = None, keep_request: bool = False, until: Column | None = None) -> DataFrame:
    """Typed NDW rows; ``indicators`` restricts the requests read (pushed to the scan), ``until`` when they were fetched."""
    items = _fetched(Tables(spark, tables_dir).ndw_items, until)
    if indicators is not None:
        items = items.filter(F.col("indicator").isin(list(indicators)))
    return ndw_rows(items, ("request_id",) if keep_request else ())


def rule_inputs(spark: SparkSession, tables_dir: str, rules: Sequence, until: Column | None = None) -> tuple[DataFrame | None, DataFrame | None]:
    """Row tables the rules read: the combined KHIS/DATIM master and the NDW rows, or None when unused.

    With ``until`` they are as they stood at that moment.

    KHIS and DATIM come from one scan of the data values and one merge, restricted before the merge
    to the elements and periods some rule can match; NDW requests are restricted to the indicators the rules name.
    """
    from sitetally.operators.indicators import wanted_values

    systems = [s for s in ("KHIS", "DATIM") if any(r.source == s for r in rules)]
    master = None
    if systems:
        master = masters(spark, tables_dir, systems, wanted_values(rules, ELEMENT_FIELDS), until)
    ndw = None
    if any(r.source == "NDW" for r in rules):
        named = {
            c.values[0]
            for r in rules
            if r.source == "NDW"
            for c in r.conditions
            if c.field == "indicatorName" and c.op == "eq" and not c.ignore_case
        }
        every_rule_named = all(
            any(c.field == "indicatorName" and c.op == "eq" and not c.ignore_case for c in r.conditions)
            for r in rules
            if r.source == "NDW"
        )
        ndw = ndw_fact_rows(spark, tables_dir, sorted(named) if every_rule_named else None, until=until)
    return master, ndw


def tagged_rule_rows(spark: SparkSession, tables_dir: str, rules: Sequence) -> DataFrame:
    """Long rows (source, indicator, siteCode, siteName, value, quarter) of every rule match, unsummed."""
    from sitetally.operators.indicators import tagged_long, union_all

    master, ndw = rule_inputs(spark, tables_dir, rules)
    master_rules = [r for r in rules if r.source in ("KHIS", "DATIM")]
    ndw_rules = [r for r in rules if r.source == "NDW"]
    return union_all(
        [
            tagged_long(master, master_rules, system_col="system") if master is not None else None,
            tagged_long(ndw, ndw_rules) if ndw is not None else None,
        ]
    )


# Reference SQL (DuckDB dialect) of the shared building blocks, over the landed tables registered as
# views under their own names. Query reference SQL is assembled from these fragments.

CURRENT_VALUES_SQL = """
current_values AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY system, dataElement, orgUnit, period, categoryOptionCombo, attributeOptionCombo
      ORDER BY fetched_at DESC, batch_id DESC, seq DESC) AS rn
    FROM data_values
    WHERE dataElement IS NOT NULL AND orgUnit IS NOT NULL AND period IS NOT NULL
      AND categoryOptionCombo IS NOT NULL AND attributeOptionCombo IS NOT NULL)
  WHERE rn = 1
  UNION ALL
  SELECT * FROM data_values
  WHERE dataElement IS NULL OR orgUnit IS NULL OR period IS NULL
     OR categoryOptionCombo IS NULL OR attributeOptionCombo IS NULL
)"""

MASTER_SQL = """
master AS (
  SELECT v.system,
    v.categoryOptionCombo AS categoryOptionComboId,
    c.name AS categoryOptionComboName,
    split_part(c.name, ',', 1) AS age_group,
    string_split(c.name, ',')[least(2, len(string_split(c.name, ',')))] AS sex,
    string_split(c.name, ',')[-1] AS hiv_status,
    v.dataElement AS dataElementId,
    e.name AS dataElementName,
    split_part(e.name, '(', 1) AS program_area,
    string_split(e.name, ',')[least(2, len(string_split(e.name, ',')))] AS service_del,
    CASE WHEN v.system = 'KHIS' THEN string_split(e.name, ' ')[-1]
         ELSE split_part(string_split(e.name, '(')[-1], ',', 1) END AS numerdom,
    trim(string_split(e.name, ',')[least(3, len(string_split(e.name, ',')))]) AS disaggregation,
    CASE WHEN lower(string_split(e.name, ':')[-1]) LIKE '%received results%'
         THEN trim(split_part(trim(string_split(e.name, ',')[least(3, len(string_split(e.name, ',')))]), '/', 1))
    END AS modality,
    trim(replace(o.code, 'Keipsl', '')) AS siteCode,
    v.orgUnit AS orgUnitId,
    o.name AS orgUnitName,
    v.period,
    CASE v.period WHEN '2023Q4' THEN '2024Q1' WHEN '2024Q1' THEN '2024Q2'
                  WHEN '2024Q2' THEN '2024Q3' WHEN '2024Q3' THEN '2024Q4' ELSE 'N/A' END AS quarter,
    v.value,
    v.attributeOptionCombo
  FROM current_values v
  LEFT JOIN option_combos c ON c.system = v.system AND c.id = v.categoryOptionCombo
  LEFT JOIN data_elements e ON e.system = v.system AND e.id = v.dataElement
  LEFT JOIN org_units o ON o.system = v.system AND o.id = v.orgUnit
)"""

NDW_ROWS_SQL = r"""
ndw_json AS (
  SELECT * FROM (
    SELECT request_id, indicator, CAST(item AS JSON) AS j
    FROM ndw_items WHERE json_valid(item))
  WHERE json_type(j) = 'OBJECT'
),
ndw_rows AS (
  SELECT request_id,
    CASE WHEN json_type(j, '$.FacilityCode') = 'VARCHAR'
         THEN regexp_replace(json_extract_string(j, '$.FacilityCode'), '^\s+|\s+$', '', 'g') END AS siteCode,
    CASE WHEN json_type(j, '$.FacilityName') = 'VARCHAR'
         THEN regexp_replace(json_extract_string(j, '$.FacilityName'), '^\s+|\s+$', '', 'g') END AS facilityName,
    CASE WHEN json_type(j, '$.County') = 'VARCHAR'
         THEN regexp_replace(json_extract_string(j, '$.County'), '^\s+|\s+$', '', 'g') END AS countyName,
    json_extract_string(j, '$.period') AS ReportMonth_Year,
    CASE WHEN length(json_extract_string(j, '$.period')) > 0 THEN substr(json_extract_string(j, '$.period'), 5, 2) END AS month,
    CASE WHEN length(json_extract_string(j, '$.period')) > 0 THEN substr(json_extract_string(j, '$.period'), 1, 4) END AS year,
    CASE WHEN json_type(j, '$.indicator_value') IN ('UBIGINT', 'BIGINT')
           THEN TRY_CAST(json_extract_string(j, '$.indicator_value') AS BIGINT)
         WHEN json_type(j, '$.indicator_value') = 'DOUBLE'
              AND CAST(json_extract_string(j, '$.indicator_value') AS DOUBLE)
                  = floor(CAST(json_extract_string(j, '$.indicator_value') AS DOUBLE))
           THEN TRY_CAST(CAST(json_extract_string(j, '$.indicator_value') AS DOUBLE) AS BIGINT)
         WHEN json_type(j, '$.indicator_value') = 'VARCHAR'
              AND regexp_full_match(json_extract_string(j, '$.indicator_value'), '[0-9]+')
           THEN TRY_CAST(json_extract_string(j, '$.indicator_value') AS BIGINT)
    END AS value,
    CAST(NULL AS VARCHAR) AS program,
    indicator AS indicatorName
  FROM ndw_json
)"""

# Count text summed by its numeric prefix; no prefix counts 0 and NULL stays NULL.
NUMERIC_PREFIX_SQL = r"""(CASE WHEN {v} IS NULL THEN NULL ELSE coalesce(TRY_CAST(nullif(regexp_extract({v}, '^\s*(-?[0-9]+(\.[0-9]+)?)', 1), '') AS DECIMAL(38,6)), 0) END)"""

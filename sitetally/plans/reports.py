"""Indicator and concordance jobs: each takes a Spark session and the folder of landed tables.

The flagship job, ``concordance_report``, answers how closely KHIS, DATIM and NDW agree per
indicator and site. Its plan reads data values once (both systems), merges them to current values
after dropping elements no rule can match, joins pre-decoded dimensions, tags all nine rules in one
pass, and pivots straight from the tagged rows: one shuffle for the merge, one for the pivot.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitetally import rules as R
from sitetally.functions.periods import general_fiscal_quarter
from sitetally.operators import indicators as ind
from sitetally.plans.common import (
    CURRENT_VALUES_SQL,
    MASTER_SQL,
    NDW_ROWS_SQL,
    NUMERIC_PREFIX_SQL,
    rule_inputs,
    tagged_rule_rows,
)
from sitetally.sinks.tables import new_table_path, write_csv_report
from sitetally.sources.tables import Tables

REPORT_COLUMNS = (
    "indicator",
    "siteCode",
    "DATIM",
    "KHIS",
    "NDW",
    "concordance_KHIS_to_DATIM",
    "concordance_KHIS_to_NDW",
)

QUARTER_KEYS = ("indicator", "siteCode", "fiscal_quarter")
#: When the concordance of the quarters up to ``LAST_PUBLISHED`` was published.
PUBLISHED = dt.datetime(2024, 10, 1, tzinfo=dt.timezone.utc)
LAST_PUBLISHED = "2024Q3"


def indicator_result(spark: SparkSession, tables_dir: str, rule: R.Rule) -> DataFrame:
    """One rule's sums per (siteCode, siteName, quarter)."""
    return ind.indicator_sums(tagged_rule_rows(spark, tables_dir, (rule,)))


def khis_hts_tst_pos(spark: SparkSession, tables_dir: str) -> DataFrame:
    """KHIS positive HIV tests per site and period (form codes HV01-17 to HV01-25)."""
    return indicator_result(spark, tables_dir, R.KHIS_HTS_TST_POS)


def khis_tx_curr(spark: SparkSession, tables_dir: str) -> DataFrame:
    """KHIS patients on treatment per site in June 2024 (HV03-028 to HV03-037)."""
    return indicator_result(spark, tables_dir, R.KHIS_TX_CURR)


def khis_mat_haart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """KHIS mothers on ART per site and period (HV02-16 to HV02-19 and HV02-21)."""
    return indicator_result(spark, tables_dir, R.KHIS_MAT_HAART)


def khis_infant_prophylaxis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """KHIS infants given prophylaxis per site and period (HV02-39 to HV02-41)."""
    return indicator_result(spark, tables_dir, R.KHIS_INFANT_PROPHYLAXIS)


def datim_hts_tst_pos(spark: SparkSession, tables_dir: str) -> DataFrame:
    """DATIM positive HIV tests per site for master quarter 2024Q3."""
    return indicator_result(spark, tables_dir, R.DATIM_HTS_TST_POS)


def datim_tx_curr(spark: SparkSession, tables_dir: str) -> DataFrame:
    """DATIM patients on treatment per site for master quarter 2024Q3, by the TX_CURR element id."""
    return indicator_result(spark, tables_dir, R.DATIM_TX_CURR)


def datim_mat_haart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """DATIM pregnant women on ART per site for master quarter 2024Q3."""
    return indicator_result(spark, tables_dir, R.DATIM_MAT_HAART)


def ndw_hts_tst_pos(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NDW positive tests per site and month, April to June 2024 (a flow)."""
    return indicator_result(spark, tables_dir, R.NDW_HTS_TST_POS)


def ndw_tx_curr(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NDW patients on treatment per site for June 2024 (a stock read at the last month)."""
    return indicator_result(spark, tables_dir, R.NDW_TX_CURR)


def consolidate_indicators(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nine indicator results stacked into one long table."""
    return ind.indicator_sums(tagged_rule_rows(spark, tables_dir, R.DEFAULT_RULES))


def pivot_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per indicator and site, one summed column per source (0.0 where a source has nothing)."""
    return ind.pivot_sources(tagged_rule_rows(spark, tables_dir, R.DEFAULT_RULES))


def concordance_ratios(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The pivoted sums with DATIM and NDW as percentages of KHIS."""
    return ind.concordance(tagged_rule_rows(spark, tables_dir, R.DEFAULT_RULES)).select(*REPORT_COLUMNS)


def build_concordance_report(spark: SparkSession, tables_dir: str, rules=R.DEFAULT_RULES) -> DataFrame:
    """The concordance report as a DataFrame, ordered by indicator and site code."""
    tagged = tagged_rule_rows(spark, tables_dir, rules)
    return ind.concordance(tagged).select(*REPORT_COLUMNS).orderBy("indicator", "siteCode")


def concordance_report(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Writes the concordance report as CSV (header, no index) and returns its rows.

    The report is computed once: checkpointed, written from the checkpoint, and returned from it.
    """
    path = out_path or new_table_path(spark, "concordance_report")
    report = build_concordance_report(spark, tables_dir).checkpoint(eager=True)
    write_csv_report(report, path)
    return report


def concordance_by_fiscal_quarter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Concordance per indicator, site and October-year fiscal quarter over all periods."""
    return _quarterly_concordance(spark, tables_dir)


def _quarterly_concordance(spark: SparkSession, tables_dir: str, until: Column | None = None) -> DataFrame:
    rules = R.without_periods()
    master, ndw = rule_inputs(spark, tables_dir, rules, until)
    rows = ind.union_all(
        [
            ind.fiscal_quarter_rows(master, [r for r in rules if r.source != "NDW"], "period", system_col="system"),
            ind.fiscal_quarter_rows(ndw, [r for r in rules if r.source == "NDW"], "ReportMonth_Year"),
        ]
    )
    return ind.concordance(rows, keys=QUARTER_KEYS).select(*QUARTER_KEYS, *REPORT_COLUMNS[2:])


def concordance_restatements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Concordance figures of finished fiscal quarters that deliveries after their publication changed."""
    published = F.to_timestamp(F.lit(PUBLISHED.isoformat()))
    reports = [_quarterly_concordance(spark, tables_dir, until).filter(F.col("fiscal_quarter") <= LAST_PUBLISHED) for until in (published, None)]
    return ind.restatements(*reports, keys=QUARTER_KEYS)


def concordance_gap_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The few sites behind four fifths of the gap between KHIS and DATIM, per indicator and fiscal quarter."""
    compared = {r.indicator for r in R.DEFAULT_RULES if r.source == "DATIM"}
    return ind.gap_drivers(concordance_by_fiscal_quarter(spark, tables_dir).filter(F.col("indicator").isin(*compared)))


def indicator_subtotals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Indicator totals of each system by county and period, with subtotals and grand totals."""
    counties = ind.county_of_sites(Tables(spark, tables_dir).analytics_facts)
    return ind.indicator_subtotals(consolidate_indicators(spark, tables_dir), counties)


def site_coverage_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Indicator and site pairs that some reporting system with a rule for the indicator never reports."""
    return ind.coverage_gaps(tagged_rule_rows(spark, tables_dir, R.DEFAULT_RULES))


def concordance_by_county(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Concordance rolled up from sites to counties (county as most often named in analytics facts)."""
    wide = ind.pivot_sources(tagged_rule_rows(spark, tables_dir, R.DEFAULT_RULES))
    counties = ind.county_of_sites(Tables(spark, tables_dir).analytics_facts)
    return ind.concordance_by_county(wide, counties).select(
        "indicator", "county", "sites", *REPORT_COLUMNS[2:]
    )


def concordance_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quartiles of KHIS-to-DATIM concordance across sites reporting in both, per indicator."""
    return ind.concordance_quantiles(ind.concordance(tagged_rule_rows(spark, tables_dir, R.DEFAULT_RULES)))


def khis_detail_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """KHIS master rows behind the four KHIS rules, once per matching rule, labelled."""
    return _labelled_master(spark, tables_dir, "KHIS")


def datim_detail_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """DATIM master rows behind the three DATIM rules, once per matching rule, labelled."""
    return _labelled_master(spark, tables_dir, "DATIM")


def _labelled_master(spark: SparkSession, tables_dir: str, system: str) -> DataFrame:
    from sitetally.operators.master import MASTER_COLUMNS

    rules = R.rules_for(system)
    master, _ = rule_inputs(spark, tables_dir, rules)
    tagged = ind.tag_rows(master, rules, system_col="system")
    id_name = "datim_data_id" if system == "DATIM" else "khis_data_id"
    labelled = tagged.withColumn(id_name, F.col("data_id")).withColumn("indicator", F.col("label"))
    cols = [c for c in MASTER_COLUMNS[system] if c != "attributeOptionCombo"]
    if system == "KHIS":
        return labelled.select(id_name, *[c for c in cols if c != id_name], "indicator")
    return labelled.select(*[c for c in cols if c != id_name], "indicator", id_name)


def detail_rows(spark: SparkSession, tables_dir: str, rules=R.DEFAULT_RULES) -> DataFrame:
    """Row-level extract behind every rule: one row per (source row, matching rule)."""
    master, ndw = rule_inputs(spark, tables_dir, rules)
    parts = []
    master_rules = [r for r in rules if r.source != "NDW"]
    if master is not None and master_rules:
        t = ind.tag_rows(master, master_rules, system_col="system")
        parts.append(
            t.select(
                "source",
                F.col("label").alias("indicator"),
                "siteCode",
                F.col("orgUnitName").alias("siteName"),
                "period",
                "value",
                F.col("data_id").alias("row_id"),
            )
        )
    ndw_rules = [r for r in rules if r.source == "NDW"]
    if ndw is not None and ndw_rules:
        from sitetally.operators.upsert import row_id_of

        t = ind.tag_rows(ndw, ndw_rules)
        parts.append(
            t.select(
                "source",
                F.col("label").alias("indicator"),
                "siteCode",
                F.col("facilityName").alias("siteName"),
                F.col("ReportMonth_Year").alias("period"),
                F.col("value").cast("string").alias("value"),
                row_id_of([F.col("indicatorName"), F.col("siteCode"), F.col("ReportMonth_Year"), F.col("facilityName"), F.col("value")]).alias("row_id"),
            )
        )
    return ind.union_all(parts)


def detail_extract_export(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Writes the row-level extract as one CSV dataset per source (each with a header) and returns its rows.

    The rows are computed once: checkpointed, written from the checkpoint, and returned from it.
    """
    from sitetally.sinks.tables import export_by_source

    path = out_path or new_table_path(spark, "detail_extract")
    rows = detail_rows(spark, tables_dir).checkpoint(eager=True)
    export_by_source(rows, path, R.SOURCES)
    return rows.select("source", "indicator", "siteCode", "siteName", "period", "value", "row_id")


def khis_tx_curr_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly KHIS patients on treatment per site with the change from the previous calendar month."""
    from dataclasses import replace

    from sitetally.functions.periods import is_month
    from sitetally.operators.quality import month_over_month

    rule = replace(R.KHIS_TX_CURR, periods=None)
    master, _ = rule_inputs(spark, tables_dir, (rule,))
    tagged = ind.tag_rows(master.filter(is_month("period") & F.col("siteCode").isNotNull()), (rule,), system_col="system")
    monthly = tagged.groupBy("siteCode", "period").agg(
        F.sum(ind.rule_values((rule,))).cast(ind.SUM_TYPE).alias("value")
    )
    return month_over_month(monthly).select(
        "siteCode", "period", "value", F.col("prev_value").cast(ind.SUM_TYPE).alias("prev_value"),
        F.col("change").cast(ind.SUM_TYPE).alias("change"),
    )


# Reference SQL (DuckDB) of the indicator and concordance queries, over the landed tables.


_VALUE = NUMERIC_PREFIX_SQL.format(v="value")
_WITH = f"WITH {CURRENT_VALUES_SQL}, {MASTER_SQL}, {NDW_ROWS_SQL}"

_RULE_SELECTS = {
    "khis_hts_tst_pos": f"""SELECT 'KHIS' AS source, 'HTS_TST_POS' AS indicator, siteCode, orgUnitName AS siteName,
  CAST(sum({_VALUE}) AS DECIMAL(38,6)) AS value, period AS quarter
FROM master WHERE system = 'KHIS' AND lower(numerdom) IN
  ('hv01-17','hv01-18','hv01-19','hv01-20','hv01-21','hv01-22','hv01-23','hv01-24','hv01-25')
GROUP BY siteCode, orgUnitName, period""",
    "khis_tx_curr": f"""SELECT 'KHIS' AS source, 'TX_CURR' AS indicator, siteCode, orgUnitName AS siteName,
  CAST(sum({_VALUE}) AS DECIMAL(38,6)) AS value, period AS quarter
FROM master WHERE system = 'KHIS' AND period = '202406' AND lower(numerdom) IN
  ('hv03-028','hv03-029','hv03-030','hv03-031','hv03-032','hv03-033','hv03-034','hv03-035','hv03-036','hv03-037')
GROUP BY siteCode, orgUnitName, period""",
    "khis_mat_haart": f"""SELECT 'KHIS' AS source, 'MAT_HAART' AS indicator, siteCode, orgUnitName AS siteName,
  CAST(sum({_VALUE}) AS DECIMAL(38,6)) AS value, period AS quarter
FROM master WHERE system = 'KHIS' AND lower(numerdom) IN ('hv02-16','hv02-17','hv02-18','hv02-19','hv02-21')
GROUP BY siteCode, orgUnitName, period""",
    "khis_infant_prophylaxis": f"""SELECT 'KHIS' AS source, 'Infant Profilaxis' AS indicator, siteCode, orgUnitName AS siteName,
  CAST(sum({_VALUE}) AS DECIMAL(38,6)) AS value, period AS quarter
FROM master WHERE system = 'KHIS' AND lower(numerdom) IN ('hv02-39','hv02-40','hv02-41')
GROUP BY siteCode, orgUnitName, period""",
    "datim_hts_tst_pos": f"""SELECT 'DATIM' AS source, 'HTS_TST_POS' AS indicator, siteCode, orgUnitName AS siteName,
  CAST(sum({_VALUE}) AS DECIMAL(38,6)) AS value, quarter
FROM master WHERE system = 'DATIM' AND lower(program_area) = 'hts_tst ' AND lower(hiv_status) = ' positive'
  AND quarter = '2024Q3'
GROUP BY siteCode, orgUnitName, quarter""",
    "datim_tx_curr": f"""SELECT 'DATIM' AS source, 'TX_CURR' AS indicator, siteCode, orgUnitName AS siteName,
  CAST(sum({_VALUE}) AS DECIMAL(38,6)) AS value, quarter
FROM master WHERE system = 'DATIM' AND contains(lower(dataElementId), lower('Pk8dWn2sLqT')) AND quarter = '2024Q3'
GROUP BY siteCode, orgUnitName, quarter""",
    "datim_mat_haart": f"""SELECT 'DATIM' AS source, 'MAT_HAART' AS indicator, siteCode, orgUnitName AS siteName,
  CAST(sum({_VALUE}) AS DECIMAL(38,6)) AS value, quarter
FROM master WHERE system = 'DATIM' AND lower(program_area) LIKE '%pmtct_art%' AND quarter = '2024Q3'
GROUP BY siteCode, orgUnitName, quarter""",
    "ndw_hts_tst_pos": """SELECT 'NDW' AS source, 'HTS_TST_POS' AS indicator, siteCode, facilityName AS siteName,
  CAST(sum(value) AS DECIMAL(38,6)) AS value, ReportMonth_Year AS quarter
FROM ndw_rows WHERE indicatorName = 'HTSTSTPOS' AND ReportMonth_Year IN ('202404','202405','202406')
GROUP BY siteCode, facilityName, ReportMonth_Year""",
    "ndw_tx_curr": """SELECT 'NDW' AS source, 'TX_CURR' AS indicator, siteCode, facilityName AS siteName,
  CAST(sum(value) AS DECIMAL(38,6)) AS value, ReportMonth_Year AS quarter
FROM ndw_rows WHERE indicatorName = 'TXCURR' AND ReportMonth_Year = '202406'
GROUP BY siteCode, facilityName, ReportMonth_Year""",
}

KHIS_HTS_TST_POS_SQL = f"{_WITH} {_RULE_SELECTS['khis_hts_tst_pos']}"
KHIS_TX_CURR_SQL = f"{_WITH} {_RULE_SELECTS['khis_tx_curr']}"
KHIS_MAT_HAART_SQL = f"{_WITH} {_RULE_SELECTS['khis_mat_haart']}"
KHIS_INFANT_PROPHYLAXIS_SQL = f"{_WITH} {_RULE_SELECTS['khis_infant_prophylaxis']}"
DATIM_HTS_TST_POS_SQL = f"{_WITH} {_RULE_SELECTS['datim_hts_tst_pos']}"
DATIM_TX_CURR_SQL = f"{_WITH} {_RULE_SELECTS['datim_tx_curr']}"
DATIM_MAT_HAART_SQL = f"{_WITH} {_RULE_SELECTS['datim_mat_haart']}"
NDW_HTS_TST_POS_SQL = f"{_WITH} {_RULE_SELECTS['ndw_hts_tst_pos']}"
NDW_TX_CURR_SQL = f"{_WITH} {_RULE_SELECTS['ndw_tx_curr']}"

_LONG = "long_rows AS (" + "\nUNION ALL\n".join(f"({s})" for s in _RULE_SELECTS.values()) + ")"

CONSOLIDATE_INDICATORS_SQL = f"{_WITH}, {_LONG} SELECT * FROM long_rows"

_PIVOT = """pivoted AS (
  SELECT indicator, siteCode,
    coalesce(CAST(sum(CASE WHEN source = 'DATIM' THEN value END) AS DOUBLE), 0.0) AS DATIM,
    coalesce(CAST(sum(CASE WHEN source = 'KHIS' THEN value END) AS DOUBLE), 0.0) AS KHIS,
    coalesce(CAST(sum(CASE WHEN source = 'NDW' THEN value END) AS DOUBLE), 0.0) AS NDW
  FROM long_rows WHERE siteCode IS NOT NULL GROUP BY indicator, siteCode)"""

PIVOT_SOURCES_SQL = f"{_WITH}, {_LONG}, {_PIVOT} SELECT * FROM pivoted"

_RATIOS = """SELECT indicator, siteCode, DATIM, KHIS, NDW,
  CASE WHEN KHIS <> 0 THEN DATIM / KHIS * 100 ELSE 0.0 END AS concordance_KHIS_to_DATIM,
  CASE WHEN KHIS <> 0 THEN NDW / KHIS * 100 ELSE 0.0 END AS concordance_KHIS_to_NDW
FROM pivoted"""

CONCORDANCE_RATIOS_SQL = f"{_WITH}, {_LONG}, {_PIVOT} {_RATIOS}"
CONCORDANCE_REPORT_SQL = f"{_WITH}, {_LONG}, {_PIVOT} {_RATIOS} ORDER BY indicator, siteCode"

SITE_COVERAGE_GAPS_SQL = f"""{_WITH}, {_LONG},
present AS (
  SELECT indicator, siteCode,
    bool_or(source = 'KHIS') AS k, bool_or(source = 'DATIM') AS d, bool_or(source = 'NDW') AS n
  FROM long_rows WHERE siteCode IS NOT NULL GROUP BY indicator, siteCode),
gaps AS (
  SELECT indicator, siteCode, list_filter([
      CASE WHEN NOT k THEN 'KHIS' END,
      CASE WHEN NOT d AND indicator IN ('HTS_TST_POS', 'TX_CURR', 'MAT_HAART') THEN 'DATIM' END,
      CASE WHEN NOT n AND indicator IN ('HTS_TST_POS', 'TX_CURR') THEN 'NDW' END], lambda x: x IS NOT NULL) AS missing
  FROM present)
SELECT * FROM gaps WHERE len(missing) > 0"""

CONCORDANCE_BY_COUNTY_SQL = f"""{_WITH}, {_LONG}, {_PIVOT},
counts AS (SELECT siteCode, countyName, count(*) AS n FROM analytics_facts GROUP BY siteCode, countyName),
site_county AS (
  SELECT siteCode, countyName AS county FROM (
    SELECT *, row_number() OVER (PARTITION BY siteCode ORDER BY n DESC, countyName ASC) AS rn FROM counts)
  WHERE rn = 1),
rolled AS (
  SELECT p.indicator, coalesce(c.county, 'Unknown') AS county, count(*) AS sites,
    sum(DATIM) AS DATIM, sum(KHIS) AS KHIS, sum(NDW) AS NDW
  FROM pivoted p LEFT JOIN site_county c ON c.siteCode = p.siteCode
  GROUP BY p.indicator, coalesce(c.county, 'Unknown'))
SELECT indicator, county, sites, DATIM, KHIS, NDW,
  CASE WHEN KHIS <> 0 THEN DATIM / KHIS * 100 ELSE 0.0 END AS concordance_KHIS_to_DATIM,
  CASE WHEN KHIS <> 0 THEN NDW / KHIS * 100 ELSE 0.0 END AS concordance_KHIS_to_NDW
FROM rolled"""

_FQ = """(CASE WHEN regexp_full_match({p}, '[0-9]{{4}}(0[1-9]|1[0-2])')
           THEN strftime(make_date(CAST(substr({p}, 1, 4) AS INT), CAST(substr({p}, 5, 2) AS INT), 1) + INTERVAL 3 MONTH, '%Y')
                || 'Q' || CAST(quarter(make_date(CAST(substr({p}, 1, 4) AS INT), CAST(substr({p}, 5, 2) AS INT), 1) + INTERVAL 3 MONTH) AS VARCHAR)
         WHEN regexp_full_match({p}, '[0-9]{{4}}Q[1-4]')
           THEN strftime(make_date(CAST(substr({p}, 1, 4) AS INT), (CAST(substr({p}, 6, 1) AS INT) - 1) * 3 + 1, 1) + INTERVAL 3 MONTH, '%Y')
                || 'Q' || CAST(quarter(make_date(CAST(substr({p}, 1, 4) AS INT), (CAST(substr({p}, 6, 1) AS INT) - 1) * 3 + 1, 1) + INTERVAL 3 MONTH) AS VARCHAR)
    END)"""
_LAST_MONTH = "(regexp_full_match({p}, '[0-9]{{4}}(0[1-9]|1[0-2])') AND CAST(substr({p}, 5, 2) AS INT) % 3 = 0)"
_MONTHLY = "regexp_full_match({p}, '[0-9]{{6}}')"

CONCORDANCE_BY_FISCAL_QUARTER_SQL = f"""{_WITH},
fq_rows AS (
  SELECT 'KHIS' AS source, 'HTS_TST_POS' AS indicator, siteCode, {_FQ.format(p='period')} AS fiscal_quarter, {_VALUE} AS value
  FROM master WHERE system = 'KHIS' AND lower(numerdom) IN
    ('hv01-17','hv01-18','hv01-19','hv01-20','hv01-21','hv01-22','hv01-23','hv01-24','hv01-25')
  UNION ALL
  SELECT 'KHIS', 'TX_CURR', siteCode, {_FQ.format(p='period')}, {_VALUE}
  FROM master WHERE system = 'KHIS' AND lower(numerdom) IN
    ('hv03-028','hv03-029','hv03-030','hv03-031','hv03-032','hv03-033','hv03-034','hv03-035','hv03-036','hv03-037')
    AND (NOT {_MONTHLY.format(p='period')} OR {_LAST_MONTH.format(p='period')})
  UNION ALL
  SELECT 'KHIS', 'MAT_HAART', siteCode, {_FQ.format(p='period')}, {_VALUE}
  FROM master WHERE system = 'KHIS' AND lower(numerdom) IN ('hv02-16','hv02-17','hv02-18','hv02-19','hv02-21')
  UNION ALL
  SELECT 'KHIS', 'Infant Profilaxis', siteCode, {_FQ.format(p='period')}, {_VALUE}
  FROM master WHERE system = 'KHIS' AND lower(numerdom) IN ('hv02-39','hv02-40','hv02-41')
  UNION ALL
  SELECT 'DATIM', 'HTS_TST_POS', siteCode, {_FQ.format(p='period')}, {_VALUE}
  FROM master WHERE system = 'DATIM' AND lower(program_area) = 'hts_tst ' AND lower(hiv_status) = ' positive'
  UNION ALL
  SELECT 'DATIM', 'TX_CURR', siteCode, {_FQ.format(p='period')}, {_VALUE}
  FROM master WHERE system = 'DATIM' AND contains(lower(dataElementId), lower('Pk8dWn2sLqT'))
  UNION ALL
  SELECT 'DATIM', 'MAT_HAART', siteCode, {_FQ.format(p='period')}, {_VALUE}
  FROM master WHERE system = 'DATIM' AND lower(program_area) LIKE '%pmtct_art%'
  UNION ALL
  SELECT 'NDW', 'HTS_TST_POS', siteCode, {_FQ.format(p='ReportMonth_Year')}, CAST(value AS DECIMAL(38,6))
  FROM ndw_rows WHERE indicatorName = 'HTSTSTPOS'
  UNION ALL
  SELECT 'NDW', 'TX_CURR', siteCode, {_FQ.format(p='ReportMonth_Year')}, CAST(value AS DECIMAL(38,6))
  FROM ndw_rows WHERE indicatorName = 'TXCURR'
    AND (NOT {_MONTHLY.format(p='ReportMonth_Year')} OR {_LAST_MONTH.format(p='ReportMonth_Year')})
),
pivoted AS (
  SELECT indicator, siteCode, fiscal_quarter,
    coalesce(CAST(sum(CASE WHEN source = 'DATIM' THEN value END) AS DOUBLE), 0.0) AS DATIM,
    coalesce(CAST(sum(CASE WHEN source = 'KHIS' THEN value END) AS DOUBLE), 0.0) AS KHIS,
    coalesce(CAST(sum(CASE WHEN source = 'NDW' THEN value END) AS DOUBLE), 0.0) AS NDW
  FROM fq_rows WHERE siteCode IS NOT NULL AND fiscal_quarter IS NOT NULL
  GROUP BY indicator, siteCode, fiscal_quarter)
SELECT indicator, siteCode, fiscal_quarter, DATIM, KHIS, NDW,
  CASE WHEN KHIS <> 0 THEN DATIM / KHIS * 100 ELSE 0.0 END AS concordance_KHIS_to_DATIM,
  CASE WHEN KHIS <> 0 THEN NDW / KHIS * 100 ELSE 0.0 END AS concordance_KHIS_to_NDW
FROM pivoted"""

KHIS_TX_CURR_TREND_SQL = f"""{_WITH},
monthly AS (
  SELECT siteCode, period, CAST(sum({_VALUE}) AS DECIMAL(38,6)) AS value
  FROM master WHERE system = 'KHIS' AND siteCode IS NOT NULL
    AND regexp_full_match(period, '[0-9]{{4}}(0[1-9]|1[0-2])')
    AND lower(numerdom) IN
    ('hv03-028','hv03-029','hv03-030','hv03-031','hv03-032','hv03-033','hv03-034','hv03-035','hv03-036','hv03-037')
  GROUP BY siteCode, period)
SELECT m.siteCode, m.period, m.value, p.value AS prev_value, m.value - p.value AS change
FROM monthly m LEFT JOIN monthly p ON p.siteCode = m.siteCode
  AND p.period = strftime(make_date(CAST(substr(m.period, 1, 4) AS INT), CAST(substr(m.period, 5, 2) AS INT), 1) - INTERVAL 1 MONTH, '%Y%m')"""


def datim_modality_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """DATIM positive HIV tests per site, fiscal quarter and testing modality, over all quarters.

    Rows as the DATIM positive-test rule without its quarter filter; modality is the decoded testing
    modality of the element (NULL for elements that do not report received results).
    """
    from dataclasses import replace

    rule = replace(R.DATIM_HTS_TST_POS, periods=None)
    master, _ = rule_inputs(spark, tables_dir, (rule,))
    tagged = ind.tag_rows(master, (rule,), system_col="system").withColumn("quarter", general_fiscal_quarter("period"))
    return tagged.groupBy("siteCode", "quarter", "modality").agg(
        F.sum(ind.rule_values((rule,))).cast(ind.SUM_TYPE).alias("value")
    )


DATIM_MODALITY_TOTALS_SQL = f"""{_WITH}
SELECT siteCode, {_FQ.format(p='period')} AS quarter, modality, CAST(sum({_VALUE}) AS DECIMAL(38,6)) AS value
FROM master WHERE system = 'DATIM' AND lower(program_area) = 'hts_tst ' AND lower(hiv_status) = ' positive'
GROUP BY 1, 2, 3"""


# Rows of the detail extracts without their lineage ids, whose form is open.

_KHIS_DETAIL = """khis_detail AS (
  SELECT *, 'HTS_TST_POS' AS indicator FROM master WHERE system = 'KHIS' AND lower(numerdom) IN
    ('hv01-17','hv01-18','hv01-19','hv01-20','hv01-21','hv01-22','hv01-23','hv01-24','hv01-25')
  UNION ALL SELECT *, 'TX_CURR' FROM master WHERE system = 'KHIS' AND period = '202406' AND lower(numerdom) IN
    ('hv03-028','hv03-029','hv03-030','hv03-031','hv03-032','hv03-033','hv03-034','hv03-035','hv03-036','hv03-037')
  UNION ALL SELECT *, 'PMTCT_ART(MAT HAART)' FROM master WHERE system = 'KHIS'
    AND lower(numerdom) IN ('hv02-16','hv02-17','hv02-18','hv02-19','hv02-21')
  UNION ALL SELECT *, 'Infant Profilaxis' FROM master WHERE system = 'KHIS'
    AND lower(numerdom) IN ('hv02-39','hv02-40','hv02-41'))"""

_DATIM_DETAIL = """datim_detail AS (
  SELECT *, 'HTS_TST_POS' AS indicator FROM master WHERE system = 'DATIM'
    AND lower(program_area) = 'hts_tst ' AND lower(hiv_status) = ' positive' AND quarter = '2024Q3'
  UNION ALL SELECT *, 'TX_CURR' FROM master WHERE system = 'DATIM'
    AND contains(lower(dataElementId), lower('Pk8dWn2sLqT')) AND quarter = '2024Q3'
  UNION ALL SELECT *, 'MAT_HAART' FROM master WHERE system = 'DATIM'
    AND lower(program_area) LIKE '%pmtct_art%' AND quarter = '2024Q3')"""

KHIS_DETAIL_ROWS_SQL = f"{_WITH}, {_KHIS_DETAIL} SELECT * EXCLUDE (system) FROM khis_detail"
DATIM_DETAIL_ROWS_SQL = f"{_WITH}, {_DATIM_DETAIL} SELECT * EXCLUDE (system) FROM datim_detail"

DETAIL_EXPORT_ROWS_SQL = f"""{_WITH}, {_KHIS_DETAIL}, {_DATIM_DETAIL}
SELECT 'KHIS' AS source, indicator, siteCode, orgUnitName AS siteName, period, value FROM khis_detail
UNION ALL SELECT 'DATIM', indicator, siteCode, orgUnitName, period, value FROM datim_detail
UNION ALL SELECT 'NDW', NULL, siteCode, facilityName, ReportMonth_Year, CAST(value AS VARCHAR) FROM ndw_rows
  WHERE indicatorName = 'HTSTSTPOS' AND ReportMonth_Year IN ('202404', '202405', '202406')
UNION ALL SELECT 'NDW', NULL, siteCode, facilityName, ReportMonth_Year, CAST(value AS VARCHAR) FROM ndw_rows
  WHERE indicatorName = 'TXCURR' AND ReportMonth_Year = '202406'"""


def datim_age_sex_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """DATIM indicator sums per site, age group and sex for the three DATIM rules (master quarter 2024Q3).

    Age group and sex are the untrimmed parts of the option-combo name, as the masters decode them.
    """
    rules = R.rules_for("DATIM")
    master, _ = rule_inputs(spark, tables_dir, rules)
    tagged = ind.tag_rows(master, rules, system_col="system")
    return tagged.groupBy("indicator", "siteCode", "age_group", "sex").agg(
        F.sum(ind.rule_values(rules)).cast(ind.SUM_TYPE).alias("value")
    )


DATIM_AGE_SEX_TOTALS_SQL = f"""{_WITH}, {_DATIM_DETAIL}
SELECT indicator, siteCode, age_group, sex, CAST(sum({_VALUE}) AS DECIMAL(38,6)) AS value
FROM datim_detail GROUP BY indicator, siteCode, age_group, sex"""


def concordance_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Concordance per indicator, site and fiscal quarter with the value and change of the quarter before.

    Built on ``concordance_by_fiscal_quarter``; the previous values are NULL when the site has no
    row for the fiscal quarter just before. A site holds one row per quarter, so ordering its
    quarters in a window stays small.
    """
    from pyspark.sql import Window

    fq = concordance_by_fiscal_quarter(spark, tables_dir)
    q = F.col("fiscal_quarter")
    index = F.substring(q, 1, 4).cast("int") * 4 + F.substring(q, 6, 1).cast("int") - 2
    previous = F.concat(F.floor(index / 4).cast("int").cast("string"), F.lit("Q"), (index % 4 + 1).cast("string"))
    w = Window.partitionBy("indicator", "siteCode").orderBy("fiscal_quarter")
    before = F.lag("fiscal_quarter").over(w) == previous
    out = fq.select("indicator", "siteCode", "fiscal_quarter", "concordance_KHIS_to_DATIM", "concordance_KHIS_to_NDW")
    for name in ("concordance_KHIS_to_DATIM", "concordance_KHIS_to_NDW"):
        out = out.withColumn(f"prev_{name}", F.when(before, F.lag(name).over(w)))
        out = out.withColumn(f"change_{name}", F.col(name) - F.col(f"prev_{name}"))
    return out


CONCORDANCE_TREND_SQL = f"""WITH fq AS ({CONCORDANCE_BY_FISCAL_QUARTER_SQL}),
lagged AS (
  SELECT *, lag(fiscal_quarter) OVER w AS lq,
    lag(concordance_KHIS_to_DATIM) OVER w AS ld, lag(concordance_KHIS_to_NDW) OVER w AS ln,
    CAST(substr(fiscal_quarter, 1, 4) AS INT) * 4 + CAST(substr(fiscal_quarter, 6, 1) AS INT) - 2 AS pidx
  FROM fq WINDOW w AS (PARTITION BY indicator, siteCode ORDER BY fiscal_quarter))
SELECT indicator, siteCode, fiscal_quarter, concordance_KHIS_to_DATIM, concordance_KHIS_to_NDW,
  CASE WHEN lq = CAST(pidx // 4 AS VARCHAR) || 'Q' || CAST(pidx % 4 + 1 AS VARCHAR) THEN ld END AS prev_concordance_KHIS_to_DATIM,
  concordance_KHIS_to_DATIM - CASE WHEN lq = CAST(pidx // 4 AS VARCHAR) || 'Q' || CAST(pidx % 4 + 1 AS VARCHAR) THEN ld END
    AS change_concordance_KHIS_to_DATIM,
  CASE WHEN lq = CAST(pidx // 4 AS VARCHAR) || 'Q' || CAST(pidx % 4 + 1 AS VARCHAR) THEN ln END AS prev_concordance_KHIS_to_NDW,
  concordance_KHIS_to_NDW - CASE WHEN lq = CAST(pidx // 4 AS VARCHAR) || 'Q' || CAST(pidx % 4 + 1 AS VARCHAR) THEN ln END
    AS change_concordance_KHIS_to_NDW
FROM lagged"""


CONCORDANCE_GAP_DRIVERS_SQL = f"""WITH gaps AS (
  SELECT *, abs(KHIS - DATIM) AS gap FROM ({CONCORDANCE_BY_FISCAL_QUARTER_SQL}) WHERE indicator <> 'Infant Profilaxis'),
ranked AS (
  SELECT *, CAST(row_number() OVER w AS INT) AS rank, sum(gap) OVER w AS so_far, sum(gap) OVER (PARTITION BY indicator, fiscal_quarter) AS total
  FROM gaps WINDOW w AS (PARTITION BY indicator, fiscal_quarter ORDER BY gap DESC, siteCode ROWS UNBOUNDED PRECEDING))
SELECT indicator, fiscal_quarter, rank, siteCode, KHIS, DATIM, gap, so_far / total * 100 AS cumulative_share
FROM ranked WHERE total > 0 AND so_far - gap < total * 0.8"""

_EARLY = "FROM (SELECT * FROM {} WHERE fetched_at <= TIMESTAMPTZ '2024-10-01 00:00:00+00')"
_PUBLISHED_SQL = CONCORDANCE_BY_FISCAL_QUARTER_SQL.replace("FROM data_values", _EARLY.format("data_values")).replace(
    "FROM ndw_items", _EARLY.format("ndw_items")
)

CONCORDANCE_RESTATEMENTS_SQL = f"""SELECT indicator, siteCode, fiscal_quarter,
  coalesce(b.KHIS, 0) AS KHIS_before, coalesce(a.KHIS, 0) AS KHIS_after, coalesce(b.DATIM, 0) AS DATIM_before, coalesce(a.DATIM, 0) AS DATIM_after,
  coalesce(b.NDW, 0) AS NDW_before, coalesce(a.NDW, 0) AS NDW_after,
  coalesce(b.concordance_KHIS_to_DATIM, 0) AS concordance_before, coalesce(a.concordance_KHIS_to_DATIM, 0) AS concordance_after
FROM ({_PUBLISHED_SQL}) b FULL JOIN ({CONCORDANCE_BY_FISCAL_QUARTER_SQL}) a USING (indicator, siteCode, fiscal_quarter)
WHERE fiscal_quarter <= '2024Q3' AND (KHIS_before <> KHIS_after OR DATIM_before <> DATIM_after OR NDW_before <> NDW_after)"""

INDICATOR_SUBTOTALS_SQL = f"""{_WITH}, {_LONG},
counts AS (SELECT siteCode, countyName, count(*) AS n FROM analytics_facts GROUP BY ALL),
site_county AS (SELECT siteCode, arg_min(countyName, (-n, countyName)) AS county FROM counts GROUP BY ALL),
placed AS (SELECT l.*, coalesce(c.county, 'Unknown') AS county FROM long_rows l LEFT JOIN site_county c USING (siteCode))
SELECT source, indicator, 'county_period' AS level, county, quarter, CAST(sum(value) AS DECIMAL(38,6)) AS value, count(DISTINCT siteCode) AS sites FROM placed GROUP BY ALL
UNION ALL
SELECT source, indicator, 'county', county, NULL, CAST(sum(value) AS DECIMAL(38,6)), count(DISTINCT siteCode) FROM placed GROUP BY ALL
UNION ALL
SELECT source, indicator, 'period', NULL, quarter, CAST(sum(value) AS DECIMAL(38,6)), count(DISTINCT siteCode) FROM placed GROUP BY ALL
UNION ALL
SELECT source, indicator, 'total', NULL, NULL, CAST(sum(value) AS DECIMAL(38,6)), count(DISTINCT siteCode) FROM placed GROUP BY ALL"""

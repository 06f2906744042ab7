"""Analytics-pull jobs: reading responses, loading facts, the ledger, resume and work planning."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sitetally.functions import periods as P
from sitetally.functions.text import clean_admin_names as clean_names
from sitetally.operators import analytics as A
from sitetally.operators import work_units as W
from sitetally.sinks.tables import PARTITION_COLUMN, append_rows, new_table_path, period_partition, read_table
from sitetally.sources import analytics as S
from sitetally.sources.ndw import NDW_INDICATORS
from sitetally.sources.tables import Tables

RUN_START = dt.date(2024, 1, 1)
RUN_END = dt.date(2024, 12, 31)
RUN_MONTHS = W.months_between(RUN_START, RUN_END)
STORED_FACT_COLUMNS = ("id",) + A.FACT_COLUMNS + ("created_at", "updated_at")


def _utc_now_literal():
    now = dt.datetime.now(dt.timezone.utc)
    return F.to_timestamp(F.lit(now.strftime("%Y-%m-%dT%H:%M:%S.%fZ")))


def read_analytics_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positional rows of every readable analytics response, cells named."""
    return S.read_analytics_rows(Tables(spark, tables_dir).analytics_responses)


def clean_admin_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """County, sub-county and ward names of analytics rows without their suffix words."""
    rows = S.read_analytics_rows(Tables(spark, tables_dir).analytics_responses)
    names = clean_names("county", "sub_county", "ward")
    return rows.select("request_id", "row_no", *[v.alias(k) for k, v in names.items()])


def _attached(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    rows = S.read_analytics_rows(t.analytics_responses, keep=("dx", "period", "start_date", "end_date"))
    return S.attach_catalogue(rows, t.catalogue)


def attach_catalogue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each value cell of each analytics row with its own element and catalogue fields."""
    return _attached(spark, tables_dir).select(
        "request_id", "row_no", "dx_value", "value_text", *S.CATALOGUE_FIELDS, "start_date", "end_date", "period"
    )


def parse_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Analytics value cells parsed into integer counts."""
    from sitetally.functions.text import parse_count as to_count

    return _attached(spark, tables_dir).select(
        "request_id", "row_no", "dx_value", "value_text", to_count("value_text").alias("value")
    )


def validate_fact_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each parsed fact checked against the stored table's NOT NULL rules; rejected ones go to a quarantine table."""
    t = Tables(spark, tables_dir)
    quarantine = new_table_path(spark, "khis_data_rejected")
    facts = A.validate_facts(S.analytics_facts(t.analytics_responses, t.catalogue)).checkpoint(eager=True)
    append_rows(facts.filter(~F.col("accepted")).select("request_id", "row_no", *A.FACT_COLUMNS, "reasons"), quarantine)
    return facts.select("request_id", "row_no", "dx_value", "accepted", "reasons")


def load_analytics(
    spark: SparkSession,
    responses: DataFrame,
    catalogue: DataFrame,
    facts_table: str,
    quarantine_table: str,
    ledger_table: str,
) -> DataFrame:
    """Loads analytics responses: accepted facts are appended with load times, rejected facts are
    quarantined with their reasons, and only then each (dx_value, period) is marked in the ledger.

    Validated facts are checkpointed once, so parsing does not run again for each output.
    Returns the accepted facts.
    """
    validated = A.validate_facts(S.analytics_facts(responses, catalogue)).checkpoint(eager=True)
    accepted = validated.filter("accepted").select(*A.FACT_COLUMNS)
    loaded_at = _utc_now_literal()
    existing = read_table(spark, facts_table)
    next_id = 1
    if existing is not None:
        next_id = (existing.agg(F.max("id")).first()[0] or 0) + 1
    stamped = accepted.select(
        (F.monotonically_increasing_id() + F.lit(next_id)).alias("id"),
        *A.FACT_COLUMNS,
        loaded_at.alias("created_at"),
        loaded_at.alias("updated_at"),
    )
    append_rows(stamped.withColumn(PARTITION_COLUMN, period_partition("period")), facts_table, (PARTITION_COLUMN,))
    append_rows(
        validated.filter(~F.col("accepted")).select("request_id", "row_no", *A.FACT_COLUMNS, "reasons"),
        quarantine_table,
    )
    record_outcomes(spark, responses, ledger_table)
    return accepted


def record_outcomes(spark: SparkSession, responses: DataFrame, ledger_table: str) -> None:
    """Append the outcome of every requested unit to the stored ledger, creating it if absent."""
    ledger = read_table(spark, ledger_table)
    last = ledger.agg(F.max("id")).first()[0] if ledger is not None else None
    append_rows(A.ledger_entries(A.unit_outcomes(responses), last or 0), ledger_table)


def analytics_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Analytics responses loaded into stored facts (with quarantine and ledger); returns accepted facts."""
    from sitetally.sinks.tables import work_root

    work_root(spark)
    t = Tables(spark, tables_dir)
    facts = new_table_path(spark, "khis_data")
    load_analytics(
        spark,
        t.analytics_responses,
        t.catalogue,
        facts,
        new_table_path(spark, "khis_data_rejected"),
        new_table_path(spark, "khis_resume"),
    )
    return spark.read.parquet(facts).select(*A.FACT_COLUMNS)


def append_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored facts table (created from the landed one) with a new analytics load appended."""
    from sitetally.sinks.tables import work_root

    work_root(spark)
    t = Tables(spark, tables_dir)
    facts = new_table_path(spark, "khis_data")
    append_rows(
        t.analytics_facts.select(*STORED_FACT_COLUMNS).withColumn(PARTITION_COLUMN, period_partition("period")),
        facts,
        (PARTITION_COLUMN,),
    )
    load_analytics(
        spark,
        t.analytics_responses,
        t.catalogue,
        facts,
        new_table_path(spark, "khis_data_rejected"),
        new_table_path(spark, "khis_resume"),
    )
    return spark.read.parquet(facts).select(*STORED_FACT_COLUMNS)


def ledger_latest_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest status per element and month after recording the outcomes of the landed responses."""
    t = Tables(spark, tables_dir)
    ledger = new_table_path(spark, "khis_resume")
    append_rows(t.load_ledger.select("id", "dx_value", "period", "status", "updated_at"), ledger)
    record_outcomes(spark, t.analytics_responses, ledger)
    return A.latest_status(spark.read.parquet(ledger))


def latest_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest load time of stored facts per period and element."""
    return A.latest_load(Tables(spark, tables_dir).analytics_facts)


def _run_units(catalogue: DataFrame, months=RUN_MONTHS) -> DataFrame:
    return W.element_units(catalogue, months).select(F.col("khis_uid").alias("dx_value"), "period", "row_order")


def skip_completed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units of a 2024 run still to do after a stop: latest ledger status not 'completed'."""
    t = Tables(spark, tables_dir)
    units = _run_units(t.catalogue).select("dx_value", "period").distinct()
    return A.skip_completed(units, t.load_ledger).select("dx_value", "period", "last_status")


def skip_loaded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units of a 2024 run without any stored fact (update mode)."""
    t = Tables(spark, tables_dir)
    units = _run_units(t.catalogue).select("dx_value", "period").distinct()
    return A.skip_loaded(units, t.analytics_facts)


def analytics_load_resume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests a restarted 2024 analytics run issues: units not completed, five per request."""
    t = Tables(spark, tables_dir)
    return resumed_requests(t.catalogue, t.load_ledger, RUN_START, RUN_END).select("period", "batch_no", "dx")


def resumed_requests(catalogue: DataFrame, ledger: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Requests for the months of a run that the ledger doesn't call completed, numbered, with the run's dates."""
    remaining = A.skip_completed(_run_units(catalogue, W.months_between(start, end)), ledger)
    batches = W.build_requests(W.batch_units(remaining.withColumnRenamed("dx_value", "khis_uid")))
    # At most the catalogue times the months of the run, divided by five.
    number = F.row_number().over(Window.orderBy("period", "batch_no")).cast("long")
    return batches.select(number.alias("request_id"), "period", "batch_no", "dx", "path", F.lit(start).alias("start_date"), F.lit(end).alias("end_date"))


def filter_catalogue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalogue rows of the 'Care and Treatment' program area."""
    return W.filter_catalogue(Tables(spark, tables_dir).catalogue, "Care and Treatment").select(*W.CATALOGUE_COLUMNS)


def limit_catalogue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First ten catalogue rows of dataset 'MOH 731 CT' in file order."""
    cat = W.filter_catalogue(Tables(spark, tables_dir).catalogue, W.ALL_AREAS, "MOH 731 CT")
    return W.limit_catalogue(cat, 10).select(*W.CATALOGUE_COLUMNS)


def expand_work_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Analytics and NDW work units of a 2024 run."""
    return W.expand_work_units(Tables(spark, tables_dir).catalogue, RUN_MONTHS, NDW_INDICATORS)


def batch_work_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Analytics units of a 2024 run grouped into requests of five."""
    return W.batch_units(W.element_units(Tables(spark, tables_dir).catalogue, RUN_MONTHS))


def build_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Relative analytics request path of each batch of a 2024 run."""
    return W.build_requests(batch_work_units(spark, tables_dir)).select("period", "batch_no", "path")


def refresh_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests that refresh all of 2024 and the metadata of KHIS and DATIM."""
    return W.refresh_requests(Tables(spark, tables_dir).data_values, dt.date(2024, 1, 1), dt.date(2024, 12, 31))


def run_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (start_date, end_date) ranges of past runs, from responses and stored facts."""
    t = Tables(spark, tables_dir)
    return (
        t.analytics_responses.select("start_date", "end_date")
        .unionByName(t.analytics_facts.select("start_date", "end_date"))
        .distinct()
    )


def stepped_month_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Months each past run visits when stepping a month at a time with the day clamped."""
    return run_ranges(spark, tables_dir).select(
        "start_date", "end_date", F.explode(P.stepped_months("start_date", "end_date")).alias("period")
    )


def calendar_month_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every calendar month each past run's range touches."""
    return run_ranges(spark, tables_dir).select(
        "start_date", "end_date", F.explode(P.calendar_months("start_date", "end_date")).alias("period")
    )


def last_n_months(spark: SparkSession, tables_dir: str, n: int = 3) -> DataFrame:
    """The last-``n``-months range as of each date a response was fetched (UTC)."""
    as_of = Tables(spark, tables_dir).analytics_responses.select(
        F.to_date(F.to_utc_timestamp("fetched_at", F.current_timezone())).alias("as_of")
    ).distinct()
    rng = P.last_n_months_range("as_of", n)
    return as_of.select("as_of", rng["start_date"].alias("start_date"), rng["end_date"].alias("end_date"))


def gate_dataset_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalogue units of each past run, old-version elements dropped from runs ending before 2024-02-29.

    Each run takes the catalogue rows of the versions it allows: the current one, and the old one
    unless it ends too early. The catalogue is a fixed-size sheet and is broadcast.
    """
    t = Tables(spark, tables_dir)
    return W.run_units(run_ranges(spark, tables_dir), t.catalogue)


def catalogue_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per catalogue element: catalogue rows, known to KHIS metadata, stored facts and requests made."""
    t = Tables(spark, tables_dir)
    cat = t.catalogue.filter(F.col("khis_uid").isNotNull()).groupBy("khis_uid").agg(
        F.count("*").alias("catalogue_rows")
    )
    known = t.data_elements.filter(F.col("system") == "KHIS").select(F.col("id").alias("khis_uid")).distinct()
    facts = t.analytics_facts.groupBy(F.col("dx_value").alias("khis_uid")).agg(F.count("*").alias("facts"))
    requests = (
        t.analytics_responses.select("request_id", F.explode(F.split("dx", ";")).alias("khis_uid"))
        .distinct()
        .groupBy("khis_uid")
        .agg(F.count("*").alias("requests"))
    )
    return (
        cat.join(known.withColumn("known", F.lit(True)), "khis_uid", "left")
        .join(facts, "khis_uid", "left")
        .join(requests, "khis_uid", "left")
        .select(
            "khis_uid",
            "catalogue_rows",
            F.coalesce("known", F.lit(False)).alias("known"),
            F.coalesce("facts", F.lit(0)).cast("bigint").alias("facts"),
            F.coalesce("requests", F.lit(0)).cast("bigint").alias("requests"),
        )
    )


# Reference SQL (DuckDB) of the analytics and work-planning queries, over the landed tables.

_ROWS = """ok AS (
  SELECT * FROM (
    SELECT request_id, dx, period, start_date, end_date, CAST(body AS JSON) AS j
    FROM analytics_responses WHERE status = 200 AND json_valid(body))
  WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.rows') = 'ARRAY'),
numbered AS (
  SELECT request_id, dx, period, start_date, end_date, j,
    unnest(range(CAST(json_array_length(j, '$.rows') AS BIGINT))) AS row_no
  FROM ok),
arows AS (
  SELECT request_id, dx, period, start_date, end_date, CAST(row_no AS INT) AS row_no,
    json_extract(j, '$.rows[' || row_no || ']') AS r
  FROM numbered),
cells AS (
  SELECT request_id, dx, period, start_date, end_date, row_no,
    json_extract_string(r, '$[1]') AS county, json_extract_string(r, '$[2]') AS sub_county,
    json_extract_string(r, '$[3]') AS ward, json_extract_string(r, '$[4]') AS facility,
    json_extract_string(r, '$[5]') AS org_unit, json_extract_string(r, '$[7]') AS site_code,
    CAST(json_array_length(r) AS BIGINT) AS n_cells, r
  FROM arows)"""

READ_ANALYTICS_ROWS_SQL = f"""WITH {_ROWS}
SELECT request_id, row_no, county, sub_county, ward, facility, org_unit, site_code,
  list_transform(range(9, greatest(n_cells, 9)), lambda i: json_extract_string(r, '$[' || i || ']')) AS "values"
FROM cells"""

CLEAN_ADMIN_NAMES_SQL = f"""WITH {_ROWS}
SELECT request_id, row_no, replace(county, ' County', '') AS countyName,
  replace(sub_county, ' Sub County', '') AS subCountyName, replace(ward, ' Ward', '') AS wardName
FROM cells"""

_ATTACHED = f"""{_ROWS},
cat AS (
  SELECT khis_uid, data_element_name, data_element_code, program_area, dataset FROM (
    SELECT *, row_number() OVER (PARTITION BY khis_uid ORDER BY row_order) AS rn FROM catalogue
    WHERE khis_uid IS NOT NULL) WHERE rn = 1),
per_element AS (
  SELECT c.*, u.k, u.dx_value,
    CASE WHEN 9 + u.k < c.n_cells THEN json_extract_string(c.r, '$[' || (9 + u.k) || ']') END AS value_text
  FROM cells c,
    LATERAL (SELECT unnest(range(len(string_split(c.dx, ';')))) AS k,
                    unnest(string_split(c.dx, ';')) AS dx_value) u),
attached AS (
  SELECT p.*, cat.data_element_name, cat.data_element_code, cat.program_area, cat.dataset
  FROM per_element p LEFT JOIN cat ON cat.khis_uid = p.dx_value)"""

ATTACH_CATALOGUE_SQL = f"""WITH {_ATTACHED}
SELECT request_id, row_no, dx_value, value_text, data_element_name, data_element_code, program_area, dataset,
  start_date, end_date, period FROM attached"""

_COUNT = r"""(CASE WHEN regexp_full_match({t}, '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(trim({t}) AS BIGINT) END)"""

PARSE_COUNT_SQL = f"""WITH {_ATTACHED}
SELECT request_id, row_no, dx_value, value_text, {_COUNT.format(t='value_text')} AS value FROM attached"""

FACTS_SQL = f"""{_ATTACHED},
facts AS (
  SELECT request_id, row_no, replace(county, ' County', '') AS countyName,
    replace(sub_county, ' Sub County', '') AS subCountyName, replace(ward, ' Ward', '') AS wardName,
    facility AS facilityName, org_unit AS orgUnitID, site_code AS siteCode, dx_value, start_date, end_date, period,
    {_COUNT.format(t='value_text')} AS value, data_element_name, data_element_code, program_area, dataset
  FROM attached),
validated AS (
  SELECT *, list_filter([
      CASE WHEN countyName IS NULL THEN 'countyName is null' END,
      CASE WHEN subCountyName IS NULL THEN 'subCountyName is null' END,
      CASE WHEN wardName IS NULL THEN 'wardName is null' END,
      CASE WHEN facilityName IS NULL THEN 'facilityName is null' END,
      CASE WHEN orgUnitID IS NULL THEN 'orgUnitID is null' END,
      CASE WHEN siteCode IS NULL THEN 'siteCode is null' END,
      CASE WHEN dx_value IS NULL THEN 'dx_value is null' END,
      CASE WHEN start_date IS NULL THEN 'start_date is null' END,
      CASE WHEN end_date IS NULL THEN 'end_date is null' END,
      CASE WHEN period IS NULL THEN 'period is null' END], lambda x: x IS NOT NULL) AS reasons
  FROM facts)"""

VALIDATE_FACT_ROWS_SQL = f"""WITH {FACTS_SQL}
SELECT request_id, row_no, dx_value, len(reasons) = 0 AS accepted, reasons FROM validated"""

ANALYTICS_LOAD_SQL = f"""WITH {FACTS_SQL}
SELECT countyName, subCountyName, wardName, facilityName, orgUnitID, siteCode, dx_value, start_date, end_date, period,
  value, data_element_name, data_element_code, program_area, dataset
FROM validated WHERE len(reasons) = 0"""

LEDGER_LATEST_STATUS_SQL = """WITH outcomes AS (
  SELECT unnest(string_split(dx, ';')) AS dx_value, period,
    CASE WHEN status = 200 AND json_valid(body) AND json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT'
         THEN 'completed' ELSE 'failed' END AS status,
    fetched_at AS updated_at, 1 AS is_new, request_id AS rid
  FROM analytics_responses),
entries AS (
  SELECT dx_value, period, status, updated_at, 0 AS is_new, id AS rid FROM load_ledger
  UNION ALL SELECT * FROM outcomes)
SELECT dx_value, period, status, updated_at FROM (
  SELECT *, row_number() OVER (PARTITION BY dx_value, period ORDER BY updated_at DESC, is_new DESC, rid DESC) AS rn
  FROM entries) WHERE rn = 1"""

LATEST_LOAD_SQL = "SELECT period, dx_value, max(updated_at) AS updated_at FROM analytics_facts GROUP BY period, dx_value"

_RUN_MONTHS = "(SELECT strftime(unnest(generate_series(DATE '2024-01-01', DATE '2024-12-01', INTERVAL 1 MONTH)), '%Y%m') AS period)"

_LATEST_LEDGER = """latest AS (
  SELECT dx_value, period, status FROM (
    SELECT *, row_number() OVER (PARTITION BY dx_value, period ORDER BY updated_at DESC, id DESC) AS rn
    FROM load_ledger) WHERE rn = 1)"""

SKIP_COMPLETED_SQL = f"""WITH {_LATEST_LEDGER},
units AS (SELECT DISTINCT c.khis_uid AS dx_value, m.period FROM catalogue c, {_RUN_MONTHS} m WHERE c.khis_uid IS NOT NULL)
SELECT u.dx_value, u.period, l.status AS last_status
FROM units u LEFT JOIN latest l ON l.dx_value = u.dx_value AND l.period = u.period
WHERE l.status IS NULL OR l.status <> 'completed'"""

SKIP_LOADED_SQL = f"""WITH units AS (
  SELECT DISTINCT c.khis_uid AS dx_value, m.period FROM catalogue c, {_RUN_MONTHS} m WHERE c.khis_uid IS NOT NULL)
SELECT u.dx_value, u.period FROM units u
WHERE NOT EXISTS (SELECT 1 FROM analytics_facts f WHERE f.dx_value = u.dx_value AND f.period = u.period)"""

ANALYTICS_LOAD_RESUME_SQL = f"""WITH {_LATEST_LEDGER},
units AS (
  SELECT c.khis_uid, c.row_order, m.period FROM catalogue c, {_RUN_MONTHS} m WHERE c.khis_uid IS NOT NULL),
remaining AS (
  SELECT u.* FROM units u LEFT JOIN latest l ON l.dx_value = u.khis_uid AND l.period = u.period
  WHERE l.status IS NULL OR l.status <> 'completed'),
numbered AS (
  SELECT *, CAST(floor((row_number() OVER (PARTITION BY period ORDER BY row_order) - 1) / 5) + 1 AS INT) AS batch_no
  FROM remaining)
SELECT period, batch_no, string_agg(khis_uid, ';' ORDER BY row_order) AS dx FROM numbered GROUP BY period, batch_no"""

FILTER_CATALOGUE_SQL = """SELECT row_order, khis_uid, data_element_name, data_element_code, program_area, dataset
FROM catalogue WHERE program_area = 'Care and Treatment'"""

LIMIT_CATALOGUE_SQL = """SELECT row_order, khis_uid, data_element_name, data_element_code, program_area, dataset
FROM catalogue WHERE dataset = 'MOH 731 CT' ORDER BY row_order LIMIT 10"""

EXPAND_WORK_UNITS_SQL = f"""SELECT 'analytics' AS kind, c.khis_uid AS item, c.row_order, m.period
FROM catalogue c, {_RUN_MONTHS} m WHERE c.khis_uid IS NOT NULL
UNION ALL
SELECT 'ndw', i.item, CAST(NULL AS BIGINT), m.period
FROM (SELECT unnest(['HTSTSTPOS', 'PrEPNEW', 'TXCURR', 'HTSTST', 'TXNEW']) AS item) i, {_RUN_MONTHS} m"""

_BATCHES = f"""batches AS (
  SELECT period, batch_no, string_agg(khis_uid, ';' ORDER BY row_order) AS dx, CAST(count(*) AS INT) AS n
  FROM (
    SELECT c.khis_uid, c.row_order, m.period,
      CAST(floor((row_number() OVER (PARTITION BY m.period ORDER BY c.row_order) - 1) / 5) + 1 AS INT) AS batch_no
    FROM catalogue c, {_RUN_MONTHS} m WHERE c.khis_uid IS NOT NULL)
  GROUP BY period, batch_no)"""

BATCH_WORK_UNITS_SQL = f"WITH {_BATCHES} SELECT * FROM batches"

BUILD_REQUESTS_SQL = f"""WITH {_BATCHES}
SELECT period, batch_no,
  '/analytics?dimension=ou:LEVEL-5;&dimension=dx:' || dx || ';&dimension=pe:' || period
  || ';&displayProperty=NAME&showHierarchy=true&tableLayout=true&columns=dx;pe&rows=ou&hideEmptyRows=true&paging=false' AS path
FROM batches"""

_RANGES = """ranges AS (
  SELECT DISTINCT start_date, end_date FROM (
    SELECT start_date, end_date FROM analytics_responses UNION ALL SELECT start_date, end_date FROM analytics_facts))"""

CALENDAR_MONTH_PERIODS_SQL = f"""WITH {_RANGES}
SELECT start_date, end_date,
  strftime(unnest(generate_series(date_trunc('month', start_date), date_trunc('month', end_date), INTERVAL 1 MONTH)), '%Y%m') AS period
FROM ranges WHERE start_date <= end_date"""

STEPPED_MONTH_PERIODS_SQL = f"""WITH {_RANGES},
months AS (
  SELECT start_date, end_date,
    unnest(generate_series(date_trunc('month', start_date), date_trunc('month', end_date), INTERVAL 1 MONTH)) AS m
  FROM ranges WHERE start_date <= end_date),
stepped AS (
  SELECT start_date, end_date, m,
    least(day(start_date), min(day(last_day(m))) OVER (PARTITION BY start_date, end_date ORDER BY m
          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) AS d
  FROM months)
SELECT start_date, end_date, strftime(m, '%Y%m') AS period FROM stepped
WHERE make_date(year(m), month(m), d) <= end_date"""

LAST_N_MONTHS_SQL = """SELECT as_of, CAST(date_trunc('month', as_of) - INTERVAL 2 MONTH AS DATE) AS start_date,
  last_day(as_of) AS end_date
FROM (SELECT DISTINCT CAST(timezone('UTC', fetched_at) AS DATE) AS as_of FROM analytics_responses)"""

GATE_DATASET_VERSION_SQL = f"""WITH {_RANGES}
SELECT r.start_date, r.end_date, c.row_order, c.khis_uid, c.dataset
FROM ranges r, catalogue c
WHERE c.khis_uid IS NOT NULL AND NOT (c.dataset = 'Ver.2023' AND r.end_date < DATE '2024-02-29')"""

CATALOGUE_COVERAGE_SQL = """WITH cat AS (SELECT khis_uid, count(*) AS catalogue_rows FROM catalogue WHERE khis_uid IS NOT NULL GROUP BY khis_uid),
req AS (
  SELECT uid, count(*) AS requests FROM (
    SELECT DISTINCT request_id, unnest(string_split(dx, ';')) AS uid FROM analytics_responses)
  GROUP BY uid)
SELECT c.khis_uid, c.catalogue_rows,
  EXISTS (SELECT 1 FROM data_elements e WHERE e.system = 'KHIS' AND e.id = c.khis_uid) AS known,
  (SELECT count(*) FROM analytics_facts f WHERE f.dx_value = c.khis_uid) AS facts,
  coalesce((SELECT requests FROM req WHERE req.uid = c.khis_uid), 0) AS requests
FROM cat c"""

# Rows of the appended facts table without the ids and load times a load assigns.
APPEND_FACTS_ROWS_SQL = f"""WITH {FACTS_SQL}
SELECT countyName, subCountyName, wardName, facilityName, orgUnitID, siteCode, dx_value, start_date, end_date, period,
  value, data_element_name, data_element_code, program_area, dataset FROM analytics_facts
UNION ALL
SELECT countyName, subCountyName, wardName, facilityName, orgUnitID, siteCode, dx_value, start_date, end_date, period,
  value, data_element_name, data_element_code, program_area, dataset
FROM validated WHERE len(reasons) = 0"""

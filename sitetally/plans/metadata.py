"""Dimension jobs: decoding, refresh with validation, and checks on site codes and names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitetally.functions import text
from sitetally.operators import quality
from sitetally.operators.dimensions import (
    DIMENSION_KINDS,
    decoded_combos,
    metadata_rows,
    refresh_checks,
)
from sitetally.sinks.tables import new_table_path, read_latest, replace_table
from sitetally.sources.tables import Tables

KIND_TO_DIMENSION = {kind: dim for dim, kind in DIMENSION_KINDS.items()}


def refresh_dimensions(metadata: DataFrame, table: str) -> DataFrame:
    """Replaces each stored dimension (system, kind) whose refresh is valid, all of them at once.

    Returns the validation report. A dimension whose refresh is refused or missing stays as it was. The
    report has one row per (system, kind), so it is broadcast to select rows.
    """
    checks = refresh_checks(metadata)
    accepted = checks.filter("accepted").select("system", "kind")
    rows = metadata.join(F.broadcast(accepted), ["system", "kind"], "left_semi")
    stored = read_latest(metadata.sparkSession, table)
    if stored is not None:
        rows = rows.unionByName(stored.join(F.broadcast(accepted), ["system", "kind"], "left_anti"))
    replace_table(rows, table, ("system", "kind"))
    return checks


def metadata_refresh(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """Refresh of the stored element, option-combo and org-unit dimensions of both systems."""
    t = Tables(spark, tables_dir)
    path = table or new_table_path(spark, "dimensions")
    refresh_dimensions(metadata_rows(t.data_elements, t.option_combos, t.org_units), path)
    return read_latest(spark, path).select("system", "kind", "id", "name", "short_name", "code")


def replace_dimension(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """Validation report of each dimension refresh, applied to the stored dimensions."""
    t = Tables(spark, tables_dir)
    path = table or new_table_path(spark, "dimensions")
    checks = refresh_dimensions(metadata_rows(t.data_elements, t.option_combos, t.org_units), path)
    dim = F.create_map(*[x for k, d in KIND_TO_DIMENSION.items() for x in (F.lit(k), F.lit(d))])
    return checks.select(
        dim[F.col("kind")].alias("dimension"), "system", "rows", "null_ids", "repeated_ids", "accepted"
    )


def decode_category_combo(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Option-combo names split into age group, sex and HIV status."""
    return decoded_combos(Tables(spark, tables_dir).option_combos).select(
        "id", "system", "name", "age_group", "sex", "hiv_status"
    )


def decode_data_element(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Element names split into program area, service delivery, numerator/denominator and disaggregation."""
    parts = text.decode_data_element("name")
    return Tables(spark, tables_dir).data_elements.select(
        "id",
        "system",
        "name",
        *[parts[c].alias(c) for c in ("program_area", "service_del", "numerdom", "disaggregation")],
    )


def extract_form_code(spark: SparkSession, tables_dir: str) -> DataFrame:
    """KHIS form codes: the text after the last space of the element name."""
    elements = Tables(spark, tables_dir).data_elements.filter(F.col("system") == "KHIS")
    return elements.select("id", "name", text.form_code("name").alias("numerdom"))


def derive_modality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Testing modality of elements reporting received results."""
    return Tables(spark, tables_dir).data_elements.select("id", "name", text.modality("name").alias("modality"))


def normalize_site_code(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plain site codes of org units."""
    return Tables(spark, tables_dir).org_units.select("id", "code", text.site_code("code").alias("siteCode"))


def site_code_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Site codes held by more than one org unit of a system."""
    return quality.site_code_conflicts(Tables(spark, tables_dir).org_units)


def cross_system_site_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """KHIS and DATIM units sharing a site code whose names disagree."""
    return quality.cross_system_names(Tables(spark, tables_dir).org_units)


# Reference SQL (DuckDB) of the dimension queries, over the landed tables.

_SECOND = "string_split(name, ',')[least(2, len(string_split(name, ',')))]"
_THIRD = "string_split(name, ',')[least(3, len(string_split(name, ',')))]"

DECODE_CATEGORY_COMBO_SQL = f"""SELECT id, system, name, split_part(name, ',', 1) AS age_group,
  {_SECOND} AS sex, string_split(name, ',')[-1] AS hiv_status FROM option_combos"""

DECODE_DATA_ELEMENT_SQL = f"""SELECT id, system, name, split_part(name, '(', 1) AS program_area,
  {_SECOND} AS service_del, split_part(string_split(name, '(')[-1], ',', 1) AS numerdom,
  trim({_THIRD}) AS disaggregation FROM data_elements"""

EXTRACT_FORM_CODE_SQL = "SELECT id, name, string_split(name, ' ')[-1] AS numerdom FROM data_elements WHERE system = 'KHIS'"

DERIVE_MODALITY_SQL = f"""SELECT id, name,
  CASE WHEN lower(string_split(name, ':')[-1]) LIKE '%received results%'
       THEN trim(split_part(trim({_THIRD}), '/', 1)) END AS modality FROM data_elements"""

NORMALIZE_SITE_CODE_SQL = "SELECT id, code, trim(replace(code, 'Keipsl', '')) AS siteCode FROM org_units"

SITE_CODE_CONFLICTS_SQL = """WITH coded AS (
  SELECT system, id, name, trim(replace(code, 'Keipsl', '')) AS siteCode FROM org_units)
SELECT system, siteCode, count(*) AS units,
  list(id ORDER BY id, name) AS ids, list(name ORDER BY id, name) AS names
FROM coded WHERE siteCode IS NOT NULL AND siteCode <> ''
GROUP BY system, siteCode HAVING count(*) >= 2"""

CROSS_SYSTEM_SITE_NAMES_SQL = r"""WITH coded AS (
  SELECT system, id, name, trim(replace(code, 'Keipsl', '')) AS siteCode,
    lower(regexp_replace(regexp_replace(name, '\s+', ' ', 'g'), '^\s+|\s+$', '', 'g')) AS cmp
  FROM org_units)
SELECT k.siteCode, k.id AS khis_id, d.id AS datim_id, k.name AS khis_name, d.name AS datim_name
FROM coded k JOIN coded d ON d.siteCode = k.siteCode
WHERE k.system = 'KHIS' AND d.system = 'DATIM' AND k.siteCode IS NOT NULL AND k.siteCode <> ''
  AND k.cmp IS DISTINCT FROM d.cmp"""

_METADATA = """metadata AS (
  SELECT system, 'dataElements' AS kind, id, name, short_name, CAST(NULL AS VARCHAR) AS code FROM data_elements
  UNION ALL SELECT system, 'categoryOptionCombos', id, name, short_name, NULL FROM option_combos
  UNION ALL SELECT system, 'organisationUnits', id, name, short_name, code FROM org_units),
checks AS (
  SELECT system, kind, count(*) AS rows, count(*) FILTER (WHERE id IS NULL) AS null_ids,
    count(*) - count(DISTINCT id) - count(*) FILTER (WHERE id IS NULL) AS repeated_ids
  FROM metadata GROUP BY system, kind)"""

METADATA_REFRESH_SQL = f"""WITH {_METADATA}
SELECT m.* FROM metadata m JOIN checks c ON c.system = m.system AND c.kind = m.kind
WHERE c.null_ids = 0 AND c.repeated_ids = 0"""

REPLACE_DIMENSION_SQL = f"""WITH {_METADATA}
SELECT CASE kind WHEN 'dataElements' THEN 'data_elements' WHEN 'categoryOptionCombos' THEN 'option_combos'
                 ELSE 'org_units' END AS dimension,
  system, rows, null_ids, repeated_ids, null_ids = 0 AND repeated_ids = 0 AS accepted
FROM checks"""

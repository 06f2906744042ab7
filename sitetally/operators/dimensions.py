"""Dimension tables (elements, option combos, org units): decoding, enrichment and refresh checks.

Decoding runs on the dimension side, once per dimension row, before any join with the facts.
Elements and option combos are fixed-size catalogues and are broadcast; org units grow with the
data, so their join is left to Spark's size statistics and adaptive execution (broadcast when the
measured side is small, a skew-aware sort-merge join otherwise).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitetally.functions import text

DIMENSION_KINDS = {
    "data_elements": "dataElements",
    "option_combos": "categoryOptionCombos",
    "org_units": "organisationUnits",
}


def decoded_elements(elements: DataFrame) -> DataFrame:
    """Elements with program area, service delivery, numerator/denominator, disaggregation and modality.

    ``numerdom`` follows the system: the KHIS form code after the last space, or the DATIM part
    after the last '(' up to its first comma.
    """
    parts = text.decode_data_element("name")
    return elements.select(
        "system",
        "id",
        "name",
        parts["program_area"].alias("program_area"),
        parts["service_del"].alias("service_del"),
        F.when(F.col("system") == "KHIS", text.form_code("name")).otherwise(parts["numerdom"]).alias("numerdom"),
        parts["disaggregation"].alias("disaggregation"),
        parts["modality"].alias("modality"),
    )


def decoded_combos(combos: DataFrame) -> DataFrame:
    parts = text.decode_category_combo("name")
    return combos.select(
        "system",
        "id",
        "name",
        parts["age_group"].alias("age_group"),
        parts["sex"].alias("sex"),
        parts["hiv_status"].alias("hiv_status"),
    )


def decoded_org_units(org_units: DataFrame) -> DataFrame:
    return org_units.select("system", "id", "name", "code", text.site_code("code").alias("siteCode"))


def enrich_data_values(values: DataFrame, elements: DataFrame, combos: DataFrame, org_units: DataFrame) -> DataFrame:
    """Every data value with element, option-combo and org-unit names; orphans keep NULL names.

    Each dimension is matched on (system, id) exactly. Dimension ids are unique, so the row count
    of ``values`` is kept.
    """
    e = F.broadcast(elements.select("system", F.col("id").alias("dataElement"), F.col("name").alias("dataElementName")))
    c = F.broadcast(
        combos.select("system", F.col("id").alias("categoryOptionCombo"), F.col("name").alias("categoryOptionComboName"))
    )
    o = org_units.select(
        "system", F.col("id").alias("orgUnit"), F.col("name").alias("orgUnitName"), F.col("code").alias("orgUnitCode")
    )
    return (
        values.join(e, ["system", "dataElement"], "left")
        .join(c, ["system", "categoryOptionCombo"], "left")
        .join(o, ["system", "orgUnit"], "left")
    )


def metadata_rows(elements: DataFrame, combos: DataFrame, org_units: DataFrame) -> DataFrame:
    """The three dimensions as one table (system, kind, id, name, short_name, code)."""
    null_code = F.lit(None).cast("string")
    return (
        elements.select("system", F.lit("dataElements").alias("kind"), "id", "name", "short_name", null_code.alias("code"))
        .unionByName(
            combos.select(
                "system", F.lit("categoryOptionCombos").alias("kind"), "id", "name", "short_name", null_code.alias("code")
            )
        )
        .unionByName(
            org_units.select("system", F.lit("organisationUnits").alias("kind"), "id", "name", "short_name", "code")
        )
    )


def refresh_checks(metadata: DataFrame) -> DataFrame:
    """Per (system, kind): row count, NULL ids, repeated ids, and whether the refresh is accepted.

    A refresh replaces the stored dimension only when its ids are all present and unique.
    """
    return (
        metadata.groupBy("system", "kind")
        .agg(
            F.count("*").alias("rows"),
            F.count(F.when(F.col("id").isNull(), 1)).alias("null_ids"),
            F.count_distinct("id").alias("_distinct"),
        )
        .select(
            "system",
            "kind",
            "rows",
            "null_ids",
            (F.col("rows") - F.col("_distinct") - F.col("null_ids")).alias("repeated_ids"),
        )
        .withColumn("accepted", (F.col("null_ids") == 0) & (F.col("repeated_ids") == 0))
    )

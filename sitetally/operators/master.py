"""Master tables: current data values decoded with their dimensions, one row per current value.

Both systems share one plan: current values are joined to pre-decoded dimensions on (system, id)
and projected to the system's column list. The quarter column keeps the fixed October-year mapping
of the four reported quarters; every other period is 'N/A'.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitetally.functions.periods import fixed_fiscal_quarter
from sitetally.operators.dimensions import decoded_combos, decoded_elements, decoded_org_units

DECODED_COLUMNS = (
    "categoryOptionComboId",
    "categoryOptionComboName",
    "age_group",
    "sex",
    "hiv_status",
    "dataElementId",
    "dataElementName",
    "program_area",
    "service_del",
    "numerdom",
    "disaggregation",
    "modality",
    "siteCode",
    "orgUnitId",
    "orgUnitName",
    "period",
    "quarter",
    "value",
    "attributeOptionCombo",
)

MASTER_COLUMNS = {
    "DATIM": ("datim_data_id",) + DECODED_COLUMNS,
    "KHIS": DECODED_COLUMNS + ("khis_data_id",),
}

# Master columns that come from the element dimension, as named in the decoded element table.
ELEMENT_FIELDS = {
    "dataElementId": "id",
    "dataElementName": "name",
    "program_area": "program_area",
    "service_del": "service_del",
    "numerdom": "numerdom",
    "disaggregation": "disaggregation",
    "modality": "modality",
}


def relevant_values(values: DataFrame, elements: DataFrame, wanted: Sequence[tuple[Column, Column | None]]) -> DataFrame:
    """Keep the data values that some pair of ``wanted`` matches.

    A pair is a predicate over decoded element columns and one over the period, or None for all
    periods. Both depend on key columns only, so filtering before the upsert gives the same rows as
    filtering the finished master, with far less data in the upsert shuffle.
    """
    periods = [p for _, p in wanted]
    if all(p is not None for p in periods):
        values = values.filter(reduce(Column.__or__, periods))
    marks = [F.coalesce(e, F.lit(False)).alias(f"_wanted{i}") for i, (e, _) in enumerate(wanted)]
    keep = decoded_elements(elements).select(F.col("system").alias("_system"), F.col("id").alias("_element"), *marks)
    keep = keep.filter(reduce(Column.__or__, [F.col(f"_wanted{i}") for i in range(len(wanted))]))
    matches = reduce(Column.__or__, [F.col(f"_wanted{i}") & (F.lit(True) if p is None else p) for i, p in enumerate(periods)])
    same = (F.col("system") == F.col("_system")) & (F.col("dataElement") == F.col("_element"))
    return values.join(F.broadcast(keep), same & matches, "left_semi")


def build_master(current: DataFrame, elements: DataFrame, combos: DataFrame, org_units: DataFrame) -> DataFrame:
    """Decoded master rows for every current value, both systems, with ``system`` and ``data_id`` columns.

    ``current`` needs system, the five key columns, value and id (the lineage id of the value).
    """
    e = decoded_elements(elements).select(
        "system",
        F.col("id").alias("dataElement"),
        F.col("name").alias("dataElementName"),
        "program_area",
        "service_del",
        "numerdom",
        "disaggregation",
        "modality",
    )
    c = decoded_combos(combos).select(
        "system",
        F.col("id").alias("categoryOptionCombo"),
        F.col("name").alias("categoryOptionComboName"),
        "age_group",
        "sex",
        "hiv_status",
    )
    o = decoded_org_units(org_units).select(
        "system", F.col("id").alias("orgUnit"), F.col("name").alias("orgUnitName"), "siteCode"
    )
    joined = (
        current.join(F.broadcast(c), ["system", "categoryOptionCombo"], "left")
        .join(F.broadcast(e), ["system", "dataElement"], "left")
        .join(o, ["system", "orgUnit"], "left")
    )
    return joined.select(
        "system",
        F.col("id").alias("data_id"),
        F.col("categoryOptionCombo").alias("categoryOptionComboId"),
        "categoryOptionComboName",
        "age_group",
        "sex",
        "hiv_status",
        F.col("dataElement").alias("dataElementId"),
        "dataElementName",
        "program_area",
        "service_del",
        "numerdom",
        "disaggregation",
        "modality",
        "siteCode",
        F.col("orgUnit").alias("orgUnitId"),
        "orgUnitName",
        "period",
        fixed_fiscal_quarter("period").alias("quarter"),
        "value",
        "attributeOptionCombo",
    )


def master_for(master: DataFrame, system: str) -> DataFrame:
    """The master table of one system with its own column names and order."""
    id_name = "datim_data_id" if system == "DATIM" else "khis_data_id"
    return master.filter(F.col("system") == system).withColumn(id_name, F.col("data_id")).select(*MASTER_COLUMNS[system])

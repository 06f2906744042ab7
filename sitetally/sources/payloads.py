"""Readers of reporting-service payloads: data-value sets and metadata, landed as JSON text.

A payload is one JSON document per row (for example a landed HTTP body, or a file read with
``spark.read.text(path, wholetext=True)``). Readers parse with an explicit schema, so a missing
field is NULL and a payload without the expected array gives no rows. Positions within a payload
are kept, because they order deliveries for the upsert.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

DATA_VALUE_FIELDS = (
    "dataElement",
    "period",
    "orgUnit",
    "categoryOptionCombo",
    "attributeOptionCombo",
    "value",
    "storedBy",
    "created",
    "lastUpdated",
    "followup",
    "comment",
)

DATA_VALUE_SET_SCHEMA = T.StructType(
    [
        T.StructField(
            "dataValues",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField(f, T.BooleanType() if f == "followup" else T.StringType())
                        for f in DATA_VALUE_FIELDS
                    ]
                )
            ),
        )
    ]
)

METADATA_ITEM = T.StructType(
    [T.StructField("id", T.StringType()), T.StructField("name", T.StringType()), T.StructField("shortName", T.StringType())]
)
ORG_UNIT_ITEM = T.StructType(
    [T.StructField("id", T.StringType()), T.StructField("name", T.StringType()), T.StructField("code", T.StringType())]
)


def read_data_values(payloads: DataFrame, payload_col: str = "payload", keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per element of ``dataValues`` with its 0-based ``position`` and the eleven fields."""
    parsed = payloads.select(*keep, F.from_json(F.col(payload_col), DATA_VALUE_SET_SCHEMA).alias("_p"))
    exploded = parsed.select(*keep, F.posexplode(F.col("_p.dataValues")).alias("position", "_v"))
    return exploded.select(
        *keep, F.col("position").cast("int").alias("position"), *[F.col(f"_v.{f}").alias(f) for f in DATA_VALUE_FIELDS]
    )


def read_metadata(payloads: DataFrame, kind: str, payload_col: str = "payload", keep: tuple[str, ...] = ()) -> DataFrame:
    """Elements or option combos of payloads keyed by ``kind`` as (id, name, short_name) rows."""
    schema = T.StructType([T.StructField(kind, T.ArrayType(METADATA_ITEM))])
    parsed = payloads.select(*keep, F.from_json(F.col(payload_col), schema).alias("_p"))
    items = parsed.select(*keep, F.explode(F.col(f"_p.{kind}")).alias("_i"))
    return items.select(
        *keep, F.lit(kind).alias("kind"), F.col("_i.id").alias("id"), F.col("_i.name").alias("name"),
        F.col("_i.shortName").alias("short_name"),
    )


def read_org_units(payloads: DataFrame, payload_col: str = "payload", keep: tuple[str, ...] = ()) -> DataFrame:
    """Org units of ``organisationUnits`` payloads; short names are never requested, so NULL."""
    schema = T.StructType([T.StructField("organisationUnits", T.ArrayType(ORG_UNIT_ITEM))])
    parsed = payloads.select(*keep, F.from_json(F.col(payload_col), schema).alias("_p"))
    items = parsed.select(*keep, F.explode(F.col("_p.organisationUnits")).alias("_i"))
    return items.select(
        *keep,
        F.col("_i.id").alias("id"),
        F.col("_i.name").alias("name"),
        F.lit(None).cast("string").alias("short_name"),
        F.col("_i.code").alias("code"),
    )


def read_landed_payloads(spark, path: str) -> DataFrame:
    """Landed payload files, one document per file, as (path, payload) rows."""
    return spark.read.text(path, wholetext=True).select(
        F.input_file_name().alias("path"), F.col("value").alias("payload")
    )

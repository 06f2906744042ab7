"""NDW extract items: JSON objects per site, landed one row per item with the request they came from.

Each item becomes a typed site row. Code, name and county are kept only when they are JSON strings
(a facility code written as a number is treated as missing) and are stripped of edge white space.
The indicator comes from the request, never from the item.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitetally.functions import json as J
from sitetally.functions.text import strip_whitespace

NDW_COLUMNS = (
    "siteCode",
    "facilityName",
    "countyName",
    "ReportMonth_Year",
    "month",
    "year",
    "value",
    "program",
    "indicatorName",
)

# Fields of an item that become columns.
ITEM_FIELDS = ("FacilityCode", "FacilityName", "County", "period", "indicator_value")

NDW_INDICATORS = ("HTSTSTPOS", "PrEPNEW", "TXCURR", "HTSTST", "TXNEW")


def read_extract(pages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per element of the ``extract`` array of each page body that is no string, with its JSON text as ``item``."""
    # As texts, a string that holds an object looks like the object, so the types are read as well. They
    # are missing if some object of the page repeats a key.
    texts = F.from_json("body", "extract array<string>")["extract"].alias("item")
    types = F.transform(F.from_json("body", "extract array<variant>")["extract"], F.schema_of_variant)
    types = F.coalesce(types, F.array().cast("array<string>")).alias("type")
    items = pages.select(*keep, texts, types).select(*keep, F.inline(F.arrays_zip("item", "type")))
    return items.filter(F.coalesce(F.col("type") != "STRING", F.lit(True))).drop("type")


def parsed_items(items: DataFrame) -> DataFrame:
    """Items that are JSON objects, with the fields that are read here in ``_item``."""
    return items.withColumn("_item", J.object_fields("item", *ITEM_FIELDS)).filter(F.col("_item").isNotNull())


def clean_text_fields(items: DataFrame) -> DataFrame:
    """FacilityCode, FacilityName and County as stripped strings; non-string JSON values are NULL."""
    p = parsed_items(items)
    v = F.col("_item")
    return p.select(
        "request_id",
        strip_whitespace(J.string_value(v["FacilityCode"])).alias("FacilityCode"),
        strip_whitespace(J.string_value(v["FacilityName"])).alias("FacilityName"),
        strip_whitespace(J.string_value(v["County"])).alias("County"),
    )


def split_period(period):
    """(year, month) texts of an NDW period: characters 1-4 and 5-6; NULL when empty or NULL."""
    filled = F.length(period) > 0
    return F.when(filled, F.substring(period, 1, 4)), F.when(filled, F.substring(period, 5, 2))


def period_fields(items: DataFrame) -> DataFrame:
    p = parsed_items(items)
    period = J.plain_text(F.col("_item.period"))
    year, month = split_period(period)
    return p.select("request_id", period.alias("period"), year.alias("year"), month.alias("month"))


def ndw_rows(items: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed NDW fact rows after the columns to ``keep``, one per item that is a JSON object, repeats kept."""
    p = parsed_items(items)
    v = F.col("_item")
    period = J.plain_text(v["period"])
    year, month = split_period(period)
    cols = [
        strip_whitespace(J.string_value(v["FacilityCode"])).alias("siteCode"),
        strip_whitespace(J.string_value(v["FacilityName"])).alias("facilityName"),
        strip_whitespace(J.string_value(v["County"])).alias("countyName"),
        period.alias("ReportMonth_Year"),
        month.alias("month"),
        year.alias("year"),
        J.integral_value(v["indicator_value"]).alias("value"),
        F.lit(None).cast("string").alias("program"),
        F.col("indicator").alias("indicatorName"),
    ]
    return p.select(*keep, *cols)

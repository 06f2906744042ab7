"""Work planning of catalogue-driven pulls: filters, limits, units, batches and request paths.

A run is a date range and a catalogue. Units are (element, month) pairs, or (indicator, month) for
NDW. Months are run parameters, expanded per catalogue row with ``explode``, so no join is needed.
Per month, units are cut into requests of five consecutive catalogue rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

CATALOGUE_COLUMNS = ("row_order", "khis_uid", "data_element_name", "data_element_code", "program_area", "dataset")
ALL_AREAS = "all"
BATCH_SIZE = 5
OLD_VERSION_DATASET = "Ver.2023"
OLD_VERSION_CUTOFF = dt.date(2024, 2, 29)

# Relative request of the pivot-table analytics API for one batch of elements and one month,
# facility level (hierarchy level 5), names displayed, empty rows hidden.
ANALYTICS_REQUEST = (
    "/analytics?dimension=ou:LEVEL-5;&dimension=dx:{dx};&dimension=pe:{period};"
    "&displayProperty=NAME&showHierarchy=true&tableLayout=true&columns=dx;pe&rows=ou"
    "&hideEmptyRows=true&paging=false"
)


def months_between(start: dt.date, end: dt.date) -> list[str]:
    """Every calendar month (yyyyMM) from the month of ``start`` to that of ``end``."""
    out = []
    y, m = start.year, start.month
    while (y, m) <= (end.year, end.month):
        out.append(f"{y:04d}{m:02d}")
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


def filter_catalogue(catalogue: DataFrame, area: str = ALL_AREAS, dataset: str | None = None) -> DataFrame:
    """Catalogue rows of one program area (exact text; 'all' keeps every row) and optional dataset."""
    out = catalogue
    if area != ALL_AREAS:
        out = out.filter(F.col("program_area") == area)
    if dataset is not None:
        out = out.filter(F.col("dataset") == dataset)
    return out


def limit_catalogue(catalogue: DataFrame, n: int = 0) -> DataFrame:
    """The first ``n`` catalogue rows in file order; 0 keeps all of them."""
    if n == 0:
        return catalogue
    return catalogue.orderBy("row_order").limit(n)


def element_units(catalogue: DataFrame, months: Sequence[str]) -> DataFrame:
    """One unit per catalogue row with a uid and per month of the run."""
    return catalogue.filter(F.col("khis_uid").isNotNull()).withColumn(
        "period", F.explode(F.array(*[F.lit(m) for m in months]))
    )


def expand_work_units(catalogue: DataFrame, months: Sequence[str], indicators: Sequence[str]) -> DataFrame:
    """Analytics units (uid x month) and NDW units (indicator x month) of one run."""
    analytics = element_units(catalogue, months).select(
        F.lit("analytics").alias("kind"), F.col("khis_uid").alias("item"), "row_order", "period"
    )
    spark = catalogue.sparkSession
    ndw = spark.createDataFrame([(i,) for i in indicators], "item string").select(
        F.lit("ndw").alias("kind"),
        "item",
        F.lit(None).cast("bigint").alias("row_order"),
        F.explode(F.array(*[F.lit(m) for m in months])).alias("period"),
    )
    return analytics.unionByName(ndw)


def batch_units(units: DataFrame, size: int = BATCH_SIZE, uid_col: str = "khis_uid") -> DataFrame:
    """Per period, consecutive groups of ``size`` units in row_order: (period, batch_no, dx, n).

    The units of one period are bounded by the catalogue, so numbering them in one window per
    period stays small; each group holds at most ``size`` ids.
    """
    w = Window.partitionBy("period").orderBy("row_order")
    numbered = units.withColumn("batch_no", (F.floor((F.row_number().over(w) - 1) / size) + 1).cast("int"))
    grouped = numbered.groupBy("period", "batch_no").agg(
        F.array_sort(F.collect_list(F.struct("row_order", F.col(uid_col).alias("uid")))).alias("_units")
    )
    return grouped.select(
        "period",
        "batch_no",
        F.array_join(F.transform("_units", lambda u: u["uid"]), ";").alias("dx"),
        F.size("_units").cast("int").alias("n"),
    )


def build_requests(batches: DataFrame) -> DataFrame:
    """Relative analytics request path of each batch, ids and period inserted without escaping."""
    head, rest = ANALYTICS_REQUEST.split("{dx}")
    middle, tail = rest.split("{period}")
    return batches.withColumn("path", F.concat(F.lit(head), F.col("dx"), F.lit(middle), F.col("period"), F.lit(tail)))


# Relative request of one page of an NDW extract; the page and its size are filled in when it is asked.
NDW_REQUEST = "/api/Dataset/v2?pageNumber={page}&pageSize={page_size}&code=DEA&name=DataExchange&indicatorName="
NDW_PAGE_SIZE = 5000


def ndw_requests(units: DataFrame) -> DataFrame:
    """Adds the request path of each (indicator, period), for ``fetch_pages``; nothing is escaped."""
    return units.withColumn("path", F.concat(F.lit(NDW_REQUEST), "indicator", F.lit("&period="), "period"))


ROOT_UNITS = {"KHIS": "Tg5wNc8RyBe", "DATIM": "Jm2xKp7HvSu"}
METADATA_REQUESTS = {
    "dataElements": "/api/dataElements?fields=id,name,shortName&paging=false",
    "categoryOptionCombos": "/api/categoryOptionCombos?fields=id,name,shortName&paging=false",
    "organisationUnits": "/api/organisationUnits/{root}?fields=id,name,code&paging=false&includeDescendants=true",
}


def data_value_requests(datasets: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Adds the request path of the data values that each row's system and dataset hold for the dates."""
    root = F.create_map(*[F.lit(x) for pair in ROOT_UNITS.items() for x in pair])[F.col("system")]
    dates = F.lit(f"&startDate={start}&endDate={end}&orgUnit=")
    return datasets.withColumn("path", F.concat(F.lit("/api/dataValueSets?dataSet="), "dataset", dates, root, F.lit("&children=true")))


def metadata_requests(spark: SparkSession) -> DataFrame:
    """Requests of all metadata of both systems: system, kind and path."""
    asked = [(s, kind, path.format(root=unit)) for s, unit in ROOT_UNITS.items() for kind, path in METADATA_REQUESTS.items()]
    return spark.createDataFrame(asked, "system string, kind string, path string")


def refresh_requests(datasets: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Requests of a full refresh: data values of each (system, dataset), and each system's metadata.

    Ids are inserted without escaping; hosts and credentials belong to the transport.
    """
    values = data_value_requests(datasets.select("system", "dataset").distinct(), start, end).select(
        "system", F.lit("dataValueSets").alias("kind"), "dataset", "path"
    )
    return values.unionByName(metadata_requests(datasets.sparkSession), allowMissingColumns=True)


def run_units(ranges: DataFrame, catalogue: DataFrame, cutoff: dt.date = OLD_VERSION_CUTOFF) -> DataFrame:
    """Catalogue elements of each run (start_date, end_date), gated by dataset version."""
    old = F.coalesce(F.col("dataset") == OLD_VERSION_DATASET, F.lit(False))
    sheet = catalogue.filter(F.col("khis_uid").isNotNull()).select("row_order", "khis_uid", "dataset", old.alias("_old"))
    early = F.coalesce(F.col("end_date") < F.lit(cutoff), F.lit(False))
    allowed = F.when(early, F.array(F.lit(False))).otherwise(F.array(F.lit(False), F.lit(True)))
    runs = ranges.select("start_date", "end_date", F.explode(allowed).alias("_old"))
    return runs.join(F.broadcast(sheet), "_old").select("start_date", "end_date", "row_order", "khis_uid", "dataset")


def gate_dataset_version(units: DataFrame, cutoff: dt.date = OLD_VERSION_CUTOFF) -> DataFrame:
    """Drops old-version (Ver.2023) units from runs whose end date is before ``cutoff``."""
    old = (F.col("dataset") == OLD_VERSION_DATASET) & (F.col("end_date") < F.lit(cutoff))
    return units.filter(~F.coalesce(old, F.lit(False)))

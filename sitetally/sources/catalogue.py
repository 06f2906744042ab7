"""The element catalogue of an analytics pull: a sheet of elements in file order.

Headers are stripped of stray white space and the file position is kept as ``row_order`` (1-based),
because batches of five follow the sheet's order. The sheet is a fixed-size list of a few hundred
elements, so it is read as one file and numbered in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sitetally.sinks.tables import CSV_OPTIONS

# Sheet headers and the column names used here.
CATALOGUE_HEADERS = {
    "KHIS UID": "khis_uid",
    "Data Element Name": "data_element_name",
    "Data Element Code": "data_element_code",
    "Program Area": "program_area",
    "Dataset": "dataset",
}


def read_catalogue(spark: SparkSession, path: str) -> DataFrame:
    """The catalogue CSV at ``path`` with named columns and its 1-based file order.

    Columns are found by their header, in any order. Cells keep their text as it is: spaces at the ends,
    line breaks and leading zeros too. An empty cell is NULL.
    """
    # Cells may hold line breaks, so one task reads the file from end to end.
    raw = spark.read.options(**CSV_OPTIONS, multiLine=True, inferSchema=False).csv(path)
    raw = raw.toDF(*[c.strip() for c in raw.columns])
    cells = [F.nullif(f"`{header}`", F.lit("")).alias(name) for header, name in CATALOGUE_HEADERS.items() if header in raw.columns]
    place = F.row_number().over(Window.orderBy("_place")).cast("bigint").alias("row_order")
    return raw.select(*cells, F.monotonically_increasing_id().alias("_place")).select(place, "*").drop("_place")

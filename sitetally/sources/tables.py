"""Scans of stored tables: Parquet folders by name, or a JDBC table read in parallel slices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Declared layouts of the landed tables. Reading with a declared schema checks the layout and
# spares Spark a footer-reading job per table to infer it.
SCHEMAS = {
    "data_values": (
        "batch_id bigint, seq int, fetched_at timestamp, system string, dataset string, dataElement string, "
        "period string, orgUnit string, categoryOptionCombo string, attributeOptionCombo string, value string, "
        "storedBy string, created string, lastUpdated string, followup boolean, comment string"
    ),
    "data_elements": "id string, system string, name string, short_name string",
    "option_combos": "id string, system string, name string, short_name string",
    "org_units": "id string, system string, name string, short_name string, code string",
    "catalogue": (
        "row_order bigint, khis_uid string, data_element_name string, data_element_code string, "
        "program_area string, dataset string"
    ),
    "ndw_items": "request_id bigint, indicator string, period string, page int, fetched_at timestamp, item string",
    "analytics_responses": (
        "request_id bigint, dx string, period string, ou_root string, start_date date, end_date date, "
        "fetched_at timestamp, status int, body string"
    ),
    "load_ledger": "id bigint, dx_value string, period string, status string, updated_at timestamp",
    "analytics_facts": (
        "id bigint, countyName string, subCountyName string, wardName string, facilityName string, "
        "orgUnitID string, siteCode string, dx_value string, start_date date, end_date date, period string, "
        "value bigint, data_element_name string, data_element_code string, program_area string, dataset string, "
        "created_at timestamp, updated_at timestamp"
    ),
    "org_unit_tree": "id string, system string, name string, parent_id string, level int",
    "ndw_stock": "item_id bigint, indicator string, period string, item string",
}
TABLES = tuple(SCHEMAS)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def scan_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A landed table of the folder ``tables_dir`` (``<name>.parquet``), read with its declared layout."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(tables_dir, name))


def scan_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """A database table or query; with a numeric ``partition_column`` it is read in parallel slices."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions or 8))
        )
    return reader.load()


class Tables:
    """Lazy accessor for the tables of one folder: ``Tables(spark, path).data_values``."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        df = scan_table(self.spark, self.tables_dir, name)
        setattr(self, name, df)
        return df


def spread(df: DataFrame, fan_out: int = 16) -> DataFrame:
    """Spreads a scan that arrived in fewer partitions than the cluster has cores.

    A landed table written as one large file (or one row group) is read by a single task, which
    would then do all the map-side work of a merge alone. The scan is spread over at most
    ``fan_out`` times its splits (and no more partitions than there are cores), so a mid-sized
    input on a large cluster is not cut into thousands of slivers. Large inputs already come in
    many splits, and for them this is a no-op. Apply it to a plain scan: counting the partitions
    of a plan with joins would already run parts of it.
    """
    try:
        cores = df.sparkSession.sparkContext.defaultParallelism
        splits = df.rdd.getNumPartitions()
    except Exception:
        return df
    if splits >= cores:
        return df
    return df.repartition(min(cores, splits * fan_out))

"""Stored tables on plain Parquet: upsert by partition, replace, append and CSV reports.

Where stored tables live: under the cluster's shared checkpoint folder (``spark.checkpoint.dir``)
unless the caller passes a path. On a local session without that setting a fresh temporary folder
is used; on a cluster the setting is required, because a machine-local folder would not survive
the loss of an executor.

Partitioned writes go straight from the partitions of the merge that produced the rows: each task
writes one file per table partition it holds (the writer sorts locally), with no extra shuffle.

Upserts only append: every load adds its rows with their arrival order, and reading the table keeps
the latest row of each key. A load that stops midway has added nothing, as Spark moves a write's
files in at the end; a load that runs twice adds rows that read as one. Full refreshes write a new
version beside the old one and then switch to it. ``compact_table`` writes the
merged rows to a new path now and then, so that reads stay cheap.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sitetally.functions.periods import MONTH_PATTERN, QUARTER_PATTERN

PARTITION_COLUMN = "_part"
OTHER_PARTITION = "other"
VERSION_LOG = "log"


def work_root(spark: SparkSession) -> str:
    """Shared folder for stored tables and checkpoints, taken from the session's settings."""
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running stored-table jobs")
        configured = tempfile.mkdtemp(prefix="sitetally-")
        spark.conf.set("spark.checkpoint.dir", configured)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(configured)
    return configured.rstrip("/")


def new_table_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique path for a stored table of this run."""
    return f"{work_root(spark)}/sitetally-tables/{name}-{uuid.uuid4().hex[:12]}"


def saved(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder, so lost executors cost nothing."""
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)


def read_table(spark: SparkSession, path: str) -> DataFrame | None:
    """The stored table at ``path``, or None when it does not exist yet.

    The partition column is read as text: left to inference, partitions that all look like
    numbers would come back as integers.
    """
    try:
        inferred = spark.read.parquet(path).schema
    except AnalysisException as e:
        if e.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):  # no folder, or no file in it
            return None
        raise
    fields = [
        T.StructField(f.name, T.StringType(), True) if f.name == PARTITION_COLUMN else f for f in inferred.fields
    ]
    return spark.read.schema(T.StructType(fields)).parquet(path)


def period_partition(period_col: str = "period"):
    """Partition value of a period: the period itself when it is a valid month or quarter."""
    p = F.col(period_col)
    return F.when(p.rlike(MONTH_PATTERN) | p.rlike(QUARTER_PATTERN), p).otherwise(F.lit(OTHER_PARTITION))


def _write_partitions(df: DataFrame, path: str, mode: str) -> None:
    (
        df.write.mode(mode)
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(PARTITION_COLUMN)
        .parquet(path)
    )


def upsert_table(path: str, batch: DataFrame) -> None:
    """Add ``batch`` to the table at ``path``; ``read_current`` then lets its rows replace older ones.

    ``batch`` carries the key, the columns that order arrivals, and the partition column ``_part``.
    """
    append_rows(batch, path, (PARTITION_COLUMN,))


def read_current(
    spark: SparkSession,
    path: str,
    key: tuple[str, ...] = ("id",),
    order: tuple[str, ...] = ("fetched_at", "batch_id", "seq"),
) -> DataFrame:
    """The stored table's current rows: for each key the latest by ``order``. NULLs in a key are equal.

    A key always lies in one partition, so a filter on ``_part`` reads and merges only the partitions it names.
    """
    w = Window.partitionBy(PARTITION_COLUMN, *key).orderBy(*[F.col(c).desc() for c in order])
    stored = read_table(spark, path)
    if stored is None:
        raise ValueError(f"no table at {path}")
    return stored.withColumn("_rank", F.row_number().over(w)).filter("_rank = 1").drop("_rank")


def compact_table(spark: SparkSession, path: str, new_path: str, **merge) -> DataFrame:
    """Write the current rows of the table at ``path`` to ``new_path``; the old table stays as it is."""
    _write_partitions(read_current(spark, path, **merge), new_path, "errorifexists")
    return spark.read.parquet(new_path)


def replace_table(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> None:
    """Full refresh: the table at ``path`` becomes exactly ``df``, which may read the table itself.

    The rows go to a folder of their own, and a line in the table's log then makes them the current ones.
    So a stop at any moment leaves the old or the new table, and whoever reads the old one can finish.
    Earlier versions stay until they are cleaned up.
    """
    spark = df.sparkSession
    name = f"version-{uuid.uuid4().hex}"
    append_rows(df, f"{path}/{name}", partition_by)
    log = read_table(spark, f"{path}/{VERSION_LOG}")
    last = log.agg(F.max("number")).first()[0] if log is not None else 0
    append_rows(spark.createDataFrame([(last + 1, name)], "number long, name string"), f"{path}/{VERSION_LOG}")


def read_latest(spark: SparkSession, path: str) -> DataFrame | None:
    """The table that ``replace_table`` keeps at ``path``, or None when it does not exist yet."""
    log = read_table(spark, f"{path}/{VERSION_LOG}")
    if log is None:
        return None
    return read_table(spark, f"{path}/{log.orderBy(F.desc('number'), 'name').first().name}")


def append_rows(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> None:
    """Append to the table at ``path``, creating it when absent."""
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


# CSV options that keep text exactly as it is: no trimming of leading or trailing white space.
# Quotes inside a text are doubled, as CSV readers expect.
CSV_OPTIONS = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def write_csv_report(df: DataFrame, path: str) -> None:
    """Report as CSV with a header and no index column, rows in the order of ``df``.

    The part files follow the order of their names.
    CSV cannot tell an empty text from a missing one; both are written empty.
    """
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def export_by_source(df: DataFrame, path: str, sources: tuple[str, ...]) -> None:
    """One CSV dataset (folder) per source, each file with a header; a source without rows gets one too.

    ``df`` is read once for each source, so pass a saved table.
    """
    for source in sources:
        df.filter(F.col("source") == source).drop("source").write.mode("overwrite").options(**CSV_OPTIONS).csv(f"{path}/source={source}")

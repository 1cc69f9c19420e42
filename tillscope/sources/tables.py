"""Reading the Parquet tables of a folder with their declared schemas."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillscope.sources.schemas import SCHEMAS


def table_path(folder: str, name: str, fmt: str = "parquet") -> str:
    """Location of table ``name`` inside ``folder``: ``<name>.parquet`` or ``<name>.csv`` (file or folder)."""
    return f"{folder.rstrip('/')}/{name}.{fmt}"


def read_table(spark: SparkSession, folder: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one table lazily with its declared schema, so filters and projections reach the scan.

    ``fmt`` is 'parquet' (default) or 'csv' (header row, values parsed by the declared schema; no
    inference pass over the data).  CSV values may hold line breaks (review comments), so each CSV
    file is parsed by one task: CSV tables should be stored as many part files.
    """
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    if fmt == "csv":
        reader = reader.option("header", True).option("multiLine", True).option("mode", "FAILFAST")
        return reader.csv(table_path(folder, name, "csv"))
    return reader.parquet(table_path(folder, name))


def table_stamp(spark: SparkSession, folder: str, name: str) -> tuple[str, str, int, int]:
    """(application, location, modification time, size): a key for what a session derives from a table's contents."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(table_path(folder, name))
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    summary = fs.getContentSummary(path)
    return spark.sparkContext.applicationId, table_path(folder, name), int(fs.getFileStatus(path).getModificationTime()), int(summary.getLength())


def read_tables(spark: SparkSession, folder: str, names: list[str], fmt: str = "parquet") -> dict[str, DataFrame]:
    """Read several tables by name into a dict of lazy DataFrames."""
    return {n: read_table(spark, folder, n, fmt) for n in names}


def table_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table: ``table_name`` and ``rows`` (all rows, repeated rows included).

    Each count is a global aggregate with map-side partial counts; the union runs them in one job.
    """
    parts = [
        df.groupBy().agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, parts)

"""Writers: CSV exports for reporting tools and Parquet tables for downstream jobs.

Writers never delete: each run writes a new version folder ``<table>/v=<run id>`` (run ids sort by
time), and readers take the newest finished version.  A rerun therefore supersedes earlier output
without removing it, and a failed run never damages the previous version.  ``publish_csv`` gives an export
one lasting name in the catalog, for reporting tools that know nothing of versions.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession


def new_version(table: str) -> str:
    """A fresh, time-ordered version folder under ``table``."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{table.rstrip('/')}/v={stamp}-{uuid.uuid4().hex[:8]}"


def write_csv(df: DataFrame, table: str, single_file: bool = True) -> str:
    """Write ``df`` as CSV with a header into a new version of ``table``; returns the version folder.

    ``single_file`` funnels the rows through one writer task and is meant for bounded summaries
    (KPI tables, profiles, cohort cells).  Row-level exports pass ``single_file=False`` so every
    partition writes its own part file in parallel.  Timestamps keep their microseconds and text
    keeps its leading and trailing blanks.
    """
    path = new_version(table)
    writer = (df.coalesce(1) if single_file else df).write.mode("errorifexists").option("header", True)
    writer = writer.option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
    writer.option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").csv(path)
    return path


def publish_csv(df: DataFrame, table: str, name: str, single_file: bool = True) -> str:
    """Write ``df`` like ``write_csv`` and let catalog table ``name`` show it; returns the version folder.

    The first call creates an external table.  Later calls move its location once the new version is
    complete, so a reader of ``name`` sees the rows of exactly one run, and a failed run changes nothing.
    A table of that name which is not such an export, or has other columns, raises ValueError before
    anything is written.
    """
    spark = df.sparkSession
    columns = [(f.name, f.dataType) for f in df.schema.fields]
    known = spark.catalog.tableExists(name)
    if known:
        if spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise ValueError(f"{name} is not an export: its own files would be lost from view")
        if [(f.name, f.dataType) for f in spark.table(name).schema.fields] != columns:
            raise ValueError(f"{name} has other columns than this export; publish it under a new name")
    version = write_csv(df, table, single_file)
    if known:
        location = version.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{location}'")
        spark.catalog.refreshTable(name)
    else:
        spark.catalog.createTable(
            name, path=version, source="csv", schema=df.schema, header="true", multiLine="true", mode="FAILFAST",
            timestampNTZFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
        )
    return version


def write_table(df: DataFrame, table: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as Parquet into a new version of ``table``, optionally partitioned for pruning."""
    path = new_version(table)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def latest_version(spark: SparkSession, table: str) -> str:
    """The newest finished version folder of ``table`` (one holding a _SUCCESS marker)."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(table)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    done = [
        s.getPath().getName()
        for s in (fs.listStatus(path) if fs.exists(path) else [])
        if s.isDirectory() and s.getPath().getName().startswith("v=")
        and fs.exists(jvm.org.apache.hadoop.fs.Path(s.getPath(), "_SUCCESS"))
    ]
    if not done:
        raise FileNotFoundError(f"no finished version under {table}")
    return f"{table.rstrip('/')}/{max(done)}"

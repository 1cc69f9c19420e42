"""Table profiling and positive-rate breakdowns (shape, missing values, numeric summary, rates by group).

Per-column statistics are computed for all columns in one aggregate and turned into rows with
``stack``; rates for several dimensions come from one ``unpivot`` pass instead of one scan each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillscope.functions import pct
from tillscope.operators.ranking import attach_row, exact_quantiles

QUARTILES = [0.25, 0.5, 0.75]
NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def table_overview(df: DataFrame) -> DataFrame:
    """One row per column in table order: ordinal, name, SQL type, and the table's row and column counts."""
    spark = df.sparkSession
    fields = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)]
    columns = spark.createDataFrame(fields, "ordinal int, column_name string, data_type string")
    total = df.agg(F.count(F.lit(1)).alias("total_rows"))
    return attach_row(columns, total).select(
        "ordinal", "column_name", "data_type", "total_rows", F.lit(len(fields)).cast("int").alias("total_columns")
    ).orderBy("ordinal")


def head_rows(df: DataFrame, key: str, n: int = 5) -> DataFrame:
    """The first ``n`` rows by ``key`` (a top-k, planned without a full sort)."""
    return df.orderBy(key).limit(n)


def missing_counts(df: DataFrame, blank_as_null: bool = False) -> DataFrame:
    """Missing values per column: NULL, NaN for floating columns, and with ``blank_as_null`` blank text."""
    aggs = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        missing = c.isNull()
        if isinstance(f.dataType, (T.FloatType, T.DoubleType)):
            missing = missing | F.isnan(c)
        if blank_as_null and isinstance(f.dataType, T.StringType):
            missing = missing | c.rlike(r"^\s*$")
        aggs.append(F.count(F.when(missing, 1)).alias(f.name))
    wide = df.agg(*aggs)
    return wide.unpivot([], [f"`{f.name}`" for f in df.schema.fields], "column_name", "missing")


def numeric_columns(df: DataFrame) -> list[str]:
    """Names of the numeric columns of ``df`` in table order."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC_TYPES)]


def describe_numeric(df: DataFrame, columns: list[str] | None = None, approximate: bool = False, accuracy: int = 10_000) -> DataFrame:
    """count, mean, sample std, min, quartiles and max of each numeric column over non-NULL values.

    The columns are unpivoted into (column, value) rows, so every statistic of every column comes
    from one pass.  Quartiles are exact with linear interpolation (position q(n-1)), or with
    ``approximate`` taken from a quantile sketch with rank error at most 1/``accuracy`` of the count.
    """
    columns = columns or numeric_columns(df)
    long = df.select(*[F.col(c).cast("double").alias(c) for c in columns]).unpivot(
        [], columns, "column_name", "v"
    ).filter(F.col("v").isNotNull())
    base = long.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("count"), F.avg("v").alias("mean"), F.stddev_samp("v").alias("std"),
        F.min("v").alias("min"), F.max("v").alias("max"),
    )
    if approximate:
        quart = long.groupBy("column_name").agg(F.percentile_approx("v", QUARTILES, accuracy).alias("q")).select(
            "column_name", *[F.col("q")[i].cast("double").alias(f"q{i}") for i in range(3)]
        )
    else:
        quart = exact_quantiles(long, "v", QUARTILES, group_cols=["column_name"])
    order = F.array_position(F.array(*[F.lit(c) for c in columns]), F.col("column_name"))
    return base.join(quart, "column_name").orderBy(order).select(
        "column_name", F.col("count").cast("long"), "mean", "std", "min",
        F.col("q0").alias("p25"), F.col("q1").alias("p50"), F.col("q2").alias("p75"), "max",
    )


def rate_by_group(df: DataFrame, dimensions: list[str], positive: F.Column) -> DataFrame:
    """Rows, positives and positive % per (dimension, level) for several dimensions in one pass.

    Levels are the column values as text (compared exactly).
    """
    flagged = df.select(*[F.col(d).cast("string").alias(d) for d in dimensions], F.when(positive, 1).otherwise(0).alias("__y"))
    long = flagged.unpivot(["__y"], dimensions, "dimension", "level")
    agg = long.groupBy("dimension", "level").agg(
        F.count(F.lit(1)).alias("customers"), F.sum("__y").cast("long").alias("churned")
    )
    return agg.withColumn("churn_rate_pct", pct("churned", "customers"))


def bands_table(spark: SparkSession, labels: list[str], name: str, order_name: str) -> DataFrame:
    """A fixed (label, order) list as a small literal table."""
    return spark.createDataFrame([(b, i + 1) for i, b in enumerate(labels)], f"{name} string, {order_name} int")


def rate_by_band(
    df: DataFrame,
    value: str,
    edges: list[int],
    labels: list[str],
    positive: F.Column,
    band_name: str = "tenure_band",
    order_name: str = "band_order",
) -> DataFrame:
    """Positive rate per right-closed band (edges[i], edges[i+1]]; values outside get no band.

    Every band is present (an empty one has 0 rows and a NULL rate).
    """
    v = F.col(value)
    band = None
    for i, label in enumerate(labels):
        cond = (v > edges[i]) & (v <= edges[i + 1])
        band = F.when(cond, i + 1) if band is None else band.when(cond, i + 1)
    counts = (
        df.select(band.alias(order_name), F.when(positive, 1).otherwise(0).alias("__y"))
        .filter(F.col(order_name).isNotNull())
        .groupBy(order_name)
        .agg(F.count(F.lit(1)).alias("customers"), F.sum("__y").cast("long").alias("churned"))
    )
    full = bands_table(df.sparkSession, labels, band_name, order_name).join(counts, order_name, "left")
    full = full.fillna(0, ["customers", "churned"])
    return full.select(
        band_name, order_name, F.col("customers").cast("long"), F.col("churned").cast("long"),
        pct("churned", "customers").alias("churn_rate_pct"),
    )

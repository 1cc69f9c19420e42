"""Data-quality checks, deduplication and label profiling.

Whole-row duplicate detection is one shuffle on all columns (``groupBy(*columns).count()``) with
map-side partial counts, so a row repeated many times costs one row per task.  Every report is a
single aggregate; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillscope.functions import pct

NUMBER_TEXT = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def quality_checks(df: DataFrame, amount: str = "Amount", label: str = "Class") -> DataFrame:
    """Validation report (nothing removed): surplus duplicate rows, negative amounts, label values, positives."""
    groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__n"))
    agg = groups.agg(
        F.sum("__n").alias("total_rows"),
        F.sum(F.col("__n") - 1).alias("duplicate_rows"),
        F.sum(F.when(F.col(amount) < 0, F.col("__n")).otherwise(0)).alias("negative_amounts"),
        F.count_distinct(label).alias("label_values"),
        F.sum(F.when(F.col(label) == 1, F.col("__n")).otherwise(0)).alias("positives"),
    )
    return agg.select(
        F.col("total_rows").cast("long"),
        F.col("duplicate_rows").cast("long"),
        F.col("negative_amounts").cast("long"),
        (F.col("negative_amounts") > 0).alias("has_negative_amount"),
        F.col("label_values").cast("long"),
        (F.col("label_values") == 2).alias("label_is_binary"),
        F.col("positives").cast("long"),
    )


def deduplicate(df: DataFrame) -> DataFrame:
    """Distinct rows: two rows are duplicates only when every column is equal; one copy is kept."""
    return df.dropDuplicates()


def class_distribution(df: DataFrame, label: str, count_name: str = "rows") -> DataFrame:
    """Count and percent of all rows per label value (percent is a window over the tiny aggregate)."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias(count_name))
    return counts.withColumn("pct", pct(count_name, F.sum(count_name).over(Window.partitionBy())))


def class_histogram(df: DataFrame, value: str = "Amount", label: str = "Class", bins: int = 50) -> DataFrame:
    """Density histogram per class over each class's own [min, max] in ``bins`` equal bins.

    Bin k holds lo + (k-1)w <= x < lo + kw, the last bin also x = hi; a class with one distinct value
    uses [lo - 0.5, hi + 0.5].  Empty bins are present with count 0; density = count / (n * w).
    The per-class range table (one row per class) is broadcast to the rows.
    """
    spark = df.sparkSession
    ranges = df.groupBy(label).agg(
        F.min(value).alias("lo0"), F.max(value).alias("hi0"), F.count(F.lit(1)).alias("class_rows")
    )
    same = F.col("lo0") == F.col("hi0")
    ranges = ranges.select(
        label, "class_rows",
        F.when(same, F.col("lo0") - 0.5).otherwise(F.col("lo0")).alias("lo"),
        F.when(same, F.col("hi0") + 0.5).otherwise(F.col("hi0")).alias("hi"),
    ).withColumn("w", (F.col("hi") - F.col("lo")) / F.lit(float(bins)))
    x, lo, w = F.col(value), F.col("lo"), F.col("w")
    k0 = F.floor((x - lo) / w) + 1
    k = F.when(x < lo + (k0 - 1) * w, k0 - 1).when(x >= lo + k0 * w, k0 + 1).otherwise(k0)
    k = F.least(F.greatest(k, F.lit(1)), F.lit(bins))
    counts = (
        df.select(label, value).join(F.broadcast(ranges), label)
        .groupBy(label, k.cast("int").alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    )
    grid = ranges.select(label, "class_rows", "lo", "w", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    return grid.join(counts, [label, "bin"], "left").fillna(0, ["count"]).select(
        label,
        "bin",
        (lo + (F.col("bin") - 1) * w).alias("bin_start"),
        (lo + F.col("bin") * w).alias("bin_end"),
        F.col("count").cast("long").alias("count"),
        (F.col("count") / (F.col("class_rows") * w)).alias("density"),
    )


def parsed_number(column: str) -> Column:
    """A text column as a number after trimming, NULL where it is none."""
    text = F.trim(F.col(column))
    return F.when(text.rlike(NUMBER_TEXT), F.nullif(text.try_cast("double"), F.lit(float("nan"))))


def coerce_numeric(df: DataFrame, column: str) -> DataFrame:
    """Parse a text column as a decimal number after trimming; rows that do not parse are dropped."""
    return df.withColumn(column, parsed_number(column)).filter(F.col(column).isNotNull())

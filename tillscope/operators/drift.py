"""How far the values of a model's features have moved since its training history."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillscope.operators.ranking import cumulative_counts


def feature_drift(history: DataFrame, feed: DataFrame, features: Sequence[str]) -> DataFrame:
    """Exact medians of each feature in both tables, and the greatest distance of their distribution functions.

    Repeated rows count once.  Values of all features are counted in one pass; no column is sorted by a
    single task.  NULL values don't count.
    """
    def values(table: DataFrame, count: str, other: str) -> DataFrame:
        long = table.dropDuplicates().select(*(F.col(f).cast("double") for f in features)).unpivot([], list(features), "feature", "value")
        return long.where("value is not null").groupBy("feature", "value").agg(F.count(F.lit(1)).alias(count)).withColumn(other, F.lit(0).cast("long"))

    both = values(history, "h", "f").unionByName(values(feed, "f", "h")).groupBy("feature", "value").agg(F.sum("h").alias("h"), F.sum("f").alias("f"))
    ranked = cumulative_counts(both, "value", ["h", "f"], group_cols=["feature"])

    def median(c: str) -> Column:
        at = lambda rank: F.max(F.when((F.col(f"{c}_before") <= rank) & (rank < F.col(f"{c}_before") + F.col(c)), F.col("value")))
        total = F.col(f"{c}_total")
        return (at(F.floor((total - 1) / 2)) + at(F.floor(total / 2))) / 2

    up_to = lambda c: F.try_divide((F.col(f"{c}_before") + F.col(c)).cast("double"), F.col(f"{c}_total").cast("double"))
    return ranked.groupBy("feature").agg(
        median("h").alias("history_median"), median("f").alias("feed_median"), F.max(F.abs(up_to("h") - up_to("f"))).alias("ks_distance")
    )

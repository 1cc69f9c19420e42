"""Exact order statistics without a single-partition sort.

``cumulative_counts`` gives each distinct value the total count of all smaller values.  Distinct values
are dealt out to contiguous ranges, as many as keep each within ``RANGE_ROWS`` values; the running sum
is a window partitioned by range, so no task sorts more than that, and a small per-range table of
offsets (one row per range) is joined back.  Exact AUC and exact quantiles are built on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillscope.session import cut_lineage

RANGE_ROWS = 1_000_000


def scalars(one_row: DataFrame) -> dict[str, F.Column]:
    """The values of a one-row DataFrame (an aggregate) as typed literal columns.

    Runs the aggregate once; only that single row reaches the driver.
    """
    row = one_row.first()
    return {
        f.name: F.lit(row[f.name] if row is not None else None).cast(f.dataType) for f in one_row.schema.fields
    }


def attach_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the values of a one-row aggregate to every row of ``df`` as literal columns.

    Binding the values as constants keeps the plan a plain projection (no join), and Catalyst can
    fold them into filters and expressions downstream.
    """
    return df.withColumns(scalars(one_row))


def cumulative_counts(
    counts: DataFrame, order_col: str, sum_cols: list[str], buckets: int | None = None, group_cols: list[str] | None = None
) -> DataFrame:
    """For one row per distinct ``order_col`` (per group): add ``<c>_before`` (sum of ``c`` over smaller
    values of the same group) and ``<c>_total`` (the group's total of ``c``) for every ``c`` in ``sum_cols``.

    ``group_cols`` run several independent orderings in one pass (e.g. one per column of a table).  The number
    of ranges, ``buckets``, follows from the number of distinct values unless given.
    """
    groups = list(group_cols or [])
    if buckets is None:
        counts = cut_lineage(counts)
        buckets = -(-counts.count() // RANGE_ROWS)
    if buckets <= 1:
        group = Window.partitionBy(*groups)
        smaller = group.orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
        return counts.select(
            "*", *(F.coalesce(F.sum(c).over(smaller), F.lit(0)).alias(f"{c}_before") for c in sum_cols),
            *(F.sum(c).over(group).alias(f"{c}_total") for c in sum_cols),
        )
    # Stored, because what a range holds must not change between the jobs that read it.
    b = cut_lineage(counts.repartitionByRange(buckets, *groups, order_col).withColumn("__b", F.spark_partition_id()))
    within = Window.partitionBy(*groups, "__b").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    b = b.select("*", *[F.coalesce(F.sum(c).over(within), F.lit(0)).alias(f"__{c}_in") for c in sum_cols])
    per_bucket = b.groupBy(*groups, "__b").agg(*[F.sum(c).alias(f"__{c}_t") for c in sum_cols])
    lower = Window.partitionBy(*groups).orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(*groups)
    offsets = per_bucket.select(
        *groups,
        "__b",
        *[F.coalesce(F.sum(f"__{c}_t").over(lower), F.lit(0)).alias(f"__{c}_off") for c in sum_cols],
        *[F.sum(f"__{c}_t").over(everything).alias(f"{c}_total") for c in sum_cols],
    )
    joined = b.join(offsets, [*groups, "__b"])
    return joined.select(
        *counts.columns,
        *[(F.col(f"__{c}_in") + F.col(f"__{c}_off")).alias(f"{c}_before") for c in sum_cols],
        *[f"{c}_total" for c in sum_cols],
    )


def exact_quantiles(
    df: DataFrame, col: str, probs: list[float], buckets: int | None = None, group_cols: list[str] | None = None
) -> DataFrame:
    """``q0..q{len(probs)-1}``: exact quantiles of non-NULL ``col`` with linear interpolation between
    order statistics (position p * (n - 1), 0-based), like NumPy's default.  One row, or one row per
    group of ``group_cols``.

    Memory is bounded by the number of distinct values per range, not by the whole column.
    """
    groups = list(group_cols or [])
    counts = df.filter(F.col(col).isNotNull()).groupBy(*groups, F.col(col).alias("v")).agg(F.count(F.lit(1)).alias("n"))
    cum = cumulative_counts(counts, "v", ["n"], buckets, groups)

    def holds_rank(r: F.Column) -> F.Column:
        return (F.col("n_before") <= r) & (r < F.col("n_before") + F.col("n"))

    aggs = []
    for i, p in enumerate(probs):
        pos = F.lit(float(p)) * (F.col("n_total") - 1)
        lo, hi = F.floor(pos), F.ceil(pos)
        hit = holds_rank
        aggs += [
            F.max(F.when(hit(lo), F.col("v"))).alias(f"lo{i}"),
            F.max(F.when(hit(hi), F.col("v"))).alias(f"hi{i}"),
            F.max(pos - lo).alias(f"f{i}"),
        ]
    r = cum.groupBy(*groups).agg(*aggs)
    return r.select(
        *groups,
        *[
            (F.col(f"lo{i}") + (F.col(f"hi{i}") - F.col(f"lo{i}")) * F.col(f"f{i}")).cast("double").alias(f"q{i}")
            for i in range(len(probs))
        ]
    )

"""Feature preparation for the classifiers: exact stratified split, scaling, one-hot flags, class weights.

The split orders each class by a seeded 64-bit hash of the row and sends the first quota of rows to
the test set.  To avoid one sort per class in a single task, rows are cut into hash ranges (the top
bits of the hash, so range order is hash order); a small (class, range) count table tells which
ranges are wholly test or train (it is broadcast, so classes x ranges is kept under a million rows).
Only the rows of each class's one boundary range are shuffled and ranked; every other row keeps its
partition.  Only class counts (one number per class) come to the
driver.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillscope.operators.ranking import attach_row

MAX_LEVELS = 1000
MAX_CLASSES = 1000
MAX_RANGE_ROWS = 1_000_000


def test_quotas(class_counts: dict, test_fraction: float = 0.2) -> dict:
    """Test rows per class: ceil(fraction * n) in total, shared in proportion to class size with the
    remainders going to the largest fractional parts (ties to the smaller class value)."""
    n = sum(class_counts.values())
    total = math.ceil(Fraction(str(test_fraction)) * n)
    exact = {c: Fraction(total * k, n) for c, k in class_counts.items()} if n else {}
    quotas = {c: math.floor(v) for c, v in exact.items()}
    left = total - sum(quotas.values())
    for c in sorted(exact, key=lambda c: (-(exact[c] - quotas[c]), str(c)))[:left]:
        quotas[c] += 1
    return quotas


def stratified_split(
    df: DataFrame,
    label: str,
    test_fraction: float = 0.2,
    seed: int = 42,
    key_cols: list[str] | None = None,
    split_col: str = "split",
    quotas: dict | None = None,
) -> DataFrame:
    """Every row once with ``split`` = 'test' or 'train'; per class exactly its test quota is 'test'.

    ``key_cols`` identify a row for hashing (default: all columns, for tables without a key).  The
    same seed and input give the same split.  ``quotas`` (test rows per class) overrides the
    proportional quota, e.g. to draw a seeded sample of an exact size.
    """
    keys = key_cols or df.columns
    by_class = df.groupBy(label).agg(F.count(F.lit(1)).alias("n")).limit(MAX_CLASSES + 1).collect()
    if len(by_class) > MAX_CLASSES:
        raise ValueError(f"{label} has more than {MAX_CLASSES} classes; a stratified split needs a class label")
    counts = {r[label]: r["n"] for r in by_class}
    quotas = quotas if quotas is not None else test_quotas(counts, test_fraction)
    n = max(sum(counts.values()), 1)
    bits = min(16, max(6, int(math.log2(max(n // 50_000, 1))) + 6))
    bits = min(bits, max(1, int(math.log2(max(MAX_RANGE_ROWS // max(len(counts), 1), 2)))))
    quota = F.create_map(*[x for c, q in quotas.items() for x in (F.lit(c), F.lit(q))]) if quotas else F.create_map()
    hashed = df.withColumns(
        {
            "__h": F.xxhash64(F.lit(seed), *[F.col(f"`{k}`") for k in keys]),
            "__h2": F.xxhash64(F.lit(seed + 1), *[F.col(f"`{k}`") for k in keys]),
        }
    ).withColumn("__r", F.shiftright("__h", 64 - bits))
    ranges = hashed.groupBy(label, "__r").agg(F.count(F.lit(1)).alias("__nr"))
    before = Window.partitionBy(label).orderBy("__r").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.withColumn("__before", F.coalesce(F.sum("__nr").over(before), F.lit(0))).withColumn(
        "__q", quota[F.col(label)]
    )
    whole = F.when(F.col("__before") + F.col("__nr") <= F.col("__q"), "test").when(F.col("__before") >= F.col("__q"), "train")
    tagged = hashed.join(F.broadcast(ranges.withColumn("__whole", whole)), [label, "__r"])
    settled = tagged.filter(F.col("__whole").isNotNull()).withColumn(split_col, F.col("__whole"))
    boundary = tagged.filter(F.col("__whole").isNull())
    rank = F.row_number().over(Window.partitionBy(label, "__r").orderBy("__h", "__h2"))
    ranked = boundary.withColumn(split_col, F.when(F.col("__before") + rank <= F.col("__q"), "test").otherwise("train"))
    return settled.select(*df.columns, split_col).unionByName(ranked.select(*df.columns, split_col))


def standardize(df: DataFrame, columns: list[str], split_col: str = "split", fit_on: str = "train", suffix: str = "_scaled") -> DataFrame:
    """Add ``<c>_scaled`` = (c - mean) / population std with statistics of the ``fit_on`` rows only.

    A zero std is replaced by 1.  The statistics are one aggregate row broadcast to all rows.
    """
    stats = df.filter(F.col(split_col) == fit_on).agg(
        *[F.avg(c).alias(f"__m_{c}") for c in columns], *[F.stddev_pop(c).alias(f"__s_{c}") for c in columns]
    )
    out = attach_row(df, stats)
    for c in columns:
        s = F.when(F.col(f"__s_{c}") == 0, F.lit(1.0)).otherwise(F.col(f"__s_{c}"))
        out = out.withColumn(f"{c}{suffix}", (F.col(c) - F.col(f"__m_{c}")) / s)
    return out.drop(*[f"__m_{c}" for c in columns], *[f"__s_{c}" for c in columns])


def one_hot_levels(df: DataFrame, text_columns: list[str], max_levels: int = MAX_LEVELS) -> dict[str, list[str]]:
    """Sorted distinct levels of each text column, from one distinct pass over (column, level) pairs.

    At most ``len(text_columns) * max_levels + 1`` pairs ever reach the driver; a column with more
    than ``max_levels`` levels raises, since it is an identifier rather than a category.
    """
    if not text_columns:
        return {}
    pairs = df.select(*text_columns).unpivot([], text_columns, "column_name", "level")
    cap = len(text_columns) * max_levels + 1
    found = pairs.filter(F.col("level").isNotNull()).distinct().limit(cap).collect()
    levels: dict[str, list[str]] = {c: [] for c in text_columns}
    for r in found:
        levels[r["column_name"]].append(r["level"])
    wide = [c for c, v in levels.items() if len(v) > max_levels]
    if wide or len(found) >= cap:
        raise ValueError(f"too many levels to one-hot encode: {wide or text_columns}")
    return {c: sorted(v) for c, v in levels.items()}


def one_hot_encode(df: DataFrame, text_columns: list[str], levels: dict[str, list[str]], drop_first: bool = True) -> tuple[DataFrame, list[str]]:
    """Replace each text column by 0/1 flags ``column_level`` for every level but the alphabetically first.

    Returns the frame and the flag names in order.  A NULL value sets no flag.
    """
    flags, names = [], []
    for c in text_columns:
        for level in levels[c][1:] if drop_first else levels[c]:
            name = f"{c}_{level}"
            flags.append(F.when(F.col(c) == level, 1.0).otherwise(0.0).alias(name))
            names.append(name)
    keep = [f"`{c}`" for c in df.columns if c not in text_columns]
    return df.select(*keep, *flags), names


def class_weights(df: DataFrame, label: str, split_col: str = "split", fit_on: str = "train") -> DataFrame:
    """Per class from the training rows: rows, balanced weight n / (2 * rows), and on the positive
    class the negatives / positives ratio (NULL on the negative class)."""
    counts = df.filter(F.col(split_col) == fit_on).groupBy(label).agg(F.count(F.lit(1)).alias("train_rows"))
    everything = Window.partitionBy()
    total = F.sum("train_rows").over(everything)
    negatives = F.sum(F.when(F.col(label) == 0, F.col("train_rows"))).over(everything)
    return counts.select(
        label,
        "train_rows",
        (total / (F.lit(2.0) * F.col("train_rows"))).alias("weight"),
        F.when(F.col(label) == 1, F.try_divide(negatives.cast("double"), F.col("train_rows").cast("double"))).alias(
            "pos_weight_ratio"
        ),
    )


def with_weights(df: DataFrame, weights: DataFrame, label: str, weight_col: str = "weight") -> DataFrame:
    """Attach each row's class weight (broadcast join of the per-class table)."""
    return df.join(F.broadcast(weights.select(label, F.col("weight").alias(weight_col))), label, "left")

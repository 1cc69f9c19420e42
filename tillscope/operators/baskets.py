"""Products that customers buy together on one invoice."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillscope.functions import ratio
from tillscope.operators.ranking import attach_row
from tillscope.session import cut_lineage


def product_affinity(clean: DataFrame, min_pct: float = 1) -> DataFrame:
    """Pairs of products in at least ``min_pct`` percent of all baskets, with confidence and lift.

    ``clean`` are invoice lines as ``segmentation.clean_invoice_lines`` gives them; a basket is the set of
    ``stock_code`` values of one invoice.  Each pair stands once, in code-point order.

    A pair is never more frequent than either product, so rarer products are removed before pairs are
    formed.  What is left of a basket is no longer than the list of frequent products, which has at most
    ``100 / min_pct`` times the products of a mean basket.
    """
    lines = cut_lineage(clean.select("invoice", "stock_code").distinct())
    baskets = lines.agg(F.count_distinct("invoice").alias("baskets"))
    frequent = lambda counts, n: attach_row(counts, baskets).filter(100 * F.col(n) >= min_pct * F.col("baskets"))
    products = cut_lineage(frequent(lines.groupBy("stock_code").agg(F.count(F.lit(1)).alias("n")), "n").select("stock_code", "n"))

    filled = lines.join(products, "stock_code", "left_semi").groupBy("invoice").agg(F.sort_array(F.collect_list("stock_code")).alias("codes"))
    pairs = filled.select("codes", F.posexplode("codes").alias("place", "stock_code_a")).select(
        "stock_code_a", F.explode(F.slice("codes", F.col("place") + 2, F.size("codes"))).alias("stock_code_b")
    )
    together = frequent(pairs.groupBy("stock_code_a", "stock_code_b").agg(F.count(F.lit(1)).alias("baskets_together")), "baskets_together")
    sides = [products.select(F.col("stock_code").alias(f"stock_code_{s}"), F.col("n").alias(f"baskets_{s}")) for s in "ab"]
    return together.join(sides[0], "stock_code_a").join(sides[1], "stock_code_b").select(
        "stock_code_a", "stock_code_b", "baskets_together", "baskets_a", "baskets_b",
        ratio("baskets_together", "baskets_a").alias("confidence_a_to_b"),
        ratio("baskets_together", "baskets_b").alias("confidence_b_to_a"),
        ratio(F.col("baskets_together") * F.col("baskets"), F.col("baskets_a") * F.col("baskets_b")).alias("lift"),
    )

"""Evaluation of a binary score against labels: threshold sweep, confusion KPIs, ROC-AUC, risk tiers.

All functions take a DataFrame with a 0/1 ``label`` and a numeric ``score`` column, so they work
the same for model probabilities and for scores produced elsewhere.  Only bounded values reach the
driver (one-row aggregates, range edges): the sweep is one aggregation into at most 81 score
cells, AUC uses range-partitioned running sums (``ranking``), tiers use exact or sketch-based
quantile edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillscope.functions import fixed, percent_text, ratio, thousands
from tillscope.operators.ranking import attach_row, cumulative_counts, exact_quantiles

GRID_LOW, GRID_HIGH = 10, 89
TIER_LABELS = ["Low", "Low-Mid", "Mid", "Mid-High", "High"]
TIER_PROBS = [0.0, 0.2, 0.4, 0.6, 0.8, 1.0]


def _zero_if_null(c: F.Column) -> F.Column:
    return F.coalesce(c, F.lit(0.0))


def grid_index(score: str = "score", low: int = GRID_LOW, high: int = GRID_HIGH) -> F.Column:
    """Largest grid index i (threshold i / 100) with i / 100 <= score, clamped to [low - 1, high].

    Compared against the doubles ``i / 100`` themselves, so a score of 0.29 lands on 29 even though
    ``0.29 * 100`` is slightly below 29.
    """
    s = F.col(score)
    c = F.floor(s * 100)
    i = F.when((c + 1) / F.lit(100.0) <= s, c + 1).when(c / F.lit(100.0) > s, c - 1).otherwise(c)
    return F.least(F.greatest(i, F.lit(low - 1)), F.lit(high))


def threshold_sweep(
    scored: DataFrame, label: str = "label", score: str = "score", low: int = GRID_LOW, high: int = GRID_HIGH
) -> DataFrame:
    """Precision, recall, F1 and false positives at every threshold t = i / 100, i = low..high.

    Predicted positive when score >= t; a metric is 0 when its divisor is 0.  One aggregation puts
    the rows into at most ``high - low + 2`` cells; suffix sums over those cells give every threshold.
    """
    spark = scored.sparkSession
    cells = scored.groupBy(grid_index(score, low, high).alias("cell")).agg(
        F.count(F.when(F.col(label) == 1, 1)).alias("pos"),
        F.count(F.when(F.col(label) == 0, 1)).alias("neg"),
    )
    dense = (
        spark.range(low - 1, high + 1)
        .select(F.col("id").cast("int").alias("cell"))
        .join(cells, "cell", "left")
        .fillna(0, ["pos", "neg"])
    )
    suffix = Window.orderBy(F.col("cell").desc()).rowsBetween(Window.unboundedPreceding, 0)
    everything = Window.partitionBy()
    s = dense.select(
        "cell",
        F.sum("pos").over(suffix).alias("tp"),
        F.sum("neg").over(suffix).alias("fp"),
        F.sum("pos").over(everything).alias("p"),
    ).filter(F.col("cell") >= low)
    precision = _zero_if_null(ratio("tp", F.col("tp") + F.col("fp")))
    recall = _zero_if_null(ratio("tp", "p"))
    out = s.select(
        (F.col("cell") / F.lit(100.0)).alias("threshold"),
        precision.alias("precision"),
        recall.alias("recall"),
        F.col("tp"),
        F.col("fp").cast("long").alias("false_positives"),
        F.col("p"),
    )
    f1 = _zero_if_null(F.try_divide(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall")))
    return out.withColumn("f1", f1).select("threshold", "precision", "recall", "f1", "false_positives", "tp", "p")


def best_threshold(sweep: DataFrame) -> DataFrame:
    """The sweep row with the greatest F1; the smallest threshold wins ties (one row)."""
    return sweep.orderBy(F.col("f1").desc(), F.col("threshold").asc()).limit(1)


def mark_best(sweep: DataFrame) -> DataFrame:
    """The sweep with ``is_best`` true on exactly the best row (window over the 80-row sweep)."""
    rank = F.row_number().over(Window.orderBy(F.col("f1").desc(), F.col("threshold").asc()))
    return sweep.withColumn("is_best", rank == 1)


def threshold_tradeoff(sweep: DataFrame, default: float = 0.50, with_caught: bool = True) -> DataFrame:
    """The best row beside the row at ``default``, with the change in false positives (one row)."""
    row = F.struct(*sweep.columns)
    sides = sweep.agg(
        F.max(F.when(F.abs(F.col("threshold") - F.lit(default)) < 1e-9, row)).alias("default"),
        F.max_by(row, F.struct("f1", -F.col("threshold"))).alias("best"),
    )
    names = {"threshold": "threshold", "f1": "f1", "recall": "recall", "false_positives": "false_positives"}
    if with_caught:
        names["tp"] = "caught"
    return sides.select(
        *(F.col(f"{side}.{c}").alias(f"{side}_{name}") for side in ("default", "best") for c, name in names.items()),
        *([F.col("best.p").alias("total_positives")] if with_caught else []),
        (F.col("best.false_positives") - F.col("default.false_positives")).alias("fp_change"),
    )


def confusion_counts(scored: DataFrame, threshold: float = 0.5, label: str = "label", score: str = "score") -> DataFrame:
    """One row: tp, fp, fn, tn with prediction = score >= threshold."""
    pred = F.col(score) >= F.lit(threshold)
    pos = F.col(label) == 1
    return scored.agg(
        F.count(F.when(pred & pos, 1)).alias("tp"),
        F.count(F.when(pred & ~pos, 1)).alias("fp"),
        F.count(F.when(~pred & pos, 1)).alias("fn"),
        F.count(F.when(~pred & ~pos, 1)).alias("tn"),
    )


def roc_auc(scored: DataFrame, label: str = "label", score: str = "score", buckets: int | None = None) -> DataFrame:
    """Exact ROC-AUC (one row: positives, negatives, roc_auc); tied scores get half credit.

    AUC = sum over distinct scores of pos * (negatives below + negatives tied / 2) / (P * N), NULL if
    a class is absent.  Integer sums are kept in decimal(38,0), so they are exact at any volume.
    """
    counts = scored.groupBy(F.col(score).alias("s")).agg(
        F.count(F.when(F.col(label) == 1, 1)).cast("decimal(38,0)").alias("pos"),
        F.count(F.when(F.col(label) == 0, 1)).cast("decimal(38,0)").alias("neg"),
    )
    cum = cumulative_counts(counts, "s", ["neg"], buckets)
    agg = cum.agg(
        F.sum(F.col("pos") * F.col("neg_before") * 2 + F.col("pos") * F.col("neg")).alias("twice_wins"),
        F.sum("pos").cast("long").alias("positives"),
        F.sum("neg").cast("long").alias("negatives"),
    )
    pairs = F.col("positives").cast("double") * F.col("negatives").cast("double")
    return agg.select(
        "positives",
        "negatives",
        F.when(pairs > 0, F.col("twice_wins").cast("double") / (F.lit(2.0) * pairs)).alias("roc_auc"),
    )


def roc_auc_approx(scored: DataFrame, label: str = "label", score: str = "score", points: int = 2000, accuracy: int = 20_000) -> DataFrame:
    """ROC-AUC from two fixed-size quantile sketches (one per class), within about 2/points + 2/accuracy.

    Each class's scores are summarised by ``points`` quantiles; the AUC is the mean, over positive
    quantiles, of the mid-rank share of negative quantiles below it (ties half).  Memory and the
    final step are independent of the number of alerts; positives and negatives are exact counts.
    """
    probs = [(j + 0.5) / points for j in range(points)]
    pos, neg = F.col(label) == 1, F.col(label) == 0
    agg = scored.agg(
        F.count(F.when(pos, 1)).alias("positives"),
        F.count(F.when(neg, 1)).alias("negatives"),
        F.percentile_approx(F.when(pos, F.col(score)), probs, accuracy).alias("pq"),
        F.percentile_approx(F.when(neg, F.col(score)), probs, accuracy).alias("nq"),
    )
    quantiles = agg.select(F.explode(F.array(F.struct(F.lit(1).alias("label"), F.col("pq").alias("q")), F.struct(F.lit(0).alias("label"), F.col("nq").alias("q")))).alias("c"))
    curve = roc_auc(quantiles.select("c.label", F.explode("c.q").alias("score")), buckets=1)
    return attach_row(agg.select("positives", "negatives"), curve.select("roc_auc"))


def classifier_kpis(scored: DataFrame, threshold: float = 0.5, label: str = "label", score: str = "score") -> DataFrame:
    """Confusion counts, recall, precision, false-positive rate, F1 (NULL when undefined) and exact AUC."""
    cc = confusion_counts(scored, threshold, label, score)
    p = ratio("tp", F.col("tp") + F.col("fp"))
    r = ratio("tp", F.col("tp") + F.col("fn"))
    kpis = cc.select(
        F.lit(float(threshold)).alias("threshold"),
        "tp", "fp", "fn", "tn",
        r.alias("recall"),
        p.alias("precision"),
        ratio("fp", F.col("fp") + F.col("tn")).alias("false_positive_rate"),
    ).withColumn("f1", F.try_divide(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall")))
    return attach_row(kpis, roc_auc(scored, label, score).select("roc_auc"))


def classification_report(scored: DataFrame, threshold: float = 0.5, label: str = "label", score: str = "score") -> DataFrame:
    """Per-class precision / recall / F1 / support ('0', '1'), accuracy, and macro and weighted averages.

    A metric is 0 when its divisor is 0.  Built from one confusion-count row; the five output rows
    are a stack of that row.
    """
    cc = confusion_counts(scored, threshold, label, score)
    z = _zero_if_null
    tp, fp, fn, tn = (F.col(c).cast("double") for c in ("tp", "fp", "fn", "tn"))
    p1, r1 = z(F.try_divide(tp, tp + fp)), z(F.try_divide(tp, tp + fn))
    p0, r0 = z(F.try_divide(tn, tn + fn)), z(F.try_divide(tn, tn + fp))
    m = cc.select(
        p1.alias("p1"), r1.alias("r1"), p0.alias("p0"), r0.alias("r0"),
        (F.col("tp") + F.col("fn")).alias("s1"), (F.col("tn") + F.col("fp")).alias("s0"),
        (tp + tn).alias("correct"),
    )
    m = m.withColumn("f1_1", z(F.try_divide(2 * F.col("p1") * F.col("r1"), F.col("p1") + F.col("r1"))))
    m = m.withColumn("f1_0", z(F.try_divide(2 * F.col("p0") * F.col("r0"), F.col("p0") + F.col("r0"))))
    m = m.withColumn("n", F.col("s0") + F.col("s1"))
    w0, w1 = F.col("s0").cast("double"), F.col("s1").cast("double")

    def wavg(a: str, b: str) -> F.Column:
        return z(F.try_divide(F.col(a) * w0 + F.col(b) * w1, F.col("n").cast("double")))

    rows = [
        ("0", F.col("p0"), F.col("r0"), F.col("f1_0"), F.col("s0")),
        ("1", F.col("p1"), F.col("r1"), F.col("f1_1"), F.col("s1")),
        ("accuracy", F.lit(None).cast("double"), F.lit(None).cast("double"),
         z(F.try_divide(F.col("correct"), F.col("n").cast("double"))), F.col("n")),
        ("macro avg", (F.col("p0") + F.col("p1")) / 2, (F.col("r0") + F.col("r1")) / 2,
         (F.col("f1_0") + F.col("f1_1")) / 2, F.col("n")),
        ("weighted avg", wavg("p0", "p1"), wavg("r0", "r1"), wavg("f1_0", "f1_1"), F.col("n")),
    ]
    structs = [
        F.struct(
            F.lit(name).alias("row_label"), pr.cast("double").alias("precision"), rc.cast("double").alias("recall"),
            f.cast("double").alias("f1_score"), s.cast("long").alias("support"),
        )
        for name, pr, rc, f, s in rows
    ]
    return m.select(F.explode(F.array(*structs)).alias("r")).select("r.*")


def tier_table(spark: SparkSession, labels: list[str] = TIER_LABELS) -> DataFrame:
    """The fixed tier list (label, order) as a small literal table."""
    return spark.createDataFrame([(name, i + 1) for i, name in enumerate(labels)], "tier string, tier_order int")


def _assign_tiers(scored: DataFrame, edges_row: DataFrame, score: str) -> DataFrame:
    """Tier order 1..5: right-closed (e(k-1), e(k)], lowest score in tier 1, equal scores share a tier."""
    with_edges = attach_row(scored, edges_row)
    s = F.col(score)
    tier = (
        F.when(s <= F.col("q1"), 1).when(s <= F.col("q2"), 2).when(s <= F.col("q3"), 3)
        .when(s <= F.col("q4"), 4).otherwise(5)
    )
    return with_edges.withColumn("tier_order", tier.cast("int"))


def with_risk_tier(scored: DataFrame, score: str = "score") -> DataFrame:
    """Add each row's ``tier``, by exact quintiles of all scores; equal scores share a tier."""
    tiered = _assign_tiers(scored, exact_quantiles(scored, score, TIER_PROBS), score)
    return tiered.select(*scored.columns, F.get(F.array(*map(F.lit, TIER_LABELS)), F.col("tier_order") - 1).alias("tier"))


def risk_tiers(
    scored: DataFrame,
    label: str = "label",
    score: str = "score",
    approximate: bool = False,
    accuracy: int = 10_000,
    names: tuple[str, str, str] = ("alerts", "positives", "positive_rate_pct"),
) -> DataFrame:
    """Five score-quantile tiers (Low .. High) with the actual positive rate in each; five rows always.

    Edges are the 0, .2, .4, .6, .8, 1 quantiles: exact with linear interpolation, or with
    ``approximate`` from a quantile sketch whose rank error is at most 1/``accuracy`` of the rows.
    When two edges coincide the tier between them is empty.
    """
    if approximate:
        edges = scored.agg(F.percentile_approx(score, TIER_PROBS, accuracy).alias("e")).select(
            *[F.col("e")[i].cast("double").alias(f"q{i}") for i in range(len(TIER_PROBS))]
        )
    else:
        edges = exact_quantiles(scored, score, TIER_PROBS)
    tiered = _assign_tiers(scored, edges, score)
    n_name, pos_name, rate_name = names
    counts = tiered.groupBy("tier_order").agg(
        F.count(F.lit(1)).alias(n_name), F.count(F.when(F.col(label) == 1, 1)).alias(pos_name)
    )
    full = tier_table(scored.sparkSession).join(counts, "tier_order", "left").fillna(0, [n_name, pos_name])
    return full.select(
        "tier", "tier_order", F.col(n_name).cast("long"), F.col(pos_name).cast("long"),
        F.try_divide(F.lit(100.0) * F.col(pos_name), F.col(n_name).cast("double")).alias(rate_name),
    )


def metrics_summary(scored: DataFrame, label: str = "label", score: str = "score") -> DataFrame:
    """Eight formatted KPI rows (KPI, Value) at the F1-best threshold of the 0.10..0.89 grid."""
    best = best_threshold(threshold_sweep(scored, label, score)).select(F.col("threshold").alias("t"))
    pred = F.col(score) >= F.col("t")
    pos = F.col(label) == 1
    cc = attach_row(scored, best).agg(
        F.count(F.when(pred & pos, 1)).alias("tp"),
        F.count(F.when(pred & ~pos, 1)).alias("fp"),
        F.count(F.when(~pred & pos, 1)).alias("fn"),
        F.count(F.when(~pred & ~pos, 1)).alias("tn"),
    )
    with_auc = attach_row(cc, roc_auc(scored, label, score).select("roc_auc"))
    p = _zero_if_null(ratio("tp", F.col("tp") + F.col("fp")))
    r = _zero_if_null(ratio("tp", F.col("tp") + F.col("fn")))
    f1 = _zero_if_null(F.try_divide(2 * p * r, p + r))
    fpr = _zero_if_null(ratio("fp", F.col("fp") + F.col("tn")))
    rows = [
        ("Fraud Detection Rate (Recall)", percent_text(r, 2)),
        ("Precision", percent_text(p, 2)),
        ("False Positive Rate", percent_text(fpr, 4)),
        ("F1 Score", fixed(f1, 4)),
        ("ROC-AUC", fixed(F.col("roc_auc"), 4)),
        ("True Positives (Caught Fraud)", thousands("tp")),
        ("False Positives (Noise)", thousands("fp")),
        ("Missed Fraud (FN)", thousands("fn")),
    ]
    structs = [F.struct(F.lit(k).alias("KPI"), v.alias("Value")) for k, v in rows]
    return with_auc.select(F.explode(F.array(*structs)).alias("r")).select("r.*")


def quantile_bins(scored: DataFrame, score: str = "score", bins: int = 10) -> DataFrame:
    """Add ``bin`` 1..bins: exact score quantile bins, right-closed, lowest score in bin 1, ties together."""
    probs = [k / bins for k in range(1, bins)]
    edges = exact_quantiles(scored, score, probs)
    with_edges = attach_row(scored, edges)
    s = F.col(score)
    b = None
    for k in range(bins - 1):
        b = F.when(s <= F.col(f"q{k}"), k + 1) if b is None else b.when(s <= F.col(f"q{k}"), k + 1)
    b = b.otherwise(bins) if b is not None else F.lit(1)
    return with_edges.withColumn("bin", b.cast("int")).drop(*[f"q{k}" for k in range(bins - 1)])


def calibration(scored: DataFrame, label: str = "label", score: str = "score", bins: int = 10) -> DataFrame:
    """Per score-quantile bin: rows, mean score, positives and positive %, and the gap in points between
    the positive % and 100 x mean score (positive: the score under-states the risk)."""
    binned = quantile_bins(scored, score, bins)
    agg = binned.groupBy("bin").agg(
        F.count(F.lit(1)).alias("alerts"),
        F.avg(score).alias("mean_score"),
        F.count(F.when(F.col(label) == 1, 1)).alias("positives"),
    )
    rate = F.try_divide(F.lit(100.0) * F.col("positives"), F.col("alerts").cast("double"))
    return agg.select(
        "bin", "alerts", "mean_score", "positives", rate.alias("positive_rate_pct"),
        (rate - F.lit(100.0) * F.col("mean_score")).alias("calibration_gap_pts"),
    )

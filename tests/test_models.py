"""Model fits recover a planted signal; scores, importances and shares keep their laws."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillscope.operators import evaluation, features, models
from tillscope.plans import card_fraud, churn, segmentation


@pytest.fixture(scope="module")
def planted(spark):
    # Made-up data: the label depends on x1 and x2 only; x3 is noise.
    rng = np.random.default_rng(11)
    n = 3000
    x = rng.normal(size=(n, 3))
    y = ((1.5 * x[:, 0] - x[:, 1] + rng.normal(scale=0.5, size=n)) > 1.2).astype(int)
    rows = [(i, float(a), float(b), float(c), int(t)) for i, ((a, b, c), t) in enumerate(zip(x, y))]
    df = spark.createDataFrame(rows, "id long, x1 double, x2 double, x3 double, label int")
    split = features.stratified_split(df, "label", 0.2, 42, key_cols=["id"])
    weights = features.class_weights(split, "label")
    train = features.with_weights(split.filter(F.col("split") == "train"), weights, "label")
    return split, train


@pytest.mark.parametrize("kind", ["logistic", "forest", "boosted"])
def test_planted_signal_is_recovered(spark, planted, kind):
    split, train = planted
    cols = ["x1", "x2", "x3"]
    if kind == "logistic":
        model = models.train_logistic(train, cols, "label", "weight")
    elif kind == "forest":
        model = models.train_random_forest(train, cols, "label", "weight", num_trees=20, max_depth=6)
    else:
        model = models.train_boosted_trees(train, cols, "label", "weight", rounds=15, max_depth=3, step_size=0.3)
    scored = models.score(model, split.filter(F.col("split") == "test"))
    assert evaluation.roc_auc(scored).first()["roc_auc"] > 0.9
    means = {r["label"]: r["m"] for r in scored.groupBy("label").agg(F.avg("score").alias("m")).collect()}
    assert means[1] > means[0]
    assert scored.filter((F.col("score") < 0) | (F.col("score") > 1)).count() == 0
    if kind != "logistic":
        imp = models.feature_importance(spark, model, cols)
        total = imp.agg(F.sum("importance")).first()[0]
        assert total == pytest.approx(1.0)
        top = models.top_features(imp, 2).collect()
        assert {r["feature"] for r in top} == {"x1", "x2"} and [r["rank"] for r in top] == [1, 2]
        share = models.importance_share(imp, "x3").first()["share"]
        assert 0 <= share < 0.2


def test_a_saved_model_is_not_fitted_again(spark, planted):
    split, train = planted
    fits = []

    def fit():
        fits.append(1)
        return models.train_logistic(train, ["x1", "x2", "x3"], "label", "weight")

    first, again = (models.fitted_once(spark, "planted", ("version 1",), fit) for _ in range(2))
    assert len(fits) == 1
    assert first.stages[-1].coefficients == again.stages[-1].coefficients
    models.fitted_once(spark, "planted", ("version 2",), fit)
    assert len(fits) == 2


@pytest.mark.parametrize("report, held_out", [
    (card_fraud.train_fraud_logistic, lambda spark, folder: card_fraud.prepared_cards(spark, folder).select("split", "Class")),
    (card_fraud.train_fraud_forest, lambda spark, folder: card_fraud.prepared_cards(spark, folder).select("split", "Class")),
    (churn.train_churn_boosted_trees, churn.churn_stratified_split),
])
def test_training_reports_cover_the_held_out_rows(spark, sf001, report, held_out):
    row = report(spark, sf001).first()
    label = "label" if report is churn.train_churn_boosted_trees else "Class"
    test = held_out(spark, sf001).where("split = 'test'")
    assert row["test_rows"] == test.count() and row["test_positives"] == test.where(F.col(label) == 1).count()
    assert row["roc_auc"] is None or 0.7 < row["roc_auc"] <= 1


def test_segmentation_job_and_sweep(spark, sf001):
    sizes = {r["cluster"]: r["count"] for r in segmentation.kmeans_segments(spark, sf001).groupBy("cluster").count().collect()}
    assert set(sizes) == set(range(5)) and sum(sizes.values()) == segmentation.rfm_features(spark, sf001).count()
    sweep = {r["k"]: r for r in segmentation.kmeans_sweep(spark, sf001).collect()}
    assert set(sweep) == set(range(2, 11)) and [k for k, r in sweep.items() if r["chosen"]] == [5]
    assert sweep[5]["silhouette"] == pytest.approx(segmentation.segment_silhouette(spark, sf001).first()["silhouette"])
    assert sweep[2]["inertia"] > sweep[10]["inertia"]
    profiles = segmentation.segmentation_job(spark, sf001)
    assert profiles.agg(F.sum("customers")).first()[0] == sum(sizes.values())

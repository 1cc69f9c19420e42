"""Classifier training and scoring: MLlib's logistic regression and random forest, and our boosted trees.

Features are assembled into one vector column at the MLlib edge; rows keep their key and label, so
scores join back without any positional alignment.  Training inputs are persisted for the
iterative fits and released afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillscope.operators.boosting import BoostedTrees, train_boosted_trees
from tillscope.session import checkpoint_root, lasting_path, scratch_path
from tillscope.sources import latest_version, write_table

__all__ = [
    "BoostedTrees", "feature_importance", "fitted_once", "importance_share", "score", "top_features",
    "train_boosted_trees", "train_logistic", "train_random_forest",
]

FEATURES = "features"
Model = PipelineModel | BoostedTrees


def _fit(train: DataFrame, feature_cols: list[str], estimator) -> PipelineModel:
    assembler = VectorAssembler(inputCols=feature_cols, outputCol=FEATURES, handleInvalid="error")
    checkpoint_root(train.sparkSession)
    data = train.persist()
    try:
        return Pipeline(stages=[assembler, estimator]).fit(data)
    finally:
        data.unpersist()


def train_logistic(train: DataFrame, feature_cols: list[str], label: str, weight_col: str, max_iter: int = 1000) -> PipelineModel:
    """Class-weighted L2 logistic regression.

    The penalty matches "C = 1" of the usual (unnormalised) formulation: MLlib averages the weighted
    loss, so regParam = 1 / (sum of weights), and features are used as given (no internal scaling).
    """
    total_weight = train.agg(F.sum(weight_col)).first()[0] or 1.0
    lr = LogisticRegression(
        featuresCol=FEATURES, labelCol=label, weightCol=weight_col, maxIter=max_iter, regParam=1.0 / total_weight,
        elasticNetParam=0.0, standardization=False, tol=1e-6,
    )
    return _fit(train, feature_cols, lr)


def train_random_forest(
    train: DataFrame,
    feature_cols: list[str],
    label: str,
    weight_col: str,
    num_trees: int = 100,
    max_depth: int = 12,
    max_bins: int = 64,
    seed: int = 42,
) -> PipelineModel:
    """Class-weighted random forest with square-root feature sampling; depth and bins are settings."""
    rf = RandomForestClassifier(
        featuresCol=FEATURES, labelCol=label, weightCol=weight_col, numTrees=num_trees, maxDepth=max_depth,
        maxBins=max_bins, featureSubsetStrategy="sqrt", seed=seed,
    )
    return _fit(train, feature_cols, rf)


def fitted_once(
    spark: SparkSession, name: str, depends_on: tuple, fit: Callable[[], Model], kind: type[Model] = PipelineModel
) -> Model:
    """The model that ``fit`` trains, saved in the shared checkpoint folder and loaded from there ever after.

    ``depends_on`` holds all that the model follows from: the table's version and the settings.  Later jobs
    and sessions with the same values score without another fit.  The record that names the saved model is
    written last, so a fit that was cut short is never loaded.
    """
    record = lasting_path(spark, f"models/{name}-{hashlib.sha256(repr(depends_on).encode()).hexdigest()[:16]}")
    try:
        version = latest_version(spark, record)
    except FileNotFoundError:
        path = scratch_path(spark, name)
        fit().save(path)
        version = write_table(spark.createDataFrame([(path,)], "path string"), record)
    return kind.load(spark.read.parquet(version).first()["path"])


def score(model: Model, df: DataFrame, threshold: float = 0.5, score_col: str = "score") -> DataFrame:
    """Positive-class probability ``score`` and ``predicted`` = 1 when score >= threshold (inclusive)."""
    if isinstance(model, BoostedTrees):
        scored, prob = df, model.probability()
    else:
        scored, prob = model.transform(df), vector_to_array(F.col("probability"))[1]
    keep = [f"`{c}`" for c in df.columns]
    return scored.select(*keep, prob.alias(score_col)).withColumn(
        "predicted", F.when(F.col(score_col) >= F.lit(threshold), 1).otherwise(0).cast("int")
    )


def feature_importance(spark: SparkSession, model: Model, feature_cols: list[str]) -> DataFrame:
    """All features with their importance (non-negative, summing to 1), from the fitted tree model."""
    own = isinstance(model, BoostedTrees)
    values = model.importance if own else model.stages[-1].featureImportances.toArray().tolist()
    return spark.createDataFrame(list(zip(feature_cols, [float(v) for v in values])), "feature string, importance double")


def top_features(importance: DataFrame, k: int) -> DataFrame:
    """The ``k`` most important features ranked 1..k (ties by name)."""
    ranked = importance.orderBy(F.col("importance").desc(), F.col("feature").asc()).limit(k)
    return ranked.select(
        F.row_number().over(Window.orderBy(F.col("importance").desc(), F.col("feature").asc())).cast("int").alias("rank"),
        "feature",
        "importance",
    )


def importance_share(importance: DataFrame, prefix: str) -> DataFrame:
    """Share of total importance held by features whose name starts with ``prefix`` (one row)."""
    return importance.agg(
        F.try_divide(F.sum(F.when(F.col("feature").startswith(prefix), F.col("importance")).otherwise(0.0)), F.sum("importance"))
        .alias("share")
    )

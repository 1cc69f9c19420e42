"""Boosted trees: splits against a plain search, scores against the trees, and a saved model."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillscope.operators import boosting
from tillscope.operators.boosting import BoostedTrees, train_boosted_trees
from tillscope.session import scratch_path


@pytest.fixture(scope="module")
def rows():
    # Made-up data: the label depends on a step in x and on the flag.
    random = np.random.default_rng(2)
    x, flag, noise = random.integers(0, 40, 2000), random.integers(0, 2, 2000), random.normal(size=2000)
    label = (random.random(2000) < np.where((x > 25) ^ (flag == 1), 0.8, 0.1)).astype(int)
    return [(float(a), int(b), float(c), int(y), 1.0 + int(y)) for a, b, c, y in zip(x, flag, noise, label)]


@pytest.fixture(scope="module")
def train(spark, rows):
    return spark.createDataFrame(rows, "x double, flag int, noise double, label int, weight double").repartition(3)


def test_first_split_has_the_greatest_gain(train, rows):
    model = train_boosted_trees(train, ["x", "flag"], "label", "weight", rounds=1, max_depth=1, step_size=1.0)
    data = np.array(rows)
    slope, curve = data[:, 4] * (0.5 - data[:, 3]), data[:, 4] * 0.25
    worth = lambda side: slope[side].sum() ** 2 / (curve[side].sum() + 1)
    options = {(0, v): worth(data[:, 0] <= v) + worth(data[:, 0] > v) for v in range(39)} | {(1, 0): worth(data[:, 1] <= 0) + worth(data[:, 1] > 0)}
    feature, value = max(options, key=options.get)
    tree = model.trees[0]
    assert tree.feature == [feature] and model.edges[feature][tree.cut[0]] == value
    left = data[:, feature] <= value
    assert tree.leaf == pytest.approx([-slope[s].sum() / (curve[s].sum() + 1) for s in (left, ~left)])


def test_sums_stay_on_the_executors(train, monkeypatch):
    """The driver gets the chosen splits only: with many blocks, their sums would be gigabytes over all rounds."""
    here, plain = [], boosting._best_splits
    monkeypatch.setattr(boosting, "BLOCK_ROWS", 100)
    several = train_boosted_trees(train, ["x", "flag"], "label", "weight", rounds=2, max_depth=2)
    monkeypatch.setattr(boosting, "_best_splits", lambda *a: here.append(1) or plain(*a))
    again = train_boosted_trees(train, ["x", "flag"], "label", "weight", rounds=2, max_depth=2)
    assert not here and [t.feature for t in again.trees] == [t.feature for t in several.trees]


def test_each_round_lowers_the_loss_and_a_saved_model_scores_alike(spark, train):
    features = ["x", "flag", "noise"]
    loss = F.avg(-F.col("weight") * F.log(F.when(F.col("label") == 1, F.col("p")).otherwise(1 - F.col("p"))))
    losses = []
    for rounds in (1, 11, 25):
        model = train_boosted_trees(train, features, "label", "weight", rounds=rounds, max_depth=3, step_size=0.3)
        losses.append(train.withColumn("p", model.probability()).agg(loss).first()[0])
    assert losses == sorted(losses, reverse=True) and losses[-1] < 0.6
    assert sum(model.importance) == pytest.approx(1) and model.importance[2] < 0.2
    path = scratch_path(spark, "saved-trees")
    model.save(path)
    assert BoostedTrees.load(path) == model


def test_a_table_without_any_useful_split(spark):
    """One class only and missing values: every row gets the same score."""
    table = spark.createDataFrame([(None, 0, 1.0), (float("nan"), 0, 1.0), (1.0, 0, 1.0)] * 5, "x double, label int, weight double")
    model = train_boosted_trees(table, ["x"], "label", "weight", rounds=2, max_depth=2)
    scores = {r[0] for r in table.select(model.probability()).collect()}
    assert len(scores) == 1 and scores.pop() < 0.5 and model.importance == [0.0]

"""Gradient-boosted trees that split by second-order gain, learned from sums that Spark adds up.

Features are cut into at most ``bins`` ranges once.  Rows are kept as packed blocks; for every level of
a tree one job adds up the gradient and curvature of the loss per node, feature and range, and picks the
splits.  Only the splits reach the driver.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from dataclasses import asdict, dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillscope.session import checkpoint_root, scratch_path

BLOCK_ROWS = 10_000
ROUNDS_A_PASS = 10


@dataclass
class Tree:
    """A binary tree in which node i has the children 2i + 1 and 2i + 2.

    Rows whose feature's range is at most ``cut`` go left.  A node with feature -1 sends all rows left, to a
    copy of itself, so every row ends on the lowest level.
    """

    feature: list[int]
    cut: list[int]
    leaf: list[float]

    def lowest(self, ranges: np.ndarray) -> np.ndarray:
        """Where each row of ``ranges`` (features by rows) arrives below the splits made so far."""
        node = np.zeros(ranges.shape[1], np.int64)
        feature, cut, rows = np.array(self.feature), np.array(self.cut), np.arange(ranges.shape[1])
        for _ in range(len(self.feature).bit_length()):
            node = 2 * node + 1 + ((feature[node] >= 0) & (ranges[feature[node], rows] > cut[node]))
        return node - len(self.feature)

    def values(self, ranges: np.ndarray) -> np.ndarray:
        """What the finished tree adds to each row's score."""
        return np.array(self.leaf)[self.lowest(ranges)]


@dataclass
class BoostedTrees:
    """A fitted model: ``features`` with the upper ends of their ranges, the trees, and the mean gain of each feature's splits."""

    features: list[str]
    edges: list[list[float]]
    trees: list[Tree]
    importance: list[float]

    def save(self, path: str) -> None:
        """Write the model to a new folder."""
        spark = SparkSession.getActiveSession()
        spark.createDataFrame([(json.dumps(asdict(self)),)], "model string").coalesce(1).write.parquet(path)

    @staticmethod
    def load(path: str) -> BoostedTrees:
        """Read a model that :meth:`save` wrote."""
        fields = json.loads(SparkSession.getActiveSession().read.parquet(path).first()["model"])
        return BoostedTrees(**{**fields, "trees": [Tree(**t) for t in fields["trees"]]})

    def probability(self) -> F.Column:
        """The chance of label 1 for a row that has the model's features as columns."""
        edges, trees = self.edges, self.trees

        @F.pandas_udf("double")
        def predict(*columns: pd.Series) -> pd.Series:
            ranges = _ranges(columns, edges)
            return pd.Series(1 / (1 + np.exp(-sum((t.values(ranges) for t in trees), np.zeros(ranges.shape[1])))))

        return predict(*(F.col(f"`{f}`").cast("double") for f in self.features))


def _ranges(columns: tuple[pd.Series, ...], edges: list[list[float]]) -> np.ndarray:
    """The range that each value lies in; missing values lie above all others."""
    return np.stack([np.searchsorted(e, c.to_numpy(np.float64)) for c, e in zip(columns, edges)]).astype(np.uint8)


@dataclass
class _Block:
    ranges: np.ndarray
    label: np.ndarray
    weight: np.ndarray
    score: np.ndarray

    def sums(self, trees: list[Tree], growing: Tree, first: np.ndarray) -> np.ndarray:
        """Gradient and curvature of the logistic loss by node of the growing tree and range.

        The ranges of all features stand one after another; ``first`` has the place of each feature's first
        one, and last the number of all.
        """
        chance = 1 / (1 + np.exp(-sum((t.values(self.ranges) for t in trees), self.score)))
        place = (first[:-1, None] + growing.lowest(self.ranges) * first[-1] + self.ranges).ravel()
        slope, curve = self.weight * (chance - self.label), self.weight * chance * (1 - chance)
        size = (len(growing.feature) + 1) * first[-1]
        sums = [np.bincount(place, np.broadcast_to(x, self.ranges.shape).ravel(), size) for x in (slope, curve)]
        return np.stack(sums).reshape(2, -1, first[-1])


def _blocks(train: DataFrame, features: list[str], edges: list[list[float]], label: str, weight: str):
    """The training rows as packed blocks, written once to the shared folder so that lost ones are read again."""

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ranges = _ranges(tuple(batch[f"f{i}"] for i in range(len(features))), edges)
            yield pd.DataFrame({
                "ranges": [ranges.tobytes()], "label": [batch["label"].to_numpy(np.float64).tobytes()],
                "weight": [batch["weight"].to_numpy(np.float64).tobytes()],
            })

    columns = [F.col(f"`{f}`").cast("double").alias(f"f{i}") for i, f in enumerate(features)]
    rows = train.select(*columns, F.col(label).cast("double").alias("label"), F.col(weight).cast("double").alias("weight"))
    path = scratch_path(train.sparkSession, "boosting")
    rows.repartition(max(1, -(-train.count() // BLOCK_ROWS))).mapInPandas(pack, "ranges binary, label binary, weight binary").write.parquet(path)

    def unpack(row) -> _Block:
        labels, weights = (np.frombuffer(row[c], np.float64) for c in ("label", "weight"))
        return _Block(np.frombuffer(row["ranges"], np.uint8).reshape(len(features), -1), labels, weights, np.zeros(len(labels)))

    return train.sparkSession.read.parquet(path).rdd.map(unpack).coalesce(max(8, 2 * train.sparkSession.sparkContext.defaultParallelism))


@dataclass
class _Splits:
    """Each node's best feature, cut and gain, and the gradient and curvature on its left and right side."""

    feature: np.ndarray
    cut: np.ndarray
    gain: np.ndarray
    left: np.ndarray
    right: np.ndarray


def _best_splits(sums: np.ndarray, first: np.ndarray, penalty: float, least_curve: float) -> _Splits:
    """The best split of each node, from :meth:`_Block.sums`; a node that no split helps keeps all on its left."""
    feature_of = np.repeat(np.arange(len(first) - 1), np.diff(first))
    up_to = sums.cumsum(axis=2)
    before = np.concatenate([np.zeros_like(up_to[:, :, :1]), up_to[:, :, first[1:-1] - 1]], axis=2)
    total = up_to[:, :, first[1] - 1, None]
    left = up_to - before[:, :, feature_of]
    worth = lambda x: x[0] ** 2 / (x[1] + penalty)
    gain = worth(left) + worth(total - left) - worth(total)
    gain[(left[1] < least_curve) | ((total - left)[1] < least_curve)] = -np.inf
    gain[:, first[1:] - 1] = -np.inf  # nothing is right of a feature's last range
    node, best = np.arange(len(gain)), gain.argmax(axis=1)
    useful = gain[node, best] > 1e-9
    on_left = np.where(useful, left[:, node, best], total[:, :, 0])
    feature = np.where(useful, feature_of[best], -1)
    return _Splits(feature, best - first[feature_of[best]], gain[node, best], on_left, total[:, :, 0] - on_left)


def _chosen(sums: RDD, choose: Callable[[np.ndarray], _Splits]) -> _Splits:
    """What ``choose`` makes of the sum of all arrays; one task adds up those of all partitions in a fixed order and chooses."""
    if sums.getNumPartitions() > 1:
        of_part = lambda number, arrays: [(0, (number, reduce(np.add, arrays)))] if (arrays := list(arrays)) else []
        in_order = lambda parts: [array for _, array in sorted(parts, key=lambda part: part[0])]
        sums = sums.mapPartitionsWithIndex(of_part).groupByKey(1).flatMap(lambda group: in_order(group[1]))
    return sums.mapPartitions(lambda arrays: [choose(reduce(np.add, arrays))]).collect()[0]


def train_boosted_trees(
    train: DataFrame,
    features: list[str],
    label: str,
    weight: str,
    rounds: int = 300,
    max_depth: int = 4,
    step_size: float = 0.05,
    bins: int = 256,
    penalty: float = 1.0,
    least_curve: float = 1.0,
) -> BoostedTrees:
    """Fit boosted trees for a 0/1 ``label`` with row weights.

    A split's gain is how much it lowers the loss to second order, with ``penalty`` on the squares of leaf
    values; both sides need a curvature of at least ``least_curve``.  A feature's importance is the mean gain
    of its splits, scaled so that all sum to 1.  The fit draws nothing at random.  Missing feature values count
    as larger than any number.  ``train`` must have rows.
    """
    spark = train.sparkSession
    cuts = [i / bins for i in range(1, bins)]
    quantiles = train.agg(*(F.percentile_approx(F.col(f"`{f}`").cast("double"), cuts, 10_000) for f in features)).first()
    edges = [sorted(set(q or [])) for q in quantiles]
    first = np.cumsum([0, *(len(e) + 1 for e in edges)])
    checkpoint_root(spark)
    blocks = _blocks(train, features, edges, label, weight).persist(StorageLevel.MEMORY_AND_DISK)
    choose = lambda sums: _best_splits(sums, first, penalty, least_curve)

    trees, recent, gains, splits = [], [], np.zeros(len(features)), np.zeros(len(features))
    for number in range(rounds):
        tree = Tree([], [], [])
        for _ in range(max_depth):
            of_block = lambda block, t=tree, r=tuple(recent): block.sums(r, t, first)
            best = _chosen(blocks.map(of_block), choose)
            useful = best.feature >= 0
            np.add.at(gains, best.feature[useful], best.gain[useful])
            np.add.at(splits, best.feature[useful], 1)
            tree = Tree([*tree.feature, *best.feature.tolist()], [*tree.cut, *best.cut.tolist()], [])
        values = [-step_size * slope / (curve + penalty) for slope, curve in (best.left, best.right)]
        tree.leaf = np.stack(values, axis=1).ravel().tolist()
        trees.append(tree)
        recent.append(tree)
        if len(recent) == ROUNDS_A_PASS and number + 1 < rounds:
            before, blocks = blocks, blocks.map(_scored_by(recent)).persist(StorageLevel.MEMORY_AND_DISK)
            if (number + 1) % (5 * ROUNDS_A_PASS) == 0:
                blocks.checkpoint()
            blocks.count()
            before.unpersist()
            recent = []
    blocks.unpersist()
    mean = np.divide(gains, splits, out=np.zeros(len(features)), where=splits > 0)
    return BoostedTrees(features, edges, trees, (mean / (mean.sum() or 1.0)).tolist())


def _scored_by(trees: list[Tree]):
    """Add the trees' values to each block's scores, so that later jobs need not."""
    trees = list(trees)
    return lambda b: _Block(b.ranges, b.label, b.weight, sum((t.values(b.ranges) for t in trees), b.score))

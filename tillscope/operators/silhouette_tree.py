"""Silhouette of any number of points, with bounds that the exact value cannot leave.

A tree of cells holds the count, mean and spread of each cluster's points.  A point measures its
distance to a cell as a whole where the cell is narrow beside its distance, and goes into smaller
cells where it is not, down to single near points.  For n points with mean c and mean squared
distance v from it, the distances from a point at distance r of c add up to at least n * r and at most
n * sqrt(r * r + v), so every sum comes with its own bounds.

The number of cells depends on ``cells`` alone, so the work grows with the points, not their pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillscope.session import cut_lineage

DEPTH = 10
CHUNK = 1000


@dataclass
class CellTree:
    """Cells of all clusters, parents before children; the children of a cell lie side by side."""

    clusters: np.ndarray  # cluster ids in ascending order
    sizes: np.ndarray  # points of each cluster
    cluster: np.ndarray  # per cell: position of its cluster
    n: np.ndarray
    mean: np.ndarray  # (cells, features)
    spread: np.ndarray  # mean squared distance from the mean
    first_child: np.ndarray
    children: np.ndarray

    def distance_sums(self, points: np.ndarray, opening: float) -> tuple[np.ndarray, np.ndarray]:
        """Least and greatest possible sum of distances from each point to each cluster: (points, clusters) each."""
        k, roots = len(self.clusters), np.arange(len(self.clusters))
        least, most = np.zeros(len(points) * k), np.zeros(len(points) * k)
        who, cell = np.repeat(np.arange(len(points)), k), np.tile(roots, len(points))
        while len(cell):
            squared = ((points[who] - self.mean[cell]) ** 2).sum(axis=1)
            whole = (self.children[cell] == 0) | (self.spread[cell] <= opening**2 * squared)
            at, c, r2 = who[whole] * k + self.cluster[cell[whole]], cell[whole], squared[whole]
            least += np.bincount(at, self.n[c] * np.sqrt(r2), len(least))
            most += np.bincount(at, self.n[c] * np.sqrt(r2 + self.spread[c]), len(most))
            who, cell = who[~whole], cell[~whole]
            count = self.children[cell]
            before = np.cumsum(count) - count
            who = np.repeat(who, count)
            cell = np.repeat(self.first_child[cell] - before, count) + np.arange(len(who))
        return least.reshape(-1, k), most.reshape(-1, k)


def build_tree(clustered: DataFrame, features: list[str], cells: int = 4096) -> CellTree:
    """Summarise the points of ``clustered`` (``cluster`` and ``features``) in a tree of cells.

    Only cells with more than 1 / ``cells`` of all points are divided, so each of the ``DEPTH`` levels has at
    most ``cells`` * 2 ** len(features) of them: that bounds what reaches the driver and the executors.
    """
    ends = clustered.agg(
        F.count(F.lit(1)).alias("n"), *(F.min(c).alias(f"lo_{c}") for c in features), *(F.max(c).alias(f"hi_{c}") for c in features)
    ).first()
    side = max([ends[f"hi_{c}"] - ends[f"lo_{c}"] for c in features if ends["n"]], default=0.0) or 1.0
    steps = {c: F.least(F.floor((F.col(c) - F.lit(ends[f"lo_{c}"])) / side * 2**DEPTH), F.lit(2**DEPTH - 1)).cast("int") for c in features}
    finest = cut_lineage(
        clustered.groupBy("cluster", *(s.alias(f"at_{c}") for c, s in steps.items())).agg(
            F.count(F.lit(1)).alias("n"), *(F.sum(c).alias(c) for c in features), F.sum(sum(F.col(c) * F.col(c) for c in features)).alias("squares")
        )
    )

    def cell_at(level: str) -> F.Column:
        return F.array(*(F.expr(f"shiftright(at_{c}, {DEPTH} - ({level}))") for c in features))

    levels = finest.withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(DEPTH)))).groupBy(
        "cluster", "level", cell_at("level").alias("cell"), cell_at("greatest(level - 1, 0)").alias("parent")
    ).agg(*(F.sum(c).alias(c) for c in ("n", *features, "squares")))
    levels = cut_lineage(levels)
    divided = levels.where(F.col("n") > ends["n"] / cells).select("cluster", (F.col("level") + 1).alias("level"), F.col("cell").alias("parent"))
    kept = levels.where("level = 0").unionByName(levels.where("level > 0").join(F.broadcast(divided), ["cluster", "level", "parent"], "left_semi"))
    return _linked(kept.toPandas(), features)


def _linked(found: pd.DataFrame, features: list[str]) -> CellTree:
    found["cell"], found["parent"] = found["cell"].map(tuple), found["parent"].map(tuple)
    found = found.sort_values(["level", "cluster", "parent", "cell"], ignore_index=True)
    below = found[found["level"] > 0].reset_index().groupby(["level", "cluster", "parent"])["index"].agg(["min", "size"]).reset_index()
    below["level"] -= 1
    linked = found[["level", "cluster", "cell"]].merge(below.rename(columns={"parent": "cell"}), "left", ["level", "cluster", "cell"])
    n = found["n"].to_numpy(float)
    mean = found[features].to_numpy(float) / n[:, None]
    spread = np.where(n > 1, np.maximum(found["squares"].to_numpy(float) / n - (mean**2).sum(axis=1), 0.0), 0.0)
    roots = found[found["level"] == 0]
    return CellTree(
        roots["cluster"].to_numpy(), roots["n"].to_numpy(float), np.searchsorted(roots["cluster"].to_numpy(), found["cluster"].to_numpy()),
        n, mean, spread, linked["min"].fillna(0).to_numpy(np.int64), linked["size"].fillna(0).to_numpy(np.int64),
    )


def _silhouettes(own: np.ndarray, other: np.ndarray, alone: np.ndarray) -> np.ndarray:
    widest = np.maximum(own, other)
    return np.where(alone | (widest == 0), 0.0, (other - own) / np.where(widest == 0, 1.0, widest))


def bounded_silhouette(clustered: DataFrame, features: list[str], cells: int = 4096, opening: float = 0.2) -> DataFrame:
    """Mean Euclidean silhouette of all points (one row: ``silhouette``, ``at_least``, ``at_most``, ``points``).

    The exact value lies between ``at_least`` and ``at_most``.  Smaller ``opening`` (the widest cell taken
    as a whole, beside its distance) and more ``cells`` bring them closer.  A point alone in its cluster
    counts 0, and so does every point if there is one cluster only; without points the values are NULL.
    """
    tree = clustered.sparkSession.sparkContext.broadcast(build_tree(clustered, features, cells))

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        t = tree.value
        for batch in batches:
            for start in range(0, len(batch), CHUNK):
                part = batch.iloc[start : start + CHUNK]
                least, most = t.distance_sums(part[features].to_numpy(float), opening)
                rows, mine = np.arange(len(part)), np.searchsorted(t.clusters, part["cluster"].to_numpy())
                alone = (t.sizes[mine] <= 1) | (len(t.clusters) == 1)

                def means(sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
                    others = sums / t.sizes
                    others[rows, mine] = np.inf
                    return sums[rows, mine] / np.maximum(t.sizes[mine] - 1, 1), np.where(alone, 0.0, others.min(axis=1))

                # In three dimensions, an evenly filled cell lies two thirds of the way between the bounds.
                (a_least, b_least), (a_most, b_most), (a, b) = means(least), means(most), means(least + (most - least) * 2 / 3)
                yield pd.DataFrame({
                    "s": [_silhouettes(a, b, alone).sum()], "lo": [_silhouettes(a_most, b_least, alone).sum()],
                    "hi": [_silhouettes(a_least, b_most, alone).sum()], "n": [len(part)],
                })

    sums = clustered.select("cluster", *features).mapInPandas(measure, "s double, lo double, hi double, n long")
    mean = {name: F.try_divide(F.sum(c), F.sum("n")) for name, c in (("silhouette", "s"), ("at_least", "lo"), ("at_most", "hi"))}
    return sums.agg(*(m.alias(name) for name, m in mean.items()), F.coalesce(F.sum("n"), F.lit(0)).alias("points"))

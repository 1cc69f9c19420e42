"""Hard negatives for training embeddings: rows of another label that are almost as close as a positive.

Anchors are searched in groups.  A group's anchors form a spanning tree of near neighbours, and an anchor's
score with a row can differ from its parent's by at most the distance between the two anchors times the
row's length.  Only rows whose possible scores reach the wanted range are scored exactly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillscope.llm.common import saved

#: Rows and anchors that are compared at once; their bounds and scores take 3 * 8 bytes a pair.
BLOCK_ROWS, GROUP_ANCHORS = 4096, 256
#: Blocks are dealt into so many stripes at most, and the anchors are sent once to each.
STRIPES = 96


def spanning_tree(points: np.ndarray) -> tuple[list[int], np.ndarray, np.ndarray]:
    """The shortest tree over all points: an order from the root on, each point's parent and its distance."""
    squares = (points**2).sum(axis=1)
    apart = np.sqrt(np.maximum(squares[:, None] + squares - 2 * points @ points.T, 0))
    parent, distance, waiting, order = np.zeros(len(points), np.int64), apart[0].copy(), np.ones(len(points), bool), [0]
    waiting[0] = False
    for _ in range(len(points) - 1):
        nearest = int(np.where(waiting, distance, np.inf).argmin())
        order.append(nearest)
        waiting[nearest] = False
        closer = waiting & (apart[nearest] < distance)
        parent[closer], distance[closer] = nearest, apart[nearest][closer]
    return order, parent, distance


def search(
    anchors: np.ndarray, rows: np.ndarray, wanted: Callable[[int, np.ndarray, np.ndarray], np.ndarray]
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each anchor's number, the rows that ``wanted`` asked for and their exact scores.

    ``wanted`` gets an anchor's number and the least and greatest possible score of every row, and tells
    which rows matter.
    """
    lengths = np.sqrt((rows**2).sum(axis=1)) * (1 + 1e-9)
    low, high = (np.empty((len(anchors), len(rows))) for _ in "lh")
    order, parent, distance = spanning_tree(anchors)
    exact = None
    for i in order:
        if exact is not None:
            low[i] = high[i] = exact[i]
        elif i == order[0]:
            low[i] = high[i] = rows @ anchors[i]
        else:
            reach = distance[i] * lengths + 1e-3
            low[i], high[i] = low[parent[i]] - reach, high[parent[i]] + reach
        chosen = np.flatnonzero(wanted(i, low[i], high[i]))
        if exact is None and i != order[0]:
            if 2 * len(chosen) > len(rows):  # these anchors are too far apart for bounds; one product of all is then fastest
                exact = anchors @ rows.T
                low[i] = high[i] = exact[i]
                chosen = np.flatnonzero(wanted(i, low[i], high[i]))
            else:
                low[i, chosen] = high[i, chosen] = rows[chosen] @ anchors[i]
        yield i, chosen, low[i, chosen]


def best(scores: np.ndarray, ids: np.ndarray, count: int) -> np.ndarray:
    """Places of the ``count`` highest scores, ties by smaller id."""
    if len(scores) > count:
        level = np.partition(scores, len(scores) - count)[len(scores) - count]
        places = np.flatnonzero(scores >= level)
    else:
        places = np.arange(len(scores))
    return places[np.lexsort((ids[places], -scores[places]))[:count]]


def _packed(rows: DataFrame, key: Column, prefix: str) -> DataFrame:
    """Rows gathered under ``key`` as arrays of ids, labels and all components one after another."""
    items = F.sort_array(F.collect_list(F.struct("vec_id", "label", "vector")))
    return rows.groupBy(key.alias(prefix)).agg(items.alias("items")).select(
        prefix, F.col("items.vec_id").alias(f"{prefix}_ids"), F.col("items.label").alias(f"{prefix}_labels"),
        F.flatten("items.vector").alias(f"{prefix}_vectors"),
    )


def hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    n_positives: int = 5,
    n_negatives: int = 3,
    least_percent: int = 50,
    most_percent: int = 95,
    scale: int = 256,
) -> DataFrame:
    """For each anchor and each of its positives, the best rows of other labels that score a little less.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``; further columns are not used.  Components are
    multiplied by ``scale`` and rounded down, so that scores, their inner products, are whole numbers
    that don't depend on the order of adding; they are exact up to 2^53.  Rows where ``is_anchor`` holds are searched for.  An anchor's positives are its ``n_positives``
    best other rows of the same label.  For each, the ``n_negatives`` best rows of other labels are given
    that score from ``least_percent`` to ``most_percent`` of the positive's score.  Ties go to the smaller id.

    Rows with a NULL id, label, vector or component, or one that is not finite, take no part.  All
    vectors have the same length.  Of rows with one ``vec_id`` only that with the least label and vector counts.

    Returns ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id``, ``positive_score`` and
    ``negative_score``.  An anchor without positives or negatives in range gives no rows.  Every anchor meets
    every block of rows once for each of the two searches.  Anchors are shuffled to the rows, never sent whole to one
    machine, and pairs of a block and a group of anchors pass through a task one after another.
    """
    number = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    whole = F.transform("embedding", lambda x: F.floor(scale * x.cast("double")))
    usable = (
        vectors.where("vec_id is not null and label is not null and embedding is not null").where(F.forall("embedding", number))
        .select("vec_id", is_anchor.alias("is_anchor"), F.struct("label", whole.alias("vector")).alias("row"))
        .groupBy("vec_id").agg(F.min("row").alias("row"), F.max("is_anchor").alias("is_anchor"))
        .select("vec_id", "row.*", "is_anchor")
    )
    usable = saved(usable, "usable-vectors")
    sizes = usable.agg(F.count(F.lit(1)).alias("rows"), F.count_if("is_anchor").alias("anchors")).first()
    n_blocks, n_groups = -(-max(sizes["rows"], 1) // BLOCK_ROWS), -(-max(sizes["anchors"], 1) // GROUP_ANCHORS)
    part = lambda count: F.pmod(F.xxhash64("vec_id"), F.lit(count))
    n_stripes = min(n_blocks, STRIPES)
    blocks = saved(_packed(usable, part(n_blocks), "block"), "vector-blocks").withColumn("stripe", F.col("block") % n_stripes)
    groups = saved(_packed(usable.where("is_anchor"), part(n_groups), "anchor"), "anchor-groups")

    def place(groups: DataFrame) -> DataFrame:
        stripes = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_stripes - 1).cast("long")))
        copies = groups.withColumn("stripe", stripes).repartition(n_stripes, "stripe")
        return blocks.repartition(n_stripes, "stripe").join(copies.hint("merge"), "stripe")

    found = place(groups).mapInPandas(_positives(n_positives), "anchor_id long, positive_id long, score long")
    ranked = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "positive_id")
    positives = saved(found.withColumn("n", F.row_number().over(ranked)).where(F.col("n") <= n_positives).drop("n"), "positives")

    by_group = positives.groupBy(F.pmod(F.xxhash64("anchor_id"), F.lit(n_groups)).alias("anchor")).agg(
        F.sort_array(F.collect_list(F.struct("anchor_id", "positive_id", "score"))).alias("pairs")
    ).select("anchor", *(F.col(f"pairs.{c}").alias(f"pair_{c}") for c in ("anchor_id", "positive_id", "score")))
    near = place(groups.join(by_group, "anchor")).mapInPandas(
        _negatives(n_negatives, least_percent, most_percent),
        "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long",
    )
    ranked = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return near.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= n_negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )


def _unpacked(pair: pd.Series, prefix: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    ids, labels = np.asarray(pair[f"{prefix}_ids"], np.int64), np.asarray(pair[f"{prefix}_labels"])
    return ids, labels, np.asarray(pair[f"{prefix}_vectors"], np.float64).reshape(len(ids), -1)


def _table(found: list[tuple[np.ndarray, ...]], columns: list[str]) -> pd.DataFrame:
    return pd.DataFrame({c: np.concatenate(values).astype(np.int64) for c, values in zip(columns, zip(*found))}, columns=columns)


def _positives(count: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Each anchor's best rows of its own label within a block."""

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pair in (row for batch in batches for _, row in batch.iterrows()):
            (ids, labels, rows), (anchor_ids, anchor_labels, anchors) = _unpacked(pair, "block"), _unpacked(pair, "anchor")

            def wanted(i: int, low: np.ndarray, high: np.ndarray) -> np.ndarray:
                same = (labels == anchor_labels[i]) & (ids != anchor_ids[i])
                sure = low[same]
                return same & (high >= np.partition(sure, len(sure) - count)[len(sure) - count]) if len(sure) > count else same

            found = []
            for i, chosen, scores in search(anchors, rows, wanted):
                top = best(scores, ids[chosen], count)
                found.append((np.full(len(top), anchor_ids[i]), ids[chosen[top]], scores[top]))
            yield _table(found, ["anchor_id", "positive_id", "score"])

    return find


def _negatives(count: int, least: int, most: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """For each anchor and positive, the best rows of other labels in the positive's range within a block."""

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pair in (row for batch in batches for _, row in batch.iterrows()):
            (ids, labels, rows), (anchor_ids, anchor_labels, anchors) = _unpacked(pair, "block"), _unpacked(pair, "anchor")
            of, positive_ids, positive_scores = (np.asarray(pair[f"pair_{c}"], np.int64) for c in ("anchor_id", "positive_id", "score"))
            mine = [np.flatnonzero(of == a) for a in anchor_ids]

            def wanted(i: int, low: np.ndarray, high: np.ndarray) -> np.ndarray:
                # A positive with a negative score has an empty range.
                p = positive_scores[mine[i]]
                p = p[p >= 0]
                if not len(p):
                    return np.zeros(len(ids), bool)
                return (labels != anchor_labels[i]) & (100 * high >= least * p.min()) & (100 * low <= most * p.max())

            found = []
            for i, chosen, scores in search(anchors, rows, wanted):
                for k in mine[i]:
                    score = positive_scores[k]
                    near = np.flatnonzero((100 * scores >= least * score) & (100 * scores <= most * score))
                    top = near[best(scores[near], ids[chosen[near]], count)]
                    same = (np.full(len(top), x) for x in (anchor_ids[i], positive_ids[k], score))
                    found.append((*same, ids[chosen[top]], scores[top]))
            yield _table(found, ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"])

    return find

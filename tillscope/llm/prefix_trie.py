"""The tree of shared conversation openings, which shows what a prefix cache would save.

Conversations are sorted by their turns, so that those with a common opening are neighbours.  The links
between neighbours are joined in descending length of what they share (union-find), and every join
is a place where conversations part.  Sorted runs are worked through side by side; openings that
reach over the edge of a run are the only ones that runs have to merge.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillscope.llm.common import saved

NODE = (
    "part int, depth int, conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends long, "
    "parent_conv_id long, open boolean, at_start boolean, parent_open boolean, parent_at_start boolean"
)


def gather_turns(rows: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id`` and ``turns``, its (role, text) pairs in order.

    ``rows`` has ``conv_id``, ``turn``, ``role`` and ``text``.  They are ordered by turn, NULL first, then by
    role and text where turns repeat.  NULL roles and texts count as empty, repeated rows as turns of their
    own.  Rows without ``conv_id`` belong to no conversation.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    ordered = F.sort_array(F.collect_list(turn))
    pairs = F.transform(ordered, lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    return rows.where("conv_id is not null").groupBy("conv_id").agg(pairs.alias("turns"))


def shared_turns(left: Column, right: Column) -> Column:
    """How many elements two different arrays have in common from their start."""
    return (F.array_position(F.zip_with(left, right, lambda a, b: a.eqNullSafe(b)), False) - 1).cast("int")


def prefix_trie(conversations: DataFrame) -> DataFrame:
    """One row per distinct opening of any conversation, from the empty one of depth 0 on.

    ``conversations`` has ``conv_id`` and ``turns`` (see :func:`gather_turns`); further columns are not
    used.  A conversation without turns belongs to the empty opening only.  NULL turns count as none, and
    rows without ``conv_id`` take no part.  An empty table has no openings.

    Returns ``conv_id``, the smallest id of the conversations that start this way, and ``depth``, which
    together name the opening; ``parent_conv_id``, of the opening one turn shorter; ``n_convs``;
    ``n_children``, the openings one turn longer; ``n_leaves``, those below or equal to it that no conversation continues;
    ``saved_tokens``, the characters that a cache of openings saves below and at this one, counting the
    last turn of each for all its conversations but one; and ``ends_sha256``, a digest of the ids of the
    conversations that end here, in ascending order and joined by commas.
    """
    turns = F.coalesce("turns", F.array().cast("array<struct<role: string, text: string>>"))
    digest = lambda t: F.unhex(F.md5(F.concat(F.length(t["role"]).cast("string"), F.lit(" "), t["role"], t["text"])))
    hashed = saved(
        conversations.where("conv_id is not null").select(
            "conv_id", F.transform(turns, digest).alias("path"), F.transform(turns, lambda t: F.length(t["text"])).alias("chars")
        ),
        "conversation-paths",
    )
    distinct = hashed.groupBy("path").agg(F.min("conv_id").alias("low"), F.count(F.lit(1)).alias("n"), F.first("chars").alias("chars"))
    runs = saved(distinct.repartitionByRange("path").withColumn("part", F.spark_partition_id()), "sorted-paths")

    # What a run's first and last conversation share with the runs beside it; one row per run.
    in_order = Window.orderBy("part")
    edges = saved(
        runs.groupBy("part").agg(F.min("path").alias("start"), F.max("path").alias("end"))
        .withColumn("before", F.coalesce(shared_turns(F.lag("end").over(in_order), F.col("start")), F.lit(-1)))
        .withColumn("after", F.lead("before", 1, -1).over(in_order)),
        "path-edges",
    )
    neighbour = F.lag("path").over(Window.partitionBy("part").orderBy("path"))
    linked = (
        runs.withColumn("shared", shared_turns(neighbour, F.col("path")))
        .withColumn("place", F.row_number().over(Window.partitionBy("part").orderBy("path"))).drop("path")
        .join(edges.select("part", "before", "after"), "part")
    )
    nodes = saved(linked.groupBy("part").applyInPandas(_run_nodes, NODE), "trie-nodes")
    return _with_ends(_merge_runs(nodes, edges), hashed)


def _join_neighbours(sizes: list[int], shared: list[int]) -> tuple[list[int], list[int]]:
    """Join sorted conversations along their links, longest first; returns each node's depth and parent.

    Nodes 0, 1, ... are the ends of the conversations; a join adds a node where two groups part, unless the
    left group's topmost node already lies there.
    """
    depth, parent = list(sizes), [-1] * len(sizes)
    group, top = list(range(len(sizes))), list(range(len(sizes)))

    def find(i: int) -> int:
        while group[i] != i:
            group[i] = i = group[group[i]]
        return i

    for right in (np.argsort(-np.array(shared[1:], dtype=np.int64), kind="stable") + 1).tolist():
        a, b = find(right - 1), find(right)
        if depth[top[a]] != shared[right]:
            parent[top[a]] = len(depth)
            top[a] = len(depth)
            depth.append(shared[right])
            parent.append(-1)
        parent[top[b]] = top[a]
        group[b] = a
    return depth, parent


def _run_nodes(run: pd.DataFrame) -> pd.DataFrame:
    """All openings within one sorted run, with the sums that this run adds to each.

    An opening that the run before has too is counted there; here it adds its conversations only.
    """
    run = run.sort_values("place")
    before, after, count = int(run["before"].iloc[0]), int(run["after"].iloc[0]), len(run)
    chars = run["chars"].tolist()
    sizes = [len(c) for c in chars]
    depth, parent = (np.array(x) for x in _join_neighbours(sizes, [0, *run["shared"].iloc[1:].astype(int)]))
    total = len(depth)

    ids = run["low"].to_numpy(np.int64)
    n, low = np.zeros(total, np.int64), np.full(total, np.iinfo(np.int64).max)
    n[:count], low[:count] = run["n"], ids
    first, last = np.full(total, count), np.full(total, -1)
    first[:count] = last[:count] = np.arange(count)
    upwards = np.argsort(-depth, kind="stable").tolist()
    for v in upwards:
        if (p := parent[v]) >= 0:
            n[p] += n[v]
            low[p], first[p], last[p] = min(low[p], low[v]), min(first[p], first[v]), max(last[p], last[v])

    # Between a node and its parent all openings have the same conversations: one row for each depth.
    above = np.where(parent >= 0, depth[parent], -1)
    length = depth - above
    stop = np.cumsum(length)
    node = np.repeat(np.arange(total), length)
    level = np.arange(len(node)) - (stop - length)[node] + above[node] + 1
    up = np.where(level > above[node] + 1, np.arange(len(node)) - 1, np.where(parent[node] >= 0, stop[parent[node]] - 1, -1))
    from_before, to_after = (first[node] == 0) & (level <= before), (last[node] == count - 1) & (level <= after)
    own = ~from_before
    text = np.array([chars[i][d - 1] if d else 0 for i, d in zip(first[node].tolist(), level.tolist())], dtype=np.int64)

    children = np.bincount(up[own & (up >= 0)], minlength=len(node))
    any_child = np.bincount(up[up >= 0], minlength=len(node)) > 0
    leaves = (~any_child & ~to_after).astype(np.int64)
    saves = (n[node] - own) * text
    ended = level == depth[node]
    order = np.argsort(-level, kind="stable")
    for d in range(int(level.max()), 0, -1):
        here = order[np.searchsorted(-level[order], -d, "left") : np.searchsorted(-level[order], -d, "right")]
        np.add.at(leaves, up[here], leaves[here])
        np.add.at(saves, up[here], saves[here])
    ends = pd.array(np.where(node < count, ids[np.minimum(node, count - 1)], 0), "Int64")
    ends[~(ended & (node < count))] = pd.NA
    is_open = from_before | to_after
    parent_ids = pd.array(low[node][up], "Int64")
    parent_ids[up < 0] = pd.NA
    return pd.DataFrame({
        "part": run["part"].iloc[0], "depth": level, "conv_id": low[node], "n_convs": n[node], "n_children": children,
        "n_leaves": leaves, "saved_tokens": saves, "ends": ends, "parent_conv_id": parent_ids, "open": is_open,
        "at_start": from_before, "parent_open": is_open[up] & (up >= 0), "parent_at_start": from_before[up],
    })


def _merge_runs(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add up the openings that several runs have in part, and name the parents that are among them."""
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends"]
    opening = lambda at_start, size: F.slice(F.when(F.col(at_start), F.col("start")).otherwise(F.col("end")), F.lit(1), size)
    at_edge = nodes.where("open or parent_open").join(edges, "part").withColumn("opening", opening("at_start", F.col("depth")))
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    merged = saved(
        at_edge.where("open").groupBy("opening")
        .agg(F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), *sums, F.max("ends").alias("ends")),
        "merged-openings",
    )
    longer = F.when(F.col("depth") > 0, F.slice("opening", F.lit(1), F.greatest(F.col("depth") - 1, F.lit(0))))
    below = at_edge.where("not open").withColumn("parent", opening("parent_at_start", F.col("depth") - 1)).drop("parent_conv_id", "opening")
    kept = [c for c in columns if c != "parent_conv_id"]
    children = merged.select(*kept, longer.alias("parent")).unionByName(below.select(*kept, "parent"))
    parents = merged.select(F.col("opening").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return nodes.where("not open and not parent_open").select(*columns).unionByName(children.join(parents, "parent", "left").select(*columns))


def _with_ends(nodes: DataFrame, hashed: DataFrame) -> DataFrame:
    """Replace ``ends``, the smallest conversation that ends at a node, by the digest of all of them.

    Copies of a conversation may be a third of the table.  Their ids are joined to text in pieces of a
    thousand; only these pieces meet in one task, which digests them one after another.
    """

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        now, state, ends = None, None, None
        for batch in batches:
            done = []
            for path, low, ids in zip(batch["path"], batch["low"], batch["ids"]):
                if path != now:
                    if state:
                        done.append((ends, state.hexdigest()))
                    now, ends, state = path, low, hashlib.sha256(ids.encode())
                else:
                    state.update(b"," + ids.encode())
            yield pd.DataFrame(done, columns=["ends", "ends_sha256"])
        if state:
            yield pd.DataFrame({"ends": [ends], "ends_sha256": [state.hexdigest()]})

    thousand = F.col("conv_id") - F.pmod("conv_id", F.lit(1000))
    pieces = (
        hashed.groupBy(F.sha2(F.array_join(F.transform("path", F.hex), ""), 256).alias("path"), thousand.alias("piece"))
        .agg(F.min("conv_id").alias("low"), F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    )
    in_order = pieces.repartition("path").sortWithinPartitions("path", "piece")
    digests = saved(in_order.mapInPandas(digest, "ends long, ends_sha256 string"), "trie-ends")
    return nodes.join(digests, "ends", "left").drop("ends").withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)))

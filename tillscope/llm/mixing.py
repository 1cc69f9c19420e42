"""Mix sources to target weights: exact block quotas, split at random among output shards."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillscope.llm.common import saved, word_count

TOP_BRANCHES = 1024


def source_targets(
    totals: DataFrame, weights: Sequence[int] = (5, 2, 1), share: float = 1.0, max_repeats: int = 3
) -> DataFrame:
    """Add each source's ``target`` size to ``totals``, which has one row per source: ``source``, ``source_size``.

    The weights repeat over the sources in code-point order, NULL last.  ``share`` of all sizes is split
    by weight; no source gets more than ``max_repeats`` times its size, and what it can't take is split
    among the others by weight.  ``source_no`` numbers the sources from 0.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), F.col("source_no") % len(weights) + 1)
    cap = max_repeats * F.col("source_size")
    # Sources fill up in order of cap to weight. The level at which the rest share what is left is the
    # highest one found along that order.
    filling = Window.orderBy(cap / F.col("weight"), "source_no")
    level = (F.col("total") - F.col("capped_before")) / F.col("weight_left")
    return (
        totals.withColumn("source_no", F.row_number().over(by_name) - 1)
        .withColumn("weight", weight)
        .withColumn("total", share * F.sum("source_size").over(Window.partitionBy()))
        .withColumn("capped_before", F.sum(cap).over(filling) - cap)
        .withColumn("weight_left", F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing)))
        .withColumn("level", F.max(level).over(Window.partitionBy()))
        .withColumn("target", F.least(cap.cast("double"), F.col("level") * F.col("weight")))
        .select("source", "source_no", "source_size", "target")
    )


@dataclass(frozen=True)
class Branch:
    """The shards from ``first`` up to ``last`` and how many blocks of each source they get together."""

    first: int
    last: int
    blocks: np.ndarray


def split(branch: Branch, shards: int, total: int, seed: int, size: int = 1) -> Iterator[Branch]:
    """Halve a branch again and again until its parts have at most ``size`` shards.

    How many blocks of each source go to the left half is one draw from the multivariate hypergeometric
    distribution, as if all ``total`` blocks had been shuffled, so sums by source are exact and shards
    differ by one block at most.  Every branch draws by a seed of its own, so it doesn't matter where it is split.
    """
    if branch.last - branch.first <= size:
        yield branch
        return
    middle = (branch.first + branch.last) // 2
    wanted = total * middle // shards - total * branch.first // shards
    left = np.random.default_rng([seed, branch.first, branch.last]).multivariate_hypergeometric(branch.blocks, wanted)
    yield from split(Branch(branch.first, middle, left), shards, total, seed, size)
    yield from split(Branch(middle, branch.last, branch.blocks - left), shards, total, seed, size)


def split_quotas(spark: SparkSession, quotas: np.ndarray, shards: int, seed: int) -> DataFrame:
    """Deal each source's number of blocks out to ``shards``: ``place`` of the source in ``quotas``, ``shard``, ``quota``.

    The driver splits the top of the tree, into ``TOP_BRANCHES`` parts at most; the tasks split the rest.
    """
    total = int(quotas.sum())
    tops = split(Branch(0, shards, np.asarray(quotas, np.int64)), shards, total, seed, -(-2 * shards // TOP_BRANCHES))
    rows = [(b.first, b.last, b.blocks.tolist()) for b in tops]

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for row in (row for batch in batches for row in batch.itertuples()):
            for leaf in split(Branch(row.first, row.last, np.array(row.blocks, np.int64)), shards, total, seed):
                place = np.flatnonzero(leaf.blocks)
                yield pd.DataFrame({"place": place, "shard": leaf.first, "quota": leaf.blocks[place]})

    branches = spark.createDataFrame(rows, "first long, last long, blocks array<long>")
    return branches.repartition("first").mapInPandas(deal, "place long, shard long, quota long")


def _fill(rows: pd.DataFrame) -> pd.DataFrame:
    """Take documents of one block, in their random order, while they fit into what the source still needs."""
    rows = rows.sort_values(["order", "doc_id"])
    left, taken = rows["need"].iloc[0], []
    for size in rows["size"]:
        taken.append(size <= left)
        left -= size * taken[-1]
    return rows[taken][["doc_id", "source_no", "block", "size"]]


def _top_up(sizes: DataFrame, needs: DataFrame, seed: int) -> DataFrame:
    """Choose documents of ``sizes`` until what a source still needs is less than any document left.

    ``sizes`` has ``source_no``, ``block``, its ``place`` in the source's random order, ``doc_id`` and
    ``size``; ``needs`` has ``source_no`` and ``need``.  Each pass goes on from the block where the last one
    stopped, with the documents that still fit: it takes blocks of them whole up to the first that exceeds
    the need, and fills up from that one.  Documents passed over are larger than the need, which only falls.
    """
    spark, columns = sizes.sparkSession, ["doc_id", "source_no", "block", "size"]
    chosen = spark.createDataFrame([], sizes.select(*columns).schema)
    needs = needs.select("source_no", F.lit(0).alias("passed"), F.col("need").cast("double").alias("need"))
    while True:
        fitting = sizes.join(F.broadcast(needs), "source_no").where("place > passed and size <= need").drop("passed")
        in_turn = Window.partitionBy("source_no").orderBy("place")
        blocks = saved(
            fitting.groupBy("source_no", "block", "place").agg(F.sum("size").alias("words"), F.first("need").alias("need"))
            .withColumn("before", F.sum("words").over(in_turn) - F.col("words")).where("before <= need")
            .select("source_no", "block", "place", (F.col("need") - F.col("before")).alias("need"), (F.col("before") + F.col("words") <= F.col("need")).alias("whole")),
            "mix-open-blocks",
        )
        if blocks.isEmpty():
            return chosen
        of_block = fitting.drop("need", "place").join(F.broadcast(blocks), ["source_no", "block"])
        filled = saved(
            of_block.where("not whole").withColumn("order", F.xxhash64(F.lit(seed), "block", "doc_id"))
            .withColumn("doc_id", F.col("doc_id").cast("string"))  # exact next to NULL ids in pandas
            .groupBy("source_no").applyInPandas(_fill, "doc_id string, source_no int, block long, size long")
            .withColumn("doc_id", F.col("doc_id").cast("long")),
            "mix-partly-taken",
        )
        chosen = chosen.unionByName(of_block.where("whole").select(*columns)).unionByName(filled)
        used = filled.groupBy("source_no").agg(F.sum("size").alias("used"))
        left = blocks.where("not whole").join(used, "source_no").select("source_no", F.col("place").alias("passed"), (F.col("need") - F.col("used")).alias("need"))
        needs = saved(left, "mix-needs")


def mix(
    documents: DataFrame,
    weights: Sequence[int] = (5, 2, 1),
    share: float = 1.0,
    max_repeats: int = 3,
    block_size: int = 250_000,
    blocks_per_shard: int = 16,
    seed: int = 17,
) -> tuple[DataFrame, DataFrame]:
    """Choose which documents the mix takes, how often, and into which output shard each copy goes.

    ``documents`` has ``doc_id``, ``source`` and ``size``; further columns are carried along, whatever their names.  Documents
    are hashed into blocks of about ``block_size`` within their source.  A source that needs r times its
    size gives all blocks floor(r) times, then blocks in random order until the next would exceed the
    target, and from that one and those after it the documents that still fit: it ends short of its target
    by less than its smallest document left out.  :func:`split_quotas` deals the blocks out to shards.

    Returns the mix (the input's columns, ``copy`` from 1 and ``shard``, which replace columns of these names) and the table of
    :func:`source_targets`.  Documents of size 0 or NULL add nothing and are left out; rows with the
    same ``doc_id`` are taken together.  One row per source reaches the driver.  Reruns choose alike.
    """
    
    def random(*columns: str) -> Column:
        return F.xxhash64(F.lit(seed), *columns)

    totals = documents.groupBy("source").agg(F.coalesce(F.sum("size"), F.lit(0)).alias("source_size"))
    sources = saved(source_targets(totals, weights, share, max_repeats), "source-targets")

    of_source = sources.withColumnRenamed("source", "_source").withColumn("n_blocks", F.ceil(F.col("source_size") / block_size))
    kept = [F.col(c) for c in documents.columns if c not in ("copy", "shard")]
    placed = (
        documents.where("size > 0").select("doc_id", "source", "size", F.struct(*kept).alias("_row")).join(of_source, F.col("source").eqNullSafe(F.col("_source")))
        .withColumn("block", F.pmod(random("doc_id"), "n_blocks"))
        .drop("_source", "n_blocks", "source_size", "target")
    )
    shuffled = Window.partitionBy("source_no").orderBy(random("block"), "block")
    rest = F.col("target") - F.col("passes") * F.col("source_size")
    blocks = saved(
        placed.groupBy("source_no", "block").agg(F.sum("size").alias("words"))
        .withColumn("before", F.sum("words").over(shuffled) - F.col("words"))
        .join(sources, "source_no")
        .withColumn("passes", F.floor(F.col("target") / F.col("source_size")))
        .withColumn("whole", F.col("before") + F.col("words") <= rest)
        .select("source_no", "block", (F.col("passes") + F.col("whole").cast("long")).alias("copies"),
                F.row_number().over(shuffled).alias("place"),
                F.when(~F.col("whole"), rest - F.col("before")).alias("need")),
        "mix-blocks",
    )
    # Whole blocks are those before the first that exceeds the target; its need is what they leave.
    needs = saved(blocks.where("need > 0").groupBy("source_no").agg(F.max("need").alias("need")), "mix-needs")
    sizes = saved(
        placed.join(blocks.where("need is not null").select("source_no", "block", "place"), ["source_no", "block"])
        .join(F.broadcast(needs.select("source_no")), "source_no")
        .groupBy("source_no", "block", "place", "doc_id").agg(F.sum("size").cast("long").alias("size")),
        "mix-sizes",
    )
    filled = saved(_top_up(sizes, needs, seed), "mix-filled")
    draws = (
        blocks.join(filled.select("source_no", "block", F.lit(1).alias("part")).distinct(), ["source_no", "block"], "left")
        .withColumn("all_copies", F.col("copies") + F.coalesce("part", F.lit(0))).where("all_copies > 0")
        .withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "all_copies")))
        .select("source_no", "block", "copy", (F.col("copy") > F.col("copies")).alias("partly"))
    )
    dealt = saved(_deal(draws, blocks_per_shard, seed), "mix-draws")
    filled = filled.select(F.col("doc_id").alias("_id"), F.col("source_no").alias("_of"), F.lit(True).alias("_fits"))
    mixed = (
        placed.join(dealt, ["source_no", "block"])
        .join(filled, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("source_no") == F.col("_of")), "left")
        .where("not partly or _fits")
        .select("_row.*", "copy", "shard")
    )
    return mixed, sources


def _deal(draws: DataFrame, blocks_per_shard: int, seed: int) -> DataFrame:
    """Give every drawn block its shard: each shard takes its quota of a source's blocks in random order."""
    counts = draws.groupBy("source_no").count().orderBy("source_no").toPandas()
    quotas = counts["count"].to_numpy(dtype=np.int64)
    dealt = split_quotas(draws.sparkSession, quotas, max(1, -(-int(quotas.sum()) // blocks_per_shard)), seed)
    numbers = F.array(*map(F.lit, counts["source_no"].tolist())).cast("array<int>")
    runs = saved(dealt.select(F.get(numbers, F.col("place").cast("int")).alias("source_no"), "shard", "quota"), "mix-quotas")
    in_turn = Window.partitionBy("source_no").orderBy("shard")
    places = runs.withColumn("last", F.sum("quota").over(in_turn)).select(
        "source_no", "shard", F.explode(F.sequence(F.col("last") - F.col("quota") + 1, "last")).alias("turn")
    )
    at_random = Window.partitionBy("source_no").orderBy(F.xxhash64(F.lit(seed), "block", "copy"), "block", "copy")
    return draws.withColumn("turn", F.row_number().over(at_random).cast("long")).join(places, ["source_no", "turn"]).drop("turn")


def shuffled_shards(mixed: DataFrame, seed: int = 17) -> DataFrame:
    """Bring each shard's documents together, in random order, ready to be written one shard after another."""
    return mixed.repartition("shard").sortWithinPartitions("shard", F.xxhash64(F.lit(seed), "doc_id", "copy"))


def mixed_documents(documents: DataFrame) -> DataFrame:
    """The documents of a mix at the default weights, sized by words, repeats included, shard after shard."""
    sized = documents.select("doc_id", "source", word_count(F.col("text")).alias("size"), F.struct("*").alias("row"))
    return shuffled_shards(mix(sized)[0]).select("row.*")

"""Near-duplicate documents: one-permutation MinHash, banded buckets and star-shaped candidate links."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from tillscope.llm.common import saved
from tillscope.llm.components import connected_components
from tillscope.llm.hashing import mix, powers, shingles

#: At a similarity of 0.75 a pair shares no band with a chance of about 1 in 50,000.
BANDS, ROWS = 40, 5
PERCENT = 75


@lru_cache
def _lenders() -> np.ndarray:
    """For each bin, all bins in a random order of its own: where it borrows from when it is empty."""
    random = np.random.default_rng(5)
    return np.array([random.permutation(BANDS * ROWS) for _ in range(BANDS * ROWS)])


def band_keys(hashes: np.ndarray) -> np.ndarray:
    """The bucket of each band for a sorted, non-empty set of shingle hashes.

    One permutation is cut into bins and the smallest hash of each bin kept.  An empty bin takes the value
    of a random non-empty one, the same for every set in which that one is filled.
    """
    bins = BANDS * ROWS
    bin_of = ((hashes >> np.uint64(32)) * np.uint64(bins) >> np.uint64(32)).astype(np.int64)
    first = np.flatnonzero(np.diff(bin_of, prepend=-1))
    least, filled = np.zeros(bins, np.uint64), np.zeros(bins, bool)
    least[bin_of[first]], filled[bin_of[first]] = hashes[first], True
    if len(first) < bins:
        lenders = _lenders()
        least = np.where(filled, least, least[lenders[np.arange(bins), filled[lenders].argmax(axis=1)]])
    keys = (mix(least).reshape(BANDS, ROWS) * powers(ROWS)).sum(axis=1, dtype=np.uint64)
    return mix(keys + np.arange(1, BANDS + 1, dtype=np.uint64)).view(np.int64)


def _profiles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for text in batch["text"]:
            hashes = shingles(text)
            both = np.array([hashes.sum(dtype=np.uint64), mix(hashes).sum(dtype=np.uint64)]).view(np.int64)
            rows.append((len(hashes), *both, band_keys(hashes) if len(hashes) else None))
        yield pd.DataFrame(rows, columns=["n_shingles", "set_a", "set_b", "keys"], index=batch.index).assign(doc_id=batch["doc_id"])


@lru_cache(maxsize=64)
def _shingles_of(text: str) -> np.ndarray:
    return shingles(text)


@F.pandas_udf(BooleanType())
def similar(left: pd.Series, right: pd.Series) -> pd.Series:
    """Whether two texts' whole shingle sets overlap by at least ``PERCENT`` percent of their union."""

    def test(a: str, b: str) -> bool:
        x, y = _shingles_of(a), _shingles_of(b)
        both = len(x) + len(y) - len(np.union1d(x, y))
        return 100 * both >= PERCENT * (len(x) + len(y) - both)

    return pd.Series([test(a, b) for a, b in zip(left, right)], dtype=bool)


def near_groups(documents: DataFrame) -> DataFrame:
    """Group documents that are linked by near-identical texts: ``doc_id``, ``n_shingles``, ``component_id``, ``kept``.

    Two documents are linked if their sets of five-word shingles overlap by 75% or more of their union;
    a group is everything that links reach, and its smallest ``doc_id`` stays.

    Documents with equal sets are one node from the start, so thousands of copies cost no more than one.
    In each bucket the member that shares most buckets with others is the centre, and only pairs with
    the centre are compared, on full sets.  Where members of a bucket then still lie in several groups,
    their rarest shingles show which other pairs could be links, and those are compared too: no link
    between bucket members is lost, and large groups don't give all their pairs.

    Texts without words, empty and NULL texts are linked with nothing.  Rows that repeat a ``doc_id`` are
    one document.  A NULL ``doc_id`` stays only where its group has no id.
    """
    documents = documents.select("doc_id", "text")
    as_text = documents.withColumn("doc_id", F.col("doc_id").cast("string"))  # exact next to NULL ids in pandas
    profiles = saved(
        as_text.mapInPandas(_profiles, "doc_id string, n_shingles long, set_a long, set_b long, keys array<long>")
        .withColumn("doc_id", F.col("doc_id").cast("long")),
        "shingle-profiles",
    )
    worded = profiles.where("n_shingles > 0")
    nodes = saved(worded.groupBy("set_a", "set_b").agg(F.min("doc_id").alias("node"), F.first("keys").alias("keys")), "distinct-sets")
    labels = _labels(nodes.where("node is not null"), documents)

    grouped = (
        worded.join(nodes.drop("keys"), ["set_a", "set_b"]).join(labels, "node", "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "node").alias("component_id"))
    )
    alone = profiles.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return grouped.unionByName(alone).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def distinct_documents(documents: DataFrame) -> DataFrame:
    """The input's rows without the near-duplicates that :func:`near_groups` drops."""
    dropped = saved(near_groups(documents).where("not kept").select(F.col("doc_id").alias("dropped_id")).distinct(), "near-duplicates")
    return documents.join(dropped, documents.doc_id.eqNullSafe(dropped.dropped_id), "left_anti")


def _labels(nodes: DataFrame, documents: DataFrame) -> DataFrame:
    """The ``component`` of every ``node`` that has a link to another distinct set."""
    placed = nodes.select("node", F.explode("keys").alias("key"))
    crowded = placed.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    members = saved(placed.join(crowded, "key"), "bucket-members")
    company = saved(members.groupBy("node").agg(F.sum("n").alias("company")), "bucket-company")
    texts = saved(documents.join(company, F.col("doc_id") == F.col("node"), "left_semi").where("text is not null"), "candidate-texts")

    def confirmed(pairs: DataFrame) -> DataFrame:
        left, right = (texts.select(F.col("doc_id").alias(c), F.col("text").alias(f"text_{c}")) for c in "ab")
        return saved(pairs.distinct().join(left, "a").join(right, "b").where(similar("text_a", "text_b")).select("a", "b"), "links-found")

    centres = members.join(company, "node").groupBy("key").agg(F.max_by("node", F.struct("company", "node")).alias("b"))
    links = confirmed(members.join(centres, "key").where("node <> b").select(F.col("node").alias("a"), "b"))
    labels = connected_components(links)
    grouped = members.join(labels, "node", "left").select("key", "node", F.coalesce("component", "node").alias("group"))
    unsettled = grouped.groupBy("key").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low <> high")
    rest = saved(grouped.join(unsettled, "key", "left_semi").select("node", "group").distinct(), "unsettled-nodes")
    return connected_components(links.unionByName(confirmed(_rare_pairs(rest, texts))))


def _rare_pairs(nodes: DataFrame, texts: DataFrame) -> DataFrame:
    """All pairs of nodes in different groups that could be similar enough, by their rarest shingles.

    Two sets that overlap by ``PERCENT`` percent share one of the rarest few of each, when both are ordered
    alike: that many can't all be missing from the other.  A passage that thousands of texts quote is
    common, so it makes no pairs.
    """

    def spread(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for node, group, text in zip(batch["node"], batch["group"], batch["text"]):
                hashes = shingles(text)
                few = len(hashes) - -(-PERCENT * len(hashes) // 100) + 1
                yield pd.DataFrame({"node": node, "group": group, "n": len(hashes), "few": few, "shingle": hashes.view(np.int64)})

    held = nodes.join(texts, F.col("node") == F.col("doc_id")).select("node", "group", "text")
    held = saved(held.mapInPandas(spread, "node long, group long, n long, few long, shingle long"), "unsettled-shingles")
    spans = F.min("group") != F.max("group")
    counted = held.groupBy("shingle").agg(F.count(F.lit(1)).alias("held_by"), spans.alias("spans"), F.mode("group").alias("main"))
    rarest = Window.partitionBy("node").orderBy("held_by", "shingle")
    rare = saved(
        held.join(counted, "shingle").withColumn("rank", F.row_number().over(rarest)).where("rank <= few and spans")
        .select("shingle", "node", "group", "main", "n", (F.col("n") - F.col("rank")).alias("after")),
        "rare-shingles",
    )
    # Of two groups one is not the shingle's main group, so members of that one need no pairs of their own.
    others = rare.where(F.col("group") != F.col("main")).select("shingle", *(F.col(c).alias(f"{c}_b") for c in ("node", "group", "n", "after")))
    # At the first shingle that two sets share, what follows it in both must still allow enough overlap.
    possible = (100 + PERCENT) * (1 + F.least("after", "after_b")) >= PERCENT * (F.col("n") + F.col("n_b"))
    return rare.join(others, "shingle").where((F.col("group") != F.col("group_b")) & possible).select(
        F.greatest("node", "node_b").alias("a"), F.least("node", "node_b").alias("b")
    )

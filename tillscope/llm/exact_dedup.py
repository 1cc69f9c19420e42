"""Exact duplicates by progressive refinement: length, then a hash of the opening, then of everything."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillscope.llm.common import saved

SPREAD = 16


def exact_groups(documents: DataFrame, columns: Sequence[str] = (), opening_chars: int = 64) -> DataFrame:
    """Group documents with identical texts and keep the one with the largest ``doc_id``.

    Texts are grouped by byte length, surviving groups by a hash of their first ``opening_chars``
    characters, and only texts that still share a group are hashed in full (SHA-256).  Only counts and
    hashes are grouped, so a text that fills a third of the table is one partially summed row per task, and its rows
    meet their group's result in ``SPREAD`` tasks.

    Returns one row per input row: ``doc_id``, the input's ``columns``, ``keep_id``, ``group_size``
    (long) and ``kept``.  A NULL text counts as empty, and all empty texts form one group.  Rows with
    the same ``doc_id`` and text cannot be told apart: they share one verdict and each adds to the group
    size.  A NULL ``doc_id`` stays only where no row of its group has an id.
    """
    text = F.coalesce("text", F.lit(""))
    keys = {"n_bytes": F.octet_length(text), "opening": F.xxhash64(F.left(text, F.lit(opening_chars)))}
    rows = documents.select(F.struct("doc_id", *columns).alias("row"), text.alias("body"), *(v.alias(k) for k, v in keys.items()))

    lengths = saved(rows.groupBy("n_bytes").count().where("count > 1").select("n_bytes"), "repeated-lengths")
    openings = saved(
        rows.join(lengths, "n_bytes", "left_semi").groupBy(*keys).count().where("count > 1")
        .select(*keys, F.lit(True).alias("shared")),
        "repeated-openings",
    )
    hashed = saved(
        rows.join(openings, list(keys), "left").select("row", F.when(F.col("shared"), F.sha2("body", 256)).alias("full_hash")),
        "full-hashes",
    )
    groups = hashed.where("full_hash is not null").groupBy("full_hash").agg(
        F.max("row.doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")
    )
    groups = groups.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
    spread = hashed.withColumn("part", F.pmod(F.hash("row.doc_id"), F.lit(SPREAD)))
    grouped = spread.join(groups, ["full_hash", "part"]).select("row.*", "keep_id", "group_size")
    alone = hashed.where("full_hash is null").select("row.*", F.col("row.doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"))
    return grouped.unionByName(alone).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("keep_id")))

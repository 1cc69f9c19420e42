"""Quality rules whose thresholds follow the corpus: quantile sketches per language and source."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillscope.llm.common import BLANKS, saved, without, word_array

SYMBOLS = "#*$%&|<>"


@dataclass(frozen=True)
class Limit:
    """How far a document may lie from its group's median: ``times`` as far as the group's tail on that side.

    The tail starts where the share ``tail`` of the group lies beyond.  ``least`` is the distance allowed in
    groups that hardly vary.
    """

    tail: float
    times: float
    least: float


#: Symbols come as whole junk documents, which may be a tenth of a group, so their tail starts further in.
MEASURES = {
    "mean_word_chars": Limit(0.25, 12, 0.5),
    "symbol_share": Limit(0.25, 12, 0.03),
    "dup_line_share": Limit(0.01, 4, 0.05),
    "repeat_share": Limit(0.01, 4, 0.05),
}


def measure(documents: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The input's ``columns`` as a struct ``row``, and the counts that the rules judge.

    Each count is over the whole text:

    ``n_words``; ``word_chars``, the characters in words; ``n_symbols``; ``n_lines`` with a word and
    ``n_dup_lines`` among them that equal an earlier line; ``n_repeat_words``, the words inside windows
    of three words that occur twice or more.  All are longs, and 0 for NULL and blank texts.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.btrim(line, F.lit(BLANKS))) > 0)
    words, windows, ordered = F.col("_words"), F.col("_windows"), F.col("_ordered")

    # Sorting the windows' hashes puts equal ones side by side; most texts have none and skip this.
    by_hash = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    same = lambda i, j: F.get(ordered, i)["h"].eqNullSafe(F.get(ordered, j)["h"])
    repeated = F.filter(ordered, lambda w, k: same(k, k - 1) | same(k, k + 1))
    covered = F.array_distinct(F.flatten(F.transform(repeated, lambda w: F.array(w["i"], w["i"] + 1, w["i"] + 2))))

    return (
        documents.select(F.struct(*columns).alias("row"), word_array(text).alias("_words"), lines.alias("_lines"), text.alias("_text"))
        .withColumn("_windows", F.when(
            F.size(words) > 2,
            F.transform(
                F.sequence(F.lit(0), F.size(words) - 3),
                lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)),
            ),
        ))
        .withColumn("_ordered", F.when(F.size(F.array_distinct(windows)) < F.size(windows), by_hash))
        .select(
            "row",
            F.size(words).cast("long").alias("n_words"),
            F.length(without(F.col("_text"), BLANKS)).cast("long").alias("word_chars"),
            (F.length("_text") - F.length(without(F.col("_text"), SYMBOLS))).cast("long").alias("n_symbols"),
            F.size("_lines").cast("long").alias("n_lines"),
            (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
            F.when(ordered.isNotNull(), F.size(covered)).otherwise(0).cast("long").alias("n_repeat_words"),
        )
    )


def judge(
    documents: DataFrame,
    columns: Sequence[str] = ("doc_id", "lang", "source"),
    min_words: int = 50,
    max_repeat_percent: int = 50,
    min_group: int = 100,
) -> DataFrame:
    """Judge every document by fixed base rules, then by limits learned from documents like it.

    A document fails the base rules with fewer than ``min_words`` words, or with more than
    ``max_repeat_percent`` percent of them in repeated windows.  For the rest, quantile sketches of each
    measure are built per language and source and merged to languages and to the whole corpus.  A
    document passes while every measure lies within the limits that its group's own tails set around the
    median (see ``MEASURES``).  Groups with fewer than
    ``min_group`` documents take the limits of their language, small languages those of the corpus.

    Returns one row per input row: a struct ``row`` with the input's ``columns``, the counts of
    :func:`measure`, ``base_failed`` and ``kept``.  NULL and blank texts have no words and fail.  NULL
    languages and sources form groups of their own.
    """
    share = lambda part, whole: F.coalesce(F.try_divide(part, whole), F.lit(0.0))
    keys = [F.col(k) if k in documents.columns else F.lit(None).cast("string").alias(k) for k in ("lang", "source")]
    measured = measure(documents.select("*", F.struct(*keys).alias("_group")), [*columns, "_group"])
    measured = saved(
        measured.withColumns({
            "lang": F.col("row._group.lang"),
            "source": F.col("row._group.source"),
            "row": F.col("row").dropFields("_group"),
            "base_failed": (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words")),
            "mean_word_chars": share("word_chars", "n_words"),
            "symbol_share": share("n_symbols", "word_chars"),
            "dup_line_share": share("n_dup_lines", "n_lines"),
            "repeat_share": share("n_repeat_words", "n_words"),
        }),
        "quality-measures",
    )
    limits = saved(_limits(measured.where("not base_failed"), min_group), "quality-limits")
    near = F.lit(True)
    for name in MEASURES:
        near = near & F.col(name).between(F.col("limits")[name]["low"], F.col("limits")[name]["high"])
    return (
        measured.join(limits, measured.lang.eqNullSafe(limits.of_lang) & measured.source.eqNullSafe(limits.of_source), "left")
        .withColumn("kept", ~F.col("base_failed") & F.coalesce(near, F.lit(False)))
        .drop("lang", "source", "limits", "of_lang", "of_source")
    )


def _limits(measured: DataFrame, min_group: int) -> DataFrame:
    """The accepted range of each measure per language and source, from merged quantile sketches."""
    sketches = saved(
        measured.groupBy("lang", "source").agg(F.count(F.lit(1)).alias("n"), *(F.kll_sketch_agg_double(m).alias(m) for m in MEASURES)),
        "quality-sketches",
    )
    merged = [F.sum("n").alias("n"), *(F.kll_merge_agg_double(m).alias(m) for m in MEASURES)]

    def ranges(groups: DataFrame, name: str) -> DataFrame:
        fields = []
        for measure_name, limit in MEASURES.items():
            low, middle, high = (F.kll_sketch_get_quantile_double(measure_name, F.lit(q)) for q in (limit.tail, 0.5, 1 - limit.tail))
            below, above = (F.greatest(F.lit(limit.least), limit.times * d) for d in (middle - low, high - middle))
            fields.append(F.struct((middle - below).alias("low"), (middle + above).alias("high")).alias(measure_name))
        return groups.withColumn(name, F.struct(*fields)).drop(*MEASURES)

    own = ranges(sketches, "own").selectExpr("lang as of_lang", "source as of_source", "n", "own")
    by_lang = ranges(sketches.groupBy("lang").agg(*merged), "of_language").withColumnRenamed("n", "n_lang")
    overall = ranges(sketches.agg(*merged).where("n > 0"), "overall").drop("n")  # an empty sketch has no quantiles
    return (
        own.join(by_lang, own.of_lang.eqNullSafe(by_lang.lang))
        .join(overall, F.lit(True))
        .select("of_lang", "of_source", F.when(F.col("n") >= min_group, F.col("own"))
                .when(F.col("n_lang") >= min_group, F.col("of_language")).otherwise(F.col("overall")).alias("limits"))
    )


def passing(documents: DataFrame) -> DataFrame:
    """The documents that pass :func:`judge` with its defaults, with their columns unchanged."""
    return judge(documents, documents.columns).where("kept").select("row.*")

"""Release a card-fraud model from labelled history, and score the card feed with it.

The release is one saved pipeline: scaling, forest and decision threshold.  Scaling and forest are fitted
on training rows, the threshold is chosen on validation rows, and test rows are only reported on.  A
later session loads it and scores any feed with the same columns.
"""

from __future__ import annotations

from functools import lru_cache

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillscope.operators import evaluation as ev
from tillscope.operators import features as fe
from tillscope.operators import models as mdl
from tillscope.plans.card_fraud import FOREST, LABEL, MODEL_FEATURES, SCALED, SEED, deduplicated_cards
from tillscope.session import cut_lineage, scratch_path
from tillscope.sources import read_table, table_stamp, write_table

KEY = "record_id"


def held_out_quotas(rows: int, positives: int) -> dict[int, int]:
    """Rows of each class in a fifth of all rows, rounded up; the share of the classes is rounded half up for class 1."""
    held_out = -(-rows // 5)
    of_fraud = (2 * held_out * positives + rows) // (2 * rows) if rows else 0
    return {0: held_out - of_fraud, 1: of_fraud}


def labelled_samples(spark: SparkSession, folder: str) -> DataFrame:
    """Each history record once, with its ``split``: 'train', 'validation' or 'test'; checkpointed."""
    return _samples(spark, folder, table_stamp(spark, folder, "card_history"))


@lru_cache(maxsize=8)
def _samples(spark: SparkSession, folder: str, stamp: tuple) -> DataFrame:
    rows = cut_lineage(read_table(spark, folder, "card_history").dropDuplicates([KEY]))
    quotas = held_out_quotas(*rows.agg(F.count(F.lit(1)), F.count(F.when(F.col(LABEL) == 1, 1))).first())
    tested = fe.stratified_split(rows, LABEL, seed=SEED, key_cols=[KEY], quotas=quotas)
    rest = tested.filter("split = 'train'").drop("split")
    rest = fe.stratified_split(rest, LABEL, seed=SEED + 2, key_cols=[KEY], quotas=quotas)
    rest = rest.withColumn("split", F.when(F.col("split") == "test", "validation").otherwise("train"))
    return cut_lineage(tested.filter("split = 'test'").unionByName(rest))


def _added(columns: dict[str, str]) -> SQLTransformer:
    """A pipeline stage that adds columns given as SQL expressions."""
    return SQLTransformer(statement=f"SELECT *, {', '.join(f'{sql} AS {name}' for name, sql in columns.items())} FROM __THIS__")


def _scaling(train: DataFrame) -> SQLTransformer:
    """Z-scores by the mean and spread of the training rows."""
    stats = train.agg(*(f(c).alias(f"{f.__name__}_{c}") for c in SCALED for f in (F.avg, F.stddev_pop))).first()
    return _added({f"{c}_scaled": f"(({c}) - ({stats[f'avg_{c}']!r}D)) / {stats[f'stddev_pop_{c}'] or 1.0!r}D" for c in SCALED})


def released_model(spark: SparkSession, folder: str) -> PipelineModel:
    """The saved release for this version of ``card_history``; it is made if there is none."""

    def fit() -> PipelineModel:
        rows = labelled_samples(spark, folder)
        train = rows.filter("split = 'train'")
        scaling = _scaling(train)
        weighted = fe.with_weights(scaling.transform(train), fe.class_weights(rows, LABEL), LABEL)
        stages = [scaling, *mdl.train_random_forest(weighted, MODEL_FEATURES, LABEL, "weight", **FOREST).stages]
        validation = mdl.score(PipelineModel(stages), rows.filter("split = 'validation'"))
        threshold = ev.best_threshold(ev.threshold_sweep(validation, LABEL)).first()["threshold"]
        return PipelineModel([*stages, _added({"threshold": f"{threshold!r}D"})])

    stamp = table_stamp(spark, folder, "card_history")[1:]
    return mdl.fitted_once(spark, "card-release", (stamp, SEED, FOREST), fit)


def scored(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """The rows with their fraud ``score``, the release's ``threshold`` and the decision ``alert``."""
    score = vector_to_array(F.col("probability"))[1]
    return model.transform(rows).select(*rows.columns, score.alias("score"), "threshold").withColumn(
        "alert", (F.col("score") >= F.col("threshold")).cast("int")
    )


def fraud_model_release_job(spark: SparkSession, folder: str) -> DataFrame:
    """Make or load the release; report its quality on validation and on untouched test rows."""
    model = released_model(spark, folder)
    rows = cut_lineage(scored(model, labelled_samples(spark, folder).filter("split <> 'train'")))
    threshold = rows.agg(F.max("threshold")).first()[0]

    def quality(sample: str) -> DataFrame:
        kpis = ev.classifier_kpis(rows.filter(F.col("split") == sample), threshold, LABEL)
        return kpis.select(
            F.lit(sample).alias("sample"),
            (F.col("tp") + F.col("fp") + F.col("fn") + F.col("tn")).alias("sample_rows"),
            (F.col("tp") + F.col("fn")).alias("positives"),
            "threshold",
            *(F.coalesce(c, F.lit(0.0)).alias(c) for c in ("precision", "recall", "f1")),
            F.col("fp").alias("false_positives"), "roc_auc",
        )

    return quality("validation").unionByName(quality("test"))


def fraud_feed_scoring_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Score the card feed with the released model, write every transaction, and return alerts and frauds per hour."""
    feed = scored(released_model(spark, folder), deduplicated_cards(spark, folder))
    written = spark.read.parquet(write_table(feed, out or scratch_path(spark, "scored_card_feed")))
    fraud, alert = F.col(LABEL) == 1, F.col("alert") == 1
    return written.groupBy(F.floor(F.col("Time") / 3600).alias("feed_hour")).agg(
        F.count(F.lit(1)).alias("transactions"),
        F.count(F.when(fraud, 1)).alias("frauds"),
        F.count(F.when(alert, 1)).alias("alerts"),
        F.count(F.when(alert & fraud, 1)).alias("caught"),
    )

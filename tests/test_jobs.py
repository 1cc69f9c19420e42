"""Jobs that save or write: what they return follows from the tables, and later sessions find what they left."""

import datetime as dt

from pyspark.sql import functions as F
from tillscope.plans import churn, fraud_release
from tillscope.sources import read_table


def test_released_model_scores_the_feed(spark, sf001):
    assert fraud_release.held_out_quotas(10, 5) == {0: 1, 1: 1} and fraud_release.held_out_quotas(5, 2) == {0: 1, 1: 0}
    assert fraud_release.held_out_quotas(2, 1) == {0: 0, 1: 1} and fraud_release.held_out_quotas(0, 0) == {0: 0, 1: 0}
    report = {r["sample"]: r for r in fraud_release.fraud_model_release_job(spark, sf001).collect()}
    history = read_table(spark, sf001, "card_history").dropDuplicates(["record_id"])
    quotas = fraud_release.held_out_quotas(history.count(), history.filter("Class = 1").count())
    for row in (report["validation"], report["test"]):
        assert (row["sample_rows"], row["positives"]) == (sum(quotas.values()), quotas[1])
    assert report["validation"]["threshold"] == report["test"]["threshold"]
    samples = fraud_release.labelled_samples(spark, sf001)
    assert samples.select("record_id").distinct().count() == samples.count() == history.count()

    hours = fraud_release.fraud_feed_scoring_job(spark, sf001)
    assert hours.filter("caught > alerts OR alerts > transactions OR caught > frauds").count() == 0
    cards = read_table(spark, sf001, "card_transactions").distinct()
    assert hours.agg(F.sum("transactions"), F.sum("frauds")).first() == (cards.count(), cards.filter("Class = 1").count())


def test_targeting_lists_every_current_subscriber(spark, sf001):
    targets = churn.churn_targeting_job(spark, sf001).toPandas()
    current = churn.subscribers(spark, sf001).filter("Churn <> 'Yes'").toPandas()
    assert sorted(targets["customerID"]) == sorted(current["customerID"])
    blank = set(current.loc[current["TotalCharges"].str.strip() == "", "customerID"])
    assert blank == set(targets.loc[targets["score"].isna(), "customerID"]) == set(targets.loc[targets["tier"].isna(), "customerID"])
    ranges = targets.dropna().groupby("tier")["score"].agg(["min", "max"]).loc[["Low", "Low-Mid", "Mid", "Mid-High", "High"]]
    assert (ranges["max"].to_numpy()[:-1] < ranges["min"].to_numpy()[1:]).all()
    scores = targets.groupby("Contract")["score"].mean()
    assert scores["Month-to-month"] > scores["Two year"]

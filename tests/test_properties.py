"""Property tests: distributed evaluation equals brute force on random inputs, including ties."""

import math

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tillscope.operators import evaluation, features

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

scores = st.lists(
    st.tuples(st.integers(0, 100).map(lambda i: i / 100), st.integers(0, 1)), min_size=2, max_size=60
)


def _brute_sweep(rows):
    out = {}
    for i in range(10, 90):
        t = i / 100
        tp = sum(1 for s, y in rows if s >= t and y == 1)
        fp = sum(1 for s, y in rows if s >= t and y == 0)
        fn = sum(1 for s, y in rows if s < t and y == 1)
        p = tp / (tp + fp) if tp + fp else 0.0
        r = tp / (tp + fn) if tp + fn else 0.0
        out[i] = (p, r, 2 * p * r / (p + r) if p + r else 0.0, fp)
    return out


@SETTINGS
@given(rows=scores)
def test_sweep_equals_brute_force(spark, rows):
    df = spark.createDataFrame(rows, "score double, label int")
    got = {round(r["threshold"] * 100): (r["precision"], r["recall"], r["f1"], r["false_positives"])
           for r in evaluation.threshold_sweep(df).collect()}
    want = _brute_sweep(rows)
    assert got.keys() == want.keys()
    for i in want:
        assert all(math.isclose(a, b, abs_tol=1e-12) for a, b in zip(got[i], want[i]))


@SETTINGS
@given(rows=scores)
def test_auc_equals_pair_count(spark, rows):
    df = spark.createDataFrame(rows, "score double, label int")
    pos = [s for s, y in rows if y == 1]
    neg = [s for s, y in rows if y == 0]
    got = evaluation.roc_auc(df, buckets=4).first()
    assert (got["positives"], got["negatives"]) == (len(pos), len(neg))
    if not pos or not neg:
        assert got["roc_auc"] is None
    else:
        wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
        assert math.isclose(got["roc_auc"], wins / (len(pos) * len(neg)), rel_tol=1e-12)


@SETTINGS
@given(sizes=st.lists(st.integers(1, 40), min_size=1, max_size=4), fraction=st.sampled_from([0.1, 0.2, 0.25, 0.5]))
def test_split_quotas_are_exact(spark, sizes, fraction):
    rows = [(k * 1000 + i, k) for k, n in enumerate(sizes) for i in range(n)]
    df = spark.createDataFrame(rows, "id long, y int")
    split = features.stratified_split(df, "y", fraction, 7, key_cols=["id"])
    quotas = features.test_quotas({k: n for k, n in enumerate(sizes)}, fraction)
    got = {k: 0 for k in quotas}
    for r in split.filter("split = 'test'").collect():
        got[r["y"]] += 1
    assert got == quotas and split.count() == sum(sizes)
    assert sum(quotas.values()) == math.ceil(fraction * sum(sizes) - 1e-9)


@SETTINGS
@given(values=st.lists(st.integers(-5, 5).map(float), min_size=1, max_size=40))
def test_exact_quantiles_equal_numpy(spark, values):
    from tillscope.operators.ranking import exact_quantiles
    df = spark.createDataFrame([(v,) for v in values], "v double")
    probs = [0.0, 0.2, 0.25, 0.5, 0.8, 1.0]
    got = exact_quantiles(df, "v", probs, buckets=3).first()
    assert np.allclose([got[f"q{i}"] for i in range(len(probs))], np.quantile(values, probs))


@SETTINGS
@given(groups=st.lists(st.lists(st.integers(-3, 3).map(float), min_size=1, max_size=25), min_size=1, max_size=3))
def test_grouped_quantiles_equal_numpy_per_group(spark, groups):
    from tillscope.operators.ranking import exact_quantiles
    rows = [(g, v) for g, values in enumerate(groups) for v in values]
    df = spark.createDataFrame(rows, "g int, v double")
    probs = [0.25, 0.5, 0.75]
    got = {r["g"]: [r[f"q{i}"] for i in range(3)] for r in exact_quantiles(df, "v", probs, buckets=2, group_cols=["g"]).collect()}
    assert got.keys() == set(range(len(groups)))
    for g, values in enumerate(groups):
        assert np.allclose(got[g], np.quantile(values, probs))


@SETTINGS
@given(rows=scores)
def test_quantile_bins_match_numpy_edges(spark, rows):
    df = spark.createDataFrame(rows, "score double, label int")
    got = sorted((r["score"], r["bin"]) for r in evaluation.quantile_bins(df, bins=4).collect())
    s = np.array([r[0] for r in rows])
    edges = np.quantile(s, [0.25, 0.5, 0.75])
    want = sorted((float(v), int(np.searchsorted(edges, v, side="left")) + 1) for v in s)
    assert got == want

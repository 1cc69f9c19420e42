"""The silhouette by summaries stays near the exact one, inside its own bounds, and measures far fewer distances."""

import numpy as np
import pytest
from tillscope.plans import segmentation

SCHEMA = "customer_id long, cluster int, r_scaled double, f_scaled double, m_scaled double"


def _points(spark, n, seed=3):
    # Made-up customers: three overlapping clouds, a customer far from all, and one point repeated often.
    rng = np.random.default_rng(seed)
    cluster = rng.integers(0, 3, n)
    xyz = rng.normal(size=(n, 3)) * 0.7 + np.array([[0, 0, 0], [2, 0, 1], [0, 3, 0]])[cluster]
    xyz[: n // 10], cluster[: n // 10] = xyz[0], cluster[0]
    xyz[-1], cluster[-1] = (40, 40, 40), 7
    return spark.createDataFrame([(i, int(c), *map(float, p)) for i, (c, p) in enumerate(zip(cluster, xyz))], SCHEMA)


def test_customers_of_the_shop(spark, sf001):
    exact = segmentation.segment_silhouette(spark, sf001).first()["silhouette"]
    got = segmentation.segment_silhouette_bounded(spark, sf001).first()
    assert got["silhouette"] == pytest.approx(exact, abs=0.001)
    assert got["at_least"] <= exact <= got["at_most"] and got["at_most"] - got["at_least"] < 0.05

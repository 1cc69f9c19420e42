"""Writers add versions and never delete; readers take the newest finished version."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tillscope.sources import latest_version, publish_csv, write_csv, write_table


def test_rerun_adds_a_version_and_keeps_the_old_one(spark):
    root = tempfile.mkdtemp(prefix="tillscope-sink-")
    first = write_csv(spark.createDataFrame([(1, "a")], "k int, v string"), f"{root}/export")
    second = write_csv(spark.createDataFrame([(2, "b")], "k int, v string"), f"{root}/export")
    assert first != second and os.path.isdir(first) and os.path.isdir(second)
    assert latest_version(spark, f"{root}/export") == second
    rows = spark.read.option("header", True).csv(latest_version(spark, f"{root}/export")).collect()
    assert [(r["k"], r["v"]) for r in rows] == [("2", "b")]
    part = write_table(spark.createDataFrame([(1, "x"), (2, "y")], "k int, p string"), f"{root}/table", ["p"])
    assert {n for n in os.listdir(part) if not n.startswith(".")} == {"_SUCCESS", "p=x", "p=y"}


def test_csv_round_trip_of_the_shop_tables(spark, sf001):
    """Write each shop table as CSV, read it back by name with its declared schema: same rows."""
    from tillscope.plans import commerce
    from tillscope.sources import read_table
    from tillscope.sources.schemas import SHOP_TABLES

    root = tempfile.mkdtemp(prefix="tillscope-csv-")
    for name in SHOP_TABLES:
        original = read_table(spark, sf001, name)
        version = write_csv(original, f"{root}/{name}.csv.versions", single_file=False)
        os.symlink(version, f"{root}/{name}.csv")
        back = read_table(spark, root, name, fmt="csv")
        assert back.schema == original.schema
        assert back.exceptAll(original).count() == 0 and original.exceptAll(back).count() == 0
    counts = {r["table_name"]: r["rows"] for r in commerce.commerce_table_counts_report(spark, root, fmt="csv").collect()}
    assert counts == {r["table_name"]: r["rows"] for r in commerce.commerce_table_counts_report(spark, sf001).collect()}


def test_published_export_shows_one_run(spark, tmp_path):
    """The table keeps its name and shows the newest complete run; other tables and columns are refused."""
    name, folder = "default.sink_test_export", f"{tmp_path}/it's an export"
    schema = "k int, v string, t timestamp_ntz"
    t = dt.datetime(2026, 1, 2, 3, 4, 5, 678901)
    first = [(1, "two\nlines, and a comma", t), (2, None, None)]
    publish_csv(spark.createDataFrame(first, schema), folder, name)
    assert sorted(map(tuple, spark.table(name).collect())) == first
    version = publish_csv(spark.createDataFrame([(3, " c ", t)], schema), folder, name, single_file=False)
    assert [tuple(r) for r in spark.table(name).collect()] == [(3, " c ", t)] and latest_version(spark, folder) == version
    broken = spark.createDataFrame([(4, "d", t)], schema).withColumn("v", F.raise_error(F.lit("lost")).cast("string"))
    with pytest.raises(Exception, match="lost"):
        publish_csv(broken, folder, name)
    with pytest.raises(ValueError, match="other columns"):
        publish_csv(spark.createDataFrame([(4,)], "k int"), folder, name)
    assert [r["k"] for r in spark.table(name).collect()] == [3]


def test_rerun_of_the_shop_exports_replaces_what_readers_see(spark, sf001, tmp_path):
    from tillscope.plans import commerce

    for _ in range(2):
        kpis = commerce.commerce_exports_job(spark, sf001, f"{tmp_path}/exports")
    assert sorted(spark.table("default.shop_monthly_kpis").collect()) == sorted(kpis.collect())
    orders = spark.table("default.shop_order_export")
    assert orders.count() == orders.select("order_id").distinct().count() == kpis.agg(F.sum("orders")).first()[0]

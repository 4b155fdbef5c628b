"""Properties over whole jobs: partition-independent results and single active versions."""

import pytest
from pyspark.sql import functions as F

from comptide.operators.windows import latest_per_key
from comptide.plans import  quotas


def test_at_most_one_active_version_per_position_and_half(spark, sf001):
    versions = quotas.run_activate_quota_versions(spark, sf001)
    active = versions.filter(F.col("is_active")).groupBy("position_id", "half_name").count()
    assert active.filter(F.col("count") > 1).count() == 0
    items = quotas.run_accept_quota_items(spark, sf001)
    per_item = items.filter(F.col("is_active")).groupBy("position_id", "half_name", "element", "unit").count()
    assert per_item.filter(F.col("count") > 1).count() == 0


def test_latest_rows_stay_dealt_by_their_key(spark):
    rows = spark.createDataFrame([("a", 1, "x"), ("a", 2, None), (None, 3, "y"), (None, 3, "y"), (None, None, "z"), ("b", None, "w")],
                                 "k string, at int, v string")
    latest = latest_per_key(rows, ["k"], ["at"])
    assert latest.columns == rows.columns
    assert {tuple(r) for r in latest.collect()} == {("a", 2, None), (None, 3, "y"), ("b", None, "w")}
    counted = latest.groupBy("k").count()
    assert counted._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1

import numpy as np
from pyspark.sql import functions as F

from riskframe.operators import ordered


def test_partitions_grow_with_the_rows(spark, monkeypatch):
    monkeypatch.setattr(ordered, "TASK_ROWS", 50)
    # Made-up values in two groups.
    df = spark.range(1000).select("id", (F.col("id") % 2).alias("g"), F.lit(1.0).alias("v"))
    got = ordered.running_sums(df, ["g"], [F.desc("id")], ["v"])
    assert got.rdd.getNumPartitions() >= 15
    rows = got.toPandas().sort_values(["g", "id"], ascending=[True, False])
    want = np.tile(np.arange(1, 501), 2)
    assert (rows["_pos"] == want).all() and (rows["cum_v"] == want).all()


def test_own_cache_is_dropped_and_a_given_one_stays(spark):
    df = spark.range(20).select("id", F.lit(2.0).alias("w"))
    ordered.running_sums(df, [], [F.asc("id")], ["w"])
    assert not df.storageLevel.useMemory
    df.persist()
    ordered.running_sums(df, [], [F.asc("id")], ["w"])
    assert df.storageLevel.useMemory
    df.unpersist()

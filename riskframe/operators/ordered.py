"""Running sums and ranks over a global order, without a single-task window.

An unpartitioned ``Window.orderBy`` moves every row into one task.  Here the
rows are range-partitioned on the group and order keys, each partition computes
its own running sums in Arrow batches, and the partition totals (one row per
partition and group) become offsets that are added back.  The result is exact.
Ordering keys should end in a unique column so a frequent value can be split
across partitions.  The partition-local result is checkpointed so that the
totals and the rows are read from the same materialised data.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark import StorageLevel, TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StructField, StructType

from riskframe.session import scratch_dir

_BROADCAST_ROWS = 1_000_000
#: Rows that one task sorts and sums.
TASK_ROWS = 2_000_000


def _segments(pdf: pd.DataFrame, group_cols: Sequence[str]) -> np.ndarray:
    """Segment number per row: it rises whenever the group key changes."""
    if not group_cols or len(pdf) == 0:
        return np.zeros(len(pdf), dtype=np.int64)
    change = np.zeros(len(pdf), dtype=bool)
    for c in group_cols:
        s = pdf[c]
        prev = s.shift(1)
        both_null = s.isna() & prev.isna()
        diff = (s != prev) & ~both_null
        change |= diff.to_numpy(dtype=bool)
    change[0] = False
    return np.cumsum(change)


def running_sums(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column],
                 value_cols: Sequence[str] = (), num_partitions: int | None = None) -> DataFrame:
    """Add ``_pos`` (1-based row position) and ``cum_<v>`` within each group.

    ``order`` holds sort expressions such as ``F.desc("score")``; rows with
    equal keys are taken in an arbitrary but fixed order, so pass a unique
    column last when positions must be reproducible.  There are as many
    partitions as keep a task near ``TASK_ROWS`` rows, unless ``num_partitions``
    sets them.
    """
    spark = df.sparkSession
    scratch_dir(spark)
    group_cols = list(group_cols)
    value_cols = list(value_cols)
    # Counting, finding the ranges and sorting all read the rows.
    kept = df.storageLevel == StorageLevel.NONE
    if kept:
        df.persist()
    n = num_partitions or max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-df.count() // TASK_ROWS))
    sort_keys = [F.col(c).asc_nulls_first() for c in group_cols] + list(order)
    ranged = df.repartitionByRange(n, *sort_keys).sortWithinPartitions(*sort_keys)

    out_schema = StructType(
        list(df.schema.fields)
        + [StructField("_part", IntegerType(), False), StructField("_lpos", LongType(), False)]
        + [StructField(f"_l_{v}", DoubleType(), True) for v in value_cols])

    def local(batches):
        part = TaskContext.get().partitionId()
        last_key = None
        carry_n = 0
        carry_v = np.zeros(len(value_cols))
        for pdf in batches:
            if len(pdf) == 0:
                continue
            seg = _segments(pdf, group_cols)
            first_key = tuple(pdf[c].iloc[0] for c in group_cols)
            same = last_key is not None and all(
                (a == b) or (pd.isna(a) and pd.isna(b)) for a, b in zip(first_key, last_key))
            ones = pd.Series(np.ones(len(pdf), dtype=np.int64))
            lpos = ones.groupby(seg).cumsum().to_numpy()
            if same:
                lpos = lpos + np.where(seg == 0, carry_n, 0)
            res = pdf.copy()
            res["_part"] = np.int32(part)
            res["_lpos"] = lpos
            for j, v in enumerate(value_cols):
                vals = pd.Series(pdf[v].astype("float64").fillna(0.0).to_numpy())
                cs = vals.groupby(seg).cumsum().to_numpy()
                if same:
                    cs = cs + np.where(seg == 0, carry_v[j], 0.0)
                res[f"_l_{v}"] = cs
                carry_v[j] = cs[-1]
            carry_n = int(lpos[-1])
            last_key = tuple(pdf[c].iloc[-1] for c in group_cols)
            yield res

    local_df = ranged.mapInPandas(local, out_schema).checkpoint(eager=True)
    if kept:
        df.unpersist()

    totals = local_df.groupBy("_part", *group_cols).agg(F.max("_lpos").alias("_tn"))
    # The last row of a partition-group carries its totals; take them by position.
    last = local_df.join(totals.select("_part", *group_cols, "_tn"),
                         on=[local_df["_part"] == totals["_part"],
                             *[local_df[c].eqNullSafe(totals[c]) for c in group_cols],
                             local_df["_lpos"] == totals["_tn"]], how="left_semi")
    last = last.select("_part", *group_cols, F.col("_lpos").alias("_tn"),
                       *[F.col(f"_l_{v}").alias(f"_tv_{v}") for v in value_cols])
    w = Window.partitionBy(*[F.col(c) for c in group_cols]).orderBy("_part") \
        .rowsBetween(Window.unboundedPreceding, -1)
    offsets = last.select(
        "_part", *group_cols,
        F.coalesce(F.sum("_tn").over(w), F.lit(0)).alias("_on"),
        *[F.coalesce(F.sum(f"_tv_{v}").over(w), F.lit(0.0)).alias(f"_ov_{v}") for v in value_cols])
    offsets = offsets.checkpoint(eager=True)
    if offsets.count() <= _BROADCAST_ROWS:
        offsets = F.broadcast(offsets)
    o = offsets.alias("o")
    l = local_df.alias("l")
    cond = [F.col("l._part") == F.col("o._part")] + [
        F.col(f"l.{c}").eqNullSafe(F.col(f"o.{c}")) for c in group_cols]
    joined = l.join(o, on=cond, how="inner")
    return joined.select(
        *[F.col(f"l.`{f.name}`") for f in df.schema.fields],
        (F.col("l._lpos") + F.col("o._on")).alias("_pos"),
        *[(F.col(f"l._l_{v}") + F.col(f"o._ov_{v}")).alias(f"cum_{v}") for v in value_cols])


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str],
                   how: str = "left") -> DataFrame:
    """Join on equal keys where two nulls also match; keeps one copy of each key."""
    r = right.select(*[F.col(f"`{c}`").alias(f"_r_{c}") if c in keys else F.col(f"`{c}`")
                       for c in right.columns])
    cond = [left[k].eqNullSafe(r[f"_r_{k}"]) for k in keys]
    out = left.join(r, on=cond, how=how)
    return out.drop(*[f"_r_{k}" for k in keys])


def exact_quantiles(df: DataFrame, value_col: str, probs: Sequence[float],
                    group_cols: Sequence[str] = ()) -> DataFrame:
    """Quantiles by linear interpolation between order statistics of non-null values.

    One row per group and probability: ``prob``, ``n``, ``quantile``.  The
    rank comes from :func:`running_sums`, so no group is gathered into one task.
    """
    group_cols = list(group_cols)
    vals = df.select(*group_cols, F.col(value_col).cast("double").alias("_v")) \
        .filter(F.col("_v").isNotNull()) \
        .withColumn("_tie", F.monotonically_increasing_id())
    ranked = running_sums(vals, group_cols, [F.asc("_v"), F.asc("_tie")])
    counts = vals.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("n"))
    spark = df.sparkSession
    prob_df = spark.createDataFrame([(float(p),) for p in probs], "prob double")
    pos = counts.crossJoin(F.broadcast(prob_df)) \
        .withColumn("_h", (F.col("n") - 1) * F.col("prob") + 1) \
        .withColumn("_lo", F.floor("_h").cast("long")) \
        .withColumn("_hi", F.ceil("_h").cast("long"))
    need = pos.select(*group_cols, F.explode(F.array("_lo", "_hi")).alias("_pos")).distinct()
    cond = [ranked["_pos"] == need["_pos"]] + [ranked[c].eqNullSafe(need[c]) for c in group_cols]
    picked = ranked.join(need, on=cond, how="left_semi").select(*group_cols, "_pos", "_v")
    lo = picked.select(*group_cols, F.col("_pos").alias("_lo"), F.col("_v").alias("_vlo"))
    hi = picked.select(*group_cols, F.col("_pos").alias("_hi"), F.col("_v").alias("_vhi"))
    res = null_safe_join(pos, lo, [*group_cols, "_lo"])
    res = null_safe_join(res, hi, [*group_cols, "_hi"])
    return res.select(*group_cols, "prob", "n",
                      (F.col("_vlo") + (F.col("_h") - F.col("_lo")) * (F.col("_vhi") - F.col("_vlo")))
                      .alias("quantile"))

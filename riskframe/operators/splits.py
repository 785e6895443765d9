"""Seeded, partition-independent row assignments.

Every assignment is a function of a seed and the row's own key, read from a
hash (see :func:`riskframe.functions.columns.hash_unit`), so reruns,
repartitioning and added rows never move an existing row.  Where exact counts
are required (stratified splits, balanced folds) rows are ranked by that hash
with a range-partitioned running count instead of a single-task window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.functions.columns import hash_unit
from riskframe.operators.ordered import running_sums


def hash_split(df: DataFrame, key_cols: Sequence[str], seed, test_share: float) -> DataFrame:
    """Add ``split`` = 'test' when the key's hash uniform falls below ``test_share``."""
    u = hash_unit(seed, *key_cols)
    return df.withColumn("split", F.when(u < test_share, "test").otherwise("train"))


def hash_rank(df: DataFrame, strata: Sequence[str], key: str, seed) -> DataFrame:
    """Add ``_pos``: 1-based position of each row within its stratum in hash order."""
    h = df.withColumn("_h", hash_unit(seed, key))
    return running_sums(h, list(strata), [F.asc("_h"), F.asc(key)]).drop("_h")


def exact_stratified_split(df: DataFrame, strata: Sequence[str], key: str, seed,
                           test_share: float) -> DataFrame:
    """Exactly ``round_half_even(share * m)`` rows of each stratum of size ``m`` go to test."""
    ranked = hash_rank(df, strata, key, seed)
    sizes = df.groupBy(*strata).agg(F.count(F.lit(1)).alias("_m"))
    j = ranked.join(F.broadcast(sizes), list(strata)) if strata else ranked.crossJoin(sizes)
    quota = F.bround(F.col("_m") * F.lit(test_share), 0)
    return j.withColumn("split", F.when(F.col("_pos") <= quota, "test").otherwise("train")) \
        .drop("_pos", "_m")


def balanced_folds(df: DataFrame, strata: Sequence[str], key: str, seed, k: int) -> DataFrame:
    """Folds 0..k-1 dealt round-robin in hash order, so sizes differ by at most one."""
    ranked = hash_rank(df, strata, key, seed)
    return ranked.withColumn("fold", ((F.col("_pos") - 1) % k).cast("int")).drop("_pos")


def hash_sample(df: DataFrame, key: str, seed, n: int) -> DataFrame:
    """The ``n`` rows with the smallest key hash: a seeded sample with equal inclusion chance.

    ``orderBy(...).limit(n)`` runs as a per-task top-n before one merge, so
    only ``n`` rows per task move.
    """
    return df.withColumn("_h", hash_unit(seed, key)).orderBy("_h", key).limit(n).drop("_h")

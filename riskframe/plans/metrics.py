"""Metrics of delivered models that the caller defines.

A metric is a function of three columns, the observed rate ``y``, the predicted
rate ``m`` and the weight ``w``, that returns one aggregate.  Spark evaluates it
over each whole group, of any size, in a single pass for all metrics.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.plans.scores import load_scored

Metric = Callable[[Column, Column, Column], Column]


def _observed_part(y: Column, w: Column) -> Column:
    """Sum of w y ln y, zero where y is."""
    return F.sum(w * F.when(y > 0, y * F.ln(y)).otherwise(0.0))


def average_deviance(y: Column, m: Column, w: Column) -> Column:
    """Weighted mean Poisson deviance of rates."""
    return F.sum(w * 2 * (m - y + F.when(y > 0, y * F.ln(y / m)).otherwise(0.0))) / F.sum(w)


def relative_deviance_reduction(y: Column, m: Column, w: Column) -> Column:
    """Share of the deviance of the group's mean rate that the model explains; null without claims."""
    claims = F.sum(w * y)
    constant = 2 * (_observed_part(y, w) - claims * F.ln(claims / F.sum(w))) / F.sum(w)
    # Where all rates are equal the constant explains everything, up to rounding.
    return F.when((claims > 0) & (constant > 1e-12), 1 - average_deviance(y, m, w) / constant)


DEFAULTS: dict[str, Metric] = {"average_deviance": average_deviance,
                               "relative_deviance_reduction": relative_deviance_reduction}


def custom_metric_of(scored: DataFrame, metrics: Mapping[str, Metric] | None = None) -> DataFrame:
    """Every metric for each model, by region and over all regions (``Region`` null).

    ``metrics`` are added to the defaults, or replace those of the same name.
    """
    chosen = DEFAULTS | dict(metrics or {})
    y, m, w = F.col("y") / F.col("Exposure"), F.col("pred_freq"), F.col("Exposure")
    values = [metric(y, m, w).cast("double").alias(f"_{k}") for k, metric in enumerate(chosen.values())]
    groups = [scored.groupBy("model", *by).agg(F.count(F.lit(1)).alias("n"), *values) for by in (["Region"], [])]
    table = groups[0].unionByName(groups[1].withColumn("Region", F.lit(None).cast("string")))
    named = F.array(*[F.struct(F.lit(name).alias("metric"), F.col(f"_{k}").alias("value"))
                      for k, name in enumerate(chosen)])
    return table.select("model", "Region", "n", F.inline(named)).select("metric", "model", "Region", "n", "value")


def custom_metric(spark: SparkSession, root: str) -> DataFrame:
    """Default metrics of all delivered frequency models."""
    return custom_metric_of(load_scored(spark, root))


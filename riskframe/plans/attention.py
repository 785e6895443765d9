"""Claim size as a linear model whose coefficients depend on the claim.

A network gives every claim its own coefficient for each feature, the feature's
attention.  ln(mu) is an intercept plus the sum of attention times feature, so
each prediction explains itself.  Two columns of pure noise take part: what a
real feature's attentions must exceed to matter.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskframe.functions.columns import hash_unit
from riskframe.operators.network import (
    backward, descend, deviance_and_slope, flattened, forward, init_network, unflatten,
)
from riskframe.plans.glm import severity_rows
from riskframe.plans.injury import (
    STANDARDIZED, control_features_of, prepare_injury_claims, standardize_of, standardize_train_rows,
)
from riskframe.plans.networks import SEVERITY_VALIDATION

CONTROLS = ["noise_normal", "noise_uniform"]
FEATURES = [*STANDARDIZED, *CONTROLS]
#: |z| that a standard normal number exceeds once in a thousand cases.
NOISE_WIDTH = 3.290527
#: Claims whose slopes are held at once: one number per pair of features each.
SLICE_CLAIMS = 500


@dataclass(frozen=True)
class LocalModel:
    """Intercept and network weights in one array, with the shapes of the layers."""
    theta: np.ndarray
    shapes: tuple[tuple[int, int], ...]

    def loss(self, theta: np.ndarray, x: np.ndarray, y: np.ndarray, offset: np.ndarray,
             weight: np.ndarray) -> tuple[float, np.ndarray]:
        layers = unflatten(theta[1:], self.shapes)
        acts = forward(layers, x)
        loss, slope = deviance_and_slope(offset + theta[0] + (acts[-1] * x).sum(1), y, weight, "gamma")
        grads, _ = backward(layers, acts, slope[:, None] * x)
        return loss, np.concatenate([[slope.sum()], flattened(grads)])

    def attentions(self, x: np.ndarray) -> np.ndarray:
        return forward(unflatten(self.theta[1:], self.shapes), x)[-1]

    def slopes(self, x: np.ndarray) -> np.ndarray:
        """``[claim, attention, feature]``: change of each attention with each feature."""
        layers = unflatten(self.theta[1:], self.shapes)
        acts, unit = forward(layers, x), np.eye(x.shape[1])
        return np.stack([backward(layers, acts, np.repeat(u[None], len(x), axis=0))[1] for u in unit], axis=1)


def attention_claims(spark: SparkSession, root: str) -> DataFrame:
    """Claims with their split, cost and standardised features, noise included, as the array ``x``."""
    prepared = prepare_injury_claims(spark, root).persist()
    z = standardize_of(prepared, standardize_train_rows()).groupBy("ClaimNumber") \
        .pivot("feature", STANDARDIZED).agg(F.first("z"))
    return severity_rows(spark, root).select("ClaimNumber", "split", F.col("Claim").alias("y")) \
        .join(z, "ClaimNumber").join(control_features_of(prepared), "ClaimNumber") \
        .select("ClaimNumber", "split", "y",
                F.array(*[F.coalesce(F.col(c), F.lit(0.0)) for c in FEATURES]).alias("x"))


def fit_local_model(claims: DataFrame, hidden: tuple[int, ...] = (12, 8), epochs: int = 80, l2: float = 0.01,
                    seed: int = 0) -> LocalModel:
    """Learn attentions under the gamma deviance, from the mean claim size and no attention on."""
    train = claims.filter(F.col("split") == "train")
    net = init_network(len(FEATURES), hidden, seed, zero_output=True, outputs=len(FEATURES))
    start = np.concatenate([[math.log(train.agg(F.avg("y")).first()[0])], net.flat()])
    model = LocalModel(start, tuple(net.shapes()))
    rows = train.select("x", "y", F.lit(0.0).alias("offset"), F.lit(1.0).alias("weight"),
                        (hash_unit(f"{seed}:valid", "ClaimNumber") < SEVERITY_VALIDATION).alias("valid"))
    return LocalModel(descend(rows, model.loss, start, epochs, l2)[0], model.shapes)


def attentions_of(claims: DataFrame, model: LocalModel) -> DataFrame:
    """One row per claim and feature: its value ``x``, attention, contribution and the claim's mu."""
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame):
                x = np.stack(frame["x"].to_numpy())
                attention = model.attentions(x)
                mu = np.exp(model.theta[0] + (attention * x).sum(1))
                yield pd.DataFrame({
                    "ClaimNumber": np.repeat(frame["ClaimNumber"].to_numpy(), len(FEATURES)),
                    "feature": np.tile(FEATURES, len(frame)), "attention": attention.ravel(),
                    "contribution": (attention * x).ravel(), "mu": np.repeat(mu, len(FEATURES)), "x": x.ravel()})

    return claims.select("ClaimNumber", "x").mapInPandas(
        run, "ClaimNumber string, feature string, attention double, contribution double, mu double, x double")


def _fitted(spark: SparkSession, root: str) -> tuple[DataFrame, LocalModel]:
    claims = attention_claims(spark, root).persist()
    return claims, fit_local_model(claims)


def local_glm_net(spark: SparkSession, root: str) -> DataFrame:
    """Attention and contribution of each feature to each claim's predicted size."""
    return attentions_of(*_fitted(spark, root)).drop("x")


def attention_contributions_of(attentions: DataFrame) -> DataFrame:
    """What each feature adds to the log claim size, per half unit of its standardised value."""
    return attentions.groupBy("feature", (F.floor(F.col("x") * 2) / 2).alias("bin")).agg(
        F.count(F.lit(1)).alias("claims"), F.avg("attention").alias("mean_attention"),
        F.avg("contribution").alias("mean_contribution"), F.min("contribution").alias("min_contribution"),
        F.max("contribution").alias("max_contribution"))


def attention_contributions(spark: SparkSession, root: str) -> DataFrame:
    """How much each feature adds to the log claim size along its values."""
    return attention_contributions_of(attentions_of(*_fitted(spark, root)))


def attention_selection_of(attentions: DataFrame, share: float = 0.9) -> DataFrame:
    """Features to drop: at least ``share`` of their attentions lie within what noise gets."""
    noise = attentions.filter(F.col("feature").isin(CONTROLS)).groupBy("feature") \
        .agg(F.stddev_samp("attention").alias("spread")).agg((F.avg("spread") * NOISE_WIDTH).alias("band"))
    inside = F.avg((F.abs("attention") <= F.col("band")).cast("double"))
    return attentions.crossJoin(F.broadcast(noise)).groupBy("feature", "band").agg(
        F.avg(F.abs("attention")).alias("importance"), inside.alias("inside_share")) \
        .select("feature", "importance", "inside_share", "band", (F.col("inside_share") >= share).alias("drop"))


def attention_selection(spark: SparkSession, root: str) -> DataFrame:
    """Which features matter no more to the claim size than noise does."""
    return attention_selection_of(attentions_of(*_fitted(spark, root)).persist())


def attention_interactions_of(claims: DataFrame, model: LocalModel) -> DataFrame:
    """How the attention of ``feature`` changes with ``other``, along the values of ``feature``.

    ``slope`` is the mean over the claims of a half-unit bin, ``smooth`` that
    over the bin and its neighbours.  Slopes near zero everywhere mean that the
    two features do not interact; those of a feature with itself show a curve.
    """
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        n = len(FEATURES)
        for frame in frames:
            for at in range(0, len(frame), SLICE_CLAIMS):
                x = np.stack(frame["x"].iloc[at:at + SLICE_CLAIMS].to_numpy())
                yield pd.DataFrame({
                    "feature": np.tile(np.repeat(FEATURES, n), len(x)), "other": np.tile(FEATURES, n * len(x)),
                    "bin": np.repeat(np.floor(x * 2) / 2, n, axis=1).ravel(), "slope": model.slopes(x).ravel()}) \
                    .groupby(["feature", "other", "bin"], as_index=False).agg(total=("slope", "sum"), n=("slope", "size"))

    sums = claims.select("x").mapInPandas(run, "feature string, other string, bin double, total double, n long") \
        .groupBy("feature", "other", "bin").agg(F.sum("total").alias("total"), F.sum("n").alias("claims"))
    near = Window.partitionBy("feature", "other").orderBy((F.col("bin") * 2).cast("int")).rangeBetween(-1, 1)
    return sums.select("feature", "other", "bin", "claims", (F.col("total") / F.col("claims")).alias("slope"),
                       (F.sum("total").over(near) / F.sum("claims").over(near)).alias("smooth"))


def attention_interactions(spark: SparkSession, root: str) -> DataFrame:
    """How features change each other's effect on the claim size."""
    return attention_interactions_of(*_fitted(spark, root))

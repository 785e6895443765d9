"""Metrics of the caller, effect profiles and batch inference."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from riskframe.plans import inference, metrics
from riskframe.plans.glm import fitted_frequency_glm
from riskframe.plans.scores import load_scored
from riskframe.plans.text import curated_reports


def test_metrics_equal_those_of_whole_groups(spark, root_small):
    scored = load_scored(spark, root_small).persist()
    share = {"claim_share": lambda y, m, w: F.avg((y > 0).cast("double"))}
    got = metrics.custom_metric_of(scored.repartition(7), share).toPandas().set_index(["metric", "model", "Region"]).value
    frame = scored.toPandas()
    frame["rate"] = frame.y / frame.Exposure

    def deviance(g, m):
        with np.errstate(divide="ignore", invalid="ignore"):
            d = 2 * (m - g.rate + np.where(g.rate > 0, g.rate * np.log(g.rate / m), 0.0))
        return np.average(d, weights=g.Exposure)

    groups = [((m, r), g) for (m, r), g in frame.groupby(["model", "Region"])]
    groups += [((m, np.nan), g) for m, g in frame.groupby("model")]
    assert len(got) == 3 * len(groups)
    for (model, region), g in groups:
        value = lambda name: got[[i for i in got.index if i[:2] == (name, model) and (
            i[2] == region or (pd.isna(i[2]) and pd.isna(region)))][0]]
        own = deviance(g, g.pred_freq)
        assert np.isclose(value("average_deviance"), own) and np.isclose(value("claim_share"), (g.y > 0).mean())
        if g.y.sum():
            assert np.isclose(value("relative_deviance_reduction"), 1 - own / deviance(g, g.y.sum() / g.Exposure.sum()))
        else:
            assert pd.isna(value("relative_deviance_reduction"))


@pytest.fixture(scope="module")
def fitted(spark, root_small):
    return fitted_frequency_glm(spark, root_small)


def test_batches_give_the_same_rows_as_single_reports(spark, root_tiny):
    reports = curated_reports(spark, root_tiny).select("SCASEID", "text_en").persist()
    reader = inference.SentenceReader(inference.severity_odds(curated_reports(spark, root_tiny)))
    schema = "SCASEID long, sentence int, text string, severity double"
    loads = spark.sparkContext.accumulator(0)

    def load():
        loads.add(1)
        return reader

    got = inference.infer(reports.coalesce(2), load, schema, batch_rows=3).toPandas()
    want = pd.concat([reader(pd.DataFrame([r.asDict()])) for r in reports.collect()])
    order = ["SCASEID", "sentence"]
    pd.testing.assert_frame_equal(got.sort_values(order, ignore_index=True), want.sort_values(order, ignore_index=True),
                                  check_dtype=False)
    assert loads.value <= 2


def test_severe_words_score_higher(spark, root_small):
    odds = inference.severity_odds(curated_reports(spark, root_small))
    assert len(odds) > 50 and min(odds.values()) < 0 < max(odds.values())

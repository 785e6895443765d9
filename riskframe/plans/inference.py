"""Run any model over a whole table, and a severity reader of crash narratives as one such model."""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.plans.text import STOPWORDS, clean_text_of, curated_reports, drop_stopwords, severity_labels, tokens_of

Predict = Callable[[pd.DataFrame], pd.DataFrame]


def infer(df: DataFrame, load: Callable[[], Predict], schema: str, batch_rows: int = 1024) -> DataFrame:
    """The rows that a model returns for all rows of ``df``.

    ``load`` is called once in each task and returns the model: a function from
    a batch of at most ``batch_rows`` rows to any number of rows with the
    columns of ``schema``.  Rows are scored where they lie, without a shuffle.
    A model that treats each row alone gives the same result for any batches.
    """
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        predict = None
        for frame in frames:
            for start in range(0, len(frame), batch_rows):
                predict = predict or load()
                yield predict(frame.iloc[start:start + batch_rows].reset_index(drop=True))

    return df.mapInPandas(run, schema)


@dataclass(frozen=True)
class SentenceReader:
    """Scores each sentence of a narrative by the mean log-odds of its known words."""
    odds: Mapping[str, float]

    def __call__(self, reports: pd.DataFrame) -> pd.DataFrame:
        rows = []
        for case, text in zip(reports["SCASEID"], reports["text_en"]):
            for number, sentence in enumerate(re.split(r"(?<=[.!?])\s+", text or "")):
                known = [self.odds[w] for w in re.findall(r"\w+", sentence.lower()) if w in self.odds]
                if sentence:
                    rows.append((case, number, sentence, sum(known) / len(known) if known else 0.0))
        return pd.DataFrame(rows, columns=["SCASEID", "sentence", "text", "severity"])


def severity_odds(curated: DataFrame, terms: int = 5000) -> dict[str, float]:
    """Log-odds of severe against other cases for the ``terms`` words in most training narratives."""
    train = severity_labels(curated).filter(F.col("split") == "train").select("SCASEID", "label")
    words = F.array_distinct(drop_stopwords(tokens_of(F.col("clean_en")), STOPWORDS))
    docs = clean_text_of(curated).join(train, "SCASEID").select("label", F.explode(words).alias("word"))
    counts = docs.groupBy("word").agg(F.sum("label").alias("severe"), F.count(F.lit(1)).alias("n")) \
        .orderBy(F.desc("n"), "word").limit(terms).collect()
    cases = train.agg(F.sum("label"), F.count(F.lit(1))).first()
    severe, others = (cases[0] or 0) + 1, cases[1] - (cases[0] or 0) + 1
    return {r["word"]: math.log((r["severe"] + 0.5) / severe) - math.log((r["n"] - r["severe"] + 0.5) / others)
            for r in counts}


def batch_inference(spark: SparkSession, root: str) -> DataFrame:
    """Every sentence of every crash narrative with a score of how severe the injuries it tells of are."""
    curated = curated_reports(spark, root).persist()
    reader = SentenceReader(severity_odds(curated))
    return infer(curated.select("SCASEID", "text_en"), lambda: reader,
                 "SCASEID long, sentence int, text string, severity double")

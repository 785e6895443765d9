"""Token totals by source, language and tokenizer version, kept up to date from signed changes."""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm.tokens import tokenizer_file, word_tokenizer
from riskframe.llm.words import blocks

KEYS = ["source", "lang", "tokenizer"]
SUMS = ["documents", "tokens"]


def signed_changes(before: DataFrame | None, after: DataFrame | None) -> DataFrame:
    """Changes as rows with a ``sign``: -1 for what was counted, +1 for what counts now.

    An insert has no row in ``before``, a delete none in ``after``; a revised
    document has its old row there and its new row here.
    """
    sides = [(before, -1), (after, 1)]
    rows = [side.select("source", "lang", "text", F.lit(sign).alias("sign"))
            for side, sign in sides if side is not None]
    return rows[0] if len(rows) == 1 else rows[0].unionByName(rows[1])


def token_deltas(changes: DataFrame, tokenizer: str | None = None,
                 version: str | None = None) -> DataFrame:
    """Signed sums of documents and tokens per source, language and tokenizer version.

    Every whole text is tokenized where it is read; each block sends one row per
    key to the shuffle, so a source with most of the rows is no burden.  Null
    texts have no tokens; a null source or language is a key of its own.
    """
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = word_tokenizer(definition)
        for part in blocks(frames):
            begin = encoder.encode(part["text"].tolist())[1]
            part["tokens"] = np.diff(begin) * part["sign"]
            yield (part.groupby(["source", "lang"], dropna=False)
                   .agg(documents=("sign", "sum"), tokens=("tokens", "sum")).reset_index()
                   .astype({"source": object, "lang": object}))

    definition = tokenizer_file(tokenizer)
    version = version or hashlib.sha256(definition.encode()).hexdigest()[:12]
    schema = "source string, lang string, documents long, tokens long"
    columns = changes.select(F.col("source").cast("string"), F.col("lang").cast("string"), "text", "sign")
    return (columns.mapInPandas(run, schema).withColumn("tokenizer", F.lit(version))
            .groupBy(*KEYS).agg(*(F.sum(c).alias(c) for c in SUMS)))


def committed_batches(spark: SparkSession, folder: str) -> dict[str, str]:
    """The finished table of each batch in a rollup folder.

    A batch that was written twice, by a retry that overlapped its first
    attempt, counts once: the first name in order is the batch.
    """
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/batch=*/attempt=*/_SUCCESS")
    found = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path) or []
    attempts = sorted(str(f.getPath().getParent()) for f in found)
    return {a.split("/batch=")[-1].split("/")[0]: a for a in reversed(attempts)}


def commit_batch(spark: SparkSession, folder: str, batch: str, deltas: DataFrame) -> bool:
    """Add a batch of deltas to the rollup, once.

    False if the batch was committed before: then nothing is computed.  A
    failed attempt leaves no finished table and so has no effect on totals.
    """
    if batch in committed_batches(spark, folder):
        return False
    deltas.write.parquet(f"{folder}/batch={batch}/attempt={uuid.uuid4().hex}")
    return True


def token_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Current totals; keys whose documents were all deleted are left out."""
    tables = list(committed_batches(spark, folder).values())
    schema = "source string, lang string, tokenizer string, documents long, tokens long"
    rows = spark.read.schema(schema).parquet(*tables) if tables else spark.createDataFrame([], schema)
    return (rows.groupBy(*KEYS).agg(*(F.sum(c).alias(c) for c in SUMS))
            .where("documents <> 0 or tokens <> 0"))


"""Word vectors learned from the crash narratives, and narratives as the mean of their words."""

from __future__ import annotations

from pyspark.ml.feature import Word2Vec
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.plans.text import clean_text, tokens_of


def word_vectors(narratives: DataFrame, size: int = 100, min_count: int = 5, epochs: int = 3) -> DataFrame:
    """(token, vector) of every token that occurs ``min_count`` times, from the words around it."""
    parts = narratives.sparkSession.sparkContext.defaultParallelism
    model = Word2Vec(vectorSize=size, minCount=min_count, inputCol="tokens", outputCol="vector", seed=0,
                     maxIter=epochs, numPartitions=parts, stepSize=0.05).fit(narratives.repartition(parts, "SCASEID"))
    return model.getVectors().select(F.col("word").alias("token"), vector_to_array("vector").alias("vector"))


def pool_embeddings_of(cleaned: DataFrame) -> DataFrame:
    """Token vectors, and per narrative the mean over its known tokens at unit length, or null without any."""
    narratives = cleaned.select("SCASEID", F.coalesce(tokens_of(F.col("clean_en")), F.array().cast("array<string>"))
                                .alias("tokens")).persist()
    vectors = word_vectors(narratives).persist()
    counts = narratives.select("SCASEID", F.explode("tokens").alias("token")).groupBy("SCASEID", "token") \
        .agg(F.count(F.lit(1)).cast("double").alias("n"))
    means = counts.join(vectors, "token").groupBy("SCASEID") \
        .agg(vector_to_array(Summarizer.mean(array_to_vector("vector"), F.col("n"))).alias("mean"))
    length = F.sqrt(F.aggregate("mean", F.lit(0.0), lambda total, v: total + v * v))
    unit = means.withColumn("length", length).select(
        "SCASEID", F.when(F.col("length") > 0, F.transform("mean", lambda v: v / F.col("length"))).alias("vector"))
    documents = narratives.select("SCASEID").join(unit, "SCASEID", "left") \
        .select(F.lit("document").alias("kind"), F.lit(None).cast("string").alias("token"), "SCASEID", "vector")
    return vectors.select(F.lit("token").alias("kind"), "token", F.lit(None).cast("long").alias("SCASEID"), "vector") \
        .unionByName(documents)


def pool_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Vectors of the narratives' words and of the narratives."""
    return pool_embeddings_of(clean_text(spark, root))

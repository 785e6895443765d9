"""Labels for injury claims from their descriptions, without labelled claims to learn from.

Each claim gets the candidate phrase that its description resembles most.  A
classifier trained on these labels then covers claims that share no word with
any phrase.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.sources import read_table

#: Labels and the words that stand for them.
PHRASES = {
    "fall": "SLIPPED TRIPPED FELL",
    "strain": "STRAINED SPRAINED TWISTED LIFTING",
    "impact": "STRUCK BUMPED CRUSHED",
    "cut": "CUT",
    "burn": "BURNT",
}


def description_words(text: Column) -> Column:
    """Words in upper case, repeats included; none for a null or blank text."""
    return F.coalesce(F.filter(F.split(F.upper(text), r"\s+"), lambda w: w != ""), F.array().cast("array<string>"))


def similarity_classify_of(claims: DataFrame, phrases: Mapping[str, str] = PHRASES) -> DataFrame:
    """The phrase most similar to each claim's description, by the cosine of their weighted word counts.

    A word weighs ``ln((1 + n) / (1 + df)) + 1``, where ``df`` of the ``n``
    claims with words hold it.  Equal similarities go to the phrase listed
    first.  Claims without a word of any phrase get no label and similarity 0.
    Only the statistics of the phrases' own words come to the driver.
    """
    words = claims.select("ClaimNumber", F.explode_outer(description_words(F.col("ClaimDescription"))).alias("token"))
    counts = words.groupBy("ClaimNumber", "token").agg(F.count(F.lit(1)).alias("c")).persist()
    held = counts.filter(F.col("token").isNotNull())
    n = held.agg(F.count_distinct("ClaimNumber")).first()[0]
    weighted = held.groupBy("token").agg((F.log((n + 1) / (F.count(F.lit(1)) + 1)) + 1).alias("idf"))

    parts = {label: Counter(phrase.upper().split()) for label, phrase in phrases.items()}
    known = sorted({word for part in parts.values() for word in part})
    unseen = claims.sparkSession.range(1).select(F.log(F.lit(n + 1.0)) + 1).first()[0]
    idf = dict.fromkeys(known, unseen) | dict(weighted.filter(F.col("token").isin(known)).collect())

    weight = F.col("c") * F.col("idf")
    sums = [F.sum(weight * weight).alias("norm")]
    for label, part in parts.items():
        length = sum((k * idf[word]) ** 2 for word, k in part.items()) ** 0.5
        share = F.lit(0.0)
        for word, k in part.items():
            share = F.when(F.col("token") == word, weight * (k * idf[word] / length)).otherwise(share)
        sums.append(F.sum(share).alias(f"by_{label}"))
    found = counts.join(weighted, "token", "left").groupBy("ClaimNumber").agg(*sums)
    # Rounded for comparison only, so that the order of sums decides no tie.
    ranked = F.array(*[F.struct(F.round(F.coalesce(F.col(f"by_{label}") / F.sqrt("norm"), F.lit(0.0)), 12).alias("near"),
                                F.lit(-place).alias("place"), F.lit(label).alias("label"),
                                F.coalesce(F.col(f"by_{label}") / F.sqrt("norm"), F.lit(0.0)).alias("similarity"))
                       for place, label in enumerate(parts)])
    best = found.select("ClaimNumber", F.array_max(ranked).alias("best"))
    return best.select("ClaimNumber", F.when(F.col("best.similarity") > 0, F.col("best.label")).alias("label"),
                       "best.similarity")


def similarity_classify(spark: SparkSession, root: str) -> DataFrame:
    """Cause of every injury claim by the most similar phrase."""
    return similarity_classify_of(read_table(spark, root, "injury_claims"))


def pseudo_label_training_of(claims: DataFrame, labels: DataFrame, words: int = 20_000,
                             penalty: float = 1e-4) -> DataFrame:
    """Class and probability of every claim, by a multinomial model of the words.

    ``labels`` (ClaimNumber, label) teach it, but for the tenth of the claims
    whose number ends in 0.  At most ``words`` different words count, the most
    frequent ones.
    """
    texts = claims.groupBy("ClaimNumber").agg(F.first("ClaimDescription", True).alias("text"))
    rows = texts.join(labels.select("ClaimNumber", "label"), "ClaimNumber", "left").select(
        "ClaimNumber", "label", description_words(F.col("text")).alias("words"),
        F.when(F.col("label").isNull(), "unlabelled").when(F.col("ClaimNumber").endswith("0"), "test")
        .otherwise("train").alias("split")).persist()
    train = rows.filter("split = 'train'")
    classes = sorted(r[0] for r in train.select("label").distinct().collect())
    if len(classes) < 2:
        only = F.lit(classes[0] if classes else None).cast("string")
        return rows.select("ClaimNumber", "split", "label", only.alias("predicted"),
                           F.when(only.isNotNull(), 1.0).alias("p"))
    counter = CountVectorizer(inputCol="words", outputCol="features", vocabSize=words).fit(train)
    names = F.array(*[F.lit(c) for c in classes])
    known = counter.transform(train).select("features", (F.array_position(names, F.col("label")) - 1).cast("double").alias("class"))
    model = LogisticRegression(featuresCol="features", labelCol="class", family="multinomial", regParam=penalty,
                               standardization=False, maxIter=100).fit(known)
    scored = model.transform(counter.transform(rows)).withColumn("chances", vector_to_array("probability"))
    top = F.array_max("chances")
    return scored.select("ClaimNumber", "split", "label",
                         F.element_at(names, F.array_position("chances", top).cast("int")).alias("predicted"), top.alias("p"))


def pseudo_label_training(spark: SparkSession, root: str) -> DataFrame:
    """Cause of every injury claim by a classifier that learns from the similarity labels."""
    claims = read_table(spark, root, "injury_claims")
    return pseudo_label_training_of(claims, similarity_classify_of(claims))


SIMILARITY_CLASSIFY_SQL = """
WITH words AS (
  SELECT ClaimNumber, unnest(list_filter(regexp_split_to_array(upper(ClaimDescription), '\\s+'), lambda w: w <> '')) AS token
  FROM injury_claims
),
counts AS (SELECT ClaimNumber, token, count(*) AS c FROM words GROUP BY ALL),
total AS (SELECT count(DISTINCT ClaimNumber) AS n FROM counts),
idf AS (SELECT token, ln((1.0 + any_value(n)) / (1 + count(*))) + 1 AS idf FROM counts, total GROUP BY token),
phrases AS (
  SELECT place, label, unnest(string_split(phrase, ' ')) AS token
  FROM (VALUES (1, 'fall', 'SLIPPED TRIPPED FELL'), (2, 'strain', 'STRAINED SPRAINED TWISTED LIFTING'),
               (3, 'impact', 'STRUCK BUMPED CRUSHED'), (4, 'cut', 'CUT'), (5, 'burn', 'BURNT')) t(place, label, phrase)
),
weighted AS (
  SELECT place, label, token, coalesce(idf, ln(1.0 + n) + 1) AS w,
         sqrt(sum(coalesce(idf, ln(1.0 + n) + 1) ** 2) OVER (PARTITION BY place)) AS norm
  FROM phrases LEFT JOIN idf USING (token) CROSS JOIN total
),
norms AS (SELECT ClaimNumber, sqrt(sum((c * idf) ** 2)) AS norm FROM counts JOIN idf USING (token) GROUP BY ClaimNumber),
cosines AS (
  SELECT ClaimNumber, place, label, sum(c * idf * w / p.norm) / any_value(d.norm) AS s
  FROM counts JOIN idf USING (token) JOIN weighted p USING (token) JOIN norms d USING (ClaimNumber)
  GROUP BY ClaimNumber, place, label
),
best AS (SELECT * FROM cosines QUALIFY row_number() OVER (PARTITION BY ClaimNumber ORDER BY round(s, 12) DESC, place) = 1)
SELECT c.ClaimNumber, b.label, coalesce(b.s, 0.0) AS similarity
FROM (SELECT DISTINCT ClaimNumber FROM injury_claims) c LEFT JOIN best b USING (ClaimNumber)
"""

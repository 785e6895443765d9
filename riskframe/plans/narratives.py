"""Reading crash narratives: the sentences that answer a question, and the terms behind a severity score."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.plans.text import (
    LANGUAGES, clean_text_of, curated_reports, fit_language_model, severity_labels, tfidf_weights,
)

#: Questions and the keywords of sentences that answer them.
QUESTIONS = {
    "injured": ["injur", "hospital", "fatal"],
    "transported": ["transported", "taken", "ambulance"],
}


def sentences_of(text: Column) -> Column:
    """Sentences with their closing mark, each different one once, at its first place."""
    return F.array_distinct(F.filter(F.split(text, "(?<=[.!?]) "), lambda s: s != ""))


def answers(sentences: Column, keywords: Sequence[str], most: int) -> Column:
    """The sentences with the most keywords, earlier ones first among equals."""
    def entry(sentence: Column, place: Column) -> Column:
        hits = sum((F.lower(sentence).contains(k.lower()).cast("int") for k in keywords), F.lit(0))
        return F.struct((-hits).alias("order"), place.alias("place"), sentence.alias("sentence"))

    ranked = F.array_sort(F.filter(F.transform(sentences, entry), lambda e: e["order"] < 0))
    return F.transform(F.slice(ranked, 1, most), lambda e: e["sentence"])


def passage_extract_of(curated: DataFrame, questions: Mapping[str, Sequence[str]] = QUESTIONS, most: int = 4) -> DataFrame:
    """Each narrative's best sentences for every question, in the questions' order, none twice."""
    sentences = curated.select("SCASEID", F.coalesce(sentences_of(F.col("text_en")), F.array().cast("array<string>"))
                               .alias("sentences"))
    taken = sentences.select("SCASEID", F.array_distinct(F.concat(
        *[answers(F.col("sentences"), keywords, most) for keywords in questions.values()])).alias("taken"))
    return taken.select("SCASEID", F.array_join("taken", " ").alias("extract"), F.size("taken").alias("passages"))


def passage_extract(spark: SparkSession, root: str) -> DataFrame:
    """Every narrative cut down to who was injured and who was taken away."""
    return passage_extract_of(curated_reports(spark, root))


def token_attribution_of(cleaned: DataFrame, labels: DataFrame) -> DataFrame:
    """What each term adds to the log-odds of a severe injury, and as term ``(base)`` those of an empty text.

    The severity model is linear in its term weights, so a term's share is its
    weight times its coefficient.  The dictionary's size bounds what is sent to
    all tasks.
    """
    out = None
    for language, column in LANGUAGES.items():
        featurizer, model, rows = fit_language_model(cleaned, labels, column)
        effects = cleaned.sparkSession.createDataFrame(
            list(zip(featurizer.vocabulary, featurizer.idf, model.coefficients.toArray().tolist())),
            "term string, idf double, effect double")
        terms = tfidf_weights(rows, effects).join(F.broadcast(effects), "term") \
            .select("SCASEID", "term", (F.col("weight") * F.col("effect")).alias("phi"))
        base = rows.select("SCASEID", F.lit("(base)").alias("term"), F.lit(float(model.intercept)).alias("phi"))
        found = terms.unionByName(base).select("SCASEID", F.lit(language).alias("language"), "term", "phi")
        out = found if out is None else out.unionByName(found)
    return out


def token_attribution(spark: SparkSession, root: str) -> DataFrame:
    """Terms that drive the severity score of every classified narrative, in both languages."""
    curated = curated_reports(spark, root)
    return token_attribution_of(clean_text_of(curated), severity_labels(curated))


PASSAGE_EXTRACT_SQL = """
WITH reports AS (
  SELECT SCASEID, trim(regexp_replace(regexp_replace(any_value(SUMMARY_EN), '<[^>]*>', '', 'g'), '\\s+', ' ', 'g')) AS text
  FROM accident_reports GROUP BY SCASEID
),
pieces AS (
  SELECT SCASEID, unnest(list) AS sentence, generate_subscripts(list, 1) AS place
  FROM (SELECT SCASEID, string_split(regexp_replace(text, '([.!?]) ', '\\1' || chr(10), 'g'), chr(10)) AS list FROM reports)
),
sentences AS (SELECT SCASEID, sentence, min(place) AS place FROM pieces WHERE sentence <> '' GROUP BY ALL),
scored AS (
  SELECT SCASEID, sentence, place, question,
         len(list_filter(keywords, lambda k: contains(lower(sentence), k))) AS hits
  FROM sentences, (VALUES (1, ['injur', 'hospital', 'fatal']), (2, ['transported', 'taken', 'ambulance'])) q(question, keywords)
),
best AS (
  SELECT *, row_number() OVER (PARTITION BY SCASEID, question ORDER BY hits DESC, place) AS rank FROM scored WHERE hits > 0
),
taken AS (SELECT SCASEID, sentence, min(question * 10 + rank) AS spot FROM best WHERE rank <= 4 GROUP BY ALL)
SELECT r.SCASEID, coalesce(string_agg(sentence, ' ' ORDER BY spot), '') AS extract, CAST(count(sentence) AS INTEGER) AS passages
FROM reports r LEFT JOIN taken t ON r.SCASEID = t.SCASEID GROUP BY r.SCASEID
"""

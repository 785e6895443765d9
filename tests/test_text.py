import math

import pytest
from pyspark.sql import functions as F

from riskframe.plans import text as T
from tests.oracle import check_query

CASES = [
    ("curate", T.curated_reports, T.CURATE_ACCIDENT_REPORTS_SQL, ["SCASEID"]),
    ("crosstab", T.claim_crosstab, T.CLAIM_CROSSTAB_SQL,
     ["numtotv", "injsev", "is_row_total", "is_col_total"]),
    ("clean", T.clean_text, T.CLEAN_TEXT_SQL, ["SCASEID"]),
    ("stopwords", T.remove_stopwords, T.REMOVE_STOPWORDS_SQL, ["SCASEID"]),
    ("statistics", T.text_statistics, T.TEXT_STATISTICS_SQL, ["SCASEID"]),
    ("vocabulary", T.vocabulary, T.VOCABULARY_SQL, ["token"]),
    ("pad", T.pad_sequences, T.PAD_SEQUENCES_SQL, ["SCASEID"]),
    ("tfidf", T.tfidf, T.TFIDF_SQL, ["SCASEID", "term"]),
    ("weather", T.weather_from_text, T.WEATHER_FROM_TEXT_SQL, ["SCASEID"]),
    ("topics", T.topic_terms, T.TOPIC_TERMS_SQL, ["class", "rank"]),
    ("label_map", T.cluster_label_map, T.CLUSTER_LABEL_MAP_SQL, ["SCASEID"]),
]


@pytest.mark.parametrize("name,fn,sql,keys", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_on_odd_rows(spark, root_odd, name, fn, sql, keys):
    check_query(spark, root_odd, fn, sql, keys)


# Made-up narratives for the test: tags, emoticons, non-ASCII words, blank runs.
SAMPLES = [
    (1, "V1 <b>hit</b> a TREE :-) and   stopped;  Straße naß =D", None),
    (2, "<p>Rain</p>\n\nfog; later CLEAR skies :(", "Regen <i>und</i> Nebel ;P"),
    (3, "", "x"),
]


def _curated(spark):
    df = spark.createDataFrame(SAMPLES, "SCASEID long, text_en string, text_ge string")
    return df.withColumn("weather_codes", F.array().cast("array<int>")) \
        .withColumn("INJSEVA", F.lit(None).cast("int"))


def test_clean_text_rules_and_idempotence(spark):
    got = {r.SCASEID: (r.clean_en, r.clean_ge)
           for r in T.clean_text_of(_curated(spark)).collect()}
    assert got[1] == ("v1 hit a tree and stopped straße naß d :) =D", None)
    assert got[2] == ("rain fog later clear skies :(", "regen und nebel p ;P")
    assert got[3] == ("", "x")
    again = spark.createDataFrame([(1, "v1 hit a tree and stopped straße naß", None)],
                                  "SCASEID long, text_en string, text_ge string")
    assert T.clean_text_of(again).first().clean_en == "v1 hit a tree and stopped straße naß"
    upper = spark.createDataFrame([(1, SAMPLES[1][1].upper(), None)],
                                  "SCASEID long, text_en string, text_ge string")
    assert T.clean_text_of(upper).first().clean_en.split(" ")[:5] == got[2][0].split(" ")[:5]


def test_weather_keyword_earliest_then_smaller_code(spark):
    got = {r.SCASEID: r.text_code for r in T.weather_from_text_of(_curated(spark)).collect()}
    assert got == {1: None, 2: 2, 3: None}


def test_chunk_count_rule(spark):
    df = spark.createDataFrame([(n,) for n in [0, 1, 200, 201, 350, 351, 500]], "n int")
    got = [r.c for r in df.select(T.chunk_count(F.col("n"), 200, 150).alias("c")).collect()]
    want = [1 if n <= 200 else 1 + math.ceil((n - 200) / 150) for n in [0, 1, 200, 201, 350, 351, 500]]
    assert got == want


def test_chunked_prediction_counts_and_max(spark, root_tiny):
    curated = T.curated_reports(spark, root_tiny)
    cleaned = T.clean_text_of(curated)
    featurizer, model, _ = T.fit_language_model(cleaned, T.severity_labels(curated), "clean_en")
    got = T.chunked_prediction_of(cleaned, featurizer, model).toPandas()
    n = cleaned.select("SCASEID", F.size(T.tokens_of(F.col("clean_en"))).alias("n")).toPandas()
    j = got.merge(n, on="SCASEID")
    want = j.n.map(lambda k: 1 if k <= 200 else 1 + math.ceil((k - 200) / 150))
    assert (j.chunks == want).all()
    assert ((j.p_max >= 0) & (j.p_max <= 1)).all()


def test_tfidf_rows_have_unit_norm(spark, root_small):
    w = T.tfidf(spark, root_small).groupBy("SCASEID").agg(
        F.sum(F.col("weight") ** 2).alias("s")).toPandas()
    assert ((w.s - 1.0).abs() < 1e-9).all()


def test_featurizer_equals_long_tfidf(spark, root_tiny):
    cleaned = T.clean_text(spark, root_tiny)
    docs = T.term_docs(cleaned)
    terms = T.term_dictionary(docs)
    long = {(r.SCASEID, r.term): r.weight for r in T.tfidf_weights(docs, terms).collect()}
    feat = T.TfidfFeaturizer(terms)
    for r in feat.transform(docs).select("SCASEID", "features").collect():
        v = r.features
        for i, x in zip(v.indices, v.values):
            assert math.isclose(long[(r.SCASEID, feat.vocabulary[i])], x, rel_tol=1e-9)


def test_crash_text_run_scores_every_case_once_per_language(spark, root_small):
    out = T.crash_text_run(spark, root_small).toPandas().set_index("language")
    curated = T.curated_reports(spark, root_small).filter(F.col("INJSEVA").isNotNull())
    n_en = curated.count()
    n_ge = curated.filter(F.col("text_ge").isNotNull()).count()
    assert out.loc["en", "n_train"] + out.loc["en", "n_test"] == n_en
    assert out.loc["ge", "n_train"] + out.loc["ge", "n_test"] == n_ge
    # Narratives say little about severity, so the bar allows for chance among few test cases.
    labels = T.severity_labels(T.curated_reports(spark, root_small))
    texts = T.curated_reports(spark, root_small).select("SCASEID", F.explode(F.create_map(
        F.lit("en"), F.col("text_en"), F.lit("ge"), F.col("text_ge"))).alias("language", "text")).filter("text is not null")
    for r in labels.filter("split = 'test'").join(texts, "SCASEID").groupBy("language") \
            .agg(F.sum("label").alias("a"), F.sum(1 - F.col("label")).alias("b")).collect():
        if r.a and r.b:
            assert out.auc[r.language] >= 0.5 - 3 * math.sqrt((r.a + r.b + 1) / (12 * r.a * r.b))


def test_topic_clusters_cover_every_case_with_few_outliers(spark, root_small):
    cleaned = T.clean_text(spark, root_small)
    got = T.topic_clusters_of(cleaned).toPandas()
    assert sorted(got.SCASEID) == sorted(r.SCASEID for r in cleaned.select("SCASEID").collect())
    assert (got.topic == -1).mean() <= 0.15
    assert (got.distance >= 0).all()


def test_classification_report_by_hand(spark):
    scored = spark.createDataFrame(
        [("en", 1, 0.9), ("en", 1, 0.4), ("en", 0, 0.5), ("en", 0, 0.8), ("de", 0, 0.2)],
        "language string, label int, p double")
    got = {(r["language"], r["class"]): r for r in T.classification_report_of(scored).collect()}
    one = got["en", 1]
    assert (one.support, one.predicted, one.precision, one.recall, one.f1) == (2, 2, 0.5, 0.5, 0.5)
    assert one.accuracy == 0.5 and abs(one.brier - 2 * (0.01 + 0.36 + 0.25 + 0.64) / 4) < 1e-12
    empty = got["de", 1]
    assert (empty.support, empty.predicted, empty.precision, empty.recall, empty.f1) == (0, 0, 0.0, 0.0, 0.0)

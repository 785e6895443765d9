import numpy as np

from riskframe.plans import narratives as N
from riskframe.plans.text import clean_text_of, curated_reports, severity_labels, text_classifier_of
from tests.oracle import check_query


def test_passages_equal_sql(spark, root_small):
    check_query(spark, root_small, N.passage_extract, N.PASSAGE_EXTRACT_SQL, ["SCASEID"])


def test_best_sentences_come_first_and_once(spark):
    """Made-up narratives."""
    texts = ["V1 hit a tree. He was INJURED. Taken to hospital, injured! She was taken home? He was INJURED. Fatal",
             "All well.", None, ""]
    rows = spark.createDataFrame(list(enumerate(texts)), "SCASEID long, text_en string")
    got = {r.SCASEID: (r.extract, r.passages) for r in N.passage_extract_of(rows).collect()}
    assert got[0] == ("Taken to hospital, injured! He was INJURED. Fatal She was taken home?", 4)
    assert got[1] == got[2] == got[3] == ("", 0)


def test_terms_add_up_to_the_log_odds(spark, root_small):
    curated = curated_reports(spark, root_small).persist()
    cleaned, labels = clean_text_of(curated), severity_labels(curated)
    terms = N.token_attribution_of(cleaned, labels).toPandas()
    scores = text_classifier_of(cleaned, labels).toPandas().set_index(["SCASEID", "language"]).p
    total = terms.groupby(["SCASEID", "language"]).phi.sum()
    assert len(total) == len(scores) and not terms.duplicated(["SCASEID", "language", "term"]).any()
    assert np.allclose(total, np.log(scores / (1 - scores)).reindex(total.index), atol=1e-6)
    assert (terms[terms.term == "(base)"].groupby("language").phi.nunique() == 1).all()

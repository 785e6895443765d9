import pytest
from pyspark.sql import functions as F

from riskframe.plans import claim_text as C
from tests.oracle import check_query

COLUMNS = "ClaimNumber string, ClaimDescription string"


def test_similarity_equals_sql(spark, root_small, root_odd):
    for root in (root_small, root_odd):
        check_query(spark, root, C.similarity_classify, C.SIMILARITY_CLASSIFY_SQL, ["ClaimNumber"])


def test_whole_words_count_in_any_case_and_order(spark):
    """Made-up claims."""
    rows = [("A1", "slipped  on WET floor "), ("A2", "FLOOR wet on Slipped"), ("A3", "CUTTING METAL"), ("A4", None),
            ("A5", "  "), ("A6", "CUT BURNT"), ("A7", "burnt hand")]
    got = {r.ClaimNumber: r for r in C.similarity_classify_of(spark.createDataFrame(rows, COLUMNS)).collect()}
    assert got["A1"].label == got["A2"].label == "fall"
    assert got["A1"].similarity == pytest.approx(got["A2"].similarity)
    assert all((got[k].label, got[k].similarity) == (None, 0.0) for k in ("A3", "A4", "A5"))
    assert got["A6"].label == "cut" and got["A7"].label == "burn"  # CUT is rarer than BURNT


def test_classifier_repeats_the_labels_on_test_claims(spark, root_small):
    got = C.pseudo_label_training(spark, root_small).toPandas()
    test = got[got.split == "test"]
    assert len(test) > 0 and (test.predicted == test.label).mean() >= 0.9
    assert got.predicted.notna().all() and got.p.between(0, 1).all()
    assert (got.label.isna() == (got.split == "unlabelled")).all()


@pytest.mark.parametrize("label", [None, "cut"])
def test_classifier_with_fewer_than_two_classes(spark, label):
    """Made-up claims."""
    claims = spark.createDataFrame([("A1", "CUT FINGER"), ("A2", "HAND")], COLUMNS)
    got = C.pseudo_label_training_of(claims, claims.select("ClaimNumber", F.lit(label).cast("string").alias("label")))
    assert {r.predicted for r in got.collect()} == {label}

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskframe.plans import claims as C
from riskframe.plans import injury as I
from tests.oracle import check_query

CASES = [
    ("date_features", C.date_features, C.DATE_FEATURES_SQL, ["claim_id"]),
    ("curate_claims", C.curate_motor_claims, C.CURATE_MOTOR_CLAIMS_SQL, ["claim_id"]),
    ("histogram", C.claim_histogram, C.CLAIM_HISTOGRAM_SQL, ["bin", "delay_bin"]),
    ("prepare", I.prepare_injury_claims, I.PREPARE_INJURY_CLAIMS_SQL, ["ClaimNumber"]),
    ("one_way_severity", I.one_way_severity, I.ONE_WAY_SEVERITY_SQL, ["factor", "level"]),
    ("tweedie", I.tweedie_deviance, I.TWEEDIE_DEVIANCE_SQL, ["loss"]),
    ("tweedie_profile", I.tweedie_profile, I.TWEEDIE_PROFILE_SQL, ["j"]),
    ("top_claims", I.top_claims, I.TOP_CLAIMS_SQL, ["rank"]),
    ("tail", I.tail_curve, I.TAIL_CURVE_SQL, ["claim"]),
    ("triangle", I.reporting_triangle, I.REPORTING_TRIANGLE_SQL, ["acc_week", "rep_week"]),
    ("kde", I.kernel_density, I.KERNEL_DENSITY_SQL, ["i"]),
    ("spearman", I.spearman_matrix, I.SPEARMAN_MATRIX_SQL, ["a", "b"]),
    ("standardize", I.standardize_features, I.STANDARDIZE_FEATURES_SQL, ["ClaimNumber", "feature"]),
    ("terms", I.injury_description_terms, I.INJURY_DESCRIPTION_TERMS_SQL, ["token"]),
]


@pytest.mark.parametrize("name,fn,sql,keys", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, root_odd, name, fn, sql, keys):
    check_query(spark, root_odd, fn, sql, keys, rtol=1e-6, atol=1e-9)


def test_ordered_block_split_sends_one_per_block(spark, root_small):
    rows = I.ordered_block_split(spark, root_small).toPandas()
    assert sorted(rows["rank"]) == list(range(1, len(rows) + 1))
    per = rows.groupby("block")["split"].apply(lambda s: (s == "test").sum())
    full = rows.groupby("block").size() == 5
    assert (per[full] == 1).all() and (per[~full] <= 1).all()


def test_control_features_are_standard_and_stable(spark, root_small):
    prepared = I.prepare_injury_claims(spark, root_small)
    a = I.control_features_of(prepared).toPandas().set_index("ClaimNumber").sort_index()
    b = I.control_features_of(prepared.repartition(5)).toPandas().set_index("ClaimNumber").sort_index()
    assert a.equals(b)
    assert abs(a.noise_normal.mean()) < 0.05 and abs(a.noise_normal.std() - 1) < 0.05
    assert a.noise_uniform.abs().max() <= math.sqrt(3)
    assert abs(np.corrcoef(a.noise_normal, a.noise_uniform)[0, 1]) < 0.05

import datetime as dt

import pytest
from pyspark.sql import functions as F

from riskframe.plans import policies as P
from riskframe.sources import SCHEMAS, SchemaMismatch, check_schema
from tests.oracle import check_query

CASES = [
    ("curate", P.curate_policy_years, P.CURATED_POLICIES_SQL, ["IDpol"]),
    ("portfolio", P.portfolio_frequency, P.PORTFOLIO_FREQUENCY_SQL, ["ClaimNb"]),
    ("one_way", P.one_way_frequency, P.ONE_WAY_FREQUENCY_SQL, ["factor", "level"]),
    ("two_way", P.two_way_exposure, P.TWO_WAY_EXPOSURE_SQL, ["DrivAge", "BonusMalus"]),
    ("region", P.region_profile, P.REGION_PROFILE_SQL, ["Region"]),
    ("features", P.frequency_features, P.FREQUENCY_FEATURES_SQL, ["IDpol"]),
    ("dummy", P.dummy_encode_policies, P.DUMMY_ENCODE_SQL, ["IDpol", "factor", "level"]),
    ("minmax", P.minmax_scale_features, P.MINMAX_SCALE_SQL, ["IDpol", "feature"]),
    ("long", P.policy_factor_long, P.POLICY_FACTOR_LONG_SQL, ["IDpol", "variable"]),
    ("claims", P.claims_per_policy, P.CLAIMS_PER_POLICY_SQL, ["IDpol"]),
    ("groups", P.risk_group_ids, P.RISK_GROUP_IDS_SQL, ["IDpol"]),
]


@pytest.mark.parametrize("name,fn,sql,keys", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_on_odd_rows(spark, root_odd, name, fn, sql, keys):
    check_query(spark, root_odd, fn, sql, keys)


def _raw(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["policy_years"])


def test_restatement_and_repeat_collapse(spark):
    t0, t1 = dt.datetime(2020, 1, 1), dt.datetime(2020, 6, 1)
    base = dict(Area="A", VehPower=5, VehAge=1, DrivAge=30, BonusMalus=50, VehBrand="B1",
                Density=100.0, Region="R1")

    def row(i, n, e, gas, t):
        return (i, n, e, base["Area"], 5, 1, 30, 50, "B1", gas, 100.0, "R1", t)

    raw = _raw(spark, [row(1, 0, 0.5, "regular ", t0), row(1, 0, 0.5, "regular ", t0),
                       row(1, 2, 0.7, "DIESEL", t1), row(2, 1, 0.2, "Regular", t1),
                       row(2, 3, 0.2, "Regular", t1), row(3, 1, -0.1, "Diesel", t0)])
    accepted, quarantined = P.split_current(raw)
    got = {r.IDpol: (r.ClaimNb, r.Exposure, r.VehGas) for r in accepted.collect()}
    assert got == {1: (2, 0.7, "Diesel"), 2: (3, 0.2, "Regular")}
    assert [r.IDpol for r in quarantined.collect()] == [3]
    summary = P.load_summary(raw).collect()[0]
    assert (summary.rows, summary.exact_repeats, summary.restatements) == (6, 1, 2)


def test_schema_check_rejects_wrong_type(spark):
    df = spark.createDataFrame([(1, "x")], "IDpol long, ClaimNb string")
    with pytest.raises(SchemaMismatch):
        check_schema(df, SCHEMAS["policy_years"], "policy_years")


def test_result_does_not_depend_on_partitioning(spark, root_small):
    raw = spark.read.parquet(f"{root_small}/policy_years.parquet")
    one = P.risk_groups_of(P.latest_loads(raw.coalesce(1))).orderBy("IDpol").collect()
    many = P.risk_groups_of(P.latest_loads(raw.repartition(7))).orderBy("IDpol").collect()
    assert one == many

import tempfile

from pyspark.sql import functions as F

from riskframe.plans import loads as L
from riskframe.streaming import policy_loads as S
from riskframe.plans.policies import POLICY_COLUMNS, latest_loads
from riskframe.sources import read_table


def _rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_upsert_is_order_repeat_and_restart_proof(spark, root_tiny):
    raw = read_table(spark, root_tiny, "policy_years")
    want = _rows(latest_loads(raw), POLICY_COLUMNS)
    keys = [r[0] for r in raw.select(L.month_key()).distinct().orderBy(1).collect()]
    forward = L.upsert_policy_loads_job(spark, root_tiny, tempfile.mkdtemp(prefix="ups-"))
    assert _rows(forward, POLICY_COLUMNS) == want
    backward = L.upsert_policy_loads_job(spark, root_tiny, tempfile.mkdtemp(prefix="ups-"),
                                         order=list(reversed(keys)))
    assert _rows(backward, POLICY_COLUMNS) == want
    # A stop half way, a batch applied twice, then a restart in the same folder.
    out = tempfile.mkdtemp(prefix="ups-")
    tagged = raw.withColumn("_b", L.month_key())
    for key in keys[: len(keys) // 2]:
        L.apply_batch(spark, out, key, tagged.filter(F.col("_b") == key))
    L.apply_batch(spark, out, keys[0], tagged.filter(F.col("_b") == keys[0]), force=True)
    restarted = L.upsert_policy_loads_job(spark, root_tiny, out)
    assert _rows(restarted, POLICY_COLUMNS) == want
    log = spark.read.parquet(f"{out}/applied_batches")
    assert log.count() == len(keys) + 1


def test_stream_matches_upsert_and_survives_restart(spark, root_tiny):
    raw = read_table(spark, root_tiny, "policy_years")
    want = _rows(latest_loads(raw), S.STREAM_COLUMNS)
    out = tempfile.mkdtemp(prefix="stream-")
    got = S.stream_policy_loads_job(spark, root_tiny, out)
    assert _rows(got, S.STREAM_COLUMNS) == want
    again = S.stream_policy_loads_job(spark, root_tiny, out)
    assert _rows(again, S.STREAM_COLUMNS) == want


def test_upsert_matches_sql(spark, root_odd):
    from riskframe.plans.policies import CURRENT_LOADS_SQL
    from tests.oracle import check_query
    check_query(spark, root_odd, L.upsert_policy_loads, CURRENT_LOADS_SQL, ["IDpol"])


def test_stream_reads_a_table_written_as_several_files(spark, root_tiny, tmp_path):
    from riskframe.streaming import policy_loads
    whole = spark.read.parquet(f"{root_tiny}/policy_years.parquet")
    whole.repartition(4).write.parquet(f"{tmp_path}/policy_years.parquet")
    parts = policy_loads.stream_policy_loads_job(spark, str(tmp_path), f"{tmp_path}/parts")
    single = policy_loads.stream_policy_loads_job(spark, root_tiny, f"{tmp_path}/single")
    assert parts.exceptAll(single).isEmpty() and single.exceptAll(parts).isEmpty() and not single.isEmpty()

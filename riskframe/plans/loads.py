"""Keeping the curated policy table current as loads arrive, in batches or as a stream.

The merge rule keeps, per ``IDpol``, the load with the latest ``loaded_at``
(then larger ``ClaimNb``, then larger ``Exposure``).  It is a maximum, so it
is associative, commutative and idempotent: applying batches in any order,
twice, or again after a crash gives the same table.  The target is a short
list of parts: a batch adds its own part, and every eighth one merges the
latest small parts into a larger one, so a row is rewritten once per power of
eight batches and not by every batch.  A log records each applied batch with
the parts of the target after it; a restart reads the log and skips the
batches already recorded.  A crash before the log's row leaves a part nobody
points to, which the rerun overwrites.

:mod:`riskframe.streaming.policy_loads` runs the same merge on every
micro-batch of a stream.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.plans.policies import POLICY_COLUMNS, latest_loads
from riskframe.session import run_folder
from riskframe.sources import read_table

LOG_SCHEMA = "seq int, batch string, parts array<string>"
#: Parts of one size that are merged into the next larger one.
FAN_IN = 8


def merge_loads(target: DataFrame | None, batch: DataFrame) -> DataFrame:
    """The target after merging a batch: one row per IDpol, the winning load."""
    rows = batch.select(*POLICY_COLUMNS)
    if target is not None:
        rows = target.select(*POLICY_COLUMNS).unionByName(rows)
    return latest_loads(rows)


def _read_log(spark: SparkSession, out_dir: str) -> list:
    try:
        return spark.read.schema(LOG_SCHEMA).parquet(f"{out_dir}/applied_batches") \
            .orderBy("seq").collect()
    except AnalysisException:
        return []


def current_target(spark: SparkSession, out_dir: str) -> DataFrame | None:
    """The winning load of every policy over all parts, or None before the first batch."""
    log = _read_log(spark, out_dir)
    return merge_loads(None, spark.read.parquet(*log[-1]["parts"])) if log else None


def apply_batch(spark: SparkSession, out_dir: str, key: str, batch: DataFrame,
                force: bool = False) -> bool:
    """Merge one batch into the target unless the log already records it (or ``force``)."""
    log = _read_log(spark, out_dir)
    if not force and any(r["batch"] == key for r in log):
        return False
    seq, parts = (log[-1]["seq"] + 1, log[-1]["parts"]) if log else (1, [])
    full, rest = 0, seq  # sizes that this batch fills up, each with FAN_IN - 1 parts before it
    while rest % FAN_IN == 0:
        full, rest = full + 1, rest // FAN_IN
    keep = len(parts) - full * (FAN_IN - 1)
    merged = merge_loads(spark.read.parquet(*parts[keep:]) if parts[keep:] else None, batch)
    path = f"{out_dir}/target/v{seq:06d}"
    merged.write.mode("overwrite").parquet(path)
    spark.createDataFrame([(seq, key, [*parts[:keep], path])], LOG_SCHEMA).write.mode("append") \
        .parquet(f"{out_dir}/applied_batches")
    return True


def month_key() -> F.Column:
    return F.date_format("loaded_at", "yyyy-MM")


def in_month(key: str | None) -> F.Column:
    """Rows of the month ``yyyy-MM``, or those without a load time."""
    if key is None:
        return F.col("loaded_at").isNull()
    first = F.lit(f"{key}-01").cast("timestamp")
    return (F.col("loaded_at") >= first) & (F.col("loaded_at") < F.add_months(first, 1).cast("timestamp"))


def upsert_policy_loads_job(spark: SparkSession, root: str, out_dir: str,
                            order: list[str] | None = None) -> DataFrame:
    """Apply every monthly batch of loads (in ``order`` if given) and return the target.

    A batch is a range of ``loaded_at``, so the scan skips the files and row groups of other months.
    """
    raw = read_table(spark, root, "policy_years")
    keys = order or [r[0] for r in raw.select(month_key().alias("month")).distinct().orderBy("month").collect()]
    for key in keys:
        apply_batch(spark, out_dir, key, raw.filter(in_month(key)))
    return current_target(spark, out_dir).select(*POLICY_COLUMNS)


def upsert_policy_loads(spark: SparkSession, root: str) -> DataFrame:
    return upsert_policy_loads_job(spark, root, run_folder(spark, "policy-upsert"))

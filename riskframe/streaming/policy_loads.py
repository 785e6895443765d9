"""Structured Streaming upkeep of the curated policy table.

The load table, one file or a folder of them, is read as a stream with its declared schema; progress is kept
in a checkpoint folder, so a restarted query resumes where it stopped.  Every
micro-batch is merged into the keyed target by
:func:`riskframe.plans.loads.apply_batch` inside ``foreachBatch``; the merge is
idempotent and order-free, so a micro-batch replayed after a failure changes
nothing.  Rows equal in every column count once, since the merge keeps one row per policy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskframe.plans.loads import apply_batch, current_target
from riskframe.session import run_folder
from riskframe.sources import SCHEMAS

STREAM_COLUMNS = ["IDpol", "ClaimNb", "Exposure", "Region", "loaded_at"]


def stream_policy_loads_job(spark: SparkSession, root: str, out_dir: str,
                            files_per_batch: int = 1) -> DataFrame:
    """Consume the load file as a stream, upserting each micro-batch, and return the target."""
    table = spark._jvm.org.apache.hadoop.fs.Path(f"{root}/policy_years.parquet")
    files = spark.readStream.schema(SCHEMAS["policy_years"]).option("maxFilesPerTrigger", files_per_batch)
    if table.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(table).isDirectory():
        stream = files.parquet(f"{root}/policy_years.parquet")
    else:  # streams read folders, so a single file is picked from the one around it
        stream = files.option("pathGlobFilter", "policy_years.parquet").parquet(root)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        apply_batch(batch.sparkSession, out_dir, f"micro-{batch_id:09d}", batch)

    query = stream.writeStream.foreachBatch(upsert) \
        .option("checkpointLocation", f"{out_dir}/checkpoint") \
        .trigger(availableNow=True).start()
    query.awaitTermination()
    target = current_target(spark, out_dir)
    return target.select(*STREAM_COLUMNS)


def stream_policy_loads(spark: SparkSession, root: str) -> DataFrame:
    return stream_policy_loads_job(spark, root, run_folder(spark, "policy-stream"))

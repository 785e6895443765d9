"""Column profiles and descriptive statistics of raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, NumericType, StringType, TimestampNTZType, TimestampType

from riskframe.operators.ordered import exact_quantiles
from riskframe.sources import read_table


def _role(df: DataFrame, i: int) -> str:
    t = df.schema.fields[i].dataType
    if i == 0:
        return "id"
    if isinstance(t, NumericType):
        return "numeric"
    if isinstance(t, StringType):
        return "category"
    if isinstance(t, (DateType, TimestampType, TimestampNTZType)):
        return "time"
    return "other"


def column_profile_of(df: DataFrame, table: str) -> DataFrame:
    """Rows, missing count and share, distinct non-missing count and role per column.

    A string that is empty after trimming counts as missing.  All columns are
    profiled in one scan; the distinct counts are exact.
    """
    def missing(c):
        f = df.schema[c]
        cond = F.col(c).isNull()
        if isinstance(f.dataType, StringType):
            cond = cond | (F.trim(F.col(c)) == "")
        return cond

    def present(c):
        return F.when(~missing(c), F.col(c))

    cols = df.columns
    agg = df.agg(F.count(F.lit(1)).alias("_rows"),
                 *[F.sum(missing(c).cast("long")).alias(f"m_{i}") for i, c in enumerate(cols)],
                 *[F.count_distinct(present(c)).alias(f"d_{i}") for i, c in enumerate(cols)])
    stack = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(f"m_{i}").alias("missing"),
                 F.col(f"d_{i}").alias("distinct"), F.lit(_role(df, i)).alias("role"),
                 F.lit(i).alias("_ord"))
        for i, c in enumerate(cols)]))
    return agg.select("_rows", stack.alias("_s")).select(
        F.lit(table).alias("table"), "_s.column", F.col("_rows").cast("long").alias("rows"),
        F.coalesce("_s.missing", F.lit(0)).cast("long").alias("missing"),
        F.try_divide(F.coalesce("_s.missing", F.lit(0)).cast("double"), F.col("_rows"))
        .alias("missing_share"),
        F.col("_s.distinct").cast("long").alias("distinct"), "_s.role")


def column_profile(spark: SparkSession, root: str) -> DataFrame:
    return column_profile_of(read_table(spark, root, "injury_claims"), "injury_claims") \
        .unionByName(column_profile_of(read_table(spark, root, "policy_years"), "policy_years"))


def describe_of(df: DataFrame, columns: list[str]) -> DataFrame:
    """Count, mean, sample deviation, range and interpolated quartiles per column."""
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("v")) for c in columns]))
        .alias("_s")).select("_s.column", "_s.v").filter(F.col("v").isNotNull())
    base = long.groupBy("column").agg(
        F.count(F.lit(1)).cast("long").alias("count"), F.avg("v").alias("mean"),
        F.stddev_samp("v").alias("std"), F.min("v").alias("min"), F.max("v").alias("max"))
    q = exact_quantiles(long, "v", [0.25, 0.5, 0.75], ["column"]) \
        .groupBy("column").pivot("prob", [0.25, 0.5, 0.75]).agg(F.first("quantile")) \
        .toDF("column", "p25", "p50", "p75")
    return base.join(q, "column", "left").select(
        "column", "count", "mean", F.when(F.col("count") >= 2, F.col("std")).alias("std"),
        "min", "p25", "p50", "p75", "max")


SURVIVAL_NUMERIC = ["time", "event", "AGE", "MALE", "BMICALC", "SMOKESTATUS2", "USBORN",
                    "HIPRIVATEE", "HRSLEEP", "FAMKIDNO", "MARSTAT", "EDUC", "earnings_quantile",
                    "REGION_2", "REGION_3", "REGION_4"]


def describe_columns(spark: SparkSession, root: str) -> DataFrame:
    return describe_of(read_table(spark, root, "survival_subjects"), SURVIVAL_NUMERIC)


COLUMN_PROFILE_SQL_TEMPLATE = """
SELECT '{table}' AS "table", '{column}' AS "column", count(*)::BIGINT AS rows,
       count(*) FILTER ({miss})::BIGINT AS missing,
       count(*) FILTER ({miss}) / count(*) AS missing_share,
       count(DISTINCT CASE WHEN NOT ({miss}) THEN "{column}" END)::BIGINT AS "distinct",
       '{role}' AS role FROM {table}
"""


def column_profile_sql(schemas: dict) -> str:
    parts = []
    for table in ("injury_claims", "policy_years"):
        for i, f in enumerate(schemas[table].fields):
            is_str = isinstance(f.dataType, StringType)
            miss = f'"{f.name}" IS NULL' + (f""" OR trim("{f.name}") = ''""" if is_str else "")
            role = "id" if i == 0 else "numeric" if isinstance(f.dataType, NumericType) else \
                "category" if is_str else "time"
            parts.append(COLUMN_PROFILE_SQL_TEMPLATE.format(table=table, column=f.name,
                                                            miss=miss, role=role))
    return " UNION ALL ".join(parts)


DESCRIBE_COLUMNS_SQL = """
WITH l AS (SELECT name AS "column", v FROM (
  SELECT time, event::DOUBLE AS event, AGE::DOUBLE AS AGE, MALE::DOUBLE AS MALE, BMICALC,
         SMOKESTATUS2::DOUBLE AS SMOKESTATUS2, USBORN::DOUBLE AS USBORN,
         HIPRIVATEE::DOUBLE AS HIPRIVATEE, HRSLEEP, FAMKIDNO::DOUBLE AS FAMKIDNO,
         MARSTAT::DOUBLE AS MARSTAT, EDUC::DOUBLE AS EDUC,
         earnings_quantile::DOUBLE AS earnings_quantile, REGION_2::DOUBLE AS REGION_2,
         REGION_3::DOUBLE AS REGION_3, REGION_4::DOUBLE AS REGION_4 FROM survival_subjects)
  UNPIVOT (v FOR name IN (time, event, AGE, MALE, BMICALC, SMOKESTATUS2, USBORN, HIPRIVATEE,
           HRSLEEP, FAMKIDNO, MARSTAT, EDUC, earnings_quantile, REGION_2, REGION_3, REGION_4)))
SELECT "column", count(v)::BIGINT AS count, avg(v) AS mean,
       CASE WHEN count(v) >= 2 THEN stddev_samp(v) END AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75,
       max(v) AS max
FROM l GROUP BY "column"
"""


def _column_profile_sql() -> str:
    from riskframe.sources import SCHEMAS
    return column_profile_sql(SCHEMAS)


COLUMN_PROFILE_SQL = _column_profile_sql()

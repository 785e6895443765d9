"""Declared schemas of the raw insurance tables and a checked Parquet reader.

Every job reads its inputs through :func:`read_table`: the file's columns must
include the declared ones with the declared type or one that widens to it
(for example ``int`` to ``bigint``).  Anything else fails fast with
:class:`SchemaMismatch` instead of producing wrong numbers later.  Only the
declared columns are selected, so Parquet column pruning applies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType, DateType, DoubleType, FloatType, IntegerType, LongType, ShortType,
    StringType, StructField, StructType, TimestampNTZType, TimestampType, ByteType,
)


def _schema(*fields: tuple[str, DataType]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


_I, _L, _D, _S = IntegerType(), LongType(), DoubleType(), StringType()
_TS, _DATE = TimestampNTZType(), DateType()

SCHEMAS: dict[str, StructType] = {
    "policy_years": _schema(
        ("IDpol", _L), ("ClaimNb", _I), ("Exposure", _D), ("Area", _S), ("VehPower", _I),
        ("VehAge", _I), ("DrivAge", _I), ("BonusMalus", _I), ("VehBrand", _S), ("VehGas", _S),
        ("Density", _D), ("Region", _S), ("loaded_at", _TS)),
    "motor_claims": _schema(
        ("claim_id", _L), ("IDpol", _L), ("ClaimAmount", _D), ("accident_date", _DATE),
        ("reported_at", _TS)),
    "model_scores": _schema(("IDpol", _L), ("model", _S), ("pred_freq", _D)),
    "injury_claims": _schema(
        ("ClaimNumber", _S), ("DateTimeOfAccident", _TS), ("DateReported", _TS), ("Age", _I),
        ("Gender", _S), ("MaritalStatus", _S), ("DependentChildren", _I), ("DependentsOther", _I),
        ("WeeklyWages", _D), ("PartTimeFullTime", _S), ("HoursWorkedPerWeek", _D),
        ("DaysWorkedPerWeek", _I), ("ClaimDescription", _S), ("InitialIncurredClaimsCost", _D),
        ("UltimateIncurredClaimCost", _D)),
    "mortality_counts": _schema(
        ("population", _S), ("Gender", _S), ("Year", _I), ("Age", _I), ("deaths", _D),
        ("exposure", _D)),
    "life_table": _schema(("sex", _S), ("Year", _I), ("Age", _S), ("qx", _D)),
    "survival_subjects": _schema(
        ("subject_id", _L), ("time", _D), ("event", _I), ("AGE", _I), ("MALE", _I),
        ("BMICALC", _D), ("SMOKESTATUS2", _I), ("USBORN", _I), ("HIPRIVATEE", _I),
        ("HRSLEEP", _D), ("FAMKIDNO", _I), ("MARSTAT", _I), ("EDUC", _I),
        ("earnings_quantile", _I), ("REGION_2", _I), ("REGION_3", _I), ("REGION_4", _I)),
    "accident_reports": _schema(
        ("SCASEID", _L), ("SUMMARY_EN", _S), ("SUMMARY_GE", _S), ("NUMTOTV", _I),
        *[(f"WEATHER{i}", _I) for i in range(1, 9)], ("INJSEVA", _I), ("INJSEVB", _I)),
    "car_specs": _schema(
        ("car_id", _L), ("brand", _S), ("type", _S), ("model", _S), ("seats", _I),
        ("weight", _D), ("max_power", _D), ("cubic_capacity", _D), ("max_torque", _D),
        ("max_engine_speed", _D), ("seconds_to_100", _D), ("top_speed", _D),
        ("sports_car", _I)),
}

# Source types that may be widened to a declared type without loss.
_WIDENS: dict[type, tuple[type, ...]] = {
    LongType: (ByteType, ShortType, IntegerType),
    IntegerType: (ByteType, ShortType),
    DoubleType: (FloatType, ByteType, ShortType, IntegerType, LongType),
    TimestampNTZType: (TimestampType,),
}


class SchemaMismatch(ValueError):
    """A table lacks a declared column or stores it in an incompatible type."""


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def check_schema(df: DataFrame, schema: StructType, name: str = "table") -> DataFrame:
    """Select the declared columns, widening compatible types, or raise."""
    actual = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    problems = []
    for field in schema.fields:
        have = actual.get(field.name)
        if have is None:
            problems.append(f"missing column {field.name}")
            continue
        if have == field.dataType:
            cols.append(F.col(field.name))
        elif isinstance(have, _WIDENS.get(type(field.dataType), ())):
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            problems.append(f"{field.name} is {have.simpleString()}, "
                            f"declared {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))
    return df.select(*cols)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``root/name.parquet`` and check it against the declared schema."""
    df = spark.read.parquet(table_path(root, name))
    return check_schema(df, SCHEMAS[name], name)

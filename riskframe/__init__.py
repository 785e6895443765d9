"""riskframe: actuarial analytics on Spark DataFrames.

Policies, claims, lives, mortality panels and crash narratives go in as
DataFrames; portfolio profiles, features, fitted frequency and severity
models, calibration and ranking diagnostics, explanations, mortality
forecasts, survival curves and text features come out as DataFrames.
The row-level work runs as Spark SQL plans; Python only sees bounded
per-partition batches or small aggregated tables.
"""

__version__ = "0.1.0"

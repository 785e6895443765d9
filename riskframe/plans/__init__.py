"""Jobs over the raw tables.  Each query function takes ``(spark, root)``,
where ``root`` is the folder holding the ``<table>.parquet`` files, and
returns a DataFrame; the library functions beneath take DataFrames."""

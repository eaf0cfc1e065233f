"""Jobs and reports, organized by subject area.

Each is a function of `(spark, data_dir)` that returns a DataFrame. `data_dir` contains the input tables, either
exports named `<table>.parquet` or the output of another job. Jobs that write also take an `out_dir`, which may be
`data_dir` itself; by default they write to a new directory under `spark.checkpoint.dir`.

Each subject area's `sql` directory contains reference implementations in plain SQL for DuckDB. The tests compare
their results with Spark's.
"""

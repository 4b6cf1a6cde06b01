"""Example jobs over a directory of Parquet tables. Each is a function that takes ``(spark, data_dir)``.

The jobs show how to combine the library's components, and use stub backends to avoid inference costs.
Outputs are written to scratch storage. Where a job's result can be expressed in plain SQL, a DuckDB reference
query is defined next to the job, and the tests compare their results.
"""

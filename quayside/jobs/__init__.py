"""Ready-made jobs over a folder of Parquet tables.

Each job takes ``(spark, tables_dir)`` and returns its result as a DataFrame. Jobs
that write files put them in a fresh folder below the session's shared checkpoint
folder. Where the result of a job can be stated in plain SQL, the SQL sits beside
the job as a constant and the tests compare the two.
"""

"""Named queries: each takes a SparkSession and a data folder, and returns a DataFrame.

A query binds the input tables and parameters of one job or operator. Any output is written to a
new folder under ``spark.checkpoint.dir``; call the job directly to choose the output path.
"""

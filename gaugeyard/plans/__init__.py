"""Built-in jobs. Each takes a SparkSession and a directory of input tables and returns a DataFrame.

Jobs that persist tables write them to a new directory under ``spark.checkpoint.dir`` and compute
their result from the written data. To retain those tables, call the job's underlying functions
with your own output location.
"""

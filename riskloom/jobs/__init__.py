"""Built-in jobs that run on a data directory containing the visit, feed, score and model tables.

Every job takes `(spark, data_dir)` and returns a DataFrame. Jobs that write results also accept an
`output` directory, which defaults to a new scratch directory under `spark.checkpoint.dir`.
"""

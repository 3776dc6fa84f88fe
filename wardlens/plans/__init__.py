"""End-to-end jobs. Each takes a SparkSession and an input directory, and returns its main table.

Jobs that write output also take ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. Jobs that need the hourly series take ``features``, a stored feature
table; if it is omitted, they build the series for all cohort candidates from the event logs.
"""

"""Batch jobs. Each is a function ``job(spark, data_dir)`` that returns its result as a DataFrame.

``data_dir`` is the directory containing the input tables. Jobs that write output also take ``output_dir``,
which defaults to a new directory under ``spark.checkpoint.dir``. The ``sql`` directory contains plain SQL
equivalents of the jobs with exact results.
"""

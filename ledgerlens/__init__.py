"""Retail transaction analytics and churn prediction on Apache Spark.

``functions``
    Column expressions for text, dates, money and flags.
``sources``
    Input tables, CSV import and export, and job output tables.
``operators``
    DataFrame transformations: cleaning, reports, features and evaluation.
``models``
    Training, scoring, explainability and clustering.
``plans``
    Batch jobs with the signature ``job(spark, data_dir)`` that compose the packages above.
``streaming``
    Structured Streaming jobs that keep output tables up to date.
"""

__version__ = "0.1.0"

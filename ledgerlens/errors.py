"""Exceptions that fail a job before it publishes incorrect results."""


class SchemaError(ValueError):
    """A declared column is missing from a table or has the wrong data type."""


class DataQualityError(ValueError):
    """A table violates a data quality rule that downstream steps rely on."""


class ModelError(ValueError):
    """A model cannot be trained on, or applied to, the input data."""

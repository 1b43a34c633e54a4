"""Structured Streaming jobs that update warehouse tables incrementally.

Invoice lines can arrive months late and must still be counted, so no job sets a watermark. Running totals
and previously seen orders are kept in the state store. A micro-batch that needs historical rows reads
only the affected months or customers from a stored table.

``sinks`` builds writers from streaming DataFrames, ready to start with any trigger. ``jobs`` runs those
writers over all available data in an input table, with the same interface as the batch jobs.
"""

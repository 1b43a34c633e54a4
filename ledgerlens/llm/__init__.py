"""LLM training data preparation: extract, archive, filter, deduplicate, score and mix text.

The operators take a DataFrame of documents (``doc_id``, ``text``) or of web pages (``page_id``, ``url``,
``html``). `ledgerlens.llm.jobs` applies each of them to the tables in a data directory. Nothing else in the
library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so its code ships with the tasks and executors need only NumPy and PyArrow.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

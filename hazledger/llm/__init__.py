"""Corpus preparation for language model training: extraction, filtering, deduplication, mixing and tokenization.

Operators take a DataFrame of documents with an integer `doc_id` and a string `text`. Unless documented otherwise:

- Null text is treated as empty, and text is never truncated.
- IDs may be null or duplicated. Each input row produces one output row, and empty input produces empty output.
- Extra columns are ignored, regardless of their names. Functions that select documents return them unchanged.

Intermediate tables are written to `spark.checkpoint.dir`, so losing an executor only requires rerunning its tasks.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need the third-party dependencies installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

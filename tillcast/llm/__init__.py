"""Text corpus preprocessing for language model training.

The operators take a DataFrame with an integer ``doc_id`` and a string ``text``. Unless documented
otherwise, they all follow these conventions:

- Null text is treated as an empty string, and text is never truncated.
- A document is identified by its ``(doc_id, text)`` pair. A null ID is treated like any other ID,
  and different texts with the same ID are evaluated independently.
- Reports return one row per input row, including duplicates, and ignore all other columns.
- Filters preserve the input columns, regardless of their names. When deduplicating a document's
  rows, they keep the row that sorts first by the remaining columns.
- Empty input produces an empty result with the usual schema.

Intermediate results are checkpointed to ``spark.checkpoint.dir``, so losing an executor only
requires recomputing the current step.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""Operators that turn a raw text corpus into training data for language models.

*Documents* are any DataFrame with an integer ``doc_id`` and a string ``text``. Unless an operator
documents otherwise:

- All input rows and columns are returned. Result columns are added, overwriting any input columns
  with the same names.
- Null text is treated as having no words.
- "Earlier" means a smaller ``doc_id``. Null IDs sort last, and different texts with the same ID are
  ordered arbitrarily but deterministically.
- Rows with the same ID and text are treated as one document and all receive the same result.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

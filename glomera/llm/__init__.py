"""Operators that turn a raw text corpus into training data for language models.

All operators take a DataFrame with ``doc_id`` (an integer) and ``text``, and follow these conventions:

- Null text is treated as an empty string, and invalid UTF-8 bytes are replaced with U+FFFD.
- A *document* is a distinct (id, text) pair. A null id is valid and sorts first.
- Texts are never truncated, regardless of length.
- Other columns are ignored, regardless of name. Functions that filter or rewrite rows pass them through.
- Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors only need the third-party libraries installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
